"""Stop lists, vocabulary fitting and sparse term-count vectors.

A vocabulary is a small table ``term, term_id, n``. It is fitted once on the
warm-up rows, then frozen. Vectorising joins exploded tokens to it; the join is
a broadcast only when the vocabulary's counted size is under a bound, and a
shuffle join otherwise.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mailsift.functions.text import FEATURE_DELIMITERS
from mailsift.functions.text import remove_stopwords as remove_stopwords_col
from mailsift.sources.tables import read_table

# Largest stop list applied as an in-expression literal; longer lists use an anti-join.
MAX_LITERAL_STOP_WORDS = 10_000
# Largest vocabulary joined by broadcast.
MAX_BROADCAST_TERMS = 2_000_000
# Makes every feature delimiter a space.
_BLANKS = bytes.maketrans(FEATURE_DELIMITERS, b" " * len(FEATURE_DELIMITERS))


def stop_words(spark: SparkSession, root: str, list_name: str = "english") -> DataFrame:
    """One stop list: trimmed, lower-cased, NULLs and repeats dropped."""
    sw = read_table(spark, root, "stop_words").where(F.col("list_name") == list_name)
    word = F.lower(F.regexp_replace(F.col("word"), r"^\s+|\s+$", ""))
    return sw.where(F.col("word").isNotNull()).select(word.alias("word")).distinct()


def remove_stopwords(df: DataFrame, tokens_col: str, stops: DataFrame, id_cols: Sequence[str]) -> DataFrame:
    """Drop stop words from an array column, keeping order and repeats.

    A stop list under ``MAX_LITERAL_STOP_WORDS`` words becomes a literal inside the
    expression (no shuffle, works on streams); a longer one is applied by an
    anti-join on exploded tokens, and the arrays are rebuilt in position order.
    """
    n = stops.count()
    if n <= MAX_LITERAL_STOP_WORDS:
        words = [r["word"] for r in stops.collect()]
        return df.withColumn(tokens_col, remove_stopwords_col(tokens_col, words))
    ex = df.select(*id_cols, F.posexplode(tokens_col).alias("__pos", "__tok"))
    kept = ex.join(stops, ex["__tok"] == stops["word"], "left_anti")
    rebuilt = kept.groupBy(*id_cols).agg(
        F.transform(F.array_sort(F.collect_list(F.struct("__pos", "__tok"))), lambda s: s["__tok"]).alias("__toks")
    )
    out = df.join(rebuilt, list(id_cols), "left")
    return out.withColumn(tokens_col, F.coalesce(F.col("__toks"), F.array().cast("array<string>"))).drop("__toks")


@dataclass
class Vocabulary:
    """A frozen vocabulary table and its size."""

    terms: DataFrame
    size: int

    def join_side(self, keys: Sequence[str] = ()) -> DataFrame:
        t = self.terms.select(*keys, "term", "term_id")
        return F.broadcast(t) if self.size <= MAX_BROADCAST_TERMS else t


def fit_vocabulary(df: DataFrame, tokens_col: str, words_to_keep: int) -> DataFrame:
    """Terms whose count reaches the ``words_to_keep``-th largest count, ties kept.

    ``term_id`` is the 0-based rank in ascending code-point order (Spark orders
    strings by their UTF-8 bytes, which is code-point order).
    """
    counts = df.select(F.explode(tokens_col).alias("term")).groupBy("term").agg(F.count(F.lit(1)).alias("n"))
    threshold = counts.orderBy(F.desc("n")).limit(max(1, words_to_keep)).agg(F.min("n").alias("t")).first()["t"]
    if threshold is None:
        return counts.select("term", F.lit(0).alias("term_id"), "n").where(F.lit(False))
    kept = counts.where(F.col("n") >= F.lit(threshold))
    # The kept vocabulary is small (the warm-up's most frequent terms), so one ordered pass numbers it.
    return kept.select("term", (F.row_number().over(Window.orderBy("term")) - 1).cast("int").alias("term_id"), "n")


def frozen_vocabulary(vocab: DataFrame) -> Vocabulary:
    """Materialise a fitted vocabulary once and count it."""
    v = vocab.cache()
    return Vocabulary(v, v.count())


def term_counts(df: DataFrame, id_cols: Sequence[str], tokens_col: str, vocab: Vocabulary) -> DataFrame:
    """``id_cols..., term_id, x``: the count of every vocabulary term present in each row.

    Rows explode into tokens, unknown tokens fall out in the join, and the counts
    are combined map-side (all tokens of one row sit in one partition).
    """
    ex = df.select(*id_cols, F.explode(tokens_col).alias("term"))
    known = ex.join(vocab.join_side(), "term")
    return known.groupBy(*id_cols, "term_id").agg(F.count(F.lit(1)).alias("x"))


def _known_terms(texts: pa.Array, ids: dict[bytes, int]) -> tuple[np.ndarray, np.ndarray]:
    """The known terms of lower-cased texts, as row numbers and term ids."""
    found, ends = [], []
    for text in texts.cast(pa.binary()).to_pylist():
        found += [ids[word] for word in (text or b"").translate(_BLANKS).split(b" ") if word in ids]
        ends.append(len(found))
    return np.repeat(np.arange(len(ends)), np.diff(ends, prepend=0)), np.array(found, dtype=np.int64)


def count_terms(df: DataFrame, tokens_col: str, vocab: Vocabulary) -> DataFrame:
    """Replace the tokens of each row by ``terms``, the ids of the known ones in ascending order, and their ``counts``.

    Instead of tokens, the column may hold the lower-cased text, which is then split as by ``tokenize``, but several times faster.
    Rows are counted where they are read, so neither texts nor single terms are shuffled. Every task holds the vocabulary.
    """
    known = [r["term"] for r in vocab.terms.orderBy("term_id").collect()]
    shared, width = df.sparkSession.sparkContext.broadcast(known), max(1, len(known))
    kept = [c for c in df.columns if c != tokens_col]
    whole_texts = isinstance(df.schema[tokens_col].dataType, T.StringType)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers = {term.encode(): i for i, term in enumerate(shared.value)} if whole_texts else {}
        for batch in batches:
            tokens = batch.column(tokens_col)
            if whole_texts:
                row, ids = _known_terms(tokens, numbers)
            else:
                words = tokens.flatten()
                ids = pc.index_in(words, value_set=pa.array(shared.value, words.type)).fill_null(-1).to_numpy().astype(np.int64)
                row = np.repeat(np.arange(len(tokens)), pc.list_value_length(tokens).fill_null(0).to_numpy())
            cells, counts = np.unique((row * width + ids)[ids >= 0], return_counts=True)
            ends = pa.array(np.searchsorted(cells, np.arange(len(tokens) + 1) * width), pa.int32())
            arrays = [pa.ListArray.from_arrays(ends, pa.array(cells % width, pa.int32())), pa.ListArray.from_arrays(ends, pa.array(counts, pa.int64()))]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), *arrays], [*kept, "terms", "counts"])

    added = [T.StructField("terms", T.ArrayType(T.IntegerType())), T.StructField("counts", T.ArrayType(T.LongType()))]
    return df.mapInArrow(count, T.StructType([*(df.schema[c] for c in kept), *added]))


def by_instance(tc: DataFrame) -> DataFrame:
    """Term counts as ``seq, terms, counts``: a row for each instance. They may have this form already."""
    if "terms" not in tc.columns:
        term = F.struct(F.col("term_id").cast("int").alias("t"), F.col("x").cast("double").alias("x"))
        tc = tc.groupBy("seq").agg(F.array_sort(F.collect_list(term)).alias("__x")).select("seq", F.col("__x.t").alias("terms"), F.col("__x.x").alias("counts"))
    return tc.select("seq", "terms", F.col("counts").cast("array<double>").alias("counts"))


def vectorize(df: DataFrame, id_cols: Sequence[str], tokens_col: str, vocab: Vocabulary) -> DataFrame:
    """Add ``features map<int,bigint>`` of term counts; rows without known terms keep an empty map."""
    tc = term_counts(df, id_cols, tokens_col, vocab)
    maps = tc.groupBy(*id_cols).agg(F.map_from_entries(F.collect_list(F.struct("term_id", "x"))).alias("features"))
    out = df.join(maps, list(id_cols), "left")
    return out.withColumn("features", F.coalesce("features", F.create_map().cast("map<int,bigint>")))


def fit_vocabularies(df: DataFrame, keys: list[str], tokens_col: str, words_to_keep: int) -> DataFrame:
    """One vocabulary per group: ``keys..., term, term_id, n`` with the same rule as
    :func:`fit_vocabulary` applied inside each group.

    The windows run over each group's warm-up term counts, which are small.
    """
    counts = df.select(*keys, F.explode(tokens_col).alias("term")).groupBy(*keys, "term").agg(F.count(F.lit(1)).alias("n"))
    by_count = Window.partitionBy(*keys).orderBy(F.desc("n"), "term")
    ranked = counts.withColumn("__r", F.row_number().over(by_count))
    thr = ranked.where(F.col("__r") <= words_to_keep).groupBy(*keys).agg(F.min("n").alias("__t"))
    kept = counts.join(thr, list(keys)).where(F.col("n") >= F.col("__t"))
    by_term = Window.partitionBy(*keys).orderBy("term")
    return kept.select(*keys, "term", (F.row_number().over(by_term) - 1).cast("int").alias("term_id"), "n")
