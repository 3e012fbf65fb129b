"""Phrases whose words stand together far more often than apart, mined level by level from whole texts.

Words that are frequent enough get numbers, and texts are written once as those numbers. A phrase can only be frequent
if its beginning is. So the frequent phrases of one length go to all tasks as a double-array trie, all places of a text
pass through it at once, and where one is accepted the phrase with the next word is a candidate for the next length. Tasks count
the candidates that they meet, and Spark sums their counts.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mailsift.llm.phrase_trie import PhraseTrie
from mailsift.session import cut_lineage, scratch_path

MAX_WORDS = 4
#: Words whose numbers, and phrases whose trie, are sent to all tasks at once; more take more passes.
SHARD = 500_000
#: Words of texts that are counted together.
PLACES = 1 << 18

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_STOPS = ".,;:!?\n\x0b\x0c\r"
_TO_LINE = bytes.maketrans(_STOPS.encode(), b"\n" * len(_STOPS))


def word_counts(texts: DataFrame) -> DataFrame:
    """(lang, word, n) for ``texts`` (lang, text)."""
    plain = F.translate("text", _UPPER + "\t" + _STOPS, _UPPER.lower() + " " * (1 + len(_STOPS)))
    return texts.select("lang", F.explode(F.split(plain, " ")).alias("word")).where("word != ''").groupBy("lang", "word").agg(F.count("*").alias("n"))


def _numbered(words: DataFrame) -> DataFrame:
    """``words`` with ``number`` from 1, and ``shard``, a part of the numbers of at most SHARD."""
    written = scratch_path(words.sparkSession, "words")
    words.withColumn("place", F.monotonically_increasing_id()).write.parquet(written)
    words = words.sparkSession.read.parquet(written)
    part = F.shiftright("place", 33)
    before = words.groupBy(part.alias("part")).count().withColumn("before", F.sum("count").over(Window.orderBy("part")) - F.col("count"))  # a row for each task
    number = (F.col("place") - F.shiftleft("part", 33) + F.col("before") + 1).cast("int")
    numbered = words.withColumn("part", part).join(before.select("part", "before"), "part").withColumn("number", number)
    return cut_lineage(numbered.select("lang", "word", "n", "number", F.floor((number - 1) / SHARD).cast("int").alias("shard")))


def encode(texts: DataFrame, words: DataFrame) -> DataFrame:
    """``numbers`` of every text as 32-bit integers: those of ``words``, and 0 for other words and where a phrase can't go on."""
    spark, shards = texts.sparkSession, (words.agg(F.max("shard")).first()[0] or 0) + 1
    rows = texts.select("lang", F.col("text").cast("binary").alias("text"), F.lit(None).cast("binary").alias("numbers"))
    for shard in range(shards):
        known: dict[str, dict[bytes, int]] = {}
        for lang, part in words.where(F.col("shard") == shard).select("lang", "word", "number").toPandas().groupby("lang"):
            known[lang] = dict(zip((w.encode() for w in part.word), part.number.tolist(), strict=True))
        shared, last = spark.sparkContext.broadcast(known), shard == shards - 1

        def look_up(batches: Iterator[pd.DataFrame], shared=shared, last=last) -> Iterator[pd.DataFrame]:
            for batch in batches:
                out = []
                for lang, text, before in zip(batch.lang, batch.text, batch.numbers, strict=True):
                    found = text.lower().translate(_TO_LINE).replace(b"\n", b" . ").split()
                    numbers = np.fromiter(map(shared.value.get(lang, {}).get, found, repeat(0)), "<i4", len(found))
                    out.append((numbers if before is None else numbers + np.frombuffer(before, "<i4")).tobytes())
                yield batch.assign(numbers=out, text=None if last else batch.text)

        folder = scratch_path(spark, "numbers")
        rows.mapInPandas(look_up, "lang string, text binary, numbers binary").write.parquet(folder)
        rows = spark.read.parquet(folder)
    return rows.select("numbers")


def _longer(corpus: DataFrame, phrases: np.ndarray, complete: bool) -> DataFrame:
    """(words, f): how often each of ``phrases`` occurs with any next numbered word.

    If these are ``complete``, all frequent phrases of their length, the words after the first must be one of them, too.
    """
    length = phrases.shape[1] + 1
    trie = corpus.sparkSession.sparkContext.broadcast((PhraseTrie(phrases), phrases))
    names = [f"w{i}" for i in range(length)]

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known, rows = trie.value
        for batch in batches:
            ends = np.cumsum(batch.numbers.str.len().to_numpy() // 4)
            texts = np.split(batch.numbers.to_numpy(), np.flatnonzero(np.diff(ends // PLACES)) + 1) if len(ends) else []
            for part in texts:
                words = np.frombuffer(b"\0\0\0\0".join(part), "<i4").astype(np.int64)
                accepted, following = known.find(words), words[length - 1 :]
                state = accepted[:-1]
                met = (state > 0) & (accepted[1:] > 0 if complete else following > 0)
                candidates, at = np.unique(state[met] << 32 | following[met], return_inverse=True)
                first = rows[(candidates >> 32) - 1]
                yield pd.DataFrame(np.column_stack([first, candidates & 0xFFFFFFFF]), columns=names).assign(f=np.bincount(at, minlength=len(candidates)))

    met = corpus.mapInPandas(count, ", ".join(f"{name} int" for name in names) + ", f long")
    return met.groupBy(*names).agg(F.sum("f").alias("f")).select(F.array(*names).alias("words"), "f")


def frequent_phrases(corpus: DataFrame, words: DataFrame, least: int, max_words: int = MAX_WORDS) -> DataFrame:
    """(words, f) of every phrase of 1 to ``max_words`` numbered words that occurs ``least`` times or more."""
    spark, folder = corpus.sparkSession, scratch_path(corpus.sparkSession, "phrases")
    words.select(F.array("number").alias("words"), F.col("n").alias("f")).write.parquet(f"{folder}/length=1")
    for length in range(1, max_words):
        shorter = spark.read.parquet(f"{folder}/length={length}")
        shards = -(-shorter.count() // SHARD)
        for shard in range(shards):
            rows = shorter.where(F.pmod(F.xxhash64("words"), F.lit(shards)) == shard).select(*[F.col("words")[i].alias(f"w{i}") for i in range(length)])
            _longer(corpus, rows.toPandas().to_numpy(np.int64), shards == 1).where(F.col("f") >= least).write.mode("append").parquet(f"{folder}/length={length + 1}")
        if not shards:
            break
    return spark.read.parquet(folder).select("words", "f")


def _scored(phrases: DataFrame) -> DataFrame:
    """(words, a, l, r, score) of phrases of two words or more: the lowest score of all cuts, at the first cut if equal."""
    cuts = phrases.where("size(words) > 1").select("words", F.col("f").alias("a"), F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("cut"))
    part = lambda name: phrases.select(F.col("words").alias(f"{name}_words"), F.col("f").alias(name))
    cuts = cuts.withColumn("l_words", F.slice("words", F.lit(1), F.col("cut"))).withColumn("r_words", F.slice("words", F.col("cut") + 1, F.lit(MAX_WORDS)))
    cuts = cuts.join(part("l"), "l_words").join(part("r"), "r_words")
    score = F.expr("cast(a as decimal(20, 0)) * 2000000 div (cast(l as decimal(20, 0)) + r)")
    worst = F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias("worst")
    return cuts.groupBy("words", "a").agg(worst).select("words", "a", "worst.l", "worst.r", "worst.score")


def _within(phrases: DataFrame) -> DataFrame:
    """(words, longest): the highest count of a longer phrase in which these words lie side by side."""
    sizes = F.sequence(F.lit(2), F.size("words") - 1)
    inner = F.flatten(F.transform(sizes, lambda n: F.transform(F.sequence(F.lit(1), F.size("words") - n + 1), lambda at: F.slice("words", at, n))))
    return phrases.where("size(words) > 2").select(F.explode(inner).alias("words"), "f").groupBy("words").agg(F.max("f").alias("longest"))


def collocations(docs: DataFrame, least: int = 30, best: int = 2000, lang: Column | None = None) -> DataFrame:
    """lang, rank, phrase, a, l, r, n and score: each language's ``best`` phrases of 2 to 4 words among ``docs`` (text, lang).

    Texts are taken with A-Z in lower case, and no phrase goes beyond ``.,;:!?`` or a line's end. ``a`` is how often a
    phrase occurs, at least ``least`` times; cut in two, its parts occur ``l`` and ``r`` times, and floor(2000000 a / (l + r)) is lowest
    for the cut that counts. Phrases that mostly (80 %) stand within a longer one are left out. Ranks go by score, ``a``, then phrase.
    ``n`` are all words of the language; NULL is the language ``und``. NULL and empty texts have no words.
    """
    texts = docs.where("text is not null").select(F.coalesce(F.col("lang") if lang is None else lang, F.lit("und")).alias("lang"), "text")
    counts = cut_lineage(word_counts(texts))
    sizes = counts.groupBy("lang").agg(F.sum("n").alias("n"))
    words = _numbered(counts.where(F.col("n") >= least))
    phrases = frequent_phrases(encode(texts, words), words, least)
    scored = _scored(phrases).join(_within(phrases), "words", "left")
    scored = scored.where("longest is null or cast(longest as decimal(20, 0)) * 100 < cast(a as decimal(20, 0)) * 80")

    spelled = scored.select("*", F.posexplode("words").alias("at", "number")).join(words.select("lang", "word", "number"), "number")
    phrase = F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("at", "word"))), lambda part: part["word"]), " ")
    named = spelled.groupBy("words", "a", "l", "r", "score", "lang").agg(phrase.alias("phrase"))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = named.withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= best)
    return ranked.join(sizes, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
