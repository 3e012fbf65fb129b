"""The classification pipeline: labelled text in, learning curve out.

Labelled rows (``seq``, ``label``, ``body``) are typed with a class index,
tokenised, and the warm-up (the B smallest ``seq``) fixes the vocabulary. Each row
is then scored before it is learnt from, and the learning curve reports the
running metrics after every row.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailsift.functions.text import remove_stopwords as remove_stopwords_col
from mailsift.functions.text import tokenize
from mailsift.operators import bayes, metrics
from mailsift.operators.features import Vocabulary, count_terms, fit_vocabulary, frozen_vocabulary
from mailsift.operators.ordering import bucket_width, first_rows_cutoff

CURVE_COLUMNS = ["n", "accuracy", "kappa", "precision", "recall", "f_score", "label"]


def encode_labels(df: DataFrame, labels: Sequence[str], label_col: str = "label") -> DataFrame:
    """Add ``label_id``, the 0-based index of the label; rows with other labels are dropped."""
    arr = F.array(*[F.lit(x) for x in labels])
    return df.withColumn("label_id", (F.array_position(arr, F.col(label_col)) - 1).cast("int")).where("label_id >= 0")


@dataclass
class Features:
    """Typed instances, their term counts against a frozen vocabulary, and that vocabulary."""

    rows: DataFrame  # seq, label_id, label, is_warmup, ... one row per instance
    tc: DataFrame  # seq, label_id, term_id, x
    vocab: Vocabulary
    k: int

    @property
    def vectors(self) -> DataFrame:
        """The term counts in the form that is cheapest to join to the rows."""
        return self.tc


def featurize(
    rows: DataFrame,
    labels: Sequence[str],
    warmup_size: int,
    words_to_keep: int,
    stops: DataFrame | None = None,
    body_col: str = "body",
) -> Features:
    """Encode labels, fit the vocabulary on the warm-up and count known terms.

    The warm-up cut-off needs only ``seq``; the vocabulary tokenises only the
    warm-up rows (the filter reaches the scan); one further pass counts the
    vocabulary's terms where the texts are read, so only their counts are shuffled.
    """
    typed = encode_labels(rows, labels)
    cutoff = first_rows_cutoff(typed.select("seq"), warmup_size)
    flag = F.lit(False) if cutoff is None else F.col("seq") <= F.lit(cutoff)
    stop_list = None
    if stops is not None:
        stop_list = [r["word"] for r in stops.collect()]

    def tokens(df: DataFrame) -> DataFrame:
        t = df.withColumn("tokens", tokenize(body_col)).drop(body_col)
        if stop_list:
            t = t.withColumn("tokens", remove_stopwords_col("tokens", stop_list))
        return t

    warm = tokens(typed.where(flag))
    vocab = frozen_vocabulary(fit_vocabulary(warm, "tokens", words_to_keep))
    # No stop word is in the vocabulary, so none is counted.
    counted = count_terms(typed.select("seq", "label_id", F.lower(body_col).alias("text")), "text", vocab).repartition("seq")
    terms = counted.select("seq", "label_id", F.inline(F.arrays_zip("terms", "counts")).alias("term_id", "x"))
    tc = terms.groupBy("seq", "label_id", "term_id").agg(F.sum("x").alias("x")).persist(StorageLevel.MEMORY_AND_DISK)
    inst = typed.drop(body_col).withColumn("is_warmup", flag)
    return Features(inst, tc, vocab, len(labels))


def prequential_curve(feats: Features, width: int | None = None) -> DataFrame:
    """Exact test-then-train naive Bayes and its learning curve: ``n, metrics..., label``.

    The bucket width is fixed once from the rows, so the curve does not re-run the
    scoring just to size its buckets.
    """
    part_width, width = width, bucket_width(feats.rows, "seq") if width is None else width
    scored = bayes.prequential(feats.rows.select("seq", "label_id", "label"), feats.vectors, feats.k, feats.vocab.size, part_width)
    preds = scored.withColumn("k", F.lit(feats.k))
    curve = metrics.learning_curve(preds, [], feats.k, width=width)
    return curve.select(*CURVE_COLUMNS)


def classify_corpus(
    rows: DataFrame,
    labels: Sequence[str],
    warmup_size: int,
    words_to_keep: int = 200,
    stops: DataFrame | None = None,
    width: int | None = None,
) -> DataFrame:
    """Test-then-train multinomial naive Bayes over labelled text; the learning curve."""
    return prequential_curve(featurize(rows, labels, warmup_size, words_to_keep, stops), width)
