"""Linear grading of texts on hashed n-grams: fitted on a bounded labelled sample, applied in Arrow batches."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailsift.llm.linear_model import OrdinalModel, SparseRows, fit_ordinal, sigmoid
from mailsift.llm.text_features import ngrams

#: Labelled documents that a model is fitted on at most, those with the smallest hash of their id.
MAX_SAMPLE = 6_000
#: An n-gram in fewer sampled documents than this gets no weight.
MIN_DOCUMENTS = 4


class Features(NamedTuple):
    """What is counted in a text. ``shares``: counts are divided by the text's total, else damped by a square root."""

    words: int
    chars: int = 0
    stems: tuple[int, ...] = ()
    shares: bool = False
    bits: int = 18

    def of(self, texts: list[bytes | None], used: np.ndarray | None = None) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Buckets and values of each text; only those marked in ``used``, if given."""
        for _, found in ngrams(texts, self.bits, self.words, self.chars, self.stems):
            buckets, counts = np.unique(found if used is None else found[used[found]], return_counts=True)
            yield buckets, 30 * counts / max(1, len(found)) if self.shares else np.sqrt(counts)


class TextModel(NamedTuple):
    features: Features
    linear: OrdinalModel
    #: Calibration of the score on held-out documents: a slope, then the thresholds it is compared with.
    slope: float
    thresholds: np.ndarray

    def above(self, texts: list[bytes | None]) -> np.ndarray:
        """Calibrated probability, for each text and each grade but the lowest, of that grade or a higher one."""
        used = self.linear.weights != 0
        scores = [self.linear.weights[buckets] @ values for buckets, values in self.features.of(texts, used)]
        return sigmoid(self.slope * np.array(scores, float)[:, None] - self.thresholds[None, :])


def fit_text_model(docs: DataFrame, grades: DataFrame, classes: int, features: Features, decay: float, max_sample: int = MAX_SAMPLE) -> TextModel:
    """Fit on ``docs`` (doc_id, text) with a row in ``grades`` (doc_id, grade: 0 to classes - 1).

    Rows with a NULL id or a grade out of range are left out; of rows with the same id one counts. Three quarters of the sample fit the weights, the
    last quarter calibrates the probabilities. Without labelled documents all grades are equally likely.
    """
    rank = F.xxhash64("doc_id")
    valid = grades.where(F.col("doc_id").isNotNull() & F.col("grade").between(0, classes - 1))
    sample = valid.groupBy("doc_id").agg(F.max("grade").cast("int").alias("grade")).orderBy(rank, "doc_id").limit(max_sample)

    @F.pandas_udf("buckets binary, amounts binary")
    def counted(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([(b.astype("<i4").tobytes(), v.astype("<f4").tobytes()) for b, v in features.of(list(texts))], columns=["buckets", "amounts"])

    texts = docs.select("doc_id", F.col("text").cast("binary").alias("text")).join(F.broadcast(sample), "doc_id")
    found = texts.select("doc_id", "grade", counted("text").alias("row")).select("doc_id", F.struct("row.buckets", "row.amounts", "grade").alias("row"))
    rows = found.groupBy("doc_id").agg(F.min("row").alias("row")).select("doc_id", "row.*")
    rows = sorted(rows.toLocalIterator(), key=lambda r: r.doc_id * 0x9E3779B97F4A7C15 % 2**64)
    size = 1 << features.bits
    if not rows:
        return TextModel(features, OrdinalModel(np.zeros(size), np.zeros(classes - 1)), 0.0, -np.log(np.arange(classes - 1, 0, -1) / np.arange(1, classes)))
    targets = np.array([r.grade for r in rows])
    columns, values = [np.frombuffer(r.buckets, "<i4") for r in rows], [np.frombuffer(r.amounts, "<f4") for r in rows]
    documents = np.zeros(size, np.int32)
    for found in columns:
        documents[found] += 1
    names = np.flatnonzero(documents >= MIN_DOCUMENTS)
    number = np.where(documents >= MIN_DOCUMENTS, np.cumsum(documents >= MIN_DOCUMENTS) - 1, -1).astype(np.int32)
    packed = [(number[c][number[c] >= 0], v[number[c] >= 0]) for c, v in zip(columns, values, strict=True)]
    del rows, columns, values

    def stacked(part: slice) -> SparseRows:
        return SparseRows(np.concatenate([c for c, _ in packed[part]]), np.concatenate([v for _, v in packed[part]]), np.cumsum([len(c) for c, _ in packed[part]]))

    cut = max(1, len(targets) * 3 // 4)
    first, last = stacked(slice(cut)), stacked(slice(cut, None)) if cut < len(targets) else None
    packed.clear()
    fitted = fit_ordinal(first, targets[:cut], classes, len(names), decay)
    weights = np.zeros(size)
    weights[names] = fitted.weights
    linear, slope, thresholds = OrdinalModel(weights, fitted.thresholds), 1.0, fitted.thresholds
    held = targets[cut:]
    if len(np.unique(held)) == classes:
        scores = last.dot(fitted.weights)
        scale = scores.std() or 1.0
        single = SparseRows(np.zeros(len(held), np.int64), scores / scale, np.arange(1, len(held) + 1))
        calibrated = fit_ordinal(single, held, classes, 1, 0.0, steps=500)
        if calibrated.weights[0] > 0:
            slope, thresholds = calibrated.weights[0] / scale, calibrated.thresholds
    return TextModel(features, linear, slope, thresholds)
