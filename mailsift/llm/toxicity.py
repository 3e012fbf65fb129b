"""Toxicity: expected severity of a text by cumulative-link ordinal regression on hashed words and word stems."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailsift.llm.text_model import Features, TextModel, fit_text_model

FEATURES = Features(words=1, stems=(5, 6, 7))
#: A text counts as toxic if its grade is above 0 with at least this calibrated probability.
TOXIC_PROBABILITY = 0.5


def fit_toxicity_model(docs: DataFrame, grades: DataFrame, classes: int) -> TextModel:
    """Fit on ``docs`` (doc_id, text) and ``grades`` (doc_id, grade: 0 for harmless to classes - 1 for the worst)."""
    return fit_text_model(docs, grades, classes, FEATURES, decay=3e-4)


def rate_toxicity(docs: DataFrame, model: TextModel) -> DataFrame:
    """doc_id, severity (the expected grade), grade (the likeliest above each threshold) and toxic, for every row.

    A NULL or empty text has no evidence for any grade and gets what the thresholds alone say.
    """

    @F.pandas_udf("severity double, grade int, toxic boolean")
    def rate(texts: pd.Series) -> pd.DataFrame:
        above = model.above(list(texts)).reshape(len(texts), -1)
        return pd.DataFrame({"severity": above.sum(1), "grade": (above >= 0.5).sum(1), "toxic": above[:, 0] >= TOXIC_PROBABILITY})

    return docs.select("doc_id", rate(F.col("text").cast("binary")).alias("rating")).select("doc_id", "rating.*")
