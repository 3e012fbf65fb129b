"""Quality rules: counts of words, symbols and repeats, and a calibrated classifier with a fixed threshold."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailsift.llm.text_model import Features, TextModel, fit_text_model

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
#: A document stays if it is good with at least this calibrated probability.
KEEP_PROBABILITY = 0.4
FEATURES = Features(words=2, chars=3, shares=True)

_NOT_COUNTED = b" \t\n\x0b\x0c\r" + bytes(range(0x80, 0xC0))  # white space; all but the first byte of a code point
_SYMBOLS = b"#*$%&|<>"


def text_counts(text: bytes | None) -> tuple[int, int, int, int, int]:
    """n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words of one UTF-8 text; NULL counts as empty.

    Words are runs of anything but ASCII white space. A line counts as duplicate if it has a word and equals an
    earlier line. A word counts as repeated if it lies in a window of three words that occurs more than once.
    """
    text = text or b""
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    windows = list(zip(words, words[1:], words[2:], strict=False))
    repeated = 0
    if len(set(windows)) < len(windows):
        counts = Counter(windows)
        again, covered = np.array([counts[w] > 1 for w in windows]), np.zeros(len(words), bool)
        for i in range(3):
            covered[i : len(windows) + i] |= again
        repeated = int(covered.sum())
    return len(words), len(text.translate(None, _NOT_COUNTED)), len(text) - len(text.translate(None, _SYMBOLS)), len(lines) - len(set(lines)), repeated


def fit_quality_model(docs: DataFrame, labels: DataFrame) -> TextModel:
    """Fit on ``docs`` (doc_id, text) and ``labels`` (doc_id, quality: 1 for good, 0 for bad)."""
    return fit_text_model(docs, labels.select("doc_id", F.col("quality").alias("grade")), 2, FEATURES, decay=1e-4)


def verdict(text, model: TextModel):
    """Struct column for a text column: the counts of ``text_counts``, base_failed, probability and kept."""

    @F.pandas_udf(
        "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, base_failed boolean, probability double, kept boolean"
    )
    def judge(texts: pd.Series) -> pd.DataFrame:
        out = pd.DataFrame([text_counts(t) for t in texts], columns=["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"])
        out["base_failed"] = (out.n_words < MIN_WORDS) | (100 * out.n_repeat_words > MAX_REPEAT_PERCENT * out.n_words)
        out["probability"] = model.above(list(texts))[:, 0] if len(texts) else 0.0
        out["kept"] = ~out.base_failed & (out.probability >= KEEP_PROBABILITY)
        return out

    return judge(text.cast("binary"))


def judge_quality(docs: DataFrame, model: TextModel) -> DataFrame:
    """doc_id and the fields of ``verdict`` for every row; short, repetitive and badly rated texts aren't kept."""
    return docs.select("doc_id", verdict(F.col("text"), model).alias("verdict")).select("doc_id", "verdict.*")


def keep_good(docs: DataFrame, model: TextModel) -> DataFrame:
    """The rows of ``docs`` that are kept, with all their columns."""
    return docs.where(verdict(F.col("text"), model)["kept"])
