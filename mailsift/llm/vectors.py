"""Embedding columns as integer vectors in binary form, for exact arithmetic in tasks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def usable(vector: Column) -> Column:
    """Whether a vector is there, and so are all of its entries, each of them finite."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf")))
    return vector.isNotNull() & F.coalesce(F.forall(vector, finite), F.lit(False))


def as_integers(vectors: DataFrame, column: str, scale: int) -> DataFrame:
    """vec_id and ``x`` of every row with a usable vector: floor(scale * entry) as little-endian 64-bit integers.

    Rows with a NULL vector, or a NULL or non-finite entry, are left out.
    """
    rows = vectors.where(usable(F.col(column))).select("vec_id", F.col(column).cast("array<double>").alias("x"))

    def convert(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch.assign(x=[np.floor(scale * np.asarray(x, float)).astype("<i8").tobytes() for x in batch.x])

    return rows.mapInPandas(convert, f"vec_id {rows.schema['vec_id'].dataType.simpleString()}, x binary")


def stacked(values: pd.Series, width: int) -> np.ndarray:
    """Rows of a matrix from integer vectors in binary form; shorter ones are filled up with zeros."""
    if (values.str.len() == 8 * width).all():
        return np.frombuffer(b"".join(values), "<i8").reshape(len(values), width)
    return np.frombuffer(b"".join(v.ljust(8 * width, b"\0") for v in values), "<i8").reshape(len(values), width)
