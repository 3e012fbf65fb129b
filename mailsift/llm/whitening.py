"""Whitening of embeddings: their leading principal components, each brought to variance 1."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailsift.llm.eigen import leading_eigenvectors
from mailsift.llm.vectors import as_integers, stacked

#: A component with a smaller share of the variance is rounding error.
LEAST_SHARE = 1e-12


class Whitening(NamedTuple):
    """Fitted on ``n`` integer vectors with the given ``sums`` by dimension; ``projection`` has a column for each component."""

    n: int
    sums: np.ndarray
    projection: np.ndarray
    explained: np.ndarray

    def centred(self, x: np.ndarray) -> np.ndarray:
        whole, rest = np.divmod(self.sums, self.n)
        return (x - whole) - rest / self.n  # whole parts first, so that a large mean costs no digits

    def apply(self, x: np.ndarray) -> np.ndarray:
        return self.centred(x) @ self.projection


def _total(vectors: DataFrame, width: int, part: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """Sum over all vectors of what ``part`` makes of a matrix of them. Tasks sum up their rows, Spark the tasks' cells."""

    def partial(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = None
        for batch in batches:
            if len(batch):
                added = part(stacked(batch.x, width))
                total = added if total is None else total + added
        if total is not None:
            yield pd.DataFrame({"cell": np.arange(len(total)), "value": total})

    cells = vectors.mapInPandas(partial, f"cell int, value {kind}").groupBy("cell").agg(F.sum("value").alias("value"))
    return cells.toPandas().sort_values("cell")["value"].to_numpy()


def fit_whitening(vectors: DataFrame, components: int) -> Whitening | None:
    """Fit on all ``vectors`` (x, as of ``as_integers``); None if there are none.

    Only sums, as many as the covariance matrix has cells, reach the driver. Components without variance are left out.
    """
    size = vectors.agg(F.max(F.octet_length("x"))).first()[0]
    if not size:
        return None
    width = size // 8
    *sums, n = _total(vectors, width, lambda x: np.append(x.sum(0), len(x)), "long").tolist()
    start = Whitening(n, np.array(sums), np.zeros((width, 0)), np.zeros(0))

    def products(x: np.ndarray) -> np.ndarray:
        centred = start.centred(x)
        return (centred.T @ centred).ravel()

    covariance = _total(vectors, width, products, "double").reshape(width, width) / n
    values, directions = leading_eigenvectors((covariance + covariance.T) / 2, components)
    trace = np.trace(covariance)
    real = values > LEAST_SHARE * trace
    return start._replace(projection=directions[:, real] / np.sqrt(values[real]), explained=values[real] / (trace or 1.0))


def identity_error(vectors: DataFrame, model: Whitening) -> float:
    """Largest entry of the whitened vectors' covariance minus the identity, measured over all of them."""
    size = model.projection.shape[1]
    if not size:
        return 0.0

    def moments(x: np.ndarray) -> np.ndarray:
        white = model.apply(x)
        return np.concatenate([white.sum(0), (white.T @ white).ravel()])

    total = _total(vectors, len(model.sums), moments, "double") / model.n
    return float(np.abs(total[size:].reshape(size, size) - np.outer(total[:size], total[:size]) - np.eye(size)).max())


def whiten(vectors: DataFrame, components: int = 8, scale: int = 1024, column: str = "embedding") -> DataFrame:
    """vec_id, component (from 1), n, deviation, whitened, explained and identity_error, by row and component.

    Entries count as the integers floor(scale * entry), so sums and ``deviation`` (the squares of n * x - sum, summed over
    all dimensions) are exact; a deviation over 64 bits is NULL. ``explained`` is the component's share of the variance. Rows with a NULL vector
    or a NULL or non-finite entry are left out; shorter vectors count as if filled up with zeros. Components without variance have no rows.
    """
    integers = as_integers(vectors, column, scale)
    schema = f"vec_id {integers.schema['vec_id'].dataType.simpleString()}, component int, n long, deviation long, whitened double, explained double, identity_error double"
    model = fit_whitening(integers, components)
    if model is None:
        return vectors.sparkSession.createDataFrame([], schema)
    error, count = identity_error(integers, model), model.projection.shape[1]
    shared = vectors.sparkSession.sparkContext.broadcast(model)

    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = shared.value
        for batch in batches:
            x = stacked(batch.x, len(known.sums))
            far = ((known.n * (x - known.sums / known.n)) ** 2).sum(1) > 2.0**62
            exact = ((known.n * x - known.sums) ** 2).sum(1)
            yield pd.DataFrame(
                {
                    "vec_id": batch.vec_id.repeat(count),
                    "component": np.tile(np.arange(1, count + 1), len(batch)),
                    "n": known.n,
                    "deviation": pd.Series(exact).astype("Int64").mask(pd.Series(far)).repeat(count).array,
                    "whitened": known.apply(x).ravel(),
                    "explained": np.tile(known.explained, len(batch)),
                    "identity_error": error,
                }
            )

    return integers.mapInPandas(rows, schema)
