"""Exact search for the vectors with the highest inner products, on an index of distances to pivots.

All vectors get one more coordinate that brings them to the same length; queries get 0 there. The highest inner
products are then the smallest distances. A vector is kept under its nearest pivot, in order of its distance to it, so equally
long stretches of the index are annuli around pivots. By the triangle inequality a vector is no nearer to a query than their
distances to the pivot differ. A query expands the annuli in the order of that bound, and stops where it exceeds the
distance of the worst hit that still counts.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mailsift.llm.vectors import as_integers, stacked
from mailsift.session import cut_lineage, scratch_path

#: Pivots: those rows' vectors whose hashes are the smallest.
PIVOTS = 64
#: Queries that are searched for at once and sent to all tasks, with 8 bytes for each entry.
BLOCK_QUERIES = 16_384
#: Rows of an annulus at most, and queries that a task compares with it at once.
RING, TILE = 512, 2048


class Space(NamedTuple):
    """Width of the vectors, the length that all are brought to, and the pivots with their added coordinate."""

    width: int
    length: float
    pivots: np.ndarray

    def lifted(self, x: np.ndarray) -> np.ndarray:
        rest = np.maximum(self.length**2 - (x.astype(float) ** 2).sum(1), 0)
        return np.column_stack([x.astype(float), np.sqrt(rest)])

    def to_pivots(self, points: np.ndarray) -> np.ndarray:
        square = (points**2).sum(1)[:, None] + (self.pivots**2).sum(1)[None, :] - 2 * points @ self.pivots.T
        return np.sqrt(np.maximum(square, 0))


def _space(vectors: DataFrame) -> Space | None:
    """Measured over all vectors; None if there are none."""

    @F.pandas_udf("double")
    def square(x: pd.Series) -> pd.Series:
        return pd.Series([float((np.frombuffer(v, "<i8").astype(float) ** 2).sum()) for v in x])

    longest, size = vectors.agg(F.max(square("x")), F.max(F.octet_length("x"))).first()
    if size is None:
        return None
    sample = vectors.select("x").orderBy(F.xxhash64("x")).limit(8 * PIVOTS).collect()
    space = Space(size // 8, math.sqrt(longest), np.zeros((0, size // 8 + 1)))
    distinct = pd.Series(list(dict.fromkeys(bytes(r.x) for r in sample))[:PIVOTS])
    return space._replace(pivots=space.lifted(stacked(distinct, space.width)))


def build_index(vectors: DataFrame, space: Space) -> DataFrame:
    """``vectors`` (vec_id, x) with pivot and distance, written in that order. Ranges are cut within a pivot, too, so none grows hot."""

    def assign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            distances = space.to_pivots(space.lifted(stacked(batch.x, space.width)))
            yield batch.assign(pivot=distances.argmin(1), distance=distances.min(1))

    folder = scratch_path(vectors.sparkSession, "pivots")
    order = ["pivot", "distance", "vec_id"]
    keyed = vectors.mapInPandas(assign, "vec_id long, x binary, pivot int, distance double")
    keyed.repartitionByRange(*order).sortWithinPartitions(*order).write.parquet(folder)
    return vectors.sparkSession.read.parquet(folder)


class _Hits:
    """The best ``k`` hits of each query so far; equal scores by smaller id."""

    def __init__(self, k: int, floors: np.ndarray):
        self.k, self.floors, self.waiting, self.size = k, floors, [], 0

    def add(self, query: np.ndarray, vec_id: np.ndarray, score: np.ndarray) -> None:
        self.waiting.append((query, vec_id, score.astype(np.int64)))
        self.size += len(query)
        if self.size > 4 * self.k * len(self.floors):
            self.best()

    def best(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        query, vec_id, score = (np.concatenate(parts) for parts in zip(*self.waiting, strict=True)) if self.waiting else (np.zeros(0, np.int64),) * 3
        order = np.lexsort((vec_id, -score, query))
        query = query[order]
        place = np.arange(len(query)) - np.searchsorted(query, query)
        kept, last = order[place < self.k], order[place == self.k - 1]
        self.floors[query[place == self.k - 1]] = np.maximum(self.floors[query[place == self.k - 1]], score[last])
        self.waiting, self.size = [(query[place < self.k], vec_id[kept], score[kept])], 0
        return self.waiting[0]


def _few_of_equal(ids: np.ndarray, x: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` smallest ids of each vector; no query can have more hits among equal ones."""
    _, group = np.unique(np.ascontiguousarray(x).view(f"V{8 * x.shape[1]}").ravel(), return_inverse=True)
    order = np.lexsort((ids, group))
    place = np.arange(len(ids)) - np.searchsorted(group[order], group[order])
    return np.sort(order[place < k])


def _search(index: DataFrame, queries: np.ndarray, floors: np.ndarray, k: int, space: Space, home_only: bool) -> DataFrame:
    """(query, vec_id, score): each task's best ``k`` hits of every query that score at least its floor.

    With ``home_only`` a query looks only under the pivot that is nearest to it.
    """
    spark = index.sparkSession
    exact = space.length * math.sqrt((queries.astype(float) ** 2).sum(1).max()) * RING < 2**52  # else integers are multiplied as such
    shared = spark.sparkContext.broadcast((queries, floors))

    def expand(hits: _Hits, first: int, tile: np.ndarray, to_pivot: np.ndarray, rings: list[tuple]) -> None:
        """Compare a tile of queries, the first of which is number ``first``, with annuli (pivot, nearest, farthest, ids, x)."""
        square = (tile.astype(float) ** 2).sum(1)
        pivot, near, far = (np.array([ring[i] for ring in rings]) for i in range(3))
        own = to_pivot[:, pivot]
        bound = np.maximum(np.maximum(own - far, near - own), 0)
        if home_only:
            bound[pivot[None, :] != to_pivot.argmin(1)[:, None]] = np.inf
        order = bound.argsort(1, kind="stable")
        for step in range(len(rings)):
            floor = hits.floors[first : first + len(tile)]
            reach = np.sqrt(np.maximum(square + space.length**2 - 2 * floor.astype(float), 0)) + 1e-6 * space.length
            due = order[:, step]
            open_ = bound[np.arange(len(tile)), due] <= np.where(floor == NO_FLOOR, np.finfo(float).max, reach)
            if not open_.any():
                return  # all further annuli have larger bounds
            for number in np.unique(due[open_]):
                _, _, _, ids, x = rings[number]
                asking = np.flatnonzero(open_ & (due == number))
                score = tile[asking].astype(float) @ x.astype(float).T if exact else tile[asking] @ x.T
                good = score >= floor[asking][:, None]
                if good.sum() > 2 * k * len(asking) and len(ids) > k:
                    ranked = score * len(ids) - np.arange(len(ids))  # of equal scores the smaller id, as ids ascend
                    column = np.argpartition(-ranked, k - 1, axis=1)[:, :k]
                    row = np.repeat(np.arange(len(asking)), k)
                    column = column.ravel()
                    row, column = row[good[row, column]], column[good[row, column]]
                else:
                    row, column = np.nonzero(good)
                hits.add(first + asking[row], ids[column], score[row, column])

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        asked, least = shared.value
        hits = _Hits(k, least.copy())
        to_pivot = space.to_pivots(np.column_stack([asked.astype(float), np.zeros(len(asked))]))
        for batch in batches:
            if not len(batch):
                continue
            ids, x = batch.vec_id.to_numpy(), stacked(batch.x, space.width)
            few = _few_of_equal(ids, x, k)
            ids, x, pivot, distance = ids[few], x[few], batch["pivot"].to_numpy()[few], batch["distance"].to_numpy()[few]
            rings = []
            for part in np.split(np.arange(len(ids)), np.flatnonzero(np.diff(pivot)) + 1):
                for ring in np.split(part, range(RING, len(part), RING)):
                    by_id = ring[ids[ring].argsort()]
                    rings.append((pivot[ring[0]], distance[ring[0]], distance[ring[-1]], ids[by_id], x[by_id]))
            for first in range(0, len(asked), TILE):
                expand(hits, first, asked[first : first + TILE], to_pivot[first : first + TILE], rings)
        query, vec_id, score = hits.best()
        yield pd.DataFrame({"query": query, "vec_id": vec_id, "score": score})

    return index.select("vec_id", "x", "pivot", "distance").mapInPandas(search, "query long, vec_id long, score long")


NO_FLOOR = np.iinfo(np.int64).min


def top_k(vectors: DataFrame, is_query: Column, k: int = 20, scale: int = 64, column: str = "embedding") -> DataFrame:
    """query_id, rank (from 1), vec_id and score: the ``k`` highest inner products of each query with the other rows.

    Entries count as floor(scale * entry), so scores are exact integers; they must fit 64 bits. Equal scores go to the smaller vec_id. Rows of
    ``vectors`` (vec_id, ``column``) with a NULL vector or a NULL or non-finite entry take no part; shorter vectors
    count as if filled up with zeros. A query never finds rows with its own id. Repeated vectors are searched for once.
    """
    spark = vectors.sparkSession
    integers = as_integers(vectors.where("vec_id is not null"), column, scale)
    space = _space(integers)
    schema = "query_id long, rank int, vec_id long, score long"
    if space is None:
        return spark.createDataFrame([], schema)
    index = build_index(integers, space)
    queries = index.where(is_query)
    asked = cut_lineage(queries.groupBy("x").agg(F.min("vec_id").alias("asked")))
    blocks = -(-asked.count() // BLOCK_QUERIES)
    folder = scratch_path(spark, "hits")
    best = Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")
    for number in range(blocks):
        rows = asked.where(F.pmod(F.xxhash64("asked"), F.lit(blocks)) == number).toPandas()
        if not len(rows):
            continue
        matrix, floors = stacked(rows.x.map(bytes), space.width), np.full(len(rows), NO_FLOOR)
        # One hit more than asked for, as a query may find itself.
        near = _search(index, matrix, floors, k + 1, space, home_only=True).withColumn("rank", F.row_number().over(best))
        for r in near.where(F.col("rank") == k + 1).select("query", "score").collect():
            floors[r.query] = r.score
        found = _search(index, matrix, floors, k + 1, space, home_only=False).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k + 1)
        hits = found.groupBy("query").agg(F.array_sort(F.collect_list(F.struct("rank", "vec_id", "score"))).alias("hits"))
        names = spark.createDataFrame(pd.DataFrame({"query": np.arange(len(rows)), "asked": rows.asked}))
        hits.join(names, "query").select("asked", "hits").write.mode("append").parquet(folder)
    if not blocks:
        return spark.createDataFrame([], schema)
    known = asked.join(spark.read.parquet(folder), "asked").select("x", "hits")
    own = queries.select(F.col("vec_id").alias("query_id"), "x").join(known, "x")
    others = F.slice(F.filter("hits", lambda hit: hit["vec_id"] != F.col("query_id")), 1, k)
    each = own.select("query_id", F.posexplode(others).alias("at", "hit"))
    return each.select("query_id", (F.col("at") + 1).alias("rank"), "hit.vec_id", "hit.score")
