"""Exact search against all pairs of small tables."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from mailsift.llm import pivot_search


def plain(vectors, k, scale=64):
    """All scores of every fifth row, sorted."""
    whole = {i: [int(np.floor(scale * x)) for x in v] for i, v in vectors if v is not None and None not in v and np.isfinite(v).all()}
    out = set()
    for q in (i for i in whole if i % 5 == 0):
        scores = sorted((-sum(a * b for a, b in zip(whole[q], x, strict=False)), i) for i, x in whole.items() if i != q)
        out |= {(q, rank, i, -s) for rank, (s, i) in enumerate(scores[:k], 1)}
    return out


@pytest.mark.parametrize("large", [1.0, 1e6])
def test_hits_are_those_of_all_pairs(spark, monkeypatch, large):
    monkeypatch.setattr(pivot_search, "BLOCK_QUERIES", 150)
    monkeypatch.setattr(pivot_search, "RING", 16)
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(9, 6)) * 3
    rows = [(i, (centres[i % 9] + rng.normal(size=6) * 0.2 * (i % 4)).tolist()) for i in range(1200)]
    rows = [(i, [large * x for x in v]) for i, v in rows]
    rows += [(2000 + i, rows[0][1]) for i in range(300)]  # a third of all queries
    rows += [(3000, None), (3005, [1.0, None, 0.0, 0.0, 0.0, 0.0]), (3010, [float("nan")] * 6), (3015, [float("inf")] * 6), (3020, [0.0] * 6), (3025, [1.0, -1.0])]
    table = spark.createDataFrame([(*r, 0, 0) for r in rows], "vec_id long, embedding array<double>, pivot int, score int").repartition(5)
    found = pivot_search.top_k(table, F.col("vec_id") % 5 == 0, k=7)
    assert found.columns == ["query_id", "rank", "vec_id", "score"]
    got = [tuple(r) for r in found.collect()]
    assert len(got) == len(set(got)) and set(got) == plain(rows, 7)


def test_few_rows_and_empty_tables(spark):
    table = spark.createDataFrame([(0, [1.0, 0.5]), (1, [0.5, 0.5]), (2, None)], "vec_id long, embedding array<float>")
    assert [tuple(r) for r in pivot_search.top_k(table, F.col("vec_id") == 0).collect()] == [(0, 1, 1, 64 * 32 + 32 * 32)]
    assert pivot_search.top_k(table, F.col("vec_id") > 5).count() == 0
    assert pivot_search.top_k(table.limit(0), F.lit(True)).count() == 0


def test_far_annuli_are_left_out(spark, monkeypatch):
    """Vectors of one kind lie far from queries of another; most of them are never compared."""
    rng = np.random.default_rng(5)
    x = (rng.normal(size=(3000, 8)) + 40 * np.eye(8)[np.arange(3000) % 8]) * 64
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x / 64)], "vec_id long, embedding array<double>")
    integers = pivot_search.as_integers(table, "embedding", 64)
    space = pivot_search._space(integers)
    index = pivot_search.build_index(integers, space)
    query = np.floor(x[:1]).astype(np.int64)
    floors = np.sort(np.floor(x).astype(np.int64) @ query[0])[-20:-19]
    hits = pivot_search._search(index, query, floors, 20, space, home_only=False)
    assert {r.vec_id % 8 for r in hits.collect()} == {0}
