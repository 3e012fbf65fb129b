"""Source targets against repeated sharing, and the samples drawn for them."""

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from mailsift.llm import mixing


def shared(sizes):
    """Targets by rounds: what a full source can't take is shared again by the others."""
    names = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = dict(zip(names, [5, 2, 1] * len(names), strict=False))
    left, full = 1.5 * sum(sizes.values()), {}
    while True:
        rate = left / (sum(w for s, w in weight.items() if s not in full) or 1)
        over = [s for s in names if s not in full and rate * weight[s] > 2 * sizes[s] + 1e-9]
        if not over:
            return {s: full.get(s, rate * weight[s]) for s in names}
        for s in over:
            full[s] = 2.0 * sizes[s]
            left -= full[s]


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(4)
    sources = ["hot"] * 8 + ["b", "Z", "é", None, "tiny"]
    rows = [(i, " w\n" * int(rng.paretovariate(1.1) * 5), rng.choice(sources), "x", 1) for i in range(4000)]
    rows += [(9000, None, "empty", "x", 1), (9001, "", "b", "x", 1), (None, "a b", "b", "x", 1), rows[0], rows[0]]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, size string, copies int").cache()


def test_targets_and_taken_words(docs):
    rows = mixing.draw(docs).collect()
    assert len(rows) == docs.count()
    sizes, taken, most = defaultdict(int), defaultdict(int), defaultdict(int)
    for r in rows:
        assert r.size == len((r.row.text or "").split())
        assert 0 <= r.copies <= 2
        sizes[r.row.source] += r.size
        taken[r.row.source] += r.size * r.copies
        most[r.row.source] = max(most[r.row.source], r.size)
    expected = shared(sizes)
    for r in rows:
        assert r.source_size == sizes[r.row.source]
        assert r.target == pytest.approx(expected[r.row.source])
    assert all(abs(taken[s] - expected[s]) <= most[s] / 2 + 1e-6 for s in sizes)


def test_reruns_agree_on_other_partitions(docs):
    frames = [mixing.mix(d).groupBy("doc_id", "source").count() for d in (docs, docs.repartition(13, "text"))]
    assert frames[0].exceptAll(frames[1]).count() == frames[1].exceptAll(frames[0]).count() == 0


def test_mix_keeps_columns_and_empty_tables(docs):
    assert mixing.mix(docs).columns == docs.columns
    assert mixing.mix(docs.limit(0)).count() == 0
    assert mixing.draw(docs.where(F.col("text").isNull())).select("target", "copies").collect() == [(0.0, 0)]


def plain_pareto(rows, total):
    """Copies of each (id, words, merit in 16ths, chance) for a target of ``total`` words: dues by bisection, then one sorted pass."""
    low, high = 0.0, 2.0
    for _ in range(100):
        rate = (low + high) / 2
        low, high = (rate, high) if sum(n * min(2, rate * merit) for _, n, merit, _ in rows) < total else (low, rate)
    due = {i: min(2.0, low * merit) for i, _, merit, _ in rows}
    copies = {i: int(d) for i, d in due.items()}
    left, reached = total - sum(n * copies[i] for i, n, _, _ in rows), 0
    odds = lambda p: p / (1 - p)
    for i, n, _, chance in sorted((r for r in rows if due[r[0]] % 1), key=lambda r: odds(r[3]) / odds(due[r[0]] % 1)):
        if reached + n / 2 <= left:
            copies[i] += 1
        reached += n
    return copies


@pytest.mark.parametrize("share", [0.3, 1.1])
def test_sample_is_that_of_a_plain_pareto_sampler(spark, share):
    rng = random.Random(6)
    docs = spark.createDataFrame([(i, "w " * rng.randrange(1, 40), "s", rng.randrange(1, 17)) for i in range(3000)], "doc_id long, text string, source string, merit int")
    rows = docs.select("doc_id", F.length("text") / 2, "merit", mixing.chance(7)).collect()
    drawn = mixing.draw(docs, total_share=share, prefer=lambda row, size: row["merit"] / 16).collect()
    assert {r.row.doc_id: r.copies for r in drawn} == plain_pareto(rows, share * sum(r[1] for r in rows))


def test_of_equal_rows_only_as_many_are_taken_as_needed(spark):
    docs = spark.createDataFrame([(1, "w " * 10, "s", i) for i in range(100)] + [(2, "", "s", 0)] * 300, "doc_id long, text string, source string, n int").repartition(7)
    drawn = mixing.draw(docs).collect()
    assert sum(r.size * r.copies for r in drawn) == 1500 and max(r.copies for r in drawn) <= 2
    assert {r.row.n for r in drawn if r.size} == set(range(100))
