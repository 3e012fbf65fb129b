"""SimHash fingerprints and components against plain Python."""

import random

import xxhash
from pyspark.sql import functions as F

from mailsift.llm import simhash
from mailsift.llm.components import connected_components

SCHEMA = "doc_id long, text string, row string"


def brute_fingerprint(text):
    words, word = [], ""
    for c in (text or "") + " ":
        if c in " \t\n\x0b\x0c\r":
            words += [word] * bool(word)
            word = ""
        else:
            word += c.lower() if "A" <= c <= "Z" else c
    shingles = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def brute_components(prints):
    """Index of the first member for every item, by flood fill over all pairs."""
    root = [None] * len(prints)
    for i in range(len(prints)):
        if root[i] is None:
            todo, root[i] = [i], i
            while todo:
                x = todo.pop()
                for y in range(len(prints)):
                    if root[y] is None and (prints[x] ^ prints[y]).bit_count() <= 4:
                        root[y] = i
                        todo.append(y)
    return root


def rows():
    rng = random.Random(5)
    base = [" ".join(rng.choice(["Éa", "bo", "CU", "da", "x y", "İz"]) + str(rng.randrange(99)) for _ in range(300)) for _ in range(12)]
    texts = [None, "", " \t", "one", "One two", "a b c d", "word " * 5000, *base, *base[:3]]
    for text in base[:6]:  # near copies: a word or two changed
        for _ in range(6):
            words = text.split(" ")
            words[rng.randrange(300)] = "changed"
            texts.append("\n".join(words))
    return [(i * 3, text, "x") for i, text in enumerate(texts)]


def test_components_match_all_pairs(spark):
    data = rows() + [(9, "One two", "x"), (9, "One two", "x"), (None, "a b c d", "x"), (None, "only without an id", "x")]
    got = simhash.near_duplicates(spark.createDataFrame(data, SCHEMA)).collect()
    prints = [brute_fingerprint(t) for _, t, _ in data]
    root = brute_components(prints)
    least = {r: min((d for (d, _, _), x in zip(data, root, strict=True) if x == r and d is not None), default=None) for r in root}
    key = lambda r: tuple((x is None, x) for x in r)
    expected = sorted(((d, p - (1 << 64) * (p >> 63), least[r]) for (d, _, _), p, r in zip(data, prints, root, strict=True)), key=key)
    assert sorted(((r.doc_id, r.fingerprint, r.component_id) for r in got), key=key) == expected


def test_crowded_buckets_link_the_same_components(spark):
    rng = random.Random(3)
    centre = rng.getrandbits(63)
    values = list({centre ^ sum(1 << b for b in rng.sample(range(63), rng.randrange(7))) for _ in range(150)})
    distinct = spark.createDataFrame([(v,) for v in values], "fingerprint long")
    expected = brute_components(values)
    for crowded in (5, 10**6):
        found = {r.node: r.root for r in connected_components(simhash.close_fingerprints(distinct, crowded=crowded)).collect()}
        groups = [found.get(v, v) for v in values]
        assert len(set(zip(groups, expected, strict=True))) == len(set(groups)) == len(set(expected))


def test_one_row_of_each_component_stays(spark):
    docs = spark.createDataFrame(rows() + [(0, None, "x"), (None, "only without an id", "x")], SCHEMA)
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    ids = [r.component_id for r in simhash.near_duplicates(docs).select("component_id").distinct().collect()]
    assert sorted(map(str, ids)) == sorted(str(r.doc_id) for r in kept.collect())


def test_empty_table(spark):
    docs = spark.createDataFrame([], SCHEMA)
    assert simhash.near_duplicates(docs).count() == 0
    assert simhash.drop_near_duplicates(docs).count() == 0


def test_components_of_a_long_path_and_a_star(spark):
    path = spark.range(60).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    star = spark.range(101, 160).select(F.lit(100).cast("long").alias("a"), F.col("id").alias("b"))
    found = {r.node: r.root for r in connected_components(path.union(star)).collect()}
    assert found == {i: 0 for i in range(1, 61)} | {i: 100 for i in range(101, 160)}
