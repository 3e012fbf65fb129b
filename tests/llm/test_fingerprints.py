"""Closed syncmer fingerprints and the order of neighbouring documents."""

import hashlib
import random

from pyspark.sql import functions as F

from mailsift.llm import fingerprints, jobs


def texts():
    rng = random.Random(1)
    word = lambda: rng.choice(["é", "b", "😀"]) + str(rng.randrange(500))
    return [None, "", " \n", "one", "a b c d", "a b c d e", "same " * 30_000, *(" ".join(word() for _ in range(rng.randrange(5, 400))) for _ in range(40))]


def test_next_document_and_edit(spark, tmp_path):
    data = [(i * 7, t, "x") for i, t in enumerate(texts())] + [(7, "again", "x"), (None, "no id", "x")]
    spark.createDataFrame(data, "doc_id long, text string, fingerprint string").repartition(5).write.parquet(f"{tmp_path}/documents.parquet")
    hashed = {r.text: r.h for r in spark.createDataFrame(data, "i long, text string, f string").select("text", F.xxhash64("text").alias("h")).collect()}
    ordered = sorted(data, key=lambda r: (r[0] is None, -(r[0] or 0), -hashed[r[1]]))
    expected = []
    for (doc_id, text, _), (_, following, _) in zip(ordered, ordered[1:] + ordered[:1], strict=True):
        text, following = text or "", following or ""
        half = len(text) // 2
        edited = text[: len(text) - half] + following[:half]
        expected.append((str(doc_id), len(text), hashlib.sha256(edited.encode()).hexdigest()))
    rows = jobs.document_fingerprints(spark, str(tmp_path)).collect()
    assert sorted((str(r.doc_id), r.n_chars, r.edited_sha256) for r in rows) == sorted(expected)
    assert all(0 <= r.near_edited <= 1 and 0 <= r.near_next <= 1 for r in rows)
    long = [r for r in rows if r.n_chars > 400 and r.doc_id != 42]
    assert all(r.near_edited > 0.1 and r.near_next == 0 for r in long)


def test_anchors_depend_on_their_own_words_only(spark):
    rng = random.Random(2)
    passage = " ".join(str(rng.randrange(10**6)) for _ in range(60))
    frame = spark.createDataFrame([(passage,), ("before it " + passage,), (passage + " after it",)], "text string")
    alone, later, earlier = [[(a.position, a.value) for a in r[0]] for r in frame.select(fingerprints.anchors(F.col("text"))).collect()]
    assert 15 < len(alone) < 45
    assert {(p + 2, v) for p, v in alone} <= set(later) and set(alone) <= set(earlier)


def test_empty_and_single(spark):
    one = spark.createDataFrame([(5, "a b c d e f g h")], "doc_id long, text string")
    assert [(r.edited, r.near_next) for r in fingerprints.fingerprint_edits(one).collect()] == [("a b c d a b c d"[:8] + "a b c d"[:7], 1.0)]
    assert fingerprints.fingerprint_edits(one.limit(0)).count() == 0


def test_a_passage_shared_by_long_texts_is_found_at_any_place(spark):
    rng = random.Random(3)
    words = lambda n: [str(rng.randrange(10**9)) for _ in range(n)]
    passage = words(50)
    texts = [" ".join(words(before) + passage + words(4950 - before)) for before in (700, 3100)]
    moved = " ".join(w for at in range(0, 50, 5) for w in passage[45 - at : 50 - at])
    frame = spark.createDataFrame([(*texts, " ".join(passage), moved)], "a string, b string, c string, d string")
    prints = frame.select(*[fingerprints.fingerprint(F.col(c)).alias(c) for c in "abcd"])
    near = prints.select(F.size("a").alias("n"), *[fingerprints.likeness(F.col(x), F.col(y)).alias(x + y) for x, y in ("aa", "ab", "cd")]).first()
    assert near.n > 1500 and near.aa == 1 and 0.001 < near.ab < 0.02
    assert near.cd == 0  # the same runs of words in another order


def test_different_short_texts_are_unlike(spark):
    texts = [" ".join(f"{i}-{n}{c}" for c in "abcdefg"[:n]) for i in range(40) for n in (5, 6, 7)]
    found = spark.createDataFrame([(t,) for t in texts], "text string").select(fingerprints.fingerprint(F.col("text")).alias("f"))
    assert found.where("size(f) = 0").count() == 0
    assert found.distinct().count() == len(texts)
