"""Running sums give the same answers whatever the bucket width (many small buckets here)."""

import pytest
from pyspark.sql import functions as F
from mailsift.operators.ordering import running_sums, seq_bucket
from mailsift.plans import classify, mail
from tests import reference_models as M
from tests.compare import assert_same_rows


@pytest.mark.parametrize("width", [1, 7, 64])
def test_running_sums_with_null_keys(spark, width):
    # Made-up rows: a NULL key, gaps in the order and repeated keys.
    data = [(None, 3, 1.0), (None, 1, 2.0), ("a", 5, 1.0), ("a", 9, 4.0), ("a", 2, 0.5), ("b", 4, 1.0), (None, 20, 3.0)]
    df = spark.createDataFrame(data, "k string, s long, v double")
    out = running_sums(df, ["k"], ["s"], seq_bucket("s", width), {"tot": F.col("v")}, inclusive=False)
    exp = []
    for k, s, v in data:
        exp.append((k, s, v, sum(v2 for k2, s2, v2 in data if k2 == k and s2 < s)))
    assert_same_rows(out.select("k", "s", "v", "tot"), exp)


def test_bayes_curve_in_many_buckets(spark, odd):
    rows, labels = M.mail_rows(odd)
    vocab = M.fit_vocab(rows, 15 * len(labels), 200)
    vecs = M.vectors(rows, vocab)
    nb = M.Multinomial(len(labels), len(vocab))
    preds = []
    for r, x in zip(rows, vecs):
        preds.append((M.argmax(nb.votes(x)), r["label_id"]))
        nb.learn(x, r["label_id"])
    exp = [c + (r["label"],) for c, r in zip(M.curve(preds, len(labels)), rows)]
    f = mail.mail_features(spark, odd)
    assert_same_rows(classify.prequential_curve(f, width=37), exp)


def test_quantile_buckets_split_a_burst(spark):
    from mailsift.operators.ordering import running_rank, with_quantile_buckets

    # Made-up order values: a third of the rows crowd into one tiny range.
    vals = [float(i) for i in range(200)] + [1000.0 + i * 1e-6 for i in range(100)]
    df = spark.createDataFrame([(v,) for v in vals], "t double")
    d, many = with_quantile_buckets(df, F.col("t"), "b", rows_per_bucket=30)
    assert many
    sizes = [r["count"] for r in d.groupBy("b").count().collect()]
    assert max(sizes) <= 60
    ranked = running_rank(d, [], ["t"], F.col("b"), "r")
    assert sorted((r["t"], r["r"]) for r in ranked.collect()) == [(v, i) for i, v in enumerate(sorted(vals))]


def test_sources_that_landed_at_once_are_merged_in_even_buckets(spark):
    from mailsift.operators.ordering import merge_sources, with_range_buckets

    # Made-up bulk import: all files but one have the same landing time.
    files = [(f"{'ab'[i % 3 == 0]}/{i}", 5 if i else 9, (i * 37) % 300) for i in range(300)]
    df = spark.createDataFrame(files, "path string, landed_at long, file_id long")
    bucketed, many = with_range_buckets(df, ["landed_at", "file_id"], "b", rows_per_bucket=30)
    sizes = [r["count"] for r in bucketed.groupBy("b").count().collect()]
    assert many and len(sizes) >= 9 and max(sizes) <= 60
    expected = []
    for label_id, label in enumerate("ab"):
        of_label = sorted((landed, file_id, path) for path, landed, file_id in files if path.startswith(label))
        expected += [(path, 2 * rank + label_id) for rank, (_, _, path) in enumerate(of_label)]
    assert_same_rows(merge_sources(df, ["a", "b"], rows_per_bucket=30).select("path", "seq"), expected)
