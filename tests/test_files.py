"""Jobs that write and read files: mail tree round trip, ingest, upsert, CSV curves."""

import pytest
from pyspark.sql import functions as F

from mailsift.plans import documents, runs
from mailsift.sinks.metrics_csv import read_metrics_csv, write_metrics_csv
from mailsift.sources.tree import read_tree, write_tree
from tests import reference_python as P
from tests.compare import assert_same_rows


def test_documents_mail_tree_roundtrip(spark, odd, tmp_path):
    got = documents.documents_mail_tree_roundtrip(spark, odd, str(tmp_path / "tree"))
    exp = [
        (d["doc_id"], f"{d['lang'] or 'unknown'}/{d['source'] or 'unknown'}/{d['doc_id']:012d}.", d["lang"] or "unknown", "\n" + (d["text"] or ""))
        for d in P.table(odd, "documents")
    ]
    assert_same_rows(got, exp)


def test_tree_keeps_odd_names_and_fails_on_missing_folder(spark, tmp_path):
    # Made-up mail files with a space and a non-ASCII letter in the folder name.
    rows = [("bo b/1.", b"A: x\nX-FileName: f\n\nhi"), ("zeëm/sub/2.", b"caf\xe9")]
    df = spark.createDataFrame(rows, "path string, content binary")
    assert write_tree(df, str(tmp_path / "t")) == 2
    got = read_tree(spark, str(tmp_path / "t"), ["bo b", "zeëm"])
    assert_same_rows(got, [("bo b/1.", "bo b", "\nhi"), ("zeëm/sub/2.", "zeëm", "caf�")])
    with pytest.raises(FileNotFoundError):
        read_tree(spark, str(tmp_path / "t"), ["nobody"])


def test_write_metrics_csv_round_trip(spark, odd, tmp_path):
    got = runs.write_metrics_csv(spark, odd, str(tmp_path / "csv"))
    names = {r["experiment_id"]: (r["run_name"], r["learner"]) for r in P.table(odd, "experiments")}
    exp = [names[r["experiment_id"]] + (r["n"], r["accuracy"], r["kappa"], r["precision"], r["recall"], r["f_score"]) for r in runs.learning_curve(spark, odd).collect()]
    assert_same_rows(got, exp)
    header = next((tmp_path / "csv").rglob("*.csv")).read_text().splitlines()[0]
    assert header == "n,Accuracy,kappa,Precision,Recall,F score"


def test_long_run_names_and_long_curves(spark, tmp_path):
    # Made-up run names: brackets and signs that paths escape, and one far too long for a folder.
    names = ["[a b][50%+c/d=é]", "[mailbox_ä]" * 40]
    rows = [(name, "bayes", n, 0.5, 0.0, None, 1.0, None) for name in names for n in range(1, 5001)]
    curve = spark.createDataFrame(rows, "run_name string, learner string, n long, accuracy double, kappa double, precision double, recall double, f_score double")
    out = tmp_path / "run_name=x" / "csv"
    with_several_tasks = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        write_metrics_csv(curve, str(out))
        write_metrics_csv(curve.where(F.col("run_name") == names[0]), str(out))
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", with_several_tasks)
    assert_same_rows(read_metrics_csv(spark, str(out)), rows)
    for folder in {f.parent for f in out.rglob("*.csv")}:
        files = sorted(folder.glob("*.csv"))
        assert len(files) > 1
        assert [int(line.split(",")[0]) for f in files for line in f.read_text().splitlines()[1:]] == list(range(1, 5001))


def made_up_tree(root):
    # Made-up mail tree: nested, underscore and dot names, a space and Latin-1 bytes, an empty file.
    files = {
        "ann/1.": b"A: b\nX-FileName: x\n\nhi",
        "ann/sent/2.": b"X-FileName: y\n\nnested",
        "ann/_sent_mail/3.": b"X-FileName: z\n\nunderscore folder",
        "ann/_4": b"hidden\nfile",
        "ann/.5": b"dot\nfile",
        "bo b/6.": b"X-FileName: w\n\ncaf\xe9",
        "bo b/empty": b"",
    }
    for rel, data in files.items():
        p = root / rel
        p.parent.mkdir(parents=True, exist_ok=True)
        p.write_bytes(data)
    return files


def test_list_tree_sees_hidden_and_empty_files(spark, tmp_path):
    from mailsift.sources.tree import list_tree, read_tree, read_tree_all

    files = made_up_tree(tmp_path / "tree")
    assert_same_rows(list_tree(spark, str(tmp_path / "tree")), [(p, len(b)) for p, b in files.items()])
    all_bodies = [(p, p.split("/")[0], P.strip_headers(P.decode(b))) for p, b in files.items()]
    assert_same_rows(read_tree_all(spark, str(tmp_path / "tree"), ["ann", "bo b"]), all_bodies)
    plain = [r for r in all_bodies if r[0] in ("ann/1.", "ann/sent/2.", "bo b/6.")]
    assert_same_rows(read_tree(spark, str(tmp_path / "tree"), ["ann", "bo b"]), plain)


def test_stream_tree_reads_labelled_files(spark, tmp_path):
    from mailsift.sources.tree import stream_tree

    files = made_up_tree(tmp_path / "tree")
    seen = []
    q = (
        stream_tree(spark, str(tmp_path / "tree"), ["bo b", "ann"], files_per_trigger=1)
        .writeStream.foreachBatch(lambda d, i: seen.extend(tuple(r)[:3] for r in d.collect()))
        .option("checkpointLocation", str(tmp_path / "ck"))
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    exp = [(p, p.split("/")[0], P.strip_headers(P.decode(files[p]))) for p in ("ann/1.", "ann/sent/2.", "bo b/6.")]
    assert sorted(seen) == sorted(exp)
