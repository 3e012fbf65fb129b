"""Curves of a log that arrives in files, against plain counting, also with a restart between files."""

from pyspark.sql import functions as F

from tests import reference_models as M
from tests import reference_python as P
from tests.compare import assert_same_rows

from mailsift.session import scratch_path
from mailsift.sources.tables import read_table, trigger_share
from mailsift.streaming.metrics_by_file import curve_by_file, deliver_log


def expected(root, upto=None):
    classes = {e["experiment_id"]: len(e["labels"]) for e in P.table(root, "experiments")}
    log = {(r["experiment_id"], r["seq"]): r for r in P.table(root, "vote_log")}
    first = {}
    for r in P.table(root, "vote_log_files"):
        key = r["experiment_id"], r["seq"]
        if key in log and (upto is None or r["file_no"] <= upto):
            first[key] = min(first.get(key, r["file_no"]), r["file_no"])
    out = []
    for run, k in classes.items():
        rows = [log[key] | {"file_no": file_no} for key, file_no in sorted(first.items(), key=lambda i: (i[1], i[0][1])) if key[0] == run]
        curve = M.curve([(M.argmax(r["votes"] or []), r["label_id"]) for r in rows], k)
        out += [(run, n, r["file_no"], r["seq"], *scores, r["label"]) for (n, *scores), r in zip(curve, rows, strict=True)]
    return out


def test_curve_for_any_number_of_files_and_after_a_restart(spark, odd):
    work = scratch_path(spark, "by-file")
    exps = read_table(spark, odd, "experiments")
    deliver_log(spark, odd, f"{work}/log")
    assert_same_rows(curve_by_file(spark, exps, f"{work}/log", f"{work}/four", 4), expected(odd))

    files = spark.read.parquet(f"{work}/log/*")
    for upto, numbers in ((2, [1, 2]), (None, [3, 4, 5, 6])):  # the second run finds the state of the first
        for number in numbers:
            files.where(f"file_no = {number}").coalesce(1).write.parquet(f"{work}/later/{number}")
        assert_same_rows(curve_by_file(spark, exps, f"{work}/later", f"{work}/restarted", 1), expected(odd, upto))


def test_files_of_a_trigger_are_written_together(spark, odd):
    folder = scratch_path(spark, "by-trigger")
    assert deliver_log(spark, odd, folder, 4) == 4
    brought = [set(r["n"]) for r in spark.read.parquet(f"{folder}/*").groupBy(F.input_file_name()).agg(F.collect_set("file_no").alias("n")).collect()]
    assert sorted(map(sorted, brought)) == [[1], [2], [3], [4], [5], [6]]
    folders = [spark.read.parquet(f"{folder}/{first:020d}").select("file_no").distinct().count() for first in (1, 5)]
    assert folders == [4, 2]


def test_many_files_take_few_triggers():
    assert [trigger_share(n, least) for n, least in ((6, 1), (60, 1), (3600, 1), (6, 8))] == [1, 3, 180, 8]
