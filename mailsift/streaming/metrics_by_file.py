"""Learning curves of runs whose prediction log arrives file by file, with late and repeated rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailsift.functions.votes import argmax
from mailsift.operators import metrics
from mailsift.operators.ordering import SINGLE_BUCKET, running_rank, with_range_buckets
from mailsift.plans.runs import distinct_votes
from mailsift.session import scratch_path
from mailsift.sources.tables import read_table, trigger_share
from mailsift.streaming.mail_streams import _counts_from_cells
from mailsift.streaming.state import TriggerState, run_until_drained

LOG_SCHEMA = "file_no bigint, experiment_id bigint, seq bigint, label string, label_id int, votes array<double>"
ROWS_SCHEMA = "experiment_id bigint, seq bigint, file_no bigint, last bigint, label string, label_id int, pred_id int"
CELLS_SCHEMA = "experiment_id bigint, pred_id int, label_id int, n bigint"
CURVE_SCHEMA = (
    "experiment_id bigint, n bigint, file_no bigint, seq bigint, accuracy double, kappa double, precision double, recall double, f_score double, label string"
)


def deliver_log(spark: SparkSession, root: str, folder: str, files_per_trigger: int | None = 1) -> int:
    """Write the prediction log as one file per ``file_no``, so that a file stream reads them in that order.

    The files of a trigger are written side by side, and triggers one after another. Returns how many files a trigger has:
    ``files_per_trigger``, or without it one, or more where there are many files.
    """
    listed = read_table(spark, root, "vote_log_files").select("file_no", "experiment_id", "seq").distinct()
    rows = listed.join(distinct_votes(spark, root), ["experiment_id", "seq"]).selectExpr([c.strip().split(" ")[0] for c in LOG_SCHEMA.split(",")])
    parts = f"{folder}-parts"
    rows.repartitionByRange("file_no").write.parquet(parts)
    written = spark.read.schema(LOG_SCHEMA).parquet(parts)
    numbers = [r["file_no"] for r in written.select("file_no").distinct().orderBy("file_no").collect()]
    size = files_per_trigger or trigger_share(len(numbers), 1)
    for at in range(0, len(numbers), size):
        due = numbers[at : at + size]
        place = F.array_position(F.array(*[F.lit(n).cast("long") for n in due]), F.col("file_no")) - 1
        of_trigger = written.where(F.col("file_no").between(due[0], due[-1]))
        of_trigger.repartitionById(len(due), place.cast("int")).write.parquet(f"{folder}/{due[0]:020d}")
    return size


def curve_by_file(spark: SparkSession, exps: DataFrame, folder: str, work: str, files_per_trigger: int = 1) -> DataFrame:
    """Running metrics of each run over the files of ``deliver_log`` in ``folder``, a row at a time in order of (file_no, seq).

    A row counts in the first file that brings it. The stream's state remembers that file for every row, so a row is new
    in a trigger only if its first file is later than all files of the triggers before. Each trigger goes on from the
    committed counts in ``work``; one that is run again writes the same rows in the same place.

    A trigger's rows are stored before they are used: Spark gives every step over a stream's own rows all shuffle partitions,
    but fits those over a table to its size.
    """
    state = TriggerState(work)
    kmax = max(1, int(exps.agg(F.max(F.size("labels"))).first()[0] or 1))
    sizes = exps.select("experiment_id", F.size("labels").alias("k"))
    log = spark.readStream.schema(LOG_SCHEMA).option("maxFilesPerTrigger", files_per_trigger).parquet(f"{folder}/*")
    first = F.min("file_no").alias("file_no")
    arrived = log.groupBy("experiment_id", "seq").agg(first, F.max("file_no").alias("last"), *[F.first(c).alias(c) for c in ("label", "label_id", "votes")])

    def process(batch: DataFrame, batch_id: int) -> None:
        before = state.last_before(batch_id)
        seen = before[1]["file_no"] if before else None
        state.write(batch.withColumn("pred_id", argmax("votes")).drop("votes"), "rows", batch_id)
        rows = state.read(spark, "rows", batch_id, ROWS_SCHEMA)
        last = rows.agg(F.max("last")).first()[0]
        new = rows if seen is None else rows.where(F.col("file_no") > seen)
        new, many = with_range_buckets(new, ["file_no", "seq"], "part")
        new = new.join(sizes, "experiment_id", "left")
        ranked = running_rank(new, ["experiment_id"], ["file_no", "seq"], F.col("part") if many else None, "place")
        cells = new.groupBy("experiment_id", "pred_id", "label_id").agg(F.count("*").alias("n"))
        start = None
        if before:
            known = state.read(spark, "cells", before[0], CELLS_SCHEMA)
            start = _counts_from_cells(known, kmax)
            cells = cells.unionByName(known).groupBy("experiment_id", "pred_id", "label_id").agg(F.sum("n").alias("n"))
        width = None if many else SINGLE_BUCKET
        curve = metrics.learning_curve(ranked, ["experiment_id"], kmax, order_col="place", extra=("label", "file_no", "seq"), width=width, start=start)
        state.write(curve.select("experiment_id", "n", "file_no", "seq", *metrics.METRIC_COLUMNS, "label"), "curve", batch_id)
        state.write(cells, "cells", batch_id)
        state.commit(batch_id, {"file_no": last if seen is None else max(seen, last or seen)})

    run_until_drained(
        lambda: arrived.writeStream.outputMode("update")
        .foreachBatch(process)
        .option("checkpointLocation", state.table_path("checkpoint"))
        .trigger(processingTime="0 seconds")
        .start()
    )
    return state.read_all(spark, "curve", CURVE_SCHEMA).drop("batch")


def stream_metrics_by_file(spark: SparkSession, root: str, files_per_trigger: int | None = None) -> DataFrame:
    """Each run's learning curve, kept up to date while its prediction log arrives file by file."""
    work = scratch_path(spark, "metrics-by-file")
    size = deliver_log(spark, root, f"{work}/log", files_per_trigger)
    return curve_by_file(spark, read_table(spark, root, "experiments"), f"{work}/log", f"{work}/state", size)
