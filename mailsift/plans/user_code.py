"""Jobs built on user code: a word splitter, per-user running totals and the monthly source."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailsift.operators.udf import RUNNING_OUTPUT, RUNNING_STATE, flat_map as flat_map_rows, running_totals_by_key, stateful_map as keyed_state
from mailsift.session import scratch_path
from mailsift.sources.landing_source import custom_source as monthly_source
from mailsift.sources.mail import landings, readable_bodies
from mailsift.sources.tables import EVENTS, stream_table
from mailsift.streaming.state import TriggerState, run_until_drained

_TRAILING_BREAK = re.compile(r"(\r\n|\n|\r)\Z")
_SEPARATOR = re.compile(r"\r\n|[\r\n\t ]")


def word_splitter(row: dict):
    """User code of the word-count job: positions and words of one body, empty words kept."""
    body = row["body"]
    if not body:
        return []
    return list(enumerate(_SEPARATOR.split(_TRAILING_BREAK.sub("", body))))


def flat_map(spark: SparkSession, root: str) -> DataFrame:
    """Every landed body split into words by user code run over Arrow batches."""
    bodies = readable_bodies(landings(spark, root))
    out = flat_map_rows(bodies, word_splitter, "file_id bigint, pos int, word string", keep=["file_id"])
    return out


def stateful_map(spark: SparkSession, root: str, files_per_trigger: int = 1, work: str | None = None, source: str | None = None) -> DataFrame:
    """Each user's running event count and value total, kept as per-user stream state.

    ``source`` is a folder of ``events`` Parquet files (by default the table itself).
    """
    state = TriggerState(work or scratch_path(spark, "stateful-map"))
    events = stream_table(spark, root, "events", EVENTS, files_per_trigger, source).select("user_id", "ts", "event_id", "value")
    updates = keyed_state(events, ["user_id"], running_totals_by_key, RUNNING_OUTPUT, RUNNING_STATE)

    def process(batch: DataFrame, batch_id: int) -> None:
        state.write(batch, "updates", batch_id)
        state.commit(batch_id, {})

    run_until_drained(
        lambda: updates.writeStream.outputMode("update")
        .foreachBatch(process)
        .option("checkpointLocation", state.table_path("checkpoint"))
        .trigger(processingTime="0 seconds")
        .start()
    )
    all_updates = state.read_all(spark, "updates", RUNNING_OUTPUT)
    latest = all_updates.groupBy("user_id", "ts", "event_id").agg(F.max_by(F.struct("n", "total"), "batch").alias("v"))
    return latest.select("user_id", "ts", "event_id", F.col("v.n").alias("n"), F.col("v.total").alias("total"))


def custom_source(spark: SparkSession, root: str) -> DataFrame:
    """Landings of the year through the user-written monthly source (12 partitions)."""
    return monthly_source(spark, root)
