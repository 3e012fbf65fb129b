"""A partitioned Python data source of mail landings, month by month.

``spark.read.format("mail_landings").load(root)`` yields the rows of
``<root>/mail_files.parquet`` with one input partition per UTC calendar month of
``landed_at`` in a year (12 partitions). Each partition reads its month with a
row filter pushed into the Parquet reader, on an executor, and hands Arrow
batches to Spark. The same source works as a stream: each micro-batch admits the
next months in order (``monthsPerTrigger``, default 1), so landings arrive in
time order and a restart resumes from the checkpointed month.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator

from pyspark.sql.datasource import DataSource, DataSourceReader, DataSourceStreamReader, InputPartition
from pyspark.sql.types import StructType

SCHEMA = "file_id bigint, path string, landed_at timestamp, length bigint, content binary"
COLUMNS = ["file_id", "path", "landed_at", "length", "content"]


class MonthPartition(InputPartition):
    def __init__(self, year: int, month: int):
        super().__init__((year, month))
        self.year = year
        self.month = month


def _month_bounds(year: int, month: int) -> tuple[dt.datetime, dt.datetime]:
    start = dt.datetime(year, month, 1, tzinfo=dt.timezone.utc)
    end = dt.datetime(year + (month == 12), month % 12 + 1, 1, tzinfo=dt.timezone.utc)
    return start, end


def _read_month(root: str, part: MonthPartition) -> Iterator:
    import pyarrow.dataset as ds

    start, end = _month_bounds(part.year, part.month)
    dataset = ds.dataset(f"{root.rstrip('/')}/mail_files.parquet", format="parquet")
    flt = (ds.field("landed_at") >= start) & (ds.field("landed_at") < end)
    yield from dataset.to_batches(columns=COLUMNS, filter=flt)


class _BatchReader(DataSourceReader):
    def __init__(self, root: str, year: int):
        self.root = root
        self.year = year

    def partitions(self):
        return [MonthPartition(self.year, m) for m in range(1, 13)]

    def read(self, partition: MonthPartition):
        yield from _read_month(self.root, partition)


class _StreamReader(DataSourceStreamReader):
    def __init__(self, root: str, year: int, months_per_trigger: int):
        self.root = root
        self.year = year
        self.step = max(1, months_per_trigger)
        self.admitted = 0

    def initialOffset(self) -> dict:
        return {"month": 0}

    def latestOffset(self) -> dict:
        self.admitted = min(12, self.admitted + self.step)
        return {"month": self.admitted}

    def partitions(self, start: dict, end: dict):
        self.admitted = max(self.admitted, start["month"], end["month"])
        return [MonthPartition(self.year, m + 1) for m in range(start["month"], end["month"])]

    def read(self, partition: MonthPartition):
        yield from _read_month(self.root, partition)

    def commit(self, end: dict) -> None:
        self.admitted = max(self.admitted, end["month"])


class MailLandings(DataSource):
    """Options: ``path`` (the folder holding ``mail_files.parquet``), ``year`` (default
    2025) and, for streams, ``monthsPerTrigger``."""

    @classmethod
    def name(cls) -> str:
        return "mail_landings"

    def schema(self) -> str:
        return SCHEMA

    def _root(self) -> str:
        return self.options["path"]

    def reader(self, schema: StructType) -> DataSourceReader:
        return _BatchReader(self._root(), int(self.options.get("year", 2025)))

    def streamReader(self, schema: StructType) -> DataSourceStreamReader:
        return _StreamReader(self._root(), int(self.options.get("year", 2025)), int(self.options.get("monthsPerTrigger", 1)))


def register(spark) -> None:
    spark.dataSource.register(MailLandings)


def mail_landings(spark, root: str, year: int = 2025):
    """The landings as a table read through the monthly source."""
    register(spark)
    return spark.read.format("mail_landings").option("year", year).load(root)


def mail_landings_stream(spark, root: str, months_per_trigger: int = 1, year: int = 2025):
    """The landings as a stream, admitting ``months_per_trigger`` months per micro-batch."""
    register(spark)
    return (
        spark.readStream.format("mail_landings")
        .option("year", year)
        .option("monthsPerTrigger", months_per_trigger)
        .load(root)
    )


def custom_source(spark, root: str):
    """The landings of the year read through the user-written monthly source."""
    return mail_landings(spark, root)
