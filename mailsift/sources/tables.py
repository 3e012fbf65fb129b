"""Declared schemas of the archive tables and their loaders.

Every table is one Parquet dataset ``<root>/<name>.parquet``. Reading with a
declared schema keeps scans stable and lets Spark prune columns and push filters
into the Parquet reader.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

MAIL_FILES = T.StructType(
    [
        T.StructField("file_id", T.LongType()),
        T.StructField("path", T.StringType()),
        T.StructField("modified_at", T.TimestampType()),
        T.StructField("landed_at", T.TimestampType()),
        T.StructField("length", T.LongType()),
        T.StructField("content", T.BinaryType()),
    ]
)

MAILBOXES = T.StructType(
    [
        T.StructField("mailbox", T.StringType()),
        T.StructField("position", T.IntegerType()),
        T.StructField("owner", T.StringType()),
    ]
)

STOP_WORDS = T.StructType(
    [
        T.StructField("list_name", T.StringType()),
        T.StructField("word", T.StringType()),
    ]
)

EXPERIMENTS = T.StructType(
    [
        T.StructField("experiment_id", T.LongType()),
        T.StructField("run_name", T.StringType()),
        T.StructField("labels", T.ArrayType(T.StringType())),
        T.StructField("warmup_per_label", T.IntegerType()),
        T.StructField("words_to_keep", T.IntegerType()),
        T.StructField("learner", T.StringType()),
        T.StructField("online", T.BooleanType()),
        T.StructField("ensemble_size", T.IntegerType()),
        T.StructField("batch_size", T.IntegerType()),
        T.StructField("seed", T.LongType()),
    ]
)

VOTE_LOG = T.StructType(
    [
        T.StructField("experiment_id", T.LongType()),
        T.StructField("seq", T.LongType()),
        T.StructField("path", T.StringType()),
        T.StructField("label", T.StringType()),
        T.StructField("label_id", T.IntegerType()),
        T.StructField("votes", T.ArrayType(T.DoubleType())),
    ]
)

MEMBER_VOTES = T.StructType(
    [
        T.StructField("experiment_id", T.LongType()),
        T.StructField("seq", T.LongType()),
        T.StructField("member_id", T.IntegerType()),
        T.StructField("votes", T.ArrayType(T.DoubleType())),
    ]
)

ENSEMBLE_MEMBERS = T.StructType(
    [
        T.StructField("experiment_id", T.LongType()),
        T.StructField("member_id", T.IntegerType()),
        T.StructField("born", T.LongType()),
        T.StructField("sc", T.DoubleType()),
        T.StructField("sw", T.DoubleType()),
    ]
)

DOCUMENTS = T.StructType(
    [
        T.StructField("doc_id", T.LongType()),
        T.StructField("text", T.StringType()),
        T.StructField("lang", T.StringType()),
        T.StructField("source", T.StringType()),
        T.StructField("n_chars", T.LongType()),
    ]
)

LABELS = T.StructType(
    [
        T.StructField("doc_id", T.LongType()),
        T.StructField("quality", T.IntegerType()),
        T.StructField("toxic", T.IntegerType()),
    ]
)

EVENTS = T.StructType(
    [
        T.StructField("event_id", T.LongType()),
        T.StructField("ts", T.TimestampNTZType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("value", T.DoubleType()),
        T.StructField("props", T.StringType()),
    ]
)

VOTE_LOG_FILES = T.StructType([T.StructField("file_no", T.LongType()), T.StructField("experiment_id", T.LongType()), T.StructField("seq", T.LongType())])

SCHEMAS = {
    "mail_files": MAIL_FILES,
    "mailboxes": MAILBOXES,
    "stop_words": STOP_WORDS,
    "experiments": EXPERIMENTS,
    "vote_log": VOTE_LOG,
    "vote_log_files": VOTE_LOG_FILES,
    "member_votes": MEMBER_VOTES,
    "ensemble_members": ENSEMBLE_MEMBERS,
    "documents": DOCUMENTS,
    "labels": LABELS,
    "events": EVENTS,
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one archive table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


#: Triggers that a stream over a stored table takes about at most, unless it is told how many files to take at a time.
MAX_TRIGGERS = 20


def stream_path(root: str, name: str) -> str:
    """A table's path for the file stream. Its last letter is a pattern, as the stream then takes one file as well as a folder of parts."""
    return f"{table_path(root, name)[:-1]}[t]"


def trigger_share(files: int, least: int) -> int:
    """Files for each trigger: ``least``, or more where there would be over ``MAX_TRIGGERS`` triggers, as each costs seconds however little it reads."""
    return max(least, math.ceil(files / MAX_TRIGGERS))


def stream_table(
    spark: SparkSession, root: str, name: str, schema: T.StructType, files_per_trigger: int | None, source: str | None = None, least: int = 1
) -> DataFrame:
    """A table as a stream of its files, oldest first; ``source`` reads another folder of such files.

    Without ``files_per_trigger``, triggers take ``least`` files, or more where there are many.
    """
    path = source or stream_path(root, name)
    if files_per_trigger is None:
        files_per_trigger = trigger_share(len(spark.read.schema(schema).parquet(path).inputFiles()), least)
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_trigger).parquet(path)
