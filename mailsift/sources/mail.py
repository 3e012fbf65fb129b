"""The landed mail archive as tables: deduplicated landings, current files and bodies.

``mail_files`` holds one row per landing of a file into the tree
``<mailbox>/<folder...>/<name>``. A landing can be delivered more than once
(identical rows), and a path can land again with new content; the tree then
holds the latest landing per path, by ``(landed_at, file_id)``.

Both reductions are aggregations with map-side combining, so repeated rows are
dropped before the shuffle and no window sorts a whole path or mailbox.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailsift.functions.text import decode_utf8, first_segment, has_hidden_segment, is_valid_utf8, split_lines, strip_headers
from mailsift.sources.tables import MAIL_FILES, read_table, stream_table


def landings(spark: SparkSession, root: str) -> DataFrame:
    """All rows of ``mail_files``, read with the declared schema."""
    return read_table(spark, root, "mail_files")


def landing_stream(spark: SparkSession, root: str, files_per_trigger: int | None) -> DataFrame:
    """Landings as they arrive, each ``file_id`` once however late or often it is delivered.

    The stream keeps every ``file_id`` it has seen as state; use the RocksDB state store for large archives.
    """
    return stream_table(spark, root, "mail_files", MAIL_FILES, files_per_trigger, least=8).dropDuplicates(["file_id"])


def distinct_landings(files: DataFrame) -> DataFrame:
    """One row per ``file_id``; repeated deliveries are identical, so any copy will do."""
    cols = [c for c in files.columns if c != "file_id"]
    return files.groupBy("file_id").agg(*[F.first(c).alias(c) for c in cols]).select(*files.columns)


def current_files(files: DataFrame) -> DataFrame:
    """Per path, the landing with the greatest ``(landed_at, file_id)``."""
    cols = [c for c in files.columns if c != "path"]
    latest = F.max_by(F.struct(*[F.col(c) for c in cols]), F.struct("landed_at", "file_id"))
    return files.groupBy("path").agg(latest.alias("__l")).select("path", *[F.col(f"__l.{c}").alias(c) for c in cols]).select(
        *files.columns
    )


def only_mailboxes(files: DataFrame, mailboxes: Sequence[str]) -> DataFrame:
    """Files under the given top folders only, as a prefix filter the Parquet scan can use."""
    if not mailboxes:
        return files.where(F.lit(False))
    cond = None
    for m in mailboxes:
        c = F.col("path").startswith(m + "/")
        cond = c if cond is None else cond | c
    return files.where(cond)


def with_body(files: DataFrame, text_col: str = "text", body_col: str = "body") -> DataFrame:
    """Add the decoded text and the body after the headers."""
    return files.withColumn(text_col, decode_utf8("content")).withColumn(body_col, strip_headers(F.col(text_col)))


def readable_bodies(files: DataFrame) -> DataFrame:
    """``file_id`` and ``body`` of every distinct landing whose content could be read."""
    d = distinct_landings(files.select("file_id", "content")).where(F.col("content").isNotNull())
    return d.select("file_id", strip_headers(decode_utf8("content")).alias("body"))


def read_files(spark: SparkSession, root: str) -> DataFrame:
    """The whole content of each landed file as UTF-8 text, unreadable files dropped."""
    d = distinct_landings(landings(spark, root).select("file_id", "path", "content")).where(F.col("content").isNotNull())
    return d.select("file_id", "path", decode_utf8("content").alias("content"))


def list_mail_files(spark: SparkSession, root: str) -> DataFrame:
    """Every path of the tree once, with the state of its current landing.

    The content column is reduced to a readable flag before the shuffle.
    """
    f = landings(spark, root).select(
        "path", "landed_at", "file_id", "length", F.col("content").isNotNull().alias("readable")
    )
    cur = current_files(f)
    return cur.select(
        "path",
        first_segment("path").alias("mailbox"),
        has_hidden_segment("path").alias("hidden"),
        (F.col("length") == 0).alias("empty"),
        "readable",
    )


def print_mail_bodies(spark: SparkSession, root: str) -> DataFrame:
    """The body of every current file of the tree, headers removed."""
    cur = current_files(landings(spark, root).select("path", "landed_at", "file_id", "content"))
    cur = cur.where(F.col("content").isNotNull())
    return cur.select("path", strip_headers(decode_utf8("content")).alias("body"))


def mailbox_names(spark: SparkSession, root: str) -> list[str]:
    """Listed mailboxes in argument order (a fixed dimension table)."""
    rows = read_table(spark, root, "mailboxes").select("mailbox", "position").orderBy("position", "mailbox").collect()
    return [r["mailbox"] for r in rows]


def read_mailboxes(spark: SparkSession, root: str, labels: Sequence[str] | None = None) -> DataFrame:
    """Current mail of the listed mailboxes, labelled by top folder, headers stripped."""
    labels = list(labels) if labels is not None else mailbox_names(spark, root)
    f = only_mailboxes(landings(spark, root).select("path", "landed_at", "file_id", "content"), labels)
    cur = current_files(f).where(F.col("content").isNotNull())
    label = first_segment("path")
    return cur.where(label.isin(labels)).select(
        "path", label.alias("label"), strip_headers(decode_utf8("content")).alias("body")
    )


def read_lines(spark: SparkSession, root: str) -> DataFrame:
    """Each current file as lines, headers included, blank lines kept."""
    cur = current_files(landings(spark, root).select("path", "landed_at", "file_id", "content"))
    cur = cur.where(F.col("content").isNotNull())
    return cur.select("path", F.posexplode(split_lines(decode_utf8("content"))).alias("pos", "line")).select(
        "path", (F.col("pos") + 1).cast("int").alias("line_no"), "line"
    )


def labelled_current_mail(spark: SparkSession, root: str, labels: Sequence[str] | None = None) -> tuple[DataFrame, list[str]]:
    """Current readable files of the listed mailboxes, and the labels that have files.

    The labels are the listed mailboxes with at least one such file, by position.
    """
    listed = list(labels) if labels is not None else mailbox_names(spark, root)
    f = only_mailboxes(landings(spark, root), listed)
    cur = current_files(f.select("path", "landed_at", "file_id", "content")).where(F.col("content").isNotNull())
    cur = cur.withColumn("label", first_segment("path")).where(F.col("label").isin(listed))
    present = {r["label"] for r in cur.select("label").distinct().collect()}
    return cur, [m for m in listed if m in present]


def read_mail_latin1_fallback(spark: SparkSession, root: str) -> DataFrame:
    """Every readable landing's body with no letter lost: UTF-8 where all of it is valid, else Latin-1."""
    files = distinct_landings(landings(spark, root).select("file_id", "path", "content").where("content is not null"))
    valid = is_valid_utf8("content")
    text = F.when(valid, F.col("content").cast("string")).otherwise(F.decode("content", "ISO-8859-1"))
    return files.select("file_id", "path", F.when(valid, "UTF-8").otherwise("ISO-8859-1").alias("charset"), strip_headers(text).alias("body"))
