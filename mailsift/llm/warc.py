"""Web archives (WARC 1.1): pages written as records, and read back as a table of chunks.

Archives are text files with one record per row, so Spark's own reader and writer reach them wherever they lie.
A payload over a chunk in size becomes a response record and continuation records, as the format provides. No step
but the source row itself holds a whole payload.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

CHUNK_BYTES = 64 << 10
#: Smaller payloads are always stored; a reference would save nothing.
MIN_REVISIT_BYTES = 100

_NAME = "WARC/1.1"
_VERSION = f"{_NAME}\r\n"
_END = "\r\n\r\n"


def _chunks(payload: Column, chunk_bytes: int) -> Column:
    """Array of binary parts of a string. Also cut within each ``WARC/1.1``, so that it never stands in a record, nor before its end."""
    size = lambda part: F.greatest(F.octet_length(part), F.lit(1))
    cut = lambda part: F.transform(
        F.sequence(F.lit(1), size(part), F.lit(chunk_bytes)), lambda at: F.substring(part.cast("binary"), at.cast("int"), F.lit(chunk_bytes))
    )
    apart = F.when(F.contains(payload, F.lit(_NAME)), F.split(payload, r"(?<=WARC/)(?=1\.1)", -1)).otherwise(F.array(payload))
    return F.flatten(F.transform(apart, cut))


def _page(record: Column) -> Column:
    """The page_id in a record's name; NULL if it has none."""
    number = F.regexp_extract(record, r"<urn:page:(-?\d+)[:>]", 1)
    return F.when(number != "", number).cast("long")


def records(pages: DataFrame) -> DataFrame:
    """``pages`` (page_id, url, html) with payload, digest, payload_bytes and refers_to.

    Of equal payloads of at least MIN_REVISIT_BYTES, the one with the smallest page_id is kept; the others refer to it. Repeated
    rows of that page are all kept. NULL html is an empty payload; a NULL page_id refers to any other.
    """
    payload = F.coalesce("html", F.lit(""))
    rows = pages.select("page_id", "url", payload.alias("payload"), F.sha2(payload, 256).alias("digest"), F.octet_length(payload).cast("long").alias("payload_bytes"))
    stored = rows.where(F.col("payload_bytes") >= MIN_REVISIT_BYTES).groupBy("digest").agg(F.min("page_id").alias("first"), F.count("*").alias("n"))
    joined = rows.join(stored.where("n > 1").select("digest", "first"), "digest", "left")
    return joined.select(*rows.columns, F.when(~F.col("page_id").eqNullSafe(F.col("first")), F.col("first")).alias("refers_to"))


def write_archive(pages: DataFrame, folder: str, chunk_bytes: int = CHUNK_BYTES) -> None:
    """Write a record for every row of ``pages`` into new gzip files in ``folder``."""
    field = lambda name, value: F.concat(F.lit(f"{name}: "), value.cast("string"), F.lit("\r\n"))
    line = lambda value: F.regexp_replace(F.regexp_replace(F.coalesce(value, F.lit("")), r"[\r\n]+", "%0A"), r"WARC/1\.1\z", "WARC/1%2E1")
    named = records(pages).withColumn("record", F.concat_ws(":", F.lit("<urn:page"), F.coalesce(F.col("page_id").cast("string"), F.lit("none")), F.monotonically_increasing_id()))
    parts = F.when(F.col("refers_to").isNull(), _chunks(F.col("payload"), chunk_bytes)).otherwise(F.array(F.lit(b"")))
    rows = named.withColumn("parts", parts).select("*", F.size("parts").alias("n_parts"), F.posexplode("parts").alias("part", "data")).drop("parts", "payload")

    first, split = F.col("part") == 0, F.col("n_parts") > 1
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"), field("Content-Length", F.col("payload_bytes")), F.lit("\r\n"))
    block = F.when(first, http).otherwise("")
    kind = F.when(~first, "continuation").when(F.col("refers_to").isNull(), "response").otherwise("revisit")
    head = F.concat(
        F.lit(_VERSION),
        field("WARC-Type", kind),
        field("WARC-Record-ID", F.concat("record", F.when(first, "").otherwise(F.concat(F.lit(":"), "part")), F.lit(">"))),
        field("WARC-Date", F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        field("WARC-Target-URI", line(F.col("url"))),
        field("WARC-Payload-Digest", F.concat(F.lit("sha256:"), "digest")),
        F.when(F.col("refers_to").isNotNull(), F.concat(field("WARC-Profile", F.lit("http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")), field("WARC-Refers-To", F.concat(F.lit("<urn:page:"), F.col("refers_to").cast("string"), F.lit(">"))))).otherwise(""),
        F.when(split, field("WARC-Segment-Number", F.col("part") + 1)).otherwise(""),
        F.when(split & ~first, field("WARC-Segment-Origin-ID", F.concat("record", F.lit(">")))).otherwise(""),
        F.when(split & (F.col("part") + 1 == F.col("n_parts")), field("WARC-Segment-Total-Length", F.octet_length(http) + F.col("payload_bytes"))).otherwise(""),
        F.when(first, field("Content-Type", F.lit("application/http; msgtype=response"))).otherwise(""),
        field("Content-Length", F.octet_length(block) + F.octet_length("data")),
        F.lit("\r\n"),
    )
    whole = F.concat(head.cast("binary"), block.cast("binary"), "data").cast("string")
    rows.select(whole.alias("value")).write.option("lineSep", _END).option("compression", "gzip").text(folder)


def read_chunks(spark: SparkSession, folder: str) -> DataFrame:
    """Chunk table of the archives in ``folder``: record, chunk (from 0), in_chunks, record_type, page_id,
    refers_to, stated_bytes (of the payload), stated_digest and data.

    Reads archives in which no payload has a line that starts a record, as ``write_archive`` makes them.
    """
    raw = spark.read.option("lineSep", _VERSION).text(folder).where("value != ''")
    head = F.substring_index("value", _END, 1)
    fields = F.str_to_map(head, F.lit("\r\n"), F.lit(": "))
    rows = raw.select(fields.alias("field"), F.expr("substring(cast(value as binary), octet_length(substring_index(value, '\r\n\r\n', 1)) + 5)").alias("rest"))
    field = lambda name: F.col("field")[name]
    block = F.substring("rest", F.lit(1), field("Content-Length").cast("int"))
    rows = rows.select("field", block.alias("block"), (field("WARC-Type") != "continuation").alias("starts"))
    http = F.when(F.col("starts"), F.substring_index(F.col("block").cast("string"), _END, 1))
    rows = rows.withColumn("http", http)
    return rows.select(
        F.when(F.col("starts"), field("WARC-Record-ID")).otherwise(field("WARC-Segment-Origin-ID")).alias("record"),
        (F.coalesce(field("WARC-Segment-Number").cast("int"), F.lit(1)) - 1).alias("chunk"),
        field("WARC-Segment-Number").isNotNull().alias("in_chunks"),
        field("WARC-Type").alias("record_type"),
        _page(field("WARC-Record-ID")).alias("page_id"),
        _page(field("WARC-Refers-To")).alias("refers_to"),
        F.regexp_extract("http", r"Content-Length: (\d+)", 1).alias("stated_bytes"),
        F.regexp_extract(field("WARC-Payload-Digest"), r"sha256:(\w+)", 1).alias("stated_digest"),
        F.when(F.col("starts"), F.expr("substring(block, octet_length(http) + 5)")).otherwise(F.col("block")).alias("data"),
    )


def chunk_digests(chunks: DataFrame) -> DataFrame:
    """(record, payload_bytes, payload_digest) of records in several chunks, each digest carried on from chunk to chunk."""

    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        record, size, state = None, 0, hashlib.sha256()
        for batch in batches:
            done = []
            for name, data in zip(batch.record, batch.data, strict=True):
                if name != record:
                    done += [(record, size, state.hexdigest())] * (record is not None)
                    record, size, state = name, 0, hashlib.sha256()
                size += len(data)
                state.update(data)
            yield pd.DataFrame(done, columns=["record", "payload_bytes", "payload_digest"])
        if record is not None:
            yield pd.DataFrame([(record, size, state.hexdigest())], columns=["record", "payload_bytes", "payload_digest"])

    ordered = chunks.select("record", "chunk", "data").repartition("record").sortWithinPartitions("record", "chunk")
    return ordered.mapInPandas(digest, "record string, payload_bytes long, payload_digest string")


def read_records(spark: SparkSession, folder: str) -> DataFrame:
    """page_id, payload_bytes, payload_digest, record_type and refers_to of every response and revisit.

    Digests and sizes of responses are those of the payload as read; a revisit has none and states its own.
    """
    chunks = read_chunks(spark, folder)
    revisit = F.col("record_type") == "revisit"
    whole = chunks.where("not in_chunks").select(
        "page_id",
        F.when(revisit, F.col("stated_bytes").cast("long")).otherwise(F.octet_length("data")).alias("payload_bytes"),
        F.when(revisit, F.col("stated_digest")).otherwise(F.sha2("data", 256)).alias("payload_digest"),
        "record_type",
        "refers_to",
    )
    joined = chunk_digests(chunks.where("in_chunks"))  # only responses are long enough
    return whole.union(joined.select(_page(F.col("record")), "payload_bytes", "payload_digest", F.lit("response"), F.lit(None).cast("long")))
