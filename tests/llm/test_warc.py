"""Round trip of pages through web archives."""

import gzip
import hashlib
from pathlib import Path

from mailsift.llm import jobs, warc

LONG = "é<p>😀\r\n\r\n" * 30_000
PAGES = [
    (5, "http://a/", "x" * 100),
    (3, "http://b/\r\nWARC-Type: odd", "x" * 100),
    (4, "http://c/: d", "x" * 99),
    (6, "http://d/", "x" * 99),
    (7, None, None),
    (8, "", ""),
    (9, "u", LONG),
    (10, "u", LONG),
    (11, "u", LONG + "!"),
    (12, "u", "WARC/1.1\r\nWARC-Type: response\r\n\r\nWARC/WARC/1.1\r\n"),
    (13, "u", "a page on WARC/1.1"),
    (14, "http://e/WARC/1.1", "x"),
    (15, "u", "y" * (warc.CHUNK_BYTES - 8) + "WARC/1.1 at the end of a chunk"),
    (3, "http://b/", "x" * 100),
    (11, "u", LONG + "!"),
    (None, "u", LONG),
]


def expected():
    first = {}
    for page_id, _, html in PAGES:
        if len((html or "").encode()) >= 100 and page_id is not None:
            first[html] = min(page_id, first.get(html, page_id))
    for page_id, _, html in PAGES:
        data, refers = (html or "").encode(), first.get(html)
        refers = None if refers == page_id else refers
        yield str(page_id), len(data), hashlib.sha256(data).hexdigest(), "revisit" if refers is not None else "response", refers


def test_round_trip(spark, tmp_path):
    spark.createDataFrame([(*p, "x") for p in PAGES], "page_id long, url string, html string, digest string").repartition(3).write.parquet(f"{tmp_path}/pages.parquet")
    rows = jobs.page_archive(spark, str(tmp_path)).collect()
    assert sorted((str(r[0]), *r[1:]) for r in rows) == sorted(expected())


def test_archives_follow_the_format(spark, tmp_path):
    """Walk the records by their stated lengths, and join the segments of each payload."""
    warc.write_archive(spark.createDataFrame(PAGES, "page_id long, url string, html string"), f"{tmp_path}/out", chunk_bytes=1000)
    payloads, records = {}, 0
    for file in Path(tmp_path, "out").glob("part-*.gz"):
        data = gzip.decompress(file.read_bytes())
        while data:
            head, _, data = data.partition(b"\r\n\r\n")
            version, *lines = head.decode().split("\r\n")
            fields = dict(line.split(": ", 1) for line in lines)
            size = int(fields["Content-Length"])
            block, end, data = data[:size], data[size : size + 4], data[size + 4 :]
            assert version == "WARC/1.1" and end == b"\r\n\r\n"
            records += 1
            if fields["WARC-Type"] == "response":
                payloads[fields["WARC-Record-ID"]] = (fields, [block.partition(b"\r\n\r\n")[2]])
            elif fields["WARC-Type"] == "continuation":
                payloads[fields["WARC-Segment-Origin-ID"]][1].append(block)
    assert records > 900
    assert all(f["WARC-Payload-Digest"] == "sha256:" + hashlib.sha256(b"".join(parts)).hexdigest() for f, parts in payloads.values())


def test_empty_table(spark, tmp_path):
    warc.write_archive(spark.createDataFrame([], "page_id long, url string, html string"), f"{tmp_path}/none")
    assert warc.read_records(spark, f"{tmp_path}/none").count() == 0
