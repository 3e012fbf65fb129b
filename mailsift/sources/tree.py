"""A labelled mail tree on shared storage: write one from a table, read one back.

Files are written from the executors (each task writes its own rows through
``pyarrow.fs``, so local, HDFS and object-store roots all work) and read back
with Spark's ``binaryFile`` source restricted to the label folders. Paths are
returned relative to the root, exactly as written (spaces are not encoded).
"""

from __future__ import annotations

from collections.abc import Sequence

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailsift.functions.text import decode_utf8, first_segment, strip_headers


def _filesystem(root: str):
    from pyarrow import fs as pafs

    if "://" in root:
        return pafs.FileSystem.from_uri(root)
    return pafs.LocalFileSystem(), root.removeprefix("file:")


def write_tree(files: DataFrame, root: str, partitions: int | None = None) -> int:
    """Write ``path`` (root-relative) and ``content`` (binary) rows as files under ``root``.

    Returns the number of files written. Rows are spread over tasks by path.
    """
    root = root.rstrip("/")

    def write(batches):
        fs, base = _filesystem(root)
        made = set()
        n = 0
        for pdf in batches:
            for path, content in zip(pdf["path"], pdf["content"]):
                folder = f"{base}/{path.rsplit('/', 1)[0]}" if "/" in path else base
                if folder not in made:
                    fs.create_dir(folder, recursive=True)
                    made.add(folder)
                with fs.open_output_stream(f"{base}/{path}") as out:
                    out.write(bytes(content))
                n += 1
        yield pd.DataFrame({"n": [n]})

    d = files.select("path", "content")
    if partitions:
        d = d.repartition(partitions, "path")
    return int(d.mapInPandas(write, "n long").agg(F.sum("n")).first()[0] or 0)


def read_tree(spark: SparkSession, root: str, labels: Sequence[str]) -> DataFrame:
    """``path`` (root-relative), ``label`` and ``body`` of every file under the label folders.

    A label folder that does not exist is an error. Only the named folders are listed.
    """
    root = root.rstrip("/")
    fs, base = _filesystem(root)
    from pyarrow import fs as pafs

    missing = [x for x in labels if fs.get_file_info(f"{base}/{x}").type != pafs.FileType.Directory]
    if missing:
        raise FileNotFoundError(f"mailbox folders missing under {root}: {missing}")
    raw = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load([f"{root}/{x}" for x in labels])
        .select("path", "content")
    )
    marker = f"{base.rstrip('/')}/"
    rel = F.expr(f"substring(path, instr(path, '{marker}') + {len(marker)})")
    return raw.select(rel.alias("path"), F.col("content")).select(
        "path", first_segment("path").alias("label"), strip_headers(decode_utf8("content")).alias("body")
    )


def list_tree(spark: SparkSession, root: str, folders: Sequence[str] | None = None, include_hidden: bool = True) -> DataFrame:
    """Every file under ``root`` (or under the given top folders) once: ``path`` (root-relative)
    and ``length``.

    Spark's file scans skip names starting with ``_`` or ``.`` and empty files; this
    listing does not (unless ``include_hidden`` is false). The top folders are listed
    on the driver and each is walked recursively by its own task, so a large tree is
    listed in parallel. Entries that cannot be visited are skipped.
    """
    from pyarrow import fs as pafs

    root = root.rstrip("/")
    fs, base = _filesystem(root)
    if folders is None:
        top = fs.get_file_info(pafs.FileSelector(base, allow_not_found=False))
        folders = [i.base_name for i in top if i.type == pafs.FileType.Directory]
        files_at_root = [(i.base_name, i.size) for i in top if i.type == pafs.FileType.File]
    else:
        files_at_root = []
    hidden_ok = include_hidden

    def walk(batches):
        fs2, base2 = _filesystem(root)
        for pdf in batches:
            paths, sizes = [], []
            for folder in pdf["folder"]:
                try:
                    infos = fs2.get_file_info(pafs.FileSelector(f"{base2}/{folder}", recursive=True, allow_not_found=True))
                except OSError:
                    continue
                for info in infos:
                    if info.type != pafs.FileType.File:
                        continue
                    rel = info.path[len(base2) + 1 :]
                    if not hidden_ok and any(seg.startswith(("_", ".")) for seg in rel.split("/")):
                        continue
                    paths.append(rel)
                    sizes.append(info.size)
            yield pd.DataFrame({"path": paths, "length": sizes})

    tasks = spark.createDataFrame([(f,) for f in folders], "folder string").repartition(max(1, len(folders)))
    listed = tasks.mapInPandas(walk, "path string, length bigint")
    if files_at_root:
        listed = listed.unionByName(spark.createDataFrame(files_at_root, "path string, length bigint"))
    return listed


def read_listed(listing: DataFrame, root: str) -> DataFrame:
    """Add ``content`` (the file's bytes) to a listing; files that cannot be read get NULL."""
    root = root.rstrip("/")

    def read(batches):
        fs, base = _filesystem(root)
        for pdf in batches:
            out = []
            for p in pdf["path"]:
                try:
                    with fs.open_input_stream(f"{base}/{p}") as f:
                        out.append(f.read())
                except OSError:
                    out.append(None)
            yield pdf.assign(content=out)

    cols = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in listing.schema.fields)
    return listing.repartition("path").mapInPandas(read, f"{cols}, content binary")


def read_tree_all(spark: SparkSession, root: str, labels: Sequence[str]) -> DataFrame:
    """Like :func:`read_tree`, but hidden names and empty files are read too."""
    fs, base = _filesystem(root.rstrip("/"))
    from pyarrow import fs as pafs

    missing = [x for x in labels if fs.get_file_info(f"{base}/{x}").type != pafs.FileType.Directory]
    if missing:
        raise FileNotFoundError(f"mailbox folders missing under {root}: {missing}")
    files = read_listed(list_tree(spark, root, labels), root).where(F.col("content").isNotNull())
    return files.select("path", first_segment("path").alias("label"), strip_headers(decode_utf8("content")).alias("body"))


def stream_tree(spark: SparkSession, root: str, labels: Sequence[str], files_per_trigger: int = 100) -> DataFrame:
    """Mail files of the label folders as a stream, at most ``files_per_trigger`` per micro-batch.

    Built on the ``binaryFile`` stream source, which, like every Spark file scan, does
    not see names starting with ``_`` or ``.`` or empty files.
    """
    root = root.rstrip("/")
    _, base = _filesystem(root)
    marker = f"{base.rstrip('/')}/"
    raw = (
        spark.readStream.format("binaryFile")
        .schema("path string, modificationTime timestamp, length bigint, content binary")
        .option("recursiveFileLookup", "true")
        .option("maxFilesPerTrigger", files_per_trigger)
        .load(root)
    )
    rel = F.expr(f"substring(path, instr(path, '{marker}') + {len(marker)})")
    d = raw.select(rel.alias("path"), "content", "modificationTime").where(first_segment("path").isin(list(labels)))
    return d.select("path", first_segment("path").alias("label"), strip_headers(decode_utf8("content")).alias("body"), "modificationTime")
