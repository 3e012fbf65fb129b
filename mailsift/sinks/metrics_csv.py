"""Learning curves as CSV, one folder per run name and learner.

The header is ``n,Accuracy,kappa,Precision,Recall,F score`` and undefined metrics are written as ``NaN``. Folders hold the run
name literally, with the characters escaped that Spark escapes in partition folders. A name too long for one folder goes on in
folders below it (``run_name=...``, ``run_name_2=...``). Large curves are cut by ``n`` into several files, whose names sort in
order of ``n``. Writing overwrites only the folders being written.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

CSV_HEADER = ["n", "Accuracy", "kappa", "Precision", "Recall", "F score"]
_METRICS = ["accuracy", "kappa", "precision", "recall", "f_score"]
CSV_SCHEMA = "n long, " + ", ".join(f"`{name}` double" for name in CSV_HEADER[1:])

# Characters of a run name in one folder; with up to four bytes each they fit the 255 bytes of common file systems.
FOLDER_CHARACTERS = 60


def write_metrics_csv(curve: DataFrame, out: str) -> None:
    """Write ``run_name, learner, n, metrics...`` as CSV folders under ``out``.

    ``curve`` is read several times, to find long names and to cut ranges: cut its lineage first if it is costly.
    """
    cols = [F.col("n")] + [F.col(m).alias(h) for m, h in zip(_METRICS, CSV_HEADER[1:])]
    folders = F.greatest(F.lit(1), F.ceil(F.length("run_name") / FOLDER_CHARACTERS))
    for depth in sorted(r[0] for r in curve.select(folders).distinct().collect()):
        names = ["run_name"] + [f"run_name_{i}" for i in range(2, depth + 1)]
        parts = [F.substring("run_name", 1 + i * FOLDER_CHARACTERS, FOLDER_CHARACTERS).alias(name) for i, name in enumerate(names)]
        order = [*names, "learner", "n"]
        (
            curve.where(folders == depth)
            .select(*cols, *parts, "learner")
            .repartitionByRange(*order)
            .sortWithinPartitions(*order)
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .option("header", True)
            .option("nullValue", "NaN")
            .partitionBy(*names, "learner")
            .csv(out)
        )


def _unescaped(folder: Column) -> Column:
    """The text of a folder in a file's address: escaped once as a partition and once as an address."""
    for _ in range(2):
        folder = F.url_decode(F.replace(folder, F.lit("+"), F.lit("%2B")))
    return folder


def read_metrics_csv(spark: SparkSession, out: str) -> DataFrame:
    """Read curves written by :func:`write_metrics_csv`; ``NaN`` comes back as NULL."""
    files = spark.read.schema(CSV_SCHEMA).option("header", True).option("nullValue", "NaN").option("recursiveFileLookup", True).csv(out)
    folders = lambda part: F.regexp_extract("_metadata.file_path", r"((?:/run_name(?:_\d+)?=[^/]*)+)/learner=([^/]*)/[^/]*$", part)
    return files.select(
        _unescaped(F.regexp_replace(folders(1), r"/run_name(_\d+)?=", "")).alias("run_name"),
        _unescaped(folders(2)).alias("learner"),
        "n",
        *[F.when(~F.isnan(F.col(f"`{h}`")), F.col(f"`{h}`")).alias(m) for m, h in zip(_METRICS, CSV_HEADER[1:])],
    )
