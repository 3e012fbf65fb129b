"""Session helpers: a local session for development and a shared scratch folder.

Jobs that cut lineage or keep state write under the folder named by the session
setting ``spark.checkpoint.dir``, which names shared storage on a cluster. Only
``local_session`` fills it in, where the session has none.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "mailsift") -> SparkSession:
    """A session on this machine, configured the way the library expects to run."""
    spark = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="mailsift-checkpoints-"))
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder; an error where it names none."""
    current = spark.sparkContext.getCheckpointDir()
    if not current:
        raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
    return current.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared checkpoint folder for one run of a job."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise a DataFrame in the shared checkpoint folder and return it.

    Reliable checkpoints survive the loss of an executor, unlike cached blocks.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a DataFrame to a new shared scratch folder and read it back.

    Like :func:`cut_lineage`, but compressed and by column: for texts and other bulky rows.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
