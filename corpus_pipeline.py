"""From raw documents to packed training sequences, each stage written as a table before the next one starts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mailsift.llm import mixing, packing, quality, secret_scan, simhash
from mailsift.session import scratch_path


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules, judged by a classifier fitted on the labelled ones."""
    return quality.keep_good(docs, quality.fit_quality_model(docs, spark.read.parquet(f"{sf_dir}/labels.parquet")))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return simhash.drop_near_duplicates(docs)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with passwords, keys and tokens replaced by their kinds."""
    return secret_scan.redact(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    return mixing.mix(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every piece of every document with its token ids, and where it lies in the training sequences."""
    return packing.pack(packing.cut_documents(docs, with_ids=True))


STAGES = [
    ("quality", keep_good_documents),
    ("near_duplicates", drop_near_copies),
    ("secrets", redact_secrets),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents`` in ``sf_dir``; their tables stay in the session's shared scratch folder."""
    folder = scratch_path(spark, "corpus")
    table = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, table, sf_dir).write.parquet(f"{folder}/{name}")
        table = spark.read.parquet(f"{folder}/{name}")
    return table
