"""Corpus jobs over the tables in a folder, each a function of (spark, folder)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailsift.llm import collocations, fingerprints, mixing, packing, pivot_search, quality, secret_scan, simhash, substrings, warc, whitening
from mailsift.session import scratch_path


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def document_simhash(spark: SparkSession, root: str) -> DataFrame:
    """SimHash fingerprint (hex) of every document and the near-duplicate component it belongs to."""
    rows = simhash.near_duplicates(_table(spark, root, "documents"))
    return rows.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Word, symbol and repeat counts of every document, and whether the quality rules keep it."""
    docs = _table(spark, root, "documents")
    return quality.judge_quality(docs, quality.fit_quality_model(docs, _table(spark, root, "labels")))


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Passwords, keys and tokens in every document: counts by kind, all spans, and a digest of the basic ones."""
    found = secret_scan.scan(_table(spark, root, "documents"))
    base = F.filter("spans", lambda s: s["rank"] < len(secret_scan.BASE_RULES))
    counts = [F.expr(f"cast(size(filter(spans, s -> s.kind = '{rule.kind}')) as bigint)").alias(f"n_{rule.kind}") for rule in secret_scan.BASE_RULES]
    return found.select("row.doc_id", *counts, F.sha2(secret_scan.written(base), 256).alias("base_sha256"), secret_scan.written(F.col("spans")).alias("spans"))


def document_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint of every document and of an edited copy of it, and how alike neighbours and copies are."""
    rows = fingerprints.fingerprint_edits(_table(spark, root, "documents"))
    named = [fingerprints.as_text(F.col(c)).alias(c) for c in ("fingerprint", "edited_fingerprint")]
    return rows.select("doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"), *named, "near_edited", "near_next")


def document_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words of every document go into a mix of one and a half times the corpus, sources weighing 5, 2, 1, 5, ..."""
    drawn = mixing.draw(_table(spark, root, "documents").select("doc_id", "text", "source"))
    return drawn.select("row.doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def document_packing(spark: SparkSession, root: str) -> DataFrame:
    """Where every piece of every document lies in training sequences of 4096 tokens."""
    packed = packing.pack(packing.cut_documents(_table(spark, root, "documents")))
    return packed.select("doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")


def page_archive(spark: SparkSession, root: str) -> DataFrame:
    """Write every page to web archives in the shared scratch folder, and describe the records read back from there."""
    folder = scratch_path(spark, "warc")
    warc.write_archive(_table(spark, root, "pages"), folder)
    return warc.read_records(spark, folder)


def document_repeats(spark: SparkSession, root: str) -> DataFrame:
    """Every document without the passages of 50 words or more that an earlier one has too, as a digest."""
    rows = substrings.remove_repeats(_table(spark, root, "documents"))
    return rows.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The 20 highest inner products of every twentieth embedding with all others."""
    return pivot_search.top_k(_table(spark, root, "embeddings"), F.col("vec_id") % 20 == 0)


def whitened_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Every embedding on its table's eight leading principal components, each with variance 1."""
    return whitening.whiten(_table(spark, root, "embeddings"))


def document_collocations(spark: SparkSession, root: str) -> DataFrame:
    """The 2000 phrases of each language whose words stand together most often for how often they stand at all."""
    return collocations.collocations(_table(spark, root, "documents"))
