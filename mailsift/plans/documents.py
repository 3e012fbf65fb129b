"""Jobs over the ``documents`` corpus: language and quality prediction by test-then-train."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailsift.plans.classify import classify_corpus
from mailsift.session import scratch_path
from mailsift.sources.tables import read_table
from mailsift.sources.tree import read_tree, write_tree

# Document languages in class order; the first is the target class.
LANGUAGES = ["en", "de", "es", "fr"]


def classify_documents_language(spark: SparkSession, root: str) -> DataFrame:
    """How well is a document's language predicted from the documents before it?

    Rows are documents in the four languages, ordered by ``doc_id``; the text is
    used as is (no headers). Warm-up 15 per class (60), vocabulary of the 200 most
    frequent warm-up terms with ties, no stop list; multinomial naive Bayes scores
    each document from all earlier ones.
    """
    docs = read_table(spark, root, "documents").where(F.col("lang").isin(LANGUAGES))
    rows = docs.select(F.col("doc_id").alias("seq"), F.col("lang").alias("label"), F.coalesce("text", F.lit("")).alias("body"))
    return classify_corpus(rows, LANGUAGES, warmup_size=15 * len(LANGUAGES), words_to_keep=200)


def quality_prequential_bayes(spark: SparkSession, root: str) -> DataFrame:
    """Predict document quality (class '1' is the target) from the documents before it.

    Labelled documents ordered by ``doc_id``; warm-up 30 rows, vocabulary of 200
    terms with ties, no stop list. With two classes, precision and recall are the
    target's own.
    """
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    lab = read_table(spark, root, "labels").where(F.col("quality").isNotNull()).select("doc_id", "quality")
    rows = lab.join(docs, "doc_id").select(
        F.col("doc_id").alias("seq"), F.col("quality").cast("string").alias("label"), F.coalesce("text", F.lit("")).alias("body")
    )
    return classify_corpus(rows, ["1", "0"], warmup_size=30, words_to_keep=200)


def documents_mail_tree_roundtrip(spark: SparkSession, root: str, tree: str | None = None) -> DataFrame:
    """Write documents as a labelled mail tree, read it back and recover each text.

    Each document becomes ``<lang>/<source>/<doc_id as 12 digits>.`` holding a
    ``Message-ID`` and an ``X-FileName`` header, a blank line and the text. The tree
    is written from the executors into a fresh folder and read back from the
    language folders only; the body is then a line feed followed by the text.
    A missing or empty language or source is written as ``unknown``, so every document has a file.
    """
    tree = tree or scratch_path(spark, "mail-tree")
    known = {c: F.when(F.col(c) != "", F.col(c)).otherwise("unknown") for c in ("lang", "source")}
    docs = read_table(spark, root, "documents").withColumns(known)
    path = F.concat_ws("/", "lang", "source", F.concat(F.lpad(F.col("doc_id").cast("string"), 12, "0"), F.lit(".")))
    content = F.concat(
        F.lit("Message-ID: "), F.col("doc_id").cast("string"), F.lit("\nX-FileName: "), F.col("source"), F.lit("\n\n"),
        F.coalesce("text", F.lit("")),
    )
    write_tree(docs.select(path.alias("path"), F.encode(content, "UTF-8").alias("content")), tree)
    langs = [r["lang"] for r in docs.select("lang").distinct().collect()]
    back = read_tree(spark, tree, langs)
    doc_id = F.regexp_extract("path", r"([0-9]+)\.$", 1).cast("long")
    return back.select(doc_id.alias("doc_id"), "path", "label", "body")
