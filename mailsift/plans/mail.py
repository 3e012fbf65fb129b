"""Jobs over the landed mail tree: text views, word counts, features and the mailbox classifier.

Two row sets recur:

* *landed bodies*: one row per distinct ``file_id`` with readable content, with
  its body after the headers (every landing counts, hidden and unlisted included);
* *labelled mail*: the current file of every path under a listed mailbox, with
  readable content, labelled by its top folder and ordered by ``merge_sources``
  (``seq = rank * K + label_id``).
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from mailsift.functions import text as T
from mailsift.operators import batch_learning, bayes, metrics, minibatch
from mailsift.functions.text import decode_utf8
from mailsift.operators.features import (
    Vocabulary,
    count_terms,
    fit_vocabularies,
    fit_vocabulary as fit_vocab,
    frozen_vocabulary,
    remove_stopwords as drop_stops,
    stop_words,
)
from mailsift.operators.ordering import bucket_width, first_rows_cutoff, merge_sources as interleave, running_rank, seq_bucket
from mailsift.operators.wordcount import running_word_count as running_count, word_count
from mailsift.plans.classify import Features, prequential_curve
from mailsift.session import cut_lineage, scratch_path
from mailsift.sinks.metrics_csv import write_metrics_csv
from mailsift.sources.mail import current_files, distinct_landings, labelled_current_mail, landings, mailbox_names, only_mailboxes, readable_bodies
from mailsift.sources.tables import read_table

# Warm-up rows per label and vocabulary size of the mailbox classifier.
WARMUP_PER_LABEL = 15
WORDS_TO_KEEP = 200


# ---------------------------------------------------------------- text views


def strip_headers(spark: SparkSession, root: str) -> DataFrame:
    """Body after the headers of every distinct readable landing."""
    return readable_bodies(landings(spark, root))


def split_words(spark: SparkSession, root: str) -> DataFrame:
    """Words of every landed body as the word-count job splits them, empty words included."""
    b = readable_bodies(landings(spark, root))
    return b.select("file_id", F.posexplode(T.split_words("body")).alias("pos", "word")).select(
        "file_id", F.col("pos").cast("int"), "word"
    )


def split_whitespace(spark: SparkSession, root: str) -> DataFrame:
    """Words of every landed body split at runs of white space."""
    b = readable_bodies(landings(spark, root))
    return b.select("file_id", F.posexplode(T.split_whitespace("body")).alias("pos", "word")).select(
        "file_id", F.col("pos").cast("int"), "word"
    )


def tokenize(spark: SparkSession, root: str) -> DataFrame:
    """Lower-cased feature tokens of every landed body."""
    return readable_bodies(landings(spark, root)).select("file_id", T.tokenize("body").alias("tokens"))


def remove_stopwords(spark: SparkSession, root: str) -> DataFrame:
    """Feature tokens of every landed body without the English stop words."""
    toks = tokenize(spark, root)
    return drop_stops(toks, "tokens", stop_words(spark, root), ["file_id"])


def running_word_count(spark: SparkSession, root: str) -> DataFrame:
    """Running count of every word occurrence, in ``(file_id, pos)`` order."""
    return running_count(split_words(spark, root))


def mailbox_word_count(spark: SparkSession, root: str) -> DataFrame:
    """Count of every word in the bodies of all current files of the tree."""
    cur = current_files(landings(spark, root).select("path", "landed_at", "file_id", "content"))
    bodies = cur.where(F.col("content").isNotNull()).select(T.strip_headers(decode_utf8("content")).alias("body"))
    return word_count(bodies.select(F.explode(T.split_words("body")).alias("word")))


# ---------------------------------------------------------------- labelled mail


def encode_labels(spark: SparkSession, root: str) -> DataFrame:
    """Current mail of each experiment's mailboxes as typed instances with a class index."""
    cur = current_files(landings(spark, root).select("path", "landed_at", "file_id", "content"))
    cur = cur.where(F.col("content").isNotNull()).select("path", T.first_segment("path").alias("label"))
    exps = read_table(spark, root, "experiments").select(
        "experiment_id", F.posexplode("labels").alias("label_id", "label")
    )
    return cur.join(exps, "label").select("experiment_id", "path", "label", F.col("label_id").cast("int"))


def mail_order(spark: SparkSession, root: str, labels: list[str] | None = None) -> tuple[DataFrame, list[str]]:
    """Merged order of the labelled mail, without its content, and the labels.

    These are the given ones, or else the listed mailboxes that have mail.
    """
    listed = list(labels) if labels is not None else mailbox_names(spark, root)
    f = only_mailboxes(landings(spark, root), listed)
    small = current_files(f.select("path", "landed_at", "file_id", F.col("content").isNotNull().alias("readable")))
    small = small.where("readable").withColumn("label", T.first_segment("path")).where(F.col("label").isin(listed))
    small = small.drop("readable").persist(StorageLevel.MEMORY_AND_DISK)
    if labels is None:
        present = {r["label"] for r in small.select("label").distinct().collect()}
        listed = [m for m in listed if m in present]
    return interleave(small.drop("label"), listed).persist(StorageLevel.MEMORY_AND_DISK), listed


def with_content(spark: SparkSession, root: str, order: DataFrame, labels: list[str]) -> DataFrame:
    """Add the mail's ``content``, fetched once by ``file_id``."""
    f = only_mailboxes(landings(spark, root), labels).select("file_id", "content")
    return order.join(distinct_landings(f), "file_id")


def merge_sources(spark: SparkSession, root: str) -> DataFrame:
    """Per-mailbox mail sources interleaved in turn into one ordered stream."""
    return mail_order(spark, root)[0].select("path", "label", "label_id", "seq")


def warmup_flag(order: DataFrame, size: int):
    """Whether a row is among the ``size`` first by ``seq``."""
    cutoff = first_rows_cutoff(order, size)
    return F.lit(False) if cutoff is None else F.col("seq") <= F.lit(cutoff)


def warmup_split(spark: SparkSession, root: str) -> DataFrame:
    """The first 15*K rows of the merged stream, marked as the vocabulary warm-up."""
    order, labels = mail_order(spark, root)
    return order.select("seq", warmup_flag(order, WARMUP_PER_LABEL * len(labels)).alias("is_warmup"))


@dataclass
class MailFeatures(Features):
    labels: list[str]
    counted: DataFrame  # seq, label_id, terms, counts

    @property
    def vectors(self) -> DataFrame:
        return self.counted


def mail_features(
    spark: SparkSession,
    root: str,
    words_to_keep: int = WORDS_TO_KEEP,
    labels: list[str] | None = None,
    warmup_per_label: int = WARMUP_PER_LABEL,
    frequent_first: bool = False,
) -> MailFeatures:
    """Labelled mail in merged order, the vocabulary of its warm-up, and counts of the known terms.

    The warm-up is found without mail content, so fitting the vocabulary reads few
    mails; one more pass over all content keeps only counts of known terms. Terms are
    numbered in code-point order, or by falling count with ``frequent_first``.
    """
    order, labels = mail_order(spark, root, labels)
    rows = order.withColumn("is_warmup", warmup_flag(order, warmup_per_label * len(labels)))
    stops = stop_words(spark, root).cache()

    def tokens(mails: DataFrame) -> DataFrame:
        text = T.tokenize(T.strip_headers(decode_utf8("content")))
        return drop_stops(mails.select("seq", "label_id", text.alias("tokens")), "tokens", stops, ["seq"])

    # The warm-up has a fixed number of mails for each label, so its ids are few.
    warm = rows.where("is_warmup").select("file_id", "seq", "label_id")
    chosen = only_mailboxes(landings(spark, root), labels).select("file_id", "content").join(F.broadcast(warm.select("file_id")), "file_id", "left_semi")
    fitted = fit_vocab(tokens(distinct_landings(chosen).join(F.broadcast(warm), "file_id")), "tokens", words_to_keep)
    if frequent_first:
        fitted = fitted.withColumn("term_id", (F.row_number().over(Window.orderBy(F.desc("n"), "term")) - 1).cast("int"))
    vocab = frozen_vocabulary(fitted)
    # No stop word is in the vocabulary, so none is counted.
    mails = only_mailboxes(landings(spark, root), labels).where("content is not null")
    mails = mails.select("file_id", F.lower(T.strip_headers(decode_utf8("content"))).alias("text"))
    counted = order.select("file_id", "seq", "label_id").join(distinct_landings(count_terms(mails, "text", vocab)), "file_id")
    counted = counted.drop("file_id").persist(StorageLevel.MEMORY_AND_DISK)
    tc = counted.select("seq", "label_id", F.inline(F.arrays_zip("terms", "counts")).alias("term_id", "x"))
    return MailFeatures(rows, tc, vocab, len(labels), labels, counted)


def fit_vocabulary(spark: SparkSession, root: str) -> DataFrame:
    """The frozen vocabulary: the most frequent warm-up terms over all mailboxes."""
    return mail_features(spark, root).vocab.terms.select("term", "term_id", "n")


def vectorize(spark: SparkSession, root: str) -> DataFrame:
    """Every mail as sparse term counts against the frozen vocabulary."""
    f = mail_features(spark, root)
    maps = f.tc.groupBy("seq").agg(F.map_from_entries(F.collect_list(F.struct("term_id", "x"))).alias("features"))
    out = f.rows.select("seq", "label_id").join(maps, "seq", "left")
    return out.select("seq", "label_id", F.coalesce("features", F.create_map().cast("map<int,bigint>")).alias("features"))


def mailbox_term_counts(spark: SparkSession, root: str) -> DataFrame:
    """Occurrences and file counts of every feature term per mailbox."""
    cur, _ = labelled_current_mail(spark, root)
    rows = cur.select("path", "label", T.tokenize(T.strip_headers(decode_utf8("content"))).alias("tokens"))
    rows = drop_stops(rows, "tokens", stop_words(spark, root), ["path"])
    # Each occurrence counts as one, and each file once more for every term in it, so counts for (mailbox, term) are all that tasks hold.
    seen = F.transform("tokens", lambda t: F.struct(t.alias("term"), F.lit(1).alias("n"), F.lit(0).alias("files")))
    found = F.transform(F.array_distinct("tokens"), lambda t: F.struct(t.alias("term"), F.lit(0).alias("n"), F.lit(1).alias("files")))
    terms = rows.select(F.col("label").alias("mailbox"), F.explode(F.concat(seen, found)).alias("t")).select("mailbox", "t.*")
    return terms.groupBy("mailbox", "term").agg(F.sum("n").alias("n"), F.sum("files").alias("files"))


# ---------------------------------------------------------------- learners on mail


def classify_mailboxes_bayes(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Test-then-train multinomial naive Bayes over all listed mailboxes: the learning curve.

    Also writes the vocabulary as a table and the curve as CSV, below ``out`` or a new scratch folder.
    """
    f = mail_features(spark, root)
    out = out or scratch_path(spark, "mailboxes-bayes")
    f.vocab.terms.write.parquet(f"{out}/vocabulary")
    curve = cut_lineage(prequential_curve(f))
    name = "".join(f"[{label}]" for label in reversed(f.labels)) + f"{WARMUP_PER_LABEL}mails"
    write_metrics_csv(curve.withColumn("run_name", F.lit(name)).withColumn("learner", F.lit("naive_bayes_multinomial")), f"{out}/curves")
    return curve


def classify_mailboxes_bayes_by_quarter(spark: SparkSession, root: str) -> DataFrame:
    """The learning curve of ``classify_mailboxes_bayes`` begun afresh each calendar quarter; the model goes on learning."""
    f = mail_features(spark, root)
    width = bucket_width(f.rows, "seq")
    rows = f.rows.select("seq", "label_id", "label", F.quarter(T.utc("landed_at")).alias("epoch"))
    scored = bayes.prequential(rows, f.vectors, f.k, f.vocab.size)
    curve = metrics.learning_curve(scored.withColumn("k", F.lit(f.k)), ["epoch"], f.k, width=width)
    return curve.select("epoch", "n", "seq", *metrics.METRIC_COLUMNS, "label")


def tune_words_to_keep(spark: SparkSession, root: str, sizes: Sequence[int] = (50, 200, 1000, 5000)) -> DataFrame:
    """Final metrics of the main Bayes job for several vocabulary sizes, to see how many words it needs.

    Mail is read, counted and dealt out once, for the largest vocabulary; the smaller ones are its first terms.
    """
    f = mail_features(spark, root, max(sizes), frequent_first=True)
    parts = bayes.in_parts(f.rows.select("seq", "label_id"), f.vectors)
    by_count = f.vocab.terms.groupBy("n").agg(F.count("*").alias("terms")).orderBy(F.desc("n")).collect()
    runs = []
    for words in sizes:
        kept = 0
        for r in by_count:
            if kept < words:
                kept += r["terms"]
        known = F.size(F.filter("terms", lambda t: t < kept))
        scored = bayes.score_parts(parts.withColumns({c: F.slice(c, 1, known) for c in ("terms", "counts")}), f.k, kept)
        final = metrics.totals(scored.withColumn("k", F.lit(f.k)), [], f.k)
        runs.append(final.select(F.lit(words).alias("words_to_keep"), F.lit(kept).cast("long").alias("vocabulary_size"), "n", *metrics.METRIC_COLUMNS))
    return reduce(DataFrame.unionByName, runs)


def nb_multinomial_train(spark: SparkSession, root: str) -> DataFrame:
    """Weighted multinomial naive Bayes sums over all mail vectors."""
    f = mail_features(spark, root)
    return bayes.train(f.rows.select("seq", "label_id"), f.tc, f.k)


def nb_multinomial_score(spark: SparkSession, root: str) -> DataFrame:
    """Every mail scored by multinomial naive Bayes fitted on the warm-up rows."""
    f = mail_features(spark, root)
    warm = f.rows.where("is_warmup").select("seq", "label_id")
    model = bayes.train(warm, f.tc.join(warm.select("seq"), "seq"), f.k)
    return bayes.score(model, f.rows.select("seq"), f.tc, f.k, f.vocab.size)


def nb_gaussian(spark: SparkSession, root: str) -> DataFrame:
    """Every mail scored by Gaussian naive Bayes fitted on the warm-up rows."""
    f = mail_features(spark, root)
    warm = f.rows.where("is_warmup").select("seq", "label_id")
    return bayes.gaussian_score(f.rows.select("seq"), f.tc, warm, f.k, f.vocab.size)


# Rows per model update of the mini-batch learners.
BATCH_SIZE = 50


def _packed(f: MailFeatures, unit_length: bool, size: int = BATCH_SIZE) -> tuple[DataFrame, int]:
    rows = minibatch.with_batches(f.rows.select("seq", "label_id", "is_warmup"), size)
    packed = minibatch.materialise(minibatch.pack(rows, f.vectors, unit_length))
    return packed, minibatch.batch_count(packed)


def perceptron_train(spark: SparkSession, root: str) -> DataFrame:
    """One sigmoid unit per mailbox trained over unit-length mail vectors in batches of 50."""
    f = mail_features(spark, root)
    packed, batches = _packed(f, unit_length=True)
    start = np.zeros((f.k, f.vocab.size + 1))
    _, weights = minibatch.run_chunked(packed, batches, start, minibatch.perceptron_step(), None, BATCH_SIZE)
    return minibatch.weights_table(spark, weights)


def prequential_perceptron(spark: SparkSession, root: str) -> DataFrame:
    """Mini-batch perceptron scoring each batch of mail before learning from it."""
    f = mail_features(spark, root)
    packed, batches = _packed(f, unit_length=True)
    start = np.zeros((f.k, f.vocab.size + 1))
    scored, _ = minibatch.run_chunked(packed, batches, start, minibatch.perceptron_step(), minibatch.perceptron_votes, BATCH_SIZE)
    return scored


def month_of(batch: Column) -> Column:
    """First day of a month counted from year 0."""
    return F.make_date(F.floor(batch / 12).cast("int"), (batch % 12 + 1).cast("int"), F.lit(1))


def perceptron_months(spark: SparkSession, root: str) -> tuple[DataFrame | None, list[tuple[Row, int, int]]]:
    """Mail vectors of every perceptron experiment by UTC month, written once, and the experiments with their classes and terms.

    A row has ``run``, ``batch`` (the month's number), ``month`` and the fields of ``minibatch.pack``.
    """
    parts, runs = [], []
    for e in read_table(spark, root, "experiments").where(F.col("learner") == "perceptron").orderBy("experiment_id").collect():
        f = mail_features(spark, root, e["words_to_keep"], list(e["labels"]), e["warmup_per_label"])
        landed = T.utc("landed_at")
        rows = f.rows.select("seq", "label_id", "is_warmup", (F.year(landed) * 12 + F.month(landed) - 1).cast("long").alias("batch"))
        run = F.lit(e["experiment_id"]).cast("long").alias("run")
        parts.append(minibatch.pack(rows, f.vectors, unit_length=True).select(run, "batch", month_of(F.col("batch")).alias("month"), "seq", "label_id", "is_warmup", "idx", "val"))
        runs.append((e, f.k, f.vocab.size))
    if not parts:
        return None, runs
    path = scratch_path(spark, "perceptron-months")
    reduce(DataFrame.unionByName, parts).repartitionByRange("month", "seq").write.partitionBy("month").parquet(path)
    return spark.read.schema(parts[0].schema).parquet(path), runs


def perceptron_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Each month's mail scored by a perceptron that has learnt from the months before, for every perceptron experiment.

    The experiments learn side by side; the months are those of UTC.
    """
    rows, runs = perceptron_months(spark, root)
    if rows is None:
        return spark.createDataFrame([], "experiment_id long, seq long, month date, label_id int, votes array<double>, pred_id int")
    learners = {e["experiment_id"]: batch_learning.Perceptron(np.zeros((k, v + 1)), e["online"]) for e, k, v in runs}
    scored, _ = batch_learning.learn_in_batches(rows, learners)
    return scored.select(F.col("run").alias("experiment_id"), "seq", month_of(F.col("batch")).alias("month"), "label_id", "votes", "pred_id")


def selective_training(spark: SparkSession, root: str) -> DataFrame:
    """Naive Bayes that learns from the warm-up and then only from mail it already gets right."""
    f = mail_features(spark, root)
    packed, batches = _packed(f, unit_length=False)
    v = f.vocab.size
    scored, _ = minibatch.run_chunked(
        packed, batches, np.zeros((f.k, v + 1)), minibatch.selective_step(v), lambda s, i, x: minibatch.nb_votes(s, i, x, v), BATCH_SIZE
    )
    flags = packed.select("seq", "label_id", "is_warmup")
    return scored.join(flags, "seq").select(
        "seq", "votes", "pred_id", (F.col("is_warmup") | (F.col("pred_id") == F.col("label_id"))).alias("trained")
    )


def reset_on_epoch(spark: SparkSession, root: str) -> DataFrame:
    """Test-then-train naive Bayes restarting each calendar quarter of landing.

    Every epoch has its own warm-up (its 15*K first rows), its own vocabulary and
    a model that starts empty; ``epoch`` is a key of every running sum, so the
    epochs are computed side by side rather than one after another.
    """
    order, labels = mail_order(spark, root)
    k = len(labels)
    epochs = order.withColumn("epoch", F.quarter(T.utc("landed_at")))
    # Ranks need no content, so texts are not moved for them.
    ranked = running_rank(epochs, ["epoch"], ["seq"], seq_bucket("seq", bucket_width(order, "seq")), "__rank")
    m = with_content(spark, root, ranked.withColumn("is_warmup", F.col("__rank") < WARMUP_PER_LABEL * k), labels)
    rows = m.select("seq", "label_id", "epoch", "is_warmup", T.tokenize(T.strip_headers(decode_utf8("content"))).alias("tokens"))
    rows = drop_stops(rows, "tokens", stop_words(spark, root), ["seq"]).persist(StorageLevel.MEMORY_AND_DISK)
    vocab = fit_vocabularies(rows.where("is_warmup"), ["epoch"], "tokens", WORDS_TO_KEEP).persist(StorageLevel.MEMORY_AND_DISK)
    sizes = vocab.groupBy("epoch").agg(F.count(F.lit(1)).alias("vsize"))
    ex = rows.select("seq", "label_id", "epoch", F.explode("tokens").alias("term"))
    known = Vocabulary(vocab, vocab.count()).join_side(["epoch"])
    tc = ex.join(known, ["epoch", "term"]).groupBy("seq", "label_id", "epoch", "term_id").agg(F.count(F.lit(1)).alias("x"))
    inst = rows.select("seq", "label_id", "epoch").join(sizes, "epoch", "left").fillna(0, ["vsize"])
    scored = bayes.prequential(inst, tc, k, "vsize", keys=("epoch",))
    return scored.select("seq", F.col("epoch").cast("int"), "votes", "pred_id")


# ---------------------------------------------------------------- ingest


def ingest_validation_report(spark: SparkSession, root: str) -> DataFrame:
    """Per top folder: landings, files, paths, rewrites, unreadable, empty, invalid UTF-8,
    missing header markers and hidden paths."""
    f = landings(spark, root)
    listed = read_table(spark, root, "mailboxes").select(F.col("mailbox").alias("__m")).distinct()
    per_file = distinct_landings(
        f.select(
            "file_id",
            "path",
            "length",
            F.col("content").isNull().alias("unreadable"),
            (F.col("content").isNotNull() & ~T.is_valid_utf8("content")).alias("invalid"),
            (F.col("content").isNotNull() & (F.instr(F.col("content").cast("string"), T.HEADER_MARKER) == 0)).alias("no_marker"),
        )
    ).withColumn("mailbox", T.first_segment("path"))
    landing_counts = f.groupBy(T.first_segment("path").alias("mailbox")).agg(F.count(F.lit(1)).alias("landings"))
    per_path = per_file.groupBy("mailbox", "path").agg(F.count(F.lit(1)).alias("versions"))
    path_stats = per_path.groupBy("mailbox").agg(
        F.count(F.lit(1)).alias("paths"),
        F.sum(F.when(F.col("versions") > 1, 1).otherwise(0)).alias("rewritten"),
        F.sum(F.when(T.has_hidden_segment("path"), 1).otherwise(0)).alias("hidden"),
    )
    file_stats = per_file.groupBy("mailbox").agg(
        F.count(F.lit(1)).alias("files"),
        F.sum(F.col("unreadable").cast("int")).alias("unreadable"),
        F.sum(F.when(F.col("length") == 0, 1).otherwise(0)).alias("empty"),
        F.sum(F.col("invalid").cast("int")).alias("invalid_utf8"),
        F.sum(F.col("no_marker").cast("int")).alias("no_marker"),
    )
    out = landing_counts.join(file_stats, "mailbox").join(path_stats, "mailbox")
    out = out.join(listed, out["mailbox"] == listed["__m"], "left")
    return out.select(
        "mailbox",
        F.col("__m").isNotNull().alias("listed"),
        *[
            F.col(c).cast("long").alias(c)
            for c in ["landings", "files", "paths", "rewritten", "unreadable", "empty", "invalid_utf8", "no_marker", "hidden"]
        ],
    )



def mailbox_monthly_landings(spark: SparkSession, root: str) -> DataFrame:
    """Landing volume per top folder and UTC landing month: rows delivered, distinct files,
    bytes of the distinct files and unreadable files, to watch the archive grow."""
    f = landings(spark, root).select("file_id", "path", "landed_at", "length", F.col("content").isNull().alias("unreadable"))
    f = f.withColumn("mailbox", T.first_segment("path")).withColumn("month", F.date_trunc("month", T.utc("landed_at")))
    per_file = distinct_landings(f.select("file_id", "mailbox", "month", "length", "unreadable"))
    delivered = f.groupBy("mailbox", "month").agg(F.count(F.lit(1)).alias("landings"))
    files = per_file.groupBy("mailbox", "month").agg(
        F.count(F.lit(1)).alias("files"),
        F.sum("length").alias("bytes"),
        F.sum(F.col("unreadable").cast("long")).alias("unreadable"),
    )
    return delivered.join(files, ["mailbox", "month"]).select(
        "mailbox", F.to_date("month").alias("month"), F.col("landings").cast("long"), F.col("files").cast("long"),
        F.col("bytes").cast("long"), F.col("unreadable").cast("long"),
    )
