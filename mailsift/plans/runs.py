"""Reports over logged classification runs: predictions, matrices, curves and ensembles.

``vote_log`` holds every run's votes, made before learning each row. Replayed
rows are identical copies per ``(experiment_id, seq)`` and count once. The class
count K of a run is the length of its labels in ``experiments``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailsift.functions.votes import argmax, two_decimals, vote_at
from mailsift.operators import ensemble, metrics
from mailsift.sinks.metrics_csv import read_metrics_csv, write_metrics_csv as write_curves
from mailsift.session import cut_lineage, scratch_path
from mailsift.sources.tables import read_table


def experiments(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "experiments")


def max_classes(exps: DataFrame) -> int:
    """Largest label count over the runs (the width of class-indexed columns)."""
    m = exps.agg(F.max(F.size("labels")).alias("m")).first()["m"]
    return max(1, int(m or 1))


def distinct_votes(spark: SparkSession, root: str) -> DataFrame:
    """One ``vote_log`` row per ``(experiment_id, seq)``."""
    vl = read_table(spark, root, "vote_log")
    cols = [c for c in vl.columns if c not in ("experiment_id", "seq")]
    return vl.groupBy("experiment_id", "seq").agg(*[F.first(c).alias(c) for c in cols])


def predictions(spark: SparkSession, root: str) -> DataFrame:
    """Logged rows with ``pred_id``, ``correct``, ``true_score`` and the run's class count ``k``."""
    vl = distinct_votes(spark, root)
    sizes = experiments(spark, root).select("experiment_id", F.size("labels").alias("k"))
    pred = argmax("votes")
    return vl.join(sizes, "experiment_id", "left").select(
        "experiment_id",
        "seq",
        "path",
        "label",
        "label_id",
        "votes",
        "k",
        pred.alias("pred_id"),
        (pred == F.col("label_id")).alias("correct"),
        vote_at("votes", "label_id").alias("true_score"),
    )


def predict_class(spark: SparkSession, root: str) -> DataFrame:
    """Predicted class of every logged row, whether it is right, and the true class's score."""
    return predictions(spark, root).select("experiment_id", "seq", "pred_id", "correct", "true_score")


def misclassified(spark: SparkSession, root: str) -> DataFrame:
    """Logged rows each run classified wrongly, with the true and the predicted label."""
    p = predictions(spark, root).where(~F.col("correct"))
    labels = experiments(spark, root).select("experiment_id", "labels")
    return p.join(labels, "experiment_id", "left").select(
        "experiment_id", "seq", "path", "label", F.try_element_at("labels", F.col("pred_id") + 1).alias("pred_label")
    )


def explode_votes(spark: SparkSession, root: str) -> DataFrame:
    """One row per class score of every logged prediction."""
    vl = distinct_votes(spark, root)
    return vl.select("experiment_id", "seq", F.posexplode("votes").alias("class_id", "vote")).select(
        "experiment_id", "seq", F.col("class_id").cast("int"), "vote"
    )


def confusion_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Full K x K matrix per run, predictions as rows, zeros included."""
    p = predictions(spark, root)
    exps = experiments(spark, root)
    sizes = exps.select("experiment_id", F.size("labels").alias("k")).join(
        p.select("experiment_id").distinct(), "experiment_id"
    )
    return metrics.confusion_matrix(p, ["experiment_id"], sizes)


def accuracy_kappa(spark: SparkSession, root: str) -> DataFrame:
    """Accuracy and Cohen's kappa of each run over all its logged predictions."""
    kmax = max_classes(experiments(spark, root))
    return metrics.totals(predictions(spark, root), ["experiment_id"], kmax).select("experiment_id", "n", "accuracy", "kappa")


def precision_recall_f(spark: SparkSession, root: str) -> DataFrame:
    """Precision and recall averaged over all classes but the last, and their harmonic mean."""
    kmax = max_classes(experiments(spark, root))
    return metrics.totals(predictions(spark, root), ["experiment_id"], kmax).select(
        "experiment_id", "precision", "recall", "f_score"
    )


def run_curves(spark: SparkSession, root: str) -> DataFrame:
    kmax = max_classes(experiments(spark, root))
    return metrics.learning_curve(predictions(spark, root), ["experiment_id"], kmax)


def learning_curve(spark: SparkSession, root: str) -> DataFrame:
    """Cumulative metrics of each run after every logged prediction."""
    return run_curves(spark, root).select("experiment_id", "n", *metrics.METRIC_COLUMNS, "label")


def learning_curve_every(spark: SparkSession, root: str, every: int = 50) -> DataFrame:
    """The learning curve of each run at every ``every``-th prediction, for long runs."""
    return learning_curve(spark, root).where(F.col("n") % every == 0)


def format_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Each run's learning curve as the classifier's progress lines."""
    curve = run_curves(spark, root).join(experiments(spark, root).select("experiment_id", "learner"), "experiment_id")
    line = F.concat(
        F.lit("["),
        F.col("learner"),
        F.lit("] n:"),
        F.col("n").cast("string"),
        F.lit("\taccuracy:"),
        two_decimals("accuracy"),
        F.lit("\tkappa:"),
        two_decimals("kappa"),
        F.lit("\t"),
        F.col("label"),
    )
    return curve.select("experiment_id", "n", line.alias("line"))


def experiment_scoreboard(spark: SparkSession, root: str) -> DataFrame:
    """Final metrics and error count of every logged run, with its name and settings."""
    exps = experiments(spark, root)
    p = predictions(spark, root)
    kmax = max_classes(exps)
    tot = metrics.totals(p, ["experiment_id"], kmax)
    wrong = p.groupBy("experiment_id").agg(F.sum(F.when(F.col("correct"), 0).otherwise(1)).cast("long").alias("wrong"))
    return (
        tot.join(wrong, "experiment_id")
        .join(exps.select("experiment_id", "run_name", "learner", "online"), "experiment_id")
        .select("experiment_id", "run_name", "learner", "online", "n", *metrics.METRIC_COLUMNS, "wrong")
    )


def write_metrics_csv(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write each run's learning curve as CSV under its run name and learner; read it back."""
    out = out or scratch_path(spark, "metrics-csv")
    curve = run_curves(spark, root).join(experiments(spark, root).select("experiment_id", "run_name", "learner"), "experiment_id")
    write_curves(cut_lineage(curve.select("run_name", "learner", "n", *metrics.METRIC_COLUMNS)), out)
    return read_metrics_csv(spark, out)


def poisson_resample(spark: SparkSession, root: str) -> DataFrame:
    """Reproducible Poisson(1) training multiplicity of every logged row for every boosted member."""
    exps = experiments(spark, root).where(F.col("learner") == "perceptron").select("experiment_id", "seed", "ensemble_size")
    rows = distinct_votes(spark, root).select("experiment_id", "seq").join(exps, "experiment_id")
    rows = rows.select("experiment_id", "seq", "seed", F.explode(F.sequence(F.lit(0), F.col("ensemble_size") - 1)).alias("member_id"))
    k = ensemble.poisson_draw(F.col("seed"), F.col("seq"), F.col("member_id"), F.lit(1.0))
    return rows.select("experiment_id", "seq", F.col("member_id").cast("int"), k.alias("k"))


def distinct_members(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "ensemble_members").dropDuplicates(["experiment_id", "member_id"])


def member_weights(spark: SparkSession, root: str) -> DataFrame:
    """Log-odds vote weight of each boosted member from its right and wrong sums."""
    return ensemble.member_weights(distinct_members(spark, root))


def describe_ensemble(spark: SparkSession, root: str) -> DataFrame:
    """Each boosted ensemble as a table: members, sums, newest member and size."""
    return ensemble.describe_ensemble(distinct_members(spark, root))


def ensemble_vote(spark: SparkSession, root: str) -> DataFrame:
    """Boosted members' votes combined into one weighted vote per logged row."""
    exps = experiments(spark, root)
    mv = read_table(spark, root, "member_votes").dropDuplicates(["experiment_id", "member_id", "seq"])
    weights = ensemble.member_weights(distinct_members(spark, root))
    sizes = exps.select("experiment_id", F.size("labels").alias("k"))
    return ensemble.ensemble_vote(mv, weights, sizes, max_classes(exps))
