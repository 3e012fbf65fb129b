"""Evaluation of predictions: confusion matrix, accuracy, kappa, precision, recall, F.

The confusion matrix is ``C[pred][actual]``. Precision and recall are averaged over
all classes but the last by default (with two classes, the target's own score);
one zero denominator makes the average undefined (NULL). F is the harmonic mean
of the two averages. Kappa is Cohen's, 0 when undefined.

Inputs carry ``pred_id``, ``label_id`` and a per-row class count ``k`` (a column,
so one DataFrame can hold runs with different label sets). Class-indexed counts
are K columns, K being the largest class count present.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mailsift.operators.ordering import bucket_width, running_sums, seq_bucket

METRIC_COLUMNS = ["accuracy", "kappa", "precision", "recall", "f_score"]


def _indicator_sums(kmax: int) -> dict[str, Column]:
    one = F.lit(1).cast("long")
    zero = F.lit(0).cast("long")
    vals: dict[str, Column] = {"n": one}
    for c in range(kmax):
        vals[f"p{c}"] = F.when(F.col("pred_id") == c, one).otherwise(zero)
        vals[f"a{c}"] = F.when(F.col("label_id") == c, one).otherwise(zero)
        vals[f"d{c}"] = F.when((F.col("pred_id") == c) & (F.col("label_id") == c), one).otherwise(zero)
    return vals


def _with_metrics(df: DataFrame, kmax: int, k: Column, keep: Sequence[str], classes: str = "all_but_last") -> DataFrame:
    """Metric columns from count columns n, p_c, a_c, d_c and the class count ``k``.

    The K counts become three arrays first, so every formula is a higher-order
    function over them and the plan stays small for many classes.
    """
    upto = k - 1 if classes == "all_but_last" else k
    d = df.select(
        *keep,
        F.col("n").cast("double").alias("__n"),
        upto.alias("__upto"),
        F.array(*[F.col(f"p{c}") for c in range(kmax)]).alias("__p"),
        F.array(*[F.col(f"a{c}") for c in range(kmax)]).alias("__a"),
        F.array(*[F.col(f"d{c}") for c in range(kmax)]).alias("__d"),
    )
    n = F.col("__n")
    zero = F.lit(0).cast("long")
    correct = F.aggregate("__d", zero, lambda acc, x: acc + x)
    agreement = F.aggregate(F.zip_with("__p", "__a", lambda p, a: p.cast("double") * a), F.lit(0.0), lambda acc, x: acc + x)

    def averaged(den: str) -> Column:
        ratios = F.zip_with("__d", den, lambda x, y: F.try_divide(x.cast("double"), y.cast("double")))
        head = F.slice(ratios, 1, F.greatest(F.col("__upto"), F.lit(0)))
        total = F.aggregate(head, F.lit(0.0), lambda acc, x: acc + x)
        return F.try_divide(total, F.col("__upto").cast("double"))

    d = d.select(
        *keep,
        F.try_divide(correct.cast("double"), n).alias("accuracy"),
        F.try_divide(agreement, n * n).alias("__pe"),
        averaged("__p").alias("precision"),
        averaged("__a").alias("recall"),
    )
    kappa = F.coalesce(F.try_divide(F.col("accuracy") - F.col("__pe"), F.lit(1.0) - F.col("__pe")), F.lit(0.0))
    f_score = F.try_divide(2 * F.col("precision") * F.col("recall"), F.col("precision") + F.col("recall"))
    return d.select(*keep, "accuracy", kappa.alias("kappa"), "precision", "recall", f_score.alias("f_score"))


def learning_curve(
    preds: DataFrame,
    keys: Sequence[str],
    kmax: int,
    order_col: str = "seq",
    extra: Sequence[str] = ("label",),
    classes: str = "all_but_last",
    width: int | None = None,
    start: DataFrame | None = None,
) -> DataFrame:
    """Cumulative metrics after every row, per ``keys``, in ``order_col`` order.

    ``preds`` has one row per prediction with ``pred_id``, ``label_id`` and ``k``.
    Output: ``keys..., n`` (1-based position), the five metrics and ``extra`` columns.
    ``start`` optionally holds counts from earlier rows (``keys..., n, p0.., a0.., d0..``,
    as :func:`counts` returns), which offset every running count.
    """
    width = bucket_width(preds, order_col) if width is None else width
    sums = running_sums(preds, keys, [order_col], seq_bucket(order_col, width), _indicator_sums(kmax), inclusive=True)
    if start is not None:
        names = list(_indicator_sums(kmax))
        base = start.select(*keys, *[F.col(n).alias(f"__s_{n}") for n in names])
        sums = (sums.crossJoin(F.broadcast(base)) if not keys else sums.join(F.broadcast(base), list(keys), "left")).select(
            *[c for c in sums.columns if c not in names],
            *[(F.col(n) + F.coalesce(F.col(f"__s_{n}"), F.lit(0))).alias(n) for n in names],
        )
    sums = sums.withColumn("__nl", F.col("n").cast("long"))
    out = _with_metrics(sums, kmax, F.col("k"), [*keys, "__nl", *extra, order_col], classes)
    return out.withColumnRenamed("__nl", "n")


def counts(preds: DataFrame, keys: Sequence[str], kmax: int, start: DataFrame | None = None) -> DataFrame:
    """Confusion counts per ``keys`` (``n, p_c, a_c, d_c``), added to ``start`` when given."""
    names = list(_indicator_sums(kmax))
    agg = preds.groupBy(*keys).agg(*[F.sum(c).alias(name) for name, c in _indicator_sums(kmax).items()])
    if start is None:
        return agg
    both = agg.unionByName(start.select(*keys, *names))
    return both.groupBy(*keys).agg(*[F.sum(n).alias(n) for n in names])


def totals(preds: DataFrame, keys: Sequence[str], kmax: int, classes: str = "all_but_last") -> DataFrame:
    """Metrics over all rows per ``keys``: ``keys..., n, accuracy, kappa, precision, recall, f_score``."""
    agg = preds.groupBy(*keys).agg(
        F.max("k").alias("k"), *[F.sum(c).alias(name) for name, c in _indicator_sums(kmax).items()]
    )
    agg = agg.withColumn("__nl", F.col("n").cast("long"))
    out = _with_metrics(agg, kmax, F.col("k"), [*keys, "__nl"], classes)
    return out.withColumnRenamed("__nl", "n").select(*keys, "n", *METRIC_COLUMNS)


def scores_from_counts(counts: DataFrame, keys: Sequence[str], kmax: int, classes: str = "all_but_last") -> DataFrame:
    """Metrics from stored counts (``keys..., k, n, p_c, a_c, d_c``)."""
    c = counts.withColumn("__nl", F.col("n").cast("long"))
    return _with_metrics(c, kmax, F.col("k"), [*keys, "__nl"], classes).withColumnRenamed("__nl", "n")


def class_grid(sizes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Every ``(pred_id, label_id)`` pair in ``0..k-1`` per group of ``sizes`` (``keys..., k``)."""
    grid = sizes.select(*keys, "k", F.explode(F.sequence(F.lit(0), F.col("k") - 1)).alias("pred_id")).withColumn(
        "label_id", F.explode(F.sequence(F.lit(0), F.col("k") - 1))
    )
    return grid.select(*keys, F.col("pred_id").cast("int"), F.col("label_id").cast("int"))


def confusion_matrix(preds: DataFrame, keys: Sequence[str], sizes: DataFrame) -> DataFrame:
    """All K x K cells per ``keys``, zeros included: ``keys..., pred_id, label_id, n``.

    ``sizes`` gives ``keys..., k`` for every group to report.
    """
    counts = preds.groupBy(*keys, "pred_id", "label_id").agg(F.count(F.lit(1)).alias("n"))
    grid = class_grid(sizes, keys)
    return grid.join(counts, [*keys, "pred_id", "label_id"], "left").select(
        *keys, "pred_id", "label_id", F.coalesce("n", F.lit(0)).cast("long").alias("n")
    )
