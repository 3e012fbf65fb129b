"""Order-sensitive operators: running sums, source merging and the warm-up split.

``Window.orderBy(seq)`` without a partition sends every row to one task, and a
window partitioned by a hot key sends that key's rows to one task. Running sums
here are computed in order-preserving buckets instead:

1. each row gets a bucket that grows with its order (``seq div width``, or a day);
2. the totals per key and bucket are aggregated, with map-side combining;
3. an exclusive running sum over those totals (one row per key and bucket) gives
   each bucket its offset;
4. the offsets are joined back and a window partitioned by key *and* bucket adds
   the running sum inside the bucket.

No task ever holds more than one bucket of one key, whatever the skew.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mailsift.functions.text import first_segment
from mailsift.session import cut_lineage

# Rows per bucket that one task sorts for a running sum.
DEFAULT_BUCKET_ROWS = 1 << 17
_BUCKET = "__bucket"


# Width meaning "all rows fit in one bucket": running sums then need no bucket offsets.
SINGLE_BUCKET = 0


def bucket_width(df: DataFrame, order_col: str, rows_per_bucket: int = DEFAULT_BUCKET_ROWS) -> int:
    """Width of ``order_col div width`` buckets that hold about ``rows_per_bucket`` rows,
    or ``SINGLE_BUCKET`` when all rows fit in one."""
    row = df.agg(F.min(order_col).alias("lo"), F.max(order_col).alias("hi"), F.count(F.lit(1)).alias("n")).first()
    if row is None or row["n"] == 0 or row["lo"] is None or row["n"] <= rows_per_bucket:
        return SINGLE_BUCKET
    buckets = max(1, math.ceil(row["n"] / max(1, rows_per_bucket)))
    return max(1, math.ceil((row["hi"] - row["lo"] + 1) / buckets))


def seq_bucket(order_col: str, width: int) -> Column | None:
    """Order-preserving bucket of ``order_col``; None for ``SINGLE_BUCKET``."""
    if width == SINGLE_BUCKET:
        return None
    return F.floor(F.col(order_col) / F.lit(width)).cast("long")


def day_bucket(ts_col: str) -> Column:
    return F.to_date(F.col(ts_col))


def with_quantile_buckets(df: DataFrame, order: Column, name: str = "__qbucket", rows_per_bucket: int = DEFAULT_BUCKET_ROWS) -> tuple[DataFrame, bool]:
    """Add an order-preserving bucket holding about ``rows_per_bucket`` rows each.

    Boundaries are approximate quantiles of ``order`` (a numeric or timestamp
    expression), applied by binary search in the JVM, so bursts of rows in a narrow
    range are split across buckets. Returns the frame and whether more than one
    bucket was needed (with one bucket the column is constant 0).
    """
    from pyspark.ml.feature import Bucketizer

    d = df.withColumn("__qorder", order.cast("double"))
    n = d.count()
    buckets = math.ceil(n / max(1, rows_per_bucket)) if n else 1
    if buckets <= 1:
        return d.withColumn(name, F.lit(0.0)).drop("__qorder"), False
    probs = [i / buckets for i in range(1, buckets)]
    cuts = sorted(set(x for x in d.approxQuantile("__qorder", probs, 1.0 / (10 * buckets)) if x is not None))
    splits = [-float("inf"), *cuts, float("inf")]
    out = Bucketizer(splits=splits, inputCol="__qorder", outputCol=name, handleInvalid="keep").transform(d)
    return out.drop("__qorder"), True


def with_range_buckets(df: DataFrame, order: Sequence[str], name: str, rows_per_bucket: int = DEFAULT_BUCKET_ROWS) -> tuple[DataFrame, bool]:
    """As ``with_quantile_buckets``, for an order by several columns: rows that tie in the first are split by the next.

    Spark samples the whole sort key to cut the ranges. Rows are written with their bucket, so give it narrow ones.
    """
    buckets = math.ceil(df.count() / max(1, rows_per_bucket))
    if buckets <= 1:
        return df.withColumn(name, F.lit(0)), False
    return cut_lineage(df.repartitionByRange(buckets, *order).withColumn(name, F.spark_partition_id())), True


def running_sums(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str | Column],
    bucket: Column | None,
    values: Mapping[str, Column],
    inclusive: bool = True,
) -> DataFrame:
    """Add running sums of ``values`` per ``keys`` in ``order`` (columns named as the mapping keys).

    ``bucket`` must not decrease along ``order`` within a key. With ``inclusive`` the
    row itself is counted, otherwise only the rows before it. NULL keys form a key
    of their own. A ``bucket`` of None means the input is known to be small (one
    bucket): the window then runs per key directly.
    """
    keys = list(keys)
    names = list(values)
    end = 0 if inclusive else -1
    if bucket is None:
        w = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, end)
        kept = [c for c in df.columns if c not in names]
        return df.select(
            *kept, *[F.coalesce(F.sum(F.coalesce(values[n], F.lit(0))).over(w), F.lit(0)).alias(n) for n in names]
        )
    tmp = {n: f"__v_{i}" for i, n in enumerate(names)}
    d = df.select("*", bucket.alias(_BUCKET), *[F.coalesce(values[n], F.lit(0)).alias(tmp[n]) for n in names])

    totals = d.groupBy(*keys, _BUCKET).agg(*[F.sum(tmp[n]).alias(tmp[n]) for n in names])
    before = Window.partitionBy(*keys).orderBy(_BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *[F.col(k).alias(f"__k_{i}") for i, k in enumerate(keys)],
        F.col(_BUCKET).alias("__ob"),
        *[F.coalesce(F.sum(tmp[n]).over(before), F.lit(0)).alias(f"__off_{i}") for i, n in enumerate(names)],
    )
    cond = F.col(_BUCKET) == F.col("__ob")
    for i, k in enumerate(keys):
        cond = cond & F.col(k).eqNullSafe(F.col(f"__k_{i}"))
    joined = d.join(offsets, cond, "left")

    inside = Window.partitionBy(*keys, _BUCKET).orderBy(*order).rowsBetween(Window.unboundedPreceding, end)
    kept = [c for c in df.columns if c not in names]
    return joined.select(
        *kept,
        *[
            (F.coalesce(F.col(f"__off_{i}"), F.lit(0)) + F.coalesce(F.sum(tmp[n]).over(inside), F.lit(0))).alias(n)
            for i, n in enumerate(names)
        ],
    )


def running_rank(
    df: DataFrame, keys: Sequence[str], order: Sequence[str | Column], bucket: Column, name: str = "rank"
) -> DataFrame:
    """0-based rank of each row within its key in ``order``, computed in buckets."""
    return running_sums(df, keys, order, bucket, {name: F.lit(1).cast("long")}, inclusive=False)


def merge_sources(files: DataFrame, labels: Sequence[str], label_col: str = "label", rows_per_bucket: int = DEFAULT_BUCKET_ROWS) -> DataFrame:
    """Interleave per-label sources in turn: ``seq = rank * K + label_id``.

    ``files`` holds one row per file with ``path``, ``landed_at`` and ``file_id``;
    the label is the first path segment and must be one of ``labels``, whose order
    gives ``label_id``. The rank is 0-based by ``(landed_at, file_id)`` within the
    label, so the first files of all labels come before any second file.
    """
    k = len(labels)
    label_array = F.array(*[F.lit(x) for x in labels])
    d = files.withColumn(label_col, first_segment("path")).withColumn(
        "label_id", (F.array_position(label_array, F.col(label_col)) - 1).cast("int")
    )
    d = d.where(F.col("label_id") >= 0)
    d, many = with_range_buckets(d, ["landed_at", "file_id"], "__qb", rows_per_bucket)
    ranked = running_rank(d, [label_col], ["landed_at", "file_id"], F.col("__qb") if many else None, "__rank")
    return ranked.withColumn("seq", (F.col("__rank") * F.lit(k) + F.col("label_id")).cast("long")).drop("__rank", "__qb")


def first_rows_cutoff(df: DataFrame, size: int, order_col: str = "seq") -> int | None:
    """The largest ``order_col`` among the ``size`` smallest values (None when empty)."""
    if size <= 0:
        return None
    top = df.select(order_col).orderBy(order_col).limit(size).agg(F.max(order_col).alias("m")).first()
    return None if top is None else top["m"]


def warmup_split(df: DataFrame, size: int, order_col: str = "seq") -> DataFrame:
    """Mark the ``size`` smallest ``order_col`` values as the warm-up (never ``seq < size``)."""
    cutoff = first_rows_cutoff(df, size, order_col)
    flag = F.lit(False) if cutoff is None else F.col(order_col) <= F.lit(cutoff)
    return df.withColumn("is_warmup", flag)
