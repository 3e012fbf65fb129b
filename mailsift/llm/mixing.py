"""Mixing sources to target weights: fixed-size samples by Pareto order sampling within each source."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mailsift.operators.ordering import running_rank
from mailsift.session import cut_lineage

#: Words of the mix as a share of all words.
TOTAL_SHARE = 1.5
#: Copies of a document at most, and words of a source's target for each of its own at most.
MAX_COPIES = 2
#: Slices of a source's sampling order that are summed before any rows are ranked.
SLICES = 1 << 16
#: Steps of the documents' weights.
LEVELS = 16
#: Weight of a document, from 0 to 1, by its whole row (a struct) and its size in words.
Preference = Callable[[Column, Column], Column]


def repeating_weights(rank: Column) -> Column:
    """5, 2, 1, 5, 2, 1, ... by position of the source."""
    return F.element_at(F.array(F.lit(5), F.lit(2), F.lit(1)), (rank % 3 + 1).cast("int"))


def fuller_texts(row: Column, size: Column) -> Column:
    """Weight of a document: half for a text without words, rising to 1 at 256 words."""
    return 0.5 + F.least(size, F.lit(256)) / 512


def _shared(items: DataFrame, group: list[str], total: Column, order: list[Column]) -> DataFrame:
    """What each item (``size``, ``weight``) gets of its group's total by weight.

    None gets more than MAX_COPIES times its size; what it can't take is shared again by the others. Those that reach their
    limit are the ones with the smallest limit for their weight, so running sums in that order find the common rate
    without repeated rounds.
    """
    every = Window.partitionBy(*group)
    full = F.col("size") * F.lit(float(MAX_COPIES))
    limit = full / F.col("weight")
    ascending = every.orderBy(limit, *order)
    before = F.coalesce(F.sum(full).over(ascending.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    left = F.sum("weight").over(ascending.rowsBetween(0, Window.unboundedFollowing))
    rate = (total - before) / left  # with all before at their limits, and no other
    common = F.max(F.when(F.col("rate") <= F.col("limit"), F.col("rate"))).over(every)
    rated = items.withColumn("limit", limit).withColumn("rate", rate)
    return rated.withColumn("share", F.coalesce(F.least(full, common * F.col("weight")), full)).drop("limit", "rate")


def source_targets(sizes: DataFrame, weigh: Callable[[Column], Column] = repeating_weights, total_share: float = TOTAL_SHARE) -> DataFrame:
    """``target``: words that the mix takes of each source.

    ``sizes`` has one row per source (source, source_size). Sources are ordered by code point, NULL last, and
    share ``total_share`` of all words by weight, none above MAX_COPIES times its size.
    """
    everything = Window.partitionBy()  # over one row per source
    by_name = F.asc_nulls_last("source")
    weighted = sizes.withColumn("size", F.col("source_size")).withColumn("weight", weigh(F.row_number().over(everything.orderBy(by_name)) - 1))
    shared = _shared(weighted, [], F.sum("size").over(everything) * total_share, [by_name])
    return shared.select("source", "source_size", F.col("share").alias("target"))


def chance(seed: int) -> Column:
    """A row's own random number from 0 to 1, which follows from its ``doc_id``, ``text`` and the seed."""
    return F.shiftrightunsigned(F.xxhash64("doc_id", "text", F.lit(seed)), 11) * F.lit(2.0**-53)


def _measured(docs: DataFrame, prefer: Preference, seed: int) -> DataFrame:
    """Whole rows with what the sampling needs of them; ``level`` is the document's weight in steps."""
    size = F.size(F.array_remove(F.split("text", r"[\x20\x09-\x0D]+"), "")).cast("long")
    size = F.when(F.col("text").isNull(), 0).otherwise(size)
    rows = docs.select(F.struct("*").alias("row"), "doc_id", F.xxhash64("text").alias("text_hash"), "source", size.alias("size"), chance(seed).alias("chance"))
    level = F.ceil(F.coalesce(prefer(F.col("row"), F.col("size")), F.lit(0.0)) * LEVELS)
    return rows.withColumn("level", F.greatest(F.lit(1), F.least(F.lit(LEVELS), level)).cast("int"))


def _inclusion(measured: DataFrame, weigh: Callable[[Column], Column], total_share: float) -> DataFrame:
    """How often the documents of each source and level are taken: ``certain`` copies, and ``odds`` of one more.

    ``wanted`` are the source's words that the certain copies leave open.
    """
    levels = measured.groupBy("source", "level").agg(F.sum("size").alias("size"))
    targets = source_targets(levels.groupBy("source").agg(F.sum("size").alias("source_size")), weigh, total_share)
    targets = targets.withColumnRenamed("source", "of")
    known = levels.join(targets, F.col("source").eqNullSafe(F.col("of"))).drop("of").withColumn("weight", F.greatest("size", F.lit(1)) * F.col("level"))
    copies = F.coalesce(F.try_divide("share", "size"), F.lit(0.0))
    known = _shared(known, ["source"], F.col("target"), [F.col("level")]).withColumn("certain", F.floor(copies)).withColumn("chances", copies - F.floor(copies))
    wanted = F.col("target") - F.sum(F.col("certain") * F.col("size")).over(Window.partitionBy("source"))
    odds = F.when(F.col("chances") > 0, F.col("chances") / (1 - F.col("chances")))
    return known.select(F.col("source").alias("of"), F.col("level").alias("at_level"), "source_size", "target", "certain", odds.alias("odds"), wanted.alias("wanted"))


def draw(
    docs: DataFrame,
    weigh: Callable[[Column], Column] = repeating_weights,
    total_share: float = TOTAL_SHARE,
    seed: int = 7,
    prefer: Preference = fuller_texts,
) -> DataFrame:
    """How often the mix takes each row of ``docs`` (doc_id, text, source).

    Returns the whole row as ``row``, its ``size`` in words, ``source_size`` and ``target`` of its source, and ``copies``.
    A source's target is shared by its documents by the weights (0 to 1) that ``prefer`` gives their rows and sizes. What a
    document is due, in copies of itself, is certain in its whole part. The rest is its chance of one more: documents are ordered
    by random odds over inclusion odds, and taken from the start until the target's words are reached, to the nearest
    document; of equal rows, as many as are needed. Reruns agree. A NULL text has size 0; a NULL source is a source of its own.

    No source is ever sorted as a whole: the order is cut into slices, whose sums tell in which slice a source's
    sample ends, and only the rows of that slice are ranked.
    """
    rows = _measured(docs, prefer, seed)
    measured = cut_lineage(rows.drop("row"))
    plan = cut_lineage(_inclusion(measured, weigh, total_share))  # a row for each source and level

    planned = F.col("source").eqNullSafe(F.col("of")) & (F.col("level") == F.col("at_level"))
    order = F.col("chance") / (1 - F.col("chance")) / F.col("odds")
    slice_of = F.floor(F.col("order") / (1 + F.col("order")) * SLICES)
    ranked = measured.join(plan, planned).withColumn("order", order).withColumn("slice", slice_of).where("slice is not null")
    slices = ranked.groupBy("source", "slice").agg(F.sum("size").alias("words"), F.first("wanted").alias("wanted"))
    ended = F.sum("words").over(Window.partitionBy("source").orderBy("slice"))
    last = slices.withColumn("ended", ended).where("ended > wanted").groupBy(F.col("source").alias("last_of"))
    last = cut_lineage(last.agg(F.min(F.struct("slice", (F.col("ended") - F.col("words")).alias("before"))).alias("last")))

    same = F.col("source").eqNullSafe(F.col("last_of"))
    edge = ranked.join(last, same).where("slice = last.slice")
    edge = edge.groupBy("source", "order", "doc_id", "text_hash", "size").agg(F.count("*").alias("edge_all"), F.first("wanted").alias("wanted"), F.first("last.before").alias("before"))
    earlier = Window.partitionBy("source").orderBy("order", "doc_id", "text_hash").rowsBetween(Window.unboundedPreceding, -1)
    left = F.col("wanted") - F.col("before") - F.coalesce(F.sum(F.col("size") * F.col("edge_all")).over(earlier), F.lit(0))
    fitting = F.when(F.col("size") > 0, F.floor(F.try_divide(left, "size") + 0.5)).when(left >= 0, F.col("edge_all")).otherwise(0)
    edge = edge.withColumn("edge_rows", F.least(fitting, F.col("edge_all"))).where("edge_rows > 0")
    edge = edge.select(F.col("doc_id").alias("edge_id"), F.col("text_hash").alias("edge_hash"), F.col("source").alias("edge_source"), "edge_all", "edge_rows")

    at_edge = F.col("doc_id").eqNullSafe(F.col("edge_id")) & (F.col("text_hash") == F.col("edge_hash")) & F.col("source").eqNullSafe(F.col("edge_source"))
    drawn = rows.join(plan, planned).join(last, same, "left").withColumn("order", order).withColumn("slice", slice_of).join(edge, at_edge, "left")
    result = lambda more: ["row", "size", "source_size", "target", (F.col("certain") + F.coalesce(more, F.lit(False)).cast("long")).alias("copies")]
    some = F.coalesce(F.col("edge_rows") < F.col("edge_all"), F.lit(False))
    sampled = (F.col("slice") < F.col("last.slice")) | F.col("edge_rows").isNotNull()
    if edge.where(some).isEmpty():
        return drawn.select(*result(sampled))
    equal = cut_lineage(drawn.where(some).withColumn("number", F.monotonically_increasing_id()))
    equal = running_rank(equal, ["source"], ["number"], F.shiftright("number", 33))  # one group of equal rows for each source
    return drawn.where(~some).select(*result(sampled)).union(equal.select(*result(F.col("rank") < F.col("edge_rows"))))


def mix(docs: DataFrame, **settings) -> DataFrame:
    """``docs`` with every row as often as ``draw`` takes it."""
    drawn = draw(docs, **settings).where("copies > 0")
    return drawn.select("row", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("row.*")
