"""URL filters: a few rules on hosts and paths, and a list of addresses held as a cascade of Bloom filters."""

from __future__ import annotations

import math
from functools import reduce
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mailsift.llm.bitmaps import collect_bits, has_bits
from mailsift.session import cut_lineage

#: Largest first level of a cascade. A longer list is dealt to several cascades, each for a part of all keys.
MAX_BYTES = 64 << 20


class Rule(NamedTuple):
    """``site`` is a host and the start of a path, like ``example.org/en/``; it holds for subdomains too."""

    site: str
    verdict: str


def address(url: Column) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path of a URL, without query and fragment; both empty for NULL or no ``://``."""
    part = lambda i: F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", i), F.lit(""))
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.translate(part(1), upper, upper.lower()), part(2)


def matching_rule(host: Column, path: Column, rules: list[Rule], value: str = "site") -> Column:
    """``site`` or ``verdict`` of the longest rule that fits, else NULL. Each rule is an expression, so keep them to hundreds."""
    found = []
    for rule in sorted(rules, key=lambda r: (-len(r.site), r.site)):
        site, slash, start = rule.site.partition("/")
        fits = ((host == site) | host.endswith("." + site)) & path.startswith(slash + start)
        found.append(F.when(fits, F.lit(getattr(rule, value))))
    return F.coalesce(*found, F.lit(None).cast("string"))


class Level(NamedTuple):
    bits: np.ndarray
    size: int
    hashes: int


def _spots(first: np.ndarray, second: np.ndarray, level: int, size: int, i: int) -> np.ndarray:
    """Bit of the i-th hash at a level, from two independent 64-bit hashes of a key."""
    mixed = (first.astype("u8") + np.uint64(2 * level + 1) * np.uint64(0x9E3779B97F4A7C15)) ^ (second.astype("u8") * np.uint64(2 * (level * 64 + i) + 1))
    mixed = (mixed ^ (mixed >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return ((mixed ^ (mixed >> np.uint64(29))) % np.uint64(size)).astype(np.int64)


def _depth(first: np.ndarray, second: np.ndarray, levels: list[Level]) -> np.ndarray:
    """How many levels in a row claim each key."""
    depth, inside = np.zeros(len(first), np.int64), np.arange(len(first))
    for number, level in enumerate(levels):
        for i in range(level.hashes):
            at = _spots(first[inside], second[inside], number, level.size, i)
            inside = inside[has_bits(level.bits, at)]
        depth[inside] += 1
    return depth


def _hashes(key: Column) -> list[Column]:
    return [F.xxhash64(key), F.xxhash64(F.lit(1), key)]  # the second starts from another state, so equal first ones differ in it


class Cascade(NamedTuple):
    """Exact membership for every key of the universe that it was built over."""

    levels: list[Level]

    def has(self, key: Column) -> Column:
        """Whether a key is listed: level 0 holds the listed keys, level 1 the others that it wrongly claims, and so on."""
        levels = self.levels

        @F.pandas_udf("boolean")
        def listed(first: pd.Series, second: pd.Series) -> pd.Series:
            return pd.Series(_depth(first.to_numpy(), second.to_numpy(), levels) % 2 == 1)

        return listed(*_hashes(key))


def build_cascades(universe: DataFrame, listed: DataFrame, max_bytes: int = MAX_BYTES) -> list[Cascade]:
    """Cascades over all values of ``key`` in both tables; ``part_of`` tells a key's place in the list.

    NULL keys are ignored; repeated ones count once. Level by level, the keys still claimed wrongly are set as bits
    on the executors, and only the finished bits reach the driver.
    """
    both = universe.select("key", F.lit(False).alias("listed")).union(listed.select("key", F.lit(True))).where("key is not null")
    keys = both.groupBy(*[h.alias(n) for h, n in zip(_hashes(F.col("key")), ("first", "second"), strict=True)]).agg(F.max("listed").alias("listed"))
    keys = cut_lineage(keys)
    total, wanted = keys.agg(F.count("*"), F.count_if("listed")).first()
    parts = max(1, math.ceil(_level_size(wanted, _first_share(total, wanted))[0] / (8 * max_bytes)))
    return [_build(keys.where(F.pmod("second", F.lit(parts)) == part)) for part in range(parts)]


def part_of(key: Column, parts: int) -> Column:
    return F.pmod(_hashes(key)[1], F.lit(parts))


def _first_share(total: int, wanted: int) -> float:
    """Share of the keys that aren't listed which the first level may claim."""
    return min(0.5, math.sqrt(2) * wanted / max(1, total - wanted))


def _level_size(wanted: int, share: float) -> tuple[int, int]:
    """Bits and hashes of a level that holds ``wanted`` keys and claims ``share`` of the others."""
    hashes = max(1, round(-math.log2(share))) if wanted else 1
    return max(64, math.ceil(wanted * hashes / math.log(2))), hashes


def _build(keys: DataFrame) -> Cascade:
    total, wanted = keys.agg(F.count("*"), F.count_if("listed")).first()
    share, levels = _first_share(total, wanted), []
    while wanted:
        levels = [*levels, _fill(keys, levels, *_level_size(wanted, share))]
        wanted, share = _claimed(keys, levels).count(), 0.5
        if len(levels) > 200:
            raise ValueError("keys can't be told apart by their hashes")
    return Cascade(levels)


def _claimed(keys: DataFrame, levels: list[Level]) -> DataFrame:
    """Keys that all levels claim, though the last one doesn't hold them."""

    @F.pandas_udf("boolean")
    def claimed(first: pd.Series, second: pd.Series) -> pd.Series:
        return pd.Series(_depth(first.to_numpy(), second.to_numpy(), levels) == len(levels))

    return keys.where(F.col("listed") == (len(levels) % 2 == 0)).where(claimed("first", "second"))


def _fill(keys: DataFrame, levels: list[Level], size: int, hashes: int) -> Level:
    number = len(levels)

    @F.pandas_udf("array<long>")
    def spots(first: pd.Series, second: pd.Series) -> pd.Series:
        return pd.Series(list(np.stack([_spots(first.to_numpy(), second.to_numpy(), number, size, i) for i in range(hashes)], 1)))

    claimed = _claimed(keys, levels).select(F.explode(spots("first", "second")).alias("spot"))
    return Level(collect_bits(claimed, F.col("spot"), size), size, hashes)


def judge_urls(pages: DataFrame, rules: list[Rule], listed: DataFrame, max_bytes: int = MAX_BYTES) -> DataFrame:
    """page_id, host, path, rule and verdict (``allow`` or ``block``) of every row of ``pages`` (page_id, url).

    The longest rule that fits decides; without one, addresses in ``listed`` (key: host and path) are blocked.
    """
    host, path = address(F.col("url"))
    parts = pages.select("page_id", host.alias("host"), path.alias("path")).withColumn("key", F.concat("host", "path"))
    cascades = build_cascades(parts, listed, max_bytes)
    of_part = lambda i: parts.where(part_of(F.col("key"), len(cascades)) == i) if len(cascades) > 1 else parts
    judged = reduce(DataFrame.union, [of_part(i).withColumn("is_listed", cascade.has(F.col("key"))) for i, cascade in enumerate(cascades)])
    rule, said = (matching_rule(F.col("host"), F.col("path"), rules, value) for value in ("site", "verdict"))
    return judged.select("page_id", "host", "path", rule.alias("rule"), F.coalesce(said, F.when(F.col("is_listed"), "block").otherwise("allow")).alias("verdict"))
