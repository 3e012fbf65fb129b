"""Sets of numbers as bits: gathered on the executors, a few kilobytes per part of the range."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_PART = 32768  # bits that bitmap_construct_agg holds


def collect_bits(rows: DataFrame, bit: Column, size: int) -> np.ndarray:
    """Bytes with every ``bit`` (0 to size - 1) set that occurs in ``rows``; never more than ``size`` / 8 of them."""
    numbered = rows.select(bit.alias("bit"))
    parts = numbered.groupBy(F.floor(F.col("bit") / _PART).alias("part")).agg(F.bitmap_construct_agg((F.col("bit") % _PART).cast("long")).alias("bits"))
    found = np.zeros(-(-size // _PART) * _PART // 8, np.uint8)
    for row in parts.toLocalIterator():
        found[row.part * _PART // 8 : (row.part + 1) * _PART // 8] = np.frombuffer(row.bits, np.uint8)
    return found


def has_bits(bits: np.ndarray, at: np.ndarray) -> np.ndarray:
    return (bits[at >> 3] >> (at & 7).astype(np.uint8)) & 1 == 1
