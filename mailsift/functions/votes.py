"""Column expressions over vote arrays: argmax, softmax, normalisation and formatting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Votes are rounded to this many decimals so that summation order cannot break exact ties.
VOTE_DECIMALS = 9


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def argmax(votes: Column | str) -> Column:
    """Lowest index holding the maximum among entries that are not NaN and above -1.

    NULL or empty votes, or votes with no such entry, predict class 0.
    """
    v = _col(votes)
    usable = F.filter(v, lambda x: ~F.isnan(x) & (x > F.lit(-1.0)))
    best = F.array_max(usable)
    return F.coalesce((F.array_position(v, best) - 1).cast("int"), F.lit(0))


def vote_at(votes: Column | str, index: Column | str) -> Column:
    """votes[index] as stored (NaN kept); 0 when votes is NULL or too short."""
    return F.coalesce(F.try_element_at(_col(votes), _col(index) + 1), F.lit(0.0))


def round_votes(votes: Column | str, decimals: int = VOTE_DECIMALS) -> Column:
    return F.transform(_col(votes), lambda x: F.round(x, decimals))


def softmax(scores: Column | str) -> Column:
    """softmax of an array of log scores, computed after subtracting the maximum."""
    s = _col(scores)
    top = F.array_max(s)
    ex = F.transform(s, lambda x: F.exp(x - top))
    total = F.aggregate(ex, F.lit(0.0), lambda acc, x: acc + x)
    return F.transform(ex, lambda x: x / total)


def normalise(votes: Column | str) -> Column:
    """Votes divided by their sum; all equal when the sum is zero."""
    v = _col(votes)
    total = F.aggregate(v, F.lit(0.0), lambda acc, x: acc + x)
    k = F.size(v).cast("double")
    return F.when(total == 0, F.transform(v, lambda x: F.lit(1.0) / k)).otherwise(F.transform(v, lambda x: x / total))


def two_decimals(x: Column | str) -> Column:
    """A number with at most two decimals, rounded half to even, no trailing zeros,
    no point when whole and no zero before the point (0.5 as '.5', -0.25 as '-.25')."""
    s = F.call_function("format_number", _col(x), F.lit("#.##"))
    s = F.regexp_replace(s, r"^(-?)0\.", "$1.")
    return F.when(s == "-0", F.lit("0")).otherwise(s)
