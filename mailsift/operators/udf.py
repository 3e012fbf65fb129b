"""User code as Spark operators: row expansion and per-key state.

``flat_map`` runs a user function that turns one row into zero or more rows,
over Arrow batches with ``mapInPandas`` (no shuffle, no row-at-a-time UDF
boundary). ``stateful_map`` keeps user state per key across the triggers of a
stream with ``applyInPandasWithState``.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from itertools import islice

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

# Most rows that a task holds before it passes them on.
MAX_ROWS_OUT = 50_000


def flat_map(
    df: DataFrame, fn: Callable[[dict], Iterable[tuple]], schema: T.StructType | str, keep: Sequence[str] = ()
) -> DataFrame:
    """Apply ``fn`` to every row (as a dict); each returned tuple becomes a row.

    Output columns are ``keep`` (copied from the input row) followed by the
    fields of ``fn``'s tuples, as described by ``schema`` (which names them all).
    """
    out_schema = T._parse_datatype_string(schema) if isinstance(schema, str) else schema
    names = out_schema.fieldNames()
    keep = list(keep)

    def expand(batches):
        for pdf in batches:
            rows = (tuple(rec[k] for k in keep) + tuple(t) for rec in pdf.to_dict("records") for t in fn(rec))
            while out := list(islice(rows, MAX_ROWS_OUT)):
                yield pd.DataFrame.from_records(out, columns=names)

    return df.mapInPandas(expand, out_schema)


# Running count and total per key, ordered by (ts with NULL first, event_id).
RUNNING_STATE = T.StructType(
    [
        T.StructField("ts", T.ArrayType(T.LongType())),
        T.StructField("event_id", T.ArrayType(T.LongType())),
        T.StructField("cnt", T.ArrayType(T.LongType())),
        T.StructField("vsum", T.ArrayType(T.DoubleType())),
    ]
)
RUNNING_OUTPUT = "user_id bigint, ts timestamp_ntz, event_id bigint, n bigint, total double"
_NULL_TS = np.iinfo(np.int64).min


def running_totals_by_key(key: tuple, batches: Iterable[pd.DataFrame], state: GroupState) -> Iterable[pd.DataFrame]:
    """State: the key's distinct (ts, event_id) groups with their row counts and value sums.

    New rows are merged in; every group from the first changed position on is
    emitted again with its new running count and total, so the latest emission
    per group is right whatever the trigger boundaries.
    """
    if state.exists:
        ts, eid, cnt, vsum = state.get
        groups = {(t, e): [c, v] for t, e, c, v in zip(ts, eid, cnt, vsum)}
    else:
        groups = {}
    first_changed = None
    for pdf in batches:
        t = pd.to_datetime(pdf["ts"]).to_numpy().astype("datetime64[us]").astype(np.int64)
        for ti, ei, vi in zip(t, pdf["event_id"].to_numpy(), pdf["value"].to_numpy(dtype=float)):
            g = (int(ti), int(ei))
            cur = groups.setdefault(g, [0, 0.0])
            cur[0] += 1
            cur[1] += 0.0 if np.isnan(vi) else float(vi)
            first_changed = g if first_changed is None or g < first_changed else first_changed
    order = sorted(groups)
    state.update(([g[0] for g in order], [g[1] for g in order], [groups[g][0] for g in order], [groups[g][1] for g in order]))
    if first_changed is None:
        return
    rows = []
    n, total = 0, 0.0
    for g in order:
        n += groups[g][0]
        total += groups[g][1]
        if g >= first_changed:
            rows.append((key[0], None if g[0] == _NULL_TS else pd.Timestamp(g[0], unit="us"), g[1], n, total))
    yield pd.DataFrame.from_records(rows, columns=["user_id", "ts", "event_id", "n", "total"])


def stateful_map(stream: DataFrame, keys: Sequence[str], fn, output_schema: str, state_schema: T.StructType) -> DataFrame:
    """Group a stream by ``keys`` and keep ``fn``'s state per key across triggers (update mode)."""
    return stream.groupBy(*keys).applyInPandasWithState(
        fn, output_schema, state_schema, "update", GroupStateTimeout.NoTimeout
    )
