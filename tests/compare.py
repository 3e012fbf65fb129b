"""Helpers to compare Spark results with DuckDB SQL or with plain Python rows."""

from __future__ import annotations

import datetime
import math

import duckdb

TABLES = [
    "mail_files", "mailboxes", "stop_words", "experiments", "vote_log", "member_votes",
    "ensemble_members", "documents", "labels", "events",
]


def duck_rows(root: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, rel.fetchall()


def norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        r = round(v, 6)
        return 0.0 if r == 0 else r
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((norm(k), norm(x)) for k, x in v.items()))
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None) if v.tzinfo is None else v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    return v


def normalized(rows, cols):
    return sorted((tuple(norm(r[c] if not isinstance(r, tuple) else r[i]) for i, c in enumerate(cols)) for r in rows), key=repr)


def assert_same_as_sql(df, root: str, sql: str) -> None:
    cols, expected = duck_rows(root, sql)
    assert df.columns == cols, (df.columns, cols)
    got = sorted((tuple(norm(x) for x in r) for r in df.collect()), key=repr)
    exp = sorted((tuple(norm(x) for x in r) for r in expected), key=repr)
    assert len(got) == len(exp), (len(got), len(exp))
    diff = [(a, b) for a, b in zip(got, exp) if a != b]
    assert not diff, diff[:5]


def assert_same_rows(df, expected: list[tuple]) -> None:
    got = sorted((tuple(norm(x) for x in r) for r in df.collect()), key=repr)
    exp = sorted((tuple(norm(x) for x in r) for r in expected), key=repr)
    assert len(got) == len(exp), (len(got), len(exp))
    diff = [(a, b) for a, b in zip(got, exp) if a != b]
    assert not diff, diff[:5]
