"""Comparison of a Spark result with expected-result SQL run by DuckDB."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os

import duckdb


def duckdb_rows(tables: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(tables, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW \"{name}\" AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _num(v: float) -> str:
    """Nine significant digits, so sums that differ only in the order of
    floating-point additions compare equal."""
    if abs(v) < 1e-9:
        return "0"
    return f"{v:.9g}"


def _norm(v):
    if v is None:
        return (0, "")
    if isinstance(v, bool):
        return (1, str(v))
    if isinstance(v, float):
        if math.isnan(v):
            return (2, "nan")
        return (2, _num(v))
    if isinstance(v, int):
        return (2, _num(float(v)))
    if isinstance(v, dt.datetime):
        return (3, v.replace(tzinfo=None).isoformat())
    if isinstance(v, dt.date):
        return (3, v.isoformat())
    if isinstance(v, (list, tuple)):
        return (4, repr([_norm(x) for x in v]))
    if isinstance(v, dict):
        return (4, repr(sorted((k, _norm(x)) for k, x in v.items())))
    if hasattr(v, "asDict"):
        return (4, repr([_norm(x) for x in v]))
    return (5, str(v))


def normalized(rows) -> list[tuple]:
    return sorted(tuple(_norm(v) for v in r) for r in rows)


def assert_same_rows(df, tables: str, sql: str, ignore: tuple[str, ...] = ()) -> None:
    cols, expected = duckdb_rows(tables, sql)
    keep = [c for c in df.columns if c not in ignore]
    assert [c for c in cols if c not in ignore] == keep, (cols, df.columns)
    idx = [cols.index(c) for c in keep]
    got = normalized(tuple(r[c] for c in keep) for r in df.collect())
    want = normalized(tuple(r[i] for i in idx) for r in expected)
    assert len(got) == len(want), (len(got), len(want))
    mismatch = [(g, w) for g, w in zip(got, want) if g != w]
    assert not mismatch, mismatch[:5]
