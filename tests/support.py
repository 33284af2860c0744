"""Helpers for comparing a query with reference SQL run by DuckDB over the same tables."""

from __future__ import annotations

import math
import os

import duckdb


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for f in os.listdir(folder):
        if f.endswith(".parquet"):
            name = f[: -len(".parquet")]
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{f}')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        if math.isinf(v):
            return v
        return round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tzinfo") and v.tzinfo is not None:
        return v.replace(tzinfo=None)
    return v


def rows_of(df) -> list[dict]:
    return [r.asDict(recursive=True) for r in df.collect()]


def compare(spark_df, folder: str, sql: str, keys: list[str], columns: list[str] | None = None) -> None:
    """Assert the Spark result equals the reference SQL result, keyed rows, doubles to 6 places."""
    got = rows_of(spark_df)
    con = duck(folder)
    rel = con.sql(sql)
    names = rel.columns
    want = [dict(zip(names, r)) for r in rel.fetchall()]
    cols = columns or list(spark_df.columns)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"

    def key(r):
        return tuple(_norm(r[k]) for k in keys)

    g = {key(r): r for r in got}
    w = {key(r): r for r in want}
    assert len(g) == len(got), "duplicate keys in result"
    assert g.keys() == w.keys(), f"keys differ: {list(g.keys() - w.keys())[:5]} / {list(w.keys() - g.keys())[:5]}"
    bad = []
    for k, r in g.items():
        for c in cols:
            a, b = _norm(r[c]), _norm(w[k][c])
            if isinstance(a, float) and isinstance(b, float):
                if not math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-6):
                    bad.append((k, c, a, b))
            elif a != b:
                bad.append((k, c, a, b))
    assert not bad, f"{len(bad)} differences, e.g. {bad[:5]}"
