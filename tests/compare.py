"""Compare a Spark result with DuckDB reference SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

from budgetlens.sources.tables import TABLES

REL_TOL = 1e-9
ABS_TOL = 1e-9


def duckdb_rows(base_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(base_dir, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    return v


def _key(row):
    return tuple((x is None, repr(x) if not isinstance(x, float) else f"{x:.6e}") for x in row)


def _same(a, b) -> bool:
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_same(x, y) for x, y in zip(a, b))
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=REL_TOL, abs_tol=ABS_TOL)
    return a == b


def assert_same_rows(spark_df, base_dir: str, sql: str, order_by: list[str] | None = None) -> int:
    """Assert the Spark result equals the SQL result; returns the row count.

    Columns must match by name and order, rows as a multiset.  With
    ``order_by`` the two results must also list those key columns in the
    same sequence (rows tied on the keys may come in any order).
    """
    cols, expected = duckdb_rows(base_dir, sql)
    assert spark_df.columns == cols, f"columns differ: {spark_df.columns} vs {cols}"
    got = [tuple(_norm(x) for x in r) for r in spark_df.collect()]
    want = [tuple(_norm(x) for x in r) for r in expected]
    assert len(got) == len(want), f"row counts differ: spark {len(got)} vs sql {len(want)}"
    if order_by:
        idx = [cols.index(c) for c in order_by]
        got_keys = [tuple(r[i] for i in idx) for r in got]
        want_keys = [tuple(r[i] for i in idx) for r in want]
        for i, (g, w) in enumerate(zip(got_keys, want_keys)):
            assert _same(g, w), f"order differs at row {i}: spark {g} vs sql {w}"
    got, want = sorted(got, key=_key), sorted(want, key=_key)
    for i, (g, w) in enumerate(zip(got, want)):
        assert _same(g, w), f"row {i} differs:\n spark {g}\n sql   {w}"
    return len(got)
