"""Compare a Spark result with DuckDB SQL over the same raw exports."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

from starmart.sources.tables import RAW_TABLES


def duck(sql: str, root: str, tables=(*RAW_TABLES, "payments", "order_reviews")) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in tables:
        if t not in RAW_TABLES and not os.path.exists(f"{root}/{t}.parquet"):
            continue        # only some exports have it
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _sort_key(row):
    return tuple((x is None, f"{x:.6g}" if isinstance(x, float) else str(x)) for x in row)


def _close(a, b, rel=1e-9, abs_tol=1e-9):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    if type(a) is not type(b) and (isinstance(a, dt.date) or isinstance(b, dt.date)):
        return False
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel, abs_tol) for x, y in zip(a, b))
    return a == b


def rows_of(sdf) -> tuple[list[str], list[tuple]]:
    return sdf.columns, [tuple(_norm(x) for x in r) for r in sdf.collect()]


def assert_same_rows(got_cols, got, want_cols, want, rel: float = 1e-9) -> None:
    assert list(got_cols) == list(want_cols), (list(got_cols), list(want_cols))
    g = sorted((tuple(_norm(x) for x in r) for r in got), key=_sort_key)
    w = sorted((tuple(_norm(x) for x in r) for r in want), key=_sort_key)
    assert len(g) == len(w), f"row count {len(g)} != {len(w)}"
    for i, (a, b) in enumerate(zip(g, w)):
        assert all(_close(x, y, rel) for x, y in zip(a, b)), f"row {i}: {a} != {b}"


def assert_matches(sdf, sql: str, root: str, rel: float = 1e-9) -> None:
    """Spark result equals the SQL result as a multiset of rows, with float tolerance."""
    gc, g = rows_of(sdf)
    wc, w = duck(sql, root)
    assert_same_rows(gc, g, wc, w, rel)
