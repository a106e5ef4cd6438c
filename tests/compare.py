"""Row-set comparison of a Spark result with a DuckDB reference query."""

from __future__ import annotations

import datetime as dt
import math
import os
from decimal import Decimal

import duckdb

TABLES = ("country_codes", "legacy_prices", "modern_gross", "modern_net", "bulletin_cells")


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, Decimal):
        return ("d", v.normalize() if v != 0 else Decimal(0))
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return ("f", float(f"{v:.6g}"), v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("t", v)
    if v is None:
        return ("n",)
    return ("v", v)


def _key(row):
    return tuple(tuple(x[:2]) if x[0] == "f" else x for x in row)


def _same(a, b) -> bool:
    if a[0] == "f" and b[0] == "f":
        return math.isclose(a[2], b[2], rel_tol=1e-6, abs_tol=1e-6)
    if a[0] == "f" and b[0] == "d" or a[0] == "d" and b[0] == "f":
        fa = a[2] if a[0] == "f" else float(a[1])
        fb = b[2] if b[0] == "f" else float(b[1])
        return math.isclose(fa, fb, rel_tol=1e-6, abs_tol=1e-6)
    return a == b


def assert_same_rows(df, sql: str, root: str, ordered: bool = False) -> int:
    """Assert the Spark DataFrame and the DuckDB query return the same rows."""
    got = [tuple(_norm(v) for v in r) for r in df.collect()]
    want = [tuple(_norm(v) for v in r) for r in duck(root).execute(sql).fetchall()]
    assert len(got) == len(want), f"row counts differ: spark {len(got)}, duckdb {len(want)}"
    if not ordered:
        got.sort(key=lambda r: repr(_key(r)))
        want.sort(key=lambda r: repr(_key(r)))
    for i, (g, w) in enumerate(zip(got, want)):
        assert len(g) == len(w), f"column counts differ: {len(g)} vs {len(w)}"
        for j, (a, b) in enumerate(zip(g, w)):
            assert _same(a, b), f"row {i} column {j}: spark {g} != duckdb {w}"
    return len(got)
