"""Order-insensitive comparison of query results with DuckDB statements."""

from __future__ import annotations

import math
import numbers
import os

import duckdb
import pandas as pd

SOURCE_TABLES = ["obs_raw", "listing_pages", "remote_files", "local_files", "pop_payloads"]


class Result:
    """Column names and rows as plain Python values (None for NULL, nan for NaN)."""

    def __init__(self, columns, rows):
        self.columns = list(columns)
        self.rows = [tuple(r) for r in rows]


def duckdb_result(sql: str, base_dir: str) -> Result:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in SOURCE_TABLES:
        path = os.path.join(base_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return Result(cols, cur.fetchall())


def _norm(v):
    if v is None:
        return ("null",)
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return ("num", v)
    if isinstance(v, numbers.Number) and not isinstance(v, (bool,)) and type(v).__name__ != "bool_":
        f = float(v)
        return ("nan",) if math.isnan(f) else ("num", f)
    if hasattr(v, "tolist"):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return ("list", tuple(_norm(x) for x in v))
    if isinstance(v, pd.Timestamp):
        return ("ts", v.tz_convert("UTC").value if v.tzinfo else v.tz_localize("UTC").value)
    if hasattr(v, "isoformat") and hasattr(v, "tzinfo"):
        ts = pd.Timestamp(v)
        return ("ts", ts.tz_convert("UTC").value if ts.tzinfo else ts.tz_localize("UTC").value)
    if isinstance(v, bytes | bytearray):
        return ("bytes", bytes(v))
    if hasattr(v, "asDict"):
        return ("dict", tuple(sorted((k, _norm(x)) for k, x in v.asDict().items())))
    if isinstance(v, dict):
        return ("dict", tuple(sorted((k, _norm(x)) for k, x in v.items())))
    if isinstance(v, float) or (hasattr(v, "dtype") and "float" in str(v.dtype)):
        return _norm(float(v))
    return ("val", v)


def _close(a, b, rel=1e-9, abs_tol=1e-9):
    if a[0] == "num" and b[0] == "num":
        x, y = a[1], b[1]
        if math.isinf(x) or math.isinf(y):
            return x == y
        return abs(x - y) <= max(rel * max(abs(x), abs(y)), abs_tol)
    if a[0] == "list" and b[0] == "list":
        return len(a[1]) == len(b[1]) and all(_close(p, q, rel, abs_tol) for p, q in zip(a[1], b[1]))
    return a == b


def _sort_key(row):
    return tuple(repr(x) if x[0] != "num" else ("num", round(x[1], 6)) for x in row)


def assert_same(spark_rows: Result, oracle: Result, ordered: bool = False, rel: float = 1e-9):
    assert spark_rows.columns == oracle.columns, (spark_rows.columns, oracle.columns)
    a = [tuple(_norm(v) for v in r) for r in spark_rows.rows]
    b = [tuple(_norm(v) for v in r) for r in oracle.rows]
    assert len(a) == len(b), f"row counts differ: {len(a)} vs {len(b)}"
    if not ordered:
        a.sort(key=lambda r: repr(_sort_key(r)))
        b.sort(key=lambda r: repr(_sort_key(r)))
    for i, (ra, rb) in enumerate(zip(a, b)):
        ok = all(_close(x, y, rel) for x, y in zip(ra, rb))
        assert ok, f"row {i} differs:\n spark={ra}\n duckdb={rb}"


def spark_result(df) -> Result:
    return Result(df.columns, [tuple(r) for r in df.collect()])
