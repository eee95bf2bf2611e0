"""Compare a Spark result with DuckDB running reference SQL over the same tables."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd


def duck(folder: str, tables=("feed_messages", "highway_config", "arterial_config", "arterial_readings",
                              "corridor_requests")) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'") if _has_tz(con) else None
    for t in tables:
        path = os.path.join(folder, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _has_tz(con) -> bool:
    try:
        con.execute("SET TimeZone = 'UTC'")
        return True
    except Exception:
        return False


def _norm_value(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        if math.isinf(v):
            return "inf" if v > 0 else "-inf"
        return round(v, digits) + 0.0
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.isoformat()
    if hasattr(v, "isoformat") and not isinstance(v, str):
        ts = pd.Timestamp(v)
        if ts.tzinfo is not None:
            ts = ts.tz_convert("UTC").tz_localize(None)
        return ts.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm_value(x, digits) for x in v)
    if hasattr(v, "tolist"):
        return tuple(_norm_value(x, digits) for x in v.tolist())
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return int(v)
    return v


def rows(records, digits: int) -> list[tuple]:
    out = [tuple(_norm_value(v, digits) for v in r) for r in records]
    return sorted(out, key=lambda t: tuple((x is None, str(type(x)), str(x)) for x in t))


def assert_same(spark_df, con, sql: str, digits: int = 6) -> int:
    """Assert equal multisets of rows (columns matched by position); returns the row count."""
    got = rows([tuple(r) for r in spark_df.collect()], digits)
    res = con.execute(sql)
    expected = rows(res.fetchall(), digits)
    assert len(spark_df.columns) == len(res.description), (spark_df.columns, [d[0] for d in res.description])
    if got != expected:
        gs, es = set(got), set(expected)
        only_got = [r for r in got if r not in es][:5]
        only_exp = [r for r in expected if r not in gs][:5]
        raise AssertionError(f"{len(got)} rows vs {len(expected)} expected; "
                             f"only in Spark: {only_got}; only in reference: {only_exp}")
    return len(got)
