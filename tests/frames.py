"""Order-insensitive comparison of Spark results with DuckDB results."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import pandas as pd

TABLES = ["reading_messages", "sensor_readings", "region_zones", "rainfall_hourly", "flood_labels", "sensor_metrics", "metric_updates"]


def data_dir(scale: str) -> str:
    """A scale folder under the test-data root named by TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        if v == 0:
            return 0.0
        return float(f"{v:.{digits}g}")
    if isinstance(v, (pd.Timestamp, dt.datetime)):
        ts = pd.Timestamp(v)
        if ts.tzinfo is not None:
            ts = ts.tz_convert("UTC").tz_localize(None)
        return ts.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, dict):
        return tuple(_norm(x, digits) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(_norm(x, digits) for x in v.asDict().values())
    if isinstance(v, (list, tuple)) or hasattr(v, "tolist"):
        return tuple(_norm(x, digits) for x in (v.tolist() if hasattr(v, "tolist") else v))
    if hasattr(v, "item"):
        return _norm(v.item(), digits)
    return v


def spark_rows(df, digits: int = 6) -> list[tuple]:
    return sorted((tuple(_norm(x, digits) for x in r) for r in df.collect()), key=repr)


def duck_rows(con, sql: str, digits: int = 6) -> tuple[list[str], list[tuple]]:
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, sorted((tuple(_norm(x, digits) for x in r) for r in cur.fetchall()), key=repr)


def diff(got: list[tuple], want: list[tuple], limit: int = 5) -> str:
    """Empty when equal as multisets; else a short report of rows only on one side."""
    from collections import Counter

    a, b = Counter(got), Counter(want)
    extra, missing = list((a - b).elements()), list((b - a).elements())
    if not extra and not missing:
        return ""
    return f"{len(got)} vs {len(want)} rows; only in Spark: {extra[:limit]}; only in SQL: {missing[:limit]}"
