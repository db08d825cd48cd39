"""Order-insensitive comparison of Spark results with DuckDB results."""

from __future__ import annotations

import math

import duckdb
import pandas as pd

TABLES = ("landed_records", "page_responses", "harvest_runs")


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.sql("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.sql(f"CREATE VIEW {name} AS SELECT * FROM '{folder}/{name}.parquet'")
    return con


def _norm(value):
    if value is None:
        return ("~",)
    if isinstance(value, bool):
        return ("b", value)
    if isinstance(value, float):
        return ("nan",) if math.isnan(value) else ("n", round(value, 6))
    if isinstance(value, int):
        return ("n", float(value))
    if isinstance(value, (list, tuple)):
        return ("l", tuple(_norm(v) for v in value))
    if hasattr(value, "tzinfo"):
        ts = pd.Timestamp(value)
        if ts.tzinfo is not None:
            ts = ts.tz_convert("UTC").tz_localize(None)
        return ("t", ts.value)
    return ("s", str(value))


def normalized(rows) -> list[tuple]:
    return sorted(tuple(_norm(v) for v in row) for row in rows)


def assert_same_rows(spark_rows, duck_rows, label: str = "") -> None:
    got, want = normalized(spark_rows), normalized(duck_rows)
    if got != want:
        extra = [r for r in got if r not in set(want)][:3]
        missing = [r for r in want if r not in set(got)][:3]
        raise AssertionError(f"{label}: {len(got)} rows vs {len(want)} expected; extra {extra}; missing {missing}")
