"""Comparison helpers for the tests."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb

STORE_TABLES = ("sample_sheet", "projects", "patients", "samples", "cell_counts", "count_feed")


def norm(value, digits: int = 6):
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, digits)
    if isinstance(value, dt.datetime) and value.tzinfo is not None:
        return value.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(value, (list, tuple)):
        return tuple(norm(v, digits) for v in value)
    return value


def spark_rows(df, digits: int = 6) -> list[tuple]:
    return [tuple(norm(v, digits) for v in r) for r in df.collect()]


def duckdb_rows(sql: str, sf_dir: str, digits: int = 6) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in STORE_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{sf_dir}/{name}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    rows = [tuple(norm(v, digits) for v in r) for r in cur.fetchall()]
    con.close()
    return cols, rows


def assert_same_rows(got: list[tuple], want: list[tuple]) -> None:
    g, w = Counter(got), Counter(want)
    extra = list((g - w).elements())[:5]
    missing = list((w - g).elements())[:5]
    assert not extra and not missing, f"extra rows {extra}; missing rows {missing}"
