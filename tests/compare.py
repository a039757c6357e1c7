"""Helpers that compare a Spark result with DuckDB reference SQL over the same tables."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb

TRIP_TABLES = ("taxi_trips", "trip_csv_lines", "incoming_trips", "prediction_log", "day_conditions")


def duckdb_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    try:
        for name in TRIP_TABLES:
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{name}.parquet')")
        cur = con.execute(sql)
        names = [d[0] for d in cur.description]
        return names, cur.fetchall()
    finally:
        con.close()


def _canon(v, digits: int):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        if v == 0:
            return 0.0
        mag = math.floor(math.log10(abs(v)))
        # Sums taken in another order differ in their last bits: move short decimals off the rounding border.
        return round(v * (1 + 3e-12), max(0, digits - 1 - mag))
    if isinstance(v, int):
        return float(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat(sep=" ")
    if isinstance(v, dt.date):
        return v.isoformat()
    if hasattr(v, "item"):
        return _canon(v.item(), digits)
    return v


def canon_rows(rows, digits: int = 9) -> Counter:
    return Counter(tuple(_canon(v, digits) for v in r) for r in rows)


def assert_same_rows(spark_df, data_dir: str, sql: str, digits: int = 9) -> None:
    """Same column names and the same multiset of rows, doubles to ``digits`` significant digits."""
    names, expected = duckdb_rows(data_dir, sql)
    assert spark_df.columns == names, (spark_df.columns, names)
    got = [tuple(r) for r in spark_df.collect()]
    a, b = canon_rows(got, digits), canon_rows(expected, digits)
    if a != b:
        only_spark = list((a - b).items())[:5]
        only_duck = list((b - a).items())[:5]
        raise AssertionError(
            f"{sum(a.values())} vs {sum(b.values())} rows; only in Spark: {only_spark}; only in DuckDB: {only_duck}"
        )
