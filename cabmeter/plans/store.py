"""The date-partitioned feature store: build, query and load by date range.

The store is a Parquet folder partitioned by ``pickup_date``. Queries read the
root folder so that every date partition is found, and date predicates prune
folders before any file is opened.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cabmeter.operators import clean, features
from cabmeter.plans import profiling
from cabmeter.plans import sql_fragments as q
from cabmeter.schema import FEATURE_COLUMNS, TRIP_COLUMNS, TRIP_SCHEMA
from cabmeter.session import scratch_path
from cabmeter.sources.parquet import read_parquet, write_parquet
from cabmeter.sources.tables import taxi_trips

STORE_COLUMNS = TRIP_COLUMNS + FEATURE_COLUMNS

#: Folder within a store for rows that a stream appends. A file stream's log hides all files
#: around it that the stream did not write, so these rows keep apart from the built ones.
STREAMED = "_streamed"


def feature_rows(trips: DataFrame) -> DataFrame:
    """The feature job's rows: strict IQR fences over all input rows, null
    passenger count as 1, every feature, and only 1 < km/h < 200."""
    df = clean.remove_outliers(trips)
    df = clean.fill_passenger_count(df)
    df = features.with_all_features(df)
    return df.select(*STORE_COLUMNS)


def build_feature_store(trips: DataFrame, root: str, overwrite: bool = False) -> dict[str, str]:
    """Write the feature store and its run reports under ``root``.

    ``<root>/features`` holds the feature rows partitioned by ``pickup_date``;
    ``<root>/reports/outliers`` and ``<root>/reports/quality`` hold the one-row
    outlier and data-quality reports of the same input. With ``overwrite`` a
    rerun replaces the store and reports whole, so a stopped run leaves no
    duplicates; without it, an existing store is an error before anything is
    written.
    """
    paths = {
        "features": f"{root}/features",
        "outliers": f"{root}/reports/outliers",
        "quality": f"{root}/reports/quality",
    }
    write_parquet(feature_rows(trips), paths["features"], partition_cols=["pickup_date"], overwrite=overwrite, append=False)
    write_parquet(clean.outlier_report(trips).coalesce(1), paths["outliers"], overwrite=overwrite)
    write_parquet(profiling.trip_quality_report_of(trips).coalesce(1), paths["quality"], overwrite=overwrite)
    return paths


def read_features(spark: SparkSession, store: str, where=None, limit: int | None = None) -> DataFrame:
    """All store columns, in store order, with an optional predicate and limit (0 = all).


    Rows that a stream has appended follow the built ones. A store without rows has no
    files to take a schema from and reads as an empty table.
    """
    try:
        df = read_parquet(spark, store, where=where)
    except AnalysisException as error:
        if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
            raise
        schema = feature_rows(spark.createDataFrame([], TRIP_SCHEMA)).schema
        df = read_parquet(spark, store, schema=schema, where=where)
    try:
        df = df.unionByName(read_parquet(spark, f"{store}/{STREAMED}", schema=df.schema, where=where))
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
    df = df.select(*[c for c in STORE_COLUMNS if c in df.columns], *[c for c in df.columns if c not in STORE_COLUMNS])
    if limit:
        df = df.limit(int(limit))
    return df


def date_range_predicate(start: str | dt.date | None, end: str | dt.date | None):
    """Inclusive bounds on ``pickup_date``; a lone bound applies alone, none gives None."""
    d = F.col("pickup_date")
    cond = None
    if start is not None:
        cond = d >= F.lit(start).cast("date")
    if end is not None:
        upper = d <= F.lit(end).cast("date")
        cond = upper if cond is None else cond & upper
    return cond


def load_features(spark: SparkSession, store: str, start=None, end=None) -> DataFrame:
    """Store rows with ``start <= pickup_date <= end``; null dates never match a bound."""
    return read_features(spark, store, where=date_range_predicate(start, end))


def _front(df: DataFrame, first: list[str]) -> DataFrame:
    return df.select(*first, *[c for c in df.columns if c not in first])


def built_store(spark: SparkSession, data_dir: str) -> str:
    """Build a fresh feature store from ``taxi_trips`` in a new scratch folder."""
    root = scratch_path(spark, "feature-store")
    return build_feature_store(taxi_trips(spark, data_dir), root)["features"]


def feature_store_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main feature job; returns the stored rows as read back."""
    return read_features(spark, built_store(spark, data_dir))


def feature_store_query(
    spark: SparkSession,
    data_dir: str,
    where: str = "pickup_date BETWEEN DATE'2026-03-10' AND DATE'2026-03-20' AND passenger_count >= 3",
    limit: int = 0,
) -> DataFrame:
    df = read_features(spark, built_store(spark, data_dir), where=where, limit=limit)
    return _front(df, ["id", "pickup_datetime", "passenger_count", "trip_duration", "haversine_km", "pickup_date"])


def feature_load_date_range(spark: SparkSession, data_dir: str, start="2026-03-10", end="2026-03-20") -> DataFrame:
    df = load_features(spark, built_store(spark, data_dir), start, end)
    return _front(df, ["id", "pickup_datetime", "trip_duration", "haversine_km", "average_speed", "pickup_date"])


def trip_parquet_write_of(trips: DataFrame, path: str, overwrite: bool = False) -> DataFrame:
    """Write raw trips partitioned by their pickup date and read them back."""
    df = trips.withColumn("pickup_date", F.to_date("pickup_datetime"))
    write_parquet(df, path, partition_cols=["pickup_date"], overwrite=overwrite)
    back = trips.sparkSession.read.schema(df.schema).parquet(path)
    return back.select(*df.columns)


def trip_parquet_write(spark: SparkSession, data_dir: str) -> DataFrame:
    return trip_parquet_write_of(taxi_trips(spark, data_dir), scratch_path(spark, "trips-by-date"))


def preview(trips: DataFrame, n: int = 20) -> DataFrame:
    """The first ``n`` trips by id, arrival time and duration (nulls first), numbered from 1.

    A top-``n`` sort: each task keeps its best ``n`` rows, so only ``n`` rows per
    task are shuffled, and the numbering window sees at most ``n`` rows.
    """
    order = [F.col("id").asc(), F.col("received_at").asc(), F.col("trip_duration").asc_nulls_first()]
    top = trips.orderBy(*order).limit(n)
    numbered = top.withColumn("position", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return numbered.select("position", *trips.columns)


def preview_rows(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    return preview(taxi_trips(spark, data_dir), n)


FEATURE_STORE_BUILD_SQL = f"SELECT {', '.join(STORE_COLUMNS)} FROM {q.FEATURE_STORE_ROWS}"

FEATURE_STORE_QUERY_SQL = f"""SELECT id, pickup_datetime, passenger_count, trip_duration, haversine_km, pickup_date,
  {', '.join(c for c in STORE_COLUMNS if c not in ('id', 'pickup_datetime', 'passenger_count', 'trip_duration', 'haversine_km', 'pickup_date'))}
FROM {q.FEATURE_STORE_ROWS}
WHERE pickup_date BETWEEN DATE'2026-03-10' AND DATE'2026-03-20' AND passenger_count >= 3"""

FEATURE_LOAD_DATE_RANGE_SQL = f"""SELECT id, pickup_datetime, trip_duration, haversine_km, average_speed, pickup_date,
  {', '.join(c for c in STORE_COLUMNS if c not in ('id', 'pickup_datetime', 'trip_duration', 'haversine_km', 'average_speed', 'pickup_date'))}
FROM {q.FEATURE_STORE_ROWS}
WHERE pickup_date BETWEEN DATE'2026-03-10' AND DATE'2026-03-20'"""

TRIP_PARQUET_WRITE_SQL = f"SELECT {q.TRIP_COLS}, CAST(pickup_datetime AS DATE) AS pickup_date FROM taxi_trips"

PREVIEW_ROWS_SQL = f"""SELECT CAST(row_number() OVER (ORDER BY id, received_at, trip_duration NULLS FIRST) AS INTEGER) AS position,
  {q.TRIP_COLS}
FROM taxi_trips ORDER BY id, received_at, trip_duration NULLS FIRST LIMIT 20"""
