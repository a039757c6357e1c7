"""Feature jobs over raw trips: one output row per trip (repeats kept) unless the
job says otherwise. None of them shuffles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cabmeter.operators import categorical, features, select
from cabmeter.plans import sql_fragments as q
from cabmeter.plans.store import STORE_COLUMNS, feature_rows
from cabmeter.schema import CALENDAR_COLUMNS, MODEL_INPUTS
from cabmeter.sources.tables import taxi_trips

KEYS = ["id", "received_at"]


def haversine_km(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.with_haversine(taxi_trips(spark, data_dir)).select(*KEYS, "haversine_km")


def manhattan_km(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.with_distances(taxi_trips(spark, data_dir)).select(*KEYS, "manhattan_km")


def bearing(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.with_distances(taxi_trips(spark, data_dir)).select(*KEYS, "bearing")


def time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    df = features.with_time_features(taxi_trips(spark, data_dir))
    return df.select(*KEYS, "pickup_hour", "pickup_day_of_week", "pickup_month", "pickup_date")


def is_weekend(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.with_time_features(taxi_trips(spark, data_dir)).select(*KEYS, "pickup_day_of_week", "is_weekend")


def speed_features(spark: SparkSession, data_dir: str) -> DataFrame:
    df = features.with_speed(taxi_trips(spark, data_dir))
    return df.select(*KEYS, "haversine_km", "duration_hours", "average_speed")


def log_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.with_log_duration(taxi_trips(spark, data_dir)).select(*KEYS, "trip_duration", "log_duration")


def all_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every feature on raw trips, keeping only plausible speeds (no outlier step)."""
    return features.with_all_features(taxi_trips(spark, data_dir)).select(*STORE_COLUMNS)


def categorical_index(spark: SparkSession, data_dir: str) -> DataFrame:
    df = categorical.category_codes(feature_rows(taxi_trips(spark, data_dir)), CALENDAR_COLUMNS)
    return df.select(*KEYS, *[c + "_code" for c in CALENDAR_COLUMNS])


def select_model_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    return select.select_model_inputs(feature_rows(taxi_trips(spark, data_dir)))


def select_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    return select.select_numeric(feature_rows(taxi_trips(spark, data_dir)))


# Reference SQL (DuckDB) for the jobs above.
HAVERSINE_KM_SQL = f"SELECT id, received_at, {q.HAVERSINE} AS haversine_km FROM taxi_trips"
MANHATTAN_KM_SQL = f"SELECT id, received_at, {q.MANHATTAN} AS manhattan_km FROM taxi_trips"
BEARING_SQL = f"SELECT id, received_at, {q.BEARING} AS bearing FROM taxi_trips"
TIME_FEATURES_SQL = f"""SELECT id, received_at, {q.HOUR} AS pickup_hour, {q.DOW} AS pickup_day_of_week,
  {q.MONTH} AS pickup_month, {q.DATE} AS pickup_date FROM taxi_trips"""
IS_WEEKEND_SQL = f"SELECT id, received_at, {q.DOW} AS pickup_day_of_week, {q.WEEKEND} AS is_weekend FROM taxi_trips"
SPEED_FEATURES_SQL = f"""SELECT id, received_at, {q.HAVERSINE} AS haversine_km, {q.HOURS} AS duration_hours,
  {q.SPEED} AS average_speed FROM taxi_trips"""
LOG_DURATION_SQL = "SELECT id, received_at, trip_duration, ln(1 + trip_duration) AS log_duration FROM taxi_trips"
ALL_FEATURES_SQL = f"SELECT * FROM (SELECT {q.FEATURE_SELECT} FROM taxi_trips) WHERE average_speed > 1 AND average_speed < 200"
CATEGORICAL_INDEX_SQL = "SELECT id, received_at, " + ", ".join(
    f"CAST(CASE WHEN {c} IS NOT NULL THEN dense_rank() OVER (PARTITION BY {c} IS NULL ORDER BY {c}) - 1 END AS INTEGER) AS {c}_code"
    for c in CALENDAR_COLUMNS
) + f" FROM {q.FEATURE_STORE_ROWS}"
SELECT_MODEL_INPUTS_SQL = f"SELECT {', '.join(MODEL_INPUTS)}, trip_duration FROM {q.FEATURE_STORE_ROWS}"
SELECT_NUMERIC_SQL = "SELECT " + ", ".join(
    c
    for c in STORE_COLUMNS
    if c not in ("id", "pickup_datetime", "dropoff_datetime", "store_and_fwd_flag", "received_at", "pickup_date")
) + f" FROM {q.FEATURE_STORE_ROWS}"

