"""Cleaning jobs over raw trips: label and passenger fixes, IQR outliers, speed
checks, and the peak-hour summary of plausible trips."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabmeter.operators import clean, features
from cabmeter.plans import sql_fragments as q
from cabmeter.schema import TRIP_COLUMNS
from cabmeter.sources.tables import taxi_trips


def latest_trip_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each trip as it was received last, so that corrected durations replace earlier ones."""
    return clean.latest_versions(taxi_trips(spark, data_dir))


def drop_missing_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips with a known duration; every other null stays."""
    return clean.drop_missing_label(taxi_trips(spark, data_dir))


def fill_passenger_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """A missing passenger count becomes 1; all other columns pass through."""
    df = clean.fill_passenger_count(taxi_trips(spark, data_dir))
    first = ["id", "received_at", "pickup_datetime", "trip_duration", "passenger_count"]
    return df.select(*first, *[c for c in df.columns if c not in first])


def iqr_fences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact quartiles of trip duration and the 1.5 IQR fences."""
    return clean.iqr_fences(taxi_trips(spark, data_dir))


def approx_iqr_fences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quartiles and fences from a mergeable quantile sketch (rank error below 1%)."""
    return clean.iqr_fences(taxi_trips(spark, data_dir), approx=True, accuracy=10000)


def find_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    df = clean.find_outliers(taxi_trips(spark, data_dir))
    return df.select("id", "received_at", "pickup_datetime", "trip_duration", "lower_fence", "upper_fence")


def remove_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean.remove_outliers(taxi_trips(spark, data_dir))


def remove_upper_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean.remove_upper_outliers(taxi_trips(spark, data_dir))


def outlier_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean.outlier_report(taxi_trips(spark, data_dir))


def speed_anomalies_of(trips: DataFrame) -> DataFrame:
    """Implausibly fast (> 200 km/h, or zero time over a positive distance) and
    slow (< 1 km/h) trips among those below the upper duration fence."""
    df = features.with_speed(clean.remove_upper_outliers(trips))
    v = F.col("average_speed")
    kind = (
        F.when(v > 200, F.lit("fast"))
        .when(v < 1, F.lit("slow"))
        .when((F.col("trip_duration") == 0) & (F.col("haversine_km") > 0), F.lit("fast"))
    )
    df = df.withColumn("kind", kind).where(F.col("kind").isNotNull())
    return df.select("id", "received_at", "trip_duration", "haversine_km", "average_speed", "kind")


def speed_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    return speed_anomalies_of(taxi_trips(spark, data_dir))


def speed_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips with 1 < average speed < 200 km/h, with the derived values."""
    df = features.plausible_speed(features.with_speed(taxi_trips(spark, data_dir)))
    return df.select("id", "received_at", "trip_duration", "haversine_km", "duration_hours", "average_speed")


def peak_hour_summary_of(trips: DataFrame) -> DataFrame:
    """Per pickup hour: count and mean duration, distance and speed of plausible trips.

    Plausible means strictly inside the duration fences and 1 < km/h < 200. The
    group-by runs a partial aggregate before its shuffle, so at most 24 rows
    per task cross the network.
    """
    df = clean.remove_outliers(trips)
    df = features.plausible_speed(features.with_speed(df))
    df = df.where(F.col("pickup_datetime").isNotNull()).withColumn("pickup_hour", F.hour("pickup_datetime"))
    return df.groupBy("pickup_hour").agg(
        F.count(F.lit(1)).alias("trips"),
        F.avg("trip_duration").alias("avg_duration_s"),
        F.avg("haversine_km").alias("avg_km"),
        F.avg("average_speed").alias("avg_kmh"),
    )


def peak_hour_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return peak_hour_summary_of(taxi_trips(spark, data_dir))


# Reference SQL (DuckDB) for the jobs above; the tests compare each job with it.
LATEST_TRIP_VERSION_SQL = f"""SELECT {q.TRIP_COLS} FROM taxi_trips
QUALIFY row_number() OVER (PARTITION BY id ORDER BY received_at DESC,
  {', '.join(f'{c} DESC NULLS LAST' for c in TRIP_COLUMNS if c not in ('id', 'received_at'))}) = 1"""

DROP_MISSING_LABEL_SQL = f"SELECT {q.TRIP_COLS} FROM taxi_trips WHERE trip_duration IS NOT NULL"

FILL_PASSENGER_COUNT_SQL = """SELECT id, received_at, pickup_datetime, trip_duration,
  CAST(coalesce(passenger_count, 1) AS BIGINT) AS passenger_count, vendor_id, dropoff_datetime,
  pickup_longitude, pickup_latitude, dropoff_longitude, dropoff_latitude, store_and_fwd_flag FROM taxi_trips"""

IQR_FENCES_SQL = f"SELECT * FROM {q.FENCES}"

FIND_OUTLIERS_SQL = f"""SELECT id, received_at, pickup_datetime, trip_duration, f.lower_fence, f.upper_fence
FROM taxi_trips, {q.FENCES} f WHERE trip_duration < f.lower_fence OR trip_duration > f.upper_fence"""

REMOVE_OUTLIERS_SQL = f"""SELECT {q.TRIP_COLS} FROM taxi_trips, {q.FENCES} f
WHERE trip_duration > f.lower_fence AND trip_duration < f.upper_fence"""

REMOVE_UPPER_OUTLIERS_SQL = f"SELECT {q.TRIP_COLS} FROM taxi_trips, {q.FENCES} f WHERE trip_duration < f.upper_fence"

OUTLIER_REPORT_SQL = f"""SELECT total_rows, above + below AS outlier_count, above, below,
  100.0 * (above + below) / nullif(total_rows, 0) AS pct_outliers,
  100.0 * above / nullif(total_rows, 0) AS pct_above,
  100.0 * below / nullif(total_rows, 0) AS pct_below
FROM (SELECT count(*) AS total_rows,
             count(*) FILTER (WHERE trip_duration > f.upper_fence) AS above,
             count(*) FILTER (WHERE trip_duration < f.lower_fence) AS below
      FROM taxi_trips, {q.FENCES} f)"""

SPEED_ANOMALIES_SQL = f"""SELECT * FROM (
  SELECT id, received_at, trip_duration, {q.HAVERSINE} AS haversine_km, {q.SPEED} AS average_speed,
    CASE WHEN {q.SPEED} > 200 THEN 'fast' WHEN {q.SPEED} < 1 THEN 'slow'
         WHEN trip_duration = 0 AND {q.HAVERSINE} > 0 THEN 'fast' END AS kind
  FROM taxi_trips, {q.FENCES} f WHERE trip_duration < f.upper_fence)
WHERE kind IS NOT NULL"""

SPEED_FILTER_SQL = f"""SELECT * FROM (
  SELECT id, received_at, trip_duration, {q.HAVERSINE} AS haversine_km, {q.HOURS} AS duration_hours,
         {q.SPEED} AS average_speed FROM taxi_trips)
WHERE average_speed > 1 AND average_speed < 200"""

PEAK_HOUR_SUMMARY_SQL = f"""SELECT {q.HOUR} AS pickup_hour, count(*) AS trips, avg(trip_duration) AS avg_duration_s,
  avg(km) AS avg_km, avg(kmh) AS avg_kmh
FROM (SELECT pickup_datetime, trip_duration, {q.HAVERSINE} AS km, {q.SPEED} AS kmh
      FROM taxi_trips, {q.FENCES} f WHERE trip_duration > f.lower_fence AND trip_duration < f.upper_fence)
WHERE kmh > 1 AND kmh < 200 AND pickup_datetime IS NOT NULL
GROUP BY 1"""
