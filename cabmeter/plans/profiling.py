"""Exploration jobs: table shape, missing values, summary statistics, calendar
counts, correlations, histograms, box-plot figures, kernel density and a
one-row data-quality report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabmeter.functions import calendar
from cabmeter.functions.speed import log1p_duration
from cabmeter.operators import clean, distribution, features, profile
from cabmeter.plans import sql_fragments as q
from cabmeter.schema import TRIP_COLUMNS
from cabmeter.sources.tables import TABLES, read_table, taxi_trips

SUMMARY_COLUMNS = [
    "vendor_id",
    "pickup_datetime",
    "dropoff_datetime",
    "passenger_count",
    "pickup_longitude",
    "pickup_latitude",
    "dropoff_longitude",
    "dropoff_latitude",
    "trip_duration",
    "received_at",
]

CORRELATION_COLUMNS = [
    "vendor_id",
    "passenger_count",
    "pickup_longitude",
    "pickup_latitude",
    "dropoff_longitude",
    "dropoff_latitude",
    "haversine_km",
    "manhattan_km",
    "bearing",
    "log_duration",
    "duration_hours",
    "average_speed",
    "trip_duration",
]

# The time span the trip feed covers; pickups outside it are bad clocks.
SPAN_START = "2026-01-01 00:00:00"
SPAN_END = "2026-07-01 00:00:00"


def table_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.table_shape({name: read_table(spark, data_dir, name) for name in TABLES})


def null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.null_counts(taxi_trips(spark, data_dir))


def summary_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.summary_stats(taxi_trips(spark, data_dir), SUMMARY_COLUMNS)


def approx_summary_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.approx_quantiles(taxi_trips(spark, data_dir), SUMMARY_COLUMNS)


def value_range(spark: SparkSession, data_dir: str) -> DataFrame:
    return taxi_trips(spark, data_dir).agg(
        F.min("trip_duration").alias("min_duration"), F.max("trip_duration").alias("max_duration")
    )


def trip_counts_of(trips: DataFrame) -> DataFrame:
    """Trips per value of each calendar field, below the upper duration fence.

    Each row is unpivoted into its four (field, value) pairs and counted in one
    grouped aggregate. A null pickup time has no hour, weekday or month, and
    counts as a weekday for the weekend flag.
    """
    df = features.with_time_features(clean.remove_upper_outliers(trips))
    pairs = F.array(
        *[
            F.struct(F.lit(c).alias("feature"), F.col(c).cast("int").alias("value"))
            for c in ("pickup_hour", "pickup_day_of_week", "pickup_month", "is_weekend")
        ]
    )
    long_df = df.select(F.inline(pairs)).where(F.col("value").isNotNull())
    return long_df.groupBy("feature", "value").agg(F.count(F.lit(1)).alias("trips"))


def trip_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return trip_counts_of(taxi_trips(spark, data_dir))


def correlation_rows(trips: DataFrame) -> DataFrame:
    """Below the upper fence, all features, plausible speed, and log duration."""
    return features.with_log_duration(features.with_all_features(clean.remove_upper_outliers(trips)))


def target_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = correlation_rows(taxi_trips(spark, data_dir))
    return profile.pearson_with(rows, "trip_duration", CORRELATION_COLUMNS)


def trip_quality_report_of(trips: DataFrame, span_start: str = SPAN_START, span_end: str = SPAN_END) -> DataFrame:
    """One row of data-quality counts over raw trips (see the column names)."""
    lower, upper = clean.fence_values(trips)
    df = features.with_speed(trips)
    d, v, t = F.col("trip_duration"), F.col("average_speed"), F.col("pickup_datetime")
    start = F.lit(span_start).cast("timestamp_ntz")
    end = F.lit(span_end).cast("timestamp_ntz")
    distinct_rows = trips.distinct().agg(F.count(F.lit(1)).alias("n")).scalar()
    counts = df.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_distinct("id").alias("distinct_ids"),
        F.count_if(d.isNull()).alias("null_label"),
        F.count_if(d == 0).alias("zero_duration"),
        F.count_if(d > upper).alias("above_fence"),
        F.count_if(d < lower).alias("below_fence"),
        F.count_if(v > 200).alias("fast"),
        F.count_if(v < 1).alias("slow"),
        F.count_if(v.isNull()).alias("no_speed"),
        F.count_if((t < start) | (t >= end)).alias("outside_span"),
        F.count_if(t.isNull()).alias("null_pickup"),
    )
    return counts.select(
        "total_rows",
        "distinct_ids",
        (F.col("total_rows") - distinct_rows).alias("repeated_rows"),
        "null_label",
        "zero_duration",
        "above_fence",
        "below_fence",
        "fast",
        "slow",
        "no_speed",
        "outside_span",
        "null_pickup",
    )


def trip_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return trip_quality_report_of(taxi_trips(spark, data_dir))


def duration_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    values = taxi_trips(spark, data_dir).select(F.col("trip_duration").cast("double").alias("v"))
    return distribution.histogram(values, 100)


def log_duration_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    values = taxi_trips(spark, data_dir).select(log1p_duration("trip_duration").alias("v"))
    return distribution.histogram(values, 100)


def _hourly_values(trips: DataFrame) -> DataFrame:
    df = clean.remove_upper_outliers(trips).where(F.col("pickup_datetime").isNotNull())
    return df.select(calendar.hour_of("pickup_datetime").alias("pickup_hour"), F.col("trip_duration").cast("double").alias("v"))


def hourly_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return distribution.histogram(_hourly_values(taxi_trips(spark, data_dir)), 30, groups=["pickup_hour"])


def box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    values = taxi_trips(spark, data_dir).select(F.col("trip_duration").cast("double").alias("v"))
    return distribution.box_stats(values)


def hourly_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return distribution.box_stats(_hourly_values(taxi_trips(spark, data_dir)), groups=["pickup_hour"])


def density_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    trips = taxi_trips(spark, data_dir)
    raw = distribution.kernel_density(trips.select(F.col("trip_duration").cast("double").alias("v")))
    logged = distribution.kernel_density(trips.select(log1p_duration("trip_duration").alias("v")))
    return raw.select(F.lit("trip_duration").alias("variable"), "*").unionByName(
        logged.select(F.lit("log_duration").alias("variable"), "*")
    )


# Reference SQL (DuckDB) for the jobs above.

TABLE_SHAPE_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, count(*) AS row_count, "
    f"CAST((SELECT count(*) FROM (DESCRIBE {t})) AS INTEGER) AS column_count FROM {t}"
    for t in TABLES
)


def _null_expr(c: str) -> str:
    if c in ("pickup_longitude", "pickup_latitude", "dropoff_longitude", "dropoff_latitude"):
        return f"{c} IS NULL OR isnan({c})"
    return f"{c} IS NULL"


NULL_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {_null_expr(c)}) AS null_count FROM taxi_trips"
    for c in TRIP_COLUMNS
)


def _num(c: str) -> str:
    if c in ("pickup_datetime", "dropoff_datetime", "received_at"):
        return f"(epoch_us({c}) / 1e6)"
    return q.clean(f"CAST({c} AS DOUBLE)")


SUMMARY_STATS_SQL = " UNION ALL ".join(
    f"""SELECT '{c}' AS column_name, count(x) AS count, avg(x) AS mean, stddev_samp(x) AS std, min(x) AS min,
  quantile_cont(x, 0.25) AS p25, quantile_cont(x, 0.5) AS p50, quantile_cont(x, 0.75) AS p75, max(x) AS max
FROM (SELECT {_num(c)} AS x FROM taxi_trips)"""
    for c in SUMMARY_COLUMNS
)

VALUE_RANGE_SQL = "SELECT min(trip_duration) AS min_duration, max(trip_duration) AS max_duration FROM taxi_trips"

_UPPER_ROWS = f"(SELECT t.* FROM taxi_trips t, {q.FENCES} f WHERE t.trip_duration < f.upper_fence)"

TRIP_COUNTS_SQL = f"""SELECT feature, value, count(*) AS trips FROM (
  SELECT 'pickup_hour' AS feature, {q.HOUR} AS value FROM {_UPPER_ROWS}
  UNION ALL SELECT 'pickup_day_of_week', {q.DOW} FROM {_UPPER_ROWS}
  UNION ALL SELECT 'pickup_month', {q.MONTH} FROM {_UPPER_ROWS}
  UNION ALL SELECT 'is_weekend', {q.WEEKEND} FROM {_UPPER_ROWS})
WHERE value IS NOT NULL GROUP BY feature, value"""

_CORR_ROWS = f"(SELECT *, ln(1 + trip_duration) AS log_duration FROM {q.UPPER_CLEAN_FEATURE_ROWS})"


def _corr(c: str) -> str:
    x = q.clean(f"CAST({c} AS DOUBLE)")
    y = "CAST(trip_duration AS DOUBLE)"
    return (
        f"SELECT '{c}' AS column_name, CASE WHEN regr_sxx({y}, {x}) > 0 AND regr_syy({y}, {x}) > 0 "
        f"THEN regr_sxy({y}, {x}) / sqrt(regr_sxx({y}, {x}) * regr_syy({y}, {x})) END AS correlation FROM {_CORR_ROWS}"
    )


TARGET_CORRELATION_SQL = f"""SELECT column_name, correlation,
  CAST(row_number() OVER (ORDER BY correlation DESC NULLS LAST, column_name) AS INTEGER) AS rank
FROM ({' UNION ALL '.join(_corr(c) for c in CORRELATION_COLUMNS)})"""

TRIP_QUALITY_REPORT_SQL = f"""SELECT count(*) AS total_rows, count(DISTINCT id) AS distinct_ids,
  count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM taxi_trips)) AS repeated_rows,
  count(*) FILTER (WHERE trip_duration IS NULL) AS null_label,
  count(*) FILTER (WHERE trip_duration = 0) AS zero_duration,
  count(*) FILTER (WHERE trip_duration > f.upper_fence) AS above_fence,
  count(*) FILTER (WHERE trip_duration < f.lower_fence) AS below_fence,
  count(*) FILTER (WHERE {q.SPEED} > 200) AS fast,
  count(*) FILTER (WHERE {q.SPEED} < 1) AS slow,
  count(*) FILTER (WHERE {q.SPEED} IS NULL) AS no_speed,
  count(*) FILTER (WHERE pickup_datetime < TIMESTAMP '{SPAN_START}' OR pickup_datetime >= TIMESTAMP '{SPAN_END}') AS outside_span,
  count(*) FILTER (WHERE pickup_datetime IS NULL) AS null_pickup
FROM taxi_trips, {q.FENCES} f"""


def _histogram_sql(values: str, bins: int, group: str | None = None) -> str:
    g = f"{group}, " if group else ""
    using = f"{group}, bin" if group else "bin"
    join_s = f"JOIN s USING ({group})" if group else ", s"
    return f"""WITH v AS ({values}),
s AS (SELECT {g}min(v) AS lo, max(v) AS hi FROM v {'GROUP BY ' + group if group else ''}),
c AS (SELECT {g}CAST(CASE WHEN hi = lo THEN 0 ELSE least(floor({bins}.0 * (v - lo) / (hi - lo)), {bins - 1}) END AS INTEGER) AS bin,
             count(*) AS trips FROM v {join_s} GROUP BY ALL),
g AS (SELECT {g}CAST(b AS INTEGER) AS bin, lo, hi FROM s, range(0, {bins}) t(b) WHERE lo IS NOT NULL AND (hi > lo OR b = 0))
SELECT {g}bin, lo + bin * (hi - lo) / {bins}.0 AS bin_start,
  CASE WHEN hi = lo THEN lo ELSE lo + (bin + 1) * (hi - lo) / {bins}.0 END AS bin_end,
  coalesce(trips, 0) AS trips
FROM g LEFT JOIN c USING ({using})"""


DURATION_HISTOGRAM_SQL = _histogram_sql(
    "SELECT CAST(trip_duration AS DOUBLE) AS v FROM taxi_trips WHERE trip_duration IS NOT NULL", 100
)
LOG_DURATION_HISTOGRAM_SQL = _histogram_sql(
    "SELECT ln(1 + trip_duration) AS v FROM taxi_trips WHERE trip_duration IS NOT NULL", 100
)
HOURLY_HISTOGRAM_SQL = _histogram_sql(
    f"SELECT {q.HOUR} AS pickup_hour, CAST(trip_duration AS DOUBLE) AS v FROM {_UPPER_ROWS} WHERE pickup_datetime IS NOT NULL",
    30,
    "pickup_hour",
)


def _box_sql(values: str, group: str | None = None) -> str:
    g = f"{group}, " if group else ""
    s_g = f"s.{group}, " if group else ""
    on = f"ON v.{group} = s.{group}" if group else "ON TRUE"
    return f"""WITH v AS ({values}),
s AS (SELECT {g}count(*) AS n, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median, quantile_cont(v, 0.75) AS q3
      FROM v {'GROUP BY ' + group if group else ''})
SELECT {s_g}s.n, s.q1, s.median, s.q3,
  min(v.v) FILTER (WHERE v.v >= s.q1 - 1.5 * (s.q3 - s.q1)) AS whisker_low,
  max(v.v) FILTER (WHERE v.v <= s.q3 + 1.5 * (s.q3 - s.q1)) AS whisker_high,
  CASE WHEN s.n > 0 THEN count(v.v) FILTER (WHERE v.v < s.q1 - 1.5 * (s.q3 - s.q1)) END AS fliers_low,
  CASE WHEN s.n > 0 THEN count(v.v) FILTER (WHERE v.v > s.q3 + 1.5 * (s.q3 - s.q1)) END AS fliers_high
FROM s LEFT JOIN v {on}
GROUP BY {s_g}s.n, s.q1, s.median, s.q3"""


BOX_STATS_SQL = _box_sql("SELECT CAST(trip_duration AS DOUBLE) AS v FROM taxi_trips WHERE trip_duration IS NOT NULL")
HOURLY_BOX_STATS_SQL = _box_sql(
    f"SELECT {q.HOUR} AS pickup_hour, CAST(trip_duration AS DOUBLE) AS v FROM {_UPPER_ROWS} WHERE pickup_datetime IS NOT NULL",
    "pickup_hour",
)


def _density_sql(name: str, values: str) -> str:
    return f"""SELECT '{name}' AS variable, grid_index, x, density, density * n * (hi - lo) / 100.0 AS scaled FROM (
  SELECT g.grid_index, g.x, s.n, s.hi, s.lo,
         sum(exp(-0.5 * ((g.x - v.v) / s.h) * ((g.x - v.v) / s.h))) / (s.n * s.h * sqrt(2 * pi())) AS density
  FROM (SELECT count(*) AS n, stddev_samp(v) AS sd, min(v) AS lo, max(v) AS hi,
               stddev_samp(v) * pow(CAST(count(*) AS DOUBLE), -0.2) AS h FROM ({values})) s,
       (SELECT CAST(i AS INTEGER) AS grid_index, lo + i * (hi - lo) / 199.0 AS x
        FROM (SELECT min(v) AS lo, max(v) AS hi FROM ({values})), range(0, 200) t(i)) g,
       ({values}) v
  WHERE s.n >= 2 AND s.sd > 0
  GROUP BY g.grid_index, g.x, s.n, s.hi, s.lo, s.h)"""


DENSITY_CURVE_SQL = (
    _density_sql("trip_duration", "SELECT CAST(trip_duration AS DOUBLE) AS v FROM taxi_trips WHERE trip_duration IS NOT NULL")
    + " UNION ALL "
    + _density_sql("log_duration", "SELECT ln(1 + trip_duration) AS v FROM taxi_trips WHERE trip_duration IS NOT NULL")
)
