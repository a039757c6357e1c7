"""Feature transforms on trip tables. Each takes and returns a DataFrame, so they
chain with ``df.transform``; none of them shuffles."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabmeter.functions import calendar, geo, speed


def with_distances(df: DataFrame) -> DataFrame:
    """Adds ``haversine_km``, ``manhattan_km`` and ``bearing`` from pickup to dropoff."""
    return df.withColumns(
        {
            "haversine_km": geo.trip_haversine_km(),
            "manhattan_km": geo.trip_manhattan_km(),
            "bearing": geo.trip_bearing(),
        }
    )


def with_haversine(df: DataFrame) -> DataFrame:
    return df.withColumn("haversine_km", geo.trip_haversine_km())


def with_time_features(df: DataFrame, ts: str = "pickup_datetime") -> DataFrame:
    """Adds hour, weekday (Monday 0), month, date and the weekend flag of ``ts``."""
    return df.withColumns(calendar.calendar_columns(ts))


def with_speed(df: DataFrame, label: str = "trip_duration") -> DataFrame:
    """Adds ``duration_hours`` and ``average_speed``; needs ``haversine_km``."""
    if "haversine_km" not in df.columns:
        df = with_haversine(df)
    df = df.withColumn("duration_hours", speed.duration_hours(label))
    return df.withColumn("average_speed", speed.average_speed("haversine_km", "duration_hours"))


def with_log_duration(df: DataFrame, label: str = "trip_duration") -> DataFrame:
    return df.withColumn("log_duration", speed.log1p_duration(label))


def plausible_speed(df: DataFrame, low: float = 1.0, high: float = 200.0) -> DataFrame:
    """Keeps ``low < average_speed < high`` strictly; undefined speeds are dropped."""
    v = F.col("average_speed")
    return df.where((v > F.lit(low)) & (v < F.lit(high)))


def with_all_features(df: DataFrame, label: str = "trip_duration", filter_speed: bool = True) -> DataFrame:
    """Distances, bearing, calendar columns and, when the label is present, speed.

    With a label, rows whose average speed is not strictly between 1 and 200
    km/h are dropped. Without one (scoring input) no speed is derived.
    """
    df = with_time_features(with_distances(df))
    if label in df.columns:
        df = with_speed(df, label)
        if filter_speed:
            df = plausible_speed(df)
    return df


def with_scoring_features(df: DataFrame, ts: str = "pickup_datetime") -> DataFrame:
    """Model inputs for trips without a label: distances, bearing and calendar
    columns. An existing ``pickup_date`` (a join key) is kept as it is."""
    cols = calendar.calendar_columns(ts)
    cols.pop("pickup_date")
    return with_distances(df).withColumns(cols)
