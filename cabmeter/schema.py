"""Declared schemas and column-name constants of the trip data model."""

from __future__ import annotations

from pyspark.sql import types as T

LABEL = "trip_duration"
ID = "id"

# Raw trip record columns, in table order.
TRIP_COLUMNS = [
    "id",
    "vendor_id",
    "pickup_datetime",
    "dropoff_datetime",
    "passenger_count",
    "pickup_longitude",
    "pickup_latitude",
    "dropoff_longitude",
    "dropoff_latitude",
    "store_and_fwd_flag",
    "trip_duration",
    "received_at",
]

COORDINATES = ["pickup_longitude", "pickup_latitude", "dropoff_longitude", "dropoff_latitude"]

# Features added by the feature job, in the order they are appended.
FEATURE_COLUMNS = [
    "haversine_km",
    "manhattan_km",
    "bearing",
    "pickup_hour",
    "pickup_day_of_week",
    "pickup_month",
    "pickup_date",
    "is_weekend",
    "duration_hours",
    "average_speed",
]

CALENDAR_COLUMNS = ["pickup_hour", "pickup_day_of_week", "pickup_month", "is_weekend"]

# Number of values each calendar column can take, used to mark them categorical.
CALENDAR_DOMAIN = {"pickup_hour": 24, "pickup_day_of_week": 7, "pickup_month": 12, "is_weekend": 2}

# Inputs of the duration models; label-derived columns are left out on purpose.
MODEL_INPUTS = [
    "passenger_count",
    "pickup_longitude",
    "pickup_latitude",
    "dropoff_longitude",
    "dropoff_latitude",
    "pickup_hour",
    "pickup_day_of_week",
    "pickup_month",
    "is_weekend",
    "haversine_km",
    "manhattan_km",
    "bearing",
]

# Columns derived from the label; never fed to a model unless asked for.
LABEL_DERIVED = ["duration_hours", "average_speed", "log_duration"]

TRIP_SCHEMA = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("vendor_id", T.LongType()),
        T.StructField("pickup_datetime", T.TimestampNTZType()),
        T.StructField("dropoff_datetime", T.TimestampNTZType()),
        T.StructField("passenger_count", T.LongType()),
        T.StructField("pickup_longitude", T.DoubleType()),
        T.StructField("pickup_latitude", T.DoubleType()),
        T.StructField("dropoff_longitude", T.DoubleType()),
        T.StructField("dropoff_latitude", T.DoubleType()),
        T.StructField("store_and_fwd_flag", T.StringType()),
        T.StructField("trip_duration", T.LongType()),
        T.StructField("received_at", T.TimestampNTZType()),
    ]
)

# The eleven fields of a landed trip CSV line, in header order.
CSV_FIELDS = TRIP_COLUMNS[:11]
CSV_HEADER = ",".join(CSV_FIELDS)

INCOMING_SCHEMA = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("vendor_id", T.LongType()),
        T.StructField("pickup_datetime", T.TimestampNTZType()),
        T.StructField("passenger_count", T.LongType()),
        T.StructField("pickup_longitude", T.DoubleType()),
        T.StructField("pickup_latitude", T.DoubleType()),
        T.StructField("dropoff_longitude", T.DoubleType()),
        T.StructField("dropoff_latitude", T.DoubleType()),
        T.StructField("store_and_fwd_flag", T.StringType()),
        T.StructField("pickup_date", T.StringType()),
    ]
)

DAY_CONDITION_COLUMNS = ["temperature_c", "precipitation_mm", "snowfall_cm", "visibility_km", "holiday_name"]
