"""Column expressions: geography, calendar, speed and label transforms."""

from cabmeter.functions.calendar import calendar_columns, day_of_week, parse_timestamp, weekend_flag
from cabmeter.functions.geo import (
    bearing,
    haversine_km,
    manhattan_km,
    nan_to_null,
    trip_bearing,
    trip_haversine_km,
    trip_manhattan_km,
)
from cabmeter.functions.speed import average_speed, duration_hours, expm1_duration, log1p_duration

__all__ = [
    "average_speed",
    "bearing",
    "calendar_columns",
    "day_of_week",
    "duration_hours",
    "expm1_duration",
    "haversine_km",
    "log1p_duration",
    "manhattan_km",
    "nan_to_null",
    "parse_timestamp",
    "trip_bearing",
    "trip_haversine_km",
    "trip_manhattan_km",
    "weekend_flag",
]
