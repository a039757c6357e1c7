"""Label-derived columns: duration in hours, average speed, log duration."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def duration_hours(seconds="trip_duration") -> Column:
    return _col(seconds).cast("double") / F.lit(3600.0)


def average_speed(distance_km, hours) -> Column:
    """km/h; null when either side is null or the duration is zero, never infinite."""
    return F.try_divide(_col(distance_km), _col(hours))


def log1p_duration(seconds="trip_duration") -> Column:
    """ln(1 + seconds); the target of the log-scale model."""
    return F.log1p(_col(seconds).cast("double"))


def expm1_duration(log_seconds) -> Column:
    """Inverse of :func:`log1p_duration`."""
    return F.expm1(_col(log_seconds))
