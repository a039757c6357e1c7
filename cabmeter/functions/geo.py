"""Geographic column expressions: great-circle and grid distance, bearing.

All take and return ``Column`` so they compile into whole-stage generated code;
inputs are degrees. A null or NaN coordinate gives null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c) -> Column:
    """Turn a NaN double into null, leaving every other value alone."""
    return F.nanvl(_col(c), F.lit(None).cast("double"))


def _haversine_radians(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    a = F.pow(F.sin((lat2 - lat1) / 2), 2) + F.cos(lat1) * F.cos(lat2) * F.pow(F.sin((lon2 - lon1) / 2), 2)
    # Rounding can push a a hair above 1 for antipodal points; asin would give NaN.
    a = F.when(a > 1.0, F.lit(1.0)).otherwise(a)
    return F.lit(2.0 * EARTH_RADIUS_KM) * F.asin(F.sqrt(a))


def haversine_km(lat1, lon1, lat2, lon2) -> Column:
    """Great-circle distance in km between (lat1, lon1) and (lat2, lon2)."""
    la1, lo1, la2, lo2 = (F.radians(nan_to_null(c)) for c in (lat1, lon1, lat2, lon2))
    return _haversine_radians(la1, lo1, la2, lo2)


def manhattan_km(lat1, lon1, lat2, lon2) -> Column:
    """North-south leg along the start longitude plus east-west leg along the start latitude."""
    la1, lo1, la2, lo2 = (F.radians(nan_to_null(c)) for c in (lat1, lon1, lat2, lon2))
    return _haversine_radians(la1, lo1, la2, lo1) + _haversine_radians(la1, lo1, la1, lo2)


def bearing(lat1, lon1, lat2, lon2) -> Column:
    """Initial bearing in degrees, -180 to 180, north 0 and east 90."""
    la1, lo1, la2, lo2 = (F.radians(nan_to_null(c)) for c in (lat1, lon1, lat2, lon2))
    dlon = lo2 - lo1
    y = F.sin(dlon) * F.cos(la2)
    x = F.cos(la1) * F.sin(la2) - F.sin(la1) * F.cos(la2) * F.cos(dlon)
    # Adding 0.0 folds a negative zero into zero.
    return F.degrees(F.atan2(y, x)) + F.lit(0.0)


def trip_haversine_km() -> Column:
    return haversine_km("pickup_latitude", "pickup_longitude", "dropoff_latitude", "dropoff_longitude")


def trip_manhattan_km() -> Column:
    return manhattan_km("pickup_latitude", "pickup_longitude", "dropoff_latitude", "dropoff_longitude")


def trip_bearing() -> Column:
    return bearing("pickup_latitude", "pickup_longitude", "dropoff_latitude", "dropoff_longitude")
