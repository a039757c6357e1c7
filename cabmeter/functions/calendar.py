"""Calendar and timestamp-parsing column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def hour_of(ts) -> Column:
    return F.hour(_col(ts)).cast("int")


def day_of_week(ts) -> Column:
    """0 for Monday to 6 for Sunday."""
    return F.weekday(_col(ts)).cast("int")


def month_of(ts) -> Column:
    return F.month(_col(ts)).cast("int")


def date_of(ts) -> Column:
    return F.to_date(_col(ts))


def weekend_flag(day_of_week_col) -> Column:
    """1 on Saturday or Sunday (5, 6), else 0; an unknown day counts as a weekday."""
    return F.when(_col(day_of_week_col).isin(5, 6), F.lit(1)).otherwise(F.lit(0)).cast("int")


# Accepted text forms of a wall-clock time: YYYY-MM-DD HH:MM:SS, or with T between date and time.
_TIMESTAMP_SHAPE = r"^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}$"


def parse_timestamp(text) -> Column:
    """Lenient parse of ``YYYY-MM-DD HH:MM:SS`` (or with ``T``) into ``timestamp_ntz``.

    Text of another shape, or with an impossible calendar date or time, gives null.
    """
    t = _col(text)
    return F.when(t.rlike(_TIMESTAMP_SHAPE), t.try_cast("timestamp_ntz"))


def calendar_columns(ts="pickup_datetime") -> dict[str, Column]:
    """The calendar features of a pickup time, keyed by output name."""
    dow = day_of_week(ts)
    return {
        "pickup_hour": hour_of(ts),
        "pickup_day_of_week": dow,
        "pickup_month": month_of(ts),
        "pickup_date": date_of(ts),
        "is_weekend": weekend_flag(dow),
    }
