"""Refreshing the feature store: any cutoff, repeated, late and stopped loads end in the same rows."""

from __future__ import annotations

import datetime as dt

import pytest

from cabmeter.plans import refresh
from cabmeter.plans.refresh import feature_store_refresh, read_refreshed, refresh_features
from cabmeter.schema import TRIP_SCHEMA


def trip(trip_id, day, received, duration=600):
    """A made-up trip of about five kilometres."""
    start = None if day is None else dt.datetime(2026, 3, day, 12)
    return (trip_id, 1, start, None, None, -73.98, 40.75, -73.95, 40.79, "N", duration, dt.datetime(2026, 4, 1, received))


def shown(spark, store):
    return sorted((r.id, r.pickup_date and r.pickup_date.day, r.trip_duration) for r in read_refreshed(spark, store).collect())


def test_corrections_replace_move_and_remove(spark, tmp_path):
    store = str(tmp_path / "store")

    def load(*rows):
        return refresh_features(spark.createDataFrame(list(rows), TRIP_SCHEMA), store)

    assert load(trip("a", 1, 0), trip("b", 1, 0), trip("c", 2, 0), trip("d", None, 0)) == 1
    assert shown(spark, store) == [("a", 1, 600), ("b", 1, 600), ("c", 2, 600), ("d", None, 600)]
    load(trip("a", 1, 1, 700), trip("b", 3, 1), trip("c", 2, 1, 1), trip("d", 2, 1))
    after = [("a", 1, 700), ("b", 3, 600), ("d", 2, 600)]
    assert shown(spark, store) == after
    load(trip("a", 1, 1, 700), trip("b", 3, 1), trip("c", 2, 1, 1), trip("d", 2, 1))
    load(trip("c", 2, 0), trip("a", 5, 0))
    assert shown(spark, store) == after and load() == refresh._current(spark, store)[0]
    untouched = refresh._current(spark, store)[1]["2026-03-03"]
    load(trip("a", 7, 2))
    assert shown(spark, store) == [("a", 7, 600), ("b", 3, 600), ("d", 2, 600)]
    folders = refresh._current(spark, store)[1]
    assert folders["2026-03-03"] == untouched and "2026-03-01" not in folders
    assert [r.id for r in read_refreshed(spark, store, "2026-03-03", "2026-03-06").collect()] == ["b"]
