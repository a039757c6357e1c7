"""Hand-worked edge cases on small frames built here."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from cabmeter.functions import geo
from cabmeter.operators import clean, distribution, features, metrics, profile, split
from cabmeter.plans.store import load_features, read_features


def _points(spark, rows):
    return spark.createDataFrame(
        rows, "pickup_latitude double, pickup_longitude double, dropoff_latitude double, dropoff_longitude double"
    )


GEO = [
    ((0, 0, 1, 0), 111.194927, 111.194927, 0.0),
    ((0, 0, 0, 1), 111.194927, 111.194927, 90.0),
    ((0, 0, 0, -1), 111.194927, 111.194927, -90.0),
    ((1, 0, 0, 0), 111.194927, 111.194927, 180.0),
    ((0, 179.5, 0, -179.5), 111.194927, 111.194927, 90.0),
    ((40.75, -73.99, 40.78, -73.96), 4.184655, 5.862969, 37.130279),
    ((40.75, -73.99, 40.75, -73.96), 2.527121, 2.527121, 89.990209),
    ((40.75, -73.99, 40.75, -73.99), 0.0, 0.0, 0.0),
]


@pytest.mark.parametrize("pts,hav,man,bear", GEO)
def test_geography(spark, pts, hav, man, bear):
    row = features.with_distances(_points(spark, [tuple(float(x) for x in pts)])).first()
    assert row.haversine_km == pytest.approx(hav, abs=1e-6)
    assert row.manhattan_km == pytest.approx(man, abs=1e-6)
    assert row.bearing == pytest.approx(bear, abs=1e-6)


def test_null_or_nan_coordinate_gives_null(spark):
    rows = [(None, 0.0, 1.0, 1.0), (float("nan"), 0.0, 1.0, 1.0)]
    for r in features.with_distances(_points(spark, rows)).collect():
        assert r.haversine_km is None and r.manhattan_km is None and r.bearing is None


def _durations(spark, values):
    return spark.createDataFrame([(v,) for v in values], "trip_duration bigint")


OUTLIERS = [
    ([1, 2, 3, 4], (1.75, 3.25), (-0.5, 5.5), [], [1, 2, 3, 4]),
    ([1, 2, 3, 4, 100, None], (2.0, 4.0), (-1.0, 7.0), [100], [1, 2, 3, 4]),
    ([-1, 2, 3, 4, 7], (2.0, 4.0), (-1.0, 7.0), [], [2, 3, 4]),
    ([1, 100, 101, 102, 103], (100.0, 102.0), (97.0, 105.0), [1], [100, 101, 102, 103]),
    ([5, 5, 5, 5], (5.0, 5.0), (5.0, 5.0), [], []),
]


@pytest.mark.parametrize("values,quarts,fences,outliers,kept", OUTLIERS)
def test_outliers(spark, values, quarts, fences, outliers, kept):
    df = _durations(spark, values)
    f = clean.iqr_fences(df).first()
    assert (f.q1, f.q3) == quarts
    assert (f.lower_fence, f.upper_fence) == fences
    assert sorted(r.trip_duration for r in clean.find_outliers(df).collect()) == outliers
    assert sorted(r.trip_duration for r in clean.remove_outliers(df).collect()) == kept


def test_outliers_on_empty_input(spark):
    df = _durations(spark, [])
    f = clean.iqr_fences(df).first()
    assert f.q1 is None and f.lower_fence is None
    assert clean.remove_outliers(df).count() == 0
    report = clean.outlier_report(df).first()
    assert report.total_rows == 0 and report.pct_outliers is None


def test_outlier_report_counts_null_rows_in_denominator(spark):
    r = clean.outlier_report(_durations(spark, [1, 2, 3, 4, 100, None])).first()
    assert (r.total_rows, r.outlier_count, r.above, r.below) == (6, 1, 1, 0)
    assert r.pct_outliers == pytest.approx(100 / 6)


def test_calendar_features(spark):
    days = [dt.datetime(2016, 3, 14, 8), dt.datetime(2016, 3, 19, 8), dt.datetime(2016, 3, 20, 8), None]
    df = spark.createDataFrame([(d,) for d in days], "pickup_datetime timestamp_ntz")
    rows = features.with_time_features(df).collect()
    assert [r.pickup_day_of_week for r in rows] == [0, 5, 6, None]
    assert [r.is_weekend for r in rows] == [0, 1, 1, 0]


def test_fill_passenger_count(spark):
    df = spark.createDataFrame([(None,), (0,), (2,)], "passenger_count bigint")
    assert [r.passenger_count for r in clean.fill_passenger_count(df).collect()] == [1, 0, 2]


def test_speed_filter_is_strict(spark):
    # Trips along the equator whose length gives the wanted km in one hour.
    km_per_degree = 111.19492664455873
    rows = [(0.0, 0.0, 0.0, km / km_per_degree, 3600) for km in (1.0, 1.5, 199.5, 200.0)]
    rows.append((0.0, 0.0, 0.0, 5.0 / km_per_degree, 0))
    df = spark.createDataFrame(
        rows,
        "pickup_latitude double, pickup_longitude double, dropoff_latitude double, dropoff_longitude double, trip_duration bigint",
    )
    kept = features.plausible_speed(features.with_speed(df)).collect()
    assert sorted(round(r.haversine_km, 6) for r in kept) == [1.5, 199.5]


def test_time_split_puts_null_times_last(spark):
    t = dt.datetime(2026, 1, 1, 8)
    rows = [(f"id{i}", None if i == 3 else t, dt.datetime(2026, 1, 2), 10) for i in range(7)]
    df = spark.createDataFrame(rows, "id string, pickup_datetime timestamp_ntz, received_at timestamp_ntz, trip_duration bigint")
    out = split.time_split(split.prepare_training_rows(df), 0.2).orderBy("row_index").collect()
    assert [r.split for r in out] == ["train"] * 5 + ["validate"] * 2
    assert [r.id for r in out][:5] == ["id0", "id1", "id2", "id4", "id5"]
    assert out[-1].id == "id3"


def test_random_split_exact_size(spark):
    df = spark.createDataFrame([(f"id{i}", i) for i in range(7)], "id string, trip_duration bigint")
    out = split.random_split(df, 0.2, 42).collect()
    assert sum(r.split == "validate" for r in out) == 2 and len(out) == 7


def test_a_split_sorts_no_rows_and_divides_equal_ones(spark):
    rows = spark.range(90).select((F.col("id") % 3).alias("a"), F.lit("x").alias("b"))
    for size in (0.0, 0.25, 0.5, 1.0):
        out = split.random_split(rows, size, keep=["a"])
        assert out.columns == ["a", "split"] and out.count() == 90
        assert out.where("split = 'validate'").count() == -(-90 * size // 1)
        assert sorted(r.a for r in out.select("a").collect()) == [0] * 30 + [1] * 30 + [2] * 30
    plan = split.random_split(spark.range(1000), 0.2)._jdf.queryExecution().toString()
    assert "Exchange" not in plan and "Join" not in plan



def test_constant_column_has_null_correlation(spark):
    df = spark.createDataFrame([(1.0, 1.0), (1.0, 2.0), (1.0, 3.0)], "c double, trip_duration double")
    row = profile.pearson_with(df, "trip_duration", ["c"]).first()
    assert row.correlation is None


def test_metrics(spark):
    df = spark.createDataFrame([(1.0, 1.0), (2.0, 2.0), (3.0, 5.0)], "y double, p double")
    r = df.agg(metrics.rmse("y", "p").alias("rmse"), metrics.mae("y", "p").alias("mae"), metrics.r2("y", "p").alias("r2")).first()
    assert r.rmse == pytest.approx(1.154701, abs=1e-6)
    assert r.mae == pytest.approx(0.666667, abs=1e-6)
    assert r.r2 == pytest.approx(-1.0)


def test_histogram_constant_and_empty(spark):
    one = spark.createDataFrame([(3.0,), (3.0,)], "v double")
    rows = distribution.histogram(one, 100).collect()
    assert [(r.bin, r.bin_start, r.bin_end, r.trips) for r in rows] == [(0, 3.0, 3.0, 2)]
    empty = spark.createDataFrame([], "v double")
    assert distribution.histogram(empty, 100).count() == 0


def test_box_stats_empty_input(spark):
    r = distribution.box_stats(spark.createDataFrame([], "v double")).first()
    assert r.n == 0 and r.q1 is None and r.fliers_low is None


def test_density_needs_two_distinct_values(spark):
    assert distribution.kernel_density(spark.createDataFrame([(1.0,), (1.0,)], "v double")).count() == 0
    dens = distribution.kernel_density(spark.createDataFrame([(0.0,), (1.0,), (3.0,)], "v double")).collect()
    assert len(dens) == 200
    # The density integrates to about one over the grid plus the tails it misses.
    step = 3.0 / 199
    assert 0.5 < sum(r.density for r in dens) * step <= 1.0 + 1e-9


def test_nan_to_null(spark):
    df = spark.createDataFrame([(float("nan"),), (1.0,)], "x double")
    got = [r.y for r in df.select(geo.nan_to_null("x").alias("y")).collect()]
    assert got[0] is None and got[1] == 1.0


def test_haversine_antipodes_is_finite(spark):
    r = features.with_haversine(_points(spark, [(0.0, 0.0, 0.0, 180.0)])).first()
    assert r.haversine_km == pytest.approx(math.pi * 6371.0, rel=1e-9)


def test_parse_timestamp_lenient(spark):
    from cabmeter.functions.calendar import parse_timestamp

    texts = ["2026-02-11 07:15:00", "2026-02-11T07:15:00", "2026-02-30 07:15:00", "not recorded", "11/02/2026 07:15:00", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.ts for r in df.select(parse_timestamp("t").alias("ts")).collect()]
    assert got[:2] == [dt.datetime(2026, 2, 11, 7, 15)] * 2
    assert got[2:] == [None] * 4


def test_category_codes_follow_value_order(spark):
    from cabmeter.operators.categorical import category_codes

    df = spark.createDataFrame([(10,), (2,), (None,), (2,), (7,)], "h int")
    got = [(r.h, r.h_code) for r in category_codes(df, ["h"]).collect()]
    assert sorted(got, key=lambda x: (x[0] is None, x[0] or 0)) == [(2, 0), (2, 0), (7, 1), (10, 2), (None, None)]
