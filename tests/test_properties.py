"""Properties that must hold for any input: distance laws, bearing range, exact
split sizes under any partitioning, histogram totals."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cabmeter.functions import geo
from cabmeter.operators import distribution, split

lat = st.floats(min_value=-89.9, max_value=89.9, allow_nan=False)
lon = st.floats(min_value=-179.9, max_value=179.9, allow_nan=False)
SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@SETTINGS
@given(st.lists(st.tuples(lat, lon, lat, lon), min_size=1, max_size=20))
def test_haversine_symmetric_non_negative_and_bearing_in_range(spark, pts):
    df = spark.createDataFrame(pts, "a double, b double, c double, d double")
    rows = df.select(
        geo.haversine_km("a", "b", "c", "d").alias("h1"),
        geo.haversine_km("c", "d", "a", "b").alias("h2"),
        geo.haversine_km("a", "b", "a", "b").alias("h0"),
        geo.bearing("a", "b", "c", "d").alias("br"),
    ).collect()
    for r in rows:
        assert r.h1 >= 0 and abs(r.h1 - r.h2) <= 1e-6 * max(1.0, r.h1)
        assert r.h0 == 0
        assert -180.0 <= r.br <= 180.0


@SETTINGS
@given(st.integers(min_value=0, max_value=60), st.integers(min_value=1, max_value=7), st.sampled_from([0.1, 0.2, 0.5]))
def test_random_split_exact_and_partition_independent(spark, n, parts, frac):
    import math

    df = spark.createDataFrame([(f"id{i % 13}", i % 5) for i in range(n)], "id string, v bigint")
    a = split.random_split(df, frac, 42)
    b = split.random_split(df.repartition(parts), frac, 42)
    na = a.where("split = 'validate'").count()
    assert na == math.ceil(n * frac)
    assert a.count() == n
    key = ["id", "v", "split"]
    assert sorted(a.select(*key).collect()) == sorted(b.select(*key).collect())


@SETTINGS
@given(st.integers(min_value=0, max_value=40), st.integers(min_value=1, max_value=5))
def test_time_positions_are_a_permutation(spark, n, parts):
    df = spark.createDataFrame([(f"id{i:03d}", None if i % 7 == 0 else i % 4) for i in range(n)], "id string, t bigint")
    df = df.withColumn("pickup_datetime", F.timestamp_seconds(F.col("t")).cast("timestamp_ntz"))
    df = df.withColumn("received_at", F.col("pickup_datetime")).withColumn("trip_duration", F.lit(1))
    out = split.prepare_training_rows(df.repartition(parts)).collect()
    assert sorted(r.row_index for r in out) == list(range(n))
    ordered = sorted(out, key=lambda r: r.row_index)
    nulls_seen = False
    for r in ordered:
        if r.t is None:
            nulls_seen = True
        else:
            assert not nulls_seen


@SETTINGS
@given(st.lists(st.one_of(st.none(), st.integers(min_value=-5, max_value=500)), min_size=0, max_size=50))
def test_histogram_counts_sum_to_non_null_count(spark, values):
    df = spark.createDataFrame([(None if v is None else float(v),) for v in values], "v double")
    rows = distribution.histogram(df, 10).collect()
    non_null = sum(v is not None for v in values)
    assert sum(r.trips for r in rows) == non_null
    if non_null:
        assert len(rows) in (1, 10)
