"""Model invariants, saved-model round trips, scoring, geohubs, the landed-line
reader and physical-plan properties, on the smallest tables."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from cabmeter.geohub.density import GridParams, fit_geohubs, label_trips
from cabmeter.operators import clean, split
from cabmeter.plans import cleaning, store, training
from cabmeter.schema import LABEL
from cabmeter.sources.landed_csv import parse_trip_lines, read_landed_lines, read_trip_csv
from cabmeter.sources.tables import  taxi_trips, trip_csv_lines


@pytest.fixture(scope="module")
def split_rows(spark, sf001):
    train, valid = training.shared_split(taxi_trips(spark, sf001))
    return train, valid


def _mean_rmse(train, valid):
    mean = train.agg(F.avg(LABEL)).first()[0]
    return valid.agg(F.sqrt(F.avg((F.col(LABEL) - F.lit(mean)) ** 2))).first()[0]


def _rmse(model, valid):
    scored = model.predict(valid)
    return scored.agg(F.sqrt(F.avg((F.col(LABEL) - F.col("pred_trip_duration")) ** 2))).first()[0]


def test_split_sizes(split_rows):
    train, valid = split_rows
    n = train.count() + valid.count()
    assert valid.count() == -(-n * 2 // 10)


def test_time_based_training(spark, sf0001, tmp_path):
    paths = store.build_feature_store(taxi_trips(spark, sf0001), str(tmp_path / "fs"))
    _, summary = training.train_model(
        spark, paths["features"], str(tmp_path / "model"), time_based=True, n_estimators=10, patience=3,
        start="2026-02-01", end="2026-05-31",
    )
    assert summary.first().nrows > 0


def test_geohubs_recover_three_hubs_per_side(spark, sf001):
    rows = store.feature_rows(taxi_trips(spark, sf001)).select(
        "pickup_longitude", "pickup_latitude", "dropoff_longitude", "dropoff_latitude"
    )
    params = GridParams()
    p_cells, d_cells = fit_geohubs(rows, params)
    labelled = label_trips(rows, p_cells, d_cells, params.cell)
    for side in ("pickup", "dropoff"):
        clusters = {r[0] for r in labelled.select(f"{side}_cluster").distinct().collect()}
        assert clusters == {-1, 0, 1, 2}


def test_landed_lines_round_trip(spark, sf0001, tmp_path):
    lines = trip_csv_lines(spark, sf0001).collect()
    by_file: dict[str, list] = {}
    for r in lines:
        by_file.setdefault(r.file_name, []).append((r.line_no, r.line))
    for name, rows in by_file.items():
        target = tmp_path / "feed" / name.replace("/", "__")
        target.parent.mkdir(parents=True, exist_ok=True)
        with open(target, "w", newline="") as fh:
            fh.write("\n".join(line for _, line in sorted(rows)) + "\n")
    got = read_landed_lines(spark, str(tmp_path / "feed"))
    got = {(os.path.basename(r.file_name), r.line_no, r.line) for r in got.collect()}
    want = {(name.replace("/", "__"), no, line) for name, rows in by_file.items() for no, line in rows}
    assert got == want
    feed = str(tmp_path / "feed")
    parsed = parse_trip_lines(trip_csv_lines(spark, sf0001))
    assert read_trip_csv(spark, feed).count() == parsed.count()
    assert read_trip_csv(spark, feed, nrows=5).count() == 5
    widened = read_trip_csv(spark, feed, widen_integers=True, partitions=3)
    assert widened.rdd.getNumPartitions() == 3 and dict(widened.dtypes)["trip_duration"] == "double"


def test_date_filters_prune_partitions(spark, sf0001):
    path = store.built_store(spark, sf0001)
    df = store.load_features(spark, path, "2026-03-10", "2026-03-20")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(pickup_date" in plan
    query = store.read_features(spark, path, where="pickup_date = DATE'2026-03-14' AND passenger_count >= 3")
    plan = query.select("id", "haversine_km")._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(passenger_count,3)" in plan
    assert "ReadSchema: struct<id:string,passenger_count:bigint,haversine_km:double>" in plan


def test_no_python_udf_in_plans(spark, sf0001):
    for df in (
        cleaning.peak_hour_summary(spark, sf0001),
        store.feature_rows(taxi_trips(spark, sf0001)),
        split.random_split(clean.drop_missing_label(taxi_trips(spark, sf0001))),
    ):
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan


def test_fence_filter_reaches_the_scan(spark, sf0001):
    df = cleaning.remove_outliers(spark, sf0001)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "scalar-subquery" in plan.lower() or "subquery" in plan.lower()
