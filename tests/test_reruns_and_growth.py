"""Repeated builds, empty stores, strict parsing, white space, and clustering over a large area."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from cabmeter.geohub.density import _components
from cabmeter.operators import features
from cabmeter.operators.categorical import category_codes
from cabmeter.operators.profile import summary_stats
from cabmeter.operators.split import canonical_layout, layout_partitions
from cabmeter.plans import store, training
from cabmeter.schema import CSV_FIELDS
from cabmeter.sources.landed_csv import pickup_text_check
from cabmeter.sources.tables import taxi_trips

PICKUP = CSV_FIELDS.index("pickup_datetime")


def line(pickup: str, **fields: str) -> str:
    """A made-up trip line."""
    values = {name: "" for name in CSV_FIELDS} | {"id": "id1", "pickup_datetime": pickup} | fields
    return ",".join(values[name] for name in CSV_FIELDS)


def lines(spark, *texts: str):
    return spark.createDataFrame([("f", i, t) for i, t in enumerate(texts, 2)], "file_name string, line_no long, line string")


def test_a_second_build_fails_or_replaces(spark, sf0001, tmp_path):
    trips, root = taxi_trips(spark, sf0001), str(tmp_path / "fs")
    path = store.build_feature_store(trips, root)["features"]
    size = store.read_features(spark, path).count()
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        store.build_feature_store(trips, root)
    assert store.read_features(spark, path).count() == size > 0
    early = trips.where("pickup_datetime < '2026-02-01'")
    before = spark.conf.get("spark.sql.sources.partitionOverwriteMode")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        store.build_feature_store(early, root, overwrite=True)
    finally:
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", before)
    assert 0 < store.read_features(spark, path).count() == store.feature_rows(early).count() < size


def test_a_store_without_rows_is_empty(spark, sf0001, tmp_path):
    path = store.build_feature_store(taxi_trips(spark, sf0001).withColumn("trip_duration", F.lit(60).cast("bigint")), str(tmp_path / "fs"))["features"]
    assert store.read_features(spark, path).count() == store.load_features(spark, path, "2026-01-01").count() == 0


def test_strict_parsing_fails_whatever_is_read(spark):
    checked = pickup_text_check(lines(spark, line("2026-01-05 10:00:00"), line("not recorded")), strict=True)
    for job in (checked.count, checked.select("pickup_datetime").collect, checked.select("line_no").collect):
        with pytest.raises(Exception, match="unparsable pickup time"):
            job()
    assert pickup_text_check(lines(spark, line("2026-01-05 10:00:00"), line("")), strict=True).count() == 2


def test_codes_of_a_large_domain(spark):
    coded = category_codes(spark.range(20_000).select((F.col("id") * 3).alias("v")), ["v"])
    assert coded.where("v_code <> v / 3").count() == 0 and coded.count() == 20_000


def test_a_large_area_is_one_component(spark):
    cells = spark.range(300 * 250).select(
        F.lit(0).alias("level"), (F.col("id") % 300 - 74_000).alias("cx"), (F.floor(F.col("id") / 300) + 40_000).alias("cy"), F.lit(60).cast("bigint").alias("n")
    )
    _, labels = _components(cells, 50, ["level"])
    assert labels.agg(F.count("*"), F.count_distinct("label")).first()[:] == (75_000, 1)


def test_quartiles_of_columns_with_a_common_value(spark):
    rows = spark.range(1001).select(F.when(F.col("id") < 900, 1).otherwise(F.col("id")).alias("a"), (F.col("id") / 8).alias("b"), F.lit(None).cast("double").alias("c"))
    got = {r.column_name: (r["count"], r.p25, r.p50, r.p75) for r in summary_stats(rows, ["a", "b", "c"]).collect()}
    assert got == {"a": (1001, 1.0, 1.0, 1.0), "b": (1001, 31.25, 62.5, 93.75), "c": (0, None, None, None)}


def test_training_layout_follows_the_rows(spark):
    assert [layout_partitions(n) for n in (0, 60_000, 5_000_000, 10**9)] == [1, 2, 32, 1000]
    assert canonical_layout(spark.range(60_000)).select(F.spark_partition_id()).distinct().count() == 2


def test_training_on_another_label(spark, sf0001, tmp_path):
    path = store.build_feature_store(taxi_trips(spark, sf0001), str(tmp_path / "fs"))["features"]
    model, summary = training.train_model(spark, path, str(tmp_path / "model"), n_estimators=20, patience=3, label="haversine_km")
    run, rows = summary.first(), store.read_features(spark, path)
    assert run.label_col == "haversine_km" and "haversine_km" not in model.inputs
    assert 0 < run.rmse < rows.agg(F.stddev_pop("haversine_km")).first()[0] / 2
    speed_inputs = training.training_inputs(rows, "average_speed")
    assert len(speed_inputs) == 13 and not {"trip_duration", "duration_hours", "average_speed"} & set(speed_inputs)
    with pytest.raises(Exception, match="UNRESOLVED_COLUMN"):
        training.train_model(spark, path, str(tmp_path / "none"), label="no_such_column")
