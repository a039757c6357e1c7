"""Geohub jobs: cluster pickup and dropoff points of cleaned trips, map the
clusters, and label other trips by looking up their cells."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cabmeter.geohub.density import GridParams, fit_geohubs, hub_map, label_trips
from cabmeter.plans.store import feature_rows
from cabmeter.sources.tables import incoming_trips, taxi_trips

COORDS = ["pickup_longitude", "pickup_latitude", "dropoff_longitude", "dropoff_latitude"]


def clustered_trips(spark: SparkSession, data_dir: str, params: GridParams = GridParams()) -> DataFrame:
    rows = feature_rows(taxi_trips(spark, data_dir)).select("id", "received_at", *COORDS).checkpoint(eager=True)
    pickup_cells, dropoff_cells = fit_geohubs(rows, params)
    return label_trips(rows, pickup_cells, dropoff_cells, params.cell)


def geohub_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every cleaned trip with its pickup and dropoff geohub (-1 for noise)."""
    return clustered_trips(spark, data_dir)


def geohub_map(spark: SparkSession, data_dir: str) -> DataFrame:
    return hub_map(clustered_trips(spark, data_dir))


def geohub_label_trips(spark: SparkSession, data_dir: str, params: GridParams = GridParams()) -> DataFrame:
    """Incoming trips labelled with the geohubs learned from past trips."""
    rows = feature_rows(taxi_trips(spark, data_dir)).select(*COORDS).checkpoint(eager=True)
    pickup_cells, dropoff_cells = fit_geohubs(rows, params)
    incoming = incoming_trips(spark, data_dir)
    out = label_trips(incoming, pickup_cells, dropoff_cells, params.cell)
    return out.select("id", "pickup_datetime", *COORDS, "pickup_cluster", "dropoff_cluster")
