"""A feature store that takes in new loads of trips without a full rebuild.

The store holds the latest version of every trip id. A load rewrites only the pickup dates
that it changes, into a new folder; a small table of versions then names the folder of each
date. That table's next entry, one file, makes the whole load visible at once: a stopped
load leaves only files that no version names, and running it again completes it. One load
runs at a time.

Versions whose speed is implausible or undefined are kept as well, so that an older
re-send cannot bring a trip back; readers don't see them.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cabmeter.operators import clean, features
from cabmeter.plans import sql_fragments as q
from cabmeter.plans.store import STORE_COLUMNS, date_range_predicate
from cabmeter.schema import TRIP_COLUMNS, TRIP_SCHEMA
from cabmeter.session import scratch_path
from cabmeter.sources.parquet import write_parquet
from cabmeter.sources.tables import taxi_trips

#: Spark's folder name for rows without a date.
NO_DATE = "__HIVE_DEFAULT_PARTITION__"


def _featured(trips: DataFrame) -> DataFrame:
    return features.with_all_features(trips.select(*TRIP_COLUMNS), filter_speed=False).select(*STORE_COLUMNS)


def _current(spark: SparkSession, store: str) -> tuple[int, dict[str, str]]:
    """The newest version's number and the folder of each pickup date; 0 and none for a new store."""
    try:
        versions = spark.read.schema("folders map<string, string>, version int").parquet(f"{store}/versions")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return 0, {}
    newest = versions.agg(F.max("version")).first()[0]
    return (newest, dict(versions.where(F.col("version") == newest).first().folders)) if newest else (0, {})


def _read(spark: SparkSession, store: str, folders: dict[str, str]) -> DataFrame:
    """The latest version of every trip in these dates' folders, implausible ones too."""
    empty = _featured(spark.createDataFrame([], TRIP_SCHEMA))
    if not folders:
        return empty
    schema = T.StructType([f for f in empty.schema if f.name != "pickup_date"]).add("load", "string").add("pickup_date", T.DateType())
    paths = [f"{store}/rows/load={load}/pickup_date={date}" for date, load in folders.items()]
    return spark.read.schema(schema).option("basePath", f"{store}/rows").parquet(*paths).select(*STORE_COLUMNS)


def read_refreshed(spark: SparkSession, store: str, start=None, end=None) -> DataFrame:
    """The store's rows with a plausible speed, optionally between two pickup dates, both included."""
    rows = features.plausible_speed(_read(spark, store, _current(spark, store)[1]))
    bounds = date_range_predicate(start, end)
    return rows if bounds is None else rows.where(bounds)


def refresh_features(trips: DataFrame, store: str) -> int:
    """Applies newly received trips to the store and returns its version number.

    For each id the row received last counts, whichever load brought it. It replaces the
    stored row, moves it if its pickup date changed, and hides it if its speed is now
    implausible. Only the stored ids and arrival times, and the dates that change, are read.
    """
    spark = trips.sparkSession
    version, folders = _current(spark, store)
    stored = _read(spark, store, folders).select("id", F.col("received_at").alias("_stored_at"), F.col("pickup_date").alias("_stored_date"))
    newer = F.col("_stored_at").isNull() | (F.col("received_at") >= F.col("_stored_at"))
    changes = scratch_path(spark, "store-changes")
    clean.latest_versions(trips.select(*TRIP_COLUMNS)).join(stored, "id", "left").where(newer).write.parquet(changes)
    changed = spark.read.parquet(changes)

    # One row per calendar day at most reaches the driver.
    moved_from = changed.where("_stored_at is not null").select("_stored_date")
    touched = {_folder(row[0]) for row in changed.select(F.to_date("pickup_datetime")).union(moved_from).distinct().collect()}
    if not touched:
        return version
    before = _read(spark, store, {date: load for date, load in folders.items() if date in touched})
    merged = clean.latest_versions(before.select(*TRIP_COLUMNS).unionByName(changed.select(*TRIP_COLUMNS)))
    load = uuid.uuid4().hex
    write_parquet(_featured(merged), f"{store}/rows/load={load}", partition_cols=["pickup_date"])
    written = spark.read.schema("id string, pickup_date date").parquet(f"{store}/rows/load={load}").select("pickup_date").distinct().collect()
    folders = {date: old for date, old in folders.items() if date not in touched} | {_folder(row.pickup_date): load for row in written}
    entry = spark.createDataFrame([(folders,)], "folders map<string, string>").coalesce(1)
    entry.write.mode("append").parquet(f"{store}/versions/version={version + 1}")
    return version + 1


def _folder(date) -> str:
    return NO_DATE if date is None else date.isoformat()


def feature_store_refresh(spark: SparkSession, data_dir: str, cutoff: str = "2026-03-15 00:00:00") -> DataFrame:
    """A store built from the trips received before ``cutoff`` and refreshed with the rest, as read back."""
    store, trips = scratch_path(spark, "refreshed-store"), taxi_trips(spark, data_dir)
    early = F.col("received_at") < F.lit(cutoff).cast("timestamp_ntz")
    refresh_features(trips.where(early), store)
    refresh_features(trips.where(~early), store)
    return read_refreshed(spark, store)


FEATURE_STORE_REFRESH_SQL = f"""WITH latest AS (SELECT * FROM taxi_trips
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY received_at DESC,
    {', '.join(f'{c} DESC NULLS LAST' for c in TRIP_COLUMNS if c not in ('id', 'received_at'))}) = 1)
SELECT * FROM (SELECT {q.FEATURE_SELECT} FROM latest) WHERE average_speed > 1 AND average_speed < 200"""
