"""Drift between two tables: missing values and the largest gap between the distributions of each column."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabmeter.functions.geo import nan_to_null
from cabmeter.operators import features
from cabmeter.operators.rank import with_totals_before
from cabmeter.plans import sql_fragments as q
from cabmeter.plans.store import feature_rows
from cabmeter.schema import MODEL_INPUTS
from cabmeter.sources.tables import incoming_trips, taxi_trips


def _values(rows: DataFrame, columns: list[str], side: int) -> DataFrame:
    """(feature, value, stored, incoming): one row per row and column, with 1 on its own side."""
    pairs = F.array(*(F.struct(F.lit(c).alias("feature"), nan_to_null(F.col(c).cast("double")).alias("value")) for c in columns))
    return rows.select(F.inline(pairs)).select("feature", "value", F.lit(1 - side).alias("stored"), F.lit(side).alias("incoming"))


def drift(stored: DataFrame, incoming: DataFrame, columns: list[str]) -> DataFrame:
    """One row per column: how many values each side has and misses, and their Kolmogorov-Smirnov distance.

    Equal values are counted before anything is sorted; running counts over the sorted
    values then give both distributions at once. Null and NaN are missing. The distance
    is null if a side has no values.
    """
    every = _values(stored, columns, 0).unionByName(_values(incoming, columns, 1))
    counts = every.groupBy("feature", "value").agg(F.sum("stored").alias("stored"), F.sum("incoming").alias("incoming"))
    missing = F.col("value").isNull()
    split = {f"{kind}_{side}": F.when(missing == (kind == "missing"), F.col(side)).otherwise(0) for kind in ("n", "missing") for side in ("stored", "incoming")}
    ranked = with_totals_before(counts.select("feature", "value", *(c.alias(name) for name, c in split.items())), ["feature", "value"], {"n_stored": "_s", "n_incoming": "_i"})
    facts = ranked.groupBy("feature").agg(*(F.sum(name).alias(f"all_{name}") for name in split), F.min("_s").alias("_s0"), F.min("_i").alias("_i0"))
    share = {side: F.try_divide(F.col(f"_{side[0]}") + F.col(f"n_{side}") - F.col(f"_{side[0]}0"), F.col(f"all_n_{side}")) for side in ("stored", "incoming")}
    # One row per column of the tables.
    gaps = ranked.join(F.broadcast(facts), "feature").groupBy("feature", *(f"all_{name}" for name in split))
    found = gaps.agg(F.max(F.abs(share["stored"] - share["incoming"])).alias("ks_distance"))
    found = found.select("feature", *(F.col(f"all_{name}").alias(name) for name in split), "ks_distance")
    # A table without any row still has its columns.
    named = stored.sparkSession.createDataFrame([(c,) for c in columns], "feature string").join(found, "feature", "left")
    return named.select("feature", *(F.coalesce(name, F.lit(0)).cast("bigint").alias(name) for name in split), "ks_distance")


def feature_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether incoming trips still look like the stored ones, for each input of the duration models."""
    return drift(feature_rows(taxi_trips(spark, data_dir)), features.with_scoring_features(incoming_trips(spark, data_dir)), MODEL_INPUTS)


_INCOMING = ", ".join(
    f"{formula} AS {name}"
    for name, formula in {
        "pickup_hour": q.HOUR, "pickup_day_of_week": q.DOW, "pickup_month": q.MONTH, "is_weekend": q.WEEKEND,
        "haversine_km": q.HAVERSINE, "manhattan_km": q.MANHATTAN, "bearing": q.BEARING,
    }.items()
)


def _column_drift(column: str) -> str:
    """SQL for one column: both shares at every value that occurs."""
    value = q.clean(f"CAST({column} AS DOUBLE)")
    s, i = (f"(SELECT {value} AS x FROM {table})" for table in ("stored", "incoming"))
    return f"""SELECT '{column}' AS feature, (SELECT count(x) FROM {s}) AS n_stored, (SELECT count(x) FROM {i}) AS n_incoming,
  (SELECT count(*) - count(x) FROM {s}) AS missing_stored, (SELECT count(*) - count(x) FROM {i}) AS missing_incoming,
  (SELECT max(abs(a - b)) FROM (SELECT x, max(a) AS a, max(b) AS b FROM (SELECT x,
     sum(one) OVER (ORDER BY x) / (SELECT count(x) FROM {s}) AS a, sum(1 - one) OVER (ORDER BY x) / (SELECT count(x) FROM {i}) AS b
     FROM (SELECT x, 1 AS one FROM {s} UNION ALL SELECT x, 0 FROM {i}) WHERE x IS NOT NULL) GROUP BY x)) AS ks_distance"""


FEATURE_DRIFT_REPORT_SQL = f"WITH stored AS (FROM {q.FEATURE_STORE_ROWS}), incoming AS (SELECT *, {_INCOMING} FROM incoming_trips)\n" + "\nUNION ALL ".join(
    map(_column_drift, MODEL_INPUTS)
)
