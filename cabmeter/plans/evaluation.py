"""Evaluation of logged duration predictions, per model run.

Grouping by run is a partial aggregate: each task folds its rows into one
buffer per run before the shuffle, so a run holding most of the log does not
make one task hold most of the rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabmeter.functions import calendar
from cabmeter.operators import metrics
from cabmeter.operators.clean import latest_versions
from cabmeter.plans import cleaning
from cabmeter.sources.tables import prediction_log, taxi_trips

Y, P = "trip_duration", "pred_trip_duration"


def _usable(spark: SparkSession, data_dir: str) -> DataFrame:
    return prediction_log(spark, data_dir).where(metrics.usable(Y, P))


def rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    return _usable(spark, data_dir).groupBy("run_id").agg(
        F.count(F.lit(1)).alias("n"), metrics.rmse(Y, P).alias("rmse")
    )


def mae(spark: SparkSession, data_dir: str) -> DataFrame:
    return _usable(spark, data_dir).groupBy("run_id").agg(F.count(F.lit(1)).alias("n"), metrics.mae(Y, P).alias("mae"))


def log_scale_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Errors in log space, ln(1 + seconds), beside the same rows' errors in seconds."""
    df = _usable(spark, data_dir).where(F.col(P) > -1)
    ly, lp = F.log1p(F.col(Y).cast("double")), F.log1p(F.col(P))
    return df.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("n"),
        metrics.rmse(ly, lp).alias("log_rmse"),
        metrics.mae(ly, lp).alias("log_mae"),
        metrics.rmse(Y, P).alias("rmse"),
        metrics.mae(Y, P).alias("mae"),
        metrics.r2(Y, P).alias("r2"),
    )


def prediction_metrics_by_run(spark: SparkSession, data_dir: str) -> DataFrame:
    out = metrics.regression_report(prediction_log(spark, data_dir), Y, P, ["run_id"])
    return out.select("run_id", "n", "skipped", "rmse", "mae", "r2", "rank")


def prediction_errors_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size and direction of each run's errors per pickup hour, judged by the durations as corrected since.

    ``relabelled`` counts the predictions whose logged label was missing or has changed.
    """
    trips = latest_versions(taxi_trips(spark, data_dir)).where(F.col("pickup_datetime").isNotNull())
    trips = trips.select("id", F.col(Y).alias("_y"), calendar.hour_of("pickup_datetime").alias("pickup_hour"))
    rows = prediction_log(spark, data_dir).join(trips, "id").where(metrics.usable("_y", P))
    return rows.groupBy("run_id", "pickup_hour").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(~F.col(Y).eqNullSafe(F.col("_y"))).alias("relabelled"),
        metrics.mae("_y", P).alias("mae"),
        F.avg(F.col(P) - F.col("_y")).alias("bias"),
    )


_USABLE = "trip_duration IS NOT NULL AND pred_trip_duration IS NOT NULL AND NOT isnan(pred_trip_duration)"
_R2 = """CASE WHEN count(y) < 2 THEN NULL WHEN var_pop(y) = 0 THEN CASE WHEN avg((y - p) * (y - p)) = 0 THEN 1.0 ELSE 0.0 END
  ELSE 1 - avg((y - p) * (y - p)) / var_pop(y) END"""

RMSE_SQL = f"""SELECT run_id, count(*) AS n, sqrt(avg((trip_duration - pred_trip_duration) ^ 2)) AS rmse
FROM prediction_log WHERE {_USABLE} GROUP BY run_id"""

MAE_SQL = f"""SELECT run_id, count(*) AS n, avg(abs(trip_duration - pred_trip_duration)) AS mae
FROM prediction_log WHERE {_USABLE} GROUP BY run_id"""

LOG_SCALE_METRICS_SQL = f"""SELECT run_id, count(*) AS n, sqrt(avg((ln(1 + y) - ln(1 + p)) ^ 2)) AS log_rmse,
  avg(abs(ln(1 + y) - ln(1 + p))) AS log_mae, sqrt(avg((y - p) ^ 2)) AS rmse, avg(abs(y - p)) AS mae, {_R2} AS r2
FROM (SELECT run_id, CAST(trip_duration AS DOUBLE) AS y, pred_trip_duration AS p FROM prediction_log
      WHERE {_USABLE} AND pred_trip_duration > -1)
GROUP BY run_id"""

PREDICTION_METRICS_BY_RUN_SQL = f"""SELECT run_id, n, skipped, rmse, mae, r2,
  CAST(row_number() OVER (ORDER BY rmse ASC NULLS LAST, run_id) AS INTEGER) AS rank
FROM (SELECT run_id, count(y) AS n, count(*) - count(y) AS skipped, sqrt(avg((y - p) ^ 2)) AS rmse,
             avg(abs(y - p)) AS mae, {_R2} AS r2
      FROM (SELECT run_id,
                   CASE WHEN {_USABLE} THEN CAST(trip_duration AS DOUBLE) END AS y,
                   CASE WHEN {_USABLE} THEN pred_trip_duration END AS p FROM prediction_log)
      GROUP BY run_id)"""

PREDICTION_ERRORS_BY_HOUR_SQL = f"""SELECT run_id, CAST(hour(t.pickup_datetime) AS INTEGER) AS pickup_hour, count(*) AS n,
  count(*) FILTER (WHERE l.trip_duration IS DISTINCT FROM t.trip_duration) AS relabelled,
  avg(abs(pred_trip_duration - t.trip_duration)) AS mae, avg(pred_trip_duration - t.trip_duration) AS bias
FROM prediction_log l JOIN ({cleaning.LATEST_TRIP_VERSION_SQL}) t ON l.id = t.id
WHERE t.trip_duration IS NOT NULL AND t.pickup_datetime IS NOT NULL AND pred_trip_duration IS NOT NULL AND NOT isnan(pred_trip_duration)
GROUP BY ALL"""
