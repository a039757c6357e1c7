"""Traffic known at a pickup: trips that ended in the hour before it, and their speed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabmeter.operators import features
from cabmeter.operators.rank import with_totals_before
from cabmeter.plans import sql_fragments as q
from cabmeter.sources.tables import incoming_trips, taxi_trips

#: Speeds are added as decimals: a running total comes back to exactly what it was once a trip has left it.
_SPEED = "decimal(18, 12)"


def with_recent_traffic(trips: DataFrame, past: DataFrame, hours: int = 1) -> DataFrame:
    """Adds recent_trips and recent_kmh, their mean speed, to every row of ``trips``.

    A past trip counts for pickups after its dropoff and after its receipt, until
    ``hours`` past its dropoff, this moment included. So it is one step up and one step
    down of a running total over time, and no two trips are ever compared. Without a
    recent trip or a pickup time the result is 0 and null.
    """
    known = F.greatest("dropoff_datetime", "received_at")
    until = F.col("dropoff_datetime") + F.make_dt_interval(hours=F.lit(hours))
    speed = F.col("average_speed").cast(_SPEED)
    counted = past.where(F.col("dropoff_datetime").isNotNull() & (known < until))
    both = F.array(F.struct(known.alias("at"), F.lit(1).alias("n"), speed.alias("kmh")), F.struct(until.alias("at"), F.lit(-1).alias("n"), (-speed).cast(_SPEED).alias("kmh")))
    steps = counted.select(F.inline(both))
    asked = trips.where("pickup_datetime is not null").select(F.col("pickup_datetime").alias("at"), F.lit(0).alias("n"), F.lit(0).cast(_SPEED).alias("kmh"))
    moments = steps.unionByName(asked).groupBy("at").agg(F.sum("n").alias("n"), F.sum("kmh").alias("kmh"), F.count_if(F.col("n") == 0).alias("asked"))
    totals = with_totals_before(moments, ["at"], {"n": "_recent", "kmh": "_kmh"}).where("asked > 0").select("at", "_recent", "_kmh")
    found = trips.join(totals, trips["pickup_datetime"] == totals["at"], "left")
    mean = F.when(F.col("_recent") > 0, F.col("_kmh").cast("double") / F.col("_recent"))
    return found.withColumns({"recent_trips": F.coalesce("_recent", F.lit(0)).cast("bigint"), "recent_kmh": mean}).drop("at", "_recent", "_kmh")


def recent_traffic_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recent traffic for all past trips with a plausible speed and all incoming trips."""
    past = features.with_all_features(taxi_trips(spark, data_dir))
    sources = {"taxi_trips": past, "incoming_trips": incoming_trips(spark, data_dir)}
    first, second = (rows.select(F.lit(name).alias("source"), "id", "pickup_datetime") for name, rows in sources.items())
    return with_recent_traffic(first.unionByName(second), past)


RECENT_TRAFFIC_FEATURES_SQL = f"""WITH past AS (SELECT * FROM (SELECT {q.FEATURE_SELECT} FROM taxi_trips) WHERE average_speed > 1 AND average_speed < 200),
asked AS (SELECT DISTINCT pickup_datetime AS t FROM past UNION SELECT pickup_datetime FROM incoming_trips),
recent AS (SELECT t, count(*) AS n, avg(average_speed) AS kmh FROM asked JOIN past
  ON dropoff_datetime >= t - INTERVAL 1 HOUR AND dropoff_datetime < t AND received_at < t GROUP BY t)
SELECT source, id, pickup_datetime, coalesce(n, 0) AS recent_trips, kmh AS recent_kmh
FROM (SELECT 'taxi_trips' AS source, id, pickup_datetime FROM past
  UNION ALL SELECT 'incoming_trips', id, pickup_datetime FROM incoming_trips) LEFT JOIN recent ON pickup_datetime = t"""
