"""cabmeter: trip-duration analytics on Spark.

Cleans raw taxi trip records, derives distance, bearing, calendar and speed
features, keeps them in a date-partitioned Parquet feature store, profiles the
data, trains and evaluates duration models with ``pyspark.ml`` and scores new
trips in batch or as a stream. Every step is a DataFrame transformation, so the
same code runs on a laptop and on a cluster.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming", "models", "geohub"]
