"""Jobs over the trip tables. Each job has a ``(spark, data_dir)`` form returning a DataFrame."""
