"""Trip-duration models on pyspark.ml."""
