"""Dense category codes for columns of few or many values."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabmeter.operators.rank import with_global_position


def category_codes(df: DataFrame, columns: list[str], suffix: str = "_code") -> DataFrame:
    """Adds ``<col>_code``: the 0-based position of the value among the column's
    distinct non-null values in the whole input, ascending; null stays null.

    The distinct values of a column are numbered in a table of their own, in ranges, so
    that no task holds them all, and joined back. For small domains such as calendar
    fields Spark broadcasts that table.
    """
    for c in columns:
        values = df.where(F.col(c).isNotNull()).select(F.col(c).alias("_value")).distinct()
        codes = with_global_position(values, [F.col("_value")], "_code").select("_value", F.col("_code").cast("int").alias(c + suffix))
        df = df.join(codes, F.col(c) == F.col("_value"), "left").drop("_value")
    return df
