"""Table profiles: shape, missing values, summary statistics, correlations.

Each profile is one aggregate pass (partial aggregation before the shuffle)
whose wide one-row result is unpivoted into one row per column.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cabmeter.functions.geo import nan_to_null
from cabmeter.operators.rank import exact_group_quantiles

EPOCH = "1970-01-01 00:00:00"


def as_number(df: DataFrame, name: str) -> Column:
    """A column as double: timestamps as seconds since 1970-01-01 (wall clock), NaN as null."""
    dtype = df.schema[name].dataType
    if isinstance(dtype, (T.TimestampNTZType, T.TimestampType)):
        ts = F.col(name).cast("timestamp_ntz")
        return F.timestamp_diff("MICROSECOND", F.lit(EPOCH).cast("timestamp_ntz"), ts).cast("double") / F.lit(1e6)
    return nan_to_null(F.col(name).cast("double"))


def table_shape(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per named table: row count (repeats included) and top-level column count."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count", F.lit(len(df.columns)).cast("int").alias("column_count")
        )
        for name, df in tables.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def null_counts(df: DataFrame) -> DataFrame:
    """Missing values per column; NaN counts as missing in floating columns."""
    exprs = []
    for f in df.schema.fields:
        c = F.col(f.name)
        missing = c.isNull() | F.isnan(c) if isinstance(f.dataType, (T.DoubleType, T.FloatType)) else c.isNull()
        exprs.append(F.count_if(missing).alias(f.name))
    wide = df.agg(*exprs)
    return wide.unpivot([], [f.name for f in df.schema.fields], "column_name", "null_count")


def _long_values(df: DataFrame, columns: list[str]) -> DataFrame:
    """(column_name, value) pairs, one per non-null, non-NaN value."""
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), as_number(df, c).alias("value")) for c in columns])
    return df.select(F.inline(pairs)).where(F.col("value").isNotNull())


def summary_stats(df: DataFrame, columns: list[str]) -> DataFrame:
    """count, mean, sample std, min, exact interpolated quartiles and max per column.

    Moments come from one aggregate; quartiles from running counts of the distinct
    values, which no single task needs to hold.
    """
    spark = df.sparkSession
    long_df = _long_values(df, columns)
    moments = long_df.groupBy("column_name").agg(
        F.count(F.lit(1)).alias("count"),
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
    )
    quarts = exact_group_quantiles(long_df, "column_name", "value", {"p25": 0.25, "p50": 0.5, "p75": 0.75})
    names = _names(spark, columns)
    out = names.join(moments, "column_name", "left").join(quarts, "column_name", "left")
    return out.select(
        "column_name",
        F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count"),
        "mean",
        "std",
        "min",
        "p25",
        "p50",
        "p75",
        "max",
    )


def approx_quantiles(df: DataFrame, columns: list[str], accuracy: int = 10000) -> DataFrame:
    """Exact counts and sketch quartiles (rank error at most 1/accuracy of the count) per column."""
    spark = df.sparkSession
    long_df = _long_values(df, columns)
    agg = long_df.groupBy("column_name").agg(
        F.count(F.lit(1)).alias("count"),
        F.percentile_approx("value", [0.25, 0.5, 0.75], accuracy).alias("_q"),
    )
    out = _names(spark, columns).join(agg, "column_name", "left")
    return out.select(
        "column_name",
        F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count"),
        F.col("_q")[0].cast("double").alias("p25"),
        F.col("_q")[1].cast("double").alias("p50"),
        F.col("_q")[2].cast("double").alias("p75"),
    )


def _names(spark: SparkSession, columns: list[str]) -> DataFrame:
    return spark.createDataFrame([(c,) for c in columns], "column_name string")


def pearson_with(df: DataFrame, target: str, columns: list[str]) -> DataFrame:
    """Pearson r of each column with ``target`` over pairwise non-null rows (NaN as null).

    Null when fewer than two pairs or either side is constant. Computed from
    the regression sums in one aggregate, ranked descending with nulls last.
    """
    y = nan_to_null(F.col(target).cast("double"))
    exprs = []
    for c in columns:
        x = nan_to_null(F.col(c).cast("double"))
        sxy, sxx, syy = F.regr_sxy(y, x), F.regr_sxx(y, x), F.regr_syy(y, x)
        r = F.when((sxx > 0) & (syy > 0), sxy / F.sqrt(sxx * syy))
        exprs.append(r.alias(c))
    wide = df.agg(*exprs)
    long_df = wide.unpivot([], columns, "column_name", "correlation")
    # One row per input column: the numbering window sees a handful of rows.
    w = Window.orderBy(F.col("correlation").desc_nulls_last(), F.col("column_name"))
    return long_df.withColumn("rank", F.row_number().over(w).cast("int"))
