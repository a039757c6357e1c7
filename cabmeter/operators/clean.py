"""Cleaning: interquartile-range fences, outlier removal, label and passenger fixes.

Fences are global statistics of the whole input: exact quartiles over the
distinct values and their counts, attached to trip rows as scalar subqueries,
so no trip row is joined, collected or sent through one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabmeter.functions.geo import nan_to_null

FENCE_COLUMNS = ["q1", "q3", "iqr", "lower_fence", "upper_fence"]


def value_counts(df: DataFrame, value: Column, *keys: str) -> DataFrame:
    """(keys..., v, c): each distinct non-null value with its row count.

    Exact quantiles are taken over these pairs with ``percentile``'s frequency
    argument. The pairs are counted by a distributed group-by (partial counts
    per task), so the one task that finally merges the quantile buffer holds
    one entry per distinct value, not one buffer per input task.
    """
    pairs = df.select(*keys, value.alias("v")).where(F.col("v").isNotNull())
    return pairs.groupBy(*keys, "v").agg(F.count(F.lit(1)).alias("c"))


def iqr_fences(
    df: DataFrame, column: str = "trip_duration", k: float = 1.5, approx: bool = False, accuracy: int = 10000
) -> DataFrame:
    """One row: q1, q3, iqr and the ``k * IQR`` fences of ``column``.

    Exact quartiles interpolate linearly between order statistics (position
    ``p * (n - 1)``), with nulls and NaN skipped. ``approx=True`` switches to a
    mergeable quantile sketch whose rank error is at most ``1 / accuracy`` of
    the row count, for inputs with too many distinct values to count exactly.
    All columns are null on empty input.
    """
    v = nan_to_null(F.col(column).cast("double"))
    if approx:
        q = df.agg(F.percentile_approx(v, [0.25, 0.75], accuracy).alias("_q"))
    else:
        q = value_counts(df, v).agg(F.percentile("v", F.array(F.lit(0.25), F.lit(0.75)), F.col("c")).alias("_q"))
    q = q.select(F.col("_q")[0].cast("double").alias("q1"), F.col("_q")[1].cast("double").alias("q3"))
    q = q.withColumn("iqr", F.col("q3") - F.col("q1"))
    return q.select(
        "q1",
        "q3",
        "iqr",
        (F.col("q1") - F.lit(k) * F.col("iqr")).alias("lower_fence"),
        (F.col("q3") + F.lit(k) * F.col("iqr")).alias("upper_fence"),
    )


def fence_values(df: DataFrame, column: str = "trip_duration", **kwargs) -> tuple[Column, Column]:
    """(lower, upper) fences of ``column`` as scalar-subquery columns."""
    fences = iqr_fences(df, column, **kwargs)
    both = fences.select(F.struct("lower_fence", "upper_fence").alias("f")).scalar()
    return both.getField("lower_fence"), both.getField("upper_fence")


def find_outliers(df: DataFrame, column: str = "trip_duration", **kwargs) -> DataFrame:
    """Rows strictly outside the fences, with the two fences as columns."""
    lower, upper = fence_values(df, column, **kwargs)
    c = F.col(column)
    return df.where((c < lower) | (c > upper)).withColumns({"lower_fence": lower, "upper_fence": upper})


def remove_outliers(df: DataFrame, column: str = "trip_duration", side: str = "both", **kwargs) -> DataFrame:
    """Keeps rows strictly inside the fences (``side='both'``) or below the upper one.

    Null values and values exactly on a fence are removed, so with ``both`` this is
    not the complement of :func:`find_outliers`.
    """
    lower, upper = fence_values(df, column, **kwargs)
    c = F.col(column)
    if side == "both":
        return df.where((c > lower) & (c < upper))
    if side == "upper":
        return df.where(c < upper)
    if side == "lower":
        return df.where(c > lower)
    raise ValueError(f"side must be both, upper or lower, not {side!r}")


def remove_upper_outliers(df: DataFrame, column: str = "trip_duration", **kwargs) -> DataFrame:
    return remove_outliers(df, column, side="upper", **kwargs)


def outlier_report(df: DataFrame, column: str = "trip_duration", **kwargs) -> DataFrame:
    """One row of outlier counts and shares; the denominator counts every row."""
    lower, upper = fence_values(df, column, **kwargs)
    c = F.col(column)
    counts = df.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if(c > upper).alias("above"),
        F.count_if(c < lower).alias("below"),
    )
    total = F.col("total_rows").cast("double")
    return counts.select(
        "total_rows",
        (F.col("above") + F.col("below")).alias("outlier_count"),
        "above",
        "below",
        F.try_divide(F.lit(100.0) * (F.col("above") + F.col("below")), total).alias("pct_outliers"),
        F.try_divide(F.lit(100.0) * F.col("above"), total).alias("pct_above"),
        F.try_divide(F.lit(100.0) * F.col("below"), total).alias("pct_below"),
    )


def drop_missing_label(df: DataFrame, label: str = "trip_duration") -> DataFrame:
    return df.where(F.col(label).isNotNull())


def fill_passenger_count(df: DataFrame, column: str = "passenger_count", default: int = 1) -> DataFrame:
    """A missing count becomes ``default``; zero and other counts stay. No-op if absent."""
    if column not in df.columns:
        return df
    return df.withColumn(column, F.coalesce(F.col(column), F.lit(default)).cast("bigint"))


def latest_versions(trips: DataFrame) -> DataFrame:
    """One row per trip id: the one received last, taken whole.

    Among rows received at the same time the greatest wins, compared column by column
    in table order with nulls first. Each task keeps one row per id before the shuffle.
    """
    rest = [c for c in trips.columns if c not in ("id", "received_at")]
    latest = trips.groupBy("id").agg(F.max(F.struct("received_at", *rest)).alias("_latest"))
    return latest.select(*[F.col("id") if c == "id" else F.col("_latest").getField(c).alias(c) for c in trips.columns])
