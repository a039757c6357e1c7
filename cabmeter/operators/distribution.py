"""Distribution tables: equal-width histograms, box-plot figures, kernel density.

These are the tables behind the exploration plots, computed as Spark jobs: the
per-row work is a partial aggregate, and only per-group statistics (one row
per group) are joined back by broadcast.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabmeter.operators.clean import value_counts


def _with_group(df: DataFrame, groups: list[str]) -> tuple[DataFrame, list[str]]:
    if groups:
        return df, groups
    return df.withColumn("_g", F.lit(0)), ["_g"]


def histogram(values: DataFrame, bins: int, groups: list[str] | None = None, value_col: str = "v") -> DataFrame:
    """Equal-width histogram of ``value_col`` per group, from the group's min to max.

    Bin ``floor(bins * (v - lo) / (hi - lo))``, with the maximum in the last bin;
    every bin is listed, empty ones with 0. A group whose values are all equal
    gives one row (bin 0, start and end ``lo``). Null values are skipped.
    """
    groups = list(groups or [])
    df, keys = _with_group(values.where(F.col(value_col).isNotNull()), groups)
    v = F.col(value_col)
    stats = df.groupBy(*keys).agg(F.min(v).cast("double").alias("lo"), F.max(v).cast("double").alias("hi"))
    lo, hi = F.col("lo"), F.col("hi")
    raw_bin = F.floor(F.lit(float(bins)) * (v - lo) / (hi - lo))
    bin_of = F.when(hi == lo, F.lit(0)).when(raw_bin >= bins, F.lit(bins - 1)).otherwise(raw_bin).cast("int")
    # One stats row per group; the groups are few (a calendar field or none).
    counts = df.join(F.broadcast(stats), keys).groupBy(*keys, bin_of.alias("bin")).agg(F.count(F.lit(1)).alias("trips"))
    grid = stats.select(
        *keys,
        "lo",
        "hi",
        F.explode(F.when(hi == lo, F.array(F.lit(0))).otherwise(F.sequence(F.lit(0), F.lit(bins - 1)))).alias("bin"),
    )
    out = grid.join(counts, [*keys, "bin"], "left")
    out = out.select(
        *keys,
        "bin",
        (lo + F.col("bin") * (hi - lo) / F.lit(float(bins))).alias("bin_start"),
        F.when(hi == lo, lo).otherwise(lo + (F.col("bin") + 1) * (hi - lo) / F.lit(float(bins))).alias("bin_end"),
        F.coalesce(F.col("trips"), F.lit(0)).cast("bigint").alias("trips"),
    )
    return out.drop("_g") if not groups else out


def box_stats(values: DataFrame, groups: list[str] | None = None, value_col: str = "v", whis: float = 1.5) -> DataFrame:
    """Quartiles, whiskers and flier counts of ``value_col``, overall or per group.

    Whiskers are the furthest values within ``whis * IQR`` of the quartiles;
    fliers are the values beyond the whiskers. Without groups the result is one
    row even for empty input (then all but ``n`` are null).
    """
    groups = list(groups or [])
    v = F.col(value_col).cast("double")
    df = values.where(F.col(value_col).isNotNull())
    pairs = value_counts(df, v, *groups)
    quart = F.percentile("v", F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)), F.col("c"))
    n = F.coalesce(F.sum("c"), F.lit(0))
    if groups:
        stats = pairs.groupBy(*groups).agg(n.alias("n"), quart.alias("_q"))
    else:
        stats = pairs.agg(n.alias("n"), quart.alias("_q"))
    stats = stats.select(
        *groups,
        "n",
        F.col("_q")[0].alias("q1"),
        F.col("_q")[1].alias("median"),
        F.col("_q")[2].alias("q3"),
    ).withColumns(
        {
            "_lo": F.col("q1") - F.lit(whis) * (F.col("q3") - F.col("q1")),
            "_hi": F.col("q3") + F.lit(whis) * (F.col("q3") - F.col("q1")),
        }
    )
    # Values below whisker_low are exactly those below the lower fence (and the
    # same above), so whiskers and fliers come from one more pass.
    if groups:
        # One stats row per group (hours of the day): a bounded broadcast.
        joined = df.join(F.broadcast(stats.select(*groups, "_lo", "_hi")), groups)
        tails = joined.groupBy(*groups).agg(
            F.min(F.when(v >= F.col("_lo"), v)).alias("whisker_low"),
            F.max(F.when(v <= F.col("_hi"), v)).alias("whisker_high"),
            F.count_if(v < F.col("_lo")).alias("fliers_low"),
            F.count_if(v > F.col("_hi")).alias("fliers_high"),
        )
        out = stats.join(tails, groups, "left")
    else:
        b = stats.select(F.struct("_lo", "_hi").alias("b")).scalar()
        lo_fence, hi_fence = b.getField("_lo"), b.getField("_hi")
        tails = df.agg(
            F.min(F.when(v >= lo_fence, v)).alias("whisker_low"),
            F.max(F.when(v <= hi_fence, v)).alias("whisker_high"),
            F.count_if(v < lo_fence).alias("fliers_low"),
            F.count_if(v > hi_fence).alias("fliers_high"),
        )
        t = tails.select(F.struct("whisker_low", "whisker_high", "fliers_low", "fliers_high").alias("t")).scalar()
        out = stats.withColumns(
            {k: t.getField(k) for k in ("whisker_low", "whisker_high", "fliers_low", "fliers_high")}
        )
    nonempty = F.col("n") > 0
    return out.select(
        *groups,
        F.col("n").cast("bigint").alias("n"),
        "q1",
        "median",
        "q3",
        F.col("whisker_low").cast("double").alias("whisker_low"),
        F.col("whisker_high").cast("double").alias("whisker_high"),
        F.when(nonempty, F.col("fliers_low").cast("bigint")).alias("fliers_low"),
        F.when(nonempty, F.col("fliers_high").cast("bigint")).alias("fliers_high"),
    )


def kernel_density(values: DataFrame, value_col: str = "v", points: int = 200, hist_bins: int = 100) -> DataFrame:
    """Gaussian kernel density on ``points`` evenly spaced grid points from min to max.

    Bandwidth ``s * n ** (-1/5)`` (Scott's rule, sample deviation). ``scaled`` is
    the density in histogram counts for ``hist_bins`` bins. Values are first
    reduced to (value, count) pairs, so the work grows with the distinct values,
    and each pair contributes to all grid points through a partial aggregate of
    ``points`` sums. Fewer than two values or zero deviation give no rows.
    """
    v = F.col(value_col).cast("double")
    df = values.select(v.alias("v")).where(F.col("v").isNotNull())
    stats = df.agg(
        F.count(F.lit(1)).alias("n"),
        F.stddev_samp("v").alias("s"),
        F.min("v").alias("lo"),
        F.max("v").alias("hi"),
    ).withColumn("h", F.col("s") * F.pow(F.col("n").cast("double"), F.lit(-0.2)))
    st = stats.select(F.struct("n", "s", "lo", "hi", "h").alias("st")).scalar()
    n, lo, hi, h, s = (st.getField(k) for k in ("n", "lo", "hi", "h", "s"))
    counts = df.groupBy("v").agg(F.count(F.lit(1)).alias("c"))
    valid = (n >= 2) & (s > 0)
    grid = counts.where(valid).select("v", "c", F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("grid_index"))
    x = lo + F.col("grid_index") * (hi - lo) / F.lit(float(points - 1))
    z = (x - F.col("v")) / h
    contrib = F.col("c") * F.exp(F.lit(-0.5) * z * z)
    sums = grid.groupBy("grid_index").agg(F.sum(contrib).alias("_k"))
    norm = n.cast("double") * h * F.lit(math.sqrt(2 * math.pi))
    return sums.select(
        F.col("grid_index").cast("int").alias("grid_index"),
        (lo + F.col("grid_index") * (hi - lo) / F.lit(float(points - 1))).alias("x"),
        (F.col("_k") / norm).alias("density"),
    ).withColumn("scaled", F.col("density") * n * (hi - lo) / F.lit(float(hist_bins)))


def values_of(df: DataFrame, value: Column, *keep: str) -> DataFrame:
    """A (keep..., v) frame for the functions above."""
    return df.select(*keep, value.alias("v"))
