"""Training-row order and exact-size train/validation splits."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabmeter.operators.rank import with_global_position
from cabmeter.session import scratch_path


def time_order(time_col: str = "pickup_datetime", tie_breaks: tuple[str, ...] = ("id", "received_at")) -> list[Column]:
    return [F.col(time_col).asc_nulls_last(), *[F.col(c).asc_nulls_last() for c in tie_breaks]]


def prepare_training_rows(
    df: DataFrame,
    label: str = "trip_duration",
    time_col: str = "pickup_datetime",
    tie_breaks: tuple[str, ...] = ("id", "received_at"),
) -> DataFrame:
    """Labelled rows with ``row_index``, their 0-based position in time order (null times last)."""
    if time_col not in df.columns:
        raise ValueError(f"time column {time_col!r} is required to order training rows")
    labelled = df.where(F.col(label).isNotNull())
    return with_global_position(labelled, time_order(time_col, tie_breaks), "row_index")


def _count_scalar(df: DataFrame) -> Column:
    return df.agg(F.count(F.lit(1)).alias("n")).scalar()


def time_split(ordered: DataFrame, val_fraction: float = 0.2, position_col: str = "row_index") -> DataFrame:
    """The earliest ``floor(n * (1 - val_fraction))`` rows train, the rest validate."""
    n = _count_scalar(ordered)
    cut = F.floor(n.cast("double") * F.lit(1.0 - val_fraction))
    return ordered.withColumn("split", F.when(F.col(position_col) < cut, "train").otherwise("validate"))


def _nth_smallest(rows: DataFrame, column: str, n: int) -> tuple[int, int, int]:
    """The ``n``-th smallest value of a bigint column, how many rows have it, and how many of those the first ``n`` rows include.

    Rows are counted by the first 16 bits of the value, then by the next 16 of those
    around the wanted place, and so on. Nothing is sorted, and no count has more than 65,536 groups.
    """
    value, count = 0, 0
    for shift in (48, 32, 16, 0):
        prefix = F.shiftright(column, shift)
        for value, count in sorted(tuple(r) for r in rows.groupBy(prefix.alias("v")).agg(F.count("*").alias("c")).collect()):
            if n <= count:
                break
            n -= count
        rows = rows.where(prefix == value)
    return value, count, n


def random_split(
    df: DataFrame, test_size: float = 0.2, seed: int = 42, key_cols: list[str] | None = None, keep: list[str] | None = None
) -> DataFrame:
    """Seeded split with exactly ``ceil(n * test_size)`` validation rows.

    Rows are ordered by a seeded 64-bit hash of their content (ties broken by
    the content itself), and the first ``ceil(n * test_size)`` validate. The
    result depends only on the seed and the rows, not on partitioning; each row
    is equally likely to validate.

    The rows are written to the shared checkpoint folder, of their columns only
    ``keep`` if given, and read from there as often as the result is used.
    """
    spark, path = df.sparkSession, scratch_path(df.sparkSession, "split")
    kept = df.withColumn("_h", F.xxhash64(F.lit(seed), *[F.col(c) for c in key_cols or df.columns])).select(*(keep or df.columns), "_h")
    kept.write.parquet(path)
    rows = spark.read.schema(kept.schema).parquet(path)
    validating = math.ceil(rows.count() * float(test_size))
    if not validating:
        return rows.withColumn("split", F.lit("train")).drop("_h")
    last, count, wanted = _nth_smallest(rows, "_h", validating)
    out = rows.withColumn("split", F.when(F.col("_h") <= last, "validate").otherwise("train"))
    if wanted < count:
        # Only some of the rows that share the last hash validate.
        order = [F.col(c).asc_nulls_first() for c in kept.columns if c != "_h"]
        tied = with_global_position(rows.where(F.col("_h") == last), order, "_split_pos")
        tied = tied.withColumn("split", F.when(F.col("_split_pos") < wanted, "validate").otherwise("train"))
        out = out.where(F.col("_h") != last).unionByName(tied.drop("_split_pos"))
    return out.drop("_h")


def layout_partitions(rows: int) -> int:
    """Partitions for ``rows`` training rows: at most a million rows each, and up to 32 for smaller tables."""
    return max(1, min(32, rows // 25_000), -(-rows // 1_000_000))


def canonical_layout(df: DataFrame, num_partitions: int | None = None, seed: int = 17) -> DataFrame:
    """The same rows in a layout that depends only on their content.

    Rows go to partitions by a hash of their content and are sorted within each
    partition. Learners that sample rows per partition (bagging, row
    subsampling) then see the same partitions whatever layout the input had,
    so a fixed seed gives the same model. The default number of partitions
    follows from the number of rows, not from the cluster.
    """
    n = num_partitions or layout_partitions(df.count())
    cols = df.columns
    h = F.xxhash64(F.lit(seed), *[F.col(c) for c in cols])
    keyed = df.withColumn("_layout", h)
    ordered = keyed.repartition(n, "_layout").sortWithinPartitions("_layout", *[F.col(c).asc_nulls_first() for c in cols])
    return ordered.drop("_layout")
