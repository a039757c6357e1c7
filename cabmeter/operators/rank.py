"""Exact global row positions and exact quantiles without a single-task sort.

A global ``row_number()`` window with no partition key runs in one task. Here
rows are range-partitioned on the sort key (Spark samples the key to balance
the partitions), sorted within each partition, and numbered in place; a tiny
table of per-partition counts, one row per partition, gives each partition its
starting offset.

The numbered rows are written as a Parquet table under the shared checkpoint
folder before the counts are taken. Spark seeds its range-bound sample with the
id of the RDD being sampled, so two separately planned copies of the same range
exchange can cut the key range differently; reading both the counts and the
rows from one written table makes them agree (the counts read one column), and
a lost executor re-reads the table instead of re-sampling. Identical inputs
give identical positions however the input was partitioned.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cabmeter.session import scratch_path

_POS_BITS = 33  # monotonically_increasing_id keeps the row position in the low 33 bits


def with_global_position(
    df: DataFrame, order: list[Column], position_col: str = "row_index", num_partitions: int | None = None
) -> DataFrame:
    """Adds the 0-based position of each row in ``order`` as a bigint column.

    ``order`` must break every tie between rows that differ; rows that are equal
    on all of it should be identical, so that which of them comes first does not
    matter.
    """
    spark = df.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, *order).sortWithinPartitions(*order)
    ided = ranged.withColumn("_gp_mid", F.monotonically_increasing_id()).withColumns(
        {
            "_gp_part": F.shiftright(F.col("_gp_mid"), _POS_BITS),
            "_gp_pos": F.col("_gp_mid").bitwiseAND(F.lit((1 << _POS_BITS) - 1)),
        }
    )
    frozen = scratch_path(spark, "row-positions")
    ided.write.parquet(frozen)
    ided = spark.read.parquet(frozen)
    counts = ided.groupBy("_gp_part").agg(F.count(F.lit(1)).alias("_gp_cnt"))
    before = Window.orderBy("_gp_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_gp_part", F.coalesce(F.sum("_gp_cnt").over(before), F.lit(0)).alias("_gp_off"))
    # One row per range partition: its size is bounded by n, not by the data.
    out = ided.join(F.broadcast(offsets), "_gp_part")
    out = out.withColumn(position_col, (F.col("_gp_off") + F.col("_gp_pos")).cast("bigint"))
    return out.drop("_gp_mid", "_gp_part", "_gp_pos", "_gp_off")


def with_totals_before(rows: DataFrame, order: list[str], totals: dict[str, str]) -> DataFrame:
    """Adds the sum of each column of ``totals`` over all rows that sort ahead, under the name given there.

    ``order`` must tell all rows apart. The rows are written once, cut into ranges of it;
    each range is summed by itself and starts at the totals of the ranges ahead of it.
    """
    spark = rows.sparkSession
    n, path = int(spark.conf.get("spark.sql.shuffle.partitions")), scratch_path(spark, "running-totals")
    rows.repartitionByRange(n, *order).withColumn("_range", F.spark_partition_id()).write.parquet(path)
    rows = spark.read.parquet(path)
    ahead = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    within = Window.partitionBy("_range").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    ranges = rows.groupBy("_range").agg(*(F.sum(c).alias(c) for c in totals))
    offsets = ranges.select("_range", *(F.sum(c).over(ahead).alias(f"_ahead_{c}") for c in totals))
    # One row per range: its size is bounded by n, not by the data.
    out = rows.withColumns({f"_within_{c}": F.sum(c).over(within) for c in totals}).join(F.broadcast(offsets), "_range")
    sums = {name: F.coalesce(f"_ahead_{c}", F.lit(0)) + F.coalesce(f"_within_{c}", F.lit(0)) for c, name in totals.items()}
    return out.withColumns(sums).drop("_range", *(f"{kind}_{c}" for c in totals for kind in ("_ahead", "_within")))


def exact_group_quantiles(
    long_df: DataFrame, group_col: str, value_col: str, probs: dict[str, float]
) -> DataFrame:
    """Exact quantiles with linear interpolation (position ``p * (n - 1)``) per group.

    ``long_df`` holds (group, value) pairs with nulls already removed. Equal pairs are
    counted before anything is sorted, so a value that most rows share is one row from
    then on; running counts then tell which values lie around each wanted position.
    Returns one row per group with one column per entry of ``probs``.
    """
    counts = long_df.groupBy(group_col, value_col).agg(F.count(F.lit(1)).alias("_c"))
    ranked = with_totals_before(counts, [group_col, value_col], {"_c": "_before"})
    groups = ranked.groupBy(group_col).agg(F.sum("_c").alias("_n"), F.min("_before").alias("_start"))
    ranked = ranked.join(groups, group_col).withColumn("_first", F.col("_before") - F.col("_start"))
    aggs = []
    for name, p in probs.items():
        pos = F.lit(p) * (F.col("_n") - 1)
        low, high = (
            F.max(F.when((F.col("_first") <= at) & (at < F.col("_first") + F.col("_c")), F.col(value_col))) for at in (F.floor(pos), F.ceil(pos))
        )
        aggs.append((low + (high - low) * F.first(pos - F.floor(pos))).alias(name))
    return ranked.groupBy(group_col).agg(*aggs)
