"""Mixing sources to target weights by weighted fair queueing.

Every source is a queue of shuffled documents, served at the rate of its target.
A copy of a document finishes at the virtual time (words of its source up to and
with it) / (target of the source). Taking copies in order of finish time until the
total is reached gives each source its share, however its sizes are spread.

Running totals never need one task for one source: rows fall into ordered buckets,
the small table of bucket totals gives each bucket its start, and only the rows of
one bucket are sorted together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cabmeter.session import scratch_path

ROWS_PER_BUCKET = 5_000
_WORD = r"[^\x20\x09-\x0D]+"


def running_total(rows: DataFrame, groups: list[str], bucket: str, order: list[str], value: str, name: str) -> DataFrame:
    """Adds ``name``: the sum of ``value`` up to and with each row, in ``order`` within ``groups``.

    ``bucket`` must not fall along ``order``; each bucket is sorted by itself.
    """
    sums = rows.groupBy(*groups, bucket).agg(F.sum(value).alias("_sum"))
    earlier = Window.partitionBy(*groups).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    starts = sums.select(*groups, bucket, F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_start"))
    within = Window.partitionBy(*groups, bucket).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    return rows.join(starts, [*groups, bucket]).withColumn(name, F.col("_start") + F.sum(value).over(within)).drop("_start")


def source_targets(sizes: DataFrame, weights: tuple[float, ...], share: float, max_copies: int) -> DataFrame:
    """Target words per source, from (source, source_size) rows.

    Sources in code-point order, null last, get the weights in turn. Together they
    want ``share`` times all words. A target stops at ``max_copies`` times the
    source; what it leaves is shared among the others by weight. That is one common
    level L with target = min(cap, L * weight): over sources sorted by cap / weight,
    L is the largest of (total - caps before) / (weights from there on).
    """
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, map(float, weights))), (turn % len(weights)).cast("int") + 1)
    rows = sizes.withColumns({"_weight": weight, "_cap": F.col("source_size") * float(max_copies)})
    order, every = Window.orderBy(F.col("_cap") / F.col("_weight"), F.col("source").asc_nulls_last()), Window.partitionBy()
    total = F.sum("source_size").over(every) * float(min(share, max_copies))
    before = F.coalesce(F.sum("_cap").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    left = F.sum("_weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    rows = rows.withColumn("_level", (total - before) / left)
    level = F.max("_level").over(every)
    return rows.withColumn("target", F.least("_cap", level * F.col("_weight"))).drop("_weight", "_cap", "_level")


def mix_sources(
    docs: DataFrame,
    weights: tuple[float, ...] = (3, 1, 2),
    share: float = 1.5,
    max_copies: int = 2,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    seed: int = 17,
) -> DataFrame:
    """How many copies of each document a mix of ``share`` times all words takes.

    Sizes are words between white space, 0 for null or empty texts. Returns for
    every row ``id_col``, source, size, source_size, target (its source's words in
    the mix), copies (0 to ``max_copies``) and taken (copies times size). Documents
    are shuffled by a hash of ``seed``, id and text, so reruns agree; repeated rows
    are taken one by one. A null source is a source of its own. Documents are whole,
    so a source may miss its target by about one document. Other columns are not read.
    """
    spark, path = docs.sparkSession, scratch_path(docs.sparkSession, "mix-sizes")
    size: Column = F.coalesce(F.regexp_count(F.col(text_col), F.lit(_WORD)), F.lit(0)).cast("bigint")
    docs.select(
        F.col(id_col).alias("_id"),
        F.col(source_col).alias("source"),
        F.coalesce(F.concat(F.lit("="), F.col(source_col)), F.lit("")).alias("_source"),
        size.alias("size"),
        F.xxhash64(F.lit(seed), F.col(id_col), F.col(text_col)).alias("_shuffled"),
        F.monotonically_increasing_id().alias("_row"),
    ).write.parquet(path)
    rows = spark.read.parquet(path)
    bits = max(0, (rows.count() // ROWS_PER_BUCKET).bit_length())
    sizes = rows.groupBy("_source", "source").agg(F.sum("size").alias("source_size"))
    targets = source_targets(sizes, weights, share, max_copies).drop("source")
    rows = rows.withColumn("_bucket", F.shiftright("_shuffled", 63 - bits))
    rows = running_total(rows, ["_source"], "_bucket", ["_shuffled", "_id", "size"], "size", "_upto").join(targets, "_source")
    copies = rows.withColumn("_copy", F.explode(F.sequence(F.lit(0), F.lit(max_copies - 1))))
    finish = (F.col("_copy") * F.col("source_size") + F.col("_upto")) / F.nullif(F.col("target"), F.lit(0.0))
    copies = copies.withColumn("_finish", F.coalesce(finish, F.lit(0.0)))
    copies = copies.withColumn("_bucket", F.floor(F.col("_finish") * (1 << bits)))
    copies = running_total(copies, [], "_bucket", ["_finish", "_shuffled", "_id", "size", "_row"], "size", "_total")
    budget = targets.agg(F.round(F.sum("target")).alias("b")).first()["b"] or 0.0
    kept = ["_row", "_id", "source", "size", "source_size", "target"]
    mixed = copies.groupBy(*kept).agg(F.count_if(F.col("_total") <= budget).alias("copies"))
    return mixed.drop("_row").withColumnRenamed("_id", id_col).withColumn("taken", F.col("copies") * F.col("size"))
