"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabmeter.session import scratch_path


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node that each node of ``links`` (a, b) reaches, as (node, component).

    Nodes that are the smallest of their component are left out, as are links with a
    null end. Each round hangs all larger neighbours of a node below its smallest one,
    then all smaller neighbours likewise; the number of rounds grows with the
    logarithm of the longest chain. A node's neighbours are reduced to their minimum
    before they meet, and each round starts from a written table.
    """
    spark, path = links.sparkSession, scratch_path(links.sparkSession, "components")
    edges = links.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct()
    last, step = None, 0
    while True:
        edges.write.parquet(f"{path}/{step}")
        edges = spark.read.parquet(f"{path}/{step}")
        now = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first()
        if now == last:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
        last, step = now, step + 1
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        low = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = both.where("v > u").join(low, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        low = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(low, "u").where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        edges = small.unionByName(low.withColumnRenamed("m", "v")).distinct()
