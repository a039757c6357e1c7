"""Questions between blocks of texts and buckets of hashes, in packed arrays.

To learn which of its hashes also occur elsewhere, a block of texts sends them to
buckets, a few large messages instead of one row for each. A bucket sorts what it got
and answers every block with the hashes that another document has too.
"""

from __future__ import annotations

import uuid

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PACKED = "receiver bigint, sender bigint, data binary, more binary"


def text_blocks(rows: DataFrame, path: str, block_bytes: int) -> tuple[DataFrame, int]:
    """The (id, text, ...) rows kept at ``path`` with the number of their ``block``, and the number of blocks.

    Equal ids share a block. The table is bucketed, so that each pass over the blocks, by
    groupBy("block"), reads them where they are instead of shuffling texts again. Where
    there are more blocks than Spark allows buckets, a bucket holds several.
    """
    spark = rows.sparkSession
    blocks = int((rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // block_bytes) + 1
    buckets = min(blocks, int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets")))
    block = F.pmod(F.xxhash64("id", F.when(F.col("id").isNull(), F.col("text"))), F.lit(blocks))
    name = f"text_blocks_{uuid.uuid4().hex}"
    blocked = rows.withColumn("block", block).repartition(buckets, "block")
    blocked.write.option("path", path).option("compression", "zstd").bucketBy(buckets, "block").saveAsTable(name)
    table = spark.table(name)
    # The files stay, and so does what the plan knows of their buckets.
    spark.sql(f"DROP TABLE {name}")
    return table, blocks


def by_bucket(hashes: np.ndarray, buckets: int) -> np.ndarray:
    """The bucket of each 64-bit hash, from its upper half."""
    return (hashes >> np.uint64(33)).astype(np.int64) % buckets


def packed(rows: list[tuple]) -> pa.Table:
    """(receiver, sender, data, more) messages."""
    columns = list(zip(*rows, strict=True)) or [[]] * 4
    kinds = (pa.int64(), pa.int64(), pa.binary(), pa.binary())
    return pa.table([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names=["receiver", "sender", "data", "more"])


def ask(block: int, hashes: np.ndarray, several: np.ndarray, buckets: int, kind: type = np.uint64) -> pa.Table:
    """Messages with the different ``hashes`` of a block and whether several of its documents have each.

    As ``kind`` np.uint32 they send the lower half. Together with the bucket that
    tells hashes apart well enough where a false match only costs a comparison.
    """
    bucket = by_bucket(hashes, buckets)
    order = np.argsort(bucket, kind="stable")
    ends = np.cumsum(np.bincount(bucket, minlength=buckets))
    rows, start = [], 0
    for b, end in enumerate(ends.tolist()):
        if end > start:
            here = order[start:end]
            rows.append((b, block, hashes[here].astype(kind).tobytes(), np.packbits(several[here]).tobytes()))
        start = end
    return packed(rows)


def find_shared(table: pa.Table, kind: type = np.uint64) -> pa.Table:
    """A bucket's answers: for each block its hashes that several documents have, and the bucket."""
    parts = [np.frombuffer(x, kind) for x in table.column("data").to_pylist()]
    several = [np.unpackbits(np.frombuffer(x, np.uint8))[: len(p)] for x, p in zip(table.column("more").to_pylist(), parts, strict=True)]
    every, known = np.concatenate(parts), np.concatenate(several).astype(bool)
    order = np.argsort(every)
    same = every[order[1:]] == every[order[:-1]]
    known[order[1:][same]] = known[order[:-1][same]] = True
    chosen = [p[k] for p, k in zip(parts, np.split(known, np.cumsum([len(p) for p in parts])[:-1]), strict=True)]
    rows = zip(table.column("sender").to_pylist(), table.column("receiver").to_pylist(), chosen, strict=True)
    return packed([(sender, bucket, c.tobytes(), b"") for sender, bucket, c in rows if len(c)])
