"""Removal of byte strings that an earlier document has, over a whole corpus.

A byte goes if it lies in a string of LENGTH bytes that also starts in a document with
a smaller id. Documents are kept in blocks. Every string of LENGTH bytes has an anchor,
the 16 bytes in it with the smallest hash, so equal strings have equal anchors:

1. Blocks send the hashes of their anchors to buckets, which answer whether another
   document has the same one. Most have not, and are done.
2. For the others, blocks send the stretch of text around the anchor, once for each
   different stretch. A bucket lays its stretches below each other, anchors aligned,
   and builds their Burrows-Wheeler transform column by column: each round puts one
   symbol before every stretch, re-sorts them by it, and updates the length of the
   prefix that neighbours have in common. Neighbours with LENGTH bytes in common are
   equal strings; the answer is which of them an earlier document has.
3. Blocks delete what the answers cover.

Between the steps a bucket or block is one bounded table of packed arrays.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabmeter.llm.exchange import PACKED, ask, by_bucket, find_shared, packed, text_blocks
from cabmeter.llm.text import mix
from cabmeter.session import scratch_path

LENGTH = 50
ANCHOR = 16
BLOCK_BYTES = 8 << 20
_PIECE = 1 << 20
_PLACE = np.uint64((1 << 24) - 1)
_LEFT = LENGTH - ANCHOR  # bytes of a stretch before its anchor
_WIDTH = LENGTH + _LEFT
_GAP = 0xFF  # no UTF-8 text has this byte
_BASE = 0x9E3779B97F4A7C15


def anchored_runs(data: np.ndarray) -> tuple[np.ndarray, ...]:
    """Runs of neighbouring strings of LENGTH bytes with one anchor: first and last start, anchor's place and hash."""
    count = len(data) - LENGTH + 1
    h = data.astype(np.uint64) + np.uint64(1)
    step = 1
    while step < ANCHOR:
        h = h[:-step] * np.uint64(pow(_BASE, step, 1 << 64)) + h[step:]
        step *= 2
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    low = (h & ~_PLACE) | np.arange(len(h), dtype=np.uint64)
    span = 1
    while 2 * span <= _LEFT + 1:
        low = np.minimum(low[:-span], low[span:])
        span *= 2
    low = np.minimum(low[:count], low[_LEFT + 1 - span :][:count])
    place = (low & _PLACE).astype(np.int64)
    first = np.flatnonzero(np.append(True, place[1:] != place[:-1]))
    return first, np.append(first[1:], count) - 1, place[first], h[place[first]]


class Block:
    """The texts of one block in id order, end to end with gaps, and all their anchored runs."""

    def __init__(self, table: pa.Table):
        ids = table.column("id").combine_chunks()
        self.null = ids.is_null().to_numpy(zero_copy_only=False)
        self.ids = ids.fill_null(0).to_numpy()
        self.texts = [t or b"" for t in table.column("text").cast(pa.binary()).to_pylist()]
        gap, base, runs = bytes([_GAP]) * _WIDTH, _WIDTH, []
        self.starts = []
        for i, text in enumerate(self.texts):
            self.starts.append(base)
            data = np.frombuffer(text, np.uint8)
            for at in range(0, 0 if self.null[i] else len(data) - LENGTH + 1, _PIECE):
                first, last, place, h = anchored_runs(data[at : at + _PIECE + LENGTH - 1])
                runs.append((first + (base + at), last + (base + at), place + (base + at), h.view(np.int64), np.full(len(h), i)))
            base += len(text) + _WIDTH
        self.data = np.frombuffer(gap + b"".join(text + gap for text in self.texts), np.uint8)
        joined = [np.concatenate(part) for part in zip(*runs, strict=True)] if runs else [np.zeros(0, np.int64)] * 5
        self.first, self.last, self.place, self.hash, self.owner = joined
        self.hash = self.hash.view(np.uint64)

    def anchors(self) -> tuple[np.ndarray, np.ndarray]:
        """Different anchor hashes in order, and whether two ids of this block have each."""
        order = np.argsort(self.hash)
        h, ids = self.hash[order], self.ids[self.owner[order]]
        starts = np.flatnonzero(np.append(True, h[1:] != h[:-1])[: len(h)])
        if not len(h):
            return h, np.zeros(0, bool)
        return h[starts], np.minimum.reduceat(ids, starts) != np.maximum.reduceat(ids, starts)

    def keep(self, known: np.ndarray) -> None:
        """Only the runs whose anchor is in the sorted ``known`` stay."""
        at = np.searchsorted(known, self.hash)
        chosen = known[np.minimum(at, len(known) - 1)] == self.hash if len(known) else np.zeros(len(self.hash), bool)
        for name in ("first", "last", "place", "hash", "owner"):
            setattr(self, name, getattr(self, name)[chosen])

    def stretches(self) -> tuple[np.ndarray, ...]:
        """Different stretches as rows of bytes, their smallest ids and anchor hashes, and the row of each run."""
        rows = np.lib.stride_tricks.sliding_window_view(self.data, _WIDTH)[self.place - _LEFT]
        column = np.arange(_WIDTH)
        shift = (self.place - _LEFT)[:, None]
        rows[(column < self.first[:, None] - shift) | (column >= self.last[:, None] + LENGTH - shift)] = _GAP
        words = np.pad(rows, ((0, 0), (0, -_WIDTH % 8))).view(np.uint64)
        mark = self.hash.copy()
        for i in range(words.shape[1]):
            mark = mix(mark + words[:, i])
        ids = self.ids[self.owner]
        order = np.lexsort((ids, mark))
        new = np.append(True, mark[order[1:]] != mark[order[:-1]])[: len(order)]
        row = np.zeros(len(order), np.int64)
        row[order] = np.cumsum(new) - 1
        chosen = order[new]
        return rows[chosen], ids[chosen], self.hash[chosen], row


def earlier_strings(rows: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """For each stretch a number whose bit c says that the string from column c on also is in one with a smaller id."""
    found = np.zeros(len(rows), np.uint64)
    order, common = np.arange(len(rows)), np.zeros(len(rows), np.int16)
    for c in range(_WIDTH - 1, -1, -1):
        symbols = rows[order, c]
        moved = np.argsort(symbols, kind="stable")
        ends = np.cumsum(np.bincount(symbols, minlength=256))
        updated = np.zeros(len(rows), np.int16)
        start = 0
        for end in ends[np.diff(ends, prepend=0) > 0]:
            at = moved[start:end]
            if len(at) > 1:  # neighbours share what all between them shared, and this symbol
                updated[start + 1 : end] = np.minimum.reduceat(common[: at[-1] + 1], at[:-1] + 1) + 1
            start = end
        order, common = order[moved], updated
        if c <= _LEFT:
            whole = (rows[order, c] != _GAP) & (rows[order, c + LENGTH - 1] != _GAP)
            groups = np.flatnonzero(np.append(True, common[1:] < LENGTH))
            least = np.repeat(np.minimum.reduceat(ids[order], groups), np.diff(np.append(groups, len(order))))
            found[order[whole & (least < ids[order])]] |= np.uint64(1 << c)
    return found


def remove_repeated_bytes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Deletes every byte in a string of LENGTH bytes that also starts in a document with a smaller id.

    Strings never cross documents and are compared on the input, not on what is left.
    Returns for every row ``id_col`` (an integer), starts and ends of the removed runs
    in UTF-8 bytes (end exclusive), n_bytes, n_removed, and kept, the remaining bytes,
    which may begin or end inside a character. A null text is empty; rows with equal
    ids never shorten each other; one with a null id stays whole and shortens none.
    Other columns are not read.

    A task holds one block of about ``block_bytes`` of text, or one long text; larger
    blocks send fewer and larger messages.
    """
    spark, path = docs.sparkSession, scratch_path(docs.sparkSession, "byte-dedup")
    rows = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text"))
    kept, blocks = text_blocks(rows, f"{path}/texts", block_bytes)
    texts = kept.groupBy("block")

    def send_anchors(key, table):
        block = Block(table)
        hashes, several = block.anchors()
        return ask(key[0].as_py(), hashes, several, blocks)

    def shared_runs(table, answers):
        block = Block(table)
        block.keep(np.sort(np.concatenate([np.zeros(0, np.uint64), *(np.frombuffer(x, np.uint64) for x in answers)])))
        return block

    def send_stretches(key, left, right):
        if not left.num_rows:
            return packed([])
        block = shared_runs(left, right.column("data").to_pylist())
        rows, ids, hashes, _ = block.stretches()
        bucket = by_bucket(hashes, blocks)
        return packed([(b, key[0].as_py(), rows[bucket == b].tobytes(), ids[bucket == b].tobytes()) for b in np.flatnonzero(np.bincount(bucket))])

    def find_earlier(table):
        ids = [np.frombuffer(x, np.int64) for x in table.column("more").to_pylist()]
        rows = np.frombuffer(b"".join(table.column("data").to_pylist()), np.uint8).reshape(-1, _WIDTH)
        found = np.split(earlier_strings(rows, np.concatenate(ids)), np.cumsum([len(x) for x in ids])[:-1])
        return packed([(s, b, f.tobytes(), b"") for s, b, f in zip(table.column("sender").to_pylist(), table.column("receiver").to_pylist(), found, strict=True)])

    def shorten(key, left, right):
        schema = pa.schema([("id", pa.int64()), ("starts", pa.list_(pa.int64())), ("ends", pa.list_(pa.int64())), ("n_bytes", pa.int64()), ("n_removed", pa.int64()), ("kept", pa.binary())])
        if not left.num_rows:
            return schema.empty_table()
        kinds = right.column("kind").to_pylist()
        data = right.column("data").to_pylist()
        block = shared_runs(left, [x for x, kind in zip(data, kinds, strict=True) if kind == 0])
        _, ids, hashes, row = block.stretches()
        found, bucket = np.zeros(len(ids), np.uint64), by_bucket(hashes, blocks)
        for b, x, kind in zip(right.column("sender").to_pylist(), data, kinds, strict=True):
            if kind == 1:
                found[bucket == b] = np.frombuffer(x, np.uint64)
        covered = np.zeros(len(block.data) + 1, np.int32)
        again = block.ids[block.owner] > ids[row]  # this block has the stretch under a smaller id
        np.add.at(covered, block.first[again], 1)
        np.add.at(covered, block.last[again] + LENGTH, -1)
        bits, shift = found[row], block.place - _LEFT
        for c in range(_LEFT + 1):
            at = shift[(bits >> np.uint64(c)) & np.uint64(1) == 1] + c
            np.add.at(covered, at, 1)
            np.add.at(covered, at + LENGTH, -1)
        gone = np.cumsum(covered) > 0
        made = []
        for start, text in zip(block.starts, block.texts, strict=True):
            flags = gone[start - 1 : start + len(text) + 1]
            edges = np.flatnonzero(flags[1:] != flags[:-1])
            cut = flags[1:-1]
            made.append((edges[::2], edges[1::2], len(text), int(cut.sum()), np.frombuffer(text, np.uint8)[~cut].tobytes() if len(edges) else text))
        columns = [left.column("id").combine_chunks(), *(pa.array(c, f.type) for c, f in zip(zip(*made, strict=True), list(schema)[1:], strict=True))]
        return pa.table(columns, schema=schema)

    asked = texts.applyInArrow(send_anchors, PACKED)
    asked.groupBy("receiver").applyInArrow(lambda table: find_shared(table), PACKED).write.parquet(f"{path}/shared")
    shared = spark.read.parquet(f"{path}/shared")
    sent = texts.cogroup(shared.groupBy("receiver")).applyInArrow(send_stretches, PACKED)
    sent.groupBy("receiver").applyInArrow(find_earlier, PACKED).write.parquet(f"{path}/earlier")
    earlier = spark.read.parquet(f"{path}/earlier").withColumn("kind", F.lit(1))
    answers = shared.withColumn("kind", F.lit(0)).unionByName(earlier)
    kinds = "id bigint, starts array<bigint>, ends array<bigint>, n_bytes bigint, n_removed bigint, kept binary"
    return texts.cogroup(answers.groupBy("receiver")).applyInArrow(shorten, kinds).withColumnRenamed("id", id_col)
