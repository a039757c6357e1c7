"""Benchmark decontamination: find every benchmark passage in a corpus with an index per shard of texts.

Texts are sequences of words. A passage is any run of WINDOW consecutive words of a
benchmark item (the whole item, if shorter). Each shard of the corpus gets an FM-index;
all passages are searched backward in it at once, their places are located from sampled
positions, and overlapping places are merged to spans.

A passage can only stand where every word is a benchmark word. Stretches of such words
that are shorter than the shortest passage, and all other words, become one separator
before the index is built.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabmeter.llm.fm_index import FMIndex
from cabmeter.llm.text import LETTER_WORD, distinct, map_texts, word_hashes
from cabmeter.session import scratch_path

WINDOW = 13
SHARD_BYTES = 16 << 20


class Passages:
    """All passages of some benchmark items, as rows of vocabulary indices from 1."""

    def __init__(self, items: list[tuple[str, bytes]], width: int):
        words = [word_hashes(text, LETTER_WORD, lower=True) for _, text in items]
        self.vocabulary = distinct(np.concatenate([np.zeros(0, np.uint64), *words]))
        rows: dict[tuple[int, ...], set[str]] = {}
        for (item, _), hashes in zip(items, words, strict=True):
            ids = (np.searchsorted(self.vocabulary, hashes) + 1).tolist()
            size = min(width, len(ids))
            for i in range(len(ids) - size + 1 if size else 0):
                rows.setdefault(tuple(ids[i : i + size]), set()).add(item)
        self.items = [sorted(items) for items in rows.values()]
        self.lengths = np.array([len(row) for row in rows], np.int64)
        self.patterns = np.zeros((len(rows), width), np.int64)
        for i, row in enumerate(rows):
            self.patterns[i, width - len(row) :] = row

    def find(self, words: list[np.ndarray]) -> list[tuple[list[int], list[int], list[str]]]:
        """For each text of a shard: starts and ends of its merged spans in words, and the items found."""
        starts = np.cumsum([0] + [len(w) for w in words])
        none = [([], [], []) for _ in words]
        if not len(self.items) or not starts[-1]:
            return none
        text, places = self._reduced(np.concatenate(words), starts)
        if not len(text):
            return none
        index = FMIndex(text)
        low, high = index.search(self.patterns, self.lengths)
        counts = np.maximum(high - low, 0)
        which = np.repeat(np.arange(len(counts)), counts)
        rows = np.arange(len(which)) - np.repeat(np.cumsum(counts) - counts, counts) + low[which]
        at = places[index.locate(rows)]
        covered = np.zeros(starts[-1] + 1, np.int64)
        np.add.at(covered, at, 1)
        np.add.at(covered, at + self.lengths[which], -1)
        owner = np.searchsorted(starts, at, side="right") - 1
        pairs = distinct(owner * len(self.items) + which)
        found: dict[int, set[str]] = {}
        for doc, passage in zip((pairs // len(self.items)).tolist(), (pairs % len(self.items)).tolist(), strict=True):
            found.setdefault(doc, set()).update(self.items[passage])
        hit = np.cumsum(covered[:-1]) > 0
        for doc, items in found.items():
            flags = np.zeros(len(words[doc]) + 2, bool)
            flags[1:-1] = hit[starts[doc] : starts[doc + 1]]
            edges = np.flatnonzero(flags[1:] != flags[:-1])
            none[doc] = edges[::2].tolist(), edges[1::2].tolist(), sorted(items)
        return none

    def _reduced(self, words: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The stretches that can hold a passage, a 0 after each, and every symbol's place in ``words``."""
        at = np.searchsorted(self.vocabulary, words)
        at[at == len(self.vocabulary)] = 0
        known = np.append(self.vocabulary[at] == words, False)
        begins = known & np.append(True, ~known[:-1])
        begins[starts] |= known[starts]  # no stretch goes on into the next text
        first = np.flatnonzero(begins)
        ends = np.flatnonzero(known[:-1] & (~known[1:] | begins[1:])) + 1
        long = ends - first >= self.lengths.min()
        first, sizes = first[long], (ends - first)[long] + 1
        places = np.repeat(first - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
        text = at[np.minimum(places, len(words) - 1)] + 1
        text[np.cumsum(sizes) - 1] = 0
        return text, places


@lru_cache(maxsize=1)
def _passages(items: tuple[tuple[str, bytes], ...], width: int) -> Passages:
    return Passages(list(items), width)


def find_benchmark_passages(
    docs: DataFrame, benchmark: DataFrame, width: int = WINDOW, id_col: str = "doc_id", text_col: str = "text",
    item_col: str = "item_id", max_block_bytes: int = 32 << 20,
) -> DataFrame:
    """Where the texts of ``docs`` repeat passages of ``benchmark`` (``item_col``, ``text_col``).

    Words are runs of ASCII letters, digits and non-ASCII characters, A-Z in lower case.
    Returns for every row ``id_col``, n_words, starts and ends (places of the merged
    spans in words, end exclusive), n_hit (words in them) and items (ids as sorted
    text). Null and empty texts have no words, items without words no passages; a null
    item id reads as an empty string, and items with equal ids are one. Other columns
    are not read.

    The benchmark is sent to all tasks in blocks of about ``max_block_bytes`` of text;
    one that needs several blocks takes as many passes over the corpus.
    """
    spark = docs.sparkSession
    items = benchmark.select(F.coalesce(F.col(item_col).cast("string"), F.lit("")).alias("item"), F.col(text_col).alias("text")).where("text is not null")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = size // max_block_bytes + 1
    rows = docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("_text"))
    fields = [("n_words", pa.int64()), ("starts", pa.list_(pa.int64())), ("ends", pa.list_(pa.int64())), ("items", pa.list_(pa.string()))]
    if blocks > 1:
        path = scratch_path(spark, "passages")
        rows.withColumn("_row", F.monotonically_increasing_id()).write.parquet(f"{path}/texts")
        rows = spark.read.parquet(f"{path}/texts")
    found = None
    for block in range(blocks):
        some = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == block).collect()
        sent = spark.sparkContext.broadcast(tuple((r["item"], r["text"].encode()) for r in some))
        part = map_texts(rows, "_text", fields, lambda sent=sent: _finder(_passages(sent.value, width)))
        found = part if found is None else found.unionByName(part)
    if blocks > 1:
        found = _merged(found)
    hit = F.aggregate(F.zip_with("starts", "ends", lambda s, e: e - s), F.lit(0).cast("bigint"), lambda a, b: a + b)
    return found.select(F.col("_id").alias(id_col), "n_words", "starts", "ends", hit.alias("n_hit"), "items")


def _finder(passages: Passages):
    def work(texts):
        rows, shard, size = [], [], 0
        for text in texts:
            shard.append(word_hashes(text or b"", LETTER_WORD, lower=True))
            size += len(text or b"")
            if size > SHARD_BYTES:
                rows += [(len(w), *f) for w, f in zip(shard, passages.find(shard), strict=True)]
                shard, size = [], 0
        rows += [(len(w), *f) for w, f in zip(shard, passages.find(shard), strict=True)]
        return list(zip(*rows, strict=True)) if rows else [[]] * 4

    return work


def _merged(found: DataFrame) -> DataFrame:
    """One row per text from the spans and items of several passes."""
    spans = F.array_sort(F.flatten(F.collect_list(F.arrays_zip("starts", "ends"))))
    rows = found.groupBy("_row").agg(
        F.first("_id").alias("_id"), F.first("n_words").alias("n_words"), spans.alias("_spans"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"),
    )
    joined = F.expr(
        """aggregate(_spans, cast(array() as array<struct<starts: bigint, ends: bigint>>), (m, s) ->
        if(size(m) > 0 and s.starts <= m[size(m) - 1].ends,
           concat(slice(m, 1, size(m) - 1), array(named_struct('starts', m[size(m) - 1].starts, 'ends', greatest(m[size(m) - 1].ends, s.ends)))),
           concat(m, array(s))))"""
    )
    return rows.withColumn("_spans", joined).withColumns({"starts": F.col("_spans.starts"), "ends": F.col("_spans.ends")})


def contaminated(share: int = 20) -> Column:
    """Whether at least one in ``share`` words of a row of find_benchmark_passages is in a passage."""
    return (F.col("n_hit") > 0) & (share * F.col("n_hit") >= F.col("n_words"))
