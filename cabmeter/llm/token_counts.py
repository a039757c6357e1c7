"""Exact token counts of texts under a byte-level byte-pair vocabulary.

A text is split into pre-tokens; distinct pre-tokens are held together as one
ragged numpy array of symbols. In each round every sequence finds the lowest
rank among its adjacent pairs and merges all its occurrences at once, until no
sequence has a known pair. The symbols that survive are the tokens.
"""

from __future__ import annotations

import json
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabmeter.llm.text import map_texts

#: How byte-level vocabularies of this family split text before merging.
PRE_TOKEN = regex.compile(r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
_SIZE = 1 << 20  # more than any vocabulary has symbols
_NONE = np.iinfo(np.int64).max
_CACHED = 1_000_000
_GROUP_CHARS = 1_000_000


def byte_alphabet() -> list[str]:
    """The character that stands for each byte in the vocabulary file: printable
    Latin-1 characters stand for themselves, the others follow from U+0100 on."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = iter(range(0x100, 0x200))
    return [chr(b) if b in plain else chr(next(others)) for b in range(256)]


class BytePairs:
    """The merges of a vocabulary as sorted arrays of pair keys, ranks and results."""

    def __init__(self, spec: str):
        loaded = json.loads(spec)
        self.special = [t["content"] for t in loaded.get("added_tokens", [])]
        ids = {c: b for b, c in enumerate(byte_alphabet())}
        keys, made = [], []
        for merge in loaded["model"]["merges"]:
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            keys.append(ids[left] * _SIZE + ids[right])
            made.append(ids.setdefault(left + right, len(ids)))
        order = np.argsort(np.array(keys, np.int64), kind="stable")
        self.keys, self.rank, self.made = np.array(keys, np.int64)[order], order, np.array(made, np.int64)[order]

    def look_up(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Index of each pair in the sorted arrays, or one past their end."""
        pairs = left * _SIZE + right
        at = np.searchsorted(self.keys, pairs)
        return np.where(self.keys[np.minimum(at, len(self.keys) - 1)] == pairs, at, len(self.keys))

    def count(self, pre_tokens: list[bytes]) -> np.ndarray:
        """Tokens of each pre-token."""
        counts = np.array([len(p) for p in pre_tokens], np.int64)
        symbols = np.frombuffer(b"".join(pre_tokens), np.uint8).astype(np.int64)
        owner = np.repeat(np.arange(len(counts)), counts)
        ranks = np.append(self.rank, _NONE)
        at = np.full(len(symbols), len(self.keys))  # the pair of each symbol with the next
        changed = np.flatnonzero(owner[:-1] == owner[1:])
        while len(symbols):
            at[changed] = self.look_up(symbols[changed], symbols[changed + 1])
            rank = ranks[at]
            firsts = np.flatnonzero(np.append(True, owner[1:] != owner[:-1]))
            lowest = np.repeat(np.minimum.reduceat(rank, firsts), np.diff(np.append(firsts, len(owner))))
            keep = lowest < _NONE  # finished sequences leave the array
            hits = np.flatnonzero((rank == lowest) & keep)
            if not len(hits):
                break
            # In a run such as "aaaa" every second overlapping pair merges, from the left.
            order = np.arange(len(hits))
            run = np.maximum.accumulate(np.where(np.diff(hits, prepend=-2) != 1, order, 0))
            hits = hits[(order - run) % 2 == 0]
            symbols[hits] = self.made[at[hits]]
            np.subtract.at(counts, owner[hits], 1)
            keep[hits + 1] = False
            merged = (np.cumsum(keep) - 1)[hits]
            symbols, owner, at = symbols[keep], owner[keep], at[keep]
            at[merged] = len(self.keys)
            near = np.zeros(len(owner) + 1, bool)
            near[merged] = near[merged - 1] = True
            changed = np.flatnonzero(near[:-2] & (owner[:-1] == owner[1:]))
        return counts


@lru_cache(maxsize=2)
def _load(spec: str) -> BytePairs:
    return BytePairs(spec)


class TokenCounter:
    """Counts the tokens of texts, remembering the pre-tokens it has met."""

    def __init__(self, pairs: BytePairs):
        self.pairs, self.known = pairs, {}
        self.special = regex.compile("|".join(map(regex.escape, pairs.special))) if pairs.special else None

    def count(self, texts: list[str]) -> list[int]:
        """Special strings count one each and split the text around them."""
        split = [self.special.split(t) if self.special else [t] for t in texts]
        found = [[PRE_TOKEN.findall(part) for part in parts] for parts in split]
        if len(self.known) > _CACHED:
            self.known = {}
        new = list(set().union(*(tokens for parts in found for tokens in parts)).difference(self.known))
        self.known.update(zip(new, self.pairs.count([t.encode() for t in new]).tolist(), strict=True))
        of = self.known.__getitem__
        return [len(parts) - 1 + sum(sum(map(of, tokens)) for tokens in parts) for parts in found]


def count_tokens(
    docs: DataFrame, tokenizer_json: str, limit: int = 512, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Bytes and tokens of every whole text, without begin or end tokens.

    ``tokenizer_json`` is the text of a byte-level BPE vocabulary file. Returns
    ``id_col``, n_bytes, n_tokens and over_limit (more than ``limit`` tokens).
    Every row gives one row, repeated ones too; a null text counts as empty; other
    columns are not read. The time for one pre-token (a run of letters, say) grows
    with its length times the different pairs in it.
    """
    spec = docs.sparkSession.sparkContext.broadcast(tokenizer_json)

    def worker():
        counter = TokenCounter(_load(spec.value))

        def work(texts):
            counts, group, chars = [], [], 0
            for text in texts:
                group.append((text or b"").decode())
                chars += len(group[-1])
                if chars > _GROUP_CHARS:
                    counts += counter.count(group)
                    group, chars = [], 0
            return [len(t or b"") for t in texts], counts + counter.count(group)

        return work

    rows = docs.select(F.col(id_col), F.col(text_col).alias("_text"))
    counted = map_texts(rows, "_text", [("n_bytes", pa.int64()), ("n_tokens", pa.int64())], worker)
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
