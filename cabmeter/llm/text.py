"""Numpy views of UTF-8 text: words, word hashes and shingles, and Arrow row mapping.

Words are found on the UTF-8 bytes. Every character class used here treats all
bytes from 0x80 up alike, so byte ranges and character ranges agree.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

PIECE_BYTES = 1 << 20
_DDL = {pa.int64(): "bigint", pa.int32(): "int", pa.float64(): "double", pa.bool_(): "boolean", pa.string(): "string", pa.binary(): "binary"}


def byte_set(*ranges: tuple[int, int]) -> np.ndarray:
    """A 256-entry table that is True for the bytes in the inclusive ``ranges``."""
    table = np.zeros(256, bool)
    for first, last in ranges:
        table[first : last + 1] = True
    return table


#: Words that end only at a space, tab, line break, vertical tab, form feed or carriage return.
SPACED_WORD = ~byte_set((0x20, 0x20), (0x09, 0x0D))
#: Words of ASCII letters, digits and anything outside ASCII.
LETTER_WORD = byte_set((0x30, 0x39), (0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF))
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[0x41:0x5B] += 0x20


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads the bits of unsigned 64-bit integers (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_VALUE = mix(np.arange(1, 257, dtype=np.uint64))
_BASE = 0x9E3779B97F4A7C15
_powers = np.ones(1, np.uint64), np.ones(1, np.uint64)


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd base modulo 2**64, and of its inverse, up to ``n`` at least."""
    global _powers
    if len(_powers[0]) < n:
        size = max(n, 1 << 16)
        made = []
        for base in (_BASE, pow(_BASE, -1, 1 << 64)):
            row = np.full(size, base, np.uint64)
            row[0] = 1
            made.append(np.multiply.accumulate(row))
        _powers = made[0], made[1]
    return _powers


def distinct(values: np.ndarray) -> np.ndarray:
    """The different values, sorted."""
    values = np.sort(values)
    return values[np.append(True, values[1:] != values[:-1])[: len(values)]]


def word_edges(data: np.ndarray, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end (exclusive) of each maximal run of bytes that the table ``inside`` holds."""
    flags = np.zeros(len(data) + 2, bool)
    flags[1:-1] = inside[data]
    edges = np.flatnonzero(flags[1:] != flags[:-1])
    return edges[::2], edges[1::2]


def pieces(text: bytes, inside: np.ndarray, size: int = PIECE_BYTES) -> Iterator[tuple[int, np.ndarray]]:
    """The text as (offset, bytes) pieces of about ``size`` bytes that never split a word."""
    data = np.frombuffer(text, np.uint8)
    start = 0
    while start < len(data):
        end = start + size
        while end < len(data) and inside[data[end]]:
            gaps = np.flatnonzero(~inside[data[end : end + size]])
            end = end + int(gaps[0]) if len(gaps) else end + size
        yield start, data[start:end]
        start = end


def word_hashes(text: bytes, inside: np.ndarray = SPACED_WORD, lower: bool = False) -> np.ndarray:
    """One 64-bit hash per word, in order; ``lower`` folds A-Z first."""
    found = []
    for _, data in pieces(text, inside):
        starts, ends = word_edges(data, inside)
        if not len(starts):
            continue
        powers, inverse = _power_tables(len(data) + 1)
        total = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_BYTE_VALUE[_LOWER[data] if lower else data] * powers[: len(data)], out=total[1:])
        found.append(mix((total[ends] - total[starts]) * inverse[starts]))
    return np.concatenate(found) if found else np.zeros(0, np.uint64)


def shingle_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """Hashes of each run of ``width`` words; a shorter text is one run, an empty one has none."""
    if not len(words):
        return words
    width = min(width, len(words))
    count = len(words) - width + 1
    total = np.full(count, width, np.uint64)
    for i in range(width):
        total = total * np.uint64(_BASE) + words[i : i + count]
    return mix(total)


def map_texts(
    rows: DataFrame, text_col: str, fields: list[tuple[str, pa.DataType]], make_worker: Callable[[], Callable], also: tuple[str, ...] = ()
) -> DataFrame:
    """Replaces ``text_col`` by columns computed from it, in Arrow batches.

    ``make_worker()`` runs once per task and returns a function from a list of
    texts (UTF-8 bytes, None for null) to one list or array per field. It gets the
    columns named in ``also`` as further lists. The rest pass through untouched.
    """
    kept = [c for c in rows.columns if c != text_col and c not in also]
    rows = rows.select(*kept, text_col, *also)
    ddl = ", ".join(
        [f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema if f.name in kept]
        + [f"`{name}` {ddl_type(kind)}" for name, kind in fields]
    )

    def run(batches):
        work = make_worker()
        for batch in batches:
            texts = batch.column(len(kept)).cast(pa.binary()).to_pylist()
            more = [column.to_pylist() for column in batch.columns[len(kept) + 1 :]]
            made = [pa.array(v, kind) for v, (_, kind) in zip(work(texts, *more), fields, strict=True)]
            yield pa.RecordBatch.from_arrays(batch.columns[: len(kept)] + made, names=kept + [n for n, _ in fields])

    return rows.mapInArrow(run, ddl)


def ddl_type(kind: pa.DataType) -> str:
    """Spark's name of an Arrow type."""
    return f"array<{ddl_type(kind.value_type)}>" if pa.types.is_list(kind) else _DDL[kind]
