"""Removal of lines that an earlier document already has, by pairwise alignment.

A shared line that is long enough not to recur by chance, or a shared run of short lines
that is, points each later document to the earliest one that has it. The two are aligned with patience diff: what occurs once
in both gives fixed points in a common order, and the stretches between are aligned
likewise. Aligned are not single lines but the shortest runs of lines with enough words,
so a short line never takes the place of a long passage. Each place of the earlier
document is paired with one of the later, which is deleted there; the earliest copy of
every line stays.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict, deque
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabmeter.llm.text import map_texts
from cabmeter.session import scratch_path

MIN_WORDS = 6


def line_runs(text: bytes | None, min_words: int) -> tuple[list[int], list[int], list[int], list[bool]]:
    """First line, number of lines and hash of the shortest runs with ``min_words`` words or more.

    The last list tells which are a single line or have only lines of fewer words.

    There is one from each line on and one up to each line, as far as the text has the
    words; together they cover every longer block. Only lines with a word count, without
    white space at their ends.
    """
    lines = [line for line in map(bytes.strip, (text or b"").split(b"\n")) if line]
    hashes = [hashlib.blake2b(line, digest_size=8).digest() for line in lines]
    words = [len(line.split()) for line in lines]
    total = list(accumulate(words, initial=0))
    spans = set()
    for i in range(len(lines)):
        spans.add((i, bisect_left(total, total[i] + min_words, i + 1)))
        spans.add((bisect_right(total, total[i + 1] - min_words, 0, i + 1) - 1, i + 1))
    runs = sorted((start, end) for start, end in spans if 0 <= start and end <= len(lines))
    joined = (hashes[i] if j == i + 1 else hashlib.blake2b(b"".join(hashes[i:j]), digest_size=8).digest() for i, j in runs)
    plain = [j == i + 1 or max(words[i:j]) < min_words for i, j in runs]
    return [i for i, _ in runs], [j - i for i, j in runs], [int.from_bytes(run, "big", signed=True) for run in joined], plain


def _increasing(pairs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The longest part of ``pairs`` (sorted by their first) whose seconds increase."""
    tops: list[int] = []
    ends: list[int] = []
    before = []
    for i, (_, b) in enumerate(pairs):
        at = bisect_left(tops, b)
        before.append(ends[at - 1] if at else -1)
        tops[at : at + 1], ends[at : at + 1] = [b], [i]
    found, i = [], ends[-1] if ends else -1
    while i >= 0:
        found.append(pairs[i])
        i = before[i]
    return found[::-1]


def _numbered(lines: list[int], start: int, end: int) -> list[tuple[int, int]]:
    """Each line of a stretch with how often it has occurred there so far."""
    seen: Counter[int] = Counter()
    found = []
    for line in lines[start:end]:
        found.append((line, seen[line]))
        seen[line] += 1
    return found


def patience_diff(a: list[int], b: list[int]) -> list[tuple[int, int]]:
    """Places (in a, in b) of the lines that both sequences have in common, in order.

    Where a stretch has no line that occurs once on both sides, the first occurrences of
    a line are paired, the second ones, and so on. So sequences with a common line align.
    """
    found, todo = [], [(0, len(a), 0, len(b))]
    while todo:
        a1, a2, b1, b2 = todo.pop()
        while a1 < a2 and b1 < b2 and a[a1] == b[b1]:
            found.append((a1, b1))
            a1, b1 = a1 + 1, b1 + 1
        while a1 < a2 and b1 < b2 and a[a2 - 1] == b[b2 - 1]:
            a2, b2 = a2 - 1, b2 - 1
            found.append((a2, b2))
        if a1 == a2 or b1 == b2:
            continue
        in_a, in_b = Counter(a[a1:a2]), Counter(b[b1:b2])
        place = {b[j]: j for j in range(b1, b2) if in_b[b[j]] == 1}
        fixed = _increasing([(i, place[a[i]]) for i in range(a1, a2) if in_a[a[i]] == 1 and a[i] in place])
        if not fixed:
            numbered = {entry: j for j, entry in enumerate(_numbered(b, b1, b2), b1)}
            fixed = _increasing([(i, numbered[entry]) for i, entry in enumerate(_numbered(a, a1, a2), a1) if entry in numbered])
        if fixed:
            found += fixed
            for (i, j), (i2, j2) in zip([(a1 - 1, b1 - 1), *fixed], [*fixed, (a2, b2)], strict=True):
                todo.append((i + 1, i2, j + 1, j2))
    return sorted(found)


def common_blocks(later: tuple, earlier: tuple) -> list[int]:
    """Line numbers of ``later`` in runs of lines that are paired with a place of ``earlier``.

    Both are (first lines, numbers of lines, hashes) of runs that other documents share.
    The alignment pairs what stands in a common order. Runs that moved are paired after
    it, the first one left with the first place left, and so on. Each place is paired
    once, so of a run that ``later`` has more often the rest stays.
    """
    starts, sizes, runs = later
    paired = dict(patience_diff(runs, earlier[2]))
    taken, free = set(paired.values()), defaultdict(deque)
    for place, run in enumerate(earlier[2]):
        if place not in taken:
            free[run].append(place)
    for i, run in enumerate(runs):
        if i not in paired and free.get(run):
            paired[i] = free[run].popleft()
    return sorted({line for i in paired for line in range(starts[i], starts[i] + sizes[i])})


def remove_lines(text: bytes, removed: set[int]) -> bytes:
    """The text without the numbered lines, counting only lines with a word."""
    kept, number = [], 0
    for line in text.split(b"\n"):
        if line.strip():
            number += 1
            if number - 1 in removed:
                continue
        kept.append(line)
    return b"\n".join(kept)


def dedup_lines(
    docs: DataFrame, min_words: int = MIN_WORDS, id_col: str = "doc_id", text_col: str = "text", also: tuple[str, ...] = ()
) -> DataFrame:
    """Deletes from each document the blocks of lines that it shares with earlier ones (smaller ids).

    Lines are compared without white space at their ends; blocks of fewer than
    ``min_words`` words stay. Returns for every row ``id_col``, the shortened text as
    ``text_col`` (null stays null), n_lines and n_removed (lines with a word), and the
    columns named in ``also``, whose names must differ from these. Lines
    that a document repeats more often than the earlier one stay that much more often. Rows with equal ids are compared with smaller ids
    only, each by its own text; a null id shares nothing.
    Other columns are not read.
    """
    spark, path = docs.sparkSession, scratch_path(docs.sparkSession, "line-dedup")
    # Rows with equal ids are told apart by a hash of their texts.
    rows = docs.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("version"), F.col(text_col).alias("text"))
    fields = [(name, pa.list_(pa.int64())) for name in ("at", "size", "run")] + [("plain", pa.list_(pa.bool_()))]

    def find_runs(texts):
        return list(zip(*(line_runs(text, min_words) for text in texts), strict=True)) or [[], [], [], []]

    hashed = map_texts(rows.where("id is not null"), "text", fields, lambda: find_runs)
    hashed = hashed.select("id", "version", F.explode(F.arrays_zip("at", "size", "run", "plain")).alias("found"))
    hashed.select("id", "version", "found.*").write.parquet(f"{path}/runs")
    runs = spark.read.parquet(f"{path}/runs")
    holders = F.min("id").alias("first"), F.min_by("version", "id").alias("first_version"), F.max("id").alias("last")
    shared = runs.groupBy("run").agg(*holders).where("first < last").drop("last")
    runs.join(shared, "run").write.parquet(f"{path}/shared")
    shared = spark.read.parquet(f"{path}/shared")

    pairs = shared.where("first < id and plain").select("id", "version", "first", "first_version").distinct()
    pairs.write.parquet(f"{path}/pairs")
    pairs = spark.read.parquet(f"{path}/pairs")
    entry = F.sort_array(F.collect_list(F.struct("at", "size", "run"))).alias("all")
    used = shared.join(pairs.select("id", "version").union(pairs.select("first", "first_version")).distinct(), ["id", "version"])
    found = used.groupBy("id", "version").agg(entry)
    other = found.select(F.col("id").alias("first"), F.col("version").alias("first_version"), F.col("all").alias("other"))
    both = pairs.join(found, ["id", "version"]).join(other, ["first", "first_version"])
    both = both.select("id", "version", *(F.col(f"{side}.{x}").alias(f"{side}_{x}") for side in ("all", "other") for x in ("at", "size", "run")))

    def align(batches):
        for batch in batches:
            _, _, *sides = [column.to_pylist() for column in batch.columns]
            removed = [common_blocks(row[:3], row[3:]) for row in zip(*sides, strict=True)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(removed, pa.list_(pa.int64()))], names=["id", "version", "removed"])

    removed = both.mapInArrow(align, f"id {dict(rows.dtypes)['id']}, version bigint, removed array<bigint>")
    removed = removed.select("id", "version", F.explode("removed").alias("at")).groupBy("id", "version").agg(F.collect_set("at").alias("removed"))

    def shorten(texts, gone):
        made = []
        for text, numbers in zip(texts, gone, strict=True):
            count = sum(1 for line in (text or b"").split(b"\n") if line.strip())
            some = set(numbers or ())
            made.append((remove_lines(text, some).decode() if some else text and text.decode(), count, len(some)))
        return list(zip(*made, strict=True)) if made else [[], [], []]

    fields = [(text_col, pa.string()), ("n_lines", pa.int64()), ("n_removed", pa.int64())]
    rows = docs.select(F.col(id_col).alias("_id"), F.xxhash64(text_col).alias("_version"), F.col(text_col).alias("_text"), *also)
    removed = removed.select(F.col("id").alias("_id"), F.col("version").alias("_version"), F.col("removed").alias("_removed"))
    shortened = map_texts(rows.join(removed, ["_id", "_version"], "left").drop("_version"), "_text", fields, lambda: shorten, also=("_removed",))
    return shortened.withColumnRenamed("_id", id_col)
