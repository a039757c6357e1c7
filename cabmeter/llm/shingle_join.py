"""Exact similarity join of texts on their word shingles, by partition-and-enumerate signatures.

Two sets with a Jaccard similarity of at least t differ in at most k elements, where k
follows from t and the larger size. Sizes fall into bands, each with its own k. For a
band, the space of shingles is cut into cells, and similar sets must be equal in some
pairs of cells. With a small k all pairs of k + 3 cells are enumerated, three of which
are equal at least. Otherwise there are so many parts of three cells that some hold one
difference at most, and each of those has an equal pair. A signature is a pair of cells,
not both empty, and the sum of the hashes in them. Sets near the top of a band also get
the signatures of the next.

Texts that share a signature are compared exactly, in blocks of bounded size. A block
returns the links that connect its texts, not all pairs.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabmeter.llm.components import connected_components
from cabmeter.llm.exchange import PACKED, ask, by_bucket, find_shared, text_blocks
from cabmeter.llm.text import distinct, mix, shingle_hashes, word_hashes
from cabmeter.session import scratch_path

BAND_RATIO = 1.3
BLOCK_TEXTS = 1000
BLOCK_SHINGLES = 2_000_000
BLOCK_BYTES = 8 << 20
_COLUMNS = 4096


def shingle_set(text: bytes | None, width: int) -> np.ndarray:
    """The different shingles of a text, as sorted hashes."""
    return distinct(shingle_hashes(word_hashes(text or b"", lower=True), width))


@lru_cache(maxsize=8)
def bands(percent: int) -> tuple[np.ndarray, np.ndarray]:
    """First size of every band, and the most differences of a similar pair whose larger set is in it."""
    firsts, ratio = [1], max(BAND_RATIO, 100 / percent)
    while firsts[-1] < 1 << 40:
        firsts.append(int(firsts[-1] * ratio) + 1)
    most = [2 * (nxt - 1) * (100 - percent) // (100 + percent) for nxt in firsts[1:]]
    return np.array(firsts[:-1]), np.array(most)


@lru_cache(maxsize=1024)
def cell_pairs(most: int) -> tuple[int, np.ndarray, np.ndarray]:
    """Number of cells for sets that differ in ``most`` elements at most, and the pairs of them to compare."""
    if not most:
        return 1, np.zeros(1, int), np.zeros(1, int)
    if most <= 6:
        return most + 3, *np.triu_indices(most + 3, 1)
    needed = most // 2 + 1
    first = 3 * np.arange(needed + 1 + needed // 10)
    return 3 * len(first), np.concatenate([first, first + 1, first]), np.concatenate([first + 1, first + 2, first + 2])


def equal_pairs(most: int, differences: int) -> int:
    """How many pairs of cell_pairs(most) are equal, at least, in two sets with so many differences."""
    cells = cell_pairs(most)[0]
    if most <= 6:
        same = cells - differences
        return max(1, same * (same - 1) // 2)
    # One difference in a part of three cells leaves one equal pair of three, a second one leaves none.
    parts = cells // 3
    return 2 * parts - differences if differences > parts else 3 * parts - 2 * differences


def signatures(shingles: np.ndarray, percent: int) -> np.ndarray:
    """Sets with ``percent`` per cent similarity or more share one of these at least.

    Similar sets have many equal pairs of cells, so each set can leave out as many but
    one, those with the fewest shingles: they say little and would bring unrelated sets
    together, the more the larger the corpus. Pairs of empty cells say nothing and always
    go. The few sets with too many of them get their smallest hashes as well: of two
    similar sets that both have these, one is in common.
    """
    size = len(shingles)
    if not size:
        return shingles
    firsts, most = bands(percent)
    band = int(np.searchsorted(firsts, size, side="right")) - 1
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(shingles), dtype=np.uint64)])
    made = []
    for b in (band, band + 1):
        largest = min(size * 100 // percent, int(firsts[b + 1]) - 1)
        if largest < firsts[b]:
            break
        cells, one, other = cell_pairs(int(most[b]))
        limits = (np.arange(1, cells, dtype=np.float64) * (2.0**64 / cells)).astype(np.uint64)
        ends = np.concatenate([[0], np.searchsorted(shingles, limits), [size]])
        cell = sums[ends[1:]] - sums[ends[:-1]]
        pairs = mix(cell[one] + np.uint64(3) * cell[other] + mix(np.arange(len(one), dtype=np.uint64) + np.uint64(b << 40)))
        filled = np.diff(ends)[one] + np.diff(ends)[other]
        equal = equal_pairs(int(most[b]), (size + largest) * (100 - percent) // (100 + percent))
        fullest = np.argsort(-filled, kind="stable")[: len(one) - equal + 1]
        told = fullest[filled[fullest] > 0]
        made.append(pairs[told])
        if len(told) < len(fullest):
            made.append(mix(shingles[: size - -(-size * percent // 100) + 1] ^ np.uint64(b)))
    return distinct(np.concatenate(made))


def linked_groups(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set the first one that it reaches over similar pairs.

    Only shingles in two sets or more can add to an intersection. Their incidence
    matrix is multiplied with itself a slice of columns at a time.
    """
    n = len(sets)
    sizes = np.array([len(s) for s in sets])
    values, owner = np.concatenate(sets), np.repeat(np.arange(n), sizes)
    order = np.argsort(values, kind="stable")
    values, owner = values[order], owner[order]
    column = np.cumsum(np.append(True, values[1:] != values[:-1])) - 1
    shared = np.bincount(column)[column] > 1
    column, owner = column[shared], owner[shared]
    column = np.cumsum(np.append(True, column[1:] != column[:-1])[: len(column)]) - 1
    common = np.zeros((n, n), np.float32)
    for first in range(0, int(column[-1]) + 1 if len(column) else 0, _COLUMNS):
        here = slice(*np.searchsorted(column, [first, first + _COLUMNS]))
        some, rows = np.unique(owner[here], return_inverse=True)
        part = np.zeros((len(some), _COLUMNS), np.float32)
        part[rows, column[here] - first] = 1
        common[np.ix_(some, some)] += part @ part.T
    linked = 100 * common >= percent * (sizes[:, None] + sizes[None, :] - common)
    group = np.full(n, -1)
    for i in range(n):
        if group[i] < 0:
            reached = edge = np.arange(n) == i
            while edge.any():
                edge = linked[edge].any(axis=0) & ~reached
                reached = reached | edge
            group[reached] = i
    return group


def join_similar(
    docs: DataFrame, width: int = 3, percent: int = 90, id_col: str = "doc_id", text_col: str = "text",
    block_texts: int = BLOCK_TEXTS, block_shingles: int = BLOCK_SHINGLES, block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Groups texts linked by a Jaccard similarity of at least ``percent`` per cent.

    A text's set holds its different runs of ``width`` words (A-Z in lower case, split
    at white space); a shorter text is one run. Returns for every row ``id_col``,
    n_shingles and component_id, the smallest id reachable over links, its own
    included. Null, empty and wordless texts have no shingles and no links. Rows with
    equal ids count as one document with all their links; a null id has no component.
    Other columns are not read.
    """
    path = scratch_path(docs.sparkSession, "shingle-join")
    kept, blocks = text_blocks(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")), f"{path}/texts", block_bytes)
    found = _find_groups(kept, blocks, path, width, percent, block_texts, block_shingles)
    return found.select(F.col("id").alias(id_col), "n_shingles", "component_id")


def drop_similar(
    docs: DataFrame, width: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text",
    block_texts: int = BLOCK_TEXTS, block_shingles: int = BLOCK_SHINGLES, block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Keeps one row, that with the smallest id, of each group that join_similar() finds.

    Rows are told apart by id and text, so equal ids with different texts are judged by
    their texts; of equal rows one stays. Texts without words are similar to none. Rows
    without an id stay as they are. All columns are kept. Texts are shuffled once, into
    their blocks; after that only ids move, and the blocks drop what has to go.
    """
    path, names = scratch_path(docs.sparkSession, "drop-similar"), docs.columns
    whole = F.struct(F.lit(0).alias("_"), *(F.col(c) for c in names if c != text_col))
    rows = docs.where(F.col(id_col).isNotNull()).select(F.xxhash64(id_col, text_col).alias("id"), F.col(text_col).alias("text"), whole.alias("rest"))
    kept, blocks = text_blocks(rows, f"{path}/texts", block_bytes)
    groups = _find_groups(kept.select("id", "text", "block"), blocks, path, width, percent, block_texts, block_shingles)
    order = F.struct(F.col("rest").getField(id_col), F.col("id"))
    placed = kept.select("id", "block", order.alias("order")).join(groups.select("id", "component_id").distinct(), "id")
    first = placed.groupBy("component_id").agg(F.min_by(F.struct("id", "block"), "order").alias("first")).select("first.*")

    def take(left: pa.Table, right: pa.Table) -> pa.Table:
        ids, places = np.unique(left.column("id").to_numpy(), return_index=True)
        return left.take(pa.array(np.sort(places[np.isin(ids, right.column("id").to_numpy())]))).select(["text", "rest"])

    left = kept.groupBy("block").cogroup(first.groupBy("block")).applyInArrow(take, kept.select("text", "rest").schema)
    found = left.select(*(F.col("text").alias(c) if c == text_col else F.col("rest").getField(c).alias(c) for c in names))
    return found.unionByName(docs.where(F.col(id_col).isNull()))


def _find_groups(kept: DataFrame, blocks: int, path: str, width: int, percent: int, block_texts: int, block_shingles: int) -> DataFrame:
    """(id, n_shingles, component_id) of every row of text_blocks(); see join_similar()."""
    spark, texts = kept.sparkSession, kept.groupBy("block")

    def send(key, table):
        sets = [shingle_set(t, width) for t in table.column("text").cast(pa.binary()).to_pylist()]
        every = np.sort(np.concatenate([signatures(s, percent) for s in sets]))
        first = np.append(True, every[1:] != every[:-1])[: len(every)]
        several = np.append(~first[1:], False)[: len(every)]
        return ask(key[0].as_py(), every[first], several[first], blocks, np.uint32)

    def describe(key, left, right):
        known = [np.zeros(0, np.uint64)]
        for bucket, data in zip(right.column("sender").to_pylist(), right.column("data").to_pylist(), strict=True):
            known.append(np.frombuffer(data, np.uint32).astype(np.uint64) + np.uint64(bucket << 32))
        known, made = np.sort(np.concatenate(known)), []
        for text in left.column("text").cast(pa.binary()).to_pylist():
            shingles = shingle_set(text, width)
            mark = [np.sum(mix(shingles ^ np.uint64(k)), dtype=np.uint64).astype(np.int64) for k in (1, 2)]
            signed = signatures(shingles, percent)
            sent = (signed & np.uint64(0xFFFFFFFF)) + (by_bucket(signed, blocks).astype(np.uint64) << np.uint64(32))
            at = np.searchsorted(known, sent)
            shared = known[np.minimum(at, len(known) - 1)] == sent if len(known) else np.zeros(len(sent), bool)
            made.append((len(shingles), *mark, signed[shared].view(np.int64)))
        columns = zip(list(zip(*made, strict=True)) or [[]] * 4, (pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int64())), strict=True)
        return pa.table([left.column("id"), *(pa.array(c, kind) for c, kind in columns)], names=["id", "n_shingles", "mark", "mark2", "signatures"])

    # Most signatures occur in one text only; they leave before anything is joined.
    kind = dict(kept.dtypes)["id"]
    shared = texts.applyInArrow(send, PACKED).groupBy("receiver").applyInArrow(lambda table: find_shared(table, np.uint32), PACKED)
    described = texts.cogroup(shared.groupBy("receiver")).applyInArrow(
        describe, f"id {kind}, n_shingles bigint, mark bigint, mark2 bigint, signatures array<bigint>"
    )
    described.write.parquet(f"{path}/sets")
    sets = spark.read.parquet(f"{path}/sets")
    filled = sets.where("n_shingles > 0 and id is not null")
    # Equal sets need no comparison: their smallest id stands for all of them.
    same = filled.groupBy("mark", "mark2", "n_shingles").agg(F.min("id").alias("first"))
    filled.select("id", "mark", "mark2", "n_shingles").join(same, ["mark", "mark2", "n_shingles"]).select(
        "id", "first", "n_shingles"
    ).write.parquet(f"{path}/firsts")
    firsts = spark.read.parquet(f"{path}/firsts")

    signed = filled.select("id", F.explode("signatures").alias("signature"))
    common = signed.groupBy("signature").agg(F.count("*").alias("n")).where("n > 1").select("signature")
    signed.join(common, "signature").join(firsts.select("id", "first"), "id").select("signature", F.col("first").alias("id")).distinct().write.parquet(
        f"{path}/signed"
    )
    signed = spark.read.parquet(f"{path}/signed")
    hubs = signed.groupBy("signature").agg(F.min("id").alias("hub"), F.count("*").alias("n")).where("n > 1").select("signature", "hub")
    signed = signed.join(hubs, "signature")
    # Texts with one hub belong together, and so do hubs that have a hub in common. Groups
    # too large for a block are cut, if possible between hubs.
    homes = signed.groupBy("id").agg(F.min("hub").alias("home"))
    homes.join(firsts.where("id = first").groupBy("id").agg(F.max("n_shingles").alias("n")), "id").write.parquet(f"{path}/homes")
    homes = spark.read.parquet(f"{path}/homes")
    roots = connected_components(homes.select(F.col("id").alias("a"), F.col("home").alias("b")))
    homes = homes.join(roots, F.col("id") == F.col("node"), "left").withColumn("root", F.coalesce("component", "id"))
    load = F.ceil(F.greatest(F.count("*") / block_texts, F.sum("n") / block_shingles))
    homes = homes.join(homes.groupBy("home").agg(load.alias("home_cuts")), "home").join(homes.groupBy("root").agg(load.alias("cuts")), "root")
    unit = F.xxhash64("home", F.pmod(F.xxhash64("id"), "home_cuts"))
    homes.select("id", F.xxhash64("root", F.pmod(unit, "cuts")).alias("block")).write.parquet(f"{path}/blocks")
    placed = spark.read.parquet(f"{path}/blocks")

    # Two blocks are compared on the texts with a signature that occurs in both.
    signed = signed.select("signature", "id").join(placed, "id")
    met = signed.select("signature", "block").distinct()
    across = met.join(met.withColumnRenamed("block", "other"), "signature").where("block <> other")
    across = across.withColumn("pair", F.xxhash64(F.least("block", "other"), F.greatest("block", "other"))).drop("other")
    wanted = signed.join(across, ["signature", "block"]).select("pair", "id").distinct()
    wanted = wanted.unionByName(placed.select(F.xxhash64("block", "block").alias("pair"), "id"))
    wanted = wanted.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks)))

    def fetch(left, right):
        pairs: dict = {}
        for text_id, pair in zip(right.column("id").to_pylist(), right.column("pair").to_pylist(), strict=True):
            pairs.setdefault(text_id, []).append(pair)
        rows, chosen = [], []
        for row, text_id in enumerate(left.column("id").to_pylist()):
            here = pairs.get(text_id, ())
            rows += [row] * len(here)
            chosen += here
        found = left.select(["id", "text"]).take(pa.array(rows, pa.int64()))
        return found.add_column(0, "pair", pa.array(chosen, pa.int64()))

    # Texts take less room than their shingles, which don't compress.
    members = texts.cogroup(wanted.groupBy("block")).applyInArrow(fetch, f"pair bigint, id {kind}, text string")

    def compare(table: pa.Table) -> pa.Table:
        ids = table.column("id").to_numpy()
        order = np.argsort(ids, kind="stable")
        texts = table.column("text").cast(pa.binary())
        group = linked_groups([shingle_set(texts[int(i)].as_py(), width) for i in order], percent)
        return pa.table({"a": ids[order], "b": ids[order][group]})

    links = members.groupBy("pair").applyInArrow(compare, f"a {kind}, b {kind}")
    found = connected_components(links.where("a <> b"))
    groups = firsts.join(found, F.col("first") == F.col("node"), "left").select("id", F.coalesce("component", "first").alias("component"))
    groups = groups.groupBy("id").agg(F.min("component").alias("component"))
    return sets.join(groups, "id", "left").select("id", "n_shingles", F.coalesce("component", "id").alias("component_id"))
