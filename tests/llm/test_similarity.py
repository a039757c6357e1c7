"""Similarity join, byte dedup and line dedup against brute force on small, made-up texts."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest

from cabmeter.llm.byte_dedup import LENGTH, remove_repeated_bytes
from cabmeter.llm.components import connected_components
from cabmeter.llm.line_dedup import common_blocks, dedup_lines, line_runs, patience_diff
from cabmeter.llm.shingle_join import join_similar, linked_groups, signatures
from cabmeter.llm.text import distinct, mix

SCHEMA = "doc_id long, text string, n_shingles string, removed int, lines string"


def corpus(seed: int = 3) -> list[tuple]:
    """Random word texts with exact copies, edited copies, shared passages and odd rows."""
    rng = random.Random(seed)
    words = [f"w{i}" for i in range(300)] + ["été", "über", "日本"]
    texts = [" ".join(rng.choices(words, k=rng.choice([1, 2, 5, 12, 40, 150]))) for _ in range(60)]
    passage = " ".join(rng.choices(words, k=60))
    for _ in range(120):
        edited = rng.choice(texts[:60]).split(" ")
        for _ in range(rng.randint(0, 4)):
            edited[rng.randrange(len(edited))] = rng.choice(words)
        texts.append(" ".join(edited))
        if rng.random() < 0.3:
            texts[-1] += f"\n{passage}\n" + rng.choice(texts[:60])
    texts += [None, "", "   \n\n ", "a", "A", "x" * 3000, "y" * 49, "y" * 50, "y" * 51]
    rng.shuffle(texts)
    return [(i, t, "clash", 1, None) for i, t in enumerate(texts)]


def union_links(ids, linked):
    parent = {i: i for i in ids}

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for i in ids:
        for j in ids:
            if j < i and linked(i, j):
                a, b = root(i), root(j)
                parent[max(a, b)] = min(a, b)
    return {i: root(i) for i in ids}


@pytest.mark.parametrize(("width", "percent", "block_texts"), [(3, 90, 1000), (5, 80, 3)])
def test_join_matches_all_pairs(spark, width, percent, block_texts):
    rows = corpus()
    sets = {}
    for i, text, *_ in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m.group().lower(), text or ""))
        sets[i] = {tuple(words[j : j + width]) for j in range(max(1, len(words) - width + 1))} if words else set()
    components = union_links(sets, lambda i, j: 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]) > 0)
    found = join_similar(spark.createDataFrame(rows, SCHEMA), width, percent, block_texts=block_texts, block_bytes=4000).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == {i: (len(sets[i]), components[i]) for i in sets}
    assert len(found) == len(rows)


def test_similar_sets_share_a_signature():
    rng = np.random.default_rng(5)
    seen = 0
    for _ in range(3000):
        size, percent = int(rng.integers(1, 150)), int(rng.choice([80, 90]))
        a = distinct(mix(rng.integers(0, 1 << 60, size).astype(np.uint64)))
        kept = a[rng.random(size) > rng.random() * 0.2]
        b = distinct(np.concatenate([kept, mix(rng.integers(0, 1 << 60, int(rng.integers(0, size // 8 + 1))).astype(np.uint64))]))
        same = len(np.intersect1d(a, b))
        if same and 100 * same >= percent * (len(a) + len(b) - same):
            seen += 1
            assert len(np.intersect1d(signatures(a, percent), signatures(b, percent)))
    assert seen > 500


@pytest.mark.parametrize("percent", [80, 90])
def test_unrelated_sets_share_no_signature(percent):
    rng = np.random.default_rng(6)
    sets = [distinct(mix(rng.integers(0, 1 << 60, int(size)).astype(np.uint64))) for size in rng.integers(10, 400, 500)]
    every = np.concatenate([signatures(s, percent) for s in sets])
    assert len(distinct(every)) == len(every)


def test_groups_need_no_direct_link():
    chain = [np.arange(i, i + 20, dtype=np.uint64) for i in range(5)] + [np.arange(100, 120, dtype=np.uint64)]
    assert linked_groups(chain, 90).tolist() == [0, 0, 0, 0, 0, 5]


def test_components_of_a_long_chain(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, 101), (101, 100), (7, 7), (None, 3)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**{i: 0 for i in range(1, 41)}, 101: 100}


def test_byte_dedup_matches_every_string(spark):
    rows = corpus(9)
    first: dict[bytes, int] = {}
    for i, text, *_ in rows:
        data = (text or "").encode()
        for at in range(len(data) - LENGTH + 1):
            first.setdefault(data[at : at + LENGTH], i)
    expected = {}
    for i, text, *_ in rows:
        data = (text or "").encode()
        gone = {b for at in range(len(data) - LENGTH + 1) if first[data[at : at + LENGTH]] < i for b in range(at, at + LENGTH)}
        expected[i] = bytes(c for b, c in enumerate(data) if b not in gone), len(gone)
    found = remove_repeated_bytes(spark.createDataFrame(rows, SCHEMA), block_bytes=3000).collect()
    assert {r.doc_id: (bytes(r.kept), r.n_removed) for r in found} == expected
    assert all(r.n_removed == sum(e - s for s, e in zip(r.starts, r.ends, strict=True)) for r in found)


def test_byte_dedup_of_equal_and_null_ids(spark):
    text = "the same long text of more than fifty bytes, several times over"
    rows = [(1, text), (1, text), (None, text), (2, text)]
    found = remove_repeated_bytes(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.n_removed) for r in found) == [(0, 0), (1, 0), (1, 0), (2, len(text))]


def test_empty_tables(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert join_similar(empty).count() == remove_repeated_bytes(empty).count() == dedup_lines(empty).count() == 0


def test_patience_diff_aligns_in_order():
    assert patience_diff([1, 2, 3, 4, 5], [9, 2, 3, 8, 5]) == [(1, 1), (2, 2), (4, 4)]
    assert patience_diff([1, 1, 2], [1, 2, 2]) == [(0, 0), (2, 2)]
    assert patience_diff([], [1]) == []


def test_patience_diff_aligns_repeated_lines():
    assert patience_diff([7], [1, 7, 2, 7, 3]) == [(0, 1)]
    assert patience_diff([4, 7, 5, 7, 6], [1, 7, 2, 7, 3]) == [(1, 1), (3, 3)]


def test_line_dedup_keeps_the_earliest_copy(spark):
    a, b, c = (f"{x} is a line of more than six words" for x in "abc")
    rows = [(1, f"{a}\n{b}"), (2, f"new start here\n {a} \n{b}\nshort one"), (3, f"{b}\nshort one\n{a}"), (4, f"{c}\n{c}"), (5, None), (6, "")]
    found = {r.doc_id: (r.text, r.n_removed) for r in dedup_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found == {1: (rows[0][1], 0), 2: ("new start here\nshort one", 2), 3: ("short one", 2), 4: (f"{c}\n{c}", 0), 5: (None, 0), 6: ("", 0)}


def test_line_dedup_finds_long_lines_behind_short_ones(spark):
    long = " ".join(f"word{i}" for i in range(60))
    rows = [(1, f"short\n{long}"), (2, f"{long}\nshort")]
    found = {r.doc_id: r.text for r in dedup_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found == {1: rows[0][1], 2: "short"}


def test_line_dedup_finds_passages_of_short_lines(spark):
    verse = "\n".join(f"line {i}" for i in range(20))
    rows = [(1, f"{verse}\nthe end"), (2, f"a start\n{verse}\nanother end"), (3, "line 1\nline 2\nline 4\nline 5")]
    found = {r.doc_id: r.text for r in dedup_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found == {1: rows[0][1], 2: "a start\nanother end", 3: rows[2][1]}


def test_line_dedup_of_rows_with_equal_ids(spark):
    a, b, c = (f"{x} is a line of more than six words" for x in "abc")
    rows = [(1, a), (2, f"{a}\n{b}"), (2, f"{c}\n{a}"), (3, f"{b}\n{c}\nnew")]
    found = dedup_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.text) for r in found) == [(1, a), (2, b), (2, c), (3, "new")]


def _paired(later, earlier):
    """Which of the later lines, of six words each, are paired with an earlier one."""
    sides = [line_runs("\n".join(f"{line} b c d e f" for line in lines).encode(), 6)[:3] for lines in (later, earlier)]
    return common_blocks(*sides)


def test_every_earlier_line_is_paired_once():
    rng = np.random.default_rng(7)
    for _ in range(500):
        later, earlier = (rng.integers(0, 6, rng.integers(1, 12)).tolist() for _ in range(2))
        removed = _paired(later, earlier)
        assert Counter(later[i] for i in removed) == Counter(later) & Counter(earlier)


def test_order_decides_which_repeated_line_goes():
    assert _paired(["x", "p", "y", "p"], ["y", "p"]) == [2, 3]
    assert _paired(["p", "y", "x", "p"], ["p", "y"]) == [0, 1]


def test_lines_in_reversed_order_are_paired():
    lines = list(range(3000))
    assert _paired(lines[::-1], lines) == lines
