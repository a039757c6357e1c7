"""License rules, whitening and fill-in-the-middle examples: against plain Python and exact round trips."""

from __future__ import annotations

import hashlib
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cabmeter.llm import jobs
from cabmeter.llm.eigen import count_below, leading_eigen
from cabmeter.llm.fill_in_middle import fill_in_middle, rearrange, restore, restore_texts, token_offset
from cabmeter.llm.license_scan import PHRASES, LicenseScanner, Rule, scan_licenses, standard_rules, without_contained
from cabmeter.llm.whitening import fit_whitening, identity_error, whiten

ODD = [None, "", " \n", "<P> a", "é🙂 ab12", "a" * 70_000 + " b", "cc by CC-BY, cc\nby", "all rights reserved All Rights Reserved", "x <S", "日本 cc by"]


def table(spark, columns: str, rows: list) -> object:
    return spark.createDataFrame(rows, columns)


def plain_example(doc_id, text):
    """The rearranged text by slicing a list of tokens."""
    text = text or ""
    tokens = re.findall(r"[A-Za-z]+|[^A-Za-z]", text)
    digest = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    one, other, chosen, order = (int(digest[i : i + 8], 16) for i in range(0, 32, 8))
    if not text or re.search("<[PSM]>", text) or chosen % 100 >= 90:
        return len(tokens), "plain", None, None, text
    first, second = sorted((one % (len(tokens) + 1), other % (len(tokens) + 1)))
    prefix, middle, suffix = ("".join(t) for t in (tokens[:first], tokens[first:second], tokens[second:]))
    if order % 100 < 20:
        return len(tokens), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(tokens), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_examples_equal_slicing_and_can_be_restored(spark, sf0001):
    rows = [(i, t, "clash") for i, t in enumerate(ODD * 6)] + [(None, "no id", None), (3, "twice", None), (3, "twice", None)]
    docs = table(spark, "doc_id long, text string, output string", rows)
    found = [tuple(r)[1:] for r in fill_in_middle(docs).collect()]
    assert sorted(map(repr, found)) == sorted(repr(plain_example(i, t)) for i, t, _ in rows)
    assert {f[1] for f in found} == {"plain", "psm", "spm"}
    assert sorted(r.text for r in restore_texts(fill_in_middle(docs)).collect()) == sorted(t or "" for _, t, _ in rows)
    assert fill_in_middle(docs.limit(0)).count() == 0
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{sf0001}/documents.parquet").collect()}
    for row in jobs.make_infilling_examples(spark, sf0001).collect():
        assert row.restored_sha256 == hashlib.sha256(texts[row.doc_id].encode()).hexdigest()
        assert row.output_sha256 == hashlib.sha256(plain_example(row.doc_id, texts[row.doc_id])[-1].encode()).hexdigest()


@settings(max_examples=200, deadline=None)
@given(st.text("ab<PSM> é🙂", max_size=30), st.integers(0, 30), st.integers(0, 30), st.sampled_from(["psm", "spm"]))
def test_rotation_is_undone_exactly(text, one, other, form):
    data = re.sub("<[PSM]>", "", text).encode()
    data = b"" if re.search(b"<[PSM]>", data) else data
    first, second = sorted((token_offset(data, one), token_offset(data, other)))
    assert restore(bytes(rearrange(data, first, second, form)), form) == data


def test_phrases_and_words_equal_plain_python(spark):
    docs = table(spark, "doc_id long, text string, labels string", [(i, t, "clash") for i, t in enumerate(ODD)] + [(None, "cc by", None)] * 2)
    found = {r.doc_id: r for r in scan_licenses(docs).collect()}
    for doc_id, text in enumerate(ODD):
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
        places = {label: [i for i in range(len(words)) if words[i : i + len(p.split())] == p.split()] for p, label in PHRASES.items()}
        row = found[doc_id]
        assert row.n_words == len(words) and row.phrase_words == sorted(sum(places.values(), []))
        assert row.phrase_labels == sorted(label for label, at in places.items() if at)
        assert set(row.phrase_labels) <= set(row.labels) and 0 <= row.score <= 1
    assert found[None].labels == ["cc-by"] and scan_licenses(docs.limit(0)).count() == 0


@pytest.mark.parametrize(
    "text, labels",
    [
        ("Licensed under the Apache License,\n * Version 2.0 (the License)", ["apache-2.0"]),
        ("This work is licensed under the GNU General Public License, version 3.", ["gpl", "gpl-3.0"]),
        ("SPDX-License-Identifier: MIT", ["mit"]),
        ("https://creativecommons.org/licenses/by-nc-sa/4.0/", ["cc-by-nc-sa"]),
        ("Permission is hereby granted, free of charge, to any person obtaining a copy", ["mit"]),
        ("Er kam mit dem Zug und hatte keine Lizenz", []),
        ("the apache helicopter flew under the bridge without a license", []),
        ("Copyright (c) 2021 A. Nyone. All rights reserved.", ["copyright", "reserved"]),
    ],
)
def test_standard_rules_on_typical_lines(text, labels):
    assert LicenseScanner(standard_rules()).scan(text.encode())[3] == labels


def test_stronger_rules_hide_what_they_contain():
    weak, strong = Rule("any", "mit licen[cs]e", ("mit",), 3, 0.5), Rule("mit", "under the mit license", ("under", "mit"), 1, 0.9)
    assert LicenseScanner([weak, strong]).scan(b"under the MIT license")[3:] == (["mit"], 0.9)
    assert LicenseScanner([weak, strong]).scan(b"under the MIT license, MIT licence")[3] == ["any", "mit"]
    random = np.random.default_rng(3)
    for _ in range(300):
        start = random.integers(0, 12, 8)
        found = np.column_stack([start, start + random.integers(1, 8, 8), random.integers(0, 3, 8)])

        def hidden(i):
            s, e, level = found[i]
            others = [(j, *found[j]) for j in range(8) if j != i]
            return any(a <= s and e <= b and (lv, (a, b) == (s, e) and j) < (level, i) if (a, b) == (s, e) else a <= s and e <= b and lv <= level for j, a, b, lv in others)

        assert without_contained(found).tolist() == [not hidden(i) for i in range(8)]


@pytest.mark.parametrize("matrix", [np.eye(7), np.zeros((3, 3)), np.ones((9, 9)), np.diag([4.0] * 4 + [1e-3] * 8), np.diag([1.0, -5.0])])
def test_leading_eigen_of_repeated_values(matrix):
    values, vectors = leading_eigen(matrix, 8)
    assert np.allclose(values, np.linalg.eigvalsh(matrix)[::-1][:8], atol=1e-13)
    assert np.allclose(matrix @ vectors, vectors * values, atol=1e-13) and np.allclose(vectors.T @ vectors, np.eye(len(values)), atol=1e-13)


def test_leading_eigen_of_random_matrices():
    random = np.random.default_rng(5)
    for size in (1, 2, 5, 40, 90):
        matrix = np.cov(random.standard_normal((size, size + 3)) * random.uniform(0.01, 9, (size, 1))).reshape(size, size)
        values, vectors = leading_eigen(matrix, 8)
        assert np.allclose(values, np.linalg.eigvalsh(matrix)[::-1][:8], rtol=1e-12)
        assert np.abs(matrix @ vectors - vectors * values).max() < 1e-13 * values[0]
    assert count_below(np.array([1.0, 2.0, 3.0]), np.zeros(2), np.array([0.5, 2.5, 9.0])).tolist() == [0, 2, 3]


def test_whitening_equals_a_dense_solution(spark):
    random = np.random.default_rng(7)
    data = random.standard_normal((300, 12)) @ random.standard_normal((12, 12)) + 50
    bad = [None, [], [1.0], [None] * 12, [float("nan")] * 12, [float("inf")] + [0.0] * 11]
    rows = [(i, v.tolist(), "x") for i, v in enumerate(data)] + [(None, v, None) for v in bad] + [(0, data[0].tolist(), "x")] * 2
    vectors = table(spark, "vec_id long, embedding array<double>, n string", rows).repartition(5)
    model = fit_whitening(vectors, components=5)
    every = np.vstack([data, data[:1], data[:1]])
    covariance = np.cov(every.T, bias=True)
    assert model.n == 302 and np.allclose(model.sums, every.sum(axis=0))
    assert np.allclose(model.values, np.linalg.eigvalsh(covariance)[::-1][:5]) and np.isclose(model.variance, np.trace(covariance))
    white = whiten(vectors, model)
    found = white.collect()
    assert len(found) == 302 and found[0].n == "x" and identity_error(white, model) < 1e-9
    for row in found:
        assert np.allclose(row.whitened, (data[row.vec_id] - every.mean(axis=0)) @ model.vectors / np.sqrt(model.values))


def test_whitening_without_variance_or_rows(spark):
    same = table(spark, "vec_id long, embedding array<float>", [(1, [1.0, 2.0]), (2, [1.0, 2.0])])
    model = fit_whitening(same)
    assert len(model.values) == 0 and identity_error(whiten(same, model), model) == 0.0
    assert [r.whitened for r in whiten(same, model).collect()] == [[], []]
    assert fit_whitening(same.limit(0)) is None


def test_whitened_table_has_exact_deviations(spark, sf0001, tmp_path):
    vectors = {r.vec_id: r.embedding for r in spark.read.parquet(f"{sf0001}/embeddings.parquet").collect()}
    x = {i: [int(np.floor(float(c) * 1024)) + 100000 for c in v] for i, v in vectors.items()}
    n, sums = len(x), [sum(column) for column in zip(*x.values())]
    rows = jobs.whiten_embeddings(spark, sf0001).collect()
    assert len(rows) == 8 * n and {r.component for r in rows} == set(range(1, 9)) and rows[0].identity_error < 1e-9
    assert all(r.n == n and r.deviation == sum((n * c - s) ** 2 for c, s in zip(x[r.vec_id], sums)) for r in rows)
    spark.createDataFrame([], "vec_id long, embedding array<float>").write.parquet(f"{tmp_path}/embeddings.parquet")
    assert jobs.whiten_embeddings(spark, str(tmp_path)).count() == 0
