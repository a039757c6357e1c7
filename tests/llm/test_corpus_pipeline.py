"""Stages of the training-corpus pipeline on small, made-up texts."""

from __future__ import annotations

import pytest

import corpus_pipeline
from cabmeter.llm.shingle_join import drop_similar
from corpus_pipeline import STAGES, drop_contaminated, drop_near_copies, drop_repeated_lines, keep_good, mix

A, B, C = (" ".join(f"{x}{i}" for i in range(40)) for x in "abc")
COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, size string, n_removed string"


def table(spark, *rows):
    return spark.createDataFrame([(i, t, "en", s, len(t or ""), "own size", "own count") for i, t, s in rows], COLUMNS)


@pytest.fixture(scope="module")
def side_tables(spark, tmp_path_factory):
    """A benchmark of one passage, and labels for the documents 0 to 39, good if even."""
    path = str(tmp_path_factory.mktemp("side"))
    spark.createDataFrame([("q1", " ".join(C.split()[:20]))], "item_id string, text string").write.parquet(f"{path}/benchmark.parquet")
    labels = [(i, 1 - i % 2, 0) for i in range(40)]
    spark.createDataFrame(labels, "doc_id long, quality long, toxic long").write.parquet(f"{path}/labels.parquet")
    return path


def test_rows_with_equal_ids_are_judged_by_their_texts(spark):
    docs = table(spark, (1, A, "s"), (2, f"{A} more", "s"), (2, B, "s"), (2, B, "s"), (3, C, "s"), (3, f"{B} more", "s"), (4, "", "s"), (5, None, "s"), (None, A, "s"))
    kept = drop_near_copies(spark, docs, "")
    assert kept.columns == docs.columns
    found = sorted(map(tuple, kept.collect()), key=repr)
    assert found == sorted(map(tuple, table(spark, (1, A, "s"), (2, B, "s"), (3, C, "s"), (4, "", "s"), (5, None, "s"), (None, A, "s")).collect()), key=repr)


def test_near_copies_with_fewer_buckets_than_blocks(spark):
    rows = [(i, f"{A} x{i // 2}" if i < 40 else f"{B} {i} {i + 1} {C if i % 2 else ''}", "s") for i in range(60)]
    spark.conf.set("spark.sql.sources.bucketing.maxBuckets", "3")
    try:
        few = {r.doc_id for r in drop_similar(table(spark, *rows), block_bytes=500).collect()}
    finally:
        spark.conf.unset("spark.sql.sources.bucketing.maxBuckets")
    assert few == {r.doc_id for r in drop_near_copies(spark, table(spark, *rows), "").collect()} == {0, 40, 41}


def test_repeated_lines_keep_all_columns(spark):
    docs = table(spark, (1, f"{A}\n{B}", "s"), (2, f"{C}\n{A}", "s"), (3, B, "s"), (4, None, "s"), (5, "", None), (None, A, "s"))
    left = drop_repeated_lines(spark, docs, "")
    assert left.columns == docs.columns
    found = {r.doc_id: r for r in left.collect()}
    assert {i: r.text for i, r in found.items()} == {1: f"{A}\n{B}", 2: C, 4: None, 5: "", None: A}
    assert found[2].n_chars == len(C) and found[2].n_removed == "own count"


def test_contaminated_documents_go(spark, side_tables):
    docs = table(spark, (1, A, "s"), (2, f"{A} {C}", "s"), (3, None, "s"), (4, "", "s"), (None, C, "s"))
    kept = drop_contaminated(spark, docs, side_tables)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {1, 3, 4, None}


def test_the_mix_counts_equal_rows_together(spark):
    docs = table(spark, (1, A, "s"), (1, A, "s"), (1, B, "s"), (None, C, "s"), (2, None, "s"), (3, A, None))
    mixed = mix(spark, docs, "").collect()
    assert len({(r.doc_id, r.text, r.source) for r in mixed}) == len(mixed)
    assert all(r.taken == r.copies * r["size"] and r.n_removed == "own count" for r in mixed)
    assert abs(sum(r.taken for r in mixed) - 1.5 * 200) <= 80
    whole = mix(spark, docs.where("source = 's'").limit(1), "").collect()
    assert len(whole) == 1


def test_all_stages_accept_empty_tables_and_run_chains_them(spark, side_tables):
    for _, stage in STAGES:
        assert stage(spark, table(spark, (1, A, "s")).limit(0), side_tables).count() == 0
    good = [f"The {w} river ran past the old mill, and people of the town {v} there every summer evening. They spoke of weather, work and {w}." for w in ("wide", "calm", "cold", "deep") for v in ("sat", "sang", "met", "ate", "swam")]
    bad = [f"$$$ BUY {w} NOW!!! >>> {v} <<< CLICK CLICK CLICK %%% ###" * 3 for w in ("PILLS", "GOLD", "CARS", "WINS") for v in ("1", "22", "333", "4444", "55555")]
    rows = [(i, bad[i // 2] if i % 2 else good[i // 2], "s") for i in range(40)]
    docs = table(spark, *rows, (None, bad[0], "s"))
    kept = keep_good(spark, docs, side_tables)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {None, *range(0, 40, 2)}
    docs.write.parquet(f"{side_tables}/documents.parquet")
    mixed = corpus_pipeline.run(spark, side_tables).collect()
    assert mixed and {r.text for r in mixed} <= {r[1] for r in rows}
