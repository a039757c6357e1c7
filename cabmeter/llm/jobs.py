"""Corpus jobs over the tables of one folder: documents, labels, benchmark, pages and embeddings.

Each takes (spark, data_dir) and applies one operator of this package to the whole
table with its usual parameters. Digest columns stand for long results, so that two
runs can be compared cheaply.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabmeter.llm import (
    byte_dedup, decontaminate, fill_in_middle, license_scan, line_dedup, mixing, quality_classifier, quality_rules, secret_scan, shingle_join, token_counts,
    url_filter, whitening,
)
from cabmeter.session import scratch_path
from cabmeter.sources.tables import read_table


def link_near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose three-word shingles agree to 90 per cent or more."""
    return shingle_join.join_similar(read_table(spark, data_dir, "documents"), width=3, percent=90)


def find_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Places of credentials and random-looking strings in every document."""
    found = secret_scan.scan_secrets(read_table(spark, data_dir, "documents"))
    return found.select("doc_id", "n_assign", "n_access", "n_hex", F.sha2("base_spans", 256).alias("base_sha256"), "spans", "n_entropy")


def mark_contaminated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents of which at least a twentieth of the words repeats benchmark passages."""
    found = decontaminate.find_benchmark_passages(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        decontaminate.contaminated().alias("contaminated"),
    )


def mix_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a weighted mix of the sources takes."""
    mixed = mixing.mix_sources(read_table(spark, data_dir, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "source", "copies")


def score_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, learned from trusted good ones."""
    return quality_classifier.score_quality(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))


def judge_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality verdict on every document from weighted rules."""
    judged = quality_rules.judge_quality(read_table(spark, data_dir, "documents"))
    counts = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return judged.select("doc_id", *counts, "base_failed", "kept", "good_probability")


def judge_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdict on every page's URL from host rules and character models."""
    return url_filter.judge_urls(read_table(spark, data_dir, "pages"))


def count_document_tokens(spark: SparkSession, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Tokens of every document. ``tokenizer`` is a vocabulary file, by default one in $TOKENIZER_DIR."""
    with open(tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return token_counts.count_tokens(read_table(spark, data_dir, "documents"), file.read())


def remove_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without the 50-byte strings that earlier ones have."""
    left = byte_dedup.remove_repeated_bytes(read_table(spark, data_dir, "documents"))
    return left.select("doc_id", "n_bytes", "n_removed", F.size("starts").cast("bigint").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def remove_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the blocks of lines that it shares with earlier ones."""
    return line_dedup.dedup_lines(read_table(spark, data_dir, "documents"))


def find_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licenses that every document names or quotes, and where it has the phrases always reported."""
    found = license_scan.scan_licenses(read_table(spark, data_dir, "documents"))
    return found.select(
        "doc_id",
        "n_words",
        F.size("phrase_words").cast("bigint").alias("n_base"),
        F.array_min("phrase_words").alias("first_word"),
        F.array_max("phrase_words").alias("last_word"),
        F.array_join("phrase_labels", ",").alias("base_labels"),
        F.array_join("labels", ",").alias("labels"),
        "score",
    )


def whiten_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The leading components of every complete embedding, uncorrelated and of unit variance.

    Entries count as whole numbers of 1/1024, moved by 100000, so that each vector's
    distance from the mean (deviation) is exact; it is null beyond the range of bigint.
    The rounded vectors are written once for the passes over them.
    """
    rows = read_table(spark, data_dir, "embeddings").where(F.forall("embedding", lambda c: c.isNotNull() & (F.abs(c) < float("inf"))))
    path = scratch_path(spark, "whitening")
    rows.select("vec_id", F.transform("embedding", lambda c: F.floor(c.cast("double") * 1024) + 100000).alias("x")).write.parquet(path)
    vectors = spark.read.parquet(path)
    model = whitening.fit_whitening(vectors, "x")
    if model is None:
        nothing = "vec_id, 0 as component, 0L as n, 0L as deviation, 0D as whitened, 0D as explained, 0D as identity_error".split(", ")
        return vectors.where("false").selectExpr(*nothing)
    white = whitening.whiten(vectors, model, "x")
    error = whitening.identity_error(white, model)
    sums = F.array(*(F.lit(int(s)) for s in model.sums))
    gaps = F.zip_with("x", sums, lambda x, s: F.try_subtract(F.try_multiply(F.lit(model.n), x), s))
    deviation = F.aggregate(gaps, F.lit(0).cast("bigint"), lambda total, gap: F.try_add(total, F.try_multiply(gap, gap)))
    shares = F.array(*(F.lit(float(v / model.variance)) for v in model.values))
    return white.select("vec_id", deviation.alias("deviation"), F.posexplode(F.arrays_zip("whitened", shares.alias("explained"))).alias("at", "part")).select(
        "vec_id",
        (F.col("at") + 1).alias("component"),
        F.lit(model.n).cast("bigint").alias("n"),
        "deviation",
        "part.whitened",
        "part.explained",
        F.lit(error).alias("identity_error"),
    )


def make_infilling_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill-in-the-middle form of every document, and proof that its text can be restored."""
    made = fill_in_middle.fill_in_middle(read_table(spark, data_dir, "documents"))
    back = fill_in_middle.restore_texts(made.withColumn("output_sha256", F.sha2("output", 256)))
    return back.select(
        "doc_id", F.col("n_tokens").alias("n"), "form", "prefix_chars", "middle_chars", "output_sha256", F.sha2("text", 256).alias("restored_sha256")
    )
