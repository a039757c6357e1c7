"""Training-corpus pipeline: from raw documents to a clean, weighted mix.

Each stage takes (spark, docs, data_dir), where docs has the columns of the documents
table and data_dir holds the side tables (labels, benchmark). It works on all that the
stage before has kept. run() writes every stage's result under the shared checkpoint
folder and reads it again, so a lost executor costs one stage at most.

A document is not dropped for lack of an id; only the mix, which takes a share of all, may
leave it out. The quality classifier and decontamination drop by id, so rows with equal ids
go together there; near copies and the mix tell them apart by their texts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabmeter.llm.decontaminate import contaminated, find_benchmark_passages
from cabmeter.llm.line_dedup import dedup_lines
from cabmeter.llm.mixing import mix_sources
from cabmeter.llm.quality_classifier import score_quality
from cabmeter.llm.shingle_join import drop_similar
from cabmeter.session import scratch_path
from cabmeter.sources.tables import read_table


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents that the quality classifier rejects."""
    scores = score_quality(docs, read_table(spark, data_dir, "labels"))
    return docs.join(scores.where("predicted = 0").select("doc_id"), "doc_id", "left_anti").select(*docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Deletes lines that an earlier document has; documents that lose all their lines go.

    Null, empty and wordless texts have no lines to lose and stay.
    """
    rest = [c for c in docs.columns if c not in ("doc_id", "text")]
    packed = docs.select("doc_id", "text", F.struct(F.lit(0).alias("_"), *rest).alias("_rest"))
    left = dedup_lines(packed, also=("_rest",)).where("n_removed = 0 or n_removed < n_lines")
    values = {c: F.col("_rest").getField(c) for c in rest}
    if "n_chars" in rest:
        values["n_chars"] = F.when(F.col("n_removed") > 0, F.length("text")).otherwise(values["n_chars"]).cast(docs.schema["n_chars"].dataType)
    return left.select(*(values[c].alias(c) if c in values else c for c in docs.columns))


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps one document, that with the smallest id, of each group linked by 80 per cent of their five-word shingles."""
    return drop_similar(docs, width=5, percent=80)


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents of which at least a twentieth of the words repeats benchmark passages."""
    found = find_benchmark_passages(docs, read_table(spark, data_dir, "benchmark")).where(contaminated())
    return docs.join(found.select("doc_id"), "doc_id", "left_anti").select(*docs.columns)


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents that the mix takes, each with the number of its copies and its words in them.

    Adds size, target, copies and taken, in place of columns with these names. Equal rows
    become one with the copies of all; rows without an id are mixed like others.
    """
    added = ("size", "target", "copies", "taken")
    rows = docs.withColumn("_row", F.xxhash64(*docs.columns)).drop(*added)
    mixed = mix_sources(rows, id_col="_row").groupBy("_row").agg(
        F.first("size").alias("size"), F.first("target").alias("target"), F.sum("copies").alias("copies"), F.sum("taken").alias("taken")
    )
    return rows.dropDuplicates(["_row"]).join(mixed.where("copies > 0"), "_row").drop("_row")


STAGES = [
    ("quality classifier", keep_good),
    ("line dedup", drop_repeated_lines),
    ("near copies", drop_near_copies),
    ("benchmark decontamination", drop_contaminated),
    ("source mix", mix),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applies all stages to the documents table and returns the mix."""
    docs, path = read_table(spark, data_dir, "documents"), scratch_path(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES, 1):
        stage(spark, docs, data_dir).write.parquet(f"{path}/{number}")
        docs = spark.read.parquet(f"{path}/{number}")
    return docs
