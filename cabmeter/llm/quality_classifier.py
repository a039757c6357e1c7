"""Quality classifier learned from trusted good texts and unlabelled web text.

Labelled bad texts are scarce and one-sided, so none are used to fit. With the
share p of good texts in the corpus (the class prior), the risk of a scorer g is

    p * E_good[loss(g)] + max(0, E_all[loss(-g)] - p * E_good[loss(-g)])

where the second part estimates the loss on the unseen bad texts and must not be
negative. Every text of the corpus counts in E_all; each step of the fit is one
pass over a small table of features.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabmeter.llm.quality_rules import measured
from cabmeter.session import scratch_path


def features() -> list[Column]:
    """Scale-free measures of a text from the counts of text_stats, each about 0 to 1."""
    col, one = F.col, F.lit(1)
    words, chars = F.greatest(col("n_words"), one), F.greatest(col("word_chars"), one)
    length = chars / words
    return [
        F.lit(1.0),
        F.least(col("n_symbols") / words, F.lit(1.0)),
        F.least(5 * col("n_symbols") / words, F.lit(1.0)),
        col("n_repeat_words") / words,
        col("n_dup_lines") / F.greatest(col("n_lines"), one),
        col("n_upper") / F.greatest(col("n_letters"), one),
        F.least(col("n_marks") / words, F.lit(1.0)),
        col("n_digits") / chars,
        col("n_letters") / chars,
        F.least(F.greatest(length - 6, F.lit(0.0)) / 4, F.lit(1.0)),
        F.least(F.greatest(4 - length, F.lit(0.0)) / 2, F.lit(1.0)),
        F.least(2 * col("n_doubled_words") / words, F.lit(1.0)),
        F.log1p(col("n_words")) / 10,
        (col("n_words") < 20).cast("double"),
    ]


def _sums(rows: DataFrame, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Totals over all rows, and over trusted rows, of: count, loss(-g), x, s x and s (1 - s) x x'.

    g is the row's score, s its logistic function. Each task adds up its rows; the
    driver gets one number per cell.
    """
    d = len(weights)

    def part(batches):
        total = np.zeros((2, 2 + 2 * d + d * d))
        for batch in batches:
            x = batch.column(0).flatten().to_numpy(zero_copy_only=False).reshape(-1, d)
            good = batch.column(1).to_numpy(zero_copy_only=False)
            g = x @ weights
            s = 1 / (1 + np.exp(-np.clip(g, -500, 500)))
            cells = [np.ones((len(x), 1)), np.logaddexp(0, g)[:, None], x, s[:, None] * x]
            for i, chosen in enumerate((slice(None), good)):
                xs, ss = x[chosen], s[chosen]
                total[i] += np.concatenate([*(c[chosen].sum(axis=0) for c in cells), ((ss * (1 - ss))[:, None] * xs).T.dot(xs).ravel()])
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], names=["cell", "value"])

    added = rows.select("features", "trusted").mapInArrow(part, "cell bigint, value double").groupBy("cell").agg(F.sum("value")).collect()
    total = np.zeros(2 * (2 + 2 * d + d * d))
    for cell, value in added:
        total[cell] = value
    return tuple(total.reshape(2, -1))


def fit(rows: DataFrame, prior: float, ridge: float = 1e-3, rounds: int = 40) -> np.ndarray:
    """Weights that minimise the non-negative risk over ``rows`` (features, trusted).

    While the estimated loss on bad texts is not negative the risk is convex, and
    Newton steps find its least value; a step that makes that estimate negative or
    the risk larger is halved. With no trusted rows all weights stay 0.
    """
    d = len(features())
    weights, step, risk = np.zeros(d), np.zeros(d), np.inf
    for _ in range(rounds):
        every, good = _sums(rows, weights + step)
        if not good[0]:
            break
        loss, mean_x = every[1] / every[0], good[2 : 2 + d] / good[0]
        bad_loss = loss - prior * good[1] / good[0]
        now = loss - prior * (weights + step) @ mean_x + ridge / 2 * np.sum((weights + step) ** 2)
        if bad_loss < 0 or now > risk + 1e-12:
            step = step / 2
            if np.abs(step).max() < 1e-4:
                break
            continue
        weights, gain, risk = weights + step, risk - now, now
        slope = every[2 + d : 2 + 2 * d] / every[0] - prior * mean_x + ridge * weights
        bend = every[2 + 2 * d :].reshape(d, d) / every[0] + ridge * np.eye(d)
        step = -np.linalg.solve(bend, slope)
        if gain < 1e-6 or np.abs(step).max() < 1e-4:
            break
    return weights


def score_quality(
    docs: DataFrame, labels: DataFrame, threshold: float = 0.3, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality"
) -> DataFrame:
    """Probability that each text is of good quality, learned from ``labels`` (``id_col``, ``label_col`` 0 or 1).

    Labels are learned only from rows whose crc32 of the id as text leaves a
    remainder on division by 5; the others are held out for testing. The class
    prior is the share of 1 among the labels learned from; an id with different
    labels, or a null one, is not trusted. Returns ``id_col``, held_out, score and
    predicted (1 from ``threshold`` on) for every row; null and empty texts are
    scored as texts without words, and with no labels every score is 0.5. Other
    columns are not read.
    """
    spark, path = docs.sparkSession, scratch_path(docs.sparkSession, "quality-features")
    out = F.crc32(F.col("_id").cast("string").cast("binary")) % 5 == 0
    known = labels.select(F.col(id_col).alias("_id"), F.col(label_col).alias("_label")).where(F.col("_label").isNotNull() & ~out)
    known = known.groupBy("_id").agg(F.min("_label").alias("_low"), F.max("_label").alias("_high"))
    stats = measured(docs, id_col, text_col).withColumnRenamed(id_col, "_id")
    rows = stats.select("_id", F.array(*features()).alias("features")).join(known.where("_low = 1"), "_id", "left")
    rows.select("_id", "features", F.col("_low").isNotNull().alias("trusted")).write.parquet(path)
    rows = spark.read.parquet(path)
    good, count = known.where("_low = _high").agg(F.coalesce(F.sum("_low"), F.lit(0)), F.count("*")).first()
    weights = fit(rows, (good + 1) / (count + 2))
    score = sum((F.element_at("features", i + 1) * float(w) for i, w in enumerate(weights)), F.lit(0.0))
    scored = rows.select(F.col("_id").alias(id_col), F.coalesce(out, F.lit(False)).alias("held_out"), (1 / (1 + F.exp(-score))).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
