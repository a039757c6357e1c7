"""Weakly supervised quality filter: rules vote or abstain, and their agreement says how far to trust each.

No rule has to hold for every good text. Each gives a vote for good (1), bad (-1) or
none (0). Expectation-maximisation over the counts of vote patterns estimates how
often each rule votes which way on good and on bad texts; Bayes' rule then turns a
text's votes into the probability that it is good.
"""

from __future__ import annotations

import itertools

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabmeter.llm.text import map_texts
from cabmeter.llm.text_stats import STATS, text_stats
from cabmeter.session import scratch_path

#: Rule: (measure, over, votes good up to this share, votes bad from this share).
SHARE_RULES = {
    "symbols": ("n_symbols", "n_words", 0.02, 0.15),
    "repeated_phrases": ("n_repeat_words", "n_words", 0.30, 0.40),
    "repeated_lines": ("n_dup_lines", "n_lines", 0.40, 0.50),
    "capitals": ("n_upper", "n_letters", 0.10, 0.35),
    "exclamations": ("n_marks", "n_words", 0.05, 0.30),
    "doubled_words": ("n_doubled_words", "n_words", 0.05, 0.20),
    "digits": ("n_digits", "word_chars", 0.10, 0.40),
}
MIN_WORDS = 50
#: No rule may blame more than this share of the good texts; kinds of bad text that only
#: one rule can see would else pass for good ones.
MAX_BLAME = 0.01


def measured(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col`` and the counts of STATS for every row of ``docs``."""
    rows = docs.select(F.col(id_col), F.col(text_col).alias("_text"))
    fields = [(name, pa.int64()) for name in STATS]
    return map_texts(rows, "_text", fields, lambda: lambda texts: list(zip(*map(text_stats, texts), strict=True)) or [[]] * len(STATS))


def votes() -> dict[str, Column]:
    """One vote column per rule over the counts of STATS; too little text to judge means no vote."""
    made = {}
    for name, (measure, over, good, bad) in SHARE_RULES.items():
        share = F.col(measure) / F.greatest(F.col(over), F.lit(1))
        made[name] = F.when(share >= bad, -1).when((share <= good) & (F.col("n_words") >= 10), 1).otherwise(0)
    length = F.col("word_chars") / F.greatest(F.col("n_words"), F.lit(1))
    made["word_length"] = F.when((length < 2.5) | (length > 12), -1).when(length.between(3.5, 8), 1).otherwise(0)
    return made


def fit_votes(patterns: np.ndarray, counts: np.ndarray, rounds: int = 200) -> tuple[float, np.ndarray]:
    """Expectation-maximisation over vote patterns (-1, 0, 1) and how many texts have each.

    Returns the log odds of a good text before any vote, and for each rule and vote
    the log ratio of its probability on good and on bad texts. It starts from rules
    that rarely blame a good text and see few of the bad ones, keeps their blame of
    good texts below MAX_BLAME, and adds a few counts so that no probability is 0.
    """
    width = patterns.shape[1]
    onehot = patterns[:, :, None] == np.array([-1, 0, 1])  # pattern, rule, vote
    start = np.array([[0.25, 0.10, 0.65], [MAX_BLAME, 0.19, 0.80]])  # bad texts, good texts
    chance = np.repeat(start[:, None, :], width, axis=1)
    prior = np.array([0.2, 0.8])
    for _ in range(rounds):
        log = np.log(prior) + np.einsum("prv,crv->pc", onehot, np.log(chance))
        share = np.exp(log - log.max(axis=1, keepdims=True))
        share *= (counts / share.sum(axis=1))[:, None]
        new = np.einsum("pc,prv->crv", share, onehot) + 10 * start[:, None, :]
        new /= new.sum(axis=2, keepdims=True)
        blame = np.minimum(new[1, :, 0], MAX_BLAME)
        new[1, :, 1:] *= ((1 - blame) / (1 - new[1, :, 0]))[:, None]
        new[1, :, 0] = blame
        prior = (share.sum(axis=0) + 10 * np.array([0.2, 0.8])) / (counts.sum() + 10)
        done = np.abs(new - chance).max() < 1e-7
        chance = new
        if done:
            break
    return float(np.log(prior[1] / prior[0])), np.log(chance[1] / chance[0])


def judge_quality(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_words: int = MIN_WORDS, keep_from: float = 0.5) -> DataFrame:
    """Quality verdict for every row from the agreement of all rules over all texts.

    Returns ``id_col``, the counts of STATS, one vote column per rule (vote_<name>),
    base_failed (fewer than ``min_words`` words, or more than half of them in
    repeated phrases), good_probability, and kept (not base_failed and a probability
    of ``keep_from`` at least). Null and empty texts fail; repeated rows are judged
    alike; other columns are not read. The rules' accuracies are
    estimated on all texts that do not fail outright. The counts of vote patterns that reach the
    driver are bounded by 3 to the number of rules, however many texts there are.
    """
    spark, path = docs.sparkSession, scratch_path(docs.sparkSession, "quality-votes")
    rules = votes()
    measured(docs, id_col, text_col).withColumns({f"vote_{k}": v for k, v in rules.items()}).write.parquet(path)
    rows = spark.read.parquet(path)
    names = [f"vote_{k}" for k in rules]
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    seen = rows.where(~failed).groupBy(*names).count().collect()
    base, weight = fit_votes(np.array([r[:-1] for r in seen]).reshape(-1, len(names)), np.array([r[-1] for r in seen], float))
    odds = F.lit(base)
    for (i, name), (j, vote) in itertools.product(enumerate(names), enumerate((-1, 0, 1))):
        odds = odds + F.when(F.col(name) == vote, float(weight[i, j])).otherwise(0.0)
    return rows.withColumns({"base_failed": failed, "good_probability": 1 / (1 + F.exp(-odds))}).withColumn(
        "kept", ~F.col("base_failed") & (F.col("good_probability") >= keep_from)
    )
