"""URL filter: host rules, and two character models of accepted and rejected URLs for the rest.

Each model predicts the next character from up to ORDER characters before it. A long
context that has been seen often decides; otherwise its estimate is blended with the
one of the next shorter context (Witten-Bell smoothing). A URL without a rule is judged
by the mean difference of its characters' log probabilities under both models. The cut is
the one that best separates the URLs with rules that were left out of the models.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cabmeter.session import scratch_path

#: verdict, host, path: a rule holds for its host and all subdomains where the path begins alike.
RULES = (("block", "net", "/"), ("allow", "example.net", "/en/"), ("block", "example.com", "/de/"), ("allow", "org", "/fr/"))
ORDER = 4
_SYMBOLS = 256  # an unseen character has about this many rivals
_PIECE = 256
_HELD_OUT = 5  # one in so many URLs with a rule sets the cut instead of teaching the models
_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host in lower case, and path; both empty for null or a URL without ``://``."""
    host, path = (F.coalesce(F.regexp_extract(url, _PARTS, i), F.lit("")) for i in (1, 2))
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase), path


def match_rule(host: Column, path: Column, rules) -> tuple[Column, Column]:
    """The longest rule that fits, as ``host/path`` text, and its verdict; null without one."""
    name, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for said, domain, start in sorted(rules, key=lambda r: len(r[1] + r[2])):
        fits = ((host == domain) | host.endswith(f".{domain}")) & path.startswith(start)
        name, verdict = F.when(fits, domain + start).otherwise(name), F.when(fits, said).otherwise(verdict)
    return name, verdict


def _grams(urls: DataFrame, order: int) -> DataFrame:
    """A row with ``gram`` for each character and the ``order`` before it, in place of host and path.

    Long URLs are cut first: no row carries a whole one, and the work grows with its length.
    """
    padded = F.concat(F.lit("\u0002" * order), F.col("host"), F.col("path"), F.lit("\u0003"))
    pieces = F.regexp_extract_all(padded, F.lit(f"(?s).{{1,{_PIECE}}}"), F.lit(0))
    before = F.concat(F.array(F.lit("")), F.transform("_pieces", lambda piece: F.right(piece, F.lit(order))))
    joined = F.zip_with("_pieces", F.slice(before, F.lit(1), F.size("_pieces")), lambda piece, start: F.concat(start, piece))
    cut = urls.withColumn("_pieces", pieces).withColumn("_piece", F.explode(joined)).drop("host", "path", "_pieces")
    placed = cut.withColumn("_at", F.explode(F.sequence(F.lit(1), F.length("_piece") - order)))
    return placed.withColumn("gram", F.substring(F.col("_piece"), F.col("_at"), F.lit(order + 1))).drop("_piece", "_at")


def _log_ratios(seen: DataFrame, order: int) -> DataFrame:
    """From (gram, allow, block) counts over ``order`` + 1 characters, the log ratio of
    the last character's probability after the others in both models."""
    model = None
    for k in range(order + 1):
        grams = seen.groupBy(F.right("gram", F.lit(k + 1)).alias("gram")).agg(F.sum("allow").alias("allow"), F.sum("block").alias("block"))
        context = Window.partitionBy(F.substring("gram", 1, k))
        if model is None:
            grams = grams.withColumns({"p_allow": F.lit(1 / _SYMBOLS), "p_block": F.lit(1 / _SYMBOLS)})
        else:
            shorter = model.select(F.col("gram").alias("_shorter"), "p_allow", "p_block").hint("merge")
            grams = grams.join(shorter, F.right("gram", F.lit(k)) == F.col("_shorter")).drop("_shorter")
        made = {}
        for c in ("allow", "block"):
            kinds, total = F.count_if(F.col(c) > 0).over(context), F.sum(c).over(context)
            blended = (F.col(c) + kinds * F.col(f"p_{c}")) / F.nullif(total + kinds, F.lit(0))
            made[f"p_{c}"] = F.coalesce(blended, F.col(f"p_{c}"))
        model = grams.withColumns(made)
    return model.select("gram", F.log(F.col("p_allow") / F.col("p_block")).alias("ratio"))


def judge_urls(pages: DataFrame, rules=RULES, order: int = ORDER, id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """Verdict for every URL: that of the longest rule that fits, or that of the character models.

    Returns ``id_col``, host, path, rule (null without one), score (mean log ratio for
    accepted against rejected URLs) and verdict (allow or block). The models learn from
    four in five of the URLs that have a rule, and the others set the cut. Every row gives
    one row, repeated ones too. A null URL, or one without host and path, scores 0; if the
    others do not have both verdicts the cut is 0, and a score on the cut is allowed. Other
    columns are not read.
    """
    spark, path = pages.sparkSession, scratch_path(pages.sparkSession, "url-scores")
    host, tail = url_parts(F.col(url_col))
    rows = pages.select(F.col(id_col).alias("_id"), host.alias("host"), tail.alias("path"))
    rule, said = match_rule(F.col("host"), F.col("path"), rules)
    rows = rows.withColumns({"rule": rule, "_said": said})
    # Equal URLs are scored once, so that a very common one costs no more than any other.
    urls = rows.groupBy("host", "path", "_said").agg(F.count("*").alias("_count"))
    held_out = F.pmod(F.xxhash64("host", "path"), F.lit(_HELD_OUT)) == 0
    urls.withColumns({"_url": F.monotonically_increasing_id(), "_held_out": held_out}).write.parquet(f"{path}/urls")
    urls = spark.read.parquet(f"{path}/urls")
    places = _grams(urls, order)
    learned = ~F.col("_held_out")
    # Contexts and scores grow with the URLs. Written tables keep the plans short, and merge
    # joins keep all of them off the driver, however small their files look.
    counts = [F.sum(F.when(learned & (F.col("_said") == said), F.col("_count")).otherwise(0)).alias(said) for said in ("allow", "block")]
    places.groupBy("gram").agg(*counts).write.parquet(f"{path}/grams")
    _log_ratios(spark.read.parquet(f"{path}/grams"), order).write.parquet(f"{path}/ratios")
    ratios = spark.read.parquet(f"{path}/ratios").hint("merge")
    scores = places.select("_url", "gram").join(ratios, "gram").groupBy("_url").agg(F.avg("ratio").alias("score"))
    urls.join(scores.hint("merge"), "_url").write.parquet(f"{path}/scores")
    scored = spark.read.parquet(f"{path}/scores")
    cut = _best_cut(scored.where("_said is not null and _held_out"))
    rows = rows.join(scored.select("host", "path", "score").hint("merge"), ["host", "path"], "left")
    score = F.when((F.col("host") == "") & (F.col("path") == ""), 0.0).otherwise(F.col("score"))
    verdict = F.coalesce("_said", F.when(F.round("score", 2) >= cut, "allow").otherwise("block"))
    return rows.withColumn("score", score).select(F.col("_id").alias(id_col), "host", "path", "rule", "score", verdict.alias("verdict"))


def _best_cut(known: DataFrame) -> float:
    """The score, to two places, from which on "allow" agrees with the most rules."""
    bins = known.groupBy(F.round("score", 2).alias("cut")).agg(
        F.sum(F.when(F.col("_said") == "allow", F.col("_count")).otherwise(-F.col("_count"))).alias("_gain")
    )
    above = Window.orderBy(F.desc("cut")).rowsBetween(Window.unboundedPreceding, 0)
    best = bins.withColumn("_gain", F.sum("_gain").over(above)).orderBy(F.desc("_gain"), F.abs("cut")).first()
    sides = known.select("_said").distinct().count()
    return float(best["cut"]) if sides == 2 else 0.0
