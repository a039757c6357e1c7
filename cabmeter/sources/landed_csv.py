"""Landed trip CSV files: read them as numbered lines, parse lines into typed
trip rows with a declared schema, and set aside lines that cannot be rows.

Parsing is done on text lines rather than with the CSV reader so that every
line keeps its file and line number, bad values become null and are counted
per row, and rows with the wrong number of fields are quarantined instead of
being silently padded or cut.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cabmeter.functions.calendar import parse_timestamp
from cabmeter.functions.text import strip_space
from cabmeter.schema import CSV_FIELDS, CSV_HEADER

_BIGINT = ("vendor_id", "passenger_count", "trip_duration")
_DOUBLE = ("pickup_longitude", "pickup_latitude", "dropoff_longitude", "dropoff_latitude")
_TIMESTAMP = ("pickup_datetime", "dropoff_datetime")
_INTEGRAL = r"^[+-]?[0-9]+(\.0*)?$"
_DECIMAL = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def read_landed_lines(spark: SparkSession, path: str) -> DataFrame:
    """(file_name, line_no, line) for every physical line of the text files at ``path``.

    Lines split on ``\\n`` only, so a trailing carriage return stays in the line.
    Line numbers are exact without sorting any file: rows of one file block are
    read in order by one task, so a line's number is the count of lines in the
    file's earlier blocks plus its offset within its block. Only the small table
    of per-block counts is aggregated and joined back.
    """
    raw = spark.read.option("lineSep", "\n").text(path)
    df = raw.select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_block_start").alias("_blk"),
        F.col("value").alias("line"),
        F.monotonically_increasing_id().alias("_mid"),
    )
    blocks = df.groupBy("file_name", "_blk").agg(F.count(F.lit(1)).alias("_cnt"), F.min("_mid").alias("_first"))
    earlier = Window.partitionBy("file_name").orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.select("file_name", "_blk", "_first", F.coalesce(F.sum("_cnt").over(earlier), F.lit(0)).alias("_off"))
    out = df.join(blocks, ["file_name", "_blk"])
    line_no = F.col("_off") + (F.col("_mid") - F.col("_first")) + 1
    return out.select("file_name", line_no.cast("bigint").alias("line_no"), "line")


def _classified(lines: DataFrame, header: str) -> DataFrame:
    text = F.regexp_replace(F.col("line"), "\r$", "")
    df = lines.withColumn("_text", text)
    df = df.where((strip_space(F.col("_text")) != "") & (F.col("_text") != F.lit(header)))
    return df.withColumn("_fields", F.split(F.col("_text"), ",", -1))


def clean_field(raw: Column) -> Column:
    """Trim white space, then one pair of surrounding double quotes; empty or NaN is null."""
    t = F.regexp_replace(strip_space(raw), r'^"(.*)"$', "$1")
    return F.when((t == "") | (F.lower(t) == "nan"), F.lit(None).cast("string")).otherwise(t)


def _typed(name: str, text: Column) -> tuple[Column, Column]:
    """(value, failed) for one field of the declared schema."""
    if name in _BIGINT:
        ok = text.rlike(_INTEGRAL)
        value = F.when(ok, F.regexp_extract(text, r"^([+-]?[0-9]+)", 1).try_cast("bigint"))
    elif name in _DOUBLE:
        ok = text.rlike(_DECIMAL)
        value = F.when(ok, text.try_cast("double"))
    elif name in _TIMESTAMP:
        value = parse_timestamp(text)
    else:
        value = text
    failed = text.isNotNull() & value.isNull()
    return value, failed


def parse_trip_lines(lines: DataFrame, widen_integers: bool = False, header: str = CSV_HEADER) -> DataFrame:
    """Typed trip rows from (file_name, line_no, line) rows with exactly 11 fields.

    Blank lines and header lines are skipped. ``parse_errors`` counts the
    non-empty fields that failed their type and became null. With
    ``widen_integers`` the integer columns come out as double.
    """
    df = _classified(lines, header).where(F.size("_fields") == len(CSV_FIELDS))
    values, fails = [], []
    for i, name in enumerate(CSV_FIELDS):
        value, failed = _typed(name, clean_field(F.col("_fields")[i]))
        if widen_integers and name in _BIGINT:
            value = value.cast("double")
        values.append(value.alias(name))
        fails.append(failed.cast("int"))
    errors = fails[0]
    for f in fails[1:]:
        errors = errors + f
    return df.select("file_name", "line_no", *values, errors.cast("int").alias("parse_errors"))


def reject_lines(lines: DataFrame, header: str = CSV_HEADER) -> DataFrame:
    """Lines that are neither blank, a header nor 11 fields, with their field count."""
    df = _classified(lines, header).where(F.size("_fields") != len(CSV_FIELDS))
    return df.select("file_name", "line_no", "line", F.size("_fields").cast("int").alias("field_count"))


def pickup_text_check(lines: DataFrame, strict: bool = False, header: str = CSV_HEADER) -> DataFrame:
    """Pickup time text of each accepted line, its parsed value and whether it is valid.

    In strict mode the job fails on the first row whose text is not a valid time.
    """
    df = _classified(lines, header).where(F.size("_fields") == len(CSV_FIELDS))
    text = F.regexp_replace(strip_space(F.col("_fields")[2]), r'^"(.*)"$', "$1")
    df = df.select("file_name", "line_no", F.when(text != "", text).alias("pickup_text"))
    parsed = parse_timestamp(F.col("pickup_text"))
    df = df.withColumn("pickup_datetime", parsed)
    valid = F.col("pickup_text").isNull() | F.col("pickup_datetime").isNotNull()
    df = df.withColumn("valid", valid)
    if strict:  # as a filter the check runs whatever columns are read
        error = F.raise_error(F.concat(F.lit("unparsable pickup time: "), F.col("pickup_text"))).cast("boolean")
        df = df.where(F.when(F.col("valid"), F.lit(True)).otherwise(error))
    return df


def read_trip_csv(
    spark: SparkSession,
    path: str,
    nrows: int | None = None,
    widen_integers: bool = False,
    partitions: int | None = None,
) -> DataFrame:
    """Typed trip rows straight from landed CSV files at ``path``.

    ``nrows`` keeps the first rows in file and line order (a top-n sort, so
    every task keeps at most ``nrows`` rows); ``partitions`` spreads the result
    over that many partitions; ``widen_integers`` reads the integer columns as
    double.
    """
    rows = parse_trip_lines(read_landed_lines(spark, path), widen_integers=widen_integers)
    if nrows:
        rows = rows.orderBy("file_name", "line_no").limit(int(nrows))
    if partitions:
        rows = rows.repartition(int(partitions))
    return rows
