"""Ingest jobs: landed trip CSV lines to typed rows, quarantine of bad lines,
and the CSV-to-Parquet conversion."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cabmeter.schema import CSV_FIELDS, CSV_HEADER
from cabmeter.session import scratch_path
from cabmeter.sources.landed_csv import parse_trip_lines, pickup_text_check, reject_lines
from cabmeter.sources.parquet import write_parquet
from cabmeter.sources.tables import trip_csv_lines


def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed trip rows of every 11-field landed line, with file, line and error count."""
    return parse_trip_lines(trip_csv_lines(spark, data_dir))


def csv_reject_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return reject_lines(trip_csv_lines(spark, data_dir))


def csv_scan_widened(spark: SparkSession, data_dir: str, partitions: int | None = 32) -> DataFrame:
    """:func:`csv_scan` with the integer columns widened to double, in ``partitions`` parts."""
    df = parse_trip_lines(trip_csv_lines(spark, data_dir), widen_integers=True)
    return df.repartition(partitions) if partitions else df


def parse_timestamp(spark: SparkSession, data_dir: str, strict: bool = False) -> DataFrame:
    return pickup_text_check(trip_csv_lines(spark, data_dir), strict=strict)


def convert_lines_to_parquet(lines: DataFrame, out: str, overwrite: bool = False) -> dict[str, str]:
    """Parse landed lines and write ``<out>/trips`` (the eleven trip columns) and
    ``<out>/rejects`` (lines with the wrong field count, the quarantine).

    The trip table is partitioned by ``pickup_date`` only if the parsed rows
    carry such a column; landed trip files do not. With ``overwrite`` both
    outputs are replaced whole, so rerunning after a stop gives the same table,
    never a doubled one; without it an existing output is an error.
    """
    parsed = parse_trip_lines(lines).select(*CSV_FIELDS)
    parts = ["pickup_date"] if "pickup_date" in parsed.columns else None
    paths = {"trips": f"{out}/trips", "rejects": f"{out}/rejects"}
    write_parquet(parsed, paths["trips"], partition_cols=parts, overwrite=overwrite)
    write_parquet(reject_lines(lines), paths["rejects"], overwrite=overwrite)
    return paths


def csv_to_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conversion job; returns the written trip table as read back."""
    paths = convert_lines_to_parquet(trip_csv_lines(spark, data_dir), scratch_path(spark, "csv-to-parquet"))
    return spark.read.parquet(paths["trips"]).select(*CSV_FIELDS)


# Reference SQL (DuckDB) for the jobs above.


def _clean(x: str) -> str:
    t = f"regexp_replace(trim({x}), '^\"(.*)\"$', '\\1')"
    return f"(CASE WHEN {t} = '' OR lower({t}) = 'nan' THEN NULL ELSE {t} END)"


_TS = r"'^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}$'"
_INT = r"'^[+-]?[0-9]+(\.0*)?$'"
_DEC = r"'^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$'"


def _typed(name: str, v: str, widen: bool) -> str:
    if name in ("vendor_id", "passenger_count", "trip_duration"):
        t = f"CASE WHEN regexp_matches({v}, {_INT}) THEN TRY_CAST(regexp_extract({v}, '^([+-]?[0-9]+)', 1) AS BIGINT) END"
        return f"CAST({t} AS DOUBLE)" if widen else t
    if name.endswith("itude"):
        return f"CASE WHEN regexp_matches({v}, {_DEC}) THEN TRY_CAST({v} AS DOUBLE) END"
    if name.endswith("datetime"):
        return f"CASE WHEN regexp_matches({v}, {_TS}) THEN TRY_CAST({v} AS TIMESTAMP) END"
    return v


_LINES = f"""(SELECT file_name, line_no, line, string_split(t, ',') AS f
  FROM (SELECT *, regexp_replace(line, '\\r$', '') AS t FROM trip_csv_lines)
  WHERE trim(t) <> '' AND t <> '{CSV_HEADER}')"""


def _scan_sql(widen: bool) -> str:
    cleaned = ", ".join(f"{_clean(f'f[{i + 1}]')} AS {n}" for i, n in enumerate(CSV_FIELDS))
    typed = ", ".join(f"{_typed(n, n, widen)} AS {n}" for n in CSV_FIELDS)
    errors = " + ".join(f"CAST({n} IS NOT NULL AND ({_typed(n, n, widen)}) IS NULL AS INTEGER)" for n in CSV_FIELDS)
    return f"""SELECT file_name, line_no, {typed}, CAST({errors} AS INTEGER) AS parse_errors
FROM (SELECT file_name, line_no, {cleaned} FROM {_LINES} WHERE len(f) = 11)"""


CSV_SCAN_SQL = _scan_sql(False)
CSV_SCAN_WIDENED_SQL = _scan_sql(True)
CSV_REJECT_LINES_SQL = f"SELECT file_name, line_no, line, CAST(len(f) AS INTEGER) AS field_count FROM {_LINES} WHERE len(f) <> 11"
CSV_TO_PARQUET_SQL = f"SELECT {', '.join(CSV_FIELDS)} FROM ({CSV_SCAN_SQL})"
PARSE_TIMESTAMP_SQL = f"""SELECT file_name, line_no, pickup_text, {_typed('pickup_datetime', 'pickup_text', False)} AS pickup_datetime,
  pickup_text IS NULL OR ({_typed('pickup_datetime', 'pickup_text', False)}) IS NOT NULL AS valid
FROM (SELECT file_name, line_no,
        CASE WHEN regexp_replace(trim(f[3]), '^"(.*)"$', '\\1') <> '' THEN regexp_replace(trim(f[3]), '^"(.*)"$', '\\1') END AS pickup_text
      FROM {_LINES} WHERE len(f) = 11)"""

