"""Readers and writers: the trip tables, landed CSV files, Parquet tables and scoring input."""
