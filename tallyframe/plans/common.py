"""Shared plumbing for jobs: reading the raw tables of a source folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyframe.sources import read_table


def table_path(source_dir: str, table: str) -> str:
    """Location of raw table ``table`` in ``source_dir`` (one Parquet file or folder)."""
    return f"{source_dir.rstrip('/')}/{table}.parquet"


def load(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    """Read raw table ``table`` from ``source_dir`` with its declared schema."""
    return read_table(spark, table_path(source_dir, table), table)
