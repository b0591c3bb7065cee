"""Readers for the raw extracts stored as one Parquet file (or folder) per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strata.sources.schemas import RAW_TABLES, raw_schema


def table_path(folder: str, table: str) -> str:
    return f"{folder.rstrip('/')}/{table}.parquet"


def read_raw(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read one raw extract as stored; the columns keep their stored types."""
    return spark.read.parquet(table_path(folder, table))


def read_declared(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read one raw extract under its declared schema (names, types, order)."""
    return spark.read.schema(raw_schema(table)).parquet(table_path(folder, table))


def read_all(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """All six raw extracts under their declared schemas, keyed by table name."""
    return {t: read_declared(spark, folder, t) for t in RAW_TABLES}
