"""Named Parquet tables in a folder: ``<table_dir>/<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(table_dir: str, name: str) -> str:
    return f"{table_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, table_dir: str, name: str) -> DataFrame:
    """Read one table. Column pruning and filters reach the Parquet scan
    through Catalyst, so callers select only what they use."""
    return spark.read.parquet(table_path(table_dir, name))
