"""Reproducible row assignment: train/test splits, folds and row ids.

Splits and folds are a seeded hash of the row key, so the assignment does
not change with partitioning, row order or re-runs (``randomSplit`` does)."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orchard.functions.hashing import hash_bucket, unit_hash


def mark_test_rows(df: DataFrame, keys: list[str], seed: int = 42, test_share: float = 0.2,
                   out: str = "is_test") -> DataFrame:
    """Add a boolean ``out``: true for about ``test_share`` of the rows,
    decided by a seeded hash of ``keys`` alone."""
    return df.withColumn(out, unit_hash(seed, *keys) < F.lit(float(test_share)))


def keyed_split(df: DataFrame, keys: list[str], seed: int = 42, test_share: float = 0.2) -> tuple[DataFrame, DataFrame]:
    """(train, test): disjoint and together exhaustive."""
    h = unit_hash(seed, *keys)
    return df.where(h >= float(test_share)), df.where(h < float(test_share))


def assign_folds(df: DataFrame, keys: list[str], n_folds: int, seed: int, out: str = "fold") -> DataFrame:
    """Add an integer fold 0..n_folds-1 from a seeded hash of ``keys``."""
    return df.withColumn(out, hash_bucket(seed, n_folds, *keys))


def with_row_ids(scan: DataFrame, registry: str, out: str = "row_id") -> DataFrame:
    """Give every row of a file scan a unique 64-bit id, repeats included.

    The id is (file number << 32) | row position in the file. File numbers belong
    to full paths and are kept in the table ``registry``: files seen before keep
    theirs and new files get the next ones, so an id never changes while its file
    stays as it is. Only the list of files is numbered in one task."""
    spark = scan.sparkSession
    path = F.col("_metadata.file_path")
    try:
        known = spark.read.parquet(registry)
    except AnalysisException:
        known = spark.createDataFrame([], "_file string, _number long")
    start = known.agg(F.coalesce(F.max("_number") + 1, F.lit(0))).first()[0]
    new = scan.select(path.alias("_file")).distinct().join(known, "_file", "left_anti")
    numbered = new.withColumn("_number", F.row_number().over(Window.orderBy("_file")) + F.lit(start - 1).cast("long"))
    numbered.write.mode("append").parquet(registry)
    return (
        scan.withColumn("_file", path)
        .withColumn("_row", F.col("_metadata.row_index"))
        .join(spark.read.parquet(registry), "_file")
        .withColumn(out, F.shiftleft(F.col("_number"), 32).bitwiseOR(F.col("_row")))
        .drop("_file", "_row", "_number")
    )
