"""Stored tables that batches are merged into.

A table is a plain Parquet folder, partitioned by a hash of the key. A merge reads the
partitions that its batch touches and replaces them by Spark's dynamic partition
overwrite, so its cost follows the batch and not the table."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructType

from orchard.runtime import new_run_dir

#: Partitions of a table, which stay as many for its whole life. More of them make
#: merges of small batches cheaper.
PARTITIONS = 64
_PARTITION = "key_hash"


def read_merged(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The table under ``path``; empty if nothing was merged into it yet."""
    return _stored(spark, path, schema).drop(_PARTITION)


def _stored(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    schema = StructType([*schema.fields]).add(_PARTITION, IntegerType())
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def merge_into(
    path: str,
    batch: DataFrame,
    merge: Callable[[DataFrame], DataFrame],
    keys: list[str],
    staging: str | None = None,
) -> DataFrame:
    """Merge ``batch`` into the table under ``path`` and return the table.

    ``merge`` reduces stored and new rows to one per key. It must not matter to it how
    often it sees a row (a maximum per key, for example), so merging a batch again
    changes nothing.

    The new partitions are written to the folder ``staging`` first. A merge that was
    stopped while it replaced partitions is completed by running it again with the same
    ``staging``, which still holds their rows; afterwards the folder is of no more use.
    One merge may run at a time, and readers should wait for it.
    """
    spark = batch.sparkSession
    partition = F.pmod(F.xxhash64(*keys), F.lit(PARTITIONS)).cast("int")
    touched = [r[0] for r in batch.select(partition).distinct().collect()]
    stored = _stored(spark, path, batch.schema).filter(F.col(_PARTITION).isin(touched)).drop(_PARTITION)
    staging = staging or new_run_dir(spark, "merge")
    merge(stored.unionByName(batch)).write.mode("append").parquet(staging)
    merged = merge(spark.read.schema(batch.schema).parquet(staging)).withColumn(_PARTITION, partition)
    merged.repartition(_PARTITION).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
        _PARTITION
    ).parquet(path)
    return read_merged(spark, path, batch.schema)


def latest_per_key(keys: list[str], order: list[str]) -> Callable[[DataFrame], DataFrame]:
    """A merge that keeps, per key, the row with the largest values in ``order``."""

    def merge(rows: DataFrame) -> DataFrame:
        others = order + [c for c in rows.columns if c not in order and c not in keys]
        latest = rows.groupBy(*keys).agg(F.max(F.struct(*others)).alias("latest"))
        return latest.select(*[c if c in keys else F.col(f"latest.{c}") for c in rows.columns])

    return merge
