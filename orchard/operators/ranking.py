"""Ranked listings.

``top_rows`` serves short reports (a top ten): Spark plans ``orderBy``
followed by ``limit`` as a distributed top-k that keeps n rows per task.
``rank_all`` numbers every row of an ordering exactly without moving all
rows into one task: rows are range-partitioned and stored with the number of
their range, each range numbers its own rows, and the row counts per range (one
row each) give its offset. Both steps read the stored rows, because planning the
ranges twice would not give the same ones."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orchard.runtime import new_run_dir, store_table


def top_rows(df: DataFrame, n: int, order: list[Column], rank_col: str = "rank") -> DataFrame:
    """The first ``n`` rows of a total order, numbered 1..n."""
    top = df.orderBy(*order).limit(n)
    return top.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))


def rank_within(df: DataFrame, group: str, order: list[Column], rank_col: str = "rank") -> DataFrame:
    """Number the rows of every group 1..N in a total order, over as many tasks as the
    rows need: all rows are ranked together, group by group, less the rows of earlier
    groups. Groups of NULL come first."""
    ranked = rank_all(df, [F.col(group).asc(), *order], rank_col)
    earlier = ranked.groupBy(F.col(group).alias("_group")).agg((F.min(rank_col) - 1).alias("_earlier"))
    return (
        ranked.join(earlier, F.col(group).eqNullSafe(F.col("_group")))
        .withColumn(rank_col, F.col(rank_col) - F.col("_earlier"))
        .drop("_group", "_earlier")
    )


def rank_all(df: DataFrame, order: list[Column], rank_col: str = "rank") -> DataFrame:
    """Number all rows 1..N in a total order (``order`` must end in a key)."""
    ordered = store_table(
        df.repartitionByRange(*order).withColumn("_part", F.spark_partition_id()),
        new_run_dir(df.sparkSession, "ranked"),
    )
    local = ordered.withColumn(
        "_local", F.row_number().over(Window.partitionBy("_part").orderBy(*order))
    )
    counts = ordered.groupBy("_part").agg(F.count(F.lit(1)).alias("_cnt"))
    offsets = counts.withColumn(
        "_offset", F.sum("_cnt").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))
    ).select("_part", F.coalesce("_offset", F.lit(0)).alias("_offset"))
    return (
        local.join(F.broadcast(offsets), "_part")
        .withColumn(rank_col, (F.col("_offset") + F.col("_local")).cast("int"))
        .drop("_part", "_local", "_offset")
    )
