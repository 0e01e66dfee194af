"""Connected components of a link table, without gathering it anywhere."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orchard.runtime import new_run_dir, store_table


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node it is linked to, for every
    node of ``links`` (columns ``a`` and ``b``, never null, of one type).

    Each round points the larger neighbours of every node to its smallest
    neighbour, then does the same with the smaller ones, which shortens every
    chain. Rounds are stored in the shared folder, so a lost executor costs one
    round, and end when no link changes. An empty table gives no rows.
    """
    spark = links.sparkSession
    pairs = links.filter("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    folder, rounds, before = new_run_dir(spark, "components"), 0, None
    while True:
        pairs = store_table(pairs, f"{folder}/{rounds}")
        state = pairs.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return pairs.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                pairs.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
            )
        before, rounds = state, rounds + 1

        both = pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        pairs = both.filter("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        lowest = pairs.groupBy("a").agg(F.min("b").alias("low"))
        pairs = (
            pairs.join(lowest, "a").filter("b != low").select(F.col("b").alias("a"), F.col("low").alias("b"))
            .unionByName(lowest.select("a", F.col("low").alias("b")))
            .distinct()
        )
