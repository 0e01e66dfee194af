"""Items that attract the same users.

Two items overlap by the users they share, out of all users of either. Every user
counts, so a user of k items adds one to k·(k-1)/2 pairs. To spread that work, long lists
are cut into parts, each pair of parts is a row of its own, and the rows are dealt out
before they are unfolded; counts are summed within each task before the shuffle."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Items per part of a user's list.
PART_ITEMS = 256
#: Pairs of items that one task unfolds.
PAIRS_PER_TASK = 20_000_000
MIN_TASKS = 8


def shared_users(uses: DataFrame, user: str, item: str) -> DataFrame:
    """(item, other, n_shared) for all items with users in common, with item < other.
    ``uses`` holds each (user, item) once and is read three times."""
    sizes = uses.groupBy(user).agg(F.count("*").alias("n_items"))
    n_pairs = sizes.agg(F.sum(F.col("n_items").cast("double") ** 2)).first()[0] or 0.0
    n_tasks = max(MIN_TASKS, int(n_pairs / 2 / PAIRS_PER_TASK) + 1)
    part = F.pmod(F.xxhash64(item), F.ceil(F.col("n_items") / PART_ITEMS)).alias("part")
    lists = uses.join(sizes, user).groupBy(user, part).agg(F.collect_list(item).alias("items"))
    others = lists.select(user, F.col("part").alias("other_part"), F.col("items").alias("others"))
    dealt = lists.join(others, user).where("part <= other_part").repartition(n_tasks, user, "part", "other_part")
    unfolded = dealt.select("part", "other_part", "others", F.explode("items").alias("a")).select(
        "part", "other_part", "a", F.explode("others").alias("b")
    )
    return (
        unfolded.where("part < other_part OR a < b")
        .groupBy(F.least("a", "b").alias("item"), F.greatest("a", "b").alias("other"))
        .agg(F.count("*").alias("n_shared"))
    )


def most_similar(uses: DataFrame, user: str, item: str, n: int) -> DataFrame:
    """(item, rank, other, n_shared, similarity): for every item the ``n`` others with the
    largest share of common users (ties: the smaller other)."""
    users = uses.groupBy(item).agg(F.count("*").alias("n_users"))
    pairs = (
        shared_users(uses, user, item)
        .join(users.select(F.col(item).alias("item"), F.col("n_users").alias("n_item")), "item")
        .join(users.select(F.col(item).alias("other"), F.col("n_users").alias("n_other")), "other")
        .withColumn("similarity", F.col("n_shared") / (F.col("n_item") + F.col("n_other") - F.col("n_shared")))
    )
    both = pairs.select(F.explode(F.array(
        F.struct("item", "other", "n_shared", "similarity"),
        F.struct(F.col("other").alias("item"), F.col("item").alias("other"), "n_shared", "similarity"),
    )).alias("pair")).select("pair.*")
    best = Window.partitionBy("item").orderBy(F.col("similarity").desc(), "other")
    return both.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= n)
