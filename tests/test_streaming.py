"""Streaming jobs survive stops and restarts: the feed arrives as several
files in two deliveries, the job is started twice on one checkpoint, and
the final tables equal the batch jobs over the whole feed."""

import os

import pytest
from pyspark.sql import functions as F

from orchard.plans import films
from orchard.runtime import new_run_dir
from orchard.sources import read_table
from orchard.streaming import feeds


def _deliver(df, folder: str, part: int, n_files: int) -> None:
    df.repartition(n_files).write.mode("overwrite").parquet(f"{folder}/delivery={part}")


@pytest.fixture()
def feed_folder(spark, sf_odd):
    """The ratings feed split by row position into two deliveries of
    several files each; the second arrives after the first run."""
    run = new_run_dir(spark, "feed-test")
    raw = read_table(spark, sf_odd, "film_ratings").withColumn("_pos", F.col("_metadata.row_index"))
    n = raw.count()
    first = raw.where(F.col("_pos") < n // 2).drop("_pos")
    second = raw.where(F.col("_pos") >= n // 2).drop("_pos")
    return run, first, second


def _run_twice(spark, run, first, second, start):
    src = f"{run}/source"
    _deliver(first, src, 1, 3)
    _await(start(feeds.read_feed(spark, src, max_files_per_trigger=2)))
    _deliver(second, src, 2, 4)
    _await(start(feeds.read_feed(spark, src, max_files_per_trigger=2)))
    # A third start with nothing new must change nothing.
    _await(start(feeds.read_feed(spark, src, max_files_per_trigger=2)))


def _await(started):
    for q in started if isinstance(started, list) else [started]:
        q.awaitTermination()


def test_stream_ingest_restarts_without_loss_or_duplicates(spark, sf_odd, feed_folder):
    run, first, second = feed_folder
    catalog = read_table(spark, sf_odd, "films")

    def start(feed):
        return feeds.ingest_ratings_stream(feed, catalog, f"{run}/table", f"{run}/quarantine", f"{run}/ckpt")

    _run_twice(spark, run, first, second, start)
    got = feeds.latest_ratings(spark, f"{run}/table")
    expected = films.clean_ratings(spark, sf_odd)
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0
    bad = spark.read.parquet(f"{run}/quarantine")
    assert bad.count() > 0


def test_daily_counts_restart_without_double_counting(spark, sf_odd, feed_folder):
    run, first, second = feed_folder

    def start(feed):
        return feeds.daily_film_ratings_stream(feed, f"{run}/daily", f"{run}/ckpt")

    _run_twice(spark, run, first, second, start)
    got = feeds.latest_from_changelog(spark, f"{run}/daily", ["film_id", "day"])
    raw = read_table(spark, sf_odd, "film_ratings").where(F.col("rating").between(0.5, 5.0)).distinct()
    expected = raw.groupBy("film_id", F.to_date("rated_at").alias("day")).agg(
        F.count(F.lit(1)).alias("n_ratings"), F.sum("rating").alias("sum_rating")
    )
    cols = ["film_id", "day", "n_ratings", "sum_rating"]
    assert got.select(cols).exceptAll(expected.select(cols)).count() == 0
    assert expected.select(cols).exceptAll(got.select(cols)).count() == 0
