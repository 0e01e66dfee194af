"""The streaming jobs run once over the whole feed (``availableNow``),
returning the final stored result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orchard.functions.cleaning import strip_blanks
from orchard.functions.time import utc_instant
from orchard.plans import films as film_jobs
from orchard.runtime import new_run_dir
from orchard.sources import read_table
from orchard.sources.tables import table_path
from orchard.streaming import feeds


def stream_ingest_film_ratings(spark: SparkSession, table_dir: str) -> DataFrame:
    run = new_run_dir(spark, "stream_ingest_film_ratings")
    feed = feeds.read_feed(spark, table_path(table_dir, "film_ratings"))
    feeds.await_all(
        feeds.ingest_ratings_stream(
            feed, read_table(spark, table_dir, "films"), f"{run}/ratings", f"{run}/quarantine", f"{run}/checkpoint"
        )
    )
    return feeds.latest_ratings(spark, f"{run}/ratings")


def stream_artist_play_totals(spark: SparkSession, table_dir: str) -> DataFrame:
    run = new_run_dir(spark, "stream_artist_play_totals")
    artists = read_table(spark, table_dir, "artists")
    feed = feeds.read_feed(spark, table_path(table_dir, "artist_plays"))
    feeds.await_all(feeds.ingest_plays_stream(feed, artists, f"{run}/plays", f"{run}/quarantine", f"{run}/checkpoint"))
    pairs = feeds.latest_plays(spark, f"{run}/plays")
    per_artist = pairs.groupBy("artist_id").agg(
        F.count(F.lit(1)).alias("n_listeners"), F.sum("weight").cast("bigint").alias("total_weight")
    )
    names = artists.select(F.col("artist_id").try_cast("int").alias("artist_id"), strip_blanks("name").alias("name"))
    return per_artist.join(names, "artist_id").select(
        F.col("artist_id").cast("bigint").alias("artist_id"), "name", "n_listeners", "total_weight"
    )


def stream_daily_film_ratings(spark: SparkSession, table_dir: str) -> DataFrame:
    run = new_run_dir(spark, "stream_daily_film_ratings")
    feed = feeds.read_feed(spark, table_path(table_dir, "film_ratings"))
    feeds.daily_film_ratings_stream(feed, f"{run}/daily", f"{run}/checkpoint").awaitTermination()
    daily = feeds.latest_from_changelog(spark, f"{run}/daily", ["film_id", "day"])
    return daily.select("film_id", "day", "n_ratings", (F.col("sum_rating") / F.col("n_ratings")).alias("mean_rating"))


def stream_user_rating_totals(spark: SparkSession, table_dir: str) -> DataFrame:
    run = new_run_dir(spark, "stream_user_rating_totals")
    feed = feeds.read_feed(spark, table_path(table_dir, "film_ratings"))
    feeds.user_rating_totals_stream(feed, f"{run}/totals", f"{run}/checkpoint").awaitTermination()
    totals = feeds.latest_from_changelog(spark, f"{run}/totals", ["user_id"])
    return totals.select(
        "user_id",
        "n_ratings",
        (F.col("sum_rating") / F.col("n_ratings")).alias("mean_rating"),
        utc_instant("first_rated_at").alias("first_rated_at"),
        utc_instant("last_rated_at").alias("last_rated_at"),
    )


def stream_score_ratings(spark: SparkSession, table_dir: str) -> DataFrame:
    """Fit and store the explicit model on the cleaned ratings, then score
    the ratings feed as a stream with the stored model."""
    run = new_run_dir(spark, "stream_score_ratings")
    model = film_jobs.explicit_model(film_jobs.stored_ratings(spark, table_dir))
    model.write().overwrite().save(f"{run}/model")
    feed = feeds.read_feed(spark, table_path(table_dir, "film_ratings"))
    feeds.score_ratings_stream(feed, f"{run}/model", f"{run}/scored", f"{run}/checkpoint").awaitTermination()
    return spark.read.parquet(f"{run}/scored").select(
        "user_id", "film_id", "rating", "rated_at", "prediction", "error"
    )
