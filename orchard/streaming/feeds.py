"""Streaming ingestion and running aggregates of the feeds."""

from __future__ import annotations

from pyspark.ml.recommendation import ALSModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from orchard.functions.time import utc_instant
from orchard.operators import ingest, upsert

RATING_KEYS = ["user_id", "film_id"]
RATING_SCHEMA = StructType().add("user_id", "integer").add("film_id", "integer").add("rating", "float").add("rated_at", "timestamp")
RATING_COLUMNS = RATING_SCHEMA.names


def read_feed(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files under ``path`` (schema taken from the files).

    ``path`` is a folder that receives new files, or a single file. The
    file stream source treats a plain path as a folder, so a single file is
    addressed through a one-file glob pattern."""
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if path.endswith(".parquet"):
        path = f"{path[:-1]}[{path[-1]}]"
    return reader.parquet(path)


def _run(writer, available_now: bool) -> StreamingQuery:
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def await_all(queries: list[StreamingQuery]) -> None:
    for q in queries:
        q.awaitTermination()


def ingest_ratings_stream(
    feed: DataFrame, films: DataFrame, table_root: str, quarantine_path: str, checkpoint: str,
    available_now: bool = True,
) -> list[StreamingQuery]:
    """Two queries over the ratings feed.

    Invalid rows (checked against the film catalogue, a stream-static join)
    go to a Parquet quarantine sink. Valid rows are merged into the stored table:
    the latest rating per (user_id, film_id) stays, and neither a late row older than
    the stored one nor a batch replayed after a restart changes anything. No state is
    kept between batches. The table is read with :func:`latest_ratings`."""
    tagged = ingest.validate_film_ratings(feed.select(*RATING_COLUMNS), films)
    bad = (
        tagged.where(F.col("reason").isNotNull())
        .writeStream.format("parquet")
        .option("path", quarantine_path)
        .option("checkpointLocation", f"{checkpoint}/quarantine")
        .outputMode("append")
    )
    merge = upsert.latest_per_key(RATING_KEYS, ["rated_at", "rating"])

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        latest = ingest.latest_rating_per_pair(batch).persist()
        staging = f"{checkpoint}/merged/{batch_id}"
        upsert.merge_into(table_root, latest, merge, RATING_KEYS, staging)
        latest.unpersist()

    valid = ingest.valid_film_ratings(feed.select(*RATING_COLUMNS), films)
    good = valid.writeStream.foreachBatch(per_batch).option("checkpointLocation", f"{checkpoint}/table")
    return [_run(bad, available_now), _run(good, available_now)]


def latest_ratings(spark: SparkSession, table_root: str) -> DataFrame:
    """The stored table of the latest rating per pair."""
    return upsert.read_merged(spark, table_root, RATING_SCHEMA)


def ingest_plays_stream(
    feed: DataFrame, artists: DataFrame, table_root: str, quarantine_path: str, checkpoint: str,
    available_now: bool = True,
) -> list[StreamingQuery]:
    """Orphans and invalid counts go to a Parquet quarantine sink; valid
    counts feed a running maximum weight per (user_id, artist_id) in the
    state store, and each micro-batch appends only the pairs whose weight
    rose. Read the stored table with :func:`latest_plays`."""
    flagged = ingest.validate_artist_plays(feed.select("user_id", "artist_id", "weight"), artists)
    bad = (
        flagged.where(F.col("reason").isNotNull())
        .writeStream.format("parquet")
        .option("path", quarantine_path)
        .option("checkpointLocation", f"{checkpoint}/quarantine")
        .outputMode("append")
    )
    updates = flagged.where(F.col("reason").isNull()).groupBy("user_id", "artist_id").agg(
        F.max("weight").alias("weight")
    )
    return [_run(bad, available_now), _changelog_sink(updates, table_root, f"{checkpoint}/table", available_now)]


def latest_plays(spark: SparkSession, table_root: str) -> DataFrame:
    return spark.read.parquet(table_root).groupBy("user_id", "artist_id").agg(F.max("weight").alias("weight"))


def _valid_events(feed: DataFrame) -> DataFrame:
    """Rating events with a rating in 0.5..5.0, exact repeats removed (the
    distinct-row state lives in the state store)."""
    return feed.where(F.col("rating").between(0.5, 5.0)).dropDuplicates(RATING_COLUMNS)


def _changelog_sink(updates: DataFrame, path: str, checkpoint: str, available_now: bool) -> StreamingQuery:
    """Write each micro-batch's updated aggregate rows under
    ``batch=<id>`` (overwrite, so a replay rewrites its own batch)."""

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path}/batch={batch_id}")

    writer = (
        updates.writeStream.outputMode("update").foreachBatch(per_batch).option("checkpointLocation", checkpoint)
    )
    return _run(writer, available_now)


def latest_from_changelog(spark: SparkSession, path: str, keys: list[str]) -> DataFrame:
    """The current value of a running aggregate: per key, the row written
    by the latest micro-batch."""
    log = spark.read.parquet(path)
    cols = [c for c in log.columns if c not in keys and c != "batch"]
    best = F.max(F.struct(F.col("batch"), *[F.col(c) for c in cols])).alias("_b")
    return log.groupBy(*keys).agg(best).select(*keys, *[F.col(f"_b.{c}").alias(c) for c in cols])


def daily_film_ratings_stream(feed: DataFrame, path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Running count and rating sum per (film_id, UTC day); a late event
    updates its own day however late it arrives."""
    daily = _valid_events(feed).groupBy("film_id", F.to_date("rated_at").alias("day")).agg(
        F.count(F.lit(1)).alias("n_ratings"), F.sum("rating").alias("sum_rating")
    )
    return _changelog_sink(daily, path, checkpoint, available_now)


def user_rating_totals_stream(feed: DataFrame, path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Running per-user count, rating sum and first and last rating time."""
    totals = _valid_events(feed).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n_ratings"),
        F.sum("rating").alias("sum_rating"),
        F.min("rated_at").alias("first_rated_at"),
        F.max("rated_at").alias("last_rated_at"),
    )
    return _changelog_sink(totals, path, checkpoint, available_now)


def score_ratings_stream(feed: DataFrame, model_path: str, out_path: str, checkpoint: str,
                         available_now: bool = True) -> StreamingQuery:
    """Score each valid incoming rating with a stored explicit ALS model
    (a stream-static join with its factor tables); events of unseen users
    or films get no score. Emits prediction and error per event."""
    model = ALSModel.load(model_path)
    events = feed.where(
        F.col("rating").between(0.5, 5.0)
        & F.col("user_id").between(1, ingest.INT32_MAX)
        & F.col("film_id").between(1, ingest.INT32_MAX)
    ).select(
        F.col("user_id").try_cast("int").alias("user_id"),
        F.col("film_id").try_cast("int").alias("film_id"),
        "rating",
        utc_instant("rated_at").alias("rated_at"),
    )
    scored = model.transform(events).withColumn("error", F.col("prediction") - F.col("rating"))

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out_path}/batch={batch_id}")

    writer = scored.writeStream.foreachBatch(per_batch).option("checkpointLocation", checkpoint)
    return _run(writer, available_now)
