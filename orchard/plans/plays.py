"""Listening counts: ingestion, reports and implicit-feedback
recommendations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orchard.functions.cleaning import strip_blanks
from orchard.operators import ingest, overlap, profile, ranking, recommend, split
from orchard.runtime import new_run_dir, store_table
from orchard.sources import read_table

SEED = 42
RANK, MAX_ITER, REG, ALPHA = 10, 10, 0.1, 1.0


def raw_plays(spark: SparkSession, table_dir: str) -> DataFrame:
    return read_table(spark, table_dir, "artist_plays")


def artists(spark: SparkSession, table_dir: str) -> DataFrame:
    return read_table(spark, table_dir, "artists")


def clean_plays(spark: SparkSession, table_dir: str) -> DataFrame:
    return ingest.ingest_artist_plays(raw_plays(spark, table_dir), artists(spark, table_dir)).clean


def stored_plays(spark: SparkSession, table_dir: str) -> DataFrame:
    """The valid plays, cleaned once and stored for jobs that read them often."""
    return store_table(clean_plays(spark, table_dir), new_run_dir(spark, "clean_plays"))


def names(spark: SparkSession, table_dir: str) -> DataFrame:
    return artists(spark, table_dir).select(
        F.col("artist_id").try_cast("int").alias("artist_id"),
        strip_blanks(F.col("name")).alias("name"),
        F.col("url"),
    )


def ingest_artist_plays(spark: SparkSession, table_dir: str) -> DataFrame:
    """Store the quarantine (with reasons) and return the stored table of
    one corrected weight per (user_id, artist_id)."""
    run = new_run_dir(spark, "ingest_artist_plays")
    result = ingest.ingest_artist_plays(raw_plays(spark, table_dir), artists(spark, table_dir))
    result.quarantine.write.mode("overwrite").parquet(f"{run}/quarantine")
    return store_table(result.clean, f"{run}/plays")


def most_played_artists(spark: SparkSession, table_dir: str, n: int = 10) -> DataFrame:
    per_artist = clean_plays(spark, table_dir).groupBy("artist_id").agg(
        F.sum("weight").cast("bigint").alias("total_weight"), F.count(F.lit(1)).alias("n_listeners")
    )
    top = ranking.top_rows(per_artist, n, [F.col("total_weight").desc(), F.col("artist_id").asc()])
    return top.join(names(spark, table_dir), "artist_id").select(
        "rank", "artist_id", "name", "total_weight", "n_listeners"
    )


def similar_artists(spark: SparkSession, table_dir: str, n: int = 10) -> DataFrame:
    """For every artist the n others whose listeners overlap most with its own: listeners
    of both, out of the listeners of either."""
    similar = overlap.most_similar(stored_plays(spark, table_dir), "user_id", "artist_id", n)
    catalog = names(spark, table_dir).select(F.col("artist_id").alias("other"), F.col("name").alias("similar_name"))
    return similar.join(catalog, "other").select(
        F.col("item").alias("artist_id"), "rank", F.col("other").alias("similar_artist_id"), "similar_name", "n_shared", "similarity"
    )


def _default_user(plays: DataFrame) -> int | None:
    return plays.agg(F.min("user_id")).first()[0]


def history(plays: DataFrame, catalog: DataFrame, user_id: int) -> DataFrame:
    """One user's artists with names, heaviest first (ties: artist_id)."""
    mine = plays.where(F.col("user_id") == F.lit(user_id)).join(catalog, "artist_id")
    return ranking.rank_all(mine, [F.col("weight").desc(), F.col("artist_id").asc()])


def user_listening_history(spark: SparkSession, table_dir: str, user_id: int | None = None) -> DataFrame:
    plays = stored_plays(spark, table_dir)
    if user_id is None:
        user_id = _default_user(plays)
    return history(plays, names(spark, table_dir), user_id).select("rank", "artist_id", "name", "weight")


def play_weight_zscore(spark: SparkSession, table_dir: str) -> DataFrame:
    """Every raw play row with weight standardised by the table-wide mean
    and sample standard deviation."""
    scaled = profile.standardize(raw_plays(spark, table_dir), "weight", "weight_scaled")
    return scaled.select(
        "user_id", "artist_id", "weight", F.col("mean_weight"), F.col("stddev_weight"), "weight_scaled"
    )


def implicit_model(plays: DataFrame, stats_from: DataFrame | None = None):
    """Implicit ALS on weights standardised by the mean and sample stddev
    of ``stats_from`` (default: the same rows); below-average counts act as
    no preference."""
    scaled = profile.standardize(plays, "weight", "weight_scaled", stats_from=stats_from)
    est = recommend.als(
        "user_id", "artist_id", "weight_scaled", rank=RANK, max_iter=MAX_ITER, reg_param=REG,
        implicit=True, alpha=ALPHA, seed=SEED,
    )
    return recommend.fit_als(scaled, est), scaled


def als_implicit_factors(spark: SparkSession, table_dir: str) -> DataFrame:
    model, _ = implicit_model(stored_plays(spark, table_dir))
    run = new_run_dir(spark, "als_implicit")
    model.write().overwrite().save(f"{run}/model")
    return store_table(recommend.factor_table(model), f"{run}/factors")


def recommend_artists_all_users(spark: SparkSession, table_dir: str, n: int = 10) -> DataFrame:
    model, _ = implicit_model(stored_plays(spark, table_dir))
    return recommend.top_items_for_all_users(model, n).select("user_id", "rank", "artist_id", "score")


def _top_for_user(spark, model, user_id: int, n: int) -> DataFrame:
    users = spark.createDataFrame([(int(user_id),)], "user_id int")
    return recommend.top_items_for_users(model, users, n)


def recommend_implicit_with_catalog(spark: SparkSession, table_dir: str, user_id: int | None = None, n: int = 10) -> DataFrame:
    plays = stored_plays(spark, table_dir)
    if user_id is None:
        user_id = _default_user(plays)
    model, _ = implicit_model(plays)
    recs = _top_for_user(spark, model, user_id, n)
    return recs.join(names(spark, table_dir), "artist_id").select("rank", "artist_id", "name", "url", "score")


def listening_vs_recommended(spark: SparkSession, table_dir: str, user_id: int | None = None, n: int = 10) -> DataFrame:
    """The user's top n artists by weight beside the model's top n."""
    plays = stored_plays(spark, table_dir)
    if user_id is None:
        user_id = _default_user(plays)
    catalog = names(spark, table_dir)
    past = history(plays, catalog, user_id).where(F.col("rank") <= n).select(
        F.lit("history").alias("kind"), "rank", "artist_id", "name", F.col("weight").cast("double").alias("value")
    )
    model, _ = implicit_model(plays)
    recs = _top_for_user(spark, model, user_id, n).join(catalog, "artist_id").select(
        F.lit("recommended").alias("kind"), "rank", "artist_id", "name", F.col("score").cast("double").alias("value")
    )
    return past.unionByName(recs)


def recommend_artists(spark: SparkSession, table_dir: str, n: int = 10) -> DataFrame:
    """Implicit model on the keyed 80% of plays (standardised with training
    statistics). Stores held-out scores and the listening history of the
    smallest user, and returns every training user's top n with names."""
    plays = stored_plays(spark, table_dir)
    train, test = split.keyed_split(plays, ["user_id", "artist_id"], SEED, 0.2)
    model, _ = implicit_model(train)
    run = new_run_dir(spark, "recommend_artists")
    test_scaled = profile.standardize(test, "weight", "weight_scaled", stats_from=train)
    model.transform(test_scaled).select("user_id", "artist_id", "weight_scaled", "prediction").write.mode(
        "overwrite"
    ).parquet(f"{run}/held_out_scores")
    first_user = _default_user(train)
    if first_user is not None:
        history(plays, names(spark, table_dir), first_user).write.mode("overwrite").parquet(f"{run}/history")
    recs = recommend.top_items_for_all_users(model, n).join(names(spark, table_dir), "artist_id").select(
        "user_id", "rank", "artist_id", "name", "url", "score"
    )
    return store_table(recs, f"{run}/recommendations")


def evaluate_artist_recommendations(spark: SparkSession, table_dir: str) -> DataFrame:
    """Where the held-out artists of :func:`recommend_artists` stand among all artists new
    to their listener, by the model and by popularity. Stores precision and recall at 10
    of both."""
    train, test = split.keyed_split(stored_plays(spark, table_dir), ["user_id", "artist_id"], SEED, 0.2)
    model, _ = implicit_model(train)
    run = new_run_dir(spark, "evaluate_artist_recommendations")
    ranked = store_table(recommend.rank_held_out(model, train, test), f"{run}/held_out_ranks")
    quality = recommend.precision_and_recall(ranked, "user_id", ["model_rank", "popularity_rank"], 10)
    quality.write.parquet(f"{run}/precision_and_recall")
    return ranked.select("user_id", "artist_id", "weight", "n_candidates", "model_rank", "popularity_rank")
