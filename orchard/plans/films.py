"""Film ratings: ingestion, catalogue reports, approximate reports and
explicit-feedback recommendations."""

from __future__ import annotations

from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.tuning import ParamGridBuilder
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orchard.functions.time import utc_instant
from orchard.operators import approx, ingest, parse, ranking, recommend, split
from orchard.operators.metrics import regression_errors
from orchard.runtime import new_run_dir, store_table
from orchard.sources import read_table

SEED = 42


def raw_ratings(spark: SparkSession, table_dir: str) -> DataFrame:
    return read_table(spark, table_dir, "film_ratings")


def films(spark: SparkSession, table_dir: str) -> DataFrame:
    return read_table(spark, table_dir, "films")


def clean_ratings(spark: SparkSession, table_dir: str, user_id: int | None = None) -> DataFrame:
    """Valid ratings, one latest rating per (user_id, film_id), of all users or one."""
    raw = raw_ratings(spark, table_dir)
    if user_id is not None:
        raw = raw.where(F.col("user_id") == F.lit(user_id).cast("long"))
    return ingest.ingest_film_ratings(raw, films(spark, table_dir)).clean


def stored_ratings(spark: SparkSession, table_dir: str) -> DataFrame:
    """The valid ratings, cleaned once and stored for jobs that read them often."""
    return store_table(clean_ratings(spark, table_dir), new_run_dir(spark, "clean_ratings"))


def titles(spark: SparkSession, table_dir: str) -> DataFrame:
    return films(spark, table_dir).select(
        F.col("film_id").try_cast("int").alias("film_id"),
        parse.strip_blanks(F.col("title")).alias("title"),
        F.col("genres"),
    )


def ingest_film_ratings(spark: SparkSession, table_dir: str) -> DataFrame:
    """Validate the feed, store the quarantine, the typed latest-per-pair
    table and the row counts, and return the stored table.

    The feed is read twice (quarantine, then table); the counts come from
    the stored outputs and the Parquet row count of the feed."""
    run = new_run_dir(spark, "ingest_film_ratings")
    raw = raw_ratings(spark, table_dir)
    result = ingest.ingest_film_ratings(raw, films(spark, table_dir))
    quarantine = store_table(result.quarantine, f"{run}/quarantine")
    clean = store_table(result.clean, f"{run}/ratings")
    n_input, n_invalid, n_kept = raw.count(), quarantine.count(), clean.count()
    spark.createDataFrame(
        [(n_input, n_input - n_invalid, n_invalid, n_input - n_invalid - n_kept, n_kept)],
        "n_input long, n_valid long, n_invalid long, n_superseded long, n_kept long",
    ).write.mode("overwrite").parquet(f"{run}/counts")
    return clean


def unify_film_ids(spark: SparkSession, table_dir: str) -> DataFrame:
    """The latest rating per user and film, with films that the catalogue lists under
    several ids counted as one. The table of replaced ids is stored."""
    replaced = store_table(parse.replaced_film_ids(films(spark, table_dir)), new_run_dir(spark, "replaced_film_ids"))
    ratings = raw_ratings(spark, table_dir).select("user_id", "film_id", "rating", "rated_at")
    valid = ingest.valid_film_ratings(ratings, films(spark, table_dir))
    unified = valid.join(replaced, "film_id", "left").withColumn("film_id", F.coalesce("kept_id", "film_id"))
    return ingest.latest_rating_per_pair(unified)


def film_rating_stats(spark: SparkSession, table_dir: str) -> DataFrame:
    """Per rated film: count, mean, sample stddev, min and max rating."""
    per_film = clean_ratings(spark, table_dir).groupBy("film_id").agg(
        F.count(F.lit(1)).alias("n_ratings"),
        F.avg("rating").alias("mean_rating"),
        F.stddev_samp("rating").alias("stddev_rating"),
        F.min("rating").alias("min_rating"),
        F.max("rating").alias("max_rating"),
    )
    return per_film.join(titles(spark, table_dir).select("film_id", "title"), "film_id").select(
        "film_id", "title", "n_ratings", "mean_rating", "stddev_rating", "min_rating", "max_rating"
    )


def top_films_by_raters(spark: SparkSession, table_dir: str, n: int = 10) -> DataFrame:
    """The n films rated by most distinct users (ties: smaller film_id)."""
    per_film = clean_ratings(spark, table_dir).groupBy("film_id").agg(
        F.count(F.lit(1)).alias("n_raters"), F.avg("rating").alias("mean_rating")
    )
    top = ranking.top_rows(per_film, n, [F.col("n_raters").desc(), F.col("film_id").asc()])
    return top.join(titles(spark, table_dir).select("film_id", "title"), "film_id").select(
        "rank", "film_id", "title", "n_raters", "mean_rating"
    )


def _default_user(spark: SparkSession, table_dir: str) -> int | None:
    """The smallest user_id with a valid rating."""
    valid = ingest.valid_film_ratings(raw_ratings(spark, table_dir), films(spark, table_dir))
    return valid.agg(F.min("user_id")).first()[0]


def user_film_history(spark: SparkSession, table_dir: str, user_id: int | None = None) -> DataFrame:
    """The films one user rated, best rated first (then latest, then
    film_id). Default user: the smallest user_id."""
    if user_id is None:
        user_id = _default_user(spark, table_dir)
    if user_id is None:
        user_id = 0  # no user has this id, so the history is empty
    mine = clean_ratings(spark, table_dir, user_id).join(titles(spark, table_dir), "film_id")
    ranked = ranking.rank_all(mine, [F.col("rating").desc(), F.col("rated_at").desc(), F.col("film_id").asc()])
    return ranked.select("rank", "film_id", "title", "genres", "rating", "rated_at")


def genre_rating_summary(spark: SparkSession, table_dir: str) -> DataFrame:
    """Per genre: rated films, ratings and mean rating. Ratings are first
    reduced to one row per film, then spread over the film's genres."""
    per_film = clean_ratings(spark, table_dir).groupBy("film_id").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("rating").alias("_s")
    )
    genres = parse.film_genres(films(spark, table_dir).select(F.col("film_id").try_cast("int").alias("film_id"), "genres"))
    return (
        per_film.join(genres, "film_id")
        .groupBy("genre")
        .agg(
            F.count(F.lit(1)).alias("n_films"),
            F.sum("_n").alias("n_ratings"),
            (F.sum("_s") / F.sum("_n")).alias("mean_rating"),
        )
    )


def user_rating_activity(spark: SparkSession, table_dir: str) -> DataFrame:
    return clean_ratings(spark, table_dir).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n_ratings"),
        F.avg("rating").alias("mean_rating"),
        F.min("rated_at").alias("first_rated_at"),
        F.max("rated_at").alias("last_rated_at"),
    )


def rater_retention_by_cohort(spark: SparkSession, table_dir: str) -> DataFrame:
    """Users by the month of their first rating, and the share of them that rates again in
    each later month. A user's months are a short set, however many ratings it has."""
    month = F.trunc(F.col("rated_at").cast("timestamp_ntz").cast("date"), "month")
    rated = raw_ratings(spark, table_dir).where(F.col("rating").between(0.5, 5.0))
    months = rated.groupBy("user_id").agg(F.collect_set(month).alias("months"))
    active = months.select(F.array_min("months").alias("cohort_month"), F.explode("months").alias("month"))
    since = F.months_between("month", "cohort_month").cast("int").alias("months_since")
    counts = active.groupBy("cohort_month", since).agg(F.count("*").alias("n_active"))
    cohorts = counts.where("months_since = 0").select("cohort_month", F.col("n_active").alias("cohort_size"))
    return counts.join(cohorts, "cohort_month").select(
        "cohort_month", "months_since", "n_active", "cohort_size", (F.col("n_active") / F.col("cohort_size")).alias("retention")
    )


def approx_film_rating_quantiles(spark: SparkSession, table_dir: str) -> DataFrame:
    """Per film: exact count and approximate quartiles (rank error 1e-4·n)."""
    q = approx.approx_quantiles_by_key(clean_ratings(spark, table_dir), ["film_id"], "rating", [0.25, 0.5, 0.75])
    return q.select(
        "film_id",
        F.col("n").alias("n_ratings"),
        F.element_at("quantiles", 1).alias("q1"),
        F.element_at("quantiles", 2).alias("median"),
        F.element_at("quantiles", 3).alias("q3"),
    )


def approx_distinct_raters(spark: SparkSession, table_dir: str) -> DataFrame:
    """Per (film, UTC year): approximate distinct raters (HLL++, rsd 1%)."""
    rows = raw_ratings(spark, table_dir).where(F.col("rating").isNotNull())
    est = approx.approx_distinct_by_key(rows, ["film_id", F.year("rated_at").alias("year")], "user_id", rsd=0.01)
    return est.select("film_id", "year", F.col("approx_distinct").alias("approx_raters"))


def approx_heavy_films(spark: SparkSession, table_dir: str, support: float = 0.01) -> DataFrame:
    """Films drawing at least ``support`` of all rating rows (Misra-Gries)."""
    return approx.heavy_hitters(raw_ratings(spark, table_dir), "film_id", support)


def sample_film_ratings(spark: SparkSession, table_dir: str, fraction: float = 0.01, seed: int = SEED) -> DataFrame:
    """A reproducible Bernoulli sample of rating rows."""
    return approx.sample_rows(raw_ratings(spark, table_dir), fraction, seed).select(
        "user_id", "film_id", "rating", utc_instant("rated_at").alias("rated_at")
    )


def keyed_train_test_split(spark: SparkSession, table_dir: str, seed: int = SEED, test_share: float = 0.2) -> DataFrame:
    return split.mark_test_rows(
        clean_ratings(spark, table_dir), ["user_id", "film_id"], seed, test_share
    ).select("user_id", "film_id", "rating", "is_test")


def parse_film_catalog(spark: SparkSession, table_dir: str) -> DataFrame:
    return parse.parse_film_catalog(films(spark, table_dir))


# Explicit model settings.
RANK, MAX_ITER, REG = 10, 5, 0.1


def explicit_model(ratings: DataFrame):
    """Rank-10 explicit ALS: 5 iterations, regularisation 0.1, seeded."""
    est = recommend.als("user_id", "film_id", "rating", rank=RANK, max_iter=MAX_ITER, reg_param=REG, seed=SEED)
    return recommend.fit_als(ratings, est)


def als_explicit_factors(spark: SparkSession, table_dir: str) -> DataFrame:
    """Fit the explicit model and store its user and film factor tables."""
    model = explicit_model(stored_ratings(spark, table_dir))
    run = new_run_dir(spark, "als_explicit")
    model.write().overwrite().save(f"{run}/model")
    return store_table(recommend.factor_table(model), f"{run}/factors")


def recommend_all_users(spark: SparkSession, table_dir: str, n: int = 3) -> DataFrame:
    model = explicit_model(stored_ratings(spark, table_dir))
    return recommend.top_items_for_all_users(model, n).select("user_id", "rank", "film_id", "score")


def recommend_all_films(spark: SparkSession, table_dir: str, n: int = 3) -> DataFrame:
    model = explicit_model(stored_ratings(spark, table_dir))
    return recommend.top_users_for_all_items(model, n).select("film_id", "rank", "user_id", "score")


def recommend_user_subset(spark: SparkSession, table_dir: str, user_ids: list[int] | None = None, n: int = 5) -> DataFrame:
    """Top n films for listed users. Default list: the three smallest
    user_ids (one listed twice) and the unknown id 0."""
    ratings = stored_ratings(spark, table_dir)
    if user_ids is None:
        smallest = [r[0] for r in ratings.select("user_id").distinct().orderBy("user_id").limit(3).collect()]
        user_ids = smallest + smallest[:1] + [0]
    model = explicit_model(ratings)
    users = spark.createDataFrame([(int(u),) for u in user_ids], "user_id int")
    return recommend.top_items_for_users(model, users, n).select("user_id", "rank", "film_id", "score")


def recommend_with_catalog(spark: SparkSession, table_dir: str, user_id: int | None = None, n: int = 10) -> DataFrame:
    """One user's top n films with title and genres, best first."""
    ratings = stored_ratings(spark, table_dir)
    if user_id is None:
        user_id = ratings.agg(F.min("user_id")).first()[0]
    model = explicit_model(ratings)
    users = spark.createDataFrame([(int(user_id),)], "user_id int")
    recs = recommend.top_items_for_users(model, users, n)
    return recs.join(titles(spark, table_dir), "film_id").select(
        "rank", "film_id", "title", "genres", "score"
    )


def _split_ratings(spark: SparkSession, table_dir: str):
    return split.keyed_split(stored_ratings(spark, table_dir), ["user_id", "film_id"], SEED, 0.2)


def score_held_out_ratings(spark: SparkSession, table_dir: str) -> DataFrame:
    """Fit on the keyed training part and score test pairs whose user and
    film both occur in training; stores the RMSE beside the scores."""
    train, test = _split_ratings(spark, table_dir)
    model = explicit_model(train)
    scored = model.transform(test).select("user_id", "film_id", "rating", "prediction")
    run = new_run_dir(spark, "score_held_out_ratings")
    stored = store_table(scored, f"{run}/scored")
    regression_errors(stored, "rating", "prediction").write.mode("overwrite").parquet(f"{run}/rmse")
    return stored


def recommend_films(spark: SparkSession, table_dir: str) -> DataFrame:
    """Train on the keyed 80% part, store the held-out RMSE (and that of the
    training mean) and the top 3 users per film, and return every training
    user's top 3 films."""
    train, test = _split_ratings(spark, table_dir)
    model = explicit_model(train)
    run = new_run_dir(spark, "recommend_films")
    scored = store_table(model.transform(test), f"{run}/held_out_scores")
    mean_rating = train.agg(F.avg("rating")).first()[0]
    errors = regression_errors(scored, "rating", "prediction").withColumn("model", F.lit("als")).unionByName(
        regression_errors(scored.withColumn("_mean", F.lit(mean_rating)), "rating", "_mean").withColumn(
            "model", F.lit("training_mean")
        )
    )
    errors.write.mode("overwrite").parquet(f"{run}/held_out_rmse")
    recommend.top_users_for_all_items(model, 3).write.mode("overwrite").parquet(f"{run}/top_users_per_film")
    recs = recommend.top_items_for_all_users(model, 3).select("user_id", "rank", "film_id", "score")
    return store_table(recs, f"{run}/recommendations")


# Search grid of the explicit model: factors × regularisation.
GRID_RANK = [5, 10, 20]
GRID_REG = [0.01, 0.1, 1.0]
FOLD_SEED = 7


def tune_film_recommender(spark: SparkSession, table_dir: str, parallelism: int = 4) -> DataFrame:
    """3-fold cross-validation of the explicit model over the 9-point grid, on folds that a
    seeded hash of (user, film) decides. Stores the grid and the best setting (ties: fewer
    factors, then less regularisation) refitted on all ratings."""
    ratings = split.assign_folds(stored_ratings(spark, table_dir), ["user_id", "film_id"], 3, FOLD_SEED)
    estimator = recommend.with_blocks(recommend.als("user_id", "film_id", "rating", max_iter=MAX_ITER, seed=SEED), ratings)
    grid = ParamGridBuilder().addGrid(estimator.rank, GRID_RANK).addGrid(estimator.regParam, GRID_REG).build()
    rmse = RegressionEvaluator(labelCol="rating", predictionCol="prediction", metricName="rmse")
    errors = recommend.cross_validate(ratings, "fold", 3, estimator, grid, rmse, parallelism)
    rows = [(p[estimator.rank], p[estimator.regParam], error) for p, error in zip(grid, errors)]
    best = min(rows, key=lambda r: (r[2], r[0], r[1]))
    run = new_run_dir(spark, "tune_film_recommender")
    estimator.fit(ratings, grid[rows.index(best)]).write().save(f"{run}/best_model")
    table = spark.createDataFrame([(*r, r == best) for r in rows], "rank int, reg_param double, avg_rmse double, is_best boolean")
    return store_table(table, f"{run}/grid")
