"""Laws of the recommendation jobs and of reports on fitted models."""

import os
import time

from itertools import combinations

import numpy as np
import pytest
from pyspark.ml.recommendation import ALSModel
from pyspark.sql import functions as F

from orchard.operators import overlap, split
from orchard.plans import census, cultivars, films, passengers, plays, rentals, streams
from orchard.runtime import shared_root
from orchard.sources import write_lines


def true_top(factors, key, other, n):
    """The best ``n`` scores of every key, from the factor vectors themselves."""
    sides = {side: rows.sort_values("id") for side, rows in factors.groupby("side")}
    keys, others = (np.stack(sides[s]["factors"]) for s in (key, other))
    return dict(zip(sides[key]["id"], -np.sort(-(keys @ others.T), axis=1)[:, :n]))


@pytest.mark.parametrize(
    "factors, recommend, key, n",
    [
        (films.als_explicit_factors, films.recommend_all_users, "user", 3),
        (films.als_explicit_factors, films.recommend_all_films, "item", 3),
        (plays.als_implicit_factors, plays.recommend_artists_all_users, "user", 10),
    ],
)
def test_lists_hold_the_true_best_scores(spark, sf_small, factors, recommend, key, n):
    vectors = factors(spark, sf_small).toPandas()
    assert set(vectors["factors"].map(len)) == {10}
    best = true_top(vectors, key, "item" if key == "user" else "user", n)
    found = recommend(spark, sf_small).toPandas()
    column = found.columns[0]
    assert set(found[column]) == set(best)
    for i, rows in found.groupby(column):
        rows = rows.sort_values("rank")
        assert list(rows["rank"]) == list(range(1, len(best[i]) + 1))
        assert np.allclose(rows["score"], best[i], atol=1e-3)


def test_one_user_with_catalogue(spark, sf_small):
    for job, item in ((films.recommend_with_catalog, "title"), (plays.recommend_implicit_with_catalog, "name")):
        found = job(spark, sf_small).toPandas().sort_values("rank")
        assert list(found["rank"]) == list(range(1, 11)) and found[item].notna().all()
        assert found["score"].is_monotonic_decreasing
        assert job(spark, sf_small, user_id=2**31 - 1).count() == 0


def test_history_beside_recommendations(spark, sf_small):
    found = plays.listening_vs_recommended(spark, sf_small).toPandas()
    past = plays.user_listening_history(spark, sf_small).where("rank <= 10").toPandas()
    assert set(found.kind) == {"history", "recommended"}
    assert list(found[found.kind == "history"].sort_values("rank").artist_id) == list(past.sort_values("rank").artist_id)


def test_explicit_model_beats_the_training_mean(spark, sf_mid):
    scored = films.score_held_out_ratings(spark, sf_mid).toPandas()
    mean = films.clean_ratings(spark, sf_mid).agg(F.avg("rating")).first()[0]
    assert np.sqrt(((scored.rating - scored.prediction) ** 2).mean()) < np.sqrt(((scored.rating - mean) ** 2).mean())
    lists = films.recommend_films(spark, sf_mid)
    assert lists.groupBy("user_id").count().where("count != 3").isEmpty()


def test_held_out_artists_score_above_unheard_ones(spark, sf_mid):
    before = set(_folders(spark, "recommend_artists"))
    lists = plays.recommend_artists(spark, sf_mid)
    assert lists.groupBy("user_id").agg(F.max("rank").alias("n")).where("n > 10").isEmpty()
    (run,) = set(_folders(spark, "recommend_artists")) - before
    held_out = spark.read.parquet(f"{run}/held_out_scores")
    heard = plays.clean_plays(spark, sf_mid)
    assert held_out.join(heard, ["user_id", "artist_id"], "left_anti").isEmpty()
    model, _ = plays.implicit_model(split.keyed_split(heard, ["user_id", "artist_id"], plays.SEED, 0.2)[0])
    everyone = heard.select("user_id").distinct().crossJoin(heard.select("artist_id").distinct())
    unheard = model.transform(everyone.join(heard, ["user_id", "artist_id"], "left_anti"))
    wins = held_out.join(unheard.select("user_id", F.col("prediction").alias("other")), "user_id")
    assert wins.agg(F.avg((F.col("prediction") > F.col("other")).cast("double"))).first()[0] > 0.5


def _folders(spark, name):
    root = f"{shared_root(spark)}/{name}"
    return [f"{root}/{x}" for x in os.listdir(root)] if os.path.isdir(root) else []


def test_clusters_members_and_centres_agree(spark, sf_mid):
    assigned = passengers.kmeans_passengers(spark, sf_mid).toPandas()
    again = passengers.kmeans_passengers(spark, sf_mid).toPandas()
    assert assigned.sort_values("passenger_id").values.tolist() == again.sort_values("passenger_id").values.tolist()
    centres = passengers.kmeans_centers(spark, sf_mid).toPandas().pivot(index="cluster", columns="feature", values="value")
    members = passengers.cluster_members(spark, sf_mid, 2).toPandas()
    assert set(members.passenger_id) == set(assigned[assigned.cluster == 2].passenger_id)
    features = members.drop(columns="passenger_id")
    assert np.allclose(features.mean(), centres.loc[2][features.columns])
    distances = [((features - centres.loc[c][features.columns]) ** 2).sum(axis=1) for c in centres.index]
    assert (distances[list(centres.index).index(2)] <= np.min(distances, axis=0) * (1 + 1e-6) + 1e-9).all()
    assert passengers.cluster_members(spark, sf_mid, 99).isEmpty()


def test_sparse_readings_are_classified_from_tables_and_files(spark, sf_mid, tmp_path):
    lines = spark.read.parquet(f"{sf_mid}/cultivar_svm.parquet").where("trim(line) != ''")
    write_lines(lines, "line", str(tmp_path / "svm"))
    for report in (cultivars.classify_cultivar_svm(spark, sf_mid), cultivars.classify_libsvm_file(spark, str(tmp_path / "svm"))):
        found = {(r.metric, r.label): r.value for r in report.collect()}
        assert found["n_train", None] + found["n_test", None] == lines.count()
        assert found["accuracy", None] > 0.7


def test_actual_and_predicted_rentals_give_the_reported_errors(spark, sf_mid):
    rows = rentals.rental_pca_actual_vs_predicted(spark, sf_mid).toPandas()
    report = {r.model: r for r in rentals.compare_rental_pca_regression(spark, sf_mid).where("part = 'test'").collect()}
    assert not rows.duplicated(["station_id", "dteday"]).any()
    for name in ("raw", "pca"):
        error = np.sqrt(((rows.cnt - rows[f"prediction_{name}"]) ** 2).mean())
        assert error == pytest.approx(report[name].rmse, rel=1e-3) and report[name].n == len(rows)


def test_forest_importance_names_every_slot(spark, sf_mid):
    found = census.income_forest_feature_importance(spark, sf_mid).toPandas().sort_values("position")
    assert list(found.position) == list(range(len(found))) and found.feature.is_unique
    assert found.importance.sum() == pytest.approx(1) and (found.importance >= 0).all()
    assert list(found.feature[:2]) == ["age", "education_num"]
    assert found.importance[1] > found[found.feature.str.match("race=|native_country=")].importance.sum()


def test_streamed_ratings_are_scored(spark, sf_small):
    scored = streams.stream_score_ratings(spark, sf_small).toPandas()
    assert len(scored) and np.allclose(scored.error, scored.prediction - scored.rating, atol=1e-5)


def test_overlap_splits_long_lists(spark, monkeypatch):
    monkeypatch.setattr(overlap, "PART_ITEMS", 16)
    uses = [(0, i) for i in range(200)] + [(u, (u * i * i) % 200) for u in range(1, 30) for i in range(1, 9)]
    users = {}
    for u, i in set(uses):
        users.setdefault(i, set()).add(u)
    pairs = {(a, b): len(users[a] & users[b]) for a, b in combinations(sorted(users), 2)}
    frame = spark.createDataFrame(sorted(set(uses)), "user int, item int")
    assert {(r.item, r.other): r.n_shared for r in overlap.shared_users(frame, "user", "item").collect()} == pairs
    both = {**pairs, **{(b, a): n for (a, b), n in pairs.items()}}
    share = {(a, b): n / len(users[a] | users[b]) for (a, b), n in both.items()}
    for item, rows in overlap.most_similar(frame, "user", "item", 5).toPandas().groupby("item"):
        best = sorted((b for a, b in share if a == item), key=lambda b: (-share[item, b], b))[:5]
        assert list(rows.sort_values("rank").other) == best


def test_artist_recommendations_beat_chance(spark, sf_mid):
    before = set(_folders(spark, "evaluate_artist_recommendations"))
    ranked = plays.evaluate_artist_recommendations(spark, sf_mid).toPandas().dropna()
    assert len(ranked) > 1000 and (ranked.model_rank / ranked.n_candidates).mean() < 0.5
    (run,) = set(_folders(spark, "evaluate_artist_recommendations")) - before
    table = {r.ranking: r for r in spark.read.parquet(f"{run}/precision_and_recall").collect()}
    hits = ranked.assign(hit=ranked.model_rank <= 10).groupby("user_id").hit
    assert table["model_rank"].precision == pytest.approx((hits.sum() / 10).mean())
    assert table["model_rank"].recall == pytest.approx(hits.mean().mean())


def test_film_recommender_is_tuned(spark, sf_small):
    before = set(_folders(spark, "tune_film_recommender"))
    grid = films.tune_film_recommender(spark, sf_small).toPandas()
    assert len(grid) == 9 and grid.is_best.sum() == 1
    best = grid[grid.is_best].iloc[0]
    assert best.avg_rmse == grid.avg_rmse.min() < films.clean_ratings(spark, sf_small).agg(F.stddev("rating")).first()[0]
    (run,) = set(_folders(spark, "tune_film_recommender")) - before
    assert ALSModel.load(f"{run}/best_model").rank == best["rank"]


def test_forecast_reads_no_later_counts(spark, sf_mid):
    found = rentals.backtest_station_rentals(spark, sf_mid).toPandas()
    assert found.forecast.notna().all() and np.isfinite(found.forecast).all()
    errors = {c: ((found.cnt - found[c]) ** 2).mean() for c in ("forecast", "baseline")}
    assert errors["forecast"] < errors["baseline"]
    days = rentals.clean_rentals(spark, sf_mid)
    train, test = days.where("dteday < '2024-12-04'"), days.where("dteday >= '2024-12-04'")
    test = test.unionByName(test.limit(1).withColumns({"station_id": F.lit(-1).cast("long"), "hum": F.lit(None).cast("double")}))
    changed = test.withColumns({"cnt": F.lit(7), "casual": F.lit(3), "registered": F.lit(4)})
    first, second = (
        rentals.forecast_rentals(train, rows).select("station_id", "dteday", "forecast").orderBy("station_id", "dteday").collect()
        for rows in (test, changed)
    )
    assert first == second and first[0].station_id == -1 and first[0].forecast > 0
    assert rentals.forecast_rentals(train.limit(0), test).where("forecast IS NOT NULL").isEmpty()


def test_grid_search_leaves_no_shuffle_files_of_its_fits(spark, sf_small):
    jvm = spark.sparkContext._jvm

    def n_files():
        return jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles().size()

    jvm.System.gc()
    time.sleep(2)
    before = n_files()
    films.tune_film_recommender(spark, sf_small)
    deadline = time.time() + 20
    while n_files() > before + 1000 and time.time() < deadline:
        time.sleep(0.5)
    assert n_files() <= before + 1000
