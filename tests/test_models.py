"""Fitted models checked by their laws: rules reproduce the tree, rows sit
nearest their cluster's mean, PCA directions are orthonormal, the
closed-form line equals Spark's fit, recommendations equal a brute-force
ranking of the factors."""

import numpy as np
import pytest
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import functions as F

from orchard.operators import models
from orchard.plans import cars, cultivars, films, passengers, rentals


def test_tree_rules_reproduce_predictions(spark, sf_small):
    rows = cultivars.parsed_lines(spark, sf_small).rows.cache()
    tree, labels = cultivars.fit_tree(rows, 3)
    nodes = models.tree_nodes(spark, tree, labels)
    node_rows = [r.asDict() for r in nodes.collect()]
    assert max(n["depth"] for n in node_rows) <= 3
    for n in node_rows:
        assert (n["feature"] is None) == (n["left_id"] is None) == (n["right_id"] is None)
    scored = cultivars.predict_labels(tree, labels, rows).withColumn(
        "by_rules", models.apply_tree_rules(rows, node_rows)
    )
    assert scored.where("prediction <> by_rules").count() == 0
    acc = scored.where("prediction = label").count() / scored.count()
    majority = rows.groupBy("label").count().agg(F.max("count")).first()[0] / rows.count()
    assert acc > majority
    rows.unpersist()


def test_classification_reports(spark, sf_mid):
    m = {(r.metric, r.label): r.value for r in cultivars.classify_cultivar_lines(spark, sf_mid).collect()}
    assert ("accuracy", None) in m and ("n_test", None) in m and ("n_train", None) in m
    assert all(0 <= m[(k, lab)] <= 1 for (k, lab) in m if k in ("precision", "recall", "f1"))
    t = {(r.metric, r.label): r.value for r in cultivars.classify_cultivar_table(spark, sf_mid).collect()}
    assert t[("weighted_f1", None)] >= 0.8


def test_kmeans_rows_nearest_their_cluster_mean(spark, sf_small):
    assigned = passengers.cluster_passengers(spark, sf_small).select(
        "passenger_id", "cluster", *passengers.SEGMENT_FEATURES
    ).toPandas()
    feats = passengers.SEGMENT_FEATURES
    assert assigned.cluster.nunique() <= 8
    centres = assigned.groupby("cluster")[feats].mean()
    x = assigned[feats].to_numpy()
    d = ((x[:, None, :] - centres.to_numpy()[None, :, :]) ** 2).sum(-1)
    own = d[np.arange(len(x)), [list(centres.index).index(c) for c in assigned.cluster]]
    assert (own <= d.min(axis=1) * (1 + 1e-6) + 1e-9).all()
    again = passengers.kmeans_passengers(spark, sf_small).toPandas()
    m = again.merge(assigned[["passenger_id", "cluster"]], on="passenger_id")
    assert (m.groupby("cluster_x").cluster_y.nunique() == 1).all()


def test_pca_directions_orthonormal_and_match_numpy(spark, sf_small):
    rows = rentals.complete_rentals(spark, sf_small)
    directions, ratios = models.pca_directions(rows, rentals.FEATURES, 8)
    assert np.allclose(directions.T @ directions, np.eye(8), atol=1e-8)
    assert all(a >= b - 1e-12 for a, b in zip(ratios, ratios[1:]))
    x = rows.select(*rentals.FEATURES).toPandas().to_numpy(dtype=float)
    vals, vecs = np.linalg.eigh(np.cov(x, rowvar=False))
    order = np.argsort(vals)[::-1]
    assert np.allclose(ratios, (vals[order] / vals.sum())[:8], atol=1e-8)
    for j in range(8):
        v = vecs[:, order[j]]
        v = v if v[np.argmax(np.abs(v))] > 0 else -v
        assert np.allclose(directions[:, j], v, atol=1e-6)
    proj = rentals.rental_pca_projection(spark, sf_small)
    assert proj.count() == 8 * rows.count()


def test_closed_form_elastic_net_matches_spark(spark, sf_mid):
    rows = cars.clean_listings(spark, sf_mid).cache()
    closed = models.elastic_net_line(rows, "engine_size", "price", 1.0, 0.8).first()
    vec = VectorAssembler(inputCols=["engine_size"], outputCol="features").transform(rows)
    fit = LinearRegression(labelCol="price", regParam=1.0, elasticNetParam=0.8, maxIter=100, tol=1e-10).fit(vec)
    assert closed.slope == pytest.approx(fit.coefficients[0], rel=1e-4)
    assert closed.intercept == pytest.approx(fit.intercept, rel=1e-4)
    rows.unpersist()


def test_price_regression_quality(spark, sf_mid):
    m = {r.metric: r.value for r in cars.regress_car_price(spark, sf_mid).collect()}
    assert m["test_r2"] > 0.6
    coef = cars.car_price_coefficients(spark, sf_mid).collect()
    assert len(coef) == m["n_features"] + 1
    assert all(abs(r.coefficient) < 1e-9 for r in coef if r.feature.endswith("=__unseen__"))


def test_tuning_grid(spark, sf_small):
    grid = cars.tune_car_price(spark, sf_small).toPandas()
    assert len(grid) == 27 and grid.is_best.sum() == 1
    assert grid.loc[grid.is_best, "avg_rmse"].iloc[0] == grid.avg_rmse.min()


def test_held_out_scoring_keeps_exactly_known_pairs(spark, sf_small):
    scored = films.score_held_out_ratings(spark, sf_small)
    train, test = films._split_ratings(spark, sf_small)
    known = test.join(train.select("user_id").distinct(), "user_id", "left_semi").join(
        train.select("film_id").distinct(), "film_id", "left_semi"
    )
    assert scored.select("user_id", "film_id").exceptAll(known.select("user_id", "film_id")).count() == 0
    assert known.select("user_id", "film_id").exceptAll(scored.select("user_id", "film_id")).count() == 0
    assert scored.where(F.isnan("prediction")).count() == 0
