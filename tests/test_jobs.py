"""Laws of the end-to-end jobs on the scale tables."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from orchard.operators import parse
from orchard.plans import cars, census, cultivars, passengers, rentals


def test_income_forest_beats_majority_and_scores_consistently(spark, sf_mid):
    scored = census.classify_income_forest(spark, sf_mid).toPandas()
    acc = (scored.label == scored.prediction).mean()
    majority = max(scored.label.mean(), 1 - scored.label.mean())
    assert acc > majority
    assert scored.probability.between(0, 1).all()
    decided = scored[(scored.probability - 0.5).abs() > 1e-9]
    assert ((decided.probability > 0.5) == (decided.prediction == 1.0)).all()
    everyone = census.score_income_forest(spark, sf_mid)
    assert everyone.count() == census.clean_census(spark, sf_mid).count()
    assert everyone.select("person_id").distinct().count() == everyone.count()


def test_car_feature_vectors_layout(spark, sf_mid):
    vecs = cars.car_feature_vectors(spark, sf_mid).toPandas()
    lengths = vecs.features.map(len)
    assert lengths.nunique() == 1
    listings = cars.clean_listings(spark, sf_mid).toPandas()
    widths = [listings[c].nunique() + 1 for c in ["make", "num_of_doors", "body_style", "drive_wheels"]]
    cyl = listings["num_of_cylinders"].nunique() + 1
    assert lengths.iloc[0] == 5 + sum(widths) + cyl
    x = np.vstack(vecs.features.to_numpy())
    start = 0
    for w in widths:
        assert (x[:, start:start + w].sum(axis=1) == 1).all()
        start += w
    start += 2
    assert (x[:, start:start + cyl].sum(axis=1) == 1).all()


def test_pca_regression_comparison(spark, sf_mid):
    out = {(r.model, r.part): r for r in rentals.compare_rental_pca_regression(spark, sf_mid).collect()}
    assert len(out) == 4
    assert out[("raw", "train")].n == out[("pca", "train")].n
    assert out[("raw", "test")].n == out[("pca", "test")].n
    assert out[("pca", "train")].r2 <= out[("raw", "train")].r2 + 0.01


def test_segments_cover_every_passenger(spark, sf_mid):
    seg = passengers.segment_passengers(spark, sf_mid).toPandas()
    assert seg.n.sum() == passengers.clean_passengers(spark, sf_mid).count()
    assert len(seg) <= 8


def test_sparse_export_reads_back(spark, sf_mid):
    written = cultivars.export_cultivar_svm(spark, sf_mid)
    back = parse.parse_sparse_lines(written).withColumn("label", F.col("label").cast("int"))
    original = cultivars.parsed_lines(spark, sf_mid).rows
    assert back.exceptAll(original).count() == 0
    assert original.exceptAll(back).count() == 0
    assert written.where(F.col("line").rlike(r"(^| )\d+:0\.0( |$)")).count() == 0
