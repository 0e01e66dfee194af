"""Used-car adverts: cleaning, price reports and elastic-net price models."""

from __future__ import annotations

from itertools import product
from multiprocessing.pool import ThreadPool

from pyspark.ml import Pipeline
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orchard.operators import features, ingest, models, split
from orchard.operators.metrics import regression_errors
from orchard.runtime import new_run_dir, store_table
from orchard.sources import read_table

SEED = 42
FOLD_SEED = 7


def raw_listings(spark: SparkSession, table_dir: str) -> DataFrame:
    return read_table(spark, table_dir, "car_listings")


def clean_listings(spark: SparkSession, table_dir: str) -> DataFrame:
    return ingest.ingest_car_listings(raw_listings(spark, table_dir)).clean


def ingest_car_listings(spark: SparkSession, table_dir: str) -> DataFrame:
    """Store the typed table, the quarantine (raw rows unchanged) and the
    raw / distinct / clean row counts; return the stored typed table."""
    raw = raw_listings(spark, table_dir)
    result = ingest.ingest_car_listings(raw)
    run = new_run_dir(spark, "ingest_car_listings")
    clean = store_table(result.clean, f"{run}/listings")
    result.quarantine.write.mode("overwrite").parquet(f"{run}/quarantine")
    raw.agg(
        F.count(F.lit(1)).alias("n_raw"), F.count_distinct("listing_id").alias("n_distinct")
    ).withColumn("n_clean", F.lit(clean.count())).write.mode("overwrite").parquet(f"{run}/counts")
    return clean


def car_price_by_make(spark: SparkSession, table_dir: str) -> DataFrame:
    return clean_listings(spark, table_dir).groupBy("make").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("price").alias("mean_price"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
    )


def car_feature_vectors(spark: SparkSession, table_dir: str) -> DataFrame:
    return features.car_feature_vectors(clean_listings(spark, table_dir))


def price_engine_size_elastic_net(spark: SparkSession, table_dir: str) -> DataFrame:
    """Price on engine size alone: elastic net, penalty 1.0, L1 share 0.8."""
    return models.elastic_net_line(clean_listings(spark, table_dir), "engine_size", "price", 1.0, 0.8)


def price_pipeline(max_iter: int = 100, reg_param: float = 1.0, elastic_net_param: float = 0.8) -> Pipeline:
    """Feature preparation and elastic-net regression as one pipeline."""
    lr = models.elastic_net(max_iter, reg_param, elastic_net_param, label="price")
    return Pipeline(stages=features.car_feature_stages() + [lr])


def _train_test(spark: SparkSession, table_dir: str):
    return split.keyed_split(clean_listings(spark, table_dir), ["listing_id"], SEED, 0.2)


def _fit_price_model(spark, table_dir):
    train, test = _train_test(spark, table_dir)
    train = models.spread_for_fitting(train, ["listing_id"]).persist()
    return price_pipeline().fit(train), train, test


def coefficient_table(spark: SparkSession, model) -> DataFrame:
    """(position, feature, coefficient) per slot, plus (-1, intercept)."""
    lr = model.stages[-1]
    names = features.car_feature_names(model)
    if len(names) != lr.numFeatures:
        raise ValueError(f"{len(names)} slot names for {lr.numFeatures} coefficients")
    rows = [(i, n, float(c)) for i, (n, c) in enumerate(zip(names, lr.coefficients.toArray()))]
    rows.append((-1, "intercept", float(lr.intercept)))
    return spark.createDataFrame(rows, "position int, feature string, coefficient double")


def regress_car_price(spark: SparkSession, table_dir: str) -> DataFrame:
    """Fit on the keyed 80% of cleaned listings; store coefficients and the
    test rows' actual and predicted prices; return the metrics table."""
    model, train, test = _fit_price_model(spark, table_dir)
    run = new_run_dir(spark, "regress_car_price")
    scored_test = model.transform(test).select("listing_id", "price", "prediction")
    scored_test = store_table(
        scored_test.withColumn("residual", F.col("price") - F.col("prediction")), f"{run}/actual_vs_predicted"
    )
    coefficient_table(spark, model).write.mode("overwrite").parquet(f"{run}/coefficients")
    tr = regression_errors(model.transform(train), "price", "prediction").first()
    te = regression_errors(scored_test, "price", "prediction").first()
    n_features = len(model.stages[-1].coefficients)
    rows = [
        ("train_r2", tr["r2"]), ("train_rmse", tr["rmse"]),
        ("test_r2", te["r2"]), ("test_rmse", te["rmse"]),
        ("n_features", float(n_features)), ("n_train", float(tr["n"])), ("n_test", float(te["n"])),
    ]
    train.unpersist()
    return store_table(spark.createDataFrame(rows, "metric string, value double"), f"{run}/metrics")


def car_price_coefficients(spark: SparkSession, table_dir: str) -> DataFrame:
    model, train, _ = _fit_price_model(spark, table_dir)
    out = coefficient_table(spark, model)
    train.unpersist()
    return out


# Search grid: iterations × regularisation × L1 share.
GRID_MAX_ITER = [10, 50, 100]
GRID_REG_PARAM = [0.1, 0.3, 1.0]
GRID_ELASTIC_NET = [0.0, 0.8, 1.0]


def tune_car_price(spark: SparkSession, table_dir: str, parallelism: int = 8) -> DataFrame:
    """3-fold cross-validation of the regression over the 27-point grid.

    Folds are a seeded hash of listing_id (a different seed from the
    train/test split). Features are fitted once per fold, on the rows that
    train it, and every point of the grid then fits the regression alone. The
    best setting (ties: less regularisation, then L1 share, then iterations),
    refitted on all training rows, is stored."""
    train, _ = _train_test(spark, table_dir)
    train = models.spread_for_fitting(split.assign_folds(train, ["listing_id"], 3, FOLD_SEED), ["listing_id"]).persist()
    grid = list(product(GRID_MAX_ITER, GRID_REG_PARAM, GRID_ELASTIC_NET))
    evaluator = RegressionEvaluator(labelCol="price", predictionCol="prediction", metricName="rmse")
    total = [0.0] * len(grid)
    for fold in range(3):
        preparation = Pipeline(stages=features.car_feature_stages()).fit(train.where(F.col("fold") != fold))
        prepared = preparation.transform(train).select("fold", "features", "price").persist()
        fitting, held_out = prepared.where(F.col("fold") != fold), prepared.where(F.col("fold") == fold)

        def rmse(point: tuple[int, float, float]) -> float:
            model = models.elastic_net(*point, label="price").fit(fitting)
            return evaluator.evaluate(model.transform(held_out))

        with ThreadPool(parallelism) as pool:
            total = [t + x for t, x in zip(total, pool.map(rmse, grid))]
        prepared.unpersist()
    rows = [(*point, t / 3) for point, t in zip(grid, total)]
    best = min(rows, key=lambda r: (r[3], r[1], r[2], r[0]))
    table = spark.createDataFrame(
        [(*r, r == best) for r in rows],
        "max_iter int, reg_param double, elastic_net_param double, avg_rmse double, is_best boolean",
    )
    run = new_run_dir(spark, "tune_car_price")
    price_pipeline(*best[:3]).fit(train).write().overwrite().save(f"{run}/best_model")
    spark.createDataFrame([best[:3]], "max_iter int, reg_param double, elastic_net_param double").write.mode(
        "overwrite"
    ).parquet(f"{run}/best_params")
    train.unpersist()
    return store_table(table, f"{run}/grid")
