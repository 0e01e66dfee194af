"""Census records: cleaning, category reports, encodings and the income
forest."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orchard.operators import features, ingest, models, profile, split
from orchard.operators.ingest import CENSUS_CATEGORIES
from orchard.operators.metrics import accuracy
from orchard.runtime import new_run_dir, store_table
from orchard.sources import read_table

SEED = 42
HIGH = ">50K"


def raw_census(spark: SparkSession, table_dir: str) -> DataFrame:
    return read_table(spark, table_dir, "census_people")


def clean_census(spark: SparkSession, table_dir: str) -> DataFrame:
    return ingest.ingest_census_people(raw_census(spark, table_dir)).clean


def ingest_census_people(spark: SparkSession, table_dir: str) -> DataFrame:
    raw = raw_census(spark, table_dir)
    result = ingest.ingest_census_people(raw)
    run = new_run_dir(spark, "ingest_census_people")
    clean = store_table(result.clean, f"{run}/people")
    result.quarantine.write.mode("overwrite").parquet(f"{run}/quarantine")
    raw.agg(
        F.count(F.lit(1)).alias("n_raw"), F.count_distinct("person_id").alias("n_distinct")
    ).withColumn("n_clean", F.lit(clean.count())).write.mode("overwrite").parquet(f"{run}/counts")
    return clean


def income_rate_by_category(spark: SparkSession, table_dir: str) -> DataFrame:
    return profile.grouped_rates(clean_census(spark, table_dir), CENSUS_CATEGORIES, F.col("income") == HIGH).select(
        "column_name", "value", "n", "n_high", "share_high"
    )


def category_index_census(spark: SparkSession, table_dir: str) -> DataFrame:
    return features.category_index(clean_census(spark, table_dir), CENSUS_CATEGORIES).select(
        "column_name", "value", "n", "idx"
    )


def income_label_index(spark: SparkSession, table_dir: str) -> DataFrame:
    counts = clean_census(spark, table_dir).groupBy("income").agg(F.count(F.lit(1)).alias("n"))
    # One row per distinct label: the window orders a handful of rows.
    order = Window.orderBy(F.col("n").desc(), F.col("income").asc())
    return counts.withColumn("idx", (F.row_number().over(order) - 1).cast("int"))


def one_hot_census(spark: SparkSession, table_dir: str) -> DataFrame:
    clean = clean_census(spark, table_dir)
    index = features.category_index(clean, CENSUS_CATEGORIES)
    return features.one_hot_slots(clean, "person_id", CENSUS_CATEGORIES, index)


def forest_pipeline() -> Pipeline:
    """Category encoding fitted on training rows, then a 20-tree, depth-10
    Gini forest on the binary label (1 for '>50K')."""
    return Pipeline(stages=features.census_feature_stages() + [models.random_forest(20, 10, SEED)])


def _labelled(df: DataFrame) -> DataFrame:
    return df.withColumn("label", (F.col("income") == HIGH).cast("double"))


def _scored(model, df: DataFrame) -> DataFrame:
    return model.transform(df).withColumn("probability", vector_to_array("probability")[1])


def fit_income_forest(spark: SparkSession, table_dir: str):
    train, test = split.keyed_split(_labelled(clean_census(spark, table_dir)), ["person_id"], SEED, 0.2)
    train = models.spread_for_fitting(train, ["person_id"]).persist()
    model = forest_pipeline().fit(train)
    train.unpersist()
    return model, test


def classify_income_forest(spark: SparkSession, table_dir: str) -> DataFrame:
    """Fit on the keyed 80%, store the model, the accuracy and the
    misclassified test rows, and return the scored test rows."""
    model, test = fit_income_forest(spark, table_dir)
    run = new_run_dir(spark, "classify_income_forest")
    model.write().overwrite().save(f"{run}/model")
    scored = store_table(
        _scored(model, test).select("person_id", "label", "prediction", "probability"), f"{run}/scored_test"
    )
    accuracy(scored).write.mode("overwrite").parquet(f"{run}/accuracy")
    scored.where(F.col("label") != F.col("prediction")).write.mode("overwrite").parquet(f"{run}/misclassified")
    return scored


def income_forest_feature_importance(spark: SparkSession, table_dir: str) -> DataFrame:
    """How much each named feature slot lowers the impurity in the income forest;
    shares add up to 1, and unused slots have 0."""
    model, _ = fit_income_forest(spark, table_dir)
    names, shares = features.census_feature_names(model), model.stages[-1].featureImportances.toArray()
    if len(names) != len(shares):
        raise ValueError(f"{len(names)} slot names for {len(shares)} importances")
    rows = [(i, name, float(share)) for i, (name, share) in enumerate(zip(names, shares))]
    return spark.createDataFrame(rows, "position int, feature string, importance double")


def score_with_stored_forest(people: DataFrame, model_path: str) -> DataFrame:
    """Score cleaned census rows with a stored forest pipeline: person_id,
    prediction (1 = '>50K') and the probability of '>50K'. Categories unseen
    in training encode as zeros."""
    model = PipelineModel.load(model_path)
    return _scored(model, people).select("person_id", "prediction", "probability")


def score_income_forest(spark: SparkSession, table_dir: str) -> DataFrame:
    model, _ = fit_income_forest(spark, table_dir)
    run = new_run_dir(spark, "score_income_forest")
    model.write().overwrite().save(f"{run}/model")
    scored = score_with_stored_forest(clean_census(spark, table_dir), f"{run}/model")
    return store_table(scored, f"{run}/scored")
