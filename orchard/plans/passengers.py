"""Ship passengers: cleaning, group profiles and k-means segments."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.feature import StringIndexer, VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orchard.operators import ingest, models
from orchard.operators.metrics import silhouette_squared_euclidean
from orchard.runtime import new_run_dir, store_table
from orchard.sources import read_table

KMEANS_K, KMEANS_SEED = 8, 3
SEGMENT_FEATURES = ["survived", "pclass", "age", "fare", "sex_index", "embarked_index"]


def clean_passengers(spark: SparkSession, table_dir: str) -> DataFrame:
    return ingest.ingest_voyage_passengers(read_table(spark, table_dir, "voyage_passengers")).clean


def ingest_voyage_passengers(spark: SparkSession, table_dir: str) -> DataFrame:
    result = ingest.ingest_voyage_passengers(read_table(spark, table_dir, "voyage_passengers"))
    run = new_run_dir(spark, "ingest_voyage_passengers")
    result.quarantine.write.mode("overwrite").parquet(f"{run}/quarantine")
    return store_table(result.clean, f"{run}/passengers")


def passenger_group_profile(spark: SparkSession, table_dir: str) -> DataFrame:
    people = clean_passengers(spark, table_dir)
    overall = people.agg(
        F.avg("survived").alias("s"), F.avg("age").alias("a"), F.avg("fare").alias("f")
    ).first()
    return people.groupBy("pclass", "sex").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("survived").alias("survival_rate"),
        F.avg("age").alias("mean_age"),
        F.avg("fare").alias("mean_fare"),
    ).select(
        "*",
        F.lit(overall["s"]).cast("double").alias("all_survival_rate"),
        F.lit(overall["a"]).cast("double").alias("all_mean_age"),
        F.lit(overall["f"]).cast("double").alias("all_mean_fare"),
    )


def segment_features(people: DataFrame) -> DataFrame:
    """Add sex and embarkation indices (descending frequency, ties
    ascending) and the unscaled six-column ``features`` vector."""
    pipe = Pipeline(
        stages=[
            StringIndexer(inputCols=["sex", "embarked"], outputCols=["sex_index", "embarked_index"],
                          stringOrderType="frequencyDesc", handleInvalid="error"),
            VectorAssembler(inputCols=SEGMENT_FEATURES, outputCol="features"),
        ]
    )
    return pipe.fit(people).transform(people)


def cluster_passengers(spark: SparkSession, table_dir: str) -> DataFrame:
    """Every cleaned passenger with its k-means cluster (k 8, seed 3)."""
    prepared = models.spread_for_fitting(segment_features(clean_passengers(spark, table_dir)), ["passenger_id"]).persist()
    model = models.kmeans(KMEANS_K, KMEANS_SEED).fit(prepared)
    assigned = model.transform(prepared).withColumn("cluster", F.col("cluster").cast("int"))
    return assigned


def kmeans_passengers(spark: SparkSession, table_dir: str) -> DataFrame:
    return cluster_passengers(spark, table_dir).select("passenger_id", "cluster")


def cluster_members(spark: SparkSession, table_dir: str, cluster: int = 1) -> DataFrame:
    """The passengers of one k-means cluster with the features that it was built on."""
    members = cluster_passengers(spark, table_dir).where(F.col("cluster") == cluster)
    return members.select("passenger_id", *[F.col(c).cast("double").alias(c) for c in SEGMENT_FEATURES])


def kmeans_centers(spark: SparkSession, table_dir: str) -> DataFrame:
    """Centres as the members' means, one row per cluster and feature."""
    return models.cluster_means(cluster_passengers(spark, table_dir), "cluster", SEGMENT_FEATURES)


def segment_passengers(spark: SparkSession, table_dir: str) -> DataFrame:
    """Per-cluster sizes and means; stores the silhouette, the centres, the
    overall means and the member listing."""
    assigned = cluster_passengers(spark, table_dir)
    run = new_run_dir(spark, "segment_passengers")
    assigned = store_table(
        assigned.select("passenger_id", "cluster", *SEGMENT_FEATURES), f"{run}/members"
    )
    silhouette_squared_euclidean(assigned, "cluster", SEGMENT_FEATURES).write.mode("overwrite").parquet(
        f"{run}/silhouette"
    )
    models.cluster_means(assigned, "cluster", SEGMENT_FEATURES).write.mode("overwrite").parquet(f"{run}/centres")
    assigned.agg(*[F.avg(c).alias(c) for c in ["survived", "pclass", "age", "fare"]]).write.mode(
        "overwrite"
    ).parquet(f"{run}/overall_means")
    profile = assigned.groupBy("cluster").agg(
        F.count(F.lit(1)).alias("n"),
        *[F.avg(c).alias(c) for c in ["survived", "pclass", "age", "fare"]],
    )
    return store_table(profile, f"{run}/profile")
