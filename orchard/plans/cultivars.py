"""Cultivar readings: parsing of comma-separated and sparse lines, sparse
export, and decision-tree classification with class reports."""

from __future__ import annotations

from functools import reduce

from pyspark.ml.feature import StringIndexer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orchard.operators import metrics, models, parse, split
from orchard.runtime import new_run_dir, store_table
from orchard.sources import read_libsvm, read_table, write_lines

SEED = 42


def parsed_lines(spark: SparkSession, table_dir: str) -> parse.Parsed:
    return parse.parse_labeled_csv_lines(read_table(spark, table_dir, "cultivar_lines"))


def parsed_svm(spark: SparkSession, table_dir: str) -> DataFrame:
    return parse.parse_sparse_lines(read_table(spark, table_dir, "cultivar_svm"))


def parse_cultivar_lines(spark: SparkSession, table_dir: str) -> DataFrame:
    result = parsed_lines(spark, table_dir)
    run = new_run_dir(spark, "parse_cultivar_lines")
    result.quarantine.write.mode("overwrite").parquet(f"{run}/quarantine")
    return result.rows


def parse_cultivar_svm(spark: SparkSession, table_dir: str) -> DataFrame:
    return parsed_svm(spark, table_dir)


def export_cultivar_svm(spark: SparkSession, table_dir: str) -> DataFrame:
    """Write parsed readings as sparse text lines and return (line_id, line)."""
    lines = parse.to_sparse_lines(parsed_lines(spark, table_dir).rows)
    run = new_run_dir(spark, "export_cultivar_svm")
    stored = store_table(lines, f"{run}/lines_by_id")
    write_lines(stored, "line", f"{run}/svm")
    return stored


def _label_indexer(label: str = "label"):
    return StringIndexer(inputCol=label, outputCol="label_index", stringOrderType="frequencyDesc",
                         handleInvalid="error")


def fit_tree(train: DataFrame, max_depth: int):
    """Index labels by frequency over ``train`` and fit a Gini tree.
    Returns the tree, the label indexer and the original labels by index."""
    indexer = _label_indexer().fit(train.withColumn("label", F.col("label").cast("string")))
    prepared = indexer.transform(train.withColumn("label", F.col("label").cast("string")))
    prepared = models.spread_for_fitting(prepared.withColumn("features", array_to_vector("features")), ["line_id"]).persist()
    tree = models.decision_tree(max_depth, 32, SEED).fit(prepared)
    prepared.unpersist()
    labels = [int(float(v)) for v in indexer.labels]
    return tree, labels


def predict_labels(tree, labels: list[int], rows: DataFrame) -> DataFrame:
    """Append the predicted original label as ``prediction``."""
    mapping = F.create_map(*[x for i, v in enumerate(labels) for x in (F.lit(float(i)), F.lit(v))])
    scored = tree.transform(rows.withColumn("features", array_to_vector("features")))
    return scored.withColumn("prediction", mapping[F.col("prediction")].cast("int")).withColumn(
        "features", vector_to_array("features")
    )


def cultivar_tree_rules(spark: SparkSession, table_dir: str) -> DataFrame:
    """Depth-3 Gini tree on all parsed lines, one row per node."""
    rows = parsed_lines(spark, table_dir).rows
    tree, labels = fit_tree(rows, 3)
    return models.tree_nodes(spark, tree, labels)


def _class_report(scored: DataFrame, n_train: int) -> DataFrame:
    per = metrics.class_metrics(scored, "label", "prediction")
    per_rows = per.select(
        F.inline(
            F.array(
                F.struct(F.lit("precision").alias("metric"), F.col("class").cast("int").alias("label"), F.col("precision").alias("value")),
                F.struct(F.lit("recall").alias("metric"), F.col("class").cast("int").alias("label"), F.col("recall").alias("value")),
                F.struct(F.lit("f1").alias("metric"), F.col("class").cast("int").alias("label"), F.col("f1").alias("value")),
            )
        )
    )
    acc = metrics.accuracy(scored, "label", "prediction").select(
        F.inline(
            F.array(
                F.struct(F.lit("accuracy").alias("metric"), F.lit(None).cast("int").alias("label"), F.col("accuracy").alias("value")),
                F.struct(F.lit("n_test").alias("metric"), F.lit(None).cast("int").alias("label"), F.col("n").cast("double").alias("value")),
                F.struct(F.lit("n_train").alias("metric"), F.lit(None).cast("int").alias("label"), F.lit(float(n_train)).alias("value")),
            )
        )
    )
    return acc.unionByName(per_rows)


def _classify(spark, rows: DataFrame, max_depth: int, test_share: float, name: str) -> DataFrame:
    train, test = split.keyed_split(rows, ["line_id"], SEED, test_share)
    train = train.persist()
    tree, labels = fit_tree(train, max_depth)
    run = new_run_dir(spark, name)
    scored = store_table(
        predict_labels(tree, labels, test).select("line_id", F.col("label").cast("int").alias("label"), "prediction"),
        f"{run}/scored_test",
    )
    metrics.confusion_counts(scored).write.mode("overwrite").parquet(f"{run}/confusion")
    models.tree_nodes(spark, tree, labels).write.mode("overwrite").parquet(f"{run}/tree_rules")
    report = _class_report(scored, train.count())
    train.unpersist()
    return store_table(report, f"{run}/metrics")


def classify_cultivar_lines(spark: SparkSession, table_dir: str) -> DataFrame:
    """Depth-3 tree on comma-separated lines, keyed 70/30 split."""
    return _classify(spark, parsed_lines(spark, table_dir).rows, 3, 0.3, "classify_cultivar_lines")


def classify_cultivar_svm(spark: SparkSession, table_dir: str) -> DataFrame:
    """Depth-5 tree on sparse lines, keyed 70/30 split."""
    rows = parsed_svm(spark, table_dir).withColumn("label", F.col("label").cast("int"))
    return _classify(spark, rows, 5, 0.3, "classify_cultivar_svm")


def classify_libsvm_file(spark: SparkSession, path: str) -> DataFrame:
    """Depth-5 tree on LIBSVM text files of readings. Lines have no id, so a hash of
    their content decides the 70/30 split; repeated lines all count."""
    rows = read_libsvm(spark, path, parse.N_READINGS).select(
        F.col("label").cast("int").alias("label"), vector_to_array("features").alias("features")
    )
    return _classify(spark, rows.withColumn("line_id", F.xxhash64("label", "features")), 5, 0.3, "classify_libsvm_file")


def classify_cultivar_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """Depth-3 tree with labels indexed by frequency over training rows,
    keyed 80/20 split; reports weighted F1, accuracy, n_test and per-label
    F1, and stores the label index."""
    rows = parsed_lines(spark, table_dir).rows
    train, test = split.keyed_split(rows, ["line_id"], SEED, 0.2)
    train = train.persist()
    tree, labels = fit_tree(train, 3)
    run = new_run_dir(spark, "classify_cultivar_table")
    spark.createDataFrame(list(enumerate(labels)), "idx int, label int").write.mode("overwrite").parquet(
        f"{run}/label_index"
    )
    scored = predict_labels(tree, labels, test).select(F.col("label").cast("int").alias("label"), "prediction")
    weighted = metrics.weighted_metrics(scored)
    acc = metrics.accuracy(scored)
    per = metrics.class_metrics(scored)
    parts = [
        weighted.select(F.lit("weighted_f1").alias("metric"), F.lit(None).cast("int").alias("label"), F.col("weighted_f1").alias("value")),
        acc.select(F.lit("accuracy").alias("metric"), F.lit(None).cast("int").alias("label"), F.col("accuracy").alias("value")),
        acc.select(F.lit("n_test").alias("metric"), F.lit(None).cast("int").alias("label"), F.col("n").cast("double").alias("value")),
        per.select(F.lit("f1").alias("metric"), F.col("class").cast("int").alias("label"), F.col("f1").alias("value")),
    ]
    out = store_table(reduce(DataFrame.unionByName, parts), f"{run}/metrics")
    train.unpersist()
    return out
