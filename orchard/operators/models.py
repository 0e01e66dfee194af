"""Model fitting and model-to-table reports.

Fitting uses Spark ML estimators; this module adds what they lack as
tables: tree structure as one row per node, PCA directions with a fixed
sign, closed-form line fits, and cluster centres as members' means."""

from __future__ import annotations

import math

import numpy as np
from pyspark.ml.classification import DecisionTreeClassifier, RandomForestClassifier
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import PCA, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orchard.runtime import new_run_dir, store_table


#: Fewest partitions of a training set, and the rows that add another one.
MIN_FIT_PARTITIONS = 8
ROWS_PER_FIT_PARTITION = 100_000


def spread_for_fitting(df: DataFrame, keys: list[str]) -> DataFrame:
    """Store the training rows once and deal them out by ``keys`` for a fit that
    reads them many times.

    The number of partitions and the rows and their order in each follow from the
    rows alone, not from the cluster's cores or the files, because seeded fits draw
    rows by partition and position."""
    stored = store_table(df, new_run_dir(df.sparkSession, "training_rows"))
    n = max(MIN_FIT_PARTITIONS, -(-stored.count() // ROWS_PER_FIT_PARTITION))
    return stored.repartition(n, *keys).sortWithinPartitions(*keys)


def decision_tree(max_depth: int, max_bins: int = 32, seed: int = 42, label: str = "label_index",
                  features: str = "features") -> DecisionTreeClassifier:
    """Gini classification tree over continuous features."""
    return DecisionTreeClassifier(
        labelCol=label, featuresCol=features, maxDepth=max_depth, maxBins=max_bins,
        impurity="gini", seed=seed,
    )


def random_forest(num_trees: int = 20, max_depth: int = 10, seed: int = 42, label: str = "label",
                  features: str = "features") -> RandomForestClassifier:
    return RandomForestClassifier(
        labelCol=label, featuresCol=features, numTrees=num_trees, maxDepth=max_depth,
        impurity="gini", seed=seed,
    )


def elastic_net(max_iter: int = 100, reg_param: float = 1.0, elastic_net_param: float = 0.8,
                label: str = "label", features: str = "features") -> LinearRegression:
    """Linear regression with standardised features and an intercept."""
    return LinearRegression(
        labelCol=label, featuresCol=features, maxIter=max_iter, regParam=reg_param,
        elasticNetParam=elastic_net_param, standardization=True, fitIntercept=True,
    )


def tree_nodes(spark: SparkSession, model, labels: list | None = None) -> DataFrame:
    """One row per node of a fitted decision tree: node_id (root 0), depth,
    feature (0-based; NULL for leaves), threshold (go left when value <=
    threshold), left_id, right_id and prediction (mapped through
    ``labels`` when the tree was fitted on label indices).

    The model is stored with Spark ML's writer in the shared folder; its
    node table is read back from the stored Parquet data."""
    path = new_run_dir(spark, "tree-model")
    model.write().overwrite().save(path)
    nodes = spark.read.parquet(f"{path}/data").select(
        "id", "prediction", "leftChild", "rightChild", "split.featureIndex", "split.leftCategoriesOrThreshold"
    )
    # The node table of one tree has at most 2^(depth+1) - 1 rows; depths
    # follow from the parent links.
    rows = nodes.collect()
    parent = {}
    for r in rows:
        if r["leftChild"] >= 0:
            parent[r["leftChild"]] = r["id"]
            parent[r["rightChild"]] = r["id"]

    def depth(i: int) -> int:
        d = 0
        while i in parent:
            i = parent[i]
            d += 1
        return d

    out = []
    for r in rows:
        leaf = r["leftChild"] < 0
        pred = r["prediction"]
        if labels is not None:
            pred = labels[int(pred)]
        thr = None if leaf else float(r["leftCategoriesOrThreshold"][0])
        out.append(
            (
                int(r["id"]), depth(r["id"]),
                None if leaf else int(r["featureIndex"]), thr,
                None if leaf else int(r["leftChild"]), None if leaf else int(r["rightChild"]),
                int(pred),
            )
        )
    schema = "node_id int, depth int, feature int, threshold double, left_id int, right_id int, prediction int"
    return spark.createDataFrame(sorted(out), schema)


def apply_tree_rules(rows: DataFrame, nodes: list, features: str = "features") -> Column:
    """A column expression that walks the exported rules for each row of
    an array feature column; used to check that the rules reproduce the
    model."""
    by_id = {n["node_id"]: n for n in nodes}

    def build(i: int) -> Column:
        n = by_id[i]
        if n["feature"] is None:
            return F.lit(n["prediction"])
        x = F.element_at(F.col(features), n["feature"] + 1)
        return F.when(x <= n["threshold"], build(n["left_id"])).otherwise(build(n["right_id"]))

    return build(0)


def pca_directions(train: DataFrame, columns: list[str], k: int) -> tuple[np.ndarray, np.ndarray]:
    """Top-k principal directions (columns × k) of the sample covariance of
    the unscaled ``columns`` and each component's share of the total
    variance. Fitted with Spark ML ``PCA`` (a distributed Gramian; the
    columns × columns matrix is the only thing on the driver); each
    direction is signed so that its largest-magnitude entry is positive."""
    vec = VectorAssembler(inputCols=columns, outputCol="_pca_in", handleInvalid="error").transform(train)
    model = PCA(k=k, inputCol="_pca_in", outputCol="_pca_out").fit(vec)
    pc = model.pc.toArray().copy()
    for j in range(pc.shape[1]):
        i = int(np.argmax(np.abs(pc[:, j])))
        if pc[i, j] < 0:
            pc[:, j] = -pc[:, j]
    return pc, model.explainedVariance.toArray()


def project(df: DataFrame, columns: list[str], directions: np.ndarray, prefix: str = "pc") -> DataFrame:
    """Add ``<prefix>1..k``: dot products of the raw (uncentred) feature
    row with each direction, as JVM column arithmetic."""
    outs = {}
    for j in range(directions.shape[1]):
        outs[f"{prefix}{j + 1}"] = sum(
            (F.col(c).cast("double") * F.lit(float(directions[i, j])) for i, c in enumerate(columns)), F.lit(0.0)
        )
    return df.withColumns(outs)


def line_fit_moments(df: DataFrame, x: str, y: str) -> DataFrame:
    """One row of moments for a line fit of y on x: n, means, population
    standard deviations and correlation (single aggregation pass)."""
    return df.agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(F.col(x).cast("double")).alias("mx"),
        F.avg(F.col(y).cast("double")).alias("my"),
        F.stddev_pop(F.col(x).cast("double")).alias("sx"),
        F.stddev_pop(F.col(y).cast("double")).alias("sy"),
        F.covar_pop(F.col(x).cast("double"), F.col(y).cast("double")).alias("cxy"),
    )


def elastic_net_line(df: DataFrame, x: str, y: str, reg_param: float, l1_share: float) -> DataFrame:
    """Elastic-net fit of y on a single feature x with standardised feature
    and label (Spark ML's objective), in closed form:

    slope = sign(r)·max(|r| - L·a, 0) / (1 + L·(1 - a)) · sy / sx with
    L = reg_param / sy, and intercept = my - slope·mx. Reports n, slope,
    intercept and the training r2 and rmse of the fitted line."""
    m = line_fit_moments(df, x, y).first()
    n, mx, my, sx, sy, cxy = m["n"], m["mx"], m["my"], m["sx"], m["sy"], m["cxy"]
    spark = df.sparkSession
    if not n or not sx or not sy:
        slope = intercept = None
    else:
        r = cxy / (sx * sy)
        lam = reg_param / sy
        shrunk = max(abs(r) - lam * l1_share, 0.0) / (1.0 + lam * (1.0 - l1_share))
        slope = math.copysign(shrunk, r) * sy / sx
        intercept = my - slope * mx
    return _line_report(spark, df, x, y, n, slope, intercept)


def ols_line(df: DataFrame, x: str, y: str) -> DataFrame:
    """Ordinary least-squares line of y on x from population moments."""
    m = line_fit_moments(df, x, y).first()
    n, mx, my, sx, cxy = m["n"], m["mx"], m["my"], m["sx"], m["cxy"]
    if not n or not sx:
        slope = intercept = None
    else:
        slope = cxy / (sx * sx)
        intercept = my - slope * mx
    return _line_report(df.sparkSession, df, x, y, n, slope, intercept)


def _line_report(spark, df, x, y, n, slope, intercept) -> DataFrame:
    if slope is None:
        return spark.createDataFrame([(n or 0, None, None, None, None)],
                                     "n long, slope double, intercept double, r2 double, rmse double")
    pred = F.lit(slope) * F.col(x).cast("double") + F.lit(intercept)
    err = F.col(y).cast("double") - pred
    return df.agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(err * err).alias("_sse"),
        F.var_pop(F.col(y).cast("double")).alias("_vy"),
    ).select(
        F.col("n"),
        F.lit(slope).alias("slope"),
        F.lit(intercept).alias("intercept"),
        F.when(F.col("_vy") == 0, F.lit(None).cast("double")).otherwise(1 - F.col("_sse") / (F.col("_vy") * F.col("n"))).alias("r2"),
        F.sqrt(F.col("_sse") / F.col("n")).alias("rmse"),
    )


def kmeans(k: int = 8, seed: int = 3, max_iter: int = 10_000, features: str = "features") -> KMeans:
    """k-means with squared-Euclidean Lloyd iterations run until no centre
    moves (tolerance 0). They always come to an end, so ``max_iter`` only guards
    against rounding that moves a centre to and fro."""
    return KMeans(k=k, seed=seed, maxIter=max_iter, tol=0.0, featuresCol=features,
                  predictionCol="cluster", distanceMeasure="euclidean")


def cluster_means(assigned: DataFrame, cluster: str, features: list[str]) -> DataFrame:
    """(cluster, feature, value): each feature's mean over the members of
    each cluster, from one grouped aggregate."""
    wide = assigned.groupBy(cluster).agg(*[F.avg(F.col(f).cast("double")).alias(f) for f in features])
    return wide.select(
        F.col(cluster).cast("int").alias("cluster"),
        F.inline(F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).alias("value")) for f in features])),
    )
