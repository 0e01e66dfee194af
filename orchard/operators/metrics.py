"""Evaluation of scored rows as DataFrame aggregates.

All metrics work on any table holding the named columns, so they evaluate
Spark ML predictions and rule-based predictions alike. Classification
metrics derive from the confusion counts (at most classes² rows), which
are computed in one grouped aggregate over the scored rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _safe_ratio(num: Column, den: Column) -> Column:
    """num / den, or 0 when den is 0."""
    return F.when(den == 0, F.lit(0.0)).otherwise(num.cast("double") / den)


def confusion_counts(scored: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """Rows per (true label, predicted label) pair that occurs."""
    return scored.groupBy(F.col(label).alias("label"), F.col(prediction).alias("prediction")).agg(
        F.count(F.lit(1)).alias("n")
    )


def accuracy(scored: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """One row: n, n_correct and accuracy (NULL for no rows)."""
    hit = F.col(label) == F.col(prediction)
    return scored.agg(F.count(F.lit(1)).alias("n"), F.count_if(hit).alias("n_correct")).withColumn(
        "accuracy", F.when(F.col("n") == 0, F.lit(None).cast("double")).otherwise(F.col("n_correct") / F.col("n"))
    )


def class_metrics(scored: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """Per class seen as a label or a prediction: support (true rows),
    precision (over predicted rows), recall (over true rows) and F1; a zero
    denominator gives 0."""
    conf = confusion_counts(scored, label, prediction)
    sides = conf.select(
        F.explode(
            F.array(
                F.struct(
                    F.col("label").alias("class"),
                    F.col("n").alias("support"),
                    F.lit(0).cast("bigint").alias("predicted"),
                    F.when(F.col("label") == F.col("prediction"), F.col("n")).otherwise(0).alias("tp"),
                ),
                F.struct(
                    F.col("prediction").alias("class"),
                    F.lit(0).cast("bigint").alias("support"),
                    F.col("n").alias("predicted"),
                    F.lit(0).cast("bigint").alias("tp"),
                ),
            )
        ).alias("s")
    ).select("s.*")
    per = sides.groupBy("class").agg(
        F.sum("support").alias("support"), F.sum("predicted").alias("predicted"), F.sum("tp").alias("tp")
    )
    p = _safe_ratio(F.col("tp"), F.col("predicted"))
    r = _safe_ratio(F.col("tp"), F.col("support"))
    return (
        per.withColumn("precision", p)
        .withColumn("recall", r)
        .withColumn(
            "f1",
            F.when(F.col("precision") + F.col("recall") == 0, F.lit(0.0)).otherwise(
                2 * F.col("precision") * F.col("recall") / (F.col("precision") + F.col("recall"))
            ),
        )
        .select("class", F.col("support").cast("bigint").alias("support"), "precision", "recall", "f1")
    )


def weighted_metrics(scored: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """One row: support-weighted F1, precision and recall over true classes."""
    per = class_metrics(scored, label, prediction)
    total = F.sum("support")
    return per.agg(
        (F.sum(F.col("support") * F.col("f1")) / total).alias("weighted_f1"),
        (F.sum(F.col("support") * F.col("precision")) / total).alias("weighted_precision"),
        (F.sum(F.col("support") * F.col("recall")) / total).alias("weighted_recall"),
    )


def regression_errors(scored: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """One row: n, rmse, r2 = 1 - SSE/SST (NULL when SST = 0) and mae, in a
    single aggregation pass."""
    y = F.col(label).cast("double")
    err = y - F.col(prediction).cast("double")
    agg = scored.agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(err * err).alias("sse"),
        F.sum(F.abs(err)).alias("sae"),
        F.var_pop(y).alias("vy"),
    )
    sst = F.col("vy") * F.col("n")
    return agg.select(
        "n",
        F.sqrt(F.col("sse") / F.col("n")).alias("rmse"),
        F.when(sst.isNull() | (sst == 0), F.lit(None).cast("double")).otherwise(1 - F.col("sse") / sst).alias("r2"),
        (F.col("sae") / F.col("n")).alias("mae"),
    )


def silhouette_squared_euclidean(points: DataFrame, cluster: str, features: list[str]) -> DataFrame:
    """Mean silhouette with squared Euclidean distance, computed exactly
    without visiting pairs of points.

    For squared Euclidean distance the summed distance from x to the members
    of cluster C is n_C·|x|² - 2·x·S_C + Q_C, with n_C, the vector sum S_C
    and the summed squared norm Q_C of C. One aggregation gives these
    per-cluster statistics, one row per cluster; gathered in one array, they
    meet every point in a second pass that only maps. Features are centred on
    their global mean first, which leaves distances unchanged and keeps the
    expansion accurate.

    a(x) uses the n_C - 1 other members of x's cluster; s(x) = 0 when x is
    alone in its cluster, when there is no other cluster, or when a = b = 0.
    One row: n and the mean silhouette."""
    xs = [F.col(f).cast("double") for f in features]
    means = points.agg(*[F.avg(x).alias(f"m{i}") for i, x in enumerate(xs)]).first()
    centred = points.select(
        F.col(cluster).alias("_k"),
        *[(x - F.lit(means[f"m{i}"] or 0.0)).alias(f"_x{i}") for i, x in enumerate(xs)],
    )
    d = range(len(features))
    norm = sum((F.col(f"_x{i}") * F.col(f"_x{i}") for i in d), F.lit(0.0))
    stats = centred.groupBy("_k").agg(
        F.count(F.lit(1)).cast("double").alias("n"), F.sum(norm).alias("q"), *[F.sum(f"_x{i}").alias(f"s{i}") for i in d]
    )
    clusters = stats.agg(F.collect_list(F.struct("*")).alias("_clusters"))

    def summed(st: Column) -> Column:
        dot = sum((F.col(f"_x{i}") * st[f"s{i}"] for i in d), F.lit(0.0))
        return st["n"] * norm - 2 * dot + st["q"]

    own = F.get(F.filter("_clusters", lambda st: st["_k"] == F.col("_k")), F.lit(0))
    others = F.filter("_clusters", lambda st: st["_k"] != F.col("_k"))
    scored = centred.join(F.broadcast(clusters)).select(
        own["n"].alias("_n"),
        F.greatest(F.try_divide(summed(own), own["n"] - 1), F.lit(0.0)).alias("_a"),
        F.greatest(F.array_min(F.transform(others, lambda st: summed(st) / st["n"])), F.lit(0.0)).alias("_b"),
        (F.size(others) == 0).alias("_single"),
    )
    larger = F.greatest("_a", "_b")
    s = F.when((F.col("_n") <= 1) | F.col("_single") | (larger == 0), F.lit(0.0)).otherwise((F.col("_b") - F.col("_a")) / larger)
    return scored.agg(F.count(F.lit(1)).alias("n"), F.avg(s).alias("silhouette"))
