"""Daily bike rentals: deduplication, summaries, correlations, PCA and
regression before and after PCA."""

from __future__ import annotations

import hashlib

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orchard.operators import ingest, models, profile, split
from orchard.operators.metrics import regression_errors
from orchard.runtime import new_run_dir, shared_root, store_table
from orchard.sources import read_table
from orchard.sources.tables import table_path

SEED = 42
FEATURES = ["season", "yr", "mnth", "holiday", "weekday", "workingday", "weathersit", "temp", "atemp", "hum", "windspeed"]
NUMERIC = FEATURES + ["casual", "registered", "cnt"]
N_COMPONENTS = 8


def raw_rentals(spark: SparkSession, table_dir: str) -> DataFrame:
    return read_table(spark, table_dir, "rental_days")


def clean_rentals(spark: SparkSession, table_dir: str) -> DataFrame:
    return ingest.ingest_rental_days(raw_rentals(spark, table_dir))


def complete_rentals(spark: SparkSession, table_dir: str) -> DataFrame:
    return clean_rentals(spark, table_dir).dropna(how="any", subset=FEATURES)


def ingest_rental_days(spark: SparkSession, table_dir: str) -> DataFrame:
    run = new_run_dir(spark, "ingest_rental_days")
    return store_table(clean_rentals(spark, table_dir), f"{run}/rental_days")


def assign_row_ids(spark: SparkSession, table_dir: str) -> DataFrame:
    """Every raw row with its id. File numbers are kept per table, under the shared
    folder, so that later runs give the same ids; the result is stored as well."""
    table = hashlib.sha256(table_path(table_dir, "rental_days").encode()).hexdigest()[:16]
    numbered = split.with_row_ids(raw_rentals(spark, table_dir), f"{shared_root(spark)}/row_id_files/{table}")
    return store_table(
        numbered.select("row_id", "record_id", "station_id", "dteday", "cnt"), new_run_dir(spark, "assign_row_ids")
    )


def rental_monthly_totals(spark: SparkSession, table_dir: str) -> DataFrame:
    return (
        clean_rentals(spark, table_dir)
        .groupBy("station_id", F.trunc("dteday", "month").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("n_days"),
            F.sum("cnt").cast("bigint").alias("total_cnt"),
            F.sum("casual").cast("bigint").alias("total_casual"),
            F.sum("registered").cast("bigint").alias("total_registered"),
            F.avg("temp").alias("mean_temp"),
        )
    )


def describe_rental_days(spark: SparkSession, table_dir: str) -> DataFrame:
    return profile.describe_columns(raw_rentals(spark, table_dir), NUMERIC)


def approx_describe_rental_days(spark: SparkSession, table_dir: str) -> DataFrame:
    return profile.approx_describe_columns(raw_rentals(spark, table_dir), NUMERIC)


def rental_feature_drift(spark: SparkSession, table_dir: str) -> DataFrame:
    """How far each feature and the count moved from the first year to the second."""
    second_year = F.when(F.col("yr").isin(0, 1), F.col("yr") == 1)
    columns = [c for c in FEATURES if c != "yr"] + ["cnt"]
    return profile.distribution_drift(clean_rentals(spark, table_dir), columns, second_year)


def rental_correlation_matrix(spark: SparkSession, table_dir: str) -> DataFrame:
    return profile.correlation_matrix(clean_rentals(spark, table_dir), FEATURES + ["cnt"])


def rental_temp_ols(spark: SparkSession, table_dir: str) -> DataFrame:
    return models.ols_line(clean_rentals(spark, table_dir), "temp", "cnt")


def rental_pca_variance(spark: SparkSession, table_dir: str) -> DataFrame:
    _, ratios = models.pca_directions(complete_rentals(spark, table_dir), FEATURES, N_COMPONENTS)
    rows, total = [], 0.0
    for i, r in enumerate(ratios):
        total += float(r)
        rows.append((i + 1, float(r), total))
    return spark.createDataFrame(rows, "component int, ratio double, cumulative double")


def rental_pca_projection(spark: SparkSession, table_dir: str) -> DataFrame:
    rows = complete_rentals(spark, table_dir)
    directions, _ = models.pca_directions(rows, FEATURES, N_COMPONENTS)
    projected = models.project(rows, FEATURES, directions)
    return projected.select(
        "station_id",
        "dteday",
        F.inline(
            F.array(*[F.struct(F.lit(k + 1).alias("component"), F.col(f"pc{k + 1}").alias("value"))
                      for k in range(N_COMPONENTS)])
        ),
    )


def _pca_regressions(spark: SparkSession, table_dir: str, run: str) -> tuple[list[tuple], DataFrame]:
    """Fit both regressions on one keyed split. Returns their errors on the training
    rows, and the stored test rows with the actual count and both predictions."""
    rows = store_table(complete_rentals(spark, table_dir), f"{run}/complete_days")
    train, test = split.keyed_split(rows, ["station_id", "dteday"], SEED, 0.2)
    train = models.spread_for_fitting(train, ["station_id", "dteday"]).persist()
    directions, ratios = models.pca_directions(train, FEATURES, N_COMPONENTS)
    spark.createDataFrame([(i + 1, float(r)) for i, r in enumerate(ratios)], "component int, ratio double").write.mode(
        "overwrite"
    ).parquet(f"{run}/explained_variance")
    pcs = [f"pc{k + 1}" for k in range(N_COMPONENTS)]
    errors, scored = [], models.project(test, FEATURES, directions)
    for name, cols in [("raw", FEATURES), ("pca", pcs)]:
        assembler = VectorAssembler(inputCols=cols, outputCol="features")
        fitting = assembler.transform(models.project(train, FEATURES, directions))
        model = models.elastic_net(100, 1.0, 0.8, label="cnt").fit(fitting)
        m = regression_errors(model.transform(fitting), "cnt", "prediction").first()
        errors.append((name, "train", int(m["n"]), m["r2"], m["rmse"]))
        scored = model.transform(assembler.transform(scored)).withColumnRenamed("prediction", f"prediction_{name}").drop("features")
    train.unpersist()
    columns = ["station_id", "dteday", "cnt", "prediction_raw", "prediction_pca"]
    return errors, store_table(scored.select(columns), f"{run}/actual_vs_predicted")


def compare_rental_pca_regression(spark: SparkSession, table_dir: str) -> DataFrame:
    """Elastic net on the 11 raw features and on the 8 principal components
    of the training features, on one keyed split; returns train and test
    n, r2 and rmse per model and stores the explained variance and the
    actual-vs-predicted rows."""
    run = new_run_dir(spark, "compare_rental_pca_regression")
    results, scored = _pca_regressions(spark, table_dir, run)
    for name in ("raw", "pca"):
        m = regression_errors(scored, "cnt", f"prediction_{name}").first()
        results.append((name, "test", int(m["n"]), m["r2"], m["rmse"]))
    out = spark.createDataFrame(results, "model string, part string, n long, r2 double, rmse double")
    return store_table(out, f"{run}/comparison")


def rental_pca_actual_vs_predicted(spark: SparkSession, table_dir: str) -> DataFrame:
    """The held-out rental days with their count and the predictions of both models."""
    return _pca_regressions(spark, table_dir, new_run_dir(spark, "rental_pca_actual_vs_predicted"))[1]


HELD_OUT_DAYS = 28
#: Calendar columns with a coefficient per value, and the values they take.
CALENDAR = {"mnth": range(1, 13), "weekday": range(7), "weathersit": range(1, 5)}
WEATHER = ["temp", "atemp", "hum", "windspeed"]


def _day_features(start: Column, usual: dict[str, float]) -> Column:
    """What is known of a day before its rentals: date, calendar and weather. A missing
    reading counts as the ``usual`` one."""
    marks = [F.coalesce(F.col(c) == v, F.lit(False)).cast("double") for c, values in CALENDAR.items() for v in values]
    known = {c: F.coalesce(F.nanvl(c, F.lit(None)), F.lit(usual[c])) for c in WEATHER}
    flags = [F.coalesce(F.col(c).cast("double"), F.lit(0.0)) for c in ("holiday", "workingday")]
    years = F.datediff("dteday", start) / 365.25
    return array_to_vector(F.array(*marks, *flags, *known.values(), known["temp"] ** 2, years, years * known["temp"]))


def forecast_rentals(train: DataFrame, test: DataFrame) -> DataFrame:
    """``test`` with ``forecast``, the rentals expected of each station and day.

    A station's mean is scaled by one factor per day, which a linear model of date,
    calendar and weather gives for all stations together. A station without training rows
    counts as an average one, and without any training rows the forecast is NULL. No count
    of ``test`` is read. ``train`` is read several times."""
    means = [F.coalesce(F.avg(F.nanvl(c, F.lit(None))), F.lit(0.0)).alias(c) for c in WEATHER]
    overall = train.agg(F.avg("cnt").alias("level"), F.min("dteday").alias("start"), *means).first()
    if overall["level"] is None:
        return test.withColumn("forecast", F.lit(None).cast("double"))
    levels = train.groupBy("station_id").agg(F.avg("cnt").alias("level"))
    features = _day_features(F.lit(overall["start"]), overall.asDict()).alias("features")
    # Weights turn squared errors of the factor into squared errors of the count.
    fitting = train.join(levels.where("level > 0"), "station_id").select(
        features, (F.col("cnt") / F.col("level")).alias("factor"), (F.col("level") ** 2).alias("weight")
    )
    placed = test.join(levels, "station_id", "left").withColumn("level", F.coalesce("level", F.lit(overall["level"])))
    if overall["level"] == 0:
        return placed.withColumn("forecast", F.col("level")).drop("level")
    model = models.elastic_net(100, 0.001, 0.0, label="factor").setWeightCol("weight").fit(fitting)
    scored = model.transform(placed.select("*", features))
    forecast = F.greatest(F.col("level") * F.col("prediction"), F.lit(0.0))
    return scored.withColumn("forecast", forecast).drop("level", "features", "prediction")


def backtest_station_rentals(spark: SparkSession, table_dir: str) -> DataFrame:
    """Forecast each station's last four weeks from earlier days, beside the mean of the
    station's earlier rentals on the same weekday. Stores the errors of both."""
    run = new_run_dir(spark, "backtest_station_rentals")
    days = store_table(clean_rentals(spark, table_dir), f"{run}/days")
    first = F.lit(days.agg(F.date_sub(F.max("dteday"), HELD_OUT_DAYS - 1)).first()[0])
    train, test = days.where(F.col("dteday") < first), days.where(F.col("dteday") >= first)
    usual = train.groupBy("station_id", "weekday").agg(F.avg("cnt").alias("baseline"))
    forecast = store_table(
        forecast_rentals(train, test).join(usual, ["station_id", "weekday"], "left")
        .select("station_id", "dteday", "cnt", "forecast", "baseline"),
        f"{run}/forecast",
    )
    errors = [
        regression_errors(forecast.dropna(subset=["forecast", "baseline"]), "cnt", c).withColumn("method", F.lit(c))
        for c in ("forecast", "baseline")
    ]
    errors[0].unionByName(errors[1]).write.parquet(f"{run}/errors")
    return forecast
