"""Feature engineering: category indices, one-hot layouts and assembled
feature vectors, with Spark ML stages where a fitted pipeline is needed.

Category indices rank values by descending frequency with ties broken by
the value in ascending binary order, which is also the order Spark ML's
``StringIndexer(stringOrderType="frequencyDesc")`` produces."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orchard.operators import ranking


def _unpivot(df: DataFrame, keys: list[str], columns: list[str]) -> DataFrame:
    return df.select(
        *keys,
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in columns])
        ).alias("_kv"),
    ).select(*keys, "_kv.column_name", "_kv.value")


def category_index(df: DataFrame, columns: list[str]) -> DataFrame:
    """(column_name, value, n, idx) for every distinct value of every listed
    column; idx is 0-based by n descending, then value ascending. Counting
    is one grouped aggregate; ranking its result takes as many tasks as the
    columns have distinct values for."""
    counts = _unpivot(df, [], columns).groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    ranked = ranking.rank_within(counts, "column_name", [F.col("n").desc(), F.col("value").asc()], "idx")
    return ranked.withColumn("idx", (F.col("idx") - 1).cast("int"))


def one_hot_slots(df: DataFrame, key: str, columns: list[str], index: DataFrame) -> DataFrame:
    """(key, column_name, width, slot) per row and column: the position set
    to 1 in a block as wide as the column's number of distinct values."""
    widths = index.groupBy("column_name").agg(F.count(F.lit(1)).cast("int").alias("width"))
    slots = index.select("column_name", "value", F.col("idx").alias("slot")).join(widths, "column_name")
    return _unpivot(df, [key], columns).join(slots, ["column_name", "value"]).select(
        key, "column_name", "width", "slot"
    )


def indexer_and_encoder(columns: list[str], unseen: str) -> list:
    """Index and one-hot encode ``columns``; the block layout depends on
    ``unseen``:

    - ``"slot"``: one slot per training category plus a last slot that is
      set for values unseen in training (k+1 slots);
    - ``"zeros"``: one slot per training category; unseen values encode as
      all zeros (k slots).
    """
    idx_cols = [f"{c}_index" for c in columns]
    vec_cols = [f"{c}_vec" for c in columns]
    indexer = StringIndexer(
        inputCols=columns, outputCols=idx_cols, handleInvalid="keep", stringOrderType="frequencyDesc"
    )
    if unseen == "slot":
        encoder = OneHotEncoder(inputCols=idx_cols, outputCols=vec_cols, handleInvalid="keep", dropLast=True)
    elif unseen == "zeros":
        encoder = OneHotEncoder(inputCols=idx_cols, outputCols=vec_cols, handleInvalid="error", dropLast=True)
    else:
        raise ValueError(unseen)
    return [indexer, encoder]


CAR_BLOCKS = ["make", "num_of_doors", "body_style", "drive_wheels", "num_of_cylinders"]
# Order of the car price feature vector: one-hot blocks and numeric columns.
CAR_FEATURE_ORDER = [
    "make", "num_of_doors", "body_style", "drive_wheels",
    "wheel_base", "curb_weight", "num_of_cylinders", "engine_size", "horsepower", "peak_rpm",
]


def car_feature_stages() -> list:
    """Pipeline stages that turn cleaned listings into ``features``."""
    stages = indexer_and_encoder(CAR_BLOCKS, unseen="slot")
    inputs = [f"{c}_vec" if c in CAR_BLOCKS else c for c in CAR_FEATURE_ORDER]
    stages.append(VectorAssembler(inputCols=inputs, outputCol="features", handleInvalid="error"))
    return stages


def car_feature_vectors(listings: DataFrame) -> DataFrame:
    """(listing_id, features array<double>, price): categories indexed over
    these rows; each block has one slot per category and a reserved last
    slot for unseen values."""
    model = Pipeline(stages=car_feature_stages()).fit(listings)
    return model.transform(listings).select(
        "listing_id", vector_to_array("features").alias("features"), "price"
    )


def car_feature_names(pipeline_model) -> list[str]:
    """Name every slot of the car feature vector: ``make=VALUE`` for
    one-hot slots, ``<column>=__unseen__`` for the reserved slot, else the
    column name. Labels come from the fitted indexer."""
    indexer = next(s for s in pipeline_model.stages if hasattr(s, "labelsArray"))
    labels = dict(zip(CAR_BLOCKS, indexer.labelsArray))
    names = []
    for c in CAR_FEATURE_ORDER:
        if c in CAR_BLOCKS:
            names += [f"{c}={v}" for v in labels[c]] + [f"{c}=__unseen__"]
        else:
            names.append(c)
    return names


def census_feature_names(pipeline_model) -> list[str]:
    """Name every slot of the census feature vector: the column name for numbers,
    ``<column>=VALUE`` for one-hot slots."""
    indexer = next(s for s in pipeline_model.stages if hasattr(s, "labelsArray"))
    return CENSUS_NUMERIC_FEATURES + [f"{c}={v}" for c, labels in zip(CENSUS_BLOCKS, indexer.labelsArray) for v in labels]


CENSUS_NUMERIC_FEATURES = ["age", "education_num", "capital_gain", "capital_loss", "hours_per_week"]
CENSUS_BLOCKS = [
    "workclass", "education", "marital_status", "occupation",
    "relationship", "race", "gender", "native_country",
]


def census_feature_stages() -> list:
    """Numeric columns then one-hot blocks; unseen categories encode as
    all zeros."""
    stages = indexer_and_encoder(CENSUS_BLOCKS, unseen="zeros")
    stages.append(
        VectorAssembler(
            inputCols=CENSUS_NUMERIC_FEATURES + [f"{c}_vec" for c in CENSUS_BLOCKS],
            outputCol="features",
            handleInvalid="error",
        )
    )
    return stages
