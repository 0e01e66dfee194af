"""Table profiles: summaries, missing-value counts, correlations and
standardisation. Profiles aggregate all columns side by side, with map-side partial
aggregation, and reshape the result into a long table afterwards."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orchard.functions.cleaning import strip_blanks
from orchard.runtime import new_run_dir, store_table

QUARTILES = [0.25, 0.5, 0.75]


def _long(row_structs: list[Column], agg_row: DataFrame) -> DataFrame:
    """Turn the single row of a wide aggregate into one row per struct."""
    return agg_row.select(F.inline(F.array(*row_structs)))


def describe_columns(df: DataFrame, columns: list[str]) -> DataFrame:
    """Per column over its non-NULL values: n, mean, sample stddev (NULL for
    n < 2), min, linearly interpolated quartiles (position p(n-1)) and max.

    Sketches first bracket every quartile between two values close to it. A second
    pass counts the values below and within each bracket, and a third finds the
    exact quartile among those within, so no task holds all distinct values."""
    accuracy = 10_000
    near = [min(1.0, max(0.0, p + d / accuracy)) for p in QUARTILES for d in (-3, 3)]
    aggs = []
    for i, c in enumerate(columns):
        x = F.col(c).cast("double")
        aggs += [
            F.count(x).alias(f"n{i}"),
            F.avg(x).alias(f"mean{i}"),
            F.stddev_samp(x).alias(f"sd{i}"),
            F.min(x).alias(f"min{i}"),
            F.max(x).alias(f"max{i}"),
            F.percentile_approx(x, near, accuracy).alias(f"near{i}"),
        ]
    wide = df.agg(*aggs).first()

    def bracket(i: int, q: int) -> tuple[float, float]:
        # Among few values, the sketch's distance may be less than one place.
        if wide[f"n{i}"] <= accuracy:
            return wide[f"min{i}"], wide[f"max{i}"]
        return wide[f"near{i}"][2 * q], wide[f"near{i}"][2 * q + 1]

    brackets = {(i, q): bracket(i, q) for i in range(len(columns)) if wide[f"n{i}"] for q in range(len(QUARTILES))}

    def within(i: int, q: int) -> Column:
        return F.col(columns[i]).cast("double").between(*brackets[i, q])

    exact = {}
    if brackets:
        counts = df.agg(
            *[F.count_if(F.col(columns[i]).cast("double") < low).alias(f"below{i}_{q}") for (i, q), (low, _) in brackets.items()],
            *[F.count_if(within(i, q)).alias(f"within{i}_{q}") for i, q in brackets],
        ).first()
        places = []
        for i, q in brackets:
            position = QUARTILES[q] * (wide[f"n{i}"] - 1) - counts[f"below{i}_{q}"]
            share = min(1.0, max(0.0, position / max(counts[f"within{i}_{q}"] - 1, 1)))
            x = F.when(within(i, q), F.col(columns[i]).cast("double"))
            places.append(F.percentile(x, F.lit(share)).alias(f"q{i}_{q}"))
        exact = df.agg(*places).first().asDict()
    rows = [
        (c, wide[f"n{i}"], wide[f"mean{i}"], wide[f"sd{i}"], wide[f"min{i}"],
         *[exact.get(f"q{i}_{q}") for q in range(len(QUARTILES))], wide[f"max{i}"])
        for i, c in enumerate(columns)
    ]
    return df.sparkSession.createDataFrame(
        rows,
        "column_name string, n long, mean double, stddev double, min double, q1 double, median double, q3 double, max double",
    )


def approx_describe_columns(df: DataFrame, columns: list[str], accuracy: int = 10000) -> DataFrame:
    """As :func:`describe_columns`, with quartiles from ``percentile_approx``:
    each is a value of the column whose rank is within n/accuracy of the exact
    rank. Memory per column is bounded by the accuracy, not the data."""
    aggs = []
    for i, c in enumerate(columns):
        x = F.col(c).cast("double")
        aggs += [
            F.count(x).alias(f"n{i}"),
            F.avg(x).alias(f"mean{i}"),
            F.stddev_samp(x).alias(f"sd{i}"),
            F.min(x).alias(f"min{i}"),
            F.max(x).alias(f"max{i}"),
            F.percentile_approx(x, QUARTILES, accuracy).alias(f"q{i}"),
        ]
    wide = df.agg(*aggs)
    return _long([_summary_struct(c, i) for i, c in enumerate(columns)], wide)


def _summary_struct(c: str, i: int) -> Column:
    return F.struct(
        F.lit(c).alias("column_name"),
        F.col(f"n{i}").alias("n"),
        F.col(f"mean{i}").alias("mean"),
        F.col(f"sd{i}").alias("stddev"),
        F.col(f"min{i}").alias("min"),
        F.element_at(F.col(f"q{i}"), 1).alias("q1"),
        F.element_at(F.col(f"q{i}"), 2).alias("median"),
        F.element_at(F.col(f"q{i}"), 3).alias("q3"),
        F.col(f"max{i}").alias("max"),
    )


def missing_value_profile(df: DataFrame, table_name: str, columns: list[str]) -> DataFrame:
    """Per column over all rows: NULL cells, ``?`` cells, empty cells and
    ``nan`` cells (any case), each tested after stripping white space."""
    aggs = [F.count(F.lit(1)).alias("n_rows")]
    for i, c in enumerate(columns):
        s = strip_blanks(F.col(c).cast("string"))
        aggs += [
            F.count_if(F.col(c).isNull()).alias(f"null{i}"),
            F.count_if(s == "?").alias(f"sent{i}"),
            F.count_if(s == "").alias(f"empty{i}"),
            F.count_if(F.lower(s) == "nan").alias(f"nan{i}"),
        ]
    wide = df.agg(*aggs)
    structs = [
        F.struct(
            F.lit(table_name).alias("table_name"),
            F.lit(c).alias("column_name"),
            F.col("n_rows").alias("n_rows"),
            F.col(f"null{i}").alias("n_null"),
            F.col(f"sent{i}").alias("n_sentinel"),
            F.col(f"empty{i}").alias("n_empty"),
            F.col(f"nan{i}").alias("n_nan"),
        )
        for i, c in enumerate(columns)
    ]
    return _long(structs, wide)


def _pair_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each pair of columns, sums over the rows of a partition where both have
    values. Columns come shifted so that their smallest value is 0."""
    total = None
    for batch in batches:
        x = np.column_stack([c.to_numpy(zero_copy_only=False) for c in batch.columns])
        known = ~np.isnan(x)
        x, one = np.where(known, x, 0.0), known.astype(float)
        # Entry (i, j): rows, then sum, square sum, minimum and maximum of column i, and the products.
        low = np.stack([np.where(known & known[:, [j]], x, np.inf).min(axis=0, initial=np.inf) for j in range(x.shape[1])], 1)
        high = np.stack([np.where(known & known[:, [j]], x, -np.inf).max(axis=0, initial=-np.inf) for j in range(x.shape[1])], 1)
        sums = np.stack([one.T @ one, x.T @ one, (x * x).T @ one, x.T @ x])
        if total is None:
            total = sums, low, high
        else:
            total = total[0] + sums, np.minimum(total[1], low), np.maximum(total[2], high)
    if total is not None:
        i, j = np.indices(total[1].shape).reshape(2, -1)
        columns = [*total[0].reshape(4, -1), total[1].ravel(), total[2].ravel()]
        names = ["i", "j", "n", "sum", "squares", "products", "low", "high"]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in (i, j, *columns)], names)


def correlation_matrix(df: DataFrame, columns: list[str]) -> DataFrame:
    """Pearson correlation of every ordered pair of columns over the rows
    where both are non-NULL. NULL when either is constant there or fewer
    than two rows remain; the diagonal is exactly 1 otherwise.

    Every partition is summed up as one matrix product and gives one row per pair."""
    values = [F.col(c).cast("double") for c in columns]
    lowest = df.agg(*[F.min(x).alias(f"m{i}") for i, x in enumerate(values)]).first()
    shifted = df.select(*[(x - F.lit(lowest[f"m{i}"] or 0.0)).alias(f"x{i}") for i, x in enumerate(values)])
    sums = shifted.mapInArrow(
        _pair_sums, "i long, j long, n double, sum double, squares double, products double, low double, high double"
    )
    pairs = sums.groupBy("i", "j").agg(
        *[F.sum(c).alias(c) for c in ("n", "sum", "squares", "products")], F.min("low").alias("low"), F.max("high").alias("high")
    )
    other = pairs.select(F.col("i").alias("j"), F.col("j").alias("i"), *[F.col(c).alias(f"other_{c}") for c in ("sum", "squares", "low", "high")])
    spread = F.col("squares") - F.col("sum") * F.col("sum") / F.col("n")
    other_spread = F.col("other_squares") - F.col("other_sum") * F.col("other_sum") / F.col("n")
    r = (F.col("products") - F.col("sum") * F.col("other_sum") / F.col("n")) / F.sqrt(spread * other_spread)
    varied = (F.col("low") < F.col("high")) & (F.col("other_low") < F.col("other_high"))
    names = F.array(*map(F.lit, columns))
    return pairs.join(other, ["i", "j"]).select(
        F.get(names, F.col("i").cast("int")).alias("col_a"),
        F.get(names, F.col("j").cast("int")).alias("col_b"),
        F.when(varied, F.when(F.col("i") == F.col("j"), 1.0).otherwise(F.greatest(F.lit(-1.0), F.least(F.lit(1.0), r)))).alias("corr"),
    )


def standardize(df: DataFrame, column: str, out: str, stats_from: DataFrame | None = None) -> DataFrame:
    """Add ``out = (column - mean) / sample stddev``, plus ``mean_<column>``
    and ``stddev_<column>``. The two statistics come from ``stats_from``
    (default ``df``) in one global aggregate and enter the plan as
    constants. ``out`` is NULL when the stddev is 0 or undefined."""
    src = df if stats_from is None else stats_from
    row = src.agg(
        F.avg(F.col(column).cast("double")).alias("m"),
        F.stddev_samp(F.col(column).cast("double")).alias("s"),
    ).first()
    mean = F.lit(row["m"]).cast("double")
    sd = F.lit(row["s"]).cast("double")
    usable = row["s"] is not None and row["s"] == row["s"] and row["s"] != 0
    scaled = (F.col(column) - mean) / sd if usable else F.lit(None).cast("double")
    return df.withColumns({f"mean_{column}": mean, f"stddev_{column}": sd, out: scaled})


def grouped_rates(df: DataFrame, columns: list[str], flag: Column) -> DataFrame:
    """For every value of every listed column: rows ``n``, rows where
    ``flag`` holds ``n_high`` and ``share_high``. The columns are unpivoted
    into (column_name, value) pairs and counted in one grouped aggregate."""
    stacked = df.select(
        flag.cast("int").alias("_flag"),
        F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in columns])).alias("_kv"),
    )
    return (
        stacked.groupBy(F.col("_kv.column_name").alias("column_name"), F.col("_kv.value").alias("value"))
        .agg(F.count(F.lit(1)).alias("n"), F.sum("_flag").cast("bigint").alias("n_high"))
        .withColumn("share_high", F.col("n_high") / F.col("n"))
    )


def distribution_drift(df: DataFrame, columns: list[str], is_new: Column) -> DataFrame:
    """Per column, how far its distribution moved between the rows where ``is_new`` is false
    and those where it is true: numbers of values, means, and the largest difference between
    the two cumulative shares. NULL and NaN are no values; rows without ``is_new`` don't count.

    Equal values are counted first. Running counts are then taken within stored ranges of
    values, each from the sum of the ranges before it, so no task holds a whole column."""
    cells = [F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("value")) for c in columns]
    values = df.select(is_new.alias("new"), F.explode(F.array(*cells)).alias("cell")).select("new", "cell.*")
    counts = (
        values.where("new IS NOT NULL AND value IS NOT NULL AND NOT isnan(value)")
        .groupBy("feature", "value")
        .agg(F.count_if(~F.col("new")).alias("old"), F.count_if("new").alias("new"))
    )
    ranges = counts.repartitionByRange("feature", "value").withColumn("part", F.spark_partition_id())
    ranges = store_table(ranges, new_run_dir(df.sparkSession, "value_counts"))

    sums = ranges.groupBy("feature", "part").agg(F.sum("old").alias("part_old"), F.sum("new").alias("part_new"))
    earlier = Window.partitionBy("feature").orderBy("part")
    before = sums.select(
        "feature", "part", *[(F.sum(f"part_{c}").over(earlier) - F.col(f"part_{c}")).alias(f"{c}_before") for c in ("old", "new")]
    )
    totals = ranges.groupBy("feature").agg(
        *[F.sum(c).alias(f"n_{c}") for c in ("old", "new")],
        *[F.try_divide(F.sum(F.col("value") * F.col(c)), F.sum(c)).alias(f"mean_{c}") for c in ("old", "new")],
    )
    up_to = Window.partitionBy("feature", "part").orderBy("value")
    running = ranges.select("feature", "part", *[F.sum(c).over(up_to).alias(f"{c}_here") for c in ("old", "new")])
    share = lambda c: F.try_divide(F.col(f"{c}_before") + F.col(f"{c}_here"), F.col(f"n_{c}"))
    drift = running.join(before, ["feature", "part"]).join(totals, "feature").groupBy("feature").agg(
        F.max(F.abs(share("old") - share("new"))).alias("drift")
    )
    features = df.sparkSession.createDataFrame([(c,) for c in columns], "feature string")
    none = F.lit(0).cast("long")
    return features.join(totals, "feature", "left").join(drift, "feature", "left").select(
        "feature", F.coalesce("n_old", none).alias("n_old"), F.coalesce("n_new", none).alias("n_new"), "mean_old", "mean_new", "drift"
    )
