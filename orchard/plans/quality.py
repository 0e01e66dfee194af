"""Data quality reports over the raw text tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orchard.operators import ingest, profile
from orchard.sources import read_table

TEXT_TABLES = ["car_listings", "census_people", "voyage_passengers"]

_INGEST = {
    "car_listings": ingest.ingest_car_listings,
    "census_people": ingest.ingest_census_people,
    "voyage_passengers": ingest.ingest_voyage_passengers,
}


def missing_value_profile(spark: SparkSession, table_dir: str) -> DataFrame:
    """NULL, ``?``, empty and ``nan`` cells per column (all but the key) of
    each raw text table, one aggregation pass per table."""
    parts = []
    for name in TEXT_TABLES:
        raw = read_table(spark, table_dir, name)
        parts.append(profile.missing_value_profile(raw, name, raw.columns[1:]))
    return reduce(DataFrame.unionByName, parts)


def cleaning_row_counts(spark: SparkSession, table_dir: str) -> DataFrame:
    """Raw, distinct and clean row counts per raw text table. Raw and
    distinct counts come from one grouped pass (distinct rows with their
    multiplicity)."""
    parts = []
    for name in TEXT_TABLES:
        raw = read_table(spark, table_dir, name)
        counts = raw.groupBy(*raw.columns).agg(F.count(F.lit(1)).alias("_m")).agg(
            F.sum("_m").alias("n_raw"), F.count(F.lit(1)).alias("n_distinct")
        ).withColumn("table_name", F.lit(name))
        clean = _INGEST[name](raw).clean.agg(F.count(F.lit(1)).alias("n_clean")).withColumn(
            "table_name", F.lit(name)
        )
        parts.append(counts.join(clean, "table_name").select("table_name", "n_raw", "n_distinct", "n_clean"))
    return reduce(DataFrame.unionByName, parts)
