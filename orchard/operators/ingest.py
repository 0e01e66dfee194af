"""Validation, cleaning and deduplication of the raw feeds.

Each ``ingest_*`` function returns an :class:`Ingested` pair: the typed,
deduplicated table and a quarantine of rejected rows. Deduplication is a grouped
``max`` with map-side combining: exact repeats and corrections collapse before the
shuffle, and a hot key (one film holding a tenth of all ratings) is pre-aggregated
per partition.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orchard.functions.cleaning import missing_as_null, parse_number, strip_columns
from orchard.functions.time import utc_instant

INT32_MAX = 2147483647


@dataclass
class Ingested:
    """A cleaned table and the rows rejected on the way."""

    clean: DataFrame
    quarantine: DataFrame


def _in_id_range(c: str) -> Column:
    return F.col(c).between(1, INT32_MAX)


def _first_failure(checks: list[tuple[Column, str]]) -> Column:
    """The reason of the first failing check, or NULL when all pass."""
    expr = None
    for ok, reason in checks:
        failed = F.coalesce(~ok, F.lit(True))
        expr = F.when(failed, F.lit(reason)) if expr is None else expr.when(failed, F.lit(reason))
    return expr.otherwise(F.lit(None).cast("string"))


def _flag_known(df: DataFrame, key: str, catalog: DataFrame, catalog_key: str) -> DataFrame:
    """Add ``_known``: whether ``key`` exists in the catalogue.

    A left join on the key; the optimiser (with adaptive execution) picks a
    broadcast when the catalogue is measured to be small and splits skewed
    key partitions otherwise."""
    known = catalog.select(F.col(catalog_key).alias(key)).withColumn("_known", F.lit(True))
    return df.join(known, key, "left").withColumn("_known", F.coalesce("_known", F.lit(False)))


def validate_film_ratings(ratings: DataFrame, films: DataFrame) -> DataFrame:
    """Tag every rating row with ``reason`` (NULL when the row is valid).

    Valid: user and film ids within 1..2^31-1, film in the catalogue, rating
    present and within 0.5..5.0."""
    flagged = _flag_known(ratings, "film_id", films, "film_id")
    reason = _first_failure(
        [
            (_in_id_range("user_id"), "user_id out of range"),
            (_in_id_range("film_id"), "film_id out of range"),
            (F.col("_known"), "film not in catalogue"),
            (F.col("rating").isNotNull(), "rating missing"),
            (F.col("rating").between(0.5, 5.0), "rating out of range"),
        ]
    )
    return flagged.withColumn("reason", reason).drop("_known")


def valid_film_ratings(ratings: DataFrame, films: DataFrame) -> DataFrame:
    """The rows that :func:`validate_film_ratings` finds valid, by plain
    conditions that reach the Parquet scan and a semi join with the catalogue."""
    in_range = _in_id_range("user_id") & _in_id_range("film_id") & F.col("rating").between(0.5, 5.0)
    return ratings.where(in_range).join(films.select("film_id"), "film_id", "left_semi").select(ratings.columns)


#: A rating between 0.5 and 5 is a whole number of these steps in single precision;
#: all of them lie below the factor that makes room for them beside a time.
_RATING_STEPS = 1 << 24
_RATING_ROOM = 1 << 27
#: Stands for a missing time, before all others.
_NO_TIME = -(1 << 62)


def latest_rating_per_pair(valid: DataFrame) -> DataFrame:
    """One row per (user_id, film_id): the latest ``rated_at``, ties broken
    by the higher rating. Order-independent and idempotent.

    Time and rating are packed into one decimal number, since Spark aggregates
    numbers by hashing but structs by sorting."""
    micros = F.coalesce(F.unix_micros(utc_instant("rated_at")), F.lit(_NO_TIME)).cast("decimal(20,0)")
    steps = (F.col("rating").cast("double") * _RATING_STEPS).cast("decimal(10,0)")
    room = F.lit(_RATING_ROOM).cast("decimal(10,0)")
    best = valid.groupBy("user_id", "film_id").agg(F.max(micros * room + steps).alias("_best"))
    split = best.withColumn("_steps", F.pmod("_best", room)).withColumn(
        "_micros", F.expr(f"(_best - _steps) div {_RATING_ROOM}")
    )
    return split.select(
        F.col("user_id").try_cast("int").alias("user_id"),
        F.col("film_id").try_cast("int").alias("film_id"),
        (F.col("_steps").cast("double") / _RATING_STEPS).cast("float").alias("rating"),
        F.when(F.col("_micros") != _NO_TIME, F.timestamp_micros("_micros")).alias("rated_at"),
    )


def ingest_film_ratings(ratings: DataFrame, films: DataFrame) -> Ingested:
    """Validated ratings, one latest rating per user and film."""
    ratings = ratings.select("user_id", "film_id", "rating", "rated_at")
    rejected = validate_film_ratings(ratings, films).where(F.col("reason").isNotNull())
    return Ingested(latest_rating_per_pair(valid_film_ratings(ratings, films)), rejected)


def validate_artist_plays(plays: DataFrame, artists: DataFrame) -> DataFrame:
    """Tag every play row with ``reason`` (NULL when valid): ids within
    1..2^31-1, artist in the catalogue, weight at least 0."""
    flagged = _flag_known(plays, "artist_id", artists, "artist_id")
    reason = _first_failure(
        [
            (_in_id_range("user_id"), "user_id out of range"),
            (_in_id_range("artist_id"), "artist_id out of range"),
            (F.col("_known"), "artist not in catalogue"),
            (F.col("weight") >= 0, "negative weight"),
        ]
    )
    return flagged.withColumn("reason", reason).drop("_known")


def ingest_artist_plays(plays: DataFrame, artists: DataFrame) -> Ingested:
    """Validated play counts, one row per (user_id, artist_id) holding the
    largest weight seen (a correction only ever raises a count; exact
    repeats count once). A weight of 0 is kept."""
    plays = plays.select("user_id", "artist_id", "weight")
    in_range = _in_id_range("user_id") & _in_id_range("artist_id") & (F.col("weight") >= 0)
    clean = (
        plays.where(in_range)
        .join(artists.select("artist_id"), "artist_id", "left_semi")
        .groupBy("user_id", "artist_id")
        .agg(F.max("weight").alias("weight"))
        .select(
            F.col("user_id").try_cast("int").alias("user_id"),
            F.col("artist_id").try_cast("int").alias("artist_id"),
            F.col("weight").cast("int").alias("weight"),
        )
    )
    return Ingested(clean, validate_artist_plays(plays, artists).where(F.col("reason").isNotNull()))


# Column roles of the car adverts used by the price models.
CAR_CATEGORIES = ["make", "num_of_doors", "body_style", "drive_wheels", "num_of_cylinders"]
CAR_NUMBERS = ["wheel_base", "curb_weight", "engine_size", "horsepower", "peak_rpm", "price"]
CAR_MODEL_COLUMNS = [
    "make", "num_of_doors", "body_style", "drive_wheels", "num_of_cylinders",
    "wheel_base", "curb_weight", "engine_size", "horsepower", "peak_rpm", "price",
]


def clean_car_listings(raw: DataFrame) -> DataFrame:
    """Typed modelling columns, one row per distinct listing, with NULL for
    missing values and a ``_complete`` flag. Cells are stripped; ``?``, empty and ``NaN`` (any case)
    are missing; categories are lower-cased; numbers parse as doubles.

    Only the modelling columns are read and typed; copies of a listing are
    identical, so the distinct typed rows are one per listing (a hash
    aggregate that drops repeats before the shuffle)."""
    stripped = strip_columns(raw, "listing_id", CAR_CATEGORIES + CAR_NUMBERS)
    cols = [F.col("listing_id").cast("bigint").alias("listing_id")]
    for c in CAR_CATEGORIES:
        cols.append(F.lower(missing_as_null(c, nan_text=True, stripped=True)).alias(c))
    for c in CAR_NUMBERS:
        cols.append(parse_number(missing_as_null(c, nan_text=True, stripped=True), stripped=True).alias(c))
    return _distinct_with_completeness(stripped.select(*cols), CAR_MODEL_COLUMNS)


def _complete(columns: list[str]) -> Column:
    return F.greatest(*[F.col(c).isNull().cast("int") for c in columns]) == 0


def _distinct_with_completeness(typed: DataFrame, required: list[str]) -> DataFrame:
    """Distinct typed rows plus ``_complete`` (all ``required`` present).

    The flag is an aggregate output rather than a grouping key, so a filter
    on it stays above the aggregate instead of being pushed down and
    re-evaluating the cleaning expressions on every input row."""
    return typed.groupBy(*typed.columns).agg(F.min(_complete(required)).alias("_complete"))


def ingest_car_listings(raw: DataFrame) -> Ingested:
    """One typed row per complete listing; incomplete listings go to the
    quarantine with their raw text unchanged (one row per listing)."""
    typed = clean_car_listings(raw)
    clean = typed.where("_complete").drop("_complete")
    bad_ids = typed.where(~F.col("_complete")).select("listing_id")
    quarantine = raw.join(bad_ids, "listing_id", "left_semi").distinct()
    return Ingested(clean, quarantine)


CENSUS_NUMBERS = ["age", "education_num", "capital_gain", "capital_loss", "hours_per_week"]
CENSUS_CATEGORIES = [
    "workclass", "education", "marital_status", "occupation",
    "relationship", "race", "gender", "native_country",
]
CENSUS_COLUMNS = [
    "age", "workclass", "education", "education_num", "marital_status", "occupation",
    "relationship", "race", "gender", "capital_gain", "capital_loss", "hours_per_week",
    "native_country", "income",
]


def clean_census_people(raw: DataFrame) -> DataFrame:
    """Typed census columns (``fnlwgt`` dropped), one row per distinct
    person, with NULL for missing values and a ``_complete`` flag. Every value is stripped of white
    space; ``?`` is missing; the income label loses one trailing period;
    category case is kept."""
    stripped = strip_columns(raw, "person_id", CENSUS_COLUMNS)
    cols = [F.col("person_id").cast("bigint").alias("person_id")]
    for c in CENSUS_COLUMNS:
        value = missing_as_null(c, empty=False, stripped=True)
        if c in CENSUS_NUMBERS:
            cols.append(parse_number(value, stripped=True).alias(c))
        elif c == "income":
            cols.append(F.regexp_replace(value, r"\.$", "").alias(c))
        else:
            cols.append(value.alias(c))
    return _distinct_with_completeness(stripped.select(*cols), CENSUS_COLUMNS)


def ingest_census_people(raw: DataFrame) -> Ingested:
    typed = clean_census_people(raw)
    clean = typed.where("_complete").drop("_complete")
    bad_ids = typed.where(~F.col("_complete")).select("person_id")
    quarantine = raw.join(bad_ids, "person_id", "left_semi").distinct()
    return Ingested(clean, quarantine)


PASSENGER_COLUMNS = ["survived", "pclass", "age", "fare", "sex", "embarked"]


def clean_voyage_passengers(raw: DataFrame) -> DataFrame:
    """The six clustering columns, typed, one row per distinct passenger,
    NULL where missing (NULL, empty or ``?``), with a ``_complete`` flag. ``sex`` is lower-cased and
    ``embarked`` upper-cased; a fare of 0 is a value."""
    stripped = strip_columns(raw, "passenger_id", PASSENGER_COLUMNS)
    cols = [F.col("passenger_id").cast("bigint").alias("passenger_id")]
    for c in ["survived", "pclass", "age", "fare"]:
        cols.append(parse_number(missing_as_null(c, stripped=True), stripped=True).alias(c))
    cols.append(F.lower(missing_as_null("sex", stripped=True)).alias("sex"))
    cols.append(F.upper(missing_as_null("embarked", stripped=True)).alias("embarked"))
    return _distinct_with_completeness(stripped.select(*cols), PASSENGER_COLUMNS)


def ingest_voyage_passengers(raw: DataFrame) -> Ingested:
    typed = clean_voyage_passengers(raw)
    clean = typed.where("_complete").drop("_complete")
    bad_ids = typed.where(~F.col("_complete")).select("passenger_id")
    quarantine = raw.join(bad_ids, "passenger_id", "left_semi").distinct()
    return Ingested(clean, quarantine)


RENTAL_COLUMNS = [
    "record_id", "station_id", "dteday", "season", "yr", "mnth", "holiday", "weekday",
    "workingday", "weathersit", "temp", "atemp", "hum", "windspeed", "casual", "registered", "cnt",
]


def ingest_rental_days(raw: DataFrame) -> DataFrame:
    """One row per (station_id, dteday): the row with the largest
    ``record_id`` (the latest correction). Exact repeats share a record_id,
    so they collapse in the same aggregate."""
    others = [c for c in RENTAL_COLUMNS if c not in ("station_id", "dteday")]
    best = F.max(F.struct(*[F.col(c) for c in others])).alias("_best")
    return (
        raw.groupBy("station_id", "dteday")
        .agg(best)
        .select(*[F.col(c) if c in ("station_id", "dteday") else F.col(f"_best.{c}").alias(c) for c in RENTAL_COLUMNS])
    )
