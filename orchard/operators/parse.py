"""Parsing of line-oriented text into typed rows, entirely in Spark SQL
expressions (``split``, ``transform``, ``try_cast``), so parsing runs in the
JVM inside whole-stage code generation with no Python per row."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orchard.functions.cleaning import parse_number, strip_blanks

N_READINGS = 13


@dataclass
class Parsed:
    rows: DataFrame
    quarantine: DataFrame


def parse_labeled_csv_lines(
    lines: DataFrame,
    id_col: str = "line_id",
    text_col: str = "line",
    n_features: int = N_READINGS,
    labels: tuple[int, ...] = (1, 2, 3),
) -> Parsed:
    """``label,x1,...,xn`` lines into ``(id, label int, features array<double>)``.

    A line first loses trailing white space and carriage returns. It is well
    formed when it has exactly n+1 comma-separated fields, the first an
    integer among ``labels`` and the rest decimal numbers. Other lines,
    empty ones included, go to the quarantine with their id and text."""
    # The split array comes out of a one-element generator: a filter on the
    # parsed fields can then not be pushed below it and re-split the line
    # for every field it tests.
    fields = F.split(F.regexp_replace(F.col(text_col), r"[ \t\r\n]+$", ""), ",", -1)
    split_rows = lines.select(F.col(id_col), F.col(text_col), F.explode(F.array(fields)).alias("_f"))
    cast_rows = split_rows.select(
        F.col(id_col),
        F.col(text_col),
        F.size("_f").alias("_n"),
        F.element_at("_f", 1).try_cast("int").alias("label"),
        *[F.element_at("_f", i + 2).try_cast("double").alias(f"_v{i}") for i in range(n_features)],
    )
    # x * 0 is 0 exactly for finite x (NaN for NaN and infinities, NULL for NULL).
    finite = [F.col(f"_v{i}") * 0.0 == 0.0 for i in range(n_features)]
    decimals = ~F.col(text_col).rlike(r"[^0-9eE.+,\s-]")
    ok = decimals & (F.col("_n") == n_features + 1) & F.col("label").isin(list(labels))
    for f in finite:
        ok = ok & f
    tagged = cast_rows.select(
        F.col(id_col),
        F.col(text_col),
        F.coalesce(ok, F.lit(False)).alias("_ok"),
        "label",
        F.array(*[F.col(f"_v{i}") for i in range(n_features)]).alias("features"),
    )
    rows = tagged.where("_ok").select(F.col(id_col), "label", "features")
    bad = tagged.where(~F.col("_ok")).select(F.col(id_col), F.col(text_col))
    return Parsed(rows, bad)


def parse_sparse_lines(
    lines: DataFrame,
    id_col: str = "line_id",
    text_col: str = "line",
    n_features: int = N_READINGS,
) -> DataFrame:
    """``label index:value ...`` lines into ``(id, label double,
    features array<double>)`` with a dense array of ``n_features`` values.

    Indices are 1-based; an omitted index means 0. Lines that are empty
    after stripping produce no row."""
    stripped = lines.select(F.col(id_col), strip_blanks(F.col(text_col)).alias("_t")).where(F.col("_t") != "")
    # One regular expression per index finds the first ``i:value`` token;
    # each runs once per line in its own projection.
    found = stripped.select(
        F.col(id_col),
        F.regexp_extract("_t", r"^(\S+)", 1).try_cast("double").alias("label"),
        *[F.regexp_extract("_t", rf"(?:^|[ \t]){i}:(\S*)", 1).alias(f"_r{i}") for i in range(1, n_features + 1)],
    )
    dense = F.array(
        *[
            F.when(F.col(f"_r{i}") == "", F.lit(0.0)).otherwise(parse_number(F.col(f"_r{i}"), stripped=True))
            for i in range(1, n_features + 1)
        ]
    )
    return found.select(F.col(id_col), "label", dense.alias("features"))


def to_sparse_lines(rows: DataFrame, id_col: str = "line_id", label_col: str = "label",
                    features_col: str = "features", n_features: int = N_READINGS) -> DataFrame:
    """The inverse of :func:`parse_sparse_lines`: ``label i:v ...`` with the
    non-zero features only, 1-based ascending indices, single blanks, and
    values written with enough digits to read back exactly."""
    tokens = [
        F.when(
            F.element_at(F.col(features_col), i + 1) != 0,
            F.concat(F.lit(f"{i + 1}:"), F.element_at(F.col(features_col), i + 1).cast("string")),
        )
        for i in range(n_features)
    ]
    return rows.select(
        F.col(id_col),
        F.concat_ws(" ", F.col(label_col).cast("string"), *tokens).alias("line"),
    )


NO_GENRES = "(no genres listed)"


def parse_film_catalog(films: DataFrame) -> DataFrame:
    """Films with a stripped title, the release year from a final ``(YYYY)``
    and the genre list (``(no genres listed)`` gives an empty list)."""
    title = strip_blanks(F.col("title"))
    year = F.regexp_extract(title, r"\((\d{4})\)$", 1)
    genres_text = strip_blanks(F.col("genres"))
    genres = F.when(genres_text == NO_GENRES, F.array().cast("array<string>")).otherwise(
        F.transform(F.split(F.col("genres"), r"\|", -1), lambda g: strip_blanks(g))
    )
    return films.select(
        F.col("film_id").cast("bigint").alias("film_id"),
        title.alias("title"),
        F.when(year == "", F.lit(None).cast("int")).otherwise(year.cast("int")).alias("year"),
        genres.alias("genres"),
    )


def film_genres(films: DataFrame) -> DataFrame:
    """One row per (film_id, genre): each film's distinct, stripped genres,
    without the no-genre marker."""
    g = F.explode(F.array_distinct(F.transform(F.split(F.col("genres"), r"\|", -1), lambda x: strip_blanks(x))))
    return (
        films.select(F.col("film_id"), g.alias("genre"))
        .where((F.col("genre") != NO_GENRES) & (F.col("genre") != ""))
    )


def replaced_film_ids(films: DataFrame) -> DataFrame:
    """``film_id`` and ``kept_id`` of films that the catalogue also lists under a smaller id.

    Entries are the same film when their titles end in a year in parentheses and are equal
    but for case and white space. Titles without a year match no other."""
    title = F.lower(F.regexp_replace(strip_blanks("title"), r"[\x20\x09-\x0D]+", " "))
    dated = films.select(F.col("film_id").cast("long").alias("film_id"), title.alias("title")).where(
        F.col("film_id").between(1, 2**31 - 1) & F.col("title").rlike(r"\([0-9]{4}\)$")
    )
    kept = dated.groupBy("title").agg(F.min("film_id").alias("kept_id"), F.count("*").alias("n")).where("n > 1")
    return dated.join(kept, "title").where("film_id > kept_id").select("film_id", "kept_id").distinct()
