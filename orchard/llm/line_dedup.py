"""Removal of lines that many documents share.

Lines are compared by a normalised key: ASCII blanks stripped at both ends and
A-Z lower-cased. Only hashes of the keys are shuffled to count documents; the
texts move once, when each document meets the positions of its dropped lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orchard.functions import strip_blanks
from orchard.runtime import new_run_dir, store_table
from orchard.sources import read_table

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def line_key(line: Column) -> Column:
    """The comparison key of a line. ``lower`` equals the A-Z rule on pure
    ASCII and is faster than ``translate``, which handles all other lines."""
    bare = strip_blanks(line)
    ascii_only = F.octet_length(bare) == F.char_length(bare)
    return F.when(ascii_only, F.lower(bare)).otherwise(F.translate(bare, UPPER, UPPER.lower()))


def drop_shared_lines(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    min_docs: int = 3,
    min_chars: int = 20,
) -> DataFrame:
    """Drop every line whose key has at least ``min_chars`` code points and
    occurs in at least ``min_docs`` documents, except in the document with the
    largest id that holds it.

    Returns the input columns with ``line_dedup``, a struct of ``n_lines``
    (before dropping), ``n_dropped`` and ``kept_text`` (remaining lines joined
    by a newline). A null or empty text is one empty line. Rows that repeat an
    id count as one document and are each cleaned alike. A row without an id
    counts as no document and loses its shared lines. An empty table gives an
    empty result; further columns pass through unchanged, whatever their names,
    except that an earlier ``line_dedup`` is replaced.
    """
    spark = docs.sparkSession
    text = F.coalesce(F.col(text_col), F.lit(""))
    lines = docs.select(
        F.col(id_col).alias("id"),
        F.xxhash64(text).alias("version"),
        F.posexplode(F.split(text, "\n", -1)).alias("pos", "line"),
    ).withColumn("key", line_key(F.col("line")))
    hashed = lines.filter(F.char_length("key") >= min_chars).select(
        "id", "version", "pos", F.xxhash64("key").alias("h1"), F.hash("key").alias("h2")
    )
    hashed = store_table(hashed, new_run_dir(spark, "line_keys"))

    shared = (
        hashed.groupBy("h1", "h2")
        .agg(F.count_distinct("id").alias("n_docs"), F.max("id").alias("keeper"))
        .filter(F.col("n_docs") >= min_docs)
        .drop("n_docs")
    )
    dropped = (
        hashed.join(shared, ["h1", "h2"])
        .filter(~F.col("id").eqNullSafe(F.col("keeper")))
        .groupBy("id", "version")
        .agg(F.collect_set("pos").alias("dropped"))
    )

    own = docs.select(F.struct("*").alias("row"))
    own_text = F.coalesce(F.col(f"row.`{text_col}`"), F.lit(""))
    same = F.col(f"row.`{id_col}`").eqNullSafe(F.col("id")) & (F.xxhash64(own_text) == F.col("version"))
    joined = own.join(dropped, same, "left").select(
        "row", F.split(own_text, "\n", -1).alias("lines"), F.coalesce("dropped", F.array().cast("array<int>")).alias("dropped")
    )
    kept = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), F.col("dropped"))
    kept_text = F.when(F.size("dropped") == 0, own_text).otherwise(
        F.array_join(F.transform(kept, lambda i: F.get(F.col("lines"), i)), "\n")
    )
    result = F.struct(
        F.size("lines").cast("long").alias("n_lines"),
        F.size("dropped").cast("long").alias("n_dropped"),
        kept_text.alias("kept_text"),
    )
    others = [F.col(f"row.`{c}`") for c in docs.columns if c.lower() != "line_dedup"]
    return joined.select(*others, result.alias("line_dedup"))


def documents_without_shared_lines(spark: SparkSession, table_dir: str) -> DataFrame:
    """Line counts and the hash of the remaining text for every document."""
    docs = read_table(spark, table_dir, "documents").select("doc_id", "text")
    return drop_shared_lines(docs).select(
        "doc_id",
        "line_dedup.n_lines",
        "line_dedup.n_dropped",
        F.sha2("line_dedup.kept_text", 256).alias("kept_sha256"),
    )
