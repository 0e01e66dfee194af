"""Text sources and sinks: delimited files, plain lines and LIBSVM.

Every reader takes an explicit schema: nothing is inferred, so a reader
never scans the data twice and a malformed file cannot change column types.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType


def text_schema(columns: list[str], typed: dict | None = None) -> StructType:
    """A schema with every column as string except those given in ``typed``."""
    typed = typed or {}
    return StructType([StructField(c, typed.get(c, StringType()), True) for c in columns])


def read_csv_with_header(spark: SparkSession, path: str, schema: StructType, multi_line: bool = False) -> DataFrame:
    """Comma-separated UTF-8 text with a header line, whose names give each column
    of ``schema`` its place in the file; further columns are passed over. Quoted
    fields may hold commas and quotes. Values are kept exactly as written (no
    trimming); an empty field reads as NULL.

    With ``multi_line``, quoted fields may hold line breaks too, but a file can then
    not be split between tasks."""
    names = spark.read.option("header", True).option("quote", '"').option("escape", '"').csv(path).columns
    wanted = {field.name: field for field in schema}
    in_file = StructType([wanted.get(name, StructField(name, StringType())) for name in names])
    rows = (
        spark.read.option("header", True)
        .option("encoding", "UTF-8")
        .option("quote", '"')
        .option("escape", '"')
        .option("multiLine", multi_line)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("enforceSchema", False)
        .option("mode", "FAILFAST")
        .schema(in_file)
        .csv(path)
    )
    return rows.select(schema.names)


def read_csv_by_position(
    spark: SparkSession, path: str, schema: StructType, trim_leading_blanks: bool = True
) -> DataFrame:
    """Headerless comma-separated lines read by position into the names of
    ``schema``. With ``trim_leading_blanks`` the blank after each comma is
    dropped, so `` ?`` reads as ``?``; trailing white space is kept."""
    return (
        spark.read.option("header", False)
        .option("quote", '"')
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", trim_leading_blanks)
        .option("ignoreTrailingWhiteSpace", False)
        .option("mode", "FAILFAST")
        .schema(schema)
        .csv(path)
    )


def read_tsv_with_header(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Tab-separated text with a header line."""
    return (
        spark.read.option("header", True)
        .option("sep", "\t")
        .option("enforceSchema", False)
        .option("mode", "FAILFAST")
        .schema(schema)
        .csv(path)
    )


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row per line of UTF-8 text, column ``value``, without the line ending: a line
    feed, a carriage return, or both. Empty lines are kept, as empty text."""
    return spark.read.text(path)


def read_libsvm(spark: SparkSession, path: str, num_features: int) -> DataFrame:
    """``label index:value ...`` lines into ``label double, features vector``.

    Indices in the file are 1-based and become 0-based vector positions.
    ``num_features`` is required so the reader needs no extra pass to find
    the width."""
    return spark.read.format("libsvm").option("numFeatures", num_features).load(path)


def write_csv_with_header(df: DataFrame, path: str) -> None:
    """Write comma-separated UTF-8 text with a header; fields holding commas,
    quotes or surrounding blanks are quoted so they read back unchanged."""
    (
        df.write.mode("overwrite")
        .option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("quoteAll", True)
        .option("emptyValue", "")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def write_tsv_with_header(df: DataFrame, path: str) -> None:
    (
        df.write.mode("overwrite")
        .option("header", True)
        .option("sep", "\t")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def write_lines(df: DataFrame, column: str, path: str) -> None:
    """Write one text line per row from a string column."""
    df.select(column).write.mode("overwrite").text(path)
