"""From raw documents to training tokens, in five stages.

Every stage takes what its predecessor kept, as a stored table, and returns the
documents that go on, with the columns of ``documents``; the last returns tokens."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orchard.functions import strip_blanks
from orchard.llm import byte_bpe, line_dedup, repetition, simhash, source_mixing
from orchard.runtime import new_run_dir, store_table
from orchard.sources import read_table


def reject_repetitive(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules on length and repetition."""
    return repetition.with_repetition(docs).filter("repetition.kept").drop("repetition")


def drop_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the lines that many share; one of which nothing is left goes."""
    text = F.col("line_dedup.kept_text")
    clean = line_dedup.drop_shared_lines(docs).withColumn("text", text).filter(strip_blanks("text") != "")
    return clean.withColumn("n_chars", F.char_length("text").cast("long")).select(docs.columns)


def keep_one_near_duplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return simhash.one_of_each_group(docs, simhash.near_duplicate_groups(docs))


def mix_domains(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose rate towards the target weights rounds to one. No document
    is repeated, and rounding keeps chance from dropping a clean one. Clean text sets
    the size of the mix, so it stays even where there is hardly any other."""
    labelled = source_mixing.label_domains(read_table(spark, sf_dir, "labels"))
    rates = source_mixing.mix_to_targets(docs, labelled, source_mixing.TARGETS, max_rate=1.0, whole="clean")
    chosen = rates.filter("rate >= 0.5").select(F.col("doc_id").alias("id"), "version").distinct()
    same = docs["doc_id"].eqNullSafe(chosen["id"]) & (F.xxhash64(docs["text"]) == chosen["version"])
    return docs.join(chosen, same, "left_semi")


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document: little-endian unsigned 32-bit integers."""
    ranks = byte_bpe.read_ranks(spark, byte_bpe.default_vocabulary())
    return byte_bpe.with_tokens(docs, ranks).select("doc_id", "lang", "source", "tokens.n_tokens", "tokens.ids")


STAGES = [
    ("quality_rules", reject_repetitive),
    ("line_dedup", drop_shared_lines),
    ("simhash_near_dedup", keep_one_near_duplicate),
    ("source_mixing", mix_domains),
    ("byte_bpe", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages applied to the ``documents`` table of a folder. The result of each
    is stored in the shared folder, so a lost executor costs one stage at most."""
    docs = read_table(spark, sf_dir, "documents")
    folder = new_run_dir(spark, "corpus")
    for name, stage in STAGES:
        docs = store_table(stage(spark, docs, sf_dir), f"{folder}/{name}")
    return docs
