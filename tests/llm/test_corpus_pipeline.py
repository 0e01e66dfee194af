import os
import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline


def test_every_stage_keeps_the_shape_and_clean_documents(spark, sf_small, tmp_path):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    docs = spark.read.parquet(f"{sf_small}/documents.parquet")
    columns, counts = docs.columns, [docs.count()]
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs, sf_small).write.parquet(str(tmp_path / name))
        docs = spark.read.parquet(str(tmp_path / name))
        counts.append(docs.count())
        if name != "byte_bpe":
            assert docs.columns == columns
    assert counts == sorted(counts, reverse=True) and counts[-1] > 0.5 * counts[0]
    assert docs.filter(F.octet_length("ids") != 4 * F.col("n_tokens")).count() == 0


def test_odd_and_no_documents(spark, sf_odd):
    docs = spark.read.parquet(f"{sf_odd}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:4]:
        assert stage(spark, docs.limit(0), sf_odd).count() == 0
        assert stage(spark, docs, sf_odd).count() > 0


def test_scarce_toxic_text_costs_no_clean_document(spark, tmp_path):
    """Made-up documents: 380 clean, 20 poor and a single toxic one."""
    rng = random.Random(3)
    words = {"clean": "tree river stone cloud", "poor": "## || $$ %%", "toxic": "grr argh bah hmpf"}
    domains = ["clean"] * 380 + ["poor"] * 20 + ["toxic"]
    rows = [(i, " ".join(rng.choices(words[d].split(), k=40))) for i, d in enumerate(domains)]
    labels = [(i, int(d != "poor"), int(d == "toxic")) for i, d in enumerate(domains)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    kept = corpus_pipeline.mix_domains(spark, spark.createDataFrame(rows, "doc_id long, text string"), str(tmp_path))
    assert kept.filter("doc_id < 380").count() == 380
