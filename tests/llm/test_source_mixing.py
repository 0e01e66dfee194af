import random

import pytest
from pyspark.sql import functions as F

from orchard.llm import source_mixing
from orchard.llm.source_mixing import expected_shares, label_domains, mix_to_targets

WORDS = {"clean": "tree river stone cloud", "poor": "## || $$ %%", "toxic": "grr argh bah hmpf"}


@pytest.fixture(scope="module")
def tables(spark):
    """Made-up documents of three domains, a third of them labelled."""
    rng = random.Random(2)
    rows = [
        (i, " ".join(rng.choices(WORDS[domain].split() + ["and", "so"], k=rng.choice([20, 60]))), domain)
        for i, domain in enumerate(rng.choices(list(WORDS), [6, 2, 2], k=900))
    ]
    rows += [(None, "tree and river", "clean"), (2000, None, "clean"), rows[0], rows[0]]
    docs = spark.createDataFrame(rows, "doc_id long, text string, domain string")
    labels = docs.filter("doc_id % 3 = 0").selectExpr("doc_id", "int(domain != 'poor') quality", "int(domain = 'toxic') toxic")
    return docs, label_domains(labels)


def expected_tokens(rates):
    k = [F.sum(F.col("n_tokens") * F.col("rate") * F.col("membership")[d]) for d in WORDS]
    return dict(zip(WORDS, rates.agg(*k).first()))


def test_expected_tokens_meet_the_targets(tables):
    docs, labelled = tables
    targets = {"clean": 0.7, "poor": 0.25, "toxic": 0.05}
    rates = mix_to_targets(docs, labelled, targets, total_tokens=20_000.0)
    assert rates.count() == docs.count()
    assert rates.agg(F.min("rate")).first()[0] >= 0
    for domain, tokens in expected_tokens(rates).items():
        assert tokens == pytest.approx(20_000 * targets[domain], abs=3)
    assert {r.domain: r.target for r in expected_shares(rates, targets).collect() if abs(r.gap) < 1e-3} == targets


def test_a_rare_domain_is_learned_from_any_number_of_labels(tables, monkeypatch):
    """The single toxic label is kept where a hundredth of the clean ones is drawn."""
    docs, labelled = tables
    monkeypatch.setattr(source_mixing, "MAX_LABELLED", 2)
    rare = labelled.filter("domain = 'toxic'").orderBy("doc_id").limit(1)
    few = labelled.filter("domain = 'clean'").union(rare)
    domains, classifier = source_mixing.fit_domains(docs, few, "doc_id", "text")
    assert domains == ["clean", "toxic"] and classifier is not None


def test_words_too_rare_to_tell_take_no_part_in_the_fit(spark):
    """Made-up documents, each with a word of its own beside those of its domain."""
    domains = ["clean", "poor"] * 600
    rows = [(i, f"{WORDS[d]} own{i}", d) for i, d in enumerate(domains)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, domain string")
    _, classifier = source_mixing.fit_domains(docs, docs.select("doc_id", "domain"), "doc_id", "text")
    assert classifier.stages[-1].numFeatures < 50
    counted = classifier.transform(docs.select("domain", source_mixing.words_of(F.col("text")).alias("words")))
    assert sorted(map(tuple, counted.select("domain", "prediction").distinct().collect())) == [("clean", 0.0), ("poor", 1.0)]


def test_capped_rates_keep_clean_and_drop_toxic_documents(tables):
    docs, labelled = tables
    rates = mix_to_targets(docs, labelled, {"clean": 0.98, "poor": 0.01, "toxic": 0.01}, max_rate=1.0)
    by_domain = rates.join(docs.dropDuplicates(["doc_id"]), "doc_id").filter("n_tokens > 0").groupBy("domain")
    found = {r.domain: (r.low, r.high) for r in by_domain.agg(F.min("rate").alias("low"), F.max("rate").alias("high")).collect()}
    assert found["clean"][0] >= 0.5 and found["clean"][1] <= 1.0
    assert found["toxic"][1] < 0.5


def test_without_documents_or_labels(tables):
    docs, labelled = tables
    assert mix_to_targets(docs.limit(0), labelled, {"clean": 1.0}).count() == 0
    assert {r.rate for r in mix_to_targets(docs, labelled.limit(0), {"clean": 1.0}).collect()} == {1.0}
