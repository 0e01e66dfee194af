import random

from pyspark.sql import functions as F

from orchard.llm import language_id
from orchard.llm.language_id import FAMILY_OF, fit_language_model, with_language

#: Syllables of made-up languages under real codes: two germanic, two romance, one in no table.
SYLLABLES = {
    "en": "the ing th ea wh ould", "de": "sch ung ein ch keit ü", "fr": "eau oi qu é è tre", "es": "ción ado que ñ ll ar",
    "xx": "zaz vuv kek pop wow yay",
}


def sentences(seed, n):
    rng = random.Random(seed)
    return [
        (f"{lang}{k}", "".join(rng.choice(s.split()) + rng.choice(["", "", " "]) for _ in range(60)), lang)
        for lang, s in SYLLABLES.items()
        for k in range(n)
    ]


def test_held_out_texts_are_recognised(spark):
    schema = "name string, text string, lang string"
    learned = sentences(1, 40) + [("a", None, "en"), ("b", "the thing", None), ("c", "", "fr")]
    model = fit_language_model(spark.createDataFrame(learned, schema))
    assert model.families == {"germanic": ["de", "en"], "romance": ["es", "fr"], "xx": ["xx"]}
    asked = sentences(2, 20) + [("none", None, "und"), ("blank", "", "und"), ("digits", "12 ² _ 3!", "und")]
    found = with_language(spark.createDataFrame(asked, schema), model).withColumn("found", F.col("language.lang")).collect()
    assert sum(r.found == r.lang for r in found) >= 0.97 * len(found)
    assert all(r.found == "und" and r.language.score == 0 for r in found if r.lang == "und")
    assert all(0 <= r.language.score <= 1 for r in found)


def test_a_language_of_mostly_copies_is_learned(spark, monkeypatch):
    """Made-up texts: 600 French rows hold three different texts only."""
    monkeypatch.setattr(language_id, "SAMPLE_PER_LANGUAGE", 20)
    texts = [r for r in sentences(1, 30) if r[2] in ("en", "fr")]
    rows = [r for r in texts if r[2] == "en"] + [r for r in texts if r[2] == "fr"][:3] * 200
    model = fit_language_model(spark.createDataFrame(rows, "name string, text string, lang string"))
    assert model.families == {"germanic": ["en"], "romance": ["fr"]}


def test_odd_documents(spark, odd_documents):
    """Long texts, repeated rows and a column that has the name of the result."""
    rows, docs = odd_documents
    model = fit_language_model(docs.filter("version = 'x'"), language_col="version")
    found = with_language(docs.withColumnRenamed("version", "language"), model)
    assert found.columns == ["doc_id", "text", "language"]
    assert found.filter("language.lang = 'x'").count() == sum(any(map(str.isalpha, text or "")) for _, text, _ in rows)


def test_few_or_no_languages(spark):
    schema = "text string, lang string"
    asked = spark.createDataFrame([("some text", None)], schema)
    for rows, expected in (([], "und"), ([("hello", "en")], "en")):
        model = fit_language_model(spark.createDataFrame(rows, schema))
        assert with_language(asked, model).first().language.lang == expected
    assert with_language(asked.limit(0), model).count() == 0


def test_a_language_has_one_family():
    assert FAMILY_OF["fr"] == FAMILY_OF["ro"] != FAMILY_OF["de"]
