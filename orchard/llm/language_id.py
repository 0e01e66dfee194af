"""Language identification in two steps: family, then language.

Related languages share many letter sequences, so one flat classifier spends its
effort on telling families apart. Here a logistic regression predicts the family
first; within it, one linear support vector machine per pair of languages votes.
Both see only hashed letter trigrams of the text."""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LinearSVC, LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orchard.runtime import new_run_dir, store_table
from orchard.sources import read_table

#: Families of common languages by ISO 639-1 code; any other language is its own family.
FAMILIES = {
    "germanic": "af da de en fo fy is lb nl no nb nn sv yi",
    "romance": "ca es fr gl it la oc pt ro",
    "slavic": "be bg bs cs hr mk pl ru sk sl sr uk",
    "baltic": "lt lv",
    "celtic": "br cy ga gd",
    "uralic": "et fi hu",
    "turkic": "az kk ky tk tr tt ug uz",
    "indic": "as bn gu hi mr ne or pa si ur",
    "iranian": "fa ku ps tg",
    "semitic": "am ar he mt",
    "dravidian": "kn ml ta te",
    "malayic": "id jv ms su tl",
}
FAMILY_OF = {code: family for family, codes in FAMILIES.items() for code in codes.split()}

UNKNOWN = "und"
HASH_BITS = 11
DIMENSIONS = 1 << HASH_BITS
#: About so many labelled documents per language are drawn to fit the classifiers.
SAMPLE_PER_LANGUAGE = 400


def family_of(language: str) -> str:
    return FAMILY_OF.get(language.lower().replace("_", "-").split("-")[0], language)


def trigram_vector(text: str) -> np.ndarray:
    """Square roots of the shares of hashed byte trigrams of the lower-cased text;
    the vector has length 1 unless the text has fewer than three bytes."""
    data = np.frombuffer(text.lower().encode(), np.uint8).astype(np.uint32)
    if len(data) < 3:
        return np.zeros(DIMENSIONS)
    codes = (data[:-2] << np.uint32(16) | data[1:-1] << np.uint32(8) | data[2:]) * np.uint32(2654435761)
    counts = np.bincount((codes >> np.uint32(32 - HASH_BITS)).astype(np.int64), minlength=DIMENSIONS)
    return np.sqrt(counts / len(codes))


class LanguageModel:
    """Weights of the family classifier and of the pairwise machines."""

    def __init__(self, families: dict[str, list[str]], family_weights, family_bias, pairs: dict):
        self.families = families
        self.names = list(families)
        self.family_weights, self.family_bias, self.pairs = family_weights, family_bias, pairs

    def predict(self, text: str | None) -> tuple[str, float]:
        """The language of a whole text and a score from 0 to 1: the family's
        probability times the mean share by which the language wins its pairs."""
        if not self.names or not text or not any(map(str.isalpha, text)):
            return UNKNOWN, 0.0
        x = trigram_vector(text)
        family, score = self.names[0], 1.0
        if len(self.names) > 1:
            logits = self.family_weights @ x + self.family_bias
            shares = np.exp(logits - logits.max())
            best = int(shares.argmax())
            family, score = self.names[best], float(shares[best] / shares.sum())
        members = self.families[family]
        if len(members) == 1:
            return members[0], score
        votes = dict.fromkeys(members, 0)
        wins = dict.fromkeys(members, 0.0)
        for a, b in combinations(members, 2):
            weights, bias = self.pairs[a, b]
            share = 1 / (1 + np.exp(-np.clip(2 * (weights @ x + bias), -50, 50)))
            votes[b if share > 0.5 else a] += 1
            wins[a] += 1 - share
            wins[b] += share
        best = max(members, key=lambda m: (votes[m], wins[m]))
        return best, float(score * wins[best] / (len(members) - 1))


def fit_language_model(labelled: DataFrame, text_col: str = "text", language_col: str = "lang") -> LanguageModel:
    """Fit on a sample of about ``SAMPLE_PER_LANGUAGE`` different texts per language.

    Rows without text or language are passed over. The sample depends on the texts
    alone, so it is the same for any partitioning, and copies of a text count once; a
    language with fewer texts gives all of them. The model has weights for every value
    of ``language_col``, which should therefore hold codes and no free text. No
    labelled row at all gives a model that knows no language."""
    spark = labelled.sparkSession
    rows = labelled.select(F.col(text_col).alias("text"), F.col(language_col).alias("lang")).dropna()
    counts = {r["lang"]: r["texts"] for r in rows.groupBy("lang").agg(F.approx_count_distinct("text").alias("texts")).collect()}
    if not counts:
        return LanguageModel({}, None, None, {})
    drawn = F.pmod(F.xxhash64("text"), F.lit(1_000_000)) / 1e6
    wanted = [(F.col("lang") == lang) & (drawn < SAMPLE_PER_LANGUAGE / max(n, 1)) for lang, n in counts.items()]
    chosen = wanted[0]
    for more in wanted[1:]:
        chosen = chosen | more

    vectors = F.arrow_udf(lambda texts: pa.array([trigram_vector(t.as_py()) for t in texts], pa.list_(pa.float64())), "array<double>")
    sample = store_table(
        rows.filter(chosen).distinct().select("lang", vectors("text").alias("trigrams")), new_run_dir(spark, "language_sample")
    ).select("lang", array_to_vector("trigrams").alias("features"))

    languages = sorted(r["lang"] for r in sample.select("lang").distinct().collect())
    families: dict[str, list[str]] = {}
    for lang in languages:
        families.setdefault(family_of(lang), []).append(lang)

    def numbered(names: list[str], of) -> Column:
        return F.element_at(F.create_map(*[F.lit(v) for lang in names for v in (lang, float(of(lang)))]), F.col("lang"))

    weights = bias = None
    if len(families) > 1:
        order = list(families)
        rows_by_family = sample.withColumn("label", numbered(languages, lambda x: order.index(family_of(x))))
        fitted = LogisticRegression(maxIter=30, regParam=1e-4, family="multinomial", standardization=False).fit(rows_by_family)
        weights, bias = fitted.coefficientMatrix.toArray(), fitted.interceptVector.toArray()
    pairs = {}
    for members in families.values():
        for a, b in combinations(members, 2):
            two = sample.filter(F.col("lang").isin(a, b)).withColumn("label", numbered([a, b], lambda x: x == b))
            machine = LinearSVC(maxIter=30, regParam=1e-4, standardization=False).fit(two)
            pairs[a, b] = machine.coefficients.toArray(), machine.intercept
    return LanguageModel(families, weights, bias, pairs)


def with_language(docs: DataFrame, model: LanguageModel, text_col: str = "text") -> DataFrame:
    """Add ``language``, a struct of ``lang`` and ``score``, predicted from the
    whole text. A null text or one without a letter is ``und`` with score 0. Rows
    are judged one by one; further columns pass through, but an earlier
    ``language`` column is replaced."""
    shipped = docs.sparkSession.sparkContext.broadcast(model)

    def predict(texts: pa.Array) -> pa.Array:
        found = [shipped.value.predict(text.as_py()) for text in texts]
        return pa.StructArray.from_arrays(
            [pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64())],
            ["lang", "score"],
        )

    found = F.arrow_udf(predict, "struct<lang: string, score: double>").asNondeterministic()
    return docs.withColumn("language", found(F.col(text_col)))


def document_languages(spark: SparkSession, table_dir: str) -> DataFrame:
    """Predicted language of every document. A fifth of the documents, by a hash of
    the id, is held out from learning so that accuracy can be measured on it."""
    docs = read_table(spark, table_dir, "documents").select("doc_id", "text", "lang")
    fold = F.crc32(F.col("doc_id").cast("string")) % 5
    model = fit_language_model(docs.filter(fold != 0))
    return with_language(docs.select("doc_id", "text", F.coalesce(fold == 0, F.lit(False)).alias("held_out")), model).select(
        "doc_id", "held_out", F.col("language.lang").alias("lang_pred"), "language.score"
    )
