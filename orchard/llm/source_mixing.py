"""Sampling rates that mix documents to target weights per domain.

A document rarely belongs to one domain alone. A classifier, fitted on a table of
labelled documents, gives every document a probability per domain, and so each
domain an expected number of tokens. Rates at which to repeat or leave out documents
are then fitted so that the expected tokens meet the targets: projected gradient
descent on the squared error, where no rate may become negative. An iteration is one
aggregation over the documents; only its sums per domain reach Spark's driver."""

from __future__ import annotations

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, VectorSlicer
from pyspark.ml.functions import vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orchard.functions import strip_blanks
from orchard.runtime import new_run_dir, store_table
from orchard.sources import read_table

WORD_FEATURES = 1 << 16
#: About so many labelled documents of each domain are drawn to fit the classifier.
MAX_LABELLED = 5_000
#: Penalty on the absolute weights of the classifier.
PENALTY = 1e-3
MAX_ITERATIONS = 40
#: The descent ends once no domain's expected tokens are further from their target, or
#: changed by more, than this share of all.
TOLERANCE = 1e-4

#: Shares of tokens that a training corpus should draw from each domain of ``labels``.
TARGETS = {"clean": 0.95, "poor": 0.04, "toxic": 0.01}


def words_of(text: Column) -> Column:
    """The words of a text; none for a null or blank one."""
    bare = strip_blanks(F.coalesce(text, F.lit("")))
    return F.when(bare == "", F.array().cast("array<string>")).otherwise(F.split(bare, r"[\x20\x09-\x0D]+"))


def label_domains(labels: DataFrame) -> DataFrame:
    """``doc_id`` and ``domain`` for the judged documents of a ``labels`` table:
    toxic, else poor, else clean."""
    domain = (
        F.when(F.col("toxic") == 1, "toxic").when(F.col("quality") == 0, "poor").when(F.col("quality") == 1, "clean")
    )
    return labels.select("doc_id", domain.alias("domain")).dropna()


def fit_domains(docs: DataFrame, labelled: DataFrame, id_col: str, text_col: str) -> tuple[list[str], PipelineModel | None]:
    """The domains in order of the classifier's probabilities, and the classifier.

    It learns from about ``MAX_LABELLED`` labelled documents of each domain, or all
    where there are fewer, drawn by a hash of their id. Each counts as many times as
    it stands for others of its domain. Fewer than two domains among ``docs`` need no
    classifier."""
    present = labelled.select(id_col, "domain").distinct().join(docs.select(id_col), id_col, "left_semi")
    present = store_table(present, new_run_dir(docs.sparkSession, "labelled"))
    sizes = {r["domain"]: r["count"] for r in present.groupBy("domain").count().collect()}
    domains = sorted(sizes)
    if len(domains) < 2:
        return domains, None
    stands_for = F.create_map(*[F.lit(v) for d in domains for v in (d, max(1.0, sizes[d] / MAX_LABELLED))])
    drawn = F.pmod(F.xxhash64(id_col), F.lit(1_000_000)) / 1e6
    chosen = present.withColumn("weight", F.element_at(stands_for, F.col("domain"))).filter(drawn * F.col("weight") < 1)
    number = F.array_position(F.array(*map(F.lit, domains)), F.col("domain")) - 1
    # The drawn ids are few whatever the size of the tables, so no text needs to be shuffled.
    texts = docs.select(id_col, F.col(text_col).alias("text")).join(F.broadcast(chosen), id_col)
    texts = texts.select("text", number.cast("double").alias("label"), "weight")
    texts = store_table(texts, new_run_dir(docs.sparkSession, "labelled_texts"))
    counted = HashingTF(numFeatures=WORD_FEATURES, binary=True, inputCol="words", outputCol="features")
    rows = counted.transform(texts.withColumn("words", words_of(F.col("text")))).select("features", "label", "weight")
    # A slot changes the mean loss by no more than the share of texts that fill it. Where the
    # penalty outweighs that share, the slot's weights are zero in the best fit. Leaving such
    # slots out keeps the state of the fit small, which is held by Spark's driver.
    shares = rows.select(Summarizer.mean(F.col("features"), F.col("weight"))).first()[0]
    slots = [] if shares is None else np.flatnonzero(shares.toArray() > PENALTY).tolist()
    telling = VectorSlicer(inputCol="features", outputCol="telling", indices=slots or [0])
    classifier = LogisticRegression(
        featuresCol="telling", family="multinomial", maxIter=30, regParam=PENALTY, elasticNetParam=1.0,
        standardization=False, weightCol="weight",
    )
    return domains, PipelineModel([counted, telling, classifier.fit(telling.transform(rows))])


def _fitted_rate(table: DataFrame, targets: np.ndarray, max_rate: float | None) -> Column:
    """The rate of a row as a function of its domain probabilities, after the
    descent. A row's steps depend on its own probabilities and on sums over all
    rows, so the rate is one expression and no state is kept per row.

    Steps are scaled by the products of the domains' probabilities over the rows that can
    still move, those with a rate above 0, and so meet the targets in a few iterations.
    With a largest rate the targets may be out of reach together; steps scaled by all
    rows then stay small, and end near rates that give up little of any domain."""
    k = len(targets)
    p = [F.col("membership")[i] for i in range(k)]
    moving = F.when((F.col("rate") > 0) | F.lit(max_rate is not None), F.col("n_tokens"))
    expected_sums = [F.sum(F.col("n_tokens") * p[i] * F.col("rate")) for i in range(k)]
    products = [F.sum(moving * p[i] * p[j]) for i in range(k) for j in range(k)]

    rate, before = F.lit(1.0), None
    for _ in range(MAX_ITERATIONS):
        sums = np.array([x or 0.0 for x in table.withColumn("rate", rate).agg(*expected_sums, *products).first()])
        expected, gram = sums[:k], sums[k:].reshape(k, k)
        near = TOLERANCE * targets.sum()
        if np.abs(targets - expected).max() <= near or before is not None and np.abs(expected - before).max() <= near:
            break
        step, before = np.linalg.pinv(gram, rcond=1e-9) @ (targets - expected), expected
        rate = F.greatest(F.lit(0.0), rate + sum(p[i] * F.lit(float(step[i])) for i in range(k)))
        if max_rate is not None:
            rate = F.least(F.lit(float(max_rate)), rate)
    return rate


def mix_to_targets(
    docs: DataFrame,
    labelled: DataFrame,
    targets: dict[str, float],
    total_tokens: float | None = None,
    max_rate: float | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
    whole: str | None = None,
) -> DataFrame:
    """Per input row its id, ``version`` (a hash of the text), ``n_tokens`` (words),
    ``membership`` (probability per domain, a map) and ``rate``, how often the
    document should appear.

    ``labelled`` has the id and a ``domain``; ``targets`` has the weight of each
    domain, 0 for any other. Expected tokens are to add up to ``total_tokens``; by
    default to the most that needs no domain to be repeated on average. With the name
    of a domain in ``whole``, they add up to what lets that domain appear once, however
    scarce the others are. A domain asked for more than ``max_rate`` allows gives all
    that it can, at no cost to the others. A domain that no labelled document has cannot be reached and is left out. Without any
    labelled document every rate is 1. A null text has no tokens. Repeated rows and
    rows without an id get rates like any other. Further columns are ignored and an
    empty table gives an empty result.
    """
    domains, classifier = fit_domains(docs, labelled.select(id_col, "domain").dropna(), id_col, text_col)
    rows = docs.select(F.col(id_col), F.xxhash64(text_col).alias("version"), words_of(F.col(text_col)).alias("words"))
    if classifier is None:
        rows = rows.withColumn("membership", F.array(*[F.lit(1.0) for _ in domains]).cast("array<double>"))
    else:
        rows = classifier.transform(rows).withColumn("membership", vector_to_array("probability"))
    table = store_table(
        rows.select(id_col, "version", F.size("words").cast("long").alias("n_tokens"), "membership"),
        new_run_dir(docs.sparkSession, "membership"),
    )

    rate = F.lit(1.0)
    sums = [F.sum(F.col("n_tokens") * F.col("membership")[i]) for i in range(len(domains))]
    shares = np.array([x or 0.0 for x in table.agg(*sums).first()]) if domains else np.zeros(0)
    weights = np.array([float(targets.get(d, 0.0)) for d in domains])
    if weights.sum() > 0 and shares.sum() > 0:
        weights = weights / weights.sum()
        most = {d: s / w for d, s, w in zip(domains, shares, weights) if w > 0}
        if total_tokens is None:
            total_tokens = most.get(whole, min(most.values()))
        wanted = weights * total_tokens
        if max_rate is not None:
            wanted = np.minimum(wanted, shares * max_rate)
        rate = _fitted_rate(table, wanted, max_rate)
    named = F.map_from_arrays(F.array(*map(F.lit, domains)).cast("array<string>"), F.col("membership"))
    return table.select(id_col, "version", "n_tokens", named.alias("membership"), rate.alias("rate"))


def expected_shares(rates: DataFrame, targets: dict[str, float]) -> DataFrame:
    """How near the rates of :func:`mix_to_targets` come to their targets: ``domain``,
    its expected ``share`` of the tokens, its ``target``, and the ``gap`` between them."""
    domains = rates.select((F.col("n_tokens") * F.col("rate")).alias("tokens"), F.explode("membership").alias("domain", "p"))
    sums = domains.groupBy("domain").agg(F.sum(F.col("tokens") * F.col("p")).alias("tokens"))
    asked = rates.sparkSession.createDataFrame(list(targets.items()), "domain string, target double")
    total = sums.agg(F.sum("tokens").alias("total"))
    share = F.coalesce(F.try_divide("tokens", "total"), F.lit(0.0))
    both = asked.join(sums, "domain", "full").join(F.broadcast(total))
    target = F.coalesce("target", F.lit(0.0))
    return both.select("domain", share.alias("share"), target.alias("target"), (share - target).alias("gap"))


def document_rates(spark: SparkSession, table_dir: str) -> DataFrame:
    """Sampling rate of every document towards mostly clean training text."""
    docs = read_table(spark, table_dir, "documents").select("doc_id", "text")
    labelled = label_domains(read_table(spark, table_dir, "labels"))
    return mix_to_targets(docs, labelled, TARGETS).drop("version")
