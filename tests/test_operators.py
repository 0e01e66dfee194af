"""Operators on small rows built here (including odd ones) and laws checked
on the scale tables."""

import math
from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from orchard.functions.cleaning import missing_as_null, parse_number, strip_blanks
from orchard.operators import ingest, metrics, models, parse, profile, ranking, split, upsert
from orchard.plans import films, rentals
from orchard.runtime import new_run_dir, store_table
from orchard.sources import read_csv_with_header, read_table
from orchard.sources.text import text_schema


def test_cleaning_expressions(spark):
    df = spark.createDataFrame(
        [(" 12 ",), ("?",), (" ? ",), ("",), ("NaN",), (".28",), ("what?",), ("\t3\r",), (None,), ("1e3",)],
        "v string",
    )
    out = df.select(
        strip_blanks("v").alias("s"),
        missing_as_null("v", nan_text=True).alias("m"),
        parse_number(missing_as_null("v", nan_text=True)).alias("x"),
    ).collect()
    assert [r.s for r in out] == ["12", "?", "?", "", "NaN", ".28", "what?", "3", None, "1e3"]
    assert [r.m for r in out] == ["12", None, None, None, None, ".28", "what?", "3", None, "1e3"]
    assert [r.x for r in out] == [12.0, None, None, None, None, 0.28, None, 3.0, None, 1000.0]


def test_csv_line_parser_quarantines_malformed_lines(spark):
    good = "1," + ",".join(["1.5"] * 12) + ",.28"
    lines = spark.createDataFrame(
        [
            (1, good),
            (2, good + " \r"),
            (3, good + ","),  # trailing comma: 15 fields
            (4, "x" + good),  # a word before the label
            (5, good.replace("1.5", "NA", 1)),
            (6, ""),
            (7, "4," + ",".join(["1"] * 13)),  # label outside 1..3
            (8, good),  # the same text on another id is kept
        ],
        "line_id long, line string",
    )
    parsed = parse.parse_labeled_csv_lines(lines)
    rows = {r.line_id: r for r in parsed.rows.collect()}
    assert sorted(rows) == [1, 2, 8]
    assert rows[1].label == 1 and rows[1].features[-1] == 0.28 and len(rows[1].features) == 13
    assert sorted(r.line_id for r in parsed.quarantine.collect()) == [3, 4, 5, 6, 7]


def test_sparse_lines_round_trip(spark):
    lines = spark.createDataFrame(
        [(1, "2 1:0.5 3:-1 13:3e-05 "), (2, "1 2:0.25"), (3, "   "), (4, "3 ")],
        "line_id long, line string",
    )
    parsed = parse.parse_sparse_lines(lines)
    rows = {r.line_id: r for r in parsed.collect()}
    assert sorted(rows) == [1, 2, 4]
    assert rows[1].label == 2.0
    assert rows[1].features == [0.5, 0.0, -1.0] + [0.0] * 9 + [3e-05]
    assert rows[4].features == [0.0] * 13
    written = parse.to_sparse_lines(parsed.withColumn("label", F.col("label").cast("int")))
    again = {r.line_id: r for r in parse.parse_sparse_lines(written).collect()}
    for k in rows:
        assert again[k].features == rows[k].features
        assert again[k].label == rows[k].label
    assert "0.0" not in dict((r.line_id, r.line) for r in written.collect())[1].split()


def test_film_catalog_parsing(spark):
    films_df = spark.createDataFrame(
        [(1, '  "Quoted, Title" (1999) ', "Drama | Comedy"), (2, "No Year", "(no genres listed)"),
         (3, "Odd (12345)", "A")],
        "film_id long, title string, genres string",
    )
    out = {r.film_id: r for r in parse.parse_film_catalog(films_df).collect()}
    assert out[1].title == '"Quoted, Title" (1999)' and out[1].year == 1999
    assert out[1].genres == ["Drama", "Comedy"]
    assert out[2].year is None and out[2].genres == []
    assert out[3].year is None


def test_keyed_split_laws(spark, sf_mid):
    df = films.keyed_train_test_split(spark, sf_mid).cache()
    n = df.count()
    n_test = df.where("is_test").count()
    assert abs(n_test - 0.2 * n) <= 4 * math.sqrt(0.16 * n)
    again = films.keyed_train_test_split(spark, sf_mid).repartition(7)
    assert df.exceptAll(again).count() == 0
    other = films.keyed_train_test_split(spark, sf_mid, seed=7)
    joined = df.join(other.withColumnRenamed("is_test", "t2"), ["user_id", "film_id"])
    assert joined.where("is_test <> t2").count() > 0
    df.unpersist()


def test_row_ids_unique_and_stable(spark, sf_odd):
    ids = rentals.assign_row_ids(spark, sf_odd).cache()
    raw = read_table(spark, sf_odd, "rental_days")
    assert ids.count() == raw.count()
    assert ids.select("row_id").distinct().count() == ids.count()
    assert ids.where(F.col("row_id").isNull()).count() == 0
    assert ids.exceptAll(rentals.assign_row_ids(spark, sf_odd)).count() == 0
    ids.unpersist()


def test_sample_is_reproducible_and_sized(spark, sf_mid):
    a = films.sample_film_ratings(spark, sf_mid)
    b = films.sample_film_ratings(spark, sf_mid)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    n = films.raw_ratings(spark, sf_mid).count()
    k = a.count()
    assert abs(k - 0.01 * n) <= 4 * math.sqrt(0.0099 * n)
    assert a.exceptAll(films.raw_ratings(spark, sf_mid).select(*a.columns).withColumn(
        "rated_at", F.col("rated_at").cast("timestamp"))).count() == 0


def test_approx_quantiles_within_rank_error(spark, sf_mid):
    got = films.approx_film_rating_quantiles(spark, sf_mid).toPandas().set_index("film_id")
    clean = films.clean_ratings(spark, sf_mid).toPandas()
    for film_id, grp in clean.groupby("film_id"):
        vals = np.sort(grp.rating.values)
        n = len(vals)
        for p, col in [(0.25, "q1"), (0.5, "median"), (0.75, "q3")]:
            q = got.loc[film_id, col]
            ranks = np.nonzero(vals == q)[0]
            assert len(ranks) > 0
            assert min(abs(ranks - p * n)) <= max(1, 0.01 * n) + 1


def test_approx_distinct_within_error(spark, sf_mid):
    got = films.approx_distinct_raters(spark, sf_mid).toPandas()
    raw = films.raw_ratings(spark, sf_mid).where("rating IS NOT NULL").toPandas()
    raw["year"] = pd.to_datetime(raw.rated_at).dt.year
    exact = raw.groupby(["film_id", "year"]).user_id.nunique().rename("exact").reset_index()
    m = got.merge(exact, on=["film_id", "year"])
    assert len(m) == len(exact) == len(got)
    rel = (m.approx_raters - m.exact).abs() / m.exact
    assert (rel <= 0.10).all()
    assert (rel <= 0.05).mean() >= 0.99


def test_class_metrics_with_unpredicted_and_only_predicted_classes(spark):
    rows = [("a", "a")] * 5 + [("a", "b")] * 2 + [("b", "b")] * 3 + [("c", "a")] * 2 + [("b", "d")]
    scored = spark.createDataFrame(rows, "label string, prediction string")
    per = {r["class"]: r for r in metrics.class_metrics(scored).collect()}
    assert set(per) == {"a", "b", "c", "d"}
    assert per["a"].precision == pytest.approx(5 / 7) and per["a"].recall == pytest.approx(5 / 7)
    assert per["c"].precision == 0.0 and per["c"].recall == 0.0 and per["c"].f1 == 0.0
    assert per["d"].support == 0 and per["d"].recall == 0.0
    conf = {(r.label, r.prediction): r.n for r in metrics.confusion_counts(scored).collect()}
    assert conf[("c", "a")] == 2 and ("a", "c") not in conf
    w = metrics.weighted_metrics(scored).first()
    f1 = {k: v.f1 for k, v in per.items()}
    assert w.weighted_f1 == pytest.approx((7 * f1["a"] + 4 * f1["b"] + 2 * f1["c"]) / 13)
    acc = metrics.accuracy(scored).first()
    assert acc.n == 13 and acc.n_correct == 8


def test_regression_errors_constant_label(spark):
    df = spark.createDataFrame([(1.0, 1.0), (1.0, 2.0)], "label double, prediction double")
    r = metrics.regression_errors(df).first()
    assert r.r2 is None and r.rmse == pytest.approx(math.sqrt(0.5)) and r.mae == pytest.approx(0.5)


def _brute_silhouette(points, labels):
    n = len(points)
    d = ((points[:, None, :] - points[None, :, :]) ** 2).sum(-1)
    s = []
    for i in range(n):
        own = labels == labels[i]
        if own.sum() == 1:
            s.append(0.0)
            continue
        a = d[i, own].sum() / (own.sum() - 1)
        others = [d[i, labels == k].mean() for k in set(labels) if k != labels[i]]
        if not others:
            s.append(0.0)
            continue
        b = min(others)
        s.append(0.0 if max(a, b) == 0 else (b - a) / max(a, b))
    return float(np.mean(s))


def test_silhouette_matches_pairwise_definition(spark):
    rng = np.random.default_rng(3)
    pts = np.vstack([rng.normal(0, 1, (30, 2)), rng.normal(6, 1, (20, 2)), [[100.0, 100.0]]])
    labels = np.array([0] * 30 + [1] * 20 + [2])
    df = spark.createDataFrame(pd.DataFrame({"k": labels, "x": pts[:, 0], "y": pts[:, 1]}))
    got = metrics.silhouette_squared_euclidean(df, "k", ["x", "y"]).first()
    assert got.n == 51
    assert got.silhouette == pytest.approx(_brute_silhouette(pts, labels), rel=1e-9)


@pytest.mark.parametrize("n", [500, 200_000])
def test_rank_all_numbers_every_row(spark, n):
    rows = spark.range(n).select("id", F.pmod(F.xxhash64("id"), F.lit(20)).alias("w"), F.repeat(F.lit("text "), 8).alias("t"))
    ranked = ranking.rank_all(rows, [F.col("w").desc(), F.col("id").asc()]).select("id", "w", "rank").toPandas()
    expected = ranked.sort_values(["w", "id"], ascending=[False, True])
    assert (expected["rank"].to_numpy() == np.arange(1, n + 1)).all()


def test_rank_within_numbers_every_group(spark):
    """One group holds nearly all rows; another is NULL."""
    rows = spark.range(50_000).select(
        "id", F.when(F.col("id") % 1000 == 3, "few").when(F.col("id") % 1000 != 5, "many").alias("g"), (F.col("id") % 7).alias("w")
    )
    ranked = ranking.rank_within(rows, "g", [F.col("w").desc(), F.col("id").asc()]).toPandas()
    assert len(ranked) == 50_000
    for _, group in ranked.groupby("g", dropna=False):
        ordered = group.sort_values(["w", "id"], ascending=[False, True])
        assert (ordered["rank"].to_numpy() == np.arange(1, len(group) + 1)).all()


def test_training_rows_do_not_depend_on_partitions(spark):
    rows = spark.range(5000).select("id", F.rand(1).alias("x"))
    rows = store_table(rows, new_run_dir(spark, "rows"))
    one, other = (
        models.spread_for_fitting(rows.repartition(n), ["id"]).select(F.spark_partition_id().alias("p"), "id") for n in (2, 13)
    )
    assert one.collect() == other.collect()


def test_row_ids_survive_new_files_and_equal_names(spark, tmp_path):
    root, registry = str(tmp_path / "rows"), str(tmp_path / "registry")
    for part in "bc":
        spark.range(20).coalesce(1).write.parquet(f"{root}/part={part}")
        written = next((tmp_path / "rows" / f"part={part}").glob("*.parquet"))
        written.rename(written.with_name("same.parquet"))

    def ids():
        return {(r["part"], r["id"]): r["row_id"] for r in split.with_row_ids(spark.read.parquet(root), registry).collect()}

    first = ids()
    assert len(set(first.values())) == 40
    spark.range(20).coalesce(1).write.parquet(f"{root}/part=a")
    later = ids()
    assert len(set(later.values())) == 60
    assert {k: later[k] for k in first} == first


def test_only_decimal_text_is_a_number(spark):
    cells = ["12", " .28 ", "-1.5e3", "12d", "12f", "0x1p3", "NaN", "Infinity", "", "1,5", None]
    df = spark.createDataFrame([(c,) for c in cells], "c string")
    assert [r[0] for r in df.select(parse_number("c")).collect()] == [12.0, 0.28, -1500.0] + [None] * 8
    line = "1," + ",".join(["1.5"] * 12)
    lines = spark.createDataFrame([(1, line + ",2"), (2, line + ",2d"), (3, line + ",0x1p3")], "line_id long, line string")
    assert [r.line_id for r in parse.parse_labeled_csv_lines(lines).rows.collect()] == [1]


def test_csv_columns_are_found_by_name(spark, tmp_path):
    (tmp_path / "cars.csv").write_text('price,extra,make\n"1,5",x,"say ""a"""\n,y,b\n')
    rows = read_csv_with_header(spark, str(tmp_path / "cars.csv"), text_schema(["make", "price"]))
    assert [tuple(r) for r in rows.collect()] == [('say "a"', "1,5"), ("b", None)]


def test_latest_rating_keeps_time_and_rating_exactly(spark):
    rows = [(1, 1, r, t) for t in ("2020-01-01 00:00:01", "2020-01-01 00:00:02.000003") for r in (0.5, 4.9, 3.3)]
    rows += [(1, 2, 5.0, None), (1, 3, 1.1, None), (1, 3, 0.7, "1969-12-31 23:59:59")]
    df = spark.createDataFrame(rows, "user_id long, film_id long, rating float, t string").withColumn("rated_at", F.to_timestamp("t"))
    found = ingest.latest_rating_per_pair(df.drop("t"))
    got = {r.film_id: (round(r.rating, 6), str(r.rated_at)) for r in found.collect()}
    assert got == {1: (4.9, "2020-01-01 00:00:02.000003"), 2: (5.0, "None"), 3: (0.7, "1969-12-31 23:59:59")}
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "HashAggregate" in plan and "SortAggregate" not in plan


def _merge_parts(spark):
    base = spark.createDataFrame([(k, 1, 1.0) for k in range(200)] + [(1000, 5, 2.0)], "k int, t int, v double")
    batch = spark.createDataFrame([(1, 3, 9.0), (1000, 4, 7.0), (2000, 1, 1.0), (2000, 1, 1.0)], "k int, t int, v double")
    expected = {k: (1, 1.0) for k in range(200)} | {1: (3, 9.0), 1000: (5, 2.0), 2000: (1, 1.0)}
    return new_run_dir(spark, "merge-test"), base, batch, sorted((k, *v) for k, v in expected.items())


def test_merge_is_idempotent_and_rewrites_touched_partitions_only(spark):
    path, base, batch, expected = _merge_parts(spark)
    latest = upsert.latest_per_key(["k"], ["t", "v"])
    assert upsert.read_merged(spark, path, base.schema).count() == 0
    upsert.merge_into(path, base, latest, ["k"])
    before = {f: f.stat().st_mtime_ns for f in Path(path).rglob("*.parquet")}
    for _ in range(2):
        assert sorted(upsert.merge_into(path, batch, latest, ["k"]).collect()) == expected
    kept = [f for f, written in before.items() if f.exists() and f.stat().st_mtime_ns == written]
    assert len(before) - 3 <= len(kept) < len(before)
    assert sorted(upsert.merge_into(path, batch.limit(0), latest, ["k"]).collect()) == expected


def test_merge_stopped_while_it_replaced_partitions_is_completed(spark):
    """Merging lets the old partitions go before it moves the new ones in place. A table
    that holds the untouched partitions only stands for one where it stopped in between."""
    path, base, batch, expected = _merge_parts(spark)
    latest = upsert.latest_per_key(["k"], ["t", "v"])
    stopped, staging = new_run_dir(spark, "merge-test"), new_run_dir(spark, "merge-test")
    upsert.merge_into(path, base, latest, ["k"])
    upsert.merge_into(path, batch, latest, ["k"], staging)
    touched = batch.select(F.pmod(F.xxhash64("k"), F.lit(upsert.PARTITIONS)).alias("key_hash")).distinct()
    rest = spark.read.parquet(path).join(touched, "key_hash", "left_anti")
    rest.write.partitionBy("key_hash").parquet(stopped)
    assert rest.count() < len(expected)
    assert sorted(upsert.merge_into(stopped, batch, latest, ["k"], staging).collect()) == expected


def test_approx_describe_within_rank_error(spark, sf_mid):
    approx_rows = {r.column_name: r for r in rentals.approx_describe_rental_days(spark, sf_mid).collect()}
    exact_rows = {r.column_name: r for r in rentals.describe_rental_days(spark, sf_mid).collect()}
    raw = read_table(spark, sf_mid, "rental_days").toPandas()
    for name, got in approx_rows.items():
        vals = np.sort(raw[name].dropna().to_numpy(dtype=float))
        n = len(vals)
        assert got.n == exact_rows[name].n == n
        assert got.mean == pytest.approx(exact_rows[name].mean)
        assert got.min == exact_rows[name].min and got.max == exact_rows[name].max
        for p, q in [(0.25, got.q1), (0.5, got.median), (0.75, got.q3)]:
            ranks = np.nonzero(vals == q)[0]
            assert len(ranks) > 0
            assert min(abs(ranks - p * (n - 1))) <= 0.001 * n + 1


def test_films_listed_twice_keep_the_smallest_id(spark):
    """Made-up titles: equal but for case and blanks, without a year, and with another accent."""
    titles = ["Dawn  Run (1995)", " dawn run (1995)\t", "Dawn Run", "dawn run", "Dáwn Run (1995)", None, "DAWN RUN (1995)"]
    rows = list(enumerate(titles, 3)) + [(0, "Dawn Run (1995)")]
    found = parse.replaced_film_ids(spark.createDataFrame(rows, "film_id long, title string")).collect()
    assert sorted(map(tuple, found)) == [(4, 3), (9, 3)]


def test_drift_of_shifted_and_missing_values(spark):
    rows = [(False, 1.0, 1.0), (False, 2.0, None), (True, 2.0, math.nan), (True, 3.0, None), (None, 9.0, 9.0)]
    table = spark.createDataFrame(rows, "later boolean, a double, b double")
    found = {r[0]: tuple(r)[1:] for r in profile.distribution_drift(table, ["a", "b"], F.col("later")).collect()}
    assert found == {"a": (2, 2, 1.5, 2.5, 0.5), "b": (1, 0, 1.0, None, None)}
