import math

import numpy as np
from pyspark.sql import functions as F

from orchard.llm import prefix_forest

SCHEMA = "vec_id long, embedding array<float>, vector string"


def exact(rows, query, k):
    """The k nearest rows of row number ``query``."""
    a = np.array(rows[query][1], float)
    found = []
    for at, (i, vector, _) in enumerate(rows):
        if at != query and len(vector) == len(a):
            b = np.array(vector, float)
            found.append((-(a * b).sum() / math.sqrt((a * a).sum() * (b * b).sum()), i))
    return [(i, -score) for score, i in sorted(found)[:k]]


def search(spark, rows):
    found = prefix_forest.nearest_neighbours(spark.createDataFrame(rows, SCHEMA).repartition(4), F.col("vec_id") % 50 == 0)
    out = {}
    for r in found.orderBy("query_id", "rank").collect():
        out.setdefault(r.query_id, []).append((r.vec_id, r.score))
        assert len(out[r.query_id]) == r.rank or r.query_id == 50
    return out


def test_small_tables_are_searched_exactly(spark):
    """Made-up vectors with copies, repeated rows and vectors that take no part."""
    rng = np.random.default_rng(3)
    rows = [(i, [float(np.float32(x)) for x in rng.standard_normal(8)], "x") for i in range(300)]
    rows[9] = (9, rows[100][1], "copy")
    rows[8] = (8, rows[100][1], "copy")
    rows += [(500, [1.0, 0.0], "short"), (501, [1.0, 1.0], "short")]
    bad = [(600, None, ""), (650, [0.0] * 8, ""), (700, [math.nan] * 8, ""), (750, [math.inf] * 8, ""), (800, [None] * 8, ""), (850, [], ""), (None, [1.0] * 8, "")]
    found = search(spark, rows + bad)
    assert set(found) == {0, 50, 100, 150, 200, 250, 500}
    for query in (0, 100, 200, 300):
        want = exact(rows, query, 5)
        got = found[rows[query][0]]
        assert [i for i, _ in got] == [i for i, _ in want]
        assert np.allclose([s for _, s in got], [s for _, s in want], atol=1e-12)
    assert [i for i, _ in found[100][:2]] == [8, 9]


def test_repeated_row_finds_its_twin(spark):
    rows = [(50, [1.0, 0.0], ""), (50, [1.0, 0.0], ""), (51, [0.0, 1.0], "")]
    assert search(spark, rows)[50] == [(50, 1.0), (50, 1.0), (51, 0.0), (51, 0.0)]


def test_recall_over_many_blocks(spark, monkeypatch):
    """Clustered made-up vectors, with far fewer candidates than rows."""
    monkeypatch.setattr(prefix_forest, "CANDIDATES", 150)
    monkeypatch.setattr(prefix_forest, "ROWS_PER_BLOCK", 700)
    monkeypatch.setattr(prefix_forest, "QUERIES_PER_BLOCK", 20)
    rng = np.random.default_rng(5)
    centres = rng.standard_normal((60, 16))
    rows = [(i, (centres[i % 60] + 0.3 * rng.standard_normal(16)).tolist(), "") for i in range(2500)]
    found = search(spark, rows)
    hits = [len({i for i, _ in found[q]} & {i for i, _ in exact(rows, q, 5)}) for q in range(0, 2500, 50)]
    assert len(found) == 50 and sum(hits) >= 0.9 * 5 * len(hits)


def test_no_vectors(spark):
    assert search(spark, []) == {}
