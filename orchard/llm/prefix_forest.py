"""Approximate nearest neighbours by cosine, over a forest of hash prefixes.

Every tree gives a vector a long string of bits, one per random hyperplane, and
keeps the strings in a sorted array. A query descends each tree to its longest
matching prefix, found by binary search; then all trees ascend together, one bit at
a time, and every shorter prefix adds the vectors below it, until enough candidates
are found. These are compared with the query exactly.

Rows are dealt into blocks that each fit a task, and every block of queries meets
every block of rows, so memory is bounded and no vector is moved per tree."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orchard.runtime import new_run_dir, store_table
from orchard.sources import read_table

TREES = 48
#: Bits of the strings; 32 is the most.
HASH_BITS = 24
#: Candidates that a query must reach in a block before the trees stop ascending.
#: Vectors with clear neighbours need far fewer; this suits vectors whose nearest
#: neighbours are hardly nearer than their whole cluster.
CANDIDATES = 1000
ROWS_PER_BLOCK = 2048
QUERIES_PER_BLOCK = 4096


class PrefixForest:
    """Sorted hash strings of one block of vectors (one row each)."""

    def __init__(self, vectors: np.ndarray, seed: int = 0):
        self.vectors = vectors
        self.planes = np.random.default_rng(seed).standard_normal((TREES, vectors.shape[1], HASH_BITS))
        strings = self._strings(vectors)
        self.order = np.argsort(strings, axis=1, kind="stable")
        self.sorted = np.take_along_axis(strings, self.order, axis=1)

    def _strings(self, vectors: np.ndarray) -> np.ndarray:
        """Trees by vectors: the bits as integers, which sort as the strings do."""
        powers = 1 << np.arange(HASH_BITS - 1, -1, -1, dtype=np.int64)
        return np.stack([(vectors @ planes > 0) @ powers for planes in self.planes])

    def ranges(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For every prefix length, tree and query, the slice of the sorted array
        that shares the prefix."""
        strings = self._strings(queries)
        low = np.empty((HASH_BITS + 1, *strings.shape), np.int64)
        high = np.empty_like(low)
        for length in range(HASH_BITS + 1):
            first = strings >> (HASH_BITS - length) << (HASH_BITS - length)
            for tree, array in enumerate(self.sorted):
                low[length, tree] = np.searchsorted(array, first[tree])
                high[length, tree] = np.searchsorted(array, first[tree] + (1 << (HASH_BITS - length)))
        return low, high

    def candidates(self, queries: np.ndarray, wanted: int):
        """For each query the positions that the ascent reaches: whole prefixes
        only, and at least ``wanted`` positions or all."""
        low, high = self.ranges(queries)
        reach = (high - low).sum(axis=1)
        for q in range(len(queries)):
            found = np.zeros(len(self.vectors), bool)
            for length in range(HASH_BITS, -1, -1):
                if length and reach[length, q] < wanted:
                    continue
                for tree in range(TREES):
                    found[self.order[tree, low[length, tree, q] : high[length, tree, q]]] = True
                if np.count_nonzero(found) >= wanted:
                    break
            yield np.flatnonzero(found)


def _matrix(table: pa.Table) -> np.ndarray:
    flat = table.column("vector").combine_chunks().flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(table.num_rows, -1)


def _search(k: int):
    """A function that finds, within one block of rows, the k nearest of each query."""

    def search(rows: pa.Table, queries: pa.Table) -> pa.Table:
        found: dict[str, list] = {"query_row": [], "query_id": [], "id": [], "score": []}
        if rows.num_rows and queries.num_rows:
            vectors, wanted = _matrix(rows), _matrix(queries)
            lengths = np.sqrt((vectors * vectors).sum(axis=1))
            own, ids = rows.column("row").to_numpy(), rows.column("id").to_numpy()
            forest = PrefixForest(vectors)
            reached = forest.candidates(wanted, min(len(own), max(k + 1, CANDIDATES)))
            for at, (row, name, q) in enumerate(zip(queries.column("row").to_pylist(), queries.column("id").to_pylist(), wanted)):
                near = next(reached)
                near = near[own[near] != row]
                score = (vectors[near] * q).sum(axis=1) / (lengths[near] * np.sqrt((q * q).sum()))
                if len(near) > k:
                    best = score >= np.partition(score, -k)[-k]
                    near, score = near[best], score[best]
                best = np.lexsort((ids[near], -score))[:k]
                found["query_row"] += [row] * len(best)
                found["query_id"] += [name] * len(best)
                found["id"] += ids[near[best]].tolist()
                found["score"] += score[best].tolist()
        types = (pa.int64(), pa.int64(), pa.int64(), pa.float64())
        return pa.table({name: pa.array(values, t) for (name, values), t in zip(found.items(), types)})

    return search


def nearest_neighbours(
    vectors: DataFrame,
    is_query: Column,
    k: int = 5,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """The ``k`` nearest rows found for every row of which ``is_query`` holds:
    ``query_id``, ``rank`` from 1, the neighbour's id and its cosine ``score`` in
    double precision. Ties go to the smaller id; fewer rows give fewer ranks.

    Any row but the query itself can be found, so a repeated row finds its twin.
    Rows without an id take no part, nor do vectors that are null, zero, or hold a
    component that is null, infinite or not a number. Vectors are compared with
    those of their own length only. Further columns may serve ``is_query`` and are
    ignored otherwise; an empty table gives an empty result.
    """
    spark = vectors.sparkSession
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    usable = (
        vectors.select(
            F.col(id_col).cast("long").alias("id"),
            F.col(vector_col).cast("array<double>").alias("vector"),
            F.coalesce(is_query, F.lit(False)).alias("asks"),
        )
        .filter(F.col("id").isNotNull() & F.forall("vector", finite) & F.exists("vector", lambda x: x != 0))
        .withColumn("row", F.monotonically_increasing_id())
        .withColumn("size", F.size("vector"))
    )
    usable = store_table(usable, new_run_dir(spark, "vectors"))
    n_rows, n_queries = usable.agg(F.count("*"), F.count_if("asks")).first()
    row_blocks, query_blocks = -(-n_rows // ROWS_PER_BLOCK) or 1, -(-n_queries // QUERIES_PER_BLOCK) or 1

    def dealt(rows: DataFrame, own: str, n_own: int, other: str, n_other: int) -> DataFrame:
        block = F.pmod(F.xxhash64("row"), F.lit(n_own)).cast("int").alias(own)
        return rows.select("row", "id", "vector", "size", block, F.explode(F.sequence(F.lit(0), F.lit(n_other - 1))).alias(other))

    keys = ["size", "row_block", "query_block"]
    rows = dealt(usable, "row_block", row_blocks, "query_block", query_blocks)
    queries = dealt(usable.filter("asks"), "query_block", query_blocks, "row_block", row_blocks)
    found = rows.groupBy(*keys).cogroup(queries.groupBy(*keys)).applyInArrow(
        _search(k), "query_row long, query_id long, id long, score double"
    )
    nearest = Window.partitionBy("query_row").orderBy(F.desc("score"), "id")
    return (
        found.withColumn("rank", F.row_number().over(nearest))
        .filter(F.col("rank") <= k)
        .select("query_id", "rank", F.col("id").alias(id_col), "score")
    )


def embedding_neighbours(spark: SparkSession, table_dir: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth one, against all of them."""
    vectors = read_table(spark, table_dir, "embeddings").select("vec_id", "embedding")
    return nearest_neighbours(vectors, F.col("vec_id") % 50 == 0)
