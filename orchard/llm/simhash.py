"""Near-duplicate documents by SimHash fingerprints and covering hash tables.

A covering family of bit masks guarantees that any two fingerprints within the
radius agree on all bits of at least one mask, so no link is missed. Every bit
gets a nonzero vector of ``radius + 1`` bits, and every nonzero vector of that
length is a mask, which keeps the bits whose vectors have an odd number of ones in
common with it. At most ``radius`` differing bits cannot rule out all masks."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orchard.llm.components import connected_components
from orchard.runtime import new_run_dir, store_table
from orchard.sources import read_table

BITS = 64
HASH_SEED = 42
#: Fingerprints that one bucket may hold before further masks split it.
BUCKET_SIZE = 2048
#: Shingles whose bits are counted at a time.
_BLOCK = 1 << 18
_BYTE_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)


def fingerprint(text: str | None, shingle_words: int) -> int:
    """SimHash of a whole text as a signed 64-bit integer: each bit that is set
    in more than half of the hashes of its word shingles."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    if len(words) < shingle_words:
        shingles, n = iter([words]), 1
    else:
        shingles, n = zip(*(words[k:] for k in range(shingle_words))), len(words) - shingle_words + 1
    hashed = (xxhash.xxh64_intdigest(b" ".join(s), HASH_SEED) for s in shingles)
    lanes, ones = np.arange(8, dtype=np.int64) * 256, np.zeros(BITS, np.int64)
    for start in range(0, n, _BLOCK):
        block = np.fromiter(hashed, "<u8", min(_BLOCK, n - start)).view(np.uint8).reshape(-1, 8)
        counts = np.bincount((block + lanes).ravel(), minlength=8 * 256).reshape(8, 256)
        ones += (counts @ _BYTE_BITS).ravel()
    return int(np.packbits(2 * ones > n, bitorder="little").view("<i8")[0])


def covering_masks(radius: int, seed: int = 0) -> list[int]:
    """Signed 64-bit masks of which any two fingerprints within ``radius`` bits
    share at least one."""
    vectors = [1 + k % (2 ** (radius + 1) - 1) for k in range(BITS)]
    random.Random(seed).shuffle(vectors)
    masks = [
        sum(1 << bit for bit, vector in enumerate(vectors) if (vector & table).bit_count() % 2)
        for table in range(1, 2 ** (radius + 1))
    ]
    return [m - (1 << BITS) if m >> (BITS - 1) else m for m in masks]


def spanning_links(fingerprints: np.ndarray, radius: int) -> list[tuple[int, int]]:
    """Links within one bucket, enough to connect whatever its fingerprints
    within ``radius`` bits connect: one link fewer than members per component."""
    rest, links = fingerprints, []
    while len(rest):
        reached, rest = [rest[0]], rest[1:]
        while reached and len(rest):
            one = reached.pop()
            # Unsigned, because bitwise_count takes the absolute value of signed numbers.
            near = np.bitwise_count((rest ^ one).view(np.uint64)) <= radius
            found, rest = rest[near], rest[~near]
            links += [(int(one), int(x)) for x in found]
            reached += list(found)
    return links


def _shared(keyed: DataFrame, keys: list[str]) -> DataFrame:
    """The rows whose bucket holds others too, with its ``count``."""
    return keyed.join(keyed.groupBy(*keys).count().filter("count > 1"), keys)


def _links_within(rows: DataFrame, keys: list[str], radius: int) -> DataFrame:
    """The spanning links of every bucket."""
    pair = pa.struct([("a", pa.int64()), ("b", pa.int64())])

    def link(buckets: pa.Array) -> pa.Array:
        found = (spanning_links(np.asarray(bucket.values), radius) for bucket in buckets)
        return pa.array([[{"a": a, "b": b} for a, b in links] for links in found], pa.list_(pair))

    links = F.arrow_udf(link, "array<struct<a: bigint, b: bigint>>")
    return rows.groupBy(*keys).agg(F.collect_list("fp").alias("bucket")).select(F.inline(links("bucket")))


def near_links(fingerprints: DataFrame, radius: int) -> DataFrame:
    """Links ``a``, ``b`` that connect all distinct fingerprints (column ``fp``)
    within ``radius`` bits of each other.

    A bucket above ``BUCKET_SIZE`` is split by a second covering family, under
    which it still misses no link. Both families together fix about 50 of the 64
    bits, which bounds a bucket however many documents are near copies.
    """

    def tables(masks: list[int], column: str):
        return F.explode(
            F.array(*[F.struct(F.lit(k).alias(f"{column}_table"), F.col("fp").bitwiseAND(F.lit(m)).alias(column)) for k, m in enumerate(masks)])
        )

    first = ["first_table", "first"]
    keyed = fingerprints.select("fp", tables(covering_masks(radius), "first").alias("key")).select("fp", "key.*")
    shared = _shared(keyed, first)
    links = _links_within(shared.filter(F.col("count") <= BUCKET_SIZE), first, radius)

    both = [*first, "second_table", "second"]
    large = shared.filter(F.col("count") > BUCKET_SIZE)
    split = large.select("fp", *first, tables(covering_masks(radius, seed=1), "second").alias("key")).select("fp", *first, "key.*")
    return links.unionByName(_links_within(_shared(split, both), both, radius))


def near_duplicate_groups(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = 3,
    radius: int = 3,
) -> DataFrame:
    """Per input row its id, ``fingerprint`` (16 hexadecimal digits) and
    ``component_id``, the smallest id among all documents that can be reached
    over fingerprints with ``radius`` or fewer differing bits.

    Words are runs of anything but ASCII blanks, with A-Z lower-cased. A text with
    fewer words than a shingle is one shingle; a null text or one without words has
    fingerprint zero and is linked like any other. Rows without an id are linked
    but name no component, so one of only such rows has a null ``component_id``.
    ``version`` (a hash of the text) and ``component`` follow, which tell rows and
    groups apart where ids repeat.
    Repeated rows stay. Further columns are ignored and an empty table gives an
    empty result.
    """
    spark = docs.sparkSession
    measure = F.arrow_udf(
        lambda texts: pa.array([fingerprint(t.as_py(), shingle_words) for t in texts], pa.int64()), "bigint"
    )
    marked = store_table(
        docs.select(
            F.col(id_col).alias(id_col), F.xxhash64(text_col).alias("version"), measure(F.col(text_col)).alias("fp")
        ),
        new_run_dir(spark, "fingerprints"),
    )
    distinct = marked.groupBy("fp").agg(F.min(id_col).alias("lowest"))
    component = connected_components(near_links(distinct, radius))
    group = F.coalesce("component", "fp")
    placed = distinct.join(component, distinct.fp == component.node, "left").select("fp", "lowest", group.alias("component"))
    named = placed.join(placed.groupBy("component").agg(F.min("lowest").alias("component_id")), "component")
    return marked.join(named, "fp").select(
        id_col, F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id", "version", "component"
    )


def one_of_each_group(docs: DataFrame, groups: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` without near duplicates: of each group that
    :func:`near_duplicate_groups` found among them, the document with the smallest
    id stays, once. A row without an id stays only if its whole group has none."""
    first = F.min(F.struct(F.col(id_col).isNull().alias("last"), F.col(id_col).alias("id"), "version"))
    chosen = groups.groupBy("component").agg(first.alias("first")).select("first.id", "first.version")
    same = F.col(f"row.`{id_col}`").eqNullSafe(F.col("id")) & (F.xxhash64(F.col(f"row.`{text_col}`")) == F.col("version"))
    rows = docs.select(F.struct("*").alias("row")).join(chosen, same).dropDuplicates(["id", "version"])
    return rows.select([F.col(f"row.`{c}`") for c in docs.columns])


def document_groups(spark: SparkSession, table_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return near_duplicate_groups(read_table(spark, table_dir, "documents").select("doc_id", "text"))
