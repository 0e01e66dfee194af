"""Removal of passages that occurred before, by seeds and extension.

Winnowing picks anchors, short word sequences, such that every window of
``WINDOW`` words has exactly one of its own, chosen by the window's words alone.
Equal windows therefore meet at equal anchors:

1. Anchors are joined by their words and by the words around them, as far as any
   window through them reaches. Whatever lies around a later one of equals has
   occurred before.
2. Where one anchor has several surroundings, the first of each is extended to both
   sides, window by window, and equal windows are joined.
3. Each document drops the words of its repeated windows. Adjoining windows make up
   the maximal repeats.

Only hashes are shuffled to find repeats; texts move once. Equals within a batch of
documents are settled before the shuffle, so that a passage in very many documents
adds one row per batch to its group."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orchard.runtime import new_run_dir, store_table
from orchard.sources import read_table

#: Words of a window, the shortest repeat that is removed, and of an anchor.
WINDOW = 20
ANCHOR = 5
#: Anchor positions in a window; also how far a window reaches beyond its anchor, plus one.
_CHOICES = WINDOW - ANCHOR + 1
_BASE = 0x9E3779B97F4A7C15
#: Low bits of a sort key that hold a position, enough for texts of two gigabytes.
_POSITION_BITS = 30
_EMPTY = np.zeros(0, np.int64)


def sequence_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """Hash of the ``length`` word hashes from each position on, by doubling."""
    size, block, out, done = 1, words, None, 0
    while True:
        if length & size:
            if out is None:
                out = block
            else:
                joined = len(words) - done - size + 1
                factor = np.uint64(pow(_BASE, size, 1 << 64))
                out = out[: max(joined, 0)] * factor + block[done : done + max(joined, 0)]
            done += size
        if size * 2 > length:
            return out
        block = block[:-size] * np.uint64(pow(_BASE, size, 1 << 64)) + block[size:] if len(block) > size else block[:0]
        size *= 2


class Windows:
    """Word hashes of a text, and for each window the position of its anchor."""

    def __init__(self, text: str | None):
        self.words = (text or "").encode().split()
        self.hashes = np.fromiter(map(xxhash.xxh64_intdigest, self.words), np.uint64, len(self.words))
        self.anchor_of = _EMPTY
        if len(self.words) >= WINDOW:
            self.anchors = sequence_hashes(self.hashes, ANCHOR)
            positions = np.arange(len(self.anchors), dtype=np.uint64)
            lowest = self.anchors >> np.uint64(_POSITION_BITS) << np.uint64(_POSITION_BITS) | positions
            reach = 1
            while reach < _CHOICES:
                step = min(reach, _CHOICES - reach)
                lowest = np.minimum(lowest[:-step], lowest[step:])
                reach += step
            self.anchor_of = (lowest & np.uint64((1 << _POSITION_BITS) - 1)).astype(np.int64)

    def surroundings(self, positions: np.ndarray) -> np.ndarray:
        """Hash of all words that windows through these anchors can reach."""
        edge = np.zeros(_CHOICES - 1, np.uint64)
        return sequence_hashes(np.concatenate([edge, self.hashes, edge]), WINDOW + _CHOICES - 1)[positions]


def _settled(ids: list, found: list[tuple[np.ndarray, ...]], versions: list[int]) -> pa.RecordBatch:
    """Rows for the keys found in the documents of a batch. ``later`` marks those
    that follow an equal one in the batch; they need no partner any more and get
    keys that spread them."""
    sizes = [len(f[0]) for f in found]
    first, second, position = (np.concatenate([f[k] for f in found]) for k in range(3))
    row = np.repeat(np.arange(len(found)), sizes)
    numbers = np.array([-1 if i is None else i for i in ids], np.int64)[row]
    key = first * np.uint64(_BASE) ^ second
    order = np.lexsort((position, numbers, key))
    starts = np.concatenate([[True], key[order][1:] != key[order][:-1]])
    leader = order[np.maximum.accumulate(np.where(starts, np.arange(len(order)), 0))]
    later = np.zeros(len(key), bool)
    later[order] = (numbers[order] != numbers[leader]) | (position[order] != position[leader])
    first = np.where(later, key + position.astype(np.uint64) * np.uint64(_BASE) + row.astype(np.uint64), first)
    return pa.RecordBatch.from_arrays(
        [
            pa.array(first.view(np.int64)),
            pa.array(second.view(np.int64)),
            pa.array(ids, pa.int64()).take(pa.array(row)),
            pa.array(np.array(versions, np.int64)[row]),
            pa.array(position.astype(np.int32)),
            pa.array(later),
        ],
        ["first", "second", "id", "version", "position", "later"],
    )


_KEYS = "first long, second long, id long, version long, position int, later boolean"


def _anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids, versions, found = [], [], []
        for i, version, text in zip(*(batch.column(c) for c in ("id", "version", "text"))):
            windows = Windows(text.as_py())
            at = np.unique(windows.anchor_of)
            if len(at):
                ids.append(i.as_py())
                versions.append(version.as_py())
                found.append((windows.anchors[at], windows.surroundings(at), at))
        if found:
            yield _settled(ids, found, versions)


def _extended(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids, versions, found = [], [], []
        for i, version, text, anchors in zip(*(batch.column(c) for c in ("id", "version", "text", "anchors"))):
            windows = Windows(text.as_py())
            at = np.flatnonzero(np.isin(windows.anchor_of, np.asarray(anchors.values)))
            ids.append(i.as_py())
            versions.append(version.as_py())
            found.append((windows.anchors[windows.anchor_of[at]], sequence_hashes(windows.hashes, WINDOW)[at], at))
        if found:
            yield _settled(ids, found, versions)


def _without_repeats(texts: pa.Array, anchors: pa.Array, starts: pa.Array) -> pa.Array:
    out = []
    for text, whole, single in zip(texts, anchors, starts):
        if not whole.is_valid:
            words = (text.as_py() or "").encode().split()
            out.append((len(words), 0, b" ".join(words), []))
            continue
        windows = Windows(text.as_py())
        words, repeated = windows.words, np.isin(windows.anchor_of, np.asarray(whole.values))
        repeated[np.asarray(single.values, np.int64)] = True
        change = np.zeros(len(words) + 1, np.int64)
        at = np.flatnonzero(repeated)
        change[at] += 1
        change[at + WINDOW] -= 1
        gone = np.cumsum(change)[:-1] > 0
        edges = np.flatnonzero(np.diff(np.concatenate([[False], gone, [False]]).astype(np.int8)))
        kept = b" ".join(words[k] for k in np.flatnonzero(~gone))
        out.append((len(words), int(gone.sum()), kept, [{"start": a, "end": b} for a, b in edges.reshape(-1, 2).tolist()]))
    types = [pa.int64(), pa.int64(), pa.string(), pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))]
    columns = zip(*out) if out else [[]] * 4
    names = ["n_words", "n_removed", "kept_text", "repeats"]
    return pa.StructArray.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)


def drop_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Remove every word covered by a window of ``WINDOW`` words whose sequence also
    starts earlier: in a document with a smaller id, or earlier in the same one.
    Windows are judged on the texts as they came, not on what is left of them.

    Returns per input row its id (a whole number), ``n_words``, ``n_removed``,
    ``kept_text`` (remaining words joined by one blank) and ``repeats``, the removed
    ranges of word positions. Words are runs of anything but ASCII blanks. A null
    text has no words. A null id comes before all others. Rows that repeat an id are
    the same document: neither of two equal rows comes before the other. Further
    columns are ignored and an empty table gives an empty result.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.xxhash64(text_col).alias("version"), F.col(text_col).alias("text"))

    equals = Window.partitionBy("first", "second").orderBy("id", "position")
    anchors = (
        texts.mapInArrow(_anchors, _KEYS)
        .repartition("first", "second")
        .withColumn("place", F.rank().over(equals))
        .select("first", "id", "version", "position", (F.col("later") | (F.col("place") > 1)).alias("repeated"))
    )
    anchors = store_table(anchors, new_run_dir(spark, "anchors"))
    # One row is left per surroundings. A common phrase has very many, so they are
    # counted and joined, which Spark can split, and never gathered.
    seeds = anchors.filter("not repeated")
    varied = seeds.groupBy("first").count().filter("count > 1").select("first")

    def own(rows: DataFrame):
        return texts["id"].eqNullSafe(rows["id"]) & (texts["version"] == rows["version"])

    unclear = seeds.join(varied, "first", "left_semi").groupBy("id", "version").agg(F.collect_set("position").alias("anchors"))
    extended = texts.join(unclear, own(unclear)).select(texts["id"], texts["version"], "text", "anchors")
    windows = (
        extended.mapInArrow(_extended, _KEYS)
        .repartition("first", "second")
        .withColumn("place", F.rank().over(equals))
        .filter("later or place > 1")
    )
    repeated = (
        anchors.filter("repeated").select("id", "version", F.col("position").alias("anchor"), F.lit(None).cast("int").alias("start"))
        .unionByName(windows.select("id", "version", F.lit(None).cast("int").alias("anchor"), F.col("position").alias("start")))
        .groupBy("id", "version")
        .agg(F.collect_set("anchor").alias("anchors"), F.collect_set("start").alias("starts"))
    )
    clean = F.arrow_udf(
        _without_repeats,
        "struct<n_words: bigint, n_removed: bigint, kept_text: string, repeats: array<struct<start: bigint, end: bigint>>>",
    ).asNondeterministic()
    return (
        texts.join(repeated, own(repeated), "left")
        .select(texts["id"].alias(id_col), clean("text", "anchors", "starts").alias("clean"))
        .select(id_col, "clean.*")
    )


def documents_without_repeats(spark: SparkSession, table_dir: str) -> DataFrame:
    """Word counts and the hash of the remaining words for every document."""
    docs = read_table(spark, table_dir, "documents").select("doc_id", "text")
    return drop_repeated_passages(docs).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256")
    )
