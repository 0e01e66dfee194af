"""Spelling variants: words of a corpus that lie one edit apart.

A single edit leaves all letters before it and all letters after it in place. Two
words are therefore one edit apart exactly when their common prefix and common
suffix together reach the length of the longer word less one. One of the two is at
least half as long, so only words that share a half are compared: as matrices of
code points, padded to the same width, in tiles of two blocks of words."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orchard.llm.line_dedup import UPPER
from orchard.runtime import new_run_dir, store_table

#: Letters of a word: A-Z, a-z and U+00C0 to U+00FF.
LETTERS = "[A-Za-z\u00c0-\u00ff]+"
#: Words that one side of a tile holds on average.
BLOCK = 512
#: Code points that one comparison holds at a time.
_CELLS = 1 << 22

_EDITS = pa.struct([("word", pa.string()), ("n_near", pa.int64()), ("down", pa.int64()), ("near", pa.string())])


def corpus_words(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every run of letters in every text, as rows of the id and ``word``, with A-Z
    lower-cased. A null text has none."""
    runs = F.regexp_extract_all(F.col(text_col), F.lit(LETTERS), F.lit(0))
    words = docs.select(F.col(id_col).alias(id_col), F.explode(runs).alias("word"))
    plain = F.octet_length("word") == F.char_length("word")
    return words.withColumn(
        "word", F.when(plain, F.lower("word")).otherwise(F.translate("word", UPPER, UPPER.lower()))
    )


def _codes(words: list[str], width: int) -> np.ndarray:
    return np.array(words, f"<U{width}").view(np.uint32).reshape(len(words), width)


def _agreement(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The length of the common prefix of every row of ``left`` with every row of
    ``right``; equal rows count as 0."""
    return (left[:, None, :] == right[None, :, :]).argmin(axis=2)


def single_edits(left: list[str], right: list[str], longer: int, by_prefix: bool) -> np.ndarray:
    """Which words of ``left`` (rows) and ``right`` (columns) are one edit apart, for
    pairs whose longer word has ``longer`` letters. A pair belongs to the words that
    share its first half or, only if these differ, to those that share its last."""
    ends = [_codes(words, longer) for words in (left, right, [w[::-1] for w in left], [w[::-1] for w in right])]
    full = [np.array([len(w) == longer for w in words]) for words in (left, right)]
    near = np.empty((len(left), len(right)), bool)
    step = max(1, _CELLS // (longer * len(right)))
    for at in range(0, len(left), step):
        rows = slice(at, at + step)
        prefix, suffix = _agreement(ends[0][rows], ends[1]), _agreement(ends[2][rows], ends[3])
        near[rows] = (prefix + suffix >= longer - 1) & (full[0][rows, None] | full[1])
        near[rows] &= (prefix >= longer // 2) == by_prefix
    return near


def _tile_edits(tiles: pa.Array, longer: pa.Array, by_prefix: pa.Array) -> pa.Array:
    """For each word of a tile that is one edit from others across it: how many, and
    the commonest of them. Words arrive commonest first, ties in code-point order."""
    items = tiles.flatten()
    words, counts, sides = (items.field(name).to_pylist() for name in ("word", "down", "side"))
    found, at = [], 0
    for size, length, prefix in zip(tiles.value_lengths().to_pylist(), longer.to_pylist(), by_prefix.to_pylist()):
        span = range(at, at + size)
        at += size
        first, second = ([i for i in span if sides[i] != other] for other in (2, 1))
        edits = []
        if first and second:
            near = single_edits([words[i] for i in first], [words[i] for i in second], length, prefix)
            within = sides[span[0]] == 0
            for own, others, hits in ((first, second, near),) if within else ((first, second, near), (second, first, near.T)):
                n_near, best = hits.sum(axis=1), hits.argmax(axis=1)
                for k in np.flatnonzero(n_near):
                    top = others[best[k]]
                    edits.append({"word": words[own[k]], "n_near": n_near[k], "down": counts[top], "near": words[top]})
        found.append(edits)
    return pa.array(found, pa.list_(_EDITS))


def _halves(length: Column) -> list[Column]:
    """The keys of a word among pairs whose longer word has ``length`` letters."""
    half = F.floor(length / 2).cast("int")
    return [
        F.struct(length.alias("longer"), F.lit(True).alias("by_prefix"), F.substr("word", F.lit(1), half).alias("half")),
        F.struct(length.alias("longer"), F.lit(False).alias("by_prefix"), F.right("word", half).alias("half")),
    ]


def near_words(counted: DataFrame) -> DataFrame:
    """``word``, ``n_near`` and the commonest near word (``near`` and its negative
    count ``down``) for every word of ``counted`` (distinct ``word``, and ``n``)
    that has any.

    However many words share a half, a tile holds about two blocks of them. What a
    tile finds is summed up per word before it is shuffled."""
    key = ["longer", "by_prefix", "half"]
    length = F.char_length("word")
    keyed = counted.select("word", "n", F.explode(F.array(*_halves(length), *_halves(length + 1))).alias("key"))
    keyed = keyed.select("word", "n", "key.*")
    sizes = keyed.groupBy(*key).count().filter("count > 1")
    blocks = F.ceil(F.col("count") / BLOCK).cast("int")
    own = F.pmod(F.xxhash64("word"), F.col("blocks")).cast("int")
    placed = (
        keyed.join(sizes, key)
        .withColumn("blocks", blocks)
        .withColumn("own", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    )
    side = F.when(F.col("own") == F.col("other"), 0).when(F.col("own") < F.col("other"), 1).otherwise(2)
    member = F.struct((-F.col("n")).alias("down"), "word", side.alias("side"))
    tiles = placed.groupBy(*key, F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high")).agg(
        F.sort_array(F.collect_list(member)).alias("tile")
    )
    ddl = "array<struct<word: string, n_near: bigint, down: bigint, near: string>>"
    edits = tiles.select(F.inline(F.arrow_udf(_tile_edits, ddl)("tile", "longer", "by_prefix")))
    best = F.min(F.struct("down", "near")).alias("best")
    return edits.groupBy("word").agg(F.sum("n_near").alias("n_near"), best).select("word", "n_near", "best.*")


def _last_forms(variants: DataFrame) -> DataFrame:
    """``word`` and ``root``, the last word that its forms lead to, for every word that
    has a form. A form is at least twice as common as its word, so no chain is longer
    than a count can double, and each round doubles what is known of every chain."""
    roots = variants.filter("form IS NOT NULL").select("word", F.col("form").alias("root"))
    folder, rounds = new_run_dir(variants.sparkSession, "forms"), 0
    while True:
        roots = store_table(roots, f"{folder}/{rounds}")
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        if roots.join(further, "root", "left_semi").isEmpty():
            return roots
        roots = roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"))
        rounds += 1


def spelling_variants(
    words: DataFrame, word_col: str = "word", min_chars: int = 5, min_count: int = 3, ratio: int = 2
) -> DataFrame:
    """Group the words of a corpus by spelling.

    ``words`` holds a row per occurrence. A word counts if it has ``min_chars`` code
    points and ``min_count`` occurrences or more. Returns per word: ``form``, the
    commonest word one inserted, deleted or replaced code point away (ties: the first
    in code-point order), if that is at least ``ratio`` times as common; ``root``, the
    word that following forms ends at, or the word itself; its count ``n``; ``n_near``,
    how many words are one edit away; and ``form_n``, the count of the form.

    Null and empty words are ignored, long ones are compared whole, further columns
    are ignored, and an empty table gives an empty result. ``min_chars`` is at least 2
    and ``ratio`` at least 2."""
    counted = (
        words.select(F.col(word_col).alias("word"))
        .filter(F.char_length("word") >= min_chars)
        .groupBy("word")
        .agg(F.count("*").alias("n"))
        .filter(F.col("n") >= min_count)
    )
    folder = new_run_dir(words.sparkSession, "spelling")
    counted = store_table(counted, f"{folder}/words")
    common = -F.col("down") >= ratio * F.col("n")
    variants = store_table(
        counted.join(near_words(counted), "word", "left").select(
            "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
            F.when(common, F.col("near")).alias("form"), F.when(common, -F.col("down")).alias("form_n"),
        ),
        f"{folder}/variants",
    )
    return variants.join(_last_forms(variants), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
