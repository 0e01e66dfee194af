"""Quality rules on repetition within a document.

Word n-grams of several lengths are found by rolling hashes over the word
sequence in numpy; a document fails when too many of its characters lie inside
n-grams or lines that repeat an earlier one."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orchard.sources import read_table

#: N-gram lengths, in words, whose repeats are measured.
NGRAM_LENGTHS = (5, 6, 7, 8, 9, 10)
#: Largest share of characters inside n-grams, or inside lines, that repeat an
#: earlier one of the same text. One heading or motto said twice stays below it.
REPEAT_LIMIT = 0.20
#: Fewest words, and largest percentage of words inside repeated 3-word windows.
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

BLANKS = " \t\n\x0b\f\r"
SYMBOLS = b"#*$%&|<>"
_BASE = np.uint64(0x9E3779B97F4A7C15)

FIELDS = {
    "n_words": pa.int64(),
    "word_chars": pa.int64(),
    "n_symbols": pa.int64(),
    "n_dup_lines": pa.int64(),
    "n_repeat_words": pa.int64(),
    "dup_line_share": pa.float64(),
    "dup_ngram_shares": pa.list_(pa.float64()),
    "base_failed": pa.bool_(),
    "kept": pa.bool_(),
}
_DDL = (
    "struct<n_words: bigint, word_chars: bigint, n_symbols: bigint, n_dup_lines: bigint, n_repeat_words: bigint, "
    "dup_line_share: double, dup_ngram_shares: array<double>, base_failed: boolean, kept: boolean>"
)


def repeated_starts(hashes: np.ndarray, lengths: tuple[int, ...]) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """For each n-gram length, the starts of all n-grams that occur at least
    twice, and of those among them that repeat an earlier one.

    The hash of an n-gram extends that of the (n-1)-gram at the same start by
    one word, so all lengths up to the longest cost one pass each."""
    found = {}
    grams = hashes
    for n in range(1, max(lengths) + 1):
        if n > 1:
            grams = grams[:-1] * _BASE + hashes[n - 1 :]
        if n in lengths:
            ordered = np.sort(grams)
            starts = np.flatnonzero(np.isin(grams, ordered[1:][ordered[1:] == ordered[:-1]]))
            first = np.unique(grams[starts], return_index=True)[1]
            found[n] = starts, np.delete(starts, first)
    return found


def covered_words(starts: np.ndarray, n: int, n_words: int) -> np.ndarray:
    """Which words lie in the n-grams with these starts."""
    mask = np.zeros(n_words, bool)
    for k in range(n):
        mask[starts + k] = True
    return mask


def profile(text: str | None) -> tuple:
    """The measures and verdict of one text, in the order of ``FIELDS``."""
    text = text or ""
    data = text.encode()
    words = data.split()
    n = len(words)
    word_chars = len(text) - sum(data.count(b) for b in BLANKS.encode())
    n_symbols = sum(data.count(s) for s in SYMBOLS)

    seen: set[str] = set()
    n_dup_lines = dup_line_chars = 0
    for line in text.split("\n"):
        bare = line.strip(BLANKS)
        if not bare:
            continue
        if line in seen:
            n_dup_lines += 1
            dup_line_chars += len(bare) - sum(bare.count(b) for b in BLANKS)
        seen.add(line)

    hashes = np.fromiter(map(hash, words), np.int64, n).view(np.uint64)
    repeats = repeated_starts(hashes, (3, *NGRAM_LENGTHS))
    n_repeat_words = int(covered_words(repeats[3][0], 3, n).sum())
    shares = [0.0] * len(NGRAM_LENGTHS)
    if len(repeats[min(NGRAM_LENGTHS)][1]):
        sizes = np.fromiter((len(w.decode()) for w in words), np.int64, n)
        shares = [float(sizes[covered_words(repeats[k][1], k, n)].sum() / word_chars) for k in NGRAM_LENGTHS]
    line_share = dup_line_chars / word_chars if word_chars else 0.0

    base_failed = n < MIN_WORDS or 100 * n_repeat_words > MAX_REPEAT_PERCENT * n
    repetitive = max(line_share, *shares) > REPEAT_LIMIT
    return (
        n, word_chars, n_symbols, n_dup_lines, n_repeat_words, line_share, shares, base_failed,
        not (base_failed or repetitive),
    )


def _profiles(texts: pa.Array) -> pa.Array:
    rows = [profile(text.as_py()) for text in texts]
    columns = zip(*rows) if rows else [[] for _ in FIELDS]
    return pa.StructArray.from_arrays([pa.array(c, t) for c, t in zip(columns, FIELDS.values())], list(FIELDS))


def with_repetition(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add ``repetition``, a struct of the measures and verdict of each text.

    Words are runs of anything but ASCII blanks. ``n_dup_lines`` counts lines
    with a word that equal an earlier line; ``n_repeat_words`` counts words in
    3-word windows found at least twice, the first included;
    ``dup_ngram_shares`` follows the lengths in ``NGRAM_LENGTHS``. ``kept`` is
    false for fewer than 50 words, for more than half of the words repeated, or
    for a share above the limit. A null text counts as empty and fails. Rows are
    judged one by one, so ids, ties and further columns play no part; an earlier
    ``repetition`` column is replaced.
    """
    measure = F.arrow_udf(_profiles, _DDL).asNondeterministic()
    return docs.withColumn("repetition", measure(F.col(text_col)))


def document_repetition(spark: SparkSession, table_dir: str) -> DataFrame:
    """Repetition measures and verdict for every document."""
    docs = read_table(spark, table_dir, "documents").select("doc_id", "text")
    return with_repetition(docs).select("doc_id", "repetition.*")
