"""Token ids of a corpus as Parquet files that can be read in part.

Documents are written in the order of their ids, with their tokens as a list column.
Token ids repeat, so they are dictionary-encoded; positions and counts grow slowly, so
they are stored as differences. Small row groups and pages with an index let a reader
fetch some documents, or only counts and positions, without the other pages."""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import AddedToken, Tokenizer

from orchard.runtime import new_run_dir
from orchard.sources import read_table

TOKENIZER = "byte_bpe_50k.json"
#: How Parquet files are laid out. Version 2 writes differences where no dictionary is used.
LAYOUT = {
    "parquet.writer.version": "PARQUET_2_0",
    "parquet.block.size": str(32 << 20),
    "parquet.page.size": str(256 << 10),
    "parquet.page.row.count.limit": "2000",
    "parquet.enable.dictionary": "false",
    "parquet.enable.dictionary#ids.list.element": "true",
    "parquet.dictionary.page.size": str(2 << 20),
}
#: What single bytes stand for: white space, marks, or letters and digits.
_SPACE, _MARK, _WORD = 1, 2, 3
_KINDS = np.zeros(256, np.uint8)
_KINDS[list(b"\t\n\v\f\r ")] = _SPACE
_KINDS[list(b".,:;!?")] = _MARK
_KINDS[[c for c in range(128) if chr(c).isalnum()]] = _WORD
#: First two of the three bytes of white space beyond ASCII, and of some punctuation.
_WIDE_SPACES = np.array([0xE19A, 0xE280, 0xE281, 0xE380], np.uint16)
#: Stands between pieces that are encoded together. Pieces have no line break after other
#: ASCII characters, so none holds it, nor do two that meet it.
_BETWEEN = "|\n|"
#: Bytes of the pieces and ids that a task remembers before it forgets those not met last.
_REMEMBERED = 1 << 25
#: Pieces, at most, that the tokenizer gets in one call, since it takes far more memory than they do.
_PIECES_PER_CALL = 1 << 14
#: Tokens, at most, that a task encodes at once and hands on, unless one text has more.
_TOKENS_PER_BATCH = 1 << 22


def cut_texts(texts: pa.LargeStringArray) -> tuple[pa.LargeStringArray, np.ndarray]:
    """Cut texts into pieces that a tokenizer encodes alike alone and in the text. Returns
    the pieces of all texts and the number of pieces before each text and after the last.

    No token goes on from other characters into white space, or from a letter or digit
    into a mark, so a text can be cut there."""
    _, offsets, data = texts.buffers()
    starts = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    chars = np.frombuffer(data or b"", np.uint8)[starts[0] : starts[-1]]
    kinds = _KINDS[chars]
    last, this = kinds[:-1], kinds[1:]
    cuts = np.flatnonzero((this == _SPACE) & (last != _SPACE) | (this == _MARK) & (last == _WORD)) + 1
    # What comes before may be white space too, of two bytes (the first is C2) or three.
    two, three = chars[cuts - 2], chars[cuts - 3]
    cuts = cuts[(two != 0xC2) & ~np.isin(three.astype(np.uint16) << 8 | two, _WIDE_SPACES)]
    is_start = np.zeros(len(chars) + 1, bool)
    is_start[cuts] = is_start[starts - starts[0]] = True
    bounds = np.flatnonzero(is_start)
    pieces = pa.LargeStringArray.from_buffers(len(bounds) - 1, pa.py_buffer(bounds + starts[0]), data)
    return pieces, np.searchsorted(bounds, starts - starts[0])


class PieceEncoder:
    """A tokenizer that encodes each distinct piece of texts once and remembers its ids."""

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = True
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        # A token of its own, at which the tokenizer cuts before it does anything else.
        self.tokenizer.add_tokens([AddedToken(_BETWEEN, normalized=False)])
        self.between = self.tokenizer.token_to_id(_BETWEEN)
        self.known = pa.array([], pa.large_string())
        self.known_ids = pa.array([], pa.large_binary())

    def _encode_pieces(self, pieces: pa.LargeStringArray) -> pa.LargeBinaryArray:
        """The packed ids of each piece, from one call: a call's own cost exceeds that of a word."""
        joined = pc.binary_join(pa.ListArray.from_arrays([0, len(pieces)], pieces), pa.scalar(_BETWEEN, pieces.type))
        ids = np.array(self.tokenizer.encode_batch_fast(joined.to_pylist(), add_special_tokens=False)[0].ids, "<u4")
        between = np.flatnonzero(ids == self.between)
        ids = np.delete(ids, between)
        bounds = 4 * np.concatenate([[0], between - np.arange(len(between)), [len(ids)]])
        return pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(pieces), [None, pa.py_buffer(bounds), pa.py_buffer(ids)])

    def encode_texts(self, texts: pa.LargeStringArray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and the number of ids before each text and after
        the last. Special tokens are ordinary text."""
        pieces, firsts = cut_texts(texts)
        pieces = pieces.dictionary_encode()
        met = pc.index_in(self.known, pieces.dictionary).fill_null(-1).to_numpy()
        places = np.full(len(pieces.dictionary), -1)
        places[met[met >= 0]] = np.flatnonzero(met >= 0)
        new = np.flatnonzero(places < 0)
        if len(new):
            places[new] = len(self.known) + np.arange(len(new))
            unknown = pieces.dictionary.take(pa.array(new))
            parts = (unknown.slice(k, _PIECES_PER_CALL) for k in range(0, len(new), _PIECES_PER_CALL))
            self.known_ids = pa.concat_arrays([self.known_ids, *map(self._encode_pieces, parts)])
            self.known = pa.concat_arrays([self.known, unknown])
        ids = self.known_ids.take(pa.array(places))
        if self.known.nbytes + self.known_ids.nbytes > _REMEMBERED:
            self.known, self.known_ids = pieces.dictionary, ids
        _, bounds, packed = ids.take(pieces.indices).buffers()
        return np.frombuffer(packed or b"", "<u4"), np.frombuffer(bounds, np.int64)[firsts] // 4

    def encode(self, text: str) -> bytes:
        """The ids of one text as 32-bit integers."""
        return self.encode_texts(pa.array([text], pa.large_string()))[0].tobytes()


@lru_cache(maxsize=1)
def _encoder(definition: str) -> PieceEncoder:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task per core
    return PieceEncoder(definition)


def read_tokenizer(spark: SparkSession, path: str) -> str:
    """The definition of a tokenizer: the text of its JSON file."""
    if "://" in path:
        return spark.read.text(path, wholetext=True).first()[0]
    with open(path, encoding="utf-8") as file:
        return file.read()


def write_tokens(
    docs: DataFrame,
    path: str,
    tokenizer: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    end_id: int = 0,
    metadata: tuple[str, ...] = (),
) -> None:
    """Encode every whole text with ``tokenizer`` (see :func:`read_tokenizer`), add
    ``end_id``, and write the ids under ``path`` in ascending order of ``id_col``.

    Columns named in ``metadata`` are stored beside the ids, as fields of a struct;
    others are left out. A null or empty text has only its end id. Rows without an id
    come first, and rows that share an id follow each other by a hash of their text. An
    empty table gives files without rows."""
    spark = docs.sparkSession
    shipped = spark.sparkContext.broadcast(tokenizer)
    about = [F.struct(*[F.col(f"`{c}`") for c in metadata]).alias("metadata")] if metadata else []
    ordered = (
        docs.select(F.col(id_col).alias("id"), *about, F.coalesce(text_col, F.lit("")).alias("text"))
        .withColumn("version", F.xxhash64("text"))
        .repartitionByRange("id", "version")
        .sortWithinPartitions("id", "version")
        .drop("version")
    )

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, before, encoder = TaskContext.get().partitionId(), 0, _encoder(shipped.value)
        for batch in batches:
            texts, start = batch.column("text").cast(pa.large_string()), 0
            # A text has at most as many tokens as bytes.
            sizes = np.cumsum(pc.binary_length(texts).to_numpy())
            while start < len(texts):
                done = sizes[start - 1] if start else 0
                end = max(start + 1, int(np.searchsorted(sizes, done + _TOKENS_PER_BATCH, "right")))
                ids, ends = encoder.encode_texts(texts.slice(start, end - start))
                ids, ends = np.insert(ids, ends[1:], end_id), ends + np.arange(len(ends))
                made = {
                    "part": pa.array(np.full(end - start, part, np.int32)),
                    "start_in_part": pa.array(before + ends[:-1]),
                    "n_tokens": pa.array(np.diff(ends)),
                    "ids": pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(ids.view("<i4"))),
                }
                kept = batch.slice(start, end - start).drop_columns(["text"])
                yield pa.RecordBatch.from_arrays([*kept.columns, *made.values()], [*kept.schema.names, *made])
                start, before = end, before + int(ends[-1])

    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in ordered.schema if f.name != "text"]
    ddl = ", ".join([*fields, "part int, start_in_part long, n_tokens long, ids array<int>"])
    ordered.mapInArrow(encode, ddl).withColumnRenamed("id", id_col).write.options(**LAYOUT).parquet(f"{path}/tokens")

    # One row per file, so their running total fits one task.
    parts = spark.read.parquet(f"{path}/tokens").groupBy("part").agg(F.sum("n_tokens").alias("part_tokens"))
    earlier = F.sum("part_tokens").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    parts.withColumn("part_start", F.coalesce(earlier, F.lit(0))).write.parquet(f"{path}/parts")


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """What :func:`write_tokens` wrote, per document: its id, ``start`` (the tokens of all
    documents before it), ``n_tokens``, ``ids`` and ``metadata``, if any.

    Only the columns that are used are read, and a filter on the id skips the row groups
    and pages of other documents."""
    tokens = spark.read.parquet(f"{path}/tokens")
    others = [c for c in tokens.columns if c not in ("part", "start_in_part")]
    start = (F.col("part_start") + F.col("start_in_part")).alias("start")
    return tokens.join(spark.read.parquet(f"{path}/parts"), "part").select(others[0], start, *others[1:])


def ids_crc32(ids: pa.Array) -> pa.Array:
    """The unsigned CRC-32 of each list of ids, as little-endian 32-bit integers."""
    values, ends = ids.values.to_numpy(zero_copy_only=False).astype("<i4"), ids.offsets.to_numpy()
    return pa.array([zlib.crc32(values[a:b].tobytes()) for a, b in zip(ends, ends[1:])], pa.int64())


def default_tokenizer() -> str:
    """The tokenizer file in the folder that the environment names TOKENIZER_DIR."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)


def stored_document_tokens(spark: SparkSession, table_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Write the token ids of all documents, read them back, and return the position,
    number and checksum of each document's ids."""
    path = new_run_dir(spark, "token_files")
    docs = read_table(spark, table_dir, "documents").select("doc_id", "text")
    write_tokens(docs, path, read_tokenizer(spark, tokenizer or default_tokenizer()))
    return read_tokens(spark, path).select(
        "doc_id", "start", "n_tokens", F.arrow_udf(ids_crc32, "bigint")("ids").alias("ids_crc32")
    )
