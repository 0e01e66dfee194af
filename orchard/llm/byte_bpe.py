"""Byte-level BPE encoding and decoding with a rank file's vocabulary.

The ranks are written out as a sentencepiece BPE model: every byte becomes one
character, every token a piece whose score is its negative rank, and texts are
not normalised. Sentencepiece then merges the pair of lowest rank first, as the
rank file prescribes. Texts are cut into pre-tokens by the vocabulary's split
pattern, and each pre-token is encoded on its own."""

from __future__ import annotations

import base64
import os
import struct
from functools import lru_cache

import pyarrow as pa
import regex
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orchard.sources import read_table

VOCABULARY = "byte_bpe_multi_50k.tiktoken"
SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

#: Bytes 0..255 as the characters U+0100..U+01FF, none of which is special to sentencepiece.
_CHARS = [chr(0x100 + b) for b in range(256)]
#: Pre-tokens whose ids a task remembers before it starts afresh.
_CACHE_SIZE = 500_000


def read_ranks(spark: SparkSession, path: str) -> dict[bytes, int]:
    """The token bytes and ranks of a rank file: base64 token, blank, rank."""
    if "://" in path:
        lines = [r.value.encode() for r in spark.read.text(path).collect()]
    else:
        with open(path, "rb") as file:
            lines = file.read().splitlines()
    return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line.strip())}


def _field(number: int, value: bytes | int | float) -> bytes:
    """One protocol buffer field: bytes, a non-negative integer or a float."""

    def varint(n: int) -> bytes:
        out = b""
        while n > 127:
            out += bytes([n & 127 | 128])
            n >>= 7
        return out + bytes([n])

    if isinstance(value, float):
        return varint(number << 3 | 5) + struct.pack("<f", value)
    if isinstance(value, int):
        return varint(number << 3) + varint(value)
    return varint(number << 3 | 2) + varint(len(value)) + value


def sentencepiece_model(ranks: dict[bytes, int]) -> bytes:
    """A serialised sentencepiece BPE model with the same merges as ``ranks``.

    Piece 0 is the unknown piece that the format demands; the token of the i-th
    lowest rank is piece i + 1."""
    unknown = _field(1, _field(1, b"<unk>") + _field(2, 0.0) + _field(3, 2))
    pieces = b"".join(
        _field(1, _field(1, "".join(_CHARS[b] for b in token).encode()) + _field(2, float(-rank)))
        for token, rank in sorted(ranks.items(), key=lambda x: x[1])
    )
    bpe_trainer = _field(2, _field(3, 2) + _field(4, len(ranks) + 1))
    identity = _field(3, _field(1, b"identity") + _field(3, 0) + _field(4, 0) + _field(5, 0))
    return unknown + pieces + bpe_trainer + identity


class ByteBpe:
    """Encoder and decoder for one vocabulary, shipped to tasks as plain bytes."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.by_rank = dict(zip(ranks.values(), ranks.keys()))
        self.order = sorted(ranks.values())
        self.processor = sentencepiece.SentencePieceProcessor(model_proto=sentencepiece_model(ranks))
        self.split = regex.compile(SPLIT_PATTERN).findall
        self.known: dict[str, bytes] = {}

    def encode_piece(self, piece: str) -> bytes:
        """The ids of one pre-token as little-endian 32-bit integers. A
        pre-token that is itself a token is that token, merges or not."""
        data = piece.encode()
        rank = self.ranks.get(data)
        if rank is not None:
            return struct.pack("<I", rank)
        pieces = self.processor.encode("".join(map(_CHARS.__getitem__, data)))
        return struct.pack(f"<{len(pieces)}I", *[self.order[p - 1] for p in pieces])

    def encode(self, text: str) -> bytes:
        """The ids of a whole text, packed."""
        if len(self.known) > _CACHE_SIZE:
            self.known.clear()
        known, out = self.known, []
        for piece in self.split(text):
            ids = known.get(piece)
            if ids is None:
                ids = known[piece] = self.encode_piece(piece)
            out.append(ids)
        return b"".join(out)

    def decode(self, ids: bytes) -> bytes:
        """The bytes that packed ids stand for."""
        return b"".join(map(self.by_rank.__getitem__, memoryview(ids).cast("I")))


@lru_cache(maxsize=1)
def _loaded(tokens: bytes, ranks: bytes) -> ByteBpe:
    lengths_and_ranks = struct.iter_unpack("<II", ranks)
    table, at = {}, 0
    for length, rank in lengths_and_ranks:
        table[tokens[at : at + length]] = rank
        at += length
    return ByteBpe(table)


def with_tokens(docs: DataFrame, ranks: dict[bytes, int], text_col: str = "text") -> DataFrame:
    """Add ``tokens``, a struct of ``ids`` (binary, little-endian unsigned
    32-bit integers), ``n_tokens`` and ``decoded`` (the bytes that the ids stand
    for), for the whole text of every row.

    Special tokens are not recognised: their strings are ordinary text. A null
    or empty text has no tokens. Rows are encoded one by one, so ids, ties and
    further columns play no part; an earlier ``tokens`` column is replaced.
    """
    names = b"".join(ranks)
    shape = b"".join(struct.pack("<II", len(t), r) for t, r in ranks.items())
    shipped = docs.sparkSession.sparkContext.broadcast((names, shape))

    @F.arrow_udf("struct<ids: binary, n_tokens: bigint, decoded: binary>")
    def encode(texts: pa.Array) -> pa.Array:
        bpe = _loaded(*shipped.value)
        ids = [bpe.encode(text.as_py() or "") for text in texts]
        return pa.StructArray.from_arrays(
            [
                pa.array(ids, pa.binary()),
                pa.array([len(i) // 4 for i in ids], pa.int64()),
                pa.array([bpe.decode(i) for i in ids], pa.binary()),
            ],
            ["ids", "n_tokens", "decoded"],
        )

    return docs.withColumn("tokens", encode.asNondeterministic()(F.col(text_col)))


def default_vocabulary() -> str:
    """The rank file in the folder that the environment names TOKENIZER_DIR."""
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


def document_tokens(spark: SparkSession, table_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Token count and hashes of the ids and of the decoded bytes, per document."""
    docs = read_table(spark, table_dir, "documents").select("doc_id", "text")
    ranks = read_ranks(spark, vocabulary or default_vocabulary())
    return with_tokens(docs, ranks).select(
        "doc_id",
        "tokens.n_tokens",
        F.sha2("tokens.ids", 256).alias("ids_sha256"),
        F.sha2("tokens.decoded", 256).alias("decoded_sha256"),
    )
