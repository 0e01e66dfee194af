import os
import zlib
from glob import glob
from itertools import pairwise
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from orchard.llm import token_files


@pytest.fixture(scope="module")
def definition(spark):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return token_files.read_tokenizer(spark, token_files.default_tokenizer())


@pytest.fixture(scope="module")
def plain(definition):
    """Ids of whole texts, encoded without pieces."""
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


# Made up: runs of different blanks, separators that are no blanks, and control strings.
ODD_TEXTS = [
    "a  b\n\n c \n  d\t\te", "x\x1cy \x1c z", "!\x1f! \x85!\x85 !", "a\xa0 b c\u2003\u3000\u202f   d", "a\u200b b\u180e c", "\u1680 \u1680a\u2028\u205f b",
    " <|endoftext|>  <|endoftext|>\n", "it's  'sit'll \u200b b", "\ufeffa", "é" * 3000, "  ", "\r\n \r\n", "1 234,5  6e7",
    "日本語 テキスト。 12", "\U0001f600  \U0001f600",
]


def test_pieces_give_the_ids_of_whole_texts(definition, plain, monkeypatch):
    monkeypatch.setattr(token_files, "_REMEMBERED", 5)
    encoder = token_files.PieceEncoder(definition)
    for text in [*ODD_TEXTS, " ".join(ODD_TEXTS), "\n".join(ODD_TEXTS)]:
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == plain(text)


def test_new_words_of_a_text_are_encoded_in_one_call(definition, plain):
    encoder, given = token_files.PieceEncoder(definition), []
    tokenizer = encoder.tokenizer

    class Watched:
        def encode_batch_fast(self, texts, **options):
            given.extend(texts)
            return tokenizer.encode_batch_fast(texts, **options)

    encoder.tokenizer = Watched()
    # Made up: marks like those that stand between the words of a call.
    text = "one two|\n|three |\n| ||\n\n|\n|\n four\n|\n"
    assert np.frombuffer(encoder.encode(text), "<u4").tolist() == plain(text)
    assert len(given) == 1


def test_each_word_of_many_texts_is_encoded_once(definition, plain):
    encoder = token_files.PieceEncoder(definition)
    encoder.tokenizer = Mock(wraps=encoder.tokenizer)
    texts = pa.array(["left out", *ODD_TEXTS, "", *ODD_TEXTS, "a b"], pa.large_string())[1:]
    for _ in range(2):
        ids, bounds = encoder.encode_texts(texts)
        assert [ids[a:b].tolist() for a, b in pairwise(bounds)] == [plain(text) for text in texts.to_pylist()]
    (call,) = encoder.tokenizer.encode_batch_fast.call_args_list
    words = call.args[0][0].split(token_files._BETWEEN)
    assert " b" in words and len(words) == len(set(words))


@pytest.mark.parametrize("pieces", [1, 3])
def test_pieces_may_take_several_calls(definition, plain, monkeypatch, pieces):
    monkeypatch.setattr(token_files, "_PIECES_PER_CALL", pieces)
    text = " ".join(ODD_TEXTS)
    assert np.frombuffer(token_files.PieceEncoder(definition).encode(text), "<u4").tolist() == plain(text)


@pytest.mark.parametrize("batch", [1 << 22, 100])
def test_files_hold_all_ids_in_order(spark, odd_documents, definition, plain, tmp_path, monkeypatch, batch):
    monkeypatch.setattr(token_files, "_TOKENS_PER_BATCH", batch)
    rows, docs = odd_documents
    path = str(tmp_path / "tokens")
    token_files.write_tokens(docs.withColumnRenamed("version", "ids"), path, definition, metadata=("ids",))
    found = sorted(token_files.read_tokens(spark, path).collect(), key=lambda r: r.start)
    assert [r.start for r in found] == [0, *np.cumsum([r.n_tokens for r in found])[:-1]]
    ids = [r.doc_id for r in found]
    assert ids == sorted(ids, key=lambda i: (i is not None, i or 0))
    got = sorted((str(r.doc_id), r.ids, str(r.metadata["ids"])) for r in found)
    assert got == sorted((str(i), [*plain(text), 0], str(version)) for i, text, version in rows)


def test_documents_can_be_read_alone(spark, odd_documents, definition, tmp_path):
    path = str(tmp_path / "tokens")
    token_files.write_tokens(odd_documents[1], path, definition)
    some = token_files.read_tokens(spark, path).filter("doc_id BETWEEN 20 AND 22").select("doc_id", "n_tokens")
    assert sorted(r.doc_id for r in some.collect()) == [20, 21, 22]
    plan = some._jdf.queryExecution().toString()
    assert "GreaterThanOrEqual(doc_id,20)" in plan and "ids" not in plan.split("ReadSchema")[1].split(">")[0]
    file = pq.ParquetFile(max(glob(f"{path}/tokens/*.parquet"), key=os.path.getsize))
    columns = {c.path_in_schema: c for c in (file.metadata.row_group(0).column(k) for k in range(file.metadata.num_columns))}
    assert all(c.has_column_index and c.has_offset_index for c in columns.values())
    assert "RLE_DICTIONARY" in columns["ids.list.element"].encodings
    assert "DELTA_BINARY_PACKED" in columns["start_in_part"].encodings


def test_checksums_and_positions(spark, sf_small, plain):
    found = token_files.stored_document_tokens(spark, sf_small).collect()
    start = 0
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{sf_small}/documents.parquet").collect()}
    assert len(found) == len(texts)
    for row in sorted(found, key=lambda r: r.doc_id):
        ids = [*plain(texts[row.doc_id]), 0]
        assert (row.start, row.n_tokens, row.ids_crc32) == (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)


def test_no_documents(spark, no_documents, definition, tmp_path):
    token_files.write_tokens(no_documents, str(tmp_path / "tokens"), definition)
    assert token_files.read_tokens(spark, str(tmp_path / "tokens")).isEmpty()
