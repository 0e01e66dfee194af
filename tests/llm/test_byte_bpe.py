import os
import struct

import pytest
import tiktoken

from orchard.llm.byte_bpe import SPLIT_PATTERN, default_vocabulary, read_ranks, with_tokens


@pytest.fixture(scope="module")
def ranks(spark):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return read_ranks(spark, default_vocabulary())


def test_ids_equal_those_of_tiktoken_and_decode_exactly(spark, ranks, odd_documents):
    encoding = tiktoken.Encoding("test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    texts = [text for _, text, _ in odd_documents[0]]
    texts += ["<|endoftext|> it's  \n\n x　y", "日本語 🙂🙂 \x00 ▁a", "a" * 5000, "Ā Ǣ ǿ", "1234567890 ½²"]
    docs = spark.createDataFrame([(k, text) for k, text in enumerate(texts)], "doc_id long, text string")
    for r in with_tokens(docs, ranks).select("text", "tokens.*").collect():
        ids = encoding.encode_ordinary(r.text or "")
        assert list(struct.unpack(f"<{r.n_tokens}I", r.ids)) == ids
        assert bytes(r.decoded) == (r.text or "").encode()


def test_no_documents(ranks, no_documents):
    assert with_tokens(no_documents, ranks).count() == 0
