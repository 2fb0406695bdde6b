"""Ids against the tiktoken library, and texts against what their ids decode to."""

from __future__ import annotations

from hashlib import sha256

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from waivra.llm import byte_bpe


@pytest.fixture(scope="module")
def ranks(tokenizers):
    return f"{tokenizers}/byte_bpe_multi_50k.tiktoken"


@pytest.mark.parametrize("block", [byte_bpe.BLOCK, 50])
def test_ids_and_round_trip(make_docs, odd_texts, ranks, monkeypatch, block):
    monkeypatch.setattr(byte_bpe, "BLOCK", block)
    library = tiktoken.Encoding("test", pat_str=byte_bpe.WORD_PATTERN, mergeable_ranks=byte_bpe.read_ranks(ranks), special_tokens={})
    texts = [*odd_texts, "a  b", " a b ", "\n a\n\nb ", "it's  'll they'll", "a  b 　c", "<|endoftext|> 😀😀", "\0 \x1c x",
             "aaa aaaa aaaaa " + "-" * 77, "日本語の テキスト"]
    rows = byte_bpe.encode(make_docs(texts), ranks).withColumn("back", byte_bpe.decode(F.col("ids"), ranks)).collect()
    assert sorted(r.doc_id for r in rows) == list(range(len(texts)))
    for row in rows:
        text = texts[row.doc_id] or ""
        assert row.ids == library.encode_ordinary(text)
        assert bytes(row.back) == text.encode()


def test_no_rows(make_docs, ranks):
    assert byte_bpe.encode(make_docs([]), ranks).count() == 0


def test_a_word_is_folded_over_the_tokens_in_it_only(ranks):
    known = byte_bpe.read_ranks(ranks)
    words = [b" the", b"x", b"-" * 5000, "日本語".encode()]
    found = byte_bpe.tokens_within(np.frombuffer(b"".join(words), np.uint8), np.cumsum([0, *map(len, words)]), ranks)
    assert found.to_pylist() == [sorted(i for token, i in known.items() if len(token) > 1 and token in w) for w in words]
    assert len(found[2]) < 50


def test_digests_of_documents(spark, make_docs, odd_texts, tokenizers, ranks, tmp_path):
    library = tiktoken.Encoding("test", pat_str=byte_bpe.WORD_PATTERN, mergeable_ranks=byte_bpe.read_ranks(ranks), special_tokens={})
    make_docs(odd_texts).write.parquet(f"{tmp_path}/documents.parquet")
    for row in byte_bpe.encode_documents_job(spark, str(tmp_path), tokenizers).collect():
        text = odd_texts[row.doc_id] or ""
        ids = library.encode_ordinary(text)
        assert row.n_tokens == len(ids)
        assert row.ids_sha256 == sha256(",".join(map(str, ids)).encode()).hexdigest()
        assert row.decoded_sha256 == sha256(text.encode()).hexdigest()
