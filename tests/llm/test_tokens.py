"""Ids and counts against the tokenizers' own results, and exact round trips."""

from __future__ import annotations

import itertools
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from waivra.llm import packing, simple8b
from waivra.llm.token_counts import WORD_START, TrieCounter, count_tokens
from waivra.llm.token_files import read_token_files, write_token_files
from waivra.llm.tokenization import WordEncoder, portions


def expected_ids(path, texts, end_id):
    tokenizer = Tokenizer.from_file(path)
    return [[*tokenizer.encode(t or "", add_special_tokens=False).ids, end_id] for t in texts]


def checksum(ids):
    return zlib.crc32(np.array(ids, "<u4").tobytes())


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_words_give_the_ids_of_whole_texts(tokenizers, odd_texts, name):
    spaces = ["".join(p) for p in itertools.product([" ", "\n", "a", "'s", "\t"], repeat=5)]
    texts = odd_texts + spaces + ["So İstanbul, ΣΑΣ. said Ünal. ,. a, a., ﬁne, ² x² ß. don't, ʼs ǅ. a</w> Ġ. \n, b"]
    words = WordEncoder(f"{tokenizers}/{name}", max_words=500)
    found = [np.frombuffer(i, words.dtype).tolist() for s in range(0, len(texts), 50) for i in words.encode(texts[s:s + 50])]
    assert [[*ids, 0] for ids in found] == expected_ids(f"{tokenizers}/{name}", texts, 0)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_a_word_is_not_encoded_again_with_other_punctuation(tokenizers, monkeypatch, name):
    """Made-up words with every kind of ending, and control characters between them."""
    ends = ["", ",", ".", "...", "***", "!?", "'", "'s", "_", "</w>", "\x1f", "\x85", "\xa0", "ª", "é", "\u0301", "7", ".b"]
    texts = [f"{a}{w}{e} {w}{e}\n{w}{e}" for w in ("Würde", "reallyoddword", "I") for e in ends for a in ("", " ", "(", "\n")]
    words = WordEncoder(f"{tokenizers}/{name}")
    found = [np.frombuffer(i, words.dtype).tolist() for i in words.encode(pa.array(["", *texts]).slice(1))]
    assert [[*ids, 0] for ids in found] == expected_ids(f"{tokenizers}/{name}", texts, 0)
    encoded = []
    monkeypatch.setattr(words, "_encode", lambda some: encoded.extend(some) or [b""] * len(some))
    words.encode(["a reallyoddword; anotherword: anotherword?! reallyoddword!!"])
    assert encoded == ["a"]


def test_portions_hold_every_row_once(monkeypatch):
    monkeypatch.setattr("waivra.llm.tokenization.PORTION", 10)
    texts = [None, "", "abc", "x" * 35, "de", None, "fghijklm", "n"]
    parts = [p.column("text").to_pylist() for p in portions(pa.RecordBatch.from_pydict({"text": texts}))]
    assert sum(parts, []) == texts and len(parts) > 2
    assert not list(portions(pa.RecordBatch.from_pydict({"text": pa.array([], pa.string())})))


@pytest.mark.parametrize("values", [
    np.zeros(0, np.uint16), np.zeros(3000, np.uint32), np.array([2**64 - 1, 0, 2**60, 2**60 - 1], np.uint64),
    np.random.default_rng(1).integers(0, 2**64, 3000, dtype=np.uint64),
    (2.0 ** np.random.default_rng(2).integers(0, 63, 5000)).astype(np.uint64),
    np.random.default_rng(3).integers(0, 50_000, 2048).astype(np.uint16)])
def test_coding_is_exact(values):
    assert np.array_equal(simple8b.decode(*simple8b.encode(values), len(values)), values)


def test_token_files_hold_documents_in_order(make_docs, odd_texts, tokenizers, tmp_path):
    path = f"{tokenizers}/word_bpe_49k.json"
    rows = read_token_files(write_token_files(make_docs(odd_texts), f"{tmp_path}/ids", path, 1)).collect()
    start = 0
    for row, ids in zip(sorted(rows, key=lambda r: r.doc_id), expected_ids(path, odd_texts, 1), strict=True):
        assert (row.start, row.n_tokens, row.ids_crc32) == (start, len(ids), checksum(ids))
        start += len(ids)
    assert read_token_files(write_token_files(make_docs([]), f"{tmp_path}/none", path, 1)).count() == 0


def test_packing_places_each_id_once(make_docs, odd_texts, tokenizers, tmp_path):
    path = f"{tokenizers}/byte_bpe_50k.json"
    pieces = packing.pack(make_docs(odd_texts), f"{tmp_path}/packed", path, 0, 256).collect()
    ids = expected_ids(path, odd_texts, 0)
    for doc_id, whole in enumerate(ids):
        own = sorted((p for p in pieces if p.doc_id == doc_id), key=lambda p: p.start)
        assert np.frombuffer(b"".join(p.ids for p in own), "<u4").tolist() == whole
        assert {p.doc_tokens for p in own} == {len(whole)}
    total = sum(map(len, ids))
    assert sorted(p.sequence_id * 256 + p.offset + k for p in pieces for k in range(p.length)) == list(range(total))
    assert all(p.offset + p.length <= 256 for p in pieces)
    assert packing.pack(make_docs([]), f"{tmp_path}/none", path).count() == 0


def test_hilbert_curve_steps_to_neighbours(monkeypatch):
    monkeypatch.setattr(packing, "BITS", 3)
    points = np.array(list(itertools.product(range(8), repeat=3)), np.uint64)
    keys = packing.hilbert_key(points)
    assert sorted(keys) == list(range(512))
    steps = np.abs(np.diff(points[np.argsort(keys)].astype(int), axis=0)).sum(axis=1)
    assert set(steps) == {1}


def test_counts_are_those_of_the_best_split():
    scores = {"▁": -3.0, "a": -2.0, "b": -2.5, "ab": -3.1, "▁a": -2.2, "ba": -3.3, "bab": -6.0, "▁aba": -9.0}
    words = ["".join(w) for n in range(1, 6) for w in itertools.product("abé", repeat=n)]

    def best(text):
        if not text:
            return 0.0, 0
        options = [(scores[text[:k]] + best(text[k:])[0], 1 + best(text[k:])[1])
                   for k in range(1, len(text) + 1) if text[:k] in scores]
        size = len(text[0].encode())
        options.append((size * -10.0 + best(text[1:])[0], size + best(text[1:])[1]))
        return max(options)

    words, tokens = TrieCounter(scores, -10.0).count(words)[0], TrieCounter(scores, -10.0).count(words)[1]
    assert set(words) == {1}
    assert tokens == [best(WORD_START + "".join(w))[1] for n in range(1, 6) for w in itertools.product("abé", repeat=n)]


def test_every_row_is_counted(make_docs, odd_texts, tokenizers):
    rows = {r.doc_id: r for r in count_tokens(make_docs(odd_texts), f"{tokenizers}/piece_bpe_32k.model").collect()}
    for doc_id, text in enumerate(odd_texts):
        assert rows[doc_id].n_words == len((text or "").split())
        assert (rows[doc_id].n_tokens >= rows[doc_id].n_words) and (rows[doc_id].n_tokens == 0) == (not (text or "").split())
    assert count_tokens(make_docs([]), f"{tokenizers}/piece_bpe_32k.model").count() == 0
