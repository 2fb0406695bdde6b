"""Links and components against comparing all pairs."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest

from waivra.llm import ngram_join
from waivra.llm.components import connected_components


def plain_set(text, size=3):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    for space in "\t\n\x0b\f\r":
        words = words.replace(space, " ")
    words = [w for w in words.split(" ") if w]
    return {tuple(words[i:i + size]) for i in range(len(words) - size + 1)} or ({tuple(words)} if words else set())


def compared(texts, size=3, share=90):
    """Component and number of links of each text."""
    sets = [plain_set(t, size) for t in texts]
    links = {i: {j for j, b in enumerate(sets) if i != j and a and 100 * len(a & b) >= share * len(a | b)}
             for i, a in enumerate(sets)}
    component = list(range(len(texts)))
    while True:
        lower = [min([component[i], *(component[j] for j in links[i])]) for i in range(len(texts))]
        if lower == component:
            return sets, component, links
        component = lower


@pytest.fixture(scope="module")
def near_copies(odd_texts):
    pick = random.Random(9)
    words = ["".join(pick.choices("abcdef", k=5)) for _ in range(3000)]
    texts = list(odd_texts)
    for size in (3, 9, 12, 20, 31, 60, 150, 400, 900):
        for _ in range(3):
            base = pick.choices(words, k=size)
            texts.append(" ".join(base))
            for copy in range(12):
                edited = list(base)
                for _ in range(round(size * pick.choice([0, 0.01, 0.02, 0.03, 0.05]))):
                    edited[pick.randrange(size)] = pick.choice(words)
                if copy % 3 == 0:
                    edited = edited[pick.randrange(1 + size // 20):]
                texts.append(" ".join(edited) if copy % 4 else " ".join(edited).upper() + "\n")
    return texts


@pytest.mark.parametrize("rows", [256, 5])
def test_links_are_those_of_all_pairs(make_docs, near_copies, tmp_path, monkeypatch, rows):
    monkeypatch.setattr(ngram_join, "ROWS", rows)
    sets, component, links = compared(near_copies)
    found = ngram_join.similarity_classes(make_docs(near_copies), f"{tmp_path}/j").collect()
    assert len(found) == len(near_copies)
    for row in found:
        i = row.doc_id
        assert (row.n_shingles, row.component_id, row.n_links) == (len(sets[i]), component[i], len(links[i]))


def test_links_of_a_lower_share(make_docs, near_copies, tmp_path):
    sets, component, links = compared(near_copies, 5, 80)
    for row in ngram_join.similarity_classes(make_docs(near_copies), f"{tmp_path}/j", size=5, share=80).collect():
        i = row.doc_id
        assert (row.n_shingles, row.component_id, row.n_links) == (len(sets[i]), component[i], len(links[i]))


def test_copies_with_two_words_in_a_hundred_edited_are_dropped(spark, make_docs):
    pick = random.Random(6)
    base = ["".join(pick.choices("abcdef", k=6)) for _ in range(500)]
    edited = [f"new{i}" if i % 50 == 25 else w for i, w in enumerate(base)]
    other = ["".join(pick.choices("ghijkl", k=6)) for _ in range(500)]
    docs = make_docs([" ".join(t) for t in (base, edited, other)])
    assert {r.doc_id for r in ngram_join.keep_one_of_each_class(spark, docs).collect()} == {0, 2}


def test_no_rows(make_docs, tmp_path):
    assert ngram_join.similarity_classes(make_docs([]), f"{tmp_path}/j").count() == 0


def test_linked_sets_agree_in_a_block():
    pick = np.random.default_rng(3)
    for size in [*range(1, 60), 300, 1000, 1001]:
        for _ in range(20):
            first = np.unique(pick.integers(0, 2**64, size, dtype=np.uint64))
            most = len(first) // 10
            gone = pick.integers(0, most + 1)
            new = int(np.floor((len(first) - gone) / 0.9 - len(first) + 1e-9))
            second = np.unique(np.concatenate((pick.permutation(first)[gone:], pick.integers(0, 2**64, max(new, 0), dtype=np.uint64))))
            assert np.intersect1d(ngram_join.column_blocks(first), ngram_join.column_blocks(second)).size


def test_components_of_a_chain_and_a_star(spark, tmp_path):
    chain = [(i, i + 1) for i in range(100, 160)]
    star = [(1, i) for i in range(2, 90)] + [(500, 500)]
    rows = connected_components(spark.createDataFrame(chain + star, "a long, b long"), f"{tmp_path}/c").collect()
    assert {r.node: r.component for r in rows} == {i: 1 for i in range(1, 90)} | {i: 100 for i in range(100, 161)}


def test_candidates_of_linked_sets_meet():
    """Whatever n-grams are held to be common, and though each set leaves out as many as it may."""
    pick = np.random.default_rng(4)
    for size in [*range(1, 60), 300, 1001]:
        for _ in range(10):
            first = np.unique(pick.integers(0, 2**64, size, dtype=np.uint64))
            gone = pick.integers(0, len(first) // 5 + 1)
            second = np.sort(pick.permutation(first)[gone:])
            common = np.sort(pick.permutation(first)[:pick.integers(0, size + 1)])
            shared = np.intersect1d(*(ngram_join.candidates(s, 80, common) for s in (first, second)))
            assert len(shared) > -(-80 * len(second) // 100) // ngram_join.SPARE


def test_rows_with_repeated_or_missing_ids(spark, make_docs):
    """Made-up texts: each stays once, whatever ids its copies have."""
    a, b, c = ("river stone bridge light " * 3 + w for w in ("one two three four", "five six seven", "eight nine"))
    docs = make_docs([a, b, "", None]).unionAll(make_docs([a, c, ""])).unionAll(
        make_docs([b, "only here " * 9]).selectExpr("cast(null as long) doc_id", "text", "lang", "source", "n_chars", "shard", "spans"))
    kept = ngram_join.keep_one_of_each_class(spark, docs)
    assert kept.columns == docs.columns
    rows = sorted(((r.doc_id, r.text) for r in kept.collect()), key=str)
    assert rows == sorted([(0, a), (1, b), (1, c), (2, ""), (2, ""), (3, None), (None, "only here " * 9)], key=str)


@pytest.mark.parametrize("size, share", [(3, 90), (5, 80)])
def test_documents_that_agree_in_many_places_are_one_pair(make_docs, size, share):
    text = " ".join(f"w{i}" for i in range(400))
    pairs = ngram_join._meetings(make_docs([text, text, f"{text} end", "else"]), size, share, groups=30).collect()
    assert sorted((p.a, p.b) for p in pairs) == [(0, 1), (0, 2)]


def test_few_texts_take_part_in_joins(spark, make_docs, tmp_path):
    docs = make_docs([f"text {i}" for i in range(2000)])
    maybe, others = ngram_join._split(docs, "doc_id", spark.range(0, 50, 5), f"{tmp_path}/s")
    maybe, others = ([r.doc_id for r in part.collect()] for part in (maybe, others))
    assert set(range(0, 50, 5)) <= set(maybe) and len(maybe) < 300
    assert sorted(maybe + others) == list(range(2000))


def test_packed_numbers_are_small_and_come_back():
    pick = np.random.default_rng(8)
    ids = np.sort(pick.integers(-50_000, 50_000, 20_000))
    hashes = pick.integers(0, 2**48, len(ids))
    rows = pa.Table.from_batches([ngram_join._packed(hashes, 4, ids, hashes)])
    assert sorted(zip(*ngram_join._unpacked(rows))) == sorted(zip(ids, hashes))
    assert len(pa.compress(b"".join(b for c in ("c0", "c1") for b in rows.column(c).to_pylist()), "lz4", asbytes=True)) < 9 * len(ids)
