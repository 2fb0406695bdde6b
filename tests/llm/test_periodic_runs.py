"""Runs against a search that tries every start and period."""

from __future__ import annotations

import random

import numpy as np
import pytest

from waivra.llm import periodic_runs


def plain_runs(words):
    found = {}
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start + period < len(words):
            stop = start + period
            while stop < len(words) and words[stop] == words[stop - period]:
                stop += 1
            if stop - start >= max(6, 4 * period):
                found.setdefault((start, stop), period)
            start = max(start + 1, stop - period + 1)
    return sorted((s, e - s, p) for (s, e), p in found.items())


def made_up(pick):
    """Words in which short passages recur, some with an edit."""
    words = []
    while len(words) < 150 and pick.random() < 0.9:
        passage = pick.choices([b"a", b"b", b"c"], k=pick.randrange(1, 9))
        words += passage * pick.choice([1, 1, 2, 4, 5, 9]) + passage[:pick.randrange(4)]
    return words


def test_runs_are_those_of_a_plain_search():
    pick = random.Random(4)
    texts = [made_up(pick) for _ in range(1500)] + [[], [b"x"], [b"x"] * 5, [b"x"] * 6, [b"x"] * 400]
    assert periodic_runs.word_runs(texts) == [plain_runs(t) for t in texts]


def test_places_in_parts(monkeypatch):
    monkeypatch.setattr(periodic_runs, "PLACES", 7)
    pick = random.Random(5)
    texts = [made_up(pick) for _ in range(100)]
    assert periodic_runs.word_runs(texts) == [plain_runs(t) for t in texts]


@pytest.mark.parametrize("letters", [1, 2, 9])
def test_agreement_of_two_places(letters):
    text = np.append(np.random.default_rng(letters).integers(0, letters, 300), letters)
    i, j = np.triu_indices(300, 1)
    expected = [next(n for n in range(301 - b) if text[a + n] != text[b + n]) for a, b in zip(i, j)]
    assert periodic_runs.Grammar(text).agreement(i, j).tolist() == expected


def test_documents(make_docs, odd_texts):
    texts = [*odd_texts, "so it goes on and " * 7 + "on", "no run here"]
    rows = {r.doc_id: r for r in periodic_runs.find_runs(make_docs(texts)).collect()}
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        words = (text or "").encode().split()
        runs = plain_runs(words) if len(words) < 5000 else [tuple(r) for r in rows[i].runs]
        repeated = {k for s, n, p in runs for k in range(s + p, s + n)}
        assert [tuple(r) for r in rows[i].runs] == runs
        assert rows[i].collapsed == " ".join(w.decode() for k, w in enumerate(words) if k not in repeated)


def test_summary(make_docs):
    rows = periodic_runs.summarize_runs(make_docs(["a b " * 5 + "x " * 10 + "y " * 10, None])).collect()
    assert [tuple(r)[1:6] for r in rows] == [(3, 10, 10, 1, 10000), (0, None, None, None, None)]
    assert all(len(d) == 64 for r in rows for d in (r.runs_sha256, r.collapsed_sha256))


def test_no_rows(make_docs):
    assert periodic_runs.summarize_runs(make_docs([])).count() == 0
