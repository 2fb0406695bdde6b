"""Benchmark passages against an edit distance worked out cell by cell."""

from __future__ import annotations

import random

import numpy as np
import pytest

from waivra.llm import decontamination
from waivra.llm.decontamination import ItemIndex, find_passages, without_passages


def least_distance(item, text):
    """Edits between ``item`` and the nearest stretch of ``text``."""
    above = [0] * (len(text) + 1)
    for word in item:
        row = [above[0] + 1]
        for j, other in enumerate(text, 1):
            row.append(min(above[j] + 1, row[-1] + 1, above[j - 1] + (word != other)))
        above = row
    return min(above)


@pytest.fixture(scope="module")
def words():
    """Invented words; a few of them are very common, as in real text."""
    pick = random.Random(1)
    rare = ["".join(pick.choices("aeioulmnrst", k=6)) for _ in range(2000)]
    return lambda n: [pick.choice(["the", "of", "a", "in"]) if pick.random() < 0.4 else pick.choice(rare) for _ in range(n)]


@pytest.fixture(scope="module")
def items(words):
    return [(i, " ".join(words(random.Random(i).randrange(5, 70)))) for i in range(60)] + [(60, None), (61, ""), (62, "the of a")]


def test_distance_is_exact():
    pick = np.random.default_rng(2)
    for _ in range(300):
        item, text = pick.integers(1, 6, pick.integers(1, 80)), pick.integers(0, 6, pick.integers(0, 90))
        edits, stop = decontamination._nearest(item, text)
        assert edits == least_distance(item.tolist(), text.tolist())
        assert decontamination._nearest(item[::-1], text[:stop][::-1], anchored=True)[0] == edits


def test_edited_passages_are_found(words, items):
    """Of passages with up to a fifth of their words edited, at least 95 % are found."""
    pick, index, texts, planted = random.Random(3), ItemIndex(tuple(items)), [], []
    for _ in range(1500):
        item, text = pick.choice(items[:60])
        edited = text.split()
        for _ in range(pick.randint(0, len(edited) // 5)):
            at = pick.randrange(len(edited))
            edited[at:at + pick.randint(0, 1)] = words(pick.randint(0, 1))
        texts.append(" ".join([*words(pick.randrange(50)), " ".join(edited).upper() + "!", *words(pick.randrange(50))]))
        planted.append(item)
    found = index.find(texts)
    assert sum(item in {p[0] for p in passages} for item, passages in zip(planted, found)) >= 0.95 * len(texts)
    for text, passages in zip(texts, found):
        for item, start, stop, edits, size in passages:
            own = dict(items)[item].split()
            assert size == len(own) and edits <= size // 5
            assert least_distance(own, text[start:stop].lower().replace("!", "").split()) == edits


def test_rows_of_odd_tables(spark, make_docs, odd_texts, items):
    benchmark = spark.createDataFrame([*items, items[7]], "item_id long, text string")
    hit = f"İ so, {items[7][1]}. And {items[9][1]}"
    docs = make_docs([*odd_texts, hit, hit])
    for size in (8 << 20, 3000):
        found = find_passages(docs, benchmark, block_bytes=size).collect()
        place = hit.index(items[7][1])
        assert {(r.doc_id, r.item_id) for r in found} == {(len(odd_texts) + k, i) for k in (0, 1) for i in (7, 9)}
        assert {(r.start, r.stop, r.edits) for r in found if r.item_id == 7} == {(place, place + len(items[7][1]), 0)}
        kept = without_passages(docs, benchmark, block_bytes=size)
        assert kept.columns == docs.columns
        assert sorted(r.doc_id for r in kept.collect()) == list(range(len(odd_texts)))
    assert find_passages(docs, benchmark.limit(0)).count() == find_passages(make_docs([]), benchmark).count() == 0


def test_scripts_without_spaces():
    """Made-up items: one of 15 letters is found though a letter was changed, one of six proves nothing."""
    item = "山中有一條河流過古老的石橋下"
    index = ItemIndex(((1, item), (2, "山中有一條河")))
    text = f"他說：{item.replace('古', '很')}。然後走了。"
    [[(found, start, stop, edits, words)]] = index.find([text])
    assert (found, text[start:stop], edits, words) == (1, item.replace("古", "很"), 1, len(item))
