"""Near words and forms against comparing all pairs."""

from __future__ import annotations

import random
from collections import Counter

from waivra.llm import spelling


def is_near(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(a) + 1 == len(b) and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def compared(counts, times=10):
    rows = {}
    for word, n in counts.items():
        near = [w for w in counts if is_near(word, w)]
        best = min(near, key=lambda w: (-counts[w], w), default=None)
        rows[word] = [best if best and counts[best] >= times * n else None, n, len(near)]
    for word, row in rows.items():
        root = word
        while rows[root][0]:
            root = rows[root][0]
        row.append(root)
    return rows


def test_variants_are_those_of_all_pairs(spark, tmp_path):
    pick = random.Random(3)
    words = ["aaaaaaa", "aaaaaaaa", "aaaaaaaaa", "éaaaaaa", "abababab", "babababa"]
    for _ in range(60):
        word = "".join(pick.choices("aabcé", k=pick.randrange(7, 11)))
        for _ in range(8):
            words.append(word)
            at = pick.randrange(len(word))
            word = word[:at] + pick.choice(["", "a", "ab", "é"]) + word[at + 1:]
    texts = [w for w in words for _ in range(pick.choice([1, 2, 3, 20, 30, 300, 3000]))] + [None, "short", "short"]
    counts = {w: n for w, n in Counter(texts).items() if w and len(w) >= 7 and n >= 2}
    found = spelling.spelling_variants(spark.createDataFrame([(w,) for w in texts], "word string"), f"{tmp_path}/s")
    rows = found.collect()
    assert {r.word: [r.form, r.n, r.n_near, r.root] for r in rows} == compared(counts)
    assert len(rows) == len(counts) and all(r.form_n == counts.get(r.form) for r in rows)


def test_runs_of_letters(make_docs):
    rows = spelling.letter_runs(make_docs(["Über-ÉLAN x2y", None, ""])).collect()
    assert [(r.doc_id, r.word) for r in rows] == [(0, "Über"), (0, "Élan"), (0, "x"), (0, "y")]


def test_no_rows(spark, tmp_path):
    assert spelling.spelling_variants(spark.createDataFrame([], "word string"), f"{tmp_path}/s").count() == 0
