"""Statistics, verdicts and findings against plain Python versions."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from waivra.llm import personal_data, quality

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def statistics(text):
    text = text or ""
    words = WORD.findall(text)
    windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    seen, repeated = Counter(windows), set()
    for i, window in enumerate(windows):
        if seen[window] > 1:
            repeated.update(range(i, i + 8))
    lines = [line for line in text.split("\n") if WORD.search(line)]
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(repeated))


def test_statistics(make_docs, odd_texts):
    phrase = "a b c d e f g h"
    texts = odd_texts + [f"{phrase} {phrase}", f"{phrase} i {phrase} i {phrase}", "x " * 40, "l 1\nl 2\n\n\nl 1\nl 1 \n", "# <b> | 1%"]
    rows = quality.text_statistics(make_docs(texts)).collect()
    for row in rows:
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == statistics(texts[row.doc_id])


def test_junk_is_far_from_its_kind(make_docs, tmp_path):
    pick = random.Random(2)
    words = ["".join(pick.choices("abcdefghij", k=pick.randrange(2, 9))) for _ in range(400)]
    good = [" ".join(pick.choices(words, k=pick.randrange(30, 300))).capitalize() + "." for _ in range(300)]
    junk = [" ".join(w + "***" for w in pick.choices(words, k=60)) for _ in range(30)]
    rows = quality.judge(make_docs(good + junk + [None, "few words"]), f"{tmp_path}/q", blend_rows=50).collect()
    verdicts = {r.doc_id: r.kept for r in rows}
    assert all(verdicts[i] for i in range(300)) and not any(verdicts[i] for i in range(300, 332))
    assert quality.judge(make_docs([]), f"{tmp_path}/none").count() == 0


@pytest.mark.parametrize("rows", [1, 2, 4, 10])
def test_small_kinds_keep_their_sound_documents(spark, tmp_path, rows):
    """Each of a few documents in a language of their own is unusual in another way."""
    pick = random.Random(rows)
    words = ["".join(pick.choices("abcdefghij", k=pick.randrange(2, 9))) for _ in range(400)]

    def text(i):
        own = pick.choices(words, k=80)
        own = [w.capitalize() if k % 4 == 0 else w for k, w in enumerate(own)] if i % 4 == 1 else [w + w[:3] for w in own] if i % 4 == 2 else own
        return " ".join(own) + (" #1 & #2 & #3" if i % 4 == 3 else ".")

    docs = [(i, text(i), "xx" if i < rows else "en", "small" if i < rows else f"s{i % 2}") for i in range(300)]
    found = quality.judge(spark.createDataFrame(docs, "doc_id long, text string, lang string, source string"), f"{tmp_path}/q")
    assert [r.doc_id for r in found.where("not kept").collect()] == []


def test_inverse_covariance(spark):
    import numpy as np

    x = np.random.default_rng(4).normal(size=(200, quality.SIZE)) @ np.random.default_rng(5).normal(size=(quality.SIZE,) * 2)
    rows = spark.createDataFrame([("k", *map(float, r)) for r in x], ["key", *(f"x{i}" for i in range(quality.SIZE))])
    found = quality._moments(rows).first()
    covariance = np.cov(x.T, bias=True) + np.diag([f ** 2 for f in quality.FEATURES.values()])
    assert np.allclose(-np.array(found.negative_inverse), np.linalg.inv(covariance))
    assert np.allclose(found.mean, x.mean(axis=0))


PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def luhn(digits):
    return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def findings(text):
    valid = {
        "email": lambda m: True, "ip": lambda m: all(int(p) <= 255 for p in m.split(".")),
        "card": lambda m: 12 <= len(re.sub("[ -]", "", m)) <= 19 and luhn(re.sub("[ -]", "", m)),
        "phone": lambda m: 9 <= len(re.sub("[^0-9]", "", m)) <= 15}
    kinds = list(PATTERNS)
    spans = sorted((m.start(), kinds.index(k), m.end()) for k, p in PATTERNS.items()
                   for m in re.finditer(p, text or "") if valid[k](m[0]))
    return [f"{kinds[k]}:{s}:{e}" for s, k, e in spans]


@pytest.fixture(scope="module")
def private_texts():
    """Made-up contact data, whole and damaged, and random strings of its characters."""
    pick = random.Random(7)
    odd = ["".join(pick.choices("a1 29.@-+%(\n", k=pick.randrange(5, 60))) for _ in range(1500)]
    return [None, "", "write to ann.b@mail.example.org, or +1 (279) 555-0024 😀 é x@y.z@q.rr",
            "4183418637171908 4183 4186 3717 1908 999.1.1.1 010.001.000.255 1.2.3.4.5.6.7.8", "9" * 20_000, "a" * 20_000,
            "a@" * 5000, "1." * 5000, "a@b" + ".c" * 20_000, *odd]


def test_patterns_find_what_the_plain_ones_do(make_docs, private_texts):
    rows = make_docs(private_texts).select("doc_id", personal_data._listed(personal_data.pattern_spans(
        personal_data.F.col("text"))).alias("found")).collect()
    for row in rows:
        assert row.found == ",".join(findings(private_texts[row.doc_id])), private_texts[row.doc_id]


def test_counts_of_each_kind(spark, make_docs, private_texts, tmp_path):
    make_docs(private_texts).write.parquet(f"{tmp_path}/documents.parquet")
    for row in personal_data.find_personal_data_job(spark, str(tmp_path)).collect():
        kinds = Counter(found.split(":")[0] for found in findings(private_texts[row.doc_id]))
        assert {k: row[f"n_{k}"] for k in PATTERNS} == {k: kinds[k] for k in PATTERNS}, private_texts[row.doc_id]


def test_words_that_reveal_a_value_are_masked(make_docs, tmp_path):
    """Okonkwo stands beside one made-up number only; the other words stand everywhere."""
    filler = ["yesterday", "again", "twice", "early"]
    texts = [f"Please call Okonkwo on +1 279 555 0024 {w} maybe" for w in filler]
    texts += [f"Please call me on +1 279 555 01{i:02} {filler[i % 4]} maybe" for i in range(40)]
    texts += ["Okonkwo went home", None, ""]
    others = [f"Nothing to report {w} maybe" for w in filler] * 100
    found = personal_data.find_personal_data(make_docs(texts + others), f"{tmp_path}/p")
    text = personal_data.masked(personal_data.F.col("text"), personal_data.F.col("spans"))
    masked = {r.doc_id: r.text for r in found.select("doc_id", text.alias("text")).collect()}
    assert masked[0] == "Please call  on [PHONE] yesterday maybe"
    assert masked[5] == "Please call me on [PHONE] again maybe"
    assert [masked[i] for i in (44, 45, 46)] == texts[44:]
    assert personal_data.find_personal_data(make_docs([]), f"{tmp_path}/none").count() == 0


def test_common_words_beside_one_value_are_kept(make_docs, tmp_path):
    """Made-up contacts: helpdesk stands beside one address only, but in many texts."""
    days = ["monday", "tuesday", "friday", "sunday"]
    texts = [f"{d} helpdesk help@mail.example.org {d}" for d in days]
    texts += [f"ask the helpdesk on {days[i % 4]}" for i in range(300)]
    found = personal_data.find_personal_data(make_docs(texts), f"{tmp_path}/p")
    assert found.where("exists(spans, s -> s.kind > 3)").count() == 0


def test_revealing_words_are_masked_in_the_whole_text_and_common_ones_kept(make_docs, tmp_path):
    """Made-up contacts: Okonkwo is in texts with one number only, helpdesk beside one address but in many texts."""
    far = "nothing to report here " * 10
    days = ["monday", "tuesday", "friday", "sunday"]
    texts = [f"{d} Okonkwo +1 279 555 0024 {d} {far}so said Okonkwo." for d in days]
    texts += [f"{d} helpdesk help@mail.example.org {d}" for d in days]
    texts += [f"ask the helpdesk on {days[i % 4]}, so said a report: nothing here" for i in range(300)]
    found = personal_data.find_personal_data(make_docs(texts), f"{tmp_path}/p")
    text = personal_data.masked(personal_data.F.col("text"), personal_data.F.col("spans"))
    masked = {r.doc_id: r.text for r in found.select("doc_id", text.alias("text")).collect()}
    assert masked[0] == f"monday  [PHONE] monday {far}so said ."
    assert masked[4] == "monday helpdesk [EMAIL] monday"
