"""Small document tables with the odd rows that every operator must take."""

from __future__ import annotations

import os
import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, shard string, spans string"


@pytest.fixture(scope="session")
def make_docs(spark):
    def make(texts, first_id=0):
        """Documents of the given texts; two more columns carry names that operators use themselves."""
        rows = [(first_id + i, t, "en" if i % 3 else None, f"s{i % 2}", None if t is None else len(t), "x", "y")
                for i, t in enumerate(texts)]
        return spark.createDataFrame(rows, SCHEMA)
    return make


@pytest.fixture(scope="session")
def odd_texts():
    """Made-up texts: null, empty, blank, repeated, very long, and other scripts."""
    pick = random.Random(5)
    words = ["river", "stone", "Élan", "würde", "bridge,", "the", "of", "a", "light.", "日本", "x" * 40]
    return [None, "", "  \n\t ", "one", "one", "two  spaces   here \n \n and\ttabs ", "😀 smile",
            " ".join(pick.choices(words, k=30_000)), "z" * 50_000,
            *(" ".join(pick.choices(words, k=pick.randrange(1, 200))) for _ in range(60))]


@pytest.fixture(scope="session")
def tokenizers():
    return os.environ["TOKENIZER_DIR"]
