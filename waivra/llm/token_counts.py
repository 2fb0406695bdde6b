"""Token counts of texts under a unigram model, without encoding them.

A unigram tokenizer splits a word into the pieces with the best total score. The
best score of a prefix doesn't depend on what follows, so the distinct words of a
batch are put into a trie, whose nodes are prefixes: each is scored once for all
words below it, and the node where a word ends holds the word's count.
"""

from __future__ import annotations

import math
import os
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

WORD_START = "▁"


class TrieCounter:
    """Counts the pieces of words under ``scores`` (piece to log-probability).

    A character that no piece covers stands for its UTF-8 bytes, a token each, at
    ``unknown`` a byte. Of equally good splits the one found with the longer last
    piece counts.
    """

    def __init__(self, scores: dict[str, float], unknown: float, max_words: int = 800_000):
        self._scores, self._unknown, self._max_words = scores, unknown, max_words
        self._longest = max(map(len, scores), default=1)
        self._counts: dict[str, int] = {}

    def _learn(self, words: set[str]) -> None:
        """Walk the trie of ``words`` depth first: sorted words share a prefix with the one before."""
        scores, best, count, previous = self._scores, [0.0], [0], ""
        for word in sorted(words):
            marked = WORD_START + word
            shared = len(os.path.commonprefix((previous, marked)))
            del best[shared + 1:], count[shared + 1:]
            for end in range(shared + 1, len(marked) + 1):
                size = len(marked[end - 1].encode())
                top, tokens = best[end - 1] + size * self._unknown, count[end - 1] + size
                for start in range(max(0, end - self._longest), end):
                    score = scores.get(marked[start:end])
                    if score is not None and best[start] + score > top:
                        top, tokens = best[start] + score, count[start] + 1
                best.append(top)
                count.append(tokens)
            self._counts[word] = count[-1]
            previous = marked

    def count(self, texts: list[str | None]) -> tuple[list[int], list[int]]:
        """Words and tokens of each text; words are what white space separates."""
        split = [(t or "").split() for t in texts]
        new = set().union(*split) - self._counts.keys()
        if len(new) + len(self._counts) > self._max_words:
            self._counts.clear()
            new = set().union(*split)
        self._learn(new)
        return [len(words) for words in split], [sum(map(self._counts.__getitem__, words)) for words in split]


@lru_cache(maxsize=1)
def vocabulary_counter(model_path: str) -> TrieCounter:
    """A counter for the pieces of a sentencepiece file, ranked as in the file.

    The file lists pieces from common to rare. By Zipf's law the probability of the
    r-th falls as 1/r, which gives each its score; a byte scores below all pieces.
    """
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=model_path)
    pieces = [model.id_to_piece(i) for i in range(model.get_piece_size())
              if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
    total = math.log(sum(1 / r for r in range(1, len(pieces) + 1)) or 1)
    scores = {piece: -math.log(rank) - total for rank, piece in enumerate(pieces, 1)}
    return TrieCounter(scores, min(scores.values(), default=0.0) - 1)


def count_tokens(docs: DataFrame, model_path: str) -> DataFrame:
    """Words and tokens of every row of ``docs`` (doc_id, text).

    A null, empty or blank text has none. Repeated rows give repeated rows, a null
    doc_id stays null, and other columns are not read.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = vocabulary_counter(model_path)
        for batch in batches:
            for start in range(0, batch.num_rows, 1000):
                part = batch.slice(start, 1000)
                words, tokens = counter.count(part.column("text").to_pylist())
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(words, pa.int64()), pa.array(tokens, pa.int64())],
                    ["doc_id", "n_words", "n_tokens"])

    return docs.selectExpr("cast(doc_id as long) doc_id", "text").mapInArrow(
        count, "doc_id long, n_words long, n_tokens long")


def count_tokens_job(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Token counts of all documents; ``tokenizers`` is a folder of tokenizer files."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return count_tokens(docs, f"{tokenizers or os.environ['TOKENIZER_DIR']}/piece_bpe_32k.model")
