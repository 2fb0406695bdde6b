"""Token ids of whole texts, with each distinct word encoded once per process."""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: White space as Python's and the tokenizers' patterns know it.
_SPACE = r"[\t-\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
#: A run of white space in which a token may hold several characters, so that it can't be cut.
_LONG_SPACE = rf"{_SPACE}{_SPACE}(?:{_SPACE}|\z)"
#: Letters, perhaps behind a line end or before punctuation: tokenizers part such words in just these places.
_PLAIN = re.compile(r"(\n?)([A-Za-zÀ-ÖØ-öø-ÿ]+)([!-&(-/:-@\[-`{-~]*)")


def _byte_letters() -> dict[int, str]:
    """The printable letter by which byte-level tokenizers know each byte."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = [b for b in range(256) if b not in printable]
    return {b: chr(b) for b in printable} | {b: chr(256 + i) for i, b in enumerate(others)}


_LETTERS = _byte_letters()


#: Bytes of text encoded at once: the more, the fewer words are looked up again.
PORTION = 8_000_000


def portions(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """The rows of ``batch`` in slices with about ``PORTION`` bytes of ``text``, or one longer text."""
    sizes = pc.fill_null(pc.binary_length(batch.column("text")), 0).to_numpy()
    number = np.cumsum(sizes, dtype=np.int64) // PORTION
    bounds = [0, *(np.flatnonzero(np.diff(number)) + 1).tolist(), batch.num_rows]
    yield from (batch.slice(a, b - a) for a, b in zip(bounds, bounds[1:]) if b > a)


class WordEncoder:
    """Encodes texts with a tokenizer file and remembers the ids of words.

    For tokenizers that start a new token at a space between words, as byte-level
    BPE does, or that drop white space and mark the ends of words. ``max_words`` bounds
    the memory; when it is reached the words are forgotten, which costs only time.
    """

    def __init__(self, path: str, max_words: int = 800_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task per core
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.encode_special_tokens = True
        self._model = self._tokenizer.model
        self.dtype = np.dtype("<u2" if self._tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        self._max_words = max_words
        self._inner: dict[str, bytes] = {}
        self._bytes = [i.to_bytes(self.dtype.itemsize, "little") for i in range(self._tokenizer.get_vocab_size())]
        #: Whether white space is dropped and case ignored; the last token of a word has a mark instead.
        self._drops_space = any(token.endswith("</w>") for token in self._tokenizer.get_vocab())
        self._tail = lru_cache(maxsize=10_000)(self._piece)

    def _encode(self, texts: list[str]) -> list[bytes]:
        return [np.array(e.ids, self.dtype).tobytes()
                for e in self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _piece(self, piece: str, lead: str = "") -> bytes:
        """The ids of letters or punctuation, which the tokenizer doesn't part before it merges, behind ``lead``."""
        if not piece.isascii():
            piece = piece.encode().decode("latin-1").translate(_LETTERS)
        found = self._bytes
        return b"".join([found[token.id] for token in self._model.tokenize(lead + piece)])

    def _learn(self, new: list[str]) -> None:
        """Remember the ids of ``new`` words, which begin with a line end or else follow a space."""
        inner, others, lead = self._inner, [], "" if self._drops_space else _LETTERS[32]
        for word in new:
            plain = _PLAIN.fullmatch(word)
            if not plain:
                others.append(word)
                continue
            line, stem, tail = plain.groups()
            if self._drops_space:
                line, stem = "", stem.lower()
            if line:
                ids = self._tail("", _LETTERS[10]) + self._piece(stem)
            elif (ids := inner.get(stem)) is None:
                ids = inner[stem] = self._piece(stem, lead)
            inner[word] = ids + self._tail(tail) if tail else ids
        inner.update(zip(others, self._encode([w if w[:1] == "\n" else f" {w}" for w in others])))

    def encode(self, texts: list[str | None] | pa.Array) -> list[bytes]:
        """The ids of each text as packed ``dtype`` values; none for a null or empty text."""
        texts = pc.fill_null(texts if isinstance(texts, pa.Array) else pa.array(texts, pa.string()), "")
        whole = {}
        if not self._drops_space:
            uncut = pc.match_substring_regex(texts, _LONG_SPACE)
            at = np.flatnonzero(uncut.to_numpy(zero_copy_only=False)).tolist()
            whole = dict(zip(at, self._encode(texts.filter(uncut).to_pylist())))
            texts = pc.if_else(uncut, "", texts)
        split = pc.split_pattern(pc.replace_substring(texts, "\n", " " if self._drops_space else " \n"), " ")
        bounds = split.offsets.to_numpy() - split.offsets[0].as_py()
        words = split.flatten().dictionary_encode()
        distinct, places = words.dictionary.to_numpy(zero_copy_only=False).tolist(), words.indices.to_numpy().copy()
        new = [w for w in distinct if w not in self._inner]
        if len(self._inner) + len(new) > self._max_words:
            self._inner.clear()
            new = distinct
        self._learn(new)
        # No space stands before the first word of a text.
        firsts = self._encode(words.dictionary.take(pa.array(places[bounds[:-1]])).to_pylist())
        places[bounds[:-1]] = np.arange(len(distinct), len(distinct) + len(firsts))
        ids = pa.array([*map(self._inner.__getitem__, distinct), *firsts], pa.large_binary()).take(pa.array(places))
        _, ends, data = ids.buffers()
        ends, data = np.frombuffer(ends, np.int64)[bounds].tolist(), memoryview(data or b"")
        return [whole.get(i) or bytes(data[a:b]) for i, (a, b) in enumerate(zip(ends, ends[1:]))]


@lru_cache(maxsize=2)
def encoder(path: str) -> WordEncoder:
    """The encoder of this process for a tokenizer file; Python workers outlive their tasks."""
    return WordEncoder(path)
