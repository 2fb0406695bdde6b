"""Benchmark passages in training documents, also where words were changed, added or lost.

Comparing every place of a corpus with every benchmark item by edit distance is far too
much work. A random walk makes it a matter of equal values: it reads a window of words
from its start, and a coin that depends on the step and the word read says whether it
goes on to the next word or reads the same again. After an edit two walks soon fall into
step again, so windows with few edits read the same word at most steps (the embedding of
Chakraborty, Goldenberg and Koucky, which turns edit distance into Hamming distance).
The words read at a few sampled steps make a key; places that share a key with an item
are candidates, which an exact edit distance confirms. Every window of an item has a key
of its own in each of several walks, so a passage has to be missed many times over.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Share of an item's words that may be changed, added or lost.
EDITS = 0.2
#: Shorter items are everyday language, which proves nothing.
LEAST_WORDS = 5
WALKS, SAMPLES = 6, 5
PASSAGES = "doc_id long, item_id long, start long, stop long, edits long, item_words long"
#: Letters of scripts without spaces between words: South-East Asian, Japanese and Chinese.
_UNSPACED = "\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u9fff\uf900-\ufaff\U00020000-\U0003ffff"
_WORD = re.compile(rf"[{_UNSPACED}]|[^\W_{_UNSPACED}]+")
_LETTER = re.compile(rf"[{_UNSPACED}]")
_FOLD = 20


def _lower(text: str | None) -> str:
    return (text or "").replace("İ", "i").lower()  # the only letter that grows when lowered


def _proves_something(words: list[str]) -> bool:
    """Whether an item has enough words; two letters of an unspaced script count as one."""
    return len(words) - sum(bool(_LETTER.match(w)) for w in words) / 2 >= LEAST_WORDS


class _Walk:
    """One random walk over windows of ``size`` words, and the keys of all items' windows."""

    def __init__(self, size: int, number: int, words: int):
        random = np.random.default_rng([size, number])
        second = int(random.integers(1, min(size, 4)))
        later = random.choice(np.arange(second + 1, size), min(SAMPLES - 2, size - second - 1), replace=False)
        self.steps = [0, second, *sorted(map(int, later))]
        self.coins = random.integers(0, 2, (self.steps[-1], words)).astype(np.int32)
        self.seen: list[np.ndarray] = []

    def keys(self, ids: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The starts whose windows read what some item's window reads, and their keys.

        ``seen`` tells, after each sample, which folded keys items have; it is collected
        on the first call, which is that for the items.
        """
        learn, at, key = not self.seen, starts, np.zeros(len(starts), np.uint64)
        for number, step in enumerate(self.steps):
            for j in range(self.steps[number - 1] if number else 0, step):
                at = at + self.coins[j][ids[at]]
            key = (key + ids[at].astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
            key ^= key >> np.uint64(29)
            folded = key >> np.uint64(64 - _FOLD)
            if learn:
                seen = np.zeros(1 << _FOLD, bool)
                seen[folded] = True
                self.seen.append(seen)
            else:
                left = np.flatnonzero(self.seen[number][folded])
                starts, at, key = starts[left], at[left], key[left]
        return starts, key


def _nearest(item: np.ndarray, text: np.ndarray, anchored: bool = False) -> tuple[int, int]:
    """The least edit distance of ``item`` to a stretch of ``text`` and where the stretch ends.

    The stretch begins anywhere, or at the first word if ``anchored``. A column of the
    distance table is held as two numbers, whose bits say where it rises and falls.
    """
    places: dict[int, int] = {}
    for k, word in enumerate(item.tolist()):
        places[word] = places.get(word, 0) | 1 << k
    size = len(item)
    every, last = (1 << size) - 1, 1 << size - 1
    rise, fall, distance, best, end = every, 0, size, size, 0
    for j, word in enumerate(text.tolist(), 1):
        same = places.get(word, 0)
        down = same | fall
        across = (((same & rise) + rise) ^ rise) | same
        up, less = fall | every & ~(across | rise), rise & across
        distance += bool(up & last) - bool(less & last)
        up, less = (up << 1 | anchored) & every, less << 1 & every
        rise, fall = less | every & ~(down | up), up & down
        if distance < best:
            best, end = distance, j
    return best, end


class ItemIndex:
    """Finds passages of benchmark ``items`` (id and text) in texts."""

    def __init__(self, items: tuple[tuple[int | None, str | None], ...]):
        split = [(item, _WORD.findall(_lower(text))) for item, text in items]
        split = [(item, words) for item, words in split if _proves_something(words)]
        #: Word numbers; 0 stands for all words that no item has.
        self._numbers = {w: k for k, w in enumerate(dict.fromkeys(w for _, words in split for w in words), 1)}
        self._items = [(item, np.array([self._numbers[w] for w in words], np.int32)) for item, words in split]
        self._walks = []
        for size in sorted({1 << len(ids).bit_length() - 1 for _, ids in self._items}):
            own = [(k, ids) for k, (_, ids) in enumerate(self._items) if 1 << len(ids).bit_length() - 1 == size]
            text, starts, item, offset, at = [], [], [], [], 0
            for k, ids in own:
                windows = np.arange(len(ids) - size + 1)
                text.append(ids)
                starts.append(at + windows)
                item.append(np.full(len(windows), k))
                offset.append(windows)
                at += len(ids)
            text, starts, item, offset = map(np.concatenate, (text, starts, item, offset))
            for number in range(WALKS):
                walk = _Walk(size, number, len(self._numbers) + 1)
                _, keys = walk.keys(text, starts)
                order = np.argsort(keys, kind="stable")
                self._walks.append((walk, keys[order], item[order], offset[order]))

    def _candidates(self, ids: np.ndarray) -> Iterator[tuple[int, int]]:
        """Items and the places where they would begin."""
        longest = max((walk.steps[-1] for walk, *_ in self._walks), default=0)
        starts, padded = np.flatnonzero(ids), np.append(ids, np.zeros(longest + 1, np.int32))
        found = []
        for walk, keys, item, offset in self._walks:
            places, own = walk.keys(padded, starts)
            low, high = np.searchsorted(keys, own), np.searchsorted(keys, own, "right")
            counts = high - low
            entries = np.repeat(high - np.cumsum(counts), counts) + np.arange(counts.sum())
            found.append(np.stack([item[entries], np.repeat(places, counts) - offset[entries]], 1))
        if found:
            yield from map(tuple, np.unique(np.concatenate(found), axis=0).tolist())

    def find(self, texts: list[str | None]) -> list[list[tuple[int | None, int, int, int, int]]]:
        """Per text its passages: item, start and stop in characters, edits and words of the item.

        Passages of an item don't overlap: the nearest ones are kept.
        """
        split = [_WORD.findall(_lower(text)) for text in texts]
        ends = np.cumsum([0, *map(len, split)])
        ids = np.fromiter((n for words in split for n in map(self._numbers.get, words, repeat(0))), np.int32, ends[-1])
        found: dict[int, set] = {}
        checked = (-1, 0)
        for k, at in self._candidates(ids):
            item = self._items[k][1]
            allowed = int(EDITS * len(item))
            # What was looked at around the last candidate covers places right behind it.
            if checked[0] == k and at <= checked[1]:
                continue
            checked = (k, at + allowed)
            doc = int(np.searchsorted(ends, min(max(at + len(item) // 2, 0), ends[-1] - 1), "right")) - 1
            first = max(ends[doc], at - allowed)
            text = ids[first:min(ends[doc + 1], at + len(item) + 3 * allowed)]
            edits, stop = _nearest(item, text)
            if edits <= allowed:
                _, length = _nearest(item[::-1], text[:stop][::-1], anchored=True)
                place = int(first - ends[doc]) + stop
                found.setdefault(doc, set()).add((edits, place - length, place, k))
        result: list[list] = [[] for _ in texts]
        for doc, passages in found.items():
            spans = [m.span() for m in _WORD.finditer(texts[doc].replace("İ", "i"))]
            taken: dict[int, list[tuple[int, int]]] = {}
            for edits, start, stop, k in sorted(passages):
                if all(stop <= a or b <= start for a, b in taken.setdefault(k, [])):
                    taken[k].append((start, stop))
                    item, words = self._items[k]
                    result[doc].append((item, spans[start][0], spans[stop - 1][1], edits, len(words)))
        return result


@lru_cache(maxsize=2)
def _index(items: tuple[tuple[int | None, str | None], ...]) -> ItemIndex:
    return ItemIndex(items)


def item_blocks(items: DataFrame, block_bytes: int) -> Iterator[tuple[tuple[int | None, str | None], ...]]:
    """All ``items`` (item_id, text) in blocks of about ``block_bytes`` of text; equal rows count once."""
    items = items.select(F.col("item_id").cast("long"), "text").where("text is not null").distinct()
    blocks = math.ceil((items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) / block_bytes)
    for block in range(blocks):
        own = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block)
        yield tuple(sorted(map(tuple, own.collect()), key=str))


def find_passages(docs: DataFrame, items: DataFrame, block_bytes: int = 8 << 20) -> DataFrame:
    """One row per passage of an item (item_id, text) in ``docs`` (doc_id, text).

    A passage differs from the item in a fifth of the item's words at most, letter case
    and punctuation aside. start and stop are its characters in the text, edits the words
    changed, added or lost. Texts without a passage, null and empty ones among them, give
    no row; repeated rows give repeated rows; items without text or of under five words
    are in no document. In scripts without spaces each letter is a word, and an item
    needs ten. Other columns are not read. Each task holds one block of items;
    benchmarks of more than ``block_bytes`` are compared with the documents block by block.
    """
    def finder(block: tuple):
        def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            index = _index(block)
            for batch in batches:
                for start in range(0, batch.num_rows, 500):
                    part = batch.slice(start, 500)
                    rows = [(doc, *passage) for doc, passages in zip(
                        part.column("doc_id").to_pylist(), index.find(part.column("text").to_pylist()))
                        for passage in passages]
                    if rows:
                        yield pa.RecordBatch.from_arrays([pa.array(column, pa.int64()) for column in zip(*rows)],
                                                         [c.split()[0] for c in PASSAGES.split(", ")])
        return find

    found = docs.sparkSession.createDataFrame([], PASSAGES)
    for block in item_blocks(items, block_bytes):
        found = found.unionByName(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(finder(block), PASSAGES))
    return found


def without_passages(docs: DataFrame, items: DataFrame, block_bytes: int = 8 << 20) -> DataFrame:
    """The rows of ``docs`` in which :func:`find_passages` finds nothing, with all their columns.

    Null and empty texts stay, and so does each of several equal rows.
    """
    def keeper(block: tuple):
        def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            index = _index(block)
            for batch in batches:
                for start in range(0, batch.num_rows, 500):
                    part = batch.slice(start, 500)
                    found = index.find(part.column("text").to_pylist())
                    yield part.filter(pa.array([not passages for passages in found], pa.bool_()))
        return keep

    for block in item_blocks(items, block_bytes):
        docs = docs.mapInArrow(keeper(block), docs.schema)
    return docs


def find_passages_job(spark: SparkSession, folder: str) -> DataFrame:
    """All passages of the benchmark in the documents."""
    return find_passages(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/benchmark.parquet"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """``docs`` without those that hold a passage of the benchmark in ``folder``."""
    return without_passages(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))
