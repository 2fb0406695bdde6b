"""Passages that repeat with a fixed period, as generated text and scraped lists have them.

A run of period p is a stretch in which each word equals the one p places before. Any
run of at least four periods holds a place of a grid with a spacing of three periods.
The grids of all periods have n/3 + n/6 + n/9 + ... places, so that few have to be
looked at. How far the words at a place and one period on agree, to either side, is
answered by a grammar of the text that recompression makes: runs of equal symbols and
pairs of symbols turn into new symbols by turns, until one is left. Equal passages get
equal symbols but for their ends, so that a comparison passes over long ones in few steps.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Least length of a run in words, and in periods.
LEAST_WORDS, LEAST_PERIODS = 6, 4
#: Words of documents that share a grammar, and places of the grids that are looked at together.
BATCH, PLACES = 200_000, 4_000_000
_RUN = "start: bigint, length: bigint, period: bigint"


class Grammar:
    """A run-length grammar of a sequence of numbers, whose last one occurs nowhere else."""

    def __init__(self, symbols: np.ndarray):
        #: From the sequence upwards: symbols, for each the symbol above, for that the first one below (and the
        #: end), and whether runs were joined.
        self.levels: list[tuple[np.ndarray, np.ndarray, np.ndarray, bool]] = []
        draw, blocks = np.random.default_rng(0), True
        while len(symbols) > 1:
            if blocks:
                begins = symbols[1:] != symbols[:-1]
            else:
                left = draw.integers(0, 2, int(symbols.max()) + 1).astype(bool)
                begins = ~(left[symbols[:-1]] & ~left[symbols[1:]])
            if not begins.all():
                first = np.flatnonzero(np.concatenate(([True], begins)))
                above = np.cumsum(np.concatenate(([0], begins)), dtype=np.int64)
                sizes = np.diff(first, append=len(symbols))
                rest = sizes if blocks else np.where(sizes == 2, symbols[first + sizes - 1] + 1, 0)
                self.levels.append((symbols, above, np.append(first, len(symbols)), blocks))
                _, symbols = np.unique(symbols[first].astype(np.int64) * (int(rest.max()) + 1) + rest, return_inverse=True)
            blocks = not blocks

    def _step(self, level: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many symbols to pass where the symbols at ``a`` and ``b`` agree."""
        symbols, above, first, blocks = self.levels[level]
        same = symbols[a] == symbols[b]
        if not blocks:
            return same.astype(np.int64)
        return np.where(same, np.minimum(first[above[a] + 1] - a, first[above[b] + 1] - b), 0)

    def agreement(self, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        """How many numbers from the places ``i`` on equal those from ``j`` on, each i below its j."""
        a, b = i.copy(), j.copy()
        top = np.zeros(len(i), np.int64)
        rising = np.arange(len(i))
        for level, (_, above, first, _) in enumerate(self.levels):
            x, y = a[rising], b[rising]

            def inside():
                return (first[above[x]] != x) | (first[above[y]] != y)

            # Inside a symbol of the level above, one step leads to its end on both sides, or they differ.
            step = np.where(inside(), self._step(level, x, y), 0)
            x, y = x + step, y + step
            a[rising], b[rising], top[rising] = x, y, level
            on = ~inside()
            rising = rising[on]
            a[rising], b[rising] = above[x[on]], above[y[on]]
        for level in range(len(self.levels) - 1, -1, -1):
            falling = np.flatnonzero(top >= level)
            x, y = a[falling], b[falling]
            lower = top[falling] > level
            x[lower], y[lower] = self.levels[level][2][x[lower]], self.levels[level][2][y[lower]]
            moving = np.arange(len(x))
            while len(moving):
                step = self._step(level, x[moving], y[moving])
                x[moving] += step
                y[moving] += step
                moving = moving[step > 0]
            a[falling], b[falling] = x, y
        return a - i


def _grid(length: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places and periods that any long enough run of a text of ``length`` words has one of."""
    periods = np.arange(1, length // LEAST_PERIODS + 1)
    spacing = np.maximum(LEAST_WORDS - periods, (LEAST_PERIODS - 1) * periods)
    counts = -(-(length - periods) // spacing)
    parts = np.cumsum(counts) // PLACES
    for part in range(int(parts[-1]) + 1 if len(parts) else 0):
        chosen = parts == part
        p, g, n = periods[chosen], spacing[chosen], counts[chosen]
        place = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
        yield place * np.repeat(g, n), np.repeat(p, n)


def word_runs(texts: list[list[bytes]]) -> list[list[tuple[int, int, int]]]:
    """All runs of each text, given as words: start, length and smallest period, in that order."""
    numbers: dict[bytes, int] = {}
    coded = [np.array([numbers.setdefault(w, len(numbers)) for w in words], np.int64) for words in texts]
    # A number of its own ends each text, so that no run leads into the next.
    ends = np.arange(len(numbers), len(numbers) + len(texts))
    joined = np.concatenate([part for own, end in zip(coded, ends) for part in (own, [end])])
    starts = np.cumsum([0, *(len(own) + 1 for own in coded)])
    places = []
    for own, first in zip(coded, starts):
        for place, period in _grid(len(own)):
            same = own[place] == own[place + period]
            place, period = place[same], period[same]
            # The stretch in which words recur has five of them at least, so one neighbour recurs too.
            after = own[np.minimum(place + 1, len(own) - 1 - period)] == own[np.minimum(place + 1 + period, len(own) - 1)]
            before = own[np.maximum(place - 1, 0)] == own[np.maximum(place - 1, 0) + period]
            places.append(np.stack((place + first, period))[:, after | before])
    found: list[dict[tuple[int, int], int]] = [{} for _ in texts]
    places = np.concatenate(places, axis=1) if places else np.zeros((2, 0), np.int64)
    if not places.size:
        return [[] for _ in texts]
    onwards, backwards = Grammar(joined), Grammar(np.concatenate((joined[-2::-1], [joined[-1]])))
    for part in range(0, places.shape[1], PLACES):
        at, period = places[:, part:part + PLACES]
        stop = at + period + onwards.agreement(at, at + period)
        # Place x lies at len - 2 - x of the reversed texts, before their last number.
        reverse = len(joined) - 2 - at
        start = at + 1 - backwards.agreement(reverse - period, reverse)
        long = stop - start >= np.maximum(LEAST_WORDS, LEAST_PERIODS * period)
        start, stop, period = start[long], stop[long], period[long]
        owner = np.searchsorted(starts, start, side="right") - 1
        for k, s, e, p in zip(owner.tolist(), (start - starts[owner]).tolist(), (stop - starts[owner]).tolist(), period.tolist()):
            found[k][s, e] = min(p, found[k].get((s, e), p))
    return [sorted((s, e - s, p) for (s, e), p in own.items()) for own in found]


def _collapsed(words: list[bytes], runs: list[tuple[int, int, int]]) -> bytes:
    """The words that no run repeats, joined by spaces: of each run its first period stays."""
    if not runs:
        return b" ".join(words)
    change = np.zeros(len(words) + 1, np.int64)
    for start, length, period in runs:
        change[start + period] += 1
        change[start + length] -= 1
    return b" ".join([words[i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0)])


def find_runs(docs: DataFrame) -> DataFrame:
    """doc_id, runs and collapsed text of every row of ``docs`` (doc_id, text).

    runs lists start and length (in words) and period of each run of four periods and six
    words or more, by start. collapsed has the words without repetitions, joined by
    spaces. Words are what ASCII white space separates. A null, empty or blank text has no
    runs and an empty collapsed text. Repeated rows give repeated rows, a null doc_id stays
    null, and other columns are not read.
    """
    def describe(ids: list, texts: list[list[bytes]]) -> pa.RecordBatch:
        runs = word_runs(texts)
        return pa.RecordBatch.from_arrays(
            [pa.array(ids, pa.int64()),
             pa.array([[dict(zip(("start", "length", "period"), r)) for r in own] for own in runs],
                      pa.list_(pa.struct([(n, pa.int64()) for n in ("start", "length", "period")]))),
             pa.array([_collapsed(words, own).decode() for words, own in zip(texts, runs)], pa.string())],
            ["doc_id", "runs", "collapsed"])

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, texts, size = [], [], 0
        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                ids.append(doc_id)
                texts.append((text.as_py() or "").encode().split())
                size += len(texts[-1])
                if size >= BATCH:
                    yield describe(ids, texts)
                    ids, texts, size = [], [], 0
        if ids:
            yield describe(ids, texts)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        find, f"doc_id long, runs array<struct<{_RUN}>>, collapsed string")


def summarize_runs(docs: DataFrame) -> DataFrame:
    """Per row of ``docs``: how many runs, the one repeated most often, and digests of all runs and of the collapsed text.

    Of equally many repetitions the first run counts, then the one of the smaller period.
    """
    # Quotients of numbers under 2 ** 26 are equal as doubles only if they are equal.
    most = F.array_max(F.transform("runs", lambda r: F.struct(
        (r["length"] / r["period"]).alias("exponent"), (-r["start"]).alias("start"), (-r["period"]).alias("period"), r["length"].alias("length"))))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return find_runs(docs).withColumn("most", most).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("most.start")).alias("start"), "most.length",
        (-F.col("most.period")).alias("period"),
        F.expr("(1000 * most.length) div -most.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
