"""Word-aligned integer coding: as many equally wide values as fit in each 64-bit word.

The top four bits of a word select how many values it holds; the other 60 bits
hold them, lowest first. Values of 60 bits or more go to a list of their own, and
the word holds their place in it. Values are coded in blocks that start on a word,
so that blocks are coded and decoded side by side with array operations.
"""

from __future__ import annotations

import numpy as np

#: Values in a word, by selector; each gets 60 // count bits. One more selector marks an escape.
COUNTS = np.array([60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1, 1])
WIDTHS = 60 // COUNTS
ESCAPE = len(COUNTS) - 1
BLOCK = 1024


def encode(values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The words, the first word of each block, and the escaped values of unsigned ``values``."""
    blocks = -(-len(values) // BLOCK)
    longest = int(COUNTS[0])
    table = np.zeros((blocks, BLOCK + longest), values.dtype)  # zeros behind a block fit any width
    padded = np.zeros(blocks * BLOCK, values.dtype)
    padded[:len(values)] = values
    table[:, :BLOCK] = padded.reshape(blocks, BLOCK)

    # Largest of the next n values, each from two shorter runs.
    selector = np.full((blocks, BLOCK), ESCAPE, np.uint8)
    largest, size = table, 1
    for s in range(ESCAPE - 1, -1, -1):
        count, width = int(COUNTS[s]), int(WIDTHS[s])
        while size < count:
            step = min(size, count - size)
            largest = np.maximum(largest[:, :largest.shape[1] - step], largest[:, step:])
            size += step
        fits = largest[:, :BLOCK] >> min(width, 8 * values.dtype.itemsize - 1) == 0
        if width >= 8 * values.dtype.itemsize:
            fits[:] = True
        selector[fits] = s

    # Follow the words of all blocks at once.
    ends = np.minimum(BLOCK, len(values) - BLOCK * np.arange(blocks))
    at, live, starts = np.zeros(blocks, np.int64), np.arange(blocks), []
    while len(live):
        starts.append(live * BLOCK + at[live])
        at[live] += COUNTS[selector[live, at[live]]]
        live = live[at[live] < ends[live]]
    starts = np.sort(np.concatenate(starts)) if starts else np.zeros(0, np.int64)
    block, inside = np.divmod(starts, BLOCK)
    chosen = selector[block, inside]
    words = chosen.astype(np.uint64) << np.uint64(60)
    for s in np.unique(chosen):
        rows = np.flatnonzero(chosen == s)
        if s == ESCAPE:
            words[rows] |= np.arange(len(rows), dtype=np.uint64)
            continue
        for k in range(COUNTS[s]):
            words[rows] |= table[block[rows], inside[rows] + k].astype(np.uint64) << np.uint64(k * WIDTHS[s])
    escapes = table[block, inside][chosen == ESCAPE].astype(np.uint64)
    return words, np.searchsorted(block, np.arange(blocks)), escapes


def decode(words: np.ndarray, firsts: np.ndarray, escapes: np.ndarray, length: int) -> np.ndarray:
    """The ``length`` values of whole blocks coded by ``encode``, as unsigned 64-bit numbers."""
    chosen = (words >> np.uint64(60)).astype(np.int64)
    ends = np.cumsum(COUNTS[chosen])
    before = ends - COUNTS[chosen]
    # The last word of a block may hold less than its count, so each block starts anew.
    block = np.repeat(np.arange(len(firsts)), np.diff(np.append(firsts, len(words))))
    starts = before - before[firsts][block] + block * BLOCK if len(words) else before
    values = np.zeros(len(firsts) * BLOCK + int(COUNTS[0]), np.uint64)
    limit = (block + 1) * BLOCK
    for s in np.unique(chosen):
        rows = np.flatnonzero(chosen == s)
        if s == ESCAPE:
            values[starts[rows]] = escapes[(words[rows] & np.uint64((1 << 60) - 1)).astype(np.int64)]
            continue
        mask = np.uint64((1 << int(WIDTHS[s])) - 1)
        for k in range(COUNTS[s]):
            inside = rows[starts[rows] + k < limit[rows]]
            values[starts[inside] + k] = words[inside] >> np.uint64(k * WIDTHS[s]) & mask
    return values[:length]
