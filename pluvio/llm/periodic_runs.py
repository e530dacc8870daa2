"""Passages that repeat back to back: runs of words with a period, and texts with each run cut to one period.

A run is a stretch of consecutive words in which words `period` apart are equal, the
period being the smallest such number; it holds at least `REPEATS` periods and `SHORTEST`
words, and no neighbouring word continues it. Words are separated by ASCII white space.

Runs are found by seeds on diagonals. A run overlaps itself, shifted by its period, in at
least `overlap(period)` words, so some sequence of that many words occurs twice, one period
apart. Periods are taken in octaves: for those from p to 2p - 1 all sequences of the
shortest overlap are indexed, and each is paired with its next occurrence in the same text.
Such a sequence is longer than the period, so no nearer occurrence can hide the shift by one
period, and the number of pairs never exceeds the number of words. A pair is extended to
both sides along its lag; a table of how far each lag has been covered skips the rest.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pluvio.llm.words import Block, blocks, mix, rolling_sums, slices

REPEATS = 4
SHORTEST = 6

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True

_RUN = T.StructType([T.StructField(name, T.LongType()) for name in ("start", "length", "period")])
RUNS = T.StructType([T.StructField("runs", T.ArrayType(_RUN)), T.StructField("collapsed", T.StringType())])


class SpacedWords(Block):
    """Words as they stand, separated by white space only."""

    GAPS = _SPACE

    @staticmethod
    def _lower(raw: np.ndarray) -> np.ndarray:
        return raw

    @staticmethod
    def _parts(raw: np.ndarray, edge: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return _word_spans(raw, edge)


def _word_spans(raw: np.ndarray, edge: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and past-the-last byte of each word; `edge` marks where texts meet."""
    inside = ~_SPACE[raw]
    new = np.ones(len(raw), dtype=bool)
    new[1:] = ~inside[:-1]
    last = np.ones(len(raw), dtype=bool)
    last[:-1] = ~inside[1:]
    return np.flatnonzero(inside & (new | edge[:-1])), np.flatnonzero(inside & (last | edge[1:])) + 1


def overlap(period: int) -> int:
    """Fewest words that a run with this period shares with itself, shifted by one period."""
    return max(SHORTEST, REPEATS * period) - period


def _reach(word: np.ndarray, at: int, lag: int, stop: int, step: int) -> int:
    """The first place from `at` towards `stop` whose word differs from the one `lag` after it."""
    width = 64
    while at != stop:
        there = at + step * np.arange(min(width, abs(stop - at)))
        differ = np.flatnonzero(word[there] != word[there + lag])
        if len(differ):
            return int(there[differ[0]])
        at, width = at + step * len(there), 2 * width
    return at


def _repeated(at: np.ndarray, key: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Without most of the keys that occur once: those alone in their slot of a table."""
    slot = (key >> np.uint64(64 - (8 * len(key)).bit_length())).astype(np.int64)
    often = np.bincount(slot)[slot] > 1
    return at[often], key[often]


def find_runs(text: np.ndarray, word: np.ndarray) -> np.ndarray:
    """All runs as rows (place of the first word, length, period), by place and period.

    text: ascending number of the text that each word belongs to. word: a number for each
    word, equal for equal words.
    """
    n = len(word)
    first, end = np.searchsorted(text, text), np.searchsorted(text, text, side="right")
    left = end - np.arange(n)  # words from here to the end of the text
    sums, down = rolling_sums(word)
    found, period = [], 1
    while n and (k := overlap(period)) + period <= left.max():
        at = np.flatnonzero(left >= k)
        key = mix((sums[at + k] - sums[at]) * down[at] + text[at].astype(np.uint64) * np.uint64(0xD1342543DE82EF95))
        at, key = _repeated(at, key)
        order = np.argsort(key, kind="stable")
        lag = np.diff(at[order])
        seed = (np.diff(key[order]) == 0) & (lag >= period) & (lag < 2 * period)
        here, lag = at[order][:-1][seed], lag[seed]
        by_lag = np.lexsort((here, lag))
        here, lag = here[by_lag], lag[by_lag]
        # Neighbouring seeds of one lag lie on the same stretch: only its first can be new.
        new = np.ones(len(here), dtype=bool)
        new[1:] = (np.diff(here) != 1) | (np.diff(lag) != 0)
        covered: dict[int, int] = {}
        for i, q in zip(here[new].tolist(), lag[new].tolist(), strict=True):
            if i < covered.get(q, 0):
                continue
            stop = _reach(word, i, q, int(end[i]) - q, 1)
            start = _reach(word, i, q, int(first[i]) - 1, -1) + 1
            covered[q] = stop
            if stop - start >= overlap(q):
                found.append((start, stop - start + q, q))
        period *= 2
    return np.array(sorted(found), dtype=np.int64).reshape(-1, 3)


def _collapse(texts: pa.Array) -> pa.Array:
    """Runs and collapsed text of each of some texts, null counting as empty."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    n = len(texts)
    text, word = [np.zeros(0, dtype=np.int64)], [np.zeros(0, dtype=np.uint64)]
    for block in blocks(texts, kind=SpacedWords):
        text.append(block.text)
        word.append(block.hashes(block.start, block.end))
    text, word = np.concatenate(text), np.concatenate(word)
    runs = find_runs(text, word)
    begin = np.searchsorted(text, np.arange(n + 1))
    owner = text[runs[:, 0]]
    parts = [runs[:, 0] - begin[owner], runs[:, 1], runs[:, 2]]
    spans = pa.StructArray.from_arrays([pa.array(x) for x in parts], names=_RUN.names)
    listed = pa.ListArray.from_arrays(pa.array(np.searchsorted(owner, np.arange(n + 1)), pa.int32()), spans)
    if not len(word):
        return pa.StructArray.from_arrays([listed, pa.array([""] * n)], names=RUNS.names)
    depth = np.zeros(len(word) + 1, dtype=np.int64)  # over how many runs' repeats a word lies
    np.add.at(depth, runs[:, 0] + runs[:, 2], 1)
    np.add.at(depth, runs[:, 0] + runs[:, 1], -1)
    kept = np.cumsum(depth[:-1]) == 0
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + n + 1]
    raw = np.frombuffer(data, dtype=np.uint8)[at[0] : at[-1]]
    edge = np.zeros(len(raw) + 1, dtype=bool)
    edge[at - at[0]] = True
    start, end = _word_spans(raw, edge)
    # A kept word takes the white space before it along; a text's first word is always kept.
    lead = np.ones(len(start), dtype=np.int64)
    lead[begin[:-1][np.diff(begin) > 0]] = 0
    taken = np.zeros(len(raw) + 1, dtype=np.int8)
    taken[(start - lead)[kept]] += 1
    taken[end[kept]] -= 1
    taken = np.cumsum(taken[:-1], dtype=np.int8) > 0
    out = np.where(_SPACE[raw], np.uint8(32), raw)[taken]
    ends = np.concatenate(([0], np.cumsum(taken)))[at - at[0]]
    joined = pa.LargeStringArray.from_buffers(n, pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(out))
    return pa.StructArray.from_arrays([listed, joined.cast(pa.string())], names=RUNS.names)


def periodic_runs(text: Column) -> Column:
    """Struct of `runs` (start as a word number from 0, length and period in words) and `collapsed`.

    Runs are in the order of their starts, then periods. The collapsed text holds the words
    that no run repeats, each run keeping its first period, joined by single spaces. Texts
    that are null or hold no word have no runs and an empty collapsed text.
    """

    @F.arrow_udf(RUNS)
    def collapse(texts: pa.Array) -> pa.Array:
        done = [_collapse(some) for _, some in slices(texts)]
        return pa.concat_arrays(done) if done else _collapse(texts)

    return collapse(text)
