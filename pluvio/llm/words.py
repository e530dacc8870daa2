"""Words of whole Arrow text batches as NumPy arrays, with a hash for any part of a word.

Texts are read as UTF-8 bytes, one block of about a megabyte at a time, so the
working memory does not depend on the batch or on the length of a text. A word
is a run of ASCII letters, digits and non-ASCII characters, lower-cased for
ASCII and Latin-1 letters. Because every byte's contribution to a polynomial
hash is kept as a running sum, the hash of a word, of its first or last bytes or
of any n-gram costs two look-ups.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 20

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_IN_WORD = np.zeros(256, dtype=bool)
_IN_WORD[48:58] = _IN_WORD[65:91] = _IN_WORD[97:123] = _IN_WORD[128:] = True

_BASE = 0x9E3779B97F4A7C15


def _powers(base: int, n: int) -> np.ndarray:
    """base**0 to base**n modulo 2**64."""
    steps = np.full(n + 1, base, dtype=np.uint64)
    steps[0] = 1
    return np.cumprod(steps, dtype=np.uint64)


def rolling_sums(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Running sums and factors for hashes of sequences: (sums[j] - sums[i]) * factors[i] depends on values i to j - 1 alone."""
    n = len(values)
    sums = np.zeros(n + 1, dtype=np.uint64)
    np.cumsum(values * _powers(_BASE, n)[:n], out=sums[1:])
    return sums, _powers(pow(_BASE, -1, 1 << 64), n)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit word."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


class Block:
    """The words of some consecutive texts, or of one part of a long text.

    `raw` holds the bytes as given and `low` lower-cased; word i is the bytes
    `start[i]` to `end[i]` and belongs to text `text[i]` of the batch.
    """

    GAPS = ~_IN_WORD  # bytes after which a long text may be cut

    def __init__(self, raw: np.ndarray, bounds: np.ndarray, first_text: int, up: np.ndarray, down: np.ndarray):
        self.raw = raw
        self.bounds, self.first_text = bounds, first_text
        self.low = low = self._lower(raw)
        edge = np.zeros(len(raw) + 1, dtype=bool)
        edge[bounds] = True
        self.start, self.end = self._parts(raw, edge)
        self.text = first_text + np.searchsorted(bounds, self.start, side="right") - 1
        self._down = down
        sums = np.zeros(len(raw) + 1, dtype=np.uint64)
        np.cumsum((low.astype(np.uint64) + np.uint64(1)) * up[: len(raw)], out=sums[1:])
        self._sums = sums

    @staticmethod
    def _lower(raw: np.ndarray) -> np.ndarray:
        low = _LOWER[raw]
        accented = np.flatnonzero(raw[:-1] == 0xC3) + 1
        upper = (low[accented] >= 0x80) & (low[accented] <= 0x9E) & (low[accented] != 0x97)
        low[accented[upper]] += 32
        return low

    @staticmethod
    def _parts(raw: np.ndarray, edge: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First and past-the-last byte of each word; `edge` marks where texts meet."""
        inside = _IN_WORD[raw]
        before = np.concatenate(([False], inside[:-1])) & ~edge[:-1]
        after = np.concatenate((inside[1:], [False])) & ~edge[1:]
        return np.flatnonzero(inside & ~before), np.flatnonzero(inside & ~after) + 1

    def hashes(self, lo: np.ndarray, hi: np.ndarray) -> np.ndarray:
        """A 64-bit hash of the lower-cased bytes lo to hi, wherever they stand."""
        return mix((self._sums[hi] - self._sums[lo]) * self._down[lo])


def _tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Factors that hash up to n bytes, and those that make a hash independent of its place."""
    return _powers(_BASE, n), _powers(pow(_BASE, -1, 1 << 64), n)


def _last_gap(gaps: np.ndarray, raw: np.ndarray, lo: int, hi: int, end: int) -> int:
    """Past the last gap from lo to hi or, without one, past the first gap after hi; at most `end`."""
    before = np.flatnonzero(gaps[raw[lo:hi]])
    if len(before):
        return lo + int(before[-1]) + 1
    while hi < end:
        after = np.flatnonzero(gaps[raw[hi : min(end, hi + BLOCK_BYTES)]])
        if len(after):
            return hi + int(after[0]) + 1
        hi = min(end, hi + BLOCK_BYTES)
    return end


def blocks(texts: pa.Array, limit: int = BLOCK_BYTES, kind: type[Block] = Block) -> Iterator[Block]:
    """Cut a batch of texts into blocks; null counts as empty.

    A text above `limit` bytes is cut between words into several blocks, never inside
    a word: a stretch without a gap makes its block as much longer as it needs.
    """
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if data is None or at[-1] == at[0]:
        return
    raw = np.frombuffer(data, dtype=np.uint8)
    tables = _tables(min(limit, int(at[-1] - at[0])))
    i = 0
    while i < len(texts):
        j = int(np.searchsorted(at, at[i] + limit, side="right")) - 1
        if j > i:
            if at[j] > at[i]:
                yield kind(raw[at[i] : at[j]], at[i : j + 1] - at[i], i, *tables)
            i = j
            continue
        lo, end = int(at[i]), int(at[i + 1])
        while lo < end:
            hi = min(end, lo + limit)
            if hi < end:
                hi = _last_gap(kind.GAPS, raw, lo, hi, end)
                if hi - lo > len(tables[0]) - 1:
                    tables = _tables(hi - lo)
            yield kind(raw[lo:hi], np.array([0, hi - lo]), i, *tables)
            lo = hi
        i += 1


def slices(texts: pa.Array, limit: int = 4 * BLOCK_BYTES) -> Iterator[tuple[int, pa.Array]]:
    """Cut a batch into runs of texts of about `limit` bytes, a longer text on its own: (first text, run)."""
    size = np.concatenate(([0], np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64))))
    i = 0
    while i < len(texts):
        j = max(i + 1, int(np.searchsorted(size, size[i] + limit, side="right")) - 1)
        yield i, texts.slice(i, j - i)
        i = j
