"""Judge URLs by wildcard rules with one bit-parallel automaton for all of them.

All patterns are laid end to end in the bits of a row of 64-bit words. For every
URL one such row holds which pattern prefixes match so far; reading a byte is a
shift, an AND with the byte's mask and an OR for wildcards that may go on. All URLs
of a batch advance together, a byte at a time.

In a pattern `*` stands for any bytes but `/`, and `**` for any bytes at all.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


class GlobSet:
    """Wildcard patterns compiled into Shift-And masks."""

    def __init__(self, patterns: Sequence[str]):
        tokens = [[t.encode() for t in re.findall(r"\*\*|\*|[^*]", p)] for p in patterns]
        steps = [[(x, b"") if x in (b"*", b"**") else (None, bytes([c])) for x in t for c in (x if x not in (b"*", b"**") else b"*")] for t in tokens]
        n = sum(len(s) + 1 for s in steps)
        self.width = -(-n // 64)
        bits = np.zeros((256, n), dtype=bool)  # byte b moves from state i - 1 to state i
        stay = np.zeros((256, n), dtype=bool)  # byte b leaves state i as it is
        free = np.zeros(n, dtype=bool)  # state i follows from i - 1 without a byte
        begin, self.ends = [], []
        at = 0
        for pattern in steps:
            begin.append(at)
            for wild, byte in pattern:
                at += 1
                if wild:
                    free[at] = True
                    stay[:, at] = True
                    stay[ord("/"), at] = wild == b"**"
                else:
                    bits[byte[0], at] = True
            self.ends.append(at)
            at += 1
        self.step, self.stay, self.free = self._pack(bits), self._pack(stay), self._pack(free[None])[0]
        first = np.zeros(n, dtype=bool)
        first[begin] = True
        self.first = self._spread(self._pack(first[None]))

    def _pack(self, bits: np.ndarray) -> np.ndarray:
        padded = np.zeros((len(bits), self.width * 64), dtype=bool)
        padded[:, : bits.shape[1]] = bits
        return np.packbits(padded, axis=1, bitorder="little").view("<u8").astype(np.uint64)

    @staticmethod
    def _shift(state: np.ndarray) -> np.ndarray:
        out = state << np.uint64(1)
        out[:, 1:] |= state[:, :-1] >> np.uint64(63)
        return out

    def _spread(self, state: np.ndarray) -> np.ndarray:
        """Also enter the wildcards next to the states reached, as they may match nothing."""
        while True:
            wider = state | (self._shift(state) & self.free)
            if (wider == state).all():
                return state
            state = wider

    def matches(self, urls: pa.Array) -> np.ndarray:
        """URLs by patterns: whether the whole URL fits. Null counts as empty."""
        urls = pc.fill_null(urls.cast(pa.large_binary()), b"")
        n = len(urls)
        state = np.repeat(self.first, n, axis=0)
        if n:
            at = np.frombuffer(urls.buffers()[1], dtype=np.int64)[urls.offset : urls.offset + n + 1]
            data = np.frombuffer(urls.buffers()[2] or b"", dtype=np.uint8)
            size = np.diff(at)
            order = np.argsort(-size, kind="stable")
            start, live = at[:-1][order], n
            state = state[order]
            for k in range(int(size.max())):
                live = int(np.searchsorted(-size[order[:live]], -k))
                now, byte = state[:live], data[start[:live] + k]
                state[:live] = self._spread((self._shift(now) & self.step[byte]) | (now & self.stay[byte]))
            back = np.empty(n, dtype=np.int64)
            back[order] = np.arange(n)
            state = state[back]
        ends = np.array(self.ends, dtype=np.int64)
        return (state[:, ends // 64] >> (ends % 64).astype(np.uint64) & np.uint64(1)).astype(bool)


def host_of(url: Column) -> Column:
    """Lower-case (A-Z) host of a URL with everything up to its path; empty without `://`."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path_of(url: Column) -> Column:
    """Path of a URL, without query and fragment; empty without `://`."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def matching_rule(host: Column, path: Column, rules: Sequence[str]) -> Column:
    """The longest rule `host/path-prefix` that fits a URL; null if none does.

    A rule fits its host and all subdomains of it where the path starts with the
    rule's; of two equally long ones the earlier counts.
    """
    order = sorted(range(len(rules)), key=lambda i: (-len(rules[i]), i))
    names = np.array([*[rules[i] for i in order], None], dtype=object)
    globs = GlobSet([p for i in order for p in (f"{rules[i]}**", f"*.{rules[i]}**")]) if rules else None

    @F.arrow_udf(T.StringType())
    def longest(urls: pa.Array) -> pa.Array:
        fits = globs.matches(urls)
        fits = np.concatenate((fits[:, ::2] | fits[:, 1::2], np.ones((len(fits), 1), dtype=bool)), axis=1)
        return pa.array(names[fits.argmax(axis=1)], pa.string())

    return longest(F.concat(host, path)) if rules else F.lit(None).cast("string")
