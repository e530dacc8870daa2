"""Tokenise whole batches with a word-level vocabulary, encoding each distinct word once.

White space, and the border between plain letters or digits and plain punctuation,
always separates tokens in a tokenizer that splits text into words first and drops
white space. Text is cut there in NumPy; only pieces not met before go through the
tokenizer, and the ids of the rest are looked up.
"""

from __future__ import annotations

import os
import re
import sys
from types import ModuleType

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from pluvio.llm.words import Block, blocks

# Byte classes: 0 white space, 1 ASCII letters and digits, 2 punctuation that never joins a
# letter. The rest, 3, may: an apostrophe, the marks of special tokens, and all beyond ASCII.
_CLASS = np.full(256, 2, dtype=np.uint8)
_CLASS[[9, 10, 11, 12, 13, 32]] = 0
_CLASS[48:58] = _CLASS[65:91] = _CLASS[97:123] = 1
_CLASS[[ord("'"), ord("<"), ord("|"), ord(">")]] = 3
_CLASS[:9] = _CLASS[14:32] = _CLASS[127:] = 3


# A piece of one kind, which the tokenizer would neither split nor normalise further.
_PLAIN = re.compile(r"[a-z\u00df-\u00f6\u00f8-\u00ff]+|[!-&(-/:-@\[-`{-~]+")
# How byte-level vocabularies write each byte: printable ones as themselves, the rest from U+0100 on.
_PRINTED = [*range(33, 127), *range(161, 173), *range(174, 256)]
_AS_CHARACTER = {b: chr(256 + i) for i, b in enumerate(sorted(set(range(256)) - set(_PRINTED)))}


class Pieces(Block):
    """Stretches of text that a tokenizer can take on their own."""

    GAPS = _CLASS == 0

    @staticmethod
    def _lower(raw: np.ndarray) -> np.ndarray:
        """As given where special tokens may stand, since those are told apart by case."""
        return raw if b"<|" in raw.tobytes() else Block._lower(raw)

    @staticmethod
    def _parts(raw: np.ndarray, edge: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        kind = _CLASS[raw]
        cut = edge.copy()
        cut[1:-1] |= (kind[1:] == 0) | (kind[:-1] == 0) | (kind[1:] + kind[:-1] == 3)
        at = np.flatnonzero(cut)
        start, end = at[:-1], at[1:]
        text = kind[start] != 0
        return start[text], end[text]


def shared_tokenizer(path: str) -> WordTokenizer:
    """One tokenizer for all tasks of a Python worker, so that later tasks know the earlier ones' pieces."""
    kept = sys.modules.setdefault("pluvio_worker_tokenizers", ModuleType("pluvio_worker_tokenizers")).__dict__
    if path not in kept:
        kept[path] = WordTokenizer(path)
    return kept[path]


class WordTokenizer:
    """A lower-casing, byte-level word tokenizer file (its path may hold environment variables), with a bounded memory of the pieces it has encoded."""

    def __init__(self, path: str, remember: int = 1_000_000):
        self.tokenizer = Tokenizer.from_file(os.path.expandvars(path))
        self.remember = remember
        self._forget()

    def _forget(self) -> None:
        self.known: dict[int, int] = {}
        self.size = np.zeros(1024, dtype=np.int64)
        self.first = np.zeros(1024, dtype=np.int64)
        self.ids, self.used = np.zeros(1 << 16, dtype=np.int32), 0

    def _learn(self, keys: list[int], pieces: list[str]) -> None:
        merge, encoded = self.tokenizer.model.tokenize, []
        for piece in pieces:
            low = piece.lower()
            if _PLAIN.fullmatch(low):
                written = low if low.isascii() else low.encode().decode("latin-1").translate(_AS_CHARACTER)
                encoded.append([t.id for t in merge(written)])
            else:
                encoded.append(self.tokenizer.encode(piece, add_special_tokens=False).ids)
        sizes = np.fromiter(map(len, encoded), np.int64, len(encoded))
        n, total = len(self.known), int(sizes.sum())
        while n + len(keys) > len(self.size):
            self.size, self.first = np.resize(self.size, 2 * len(self.size)), np.resize(self.first, 2 * len(self.first))
        while self.used + total > len(self.ids):
            self.ids = np.resize(self.ids, 2 * len(self.ids))
        self.size[n : n + len(keys)] = sizes
        self.first[n : n + len(keys)] = self.used + np.cumsum(sizes) - sizes
        self.ids[self.used : self.used + total] = np.fromiter((i for e in encoded for i in e), np.int32, total)
        self.used += total
        self.known.update(zip(keys, range(n, n + len(keys)), strict=True))

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """Token ids of each whole text, without special tokens; null counts as empty."""
        out = [np.zeros(0, dtype=np.int32)] * len(texts)
        for block in blocks(texts, kind=Pieces):
            if len(self.known) > self.remember:
                self._forget()
            keys, one, back = np.unique(block.hashes(block.start, block.end), return_index=True, return_inverse=True)
            listed = keys.tolist()
            places = [self.known.get(k, -1) for k in listed]
            new = [i for i, p in enumerate(places) if p < 0]
            if new:
                data = block.raw.tobytes()
                spans = zip(block.start[one[new]].tolist(), block.end[one[new]].tolist(), strict=True)
                self._learn([listed[i] for i in new], [data[a:b].decode("utf-8", "replace") for a, b in spans])
                places = [self.known[k] for k in listed]
            piece = np.array(places, dtype=np.int64)[back]
            size = self.size[piece]
            ends = np.cumsum(size)
            ids = self.ids[np.arange(int(ends[-1]) if len(ends) else 0) + np.repeat(self.first[piece] - ends + size, size)]
            last = np.concatenate(([0], ends))[np.searchsorted(block.text, np.arange(block.first_text, block.first_text + len(block.bounds)))]
            for i, (a, b) in enumerate(zip(last[:-1].tolist(), last[1:].tolist(), strict=True), block.first_text):
                out[i] = np.concatenate((out[i], ids[a:b])) if len(out[i]) else ids[a:b]
        return out
