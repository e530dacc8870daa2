"""Pack tokenised documents into training sequences by vector bin packing.

A sequence has several limits at once: tokens, segments (pieces of documents, as
each costs an attention boundary) and tokens that bear loss. While a sequence is
open, the waiting piece whose demands have the largest dot product with what the
sequence has left goes in next, so a sequence short of one resource is filled with
pieces that need the others. When nothing fits whole, a piece is cut to fill the rest.

Every task packs the documents it reads; nothing is shuffled, and a lost task is
simply packed again. Only the last sequences of a task can stay part empty.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pluvio.llm.tokens import shared_tokenizer

OPEN_PIECES = 4096  # pieces to choose from before a sequence is filled


@dataclass(frozen=True)
class Limits:
    """What one sequence can hold; a remainder under `crumb` tokens is padded rather than filled with a cut piece."""

    tokens: int = 4096
    segments: int = 256
    loss_tokens: int = 4096
    crumb: int = 4


class Packer:
    """Fills sequences from a pool of waiting pieces, each (document, start, length, loss-bearing tokens)."""

    def __init__(self, limits: Limits, emit: Callable[[tuple, int, int], None]):
        self.limits, self.emit = limits, emit
        self.scale = np.array([1 / limits.tokens, 1 / limits.segments, 1 / limits.loss_tokens])
        self.pool: list[tuple] = []
        self.sequence = 0

    def add(self, document: object, length: int, loss_from: int = 0) -> None:
        """Take a document whose tokens from `loss_from` on bear loss; whole sequences leave at once."""
        start = 0
        while start < length:
            size = min(length - start, self.limits.tokens, max(loss_from - start, 0) + self.limits.loss_tokens)
            if size == self.limits.tokens:
                self.emit((document, start, size), self.sequence, 0)
                self.sequence += 1
            else:
                self.pool.append((document, start, size, max(0, start + size - max(start, loss_from))))
                if len(self.pool) >= 2 * OPEN_PIECES:
                    self.fill(OPEN_PIECES)
            start += size

    def fill(self, keep: int = 0) -> None:
        """Build sequences until at most `keep` pieces wait; with 0 the last one may stay part empty."""
        pieces = self.pool
        need = np.array([(p[2], 1, p[3]) for p in pieces], dtype=np.int64).reshape(-1, 3)
        waiting = np.ones(len(pieces), dtype=bool)
        count = len(pieces)
        while count > keep:
            left = np.array([self.limits.tokens, self.limits.segments, self.limits.loss_tokens], dtype=np.int64)
            offset = 0
            while count:
                fits = waiting & (need <= left).all(axis=1)
                if fits.any():
                    i = int(np.where(fits, need @ (left * self.scale * self.scale), -1.0).argmax())
                    take = int(need[i, 0])
                else:
                    room = np.where(waiting, np.minimum(left[0], need[:, 0] - need[:, 2] + left[2]), -1) if left[1] else np.zeros(1)
                    if room.max() < self.limits.crumb:
                        break
                    i = int(np.where(room == room.max(), need[:, 0], -1).argmax())
                    take = int(room[i])
                document, start, length, loss = pieces[i]
                self.emit((document, start, take), self.sequence, offset)
                offset += take
                if take == length:
                    waiting[i] = False
                    count -= 1
                    left -= need[i]
                else:
                    spent = max(0, take - (length - loss))
                    pieces[i] = (document, start + take, length - take, loss - spent)
                    need[i] = (length - take, 1, loss - spent)
                    left -= (take, 1, spent)
            self.sequence += 1
        self.pool = [p for p, w in zip(pieces, waiting, strict=True) if w]


def pack_documents(docs: DataFrame, key: str, text: str, tokenizer_path: str, end_id: int, limits: Limits = Limits(), prompt_tokens: str | None = None) -> DataFrame:
    """Tokenise whole texts, each closed by `end_id`, and pack them into sequences.

    Returns a row for each piece: `key`, start (tokens of its document before it),
    length, ids (its tokens), doc_tokens, sequence_id and offset in the sequence.
    A null text counts as empty and still yields its closing token. Equal rows are
    packed one by one. Sequence ids are unique, not consecutive.

    `prompt_tokens` names a column with the number of tokens at the start of each
    document that bear no loss (null: none); without it all tokens bear loss.
    """
    prompts = [F.coalesce(F.col(prompt_tokens).cast("long"), F.lit(0)).alias("prompt")] if prompt_tokens else []
    columns = docs.select(F.col(key).alias("key"), F.col(text).alias("text"), *prompts)
    kind = columns.schema["key"].dataType.simpleString()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = shared_tokenizer(tokenizer_path)
        base = TaskContext.get().partitionId() << 36
        out: list[tuple] = []
        held: dict[int, np.ndarray] = {}
        left: dict[int, int] = {}

        def emit(piece: tuple, sequence: int, offset: int) -> None:
            (number, document), start, length = piece
            ids = held[number]
            out.append((document, start, length, ids[start : start + length], len(ids), base + sequence, offset))
            left[number] -= length
            if not left[number]:
                del left[number], held[number]

        def flush() -> pa.RecordBatch:
            columns = list(zip(*out, strict=True))
            ids = columns[3]
            lists = pa.ListArray.from_arrays(pa.array(np.concatenate(([0], np.cumsum([len(x) for x in ids]))), pa.int32()), pa.array(np.concatenate(ids).astype(np.int32)))
            arrays = [pa.array(c, None if i == 0 else pa.int64()) if i != 3 else lists for i, c in enumerate(columns)]
            out.clear()
            return pa.RecordBatch.from_arrays([arrays[0].cast(key_type), *arrays[1:]], names=names)

        packer, number, key_type = Packer(limits, emit), 0, pa.int64()
        for batch in batches:
            key_type = batch.schema.field(0).type
            for at in range(0, len(batch), 512):
                part = batch.slice(at, 512)
                unlearned = part.column(2).to_pylist() if prompt_tokens else [0] * len(part)
                for document, ids, prompt in zip(part.column(0).to_pylist(), tokenizer.encode(part.column(1)), unlearned, strict=True):
                    held[number] = np.append(ids, np.int32(end_id))
                    left[number] = len(ids) + 1
                    packer.add((number, document), len(ids) + 1, prompt)
                    number += 1
                if len(out) > 2048:
                    yield flush()
        packer.fill()
        if out:
            yield flush()

    names = ["key", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]
    schema = f"key {kind}, start long, length long, ids array<int>, doc_tokens long, sequence_id long, offset long"
    return columns.mapInArrow(pack, schema).withColumnRenamed("key", key)


def ids_crc32(ids: F.Column) -> F.Column:
    """Unsigned CRC-32 of token ids as little-endian unsigned 32-bit numbers."""

    @F.arrow_udf("long")
    def crc(lists: pa.Array) -> pa.Array:
        flat, at = lists.flatten().to_numpy().astype("<u4"), lists.offsets.to_numpy()
        at = at - at[0]
        return pa.array([zlib.crc32(flat[a:b]) for a, b in zip(at[:-1], at[1:], strict=True)], pa.int64())

    return crc(ids)
