"""Word-level language identification with a linear-chain conditional random field.

Every word gets a score per language from learned weights of its affixes, byte
n-grams and itself (the lexicon), all hashed into one weight table. Learned
transition weights tie neighbouring words together, so a word that several
languages share takes the language around it, while a real switch inside a text
is still seen. Forward-backward turns both into the probability of each language
for each word; a text's language is the one with the largest mean probability.

A chain is at most `CHAIN` consecutive words of one text, so long texts cost the
same per word as short ones and memory stays bounded. The model is trained by
gradient ascent on chains stitched together from spans of texts in different
languages, which is what teaches it how switches look.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pluvio.llm.words import Block, blocks

CHAIN = 64
TABLE_BITS = 18
UNDETERMINED = "und"


@dataclass
class LanguageModel:
    """Languages, hashed feature weights (table by language) and transition weights."""

    languages: list[str]
    weights: np.ndarray
    transitions: np.ndarray


def word_features(block: Block, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashed features of the words start..end: (rows of a table, with the first entry of each word).

    Each word has itself, its first and last 1 to 4 bytes, and all its 3-byte n-grams.
    """
    n, size = len(start), end - start
    kinds = [(start, end)]
    for k in (1, 2, 3, 4):
        kinds.append((start, np.minimum(start + k, end)))
        kinds.append((np.maximum(end - k, start), end))
    grams = np.maximum(size - 2, 0)
    first = np.concatenate(([0], np.cumsum(len(kinds) + grams)))
    rows = np.empty(int(first[-1]), dtype=np.int32)
    shift = np.uint64(64 - TABLE_BITS)
    for i, (lo, hi) in enumerate(kinds):
        salted = block.hashes(lo, hi) * np.uint64(2 * i + 3)
        rows[first[:-1] + i] = (salted >> shift).astype(np.int32)
    before = np.concatenate(([0], np.cumsum(grams)))
    inside = np.arange(int(before[-1])) - np.repeat(before[:-1], grams)
    at = np.repeat(start, grams) + inside
    rows[np.repeat(first[:-1] + len(kinds), grams) + inside] = (block.hashes(at, at + 3) >> shift).astype(np.int32)
    return rows, first[:n]


def _sum_rows(weights: np.ndarray, rows: np.ndarray, first: np.ndarray) -> np.ndarray:
    return np.add.reduceat(weights[rows], first, axis=0) if len(first) else np.zeros((0, weights.shape[1]))


def forward_backward(scores: np.ndarray, valid: np.ndarray, transitions: np.ndarray, pairs: bool = False):
    """Probabilities of each language at each word of many chains at once.

    scores: chains x words x languages; valid marks real words, which fill each
    chain from its start. With `pairs`, also the expected number of transitions.
    """
    n, length, k = scores.shape
    emit = np.exp(scores - scores.max(axis=2, keepdims=True))
    move = np.exp(transitions)
    ahead = np.empty_like(emit)
    now = emit[:, 0] / emit[:, 0].sum(axis=1, keepdims=True)
    ahead[:, 0] = now
    for t in range(1, length):
        now = (now @ move) * emit[:, t]
        now /= now.sum(axis=1, keepdims=True)
        ahead[:, t] = now
    back = np.ones((n, k), dtype=emit.dtype)
    seen = np.empty_like(emit)
    seen[:, -1] = ahead[:, -1]
    expected = np.zeros((k, k))
    for t in range(length - 2, -1, -1):
        after = emit[:, t + 1] * back
        back = np.where(valid[:, t + 1, None], after @ move.T, 1.0)
        back /= back.sum(axis=1, keepdims=True)
        if pairs:
            weight = valid[:, t + 1] / np.einsum("ni,ij,nj->n", ahead[:, t], move, after)
            expected += move * ((ahead[:, t] * weight[:, None]).T @ after)
        seen[:, t] = ahead[:, t] * back
    seen /= seen.sum(axis=2, keepdims=True)
    return (seen, expected) if pairs else seen


def _lettered(block: Block) -> np.ndarray:
    """Words that are not just digits."""
    letters = np.concatenate(([0], np.cumsum((block.raw < 48) | (block.raw > 57))))
    return np.flatnonzero(letters[block.end] > letters[block.start])


def train(texts: list[str], langs: list[str], epochs: int = 40, rate: float = 0.15, decay: float = 1e-3, seed: int = 7) -> LanguageModel:
    """Fit the weights to texts of known language, all of whose words carry that language."""
    languages = sorted(set(langs))
    label_of = np.array([languages.index(x) for x in langs])
    rows, first, text, offset = [], [], [], 0
    for block in blocks(pa.array(texts, pa.string())):
        keep = _lettered(block)
        r, f = word_features(block, block.start[keep], block.end[keep])
        rows.append(r)
        first.append(f + offset)
        text.append(block.text[keep])
        offset += len(r)
    k = len(languages)
    weights = np.zeros((1 << TABLE_BITS, k), dtype=np.float32)
    transitions = np.zeros((k, k))
    if not offset:
        return LanguageModel(languages, weights, transitions)
    rows, first, text = np.concatenate(rows), np.concatenate(first), np.concatenate(text)
    chains, valid = _stitched(text, np.random.default_rng(seed))
    labels = label_of[text][chains]
    used, rows = np.unique(rows, return_inverse=True)
    count = np.diff(np.append(first, len(rows)))
    small = np.zeros((len(used), k))
    truth = np.eye(k)[labels] * valid[..., None]
    both = valid[:, 1:] & valid[:, :-1]
    moves = np.zeros((k, k))
    np.add.at(moves, (labels[:, :-1][both], labels[:, 1:][both]), 1)
    params, moments = [small, transitions], [[np.zeros_like(p), np.zeros_like(p)] for p in (small, transitions)]
    total = valid.sum()
    for step in range(1, epochs + 1):
        seen, expected = forward_backward(_sum_rows(small, rows, first)[chains], valid, transitions, pairs=True)
        miss = np.zeros((len(first), k))
        miss[chains[valid]] = (truth - seen)[valid]
        spread = np.repeat(miss, count, axis=0)
        up = np.stack([np.bincount(rows, weights=spread[:, j], minlength=len(used)) for j in range(k)], axis=1)
        for p, g, (m, v) in zip(params, (up / total - decay / total * small, (moves - expected) / total), moments, strict=True):
            m += 0.1 * (g - m)
            v += 0.01 * (g * g - v)
            p += rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
    weights[used] = small
    return LanguageModel(languages, weights, transitions)


def _stitched(text: np.ndarray, rng: np.random.Generator) -> tuple[np.ndarray, np.ndarray]:
    """Chains of word numbers made of spans from shuffled texts, every word used once."""
    cuts = np.flatnonzero(np.concatenate(([True], text[1:] != text[:-1])))
    spans = []
    for lo, hi in zip(cuts, np.append(cuts[1:], len(text)), strict=True):
        while lo < hi:
            step = int(rng.integers(4, CHAIN))
            spans.append(np.arange(lo, min(hi, lo + step)))
            lo += step
    order = np.concatenate([spans[i] for i in rng.permutation(len(spans))])
    padded = np.zeros(-(-len(order) // CHAIN) * CHAIN, dtype=np.int64)
    padded[: len(order)] = order
    valid = np.arange(len(padded)) < len(order)
    return padded.reshape(-1, CHAIN), valid.reshape(-1, CHAIN)


def label_words(model: LanguageModel, texts: pa.Array) -> Iterator[tuple[Block, np.ndarray, np.ndarray]]:
    """For each block of texts: the block, its lettered words and their language probabilities."""
    k = len(model.languages)
    for block in blocks(texts):
        keep = _lettered(block)
        if not len(keep):
            continue
        start, end, text = block.start[keep], block.end[keep], block.text[keep]
        _, one, back = np.unique(block.hashes(start, end), return_index=True, return_inverse=True)
        scores = _sum_rows(model.weights, *word_features(block, start[one], end[one]))[back]
        begins = np.flatnonzero(np.concatenate(([True], text[1:] != text[:-1])))
        place = np.arange(len(text)) - np.repeat(begins, np.diff(np.append(begins, len(text))))
        column = place % CHAIN
        chain = np.cumsum(column == 0) - 1
        grid = np.zeros((int(chain[-1]) + 1, CHAIN, k), dtype=np.float32)
        valid = np.zeros(grid.shape[:2], dtype=bool)
        grid[chain, column] = scores
        valid[chain, column] = True
        yield block, keep, forward_backward(grid, valid, model.transitions.astype(np.float32))[chain, column]


def identify(model: LanguageModel, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Language number (-1: no word with a letter) and mean probability of each text."""
    sums = np.zeros((len(texts), len(model.languages)))
    for block, keep, seen in label_words(model, texts):
        text = block.text[keep] - block.first_text
        n = len(block.bounds) - 1
        for j in range(sums.shape[1]):
            sums[block.first_text : block.first_text + n, j] += np.bincount(text, weights=seen[:, j], minlength=n)
    total = sums.sum(axis=1)
    best = np.where(total > 0, sums.argmax(axis=1), -1)
    return best, np.where(total > 0, sums.max(axis=1) / np.maximum(total, 1e-12), 0.0)


def learn_languages(labelled: DataFrame, key: str, text: str, lang: str, max_texts: int = 4000, span: int = 200) -> LanguageModel:
    """Train on a bounded sample of texts whose language is known.

    The sample takes about `max_texts` rows, spread evenly over the languages,
    and from each a stretch of `span` characters at a place its key decides;
    rows without text or language are left out. With no such row the model knows
    no language and leaves every text undetermined.
    """
    rows = labelled.select(F.col(key).alias("k"), F.col(text).alias("t"), F.col(lang).alias("l")).where("l is not null")
    sizes = {r["l"]: r["n"] for r in rows.groupBy("l").agg(F.count("*").alias("n")).orderBy(F.desc("n"), "l").limit(max_texts // 10).collect()}
    if not sizes:
        return LanguageModel([], np.zeros((1 << TABLE_BITS, 0), np.float32), np.zeros((0, 0)))
    share = F.create_map(*[F.lit(x) for l, n in sizes.items() for x in (l, min(1.0, max_texts / len(sizes) / n))])
    draw = F.xxhash64("k", F.lit("sample"))
    picked = rows.where((F.pmod(draw, F.lit(1 << 20)) < F.coalesce(share[F.col("l")], F.lit(0.0)) * (1 << 20)) & F.col("t").isNotNull())
    start = F.pmod(F.xxhash64("k", F.lit("place")), F.greatest(F.length("t") - span, F.lit(1)).cast("long")).cast("int") + 1
    got = picked.select(F.substring("t", start, F.lit(span)).alias("t"), "l").toArrow()
    return train(got["t"].to_pylist(), got["l"].to_pylist())


def has_letter(text: Column) -> Column:
    """Whether a text has any letter; false for null."""
    return F.coalesce(text, F.lit("")).rlike(r"\p{L}")


def language_of(text: Column, model: LanguageModel) -> Column:
    """A struct (lang, score): the language of each text and its mean probability over the words.

    Null texts and texts without a letter get `und` and 0.
    """
    names = np.array([*model.languages, UNDETERMINED], dtype=object)
    out = T.StructType([T.StructField("lang", T.StringType()), T.StructField("score", T.DoubleType())])

    @F.arrow_udf(out)
    def judge(texts: pa.Array) -> pa.Array:
        best, score = identify(model, texts)
        return pa.StructArray.from_arrays([pa.array(names[best], pa.string()), pa.array(score)], names=["lang", "score"])

    none = F.struct(F.lit(UNDETERMINED).alias("lang"), F.lit(0.0).alias("score"))
    return F.when(has_letter(text), judge(text)).otherwise(none) if model.languages else none
