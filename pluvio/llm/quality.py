"""Quality classifier: a regularised quadratic discriminant over document statistics.

Each text is reduced to a few statistics (length, word sizes, symbols, capitals,
repetition, ...), transformed so that they are roughly normal. Good and bad texts
each get a mean and a covariance, the covariance shrunk towards the pooled one and
towards a sphere so that it stays well conditioned on few rows. A text's score is
the difference of the two Gaussian log-densities; the Cholesky factors that give
the Mahalanobis distances are inverted once and reused for every text.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pluvio.llm.words import blocks

STATISTICS = ("n_words", "word_size", "word_spread", "symbols", "capitals", "short", "repeated", "distinct", "symbol_runs", "digits", "lines")
# Typical shares in running text; a share counts as if this much were seen in PRIOR_WEIGHT more units.
TYPICAL = {"symbols": 0.03, "capitals": 0.03, "short": 0.35, "repeated": 0.005, "distinct": 0.8, "symbol_runs": 0.002, "digits": 0.005}
PRIOR_WEIGHT = 8.0


def text_statistics(texts: pa.Array) -> np.ndarray:
    """One row of `STATISTICS` for each text, all finite; null counts as empty.

    Distinct words are counted per block of about a megabyte, so one very long
    text needs no more memory than many short ones.
    """
    sums = np.zeros((len(texts), 12))
    for block in blocks(texts):
        n = len(block.bounds) - 1
        raw, size = block.raw, block.end - block.start
        text = block.text - block.first_text
        space = (raw == 32) | ((raw >= 9) & (raw <= 13))
        digit = (raw >= 48) & (raw <= 57)
        symbol = ~(space | digit | (raw >= 128) | ((raw | 32) >= 97) & ((raw | 32) <= 122))
        h = block.hashes(block.start, block.end)
        order = np.lexsort((h, text))
        new = np.ones(len(h), dtype=bool)
        new[1:] = (h[order][1:] != h[order][:-1]) | (text[order][1:] != text[order][:-1])
        again = np.zeros(len(h), dtype=bool)
        again[1:] = (h[1:] == h[:-1]) & (text[1:] == text[:-1])
        run = symbol.copy()
        run[1:] &= symbol[:-1]
        run[:1] = False

        def per_byte(mask: np.ndarray, bounds: np.ndarray = block.bounds) -> np.ndarray:
            before = np.concatenate(([0], np.cumsum(mask)))
            return before[bounds[1:]] - before[bounds[:-1]]

        def per_word(values: np.ndarray | None, of: np.ndarray = text, n: int = n) -> np.ndarray:
            return np.bincount(of, weights=values, minlength=n)

        sums[block.first_text : block.first_text + n] += np.stack(
            [
                np.diff(block.bounds), per_byte(symbol), per_byte((raw >= 65) & (raw <= 90)), per_byte(run), per_byte(digit), per_byte(raw == 10),
                per_word(None), per_word(size), per_word(size * size), per_word(size <= 3), per_word(again), per_word(new, text[order]),
            ],
            axis=1,
        )
    size, symbols, capitals, runs, digits, lines, words, letters, squares, short, repeated, distinct = sums.T

    def share(name: str, part: np.ndarray, whole: np.ndarray) -> np.ndarray:
        part, rest = part + PRIOR_WEIGHT * TYPICAL[name], whole - part + PRIOR_WEIGHT * (1 - TYPICAL[name])
        return np.log(part / rest)

    mean = (letters + 5 * PRIOR_WEIGHT) / (words + PRIOR_WEIGHT)
    spread = np.maximum((squares + 36 * PRIOR_WEIGHT) / (words + PRIOR_WEIGHT) - mean**2, 0)
    return np.stack(
        [
            np.log1p(words), np.log(mean), np.log1p(spread), share("symbols", symbols, size), share("capitals", capitals, size), share("short", short, words),
            share("repeated", repeated, words), share("distinct", distinct, words), share("symbol_runs", runs, size), share("digits", digits, size), np.log1p(lines),
        ],
        axis=1,
    )


def statistics_of(text: Column) -> Column:
    """The transformed statistics of each text as an array of doubles."""

    @F.arrow_udf(T.ArrayType(T.DoubleType()))
    def measure(texts: pa.Array) -> pa.Array:
        out = text_statistics(texts)
        return pa.ListArray.from_arrays(pa.array(np.arange(len(out) + 1) * out.shape[1], pa.int32()), pa.array(out.ravel()))

    return measure(text)


@dataclass
class QualityModel:
    """Per class (0 and 1): mean, inverse Cholesky factor of the covariance, and log prior minus half its log determinant."""

    means: list[np.ndarray]
    factors: list[np.ndarray]
    offsets: list[float]


def learn_quality(labelled: DataFrame, statistics: str, label: str, shrink: float = 0.6, sphere: float = 0.02) -> QualityModel | float:
    """Fit on every labelled row, from sums that Spark adds up; rows with a null label are left out.

    `shrink` moves each covariance towards the pooled one, `sphere` towards a
    multiple of the identity. With rows of one label only the result is a
    constant score: 1 or 0 (0.5 without any row).
    """
    k = len(STATISTICS)
    pairs = [(i, j) for i in range(k) for j in range(i, k)]
    x = F.col("x")
    sums = [F.sum(x[i]) for i in range(k)] + [F.sum(x[i] * x[j]) for i, j in pairs]
    rows = labelled.select(F.col(statistics).alias("x"), F.col(label).cast("int").alias("y")).where("y in (0, 1) and x is not null")
    got = {r[0]: np.array(r[1:], dtype=float) for r in rows.groupBy("y").agg(F.count("*"), *sums).collect()}
    if len(got) < 2:
        return float(next(iter(got), 0.5))
    counts = np.array([got[c][0] for c in (0, 1)])
    means = [got[c][1 : k + 1] / got[c][0] for c in (0, 1)]
    covariances = []
    for c in (0, 1):
        square = np.zeros((k, k))
        for (i, j), v in zip(pairs, got[c][k + 1 :], strict=True):
            square[i, j] = square[j, i] = v
        covariances.append(square / counts[c] - np.outer(means[c], means[c]))
    pooled = (counts[0] * covariances[0] + counts[1] * covariances[1]) / counts.sum()
    scale = np.diag(np.maximum(np.diag(pooled), 1e-6))
    factors, offsets = [], []
    for c in (0, 1):
        regular = (1 - sphere) * ((1 - shrink) * covariances[c] + shrink * pooled) + sphere * scale
        lower = np.linalg.cholesky(regular)
        factors.append(np.linalg.inv(lower))
        offsets.append(float(np.log(counts[c] / counts.sum()) - np.log(np.diag(lower)).sum()))
    return QualityModel(means, factors, offsets)


def quality(statistics: Column, model: QualityModel | float) -> Column:
    """Probability from 0 to 1 that a text is good, from its statistics."""
    if isinstance(model, float):
        return F.lit(model)

    @F.arrow_udf(T.DoubleType())
    def score(rows: pa.Array) -> pa.Array:
        x = rows.flatten().to_numpy().reshape(len(rows), len(STATISTICS))
        log_density = [o - 0.5 * (((x - m) @ f.T) ** 2).sum(axis=1) for m, f, o in zip(model.means, model.factors, model.offsets, strict=True)]
        return pa.array(1 / (1 + np.exp(np.clip(log_density[0] - log_density[1], -500, 500))))

    return score(statistics)
