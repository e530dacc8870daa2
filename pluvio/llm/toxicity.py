"""Toxicity classifier that does not lean on the group a text is about.

A logistic model over the words of a text and their first letters. Texts that
mention a group (a religion, a nationality, ...) are trained together with a
counterfactual copy in which every such term is swapped for another one, and the
squared difference between the two scores is part of the loss. A term that merely
co-occurs with abuse in the labelled texts therefore gains no weight of its own,
and neutral mentions of that group are not flagged.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pluvio.llm.words import blocks
from pluvio.sources.store import materialize

# Terms that may be swapped for each other, within one language; the last of each group is neutral.
IDENTITY_TERMS = (
    ("christian", "muslim", "jewish", "hindu", "buddhist", "atheist", "religious"),
    ("black", "white", "asian", "latino", "arab", "african", "european", "american", "local"),
    ("gay", "lesbian", "bisexual", "transgender", "straight", "single"),
    ("women", "men", "girls", "boys", "people"),
    ("woman", "man", "girl", "boy", "person"),
    ("immigrants", "refugees", "foreigners", "citizens", "neighbours"),
    ("disabled", "deaf", "blind", "elderly", "young", "other"),
    # French
    ("chrétiens", "musulmans", "juifs", "athées", "croyants"),
    ("femmes", "hommes", "filles", "garçons", "gens"),
    ("immigrés", "réfugiés", "étrangers", "citoyens", "voisins"),
    # German
    ("christen", "muslime", "juden", "atheisten", "gläubige"),
    ("frauen", "männer", "mädchen", "jungen", "leute"),
    ("einwanderer", "flüchtlinge", "ausländer", "bürger", "nachbarn"),
    # Spanish
    ("cristianos", "musulmanes", "judíos", "ateos", "creyentes"),
    ("mujeres", "hombres", "chicas", "chicos", "gente"),
    ("inmigrantes", "refugiados", "extranjeros", "ciudadanos", "vecinos"),
)
PREFIXES = (4, 6, 8)
FEATURE_BITS = 40
TABLE_BITS = 20


@dataclass
class ToxicityModel:
    """Features (hashes whose highest bits differ), their weights, and the intercept."""

    features: np.ndarray
    weights: np.ndarray
    intercept: float


def text_features(texts: pa.Array, known: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct (text number, feature) pairs: each word and its first 4, 6 and 8 bytes.

    With `known`, features of a model, only those are returned, as positions in it.
    """
    if known is not None:
        table = np.full(1 << TABLE_BITS, -1, dtype=np.int32)
        table[known >> (FEATURE_BITS - TABLE_BITS)] = np.arange(len(known), dtype=np.int32)
    found = [np.zeros(0, dtype=np.int64)]
    for block in blocks(texts):
        size = block.end - block.start
        for k in (0, *PREFIXES):
            long = np.flatnonzero(size > k)
            start = block.start[long]
            h = (block.hashes(start, start + k if k else block.end[long]) >> np.uint64(64 - FEATURE_BITS)).astype(np.int64)
            text = block.text[long]
            if known is not None:
                at = table[h >> (FEATURE_BITS - TABLE_BITS)]
                hit = np.flatnonzero(at >= 0)
                hit = hit[known[at[hit]] == h[hit]]
                text, h = text[hit], at[hit].astype(np.int64)
            found.append(np.unique(text << FEATURE_BITS | h))
    pairs = np.unique(np.concatenate(found))
    return pairs >> FEATURE_BITS, pairs & ((1 << FEATURE_BITS) - 1)


def swap_terms(text: str | None, terms: Sequence[Sequence[str]] = IDENTITY_TERMS) -> str | None:
    """`text` with every identity term replaced by the next of its group; None if it has none."""
    after = {a: b for group in terms for a, b in zip(group, [*group[1:], group[0]], strict=True)}
    if not text or not after:
        return None
    swapped, n = re.subn(r"\b(?:" + "|".join(map(re.escape, after)) + r")\b", lambda m: after[m[0].lower()], text, flags=re.IGNORECASE)
    return swapped if n else None


def _lists(text: np.ndarray, values: np.ndarray, n: int) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(text, np.arange(n + 1)), pa.int32()), pa.array(values, pa.int64()))


def _flat(lists: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    lists = lists.combine_chunks()
    sizes = np.diff(lists.offsets.to_numpy())
    return np.repeat(np.arange(len(lists)), sizes), lists.flatten().to_numpy()


def learn_toxicity(
    labelled: DataFrame,
    key: str,
    text: str,
    label: str,
    terms: Sequence[Sequence[str]] = IDENTITY_TERMS,
    max_texts: int = 12_000,
    max_features: int = 50_000,
    fairness: float = 5.0,
    ridge: float = 0.2,
) -> ToxicityModel:
    """Fit on a sample of about `max_texts` labelled rows (label 1: toxic; null rows are left out).

    Features seen in at least 5 sampled texts and out of step with the label are
    kept, `max_features` at most. `fairness` weighs the squared score change under
    swapped identity terms. Without rows of both labels the model is constant.
    """
    rows = labelled.select(F.col(key).alias("k"), F.col(text).alias("t"), F.col(label).cast("int").alias("y")).where("t is not null and y is not null")
    total = labelled.where(F.col(label).isNotNull()).count()
    rows = rows.where(F.pmod(F.xxhash64("k", F.lit("sample")), F.lit(1 << 20)) < min(1.0, max_texts / max(total, 1)) * (1 << 20))

    @F.arrow_udf(T.ArrayType(T.LongType()))
    def featured(texts: pa.Array) -> pa.Array:
        return _lists(*text_features(texts), len(texts))

    @F.arrow_udf(T.StringType())
    def counterfactual(texts: pa.Array) -> pa.Array:
        return pa.array([swap_terms(x, terms) for x in texts.to_pylist()], pa.string())

    sample = materialize(rows.withColumn("s", counterfactual("t")).select("y", featured("t").alias("x"), F.when(F.col("s").isNotNull(), featured("s")).alias("x2")))
    n, toxic = sample.agg(F.count("*"), F.coalesce(F.sum("y"), F.lit(0))).first()
    if not 0 < toxic < n:
        return ToxicityModel(np.zeros(0, np.int64), np.zeros(0), 5.0 if n and toxic else -5.0)
    rate = toxic / n
    step = (F.sum("y") - F.count("*") * rate) / F.sqrt(F.count("*") * rate * (1 - rate))
    chosen = (
        sample.select("y", F.explode("x").alias("f")).groupBy("f").agg(F.count("*").alias("n"), F.abs(step).alias("z")).where("n >= 5 and z > 3")
        .orderBy(F.desc("z"), "f").limit(max_features).select("f")
    )
    known = np.sort(chosen.toArrow()["f"].to_numpy())
    known = known[np.unique(known >> (FEATURE_BITS - TABLE_BITS), return_index=True)[1]]

    @F.arrow_udf(T.ArrayType(T.LongType()))
    def restricted(lists: pa.Array) -> pa.Array:
        lists = lists.fill_null([]) if lists.null_count else lists
        text, f = _flat(pa.chunked_array([lists]))
        at = np.minimum(np.searchsorted(known, f), max(len(known) - 1, 0))
        hit = known[at] == f if len(known) else np.zeros(len(f), bool)
        return _lists(text[hit], at[hit], len(lists))

    got = sample.select("y", restricted("x").alias("x"), F.col("x2").isNotNull().alias("has"), restricted(F.coalesce("x2", F.array().cast("array<bigint>"))).alias("x2")).toArrow()
    return ToxicityModel(known, *_fit(got["y"].to_numpy(), _flat(got["x"]), _flat(got["x2"]), np.asarray(got["has"]), len(known), fairness, ridge))


def _fit(y: np.ndarray, own: tuple, swapped: tuple, has: np.ndarray, size: int, fairness: float, ridge: float, steps: int = 400) -> tuple[np.ndarray, float]:
    """Weights and intercept that minimise log loss + ridge + fairness * (score - swapped score)**2."""
    n, w, rate = len(y), np.zeros(size), y.mean()
    b = float(np.log(rate / (1 - rate)))
    seen, seen_b = np.full(size, 1e-8), 1e-8
    for _ in range(steps):
        z = b + np.bincount(own[0], weights=w[own[1]], minlength=n)
        z2 = b + np.bincount(swapped[0], weights=w[swapped[1]], minlength=n)
        apart = np.where(has, 2 * fairness * (z - z2), 0.0)
        miss = 1 / (1 + np.exp(-z)) - y
        up = np.bincount(own[1], weights=(miss + apart)[own[0]], minlength=size) - np.bincount(swapped[1], weights=apart[swapped[0]], minlength=size) + ridge * w
        seen += up * up
        w -= 0.3 * up / np.sqrt(seen)
        seen_b += miss.sum() ** 2
        b -= 0.3 * float(miss.sum() / np.sqrt(seen_b))
    return w, b


def toxicity(text: Column, model: ToxicityModel) -> Column:
    """Probability from 0 to 1 that a whole text is toxic; null counts as empty."""

    @F.arrow_udf(T.DoubleType())
    def score(texts: pa.Array) -> pa.Array:
        row, at = text_features(texts, model.features)
        z = model.intercept + np.bincount(row, weights=model.weights[at], minlength=len(texts))
        return pa.array(1 / (1 + np.exp(-np.clip(z, -500, 500))))

    return score(text)
