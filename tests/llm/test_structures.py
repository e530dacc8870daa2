"""Repeated passages, shared conversation openings and vector links against plain-Python versions. All rows are made up for the tests."""

import hashlib
import math
import random
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from pluvio.llm import embedding_links as links_module
from pluvio.llm.embedding_links import embedding_links
from pluvio.llm.near_duplicates import connected
from pluvio.llm.periodic_runs import periodic_runs
from pluvio.llm.prefix_trie import prefix_trie
from pluvio.llm.words import blocks


def plain_runs(words):
    """Every maximal run by checking all periods, and the words that no run repeats."""
    runs, n = set(), len(words)
    for q in range(1, n // 4 + 1):
        i = 0
        while i + q < n:
            j = i
            while j + q < n and words[j] == words[j + q]:
                j += 1
            size = j - i + q
            part = words[i : i + size]
            if size >= max(6, 4 * q) and not any(part[r:] == part[:-r] for r in range(1, q)):
                runs.add((i, size, q))
            i = max(j, i) + 1
    repeated = {k for start, size, q in runs for k in range(start + q, start + size)}
    return sorted(runs), " ".join(w for k, w in enumerate(words) if k not in repeated)


def test_periodic_runs_match_a_search_over_all_periods(spark):
    rng = random.Random(5)
    texts = [None, "", " \n\t", "a", "a a a a a a", "no no no no no", "x\x0by\x0cz x\ry\tz x y z x y z", "naïve " * 9]
    for _ in range(300):
        words = [rng.choice("abéd"[: rng.randint(1, 4)]) for _ in range(rng.randint(0, 40))]
        passage = [rng.choice("abcde") for _ in range(rng.randint(1, 12))]
        texts.append(rng.choice(["", " "]) + rng.choice([" ", "\t ", "\n"]).join(words + (passage * 8)[: rng.randint(0, 8 * len(passage))] + words[::-1]))
    texts.append(" ".join(f"w{i % 30_011}" for i in range(150_000)))  # one long period, in a text of several blocks
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for r in df.select("text", periodic_runs(F.col("text")).alias("r")).collect():
        words = [w.decode() for w in (r.text or "").encode().split()]
        if len(words) == 150_000:
            assert [tuple(x) for x in r.r.runs] == [(0, 150_000, 30_011)]
            assert r.r.collapsed == " ".join(words[:30_011])
        else:
            runs, collapsed = plain_runs(words)
            assert ([tuple(x) for x in r.r.runs], r.r.collapsed) == (runs, collapsed)


def test_runs_of_an_empty_table(spark):
    assert spark.createDataFrame([], "text string").select(periodic_runs(F.col("text"))).count() == 0


def test_a_stretch_without_gaps_stays_in_one_block():
    long = "雨" * 5000
    found = [b.raw.tobytes().decode()[0] for b in blocks(pa.array([f"a {long} b {long}"]), 4000)]
    assert found == ["a", "雨", "b", "雨"]
    assert sum(len(b.start) for b in blocks(pa.array([f"a {long} b {long}"]), 4000)) == 4


def plain_trie(convs):
    """Nodes of the trie over {id: list of (role, text)}, each opening being its own key."""
    members, ends, children = defaultdict(list), defaultdict(list), defaultdict(set)
    for c, turns in convs.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(c)
            if d:
                children[tuple(turns[: d - 1])].add(tuple(turns[:d]))
        ends[tuple(turns)].append(c)
    leaves, saved = defaultdict(int), defaultdict(int)
    for node in sorted(members, key=len, reverse=True):
        leaves[node] += not children[node]
        saved[node] += (len(members[node]) - 1) * len(node[-1][1].encode()) if node else 0
        if node:
            leaves[node[:-1]] += leaves[node]
            saved[node[:-1]] += saved[node]

    def ids(node):
        return hashlib.sha256(",".join(map(str, sorted(ends[node]))).encode()).hexdigest()

    return sorted(
        (min(m), len(k), min(members[k[:-1]]) if k else -1, len(m), len(children[k]), leaves[k], saved[k], ids(k)) for k, m in members.items()
    )


def test_trie_matches_a_plain_one(spark):
    rng = random.Random(2)
    convs = {c: [(rng.choice(["user", "assistant"]), rng.choice(["hi", "", "weiß"])) for _ in range(rng.randint(1, 6))] for c in range(8000, 8400)}
    convs[3] = [("user", f"turn {i}") for i in range(90)]  # a long chain, off which another one branches
    convs[4] = convs[3][:70] + [("assistant", "other")] * 15
    convs[5] = convs[3]
    rows = [(c, None if i == 0 else i, r or None, t or None, "x") for c, turns in convs.items() for i, (r, t) in enumerate(turns)]
    rng.shuffle(rows)
    turns = spark.createDataFrame([*rows, (None, 1, "user", "no conversation", "x")], "conv_id long, turn long, role string, text string, depth string")
    convs |= {1: [], 12_000: []}  # known, but without turns
    more = spark.createDataFrame([(1,), (12_000,), (3,), (None,)], "conv_id long")
    got = sorted(tuple(-1 if x is None else x for x in r) for r in prefix_trie(turns, more).collect())
    assert got == plain_trie(convs)


def test_trie_without_conversations(spark):
    empty = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert prefix_trie(empty).count() == 0


def plain_links(rows, threshold=0.95):
    def cosine(a, b):
        if not a or not b or len(a) != len(b) or any(x is None or not math.isfinite(x) for x in a + b) or not any(a) or not any(b):
            return -1.0
        return sum(x * y for x, y in zip(a, b, strict=True)) / math.sqrt(sum(x * x for x in a)) / math.sqrt(sum(x * x for x in b))

    near = [[j for j, (_, w) in enumerate(rows) if j != i and cosine(v, w) >= threshold] for i, (_, v) in enumerate(rows)]
    lowest = [k for k, _ in rows]
    for _ in rows:
        lowest = [min([lowest[i], *(lowest[j] for j in near[i])]) for i in range(len(rows))]
    return sorted((k, len(near[i]), lowest[i], k == lowest[i]) for i, (k, _) in enumerate(rows))


@pytest.mark.parametrize("leaf", [400, 20])
def test_vector_links_match_all_pairs(spark, monkeypatch, leaf):
    monkeypatch.setattr(links_module, "LEAF", leaf)
    monkeypatch.setattr(links_module, "BLOCK", 2 * leaf)
    rng = np.random.default_rng(4)
    centres = rng.standard_normal((6, 16))
    vectors = [rng.standard_normal(16) for _ in range(60)]
    for centre, n, noise in zip(centres, (60, 30, 12, 5, 2, 2), (0.03, 0.15, 0.1, 0.05, 0.01, 0.0), strict=True):
        vectors += [centre + noise * rng.standard_normal(16) for _ in range(n)]
    rows = [(1000 - i, v.tolist()) for i, v in enumerate(vectors)]
    one = rows[100][1]
    rows += [(2, one), (3, [2 * x for x in one]), (3, one), (4, [-x for x in one]), (5, None), (6, []), (7, [0.0] * 16), (8, [math.nan] * 16), (9, [1.0, None]), (10, [1.0, 2.0]), (11, [2.0, 4.0]), (12, [math.inf, 1.0])]
    df = spark.createDataFrame([(k, v, 1) for k, v in rows], "vec_id long, embedding array<double>, id int")
    got = sorted(tuple(r) for r in embedding_links(df, recall=0.999999).collect())
    assert got == plain_links(rows)


def test_vector_links_of_an_empty_table(spark):
    assert embedding_links(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0


def test_components_of_hubs_chains_and_repeated_pairs(spark):
    ids = np.random.default_rng(5).permutation(300).tolist()
    chain = list(zip(ids, ids[1:], strict=False))
    hubs = [(5_000, 1_000 + i) for i in range(500)] + [(1_700 + i, 1_600) for i in range(500)] + [(2_000, 1_001)]
    pairs = chain + chain[:50] + hubs + [(9_000, 9_000), (9_001, 9_002), (9_002, 9_001)]
    found = {r.id: r.root for r in connected(spark.createDataFrame(pairs, "x long, y long")).collect()}
    expected = {x: 0 for x in ids} | {x: 1_000 for pair in hubs for x in pair} | {9_001: 9_001, 9_002: 9_001}
    assert found == expected
    assert connected(spark.createDataFrame([], "x long, y long")).count() == 0
