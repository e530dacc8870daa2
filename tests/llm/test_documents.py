"""Document operators against plain-Python versions, on small tables with odd rows. All texts are made up for the tests."""

import os
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from pluvio.llm import jobs
from pluvio.llm import near_duplicates as near_duplicate_module
from pluvio.llm.decontaminate import contamination
from pluvio.llm.fingerprints import fingerprint, likeness, with_paragraphs, without_paragraphs
from pluvio.llm.near_duplicates import near_duplicates
from pluvio.llm.packing import Limits, Packer, pack_documents
from pluvio.llm.sharding import number_in_shards, rendezvous_shard
from pluvio.llm.tokens import WordTokenizer
from pluvio.llm.words import blocks

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, _order long, path string"


def texts(seed=3, n=40, size=60):
    rng = random.Random(seed)
    vocabulary = ["".join(rng.choice("abcdeé") for _ in range(rng.randint(1, 6))) for _ in range(400)]
    return [" ".join(rng.choice(vocabulary) for _ in range(rng.randint(1, size))) for _ in range(n)]


def table(spark, rows):
    return spark.createDataFrame([(i, t, "en", None, None, 1, "x") for i, t in rows], SCHEMA)


ODD = [(1, None), (2, ""), (None, "no id here at all"), (3, "a"), (3, "a"), (3, "another text"), (4, "word " * 30_000), (5, "\x00\n\t !?")]


def test_words_and_hashes_do_not_depend_on_blocks():
    rows = [*texts(), None, "", "É É é", "x" * 3000]

    def all_words(limit):
        return [(int(t), int(h)) for b in blocks(pa.array(rows), limit) for t, h in zip(b.text, b.hashes(b.start, b.end), strict=True)]

    whole = all_words(1 << 20)
    assert all_words(4000) == whole
    assert [t for t, _ in whole] == [i for i, x in enumerate(rows) for _ in re.findall(r"\w+", x or "")]
    assert len({h for t, h in whole if t == 42}) == 1


def test_shards_move_only_onto_a_new_shard(spark):
    df = spark.range(4000).select("id", rendezvous_shard(F.col("id"), [1, 1, 2]).alias("a"), rendezvous_shard(F.col("id"), [1, 1, 2, 1]).alias("b"))
    rows = df.collect()
    assert {r.b for r in rows if r.a != r.b} == {3}
    share = [sum(r.a == s for r in rows) / len(rows) for s in range(3)]
    assert share == pytest.approx([0.25, 0.25, 0.5], abs=0.04)
    with pytest.raises(ValueError):
        rendezvous_shard(F.col("id"), [0, 0])


def test_slots_are_gapless_with_repeated_and_null_rows(spark):
    rows = [(i % 3, None if i % 5 == 0 else i % 7) for i in range(500)] + [(0, 1)] * 1000
    got = number_in_shards(spark.createDataFrame(rows, "shard int, slot_of long")).collect()
    for s in range(3):
        assert sorted(r.slot for r in got if r.shard == s) == list(range(sum(x[0] == s for x in rows)))
    assert number_in_shards(spark.createDataFrame([], "shard int, k long")).count() == 0


def test_fingerprints_add_up(spark):
    a, b = "one line here.\nand a second one", "third!\nfourth one. fifth one"
    rows = [(a, b, a + "\n" + b, b + "\n" + a)]
    f = [fingerprint(F.col(c)) for c in "abcd"]
    df = spark.createDataFrame(rows, "a string, b string, c string, d string")
    r = df.select(
        (f[2] == f[3]).alias("order"), (with_paragraphs(f[0], f[1]) == f[2]).alias("add"), (without_paragraphs(f[2], f[1]) == f[0]).alias("drop"),
        (f[0] == f[1]).alias("other"), likeness(f[2], f[3]).alias("same"), (fingerprint(F.lit(None).cast("string")) == fingerprint(F.lit(""))).alias("none"),
    ).first()
    assert tuple(r) == (True, True, True, False, 1.0, True)


def test_fingerprints_ignore_the_order_of_any_lines(spark):
    rng = random.Random(9)
    lines = ["", " ", "x. ", "y", " led by space", "two. sentences!  ", "tab\t", "漢字" * 30, "the same", "the same", "one two three four five six seven eight"]
    rows = []
    for _ in range(60):
        some = [rng.choice(lines) for _ in range(rng.randint(1, 8))]
        cut = rng.randint(1, len(some))
        mixed = rng.sample(some, len(some))
        rows.append(["\n".join(x) if x else None for x in (some, mixed, some[:cut], some[cut:])])
    df = spark.createDataFrame(rows, "whole string, mixed string, a string, b string")
    whole, mixed, a, b = (F.col(f"f.{c}") for c in ("whole", "mixed", "a", "b"))
    df = df.select("b", F.struct(*[fingerprint(F.col(c)).alias(c) for c in df.columns]).alias("f"))
    checks = df.select((whole == mixed).alias("order"), (F.col("b").isNull() | ((with_paragraphs(a, b) == whole) & (without_paragraphs(whole, b) == a))).alias("parts"))
    assert checks.distinct().collect() == [(True, True)]


def test_half_of_a_single_sentence_counts_as_like(spark):
    rng = random.Random(4)
    words = ["".join(rng.choice("abcdefgh") for _ in range(5)) for _ in range(400)]
    rows = [(" ".join(words), " ".join(words[:200] + words[::-1][:200])), ("no space" + "漢字かな" * 300, "no space" + "漢字かな" * 300 + "!")]
    got = [r[0] for r in spark.createDataFrame(rows, "a string, b string").select(likeness(fingerprint(F.col("a")), fingerprint(F.col("b")))).collect()]
    assert 0.2 < got[0] < 0.8 < got[1]


def test_long_stretches_get_the_tokenizers_own_ids():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    text = "start " + "漢字かな" * 100_000 + " end"
    (ids,) = WordTokenizer(path).encode(pa.array([text]))
    assert ids.tolist() == Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids


def test_contamination_matches_brute_force(spark):
    docs = list(enumerate(texts(5, 30, 80)))
    words = [t.split() for _, t in docs]
    items = [(1, " ".join(words[0][:20])), (2, " ".join(words[1][-13:]).upper()), (3, words[2][0]), (4, None), (5, ""), (6, "not in any text"), (7, " ".join(words[0][:20]))]
    docs += [(90, "start, " + " - ".join(words[0][2:17]) + "!"), *ODD]
    got = contamination(table(spark, docs), spark.createDataFrame(items, "item_id long, text string")).collect()
    upper = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")

    def split(t):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (t or "").translate(upper))

    want = []
    for i, t in docs:
        w, hit, found = split(t), set(), set()
        for item, passage in items:
            p = split(passage)
            for at in range(max(1, len(p) - 12)) if p else ():
                window = p[at : at + 13]
                for s in range(len(w) - len(window) + 1) if len(w) < 1000 else ():
                    if w[s : s + len(window)] == window:
                        hit |= set(range(s, s + len(window)))
                        found.add(str(item))
        want.append((i, len(w), len(hit), sorted(found)))
    assert sorted(((r.doc_id, r.n_words, r.n_hit, r["items"]) for r in got), key=str) == sorted(want, key=str)
    none = contamination(table(spark, docs), spark.createDataFrame([], "item_id long, text string"))
    assert none.count() == len(docs) and none.where("n_hit > 0").count() == 0


@pytest.mark.parametrize("small_bucket", [near_duplicate_module.SMALL_BUCKET, 4])
def test_near_duplicates_match_brute_force(spark, monkeypatch, small_bucket):
    monkeypatch.setattr(near_duplicate_module, "SMALL_BUCKET", small_bucket)
    monkeypatch.setattr(near_duplicate_module, "BLOCK_TEXTS", 8)
    rng, base = random.Random(8), texts(8, 25, 120)
    rows = list(enumerate(base))
    for i in range(60):  # near copies of one text, more than a small bucket holds, and of others
        w = (base[0] + " " + base[1] + " " + base[2]).split() if i < 50 else base[i - 45].split()
        w[rng.randrange(len(w))] = f"new{i}"
        rows.append((100 + i, " ".join(w)))
    rows += [(200, base[4].upper()), (201, None), (202, ""), (203, "...")]
    got = {r.doc_id: r for r in near_duplicates(table(spark, rows)).collect()}

    def shingles(t):
        w = re.findall(r"\w+", (t or "").lower())
        return {tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set()

    sets, root, links = {i: shingles(t) for i, t in rows}, {i: i for i, _ in rows}, dict.fromkeys((i for i, _ in rows), 0)
    for i in sorted(sets):
        for j in sorted(sets):
            both = len(sets[i] & sets[j])
            if i < j and (sets[i] == sets[j] or both >= 0.8 * (len(sets[i]) + len(sets[j]) - both) > 0):
                links[i] += 1
                links[j] += 1
                a, b = sorted((root[i], root[j]))
                root = {k: a if r == b else r for k, r in root.items()}
    assert {i: r.class_id for i, r in got.items()} == root
    assert all(r.n_links <= links[i] for i, r in got.items()) and sum(r.n_links for r in got.values()) >= 0.98 * sum(links.values()) > 2000
    assert got[201].n_links == 2 and near_duplicates(table(spark, [])).count() == 0


def test_near_duplicates_with_odd_rows(spark):
    got = near_duplicates(table(spark, ODD)).collect()
    assert len(got) == len(ODD) and sorted(r.n_links for r in got if r.doc_id == 3) == [0, 1, 1]


def test_packer_keeps_every_limit():
    rng, limits, out = random.Random(2), Limits(100, 4, 60, crumb=1), []
    packer = Packer(limits, lambda piece, sequence, offset: out.append((sequence, offset, *piece)))
    size = {i: rng.randint(1, 250) for i in range(300)}
    loss_from = {i: rng.randint(0, n) for i, n in size.items()}
    for i, n in size.items():
        packer.add(i, n, loss_from[i])
    packer.fill()
    for sequence in {o[0] for o in out}:
        pieces = sorted(o for o in out if o[0] == sequence)
        assert len(pieces) <= 4 and sum(p[4] for p in pieces) <= 100
        assert [p[1] for p in pieces] == [sum(q[4] for q in pieces[:k]) for k in range(len(pieces))]
        assert sum(max(0, p[3] + p[4] - max(p[3], loss_from[p[2]])) for p in pieces) <= 60
    for i, n in size.items():
        assert sorted(t for o in out if o[2] == i for t in range(o[3], o[3] + o[4])) == list(range(n))


def test_packed_tokens_round_trip(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    rows = [*enumerate(texts(4, 30, 200), 10), *ODD, (7, "don't <|endoftext|>x <|STARTOFTEXT|> a—b,c 12 Σ")]
    plain = Tokenizer.from_file(path)
    got = pack_documents(table(spark, rows), "doc_id", "text", path, 2, Limits(512)).orderBy("start").collect()
    want = sorted(plain.encode(t or "", add_special_tokens=False).ids + [2] for _, t in rows if _ != 3)
    for i, t in rows:
        if i != 3:
            assert sum((list(r.ids) for r in got if r.doc_id == i), []) == plain.encode(t or "", add_special_tokens=False).ids + [2]
    assert want and sum(r.length for r in got) == sum(len(plain.encode(t or "", add_special_tokens=False).ids) + 1 for _, t in rows)
    assert [x.tolist() for x in WordTokenizer(path, remember=1).encode(pa.array(["b a", None, "a b"]))][1] == []


def test_pipeline_stages_chain_on_odd_tables(spark, data_root):
    pieces = corpus_pipeline.run(spark, os.path.join(data_root, "odd")).collect()
    docs = {r.doc_id for r in jobs.read_texts(spark, os.path.join(data_root, "odd"), "documents").collect()}
    assert pieces and {r.doc_id for r in pieces} <= docs
    assert zlib.crc32(np.array(pieces[0].ids, "<u4").tobytes()) == spark.createDataFrame([(pieces[0].ids,)], "i array<int>").select(jobs.ids_crc32(F.col("i"))).first()[0]


def test_toxicity_stage_drops_toxic_documents_only(spark, data_root):
    d = os.path.join(data_root, "sf0.1")  # smaller tables have too few toxic documents to learn from
    docs = jobs.read_texts(spark, d, "documents")
    kept = {r.doc_id for r in corpus_pipeline.drop_toxic(spark, docs, d).select("doc_id").collect()}
    toxic = {r.doc_id: r.toxic for r in jobs.read_texts(spark, d, "labels").join(docs, "doc_id", "left_semi").collect()}
    assert sum(i in kept for i, t in toxic.items() if t) < 0.1 * sum(toxic.values())
    assert sum(i in kept for i, t in toxic.items() if not t) > 0.98 * (len(toxic) - sum(toxic.values()))
    odd = table(spark, [(1, None), (2, ""), (3, "a"), (3, "a")])
    assert corpus_pipeline.drop_toxic(spark, odd, d).count() == 4


def test_near_duplicate_stage_keeps_the_first_of_each_class(spark):
    long = texts(8, 3, 1)[0] + " " + " ".join(texts(9, 60, 1))
    rows = [(5, long), (4, long + " end"), (9, "start " + long), (7, "quite another text than these"), (7, "quite another text than these"), (3, None), (2, ""), (None, "no id but a text of its own"), (8, "quite another text than those")]
    kept = corpus_pipeline.drop_near_duplicates(spark, table(spark, rows), "")
    assert kept.columns == table(spark, []).columns
    assert sorted((r.doc_id or 0, r.text) for r in kept.collect()) == [(0, "no id but a text of its own"), (2, ""), (4, long + " end"), (7, rows[3][1]), (8, rows[8][1])]


def test_decontamination_stage_drops_documents_with_a_twentieth_of_passages(spark, out_dir):
    passage = " ".join(f"p{i}" for i in range(20))
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(os.path.join(out_dir, "benchmark.parquet"))
    other = [f"w{i}" for i in range(400)]
    rows = [(1, passage), (2, " ".join(other[:379]) + " " + passage), (3, " ".join(other[:381]) + " " + passage), (4, None), (5, ""), (6, "p1 p2"), (6, "p1 p2")]
    kept = corpus_pipeline.drop_contaminated(spark, table(spark, rows), out_dir)
    assert sorted(r.doc_id for r in kept.collect()) == [3, 4, 5, 6, 6]


def test_packing_stage_keeps_every_token(spark):
    rows = [(i, t) for i, t in enumerate(texts(4, 20, 50))] + [(50, None), (51, ""), (52, "a"), (52, "a")]
    tokenizer, want = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")), {}
    for i, t in rows:
        want[i] = want.get(i, 0) + len(tokenizer.encode(t or "", add_special_tokens=False).ids) + 1
    packed = corpus_pipeline.pack(spark, table(spark, rows), "")
    assert dict(packed.groupBy("doc_id").agg(F.sum("length")).collect()) == want
    assert corpus_pipeline.pack(spark, table(spark, []), "").count() == 0


@pytest.mark.parametrize("languages", [[None] * 4, ["en", None, None, None]])
def test_language_stage_keeps_unlabelled_documents(spark, languages):
    rows = [(1, None), (2, "some text"), (3, "été"), (4, "12 !?")]
    docs = spark.createDataFrame([(i, t, lang, None, None, 1, "x") for (i, t), lang in zip(rows, languages, strict=True)], SCHEMA)
    assert {r.doc_id for r in corpus_pipeline.keep_known_languages(spark, docs, "").collect()} == {2, 3}


def test_packing_limits_loss_bearing_tokens(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    rows = [(i, t, None if i % 5 == 0 else 7 * i) for i, t in enumerate(texts(6, 60, 200))]
    docs = spark.createDataFrame(rows, "doc_id long, text string, prompt int").coalesce(1)
    got = pack_documents(docs, "doc_id", "text", path, 2, Limits(512, loss_tokens=100), prompt_tokens="prompt").collect()
    prompt, loss = {i: p or 0 for i, _, p in rows}, {}
    for r in got:
        loss[r.sequence_id] = loss.get(r.sequence_id, 0) + max(0, r.start + r.length - max(r.start, prompt[r.doc_id]))
    assert 0 < max(loss.values()) <= 100
    whole = {r.doc_id: r.doc_tokens for r in got}
    assert {i: sum(r.length for r in got if r.doc_id == i) for i in prompt} == whole
