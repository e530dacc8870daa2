"""Set-similarity join of texts on their five-word shingles, by chosen paths.

Two texts are linked when the Jaccard similarity of their shingle sets is at least
the threshold. In each run a text follows a path: at every level it goes to the
bucket named by the shingle that a random order of that level puts first, so two
texts stay together with a probability equal to their similarity. Only buckets that
are still large are split on; in small ones all pairs are compared. Runs repeat until
a pair right at the threshold is found with the target probability.

Texts with equal shingle sets are one node from the start. Buckets that stay large to
the end of the path are compared block by block, which yields the number of links and
one connected text for each member, never a list of all pairs. Sketches only
preselect pairs; each link is confirmed on the full sets.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pluvio.llm.words import blocks, mix, slices
from pluvio.sources.store import materialize

SHINGLE = 5
DEPTH = 3
SMALL_BUCKET = 40
SKETCH = 128
BLOCK_TEXTS = 256  # texts of a dense bucket compared with as many others at once
BLOCK_SHINGLES = 2_000_000  # shingles of those texts together


def shingle_sets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(text number, shingle hash) of the distinct shingles, by text.

    A text of one to four words has one shingle of all its words; one without words has none.
    """
    text, word = [np.zeros(0, dtype=np.int64)], [np.zeros(0, dtype=np.uint64)]
    for block in blocks(texts):
        text.append(block.text)
        word.append(block.hashes(block.start, block.end))
    text, word = np.concatenate(text), np.concatenate(word)
    n = len(word)
    first = np.searchsorted(text, text)
    size = np.searchsorted(text, text, side="right") - first
    at = np.flatnonzero((np.arange(n) - first <= size - SHINGLE) | ((size < SHINGLE) & (np.arange(n) == first)))
    total = np.zeros(len(at), dtype=np.uint64)
    for k in range(SHINGLE):
        here = np.minimum(at + k, max(n - 1, 0))
        total = total * np.uint64(0x9E3779B97F4A7C15) + np.where(text[here] == text[at], word[here], np.uint64(k))
    total, text = mix(total), text[at]
    order = np.lexsort((total, text))
    total, text = total[order], text[order]
    new = np.ones(len(total), dtype=bool)
    new[1:] = (total[1:] != total[:-1]) | (text[1:] != text[:-1])
    return text[new], total[new]


def signatures(text: Column, runs: int) -> Column:
    """For each text: two hashes of its shingle set, its size, the first shingle by each random order, and a sketch.

    The sketch has a byte of the lowest shingle in each of `SKETCH` equal parts of the hash range, 0 where there is none.
    """
    n_orders = runs * DEPTH
    odd = mix(np.arange(1, n_orders + 1, dtype=np.uint64)) | np.uint64(1)
    out = T.StructType(
        [T.StructField("a", T.LongType()), T.StructField("b", T.LongType()), T.StructField("size", T.LongType()), T.StructField("firsts", T.ArrayType(T.LongType())), T.StructField("sketch", T.BinaryType())]
    )

    @F.arrow_udf(out)
    def sign(texts: pa.Array) -> pa.Array:
        n = len(texts)
        a, b, size = (np.zeros(n, dtype=np.uint64) for _ in range(3))
        firsts = np.zeros((n, n_orders), dtype=np.uint64)
        sketch = np.zeros((n, SKETCH), dtype=np.uint8)
        for offset, some in slices(texts):
            owner, shingle = shingle_sets(some)
            if not len(owner):
                continue
            present, begin = np.unique(owner, return_index=True)
            a[present + offset] = np.add.reduceat(mix(shingle), begin)
            b[present + offset] = np.add.reduceat(mix(shingle ^ np.uint64(0x5851F42D4C957F2D)), begin)
            size[present + offset] = np.diff(np.append(begin, len(owner)))
            for i, factor in enumerate(odd):
                order = shingle * factor
                firsts[present + offset, i] = np.minimum.reduceat(order ^ (order >> np.uint64(29)), begin)
            # The shingles of a text ascend, so the lowest of each part of the range comes first.
            part = (shingle // np.uint64((1 << 64) // SKETCH)).astype(np.int64)
            lowest = np.ones(len(owner), dtype=bool)
            lowest[1:] = (part[1:] != part[:-1]) | (owner[1:] != owner[:-1])
            sketch[owner[lowest] + offset, part[lowest]] = shingle[lowest] % np.uint64(255) + np.uint64(1)
        firsts = mix(firsts)
        packed = pa.FixedSizeBinaryArray.from_buffers(pa.binary(SKETCH), n, [None, pa.py_buffer(sketch.tobytes())]).cast(pa.binary())
        lists = pa.ListArray.from_arrays(pa.array(np.arange(n + 1) * n_orders, pa.int32()), pa.array(firsts.ravel().view(np.int64)))
        return pa.StructArray.from_arrays([pa.array(x.view(np.int64)) for x in (a, b, size)] + [lists, packed], names=["a", "b", "size", "firsts", "sketch"])

    return sign(text)


def _alike(a: np.ndarray, b: np.ndarray, threshold: float) -> np.ndarray:
    """Sketches that may belong to sets at the threshold: agreement within 3.5 standard errors of it."""
    filled = np.count_nonzero(a | b, axis=-1)
    agreed = np.count_nonzero((a == b) & (a > 0), axis=-1)
    return agreed >= threshold * filled - 3.5 * np.sqrt(threshold * (1 - threshold) * filled)


def _bucket_pairs(members: Column, threshold: float) -> Column:
    """All pairs of one small bucket whose sketches are alike, lower id first."""
    pair = T.ArrayType(T.StructType([T.StructField("x", T.LongType()), T.StructField("y", T.LongType())]))

    @F.arrow_udf(pair)
    def pairs(buckets: pa.Array) -> pa.Array:
        rows, at = buckets.flatten(), buckets.offsets.to_numpy()
        at = at - at[0]
        ids = rows.field("id").to_numpy()
        sketch = np.frombuffer(b"".join(rows.field("sketch").to_pylist()), dtype=np.uint8).reshape(len(ids), -1)
        size = np.diff(at)
        x, y, owner = [], [], []
        for n in np.unique(size):  # buckets of one size are compared together
            left, right = np.triu_indices(n, 1)
            which = np.flatnonzero(size == n)
            for some in np.array_split(which, max(1, len(which) * len(left) // 50_000)):
                i, j = (at[some][:, None] + left).ravel(), (at[some][:, None] + right).ravel()
                ok = _alike(sketch[i], sketch[j], threshold)
                x.append(ids[i[ok]])
                y.append(ids[j[ok]])
                owner.append(np.repeat(some, len(left))[ok])
        owner = np.concatenate(owner) if owner else np.zeros(0, dtype=np.int64)
        order = np.argsort(owner, kind="stable")
        x, y = (np.concatenate(v)[order] if v else np.zeros(0, dtype=np.int64) for v in (x, y))
        inner = pa.StructArray.from_arrays([pa.array(np.minimum(x, y)), pa.array(np.maximum(x, y))], names=["x", "y"])
        return pa.ListArray.from_arrays(pa.array(np.searchsorted(owner[order], np.arange(len(buckets) + 1)), pa.int32()), inner)

    return pairs(members)


def _path_ends(nodes: DataFrame, runs: int) -> DataFrame:
    """Follow every node's paths to the buckets where they end: columns id, size, sketch and ends.

    `ends` has one entry (run, level, path, n members) for each run in which the node
    meets others: its first small bucket, or the last one if no split made it small.
    All levels are counted at once; a bucket's members all share the bucket above it.
    """
    steps = []
    for run in range(runs):
        path = F.lit(run)
        for level in range(DEPTH):
            path = F.xxhash64(path, F.col("firsts")[run * DEPTH + level])
            steps.append(F.struct(F.lit(run).alias("run"), F.lit(level).alias("level"), path.alias("path")))
    here = nodes.where("size > 0").select("id", F.explode(F.array(*steps)).alias("p")).select("id", "p.run", "p.level", "p.path")
    shared = here.groupBy("path").agg(F.count("*").alias("n")).where("n > 1")
    met = here.join(shared, "path").groupBy("id").agg(F.array_sort(F.collect_list(F.struct("run", "level", "path", "n"))).alias("met"))

    def end(run: Column) -> Column:
        small = F.filter("met", lambda m: (m["run"] == run) & (m["n"] <= SMALL_BUCKET))
        last = F.filter("met", lambda m: (m["run"] == run) & (m["level"] == DEPTH - 1))
        return F.coalesce(F.get(small, F.lit(0)), F.get(last, F.lit(0)))

    ends = F.filter(F.transform(F.sequence(F.lit(0), F.lit(runs - 1)), end), lambda e: e.isNotNull())
    met = met.select("id", ends.alias("ends")).where(F.size("ends") > 0)
    return materialize(met.join(nodes.select("id", "size", "sketch"), "id"))


def _met_in_small(ends: DataFrame, threshold: float) -> DataFrame:
    """The distinct pairs (x < y) that met in a small bucket and whose sketches are alike."""
    small = ends.select("id", "sketch", F.explode(F.filter("ends", lambda e: e["n"] <= SMALL_BUCKET)["path"]).alias("path"))
    members = small.groupBy("path").agg(F.collect_list(F.struct("id", "sketch")).alias("members"))
    return members.select(F.explode(_bucket_pairs(F.col("members"), threshold)).alias("e")).select("e.x", "e.y").distinct()


def _shared(owner: np.ndarray, shingle: np.ndarray, n: int) -> np.ndarray:
    """How many shingles each two of n sets have in common."""
    _, column, count = np.unique(shingle, return_inverse=True, return_counts=True)
    often = count[column] > 1
    owner, column = owner[often], column[often]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    total, at = np.zeros((n, n)), 0
    while at < len(column):
        end = int(np.searchsorted(column, column[at] + 4096))
        has = np.zeros((n, 4096), dtype=np.float32)
        has[owner[at:end], column[at:end] - column[at]] = 1
        total += has @ has.T
        at = end
    return total


def _dense_links(dense: DataFrame, sets: DataFrame, runs: int, threshold: float) -> DataFrame:
    """Links between the members of dense buckets: id, root (a member it is connected to) and n (its links).

    A pair counts in the first dense bucket where it meets, and not at all if it also
    meets in a small one, whose pairs are listed. Sets at the threshold differ in size
    by its inverse at most, so only blocks of neighbouring size bands are compared.
    """

    def marked(run: Column) -> Column:
        """The path at which a run ends, odd for small buckets and even for dense ones; 0 for none."""
        path = F.get(F.filter("ends", lambda e: e["run"] == run), F.lit(0))
        even = F.shiftleft(F.shiftright(path["path"], 1), 1)
        return F.coalesce(F.when(path["n"] <= SMALL_BUCKET, even + 1).otherwise(even), F.lit(0))

    band = F.floor(F.log("size") / -math.log(threshold) + 1e-9)
    ends = F.transform(F.sequence(F.lit(0), F.lit(runs - 1)), marked)
    rows = dense.select("id", band.alias("band"), ends.alias("marks"), F.explode(F.filter("ends", lambda e: e["n"] > SMALL_BUCKET)).alias("e"))
    rows = rows.select("id", "band", F.col("marks").alias("ends"), "e.run", "e.path")
    per_block = F.greatest(F.lit(1.0), F.least(F.lit(float(BLOCK_TEXTS)), BLOCK_SHINGLES * F.pow(F.lit(threshold), F.col("band") + 1)))
    sizes = rows.groupBy("path", "band").agg(F.count("*").alias("n")).select("path", "band", F.ceil(F.col("n") / per_block).alias("blocks"))
    sizes = sizes.groupBy("path").agg(F.map_from_entries(F.collect_list(F.struct("band", "blocks"))).alias("blocks"))

    def blocks_of(b: Column) -> Column:
        n = F.coalesce(F.try_element_at("blocks", b), F.lit(0))
        return F.when(n > 0, F.transform(F.sequence(F.lit(0).cast("long"), n - 1), lambda i: F.shiftleft(b, 32) + i)).otherwise(F.array().cast("array<bigint>"))

    own = F.shiftleft("band", 32) + F.pmod(F.xxhash64("id", F.lit("block")), F.try_element_at("blocks", F.col("band")))
    placed = rows.join(sizes, "path").withColumn("own", own).join(sets, "id")
    others = F.concat(*[blocks_of(F.col("band") + i) for i in (-1, 0, 1)])
    cells = placed.select("id", "run", "path", "own", "ends", "shingles", F.explode(others).alias("other"))
    cells = cells.select("id", "run", "path", "own", "ends", "shingles", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"))

    def compare(cell: pa.Table) -> pa.Table:
        ids, block, run = cell["id"].to_numpy(), cell["own"].to_numpy(), cell["run"][0].as_py()
        n, lists = len(ids), cell["shingles"].combine_chunks()
        owner = np.repeat(np.arange(n), np.diff(lists.offsets.to_numpy()))
        common, size = _shared(owner, lists.flatten().to_numpy(), n), np.bincount(owner, minlength=n)
        linked = common >= threshold * (size[:, None] + size - common)
        linked &= (block[:, None] != block) | (cell["low"][0].as_py() == cell["high"][0].as_py())
        np.fill_diagonal(linked, False)
        for r, end in enumerate(cell["ends"].combine_chunks().flatten().to_numpy().reshape(n, -1).T):
            linked &= ~((end[:, None] == end) & (end != 0) & ((end & 1 == 1) | (r < run)))
        root = np.arange(n)
        while True:  # every member takes the lowest number around it until none changes
            lower = np.minimum(root, np.where(linked, root, n).min(axis=1))
            if (lower == root).all():
                break
            root = lower
        links = linked.sum(axis=1)
        some = links > 0
        return pa.table({"id": ids[some], "root": ids[root[some]], "n": links[some].astype(np.int64)})

    return cells.groupBy("path", "low", "high").applyInArrow(compare, "id long, root long, n long")


def _confirmed(pairs: DataFrame, sets: DataFrame, threshold: float) -> DataFrame:
    """The pairs whose full shingle sets reach the threshold; `sets` has id and shingles."""
    right = pairs.join(sets.select(F.col("id").alias("y"), F.col("shingles").alias("of_y")), "y")
    both = right.join(sets.select(F.col("id").alias("x"), F.col("shingles").alias("of_x")), "x")
    common = F.size(F.array_intersect("of_x", "of_y"))
    return both.where(common >= threshold * (F.size("of_x") + F.size("of_y") - common)).select("x", "y")


def _add_lowest(rows: DataFrame, lowest: DataFrame, total: int) -> DataFrame:
    """Rows (v, u) with the `m` that `lowest` (v, m, n) has for v.

    n counts v's rows. Nodes with over a 10,000th of `total` are matched where their rows lie, so that none
    gathers its rows in one task; there can only be some ten thousand of them, whatever the input.
    """
    busy = lowest.where(F.col("n") * 10_000 > total).select("v", "m")
    split = rows.join(F.broadcast(busy), "v", "left").select("v", "u", "m")
    rest = split.where("m is null").select("v", "u").join(lowest.select("v", "m"), "v").select("v", "u", "m")
    return split.where("m is not null").unionAll(rest)


def connected(pairs: DataFrame) -> DataFrame:
    """The lowest id that each id reaches over the pairs: columns id, root (roots included).

    Alternates between hanging each node's larger and smaller neighbours on its
    lowest one; the pairs never grow in number and end as stars after a few rounds.
    """

    def summary(edges: DataFrame) -> tuple:
        return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("v", "u").cast("decimal(38,0)"))).first())

    edges = materialize(pairs.where("x <> y").select(F.greatest("x", "y").alias("v"), F.least("x", "y").alias("u")).distinct())
    state, before = summary(edges), None
    while state != before:  # v is above u in every edge
        lowest = _edges(edges, ("v", "u"), ("u", "v")).groupBy("v").agg(F.least(F.min("u"), F.col("v")).alias("m"), F.count("*").alias("n"))
        larger = _add_lowest(edges.select(F.col("u").alias("v"), F.col("v").alias("u")), lowest, state[0])
        larger = larger.select(F.col("u").alias("v"), F.col("m").alias("u"))
        lower = larger.groupBy("v").agg(F.min("u").alias("m"), F.count("*").alias("n"))
        edges = materialize(_edges(_add_lowest(larger, lower, state[0]), ("u", "m"), ("v", "m")).where("v <> u").distinct())
        before, state = state, summary(edges)
    return _edges(edges, ("v", "u"), ("u", "u")).groupBy(F.col("v").alias("id")).agg(F.min("u").alias("root"))


def _edges(rows: DataFrame, *ends: tuple[str, str]) -> DataFrame:
    """An edge (v, u) from each row for each of the named pairs of columns."""
    return rows.select(F.explode(F.array(*[F.struct(F.col(v).alias("v"), F.col(u).alias("u")) for v, u in ends])).alias("e")).select("e.v", "e.u")


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", threshold: float = 0.8, recall: float = 0.95) -> DataFrame:
    """Class and number of links of every document.

    Returns a row for each row of `docs`: doc_id, text_hash (xxhash64 of the text),
    text_class (the lowest id with the same shingle set), class_id (the lowest id it is
    linked to over any number of steps), class_key (a number for the class that stays
    apart even if ids repeat), n_links (other rows with the same set, plus the
    links of its set to other sets). Texts without words, null ones included, are equal to each
    other. Null ids count as the lowest long. `recall` is the least chance that a pair
    right at the threshold is found; closer pairs are found more often. The work in a
    dense group grows with the square of its different texts.
    """
    runs = math.ceil(math.log(1 - recall) / math.log(1 - threshold**DEPTH))
    keyed = docs.select(F.col(doc_id).alias("doc"), F.coalesce(F.col(doc_id).cast("long"), F.lit(-(1 << 63))).alias("id"), F.col(text).alias("text"), F.xxhash64(F.col(text)).alias("text_hash"))
    signed = materialize(keyed.select("doc", "id", "text_hash", signatures(F.col("text"), runs).alias("s")).select("doc", "id", "text_hash", "s.*"))
    # Ids may repeat over different texts: nodes are numbered by their set, ids only name them.
    nodes = signed.groupBy("a", "b").agg(F.min(F.struct("id", "text_hash")).alias("lowest"), F.count("*").alias("copies"), F.first("size").alias("size"), F.first("firsts").alias("firsts"), F.first("sketch").alias("sketch"))
    nodes = materialize(nodes.withColumn("id", F.xxhash64("a", "b")))
    ends = _path_ends(nodes, runs)
    pairs = materialize(_met_in_small(ends, threshold))
    dense = ends.where(F.exists("ends", lambda e: e["n"] > SMALL_BUCKET))
    wanted = pairs.select(F.explode(F.array("x", "y")).alias("id")).unionAll(dense.select("id")).distinct().join(nodes.select("id", "lowest"), "id")

    @F.arrow_udf(T.ArrayType(T.IntegerType()))
    def shingles(texts: pa.Array) -> pa.Array:
        """Half of each shingle's hash: plenty to tell the shingles of two texts apart."""
        sizes, hashes = np.zeros(len(texts), dtype=np.int64), [np.zeros(0, dtype=np.int32)]
        for offset, some in slices(texts):
            owner, shingle = shingle_sets(some)
            sizes[offset : offset + len(some)] = np.bincount(owner, minlength=len(some))
            hashes.append((shingle >> np.uint64(32)).astype(np.uint32).view(np.int32))
        return pa.ListArray.from_arrays(pa.array(np.concatenate(([0], np.cumsum(sizes))), pa.int32()), pa.array(np.concatenate(hashes)))

    # One text stands for each wanted set: that of its lowest id.
    rows = wanted.select(F.col("id").alias("node"), "lowest.id", "lowest.text_hash")
    sets = keyed.join(rows, ["id", "text_hash"]).select(F.col("node").alias("id"), shingles("text").alias("shingles"))
    sets = materialize(sets.dropDuplicates(["id"]))
    links = materialize(_confirmed(pairs, sets, threshold))
    counted = materialize(_dense_links(dense, sets, runs, threshold))
    roots = connected(links.unionAll(counted.select("id", "root")))
    degree = links.select(F.explode(F.array("x", "y")).alias("id"), F.lit(1).cast("long").alias("n")).unionAll(counted.select("id", "n")).groupBy("id").agg(F.sum("n").alias("links"))
    named = nodes.select("a", "b", "id", F.col("lowest.id").alias("text_class"), "copies").join(roots, "id", "left").join(degree, "id", "left")
    named = named.withColumn("root", F.coalesce("root", "id"))
    lowest = named.groupBy("root").agg(F.min("text_class").alias("class_id"))
    named = named.join(lowest, "root").select("a", "b", "text_class", "class_id", F.col("root").alias("class_key"), (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"))
    return signed.select("doc", "text_hash", "a", "b").join(named, ["a", "b"]).select(F.col("doc").alias(doc_id), "text_hash", "text_class", "class_id", "class_key", "n_links")
