"""Near-duplicate vectors by cosine, found with a forest of random-projection trees.

A tree splits the vectors again and again at the median of a random projection, down to
leaves of about `LEAF` vectors. Those near a split go to both sides, so close pairs are seldom
parted, and several trees catch what one loses. Only vectors of a common leaf are compared;
every link is confirmed by its cosine in double precision. The trees are fitted to a sample of
at most `SAMPLE` vectors; all vectors descend them.

Groups of near copies can be as large as a third of all vectors. Equal vectors are one
node from the start. Around vectors of the sample with many close neighbours lie hubs: all
members are within half the allowed angle of the centre, so any two of them are linked
and need no comparison. Leaves that stay large are compared block by block. Each member of a
block reports its number of links and one vector that it is connected to, never a list of pairs.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pluvio.llm.near_duplicates import connected
from pluvio.sources.store import materialize

LEAF = 400
BLOCK = 800  # vectors of a large leaf that are compared with as many others at once
SAMPLE = 8192
HUB = 16  # close neighbours in the sample that make a vector the centre of a hub
MARGIN = 0.5  # how near a split a vector goes to both sides, in standard deviations of a threshold pair's difference


def unit_rows(vectors: pa.Array, at: np.ndarray, size: int) -> np.ndarray:
    """The vectors at places `at`, all with `size` components, scaled to length one in double precision."""
    offsets = vectors.offsets.to_numpy().astype(np.int64)
    flat = vectors.values.to_numpy(zero_copy_only=False)
    rows = flat[offsets[at][:, None] + np.arange(size)].astype(np.float64)
    if size:
        rows /= np.abs(rows).max(axis=1, keepdims=True)
        rows /= np.sqrt((rows * rows).sum(axis=1, keepdims=True))
    return rows


def usable(vector: Column) -> Column:
    """Whether a vector has a direction: not null, all components finite numbers and one of them not zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


class Forest:
    """Random-projection trees over vectors of one size."""

    def __init__(self, sample: np.ndarray, size: int, depth: int, n_trees: int, threshold: float):
        rng = np.random.default_rng(size)
        self.depth, self.margin = depth, MARGIN * math.sqrt(2 - 2 * threshold) / math.sqrt(max(1, size))
        self.directions = rng.standard_normal((n_trees, depth, size))
        self.directions /= np.linalg.norm(self.directions, axis=2, keepdims=True)
        self.known = max(0, int(math.log2(max(1, len(sample)) / 64)))  # levels that the sample can tell apart
        self.cuts = [self._fit(sample, tree) for tree in self.directions]

    def _fit(self, sample: np.ndarray, tree: np.ndarray) -> list[np.ndarray]:
        """For each level, where each node splits: at the median of the sample's vectors in it or, far down, in its ancestor."""
        node, cuts = np.zeros(len(sample), dtype=np.int64), []
        for level, direction in enumerate(tree):
            n, projected = 1 << min(level, self.known), sample @ direction
            order = np.lexsort((projected, node))
            begin = np.searchsorted(node[order], np.arange(n + 1))
            middle = np.minimum((begin[:-1] + begin[1:]) // 2, max(0, len(sample) - 1))
            cuts.append(np.where(np.diff(begin) > 0, projected[order][middle], 0.0) if len(sample) else np.zeros(n))
            if level < self.known:
                node = 2 * node + (projected > cuts[-1][node])
        return cuts

    def leaves(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(row number, leaf) for every leaf that each row reaches."""
        owners, ends = [], []
        for number, (tree, cuts) in enumerate(zip(self.directions, self.cuts, strict=True)):
            row, node = np.arange(len(rows)), np.zeros(len(rows), dtype=np.int64)
            for level, direction in enumerate(tree):
                beyond = (rows @ direction)[row] - cuts[level][node >> max(0, level - self.known)]
                left, right = beyond <= self.margin, beyond >= -self.margin
                row, node = np.concatenate((row[left], row[right])), np.concatenate((2 * node[left], 2 * node[right] + 1))
            owners.append(row)
            ends.append(node * len(self.directions) + number)
        return np.concatenate(owners), np.concatenate(ends)


def find_hubs(sample: np.ndarray, threshold: float) -> np.ndarray:
    """Centres of dense groups, no two of them within each other's hub; at most a row for each `HUB` rows of the sample."""
    close = _half_angle(threshold)
    free, centres = np.ones(len(sample), dtype=bool), []
    counts = np.concatenate([(part @ sample.T >= close).sum(axis=1) for part in np.array_split(sample, max(1, len(sample) // 512))]) if len(sample) else np.zeros(0)
    for i in np.argsort(-counts, kind="stable"):
        if counts[i] < HUB:
            break
        if free[i]:
            around = free & (sample @ sample[i] >= close)
            if around.sum() >= HUB:
                centres.append(i)
                free &= ~around
    return sample[centres]


def _half_angle(threshold: float) -> float:
    """Cosine of slightly less than half the angle whose cosine is the threshold."""
    return math.sqrt((1 + threshold) / 2) + 1e-9


def trees_needed(depth: int, threshold: float, recall: float) -> int:
    """Trees for a pair right at the threshold to share a leaf in one of them with at least this chance.

    A split parts such a pair with a chance of 0.0665 times the pair's distance: the mean excess
    of its projected difference over twice the margin, times the density at the median.
    """
    kept = (1 - 0.0665 * math.sqrt(2 - 2 * threshold)) ** depth
    return 1 if kept > recall else math.ceil(math.log(1 - recall) / math.log(1 - kept))


def _place(vector: Column, forests: dict[int, Forest], hubs: dict[int, np.ndarray], threshold: float, build) -> Column:
    """Struct of a vector's leaves and its hub (from 1; 0 for none)."""
    kind = T.StructType([T.StructField("leaves", T.ArrayType(T.LongType())), T.StructField("hub", T.IntegerType())])

    @F.arrow_udf(kind)
    def place(vectors: pa.Array) -> pa.Array:
        sizes = np.diff(vectors.offsets.to_numpy())
        hub = np.zeros(len(vectors), dtype=np.int32)
        owner, leaf = [np.zeros(0, dtype=np.int64)], [np.zeros(0, dtype=np.int64)]
        for size in np.unique(sizes).tolist():
            at = np.flatnonzero(sizes == size)
            forest = forests.get(size) or build(np.zeros((0, size)), size)
            rows = unit_rows(vectors, at, size)
            row, node = forest.leaves(rows)
            owner.append(at[row])
            leaf.append(node)
            if len(centres := hubs.get(size, ())):
                near = rows @ centres.T
                best = near.argmax(axis=1)
                hub[at] = np.where(near.max(axis=1) >= _half_angle(threshold), best + 1, 0)
        owner, leaf = np.concatenate(owner), np.concatenate(leaf)
        order = np.lexsort((leaf, owner))
        ends = np.searchsorted(owner[order], np.arange(len(vectors) + 1))
        return pa.StructArray.from_arrays([pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(leaf[order])), pa.array(hub)], names=kind.names)

    return place(vector)


def _met_before(leaves: pa.Array, leaf: int, some: np.ndarray) -> np.ndarray:
    """For each two of `some` members, whether they also share a leaf with a lower number."""
    lists = leaves.take(pa.array(some))
    owner = np.repeat(np.arange(len(some)), np.diff(lists.offsets.to_numpy()))
    number = lists.flatten().to_numpy()
    owner, number = owner[number < leaf], number[number < leaf]
    _, column, count = np.unique(number, return_inverse=True, return_counts=True)
    shared = np.flatnonzero(count > 1)
    has = np.zeros((len(some), len(shared)), dtype=np.float32)
    often = count[column] > 1
    has[owner[often], np.searchsorted(shared, column[often])] = 1
    return has @ has.T > 0


def _leaf_links(placed: DataFrame, threshold: float) -> DataFrame:
    """Links between members of a common leaf that are not of one hub: id, root (a member it is connected to) and n.

    A pair counts in the first leaf that it shares. A hub that fills more than half a block of a
    leaf has blocks of its own there, which are not compared with each other.
    """
    rows = placed.select("id", "copies", "vector", "size", "hub", "leaves", F.explode("leaves").alias("leaf"))
    in_hub = rows.groupBy("size", "leaf", "hub").agg(F.count("*").alias("n"))
    own = F.when(F.col("n") > BLOCK // 2, F.col("hub")).otherwise(0)
    kinds = in_hub.groupBy("size", "leaf", own.alias("kind")).agg(F.ceil(F.sum("n") / BLOCK).cast("int").alias("blocks"))
    kinds = kinds.groupBy("size", "leaf").agg(F.map_from_entries(F.collect_list(F.struct("kind", "blocks"))).alias("kinds"))
    kind = F.when(F.map_contains_key("kinds", F.col("hub")), F.col("hub")).otherwise(0)
    dealt = rows.join(kinds, ["size", "leaf"]).withColumn("kind", kind)
    dealt = dealt.withColumn("block", F.struct("kind", F.pmod(F.xxhash64("id", F.lit(3)), F.try_element_at("kinds", F.col("kind"))).cast("int").alias("part")))
    others = F.flatten(
        F.transform(
            F.filter(F.map_entries("kinds"), lambda k: (k["key"] == 0) | (k["key"] != F.col("kind"))),
            lambda k: F.transform(F.sequence(F.lit(0), k["value"] - 1), lambda p: F.struct(k["key"].alias("kind"), p.alias("part"))),
        )
    )
    cells = dealt.select("id", "copies", "vector", "size", "hub", "leaves", "leaf", "block", F.explode(others).alias("other"))
    cells = cells.withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other"), "first": F.col("block") <= F.col("other")}).drop("block", "other", "kind")

    def compare(cell: pa.Table) -> pa.Table:
        n, leaf = cell.num_rows, cell["leaf"][0].as_py()
        ids, hub, first = cell["id"].to_numpy(), cell["hub"].to_numpy(), cell["first"].to_numpy()
        rows = unit_rows(cell["vector"].combine_chunks(), np.arange(n), cell["size"][0].as_py())
        linked = rows @ rows.T >= threshold
        linked &= (hub[:, None] != hub) | (hub == 0)
        if cell["low"][0].as_py() != cell["high"][0].as_py():
            linked &= first[:, None] != first
        np.fill_diagonal(linked, False)
        some = np.flatnonzero(linked.any(axis=1))
        linked = linked[np.ix_(some, some)]
        if len(some):
            linked &= ~_met_before(cell["leaves"].combine_chunks(), leaf, some)
        root = np.arange(len(some))
        while len(some):  # every member takes the lowest number around it until none changes
            lower = np.minimum(root, np.where(linked, root, n).min(axis=1))
            if (lower == root).all():
                break
            root = lower
        links = linked @ cell["copies"].to_numpy()[some]
        return pa.table({"id": ids[some], "root": ids[some][root] if len(some) else ids[some], "n": links.astype(np.int64)}).filter(pa.array(links > 0))

    return cells.groupBy("size", "leaf", "low", "high").applyInArrow(compare, "id long, root long, n long")


def embedding_links(vectors: DataFrame, vec_id: str = "vec_id", vector: str = "embedding", threshold: float = 0.95, recall: float = 0.99) -> DataFrame:
    """Links and components of vectors whose cosine reaches the threshold.

    Returns a row for each row of `vectors`: vec_id, n_links (other rows linked directly),
    component_id (the lowest vec_id reachable over links, its own included) and kept (whether
    that is its own). `recall` is the least chance that a pair right at the threshold is
    found, closer ones being found more often; no pair below it is ever linked. Vectors
    of different sizes, and those without a direction (null, zero, or with a null or non-finite
    component), link with nothing. Rows may repeat an id; each is a vector of its own.
    """
    rows = vectors.select(F.col(vec_id).alias("vec_id"), F.col(vector).alias("vector"))
    nodes = rows.where(usable(F.col("vector"))).groupBy("vector").agg(F.min("vec_id").alias("lowest"), F.count("*").alias("copies"))
    nodes = materialize(nodes.select(F.xxhash64("vector").alias("id"), "vector", F.size("vector").alias("size"), "lowest", "copies"))
    n = nodes.count()
    depth = max(0, math.ceil(math.log2(max(1, n) / LEAF)))
    n_trees = trees_needed(depth, threshold, recall)

    def build(sample: np.ndarray, size: int) -> Forest:
        return Forest(sample, size, depth, n_trees, threshold)

    # Hashes choose the sample, so a repeated run fits the same trees.
    share = F.pmod(F.xxhash64("id", F.lit(1)), F.lit(1 << 30)) < int((1 << 30) * min(1.0, 0.9 * SAMPLE / max(1, n)))
    drawn = nodes.where(share).select("vector").limit(SAMPLE).toArrow()["vector"].combine_chunks()
    sizes = np.diff(drawn.offsets.to_numpy())
    samples = {int(k): unit_rows(drawn, np.flatnonzero(sizes == k), int(k)) for k in np.unique(sizes)}
    forests = {k: build(x, k) for k, x in samples.items()}
    hubs = {k: find_hubs(x, threshold) for k, x in samples.items()}
    placed = nodes.select("id", "vector", "size", "copies", "lowest", _place(F.col("vector"), forests, hubs, threshold, build).alias("p"))
    placed = materialize(placed.select("id", "vector", "size", "copies", "lowest", "p.leaves", "p.hub"))
    links = materialize(_leaf_links(placed, threshold))
    members = placed.where("hub > 0").groupBy("size", "hub").agg(F.min("id").alias("centre"), F.sum("copies").alias("in_hub"))
    named = placed.select("id", "size", "hub", "copies", "lowest").join(F.broadcast(members), ["size", "hub"], "left")
    roots = connected(links.select("id", "root").unionAll(named.where("hub > 0").select("id", "centre")).toDF("x", "y"))
    found = links.groupBy("id").agg(F.sum("n").alias("n"))
    named = named.join(found, "id", "left").join(roots, "id", "left")
    n_links = F.coalesce("in_hub", "copies") - 1 + F.coalesce("n", F.lit(0))
    named = materialize(named.select("id", F.coalesce("root", "id").alias("root"), "lowest", n_links.alias("n_links")))
    component = named.groupBy("root").agg(F.min("lowest").alias("component_id"))
    named = named.join(component, "root").select("id", "n_links", "component_id")
    keyed = rows.select("vec_id", F.when(usable(F.col("vector")), F.xxhash64("vector")).alias("id"))
    joined = keyed.join(named, "id", "left").select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"))
    return joined.withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
