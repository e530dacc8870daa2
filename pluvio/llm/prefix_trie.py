"""The trie of shared conversation openings, with totals over every subtree.

A node stands for a distinct sequence of turns with which at least one conversation
begins. Where many conversations share long openings, training or serving them can reuse
what was computed for the common part; the trie says how much.

Subtree totals come from parallel tree contraction. Each round rakes the leaves, adding
them to their parents, and compresses chains: about half of the nodes that have a single
child left are taken out, and their child hangs on their parent. So the number of
rounds grows with the logarithm of the number of nodes, however deep the trie is. The rounds
are then undone in reverse order, which gives every compressed node its own total.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pluvio.sources.store import materialize

CHUNK_BITS = 12  # ids that agree but for so many low bits are joined before they are hashed


def subtree_totals(nodes: DataFrame, values: Sequence[str]) -> DataFrame:
    """Sum each of `values` over the subtree of every node, the node included.

    nodes: columns node (a unique key of any type), parent (null for roots), depth (long,
    larger than the parent's), n_children and the values (long). Returns node and the sums
    under the names of the values.
    """
    bits = int(nodes.agg(F.max("depth")).first()[0] or 0).bit_length()

    def coin(node: Column, depth: Column) -> Column:
        """Splits chains evenly by a bit of the depth, and what is left of them at random."""
        turn = len(rounds)
        return (F.shiftright(depth, turn) if turn < bits else F.xxhash64(node, F.lit(turn))).bitwiseAND(F.lit(1)) == 1

    # open: children left. above_*: what was compressed between a node and its present parent.
    live = nodes.select("node", "parent", "depth", *values, F.col("n_children").alias("open"), *[F.lit(0).cast("long").alias(f"above_{v}") for v in values])
    rounds = []
    while True:
        leaf = F.col("open") == 0
        # What raked leaves hand up, and the child that stays if there is only one.
        handed = live.where("parent is not null").groupBy(F.col("parent").alias("node")).agg(
            F.count_if(leaf).alias("raked"),
            F.max(F.when(~leaf, F.struct("node", "depth", *[f"above_{v}" for v in values]))).alias("only"),
            *[F.sum(F.when(leaf, F.col(v) + F.col(f"above_{v}"))).alias(f"from_{v}") for v in values],
        )
        state = live.join(handed, "node", "left")
        left = F.col("open") - F.coalesce("raked", F.lit(0))
        # Of two neighbours on a chain at most one is taken out in a round.
        chained = (left == 1) & F.col("parent").isNotNull() & coin(F.col("node"), F.col("depth")) & ~coin(F.col("only.node"), F.col("only.depth"))
        state = materialize(
            state.select(
                "node", "parent", "depth", *[(F.col(v) + F.coalesce(f"from_{v}", F.lit(0))).alias(v) for v in values], *[f"above_{v}" for v in values], "only",
                left.alias("open"), F.when(leaf, "raked").when(chained, "compressed").otherwise("live").alias("fate"),
            )
        )
        rounds.append(state)
        if state.where("fate = 'live'").isEmpty():
            break
        gone = state.where("fate = 'compressed'").select(
            F.col("only.node").alias("node"), F.col("parent").alias("higher"), *[(F.col(v) + F.col(f"above_{v}")).alias(f"passed_{v}") for v in values]
        )
        moved = state.where("fate = 'live'").join(gone, "node", "left")
        live = moved.select(
            "node", F.coalesce("higher", "parent").alias("parent"), "depth", *values, "open",
            *[(F.col(f"above_{v}") + F.coalesce(f"passed_{v}", F.lit(0))).alias(f"above_{v}") for v in values],
        )
    totals = None
    for state in reversed(rounds):
        raked = state.where("fate = 'raked'").select("node", *values)
        if totals is None:
            totals = raked
            continue
        below = totals.select(F.col("node").alias("low"), *[F.col(v).alias(f"low_{v}") for v in values])
        compressed = state.where("fate = 'compressed'").join(below, F.col("only.node") == F.col("low"))
        whole = [(F.col(v) + F.col(f"only.above_{v}") + F.col(f"low_{v}")).alias(v) for v in values]
        totals = totals.unionByName(raked).unionByName(materialize(compressed.select("node", *whole)))
    return totals


def _ends(last: DataFrame) -> DataFrame:
    """SHA-256 of the ascending, comma-joined ids that end at each node: a, b, ends_sha256.

    Ids are joined in runs of bounded length first. The runs of a node then stream through one
    hash, as they must, in order and one batch at a time.
    """
    run = F.shiftright("conv_id", CHUNK_BITS)
    ids = F.array_join(F.array_sort(F.collect_list("conv_id")).cast("array<string>"), ",")
    runs = last.groupBy("a", "b", run.alias("run")).agg(ids.alias("ids"))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, state = None, None
        for batch in batches:
            done = []
            for a, b, ids in zip(*(batch[c].to_pylist() for c in ("a", "b", "ids")), strict=True):
                if (a, b) != node:
                    if node:
                        done.append((*node, state.hexdigest()))
                    node, state = (a, b), hashlib.sha256(ids.encode())
                else:
                    state.update(f",{ids}".encode())
            yield _digests(done)
        if node:
            yield _digests([(*node, state.hexdigest())])

    return runs.repartition("a", "b").sortWithinPartitions("a", "b", "run").select("a", "b", "ids").mapInArrow(digest, "a long, b long, ends_sha256 string")


def _digests(rows: list[tuple[int, int, str]]) -> pa.RecordBatch:
    columns = [[r[i] for r in rows] for i in range(3)]
    return pa.record_batch([pa.array(columns[0], pa.int64()), pa.array(columns[1], pa.int64()), pa.array(columns[2], pa.string())], names=["a", "b", "ends_sha256"])


def prefix_trie(turns: DataFrame, more: DataFrame | None = None) -> DataFrame:
    """One row for each distinct opening of the conversations in `turns` (conv_id long, turn, role, text).

    Turns are taken in the order of `turn`, null first; those with equal numbers follow each
    other in an order fixed by their content. Null roles and texts are empty; rows without
    a conv_id are left out. `more` (conv_id) names conversations that count even if they have
    no turns. Other columns are ignored. Without any conversation there are no rows.

    Returns conv_id (smallest member) and depth, which together name the node,
    parent_conv_id, n_convs (members), n_children, n_leaves and saved_tokens (over the
    subtree: childless nodes; UTF-8 bytes of each node's last text times its members
    but one) and ends_sha256 (of the comma-joined ids of the members that end there). All of a
    conversation's turns are ordered in one task, as streamed and spilled rows without texts.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    light = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"), "turn", F.xxhash64(role, text).alias("x"), F.xxhash64(text, F.lit(7), role).alias("y"), F.octet_length(text).cast("long").alias("bytes")
    )
    # An opening is named by the exclusive or (a, b) of the hashes of its turns, each hashed with its place.
    order = Window.partitionBy("conv_id").orderBy(F.asc_nulls_first("turn"), "x", "y")
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = light.select("*", F.row_number().over(order).cast("long").alias("depth"), F.lead("conv_id").over(order).isNull().alias("last"))
    placed = placed.select("*", F.xxhash64("depth", "x").alias("own_a"), F.xxhash64("y", "depth").alias("own_b"))
    openings = placed.select("*", F.bit_xor("own_a").over(so_far).alias("a"), F.bit_xor("own_b").over(so_far).alias("b"))
    nodes = openings.groupBy("a", "b").agg(
        F.min("conv_id").alias("conv_id"), F.first("depth").alias("depth"), F.count("*").alias("n_convs"), F.first("bytes").alias("bytes"),
        F.first(F.col("a").bitwiseXOR(F.col("own_a"))).alias("parent_a"), F.first(F.col("b").bitwiseXOR(F.col("own_b"))).alias("parent_b"),
    )
    zero = F.lit(0).cast("long")
    last = openings.where("last").select("a", "b", "conv_id")
    if more is not None:
        bare = more.select(F.col("conv_id").cast("long")).where("conv_id is not null").distinct().join(last.select("conv_id"), "conv_id", "left_anti")
        last = last.unionByName(bare.select(zero.alias("a"), zero.alias("b"), "conv_id"))
    last = materialize(last)
    none = F.lit(None).cast("long")
    root = last.agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")).where("n_convs > 0")
    root = root.select(zero.alias("a"), zero.alias("b"), "conv_id", zero.alias("depth"), "n_convs", zero.alias("bytes"), none.alias("parent_a"), none.alias("parent_b"))
    nodes = materialize(nodes.unionByName(root))
    children = nodes.groupBy(F.col("parent_a").alias("a"), F.col("parent_b").alias("b")).agg(F.count("*").alias("n_children"))
    upper = nodes.select(F.col("a").alias("parent_a"), F.col("b").alias("parent_b"), F.col("conv_id").alias("parent_conv_id"))
    nodes = nodes.join(children, ["a", "b"], "left").join(upper, ["parent_a", "parent_b"], "left")
    parent = F.when(F.col("parent_conv_id").isNotNull(), F.struct(F.col("parent_conv_id").alias("conv_id"), (F.col("depth") - 1).alias("depth")))
    n_children = F.coalesce("n_children", zero)
    nodes = materialize(
        nodes.select(
            "a", "b", F.struct("conv_id", "depth").alias("node"), parent.alias("parent"), "depth", "n_convs", n_children.alias("n_children"),
            (n_children == 0).cast("long").alias("n_leaves"), ((F.col("n_convs") - 1) * F.col("bytes")).alias("saved_tokens"),
        )
    )
    totals = subtree_totals(nodes, ["n_leaves", "saved_tokens"])
    found = nodes.drop("n_leaves", "saved_tokens").join(totals, "node").join(_ends(last), ["a", "b"], "left")
    nothing = hashlib.sha256(b"").hexdigest()
    return found.select(
        "node.conv_id", "depth", F.col("parent.conv_id").alias("parent_conv_id"), "n_convs", "n_children", "n_leaves", "saved_tokens", F.coalesce("ends_sha256", F.lit(nothing)).alias("ends_sha256")
    )
