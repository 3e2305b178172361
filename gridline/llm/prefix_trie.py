"""Trie of the openings that conversations share, with totals of every subtree.

A node stands for one sequence of first turns.  It is known by two 64-bit hashes
that grow turn by turn, so every conversation places its turns alone and nodes
come from one grouped count.

Totals over subtrees are rolled up by centroid decomposition, as a trie may be
as deep as its longest conversation.  Every round cuts each large component at
its centroid, the deepest node that still holds more than half of it.  What lies
below the centroid splits into components of their own and its total is added
along the path from the centroid to the top.  Components halve each time; those
that have become small are summed within one task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridline.llm.tables import ranked, saved

#: Turns of all members that a component may hold to be summed within one task.
SMALL = 10_000
#: Nodes of small components given to one task at a time.
TOGETHER = 50_000
#: Conversation ids written side by side before a node's ids are hashed in order.
IDS = 512

_start = Window.unboundedPreceding


def _pair(a: Column, b: Column) -> Column:
    return F.struct(a.alias("a"), b.alias("b"))


def _root() -> Column:
    """The node of no turns."""
    return _pair(F.lit(0).cast("long"), F.lit(0).cast("long"))


def conversation_paths(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The nodes that every conversation passes: conv_id, depth, length (its turns), node, parent, chars.

    Turns are put in order and hashed in blocks of about a thousand, so that a
    conversation of any length is spread over tasks.
    """
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    narrow = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"),
        F.xxhash64(role, text).alias("a"), F.xxhash64(text, role).alias("b"), F.length(text).cast("long").alias("chars"),
    ).withColumn("_part", F.coalesce(F.shiftright("turn", 10), F.lit(-1 << 62)))
    placed = saved(
        ranked(narrow, ["conv_id"], "_part", [F.col("turn").asc_nulls_first(), "a", "b"], "_rank", "length")
        .select("conv_id", (F.col("_rank") + 1).alias("depth"), "length", "chars",
                F.xxhash64("_rank", "a", "b").alias("a"), F.xxhash64("b", "_rank", "a").alias("b"))
        .withColumn("_part", F.shiftright("depth", 10)),
        "placed_turns",
    )
    earlier = Window.partitionBy("conv_id").orderBy("_part").rowsBetween(_start, -1)
    before = (
        placed.groupBy("conv_id", "_part").agg(F.bit_xor("a").alias("a"), F.bit_xor("b").alias("b"))
        .select("conv_id", "_part", *[F.coalesce(F.bit_xor(c).over(earlier), F.lit(0)).alias(f"_{c}") for c in "ab"])
    )
    upto = Window.partitionBy("conv_id", "_part").orderBy("depth").rowsBetween(_start, 0)
    both = [F.bit_xor(c).over(upto).bitwiseXOR(F.col(f"_{c}")) for c in "ab"]
    steps = placed.join(before, ["conv_id", "_part"]).select(
        "conv_id", "depth", "length", _pair(*both).alias("node"),
        _pair(*[x.bitwiseXOR(F.col(c)) for x, c in zip(both, "ab")]).alias("parent"), "chars")
    every = placed.where("depth = 1").select("conv_id", "length")
    if conversations is not None:
        ids = conversations.select(F.col("conv_id").cast("long").alias("conv_id")).where("conv_id is not null").distinct()
        every = every.union(ids.join(every, "conv_id", "left_anti").select("conv_id", F.lit(0).cast("long")))
    nothing = F.lit(None).cast("struct<a: bigint, b: bigint>")
    starts = every.select("conv_id", F.lit(0).cast("long").alias("depth"), "length", _root().alias("node"), nothing.alias("parent"), F.lit(0).cast("long").alias("chars"))
    return saved(steps.union(starts), "paths")


def _summed(table: pa.Table, values: list[str]) -> pa.Table:
    """Totals of the subtrees of whole components, children before parents."""
    column = lambda name: table[name].to_pylist()
    ids = lambda name: list(zip(*(table[name].combine_chunks().field(k).to_pylist() for k in range(2))))
    nodes, parents, tops, depths = ids("node"), ids("parent"), ids("top"), column("depth")
    at = {node: k for k, node in enumerate(nodes)}
    order = [k for k in sorted(range(len(nodes)), key=depths.__getitem__, reverse=True) if nodes[k] != tops[k]]
    out = [table["node"]]
    for name in values:
        total = column(name)
        for k in order:
            total[at[parents[k]]] += total[k]
        out.append(pa.array([a + b for a, b in zip(total, column(f"_{name}"))], pa.int64()))
    return pa.table(out, ["node", *values])


def subtree_totals(nodes: DataFrame, paths: DataFrame, values: list[str], small: int = SMALL) -> DataFrame:
    """node and the sum of each of ``values`` over the node and all below it.

    ``nodes`` has node, parent, top (the root), depth, conv_id (a conversation
    through the node) and weight (turns that its members have from there on);
    ``paths`` tells which node each conversation passes at each depth.
    """
    parts = nodes.select("node", "parent", "depth", "conv_id", "weight", *values, "top", *[F.lit(0).cast("long").alias(f"_{v}") for v in values])
    passed = paths.select("conv_id", F.col("depth").alias("_at"), F.col("node").alias("_passed"), F.col("parent").alias("_above"))
    finished, ready = [], []
    while True:
        tops = parts.where("node = top").select("top", F.col("weight").alias("total"))
        sized = parts.join(tops, "top")
        ready.append(sized.where(F.col("total") <= small).select("node", "parent", "depth", "top", *values, *[f"_{v}" for v in values]))
        # Only the nodes between the top and the centroid hold more than half of a component.
        centroids = saved(
            sized.where((F.col("total") > small) & (2 * F.col("weight") > F.col("total"))).groupBy("top")
            .agg(F.max("total").alias("total"), F.min_by(F.struct("node", "depth", "weight"), "weight").alias("cut")),
            "centroids",
        )
        if centroids.isEmpty():
            break
        below = (F.col("depth") > F.col("cut.depth")) & F.equal_null(F.col("_above"), F.col("cut.node"))
        split = saved(
            parts.join(centroids, "top").withColumn("_at", F.least("depth", F.col("cut.depth") + 1))
            .join(passed, ["conv_id", "_at"]).withColumn("below", below).drop("_at", "_above"),
            "split",
        )
        is_cut = F.col("node") == F.col("cut.node")
        totals = saved(split.where(F.col("below") | is_cut).groupBy("top").agg(*[F.sum(v).alias(f"_t_{v}") for v in values]), "component_totals")
        split = split.join(totals, "top")
        finished.append(split.where(is_cut).select("node", *[(F.col(f"_{v}") + F.col(f"_t_{v}")).alias(v) for v in values]))
        path = ~F.col("below") & (2 * F.col("weight") > F.col("total"))
        parts = split.where(~is_cut).select(
            "node", "parent", "depth", "conv_id",
            F.when(path, F.col("weight") - F.col("cut.weight")).otherwise(F.col("weight")).alias("weight"), *values,
            F.when(F.col("below"), F.col("_passed")).otherwise(F.col("top")).alias("top"),
            *[F.when(path, F.col(f"_{v}") + F.col(f"_t_{v}")).otherwise(F.col(f"_{v}")).alias(f"_{v}") for v in values],
        )
    rest = ready[0]
    for part in ready[1:]:
        rest = rest.union(part)
    groups = max(1, -(-nodes.count() // TOGETHER))
    kinds = "node struct<a: bigint, b: bigint>, " + ", ".join(f"{v} bigint" for v in values)
    out = rest.groupBy(F.pmod(F.xxhash64("top"), F.lit(groups))).applyInArrow(lambda table: _summed(table, values), kinds)
    for part in finished:
        out = out.union(part)
    return out


def _hashed_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One digest per node from its id lists in order, held one batch at a time."""
    last, digest = None, None
    for batch in batches:
        done = []
        for node, ids in zip(batch["node"].to_pylist(), batch["ids"].to_pylist()):
            if node != last:
                if last is not None:
                    done.append((last, digest.hexdigest()))
                last, digest = node, hashlib.sha256(ids.encode())
            else:
                digest.update(b"," + ids.encode())
        yield pa.record_batch([pa.array([n for n, _ in done], batch.schema.field("node").type), pa.array([d for _, d in done], pa.string())], ["node", "ends_sha256"])
    if last is not None:
        yield pa.record_batch([pa.array([last], pa.struct([("a", pa.int64()), ("b", pa.int64())])), [digest.hexdigest()]], ["node", "ends_sha256"])


def end_digests(paths: DataFrame) -> DataFrame:
    """node and the SHA-256 of the ascending, comma-joined ids of the conversations that end there."""
    ends = paths.where("depth = length").groupBy("node", F.expr(f"floor(conv_id / {IDS}D)").alias("_part")).agg(
        F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"))
    return ends.repartition("node").sortWithinPartitions("node", "_part").select("node", "ids").mapInArrow(
        _hashed_ids, "node struct<a: bigint, b: bigint>, ends_sha256 string")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, small: int = SMALL) -> DataFrame:
    """One row per distinct sequence of first turns of the conversations in ``turns`` (conv_id, turn, role, text).

    Columns: conv_id (smallest member), depth (turns in the sequence; 0 is the
    root), parent_conv_id (null for the root), n_convs, n_children, n_leaves
    (childless nodes in the subtree), saved_tokens (characters of turn text that
    a cache of the trie saves in the subtree: each node's last text once for
    every member but one) and ends_sha256 (of the ids of the members that end
    there).  A node's text is that of turn ``depth`` of conversation conv_id.

    conv_id is a whole number.  ``conversations`` adds ids that may have no turns;
    they are members of the root.  Null roles and texts count as empty, null turns
    come first, turns of equal number are ordered by their content and repeated
    rows are turns of their own.  Turns without conv_id belong to no conversation
    and are left out.  Without any conversation there is no node.  Other columns are ignored.
    """
    paths = conversation_paths(turns, conversations)
    grouped = saved(
        paths.groupBy("node").agg(
            F.min("conv_id").alias("conv_id"), F.first("depth").alias("depth"), F.first("parent").alias("parent"),
            F.count("*").alias("n_convs"), F.first("chars").alias("chars"), F.sum(F.col("length") - F.col("depth") + 1).alias("weight")),
        "trie_nodes",
    )
    children = grouped.where("parent is not null").groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    nodes = saved(
        grouped.join(children, "node", "left")
        .withColumn("n_children", F.coalesce("n_children", F.lit(0)))
        .withColumn("n_leaves", (F.col("n_children") == 0).cast("long"))
        .withColumn("saved_tokens", (F.col("n_convs") - 1) * F.col("chars"))
        .withColumn("top", _root()),
        "trie_nodes",
    )
    totals = subtree_totals(nodes, paths, ["n_leaves", "saved_tokens"], small)
    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return (
        nodes.drop("n_leaves", "saved_tokens", "top").join(parents, "parent", "left").join(totals, "node").join(end_digests(paths), "node", "left")
        .select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
                F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"))
    )
