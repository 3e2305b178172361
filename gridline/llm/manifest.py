"""Merkle manifest of a dataset: one hash for all rows, and a short proof for each.

A row's leaf belongs to the place that its id has among the ids of its group.
Places are read off bitmaps instead of sorting: ids are gathered in words of 64
bits, of which only those in use are stored, a directory counts the rows before
each word, and the bits below an id give the rest.  Leaves then move to the slot
of their place, and sixteen neighbouring slots at a time are hashed into one of
the next level.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridline.llm.tables import saved
from gridline.operators.running import with_sorted_place

#: Nodes hashed together, as a power of two.
FAN = 4
#: Length of a hexadecimal SHA-256.
HEX = 64


def row_digest(columns: list[Column | str]) -> Column:
    """SHA-256 of the values as text, each led by its length in bytes; null is ``-``."""
    text = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in text]), 256)


def proof_digest(proof: Column) -> Column:
    """SHA-256 of all siblings of a proof, level by level and left to right."""
    return F.sha2(F.array_join(F.transform(proof, lambda s: F.concat(s["left"], s["right"])), ""), 256)


def folded(leaf: Column, proof: Column) -> Column:
    """The root that ``leaf`` and the siblings of its proof lead to."""
    return F.aggregate(proof, leaf, lambda node, s: F.sha2(F.concat(s["left"], node, s["right"]), 256))


def id_bitmaps(leaves: DataFrame) -> DataFrame:
    """Bitmap words of the ids of each group: group, word, bits, before, again, total.

    ``before`` counts the group's rows in earlier words and ``total`` all of them.
    ``again`` lists the ids of the word that several rows have, with the rows beyond the first.
    """
    low = F.col("id").bitwiseAND(63).cast("int")
    words = saved(
        leaves.groupBy("group", "id").agg(F.count("*").alias("times"))
        .groupBy("group", F.shiftright("id", 6).alias("word")).agg(
            F.bit_or(F.expr("shiftleft(1L, int(id & 63))")).alias("bits"), F.sum("times").alias("rows"),
            F.collect_list(F.when(F.col("times") > 1, F.struct(low.alias("low"), (F.col("times") - 1).alias("more")))).alias("again")),
        "id_words",
    )
    # The directory counts rows per word, per 2^15 words and so on, so that no window holds a whole group.
    counts = words.select("group", "word", F.col("word").alias("_0"), "rows")
    levels = []
    for k in range(4):
        upper = F.shiftright(f"_{k}", 15).alias(f"_{k + 1}") if k < 3 else F.lit(0).alias("_4")
        counts = counts.groupBy("group", f"_{k}").agg(F.sum("rows").alias("rows")).select("group", f"_{k}", upper, "rows")
        earlier = Window.partitionBy("group", f"_{k + 1}").orderBy(f"_{k}").rowsBetween(Window.unboundedPreceding, -1)
        levels.append(counts.select("group", f"_{k}", f"_{k + 1}", F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias(f"_b{k}")))
    totals = counts.groupBy("group").agg(F.sum("rows").alias("total"))
    directory = levels[3].join(totals, "group")
    for k in (2, 1, 0):
        directory = levels[k].join(directory, ["group", f"_{k + 1}"])
    before = F.col("_b0") + F.col("_b1") + F.col("_b2") + F.col("_b3")
    return saved(words.join(directory.select("group", F.col("_0").alias("word"), before.alias("before"), "total"), ["group", "word"]).drop("rows"), "id_bitmaps")


def placed(leaves: DataFrame) -> DataFrame:
    """Add ``slot`` (the row's place among the ids of its group) and ``total`` to leaves of (group, id, digest, ...)."""
    bitmaps = id_bitmaps(leaves)
    below = F.expr("bit_count(bits & ~shiftleft(-1L, int(id & 63)))")
    extra = F.aggregate("again", F.lit(0).cast("long"), lambda n, a: n + F.when(a["low"] < F.col("id").bitwiseAND(63), a["more"]).otherwise(0))
    found = leaves.withColumn("word", F.shiftright("id", 6)).join(bitmaps, ["group", "word"]).withColumn("slot", F.col("before") + below + extra)
    keep = [*leaves.columns, "slot", "total"]
    if bitmaps.where(F.size("again") > 0).isEmpty():
        return found.select(*keep)
    # Rows with the same id follow each other by their digests.
    repeated = F.exists("again", lambda a: a["low"] == F.col("id").bitwiseAND(63))
    nth = F.row_number().over(Window.partitionBy("group", "id").orderBy("digest")) - 1
    return found.where(~repeated).select(*keep).union(found.where(repeated).withColumn("slot", F.col("slot") + nth).select(*keep))


def hashed_levels(nodes: DataFrame, carried: list[str]) -> tuple[list[DataFrame], DataFrame]:
    """Runs of every level from the leaves up, and the topmost digest of each group.

    ``nodes`` has group, slot, total (nodes of the group) and digest.  A run has
    group, slot, total (runs of the group), digest, lone (the group has a single
    leaf, which stays as it is) and items in order: slot, digest and, at the
    lowest level, the ``carried`` columns.
    """
    levels, tops = [], []
    joined = F.array_join(F.col("items.digest"), "")
    while True:
        runs = saved(
            nodes.groupBy("group", F.shiftright("slot", FAN).alias("slot")).agg(
                F.first("total").alias("held"), F.sort_array(F.collect_list(F.struct("slot", "digest", *carried))).alias("items"))
            .select("group", "slot", F.shiftright(F.col("held") + (1 << FAN) - 1, FAN).alias("total"), (F.col("held") == 1).alias("lone"),
                    F.when(F.col("held") == 1, F.col("items")[0]["digest"]).otherwise(F.sha2(joined, 256)).alias("digest"), "items"),
            "runs",
        )
        levels.append(runs)
        tops.append(runs.where("total = 1").select("group", "digest"))
        nodes, carried = runs.where("total > 1").select("group", "slot", "total", "digest"), []
        if nodes.isEmpty():
            break
    top = tops[0]
    for more in tops[1:]:
        top = top.union(more)
    return levels, top


def with_proofs(levels: list[DataFrame], tops: DataFrame, carried: list[str]) -> DataFrame:
    """group, digest, proof and the ``carried`` columns of every leaf, from the top down.

    ``tops`` has group, proof (of the group's topmost node) and columns that all leaves of the group get.
    """
    more = [c for c in tops.columns if c not in ("group", "proof")]
    opened = None
    for k in reversed(range(len(levels))):
        runs = levels[k]
        above = tops.join(runs.where("total = 1").select("group", "slot"), "group").select("group", "slot", "proof", *more)
        if opened is not None:
            above = above.union(opened.select("group", "slot", "proof", *more))
        opened = (
            runs.select("group", "slot", "lone", "items").join(above, ["group", "slot"])
            .withColumn("_all", F.array_join(F.col("items.digest"), ""))
            .select("group", "lone", "proof", "_all", *more, F.posexplode("items").alias("_at", "_item"))
            .select(
                "group", F.col("_item.slot").alias("slot"), F.col("_item.digest").alias("digest"),
                F.when(F.col("lone"), F.col("proof")).otherwise(F.concat(F.array(F.struct(
                    F.substring("_all", F.lit(1), F.col("_at") * HEX).alias("left"),
                    F.expr(f"substring(_all, (_at + 1) * {HEX} + 1)").alias("right"))), "proof")).alias("proof"),
                *more, *([F.col(f"_item.{c}").alias(c) for c in carried] if k == 0 else []))
        )
    return opened.drop("slot")


def manifest(rows: DataFrame, columns: list[str], key: str = "doc_id", group: str = "source", carried: list[str] | None = None) -> DataFrame:
    """The ``carried`` columns (by default the key), leaf, subroot, root and proof of every row.

    A leaf hashes the row's ``columns``.  Leaves of one group stand in ascending
    order of ``key``, a whole number.  Every 16 consecutive nodes, the last ones
    fewer, are hashed into one until a single one is left: the group's subroot.
    A lone leaf is its own subroot.  Subroots, in the order of their groups' bytes
    with null first, are hashed into the root in the same way.  ``proof`` lists
    the siblings on the way up as structs of left and right; ``folded`` leads a
    leaf along them back to the root.

    Rows without key come first in their group; rows with equal keys are ordered
    by their leaves, repeated ones included.  An empty table gives no rows.
    """
    carried = [key] if carried is None else carried
    leaves = saved(
        rows.select(
            F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit("")).alias("group"),
            F.coalesce(F.col(key).cast("long"), F.lit(-(1 << 63))).alias("id"), row_digest(columns).alias("digest"),
            F.struct(*carried).alias("carried")),
        "leaves",
    )
    levels, subroots = hashed_levels(placed(leaves), ["carried"])
    ordered = with_sorted_place(subroots.withColumnRenamed("group", "of"), ["of"], "slot")
    upper, root = hashed_levels(ordered.select(F.lit("").alias("group"), "slot", F.lit(ordered.count()).alias("total"), "digest", "of"), ["of"])
    none = F.expr("cast(array() as array<struct<left: string, right: string>>)")
    tops = with_proofs(upper, root.select("group", none.alias("proof"), F.col("digest").alias("root")), ["of"]).select(
        F.col("of").alias("group"), "proof", F.col("digest").alias("subroot"), "root")
    return with_proofs(levels, tops, ["carried"]).select("carried.*", F.col("digest").alias("leaf"), "subroot", "root", "proof")
