"""Near-duplicate documents by minhashes with tensored banding.

Two small collections of minhash groups stand in for many independent bands:
every pair of one group from each collection is a table key, so 52 minhashes
give 96 keys of five hashes.  Documents that share a key are candidates, and
links are confirmed on full shingle sets.

Each document first meets the least one under each of its keys.  In corpora
built from shared phrases that one is often unlike both halves of a true pair,
so documents under keys of several families then meet each other: all of them
where they are few, and by further minhashes where they are many.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridline.llm.components import components
from gridline.llm.tables import saved
from gridline.llm.words import hashed_words, mixed_bits, sliced
from gridline.sources.tables import read_table

#: (groups, minhashes in each) of the two collections.  A pair of similarity 0.8 shares a key with
#: probability (1 - 0.36^8) (1 - 0.488^12) = 0.9995.
LEFT, RIGHT = (8, 2), (12, 3)
HASHES = LEFT[0] * LEFT[1] + RIGHT[0] * RIGHT[1]
#: Candidates agreeing on a smaller share of minhashes are dropped; for similarity 0.8 that is 4.5 standard errors off.
LIKELY = 0.55
#: The same for documents under crowded keys, where far more pairs are tried; 3.6 standard errors off.
CROWDED_LIKELY = 0.6
#: Documents under one key that all meet each other.  Larger groups are split by two more minhashes, at most SPLITS times.
CROWD = 128
SPLITS = 8
#: Documents compared with each other in one task.
CHUNK_DOCS = 256
PIVOTS = 12
#: Shingles on either side where documents outside their family's largest part meet the others.
BLOCK_SHINGLES = 1 << 20

_factors = np.random.default_rng(5).integers(1 << 62, 1 << 63, HASHES, dtype=np.uint64) | np.uint64(1)


def shingle_sets(texts: pa.Array, length: int = 2) -> list[np.ndarray]:
    """Sorted distinct hashes of each text's shingles of ``length`` words (its whole text if shorter)."""
    words, rows = hashed_words(texts)
    shingles = words.copy()
    for k in range(1, min(length, len(words))):
        shingles[: len(words) - k] = mixed_bits(shingles[: len(words) - k]) + words[k:]
    sets = []
    for a, b in zip(rows.tolist(), rows[1:].tolist()):
        if b - a >= length:
            sets.append(np.unique(shingles[a : b - length + 1]))
        else:
            whole = np.zeros(min(1, b - a), np.uint64)
            for word in words[a:b]:
                whole = mixed_bits(whole) + word
            sets.append(mixed_bits(whole))
    return sets


def set_digest(shingles: np.ndarray) -> int:
    """One 64-bit number for a shingle set."""
    return int(mixed_bits(mixed_bits(shingles).sum(dtype=np.uint64, keepdims=True) ^ np.uint64(len(shingles))).view(np.int64)[0])


def _signed(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    longs = pa.list_(pa.int64())
    for batch in sliced(batches):
        sets = shingle_sets(batch["text"], length)
        sizes = np.array([len(s) for s in sets], np.int64)
        full = np.flatnonzero(sizes)
        least = np.zeros((len(sets), HASHES), np.uint64)
        if len(full):
            every, starts = np.concatenate(sets), np.append(0, np.cumsum(sizes[full]))[:-1]
            for k, factor in enumerate(_factors):
                least[full, k] = np.minimum.reduceat(every * factor, starts)
        marks = mixed_bits(least)
        split = LEFT[0] * LEFT[1]
        groups = []
        for part, (n, size) in ((marks[:, :split], LEFT), (marks[:, split:], RIGHT)):
            joint = np.zeros((len(sets), n), np.uint64)
            for k in range(size):
                joint = mixed_bits(joint) + part[:, k::size]
            groups.append(pa.array(list(joint.view(np.int64)), longs))
        low = marks.astype(np.uint8)
        yield pa.record_batch(
            [batch["doc_id"], sizes, [set_digest(s) for s in sets], *groups, pa.array([m.tobytes() for m in low], pa.binary())],
            ["doc_id", "n_shingles", "node", "left", "right", "marks"],
        )


def _alike(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Candidate pairs whose minhashes agree often enough."""
    for batch in batches:
        one, two = (np.frombuffer(b"".join(batch[c].to_pylist()), np.uint8).reshape(-1, HASHES) for c in ("marks", "marks_b"))
        yield batch.select(["a", "b"]).filter(pa.array((one == two).mean(axis=1) >= LIKELY))


def _whole_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rows sorted by key, cut only between keys."""
    rest = None
    for batch in batches:
        rows = pa.Table.from_batches([batch])
        rows = rows if rest is None else pa.concat_tables([rest, rows])
        if len(rows):
            keys = rows["key"].to_numpy()
            last = int(np.searchsorted(keys, keys[-1]))
            yield rows.slice(0, last)
            rest = rows.slice(last)
    if rest is not None:
        yield rest


def _met(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Likely pairs of different families among all documents of each key, without those that earlier pairs imply."""
    for rows in _whole_keys(batches):
        keys, nodes, family = (rows[c].to_numpy().copy() for c in ("key", "node", "family"))
        marks = np.frombuffer(b"".join(rows["marks"].to_pylist()), np.uint8).reshape(-1, HASHES)
        links = []
        for lag in range(1, len(keys)):
            first = np.flatnonzero(keys[lag:] == keys[:-lag])
            if not len(first):
                break
            first = first[family[first] != family[first + lag]]
            for k in first[(marks[first] == marks[first + lag]).mean(axis=1) >= CROWDED_LIKELY].tolist():
                if family[k] != family[k + lag]:
                    family[family == family[k + lag]] = family[k]
                    links.append((nodes[k], nodes[k + lag]))
        yield pa.record_batch([np.array([pair[k] for pair in links], np.int64) for k in (0, 1)], ["a", "b"])


def crowded_pairs(shared: DataFrame, family: DataFrame, marks: DataFrame) -> DataFrame:
    """Likely pairs (a, b) between families that meet under a key of ``shared`` (key, node).

    Keys of up to ``CROWD`` documents go whole to a task.  The documents of
    larger ones meet the least of them and are then split by two more minhashes,
    chosen by key: similar documents share many keys, so some of these keep them
    together.
    """
    mixed = lambda rows, *more: rows.groupBy("key").agg(
        F.min("family").alias("low"), F.max("family").alias("high"), *more).where("low != high").drop("low", "high")
    placed = saved(
        shared.join(family, "node", "left").select("key", "node", F.coalesce("family", "node").alias("family")), "placed_keys")
    rows = placed.join(mixed(placed), "key", "left_semi").join(marks, "node")
    found = []
    for depth in range(SPLITS + 1):
        rows = saved(rows, "crowded")
        least = mixed(rows, F.count("*").alias("n"), F.min("node").alias("b"), F.min_by("marks", "node").alias("marks_b"))
        small = rows.join(least.where(F.col("n") <= CROWD).select("key"), "key", "left_semi")
        large = saved(rows.join(least.where(F.col("n") > CROWD), "key"), "large")
        found += [
            small.select("key", "node", "family", "marks").repartition("key").sortWithinPartitions("key").mapInArrow(_met, "a long, b long"),
            large.where("node != b").select(F.col("node").alias("a"), "b", "marks", "marks_b").mapInArrow(_alike, "a long, b long"),
        ]
        if large.isEmpty():
            break
        further = F.expr(f"substring(marks, 1 + pmod(xxhash64(key, {depth}), {HASHES - 1}), 2)")
        rows = large.select(F.xxhash64("key", further).alias("key"), "node", "family", "marks")
    return reduce(DataFrame.union, found)


def _by_chunk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The rows of each (family, chunk) of a partition sorted by them."""
    kept = []
    for batch in batches:
        keys = np.column_stack([np.asarray(batch["family"]), np.asarray(batch["chunk"])])
        cuts = [0, *(np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1).tolist(), len(keys)]
        for a, b in zip(cuts, cuts[1:]):
            part = pa.Table.from_batches([batch.slice(a, b - a)])
            if kept and (kept[0]["family"][0], kept[0]["chunk"][0]) != (part["family"][0], part["chunk"][0]):
                yield pa.concat_tables(kept)
                kept = []
            kept.append(part)
    if kept:
        yield pa.concat_tables(kept)


def linked_sets(sets: list[np.ndarray], asked: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Links that connect whatever sets of at least ``percent`` similarity connect.

    Each set marked in ``asked`` is compared with all others; of several links
    between the same two parts only the first is kept.  Shingles that no other
    set holds bound what two sets can share, so pages that have little more than
    a template in common are told apart by their sizes.
    """
    part = np.arange(len(sets))
    sizes = np.array([len(s) for s in sets])
    _, ids, holders = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    starts = np.append(0, np.cumsum(sizes))
    shared = np.add.reduceat((holders[ids] > 1).astype(np.int64), starts[:-1])
    own = np.zeros(len(holders), bool)
    links = []
    for k in np.flatnonzero(asked).tolist():
        most = np.minimum(shared, shared[k])
        near = np.flatnonzero((100 * most >= percent * (sizes + sizes[k] - most)) & (part != part[k]))
        mine = ids[starts[k] : starts[k + 1]]
        own[mine] = True
        for j in near.tolist():
            if part[j] != part[k]:
                common = np.count_nonzero(own[ids[starts[j] : starts[j + 1]]])
                if 100 * common >= percent * (sizes[j] + sizes[k] - common):
                    part[part == part[j]] = part[k]
                    links.append((k, j))
        own[mine] = False
    return links


def _confirmed(batches: Iterator[pa.RecordBatch], length: int, percent: int) -> Iterator[pa.RecordBatch]:
    """Links within each chunk between full sets that are similar enough."""
    for chunk in _by_chunk(batches):
        chunk = chunk.combine_chunks()
        nodes, asked = np.asarray(chunk["node"]), np.asarray(chunk["asked"])
        sets = shingle_sets(pa.concat_arrays(chunk["text"].chunks), length)
        # A key that stands for several texts brings texts of other nodes along.
        right = [k for k, s in enumerate(sets) if len(s) and set_digest(s) == nodes[k]]
        links = linked_sets([sets[k] for k in right], asked[right], percent) if right else []
        a, b = (nodes[right][[pair[k] for pair in links]] if links else np.zeros(0, np.int64) for k in (0, 1))
        yield pa.record_batch([a, b], ["a", "b"])


def in_blocks(wide: DataFrame, outside: DataFrame) -> DataFrame:
    """Rows of ``wide`` (family, node, n_shingles, text) dealt so that each node of ``outside`` meets its whole family.

    A family's documents and those of them that are outside are both cut into
    blocks of about ``BLOCK_SHINGLES``.  Every chunk pairs one block of each, so
    its size does not depend on the family's.
    """
    blocks = lambda rows: F.greatest(F.ceil(F.sum(rows) / BLOCK_SHINGLES), F.lit(1)).cast("int")
    marked = wide.join(outside.withColumn("asked", F.lit(True)), "node", "left").withColumn("asked", F.coalesce("asked", F.lit(False)))
    counts = marked.groupBy("family").agg(
        blocks(F.col("n_shingles")).alias("blocks"), blocks(F.when(F.col("asked"), F.col("n_shingles")).otherwise(0)).alias("turns"), F.max("asked").alias("any"))
    placed = (
        marked.join(counts.where("any").drop("any"), "family")
        .withColumn("block", F.pmod(F.xxhash64(F.lit(2), "node"), "blocks").cast("int"))
        .withColumn("turn", F.when(F.col("asked"), F.pmod(F.xxhash64(F.lit(3), "node"), "turns")).otherwise(F.col("turns")).cast("int"))
    )
    chunk = lambda block, turn: (block.cast("long") * F.col("turns") + turn).alias("chunk")
    # Of two outside documents, the one with the later turn is met by the other.
    met = placed.where("turn > 0").withColumn("_turn", F.explode(F.sequence(F.lit(0), F.col("turn") - 1)))
    asking = placed.where("asked").withColumn("_block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    columns = lambda at, asked: ["family", at, "node", "text", F.lit(asked).alias("asked")]
    return met.select(columns(chunk(F.col("block"), F.col("_turn")), False)).union(
        asking.select(columns(chunk(F.col("_block"), F.col("turn")), True)))


def near_copies(docs: DataFrame, length: int = 2, percent: int = 80) -> DataFrame:
    """doc_id, n_shingles, component_id and kept of every row of ``docs`` (doc_id, text).

    Documents are linked if their sets of distinct ``length``-word shingles have
    at least ``percent`` similarity (intersection over union).  component_id is
    the smallest doc_id that links lead to, and the document bearing it is kept.

    Texts without words, null or empty, are linked with nothing.  Equal sets,
    recognised by a 64-bit digest, are one node throughout, so exact copies cost
    nothing after the first step.  Rows without doc_id get component_id of the
    documents they equal, else null, and are never kept.  Repeated rows share a
    component; all of them are kept or none.
    """
    pairs = "a long, b long"
    signed = saved(
        docs.select("doc_id", "text").mapInArrow(
            lambda batches: _signed(batches, length),
            f"doc_id {dict(docs.dtypes)['doc_id']}, n_shingles long, node long, left array<long>, right array<long>, marks binary",
        ),
        "signed",
    )
    nodes = saved(
        signed.where("n_shingles > 0").groupBy("node")
        .agg(F.min("doc_id").alias("doc_id"), *[F.first(c).alias(c) for c in ("n_shingles", "left", "right", "marks")]),
        "nodes",
    )
    key = F.expr("explode(flatten(transform(left, (l, i) -> transform(right, (r, j) -> xxhash64(i, l, j, r)))))")
    keys = nodes.select(key.alias("key"), "node")
    least = keys.groupBy("key").agg(F.min("node").alias("b"), F.count("*").alias("n")).where("n > 1")
    shared = saved(keys.join(least, "key"), "shared_keys")
    candidates = shared.where("node != b").select(F.col("node").alias("a"), "b").distinct()
    marks = nodes.select("node", "marks")
    likely = saved(
        candidates.join(marks.withColumnRenamed("node", "a"), "a")
        .join(marks.select(F.col("node").alias("b"), F.col("marks").alias("marks_b")), "b")
        .mapInArrow(_alike, pairs),
        "likely",
    )
    families = lambda links: saved(components(links).select("node", F.col("root").alias("family")), "families")
    family = families(likely)
    more = saved(crowded_pairs(shared.where("n > 2").select("key", "node"), family, marks), "crowded_pairs")
    if not more.isEmpty():
        family = families(likely.union(more))
    sizes = family.groupBy("family").agg(F.ceil(F.count("*") / CHUNK_DOCS).cast("int").alias("chunks"))
    placed = saved(
        docs.select("doc_id", "text")
        .join(nodes.select("node", "doc_id", "n_shingles").join(family, "node").join(sizes, "family"), "doc_id")
        .select("family", "chunks", F.pmod(F.xxhash64("node"), "chunks").cast("int").alias("chunk"), "node", "n_shingles", "text"),
        "placed",
    )

    def compared(rows: DataFrame) -> DataFrame:
        sorted_ = rows.select("family", "chunk", "node", "text", "asked").repartition("family", "chunk").sortWithinPartitions("family", "chunk")
        return saved(sorted_.mapInArrow(lambda batches: _confirmed(batches, length, percent), pairs), "confirmed")

    everywhere = F.explode(F.sequence(F.lit(0), F.col("chunks") - 1))
    # A few documents of a family stand in all of its chunks and tie the chunks' parts together.
    pivot = F.pmod(F.xxhash64(F.lit(1), "node"), F.col("chunks") * CHUNK_DOCS) < PIVOTS
    pivots = placed.where("chunks > 1").where(pivot).withColumn("own", F.col("chunk")).withColumn("chunk", everywhere).where("chunk != own").drop("own")
    links = compared(placed.unionByName(pivots).withColumn("asked", F.lit(True)))
    # In families of several chunks, whatever is outside the largest part is compared with the whole family.
    wide = placed.where("chunks > 1")
    parts = saved(
        wide.select("family", "node").join(components(links), "node", "left").withColumn("root", F.coalesce("root", "node")), "parts"
    )
    largest = parts.groupBy("family", "root").count().groupBy("family").agg(F.max_by("root", F.struct("count", "root")).alias("largest"))
    outside = parts.join(largest, "family").where("root != largest").select("node").distinct()
    more = compared(in_blocks(wide, outside))
    roots = components(links.union(more))

    members = signed.select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("node")).alias("node"))
    linked = saved(members.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node")), "members")
    first = linked.where("root is not null").groupBy("root").agg(F.min("doc_id").alias("first"))
    return (
        linked.join(first, "root", "left")
        .withColumn("component_id", F.when(F.col("root").isNull(), F.col("doc_id")).otherwise(F.col("first")))
        .select("doc_id", "n_shingles", "component_id", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(False)).alias("kept"))
    )


def near_copies_among_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Group all documents into near-duplicates: doc_id, n_shingles, component_id and whether the document is kept."""
    return near_copies(read_table(spark, folder, "documents"))
