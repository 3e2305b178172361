"""The manifest against a tree built level by level in plain Python."""

import hashlib
import random

from pyspark.sql import functions as F

from gridline.llm.manifest import folded, manifest, proof_digest, row_digest

FIELDS = ["doc_id", "source", "text"]
KIND = "doc_id long, source string, text string"


def joined(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row):
    return joined(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in row])


def tree(nodes):
    """The root of a list of digests, and for each the siblings up to it."""
    way, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for k, place in enumerate(at):
            start = place - place % 16
            way[k] += nodes[start:place] + nodes[place + 1 : start + 16]
            at[k] = place // 16
        nodes = [joined(*nodes[k : k + 16]) for k in range(0, len(nodes), 16)]
    return nodes[0], way


def expected(rows):
    groups = {}
    for row in rows:
        groups.setdefault(row[1], []).append(row)
    names = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    below = {s: tree([leaf(r) for r in sorted(groups[s], key=lambda r: (r[0] is not None, r[0] or 0, leaf(r)))]) for s in names}
    root, above = tree([below[s][0] for s in names])
    out = []
    for s, rest in zip(names, above):
        own = sorted(groups[s], key=lambda r: (r[0] is not None, r[0] or 0, leaf(r)))
        out += [(r[0], leaf(r), below[s][0], root, joined(*way, *rest)) for r, way in zip(own, below[s][1])]
    return sorted(out, key=str)


def built(spark, rows, **more):
    return manifest(spark.createDataFrame(rows, KIND), FIELDS, **more)


def test_same_tree_as_built_in_order(spark):
    rng = random.Random(3)
    ids = rng.sample(range(-500, 3_000), 700) + [1 << 40, (1 << 62) + 5, -(1 << 61), 1 << 21]
    # Thirty sources, one with most rows, some with a single one.
    rows = [(k, "most" if n % 3 else f"s{n % 83}é", f"text {n}") for n, k in enumerate(ids)] + [(7_000, None, "x"), (7_001, "", None)]
    got = built(spark, rows).select("doc_id", "leaf", "subroot", "root", proof_digest(F.col("proof")))
    assert sorted(map(tuple, got.collect()), key=str) == expected(rows)


def test_repeated_and_missing_keys(spark):
    rows = [(None, "a", "x"), (None, "a", "y"), (3, "a", "x"), (3, "a", "x"), (3, "a", None)] * 9 + [(4, "a", ""), (1, "a", "")]
    got = built(spark, rows).select("doc_id", "leaf", "subroot", "root", proof_digest(F.col("proof")))
    assert sorted(map(tuple, got.collect()), key=str) == expected(rows)


def test_altered_rows_miss_the_root(spark):
    rows = [(k, "ab"[k % 2], f"Text {k}") for k in range(300)]
    docs = spark.createDataFrame(rows, KIND).withColumn("other", row_digest(["doc_id", "source", F.lower("text")]))
    got = manifest(docs, FIELDS, carried=["doc_id", "other"]).select(
        (folded(F.col("leaf"), F.col("proof")) == F.col("root")).alias("same"), (folded(F.col("other"), F.col("proof")) == F.col("root")).alias("altered"))
    assert {tuple(r) for r in got.collect()} == {(True, False)}


def test_one_row_and_none(spark):
    one = built(spark, [(1, None, None)]).collect()[0]
    assert one.leaf == one.subroot == one.root == leaf((1, None, None)) and one.proof == []
    assert built(spark, []).count() == 0
