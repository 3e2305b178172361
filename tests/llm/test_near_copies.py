import random

import pyarrow as pa
from pyspark.sql import functions as F

from gridline.llm import near_copies as module
from gridline.llm.components import components
from gridline.llm.near_copies import near_copies, shingle_sets


def by_hand(rows, percent=80):
    """Least linked doc_id of every row by comparing all pairs."""
    sets = {}
    for i, text in rows:
        words = (text or "").encode().lower().split()
        sets[i] = set(zip(words, words[1:])) if len(words) > 1 else set(words)
    root = {i: i for i in sets}

    def find(i):
        return i if root[i] == i else find(root[i])

    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                low, high = sorted((find(a), find(b)))
                root[high] = low
    return {i: (len(s), find(i)) for i, s in sets.items()}


def test_equals_all_pairs(spark, monkeypatch):
    # Small chunks make the large family below span several of them.
    monkeypatch.setattr(module, "CHUNK_DOCS", 16)
    rng = random.Random(3)
    draw = lambda n: [f"w{rng.randrange(5_000)}" for _ in range(n)]
    rows = [(i, " ".join(draw(rng.randint(0, 60)))) for i in range(60)] + [(60, None), (61, ""), (62, "One"), (63, "one"), (64, " ")]
    base = draw(80)
    for i in range(100, 180):  # copies with some words changed, linked in chains
        text = list(base)
        for k in rng.sample(range(80), rng.randint(0, 7)):
            text[k] = f"w{rng.randrange(5_000)}"
        rows.append((i, " ".join(text)))
    rows += [(i, rows[5][1].upper()) for i in range(200, 230)]
    df = spark.createDataFrame(rows, "doc_id long, text string").withColumn("root", F.lit("x"))
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_copies(df).collect()}
    assert got == by_hand(rows)


def test_empty_table_and_missing_ids(spark):
    df = spark.createDataFrame([(None, "a b c"), (4, "a b c"), (4, "a b c"), (None, "d e")], "doc_id long, text string")
    got = sorted(((r.doc_id, r.component_id, r.kept) for r in near_copies(df).collect()), key=str)
    assert got == [(4, 4, True), (4, 4, True), (None, 4, False), (None, None, False)]
    assert near_copies(df.limit(0)).count() == 0


def test_components_of_a_long_path(spark):
    links = spark.range(1, 200).select(F.col("id").alias("a"), (F.col("id") - 1).alias("b"))
    assert {tuple(r) for r in components(links).collect()} == {(k, 0) for k in range(200)}


def test_pages_of_one_template_meet_in_small_chunks(spark, monkeypatch):
    monkeypatch.setattr(module, "CHUNK_DOCS", 16)
    monkeypatch.setattr(module, "BLOCK_SHINGLES", 2_000)
    seen = []
    dealt = module.in_blocks
    monkeypatch.setattr(module, "in_blocks", lambda *tables: seen.append(dealt(*tables)) or seen[-1])
    rng = random.Random(4)
    template = " ".join(f"t{k}" for k in range(80))
    rows = [(i, f"{template} " + " ".join(f"w{rng.randrange(10**6)}" for _ in range(20))) for i in range(300)]
    rows += [(i + 1_000, f"{rows[i][1]} more") for i in range(0, 300, 50)]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_copies(df).collect()}
    assert got == by_hand(rows)
    # About 20 pages on either side, however many the template has.
    assert 0 < max(r["count"] for r in seen[0].groupBy("family", "chunk").count().collect()) < 90


def test_fewer_words_than_a_shingle():
    assert [len(s) for s in shingle_sets(pa.array(["a b", None]), 5)] == [1, 0]


def test_pairs_under_crowded_keys_meet(spark, monkeypatch):
    # Each node's marks are random but for pairs (k, k + 1000) that agree on nine of ten; all stand under the same 40 keys.
    rng = random.Random(5)
    marks = {k: bytes(rng.randrange(256) for _ in range(module.HASHES)) for k in range(60)}
    for k in range(40, 60):
        marks[k + 1_000] = bytes(m if rng.random() < 0.9 else m ^ 1 for m in marks[k])
    nodes = spark.createDataFrame([(k, bytearray(m)) for k, m in marks.items()], "node long, marks binary")
    shared = nodes.select("node").crossJoin(spark.range(40).withColumnRenamed("id", "key"))
    family = spark.createDataFrame([(0, 0), (1, 0)], "node long, family long")
    for crowd in (128, 8):
        monkeypatch.setattr(module, "CROWD", crowd)
        got = {tuple(sorted(r)) for r in module.crowded_pairs(shared, family, nodes).collect()}
        assert got == {(k, k + 1_000) for k in range(40, 60)}
