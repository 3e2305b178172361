from collections import Counter, defaultdict

import pytest

from gridline.llm.mixing import mix_plan, mixed, source_targets
from gridline.llm.sharding import interleaved


def test_targets_by_hand(spark):
    sizes = spark.createDataFrame([(1, "a", 10), (2, "b", 300), (3, "c", 90), (4, None, 0), (5, "b", 100)], "doc_id long, source string, size long")
    got = {r.source: (r.source_size, r.target) for r in source_targets(sizes).collect()}
    # 750 words to share: a is full at 20, then c at 180; b takes the rest.
    assert got == {"a": (10, 20.0), "b": (400, 550.0), "c": (90, 180.0), None: (0, 0.0)}


def test_mix_comes_near_its_targets(spark):
    rows = [(i, f"s{i % 3 if i % 2 else 0}", 50 + i % 40) for i in range(6_000)]
    plan = mix_plan(spark.createDataFrame(rows, "doc_id long, source string, size long"))
    taken, target = Counter(), {}
    for r in plan.collect():
        assert 0 <= r.copies <= 2
        taken[r.source] += r.size * r.copies
        target[r.source] = r.target
    assert all(abs(taken[s] - target[s]) <= 0.02 * target[s] for s in target)
    assert sorted(plan.collect()) == sorted(plan.collect())


def test_mix_of_odd_rows(spark):
    docs = spark.createDataFrame([(1, "a b", None, 7), (2, None, "x", 7), (None, "c", "x", 7), (3, "d e f", "x", 7)], "doc_id long, text string, source string, copies int")
    got = mixed(docs).collect()
    assert {tuple(r) for r in got} <= {tuple(r) for r in docs.collect()}
    assert mixed(docs.limit(0)).count() == 0


def test_repeated_and_unnamed_rows_are_mixed_one_by_one(spark):
    rows = [(1, "a b c", "x")] * 40 + [(None, f"d e f{k}", "x") for k in range(40)]
    got = Counter(r.doc_id for r in mixed(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect())
    assert 40 <= got[1] <= 80 and 40 <= got[None] <= 80
    assert abs(got[1] + got[None] - 120) <= 3


@pytest.mark.parametrize("rows", [0, 1, 39, 5_003])
def test_shards_match_the_mixture(spark, rows):
    table = [(i, None if i % 7 == 0 else f"s{i % 2}", "x") for i in range(rows)]
    table += table[:20]  # repeated rows
    df = spark.createDataFrame(table, "doc_id long, source string, slot string")
    got = interleaved(df, 40).collect()
    slots = defaultdict(list)
    for r in got:
        slots[r.shard].append(r)
    assert len(got) == len(table) and set(slots) <= set(range(40))
    counts = [len(slots[k]) for k in range(40)]
    assert max(counts) - min(counts) <= 1
    for own in slots.values():
        assert sorted(r.slot for r in own) == list(range(len(own)))
    if rows > 1_000:
        whole = Counter(s for _, s, _ in table)
        for own in slots.values():
            assert all(abs(n - whole[s] / 40) <= 2 for s, n in Counter(r.source for r in own).items())
