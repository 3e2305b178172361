import numpy as np

from gridline.llm import neighbours
from gridline.llm.neighbours import VantageTree, nearest


def by_hand(rows, queries, k):
    sound = lambda v: v is not None and all(x is not None and np.isfinite(x) for x in v) and any(v)
    rows = [(i, v) for i, v in rows if i is not None and sound(v)]
    for q, w in queries:
        if sound(w):
            found = sorted((-float(np.dot(np.float64(v), np.float64(w))), i) for i, v in rows if i != q)[:k]
            yield from ((q, n + 1, i, -s) for n, (s, i) in enumerate(found))


def test_equals_brute_force(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "SHARD_ROWS", 150)
    rng = np.random.default_rng(2)
    # Whole numbers make exact ties; one vector is common.
    rows = [(i, [float(x) for x in rng.integers(-3, 4, 6)]) for i in range(400)] + [(i, [1.0, 2.0, 3.0, 0.0, 0.0, 1.0]) for i in range(400, 460)]
    rows += [(900, None), (901, [0.0] * 6), (902, [1.0, None, 1.0, 1.0, 1.0, 1.0]), (903, [float("nan")] * 6), (904, [float("inf")] * 6)]
    df = spark.createDataFrame(rows, "vec_id long, vector array<double>")
    asked = [r for r in rows if r[0] % 20 == 0]
    got = sorted(tuple(r) for r in nearest(df, df.where("vec_id % 20 = 0"), 7).collect())
    assert got == sorted(by_hand(rows, asked, 7))
    assert nearest(df.limit(0), df, 7).count() == 0


def test_larger_factor_skips_more_and_finds_most():
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(4_000, 4))
    tree = VantageTree(vectors, leaf=16)
    exact, quick = (set(zip(*map(np.ndarray.tolist, tree.search(vectors[:50], 5, factor)))) for factor in (1.0, 1.5))
    away = ((vectors[:50, None] - vectors) ** 2).sum(axis=2)
    truth = {(q, v) for q in range(50) for v in np.argsort(away[q])[:5].tolist()}
    assert truth <= exact
    assert len(truth & quick) >= 0.9 * len(truth)
