import random

import numpy as np
import pytest

from gridline.operators.quantiles import exact_quantiles


def test_equals_numpy(spark):
    rng = random.Random(5)
    groups = {"many": [rng.gauss(0, 5) for _ in range(501)], "ties": [float(rng.randrange(4)) for _ in range(100)],
              "one": [7.5], "same": [2.0] * 9, "skewed": [0.0] * 50 + [1e9] + [0.001 * k for k in range(49)]}
    rows = [(g, v) for g, values in groups.items() for v in values] + [("none", None), ("one", None)]
    df = spark.createDataFrame(rows, "g string, v double")
    got = {(r.g, r.share): r.quantile for r in exact_quantiles(df, "g", "v", (0.25, 0.5, 0.75), ranges=7).collect()}
    want = {(g, q): float(np.quantile(v, q)) for g, v in groups.items() for q in (0.25, 0.5, 0.75)}
    assert got == pytest.approx(want)


def test_outliers_leave_the_ranges_even(spark, monkeypatch):
    from gridline.operators import quantiles

    seen = []
    monkeypatch.setattr(quantiles, "materialize", lambda df: seen.append(df) or df)
    values = [*range(2_000), 1e300, -1e300]
    df = spark.createDataFrame([("a", float(v)) for v in values], "k string, x double")
    got = {r.share: r.quantile for r in quantiles.exact_quantiles(df, "k", "x", (0.25, 0.5), 50).collect()}
    assert got == {0.25: 499.25, 0.5: 999.5} and len(seen) == 1
