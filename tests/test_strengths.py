"""Driver strengths against Newton's method on all contests of small invented races."""

import random

import numpy as np

from gridline.operators.strengths import driver_strengths

SCHEMA = "race_id string, result_seq int, track_type string, driver_id string, finishing_position int"


def by_hand(rows):
    races, found = {}, {}
    for race, seq, kind, driver, position in set(rows):
        if driver is not None and position:
            races.setdefault((race, kind), []).append((position, driver))
    for kind in {k for _, k in races}:
        pairs = [(a, b) for (_, k), run in races.items() if k == kind for p, a in run for q, b in run if p < q and a != b]
        names = sorted({d for pair in pairs for d in pair})
        theta = np.zeros(len(names))
        for _ in range(50):
            slope, bend = -theta, np.eye(len(names))
            for a, b in pairs:
                i, j = names.index(a), names.index(b)
                lose = 1 / (1 + np.exp(theta[i] - theta[j]))
                slope[i] += lose
                slope[j] -= lose
                bend[[i, j, i, j], [i, j, j, i]] += lose * (1 - lose) * np.array([1, 1, -1, -1])
            theta = theta + np.linalg.solve(bend, slope)
        for i, name in enumerate(names):
            found[kind, name] = (sum(name in p for p in pairs), sum(name == p[0] for p in pairs), float(np.exp(theta[i])))
    return found


def test_equals_newtons_method(spark):
    rng = random.Random(2)
    rows = []
    for race in range(40):
        kind = rng.choice(["oval", "road", None])
        field = rng.sample(range(14), 8)
        field.sort(key=lambda d: d + rng.gauss(0, 5))
        rows += [(f"r{race}", k, kind, f"d{d}", k + 1) for k, d in enumerate(field)]
    # Odd rows: no driver, no position, a repeated document, a driver listed twice, a tie, strangers, a driver alone.
    rows += [("r0", 8, rows[0][2], None, 9), ("r0", 9, rows[0][2], "x", 0), ("r0", 10, rows[0][2], "y", None)] + rows[:8]
    rows += [("a", 0, "oval", "d1", 1), ("a", 1, "oval", "d1", 4), ("a", 2, "oval", "d2", 4), ("a", 3, "oval", "d3", 2)]
    rows += [("b", 0, "dirt", "p", 1), ("b", 1, "dirt", "q", 2), ("c", 0, "dirt", "s", 1)]
    got = {(r.track_type, r.driver_id): r for r in driver_strengths(spark.createDataFrame(rows, SCHEMA)).collect()}
    want = by_hand(rows)
    assert got.keys() == want.keys()
    for key, (contests, wins, strength) in want.items():
        assert (got[key].contests, got[key].wins) == (contests, wins)
        assert abs(got[key].strength / strength - 1) < 1e-4


def test_no_contests(spark):
    assert driver_strengths(spark.createDataFrame([("a", 0, "oval", "d1", 1)], SCHEMA)).count() == 0
