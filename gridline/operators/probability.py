"""Predicted positions → winner / top-N probabilities, and their calibration."""

from __future__ import annotations

import math
import warnings

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridline.functions.columns import clip, falling_logistic

TARGETS = ("winner", "top3", "top5", "top10")
TARGET_K = {"winner": 1, "top3": 3, "top5": 5, "top10": 10}
METHODS = ("absolute", "relative")
PAIRS = tuple((t, m) for t in TARGETS for m in METHODS)
# Logistic curve (slope a, midpoint b) per target: prob = 100 / (1 + exp(a (x - b))).
CURVES = {"winner": (0.8, 1.5), "top3": (0.6, 3.5), "top5": (0.5, 5.5), "top10": (0.3, 10.5)}
# Blend ratios (winner, top-5) of model prediction vs start position per track type.
BLEND_RATIOS = {
    "Short Track": (0.3, 0.55),
    "Road Course": (0.6, 0.55),
    "Superspeedway": (0.4, 0.6),
}
DEFAULT_BLEND = (0.4, 0.5)
POSITION_RANGE = (1.0, 40.0)
# Which prediction drives each target's probability.
TARGET_INPUT = {"winner": "winner_blend", "top3": "pred", "top5": "top5_blend", "top10": "pred"}


def _ratio(track_type: str, which: int):
    expr = F.lit(DEFAULT_BLEND[which])
    for name, ratios in BLEND_RATIOS.items():
        expr = F.when(F.col(track_type) == name, F.lit(ratios[which])).otherwise(expr)
    return expr


def with_blends(rows: DataFrame, pred: str = "pred", start: str = "start", top5_pred: str | None = None,
                track_type: str = "track_type") -> DataFrame:
    """``winner_blend`` and ``top5_blend``: clip(r * pred + (1 - r) * start, 1, 40) by track type."""
    top5_pred = top5_pred or pred
    lo, hi = POSITION_RANGE
    rw, r5 = _ratio(track_type, 0), _ratio(track_type, 1)
    return rows.withColumns({
        "winner_blend": clip(rw * F.col(pred) + (F.lit(1.0) - rw) * F.col(start), lo, hi),
        "top5_blend": clip(r5 * F.col(top5_pred) + (F.lit(1.0) - r5) * F.col(start), lo, hi),
    })


def with_absolute_probabilities(rows: DataFrame, inputs: dict[str, str] = TARGET_INPUT) -> DataFrame:
    """``prob_<t>_absolute`` from fixed logistic curves of the predicted position."""
    return rows.withColumns({
        f"prob_{t}_absolute": falling_logistic(inputs[t], *CURVES[t]) for t in TARGETS
    })


def average_rank(score: str, race: str = "race_id"):
    """Ascending rank within the race; tied scores share the mean of their positions."""
    w = Window.partitionBy(race).orderBy(score)
    return (F.rank().over(w) + F.count(F.lit(1)).over(w)) / F.lit(2.0)


def with_relative_probabilities(rows: DataFrame, inputs: dict[str, str] = TARGET_INPUT,
                                race: str = "race_id") -> DataFrame:
    """``prob_<t>_relative`` from each row's rank of the predicted position in its race."""
    n = F.count(F.lit(1)).over(Window.partitionBy(race))
    rows = rows.withColumn("_n", n)
    cols = {}
    for t in TARGETS:
        r = average_rank(inputs[t], race)
        k = TARGET_K[t]
        if t == "winner":
            cols[f"prob_{t}_relative"] = F.when(r <= 1, F.lit(100.0)).otherwise(F.lit(50.0) / r)
        else:
            cols[f"prob_{t}_relative"] = F.when(r <= k, F.lit(100.0)).otherwise(
                F.lit(100.0) * (F.lit(1.0) - (r - F.lit(float(k))) / (F.col("_n") - F.lit(float(k)))))
    return rows.withColumns(cols).drop("_n")


# ---------------------------------------------------------------- Platt calibration

def _long_probabilities(rows: DataFrame) -> DataFrame:
    return rows.select(F.explode(F.array(*[
        F.struct(F.lit(k).alias("pair"), (F.col(f"prob_{t}_{m}") / F.lit(100.0)).alias("z"),
                 F.col(f"target_{t}").cast("double").alias("y"))
        for k, (t, m) in enumerate(PAIRS)
    ])).alias("x")).select("x.*")


def fit_platt(rows: DataFrame, max_iter: int = 100, tol: float = 1e-12) -> DataFrame:
    """One-feature logistic calibrators of each 0/1 target on probability / 100.

    Minimises 0.5 * coef^2 + sum of log-losses (intercept unpenalised) for
    all eight (target, method) pairs at once by Newton's method: every
    iteration is one grouped aggregate of gradient and Hessian sums, so the
    rows are scanned in parallel and only eight pairs of numbers reach the
    driver.
    """
    spark = rows.sparkSession
    long = _long_probabilities(rows).where(F.col("z").isNotNull() & F.col("y").isNotNull())
    long = long.persist()
    params = {p: (0.0, 0.0) for p in PAIRS}
    counts = {}
    for _ in range(max_iter):
        # Each row finds its parameters by number: comparing names would take longer than the sums.
        cw, cb = (F.get(F.array(*[F.lit(params[p][k]) for p in PAIRS]), F.col("pair")) for k in range(2))
        s = cw * F.col("z") + cb
        p = F.lit(1.0) / (F.lit(1.0) + F.exp(-s))
        q = p * (F.lit(1.0) - p)
        stats = long.groupBy("pair").agg(
            F.count(F.lit(1)).alias("n"),
            F.sum((p - F.col("y")) * F.col("z")).alias("gw"),
            F.sum(p - F.col("y")).alias("gb"),
            F.sum(q * F.col("z") * F.col("z")).alias("hww"),
            F.sum(q * F.col("z")).alias("hwb"),
            F.sum(q).alias("hbb"),
        ).collect()
        biggest = 0.0
        for r in stats:
            key = PAIRS[r["pair"]]
            w, b = params[key]
            counts[key] = r["n"]
            gw, gb = w + r["gw"], r["gb"]
            hww, hwb, hbb = 1.0 + r["hww"], r["hwb"], r["hbb"]
            det = hww * hbb - hwb * hwb
            if det <= 1e-300:
                dw, db = gw / hww, (gb / hbb if hbb > 1e-300 else 0.0)
            else:
                dw = (hbb * gw - hwb * gb) / det
                db = (hww * gb - hwb * gw) / det
            step = math.hypot(dw, db)
            if step > 10.0:
                dw, db = dw * 10.0 / step, db * 10.0 / step
            params[key] = (w - dw, b - db)
            biggest = max(biggest, abs(dw), abs(db))
        if biggest < tol:
            break
    else:
        warnings.warn(f"calibrators still moved by {biggest:.1e} after {max_iter} steps", stacklevel=2)
    long.unpersist()
    data = [(t, m, params[(t, m)][0], params[(t, m)][1], int(counts.get((t, m), 0))) for t, m in PAIRS]
    return spark.createDataFrame(data, "target string, method string, coef double, intercept double, rows long")


def collect_platt(coefs: DataFrame) -> dict[tuple[str, str], tuple[float, float]]:
    return {(r["target"], r["method"]): (r["coef"], r["intercept"]) for r in coefs.collect()}


def with_calibrated(rows: DataFrame, coefs: dict[tuple[str, str], tuple[float, float]]) -> DataFrame:
    """``prob_<t>_<m>_calibrated`` = 100 * sigmoid(coef * prob / 100 + intercept)."""
    cols = {}
    for t in TARGETS:
        for m in METHODS:
            w, b = coefs[(t, m)]
            z = F.lit(w) * F.col(f"prob_{t}_{m}") / F.lit(100.0) + F.lit(b)
            cols[f"prob_{t}_{m}_calibrated"] = F.lit(100.0) / (F.lit(1.0) + F.exp(-z))
    return rows.withColumns(cols)
