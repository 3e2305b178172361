"""Finishing-position models: tree regressors per track type, scoring and error.

Every track type with enough training rows gets its own models.  Independent
fits are submitted together from a thread pool.  Scoring sends each row through
the models of its segment; races of an unmodelled segment keep null predictions
(zero probabilities later).
"""

from __future__ import annotations

import math
from concurrent.futures import ThreadPoolExecutor
from dataclasses import asdict

import numpy as np
import pandas as pd
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridline.functions.columns import clip
from gridline.operators import prep
from gridline.operators.trees import TREE_SCHEMA, TreeModel, TreeSpec, bin_edges, fit_trees

SEED = 42
LABEL = "finishing_position"
FEATURES_COL = "features"
POSITION_RANGE = (1.0, 40.0)
# Training rows that one task keeps; larger segments are fitted by several tasks side by side.
ROWS_PER_TASK = 5_000_000

# Model inputs of the ensemble trainer: twelve numeric features, then five label codes.
ENSEMBLE_FEATURES = (*prep.NUMERIC_FEATURES, *[f"{c}_encoded" for c in prep.CATEGORICAL_FEATURES])
# Numeric inputs of the baseline trainer, in model order (label codes follow).
BASELINE_NUMERIC = (
    "start_position", "prior_races_count", "prior_avg_speed", "prior_avg_finish_position",
    "prior_dnf_rate", "prior_speed_consistency", "prior_avg_laps_completed", "prior_avg_pit_stops",
    "track_races_history", "track_avg_speed", "track_avg_finish_position",
    "team_avg_speed", "team_avg_finish_position", "team_races_count",
    "manufacturer_avg_speed", "manufacturer_avg_finish_position", "manufacturer_races_count",
    "track_distance_miles", "track_laps", "points_eligible", "in_chase",
    "form_last_3", "form_last_5", "form_last_10", "team_momentum",
    "manu_track_type_avg", "win_rate_track_type",
)
BASELINE_FEATURES = (*BASELINE_NUMERIC, *[f"{c}_encoded" for c in prep.CATEGORICAL_FEATURES])


# The four ensemble members: three boosted (300 trees, depth 6, rate 0.05, rows 0.8;
# two with column sampling 0.8, told apart by seed) and a 300-tree depth-8 forest.
ENSEMBLE = {
    "xgboost": TreeSpec("gbt", 300, 6, 0.05, 0.8, "0.8", seed=SEED),
    "lightgbm": TreeSpec("gbt", 300, 6, 0.05, 0.8, "0.8", seed=SEED + 1),
    "random_forest": TreeSpec("forest", 300, 8, min_instances=2, seed=SEED),
    "gradient_boosting": TreeSpec("gbt", 300, 6, 0.05, 0.8, "all", seed=SEED),
}
# Top-5 specialist per track type; any other type uses the intermediate settings.
SPECIALISTS = {
    "Short Track": TreeSpec("gbt", 500, 10, 0.03, 0.8, "0.8", seed=SEED),
    "Road Course": ENSEMBLE["xgboost"],
    "Superspeedway": ENSEMBLE["random_forest"],
    "Intermediate": ENSEMBLE["xgboost"],
}
DEFAULT_SPECIALIST = SPECIALISTS["Intermediate"]
# The baseline trainer's single boosted model per track type.
BASELINE = TreeSpec("gbt", 300, 6, 0.05, 0.8, "0.8", seed=SEED)
SPECIALIST = "top5"


def ensemble_plan(segments) -> dict[tuple[str, str], TreeSpec]:
    return {(s, m): spec for s in segments for m, spec in ENSEMBLE.items()}


def specialist_plan(segments) -> dict[tuple[str, str], TreeSpec]:
    return {(s, SPECIALIST): SPECIALISTS.get(s, DEFAULT_SPECIALIST) for s in segments}


def baseline_plan(segments) -> dict[tuple[str, str], TreeSpec]:
    return {(s, "xgboost"): BASELINE for s in segments}


def assemble(rows: DataFrame, features) -> DataFrame:
    """Add the ``features`` array; the trees sort nulls above all values."""
    return rows.withColumns({f: F.col(f).cast("double") for f in features}).withColumn(FEATURES_COL, F.array(*features))


def fit_models(train: DataFrame, plan: dict[tuple[str, str], TreeSpec], segment: str = "track_type",
               max_parallel: int = 16, rows_per_task: int = ROWS_PER_TASK) -> dict[tuple[str, str], TreeModel]:
    """Fit every (segment, member) of ``plan`` on that segment's training rows.

    ``train`` needs the ``features`` array and the label.  The rows are cached
    once; members with the same settings share one fit.  The fits are submitted
    from a thread pool, those with the most rows, trees and levels first, as they end last.
    """
    rows = train.select(segment, FEATURES_COL, F.col(LABEL).cast("double").alias(LABEL)).persist(StorageLevel.MEMORY_AND_DISK)
    sizes = {r[segment]: r["count"] for r in rows.groupBy(segment).count().collect()}
    edges = bin_edges(rows, segment, FEATURES_COL)

    def fit(key):
        seg, spec = key
        part = rows.where(F.col(segment) == seg)
        return key, fit_trees(part, FEATURES_COL, LABEL, edges[seg], spec, math.ceil(sizes[seg] / rows_per_task))

    distinct = sorted({(s, spec) for (s, _), spec in plan.items()}, key=lambda key: (sizes[key[0]] * key[1].trees * key[1].depth, key[0]), reverse=True)
    try:
        with ThreadPoolExecutor(max_workers=max(1, min(max_parallel, len(distinct)))) as pool:
            fitted = dict(pool.map(fit, distinct))
        return {(s, member): fitted[s, spec] for (s, member), spec in plan.items()}
    finally:
        rows.unpersist()


def model_table(spark, models: dict[tuple[str, str], object], plan: dict[tuple[str, str], TreeSpec]) -> DataFrame:
    """One row per fitted model: segment, member, settings and tree sizes."""
    rows = []
    for (seg, member), model in sorted(models.items()):
        spec = plan[(seg, member)]
        rows.append((seg, member, spec.algorithm, spec.trees, spec.depth, float(spec.step), float(spec.subsample),
                     spec.feature_subset, spec.seed, len(model.starts) - 1, len(model.feature)))
    return spark.createDataFrame(rows, (
        "track_type string, member string, algorithm string, trees int, max_depth int, step double, "
        "subsample double, feature_subset string, seed int, fitted_trees int, total_nodes int"))


def predict_members(rows: DataFrame, models: dict[tuple[str, str], TreeModel], members,
                    segment: str = "track_type") -> DataFrame:
    """``pred_<member>`` for every member, from the models of each row's segment (null when none).

    The models are sent to every executor once; their size follows from the
    number and depth of their trees, not from the data.
    """
    if not models:
        return rows.withColumns({f"pred_{m}": F.lit(None).cast("double") for m in members})
    shared = rows.sparkSession.sparkContext.broadcast({key: model for key, model in models.items() if key[1] in members})

    @F.pandas_udf(", ".join(f"`{m}` double" for m in members))
    def predict(segments: pd.Series, features: pd.Series) -> pd.DataFrame:
        out = pd.DataFrame(np.nan, index=segments.index, columns=list(members))
        for name, at in segments.groupby(segments).groups.items():
            own = [m for m in members if (name, m) in shared.value]
            x = np.array(features[at].tolist(), float) if own else None
            found = {}  # Members may share a model.
            for m in own:
                model = shared.value[name, m]
                if id(model) not in found:
                    found[id(model)] = model.predict(x)
                out.loc[at, m] = found[id(model)]
        return out

    scored = rows.withColumn("_members", predict(segment, FEATURES_COL))
    return scored.withColumns({f"pred_{m}": F.nanvl(f"_members.{m}", F.lit(None).cast("double")) for m in members}).drop("_members")


def with_positions(scored: DataFrame, members, specialist: str | None = SPECIALIST) -> DataFrame:
    """``raw_pred`` = member mean, ``pred`` = clipped to 1..40, ``top5_pred`` = clipped specialist or ``pred``."""
    lo, hi = POSITION_RANGE
    mean = sum((F.col(f"pred_{m}") for m in members), F.lit(0.0)) / F.lit(float(len(members)))
    out = scored.withColumn("raw_pred", mean).withColumn("pred", clip("raw_pred", lo, hi))
    if specialist and f"pred_{specialist}" in scored.columns:
        return out.withColumn("top5_pred", F.coalesce(clip(f"pred_{specialist}", lo, hi), F.col("pred")))
    return out.withColumn("top5_pred", F.col("pred"))


def training_mae(scored: DataFrame, members, segment: str = "track_type") -> DataFrame:
    """Mean absolute error of each member's unclipped predictions per segment."""
    long = scored.select(segment, F.col(LABEL).cast("double").alias("y"), F.explode(F.array(*[
        F.struct(F.lit(m).alias("member"), F.col(f"pred_{m}").alias("p")) for m in members
    ])).alias("x")).where(F.col("x.p").isNotNull())
    return long.groupBy(segment, "x.member").agg(
        F.count(F.lit(1)).alias("rows"), F.avg(F.abs(F.col("y") - F.col("x.p"))).alias("mae")
    ).select(segment, "member", "rows", "mae")


def spec_record(spec: TreeSpec) -> dict:
    return asdict(spec)


def save_model(spark, model: TreeModel, path: str) -> None:
    """Write a model as one row per tree."""
    rows = [(k, *tree) for k, tree in enumerate(model.trees())]
    spark.createDataFrame(rows, f"tree int, {TREE_SCHEMA}").coalesce(1).write.mode("overwrite").parquet(path)


def load_model(spark, path: str) -> TreeModel:
    return TreeModel([tuple(r)[1:] for r in spark.read.parquet(path).orderBy("tree").collect()])
