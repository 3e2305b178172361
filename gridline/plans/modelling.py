"""Training, scoring, calibration, evaluation and the saved model bundle.

``ensemble_inputs`` and ``baseline_inputs`` turn the feeds into model-ready
rows (chronological split, train medians, train label codes, weights, the
feature array), written once to the checkpoint folder.  The fitted models
are tree regressors; everything downstream of them is DataFrame work:
routing rows to their segment's models, blending, probabilities, Platt
calibration, R-precision and the report.  Only fitted parameters (medians,
label codes, eight calibrator pairs, segment names) reach the driver.
"""

from __future__ import annotations

import json
import re
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridline.operators import evaluate, form, models, prep, probability
from gridline.plans import dataset, training
from gridline.session import materialize, path_exists

# Columns of the fact table that the baseline trainer reads; form features are added to them.
BASELINE_COLUMNS = tuple(c for c in dataset.DATASET_COLUMNS if c in {
    *models.BASELINE_NUMERIC, *prep.CATEGORICAL_FEATURES, "race_id", "race_date", "driver_id", "finishing_position", "elapsed_time_seconds"})
START_WEIGHT = prep.FEATURE_WEIGHTS["start_position"]
DEFAULT_MEDIAN = 20.0


@dataclass
class Inputs:
    """Model-ready rows (with ``split`` and ``features``) and what was fitted on train to build them."""

    rows: DataFrame
    medians: dict
    vocab: DataFrame
    segments: list
    features: tuple


def _prepare(rows: DataFrame, numeric, features, weights: bool) -> Inputs:
    rows = prep.with_split(rows, prep.time_split(rows))
    medians = prep.collect_medians(prep.train_medians(rows, numeric))
    rows = prep.impute(rows, medians)
    if weights:
        rows = prep.weight_features(rows)
    vocab = materialize(prep.label_vocabulary(rows))
    rows = materialize(models.assemble(prep.encode(rows, vocab), features))
    segments = sorted(r["track_type"] for r in prep.trainable_segments(rows).collect())
    return Inputs(rows, medians, vocab, segments, tuple(features))


def ensemble_inputs(race_results: DataFrame, race_calendar: DataFrame) -> Inputs:
    """Finisher rows with the 12 weighted numeric features and 5 label codes."""
    rows = training.feature_frame(race_results, race_calendar)
    return _prepare(rows, prep.NUMERIC_FEATURES, models.ENSEMBLE_FEATURES, weights=True)


def baseline_inputs(race_results, race_calendar, entry_lists, qualifying_runs, starting_grids) -> Inputs:
    """Finisher rows of the full fact table with the 27 unweighted numeric features and 5 label codes."""
    facts = dataset.build_race_dataset(race_results, race_calendar, entry_lists, qualifying_runs, starting_grids, BASELINE_COLUMNS)
    rows = materialize(form.with_form_features(materialize(form.finisher_rows(facts))))
    return _prepare(rows, models.BASELINE_NUMERIC, models.BASELINE_FEATURES, weights=False)


def train_rows(inputs: Inputs) -> DataFrame:
    return inputs.rows.where(F.col("split") == "train")


def _zero_unmodelled(rows: DataFrame) -> DataFrame:
    """Rows of a segment without models keep every raw probability at 0."""
    return rows.withColumns({
        f"prob_{t}_{m}": F.when(F.col("pred").isNull(), F.lit(0.0)).otherwise(F.col(f"prob_{t}_{m}"))
        for t in probability.TARGETS for m in probability.METHODS
    })


def score_ensemble(rows: DataFrame, fitted: dict) -> DataFrame:
    """Member predictions, blends and absolute and relative probabilities for every row."""
    members = list(models.ENSEMBLE)
    scored = models.predict_members(rows, fitted, [*members, models.SPECIALIST])
    scored = models.with_positions(scored, members, models.SPECIALIST)
    scored = scored.withColumn("start", F.col("start_position") / F.lit(START_WEIGHT))
    scored = probability.with_blends(scored, "pred", "start", "top5_pred")
    scored = probability.with_relative_probabilities(probability.with_absolute_probabilities(scored))
    return _zero_unmodelled(scored)


def score_baseline(rows: DataFrame, fitted: dict) -> DataFrame:
    """One prediction per row drives all four targets; no blend."""
    scored = models.with_positions(models.predict_members(rows, fitted, ["xgboost"]), ["xgboost"], None)
    inputs = {t: "pred" for t in probability.TARGETS}
    scored = probability.with_absolute_probabilities(scored, inputs)
    scored = probability.with_relative_probabilities(scored, inputs)
    return _zero_unmodelled(scored)


def calibrate(scored: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Fit calibrators on in-sample train scores, apply them to test rows: (coefficients, calibrated test)."""
    coefs = probability.fit_platt(scored.where(F.col("split") == "train"))
    calibrated = probability.with_calibrated(scored.where(F.col("split") == "test"), probability.collect_platt(coefs))
    return coefs, calibrated


def evaluation(test: DataFrame, calibrated: bool) -> DataFrame:
    return evaluate.precision_report(evaluate.race_precision(test, calibrated=calibrated))


# ---------------------------------------------------------------- manifest and bundle

def feature_manifest(spark: SparkSession, medians: dict, vocab: DataFrame, numeric=prep.NUMERIC_FEATURES,
                     categorical=prep.CATEGORICAL_FEATURES, examples: int = 5) -> DataFrame:
    """One row per model input in order: numeric medians as serving defaults, encoder examples."""
    num = spark.createDataFrame(
        [(i, f, float(round(medians[f], 4)) if medians.get(f) is not None else DEFAULT_MEDIAN)
         for i, f in enumerate(numeric)], "position int, feature string, default double")
    num = num.select("position", "feature", F.lit("numeric").alias("kind"), "default",
                     F.lit(None).cast("string").alias("source_column"), F.lit(None).cast("int").alias("example"),
                     F.lit(None).cast("array<string>").alias("classes"))
    order = spark.createDataFrame([(len(numeric) + i, c) for i, c in enumerate(categorical)],
                                  "position int, column_name string")
    firsts = vocab.where((F.col("code") >= 0) & (F.col("code") < examples)).groupBy("column_name").agg(
        F.sort_array(F.collect_list(F.struct("code", "value"))).alias("x"))
    enc = order.join(firsts, "column_name", "left").select(
        "position", F.concat(F.col("column_name"), F.lit("_encoded")).alias("feature"),
        F.lit("encoded").alias("kind"), F.lit(None).cast("double").alias("default"),
        F.col("column_name").alias("source_column"), F.lit(0).alias("example"),
        F.coalesce(F.transform("x", lambda s: s["value"]), F.array().cast("array<string>")).alias("classes"))
    return num.unionByName(enc)


def write_manifest(manifest: DataFrame, path: str, weights: dict = prep.FEATURE_WEIGHTS) -> None:
    """Write the manifest as one JSON document (features in order, weights, feature count)."""
    doc = manifest.agg(F.sort_array(F.collect_list(F.struct(*manifest.columns))).alias("features")).select(
        F.to_json(F.struct(
            F.col("features"),
            F.create_map(*[x for k, v in weights.items() for x in (F.lit(k), F.lit(float(v)))]).alias("weights"),
            F.size("features").alias("feature_count"))).alias("value"))
    doc.coalesce(1).write.mode("overwrite").text(path)


@dataclass
class Bundle:
    """Everything needed to score later: models, calibrators, encoders, medians and settings."""

    fitted: dict
    specs: dict
    coefs: DataFrame | None
    vocab: DataFrame
    medians: dict
    features: tuple


def save_bundle(spark: SparkSession, bundle: Bundle, path: str) -> DataFrame:
    """Save the bundle under ``path``; returns the listing of what was written."""
    base = path.rstrip("/")
    listing = []
    for (seg, member), model in sorted(bundle.fitted.items()):
        target = f"{base}/models/{_slug(seg)}/{member}"
        models.save_model(spark, model, target)
        listing.append(("model", seg, member, target))
    if bundle.coefs is not None:
        bundle.coefs.write.mode("overwrite").parquet(f"{base}/calibrators")
        listing.append(("calibrators", None, None, f"{base}/calibrators"))
    bundle.vocab.write.mode("overwrite").parquet(f"{base}/encoders")
    listing.append(("encoders", None, None, f"{base}/encoders"))
    prep.medians_table(spark, bundle.medians).write.mode("overwrite").parquet(f"{base}/medians")
    listing.append(("medians", None, None, f"{base}/medians"))
    config = {
        "features": list(bundle.features),
        "weights": prep.FEATURE_WEIGHTS,
        "blend_ratios": probability.BLEND_RATIOS,
        "default_blend": probability.DEFAULT_BLEND,
        "curves": probability.CURVES,
        "models": [{"track_type": s, "member": m, **models.spec_record(spec)}
                   for (s, m), spec in sorted(bundle.specs.items())],
    }
    spark.createDataFrame([(json.dumps(config),)], "value string").coalesce(1).write.mode("overwrite").text(
        f"{base}/config")
    listing.append(("config", None, None, f"{base}/config"))
    manifest = feature_manifest(spark, bundle.medians, bundle.vocab)
    write_manifest(manifest, f"{base}/feature_requirements")
    listing.append(("feature_requirements", None, None, f"{base}/feature_requirements"))
    return spark.createDataFrame(listing, "component string, track_type string, member string, path string")


def load_bundle(spark: SparkSession, path: str) -> Bundle:
    """Read a bundle written by :func:`save_bundle`."""
    base = path.rstrip("/")
    config = json.loads(spark.read.text(f"{base}/config").first()["value"])
    fitted, specs = {}, {}
    for rec in config["models"]:
        seg, member = rec.pop("track_type"), rec.pop("member")
        spec = models.TreeSpec(**rec)
        specs[(seg, member)] = spec
        fitted[(seg, member)] = models.load_model(spark, f"{base}/models/{_slug(seg)}/{member}")
    calibrators = f"{base}/calibrators"
    coefs = spark.read.parquet(calibrators) if path_exists(spark, calibrators) else None
    medians = {r["feature"]: r["median"] for r in spark.read.parquet(f"{base}/medians").collect()}
    return Bundle(fitted, specs, coefs, spark.read.parquet(f"{base}/encoders"), medians, tuple(config["features"]))


def _slug(name: str) -> str:
    """Folder-safe segment name (lower case, underscores)."""
    return re.sub(r"[^a-z0-9]+", "_", name.lower()).strip("_")



def score_with_bundle(rows: DataFrame, bundle: Bundle) -> DataFrame:
    """Score rows that carry the raw model inputs (for example the serving feature rows).

    The bundle's train medians fill gaps, the importance weights apply, its
    label codes encode the categorical inputs (unseen values -1), and its
    models give member predictions, blends and probabilities; calibrated
    probabilities are added when the bundle has calibrators.
    """
    prepared = prep.impute(rows, bundle.medians)
    if tuple(bundle.features) == tuple(models.ENSEMBLE_FEATURES):
        prepared = prep.weight_features(prepared)
    prepared = models.assemble(prep.encode(prepared, bundle.vocab), bundle.features)
    scored = score_ensemble(prepared, bundle.fitted)
    if bundle.coefs is not None:
        scored = probability.with_calibrated(scored, probability.collect_platt(bundle.coefs))
    return scored
