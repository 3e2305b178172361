"""Model plumbing on real tables with small trees: held-out skill, save/load and the manifest.

The full tree settings are exercised by the registered queries; here
small trees keep the checks quick while every step of the chain runs.
"""

import os

import pytest
from pyspark.sql import functions as F

from gridline import jobs
from gridline.operators import models, prep
from gridline.plans import modelling

SMALL_GBT = models.TreeSpec("gbt", 8, 3, 0.3, 1.0, "all")
SMALL_FOREST = models.TreeSpec("forest", 10, 4)


@pytest.fixture(scope="module")
def fitted(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    rr = spark.read.parquet(f"{folder}/race_results.parquet")
    cal = spark.read.parquet(f"{folder}/race_calendar.parquet")
    inputs = modelling.ensemble_inputs(rr, cal)
    plan = {}
    for s in inputs.segments:
        for m in models.ENSEMBLE:
            plan[(s, m)] = SMALL_FOREST if m == "random_forest" else SMALL_GBT
        plan[(s, models.SPECIALIST)] = SMALL_GBT
    return inputs, plan, models.fit_models(modelling.train_rows(inputs), plan)


def test_segments_have_enough_rows(fitted):
    inputs, _, _ = fitted
    counts = {r["track_type"]: r["train_rows"] for r in prep.trainable_segments(inputs.rows).collect()}
    assert set(counts) == set(inputs.segments)
    assert all(n >= prep.MIN_SEGMENT_ROWS for n in counts.values())


def test_fitted_segments_beat_constant_on_built_rows(spark):
    """Rows built here carry a known signal (position grows with x1); held-out rows must show skill."""
    import random

    rnd = random.Random(11)
    rows = []
    for i in range(800):
        seg = "Oval" if i % 2 else "Street"
        x1, x2 = rnd.random(), rnd.random()
        pos = 1 + int(30 * x1 + (8 * x2 if seg == "Oval" else 0) + rnd.random() * 3)
        rows.append((i, seg, x1, x2, None if i % 97 == 0 else rnd.random(), pos, "train" if i < 600 else "test"))
    # A segment too small to model and a null segment: both keep null predictions.
    rows += [(900, "Dirt", 0.5, 0.5, 0.5, 10, "test"), (901, None, 0.5, 0.5, 0.5, 10, "test")]
    df = spark.createDataFrame(rows, "rid int, track_type string, x1 double, x2 double, x3 double, "
                                     "finishing_position int, split string")
    df = models.assemble(df.fillna({"x3": 0.5}), ["x1", "x2", "x3"])
    plan = {(s, m): SMALL_GBT for s in ("Oval", "Street") for m in ("a", "b")}
    fitted_ = models.fit_models(df.where("split = 'train'"), plan)
    scored = models.with_positions(models.predict_members(df, fitted_, ["a", "b"]), ["a", "b"], None)
    assert scored.count() == df.count()
    test = scored.where("split = 'test' AND pred IS NOT NULL")
    mean = df.where("split = 'train'").agg(F.avg("finishing_position")).first()[0]
    err = test.agg(F.avg(F.abs(F.col("finishing_position") - F.col("pred"))).alias("m"),
                   F.avg(F.abs(F.col("finishing_position") - F.lit(mean))).alias("c")).first()
    assert err["m"] < 0.5 * err["c"]
    assert scored.where("rid >= 900 AND pred IS NOT NULL").count() == 0
    assert scored.where("pred < 1 OR pred > 40").count() == 0


def test_probabilities_in_range_and_unmodelled_zero(fitted):
    inputs, _, models_ = fitted
    scored = modelling.score_ensemble(inputs.rows, models_)
    probs = [c for c in scored.columns if c.startswith("prob_")]
    assert len(probs) == 8
    bad = scored.where(" OR ".join(f"({c} < 0 OR {c} > 100 OR {c} IS NULL)" for c in probs)).count()
    assert bad == 0
    unmodelled = scored.where(~F.col("track_type").isin(*inputs.segments))
    assert unmodelled.where(" OR ".join(f"{c} <> 0" for c in probs)).count() == 0


def test_bundle_round_trip_scores_the_same(spark, fitted, tmp_path):
    inputs, plan, models_ = fitted
    scored = modelling.score_ensemble(inputs.rows, models_)
    coefs, _ = modelling.calibrate(scored)
    bundle = modelling.Bundle(models_, plan, coefs, inputs.vocab, inputs.medians, inputs.features)
    listing = modelling.save_bundle(spark, bundle, str(tmp_path / "bundle"))
    assert {r["component"] for r in listing.collect()} >= {"model", "calibrators", "encoders", "medians", "config",
                                                           "feature_requirements"}
    loaded = modelling.load_bundle(spark, str(tmp_path / "bundle"))
    again = modelling.score_ensemble(inputs.rows, loaded.fitted)
    a = {(r["race_id"], r["result_seq"]): r["pred"] for r in scored.select("race_id", "result_seq", "pred").collect()}
    b = {(r["race_id"], r["result_seq"]): r["pred"] for r in again.select("race_id", "result_seq", "pred").collect()}
    assert a == b
    assert loaded.medians == inputs.medians
    doc = spark.read.text(str(tmp_path / "bundle" / "feature_requirements")).collect()
    assert len(doc) == 1 and '"feature_count":17' in doc[0]["value"]


def test_manifest_matches_medians_and_codes(spark, fitted):
    inputs, _, _ = fitted
    man = {r["position"]: r for r in modelling.feature_manifest(spark, inputs.medians, inputs.vocab).collect()}
    assert sorted(man) == list(range(17))
    for i, f in enumerate(prep.NUMERIC_FEATURES):
        m = inputs.medians[f]
        assert man[i]["feature"] == f and man[i]["default"] == (round(m, 4) if m is not None else 20.0)
    codes = {(r["column_name"], r["code"]): r["value"] for r in inputs.vocab.where("code >= 0").collect()}
    for j, c in enumerate(prep.CATEGORICAL_FEATURES):
        row = man[12 + j]
        assert row["source_column"] == c and row["example"] == 0
        assert row["classes"] == [codes[(c, k)] for k in range(5) if (c, k) in codes]


def test_bundle_scores_serving_rows(spark, data_root, fitted, tmp_path):
    from gridline import jobs

    inputs, plan, models_ = fitted
    scored = modelling.score_ensemble(inputs.rows, models_)
    coefs, _ = modelling.calibrate(scored)
    modelling.save_bundle(spark, modelling.Bundle(models_, plan, coefs, inputs.vocab, inputs.medians,
                                                  inputs.features), str(tmp_path / "b"))
    bundle = modelling.load_bundle(spark, str(tmp_path / "b"))
    upcoming = jobs.upcoming_race_features(spark, os.path.join(data_root, "sf0.01"))
    out = modelling.score_with_bundle(upcoming, bundle)
    assert out.count() == upcoming.count() > 0
    modelled = out.where(F.col("track_type").isin(*inputs.segments))
    assert modelled.where("pred IS NULL OR prob_winner_absolute_calibrated IS NULL").count() == 0
    assert out.where("prob_top5_relative < 0 OR prob_top5_relative > 100").count() == 0


def test_text_and_times_are_no_numeric_inputs(spark, data_root):
    from gridline import jobs

    folder = os.path.join(data_root, "sf0.001")
    whole = jobs.model_matrix(spark, folder)
    some = jobs.model_matrix(spark, folder, ["start_position", "team", "race_date", "no_such_column"])
    assert [c for c in whole.columns if c not in some.columns] == [f for f in prep.NUMERIC_FEATURES if f != "start_position"]
    assert some.exceptAll(whole.select(some.columns)).count() == 0


def test_weights_scale_filled_features(spark, data_root):
    from gridline import jobs

    folder = os.path.join(data_root, "sf0.001")
    plain = {(r.race_id, r.result_seq): r for r in jobs.track_form(spark, folder).collect()}
    rows = jobs.weight_features(spark, folder).collect()
    assert len(rows) == len(plain) > 0
    for r in rows:
        finish = plain[r.race_id, r.result_seq].track_avg_finish_position
        assert r.track_avg_finish_position == pytest.approx(1.3 * finish)


def test_trees_walked_in_step_predict_as_one_by_one():
    import numpy as np

    from gridline.operators.trees import TreeModel

    deep = ([1, -1, 0, -1, -1], [0.5, 0.0, 2.0, 0.0, 0.0], [1, 0, 3, 0, 0], [0.0, 1.0, 0.0, 2.0, 4.0])
    model = TreeModel([([-1], [0.0], [0], [10.0]), deep])
    rows = np.array([[9.0, 0.5], [2.0, 0.6], [3.0, 0.6], [np.nan, np.nan], [0.0, np.nan]])
    assert model.predict(rows).tolist() == [11.0, 12.0, 14.0, 14.0, 12.0]


def _grown(order, depth=4):
    import numpy as np

    from gridline.operators import trees

    k = np.arange(6_000)[order]
    x = np.column_stack([k % 61, k * k % 97, k % 7, k * 31 % 89]).astype(float)
    edges = [np.unique(np.quantile(x[:, f], np.arange(1, 40) / 40))[:-1] for f in range(4)]
    spec = trees.TreeSpec("gbt", 3, depth, 0.1)
    return list(trees.grow_model(trees.binned(x, edges), 0.1 * x[:, 0] + x[:, 1] / 3, k.astype(np.uint64), edges, spec, lambda sums: sums))


def test_trees_do_not_depend_on_the_order_of_rows():
    import numpy as np

    for one, other in zip(_grown(slice(None))[1:], _grown(slice(None, None, -1))[1:]):
        assert [part.tolist() for part in one[:3]] == [part.tolist() for part in other[:3]]
        assert np.allclose(one[3], other[3], rtol=1e-9)


def test_only_the_smaller_of_two_sibling_nodes_is_counted(monkeypatch):
    import numpy as np

    counted, bincount = [], np.bincount
    monkeypatch.setattr(np, "bincount", lambda cells, *more: counted.append(len(cells)) or bincount(cells, *more))
    _grown(slice(None), depth=5)
    all_rows = 3 * 6_000 * 4 * 2
    assert sum(counted) <= all_rows * (1 + 4 / 2)


def test_deep_trees_are_walked_only_below_their_first_levels():
    import numpy as np

    from gridline.operators import trees

    grown = _grown(slice(None), depth=9)
    model = trees.TreeModel(grown)
    rows = np.random.default_rng(3).uniform(-5, 100, (300, 4))
    rows[::7, 1] = np.nan

    def walked(row):
        total = 0.0
        for feature, threshold, left, value in grown:
            node = 0
            while feature[node] >= 0:
                x = row[feature[node]]
                node = left[node] + int(np.isnan(x) or x > threshold[node])
            total += value[node]
        return total

    assert np.allclose(model.predict(rows), [walked(row) for row in rows], rtol=1e-12)
    assert model._prepare()[-1] == 9 - trees.TOP
    assert trees.TreeModel(_grown(slice(None), depth=6))._prepare()[-1] == 0


def test_calibration_numbers_its_pairs_instead_of_naming_them(spark):
    from gridline.operators import probability

    columns = [f"{x} double" for t in probability.TARGETS for x in (f"prob_{t}_absolute", f"prob_{t}_relative", f"target_{t}")]
    rows = spark.createDataFrame([(80.0, 60.0, 1.0) * 4, (20.0, 40.0, 0.0) * 4], ", ".join(columns))
    assert dict(probability._long_probabilities(rows).dtypes) == {"pair": "int", "z": "double", "y": "double"}
    fitted = {(r.target, r.method): r for r in probability.fit_platt(rows).collect()}
    assert len(fitted) == 8 and all(r.rows == 2 and r.coef > 0 for r in fitted.values())
    assert fitted["winner", "absolute"].coef > fitted["winner", "relative"].coef


def test_segments_of_millions_of_rows_need_no_waiting_tasks(spark, monkeypatch):
    tasks = []
    monkeypatch.setattr(models, "fit_trees", lambda *given: tasks.append(given[-1]))
    rows = spark.range(2_500_000).selectExpr("'Oval' track_type", "array(double(id % 40)) features", "id % 40 finishing_position")
    models.fit_models(rows, {("Oval", "gbt"): SMALL_GBT})
    assert tasks == [1]


def test_models_wanted_twice_are_fitted_once(spark, monkeypatch, tmp_path):
    rows = spark.createDataFrame([("Superspeedway", "train")], "track_type string, split string")
    inputs = modelling.Inputs(rows, {}, rows, ["Short Track", "Superspeedway"], ())
    asked = []
    monkeypatch.setattr(jobs, "_ensemble_inputs", lambda *_: inputs)
    monkeypatch.setattr(models, "fit_models", lambda train, plan: asked.append(plan) or {key: object() for key in plan})
    plan, fitted_ = jobs._ensemble_models(spark, str(tmp_path))
    assert len(asked) == 1 and set(fitted_) == set(plan) and len(plan) == 10
    assert fitted_["Superspeedway", models.SPECIALIST] is fitted_["Superspeedway", "random_forest"]
    assert jobs._ensemble_fits(spark, str(tmp_path), models.specialist_plan)[1]["Short Track", models.SPECIALIST] is fitted_["Short Track", models.SPECIALIST]
    assert len(asked) == 1


def test_only_wanted_fields_of_results_are_read(spark, data_root):
    from gridline.operators import feeds

    documents = spark.read.parquet(os.path.join(data_root, "sf0.001", "race_results.parquet"))
    some = feeds.result_rows(documents, ["driver_id", "team", "finishing_position"])
    assert some.columns == ["race_id", "result_seq", "race_name", "fetched_at", "driver_id", "team", "finishing_position"]
    assert "pit_stops" not in some._jdf.queryExecution().optimizedPlan().toString()
    whole = feeds.result_rows(documents).select(some.columns)
    assert some.count() == whole.count() > 0 and some.exceptAll(whole).count() == 0


def test_baseline_inputs_carry_no_unused_columns(spark, data_root):
    from gridline.sources.tables import read_table

    names = ("race_results", "race_calendar", "entry_lists", "qualifying_runs", "starting_grids")
    inputs = modelling.baseline_inputs(*[read_table(spark, os.path.join(data_root, "sf0.001"), name) for name in names])
    assert {"money", "sponsor", "crew_chief", "pit_stop_efficiency"}.isdisjoint(inputs.rows.columns)
    assert {"features", "split", "target_winner", *models.BASELINE_FEATURES} <= set(inputs.rows.columns)
