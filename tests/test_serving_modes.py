"""Serving features with training definitions: skew-safe newest rows and the feature row."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from gridline import jobs
from gridline.operators import serving


def _brute_newest(pdf, keys, k):
    pdf = pdf.sort_values(["race_date", "history_id"], ascending=False)
    pdf = pdf.assign(rn=pdf.groupby(keys).cumcount() + 1)
    return pdf[pdf["rn"] <= k]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_newest_rows_match_brute_force(spark, data_root, scale):
    h = spark.read.parquet(os.path.join(data_root, scale, "history_rows.parquet")).where(
        F.col("manufacturer").isNotNull())
    got = serving.newest_rows(h, ["manufacturer", "track_type"], 10).select("history_id", "rn").toPandas()
    pdf = h.select("history_id", "manufacturer", "track_type", "race_date").toPandas()
    want = _brute_newest(pdf, ["manufacturer", "track_type"], 10)[["history_id", "rn"]]
    assert sorted(map(tuple, got.values.tolist())) == sorted(map(tuple, want.values.tolist()))


def test_newest_rows_with_ties_on_date(spark):
    start = dt.datetime(2018, 1, 1)
    rows = [(i, "A" if i < 8 else "B", start + dt.timedelta(days=i // 3)) for i in range(12)]
    df = spark.createDataFrame(rows, "history_id long, team string, race_date timestamp")
    got = {(r["history_id"], r["rn"]) for r in serving.newest_rows(df, ["team"], 4).collect()}
    assert got == {(7, 1), (6, 2), (5, 3), (4, 4), (11, 1), (10, 2), (9, 3), (8, 4)}


def test_recent_team_stats_match_brute_force(spark, data_root):
    h = spark.read.parquet(os.path.join(data_root, "sf0.01", "history_rows.parquet"))
    got = {r["team"]: r["team_avg_finish_position"] for r in serving.recent_team_stats(h).collect()}
    pdf = h.toPandas()
    ok = pdf["finish_status"].isin(["running", "completed"]) & (pdf["finishing_position"] <= 40)
    ok &= pdf["team"].notna() & (pdf["team"] != "")
    newest = _brute_newest(pdf[ok], ["team"], 5)
    want = newest.groupby("team")["finishing_position"].mean().to_dict()
    assert got.keys() == want.keys()
    assert all(abs(got[t] - want[t]) < 1e-9 for t in want)


def test_upcoming_features_in_both_modes(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    serving_rows = jobs.upcoming_race_features(spark, folder)
    training_rows = jobs.upcoming_race_features(spark, folder, match_training=True)
    assert serving_rows.columns == training_rows.columns
    assert serving_rows.count() == training_rows.count() > 0
    bad = training_rows.where((F.col("form_last_3") < 1) | (F.col("form_last_3") > 40)
                              | (F.col("win_rate_track_type") < 0) | (F.col("win_rate_track_type") > 1)).count()
    assert bad == 0



def test_entrant_form_matches_training_definition(spark):
    """Finishes 10, 5, 1 (oldest first): serving weighs the newest least, training the most."""
    from gridline.plans import upcoming

    start = dt.datetime(2015, 1, 1)
    history = spark.createDataFrame(
        [(i, "d1", start + dt.timedelta(days=i), p, "running", "Oval A", "Oval", 150.0, 151.0)
         for i, p in enumerate([10, 5, 1])],
        "history_id long, driver_id string, race_date timestamp, finishing_position int, finish_status string, "
        "track_name string, track_type string, avg_speed double, prior_avg_speed double")
    field = spark.createDataFrame([("r9", "d1", "Oval A", "Oval")],
                                  "race_id string, driver_id string, track_name string, track_type string")
    served = upcoming.entrant_stats(field, history).first()
    trained = upcoming.entrant_stats(field, history, match_training=True).first()
    assert served["form_last_3"] == pytest.approx(6.787107, abs=1e-6)
    assert trained["form_last_3"] == pytest.approx(3.905697, abs=1e-6)
    assert served["form_last_5"] is None and trained["form_last_5"] is None
    assert trained["track_avg_speed"] == pytest.approx(151.0) and served["track_avg_speed"] == pytest.approx(150.0)
