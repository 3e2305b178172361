"""Worked examples of the history features and model inputs, and block-size independence of the skew-safe windows."""

import datetime as dt
import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from gridline.operators import form, prep, running, serving


def _finishers(spark, rows):
    """rows: (chrono_rank, driver, team, finishing_position)."""
    return spark.createDataFrame(rows, "chrono_rank long, driver_full_name string, team string, "
                                       "finishing_position int")


def test_weighted_form_example(spark):
    df = _finishers(spark, [(1, "A", "T", 10), (2, "A", "T", 5), (3, "A", "T", 1), (4, "A", "T", 7)])
    row = form.with_weighted_form(df).where("chrono_rank = 4").first()
    assert row["form_last_3"] == pytest.approx(3.905697, abs=1e-6)
    assert row["form_last_5"] == 20.0


def test_serving_form_example(spark):
    start = dt.datetime(2015, 1, 1)
    h = spark.createDataFrame([(i, "d1", start + dt.timedelta(days=i), p) for i, p in enumerate([10, 5, 1])],
                              "history_id long, driver_id string, race_date timestamp, finishing_position int")
    row = serving.serving_form(h).first()
    assert row["form_last_3"] == pytest.approx(6.787107, abs=1e-6)


def test_team_momentum_same_race_and_null_team(spark):
    df = _finishers(spark, [(1, "A", "T", 1), (2, "B", "T", 9), (3, "C", None, 4), (4, "D", None, 2)])
    got = {r["chrono_rank"]: r["team_momentum"] for r in form.with_team_momentum(df).collect()}
    assert got == {1: 20.0, 2: 1.0, 3: 20.0, 4: 20.0}


def test_resolve_start(spark):
    df = spark.createDataFrame([(3, 7), (0, 7), (None, None)], "grid_position int, qualifying_position int")
    assert [r["start_position"] for r in serving.resolve_start(df).collect()] == [3.0, 7.0, 20.0]


def test_train_median_interpolates(spark):
    df = spark.createDataFrame([(v, "train") for v in (1.0, 2.0, 3.0, 10.0, None)] + [(100.0, "test")],
                               "form_last_3 double, split string")
    med = prep.collect_medians(prep.train_medians(df, ["form_last_3"]))
    assert med == {"form_last_3": 2.5}


def test_label_codes(spark):
    rows = [("Ford", "train"), ("Chevrolet", "train"), (None, "train"), ("Toyota", "train"), ("Dodge", "test")]
    df = spark.createDataFrame(rows, "manufacturer string, split string")
    vocab = prep.label_vocabulary(df, ["manufacturer"])
    codes = {r["value"]: r["code"] for r in vocab.collect()}
    assert codes == {"Chevrolet": 0, "Ford": 1, "Toyota": 2, "nan": 3, "Dodge": -1}
    enc = [r["manufacturer_encoded"] for r in prep.encode(df, vocab, ["manufacturer"]).orderBy("split", "manufacturer").collect()]
    assert sorted(enc) == [-1, 0, 1, 2, 3]


def test_time_split_counts(spark):
    start = dt.datetime(2020, 1, 1)
    rows = [(f"r{i:02d}", start + dt.timedelta(days=7 * i)) for i in range(36)]
    split = prep.time_split(spark.createDataFrame(rows, "race_id string, race_date timestamp"))
    counts = {r["split"]: r["count"] for r in split.groupBy("split").count().collect()}
    assert counts == {"train": 28, "test": 8}
    last_train = split.where("split = 'train'").agg(F.max("race_date")).first()[0]
    first_test = split.where("split = 'test'").agg(F.min("race_date")).first()[0]
    assert last_train < first_test


@pytest.mark.parametrize("block", [1, 3, 7, 1 << 20])
def test_running_windows_do_not_depend_on_block_size(spark, block):
    rnd = random.Random(block)
    rows = [(i + 1, rnd.choice(["a", "b", "b", "b", None]), float(rnd.randint(1, 40))) for i in range(120)]
    df = spark.createDataFrame(rows, "chrono_rank long, k string, x double")
    got = running.with_key_running(df, ["k"], {"x": F.col("x")}, block_rows=block)
    got = running.with_trailing(got, ["k"], 3, lambda w: {
        "avg3": F.avg("x").over(w.rowsBetween(-3, -1)), "lag2": F.lag("x", 2).over(w)}, block_rows=block)
    w = Window.partitionBy("k").orderBy("chrono_rank")
    want = df.select(
        "chrono_rank", F.row_number().over(w).alias("key_rank"),
        F.coalesce(F.sum("x").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0)).alias("before_x"),
        F.avg("x").over(w.rowsBetween(-3, -1)).alias("avg3"), F.lag("x", 2).over(w).alias("lag2"))
    cols = ["chrono_rank", "key_rank", "before_x", "avg3", "lag2"]
    assert sorted(map(tuple, got.select(*cols).collect())) == sorted(map(tuple, want.select(*cols).collect()))


def test_equal_speeds_have_no_spread_whatever_follows(spark):
    from gridline.operators.history import with_driver_priors

    speeds = [157.6, 157.6, 157.6, 0.0, 150.1, 150.1]
    rows = [("s", 2020, seq, 0, "d", v, 1, 10, 1, "running") for seq, v in enumerate(speeds)]
    df = spark.createDataFrame(rows, "series_id string, season int, race_seq int, result_seq int, driver_id string, avg_speed double, "
                                     "finishing_position int, laps_completed int, pit_stop_count int, finish_status string")
    got = [r.prior_speed_consistency for r in with_driver_priors(df).orderBy("race_seq").collect()]
    assert got[:5] == [None, 0.0, 0.0, 0.0, 0.0]
    assert abs(got[5] - 7.5 * 3 ** 0.5 / 4) < 1e-6
