"""Feed coverage, price movement and the model matrix on small tables.

All drivers, books and prices are made up for the tests.
"""

import datetime as dt
import os

from gridline import jobs
from gridline.operators import odds

WHEN = dt.datetime(2025, 3, 1, 12)
DRIVER = "struct<driver: struct<id: string>>"


def test_line_movement(spark):
    logos = '<img alt="line house"><img alt="OddsBay">'
    page = lambda seq, minute, *prices: (seq, "R", "winner", logos, "\n".join(["Ada Quill", *prices]), WHEN + dt.timedelta(minutes=minute))
    pages = spark.createDataFrame(
        [page(1, 5, "+100", "+100", "+300", "N/A"), page(2, 1, "+100", "+100", "+100", "-150"), page(3, 9, "+1", "+1", "+900", "+900")],
        "page_seq long, race string, market string, html string, body_text string, scraped_at timestamp")
    known = spark.createDataFrame([(1, "r"), (2, "r"), (3, None)], "page_seq long, race_id string")
    got = {r.book: (r.driver_name, r.first_price, r.last_price, r.pages, r.movement) for r in odds.line_movement(pages, known).collect()}
    assert got == {"LineHouse": ("ada quill", "+100", "+300", 2, -25.0), "OddsBay": ("ada quill", "-150", "-150", 1, 0.0)}


def test_model_matrix_takes_any_feature_list(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    whole = jobs.model_matrix(spark, folder)
    part = jobs.model_matrix(spark, folder, features=["form_last_3", "no_such_feature"])
    assert set(whole.columns) - set(part.columns) == set(c for c in whole.columns[4:15])
    key = ["race_id", "result_seq", "form_last_3", "team_encoded"]
    assert sorted(whole.select(*key).collect()) == sorted(part.select(*key).collect())


def test_equal_speeds_have_no_spread(spark):
    from gridline.operators import history

    rows = spark.createDataFrame(
        [("s", 2024, k, 0, f"r{k}", "d", 143.217, 5, 100, 2, "running") for k in range(6)],
        "series_id string, season int, race_seq int, result_seq int, race_id string, driver_id string, avg_speed double, "
        "finishing_position int, laps_completed int, pit_stop_count int, finish_status string")
    got = [r[0] for r in history.with_driver_priors(rows).orderBy("race_seq").select("prior_speed_consistency").collect()]
    assert got == [None, 0.0, 0.0, 0.0, 0.0, 0.0]
