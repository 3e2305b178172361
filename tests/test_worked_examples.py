"""Small worked examples of the probability chain and the odds parsers, values computed by hand.

Names, books and prices are made up for the tests.
"""

import datetime as dt
import json
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from gridline.functions import page_parsing
from gridline.functions.columns import slug
from gridline.operators import odds, probability

PAGE_SCHEMA = "page_seq long, race string, market string, html string, body_text string, scraped_at timestamp"
WHEN = dt.datetime(2025, 3, 1, 12, 0)


def _records(spark, dialect, body=None, html=""):
    logos = '<img alt="B1"><img alt="B2">'
    pages = spark.createDataFrame([(1, "R", "top5", logos + html, body, WHEN)], PAGE_SCHEMA)
    quotes = odds.assign_books(odds.extract_records(pages, dialect)).collect()
    by_record = {}
    for q in quotes:
        rec = by_record.setdefault(q["record_seq"], {"name": q["driver_name"], "scheduled": q["scheduled"],
                                                     "open": q["open"], "best": q["best"]})
        rec[q["book"]] = q["price"]
    return [by_record[k] for k in sorted(by_record)]


MULTI_B = replace(odds.MULTI, books=("B1", "B2"), methods=("text",))
WINNER_TEXT_B = replace(odds.WINNER, books=("B1", "B2"), methods=("text",))
WINNER_DOM_B = replace(odds.WINNER, books=("B1", "B2"), methods=("dom",))
LINES = "\n".join(["OPEN", "Ann Lee", "Sun 2:30 PM", "+900", "+1000", "N/A", "+950"])


def test_multi_text_record(spark):
    assert _records(spark, MULTI_B, LINES) == [
        {"name": "Ann Lee", "scheduled": "Sun 2:30 PM", "open": "+900", "best": "+1000", "B1": "", "B2": "+950"}]


def test_winner_text_record(spark):
    assert _records(spark, WINNER_TEXT_B, LINES) == [
        {"name": "Ann Lee", "scheduled": None, "open": "+900", "best": "+1000", "B1": "", "B2": "+950"}]


@pytest.mark.parametrize("dialect", [MULTI_B, WINNER_TEXT_B])
def test_stray_heading_is_no_driver(spark, dialect):
    body = "\n".join(["Featured", "Ann Lee", "+900", "+1000", "+950"])
    recs = _records(spark, dialect, body)
    assert [r["name"] for r in recs] == ["Ann Lee"]


def test_html_row_record(spark):
    row = "<table><tr><td><a>Ann Lee</a></td><td>+900</td><td>+1000</td><td>+950</td></tr></table>"
    assert _records(spark, WINNER_DOM_B, None, row) == [
        {"name": "Ann Lee", "scheduled": None, "open": "+900", "best": "+1000", "B1": "+950", "B2": ""}]


def test_json_prices():
    doc = json.dumps({"p": [{"name": "Ann Lee", "odds": {"B1": {"line": 900}, "B2": None}}]})
    assert page_parsing.json_records(doc) == [("Ann Lee", [("B1", "900"), ("B2", "")])]


def test_merge_keeps_last_scheduled_and_last_open(spark):
    quotes = spark.createDataFrame([
        (1, 0, "R", "top5", WHEN, "text", "Ann Lee", "Sun 1 PM", "+900", "+950", "B1", "+920"),
        (2, 0, "R", "top5", WHEN, "text", "Ann Lee", "", "", "", "B1", ""),
    ], "page_seq long, record_seq int, race string, market string, scraped_at timestamp, method string, "
       "driver_name string, scheduled string, open string, best string, book string, price string")
    got = {(r["field"]): (r["value"], r["scheduled"]) for r in odds.merge_markets(quotes).collect()}
    assert got == {"open": ("", "Sun 1 PM"), "best": ("", "Sun 1 PM"), "B1": ("", "Sun 1 PM")}


def test_slug(spark):
    df = spark.createDataFrame([("Harbor 400 (Duel #1)",), ("  Élan 200 ",)], "s string")
    assert [r[0] for r in df.select(slug("s")).collect()] == ["harbor-400-duel-1", "lan-200"]


def test_absolute_probabilities_at_five(spark):
    df = spark.createDataFrame([(5.0,)], "x double")
    row = probability.with_absolute_probabilities(df, {t: "x" for t in probability.TARGETS}).first()
    assert row["prob_winner_absolute"] == pytest.approx(5.732418, abs=1e-6)
    assert row["prob_top3_absolute"] == pytest.approx(28.905050, abs=1e-6)
    assert row["prob_top5_absolute"] == pytest.approx(56.217650, abs=1e-6)
    assert row["prob_top10_absolute"] == pytest.approx(83.889105, abs=1e-6)


def test_average_rank_and_relative_probabilities(spark):
    df = spark.createDataFrame([("r", i, s) for i, s in enumerate([1.0, 1.0, 3.0, 7.0])],
                               "race_id string, result_seq int, x double")
    out = probability.with_relative_probabilities(
        df.withColumn("rank", probability.average_rank("x")), {t: "x" for t in probability.TARGETS})
    rows = sorted(out.collect(), key=lambda r: r["result_seq"])
    assert [r["rank"] for r in rows] == [1.5, 1.5, 3.0, 4.0]
    assert [round(r["prob_winner_relative"], 6) for r in rows] == [33.333333, 33.333333, 16.666667, 12.5]
    assert [r["prob_top3_relative"] for r in rows] == [100.0, 100.0, 100.0, 0.0]


def test_blend_on_short_track(spark):
    df = spark.createDataFrame([("Short Track", 10.0, 8.0, 6.0)], "track_type string, pred double, top5 double, w double")
    row = probability.with_blends(df.withColumn("start", F.col("w") / 3.0), "pred", "start", "top5").first()
    assert row["winner_blend"] == pytest.approx(4.4)
    assert row["top5_blend"] == pytest.approx(5.3)


def test_platt_fit(spark):
    zs = [1.0, 0.9, 0.8, 0.6, 0.4, 0.3, 0.2, 0.1]
    ys = [1, 1, 0, 1, 0, 0, 0, 0]
    cols = {}
    for t in probability.TARGETS:
        for m in probability.METHODS:
            cols[f"prob_{t}_{m}"] = F.col("z") * 100.0
        cols[f"target_{t}"] = F.col("y")
    df = spark.createDataFrame(list(zip(zs, ys)), "z double, y int").withColumns(cols)
    coefs = probability.collect_platt(probability.fit_platt(df))
    w, b = coefs[("winner", "absolute")]
    assert w == pytest.approx(0.7481, abs=1e-3) and b == pytest.approx(-0.9198, abs=1e-3)


def test_unnested_documents_are_never_copied_into_every_task(spark, data_root):
    from gridline import jobs

    plan = jobs.resolve_start(spark, f"{data_root}/odd")._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan
