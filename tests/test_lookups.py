"""Tables that grow with the input are looked up where the rows are, not by a copy that passes through the driver."""

import os

from gridline.operators import feeds, history


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_documents_look_up_their_latest_fetch_unsorted(spark):
    docs = spark.createDataFrame([("r1", 1, "old"), ("r1", 2, "new"), ("r2", 1, "only")], "race_id string, fetched_at int, name string")
    latest = feeds.latest_documents(docs)
    assert {(r["name"], r["_docs"]) for r in latest.collect()} == {("new", 2), ("only", 1)}
    assert "ShuffledHashJoin" in _plan(latest) and "SortMergeJoin" not in _plan(latest)


def test_schedule_does_not_pass_through_the_driver(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    rows = history.season_results(*[spark.read.parquet(f"{folder}/{t}.parquet") for t in ("race_results", "race_calendar")])
    assert "Broadcast" not in _plan(rows)
