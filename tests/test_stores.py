"""Results-document store: latest fetch wins, superseded counts, idempotent reruns."""

import datetime as dt
import os

from gridline import jobs
from gridline.plans import stores

T1, T2, T3 = (dt.datetime(2024, 5, d, 12) for d in (1, 2, 3))
SCHEMA = "race_id string, fetched_at timestamp, race_name string, entries int"


def _view(df):
    return sorted(tuple(r) for r in df.collect())


def test_upsert_documents_latest_wins_and_reruns(spark, tmp_path):
    store = str(tmp_path / "docs")
    first = spark.createDataFrame([("a", T1, "A 200", 40), ("b", T1, "B 150", 38), ("b", T1, "B 150", 38)], SCHEMA)
    got = _view(stores.upsert_documents(first, store))
    assert got == [("a", T1, "A 200", 40, 0), ("b", T1, "B 150", 38, 0), ("b", T1, "B 150", 38, 0)]
    # A full rerun changes nothing; a correction for race a supersedes its first document.
    again = _view(stores.upsert_documents(first, store))
    assert again == got
    correction = spark.createDataFrame([("a", T1, "A 200", 40), ("a", T2, "A 200", 39)], SCHEMA)
    got = _view(stores.upsert_documents(correction, store))
    assert got == [("a", T2, "A 200", 39, 1), ("b", T1, "B 150", 38, 0), ("b", T1, "B 150", 38, 0)]
    # An older document arriving late is counted but does not win.
    late = spark.createDataFrame([("b", dt.datetime(2024, 4, 30), "B 150", 37)], SCHEMA)
    got = _view(stores.upsert_documents(late, store))
    assert got == [("a", T2, "A 200", 39, 1), ("b", T1, "B 150", 38, 1), ("b", T1, "B 150", 38, 1)]


def test_registered_store_queries_rerun_unchanged(spark, data_root, tmp_path):
    folder = os.path.join(data_root, "odd")
    store = str(tmp_path / "docs")
    once = _view(jobs.latest_result_documents(spark, folder, store=store))
    twice = _view(jobs.latest_result_documents(spark, folder, store=store))
    assert once == twice
    quotes = str(tmp_path / "quotes")
    q1 = _view(jobs.json_odds_by_book(spark, folder, store=quotes))
    q2 = _view(jobs.json_odds_by_book(spark, folder, store=quotes))
    assert q1 == q2 and len(q1) > 0


def test_rerun_writes_no_file_and_empty_input_gives_none(spark, data_root, tmp_path):
    folder = os.path.join(data_root, "odd")
    files = lambda: sorted(str(p) for p in tmp_path.rglob("*.parquet") if p.is_file())
    for job in (jobs.latest_result_documents, jobs.json_odds_by_book):
        job(spark, folder, store=str(tmp_path / job.__name__)).collect()
        before = files()
        job(spark, folder, store=str(tmp_path / job.__name__)).collect()
        assert files() == before
    none = spark.createDataFrame([], stores.QUOTE_SCHEMA)
    assert stores.upsert_quotes(none, str(tmp_path / "none")).count() == 0
    assert stores.upsert_documents(spark.createDataFrame([], SCHEMA), str(tmp_path / "no-docs")).count() == 0


def test_unlisted_versions_are_not_read(spark, tmp_path):
    store = str(tmp_path / "docs")
    rows = spark.createDataFrame([("a", T1, "A 200", 40)], SCHEMA)
    got = _view(stores.upsert_documents(rows, store))
    bucket = next(iter(stores.newest_versions(spark, store)))
    rows.union(rows).write.parquet(f"{store}/bucket={bucket}/version=2")  # as a run that broke off would leave it
    assert _view(stores.upsert_documents(rows, store)) == got


def test_feature_manifest_writes_one_document(spark, data_root, tmp_path):
    out = str(tmp_path / "bundle" / "feature_requirements")
    jobs.feature_manifest(spark, os.path.join(data_root, "sf0.01"), out=out)
    lines = spark.read.text(out).collect()
    assert len(lines) == 1 and lines[0]["value"].startswith('{"features":[')
