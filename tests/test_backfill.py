"""The history table after loads, reruns and corrections."""

import os

import pytest
from pyspark.sql import functions as F

from gridline import jobs
from gridline.plans import backfill


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_reruns_add_nothing_and_corrections_replace_their_race(spark, data_root, tmp_path, scale):
    folder, store = os.path.join(data_root, scale), str(tmp_path / "history")
    old, results, calendar = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("history_rows", "race_results", "race_calendar"))
    loaded = jobs.history_backfill(spark, folder, store).persist()
    priors = jobs.driver_priors(spark, folder).select("race_id", "result_seq", "prior_avg_speed").distinct()
    assert loaded.join(priors, ["race_id", "result_seq"]).where(~F.equal_null(loaded.prior_avg_speed, priors.prior_avg_speed)).count() == 0
    table = backfill.history_table(spark, store)
    ids = {(r.race_id, r.result_seq, r.driver_id): r.history_id for r in table.where("race_id is not null").collect()}
    assert table.count() == old.count() + loaded.count() == table.select("history_id").distinct().count()
    assert table.where("race_id is null").select("history_id", *old.columns[1:]).exceptAll(old.select("history_id", *old.columns[1:])).count() == 0
    files = spark.read.parquet(store).inputFiles()
    backfill.load_history(old, results, calendar, store)
    assert spark.read.parquet(store).inputFiles() == files

    # One race gets a later document with a single result, whose driver id is missing in another one.
    race = loaded.groupBy("race_id").count().orderBy(F.desc("count"), "race_id").first()[0]
    later = results.where(F.col("race_id") == race).limit(1).withColumn("fetched_at", F.timestamp_seconds(F.lit(4_000_000_000)))
    short = later.withColumn("results", F.concat(F.slice("results", 1, 1), F.transform(F.slice("results", 2, 1), lambda r: r.withField("driver", F.lit(None)))))
    backfill.load_history(old, results.unionByName(short), calendar, store)
    now = {(r.race_id, r.result_seq, r.driver_id): r.history_id for r in backfill.history_table(spark, store).where("race_id is not null").collect()}
    assert len([k for k in now if k[0] == race]) <= 1
    assert backfill.rejected_results(spark, store).where(F.col("race_id") == race).select("missing").collect()[0][0] == ["driver_id"]
    season = {r.race_id for r in calendar.select(F.explode("events").alias("e")).select(F.explode("e.races").alias("r")).select(F.col("r.id").alias("race_id")).collect()}
    assert season and sum(now.get(k) == v for k, v in ids.items()) > 0.5 * len(ids)
    assert len(set(now.values())) == len(now)


def test_only_columns_of_the_history_table_are_written_in_between(spark, data_root, monkeypatch):
    folder, written = os.path.join(data_root, "sf0.001"), []
    monkeypatch.setattr(backfill, "materialize", lambda df: written.append(df.columns) or df)
    backfill.feed_history(*[spark.read.parquet(f"{folder}/{t}.parquet") for t in ("race_results", "race_calendar")])
    needed = {*backfill.HISTORY_COLUMNS, "race_id", "result_seq", "series_id", "season", "race_seq", "track_id", "missing"}
    assert len(written) == 2 and all(set(columns) <= needed for columns in written)


def test_cleaning_the_history_writes_no_second_copy_of_it(spark, data_root, monkeypatch):
    from gridline.plans import cleanup

    folder, written = os.path.join(data_root, "sf0.001"), []
    monkeypatch.setattr(cleanup, "materialize", lambda df: written.append(df.columns) or df)
    cleanup.clean_history(*[spark.read.parquet(f"{folder}/{t}.parquet") for t in ("history_rows", "race_calendar")])
    assert written == [["_a", "_b", "kept_id"]]
