"""Market comparisons on small tables worked out by hand, and the cleaned history."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from gridline import jobs
from gridline.plans import cleanup

DAY = dt.datetime(2025, 3, 1)


def page(seq, rows, race="R", kind="winner", saved=DAY):
    """An invented odds page with the books LineHouse and OddsBay; each driver has an open, a best and two book prices."""
    cells = "".join(f"<tr><td>{name}</td><td>+900</td><td>+950</td><td>{a}</td><td>{b}</td></tr>" for name, a, b in rows)
    return seq, race, kind, f'<img alt="LineHouse"><img alt="OddsBay"><table>{cells}</table>', None, saved


@pytest.fixture(scope="module")
def pages(spark):
    return spark.createDataFrame([
        page(1, [("Ann Lee", "+100", "+300"), ("Bo Ray", "+300", "+300"), ("Cy Fox", "+400", "+400")]),
        page(2, [(" ANN LEE ", "N/A", "+100"), ("Bo Ray", "+300", "+900")], saved=DAY + dt.timedelta(1)),
        page(3, [("Ann Lee", "-200", "-200")], race="Other"),
    ], "page_seq long, race string, market string, html string, body_text string, scraped_at timestamp")


@pytest.fixture(scope="module")
def races(spark):
    return spark.createDataFrame([(1, "r1"), (2, "r1"), (3, None)], "page_seq long, race_id string")


@pytest.fixture(scope="module")
def results(spark):
    rows = [("r1", 0, "a", "Ann Lee", 1), ("r1", 1, "b", "Bo Ray", 2), ("r1", 2, "c", "Cy Fox", 3), ("r1", 3, "d", "cy fox", 4)]
    return spark.createDataFrame(rows, "race_id string, result_seq int, driver_id string, driver_full_name string, finishing_position int")


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_cleaned_history(spark, data_root, scale):
    history, calendar = (spark.read.parquet(os.path.join(data_root, scale, f"{t}.parquet")) for t in ("history_rows", "race_calendar"))
    stays, removed = (df.persist() for df in cleanup.clean_history(history, calendar))
    assert stays.count() + removed.count() == history.count() and removed.count() > 0
    content = [c for c in stays.columns if c != "history_id"]
    assert stays.select(content).distinct().count() == stays.count()
    kept = stays.withColumnRenamed("history_id", "kept_id").select("kept_id", *content)
    assert removed.select("kept_id", *content).exceptAll(removed.select("kept_id").join(kept, "kept_id")).count() == 0
    assert removed.where("kept_id >= history_id").count() == 0
    assert stays.select("track_name").distinct().count() == history.select(F.lower(F.trim("track_name"))).distinct().count()
    again, none = cleanup.clean_history(stays, calendar)
    assert none.count() == 0 and again.exceptAll(stays).count() == 0


def test_exported_serving_features_are_read_back(spark, data_root, tmp_path):
    folder = os.path.join(data_root, "sf0.001")
    rows = jobs.upcoming_features_export(spark, folder, out=str(tmp_path / "csv"))
    assert spark.read.option("header", True).csv(str(tmp_path / "csv")).columns == rows.columns and len(rows.columns) == 27
    none = jobs.upcoming_features_export(spark, folder, as_of="2100-01-01 00:00:00", out=str(tmp_path / "none"))
    assert none.count() == 0 and none.columns == rows.columns
