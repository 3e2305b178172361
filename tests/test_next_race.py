"""Features and scores of the next race against the training features of an added race."""

import datetime as dt
import os

import pytest
from gridline.operators.models import assemble, fit_models
from gridline.operators.trees import TreeSpec
from gridline.plans import training

TABLES = ("race_calendar", "race_results", "entry_lists", "qualifying_runs", "starting_grids")


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, spark, data_root):
    folder = os.path.join(data_root, request.param)
    return {t: spark.read.parquet(f"{folder}/{t}.parquet") for t in TABLES}


def test_several_tasks_fit_the_same_model(spark):
    rows = [(k, "Oval", float(k % 37), float(k * k % 101), None if k % 50 == 0 else 1.0, 1 + (k % 37) // 2 + k * k % 101 // 20) for k in range(600)]
    df = assemble(spark.createDataFrame(rows, "k int, track_type string, a double, b double, c double, finishing_position int"), ["a", "b", "c"])
    plan = {("Oval", "gbt"): TreeSpec("gbt", 4, 3, 0.3, 0.8, "0.8"), ("Oval", "forest"): TreeSpec("forest", 2, 4, min_instances=2)}
    one, three = (fit_models(df, plan, rows_per_task=n) for n in (600, 200))
    for key in plan:
        assert one[key].feature.tolist() == three[key].feature.tolist()
        assert one[key].value == pytest.approx(three[key].value)
