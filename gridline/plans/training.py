"""Compositions for training and evaluation.

``feature_frame`` turns result and schedule feeds into finisher rows with all
model features; ``stand_in_scores`` attaches a deterministic prediction (the
driver's season-to-date mean finish) so the probability, calibration and
evaluation chain can be run and checked without fitted models.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridline.operators import feeds, form, history, prep, probability
from gridline.session import keep, materialize

DEFAULT_POSITION = 20.0


NARROW_COLUMNS = (
    "race_id", "result_seq", "race_date", "driver_id", "driver_full_name", "team", "manufacturer", "track_name",
    "track_type", "start_position", "finishing_position", "elapsed_time_seconds",
)


# What season statistics and form features are computed from.
PRIOR_COLUMNS = (
    *NARROW_COLUMNS[:-1], "elapsed_time", "finish_status", "avg_speed", "laps_completed", "pit_stop_count", "series_id",
    "season", "race_seq",
)


def narrow_finishers(race_results: DataFrame, race_calendar: DataFrame) -> DataFrame:
    """Finisher rows with targets and the columns that need no history, cached as the plans read them repeatedly."""
    rows = feeds.with_finish_time(history.season_results(race_results, race_calendar, PRIOR_COLUMNS))
    return keep(form.finisher_rows(rows.select(*NARROW_COLUMNS)))


def finisher_frame(race_results: DataFrame, race_calendar: DataFrame) -> DataFrame:
    """Finisher rows with season-to-date driver statistics and targets."""
    rows = history.season_results(race_results, race_calendar, PRIOR_COLUMNS).select(*PRIOR_COLUMNS)
    return materialize(form.finisher_rows(materialize(history.with_driver_priors(rows))))


def feature_frame(race_results: DataFrame, race_calendar: DataFrame) -> DataFrame:
    """Finisher rows with the twelve numeric and five categorical model inputs."""
    rows = form.with_form_features(finisher_frame(race_results, race_calendar))
    return materialize(prep.start_position_feature(rows))


def with_stand_in_prediction(rows: DataFrame) -> DataFrame:
    """``pred`` = season-to-date mean finish (20 when unknown); ``start`` = start position (20 when 0/null)."""
    return rows.withColumns({
        "pred": F.coalesce(F.col("prior_avg_finish_position").cast("double"), F.lit(DEFAULT_POSITION)),
        "start": F.coalesce(F.when(F.col("start_position") != 0, F.col("start_position").cast("double")),
                            F.lit(DEFAULT_POSITION)),
    })


def stand_in_scores(rows: DataFrame) -> DataFrame:
    """Blends and absolute and relative probabilities from the stand-in prediction."""
    rows = probability.with_blends(with_stand_in_prediction(rows), "pred", "start")
    rows = probability.with_absolute_probabilities(rows)
    return probability.with_relative_probabilities(rows)
