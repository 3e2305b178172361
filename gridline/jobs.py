"""Runnable jobs: each takes a session and the folder holding the tables.

These are the entry points a scheduler calls.  Each reads the tables it
needs under ``tables`` (one Parquet dataset per table name), composes the
DataFrame operators of :mod:`gridline.operators` and returns a lazy
DataFrame; nothing is collected here.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridline.operators import feeds, history
from gridline.sources.tables import read_table

# Default instant for picking the next race in the serving jobs.
DEFAULT_AS_OF = "2025-01-01 00:00:00"


def _t(spark: SparkSession, tables: str, name: str) -> DataFrame:
    return read_table(spark, tables, name)


# ---------------------------------------------------------------- feeds

def flatten_schedule(spark: SparkSession, tables: str) -> DataFrame:
    """Schedule documents as one row per race with event, track and parsed start."""
    return feeds.flatten_schedule(_t(spark, tables, "race_calendar"))


def next_race(spark: SparkSession, tables: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Each series' next race strictly after ``as_of``."""
    return feeds.next_race(feeds.flatten_schedule(_t(spark, tables, "race_calendar")), as_of)


def flatten_entries(spark: SparkSession, tables: str) -> DataFrame:
    """Entry lists as one row per (race, driver); a later listing replaces an earlier one."""
    return feeds.flatten_entries(_t(spark, tables, "entry_lists"))


def flatten_qualifying(spark: SparkSession, tables: str) -> DataFrame:
    """Qualifying documents as one row per (race, driver)."""
    return feeds.flatten_qualifying(_t(spark, tables, "qualifying_runs"))


def flatten_grid(spark: SparkSession, tables: str) -> DataFrame:
    """Starting grids as one row per (race, driver)."""
    return feeds.flatten_grid(_t(spark, tables, "starting_grids"))


def grid_or_qualifying(spark: SparkSession, tables: str) -> DataFrame:
    """A grid for every race; races without a grid document use qualifying order."""
    return feeds.grid_or_qualifying(_t(spark, tables, "starting_grids"), _t(spark, tables, "qualifying_runs"))


def latest_result_documents(spark: SparkSession, tables: str, store: str | None = None) -> DataFrame:
    """Per race, the most recently fetched results document(s) and how many were superseded.

    The documents are upserted into a results store keyed by race id
    (``store``, by default a stable folder for ``tables`` under the
    checkpoint folder); the latest fetch wins, and a rerun over the same
    documents leaves the store unchanged.
    """
    from gridline.plans import stores
    from gridline.session import default_location

    docs = _t(spark, tables, "race_results").select(
        "race_id", "fetched_at", F.coalesce(F.col("name"), F.lit("Unknown")).alias("race_name"),
        F.coalesce(F.size("results"), F.lit(0)).cast("int").alias("entries"))
    return stores.upsert_documents(docs, store or default_location(spark, "results-documents", tables))


def flatten_results(spark: SparkSession, tables: str) -> DataFrame:
    """The latest results document of each race as one row per listed result."""
    return feeds.flatten_results(_t(spark, tables, "race_results"))


def finish_time(spark: SparkSession, tables: str) -> DataFrame:
    """DNF flag and elapsed time (0 for a DNF) per result."""
    return feeds.finish_time(_t(spark, tables, "race_results"))


def pit_metrics(spark: SparkSession, tables: str) -> DataFrame:
    """Valid pit time, positions gained in the pits and their ratio per result."""
    return feeds.pit_metrics(_t(spark, tables, "race_results"))


# ---------------------------------------------------------------- season-to-date history

def _season_rows(spark: SparkSession, tables: str) -> DataFrame:
    return history.season_results(_t(spark, tables, "race_results"), _t(spark, tables, "race_calendar"))


def driver_priors(spark: SparkSession, tables: str) -> DataFrame:
    """Season-to-date count and means of each driver before each result."""
    return history.with_driver_priors(_season_rows(spark, tables)).select(
        "race_id", "result_seq", "driver_id", "prior_races_count", "prior_avg_speed",
        "prior_avg_finish_position", "prior_avg_laps_completed", "prior_avg_pit_stops",
    )


def prior_dnf_rate(spark: SparkSession, tables: str) -> DataFrame:
    """Share of a driver's earlier results this season that were not finished running."""
    return history.with_driver_priors(_season_rows(spark, tables)).select(
        "race_id", "result_seq", "driver_id", "prior_dnf_rate"
    )


def prior_speed_consistency(spark: SparkSession, tables: str) -> DataFrame:
    """Population spread of a driver's earlier non-zero average speeds this season."""
    return history.with_driver_priors(_season_rows(spark, tables)).select(
        "race_id", "result_seq", "driver_id", "prior_speed_consistency"
    )


def driver_track_priors(spark: SparkSession, tables: str) -> DataFrame:
    """A driver's earlier results at the same track this season."""
    return history.with_track_priors(_season_rows(spark, tables)).select(
        "race_id", "result_seq", "driver_id", "track_id", "track_races_history", "track_avg_speed",
        "track_avg_finish_position",
    )


def team_priors(spark: SparkSession, tables: str) -> DataFrame:
    """A team's earlier car results this season, teammates earlier in the race included."""
    return history.with_team_priors(_season_rows(spark, tables)).select(
        "race_id", "result_seq", "team_id", "team_races_count", "team_avg_speed", "team_avg_finish_position"
    )


def team_priors_before_race(spark: SparkSession, tables: str) -> DataFrame:
    """A team's results in strictly earlier races of the season (no same-race leakage)."""
    return history.with_team_priors(_season_rows(spark, tables), exclude_same_race=True).select(
        "race_id", "result_seq", "team_id", "team_races_count", "team_avg_speed", "team_avg_finish_position"
    )


def manufacturer_priors(spark: SparkSession, tables: str) -> DataFrame:
    """A manufacturer's earlier car results this season."""
    return history.with_manufacturer_priors(_season_rows(spark, tables)).select(
        "race_id", "result_seq", "manufacturer_id", "manufacturer_races_count", "manufacturer_avg_speed",
        "manufacturer_avg_finish_position",
    )


# ---------------------------------------------------------------- training features

def _finishers(spark: SparkSession, tables: str, priors: bool = False) -> DataFrame:
    """Finisher rows; with ``priors`` also the driver's season-to-date statistics, which cost far more."""
    from gridline.plans import training

    frame = training.finisher_frame if priors else training.narrow_finishers
    return frame(_t(spark, tables, "race_results"), _t(spark, tables, "race_calendar"))


def finisher_targets(spark: SparkSession, tables: str) -> DataFrame:
    """Classified finishers in chronological order with winner/top-3/5/10 targets."""
    return _finishers(spark, tables).select(
        "race_id", "result_seq", "chrono_rank", "race_date", "driver_full_name", "team", "manufacturer",
        "track_name", "track_type", "finishing_position", "target_winner", "target_top3", "target_top5",
        "target_top10",
    )


def weighted_form(spark: SparkSession, tables: str) -> DataFrame:
    """Recency-weighted mean finish over each driver's previous 3, 5 and 10 finishes."""
    from gridline.operators import form

    return form.with_weighted_form(_finishers(spark, tables)).select(
        "race_id", "result_seq", "driver_full_name", "form_last_3", "form_last_5", "form_last_10")


def track_form(spark: SparkSession, tables: str) -> DataFrame:
    """A driver's recent record at the same track across seasons."""
    from gridline.operators import form

    return form.with_track_form(_finishers(spark, tables, priors=True)).select(
        "race_id", "result_seq", "track_avg_finish_position", "track_avg_speed", "track_races_history")


def team_momentum(spark: SparkSession, tables: str) -> DataFrame:
    """Mean finish of the team's previous five finisher rows."""
    from gridline.operators import form

    return form.with_team_momentum(_finishers(spark, tables)).select(
        "race_id", "result_seq", "team", "team_momentum")


def manu_track_type_avg(spark: SparkSession, tables: str) -> DataFrame:
    """Mean finish of the previous ten rows of the same make on the same track type."""
    from gridline.operators import form

    return form.with_manu_track_type_avg(_finishers(spark, tables)).select(
        "race_id", "result_seq", "manufacturer", "track_type", "manu_track_type_avg")


def win_rate_track_type(spark: SparkSession, tables: str) -> DataFrame:
    """Share of a driver's earlier finisher results on this track type that were wins."""
    from gridline.operators import form

    return form.with_win_rate_track_type(_finishers(spark, tables)).select(
        "race_id", "result_seq", "win_rate_track_type")


# ---------------------------------------------------------------- splits and model inputs

def _labelled(spark: SparkSession, tables: str, features: bool = False) -> DataFrame:
    from gridline.operators import prep
    from gridline.plans import training

    rr, cal = _t(spark, tables, "race_results"), _t(spark, tables, "race_calendar")
    rows = training.feature_frame(rr, cal) if features else training.narrow_finishers(rr, cal)
    return prep.with_split(rows, prep.time_split(rows))


def time_split(spark: SparkSession, tables: str) -> DataFrame:
    """Chronological hold-out: earliest 80% of races train, the rest test."""
    from gridline.operators import prep

    return prep.time_split(_finishers(spark, tables))


def split_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Rows and races per split, and test rows per track type."""
    from gridline.operators import prep

    return prep.split_summary(_labelled(spark, tables))


def trainable_segments(spark: SparkSession, tables: str) -> DataFrame:
    """Track types with enough training rows to fit a model."""
    from gridline.operators import prep

    return prep.trainable_segments(_labelled(spark, tables))


def impute_median(spark: SparkSession, tables: str) -> DataFrame:
    """Exact train medians of the twelve numeric model features."""
    from gridline.operators import prep

    return prep.train_medians(_labelled(spark, tables, features=True))


def label_encode(spark: SparkSession, tables: str) -> DataFrame:
    """Codes of the five categorical inputs: sorted train rank, -1 when unseen in train."""
    from gridline.operators import prep

    return prep.label_vocabulary(_labelled(spark, tables))


def weight_features(spark: SparkSession, tables: str) -> DataFrame:
    """Six imputed features scaled by fixed importance weights."""
    from gridline.operators import prep

    rows = _labelled(spark, tables, features=True)
    medians = prep.collect_medians(prep.train_medians(rows))
    out = prep.weight_features(prep.impute(rows, medians))
    return out.select("race_id", "result_seq", *prep.FEATURE_WEIGHTS)


def model_matrix(spark: SparkSession, tables: str, features=None) -> DataFrame:
    """The model-ready table: filled and weighted numeric inputs, encoded categories, targets and split.

    ``features`` lists the numeric inputs to use (all twelve by default); names
    that the data lack, or have as text or times only, are skipped.
    """
    from gridline.operators import prep

    rows = _labelled(spark, tables, features=True)
    numbers = {name for name, kind in rows.dtypes if kind in ("int", "bigint", "double", "boolean")}
    used = [f for f in (prep.NUMERIC_FEATURES if features is None else features) if f in numbers]
    filled = prep.impute(rows, prep.collect_medians(prep.train_medians(rows, used)))
    weighted = prep.weight_features(filled, {f: w for f, w in prep.FEATURE_WEIGHTS.items() if f in used})
    coded = prep.encode(weighted, prep.label_vocabulary(rows))
    return coded.select("race_id", "result_seq", "split", *used, *[f"{c}_encoded" for c in prep.CATEGORICAL_FEATURES],
                        "finishing_position", *[c for c in coded.columns if c.startswith("target_")])


# ---------------------------------------------------------------- probabilities (stand-in prediction)

def _scored(spark: SparkSession, tables: str, split: bool = False) -> DataFrame:
    from gridline.operators import prep
    from gridline.plans import training

    rows = training.finisher_frame(_t(spark, tables, "race_results"), _t(spark, tables, "race_calendar"))
    rows = training.stand_in_scores(rows)
    if split:
        rows = prep.with_split(rows, prep.time_split(rows))
    return rows


def blend_with_start(spark: SparkSession, tables: str) -> DataFrame:
    """Prediction blended with start position by track-type ratios."""
    return _scored(spark, tables).select("race_id", "result_seq", "pred", "winner_blend", "top5_blend")


def absolute_probabilities(spark: SparkSession, tables: str) -> DataFrame:
    """Winner/top-3/5/10 probabilities from fixed logistic curves of the predicted position."""
    return _scored(spark, tables).select(
        "race_id", "result_seq", "prob_winner_absolute", "prob_top3_absolute", "prob_top5_absolute",
        "prob_top10_absolute")


def average_rank(spark: SparkSession, tables: str) -> DataFrame:
    """Within-race rank of the predicted position, ties sharing their mean rank."""
    from pyspark.sql import Window

    from gridline.operators import probability

    rows = _scored(spark, tables)
    return rows.select(
        "race_id", "result_seq", F.col("pred").alias("score"),
        probability.average_rank("pred").alias("rank"),
        F.count(F.lit(1)).over(Window.partitionBy("race_id")).alias("field_size"),
    )


def relative_probabilities(spark: SparkSession, tables: str) -> DataFrame:
    """Winner and top-k probabilities from the within-race rank of the prediction."""
    return _scored(spark, tables).select(
        "race_id", "result_seq", "prob_winner_relative", "prob_top3_relative", "prob_top5_relative",
        "prob_top10_relative")


def fit_platt(spark: SparkSession, tables: str) -> DataFrame:
    """Eight logistic calibrators (method x target) fitted on train rows."""
    from gridline.operators import probability

    rows = _scored(spark, tables, split=True)
    return probability.fit_platt(rows.where(F.col("split") == "train"))


def _calibrated_test(spark: SparkSession, tables: str) -> DataFrame:
    from gridline.operators import probability

    rows = _scored(spark, tables, split=True)
    coefs = probability.collect_platt(probability.fit_platt(rows.where(F.col("split") == "train")))
    return probability.with_calibrated(rows.where(F.col("split") == "test"), coefs)


def apply_platt(spark: SparkSession, tables: str) -> DataFrame:
    """Calibrated test-row probabilities."""
    from gridline.operators.probability import METHODS, TARGETS

    cols = [f"prob_{t}_{m}_calibrated" for m in METHODS for t in TARGETS]
    return _calibrated_test(spark, tables).select("race_id", "result_seq", *cols)


def race_precision(spark: SparkSession, tables: str) -> DataFrame:
    """R-precision per test race, target and method on raw probabilities."""
    from gridline.operators import evaluate

    rows = _scored(spark, tables, split=True)
    return evaluate.race_precision(rows.where(F.col("split") == "test"))


def precision_report(spark: SparkSession, tables: str) -> DataFrame:
    """Micro-averaged precision per method and target, overall and by track type."""
    from gridline.operators import evaluate

    return evaluate.precision_report(race_precision(spark, tables))


def calibrated_race_precision(spark: SparkSession, tables: str) -> DataFrame:
    """R-precision per test race ranked by calibrated probabilities."""
    from gridline.operators import evaluate

    out = evaluate.race_precision(_calibrated_test(spark, tables), calibrated=True)
    return out.drop("predicted_count")


def sample_predictions(spark: SparkSession, tables: str) -> DataFrame:
    """Ten most likely top-5 finishers in each of the first three test races."""
    from gridline.operators import evaluate

    rows = _scored(spark, tables, split=True)
    return evaluate.sample_predictions(rows.where(F.col("split") == "test"))


# ---------------------------------------------------------------- serving

SERVING_TRACK = "Kessler Valley Speedway"
SERVING_TRACK_TYPE = "Short Track"


def team_stats(spark: SparkSession, tables: str) -> DataFrame:
    """All-time mean finish and row count per team of the history table."""
    from gridline.operators import serving

    return serving.team_stats(_t(spark, tables, "history_rows"))


def manufacturer_stats(spark: SparkSession, tables: str) -> DataFrame:
    """All-time mean finish per manufacturer and track type."""
    from gridline.operators import serving

    return serving.manufacturer_stats(_t(spark, tables, "history_rows"))


def serving_form(spark: SparkSession, tables: str) -> DataFrame:
    """Serving-time weighted form of every driver over the newest 3, 5 and 10 rows."""
    from gridline.operators import serving

    return serving.serving_form(_t(spark, tables, "history_rows"))


def serving_track_stats(spark: SparkSession, tables: str, track: str = SERVING_TRACK) -> DataFrame:
    """Per driver, the record at one track: oldest-ten means and the visit count."""
    from gridline.operators import serving

    return serving.serving_track_stats(_t(spark, tables, "history_rows"), track)


def serving_win_rate(spark: SparkSession, tables: str, track_type: str = SERVING_TRACK_TYPE) -> DataFrame:
    """Per driver, the share of history rows on one track type that were wins."""
    from gridline.operators import serving

    return serving.serving_win_rate(_t(spark, tables, "history_rows"), track_type)


def career_averages(spark: SparkSession, tables: str) -> DataFrame:
    """All-time mean finish and speed per driver."""
    from gridline.operators import serving

    return serving.career_averages(_t(spark, tables, "history_rows"))


def _latest_entry_race(spark: SparkSession, tables: str) -> DataFrame:
    from gridline.plans import upcoming

    return upcoming.latest_entry_race(_t(spark, tables, "entry_lists"))


def entrant_history(spark: SparkSession, tables: str) -> DataFrame:
    """History rows of the drivers entered in the most recently fetched entry list."""
    race = _latest_entry_race(spark, tables)
    ids = race.select(F.explode("entry_list").alias("e")).select(F.col("e.driver.id").alias("driver_id")).where(
        F.col("driver_id").isNotNull()).distinct()
    h = _t(spark, tables, "history_rows")
    return h.join(ids, "driver_id", "left_semi").select(
        "history_id", "driver_id", "driver_full_name", "race_date", "track_name", "track_type", "team",
        "manufacturer", "finishing_position", "finish_status", "avg_speed")


def resolve_start(spark: SparkSession, tables: str) -> DataFrame:
    """Start position of each entrant: grid, else qualifying, else 20."""
    from gridline.operators import serving
    from gridline.session import dealt

    entries = feeds.flatten_entries(_t(spark, tables, "entry_lists")).select("race_id", "driver_id")
    grid = feeds.flatten_grid(_t(spark, tables, "starting_grids")).select("race_id", "driver_id", "grid_position")
    qual = feeds.flatten_qualifying(_t(spark, tables, "qualifying_runs")).select(
        "race_id", "driver_id", "qualifying_position")
    field = entries.join(dealt(grid), ["race_id", "driver_id"], "left").join(dealt(qual), ["race_id", "driver_id"], "left")
    return serving.resolve_start(field).select("race_id", "driver_id", "start_position")


def attach_group_stats(spark: SparkSession, tables: str) -> DataFrame:
    """Each entrant's team and make-on-track-type all-time history means (20.0 by default)."""
    from gridline.operators import serving

    h = _t(spark, tables, "history_rows")
    sched = feeds.flatten_schedule(_t(spark, tables, "race_calendar")).select("race_id", "track_type")
    entries = feeds.flatten_entries(_t(spark, tables, "entry_lists")).join(sched, "race_id")
    out = serving.attach_group_stats(entries, serving.team_stats(h), serving.manufacturer_stats(h))
    return out.select("race_id", "driver_id", "team_momentum", "manu_track_type_avg")


def race_field(spark: SparkSession, tables: str) -> DataFrame:
    """Entrants of one race (the most recently fetched entry list) with qualifying and grid positions."""
    from gridline.plans import upcoming

    race = _latest_entry_race(spark, tables).select("race_id")
    field = upcoming.build_field(race, _t(spark, tables, "entry_lists"), _t(spark, tables, "qualifying_runs"),
                                 _t(spark, tables, "starting_grids"))
    return upcoming.race_field(field)


def _upcoming(spark: SparkSession, tables: str, races: DataFrame, match_training: bool = False) -> DataFrame:
    from gridline.plans import upcoming

    schedule = feeds.flatten_schedule(_t(spark, tables, "race_calendar"))
    return upcoming.upcoming_features(races, schedule, _t(spark, tables, "entry_lists"),
                                      _t(spark, tables, "qualifying_runs"), _t(spark, tables, "starting_grids"),
                                      _t(spark, tables, "history_rows"), match_training=match_training)


def upcoming_race_features(spark: SparkSession, tables: str, as_of: str = DEFAULT_AS_OF,
                           match_training: bool = False) -> DataFrame:
    """The 27-column feature row of every entrant of each series' next race after ``as_of``.

    ``match_training`` builds the features with the training definitions
    (form weights, newest track visits, recent team and make rows).
    """
    races = next_race(spark, tables, as_of).select("race_id")
    return _upcoming(spark, tables, races, match_training)


def feature_summary(spark: SparkSession, tables: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Min, max and mean of the twelve serving features of the upcoming race."""
    from gridline.plans import upcoming

    return upcoming.feature_summary(upcoming_race_features(spark, tables, as_of))


def front_of_grid(spark: SparkSession, tables: str) -> DataFrame:
    """The ten entrants starting furthest forward in the most recently fetched entry list's race."""
    from gridline.plans import upcoming

    feats = _upcoming(spark, tables, _latest_entry_race(spark, tables).select("race_id"))
    return upcoming.front_of_grid(feats)


# ---------------------------------------------------------------- fact table and reports

def _fact_rows(spark: SparkSession, tables: str) -> DataFrame:
    from gridline.plans import dataset

    return dataset.results_fact_rows(
        _t(spark, tables, "race_results"), _t(spark, tables, "race_calendar"), _t(spark, tables, "entry_lists"),
        _t(spark, tables, "qualifying_runs"), _t(spark, tables, "starting_grids"))


def results_fact_table(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """Latest results of each scheduled race with race, track and pre-race fields.

    The table is written as Parquet partitioned by season to ``out`` (by
    default a stable folder for ``tables`` under the checkpoint folder; a
    rerun replaces only the seasons it rebuilds) and read back.
    """
    from gridline.plans import dataset

    from gridline.session import default_location

    df = _fact_rows(spark, tables).select(
        "race_id", "result_seq", "season", "race_number", "track_id", "track_name", "track_type",
        "track_distance_miles", "track_laps", "driver_id", "driver_full_name", "team_id", "manufacturer_id",
        "finishing_position", "finish_status", "qualifying_position", "grid_position", "points_eligible")
    out = out or default_location(spark, "results-facts", tables)
    dataset.write_by_season(df, out)
    return spark.read.schema(df.schema).parquet(out).select(*df.columns)


def driver_strengths(spark: SparkSession, tables: str) -> DataFrame:
    """Drivers rated per track type by who finished ahead of whom, with their contests and wins."""
    from gridline.operators import history, strengths

    return strengths.driver_strengths(history.season_results(_t(spark, tables, "race_results"), _t(spark, tables, "race_calendar")))


def build_race_dataset(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """The per-(race, driver) fact table with season-to-date driver, track, team and make statistics."""
    from gridline.plans import dataset

    df = dataset.build_race_dataset(
        _t(spark, tables, "race_results"), _t(spark, tables, "race_calendar"), _t(spark, tables, "entry_lists"),
        _t(spark, tables, "qualifying_runs"), _t(spark, tables, "starting_grids"))
    if out:
        dataset.write_by_season(df, out)
        return spark.read.schema(df.schema).parquet(out)
    return df


def results_fact_export(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """The race fact table as one headed CSV export, named by its seasons, with the identifying columns first.

    Written under ``out``, by default a stable folder for ``tables`` under the
    checkpoint folder, and returned as read back from there.
    """
    from gridline.plans import dataset
    from gridline.session import default_location, materialize
    from gridline.sources.tables import read_dataset_csv

    rows = materialize(dataset.build_race_dataset(*[_t(spark, tables, t) for t in (
        "race_results", "race_calendar", "entry_lists", "qualifying_runs", "starting_grids")]))
    seasons = [r["season"] for r in rows.select("season").distinct().collect()]
    path = f"{(out or default_location(spark, 'race-datasets', tables)).rstrip('/')}/{dataset.dataset_name(seasons)}"
    dataset.write_csv(dataset.order_columns(rows, dataset.DATASET_COLUMNS), path)
    return read_dataset_csv(spark, path)


def dataset_overview(spark: SparkSession, tables: str) -> DataFrame:
    """One-row overview of the fact table: rows, seasons, races, drivers, finisher rows."""
    from gridline.operators import reports

    return reports.dataset_overview(feeds.with_finish_time(_season_rows(spark, tables)))


def completion_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Rows, completed and non-finished results per season and overall."""
    from gridline.operators import reports

    return reports.completion_summary(feeds.with_finish_time(_season_rows(spark, tables)))


def points_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Championship points profile of the fact table."""
    from gridline.operators import reports

    return reports.points_summary(_season_rows(spark, tables))


def feed_coverage(spark: SparkSession, tables: str) -> DataFrame:
    """Which feed documents every scheduled race lacks, and how its entrants and results disagree."""
    from gridline.operators import reports

    return reports.feed_coverage(feeds.flatten_schedule(_t(spark, tables, "race_calendar")), *[
        _t(spark, tables, name) for name in ("race_results", "entry_lists", "qualifying_runs", "starting_grids")])


def missing_profile(spark: SparkSession, tables: str) -> DataFrame:
    """The fifteen flattened-results columns with the most nulls."""
    from gridline.operators import reports

    rows = feeds.flatten_results(_t(spark, tables, "race_results"))
    cols = [c for c in rows.columns if c not in ("race_id", "result_seq")]
    return reports.missing_profile(rows, cols)


def describe_column(spark: SparkSession, tables: str) -> DataFrame:
    """Count, mean, std, min, quartiles and max of elapsed time (DNF zeros included)."""
    from gridline.operators import reports

    return reports.describe_column(feeds.finish_time(_t(spark, tables, "race_results")), "elapsed_time_seconds")


def approx_season_drivers(spark: SparkSession, tables: str) -> DataFrame:
    """Approximate distinct drivers per season of the fact table."""
    from gridline.operators import reports

    return reports.approx_distinct_per_group(_season_rows(spark, tables), "season", "driver_id")


def approx_speed_quartiles(spark: SparkSession, tables: str) -> DataFrame:
    """Approximate quartiles of average speed per track type over the history table."""
    from gridline.operators import reports

    return reports.approx_quartiles(_t(spark, tables, "history_rows"), "track_type", "avg_speed")


# ---------------------------------------------------------------- odds pages

def _pages(spark: SparkSession, tables: str) -> DataFrame:
    return _t(spark, tables, "odds_pages")


def detect_books(spark: SparkSession, tables: str) -> DataFrame:
    """The sportsbooks each saved page shows in its logos, in first-seen order."""
    from gridline.operators import odds

    return odds.detect_books(_pages(spark, tables))


def distinct_books(spark: SparkSession, tables: str) -> DataFrame:
    """Sorted set of books detected over all pages (fallback pages included)."""
    from gridline.operators import odds

    return odds.distinct_books(odds.detect_books(_pages(spark, tables))).orderBy("book")


def race_slug(spark: SparkSession, tables: str) -> DataFrame:
    """File-safe slug and page count of every distinct race label."""
    from gridline.operators import odds

    return odds.race_slugs(_pages(spark, tables))


def race_catalog(spark: SparkSession, tables: str) -> DataFrame:
    """Race labels each page offers, else its heading, else a placeholder."""
    from gridline.operators import odds

    return odds.race_catalog(_pages(spark, tables))


def classify_selects(spark: SparkSession, tables: str) -> DataFrame:
    """The market and race dropdowns of each page with their option texts."""
    from gridline.operators import odds

    return odds.classify_selects(_pages(spark, tables))


def extract_json_odds(spark: SparkSession, tables: str) -> DataFrame:
    """Driver records and book prices from each page's embedded page-state JSON."""
    from gridline.operators import odds

    return odds.extract_json_odds(_pages(spark, tables))


def json_odds_by_book(spark: SparkSession, tables: str, store: str | None = None) -> DataFrame:
    """Latest JSON price per (race, market, driver, book), upserted into the accumulated quote store.

    ``store`` defaults to a stable folder for ``tables`` under the checkpoint
    folder; a rerun over the same pages leaves it unchanged.
    """
    from gridline.operators import odds
    from gridline.plans import stores

    from gridline.session import default_location

    latest = odds.latest_json_quotes(odds.extract_json_odds(_pages(spark, tables)))
    merged = stores.upsert_quotes(latest, store or default_location(spark, "quote-store", tables))
    return merged.select("race", "market", "driver_name", "book", "price", "page_seq")


def extract_text_odds(spark: SparkSession, tables: str) -> DataFrame:
    """Quote rows parsed from the visible text of every page (multi-market rules)."""
    from gridline.operators import odds

    return odds.extract_text_records(_pages(spark, tables), odds.MULTI)


def extract_winner_text_odds(spark: SparkSession, tables: str) -> DataFrame:
    """Quote rows parsed from the visible text of winner pages (signed prices only)."""
    from gridline.operators import odds

    pages = _pages(spark, tables).where(F.col("market") == "winner")
    return odds.extract_text_records(pages, odds.WINNER)


def extract_dom_odds(spark: SparkSession, tables: str) -> DataFrame:
    """Quote rows of HTML rows found by climbing from price text (winner pages)."""
    from gridline.operators import odds

    return odds.extract_dom_records(_pages(spark, tables).where(F.col("market") == "winner"))


def extract_odds(spark: SparkSession, tables: str) -> DataFrame:
    """Quote rows of every page by the first method that yields records (multi-market order)."""
    from gridline.operators import odds

    return odds.extract_odds(_pages(spark, tables), "multi")


def merge_markets(spark: SparkSession, tables: str) -> DataFrame:
    """Quotes upserted per (race, driver): latest value per market and field, last non-empty schedule."""
    from gridline.operators import odds

    return odds.merge_markets(odds.extract_odds(_pages(spark, tables), "multi")).drop("first_seen")


def all_market_odds(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """Wide multi-market odds per (race, driver), also written as this run's CSV.

    Runs accumulate under ``out``, by default a stable folder for ``tables``
    under the checkpoint folder; a rerun over the same pages replaces its own.
    """
    from gridline.operators import odds
    from gridline.session import default_location, materialize

    pages = _pages(spark, tables)
    run_ts = odds.run_time(pages)
    table = materialize(odds.all_market_odds(pages, run_ts, odds.MULTI).drop("first_seen"))
    odds.write_snapshot(table, out or default_location(spark, "market-odds", tables), run_ts)
    return table


def market_implied_probabilities(spark: SparkSession, tables: str) -> DataFrame:
    """Implied probability of every driver in every race and market, mean over books and margin-free share."""
    from gridline.operators import odds

    merged = odds.merge_markets(odds.extract_odds(_pages(spark, tables), "multi"))
    return odds.market_implied_probabilities(merged)


def pivot_odds(spark: SparkSession, tables: str) -> DataFrame:
    """The wide multi-market table (race, driver, scheduled, market columns, scrape time)."""
    from gridline.operators import odds

    pages = _pages(spark, tables)
    return odds.all_market_odds(pages, odds.run_time(pages), odds.MULTI).drop("first_seen")


def winner_odds(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """Wide winner-market odds per page record, also written as CSV per run and per race.

    ``out`` is by default a stable folder for ``tables`` under the checkpoint folder.
    """
    from gridline.operators import odds
    from gridline.session import default_location, materialize

    pages = _pages(spark, tables)
    table = materialize(odds.winner_odds(pages, odds.WINNER))
    out = (out or default_location(spark, "winner-odds", tables)).rstrip("/")
    run_ts = odds.run_time(pages)
    odds.write_snapshot(table.drop("race_slug"), f"{out}/combined", run_ts)
    odds.write_snapshot(table, f"{out}/by_race", run_ts, by_race=True)
    return table


def winner_odds_table(spark: SparkSession, tables: str) -> DataFrame:
    """Wide winner export: race, driver, open, best, scrape time, one column per book."""
    from gridline.operators import odds

    return odds.winner_odds(_pages(spark, tables), odds.WINNER).drop("race_slug")


def odds_line_movement(spark: SparkSession, tables: str) -> DataFrame:
    """How each sportsbook's price for a driver moved between the first and the latest saved page of a market."""
    from gridline.operators import odds

    return odds.line_movement(_pages(spark, tables), _t(spark, tables, "page_races"))


def odds_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Drivers per page and the run's quote rows, drivers and races (multi-market extraction)."""
    from gridline.operators import odds

    return odds.odds_summary(odds.extract_odds(_pages(spark, tables), "multi"))


def odds_preview(spark: SparkSession, tables: str, k: int = 10) -> DataFrame:
    """The first rows of the winner export in arrival order."""
    from gridline.operators import odds

    return odds.odds_preview(winner_odds_table(spark, tables), k)


# ---------------------------------------------------------------- streams

def results_feed_stream(spark: SparkSession, tables: str, store: str | None = None,
                        checkpoint: str | None = None, files: str = "race_results.parquet") -> DataFrame:
    """Stream the results documents into a store of each race's latest flattened results.

    Files and folders of part files under ``tables`` matching ``files`` hold the arriving documents.
    ``store`` and ``checkpoint`` default to stable folders for ``tables``
    under the session's checkpoint folder, so a rerun resumes where the
    last run stopped and adds nothing for documents already read.
    """
    from gridline.session import default_location
    from gridline.streaming import results

    store = store or default_location(spark, "results-store", tables)
    checkpoint = checkpoint or default_location(spark, "results-stream", tables)
    results.start(spark, tables, store, checkpoint, glob=files).awaitTermination()
    return results.current_results(spark, store)


def odds_pages_stream(spark: SparkSession, tables: str, store: str | None = None,
                      checkpoint: str | None = None, files: str = "odds_pages.parquet") -> DataFrame:
    """Stream odds pages into a store of the latest page and visit counts per (race, market)."""
    from gridline.session import default_location
    from gridline.streaming import pages

    store = store or default_location(spark, "pages-store", tables)
    checkpoint = checkpoint or default_location(spark, "pages-stream", tables)
    pages.start(spark, tables, store, checkpoint, glob=files).awaitTermination()
    return pages.current_visits(spark, store)


# ---------------------------------------------------------------- models

# Fitted inputs and models per (application, tables, trainer), so the model
# queries of one session share a single training run.
_FITTED: dict = {}


def _memo(spark: SparkSession, tables: str, name: str, build):
    key = (spark.sparkContext.applicationId, tables, name)
    if key not in _FITTED:
        _FITTED[key] = build()
    return _FITTED[key]


def _ensemble_inputs(spark: SparkSession, tables: str):
    from gridline.plans import modelling

    return _memo(spark, tables, "ensemble_inputs", lambda: modelling.ensemble_inputs(
        _t(spark, tables, "race_results"), _t(spark, tables, "race_calendar")))


def _ensemble_fits(spark: SparkSession, tables: str, *plans) -> tuple[dict, dict]:
    """What ``plans`` ask for on the trainable track types, with the fitted models.

    All missing models are fitted side by side, and one that several plans ask
    for, or that was fitted before, only once.
    """
    from gridline.operators import models
    from gridline.plans import modelling

    inputs = _ensemble_inputs(spark, tables)
    plan = {key: spec for part in plans for key, spec in part(inputs.segments).items()}
    known = _memo(spark, tables, "ensemble_fits", dict)
    missing = {key: spec for key, spec in plan.items() if (key[0], spec) not in known}
    if missing:
        fitted = models.fit_models(modelling.train_rows(inputs), missing)
        known.update({(key[0], spec): fitted[key] for key, spec in missing.items()})
    return plan, {key: known[key[0], spec] for key, spec in plan.items()}


def _ensemble_models(spark: SparkSession, tables: str) -> tuple[dict, dict]:
    from gridline.operators import models

    return _ensemble_fits(spark, tables, models.ensemble_plan, models.specialist_plan)


def _ensemble_scored(spark: SparkSession, tables: str) -> DataFrame:
    from gridline.plans import modelling
    from gridline.session import materialize

    def build():
        _, fitted = _ensemble_models(spark, tables)
        # Trees take far longer than their rows' size suggests, so the races are dealt over all tasks.
        rows = _ensemble_inputs(spark, tables).rows.repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), "race_id")
        return materialize(modelling.score_ensemble(rows, fitted))

    return _memo(spark, tables, "ensemble_scored", build)


def _calibrated(spark: SparkSession, tables: str):
    from gridline.plans import modelling

    return _memo(spark, tables, "ensemble_calibrated",
                 lambda: modelling.calibrate(_ensemble_scored(spark, tables)))


def fit_ensemble(spark: SparkSession, tables: str) -> DataFrame:
    """Four position regressors per trainable track type (full tree settings, seed 42)."""
    from gridline.operators import models

    plan, fitted = _ensemble_fits(spark, tables, models.ensemble_plan)
    return models.model_table(spark, fitted, plan)


def fit_top5(spark: SparkSession, tables: str) -> DataFrame:
    """One top-5 specialist per trainable track type, by segment settings."""
    from gridline.operators import models

    plan, fitted = _ensemble_fits(spark, tables, models.specialist_plan)
    return models.model_table(spark, fitted, plan)


def predict_positions(spark: SparkSession, tables: str) -> DataFrame:
    """Every finisher row routed to its track type's models: member, mean and clipped predictions, probabilities."""
    from gridline.operators import models
    from gridline.operators.probability import METHODS, TARGETS

    members = [f"pred_{m}" for m in (*models.ENSEMBLE, models.SPECIALIST)]
    return _ensemble_scored(spark, tables).select(
        "race_id", "result_seq", "driver_id", "track_type", "split", *members, "raw_pred", "pred", "top5_pred",
        "winner_blend", "top5_blend", *[f"prob_{t}_{m}" for m in METHODS for t in TARGETS])


def training_mae(spark: SparkSession, tables: str) -> DataFrame:
    """In-sample mean absolute error of unclipped predictions per track type and member."""
    from gridline.operators import models

    scored = _ensemble_scored(spark, tables).where(F.col("split") == "train")
    return models.training_mae(scored, [*models.ENSEMBLE, models.SPECIALIST])


def train_ensemble(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """Fit, score, calibrate and evaluate the ensembles; save the bundle under ``out`` (or a scratch folder).

    Returns the precision report of calibrated test probabilities.
    """
    from gridline.plans import modelling
    from gridline.session import default_location

    inputs = _ensemble_inputs(spark, tables)
    plan, fitted = _ensemble_models(spark, tables)
    coefs, test = _calibrated(spark, tables)
    bundle = modelling.Bundle(fitted, plan, coefs, inputs.vocab, inputs.medians, inputs.features)
    modelling.save_bundle(spark, bundle, out or default_location(spark, "bundle", tables))
    return modelling.evaluation(test, calibrated=True)


def save_bundle(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """Save models, calibrators, encoders, medians, feature order and settings; list what was written."""
    from gridline.plans import modelling
    from gridline.session import default_location

    inputs = _ensemble_inputs(spark, tables)
    plan, fitted = _ensemble_models(spark, tables)
    coefs, _ = _calibrated(spark, tables)
    bundle = modelling.Bundle(fitted, plan, coefs, inputs.vocab, inputs.medians, inputs.features)
    return modelling.save_bundle(spark, bundle, out or default_location(spark, "bundle", tables))


def history_backfill(spark: SparkSession, tables: str, store: str | None = None) -> DataFrame:
    """Load the feeds' finished races into the history table, so that serving features know recent seasons.

    Returns the loaded rows.  ``store`` is by default a stable folder for
    ``tables`` under the checkpoint folder; read it with
    :func:`gridline.plans.backfill.history_table`.
    """
    from gridline.plans import backfill
    from gridline.session import default_location

    return backfill.load_history(_t(spark, tables, "history_rows"), _t(spark, tables, "race_results"), _t(spark, tables, "race_calendar"),
                                 store or default_location(spark, "history-table", tables))


def history_cleanup(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """The history table without results loaded twice and with one spelling per track.

    Written to ``out``/history, and the removed rows to ``out``/removed; by
    default ``out`` is a stable folder for ``tables`` under the checkpoint folder.
    """
    from gridline.plans import cleanup
    from gridline.session import default_location

    out = (out or default_location(spark, "clean-history", tables)).rstrip("/")
    stays, removed = cleanup.clean_history(_t(spark, tables, "history_rows"), _t(spark, tables, "race_calendar"))
    stays.write.mode("overwrite").parquet(f"{out}/history")
    removed.write.mode("overwrite").parquet(f"{out}/removed")
    return spark.read.parquet(f"{out}/history")


def _edges(spark: SparkSession, tables: str) -> DataFrame:
    from gridline.operators import market
    from gridline.session import materialize

    def build():
        _, test = _calibrated(spark, tables)
        quotes = materialize(market.latest_quotes(_pages(spark, tables), _t(spark, tables, "page_races")))
        return materialize(market.probability_edges(test, feeds.flatten_results(_t(spark, tables, "race_results")), quotes))

    return _memo(spark, tables, "edges", build)


def implied_probability_edge(spark: SparkSession, tables: str) -> DataFrame:
    """The trained model's calibrated probability less the betting market's, per held-out finisher and market."""
    return _edges(spark, tables).select(
        "race_id", "result_seq", "market", "driver_id", "driver_full_name", "books", "market_probability", "model_probability", "edge")


def model_vs_market_report(spark: SparkSession, tables: str) -> DataFrame:
    """Whether model or market forecast held-out races better: mean squared errors and precision on the same rows."""
    from gridline.operators import market

    return market.model_against_market(_edges(spark, tables))


def calibration_report(spark: SparkSession, tables: str) -> DataFrame:
    """Whether the trained model's probabilities come true on held-out races, before and after calibration."""
    from gridline.operators import market

    return market.calibration_report(_calibrated(spark, tables)[1])


def sportsbook_report(spark: SparkSession, tables: str) -> DataFrame:
    """Sportsbooks compared per market: best prices, dearness and the return of equal stakes."""
    from gridline.operators import market

    return market.sportsbook_report(
        _pages(spark, tables), _t(spark, tables, "page_races"), feeds.flatten_schedule(_t(spark, tables, "race_calendar")),
        feeds.flatten_results(_t(spark, tables, "race_results")))


def betting_backtest(spark: SparkSession, tables: str) -> DataFrame:
    """What bets on the model's picks would have earned in held-out races, judged as before each race."""
    from gridline.operators import market, prep
    from gridline.plans import modelling, next_race
    from gridline.session import materialize

    inputs, (plan, fitted), (coefs, _) = _ensemble_inputs(spark, tables), _ensemble_models(spark, tables), _calibrated(spark, tables)
    bundle = modelling.Bundle(fitted, plan, coefs, inputs.vocab, inputs.medians, inputs.features)
    calendar, results = _t(spark, tables, "race_calendar"), _t(spark, tables, "race_results")
    schedule = feeds.flatten_schedule(calendar)
    held_out = prep.time_split(inputs.rows).where("split = 'test' and race_date is not null").select("race_id")
    races = materialize(next_race.scheduled(schedule.join(held_out, "race_id", "left_semi")))
    features = next_race.training_features(
        races, calendar, results, _t(spark, tables, "entry_lists"), _t(spark, tables, "qualifying_runs"), _t(spark, tables, "starting_grids"))
    page_races = _t(spark, tables, "page_races").join(races.select("race_id"), "race_id", "left_semi")
    quotes = market.latest_quotes(market.before_start(_pages(spark, tables), page_races, schedule), page_races)
    return market.bets(next_race.score_entrants(features, bundle), materialize(quotes), feeds.flatten_results(results))


def upcoming_features_export(spark: SparkSession, tables: str, as_of: str = DEFAULT_AS_OF, out: str | None = None) -> DataFrame:
    """Serving features of every entrant of each series' next race after ``as_of``, also written as headed CSV.

    ``out`` is by default a stable folder for ``tables`` under the checkpoint folder; a rerun replaces it.
    """
    from gridline.plans import dataset, upcoming
    from gridline.session import default_location, materialize

    schedule = feeds.flatten_schedule(_t(spark, tables, "race_calendar"))
    features = materialize(upcoming.upcoming_features(
        feeds.next_race(schedule, as_of), schedule, _t(spark, tables, "entry_lists"), _t(spark, tables, "qualifying_runs"),
        _t(spark, tables, "starting_grids"), _t(spark, tables, "history_rows")))
    dataset.write_csv(features, out or default_location(spark, "upcoming-features", tables))
    return features


def _next_race_features(spark: SparkSession, tables: str) -> DataFrame:
    from gridline.plans import next_race

    calendar, results = _t(spark, tables, "race_calendar"), _t(spark, tables, "race_results")
    return next_race.training_features(
        next_race.next_unrun_races(calendar, results), calendar, results,
        _t(spark, tables, "entry_lists"), _t(spark, tables, "qualifying_runs"), _t(spark, tables, "starting_grids"))


def upcoming_race_features_training(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """Features of every entrant of each series' next race by the training definitions, also written as CSV.

    ``out`` is by default a stable folder for ``tables`` under the checkpoint folder; a rerun replaces it.
    """
    from gridline.plans import dataset
    from gridline.session import default_location, materialize

    features = materialize(_next_race_features(spark, tables))
    dataset.write_csv(features, out or default_location(spark, "next-race-features", tables))
    return features


def score_upcoming(spark: SparkSession, tables: str, bundle: str | None = None) -> DataFrame:
    """Winner, top-3, top-5 and top-10 probabilities of every entrant of each series' next race.

    The models come from the bundle saved at ``bundle``, by default where
    :func:`save_bundle` leaves it for ``tables``; nothing is fitted.  Only where
    no bundle was saved yet, :func:`save_bundle` runs first.
    """
    from gridline.plans import modelling, next_race
    from gridline.session import default_location, path_exists

    place = bundle or default_location(spark, "bundle", tables)
    if not bundle and not path_exists(spark, f"{place}/config"):
        save_bundle(spark, tables)
    return next_race.score_entrants(_next_race_features(spark, tables), modelling.load_bundle(spark, place))


def feature_manifest(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """Model inputs in order with serving defaults (train medians) and encoder examples.

    The manifest is also written as one JSON document to ``out``, by default
    ``feature_requirements`` in the bundle folder where the trainer saves models.
    """
    from gridline.plans import modelling
    from gridline.session import default_location

    from gridline.operators import prep

    rows = _labelled(spark, tables, features=True)
    medians = prep.collect_medians(prep.train_medians(rows))
    manifest = modelling.feature_manifest(spark, medians, prep.label_vocabulary(rows))
    modelling.write_manifest(manifest, out or f"{default_location(spark, 'bundle', tables)}/feature_requirements")
    return manifest


def _baseline(spark: SparkSession, tables: str):
    from gridline.operators import models
    from gridline.plans import modelling

    def build():
        inputs = modelling.baseline_inputs(
            _t(spark, tables, "race_results"), _t(spark, tables, "race_calendar"), _t(spark, tables, "entry_lists"),
            _t(spark, tables, "qualifying_runs"), _t(spark, tables, "starting_grids"))
        plan = models.baseline_plan(inputs.segments)
        return inputs, plan, models.fit_models(modelling.train_rows(inputs), plan)

    return _memo(spark, tables, "baseline", build)


def fit_single(spark: SparkSession, tables: str) -> DataFrame:
    """One boosted position regressor per trainable track type on the wider baseline features."""
    from gridline.operators import models

    _, plan, fitted = _baseline(spark, tables)
    return models.model_table(spark, fitted, plan)


def train_baseline(spark: SparkSession, tables: str) -> DataFrame:
    """Baseline trainer: score test races with absolute and relative probabilities; precision report."""
    from gridline.plans import modelling

    inputs, _, fitted = _baseline(spark, tables)
    test = modelling.score_baseline(inputs.rows.where(F.col("split") == "test"), fitted)
    return modelling.evaluation(test, calibrated=False)
