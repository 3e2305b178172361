"""Features of the entrants of upcoming races (the serving job).

The field (entrants of the chosen races) is small; history is large.  The
history is reduced to the entrants with a join on driver id (AQE broadcasts
the field when it is small), and every serving statistic is then an
aggregate per (race, driver) or a per-(race, driver) newest/oldest ten.
Group statistics (team, make on track type) come from the whole history and
are one row per team / (make, track type).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridline.operators import feeds, serving
from gridline.session import dealt, keep

MODEL_NUMERIC = (
    "start_position", "form_last_3", "form_last_5", "form_last_10", "track_avg_finish_position",
    "track_avg_speed", "track_races_history", "team_momentum", "manu_track_type_avg", "win_rate_track_type",
    "prior_avg_finish_position", "prior_avg_speed",
)
FEATURE_COLUMNS = (
    "race_id", "race_name", "race_date", "track_name", "track_type", "driver_id", "driver_full_name",
    "car_number", "team", "manufacturer", *MODEL_NUMERIC,
    "qualifying_position", "qualifying_speed", "qualifying_lap_time", "points_eligible", "in_chase",
)


def latest_entry_race(entry_lists: DataFrame) -> DataFrame:
    """The entry-list document fetched last (ties: smallest race id), as a one-row frame."""
    return entry_lists.orderBy(F.col("fetched_at").desc(), F.col("race_id").asc()).limit(1)


def build_field(races: DataFrame, entry_lists: DataFrame, qualifying_runs: DataFrame,
                starting_grids: DataFrame) -> DataFrame:
    """One row per entrant of each race in ``races`` (a frame with ``race_id``).

    Drivers found only in qualifying or the grid are dropped.  A race with no
    grid document takes its qualifying order as grid positions.
    """
    ids = races.select("race_id")
    entries = feeds.flatten_entries(entry_lists.join(ids, "race_id", "left_semi"))
    qual = feeds.flatten_qualifying(qualifying_runs.join(ids, "race_id", "left_semi"))
    grid = feeds.grid_or_qualifying(starting_grids.join(ids, "race_id", "left_semi"),
                                    qualifying_runs.join(ids, "race_id", "left_semi"))
    field = entries.join(dealt(qual), ["race_id", "driver_id"], "left").join(
        dealt(grid.drop("from_qualifying")), ["race_id", "driver_id"], "left")
    return field


def race_field(field: DataFrame) -> DataFrame:
    return field.select(
        "race_id", "driver_id", "driver_full_name", "car_number", "team", "manufacturer", "qualifying_position",
        "qualifying_speed", "grid_position", "qualifying_lap_time", "points_eligible", "in_chase",
    )


def with_start_position(field: DataFrame) -> DataFrame:
    return serving.resolve_start(field)


def entrant_stats(field: DataFrame, history: DataFrame, ks=serving.FORM_WINDOWS, oldest: int = 10,
                  match_training: bool = False) -> DataFrame:
    """Serving statistics per (race, entrant) from the entrants' history rows.

    ``field`` needs race_id, driver_id, track_name and track_type; the track
    and track type of each row's own race are the targets.  By default the
    serving definitions apply: form over rows with a finish, newest weighted
    least; the oldest ten visits at the track with raw speed.  With
    ``match_training`` the training definitions apply instead: finisher rows
    only, newest weighted most, the newest ten visits with the prior-speed
    column.
    """
    f = field.select("race_id", "driver_id", F.col("track_name").alias("_ft"), F.col("track_type").alias("_ftt"))
    h = history.join(f, "driver_id")
    if match_training:
        h = h.where(serving.finisher_history(h))
    # The entrants' rows are a small slice of the history; keep them once for the three statistics.
    h = keep(h)
    key = ["race_id", "driver_id"]
    n = max(ks)
    weights = serving.training_weights if match_training else serving.serving_weights
    newest = Window.partitionBy(*key).orderBy(F.col("race_date").desc(), F.col("history_id").desc())
    recent = h.where(F.col("finishing_position").isNotNull()).withColumn("rn", F.row_number().over(newest)).where(
        F.col("rn") <= n)
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for k in ks:
        weight = F.element_at(F.array(*[F.lit(x) for x in weights(k)]), F.col("rn"))
        aggs.append(F.sum(F.when(F.col("rn") <= k, weight * F.col("finishing_position"))).alias(f"_s{k}"))
    form = recent.groupBy(*key).agg(*aggs).select(*key, *[
        F.when(F.col("_rows") >= k, F.col(f"_s{k}") / F.lit(sum(weights(k)))).alias(f"form_last_{k}")
        for k in ks])
    at_track = h.where(F.col("track_name") == F.col("_ft"))
    if match_training:
        visit_order = Window.partitionBy(*key).orderBy(F.col("race_date").desc(), F.col("history_id").desc())
        speed = "prior_avg_speed"
    else:
        visit_order = Window.partitionBy(*key).orderBy(F.col("race_date").asc(), F.col("history_id").asc())
        speed = "avg_speed"
    track = at_track.withColumn("rn", F.row_number().over(visit_order)).where(F.col("rn") <= oldest).groupBy(
        *key).agg(F.avg("finishing_position").alias("track_avg_finish_position"),
                  F.avg(speed).alias("track_avg_speed"))
    at_type = F.col("track_type") == F.col("_ftt")
    totals = h.groupBy(*key).agg(
        F.count_if(F.col("track_name") == F.col("_ft")).alias("track_races_history"),
        F.count_if(at_type & (F.col("finishing_position") == 1)).alias("_wins"),
        F.count_if(at_type).alias("_type_rows"),
        F.avg("finishing_position").alias("prior_avg_finish_position"),
        F.avg("avg_speed").alias("prior_avg_speed"),
    ).withColumn("win_rate_track_type", F.when(F.col("_type_rows") > 0, F.col("_wins") / F.col("_type_rows")))
    return totals.drop("_wins", "_type_rows").join(form, key, "left").join(track, key, "left")


def upcoming_features(races: DataFrame, schedule: DataFrame, entry_lists: DataFrame, qualifying_runs: DataFrame,
                      starting_grids: DataFrame, history: DataFrame, match_training: bool = False) -> DataFrame:
    """The 27-column feature row of every entrant of each race in ``races``.

    Missing position features default to 20.0, speeds to 150.0, the visit
    count to 0 and the win rate to 0.0.  ``match_training`` computes form,
    track record and team / make means with the training definitions (see
    :func:`entrant_stats`); team and make then use their newest 5 and 10
    finisher rows instead of all-time means.
    """
    info = races.select("race_id").join(
        schedule.select("race_id", "race_name", "race_date", "track_name", "track_type"), "race_id", "left")
    field = build_field(info, entry_lists, qualifying_runs, starting_grids).join(info, "race_id")
    field = with_start_position(field)
    stats = entrant_stats(field, history, match_training=match_training)
    field = field.join(stats, ["race_id", "driver_id"], "left")
    if match_training:
        teams, makes = serving.recent_team_stats(history), serving.recent_manufacturer_stats(history)
    else:
        teams, makes = serving.team_stats(history), serving.manufacturer_stats(history)
    field = serving.attach_group_stats(field, teams, makes)
    pos = serving.DEFAULT_POSITION
    field = field.withColumns({
        **{c: F.coalesce(F.col(c), F.lit(pos)) for c in (
            "form_last_3", "form_last_5", "form_last_10", "track_avg_finish_position", "team_momentum",
            "manu_track_type_avg", "prior_avg_finish_position")},
        "track_avg_speed": F.coalesce(F.col("track_avg_speed"), F.lit(serving.DEFAULT_SPEED)),
        "prior_avg_speed": F.coalesce(F.col("prior_avg_speed"), F.lit(serving.DEFAULT_SPEED)),
        "track_races_history": F.coalesce(F.col("track_races_history"), F.lit(0)).cast("long"),
        "win_rate_track_type": F.coalesce(F.col("win_rate_track_type"), F.lit(0.0)),
    })
    return field.select(*FEATURE_COLUMNS)


def feature_summary(features: DataFrame, columns=MODEL_NUMERIC) -> DataFrame:
    """Min, max and mean of each numeric serving feature, one row per feature."""
    long = features.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("value")) for c in columns
    ])).alias("x")).select("x.*")
    order = {c: i for i, c in enumerate(columns)}
    pos = F.lit(0)
    for c, i in order.items():
        pos = F.when(F.col("feature") == c, F.lit(i)).otherwise(pos)
    return long.groupBy("feature").agg(
        F.min("value").alias("min"), F.max("value").alias("max"), F.avg("value").alias("mean"),
        F.count("value").alias("rows"),
    ).withColumn("position", pos)


def front_of_grid(features: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` entrants starting furthest forward (ties by driver id), ranked 1..k."""
    w = Window.partitionBy("race_id").orderBy(F.col("start_position").asc(), F.col("driver_id").asc())
    ranked = features.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k)
    return ranked.select("rank", "driver_id", "driver_full_name", "start_position", "form_last_5",
                         "track_avg_finish_position", "team")
