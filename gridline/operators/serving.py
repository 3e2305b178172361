"""Serving-time features from the flat history table.

These follow the serving job's own definitions, which differ from
training's on purpose: form weights the newest row least, track records use
the oldest ten visits and raw speed, and team / make / career means are
all-time with no finisher filter.  Every statistic is one grouped
aggregate per driver (partial, map-side) or a per-driver top-10, which
Spark limits inside each map task before the shuffle.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridline.functions.columns import is_dnf

DEFAULT_POSITION = 20.0
DEFAULT_SPEED = 150.0
FORM_WINDOWS = (3, 5, 10)


def team_stats(history: DataFrame) -> DataFrame:
    """All-time mean finish and row count per non-null team text."""
    return history.where(F.col("team").isNotNull()).groupBy("team").agg(
        F.avg("finishing_position").alias("team_avg_finish_position"),
        F.count(F.lit(1)).alias("team_races_count"),
    )


def manufacturer_stats(history: DataFrame) -> DataFrame:
    """All-time mean finish per (manufacturer, track type), both present."""
    return history.where(F.col("manufacturer").isNotNull() & F.col("track_type").isNotNull()).groupBy(
        "manufacturer", "track_type").agg(F.avg("finishing_position").alias("manu_track_type_avg"))


def serving_weights(k: int) -> list[float]:
    """Weight of the rn-th newest row: exp(-1 + (rn - 1)/(k - 1)), newest smallest."""
    return [math.exp(-1.0 + (rn - 1) / (k - 1)) for rn in range(1, k + 1)]


def _drivers(history: DataFrame) -> DataFrame:
    return history.select("driver_id").distinct()


def serving_form(history: DataFrame, ks=FORM_WINDOWS) -> DataFrame:
    """Weighted form over each driver's newest 3, 5 and 10 rows with a finish (20.0 if fewer)."""
    n = max(ks)
    w = Window.partitionBy("driver_id").orderBy(F.col("race_date").desc(), F.col("history_id").desc())
    newest = history.where(F.col("finishing_position").isNotNull()).withColumn("rn", F.row_number().over(w)).where(
        F.col("rn") <= n)
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for k in ks:
        wts = serving_weights(k)
        weight = F.element_at(F.array(*[F.lit(x) for x in wts]), F.col("rn"))
        aggs.append(F.sum(F.when(F.col("rn") <= k, weight * F.col("finishing_position"))).alias(f"_s{k}"))
    per = newest.groupBy("driver_id").agg(*aggs)
    out = _drivers(history).join(per, "driver_id", "left")
    return out.select("driver_id", *[
        F.when(F.coalesce(F.col("_rows"), F.lit(0)) >= k, F.col(f"_s{k}") / F.lit(sum(serving_weights(k))))
        .otherwise(F.lit(DEFAULT_POSITION)).alias(f"form_last_{k}") for k in ks
    ])


def serving_track_stats(history: DataFrame, track: str, oldest: int = 10) -> DataFrame:
    """Per driver at ``track``: oldest-ten mean finish and speed, and all visits (defaults when none)."""
    at = history.where(F.col("track_name") == F.lit(track))
    w = Window.partitionBy("driver_id").orderBy(F.col("race_date").asc(), F.col("history_id").asc())
    first = at.withColumn("rn", F.row_number().over(w)).where(F.col("rn") <= oldest).groupBy("driver_id").agg(
        F.avg("finishing_position").alias("track_avg_finish_position"),
        F.avg("avg_speed").alias("track_avg_speed"),
    )
    visits = at.groupBy("driver_id").agg(F.count(F.lit(1)).alias("track_races_history"))
    out = _drivers(history).join(visits, "driver_id", "left").join(first, "driver_id", "left")
    seen = F.col("track_races_history").isNotNull()
    return out.select(
        "driver_id",
        F.when(seen, F.col("track_avg_finish_position")).otherwise(F.lit(DEFAULT_POSITION)).alias(
            "track_avg_finish_position"),
        F.when(seen, F.col("track_avg_speed")).otherwise(F.lit(DEFAULT_SPEED)).alias("track_avg_speed"),
        F.coalesce(F.col("track_races_history"), F.lit(0)).cast("long").alias("track_races_history"),
    )


def serving_win_rate(history: DataFrame, track_type: str) -> DataFrame:
    """Per driver: wins / rows at ``track_type`` (null finishes count in the rows); 0.0 when none."""
    at = F.col("track_type") == F.lit(track_type)
    per = history.groupBy("driver_id").agg(
        F.count_if(at & (F.col("finishing_position") == 1)).alias("_wins"),
        F.count_if(at).alias("_rows"),
    )
    return per.select("driver_id", F.when(F.col("_rows") > 0, F.col("_wins") / F.col("_rows")).otherwise(
        F.lit(0.0)).alias("win_rate_track_type"))


def career_averages(history: DataFrame) -> DataFrame:
    """All-time mean finish and mean speed per driver (nulls skipped, zeros kept)."""
    return history.groupBy("driver_id").agg(
        F.avg("finishing_position").alias("prior_avg_finish_position"),
        F.avg("avg_speed").alias("prior_avg_speed"),
        F.count(F.lit(1)).alias("rows"),
    )


def resolve_start(df: DataFrame, grid: str = "grid_position", qual: str = "qualifying_position") -> DataFrame:
    """``start_position``: grid, else qualifying, else 20 (zero counts as missing), as a double."""
    return df.withColumn("start_position", F.coalesce(
        F.when(F.col(grid) != 0, F.col(grid)), F.when(F.col(qual) != 0, F.col(qual)),
        F.lit(20)).cast("double"))


def attach_group_stats(field: DataFrame, teams: DataFrame, makes: DataFrame, track_type: str = "track_type"
                       ) -> DataFrame:
    """Team and make-on-track-type all-time means; a missing or empty key or no match gives 20.0.

    The statistic tables hold one row per team and per (make, track type),
    so their size follows the catalog, not the history; AQE broadcasts them.
    """
    t = teams.select(F.col("team").alias("_team"), F.col("team_avg_finish_position").alias("_tm"),
                     F.lit(True).alias("_t_hit"))
    m = makes.select(F.col("manufacturer").alias("_mk"), F.col("track_type").alias("_tt"),
                     F.col("manu_track_type_avg").alias("_ma"), F.lit(True).alias("_m_hit"))
    out = field.join(t, (field["team"] == t["_team"]) & (field["team"] != ""), "left")
    out = out.join(m, (out["manufacturer"] == m["_mk"]) & (out[track_type] == m["_tt"]) & (out["manufacturer"] != ""),
                   "left")
    out = out.withColumns({
        "team_momentum": F.when(F.col("_t_hit"), F.col("_tm")).otherwise(F.lit(DEFAULT_POSITION)),
        "manu_track_type_avg": F.when(F.col("_m_hit"), F.col("_ma")).otherwise(F.lit(DEFAULT_POSITION)),
    })
    return out.drop("_team", "_tm", "_t_hit", "_mk", "_tt", "_ma", "_m_hit")


# ---------------------------------------------------------------- training definitions at serving time

MAX_POSITION = 40


def finisher_history(history: DataFrame) -> Column:
    """History rows that training would keep: a finished status and a position of at most 40."""
    return ~is_dnf("finish_status") & (F.col("finishing_position") <= MAX_POSITION)


def training_weights(k: int) -> list[float]:
    """Weight of the rn-th newest row as training weighs it: the newest row weighs most."""
    return [math.exp(-1.0 + (k - rn) / (k - 1)) for rn in range(1, k + 1)]


def newest_rows(rows: DataFrame, keys: list[str], k: int, date: str = "race_date", tie: str = "history_id"
                ) -> DataFrame:
    """The ``k`` newest rows of every key group, numbered ``rn`` = 1 (newest) to k.

    Rows are first counted per (key, date) with a partial aggregate; a
    window over that small table finds the dates holding a group's k newest
    rows, and only rows on those dates are ranked.  No task ever holds a
    whole group, however many rows one key has.
    """
    per_day = rows.groupBy(*keys, date).agg(F.count(F.lit(1)).alias("_n"))
    newer = Window.partitionBy(*keys).orderBy(F.col(date).desc()).rowsBetween(Window.unboundedPreceding, -1)
    days = per_day.withColumn("_newer", F.coalesce(F.sum("_n").over(newer), F.lit(0))).where(
        F.col("_newer") < k).select(*keys, date)
    kept = rows.join(days, [*keys, date], "left_semi")
    rank = Window.partitionBy(*keys).orderBy(F.col(date).desc(), F.col(tie).desc())
    return kept.withColumn("rn", F.row_number().over(rank)).where(F.col("rn") <= k)


def recent_team_stats(history: DataFrame, last: int = 5) -> DataFrame:
    """Mean finish of each team's newest ``last`` finisher rows (training's team momentum)."""
    rows = history.where(finisher_history(history) & F.col("team").isNotNull() & (F.col("team") != ""))
    return newest_rows(rows, ["team"], last).groupBy("team").agg(
        F.avg("finishing_position").alias("team_avg_finish_position"), F.count(F.lit(1)).alias("team_races_count"))


def recent_manufacturer_stats(history: DataFrame, last: int = 10) -> DataFrame:
    """Mean finish of the newest ``last`` finisher rows per (make, track type)."""
    rows = history.where(finisher_history(history) & F.col("manufacturer").isNotNull()
                         & F.col("track_type").isNotNull())
    return newest_rows(rows, ["manufacturer", "track_type"], last).groupBy("manufacturer", "track_type").agg(
        F.avg("finishing_position").alias("manu_track_type_avg"))
