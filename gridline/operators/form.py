"""Training features: classified finishers and their recent form across seasons.

Rows are the finishers of the results table (elapsed time > 0, position <=
40) numbered in chronological order.  Each feature looks back over a key's
previous rows in that order (driver, driver at track, team, make on track
type); a null key yields the feature's default.  Windows go through
:mod:`gridline.operators.running`, so a hot key never lands in one task.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridline.operators.feeds import with_finish_time
from gridline.operators.running import solo_null_keys, with_global_rank, with_key_running, with_trailing
from gridline.session import dealt

TARGETS = (("winner", 1), ("top3", 3), ("top5", 5), ("top10", 10))
FORM_WINDOWS = (3, 5, 10)
DEFAULT_POSITION = 20.0
DEFAULT_SPEED = 150.0
MAX_POSITION = 40


def finisher_rows(season_rows: DataFrame) -> DataFrame:
    """Classified finishers in chronological order with 0/1 targets.

    Keeps ``elapsed_time_seconds > 0`` and ``finishing_position <= 40`` (nulls
    drop) and numbers rows by (race_date nulls last, race_id, result_seq).
    """
    timed = season_rows if "elapsed_time_seconds" in season_rows.columns else with_finish_time(season_rows)
    rows = timed.where(
        (F.col("elapsed_time_seconds") > 0) & (F.col("finishing_position") <= MAX_POSITION))
    rows = with_global_rank(rows, "race_id", "race_date", "result_seq", "chrono_rank")
    return rows.withColumns({
        f"target_{t}": (F.col("finishing_position") <= k).cast("int") for t, k in TARGETS
    })


def form_weights(k: int) -> list[float]:
    """exp(-1 + i/(k-1)) for i = 0 (oldest) .. k-1 (newest)."""
    return [math.exp(-1.0 + i / (k - 1)) for i in range(k)]


def _keyed(rows: DataFrame, keys: list[str]) -> tuple[DataFrame, list[str], Column]:
    """Rows with a solo column for null keys, the partition keys, and the null-key test."""
    rows = solo_null_keys(rows, keys, "chrono_rank")
    return rows, [*keys, "_solo"], F.col("_solo").isNotNull()


def with_weighted_form(rows: DataFrame, ks=FORM_WINDOWS) -> DataFrame:
    """``form_last_k``: weighted mean of the previous k finishes of the driver name.

    Weights grow towards the newest row; fewer than k earlier rows, or a null
    name, give 20.0 (never a partial mean).
    """
    rows, keys, blank = _keyed(rows, ["driver_full_name"])
    rows = with_key_running(rows, keys)

    def cols(w):
        out = {}
        for k in ks:
            wts = form_weights(k)
            num = None
            for i, wt in enumerate(wts):
                term = F.lag("finishing_position", k - i).over(w) * F.lit(wt)
                num = term if num is None else num + term
            enough = ~blank & (F.col("key_rank") - 1 >= k)
            out[f"form_last_{k}"] = F.when(enough, num / F.lit(sum(wts))).otherwise(F.lit(DEFAULT_POSITION))
        return out

    return with_trailing(rows, keys, max(ks), cols).drop("key_rank", "_solo")


def with_track_form(rows: DataFrame, last: int = 10) -> DataFrame:
    """Record at the same track across seasons, replacing the season-only track columns.

    Last-``last`` mean finish and mean ``prior_avg_speed`` (nulls skipped),
    and the count of all earlier visits; none → 20.0, 150.0, 0.
    """
    rows = rows.drop("track_avg_finish_position", "track_avg_speed", "track_races_history")
    rows, keys, blank = _keyed(rows, ["driver_full_name", "track_name"])
    rows = with_key_running(rows, keys)

    def cols(w):
        frame = w.rowsBetween(-last, -1)
        none = blank | (F.col("key_rank") == 1)
        return {
            "track_avg_finish_position": F.when(none, F.lit(DEFAULT_POSITION)).otherwise(
                F.avg("finishing_position").over(frame)),
            "track_avg_speed": F.when(none, F.lit(DEFAULT_SPEED)).otherwise(F.avg("prior_avg_speed").over(frame)),
            "track_races_history": F.when(blank, F.lit(0)).otherwise(F.col("key_rank") - 1).cast("long"),
        }

    return with_trailing(rows, keys, last, cols).drop("key_rank", "_solo")


def _with_trailing_mean(rows: DataFrame, keys: list[str], last: int, name: str) -> DataFrame:
    rows, pkeys, blank = _keyed(rows, keys)
    rows = with_key_running(rows, pkeys)

    def cols(w):
        mean = F.avg("finishing_position").over(w.rowsBetween(-last, -1))
        return {name: F.when(blank, F.lit(DEFAULT_POSITION)).otherwise(F.coalesce(mean, F.lit(DEFAULT_POSITION)))}

    return with_trailing(rows, pkeys, last, cols).drop("key_rank", "_solo")


def with_team_momentum(rows: DataFrame, last: int = 5) -> DataFrame:
    """Mean finish of the team's previous ``last`` finisher rows (20.0 if none or no team)."""
    return _with_trailing_mean(rows, ["team"], last, "team_momentum")


def with_manu_track_type_avg(rows: DataFrame, last: int = 10) -> DataFrame:
    """Mean finish of the previous ``last`` rows of the same make on the same track type."""
    return _with_trailing_mean(rows, ["manufacturer", "track_type"], last, "manu_track_type_avg")


def with_win_rate_track_type(rows: DataFrame) -> DataFrame:
    """Earlier wins / earlier rows of the driver name on this track type (0.0 if none)."""
    rows, keys, blank = _keyed(rows, ["driver_full_name", "track_type"])
    rows = with_key_running(rows, keys, {"wins": (F.col("finishing_position") == 1).cast("long")})
    rate = F.when(~blank & (F.col("key_rank") > 1), F.col("before_wins") / (F.col("key_rank") - 1))
    return rows.withColumn("win_rate_track_type", F.coalesce(rate, F.lit(0.0))).drop(
        "key_rank", "before_wins", "_solo")


FORM_COLUMNS = {
    "weighted_form": ["form_last_3", "form_last_5", "form_last_10"],
    "track_form": ["track_avg_finish_position", "track_avg_speed", "track_races_history"],
    "team_momentum": ["team_momentum"],
    "manu_track_type_avg": ["manu_track_type_avg"],
    "win_rate_track_type": ["win_rate_track_type"],
}


def with_form_features(rows: DataFrame) -> DataFrame:
    """All recency features on finisher rows (rows need ``prior_avg_speed``).

    Each feature is computed from the same rows on its own partitioning and
    joined back on the unique ``chrono_rank``; chaining them instead would
    nest every feature's plan inside the next.
    """
    needed = ["chrono_rank", "driver_full_name", "track_name", "track_type", "team", "manufacturer",
              "finishing_position", "prior_avg_speed"]
    slim = rows.select(*needed)
    parts = [
        with_weighted_form(slim).select("chrono_rank", *FORM_COLUMNS["weighted_form"]),
        with_track_form(slim).select("chrono_rank", *FORM_COLUMNS["track_form"]),
        with_team_momentum(slim).select("chrono_rank", *FORM_COLUMNS["team_momentum"]),
        with_manu_track_type_avg(slim).select("chrono_rank", *FORM_COLUMNS["manu_track_type_avg"]),
        with_win_rate_track_type(slim).select("chrono_rank", *FORM_COLUMNS["win_rate_track_type"]),
    ]
    out = rows.drop(*[c for cols in FORM_COLUMNS.values() for c in cols])
    for p in parts:
        out = out.join(dealt(p), "chrono_rank")
    return out
