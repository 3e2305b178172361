"""Season-to-date statistics before each result (the dataset's history columns).

"Earlier" means the same (series, season) and key, and a strictly smaller
(race_seq, result_seq): history resets each season and follows schedule
order, and earlier results of the same race count unless excluded.

All statistics are running sums, computed in two levels so that no window
partition grows with a hot key (a manufacturer holds a large share of all
rows):

1. sums per (key, race) — a partial aggregate, one row per key and race;
2. a running window over that small table gives the totals of earlier races;
3. a window partitioned by (key, race) adds earlier rows of the same race.

Partitions are therefore bounded by the races of a season and the field of
one race, whatever the skew of the key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from gridline.functions.columns import is_dnf, nz
from gridline.operators.feeds import flatten_schedule, result_rows
from gridline.session import dealt, looked_up

ORDER = ("series_id", "season", "race_seq")


def season_results(race_results: DataFrame, race_calendar: DataFrame, columns=None) -> DataFrame:
    """Latest results rows of calendar races, with season, schedule order and track.

    With ``columns``, only these fields of the results are read.
    """
    schedule = flatten_schedule(race_calendar).select(
        "race_id", "series_id", "season", "race_seq", "race_number", "track_id", "track_name", "track_type",
        F.col("distance_miles").alias("track_distance_miles"), F.col("laps").alias("track_laps"),
        "race_date", F.col("race_name").alias("schedule_race_name"),
    )
    return result_rows(race_results, columns).join(looked_up(schedule), "race_id")


def _never_null_keys(df: DataFrame, keys: list[str]) -> tuple[DataFrame, list[str]]:
    """Add a never-null stand-in per key: (is null, value with null replaced by a typed zero).

    Two stand-ins are equal exactly when the keys are equal null-safely, so
    joins and windows can use plain equality on the same columns, and a
    window after a join on them reuses the join's partitioning instead of
    shuffling the rows again.
    """
    cols = {}
    for k in keys:
        dtype = df.schema[k].dataType
        zero = F.lit("") if isinstance(dtype, StringType) else F.lit(0).cast(dtype)
        cols[f"_pk_{k}"] = F.struct(F.col(k).isNull().alias("n"), F.coalesce(F.col(k), zero).alias("v"))
    return df.withColumns(cols), list(cols)


def prior_totals(rows: DataFrame, keys: list[str], measures: dict[str, Column],
                 same_race: bool = True) -> DataFrame:
    """Add ``prior_<m>`` = sum of measure m over each row's earlier rows.

    ``rows`` needs series_id, season, race_seq and result_seq.  Keys are
    compared null-safely: a null key is an ordinary key.  With ``same_race``
    false only strictly earlier races count.  The rows are shuffled once, by
    (series, season, key, race); the per-race totals join back on those
    columns and the within-race window reuses that partitioning.
    """
    names = list(measures)
    m, part = _never_null_keys(rows.withColumns({f"_m_{n}": e for n, e in measures.items()}),
                               ["series_id", "season", *keys])
    per_race = m.groupBy(*part, "race_seq").agg(*[F.sum(f"_m_{n}").alias(f"_r_{n}") for n in names])
    w_races = Window.partitionBy(*part).orderBy("race_seq").rowsBetween(Window.unboundedPreceding, -1)
    before = per_race.select(
        *part, "race_seq", *[F.coalesce(F.sum(f"_r_{n}").over(w_races), F.lit(0)).alias(f"_b_{n}") for n in names]
    )
    out = m.join(dealt(before), [*part, "race_seq"])
    if same_race:
        # RANGE frame: rows repeated at the same list position (tied documents) are not earlier.
        w_race = Window.partitionBy(*part, "race_seq").orderBy("result_seq").rangeBetween(Window.unboundedPreceding, -1)
        out = out.withColumns({
            f"prior_{n}": F.col(f"_b_{n}") + F.coalesce(F.sum(f"_m_{n}").over(w_race), F.lit(0)) for n in names
        })
    else:
        out = out.withColumns({f"prior_{n}": F.col(f"_b_{n}") for n in names})
    return out.drop(*part, *[f"_m_{n}" for n in names], *[f"_b_{n}" for n in names])


def _mean_measures(prefix: str, column: str) -> dict[str, Column]:
    v = nz(column)
    return {f"{prefix}_sum": v.cast("double"), f"{prefix}_cnt": F.when(v.isNotNull(), F.lit(1)).otherwise(F.lit(0))}


def _mean(prefix: str) -> Column:
    return F.when(F.col(f"prior_{prefix}_cnt") > 0, F.col(f"prior_{prefix}_sum") / F.col(f"prior_{prefix}_cnt"))


def _drop_priors(df: DataFrame) -> DataFrame:
    return df.drop(*[c for c in df.columns if c.startswith("prior_") and (c.endswith("_sum") or c.endswith("_cnt") or c.endswith("_n"))])


def with_driver_priors(rows: DataFrame) -> DataFrame:
    """Races so far this season and means of speed, finish, laps and pit stops (zeros skipped)."""
    measures = {"rows_n": F.lit(1).cast("long")}
    for p, c in (("speed", "avg_speed"), ("finish", "finishing_position"),
                 ("laps", "laps_completed"), ("pits", "pit_stop_count")):
        measures |= _mean_measures(p, c)
    measures |= {"dnf_n": is_dnf("finish_status").cast("long")}
    # Distances from the driver's first speed of the season: equal speeds so far give exactly no spread.
    season = Window.partitionBy("series_id", "season", "driver_id")
    speed = nz("avg_speed").cast("double")
    place = F.when(speed.isNotNull(), F.struct("race_seq", "result_seq", speed))
    rows = rows.withColumn("_first", F.min_by(speed, place).over(season))
    above = speed - F.col("_first")
    measures |= {"above_sum": above, "sq_sum": above * above}
    out = prior_totals(rows, ["driver_id"], measures)
    n = F.col("prior_speed_cnt")
    mean = F.col("prior_above_sum") / n
    var = F.greatest(F.col("prior_sq_sum") / n - mean * mean, F.lit(0.0))
    out = out.withColumns({
        "prior_races_count": F.col("prior_rows_n").cast("long"),
        "prior_avg_speed": _mean("speed"),
        "prior_avg_finish_position": _mean("finish"),
        "prior_avg_laps_completed": _mean("laps"),
        "prior_avg_pit_stops": _mean("pits"),
        "prior_dnf_rate": F.when(F.col("prior_rows_n") > 0, F.col("prior_dnf_n") / F.col("prior_rows_n")),
        "prior_speed_consistency": F.when(n == 1, F.lit(0.0)).when(n > 1, F.sqrt(var)),
    })
    return _drop_priors(out.drop("_first"))


def with_track_priors(rows: DataFrame) -> DataFrame:
    """A driver's earlier results at the same track this season: count, mean speed, mean finish."""
    measures = {"rows_n": F.lit(1).cast("long")} | _mean_measures("speed", "avg_speed") | _mean_measures("finish", "finishing_position")
    out = prior_totals(rows, ["driver_id", "track_id"], measures)
    out = out.withColumns({
        "track_races_history": F.col("prior_rows_n").cast("long"),
        "track_avg_speed": _mean("speed"),
        "track_avg_finish_position": _mean("finish"),
    })
    return _drop_priors(out)


def with_group_priors(rows: DataFrame, key: str, prefix: str, same_race: bool = True) -> DataFrame:
    """Earlier car results of a team or manufacturer this season.

    A null or empty key has no history and never enters any: those rows get
    count 0 and null means, and are set aside before the running sums.
    """
    count_col, speed_col, finish_col = f"{prefix}_races_count", f"{prefix}_avg_speed", f"{prefix}_avg_finish_position"
    has_key = F.col(key).isNotNull() & (F.col(key) != "")
    keyed = rows.where(has_key)
    blank = rows.where(~has_key | F.col(key).isNull()).withColumns({
        count_col: F.lit(0).cast("long"),
        speed_col: F.lit(None).cast("double"),
        finish_col: F.lit(None).cast("double"),
    })
    measures = {"rows_n": F.lit(1).cast("long")} | _mean_measures("speed", "avg_speed") | _mean_measures("finish", "finishing_position")
    out = prior_totals(keyed, [key], measures, same_race=same_race)
    out = out.withColumns({
        count_col: F.col("prior_rows_n").cast("long"),
        speed_col: _mean("speed"),
        finish_col: _mean("finish"),
    })
    return _drop_priors(out).unionByName(blank)


def with_team_priors(rows: DataFrame, exclude_same_race: bool = False) -> DataFrame:
    return with_group_priors(rows, "team_id", "team", same_race=not exclude_same_race)


def with_manufacturer_priors(rows: DataFrame) -> DataFrame:
    return with_group_priors(rows, "manufacturer_id", "manufacturer")
