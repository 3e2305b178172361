"""Feed documents → flat tables.

Every feed document is one row holding a nested list.  Unnesting happens with
``posexplode``/``inline`` inside each row, so none of these operators shuffles
except where a document must be compared with other documents of its race
(the latest results document).  Positions in a list are kept as explicit
columns because later statistics depend on list order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridline.functions.columns import is_dnf, parse_time
from gridline.session import looked_up


# ---------------------------------------------------------------- schedule

def flatten_schedule(calendar: DataFrame) -> DataFrame:
    """One row per race of every schedule document, in document order.

    ``race_seq`` is the race's 0-based position within its document, counting
    events and then races in list order (not date order).  The nested lists
    are flattened inside each document row, so no shuffle is needed.
    """
    races = F.flatten(
        F.transform(
            F.col("events"),
            lambda e: F.transform(
                F.coalesce(e["races"], F.array()),
                lambda r: F.struct(e["name"].alias("event_name"), e["track"].alias("track"), r.alias("race")),
            ),
        )
    )
    flat = calendar.select("series_id", "season", F.posexplode(races).alias("race_seq", "x"))
    return flat.select(
        "series_id",
        "season",
        F.col("race_seq").cast("int").alias("race_seq"),
        F.col("x.race.id").alias("race_id"),
        F.col("x.race.name").alias("race_name"),
        F.col("x.race.number").alias("race_number"),
        F.col("x.event_name").alias("event_name"),
        F.col("x.track.id").alias("track_id"),
        F.col("x.track.name").alias("track_name"),
        F.col("x.track.track_type").alias("track_type"),
        F.col("x.track.city").alias("city"),
        F.col("x.track.state").alias("state"),
        F.col("x.race.distance").alias("distance_miles"),
        F.col("x.race.laps").alias("laps"),
        F.col("x.race.scheduled").alias("scheduled"),
        parse_time(F.col("x.race.scheduled")).alias("race_date"),
        F.col("x.race.status").alias("status"),
    )


def next_race(schedule: DataFrame, as_of) -> DataFrame:
    """Per series, the earliest dated race strictly after ``as_of``.

    Undated races are skipped and status is ignored; ties on date go to the
    smaller (season, race_seq).  A series with no later race gives no row.
    ``min_by`` over a struct key is a partial (map-side) aggregate.
    """
    as_of_col = F.lit(as_of).cast("timestamp") if not isinstance(as_of, Column) else as_of
    later = schedule.where(F.col("race_date") > as_of_col)
    order = F.struct("race_date", "season", "race_seq")
    payload = F.struct("race_id", "race_name", "season", "race_date", "track_name", "track_type", "status")
    picked = later.groupBy("series_id").agg(F.min_by(payload, order).alias("r"))
    return picked.select(
        "series_id", "r.race_id", "r.race_name", "r.season", "r.race_date", "r.track_name", "r.track_type", "r.status"
    )


# ---------------------------------------------------------------- last listing per driver

def last_listing(items: Column) -> Column:
    """Elements with a driver id whose id is not listed again later in the same list.

    A driver listed twice keeps only the later listing, whole.  Done inside
    the document row (no shuffle); lists are one race's field.
    """
    def later_same(x, i):
        rest = F.slice(items, i + 2, F.greatest(F.size(items), F.lit(1)))
        return F.exists(rest, lambda y: F.coalesce(y["driver"]["id"] == x["driver"]["id"], F.lit(False)))

    return F.filter(items, lambda x, i: x["driver"]["id"].isNotNull() & ~later_same(x, i))


def flatten_entries(entry_lists: DataFrame) -> DataFrame:
    """One row per (race, driver) of the entry lists with car, team, owner and make."""
    e = entry_lists.select("race_id", F.explode(last_listing(F.col("entry_list"))).alias("e"))
    return e.select(
        "race_id",
        F.col("e.driver.id").alias("driver_id"),
        F.col("e.driver.first_name").alias("driver_first_name"),
        F.col("e.driver.last_name").alias("driver_last_name"),
        F.col("e.driver.full_name").alias("driver_full_name"),
        F.col("e.driver.points_eligible").alias("points_eligible"),
        F.col("e.driver.in_chase").alias("in_chase"),
        F.col("e.car.id").alias("car_id"),
        F.col("e.car.number").alias("car_number"),
        F.col("e.car.sponsors").alias("sponsor"),
        F.col("e.car.crew_chief").alias("crew_chief"),
        F.col("e.car.manufacturer.name").alias("manufacturer"),
        F.col("e.car.manufacturer.id").alias("manufacturer_id"),
        F.col("e.car.owner.name").alias("owner"),
        F.col("e.car.owner.id").alias("owner_id"),
        F.col("e.car.team.name").alias("team"),
        F.col("e.car.team.id").alias("team_id"),
    )


def flatten_qualifying(qualifying_runs: DataFrame) -> DataFrame:
    """One row per (race, driver) of the qualifying documents."""
    q = qualifying_runs.select("race_id", F.explode(last_listing(F.col("results"))).alias("q"))
    return q.select(
        "race_id",
        F.col("q.driver.id").alias("driver_id"),
        F.col("q.position").alias("qualifying_position"),
        F.col("q.speed").alias("qualifying_speed"),
        F.col("q.time").alias("qualifying_time"),
    )


def flatten_grid(starting_grids: DataFrame) -> DataFrame:
    """One row per (race, driver) of the starting grids."""
    g = starting_grids.select("race_id", F.explode(last_listing(F.col("starting_grid"))).alias("g"))
    return g.select(
        "race_id",
        F.col("g.driver.id").alias("driver_id"),
        F.col("g.position").alias("grid_position"),
        F.col("g.lap_time").alias("qualifying_lap_time"),
        F.col("g.speed").alias("qualifying_lap_speed"),
        F.col("g.status").alias("grid_status"),
        F.col("g.car.number").alias("car_number"),
    )


def grid_or_qualifying(starting_grids: DataFrame, qualifying_runs: DataFrame) -> DataFrame:
    """Every race gets a grid: a race with no grid document takes its qualifying order.

    The anti join compares race ids only (one small column per document), so
    its size follows the number of races, not of rows.
    """
    grid = flatten_grid(starting_grids).select(
        "race_id", "driver_id", "grid_position", "qualifying_lap_time", F.lit(False).alias("from_qualifying")
    )
    no_grid = qualifying_runs.join(starting_grids.select("race_id"), "race_id", "left_anti")
    qual = flatten_qualifying(no_grid).select(
        "race_id",
        "driver_id",
        F.col("qualifying_position").alias("grid_position"),
        F.lit(None).cast("double").alias("qualifying_lap_time"),
        F.lit(True).alias("from_qualifying"),
    )
    return grid.unionByName(qual)


# ---------------------------------------------------------------- results documents

def latest_documents(race_results: DataFrame) -> DataFrame:
    """Results documents whose fetch time is the latest of their race (ties all kept).

    Only (race_id, fetched_at) is aggregated and looked up by the documents, so
    the large result lists are neither shuffled for the aggregate nor sorted.
    """
    latest = race_results.groupBy("race_id").agg(
        F.max("fetched_at").alias("_latest"), F.count(F.lit(1)).alias("_docs")
    )
    return (
        race_results.join(looked_up(latest), "race_id")
        .where(F.col("fetched_at") == F.col("_latest"))
        .drop("_latest")
    )


def latest_result_documents(race_results: DataFrame) -> DataFrame:
    """The surviving document(s) per race with entry counts and how many were superseded."""
    docs = latest_documents(race_results)
    kept = docs.groupBy("race_id").agg(F.count(F.lit(1)).alias("_kept"))
    return docs.join(kept, "race_id").select(
        "race_id",
        "fetched_at",
        F.coalesce(F.col("name"), F.lit("Unknown")).alias("race_name"),
        F.coalesce(F.size("results"), F.lit(0)).cast("int").alias("entries"),
        (F.col("_docs") - F.col("_kept")).cast("long").alias("superseded"),
    )


RESULT_FIELDS = (
    "start_position", "status", "elapsed_time", "laps_completed", "laps_led", "times_led",
    "avg_speed", "avg_position", "best_lap", "best_lap_speed", "best_lap_time", "last_lap_speed",
    "last_lap_time", "avg_restart_speed", "driver_rating", "fastest_laps", "pit_stop_count", "points",
    "bonus_points", "penalty_points", "fastest_lap_points", "stage_1_points", "stage_2_points",
    "stage_1_win", "stage_2_win", "money", "pit_stops",
)


#: Where a column of :func:`result_rows` lies within an element of the results list.
RESULT_PATHS = {
    **{f"driver_{f}": f"driver.{f}" for f in ("id", "first_name", "last_name", "full_name")},
    "result_points_eligible": "driver.points_eligible", "result_in_chase": "driver.in_chase",
    "car_id": "car.id", "car_number": "car.number", "sponsor": "car.sponsors", "crew_chief": "car.crew_chief",
    "manufacturer": "car.manufacturer.name", "manufacturer_id": "car.manufacturer.id",
    "owner": "car.owner.name", "owner_id": "car.owner.id", "team": "car.team.name", "team_id": "car.team.id",
    "finishing_position": "position", "finish_status": "status", "best_lap_number": "best_lap",
    **{f: f for f in RESULT_FIELDS if f not in ("status", "best_lap")},
}


def result_rows(race_results: DataFrame, columns=None) -> DataFrame:
    """One row per element of the latest results list of each race.

    ``result_seq`` is the 0-based list position; a driver listed twice gives
    two rows.  Field names follow the dataset: ``position`` becomes
    ``finishing_position``, ``best_lap`` becomes ``best_lap_number``.  Of the
    fields only those named in ``columns`` are read and shuffled, or all by default.
    """
    if columns is None:
        paths, documents = RESULT_PATHS, race_results
    else:
        paths = {name: name for name in RESULT_PATHS if name in columns}
        # Field by field, as Spark reads whole elements where several fields of an unnested list are used.
        fields = F.arrays_zip(*[F.col(f"results.{RESULT_PATHS[name]}").alias(name) for name in paths])
        documents = race_results.select("race_id", "fetched_at", "name", fields.alias("results"))
    x = latest_documents(documents).select(
        "race_id",
        "fetched_at",
        F.coalesce(F.col("name"), F.lit("Unknown")).alias("race_name"),
        F.posexplode("results").alias("result_seq", "r"),
    )
    return x.select("race_id", F.col("result_seq").cast("int").alias("result_seq"), "race_name", "fetched_at",
                    *[F.col(f"r.{path}").alias(name) for name, path in paths.items()])


def flatten_results(race_results: DataFrame) -> DataFrame:
    """The latest results list of each race as one row per listed result."""
    return result_rows(race_results).select(
        "race_id", "result_seq", "race_name", "driver_id", "driver_full_name", "car_number", "team",
        "manufacturer", "start_position", "finishing_position", "finish_status", "laps_completed",
        "laps_led", "avg_speed", "best_lap_number", "driver_rating", "pit_stop_count", "points",
        "bonus_points", "penalty_points", "money",
    )


def with_finish_time(rows: DataFrame) -> DataFrame:
    """Add ``is_dnf`` and ``elapsed_time_seconds`` (0 for a DNF or a missing time)."""
    dnf = is_dnf("finish_status")
    return rows.withColumns({
        "is_dnf": dnf,
        "elapsed_time_seconds": F.when(~dnf & F.col("elapsed_time").isNotNull(), F.col("elapsed_time"))
        .otherwise(F.lit(0.0)),
    })


def finish_time(race_results: DataFrame) -> DataFrame:
    """Non-finishers marked and their elapsed time zeroed, per result row."""
    return with_finish_time(result_rows(race_results)).select(
        "race_id", "result_seq", "driver_id", "finish_status", "is_dnf", "elapsed_time_seconds"
    )


def with_pit_metrics(rows: DataFrame, min_sequence: int = 3) -> DataFrame:
    """Pit totals from the stop list of each row, computed in place (no shuffle).

    Stops with ``sequence >= min_sequence`` count (missing fields are 0).  Time
    sums (out - in) where out > 0 and in >= 0; positions gained sum over all
    counted stops; efficiency is their ratio when the time is positive.
    """
    def z(v):
        return F.coalesce(v, F.lit(0))

    stops = F.filter(F.coalesce(F.col("pit_stops"), F.array()), lambda s: z(s["sequence"]) >= min_sequence)
    total_time = F.aggregate(
        stops, F.lit(0.0),
        lambda acc, s: acc + F.when(
            (z(s["out_time"]) > 0) & (z(s["in_time"]) >= 0),
            z(s["out_time"]).cast("double") - z(s["in_time"]).cast("double"),
        ).otherwise(F.lit(0.0)),
    )
    gained = F.aggregate(stops, F.lit(0), lambda acc, s: acc + z(s["positions_gained"]).cast("int"))
    rows = rows.withColumns({"pit_total_time": total_time, "pit_total_positions_change": gained})
    return rows.withColumn(
        "pit_stop_efficiency",
        F.when(F.col("pit_total_time") > 0, F.col("pit_total_positions_change") / F.col("pit_total_time")),
    )


def pit_metrics(race_results: DataFrame) -> DataFrame:
    """Per result: valid pit time, positions gained in the pits and their ratio."""
    return with_pit_metrics(result_rows(race_results)).select(
        "race_id", "result_seq", "driver_id", "pit_total_time", "pit_total_positions_change", "pit_stop_efficiency"
    )
