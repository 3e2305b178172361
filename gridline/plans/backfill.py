"""Finished races of the feeds loaded into the history table.

The table is a versioned store that is rewritten only where its rows change.
Loaded rows carry their race and get negative ids that last, so they never meet
the ids that the database gives.  A corrected document replaces the rows of its
race; results that cannot stand in the table are kept in a store of their own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridline.functions.columns import row_hash
from gridline.operators import feeds, history
from gridline.operators.running import with_sorted_place
from gridline.plans import stores
from gridline.session import materialize

HISTORY_COLUMNS = (
    "driver_id", "driver_full_name", "race_date", "track_name", "track_type", "team", "manufacturer", "finishing_position",
    "finish_status", "start_position", "avg_speed", "prior_avg_speed", "prior_avg_finish_position", "track_avg_finish_position",
    "track_avg_speed", "track_races_history", "laps_completed", "laps_led", "times_led", "driver_rating", "fastest_laps",
    "pit_stop_count", "pit_stop_efficiency", "points", "bonus_points", "best_lap_speed", "avg_restart_speed",
)
REQUIRED = ("driver_id", "race_date", "track_name", "track_type")
#: Ids of rows from the database that are compared and rewritten together.
IDS_TOGETHER = 100_000


def feed_history(race_results: DataFrame, race_calendar: DataFrame) -> DataFrame:
    """Every result of finished races as a history row with race_id, result_seq and ``missing`` (required columns without a value).

    A document that landed twice counts once; statistics of earlier results
    take all results into account, also those with something missing.
    """
    rows = feeds.with_pit_metrics(history.season_results(race_results, race_calendar)).drop("pit_stops")
    # Only what the history table and the track statistics need is written in between.
    needed = [c for c in HISTORY_COLUMNS if c not in ("track_avg_finish_position", "track_avg_speed", "track_races_history")]
    rows = history.with_driver_priors(rows).select("race_id", "result_seq", "series_id", "season", "race_seq", "track_id", *needed)
    rows = history.with_track_priors(materialize(rows))
    missing = F.array_compact(F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in REQUIRED]))
    return materialize(rows.select("race_id", "result_seq", *HISTORY_COLUMNS, missing.alias("missing")).distinct())


def _replace_parts(rows: DataFrame, parts: DataFrame, store: str, content: list[str], buckets: int = stores.BUCKETS) -> None:
    """Make the store's rows of every part in ``parts`` equal to ``rows`` and leave all other parts alone.

    ``rows`` has part, history_id and the ``content`` columns.  Rows without
    history_id get the next negative ones; parts whose content is stored already
    keep theirs.
    """
    spark = rows.sparkSession
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema)
    bucket = F.pmod(F.xxhash64("part"), F.lit(buckets)).cast("int")
    parts = materialize(parts.select("part").distinct())
    current = stores.read_current(spark, store, schema, stores.touched_buckets(parts, bucket))
    hashed = row_hash(content)
    total = lambda df, name: df.groupBy("part").agg(F.struct(F.count("*"), F.bit_xor(hashed), F.sum(hashed % (1 << 40))).alias(name))
    stored = parts.join(total(current, "old"), "part", "left").join(total(rows, "new"), "part", "left")
    changed = materialize(stored.where(~F.equal_null("old", "new")).select("part"))
    touched = stores.touched_buckets(changed, bucket)
    if not touched:
        return
    new = rows.join(changed, "part", "left_semi")
    least = stores.read_current(spark, store, schema).agg(F.least(F.min("history_id"), F.lit(0))).first()[0] or 0
    numbered = with_sorted_place(new.where("history_id is null"), ["part", *content[:2], hashed], "_place").withColumn(
        "history_id", F.lit(least - 1) - F.col("_place")).drop("_place")
    kept = current.join(changed, "part", "left_anti")
    stores.write_buckets(materialize(kept.unionByName(new.where("history_id is not null")).unionByName(numbered)), store, bucket, touched)


def history_table(spark: SparkSession, store: str) -> DataFrame:
    """All rows of the history table: history_id, race_id and result_seq (null for rows from the database) and the 27 columns."""
    return stores.read_current(spark, store, _schema(spark, store)).drop("part")


def rejected_results(spark: SparkSession, store: str) -> DataFrame:
    """Results of the feeds that the history table cannot hold, with the columns they lack."""
    return stores.read_current(spark, f"{store}-rejected", _schema(spark, f"{store}-rejected")).drop("part", "history_id")


def _schema(spark: SparkSession, store: str) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in spark.read.parquet(store).schema if f.name not in ("bucket", "version"))


def load_history(old: DataFrame, race_results: DataFrame, race_calendar: DataFrame, store: str) -> DataFrame:
    """Bring the history table at ``store`` up to date with ``old`` rows and the feeds; returns the feeds' rows it holds."""
    found = feed_history(race_results, race_calendar)
    good, bad = found.where(F.size("missing") == 0).drop("missing"), found.where(F.size("missing") > 0)
    races = found.select(F.col("race_id").alias("part"))
    given = old.select(
        F.concat(F.lit("ids "), F.floor(F.col("history_id") / IDS_TOGETHER)).alias("part"), "history_id", F.lit(None).cast("string").alias("race_id"),
        F.lit(None).cast("int").alias("result_seq"), *[F.col(c).cast(good.schema[c].dataType) for c in HISTORY_COLUMNS])
    own = lambda rows: rows.withColumns({"part": F.col("race_id"), "history_id": F.lit(None).cast("long")})
    rows = given.unionByName(own(good))
    content = ["race_id", "result_seq", *HISTORY_COLUMNS]
    _replace_parts(rows, races.union(given.select("part")), store, content)
    _replace_parts(own(bad), races, f"{store}-rejected", [*content, "missing"])
    return good
