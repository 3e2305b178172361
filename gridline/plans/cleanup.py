"""The history table without results loaded twice and with one spelling per track."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridline.functions.columns import row_hash, strip_ws
from gridline.plans.backfill import HISTORY_COLUMNS
from gridline.session import materialize


def track_spellings(history: DataFrame, race_calendar: DataFrame) -> DataFrame:
    """track (lower case, no outer blanks) and its usual spelling: the calendar's most frequent one, else the history's."""
    planned = race_calendar.select(F.explode("events.track.name").alias("name")).withColumn("first", F.lit(0))
    given = history.select(strip_ws("track_name").alias("name")).withColumn("first", F.lit(1))
    counts = planned.union(given).where("name is not null").groupBy("first", "name").count()
    return counts.groupBy(F.lower(strip_ws("name")).alias("track")).agg(
        F.min_by("name", F.struct("first", -F.col("count"), "name")).alias("spelling"))


def clean_history(history: DataFrame, race_calendar: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Rows that stay, and removed rows with ``kept_id``, the history_id of the equal row that stays.

    Rows equal in everything but history_id are one result loaded several times;
    the smallest id stays.
    """
    track = F.lower(strip_ws("track_name"))
    spelt = history.withColumn("track", track).join(track_spellings(history, race_calendar), "track", "left").withColumn(
        "track_name", F.coalesce("spelling", "track_name")).select("history_id", *HISTORY_COLUMNS)
    # Two hashes stand for all columns, so that equal rows are found by a narrow count.
    known = spelt.withColumns({"_a": row_hash(HISTORY_COLUMNS), "_b": row_hash(HISTORY_COLUMNS[::-1])})
    # Only this narrow table is written in between; reading the history again costs less than a second copy of its rows.
    copies = materialize(known.groupBy("_a", "_b").agg(F.min("history_id").alias("kept_id"), F.count("*").alias("_n")).where("_n > 1").drop("_n"))
    found = known.join(copies, ["_a", "_b"], "left").drop("_a", "_b")
    stays = F.col("kept_id").isNull() | (F.col("kept_id") == F.col("history_id"))
    return found.where(stays).drop("kept_id"), found.where(~stays)
