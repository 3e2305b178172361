"""Skew-safe running statistics per key in a global order.

Recency features look at a key's previous rows across all seasons (a
manufacturer on one track type can hold a large share of all rows), so a
plain ``Window.partitionBy(key)`` would put a hot key into one task.  These
helpers bound every window partition:

* :func:`with_global_rank` numbers rows 1.. in a total order using per-race
  counts and per-year offsets, never an unpartitioned window over rows;
* :func:`with_key_running` gives each row its 1-based rank within its key
  and running sums of measures over the key's earlier rows, via blocks of
  the global rank (sums per (key, block), then offsets per key);
* :func:`with_trailing` evaluates a frame over the previous ``n`` rows of the
  key inside sub-blocks of the key rank, copying the last ``n`` rows of each
  sub-block into the next one so every frame is complete.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridline.session import materialize

DEFAULT_BLOCK_ROWS = 1 << 20


def with_global_rank(df: DataFrame, race_key: str, race_time: str, row_order: str,
                     name: str = "chrono_rank") -> DataFrame:
    """Number rows 1.. by (race_time asc nulls last, race_key, row_order).

    Races are ranked within their year (a bounded partition), years get
    offsets from a table of one row per year, and rows are numbered within
    their race.
    """
    races = df.groupBy(race_key, race_time).agg(F.count(F.lit(1)).alias("_n"))
    races = races.withColumn("_yr", F.year(race_time))
    years = races.groupBy("_yr").agg(F.sum("_n").alias("_yn"))
    w_years = Window.orderBy(F.col("_yr").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    years = years.select("_yr", F.coalesce(F.sum("_yn").over(w_years), F.lit(0)).alias("_yoff"))
    w_in_year = Window.partitionBy("_yr").orderBy(F.col(race_time).asc_nulls_last(), race_key).rowsBetween(
        Window.unboundedPreceding, -1)
    races = races.withColumn("_roff", F.coalesce(F.sum("_n").over(w_in_year), F.lit(0)))
    races = races.join(years, races["_yr"].eqNullSafe(years["_yr"])).select(
        race_key, (F.col("_yoff") + F.col("_roff")).alias("_off"))
    w_race = Window.partitionBy(race_key).orderBy(row_order)
    out = df.join(races, race_key)
    return out.withColumn(name, (F.col("_off") + F.row_number().over(w_race)).cast("long")).drop("_off")


def with_sorted_place(df: DataFrame, order: list[str | Column], name: str = "place") -> DataFrame:
    """Number rows 0.. along ``order``, spread over range partitions instead of sorted in one task.

    Spark samples the values to cut ranges of similar size.  The sorted rows are
    written to the checkpoint folder, and each range is shifted by the rows before it.
    """
    rows = materialize(df.orderBy(*order).withColumn("_at", F.monotonically_increasing_id()))
    part = F.shiftright("_at", 33)
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = rows.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n")).select(
        "_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    return rows.withColumn("_part", part).join(sizes, "_part").withColumn(
        name, F.col("_before") + F.col("_at").bitwiseAND((1 << 33) - 1)).drop("_part", "_at", "_before")


def with_key_running(df: DataFrame, keys: list[str], measures: dict[str, Column] | None = None,
                     order: str = "chrono_rank", block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """Add ``key_rank`` (1-based within the key) and ``before_<m>`` sums over earlier rows.

    Keys are compared null-safely.  Partitions hold one key's rows of one block of
    the global order, at most ``block_rows`` rows.
    """
    measures = measures or {}
    d = df.withColumns({"_blk": F.floor((F.col(order) - 1) / block_rows)} |
                       {f"_m_{k}": v for k, v in measures.items()})
    per = d.groupBy(*keys, "_blk").agg(F.count(F.lit(1)).alias("_c"),
                                       *[F.sum(f"_m_{k}").alias(f"_s_{k}") for k in measures])
    w = Window.partitionBy(*keys).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    offs = per.select(*keys, "_blk", F.coalesce(F.sum("_c").over(w), F.lit(0)).alias("_off"),
                      *[F.coalesce(F.sum(f"_s_{k}").over(w), F.lit(0)).alias(f"_o_{k}") for k in measures])
    join_keys = [*keys, "_blk"]
    offs = offs.select(*[F.col(k).alias(f"_j_{k}") for k in join_keys],
                       *[c for c in offs.columns if c not in join_keys])
    cond = None
    for k in join_keys:
        c = d[k].eqNullSafe(offs[f"_j_{k}"])
        cond = c if cond is None else cond & c
    d = d.join(offs, cond).drop(*[f"_j_{k}" for k in join_keys])
    w_in = Window.partitionBy(*keys, "_blk").orderBy(order)
    w_before = w_in.rowsBetween(Window.unboundedPreceding, -1)
    d = d.withColumns({"key_rank": (F.col("_off") + F.row_number().over(w_in)).cast("long")} | {
        f"before_{k}": F.col(f"_o_{k}") + F.coalesce(F.sum(f"_m_{k}").over(w_before), F.lit(0)) for k in measures
    })
    return d.drop("_blk", "_off", *[f"_m_{k}" for k in measures], *[f"_o_{k}" for k in measures])


def with_trailing(df: DataFrame, keys: list[str], n: int,
                  columns: Callable[[Window], dict[str, Column]],
                  rank: str = "key_rank", block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """Evaluate window columns whose frame reaches back at most ``n`` rows of the key.

    ``columns(w)`` receives a window partitioned by key and sub-block and
    ordered by ``rank``; frames like ``w.rowsBetween(-n, -1)`` or ``lag(x, k)``
    with k <= n are exact because the previous sub-block's last ``n`` rows
    are present (flagged as carried and removed afterwards).
    """
    size = max(block_rows, n)
    tail = F.pmod(F.col(rank) - 1, F.lit(size)) >= size - n
    copies = F.when(tail, F.array(F.lit(0), F.lit(1))).otherwise(F.array(F.lit(0)))
    both = df.withColumn("_copy", F.explode(copies)).withColumns({
        "_sub": F.floor((F.col(rank) - 1) / size) + F.col("_copy"),
    })
    w = Window.partitionBy(*keys, "_sub").orderBy(rank)
    return both.withColumns(columns(w)).where(F.col("_copy") == 0).drop("_sub", "_copy")


def solo_null_keys(df: DataFrame, keys: list[str], row_id: str, name: str = "_solo") -> DataFrame:
    """Add a grouping column that isolates rows with a null key.

    Rows whose keys are all present get null (they group by key as usual);
    any other row gets its own ``row_id``, so null keys form one-row groups
    instead of one hot group.  Callers give those rows the default value.
    """
    present = None
    for k in keys:
        c = F.col(k).isNotNull()
        present = c if present is None else present & c
    return df.withColumn(name, F.when(~present, F.col(row_id)))
