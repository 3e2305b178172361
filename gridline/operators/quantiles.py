"""Exact quantiles without gathering a column in one task.

Distinct values are counted first and dealt into ranges that a quantile sketch
cuts, so that each holds about as many of them, outliers or not.  Running counts
over the ranges tell which of them hold the wanted places, and only these are
put in order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridline.session import materialize

RANGES = 1_000


def exact_quantiles(rows: DataFrame, group: str, value: str, shares: tuple[float, ...], ranges: int = RANGES) -> DataFrame:
    """(group, share, quantile) of the non-null values, interpolated between neighbours as usual."""
    counted = materialize(rows.where(F.col(value).isNotNull()).groupBy(group, F.col(value).alias("v")).agg(F.count(F.lit(1)).alias("n")))
    cuts = F.percentile_approx("v", [k / ranges for k in range(1, ranges)], 10 * ranges).alias("cuts")
    ends = counted.groupBy(group).agg(cuts, F.sum("n").alias("total"))
    # Binary search for the number of cuts below the value.
    steps = F.array(*[F.lit(1 << k) for k in reversed(range(ranges.bit_length()))])
    below = F.aggregate(steps, F.lit(0), lambda low, step: F.when(F.get("cuts", low + step - 1) < F.col("v"), low + step).otherwise(low))
    placed = counted.join(ends, group).withColumn("part", below).drop("cuts")
    before = Window.partitionBy(group).orderBy("part").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    sizes = placed.groupBy(group, "part").agg(F.sum("n").alias("held"), F.first("total").alias("total")).withColumn(
        "before", F.sum("held").over(before) - F.col("held"))
    place = F.col("share") * (F.col("total") - 1)
    wanted = sizes.withColumn("share", F.explode(F.array(*[F.lit(float(s)) for s in shares]))).select(
        group, "part", "before", "held", "share", place.alias("place"),
        F.explode(F.array_distinct(F.array(F.floor(place), F.ceil(place)))).alias("at"),
    ).where((F.col("at") >= F.col("before")) & (F.col("at") < F.col("before") + F.col("held")))
    inside = Window.partitionBy(group, "part").orderBy("v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ordered = placed.join(wanted.select(group, "part", "before").distinct(), [group, "part"]).withColumn(
        "upto", F.col("before") + F.sum("n").over(inside)).drop("before")
    met = wanted.join(ordered.select(group, "part", "v", "n", "upto"), [group, "part"]).where(
        (F.col("at") < F.col("upto")) & (F.col("at") >= F.col("upto") - F.col("n")))
    share = F.when(F.col("at") == F.col("place"), F.lit(1.0)).otherwise(1 - F.abs(F.col("at") - F.col("place")))
    return met.groupBy(group, "share").agg(F.sum(share * F.col("v")).alias("quantile"))
