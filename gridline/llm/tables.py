"""Intermediate tables and skew-safe ranks shared by the corpus operators."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridline.session import checkpoint_dir


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet to the shared checkpoint folder and read it back.

    Later steps start from the written columns they need, a lost executor costs
    no recomputation, and Spark knows the table's size when it picks joins.
    """
    spark: SparkSession = df.sparkSession
    path = f"{checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def numbered(df: DataFrame) -> DataFrame:
    """``df`` with a unique ``_row``, written so that every later step sees the same numbers."""
    return saved(df.withColumn("_row", F.monotonically_increasing_id()), "numbered")


def block_count(rows: int, per_block: int = 1_000, most: int = 10_000) -> int:
    """Number of blocks to split an ordering of ``rows`` rows into.

    Blocks hold about ``per_block`` rows until there are ``most`` of them and
    grow from there, so that the table of block sizes stays small.
    """
    return max(1, min(most, -(-rows // per_block)))


def ranked(rows: DataFrame, groups: list[str], block: str, order: list[Column | str], rank: str,
           total: str) -> DataFrame:
    """Add each row's 0-based ``rank`` within its group and the group's row count ``total``.

    ``block`` must not decrease along ``order``.  Rows are numbered inside one
    (group, block) at a time and shifted by the counts of the blocks before, so
    a group that holds most rows is spread over tasks.  The group and block
    columns must not be null.
    """
    keys = [*groups, block]
    upto = Window.partitionBy(*groups).orderBy(block)
    counts = (
        rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("_rows"))
        .withColumn("_upto", F.sum("_rows").over(upto.rowsBetween(Window.unboundedPreceding, 0)))
        .withColumn(total, F.sum("_rows").over(Window.partitionBy(*groups)))
        .withColumn("_before", F.col("_upto") - F.col("_rows"))
        .select(*keys, "_before", total)
    )
    inside = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return (
        rows.withColumn("_inside", inside)
        .join(counts, keys)
        .withColumn(rank, F.col("_before") + F.col("_inside") - 1)
        .drop("_before", "_inside")
    )
