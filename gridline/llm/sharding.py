"""Proportional stratified interleaving: shards that all match the corpus mixture."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridline.llm.tables import block_count, ranked, saved
from gridline.sources.tables import read_table

#: Bytes that a stored row takes besides its text.
ROW_BYTES = 16


def interleaved(rows: DataFrame, shards: int, key: str = "doc_id", source: str = "source", seed: int = 20) -> DataFrame:
    """Add ``shard`` (from 0) and ``slot`` (gapless from 0 within the shard) to narrow rows.

    Rows are shuffled within their source by a seeded hash of ``key``; a row's
    fractional rank is its place there over the source's size.  Sorted by
    fractional rank, every stretch of rows holds each source in proportion, and
    the order is cut into ``shards`` pieces whose row counts differ by one at
    most.  Reruns agree.

    Null sources form a source of their own, null keys count as one key,
    repeated rows are placed one by one, and an empty table gives an empty
    result.  Input columns named like an added one are replaced.
    """
    blocks = block_count(rows.count())
    keep = [c for c in rows.columns if c not in ("shard", "slot")]
    ties = [c for c, kind in rows.select(*keep).dtypes if c != key and not kind.startswith("map")]
    shuffled = (
        rows.select(*keep)
        .withColumn("_source", F.coalesce(F.concat(F.lit("="), F.col(source)), F.lit("")))
        .withColumn("_draw", F.xxhash64(F.lit(seed), key))
        .withColumn("_part", F.pmod(F.shiftrightunsigned("_draw", 33), F.lit(1 << 30)) * F.lit(blocks))
        .withColumn("_part", F.shiftright("_part", 30))
    )
    # The unsigned upper half of the hash leads the order, so parts follow it.
    order = [F.shiftrightunsigned("_draw", 33), F.col("_draw"), F.col(key), *[F.col(c) for c in ties]]
    within = ranked(shuffled, ["_source"], "_part", order, "_rank", "_size")
    placed = saved(
        within.withColumn("_share", (F.col("_rank") + 0.5) / F.col("_size"))
        .withColumn("_part", F.floor(F.col("_share") * blocks))
        .drop("_rank", "_size"),
        "interleaved",
    )
    last = ranked(placed, [], "_part", ["_share", "_source", "_draw", key, *ties], "_rank", "_size")
    return (
        last.withColumn("shard", F.expr(f"int(_rank * {shards} div _size)"))
        .withColumn("slot", F.expr(f"_rank - (bigint(shard) * _size + {shards - 1}) div {shards}"))
        .select(*keep, "shard", "slot")
    )


def sharded_documents(spark: SparkSession, folder: str, shards: int = 40) -> DataFrame:
    """Place every document in one of ``shards`` shards that each match the source mixture.

    Returns doc_id, size (UTF-8 bytes of the text plus a row's own), text_crc32,
    law (``rows``: row counts differ by one at most), shard, slot and
    grown_shard (null: adding a shard moves rows everywhere).
    """
    rows = read_table(spark, folder, "documents").select(
        "doc_id",
        "source",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + ROW_BYTES).cast("long").alias("size"),
        F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"),
    )
    return interleaved(saved(rows, "sizes"), shards).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
