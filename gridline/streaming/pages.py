"""Odds pages as a stream: the latest page of every (race, market) with visit counts.

A streaming aggregation keyed by (race, market) keeps, in the state store,
the page with the greatest (scraped_at, page_seq), the page count and the
first and last scrape times.  Each micro-batch appends its updated keys to the
store under ``batch_id=<n>`` (a replayed batch overwrites its own folder);
the current table takes each key's row from its newest batch.  State and
progress live in the checkpoint folder, so a restart resumes without
counting a page twice.  The state grows with the number of (race, market)
keys, not with pages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridline.streaming.arrivals import arriving_rows

PAGE_COLUMNS = ("race", "market", "latest_page_seq", "pages", "first_scraped_at", "last_scraped_at")


def page_visits(pages: DataFrame) -> DataFrame:
    """Per (race, market): latest page, page count, first and last scrape time (batch or stream)."""
    return pages.groupBy("race", "market").agg(
        F.max_by("page_seq", F.struct("scraped_at", "page_seq")).alias("latest_page_seq"),
        F.count(F.lit(1)).alias("pages"),
        F.min("scraped_at").alias("first_scraped_at"),
        F.max("scraped_at").alias("last_scraped_at"),
    )


def start(spark: SparkSession, source: str, store: str, checkpoint: str, files_per_batch: int = 1_000,
          glob: str | None = None, available_now: bool = True):
    """Start the stream from the Parquet files under ``source`` into ``store``; returns the query."""
    pages = arriving_rows(spark, source, files_per_batch, glob).select("page_seq", "race", "market", "scraped_at")

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{store.rstrip('/')}/batch_id={batch_id}")

    writer = (page_visits(pages).writeStream.outputMode("update").foreachBatch(write_batch)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def current_visits(spark: SparkSession, store: str) -> DataFrame:
    """Each (race, market) row from the newest batch that updated it."""
    rows = spark.read.parquet(store)
    latest = rows.groupBy("race", "market").agg(
        F.max_by(F.struct(*PAGE_COLUMNS[2:]), F.col("batch_id")).alias("x"))
    return latest.select("race", "market", *[F.col(f"x.{c}").alias(c) for c in PAGE_COLUMNS[2:]])
