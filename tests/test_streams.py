"""Streams: any arrival order and batch split gives the batch answer; restarts resume exactly."""

import os
import random

import pytest

from gridline import jobs
from gridline.operators import feeds
from gridline.streaming import pages as page_stream

from tests.compare import rows_of


def _write_arrivals(spark, rows, schema, folder, parts, prefix):
    """Write ``rows`` as ``parts`` Parquet files, one folder per arrival."""
    size = max(1, len(rows) // parts + 1)
    for i in range(0, len(rows), size):
        spark.createDataFrame(rows[i:i + size], schema).coalesce(1).write.parquet(
            os.path.join(folder, f"{prefix}-{i // size:04d}"))


def _split_into_files(df, folder, parts, seed):
    """Write the rows as ``parts`` Parquet files in a shuffled order (one file per arrival)."""
    rows = df.collect()
    random.Random(seed).shuffle(rows)
    _write_arrivals(df.sparkSession, rows, df.schema, folder, parts, "arrival")


def _sorted(df, cols):
    return sorted(rows_of(df.toPandas(), cols), key=lambda t: tuple(str(v) for v in t))


def test_pages_stream_counts_each_page_once(spark, data_root, tmp_path):
    pages = spark.read.parquet(os.path.join(data_root, "odd", "odds_pages.parquet")).select(
        "page_seq", "race", "market", "scraped_at")
    src = str(tmp_path / "src")
    _split_into_files(pages, src, 4, seed=5)
    store, ckpt = str(tmp_path / "store"), str(tmp_path / "ckpt")
    page_stream.start(spark, src + "/*", store, ckpt, files_per_batch=1).awaitTermination()
    page_stream.start(spark, src + "/*", store, ckpt, files_per_batch=1).awaitTermination()
    got = page_stream.current_visits(spark, store)
    cols = list(page_stream.PAGE_COLUMNS)
    assert _sorted(got, cols) == _sorted(page_stream.page_visits(pages), cols)


def _streamed_from_folder(spark, job, name, table, tmp_path):
    """The job's rows where the table is a folder of several part files."""
    tables = str(tmp_path / "tables")
    table.repartition(3).write.parquet(f"{tables}/{name}.parquet")
    return job(spark, tables, str(tmp_path / "store"), str(tmp_path / "progress"))


def test_results_written_as_a_folder_are_streamed(spark, data_root, tmp_path):
    docs = spark.read.parquet(os.path.join(data_root, "odd", "race_results.parquet"))
    got = _streamed_from_folder(spark, jobs.results_feed_stream, "race_results", docs, tmp_path)
    assert _sorted(got, got.columns) == _sorted(feeds.result_rows(docs).select(*got.columns), got.columns)


def test_pages_written_as_a_folder_are_streamed(spark, data_root, tmp_path):
    pages = spark.read.parquet(os.path.join(data_root, "odd", "odds_pages.parquet"))
    got = _streamed_from_folder(spark, jobs.odds_pages_stream, "odds_pages", pages, tmp_path)
    assert _sorted(got, got.columns) == _sorted(page_stream.page_visits(pages).select(*got.columns), got.columns)
