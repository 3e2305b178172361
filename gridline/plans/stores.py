"""Versioned Parquet stores that later runs upsert into.

A store is split into hash buckets of its leading key (the race), and each
bucket into numbered versions: ``bucket=<b>/version=<n>``.  An upsert reads
only the newest version of the buckets its new rows fall into, merges by key
with one aggregate and appends the next version of exactly those buckets;
untouched buckets are neither read nor rewritten, so the cost follows the
races a run touches, not the size of the store.  Readers take each bucket's
newest version, so an interrupted run leaves the previous state readable.
Upserts are idempotent: rows that change nothing write nothing.

A version counts once it is listed in the table ``<store>-versions``, which is
written after it, so readers never see half of one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridline.session import materialize, path_exists

QUOTE_KEY = ("race", "market", "driver_name", "book")
BUCKETS = 64


QUOTE_SCHEMA = "race string, market string, driver_name string, book string, price string, page_seq long, record_seq int"
DOCUMENT_SCHEMA = "race_id string, fetched_at timestamp, race_name string, entries int"


def _versions_table(store: str) -> str:
    return f"{store.rstrip('/')}-versions"


def newest_versions(spark: SparkSession, store: str) -> dict[int, int]:
    """The newest complete version of every bucket."""
    table = _versions_table(store)
    if not path_exists(spark, table):
        return {}
    rows = spark.read.schema("bucket int, version int").parquet(table)
    return {r["bucket"]: r["v"] for r in rows.groupBy("bucket").agg(F.max("version").alias("v")).collect()}


def read_current(spark: SparkSession, store: str, schema: str, buckets=None) -> DataFrame:
    """Rows of the newest version of each bucket (of ``buckets`` only, when given)."""
    picked = [(b, v) for b, v in newest_versions(spark, store).items() if buckets is None or b in buckets]
    if not picked:
        return spark.createDataFrame([], schema)
    wanted = F.array(*[F.lit(f"{b}/{v}") for b, v in picked])
    rows = spark.read.schema(f"{schema}, bucket int, version int").parquet(store)
    return rows.where(F.array_contains(wanted, F.concat_ws("/", "bucket", "version"))).drop("bucket", "version")


def write_buckets(rows: DataFrame, store: str, bucket: Column, changed: set[int]) -> None:
    """Append the next version of every changed bucket, then list these versions as complete."""
    spark = rows.sparkSession
    newest = newest_versions(spark, store)
    following = {b: newest.get(b, 0) + 1 for b in changed}
    version = F.element_at(F.create_map(*[F.lit(x) for pair in following.items() for x in pair]), F.col("bucket"))
    (rows.withColumn("bucket", bucket).where(F.col("bucket").isin(*changed)).withColumn("version", version)
     .repartition("bucket").write.mode("append").partitionBy("bucket", "version").parquet(store))
    spark.createDataFrame(list(following.items()), "bucket int, version int").coalesce(1).write.mode("append").parquet(
        _versions_table(store))


def touched_buckets(rows: DataFrame, bucket: Column) -> set[int]:
    """Buckets that ``rows`` fall into."""
    return {r[0] for r in rows.select(bucket.alias("bucket")).distinct().collect()}


def upsert_quotes(latest: DataFrame, store: str, key=QUOTE_KEY, buckets: int = BUCKETS) -> DataFrame:
    """Merge quotes into the store: per key the row of the greatest (page_seq, record_seq) wins.

    Returns the store's current content after the merge.
    """
    spark = latest.sparkSession
    bucket = F.pmod(F.xxhash64(key[0]), F.lit(buckets)).cast("int")
    rows = materialize(latest.select(*key, "price", "page_seq", "record_seq"))
    current = read_current(spark, store, QUOTE_SCHEMA, touched_buckets(rows, bucket))
    order = F.struct("page_seq", "record_seq")
    both = current.withColumn("new", F.lit(0)).unionByName(rows.withColumn("new", F.lit(1)))
    # Of equally recent rows the stored one stays.
    merged = both.groupBy(*key).agg(
        F.max_by(F.struct("price", "page_seq", "record_seq", "new"), F.struct(order, -F.col("new"))).alias("x")
    ).select(*key, "x.price", "x.page_seq", "x.record_seq", "x.new")
    changed = touched_buckets(merged.where("new = 1"), bucket)
    if changed:
        write_buckets(merged.drop("new"), store, bucket, changed)
    return read_current(spark, store, QUOTE_SCHEMA)


DOCUMENT_COLUMNS = ("race_id", "fetched_at", "race_name", "entries")


def _merge_documents(current: DataFrame, new: DataFrame) -> DataFrame:
    """Each distinct descriptor as often as on the side that has it more often; ``new`` tells if that is the new one.

    Re-reading documents already stored therefore adds nothing, while
    documents that are new (a correction, a late arrival) are added.
    """
    both = current.select(*DOCUMENT_COLUMNS, F.lit(0).alias("side")).unionByName(new.select(*DOCUMENT_COLUMNS, F.lit(1).alias("side")))
    times = both.groupBy(*DOCUMENT_COLUMNS).agg(F.count_if(F.col("side") == 0).alias("old"), F.count_if(F.col("side") == 1).alias("new"))
    return times.select(*DOCUMENT_COLUMNS, F.greatest("old", "new").alias("times"), (F.col("new") > F.col("old")).alias("new"))


def latest_documents_view(documents: DataFrame) -> DataFrame:
    """Per race the descriptors of the latest fetch (ties kept) and how many earlier documents they supersede."""
    per_race = documents.groupBy("race_id").agg(F.max("fetched_at").alias("_latest"), F.count(F.lit(1)).alias("_all"))
    kept = documents.join(per_race, "race_id").where(F.col("fetched_at") == F.col("_latest"))
    n_kept = F.count(F.lit(1)).over(Window.partitionBy("race_id"))
    return kept.select(*DOCUMENT_COLUMNS, (F.col("_all") - n_kept).cast("long").alias("superseded"))


def upsert_documents(documents: DataFrame, store: str, buckets: int = BUCKETS) -> DataFrame:
    """Upsert results-document descriptors into the store keyed by race id; returns the latest-wins view.

    Only the buckets of the races in ``documents`` are read and rewritten.
    """
    spark = documents.sparkSession
    bucket = F.pmod(F.xxhash64("race_id"), F.lit(buckets)).cast("int")
    new = materialize(documents.select(*DOCUMENT_COLUMNS))
    merged = _merge_documents(read_current(spark, store, DOCUMENT_SCHEMA, touched_buckets(new, bucket)), new)
    changed = touched_buckets(merged.where("new"), bucket)
    if changed:
        repeated = merged.withColumn("time", F.explode(F.sequence(F.lit(1), F.col("times").cast("int"))))
        write_buckets(repeated.select(*DOCUMENT_COLUMNS), store, bucket, changed)
    return latest_documents_view(read_current(spark, store, DOCUMENT_SCHEMA))
