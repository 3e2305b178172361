"""Scans of the landed tables.

Every table is one Parquet dataset per name under a folder.  Readers return
lazy DataFrames, so Catalyst prunes columns and pushes filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

FEED_TABLES = ("race_calendar", "entry_lists", "qualifying_runs", "starting_grids", "race_results")
HISTORY_TABLE = "history_rows"
PAGES_TABLE = "odds_pages"


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Scan one named Parquet table under ``folder``."""
    return spark.read.parquet(table_path(folder, name))


def read_feed(spark: SparkSession, folder: str, kind: str) -> DataFrame:
    """One feed kind (schedule, entries, qualifying, grid, results) as documents."""
    if kind not in FEED_TABLES:
        raise ValueError(f"unknown feed kind {kind!r}")
    return read_table(spark, folder, kind)


def read_history(spark: SparkSession, folder: str) -> DataFrame:
    """The flat per-(driver, past race) history table."""
    return read_table(spark, folder, HISTORY_TABLE)


def read_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Saved odds pages: html, visible text and page keys."""
    return read_table(spark, folder, PAGES_TABLE)


def read_json_feed(spark: SparkSession, path: str, schema, key_pattern: str | None = None,
                   key_name: str = "race_id") -> DataFrame:
    """Landed JSON documents (one per file) read with a declared schema.

    A document that cannot be parsed yields no row instead of failing the job.
    When ``key_pattern`` is given, its first group, taken from the file path,
    becomes column ``key_name`` (feeds carry their race id in the path).
    """
    from pyspark.sql import functions as F

    corrupt = "_corrupt_record"
    full = schema.add(corrupt, "string") if corrupt not in schema.fieldNames() else schema
    df = (
        spark.read.schema(full)
        .option("multiLine", "true")
        .option("mode", "PERMISSIVE")
        .option("columnNameOfCorruptRecord", corrupt)
        .option("ignoreCorruptFiles", "true")
        .option("ignoreMissingFiles", "true")
        .json(path)
    )
    df = df.where(F.col(corrupt).isNull()).drop(corrupt)
    if key_pattern:
        df = df.withColumn(key_name, F.regexp_extract(F.col("_metadata.file_path"), key_pattern, 1))
    return df


def read_dataset_csv(spark: SparkSession, path: str) -> DataFrame:
    """A fact-table CSV export (headed, quoted) with ``race_date`` parsed as a timestamp.

    Columns other than the date stay as read and are cast by name by the
    caller, since the exported column set depends on the enabled features.
    """
    from pyspark.sql import functions as F

    df = spark.read.option("header", "true").option("escape", '"').option("inferSchema", "true").csv(path)
    if "race_date" in df.columns:
        df = df.withColumn("race_date", F.try_to_timestamp(F.col("race_date").cast("string")))
    return df


def read_history_jdbc(spark: SparkSession, url: str, table: str, properties: dict, partition_column: str | None = None,
                      lower: int | None = None, upper: int | None = None, partitions: int = 1) -> DataFrame:
    """The history table from a database, read in parallel ranges of ``partition_column``.

    Connection settings come from the caller.  Filters and column selections
    applied to the result are pushed into the database query by Spark.
    """
    if partition_column:
        return spark.read.jdbc(url, table, column=partition_column, lowerBound=lower, upperBound=upper,
                               numPartitions=partitions, properties=properties)
    return spark.read.jdbc(url, table, properties=properties)
