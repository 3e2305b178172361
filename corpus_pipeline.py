"""Turn a table of documents into training pieces, one written table per stage.

Toxic documents go first, then all but one document of each group of near copies.
Personal data is replaced by its kind, sources are mixed to their target weights by
repeating and thinning documents, and the mix is encoded into model pieces.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridline.llm.mixing import mixed
from gridline.llm.near_copies import near_copies
from gridline.llm.personal_data import redacted
from gridline.llm.pieces import with_pieces
from gridline.llm.tables import numbered, saved
from gridline.llm.toxicity import learn_toxicity, without_toxic
from gridline.sources.tables import read_table


def with_long_texts(spark: SparkSession) -> None:
    """Pass texts to Python a thousand at a time, as ten times as many fill too much memory on both sides."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 1_000)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that a model of the labelled ones does not find toxic."""
    with_long_texts(spark)
    return without_toxic(docs, learn_toxicity(docs, read_table(spark, sf_dir, "labels")))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One row of each group of near copies, one with the smallest doc_id; rows without words all stay.

    Copies share 80% of their runs of five words, so texts with many scattered changes are all kept.
    """
    with_long_texts(spark)
    rows = numbered(docs)
    groups = near_copies(rows.select(F.col("_row").alias("doc_id"), "text"), length=5).select(F.col("doc_id").alias("_row"), "component_id")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "_row")).alias("first")
    kept = groups.join(rows.select("_row", "doc_id"), "_row").groupBy("component_id").agg(first).select("first._row")
    return rows.join(kept, "_row", "left_semi").select(*docs.columns)


def hide_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with personal data replaced by its kind."""
    with_long_texts(spark)
    return redacted(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the target weights of their sources take them."""
    return mixed(docs)


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """doc_id and model pieces of every document of the mix."""
    with_long_texts(spark)
    return with_pieces(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_copies", drop_near_copies),
    ("personal_data", hide_personal_data),
    ("mixing", mix_sources),
    ("pieces", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents under ``sf_dir``; each starts from its predecessor's written table."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), name)
    return docs
