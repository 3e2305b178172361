"""Mix sources to target weights by repeating and thinning whole documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridline.llm.tables import block_count, numbered, saved
from gridline.sources.tables import read_table

#: A word: any run of characters but ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (5, 2, 1)
#: Words of the mix per word of the input, and how often one source may be repeated.
MIX_SHARE = 1.5
MOST_REPEATS = 2.0
#: Steps of this size spread any run of consecutive draws evenly over 0..1.
GOLDEN = 0.6180339887498949


def source_targets(sizes: DataFrame, weights=WEIGHTS, share: float = MIX_SHARE, most: float = MOST_REPEATS) -> DataFrame:
    """Per source: source_size (words) and target (words that the mix should take).

    Sources in code-point order, null last, weigh ``weights`` in turn and share
    ``share`` times all words.  No target exceeds ``most`` times its source's
    size: what a source cannot take is shared again among the others by weight.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    every = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    full_first = Window.orderBy(F.col("_cap") / F.col("_weight"), F.col("source").asc_nulls_last())
    turn = F.array(*[F.lit(float(w)) for w in weights])
    return (
        sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
        .withColumn("_weight", F.element_at(turn, F.pmod(F.row_number().over(by_name) - 1, F.lit(len(weights))) + 1))
        .withColumn("_cap", F.col("source_size") * F.lit(most))
        # With the sources that fill first taken as full, the others get this many words per unit of
        # weight; the level is largest where exactly the full ones are taken out.
        .withColumn("_words", F.sum("source_size").over(every) * F.lit(share))
        .withColumn("_full", F.sum("_cap").over(full_first.rowsBetween(Window.unboundedPreceding, 0)) - F.col("_cap"))
        .withColumn("_open", F.sum("_weight").over(full_first.rowsBetween(0, Window.unboundedFollowing)))
        .withColumn("_level", F.max((F.col("_words") - F.col("_full")) / F.col("_open")).over(every))
        .select("source", "source_size", F.least("_cap", F.col("_level") * F.col("_weight")).alias("target"))
    )


def mix_plan(sizes: DataFrame, seed: int = 4, **targets) -> DataFrame:
    """How often the mix takes each document: doc_id, source, size, source_size, target, copies.

    A source's rate is its target over its size.  Each of its documents comes
    floor(rate) times, and once more with the probability of the rate's
    fraction.  The draws are seeded by hashes and spaced evenly over documents
    of similar size, so a source's words stay close to its target.

    ``sizes`` has doc_id, source and size (words, not null).  Sources without
    words have rate 0.  Repeated rows are drawn one by one; reruns agree.
    Other columns of ``sizes`` are kept.
    """
    sources = saved(source_targets(sizes, **targets), "targets")
    blocks = block_count(sizes.count(), per_block=4_000)
    block = F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(blocks))
    place = F.row_number().over(Window.partitionBy("source", "_block").orderBy("size", "doc_id"))
    start = F.pmod(F.xxhash64(F.lit(seed), "source", "_block"), F.lit(1 << 30)) / F.lit(float(1 << 30))
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    drawn = sizes.withColumn("_block", block).withColumn("_draw", F.pmod(start + place * F.lit(GOLDEN), F.lit(1.0)))
    name = F.coalesce(F.concat(F.lit("="), F.col("source")), F.lit(""))
    return (
        drawn.withColumn("_name", name)
        .join(sources.withColumn("_name", name).drop("source"), "_name")
        .withColumn("_rate", rate)
        .withColumn("copies", (F.floor("_rate") + (F.col("_draw") < F.col("_rate") - F.floor("_rate")).cast("long")))
        .select(*sizes.columns, "source_size", "target", "copies")
    )


def document_sizes(docs: DataFrame) -> DataFrame:
    """doc_id, source and size (number of words; 0 for null texts)."""
    return docs.select("doc_id", "source", _size())


def _size() -> Column:
    return F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size")


def mixed(docs: DataFrame, **options) -> DataFrame:
    """The mix itself: every row of ``docs`` as often as the plan takes it, with all its columns.

    Copies of a document carry its doc_id.  Rows are planned one by one, also
    where a doc_id is repeated or null.
    """
    rows = numbered(docs)
    # Rows without doc_id are drawn by their text, so that they spread over blocks too.
    drawn_by = F.coalesce("doc_id", F.pmod(F.xxhash64("text"), F.lit((1 << 31) - 1)).cast(dict(docs.dtypes)["doc_id"])).alias("doc_id")
    plan = mix_plan(saved(rows.select(drawn_by, "source", _size(), "_row"), "sizes"), **options)
    taken = plan.where("copies > 0").select("_row", F.col("copies").alias("_copies"))
    return (
        rows.join(taken, "_row")
        .withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies").cast("int"))))
        .select(*docs.columns)
    )


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """What a mix of all documents takes: doc_id, size, source_size, target and taken (words, repeats counted)."""
    sizes = saved(document_sizes(read_table(spark, folder, "documents")), "sizes")
    return mix_plan(sizes).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken")
    )
