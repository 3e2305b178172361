"""Model inputs: chronological hold-out, medians, label codes and weights."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridline.operators.quantiles import exact_quantiles
from gridline.operators.running import with_global_rank, with_sorted_place
from gridline.session import materialize

NUMERIC_FEATURES = (
    "form_last_3", "form_last_5", "form_last_10", "track_avg_finish_position", "track_avg_speed",
    "track_races_history", "team_momentum", "manu_track_type_avg", "win_rate_track_type",
    "prior_avg_finish_position", "prior_avg_speed", "start_position",
)
CATEGORICAL_FEATURES = ("driver_full_name", "team", "track_name", "track_type", "manufacturer")
# Importance weights applied to six features after imputation.
FEATURE_WEIGHTS = {
    "start_position": 3.0,
    "prior_avg_finish_position": 1.5,
    "prior_avg_speed": 1.2,
    "track_avg_finish_position": 1.3,
    "form_last_3": 1.4,
    "form_last_5": 1.2,
}
NULL_LABEL = "nan"
MIN_SEGMENT_ROWS = 50


def time_split(rows: DataFrame, test_ratio: float = 0.2) -> DataFrame:
    """One row per race: its chronological order and 'train' / 'test'.

    Races are ordered by (race_date nulls last, race_id); the first
    floor(n * (1 - test_ratio)) train.  Ranking runs on the race list
    (one row per race), partitioned by year.
    """
    races = rows.select("race_id", "race_date").distinct()
    ranked = with_global_rank(races, "race_id", "race_date", "race_id", "race_order")
    n = races.count()
    cut = int(n * (1.0 - test_ratio) + 1e-9)
    return ranked.select(
        "race_id", "race_date", "race_order",
        F.when(F.col("race_order") <= cut, F.lit("train")).otherwise(F.lit("test")).alias("split"),
    )


def with_split(rows: DataFrame, split: DataFrame) -> DataFrame:
    return rows.join(split.select("race_id", "split", "race_order"), "race_id")


def split_summary(labelled: DataFrame) -> DataFrame:
    """Rows and races per split, and per track type within the test split, in one pass."""
    agg = labelled.groupingSets(
        [["split"], ["split", "track_type"]], "split", "track_type"
    ).agg(
        F.count(F.lit(1)).alias("rows"),
        F.countDistinct("race_id").alias("races"),
        F.grouping("track_type").alias("_g"),
    )
    agg = agg.where((F.col("_g") == 1) | (F.col("split") == "test"))
    return agg.select(
        F.when(F.col("_g") == 1, F.lit("split")).otherwise(F.lit("track_type")).alias("level"),
        "split", "track_type", F.col("rows").cast("long"), F.col("races").cast("long"),
    )


def trainable_segments(labelled: DataFrame, min_rows: int = MIN_SEGMENT_ROWS) -> DataFrame:
    """Track types with at least ``min_rows`` train rows."""
    return (
        labelled.where((F.col("split") == "train") & F.col("track_type").isNotNull())
        .groupBy("track_type").agg(F.count(F.lit(1)).alias("train_rows"))
        .where(F.col("train_rows") >= min_rows)
    )


def train_medians(labelled: DataFrame, features=NUMERIC_FEATURES) -> DataFrame:
    """Exact median of each feature's non-null train values (mean of the middle two)."""
    train = labelled.where(F.col("split") == "train")
    long = train.select(F.explode(F.array(*[
        F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias("value")) for f in features
    ])).alias("x")).select("x.*")
    med = exact_quantiles(long, "feature", "value", (0.5,)).select("feature", F.col("quantile").alias("median"))
    names = labelled.sparkSession.createDataFrame([(f,) for f in features], "feature string")
    return names.join(med, "feature", "left")


def collect_medians(medians: DataFrame) -> dict[str, float | None]:
    """Fitted medians as a small dict (twelve values)."""
    return {r["feature"]: r["median"] for r in medians.collect()}


def impute(rows: DataFrame, medians: dict[str, float | None]) -> DataFrame:
    """Fill nulls with the train medians; a feature with no median stays null."""
    return rows.withColumns({
        f: F.coalesce(F.col(f).cast("double"), F.lit(m).cast("double")) for f, m in medians.items()
    })


def weight_features(rows: DataFrame, weights: dict[str, float] = FEATURE_WEIGHTS) -> DataFrame:
    return rows.withColumns({f: F.col(f) * F.lit(float(w)) for f, w in weights.items()})


def label_vocabulary(labelled: DataFrame, columns=CATEGORICAL_FEATURES) -> DataFrame:
    """(column_name, value, code) for every value seen; train values get their sorted rank, others -1.

    A null value is the text 'nan'.  The values are ranked over range
    partitions, so no task holds a whole vocabulary.
    """
    long = labelled.select("split", F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.coalesce(F.col(c).cast("string"), F.lit(NULL_LABEL)).alias("value"))
        for c in columns
    ])).alias("x")).select("split", "x.*")
    seen = materialize(long.groupBy("column_name", "value").agg(F.max((F.col("split") == "train").cast("int")).alias("_in_train")))
    known = with_sorted_place(seen.where("_in_train = 1").select("column_name", "value"), ["column_name", "value"], "_place")
    first = known.groupBy("column_name").agg(F.min("_place").alias("_first"))
    codes = known.join(first, "column_name").select("column_name", "value", (F.col("_place") - F.col("_first")).cast("int").alias("code"))
    return codes.union(seen.where("_in_train = 0").select("column_name", "value", F.lit(-1)))


def encode(rows: DataFrame, vocab: DataFrame, columns=CATEGORICAL_FEATURES) -> DataFrame:
    """Add ``<column>_encoded`` codes by joining the vocabulary (-1 when unseen in train)."""
    out = rows
    for c in columns:
        v = vocab.where((F.col("column_name") == c) & (F.col("code") >= 0)).select(
            F.col("value").alias(f"_v_{c}"), F.col("code").alias(f"{c}_encoded"))
        out = out.join(v, F.coalesce(out[c].cast("string"), F.lit(NULL_LABEL)) == v[f"_v_{c}"], "left").drop(f"_v_{c}")
        out = out.withColumn(f"{c}_encoded", F.coalesce(F.col(f"{c}_encoded"), F.lit(-1)))
    return out


def start_position_feature(rows: DataFrame) -> DataFrame:
    """``start_position`` as the double model feature."""
    return rows.withColumn("start_position", F.col("start_position").cast("double"))


def medians_table(spark: SparkSession, medians: dict) -> DataFrame:
    return spark.createDataFrame([(k, v) for k, v in medians.items()], "feature string, median double")
