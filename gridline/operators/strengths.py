"""Drivers rated per track type by who finished ahead of whom.

Two drivers of one race are a contest that the smaller position wins.  A driver
of strength s beats one of strength t with probability s / (s + t), so drivers
who never met are compared through those they both met.  The logarithms of the
strengths are the weights of a logistic regression on which two drivers met.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import Vectors, VectorUDT
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridline.operators.running import with_sorted_place
from gridline.session import materialize


def contests(results: DataFrame) -> DataFrame:
    """(track_type, winner, loser, n): how often one driver finished ahead of another.

    Results without a driver or with position null or 0 don't count, nor do
    equal positions.  Rows repeated at the same place of a race's list count
    once, a driver listed at several places counts at each.
    """
    counted = results.where("driver_id is not null and finishing_position != 0")
    listed = counted.select("race_id", "result_seq", "track_type", "driver_id", "finishing_position").distinct()
    ahead = listed.groupBy("race_id", "track_type", F.col("driver_id").alias("winner"), "finishing_position").agg(F.count("*").alias("n"))
    behind = ahead.select("race_id", F.col("winner").alias("loser"), F.col("finishing_position").alias("later"), F.col("n").alias("m"))
    return (
        ahead.join(behind, "race_id").where("winner != loser and finishing_position < later")
        .groupBy("track_type", "winner", "loser").agg(F.sum(F.col("n") * F.col("m")).alias("n"))
    )


def driver_strengths(results: DataFrame) -> DataFrame:
    """track_type, driver_id, contests, wins and strength of every driver with a contest on that type of track.

    Strengths maximise the likelihood of all contests less half the sum of
    their squared logarithms, which keeps drivers who always won or lost
    finite.  Their product over a track type is 1.  All track types are fitted
    at once but share no weight.  The driver process holds one number per
    driver and track type.
    """
    spark = results.sparkSession
    met = materialize(contests(results))
    side = lambda name, wins: met.select("track_type", F.col(name).alias("driver_id"), "n", (F.col("n") * wins).alias("won"))
    totals = side("winner", 1).union(side("loser", 0)).groupBy("track_type", "driver_id").agg(
        F.sum("n").alias("contests"), F.sum("won").alias("wins"))
    rated = materialize(with_sorted_place(totals, ["track_type", "driver_id"], "place"))
    size, total = rated.count(), met.agg(F.sum("n")).first()[0]
    if not size:
        return rated.select("track_type", "driver_id", "contests", "wins", F.lit(0.0).alias("strength"))

    def placed(pairs: DataFrame, name: str) -> DataFrame:
        own = rated.select(F.col("track_type").alias("_type"), F.col("driver_id").alias(name), F.col("place").alias(f"{name}_place"))
        return pairs.join(own.withColumnRenamed(name, "_driver"), F.col("track_type").eqNullSafe(F.col("_type")) & (F.col(name) == F.col("_driver"))).drop("_type", "_driver")

    # The weight of the driver placed first counts for, the other's against; the label says who won.
    features = F.udf(lambda a, b: Vectors.sparse(size, [min(a, b), max(a, b)], [1.0, -1.0]), VectorUDT())
    rows = placed(placed(met, "winner"), "loser").select(
        features("winner_place", "loser_place").alias("features"),
        (F.col("winner_place") < F.col("loser_place")).cast("double").alias("label"), F.col("n").cast("double").alias("n"))
    model = LogisticRegression(
        family="binomial", fitIntercept=False, standardization=False, regParam=1 / total, weightCol="n", maxIter=1_000, tol=1e-14,
    ).fit(materialize(rows))
    logs = spark.createDataFrame(list(enumerate(model.coefficients.toArray().tolist())), "place long, log double")
    centred = F.col("log") - F.avg("log").over(Window.partitionBy("track_type"))
    return rated.join(logs, "place").select("track_type", "driver_id", "contests", "wins", F.exp(centred).alias("strength"))
