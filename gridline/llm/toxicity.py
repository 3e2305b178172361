"""Find toxic passages as maximum-scoring segments of word log-odds.

Words that labelled toxic documents use more often than clean ones score their
log-odds, all others a small negative drift.  A linear scan finds every passage
whose score no extension or cut improves.  The best score of random text grows
with the logarithm of its length, so a document is judged by its best score
minus that logarithm, turned into a probability on labelled documents that the
words were not learned from.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridline.llm.tables import saved
from gridline.llm.words import hashed_stems, hashed_words, sliced
from gridline.sources.tables import read_table

#: Most labelled documents that the word scores and the calibration are fitted on.
FIT_ROWS = 20_000
#: Cost of every word that is no evidence, and length of the word stems that are scored beside whole words.
DRIFT = 1.0
STEM = 5
#: Passages less likely than this in a clean text of the same length are reported.
SIGNIFICANCE = 0.01
#: Slope and shift where no labels are left to calibrate on: only clear evidence counts as toxic.
UNCALIBRATED = 8.0, -4.0


@dataclass
class ToxicityModel:
    """Sorted feature hashes with their scores, and the logistic calibration of length-corrected scores."""

    features: np.ndarray
    scores: np.ndarray
    slope: float
    shift: float


def _features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    words, rows = hashed_words(texts)
    return words, hashed_stems(texts, STEM), rows


def _presence(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many toxic and clean documents of the batch each word and stem stands."""
    for batch in sliced(batches):
        words, stems, rows = _features(batch["text"])
        toxic = np.asarray(batch["toxic"]).astype(bool)
        row = np.repeat(np.arange(len(batch)), np.diff(rows))
        found, at = np.unique(np.concatenate([words, stems]), return_inverse=True)
        pairs = np.unique(at * len(batch) + np.concatenate([row, row]))
        side = toxic[pairs % max(1, len(batch))]
        counts = [np.bincount(pairs[s] // len(batch), minlength=len(found)) for s in (side, ~side)]
        yield pa.record_batch([found.view(np.int64), *counts], ["feature", "toxic", "clean"])


def passages(at, gains, drift: float = DRIFT) -> list[tuple[float, int, int]]:
    """All maximal scoring passages (score, first word, last word), in linear time.

    ``at`` has the ascending positions of the words that score ``gains``; every
    other word costs ``drift``.
    """
    total, last = 0.0, -1
    open_, done = [], []
    for place, gain in zip(at, gains):
        left = total - drift * (place - last - 1)
        total, last = left + gain, place
        begin, cut = place, []
        while open_:
            if open_[-1][0] >= left:
                cut.append(open_.pop())
            elif open_[-1][1] < total:
                left, _, begin, _ = open_.pop()
                cut = []
            else:
                break
        done += cut
        open_.append((left, total, begin, place))
    # A passage set aside may since have become part of a longer one.
    found, covered = [], -1
    for left, right, begin, end in sorted(done + open_, key=lambda p: (p[2], -p[3])):
        if end > covered:
            found.append((right - left, begin, end))
            covered = end
    return sorted(found, key=lambda p: (-p[0], p[1]))


def _found(batch: pa.RecordBatch, features: np.ndarray, scores: np.ndarray) -> Iterator[tuple[int, list]]:
    """Number of words and passages of every text."""
    words, stems, rows = _features(batch["text"])
    gain = np.zeros(len(words))
    if len(features):
        for own in (words, stems):
            k = np.minimum(np.searchsorted(features, own), len(features) - 1)
            gain = np.maximum(gain, np.where(features[k] == own, scores[k], 0.0))
    hits = np.flatnonzero(gain)
    cuts = np.searchsorted(hits, rows)
    for low, a, b, n in zip(rows.tolist(), cuts.tolist(), cuts[1:].tolist(), np.diff(rows).tolist()):
        yield n, passages((hits[a:b] - low).tolist(), gain[hits[a:b]].tolist()) if b > a else []


def _evidence(words: int, found: list) -> float:
    """Best score beyond what chance gives a text of this length, levelling off so that no outlier steers the fit."""
    return math.tanh(((found[0][0] if found else 0.0) - math.log(words + 1)) / 4)


def _logistic(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and shift of P(y) = 1 / (1 + exp(-(slope x + shift))), lightly shrunk so that it always exists."""
    w = np.zeros(2)
    design = np.column_stack([x, np.ones(len(x))])
    ridge = np.diag([1e-2, 1e-3])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(design @ w, -30, 30)))
        step = np.linalg.solve(design.T @ (design * (p * (1 - p))[:, None]) + ridge, design.T @ (y - p) - ridge @ w)
        w += np.clip(step, -2, 2)
        if np.abs(step).max() < 1e-9:
            break
    return float(w[0]), float(w[1])


def learn_toxicity(docs: DataFrame, labels: DataFrame, most: int = FIT_ROWS, seed: int = 9) -> ToxicityModel:
    """Fit word scores and calibration on at most ``most`` labelled documents.

    ``labels`` has doc_id and toxic (0 or 1; null labels are ignored); ``docs``
    has doc_id and text.  The sample is the labelled rows with the smallest
    seeded hashes, equal texts counting once.  Four fifths of it give the
    scores, log-odds of a word standing in toxic and clean documents under a
    Dirichlet prior, less one standard error; the rest gives the calibration.
    Equal texts of which any is labelled toxic count as toxic.  Without labelled
    documents of both kinds no words are learned, and no text scores 0.5 or more.
    """
    draw = F.xxhash64(F.lit(seed), "doc_id")
    chosen = labels.where("toxic is not null").select("doc_id", F.col("toxic").cast("int").alias("toxic")).orderBy(draw, "doc_id").limit(most)
    sample = saved(
        docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
        .join(F.broadcast(chosen), "doc_id")  # at most `most` ids
        .groupBy(F.xxhash64("text")).agg(F.first("text").alias("text"), F.max("toxic").alias("toxic"), F.min(draw).alias("draw"))
        .select("text", "toxic", (F.pmod("draw", F.lit(5)) == 0).alias("held")),
        "labelled",
    )
    size = {r["toxic"]: r["n"] for r in sample.where("not held").groupBy("toxic").agg(F.count("*").alias("n")).collect()}
    prior = 0.5
    odds = F.log((F.col("toxic") + prior) / (F.col("clean") + prior)) + math.log((size.get(0, 0) + 1) / (size.get(1, 0) + 1))
    error = F.sqrt(1 / (F.col("toxic") + prior) + 1 / (F.col("clean") + prior))
    learned = (
        sample.where("not held").select("text", "toxic")
        .mapInArrow(_presence, "feature long, toxic long, clean long")
        .groupBy("feature").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
        .select("feature", (odds - 1.0 * error).alias("score"))
        .where(F.col("score") > DRIFT)
        .toPandas()
    )
    features = learned["feature"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(features)
    features, scores = features[order], learned["score"].to_numpy(np.float64)[order]

    def judged(batches):
        for batch in sliced(batches):
            yield pa.record_batch([pa.array([_evidence(*f) for f in _found(batch, features, scores)], pa.float64()), batch["toxic"]], ["x", "y"])

    held = sample.where("held").select("text", "toxic").mapInArrow(judged, "x double, y int").toPandas()
    if held["y"].nunique() < 2:
        return ToxicityModel(features, scores, *UNCALIBRATED)
    return ToxicityModel(features, scores, *_logistic(held["x"].to_numpy(), held["y"].to_numpy(np.float64)))


def _probability(batch: pa.RecordBatch, model: ToxicityModel) -> tuple[np.ndarray, list]:
    found = list(_found(batch, model.features, model.scores))
    x = np.array([_evidence(*f) for f in found])
    return 1 / (1 + np.exp(-np.clip(model.slope * x + model.shift, -500, 500))), found


def without_toxic(docs: DataFrame, model: ToxicityModel, limit: float = 0.5) -> DataFrame:
    """The rows of ``docs`` whose text scores below ``limit``, with all their columns; texts without words stay."""
    def keep(batches):
        for batch in sliced(batches):
            p, found = _probability(batch, model)
            yield batch.filter(pa.array([n == 0 or q < limit for q, (n, _) in zip(p.tolist(), found)], pa.bool_()))

    return docs.mapInArrow(keep, docs.schema)


def scored_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """doc_id, score (probability of being toxic), passages (word ranges) of every text.

    A passage is a struct of first_word, last_word (from 0) and score; only
    those that clean text of this length rarely holds are listed, best first.
    Null texts are scored as empty ones; repeated rows are scored alike.
    """
    kinds = pa.list_(pa.struct([("first_word", pa.int64()), ("last_word", pa.int64()), ("score", pa.float64())]))

    def score(batches):
        for batch in sliced(batches):
            p, found = _probability(batch, model)
            bar = -math.log(SIGNIFICANCE)
            listed = [[{"first_word": a, "last_word": b, "score": s} for s, a, b in f if s - math.log(n + 1) >= bar] for n, f in found]
            yield pa.record_batch([batch["doc_id"], pa.array(p, pa.float64()), pa.array(listed, kinds)], ["doc_id", "score", "passages"])

    return docs.select("doc_id", "text").mapInArrow(
        score, f"doc_id {dict(docs.dtypes)['doc_id']}, score double, passages array<struct<first_word: long, last_word: long, score: double>>"
    )


def held_out(key: str, folds: int) -> Column:
    """Whether a row belongs to the part that nothing is learned from."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % folds == 0


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document for toxicity with words learned from four fifths of the labelled ones.

    Returns doc_id, held_out (its label was not used), score, predicted (1 from
    a score of 0.5) and the toxic passages.
    """
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    model = learn_toxicity(docs, read_table(spark, folder, "labels").where(~held_out("doc_id", 5)))
    return scored_toxicity(docs, model).select(
        "doc_id", held_out("doc_id", 5).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "passages"
    )
