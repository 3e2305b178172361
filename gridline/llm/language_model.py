"""Score text with a hashed maximum-entropy language model.

A word's probability is that of its class, given the words before it, times its
share in the class.  The class follows a softmax over weights of hashed features:
the one, two and three words before (the latter two skip what lies between) and
the pair of classes before.  Weights are trained by gradient steps on all parts of
the corpus at once and averaged between rounds.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridline.llm.tables import saved
from gridline.llm.toxicity import held_out
from gridline.llm.words import hashed_stems, hashed_words, mixed_bits, sliced
from gridline.sources.tables import read_table

#: Words fall into cells by their first bytes and cells into classes by the words before them.
CELLS, CLASSES, CONTEXTS, STEM = 4_096, 32, 128, 4
FEATURES = 3 * CELLS + CLASSES * CLASSES
#: Tokens in one gradient step, rounds of training, first step size.
STEP_TOKENS, ROUNDS, RATE = 4_096, 1, 0.5
#: Most words whose counts every task holds; all others are looked up by a join.
FREQUENT = 300_000
#: Count added to every word and to one unseen word.
PRIOR = 0.1
END = np.int64(-1)


def _tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes and cells of all words, each text closed by an end token (cell 0), and where texts begin."""
    words, rows = hashed_words(texts)
    cells = (hashed_stems(texts, STEM) % np.uint64(CELLS - 1)).astype(np.int64) + 1
    return np.insert(words.view(np.int64), rows[1:], END), np.insert(cells, rows[1:], 0), rows + np.arange(len(rows))


def _before(values: np.ndarray, starts: np.ndarray, back: int) -> np.ndarray:
    """The value ``back`` tokens earlier in the same text, else 0 as after an end."""
    place = np.arange(len(values)) - np.repeat(starts[:-1], np.diff(starts))
    return np.where(place >= back, np.roll(values, back), 0)


def _features(cells: np.ndarray, starts: np.ndarray, classes: np.ndarray) -> np.ndarray:
    """Index of the active weight row of each kind of feature, for every token."""
    one, two, three = (_before(cells, starts, back) for back in (1, 2, 3))
    return np.stack([one, CELLS + two, 2 * CELLS + three, 3 * CELLS + classes[one] * CLASSES + classes[two]])


def _softmax(weights: np.ndarray, features: np.ndarray) -> np.ndarray:
    raw = weights[features[0]]
    for own in features[1:]:
        raw += weights[own]
    raw -= raw.max(axis=1, keepdims=True)
    np.exp(raw, out=raw)
    return raw / raw.sum(axis=1, keepdims=True)


def summed_arrays(rows: DataFrame, work: Callable[[Iterator[pa.RecordBatch]], np.ndarray], blocks: int = 16) -> np.ndarray:
    """Sum over all partitions of the equally long arrays that ``work`` makes of each.

    The arrays travel in blocks and are added in two steps, so no task reads those
    of all partitions; only the sum, whose size does not depend on the rows,
    reaches the driver.
    """
    def make(batches):
        parts = np.array_split(np.asarray(work(batches), np.float64), blocks)
        part = TaskContext.get().partitionId() % 64
        yield pa.record_batch([pa.array(range(blocks), pa.int32()), pa.array([part] * blocks, pa.int32()), pa.array([p.tobytes() for p in parts])], ["block", "part", "data"])

    def add(key, table):
        total = sum(np.frombuffer(b.as_py()) for b in table["data"])
        return pa.table({"block": pa.array([key[0].as_py()], pa.int32()), "part": pa.array([0], pa.int32()), "data": [total.tobytes()]})

    kind = "block int, part int, data binary"
    found = rows.mapInArrow(make, kind).groupBy("block", "part").applyInArrow(add, kind).groupBy("block").applyInArrow(add, kind)
    return np.concatenate([np.frombuffer(r["data"]) for r in sorted(found.collect(), key=lambda r: r["block"])] or [np.zeros(0)])


def word_classes(train: DataFrame) -> np.ndarray:
    """Class of every cell: cells whose words follow similar words belong together (k-means)."""
    def follow(batches):
        table = np.zeros(CELLS * CONTEXTS)
        for batch in sliced(batches):
            _, cells, starts = _tokens(batch["text"])
            context = (mixed_bits(_before(cells, starts, 1).astype(np.uint64)) % np.uint64(CONTEXTS)).astype(np.int64)
            table += np.bincount(cells * CONTEXTS + context, minlength=len(table))
        return table

    table = summed_arrays(train, follow)
    table = table.reshape(CELLS, CONTEXTS) if len(table) else np.zeros((CELLS, CONTEXTS))
    counts = table.sum(axis=1)
    points = np.sqrt((table + 0.5 * table.sum(axis=0) / max(1, counts.sum())) / (counts + 0.5)[:, None])
    centres = points[np.argsort(-counts, kind="stable")[:CLASSES]].copy()
    for _ in range(20):
        nearest = (points @ centres.T - 0.5 * (centres**2).sum(axis=1)).argmax(axis=1)
        for k in np.unique(nearest):
            own = nearest == k
            centres[k] = np.average(points[own], axis=0, weights=counts[own] + 1e-3)
    return nearest


def trained_weights(train: DataFrame, classes: np.ndarray, rounds: int = ROUNDS) -> np.ndarray:
    """Weights (features by classes) after ``rounds`` passes over all training texts.

    Every partition starts a round from the same weights and takes gradient
    steps over its own texts; the results are averaged by tokens seen.
    """
    weights = np.zeros((FEATURES, CLASSES), np.float32)
    for round_ in range(rounds):
        def learn(batches, weights=weights):
            own, seen, scale = weights.copy(), 0, np.full(FEATURES, 1e-8)
            for batch in sliced(batches):
                _, cells, starts = _tokens(batch["text"])
                features, wanted = _features(cells, starts, classes), classes[cells]
                for low in range(0, len(cells), STEP_TOKENS):
                    part, goal = features[:, low : low + STEP_TOKENS], wanted[low : low + STEP_TOKENS]
                    slope = _softmax(own, part)
                    slope[np.arange(len(goal)), goal] -= 1
                    for f in part:
                        order = np.argsort(f, kind="stable")
                        rows, first, count = np.unique(f[order], return_index=True, return_counts=True)
                        step = np.add.reduceat(slope[order], first, axis=0)
                        # Rows seen often take smaller steps per sighting.
                        scale[rows] += count
                        own[rows] -= (RATE / (1 + round_)) * step / np.sqrt(scale[rows] * count)[:, None].astype(np.float32)
                seen += len(cells)
            return np.append(own.ravel() * seen, seen)

        total = summed_arrays(train, learn)
        if len(total) and total[-1]:
            weights = (total[:-1] / total[-1]).reshape(FEATURES, CLASSES).astype(np.float32)
    return weights


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each word stands in the partition's texts (in parts of bounded size)."""
    def out(words, cells, n):
        return pa.record_batch([words, cells.astype(np.int32), n], ["word", "cell", "n"])

    held = (np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64))
    for batch in sliced(batches):
        words, cells, _ = _tokens(batch["text"])
        words, first, n = np.unique(words, return_index=True, return_counts=True)
        every = np.concatenate([held[0], words])
        words, at, back = np.unique(every, return_index=True, return_inverse=True)
        held = words, np.concatenate([held[1], cells[first]])[at], np.bincount(back, np.concatenate([held[2], n])).astype(np.int64)
        if len(words) > 2_000_000:
            yield out(*held)
            held = tuple(part[:0] for part in held)
    yield out(*held)


def scored_text(docs: DataFrame, train: DataFrame, frequent: int = FREQUENT, rounds: int = ROUNDS) -> DataFrame:
    """Log10 probabilities of every text of ``docs`` after learning from the texts of ``train``.

    Returns doc_id, n_tokens (words and one end), n_known (seen in training),
    train_tokens, base_score (by word frequency alone) and score (by the
    maximum-entropy model).  Words never seen share the probability of one.

    Null texts count as empty; repeated rows are scored one by one; without
    training texts every word is unseen.
    """
    texts = train.select("text")
    counts = saved(texts.mapInArrow(_word_counts, "word long, cell int, n long").groupBy("word", "cell").agg(F.sum("n").alias("n")), "counts")
    classes = word_classes(texts)
    weights = trained_weights(texts, classes, rounds)
    by_cell = counts.groupBy("cell").agg(F.sum("n").alias("n"), F.count("*").alias("words")).toPandas()
    sizes = [np.bincount(classes[by_cell["cell"]], by_cell[c], CLASSES) for c in ("n", "words")]
    total, distinct = int(by_cell["n"].sum()), int(by_cell["words"].sum())
    base = math.log10(total + PRIOR * (distinct + 1))
    share = np.log10(sizes[0] + PRIOR * (sizes[1] + 1))

    # The least count that at most `frequent` words reach, to an eighth of an octave.
    octave = F.floor(F.log2("n") * 8).cast("int")
    steps = counts.groupBy(octave.alias("octave")).count().orderBy(F.desc("octave")).collect()
    reached = np.cumsum([r["count"] for r in steps])
    least = min((r["octave"] for r, n in zip(steps, reached) if n <= frequent), default=10_000)
    known = counts.where(octave >= least).select("word", "n").toPandas().sort_values("word")
    common, worth = known["word"].to_numpy(np.int64), np.log10(known["n"].to_numpy(np.float64) + PRIOR)

    def score(batches):
        row = TaskContext.get().partitionId() << 33
        for batch in sliced(batches):
            words, cells, starts = _tokens(batch["text"])
            features, own = _features(cells, starts, classes), classes[cells]
            chance = np.empty(len(cells))
            for low in range(0, len(cells), STEP_TOKENS):
                goal = own[low : low + STEP_TOKENS]
                chance[low : low + STEP_TOKENS] = _softmax(weights, features[:, low : low + STEP_TOKENS])[np.arange(len(goal)), goal]
            at = np.minimum(np.searchsorted(common, words), max(0, len(common) - 1))
            seen = common[at] == words if len(common) else np.zeros(len(words), bool)
            value = np.where(seen, worth[at], 0.0) if len(common) else np.zeros(len(words))
            model = np.log10(np.maximum(chance, 1e-30)) - share[own]
            add = lambda x: np.add.reduceat(x, starts[:-1]) if len(batch) else np.zeros(0)
            rare = np.append(0, np.cumsum(~seen))[starts]
            yield pa.record_batch(
                [pa.array(row + np.arange(len(batch))), batch["doc_id"], np.diff(starts), add(seen.astype(np.int64)), add(value), add(model),
                 pa.ListArray.from_arrays(pa.array(rare, pa.int32()), pa.array(words[~seen]))],
                ["row", "doc_id", "n_tokens", "n_known", "value", "model", "rare"])
            row += len(batch)

    kind = dict(docs.dtypes)["doc_id"]
    scored = saved(docs.select("doc_id", "text").mapInArrow(
        score, f"row long, doc_id {kind}, n_tokens long, n_known long, value double, model double, rare array<long>"), "scored")
    found = F.coalesce("n", F.lit(0))
    rest = (
        scored.select("row", F.explode("rare").alias("word")).join(counts.where(octave < least).select("word", "n"), "word", "left")
        .groupBy("row").agg(F.sum(F.log10(found + PRIOR)).alias("more"), F.sum((found > 0).cast("long")).alias("also"))
    )
    value = F.col("value") + F.coalesce("more", F.lit(0.0))
    return scored.drop("rare").join(rest, "row", "left").select(
        "doc_id", "n_tokens", (F.col("n_known") + F.coalesce("also", F.lit(0))).alias("n_known"), F.lit(total).cast("long").alias("train_tokens"),
        (value - F.col("n_tokens") * base).alias("base_score"), (value + F.col("model")).alias("score"))


def scored_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document with a language model learned from nine tenths of them."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    scores = scored_text(docs, docs.where(~held_out("doc_id", 10)))
    return scores.select("doc_id", held_out("doc_id", 10).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
