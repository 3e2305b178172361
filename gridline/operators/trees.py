"""Regression trees grown from gradient histograms, boosted or as a random forest.

The training rows of one model are dealt over one or several tasks that run side
by side.  Each keeps its rows as small bin numbers.  At every tree level the
tasks add up their histograms of residuals and take the same best splits, so
neither the number of tasks nor the order of rows changes the model, and no task
holds all rows.  Tasks wait about half a second for each other at every level,
longer than one takes for a million rows, so a model takes several only where it must.
"""

from __future__ import annotations

import base64
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import BarrierTaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Most bins of a feature; splits lie between them.
BINS = 64
#: Rows whose histogram cells are worked out together.
TOGETHER = 200_000
#: Levels of a tree that a prediction takes in one step.
TOP = 6
TREE_SCHEMA = "feature array<int>, threshold array<double>, left array<int>, value array<double>"
Summed = Callable[[np.ndarray], np.ndarray]


@dataclass(frozen=True)
class TreeSpec:
    """One tree regressor: boosted ('gbt') or a random forest ('forest')."""

    algorithm: str
    trees: int
    depth: int
    step: float = 0.1
    subsample: float = 1.0
    feature_subset: str = "all"
    min_instances: int = 1
    seed: int = 42


class TreeModel:
    """Trees whose values add up to the prediction; children of a node lie side by side."""

    def __init__(self, trees: list[tuple]):
        self.starts = np.cumsum([0, *[len(t[0]) for t in trees]])
        self.feature, self.threshold, left, self.value = (np.concatenate([np.asarray(t[k]) for t in trees]) for k in range(4))
        self.left = left + np.repeat(self.starts[:-1], np.diff(self.starts))
        self._top = None

    def trees(self) -> list[tuple]:
        cuts = list(zip(self.starts, self.starts[1:]))
        return [(self.feature[a:b].tolist(), self.threshold[a:b].tolist(), (self.left[a:b] - a).tolist(), self.value[a:b].tolist()) for a, b in cuts]

    def _prepare(self) -> tuple:
        """Lookup tables for the first ``TOP`` levels of all trees, and how many levels follow.

        The places where rows leave these levels are numbered from left to right,
        at most 64 a tree.  For each bin of a feature a bit set per tree holds the
        places that the splits on this feature leave open.  The first place open
        to all features is where the row goes.
        """
        levels = [self.starts[:-1]]
        while (parents := levels[-1][self.feature[levels[-1]] >= 0]).size:
            levels.append(np.concatenate([self.left[parents], self.left[parents] + 1]))
        inner = [nodes[self.feature[nodes] >= 0] for nodes in levels[:TOP]]
        width, first = np.ones(len(self.feature), np.int64), np.zeros(len(self.feature), np.int64)
        for nodes in reversed(inner):
            width[nodes] = width[self.left[nodes]] + width[self.left[nodes] + 1]
        for nodes in inner:
            first[self.left[nodes]] = first[nodes]
            first[self.left[nodes] + 1] = first[nodes] + width[self.left[nodes]]
        tree = np.repeat(np.arange(len(self.starts) - 1), np.diff(self.starts))
        goal = np.zeros((len(self.starts) - 1, 64), np.int64)
        for depth, nodes in enumerate(levels[: TOP + 1]):
            ends = nodes if depth == TOP else nodes[self.feature[nodes] < 0]
            goal[tree[ends], first[ends]] = ends
        split, tables = np.concatenate(inner), []
        for f in np.unique(self.feature[split]):
            own = split[self.feature[split] == f]
            cuts, at = np.unique(self.threshold[own], return_inverse=True)
            low = self.left[own]
            closed = ((np.uint64(1) << width[low].astype(np.uint64)) - np.uint64(1)) << first[low].astype(np.uint64)
            open_ = np.full((len(cuts) + 1, len(goal)), ~np.uint64(0))
            np.bitwise_and.at(open_, (at + 1, tree[own]), ~closed)
            tables.append((f, cuts, np.bitwise_and.accumulate(open_, axis=0)))
        # For walking on in step: a leaf sends every row to itself.
        leaf = self.feature < 0
        walk = np.where(leaf, 0, self.feature), np.where(leaf, np.inf, self.threshold), np.where(leaf, np.arange(len(leaf)), self.left)
        return tables, goal.ravel(), walk, max(0, len(levels) - 1 - TOP)

    def predict(self, rows: np.ndarray, cells: int = 30_000) -> np.ndarray:
        """The prediction for each row, worked out for about ``cells`` pairs of row and tree at once."""
        if self._top is None:
            self._top = self._prepare()
        tables, goal, (feature, threshold, after), more = self._top
        trees = len(self.starts) - 1
        rows = np.where(np.isnan(rows), np.inf, rows)
        bins = [np.searchsorted(cuts, rows[:, f], "left") for f, cuts, _ in tables]
        out, together = np.zeros(len(rows)), max(1, cells // trees)
        for k in range(0, len(rows), together):
            x = rows[k : k + together]
            left = np.full((len(x), trees), ~np.uint64(0))
            for at, (_, _, open_) in zip(bins, tables):
                left &= open_.take(at[k : k + together], axis=0)
            node = goal.take(np.bitwise_count(~left & (left - np.uint64(1))) + 64 * np.arange(trees))
            line = np.arange(len(x))[:, None] * x.shape[1]
            for _ in range(more):
                node = after.take(node) + (x.take(line + feature.take(node)) > threshold.take(node))
            out[k : k + together] = self.value.take(node).sum(axis=1)
        return out

    def __getstate__(self) -> dict:
        return self.__dict__ | {"_top": None}


def _uniform(keys: np.ndarray, seed: int) -> np.ndarray:
    """A number from 0 to 1 for each row that depends on its key and the seed alone."""
    x = keys ^ np.uint64(np.random.SeedSequence(seed).generate_state(1, np.uint64)[0])
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x = (x ^ (x >> np.uint64(shift))) * np.uint64(factor)
    return (x >> np.uint64(11)).astype(np.float64) / (1 << 53)


def histograms(columns: np.ndarray, used: np.ndarray, pairs: list[np.ndarray], place: np.ndarray, slot: np.ndarray,
               values: np.ndarray, weight: np.ndarray, nodes: int) -> np.ndarray:
    """Sums of ``values`` and of ``weight`` per node, feature and bin, for rows whose place has a ``slot`` among the nodes.

    Two features are counted at once by the pair of their bins while the nodes
    are few, which halves the passes over the rows.
    """
    out = np.zeros((2, nodes, 2 * len(pairs), BINS))
    joint = nodes * BINS * BINS <= min(len(place), TOGETHER)
    width = BINS * BINS if joint else BINS
    for start in range(0, len(place), TOGETHER):
        part = slice(start, start + TOGETHER)
        at, times = slot[place[part]], weight[part]
        own = np.flatnonzero((at >= 0) & (times > 0))
        corner, times, amounts = at[own] * width, times[own], values[part][own]
        once = bool((times == 1).all())
        for k, codes in enumerate(pairs if joint else used):
            cells = corner + (codes if joint else columns[codes])[part][own]
            for total, amount in zip(out, (amounts, None if once else times)):
                found = np.bincount(cells, amount, nodes * width)
                if joint:
                    found = found.reshape(-1, BINS, BINS)
                    total[:, 2 * k] += found.sum(axis=2)
                    total[:, 2 * k + 1] += found.sum(axis=1)
                else:
                    total[:, k] += found.reshape(-1, BINS)
    return out[:, :, : len(used)]


def grow_tree(columns: np.ndarray, target: np.ndarray, weight: np.ndarray, used: np.ndarray, edges: list[np.ndarray],
              depth: int, least: int, summed: Summed) -> tuple[tuple, np.ndarray]:
    """The tree that lowers the squared error most at each level, and the leaf of every row.

    ``columns`` holds the bins by feature; ``used`` lists the features that may
    split; a side needs a weight of ``least``.  Of two sibling nodes only the
    smaller one is counted, the other is what remains of their parent.
    """
    feature, threshold, left, value = np.array([-1]), np.zeros(1), np.zeros(1, np.int64), np.zeros(1)
    last = np.array([len(edges[f]) for f in used])
    splittable = np.arange(BINS)[None, :] < last[:, None]
    # Values are rounded to multiples of a tiny power of two, so that sums and differences of sums are exact in any order.
    values = weight * target
    unit = 2.0 ** (np.ceil(np.log2(summed(np.array([np.abs(values).sum()]))[0] + 1)) - 51)
    values = np.rint(values / unit) * unit
    pairs = [columns[pair[0]].astype(np.uint16) * BINS + (columns[pair[1]] if len(pair) > 1 else 0) for pair in np.split(used, range(2, len(used), 2))]
    place, open_ = np.zeros(columns.shape[1], np.int32), np.array([0])
    sums, counts = summed(histograms(columns, used, pairs, place, open_, values, weight, 1))
    value[0] = sums[0, 0].sum() / max(counts[0, 0].sum(), 1e-12)
    for level in range(depth):
        total, held = sums[:, 0].sum(axis=1), counts[:, 0].sum(axis=1)
        low, n = np.cumsum(sums, axis=2), np.cumsum(counts, axis=2)
        rest = held[:, None, None] - n
        allowed = (n >= max(least, 1e-9)) & (rest >= max(least, 1e-9)) & splittable
        gain = np.where(allowed, low**2 / np.maximum(n, 1e-12) + (total[:, None, None] - low) ** 2 / np.maximum(rest, 1e-12), -np.inf)
        gain = gain.reshape(len(open_), -1)
        best = gain.argmax(axis=1)
        better = np.flatnonzero(gain[np.arange(len(open_)), best] > total**2 / np.maximum(held, 1e-12) + 1e-9)
        if not len(better):
            break
        parents, (column, cut) = open_[better], np.divmod(best[better], BINS)
        first = len(feature) + 2 * np.arange(len(parents))
        feature[parents], left[parents] = used[column], first
        threshold[parents] = [edges[f][b] for f, b in zip(used[column], cut)]
        lower, fewer = low[better, column, cut], n[better, column, cut]
        upper, more = total[better] - lower, held[better] - fewer
        new = 2 * len(parents)
        # Rows of a node that stays whole stay there: no bin exceeds its cut.
        after, cuts, split = np.arange(len(feature)), np.full(len(feature), BINS), np.maximum(feature, 0) * columns.shape[1]
        after[parents], cuts[parents] = first, cut
        flat = columns.reshape(-1)
        for start in range(0, len(place), TOGETHER):
            at = place[start : start + TOGETHER]
            bins = flat.take(split.take(at) + np.arange(start, start + len(at)))
            place[start : start + TOGETHER] = after.take(at) + (bins > cuts.take(at))
        feature, left = np.append(feature, np.full(new, -1)), np.append(left, np.zeros(new, np.int64))
        threshold = np.append(threshold, np.zeros(new))
        value = np.append(value, np.column_stack([lower / fewer, upper / more]).ravel())
        open_ = np.arange(len(feature) - new, len(feature))
        if level + 1 == depth:
            break
        smaller = (more < fewer).astype(np.int64)
        slot = np.full(len(feature), -1)
        slot[first + smaller] = np.arange(len(parents))
        part = summed(histograms(columns, used, pairs, place, slot, values, weight, len(parents)))
        both = np.empty((2, len(parents), 2, len(used), BINS))
        both[:, np.arange(len(parents)), smaller] = part
        both[:, np.arange(len(parents)), 1 - smaller] = np.stack([sums[better], counts[better]]) - part
        sums, counts = both.reshape(2, new, len(used), BINS)
    return (feature, threshold, left, value), place


def binned(x: np.ndarray, edges: list[np.ndarray]) -> np.ndarray:
    """The bin of every value, by feature; missing ones come last."""
    x = np.where(np.isnan(x), np.inf, x)
    return np.stack([np.searchsorted(e, x[:, k], "left").astype(np.uint8) for k, e in enumerate(edges)])


def grow_model(columns: np.ndarray, label: np.ndarray, keys: np.ndarray, edges: list[np.ndarray], spec: TreeSpec, summed: Summed) -> Iterator[tuple]:
    """All trees of one model; boosted ones begin with the mean as a tree of its own."""
    boosted = spec.algorithm == "gbt"
    share = 1.0 if spec.feature_subset == "all" else float(spec.feature_subset)
    n, total = summed(np.array([len(label), label.sum()]))
    guess = np.full(len(label), total / max(n, 1) if boosted else 0.0)
    if boosted:
        yield np.array([-1]), np.zeros(1), np.zeros(1, np.int64), np.array([total / max(n, 1)])
    # How often a drawing with replacement takes a row: Poisson with the share of rows as its mean.
    times = np.cumsum(np.exp(-spec.subsample) * np.cumprod([1.0, *[spec.subsample / k for k in range(1, 12)]]))
    for tree in range(spec.trees):
        draw = _uniform(keys, spec.seed * 100_003 + tree)
        weight = (draw < spec.subsample if boosted else np.searchsorted(times, draw)).astype(np.uint8)
        features = np.random.default_rng((spec.seed, tree)).permutation(len(edges))[: max(1, round(share * len(edges)))]
        (feature, threshold, left, value), place = grow_tree(
            columns, label - guess, weight, np.sort(features), edges, spec.depth, spec.min_instances, summed)
        value = value * (spec.step if boosted else 1 / spec.trees)
        if boosted:
            guess += value[place]
        yield feature, threshold, left, value


def bin_edges(rows: DataFrame, segment: str, features: str) -> dict[str, list[np.ndarray]]:
    """Per segment, the values that part each feature into at most ``BINS`` bins of similar size."""
    shares = [k / BINS for k in range(1, BINS)]
    found = (
        rows.select(segment, F.posexplode(features).alias("at", "value")).where(~F.isnan("value") & F.col("value").isNotNull())
        .groupBy(segment, "at").agg(F.percentile_approx("value", shares, 10_000).alias("edges"), F.max("value").alias("most")).collect())
    width = 1 + max((r["at"] for r in found), default=-1)
    out: dict[str, list[np.ndarray]] = {}
    for r in found:
        edges = np.unique(r["edges"])
        out.setdefault(r[segment], [np.zeros(0)] * width)[r["at"]] = edges[edges < r["most"]]
    return out


def fit_trees(rows: DataFrame, features: str, label: str, edges: list[np.ndarray], spec: TreeSpec, tasks: int = 1) -> TreeModel:
    """Fit one model on ``rows``, dealt over ``tasks`` tasks that must find free cores at the same time."""
    def summed(values: np.ndarray) -> np.ndarray:
        if tasks == 1:
            return values
        parts = BarrierTaskContext.get().allGather(base64.b64encode(values.tobytes()).decode())
        return np.sum([np.frombuffer(base64.b64decode(p)) for p in parts], axis=0).reshape(values.shape)

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        x, y, keys = [np.zeros((len(edges), 0), np.uint8)], [np.zeros(0)], [np.zeros(0, np.int64)]
        for batch in batches:
            x.append(binned(np.asarray(batch["x"].flatten().fill_null(np.nan), float).reshape(-1, len(edges)), edges))
            y.append(np.asarray(batch["y"], float))
            keys.append(np.asarray(batch["key"]))
        first = tasks == 1 or BarrierTaskContext.get().partitionId() == 0
        columns = np.concatenate(x, axis=1)
        x.clear()
        for tree in grow_model(columns, np.concatenate(y), np.concatenate(keys).view(np.uint64), edges, spec, summed):
            if first:
                yield pa.record_batch([pa.array([part], kind) for part, kind in zip(tree, map(pa.list_, (pa.int32(), pa.float64(), pa.int32(), pa.float64())))],
                                      ["feature", "threshold", "left", "value"])

    given = rows.select(F.col(features).alias("x"), F.col(label).cast("double").alias("y"), F.xxhash64(features, label).alias("key"))
    return TreeModel([tuple(r) for r in given.repartition(tasks).mapInArrow(fit, TREE_SCHEMA, barrier=tasks > 1).collect()])
