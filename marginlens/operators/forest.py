"""A random forest fitted on counts, so that its cost hardly depends on memory.

Trees only ask on which side of a few thresholds a value lies.  Rows are therefore
reduced to the number of thresholds below each of their values, and equal ones are
counted.  A bootstrap sample takes a row a Poisson(1) number of times, and n equal
rows together a Poisson(n) number of times.

The trees grow a level at a time, all at once: tasks count the classes in their rows
for every open node, the counts of a tree meet in one group that picks its splits,
and the driver holds the splits alone.  Draws follow from the seed and the rows, so
neither the order nor the partitions of the input matter.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marginlens.session import materialize

BINS = 32
CANDIDATES = 2
#: Distinct rows that are drawn and counted together; small enough for a processor's cache.
BLOCK_ROWS = 1 << 15
#: A task counts no more blocks than this on average.
TASK_BLOCKS = 64
#: Up to so many equal rows are drawn one by one, which is faster.
DRAWN_SINGLY = 16
#: 32-bit numbers from which on a Poisson(1) draw is at least 1, 2, and so on.
POISSON_STEPS = (np.cumsum(np.exp(-1) / np.cumprod([1, *range(1, 13)])) * 2**32).astype(np.uint32)
#: The draw by the upper half of a number, or UNSETTLED where the lower half matters too.
UNSETTLED = 255
POISSON_DRAWS = np.searchsorted(POISSON_STEPS, np.arange(1 << 16, dtype=np.uint32) << 16, side="right").astype(np.uint8)
POISSON_DRAWS[POISSON_STEPS >> 16] = UNSETTLED
#: With so many nodes, each row's feature is looked up; with fewer, going through the nodes is faster.
LOOKED_UP = 16


@dataclass
class Forest:
    """Binary trees in heap order: the children of node i are 2i + 1 and 2i + 2.

    A value goes left if no more than ``cut`` of its feature's ``thresholds`` lie
    below it.  ``share`` is the part of class 1; ``decrease`` is what a split takes off
    the Gini impurity, times the rows that reach it.
    """

    thresholds: list[np.ndarray]
    feature: np.ndarray
    cut: np.ndarray
    share: np.ndarray
    decrease: np.ndarray

    @property
    def depth(self) -> int:
        return (self.share.shape[1] + 1).bit_length() - 2

    def importances(self) -> np.ndarray:
        """Each feature's decrease in impurity, as a share of its tree's, over all trees; 0 if no tree splits."""
        features = range(len(self.thresholds))
        by_tree = np.stack([np.where(self.feature == f, self.decrease, 0).sum(axis=1) for f in features], axis=1)
        whole = by_tree.sum(axis=1, keepdims=True)
        sums = np.divide(by_tree, whole, out=np.zeros_like(by_tree), where=whole > 0).sum(axis=0)
        return sums / (sums.sum() or 1.0)

    def probability(self, values: list[np.ndarray]) -> np.ndarray:
        """The mean over the trees of the class-1 share where each row ends."""
        bins = binned(values, self.thresholds)
        total = np.zeros(len(values[0]))
        for feature, cut, share in zip(self.feature, self.cut, self.share):
            total += share[2**self.depth - 1 :][_reached(bins, feature, cut, self.depth)]
        return total / len(self.share)


def binned(values: list[np.ndarray], thresholds: list[np.ndarray]) -> np.ndarray:
    """For each feature how many of its thresholds lie below each value."""
    return np.stack([np.searchsorted(t, v).astype(np.uint8) for v, t in zip(values, thresholds)])


def _asked(bins: np.ndarray, node: np.ndarray, feature: np.ndarray) -> np.ndarray:
    """Each row's bin of the feature that ``feature`` names for its node."""
    if len(feature) >= LOOKED_UP:
        rows = bins.shape[1]
        at = (feature.astype(np.intp) * rows)[node]
        at += np.arange(rows)
        return bins.ravel()[at]
    asked = np.zeros(len(node), np.uint8)
    for i, f in enumerate(feature):
        asked |= bins[f] & np.negative((node == i).view(np.uint8))
    return asked


def _reached(bins: np.ndarray, feature: np.ndarray, cut: np.ndarray, depth: int) -> np.ndarray:
    """The node, counted from the left, that each row reaches at ``depth``."""
    node = np.zeros(bins.shape[1], np.uint8)
    for level in range(depth):
        right = np.zeros(len(node), bool)
        for i in range(2**level):
            at = 2**level - 1 + i
            if cut[at] < BINS - 1:
                right |= (node == i) & (bins[feature[at]] > cut[at])
        node = node * 2 + right
    return node


def _poisson(rng: np.random.Generator, counts: np.ndarray) -> np.ndarray:
    """A Poisson draw with each of ``counts`` as its mean."""
    few = counts <= DRAWN_SINGLY
    if few.all():
        return _drawn_singly(rng, counts)
    drawn = np.zeros(len(counts))
    if few.any():
        drawn[few] = _drawn_singly(rng, counts[few])
    drawn[~few] = rng.poisson(counts[~few])
    return drawn


def _drawn_singly(rng: np.random.Generator, copies: np.ndarray) -> np.ndarray:
    """The sums of ``copies`` Poisson(1) draws."""
    ends = np.cumsum(copies)
    numbers = rng.bit_generator.random_raw(-(-int(ends[-1]) // 2)).view(np.uint32)[: ends[-1]]
    single = POISSON_DRAWS[numbers >> 16]
    unsettled = np.flatnonzero(single == UNSETTLED)
    single[unsettled] = np.searchsorted(POISSON_STEPS, numbers[unsettled], side="right")
    if len(single) == len(copies):
        return single.astype(float)
    return np.diff(np.cumsum(single, dtype=np.int64)[ends - 1], prepend=0).astype(float)


def _thresholds(train: DataFrame, features: tuple[str, ...]) -> list[np.ndarray]:
    """Up to BINS - 1 thresholds a feature, with about as many rows between any two.

    Values are rounded to 12 binary places first, so that few different ones remain to be counted.
    """

    def rounded(name: str) -> Column:
        unit = F.pow(F.lit(2.0), F.floor(F.log2(F.abs(F.col(name)))) - 11)
        return F.coalesce(F.rint(F.col(name) / unit) * unit, F.col(name))

    parts = [i / BINS for i in range(1, BINS)]
    found = train.agg(*(F.percentile(rounded(f), parts).alias(f) for f in features)).first()
    return [np.unique(found[f]) for f in features]


def _blocks(train: DataFrame, features: tuple[str, ...], label: str, thresholds: list[np.ndarray], tasks: int) -> DataFrame:
    """The different rows with their counts, in blocks that follow from the rows alone."""

    def codes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            *values, y = (c.to_numpy(zero_copy_only=False) for c in batch.columns)
            code = y.astype(np.int64)
            for b in binned(values, thresholds):
                code = code * BINS + b
            yield pa.record_batch({"code": code})

    rows = train.select(*(F.col(f).cast("double") for f in features), F.col(label).cast("int"))
    counted = materialize(rows.mapInArrow(codes, "code long").groupBy("code").agg(F.count(F.lit(1)).alias("n")))
    blocks = -(-counted.count() // BLOCK_ROWS)
    block = F.pmod(F.xxhash64("code"), F.lit(blocks)).alias("block")
    listed = counted.groupBy(block).agg(F.sort_array(F.collect_list(F.struct("code", "n"))).alias("rows"))
    return materialize(listed.repartition(min(blocks, max(tasks, blocks // TASK_BLOCKS))))


def _splits(counts: np.ndarray, candidates: np.ndarray) -> dict[str, np.ndarray]:
    """The best split of every node from ``counts`` by node, candidate, bin and class.

    A node that no split improves sends all its rows to the left.
    """
    gini = lambda n: 1 - (n**2).sum(axis=-1) / np.maximum(n.sum(axis=-1), 1) ** 2
    left = counts.cumsum(axis=2)
    whole = left[:, :, -1:]
    right = whole - left
    rows = np.maximum(whole.sum(axis=-1), 1)
    gain = gini(whole) - (left.sum(axis=-1) * gini(left) + right.sum(axis=-1) * gini(right)) / rows
    nodes = np.arange(len(counts))
    best = gain.reshape(len(counts), -1).argmax(axis=1)
    which, cut = np.divmod(best, BINS)
    gain = gain[nodes, which, cut]
    cut = np.where(gain > 1e-12, cut, BINS - 1)
    sides = {"left": left[nodes, which, cut], "right": right[nodes, which, cut]}
    found = {f"{side}_{c}": n[:, c] for side, n in sides.items() for c in (0, 1)}
    return {"node": nodes, "feature": candidates[nodes, which], "cut": cut, "gain": gain} | found


SPLIT_SCHEMA = "tree int, node int, feature int, cut int, gain double, left_0 double, left_1 double, right_0 double, right_1 double"


def _grown(blocks: DataFrame, forest: Forest, candidates: np.ndarray, level: int, seed: int) -> pd.DataFrame:
    """The best split of every node at ``level`` of every tree."""
    trees, nodes, features = len(candidates), 2**level, len(forest.thresholds)
    feature, cut = forest.feature, forest.cut

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((trees, CANDIDATES, nodes * BINS * 2))
        for batch in batches:
            for block, rows in zip(batch["block"].to_pylist(), batch["rows"]):
                code, n = (rows.values.field(c).to_numpy() for c in ("code", "n"))
                bins = np.stack([(code >> 5 * (features - 1 - f) & BINS - 1).astype(np.uint8) for f in range(features)])
                y = (code >> 5 * features).astype(np.uint16)
                for tree in range(trees):
                    drawn = _poisson(np.random.default_rng((seed, tree, block)), n)
                    node = _reached(bins, feature[tree], cut[tree], level)
                    cell = node * np.uint16(BINS * 2) + y
                    for c in range(CANDIDATES):
                        asked = _asked(bins, node, candidates[tree, :, c])
                        counts[tree, c] += np.bincount(cell + asked * np.uint16(2), drawn, nodes * BINS * 2)
        if counts.any():
            yield pa.record_batch({"tree": pa.array(range(trees), pa.int32()), "counts": [c.tobytes() for c in counts]})

    def split(key: tuple, parts: pd.DataFrame) -> pd.DataFrame:
        counts = sum(np.frombuffer(c) for c in parts["counts"]).reshape(CANDIDATES, nodes, BINS, 2).transpose(1, 0, 2, 3)
        return pd.DataFrame({"tree": key[0], **_splits(counts, candidates[key[0]])})

    counted = blocks.mapInArrow(count, "tree int, counts binary")
    return counted.groupBy("tree").applyInPandas(split, SPLIT_SCHEMA).toPandas()


def fit(train: DataFrame, features: tuple[str, ...], label: str, trees: int, depth: int, seed: int, tasks: int) -> Forest:
    """``trees`` Gini trees of at most ``depth`` levels of splits, each on a bootstrap sample.

    ``label`` is 0 or 1.  Every node picks the best split of CANDIDATES random
    features.  The counting is shared by ``tasks`` tasks, or more if there are many rows;
    that does not touch the result.
    """
    thresholds = _thresholds(train, features)
    blocks = _blocks(train, features, label, thresholds, tasks)
    inner, every = 2**depth - 1, 2 ** (depth + 1) - 1
    forest = Forest(
        thresholds, np.zeros((trees, inner), np.uint8), np.full((trees, inner), BINS - 1, np.uint8), np.zeros((trees, every)), np.zeros((trees, inner))
    )
    rng = np.random.default_rng(seed)
    for level in range(depth):
        candidates = rng.permuted(np.tile(np.arange(len(features)), (trees, 2**level, 1)), axis=2)[:, :, :CANDIDATES]
        found = _grown(blocks, forest, candidates, level, seed)
        tree, at = found["tree"].to_numpy(), found["node"].to_numpy() + 2**level - 1
        left, right = (found[[f"{side}_0", f"{side}_1"]].to_numpy() for side in ("left", "right"))
        if level == 0:
            forest.share[tree, 0] = left[:, 1] + right[:, 1]
            forest.share[tree, 0] /= np.maximum((left + right).sum(axis=1), 1)
        splits = found["cut"].to_numpy() < BINS - 1
        if level:
            # Below a node that was not split there is nothing to split either.
            splits &= forest.cut[tree, (at - 1) // 2] < BINS - 1
        forest.feature[tree, at] = found["feature"]
        forest.cut[tree, at] = np.where(splits, found["cut"], BINS - 1)
        forest.decrease[tree, at] = np.where(splits, found["gain"] * (left + right).sum(axis=1), 0)
        for side, n in ((1, left), (2, right)):
            share = n[:, 1] / np.maximum(n.sum(axis=1), 1)
            forest.share[tree, 2 * at + side] = np.where(splits, share, forest.share[tree, at])
    return forest


def predict(forest: Forest, rows: DataFrame, features: tuple[str, ...], keep: tuple[str, ...]) -> DataFrame:
    """The columns ``keep`` of every row and its ``probability`` of class 1."""
    kept = rows.select(*keep)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = [c.to_numpy(zero_copy_only=False) for c in batch.columns[len(keep) :]]
            yield pa.record_batch([*batch.columns[: len(keep)], pa.array(forest.probability(values))], [*keep, "probability"])

    asked = kept.columns + [f"_{f}" for f in features]
    inputs = rows.select(*keep, *(F.col(f).cast("double").alias(f"_{f}") for f in features)).toDF(*asked)
    return inputs.mapInArrow(score, T.StructType([*kept.schema.fields, T.StructField("probability", T.DoubleType())]))
