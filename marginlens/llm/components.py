"""Connected components of a large graph: parts of it shrink to stars, then labels spread and shorten."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marginlens.session import materialize

#: Links that one task turns into stars.
LINKS = 1 << 20


def _stars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(node, component) of every node of the links in ``batches``, as far as these tell."""
    table = [(batch.column(0).to_numpy(), batch.column(1).to_numpy()) for batch in batches]
    if not table:
        return
    a, b = map(np.concatenate, zip(*table, strict=True))
    nodes, places = np.unique(np.concatenate([a, b]), return_inverse=True)
    x, y = places[: len(a)], places[len(a) :]
    least, before = np.arange(len(nodes)), None
    while before is None or (least != before).any():
        before = least.copy()
        low = np.minimum(before[x], before[y])
        np.minimum.at(least, before[x], low)
        np.minimum.at(least, before[y], low)
        while (least[least] != least).any():
            least = least[least]
    yield pa.RecordBatch.from_arrays([pa.array(nodes), pa.array(nodes[least])], names=["node", "component"])


def components(links: DataFrame) -> DataFrame:
    """(node, component) of every node of ``links`` (a, b), the component being its least node.

    Tasks first turn up to LINKS links each into stars.  If that took several, each
    round then joins every node's neighbours to the least among them, which halves
    the distances at least every other round; a table is written between rounds.
    """
    tasks = -(-links.count() // LINKS) or 1
    stars = materialize(links.select(F.col("a").cast("long"), F.col("b").cast("long")).where("a <> b").repartition(tasks).mapInArrow(_stars, "node long, component long"))
    if tasks == 1:
        return stars
    both = lambda df: df.union(df.select("b", "a")).toDF("a", "b")
    state = lambda df: df.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
    edges = stars.toDF("a", "b").where("a <> b").distinct()
    before = state(edges)
    while True:
        # Greater neighbours of a node move to its least neighbour or itself, then lesser ones do.
        near = both(edges)
        least = near.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
        down = near.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        best = down.groupBy("a").agg(F.min("b").alias("least"))
        met = down.join(best, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).union(best)
        edges = materialize(met.where("a <> b").distinct())
        if (after := state(edges)) == before:
            return edges.toDF("node", "component").union(edges.select("b", "b").distinct())
        before = after
