"""Interleaving sources so that every prefix of the corpus holds them at target weights.

Each source's documents, in a keyed random order, are cut into blocks of equal
text volume.  Block ``j`` of a source of weight ``w`` may be served from slot
``floor(j / w)`` on and must be by slot ``ceil((j + 1) / w)``; serving the
released block with the earliest deadline keeps every source less than one block
from its weighted share.  Weights are taken exactly, however long the corpus.  The
timetable is drawn up block by block; of a block it holds numbers only, no text.
"""

from __future__ import annotations

import heapq
import math
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Under this name go documents without a source, and those of sources without a weight.
OTHERS = "(others)"
#: Characters of text in a block.
BLOCK_CHARS = 1 << 16
#: Parts into which a source's order is cut, so that a large source is no single task.
PARTS = 4096


def timetable(weights: dict[str, float], blocks: dict[str, int]) -> pa.Table:
    """(source, block, release, deadline, slot) of every block, earliest deadline first.

    A source has ``blocks`` many; the slots it would need after those are free for
    others, but none of them is served before its release.
    """
    names = sorted(weights)
    exact = [Fraction(weights[name]) for name in names]
    scale = math.lcm(*(x.denominator for x in exact))
    shares = [int(x * scale) for x in exact]
    total = sum(shares)
    left = [blocks.get(name, 0) for name in names]
    served = [0] * len(names)
    out = np.empty((5, sum(left)), dtype=np.int64)
    waiting = [(0, i) for i in range(len(names)) if left[i]]
    ready: list[tuple[int, int, int]] = []
    slot = 0
    for n in range(out.shape[1]):
        if not ready:
            slot = max(slot, waiting[0][0])
        while waiting and waiting[0][0] <= slot:
            release, i = heapq.heappop(waiting)
            heapq.heappush(ready, (-(-(served[i] + 1) * total // shares[i]), i, release))
        deadline, i, release = heapq.heappop(ready)
        out[:, n] = i, served[i], release, deadline, slot
        served[i] += 1
        if served[i] < left[i]:
            heapq.heappush(waiting, (served[i] * total // shares[i], i))
        slot += 1
    source = pa.array(names, pa.string()).take(pa.array(out[0]))
    return pa.table({"source": source, **dict(zip(("block", "release", "deadline", "slot"), out[1:], strict=True))})


def volumes(df: DataFrame, source_col: str = "source", text_col: str = "text") -> dict[str, int]:
    """Characters of every source; one row a source is collected."""
    chars = F.sum(F.length(F.coalesce(text_col, F.lit(""))) + 1)
    return dict(df.groupBy(F.coalesce(source_col, F.lit(OTHERS)).alias("source")).agg(chars.alias("chars")).collect())


def tempered(sizes: dict[str, int], power: float = 0.5) -> dict[str, float]:
    """Target weights that lift small sources: volume to ``power``, normalised."""
    raised = {name: size**power for name, size in sizes.items()}
    return {name: x / sum(raised.values()) for name, x in raised.items()}


def mix(
    df: DataFrame,
    weights: dict[str, float],
    source_col: str = "source",
    text_col: str = "text",
    id_col: str = "doc_id",
    block_chars: int = BLOCK_CHARS,
    seed: int = 0,
) -> DataFrame:
    """``df`` with a column ``mix`` (source, block, release, deadline, slot, start).

    Ordered by ``mix.slot``, then ``mix.start``, the sources come at ``weights``.
    Sources not named there, null among them, are served together as one, which
    needs a weight under OTHERS; without one they get the smallest weight given.
    A document belongs to the block in which it starts.  Once a source has run out,
    slots may stay empty, so the others go on at the same ratio to each other.  No
    row is dropped or repeated; equal rows keep separate places.
    """
    spark = df.sparkSession
    row = F.struct(*(F.col(f"`{name}`") for name in df.columns)).alias("row")
    named = F.broadcast(spark.createDataFrame(pa.table({"named": pa.array(list(weights), pa.string())})))
    key = F.xxhash64(F.lit(seed), F.col(id_col), F.col(text_col))
    placed = df.select(
        row,
        F.col(source_col).cast("string").alias("own"),
        key.alias("key"),
        F.shiftrightunsigned(key, 52).cast("int").alias("part"),
        (F.length(F.coalesce(text_col, F.lit(""))) + 1).cast("long").alias("chars"),
    )
    placed = placed.join(named, placed["own"] == named["named"], "left").withColumn("source", F.coalesce("named", F.lit(OTHERS))).drop("own", "named")
    parts = placed.groupBy("source", "part").agg(F.sum("chars").alias("chars"))
    blocks = {name: -(-chars // block_chars) for name, chars in parts.groupBy("source").agg(F.sum("chars")).collect()}
    if OTHERS in blocks and OTHERS not in weights:
        weights = {**weights, OTHERS: min(weights.values(), default=1.0)}
    slots = spark.createDataFrame(timetable(weights, blocks))
    before = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    # At most PARTS rows a source, whatever the corpus, each with the places of the blocks that it touches.
    offsets = parts.select("source", "part", "chars", F.coalesce(F.sum("chars").over(before), F.lit(0)).alias("offset"))
    at = lambda x: F.floor(x / block_chars)
    touched = offsets.withColumn("block", F.explode(F.sequence(at(F.col("offset")), at(F.col("offset") + F.col("chars") - 1))))
    place = F.struct("block", "release", "deadline", "slot")
    offsets = touched.join(slots, ["source", "block"]).groupBy("source", "part", "offset").agg(F.sort_array(F.collect_list(place)).alias("places"))
    inside = Window.partitionBy("source", "part").orderBy("key").rowsBetween(Window.unboundedPreceding, -1)
    started = (
        placed.withColumn("inside", F.coalesce(F.sum("chars").over(inside), F.lit(0)))
        .join(offsets, ["source", "part"])
        .withColumn("start", F.col("offset") + F.col("inside"))
        .withColumn("place", F.get("places", (at(F.col("start")) - at(F.col("offset"))).cast("int")))
    )
    return started.select("row", F.struct("source", "place.*", "start").alias("mix")).select("row.*", "mix")
