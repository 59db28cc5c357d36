"""Merkle trees over tables: digests that prove what a dataset held, row by row.

The nodes of a level stand in one string of hexadecimal digests.  A block of
BLOCK neighbouring nodes holds its levels as such strings, so a parent is the digest
of a substring and a node's siblings are the substrings beside it.  Block roots are
the nodes of the next round, until one is left in every tree.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marginlens.functions.ranking import running_totals
from marginlens.session import materialize

#: Neighbouring nodes under one parent.
FANOUT = 8
#: Levels that one round adds, and so the nodes in a block.
LEVELS = 3
BLOCK = FANOUT**LEVELS
#: Characters of a digest.
HEX = 64


def leaf(columns: Sequence[Column]) -> Column:
    """SHA-256 of a row: each value as its UTF-8 byte count, a colon and the value; ``-`` if null."""
    texts = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*(F.when(t.isNull(), "-").otherwise(F.concat(F.octet_length(t), F.lit(":"), t)) for t in texts)), 256)


def _parents(level: Column) -> Column:
    width = FANOUT * HEX
    runs = F.sequence(F.lit(0), F.ceil(F.octet_length(level) / width).cast("int") - 1)
    return F.array_join(F.transform(runs, lambda i: F.sha2(F.substring(level, i * width + 1, F.lit(width)), 256)), "").cast("binary")


def _beside(level: Column, at: Column) -> Column:
    """The siblings left and right of the node ``at`` of a level."""
    first = at - at % FANOUT
    cut = lambda start, nodes: F.substring(level, start * HEX + 1, nodes * HEX).cast("string")
    return F.struct(cut(first, at - first).alias("left"), cut(at + 1, first + FANOUT - 1 - at).alias("right"))


def _blocks(nodes: DataFrame) -> DataFrame:
    """Blocks of ``nodes`` (tree, at, node, row): what they hold, their levels, the path above them and the tree's root."""
    held = F.sort_array(F.collect_list(F.struct("at", "node", "row"))).alias("held")
    blocks = materialize(nodes.groupBy("tree", F.floor(F.col("at") / BLOCK).alias("block")).agg(held))
    blocks = blocks.join(blocks.groupBy("tree").agg((F.max("block") > 0).alias("more")), "tree")
    blocks = blocks.withColumn("level0", F.array_join("held.node", "").cast("binary"))
    for i in range(LEVELS):
        # A tree that fits in one block ends where one node is left.
        ends = ~F.col("more") & (F.octet_length(f"level{i}") == HEX)
        blocks = blocks.withColumn(f"level{i + 1}", F.when(~ends, _parents(F.col(f"level{i}"))))
    top = F.coalesce(*(f"level{i}" for i in range(LEVELS, -1, -1))).cast("string")
    blocks = materialize(blocks.withColumn("top", top))
    if blocks.where("more").isEmpty():
        return blocks.withColumns({"root": F.col("top"), "above": F.array().cast("array<struct<left:string,right:string>>")})
    upper = _proved(_blocks(blocks.select("tree", F.col("block").alias("at"), F.col("top").alias("node"), F.struct("tree", "block").alias("row"))))
    return blocks.join(upper.select("row.*", "root", F.col("path").alias("above")), ["tree", "block"])


def _proved(blocks: DataFrame, *columns: str) -> DataFrame:
    """(row, path, root, *columns) of every node that ``blocks`` hold."""

    def path(member: Column) -> Column:
        at = (member["at"] % BLOCK).cast("int")
        own = (F.when(F.col(f"level{i + 1}").isNotNull(), _beside(F.col(f"level{i}"), F.floor(at / FANOUT**i).cast("int"))) for i in range(LEVELS))
        return F.concat(F.array_compact(F.array(*own)), F.col("above"))

    proved = F.transform("held", lambda m: F.struct(m["row"].alias("row"), path(m).alias("path")))
    return blocks.select("root", *columns, F.explode(proved).alias("of")).select("of.row", "of.path", "root", *columns)


def _trees(df: DataFrame, within: list[str], order: list[Column], node: str) -> DataFrame:
    """The blocks of one tree for each value of ``within``, known by a struct, in which nulls are equal."""
    tree = F.struct(*within) if within else F.struct(F.lit(0).alias("all"))
    placed = running_totals(df, order, {"_place": F.lit(1)}, within)
    return _blocks(placed.select(tree.alias("tree"), (F.col("_place") - 1).alias("at"), F.col(node).alias("node"), F.struct(*df.columns).alias("row")))


def prove(leaves: DataFrame, node: str, tree: str, order: str) -> DataFrame:
    """(row, subroot, root, path) of every row of ``leaves``, whose digest is in the column ``node``.

    Rows with the same ``tree`` form one, ascending by ``order`` (null first, equal
    ones by digest); every FANOUT neighbours become their common digest until one is
    left, the subroot.  Subroots, ascending by ``tree`` (null first), likewise give the
    root.  ``path`` holds what stands left and right of the row's node on each level
    from its leaf to the root; ``fold`` follows it.  Repeated rows are leaves of their
    own.  A table without rows gives none.  Blocks hold whole rows, so bring digests
    and keys, not texts.
    """
    blocks = _trees(leaves, [tree], [F.col(order).asc_nulls_first(), F.col(node)], node)
    subroots = blocks.groupBy("tree").agg(F.first("root").alias("subroot")).select(F.col(f"tree.{tree}").alias("name"), "subroot")
    upper = _proved(_trees(subroots, [], [F.col("name").asc_nulls_first()], "subroot"))
    upper = upper.select(F.struct(F.col("row.name").alias(tree)).alias("tree"), F.col("root").alias("whole"), F.col("path").alias("outer"))
    joined = blocks.join(upper, "tree").withColumn("above", F.concat("above", "outer"))
    return _proved(joined, "whole").select("row", F.col("root").alias("subroot"), F.col("whole").alias("root"), "path")


def fold(node: Column, path: Column) -> Column:
    """The root that follows from a leaf's digest and its path: the tree's own only if the row is unchanged."""
    return F.aggregate(path, node, lambda below, beside: F.sha2(F.concat(beside["left"], below, beside["right"]), 256))


def siblings_digest(path: Column) -> Column:
    """One digest of all siblings on a path, level by level."""
    return F.sha2(F.array_join(F.transform(path, lambda beside: F.concat(beside["left"], beside["right"])), ""), 256)
