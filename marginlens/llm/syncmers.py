"""Document fingerprints from closed syncmers over words.

A window of ``K`` words is an anchor if the word in it with the least hash is its
first or its last.  That depends on the window alone, so an edit moves only the
anchors it touches and equal passages give equal anchors wherever they stand.
The fingerprint keeps the anchors with the least hashes, a uniform sample over
the whole text, and two fingerprints estimate how alike the anchor sets are.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marginlens.llm.native import bind, words

#: Words in a window.
K = 3
#: Anchors in a fingerprint.
SIZE = 128
#: Blocks into which the order of ids is cut to find each document's successor.
BLOCKS = 1 << 14


def _anchors(text: Column, k: int, make: Callable[[Column, list[Column]], Column], whole: Callable[[Column], Column]) -> Column:
    """``make(place, word hashes)`` of every anchor; ``whole(word hashes)`` of a text of fewer than ``k`` words."""

    def windows(h: Column) -> Column:
        def anchor(i: Column) -> Column:
            inner = [F.get(h, i + j) for j in range(k)]
            return F.when(F.least(inner[0], inner[-1]) <= F.least(*inner), make(i, inner))

        short = F.filter(F.array(whole(h)), lambda _: F.size(h) > 0)
        return F.when(F.size(h) < k, short).otherwise(F.transform(F.sequence(F.lit(0), F.size(h) - k), anchor))

    return F.array_compact(bind(F.transform(words(text), lambda w: F.xxhash64(w)), windows))


def anchors(text: Column, k: int = K) -> Column:
    """The anchors of a text in order: array of (at, hash), ``at`` being the first word's place.

    Null and empty texts have none; a text of fewer than ``k`` words is one anchor.
    """
    make = lambda i, inner: F.struct(i.alias("at"), F.hash(*inner).alias("hash"))
    return _anchors(text, k, make, lambda h: F.struct(F.lit(0).alias("at"), F.hash(h).alias("hash")))


def sketch(text: Column, k: int = K, size: int = SIZE) -> Column:
    """The ``size`` least distinct anchor hashes of a text, ascending."""
    hashes = _anchors(text, k, lambda _, inner: F.hash(*inner), lambda h: F.hash(h))
    return F.slice(F.sort_array(F.array_distinct(hashes)), 1, size)


def likeness(a: Column, b: Column, size: int = SIZE) -> Column:
    """Estimated Jaccard similarity of two texts' anchors, from their sketches.

    It is the share of the ``size`` least hashes of both that lie in each; two
    empty sketches are alike.
    """
    least = F.slice(F.sort_array(F.array_union(a, b)), 1, size)
    both = F.size(F.array_intersect(least, F.array_intersect(a, b)))
    return F.when(F.size(least) == 0, 1.0).otherwise(both / F.size(least))


def as_text(sketch: Column) -> Column:
    """A sketch as eight hexadecimal digits an anchor."""
    return F.array_join(F.transform(sketch, lambda h: F.lpad(F.hex(h.cast("long").bitwiseAND(0xFFFFFFFF)), 8, "0")), "")


def ranges(df: DataFrame, id_col: str) -> Column:
    """The range in which an id lies, of BLOCKS that hold about equally many rows each; -1 for null."""
    listed = lambda values, kind: F.split(F.lit(",".join(map(str, values))), ",").cast(f"array<{kind}>")
    shares = listed((i / BLOCKS for i in range(1, BLOCKS)), "double")
    found = df.agg(F.percentile_approx(id_col, shares, 4 * BLOCKS)).first()[0]
    if not found:
        return F.lit(-1)
    cuts, value = listed(sorted(set(found)), df.schema[id_col].dataType.simpleString()), F.col(id_col)
    # Binary search for the number of cuts below the id.
    steps = F.array(*(F.lit(BLOCKS >> i) for i in range(1, BLOCKS.bit_length())))
    below = F.aggregate(steps, F.lit(0), lambda at, step: F.when(F.get(cuts, at + step - 1) < value, at + step).otherwise(at))
    return F.when(value.isNull(), -1).otherwise(below)


def with_next(df: DataFrame, id_col: str, value: Column, into: str) -> DataFrame:
    """``df`` with ``into``: ``value`` of the row next in ascending ``id_col``, the last taking the first's.

    Ids, which must be numbers, are cut into BLOCKS ranges of about equally many rows,
    however unevenly they lie.  Each range also gets the first row of the next one that
    has rows, so no task needs more than its own range.  Null ids come first; equal ids
    follow each other in an order that depends on their values.
    """
    block = ranges(df, id_col)
    order = Window.orderBy("block")
    # At most BLOCKS + 2 rows, whatever the table.
    heads = df.groupBy(block.alias("block")).agg(F.min(id_col).alias("head"))
    heads = heads.select("head", F.coalesce(F.lag("block").over(order), F.max("block").over(Window.partitionBy())).alias("earlier"))
    named = df.select(F.struct("*").alias("row"), F.col(id_col).alias("id"), block.alias("own"), value.alias("value"))
    sent = named.join(F.broadcast(heads), F.col("id").eqNullSafe(F.col("head")), "left")
    own, guest = F.struct(F.lit(0).alias("guest"), F.col("own").alias("block")), F.struct(F.lit(1).alias("guest"), F.col("earlier").alias("block"))
    sent = sent.select("row", "id", "value", F.explode(F.array_compact(F.array(own, F.when(F.col("earlier").isNotNull(), guest)))).alias("to"))
    within = Window.partitionBy("to.block").orderBy("to.guest", "id", "value")
    return sent.withColumn(into, F.lead("value").over(within)).where(F.col("to.guest") == 0).select("row.*", into)
