"""Groups of near-duplicate documents: a Jaccard join of word shingles by PartEnum signatures.

Sets are compared within bands of equal size.  The hashed shingle domain of a band
is cut into groups of six parts, so many that in two sets of the band that are
similar enough some group differs in four parts at most.  A signature is what a set
holds in two parts of a group; all pairs of parts are enumerated, so such sets share
one.  Of signatures that the same sets share, one is kept.  Sets with a common signature are first compared with a few hubs of it, again
and again while that links many.  Where different groups of documents still meet in a
signature, sketches tell which of its members may be alike.  Those who hang together
that way are then compared with each other, tile by tile, where their sets are.  No step
writes more rows than a few for every member of a signature.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marginlens.llm.components import components
from marginlens.llm.native import free_name
from marginlens.llm.shared_keys import Entries, bucket_count, repeated
from marginlens.llm.word_hashes import hashed_words, mixed, windows
from marginlens.session import materialize

#: Words in a shingle.
SHINGLE = 5
#: Percent of the union that two linked sets have in common at least.
PERCENT = 75
#: Parts of a group, of which two make a signature.
PARTS = 6
PAIRS = np.array(list(combinations(range(PARTS), 2)))
#: Groups from which signatures are made.  Where a band has more, a similar pair fails
#: in any one of them with a chance under 0.2, so in all of them under one in a million.
GROUPS = 9
#: Hubs of a signature that its other members are compared with in a round.
HUBS = 6
#: Rounds with hubs go on while one links at least this share of what those before it did; tiles find the rest.
WORTHWHILE = 0.1
#: Members of a signature in a tile.  Larger signatures are compared tile by tile.
TILE = 1024
#: Bits of a set's sketch.  Two sets agree in a share (1 + similarity) / 2 of them.
BITS = 512
#: Standard deviations below the expected agreement at which a pair is not compared in full.
DEVIATIONS = 5.5


def shingles(words: np.ndarray, size: int = SHINGLE) -> np.ndarray:
    """The distinct hashed shingles of a text's word hashes; a shorter text is one shingle."""
    if len(words) == 0:
        return words
    found = np.sort(windows(words, min(size, len(words))))
    return found[np.append(True, found[1:] != found[:-1])]


def bands(size: int, percent: int = PERCENT) -> list[int]:
    """The size bands, each twice as wide as the last, in which a set may meet a similar one."""
    own = size.bit_length()
    return [own, own + 1] if 100 * size >= percent * (1 << own) else [own]


def signatures(items: np.ndarray, percent: int = PERCENT) -> np.ndarray:
    """The signatures of a set of hashes; the empty set has none."""
    out = []
    for band in bands(len(items), percent) if len(items) else []:
        differing = (1 << band) * 2 * (100 - percent) // (100 + percent)
        groups = math.ceil((differing + 1) / (PARTS - 1))
        # Few items may all lie in differing parts, so small sets are cut in several ways.
        for seed in range(1 if groups > 2 else 3):
            spread = mixed(items + np.uint64(band * 8 + seed))
            part = spread % np.uint64(groups * PARTS)
            near = part < min(groups, GROUPS) * PARTS
            part, held = part[near].astype(np.int64), mixed(spread[near])
            order = np.argsort(part, kind="stable")
            bounds = np.searchsorted(part[order], np.arange(min(groups, GROUPS) * PARTS + 1))
            sums = np.append(np.uint64(0), np.cumsum(held[order], dtype=np.uint64))
            content = (sums[bounds[1:]] - sums[bounds[:-1]]).reshape(-1, PARTS)
            count = np.diff(bounds).reshape(-1, PARTS)
            place = np.arange(len(content), dtype=np.uint64)[:, None] * np.uint64(64) + np.arange(len(PAIRS), dtype=np.uint64)
            both = mixed(content[:, PAIRS[:, 0]] + mixed(content[:, PAIRS[:, 1]] + place + np.uint64((band * 8 + seed) << 32)))
            # Two items say little in a large set: a passage that many texts share has as many.
            out.append(both[count[:, PAIRS].sum(axis=2) > (2 if groups > GROUPS else 0)])
    return np.concatenate(out) if out else np.empty(0, dtype=np.uint64)


_DRAWS = mixed(np.arange(1, BITS + 1, dtype=np.uint64)) | np.uint64(1)


def sketch(items: np.ndarray) -> np.ndarray:
    """One bit of the least item under each of BITS orders, as 64-bit numbers."""
    least = np.full(BITS, np.iinfo(np.uint64).max)
    for start in range(0, len(items), 1024):
        least = np.minimum(least, (items[start : start + 1024, None] * _DRAWS).min(axis=0))
    return np.packbits(mixed(least) >> np.uint64(63) > 0).view(np.int64)


def _most_differing(percent: int) -> int:
    """Bits in which the sketches of a pair may differ for the similarity to be credible."""
    share = (1 + percent / 100) / 2
    return int(BITS - BITS * share + DEVIATIONS * math.sqrt(BITS * share * (1 - share)))


def _forest(a: np.ndarray, b: np.ndarray, roots: dict[int, int]) -> list[tuple[int, int]]:
    """Those of the pairs that join two trees of ``roots``, which they then link."""

    def root(x: int) -> int:
        while (up := roots.setdefault(x, x)) != x:
            roots[x] = x = roots[up]
        return x

    kept = []
    for x, y in zip(a.tolist(), b.tolist(), strict=True):
        if (rx := root(x)) != (ry := root(y)):
            roots[rx] = ry
            kept.append((x, y))
    return kept


def _apart(a: int, b: int, roots: dict[int, int]) -> bool:
    """Whether two nodes are in different trees."""
    while (up := roots.get(a, a)) != a:
        a = up
    while (up := roots.get(b, b)) != b:
        b = up
    return a != b


def _telling(members: DataFrame) -> DataFrame:
    """``members`` (key, owner) without the keys that have just the owners of another key, so lead to the same pairs."""
    held = members.groupBy("key").agg(F.count("*").alias("n"), F.min("owner").alias("least"), F.max("owner").alias("most"), F.bit_xor(F.xxhash64("owner")).alias("all"))
    return members.join(held.where("n > 1").groupBy("n", "least", "most", "all").agg(F.min("key").alias("key")).select("key"), "key", "left_semi")


def _nearest(named: DataFrame, turn: int, percent: int) -> DataFrame:
    """(a, b): every member of an open signature with the hub of another group that its sketch is closest to, if credibly alike.

    ``named`` holds (key, owner, group, size, sketch).  Hubs and members are compared
    where they meet, so only one pair a member leaves.
    """
    order = lambda i: F.xxhash64("owner", F.lit(HUBS * turn + i))
    # Dealt out once by signature; to find the hubs and to meet them needs no other shuffle.
    named = named.select("key", "owner", "group", "size", "sketch").repartition("key")
    hubs = named.groupBy("key").agg(
        F.array(*(F.min_by(F.struct("owner", "group", "size", "sketch"), order(i)) for i in range(HUBS))).alias("hubs"),
        (F.min("group") != F.max("group")).alias("open"),
    )
    met = named.join(hubs.where("open").select("key", "hubs"), "key")

    def differing(hub):
        bits = sum(F.bit_count(F.col("sketch")[i].bitwiseXOR(hub["sketch"][i])) for i in range(BITS // 64))
        alike = (hub["group"] != F.col("group")) & (100 * F.least(hub["size"], "size") >= percent * F.greatest(hub["size"], "size"))
        return F.when(alike & (bits <= _most_differing(percent)), F.struct(bits.alias("bits"), hub["owner"].alias("hub")))

    near = met.select("owner", F.array_min(F.transform("hubs", differing)).alias("near")).where("near IS NOT NULL")
    best = near.groupBy("owner").agg(F.min("near")["hub"].alias("hub"))
    return best.select(F.least("owner", "hub").alias("a"), F.greatest("owner", "hub").alias("b")).distinct()


def _tiles(members: DataFrame) -> DataFrame:
    """``members`` (key, owner, ...) of every key dealt to tiles, so that any two of a key meet in one (key, low, high)."""
    tiles = members.groupBy("key").agg(F.ceil(F.count("*") / TILE).alias("tiles"))
    dealt = members.join(tiles, "key").withColumn("tile", F.pmod(F.xxhash64("owner"), "tiles"))
    met = dealt.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("tiles") - 1)))
    return met.select("*", F.least("tile", "other").alias("low"), F.greatest("tile", "other").alias("high")).drop("tiles", "other")


def _linked(members: DataFrame, percent: int, exact: bool) -> DataFrame:
    """(a, b) that connect what the pairs of different groups with a common key connect, credible or ``exact`` ones.

    ``members`` holds (key, owner, group, size, sketch) and, for exact pairs, ``items``.
    Every tile returns a forest, fewer pairs than it has members.
    """
    limit, buckets = _most_differing(percent), bucket_count(members.sparkSession)

    def similar(x: np.ndarray, y: np.ndarray) -> bool:
        common = len(x) + len(y) - len(np.union1d(x, y))
        return 100 * common >= percent * (len(x) + len(y) - common)

    def compare(table: pa.Table) -> pa.Table:
        names = ("key", "low", "high", "tile", "owner", "group", "size")
        order = np.lexsort(tuple(table[name].to_numpy() for name in ("tile", "high", "low", "key")))
        key, low, high, tile, owner, group, size = (table[name].to_numpy()[order] for name in names)
        # Bits are counted in unsigned numbers; of signed ones numpy takes the absolute value.
        bits = table["sketch"].combine_chunks().flatten().to_numpy().view(np.uint64).reshape(-1, BITS // 64)[order]
        sets = [np.frombuffer(v, dtype=np.uint64) for v in table["items"].take(pa.array(order)).to_pylist()] if exact else []
        new = np.append(True, (key[1:] != key[:-1]) | (low[1:] != low[:-1]) | (high[1:] != high[:-1]))
        starts = np.flatnonzero(new)
        found, roots = [], {}
        for start, end in zip(starts.tolist(), np.append(starts[1:], len(key)).tolist(), strict=True):
            same = low[start] == high[start]
            middle = end if same else start + int(np.searchsorted(tile[start:end], high[start]))
            for first in range(start, middle, 128):
                x, y = slice(first, min(first + 128, middle)), slice(first if same else middle, end)
                near = (group[x, None] != group[y]) & (100 * np.minimum(size[x, None], size[y]) >= percent * np.maximum(size[x, None], size[y]))
                i, j = np.nonzero(near)
                close = np.bitwise_count(bits[x][i] ^ bits[y][j]).sum(axis=1, dtype=np.int64) <= limit
                i, j = i[close] + x.start, j[close] + y.start
                if not exact:
                    found += _forest(owner[i], owner[j], roots)
                    continue
                for p, q in zip(i.tolist(), j.tolist(), strict=True):
                    # Documents that are already connected need not be compared.
                    a, b = int(group[p]), int(group[q])
                    if _apart(a, b, roots) and similar(sets[p], sets[q]):
                        _forest(np.array([a]), np.array([b]), roots)
                        found.append((int(owner[p]), int(owner[q])))
        pairs = np.array(found, dtype=np.int64).reshape(-1, 2)
        return pa.table({"a": pairs.min(axis=1, initial=np.iinfo(np.int64).max), "b": pairs.max(axis=1, initial=np.iinfo(np.int64).min)})

    bucket = F.pmod(F.xxhash64("key", "low", "high"), F.lit(buckets)).alias("bucket")
    return _tiles(members).select(bucket, "*").groupBy("bucket").applyInArrow(compare, "a long, b long")


def _sets(texts: list[str | None]) -> Iterator[np.ndarray]:
    return map(shingles, hashed_words([(text or "").encode().lower() for text in texts]))


def _signed(documents: DataFrame) -> DataFrame:
    """(id, key, n_shingles, content, signatures): content tells equal sets."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, contents, signed = [], [], []
            for items in _sets(batch.column(2).to_pylist()):
                sizes.append(len(items))
                contents.append(int(mixed(np.add.reduce(mixed(items), keepdims=True)).view(np.int64)[0]) if len(items) else None)
                signed.append(signatures(items).tobytes())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(sizes, pa.int64()), pa.array(contents, pa.int64()), pa.array(signed, pa.binary())],
                names=["id", "key", "n_shingles", "content", "signatures"],
            )

    kind = documents.schema["id"].dataType.simpleString()
    return documents.mapInArrow(run, f"id {kind}, key long, n_shingles long, content long, signatures binary")


def _entries(batch: pa.RecordBatch) -> Iterator[Entries]:
    for owner, signed in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
        keys = np.frombuffer(signed, dtype=np.uint64)
        yield keys, np.full(len(keys), owner), np.zeros(len(keys), dtype=np.int32), np.ones(len(keys), dtype=bool)


def _similar(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose sets have at least ``percent`` of their union in common."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(batch.column(2), batch.column(3), strict=True):
                both = np.sort(np.concatenate([np.frombuffer(v.as_buffer(), dtype=np.uint64) for v in (x, y)]))
                common = int((both[1:] == both[:-1]).sum())
                keep.append(100 * common >= percent * (len(both) - common))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1)], names=["a", "b"]).filter(pa.array(keep, pa.bool_()))

    side = lambda name: sets.select(F.col("key").alias(name), F.col("items").alias(f"{name}_items"))
    return pairs.join(side("a"), "a").join(side("b"), "b").select("a", "b", "a_items", "b_items").mapInArrow(run, "a long, b long")


def _grouped(documents: DataFrame, id_col: str, text_col: str, percent: int) -> DataFrame:
    """(id, key, n_shingles, node) of every row: ``key`` tells its id and text, ``node`` its group."""
    rows = documents.select(F.col(id_col).alias("id"), F.xxhash64(id_col, text_col).alias("key"), F.col(text_col).cast("string").alias("text"))
    signed = materialize(_signed(rows))
    # Of equal sets, one stands for all.
    first = signed.where("content is not null").groupBy("content").agg(F.min("key").alias("first"))
    distinct = signed.join(first, (signed["key"] == first["first"]) & (signed["content"] == first["content"]), "left_semi")
    members = materialize(repeated(distinct.select("key", "signatures"), _entries).select("key", "owner").distinct())
    members = materialize(_telling(members))
    wanted = members.select(F.col("owner").alias("key")).distinct()

    def collect_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = list(_sets(batch.column(1).to_pylist()))
            columns = [pa.array(list(map(len, found)), pa.int64()), pa.array(list(map(sketch, found)), pa.list_(pa.int64())), pa.array([x.tobytes() for x in found], pa.binary())]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], names=["key", "size", "sketch", "items"])

    sets = materialize(rows.select("key", "text").join(wanted, "key").dropDuplicates(["key"]).mapInArrow(collect_sets, "key long, size long, sketch array<long>, items binary"))
    marks = sets.select(F.col("key").alias("owner"), "size", "sketch")
    members = materialize(members.join(marks, "owner").select("key", "owner", "size", "sketch"))
    links = grouped = None

    def named(df: DataFrame) -> DataFrame:
        """``df`` with the group that each owner belongs to so far."""
        if grouped is None:
            return df.withColumn("group", F.col("owner"))
        return df.join(grouped.withColumnRenamed("node", "owner"), "owner", "left").withColumn("group", F.coalesce("component", "owner")).drop("component")

    turn = linked = 0
    worthwhile = True
    while worthwhile and (count := (new := materialize(_similar(_nearest(named(members), turn, percent), sets, percent))).count()):
        links = new if links is None else links.union(new)
        grouped = components(links)
        turn, worthwhile, linked = turn + 1, count >= WORTHWHILE * linked, linked + count
        # A signature whose members are all in one group has nothing left to link.
        held = named(members.select("key", "owner")).groupBy("key").agg(F.min("group").alias("least"), F.max("group").alias("most"))
        members = materialize(members.join(held.where("least <> most").select("key"), "key"))

    credible = materialize(_linked(named(members), percent, exact=False))
    if not credible.isEmpty():
        # Whoever may be alike hangs together here, so no link is missed.
        around = components(credible).select(F.col("component").alias("key"), F.col("node").alias("owner"))
        held = named(around.join(sets.withColumnRenamed("key", "owner"), "owner"))
        new = materialize(_linked(held, percent, exact=True))
        if not new.isEmpty():
            grouped = components(new if links is None else links.union(new))
    alike = signed.join(first, "content", "left").withColumn("node", F.coalesce("first", "key"))
    if grouped is not None:
        alike = alike.join(grouped, "node", "left").withColumn("node", F.coalesce("component", "node"))
    return alike.select("id", "key", "n_shingles", "node")


def near_duplicates(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", percent: int = PERCENT) -> DataFrame:
    """One row per document: id, n_shingles, component_id (the least id reachable by links).

    Words are runs without white space, A-Z in lower case.  Null, empty and wordless
    texts have no shingles and no links; their component is their own id.  Equal rows
    are linked as equal texts are.  A null id gets the least id of its component.
    """
    alike = _grouped(documents, id_col, text_col, percent)
    least = alike.groupBy("node").agg(F.min("id").alias("component_id"))
    return alike.join(least, "node").select(F.col("id").alias(id_col), "n_shingles", "component_id")


def keep_first(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", percent: int = PERCENT) -> DataFrame:
    """``documents`` with one row of each near-duplicate group, that of the least id.

    All columns stay.  Of rows equal in id and text one stays, wordless ones too; a
    null id yields to any other.
    """
    alike = _grouped(documents, id_col, text_col, percent)
    first = alike.groupBy("node").agg(F.min_by("key", F.struct(F.col("id").isNull(), "id", "key")).alias("key")).select("key")
    key = free_name(documents.columns, "key")
    named = documents.withColumn(key, F.xxhash64(id_col, text_col))
    return named.join(first.withColumnRenamed("key", key), key, "left_semi").dropDuplicates([key]).drop(key)
