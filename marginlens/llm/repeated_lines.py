"""Removing lines that many documents share, all but those of one document.

The lines' hashes are dealt to shards.  A shard keeps the distinct hashes that recur
as a minimal perfect hash over compact arrays: fingerprint, number of documents, and
the document that keeps the line.  Documents probe these arrays by hash; no line is
sorted or joined with another.  What a task can settle alone never leaves it, so a line
held by a third of all documents costs no more than one entry a task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marginlens.llm.native import shards
from marginlens.llm.perfect_hash import PerfectHash
from marginlens.session import materialize

#: Documents that must hold a line before it goes, and its least length in code points.
MIN_DOCUMENTS = 3
MIN_CHARS = 20
#: White space that does not count at a line's ends.
BLANK = " \t\n\x0b\x0c\r"
#: Lines that a task gathers before it sends their hashes.
LINES = 1 << 20
#: Bytes of text for each shard.
SHARD_BYTES = 64 << 20

_HASH = np.dtype([("high", "<u8"), ("low", "<u8")])
#: Stands for a null id, which never keeps a line that another document holds.
NO_ID = -(1 << 63)


def _id(id_col: str) -> Column:
    return F.coalesce(F.col(id_col).cast("long"), F.lit(NO_ID))


def _hashed(texts: pa.Array, min_chars: int) -> tuple[np.ndarray, np.ndarray, pa.ListArray]:
    """Of every line long enough: its place among all lines, its key's hash; and the lines of each text."""
    lines = pc.split_pattern(pc.fill_null(texts, ""), "\n")
    keys = pc.ascii_lower(pc.ascii_trim(lines.flatten(), BLANK))
    at = np.flatnonzero(pc.greater_equal(pc.utf8_length(keys), min_chars).to_numpy(zero_copy_only=False))
    digests = b"".join(map(xxhash.xxh3_128_digest, keys.take(pa.array(at)).to_pylist()))
    return at, np.frombuffer(digests, dtype=_HASH), lines


def _entries(hashes: np.ndarray, ids: np.ndarray, rows: np.ndarray, min_documents: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(hash, id, documents, settled) from the lines of a task.

    If the task alone holds enough documents with a line, all but the one with the
    greatest id lose it for certain, and that one speaks for them.
    """
    order = np.lexsort((rows, ids, hashes["low"], hashes["high"]))
    hashes, ids, rows = hashes[order], ids[order], rows[order]
    same = lambda values: np.append(False, values[1:] == values[:-1])[: len(values)]
    once = ~(same(hashes) & same(rows))
    hashes, ids = hashes[once], ids[once]
    starts = np.flatnonzero(~same(hashes))
    count = np.diff(np.append(starts, len(hashes)))
    last = np.zeros(len(hashes), dtype=bool)
    last[starts + count - 1] = True
    many = np.repeat(count >= min_documents, count)
    documents = np.where(many, np.repeat(count, count), 1)
    greatest = np.repeat(ids[starts + count - 1], count)
    settled = many & ~last & (ids < greatest)
    keep = settled | last | ~many
    return hashes[keep], ids[keep], documents[keep].astype(np.int32), settled[keep]


_SENT = "shard int, hashes binary, ids binary, documents binary"


def _packed(shard: np.ndarray, *columns: np.ndarray) -> pa.RecordBatch:
    order = np.argsort(shard, kind="stable")
    present, starts = np.unique(shard[order], return_index=True)
    parts = [np.split(c[order], starts[1:]) if len(starts) else [] for c in columns]
    packed = [pa.array([part.tobytes() for part in column], pa.binary()) for column in parts]
    return pa.RecordBatch.from_arrays([pa.array(present, pa.int32()), *packed], names=["shard", "hashes", "ids", "documents"])


def _send(documents: DataFrame, n_shards: int, min_documents: int, min_chars: int) -> DataFrame:
    """Packed entries by shard; the settled ones under shards from -1 down."""

    def message(held: list[tuple]) -> pa.RecordBatch:
        sizes = np.cumsum([0, *(part[2][-1] + 1 if len(part[2]) else 0 for part in held)])
        rows = np.concatenate([part[2] + size for part, size in zip(held, sizes)])
        hashes, ids, counts, settled = _entries(np.concatenate([p[0] for p in held]), np.concatenate([p[1] for p in held]), rows, min_documents)
        shard = (hashes["high"] % np.uint64(n_shards)).astype(np.int64)
        return _packed(np.where(settled, -1 - shard, shard), hashes, ids, counts)

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            at, hashes, lines = _hashed(batch.column(1), min_chars)
            rows = pc.list_parent_indices(lines).to_numpy()[at]
            held.append((hashes, batch.column(0).to_numpy()[rows], rows))
            size += len(at)
            if size >= LINES:
                yield message(held)
                held, size = [], 0
        if size:
            yield message(held)

    return documents.mapInArrow(send, _SENT)


def _unpacked(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    kinds = {"hashes": _HASH, "ids": np.int64, "documents": np.int32}
    return tuple(np.frombuffer(b"".join(table[name].to_pylist()), dtype=kind) for name, kind in kinds.items())


_INDEX = "shard int, sizes array<long>, words binary, fingerprints binary, counts binary, keepers binary"


def _index(sent: DataFrame, min_documents: int) -> DataFrame:
    """One row a shard: a perfect hash over the lines that recur, and its arrays."""

    def build(table: pa.Table) -> pa.Table:
        hashes, ids, documents = _unpacked(table)
        order = np.lexsort((ids, hashes["low"], hashes["high"]))
        hashes, ids = hashes[order], ids[order]
        starts = np.flatnonzero(np.append(True, hashes[1:] != hashes[:-1]))
        counts = np.add.reduceat(documents[order].astype(np.int64), starts)
        keepers = np.maximum.reduceat(ids, starts)
        recurs = counts >= min_documents
        keys, counts, keepers = hashes[starts[recurs]], counts[recurs], keepers[recurs]
        slots = PerfectHash.build(keys["high"], keys["low"])
        at = np.argsort(slots.numbers(keys["high"], keys["low"]))
        values = {"shard": table["shard"][0].as_py(), "sizes": slots.sizes, "words": slots.words.tobytes()}
        arrays = {"fingerprints": keys["low"][at].tobytes(), "counts": counts[at].tobytes(), "keepers": keepers[at].tobytes()}
        schema = pa.schema({"shard": pa.int32(), "sizes": pa.list_(pa.int64())} | dict.fromkeys(("words", *arrays), pa.binary()))
        return pa.Table.from_pylist([values | arrays], schema)

    return sent.groupBy("shard").applyInArrow(build, _INDEX)


def _probe(sent: pa.Table, index: pa.Table) -> pa.Table:
    """The entries whose line recurs and stays in a document with a greater id."""
    hashes, ids, _ = _unpacked(sent)
    if index.num_rows and len(hashes):
        row = index.to_pylist()[0]
        number = PerfectHash(row["sizes"], np.frombuffer(row["words"], np.uint64)).numbers(hashes["high"], hashes["low"])
        hashes, ids, number = hashes[number >= 0], ids[number >= 0], number[number >= 0]
        known = np.frombuffer(row["fingerprints"], np.uint64)[number] == hashes["low"]
        goes = known & (ids < np.frombuffer(row["keepers"], np.int64)[number])
        hashes, ids = hashes[goes], ids[goes]
    else:
        hashes, ids = hashes[:0], ids[:0]
    return pa.table({"id": pa.array(ids, pa.int64()), "line": pa.array(hashes["low"].view(np.int64), pa.int64())})


def _settled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        hashes, ids, _ = _unpacked(pa.Table.from_batches([batch]))
        yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(hashes["low"].view(np.int64))], names=["id", "line"])


def remove_shared_lines(
    documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_documents: int = MIN_DOCUMENTS, min_chars: int = MIN_CHARS
) -> DataFrame:
    """One row per document: id, ``kept`` (its remaining lines), n_lines (before), n_dropped.

    Lines are what line feeds part; they are equal if they are so without white space
    at their ends and without regard to the case of A-Z.  A line of at least
    ``min_chars`` found in at least ``min_documents`` rows stays only where the id,
    an integer, is greatest.  Repeated rows count as documents each; rows that share
    the greatest id all keep the line, and a null id is the least.  A null or empty
    text is one empty line.
    """
    n_shards = shards(documents, text_col, SHARD_BYTES)
    texts = documents.select(_id(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    sent = materialize(_send(texts, n_shards, min_documents, min_chars))
    asking = sent.where("shard >= 0")
    probed = asking.groupBy("shard").cogroup(_index(asking, min_documents).groupBy("shard")).applyInArrow(_probe, "id long, line long")
    gone = probed.union(sent.where("shard < 0").mapInArrow(_settled, "id long, line long"))
    gone = gone.groupBy("id").agg(F.collect_set("line").alias("gone"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at, hashes, lines = _hashed(batch.column(1), min_chars)
            starts, parts = lines.offsets.to_numpy(), lines.flatten()
            own = np.searchsorted(at, starts)
            kept, dropped = [], []
            for row, gone in enumerate(batch.column(2)):
                first, last = starts[row], starts[row + 1]
                stays = np.ones(last - first, dtype=bool)
                if gone.is_valid:
                    mine = slice(own[row], own[row + 1])
                    stays[at[mine][np.isin(hashes["low"][mine].view(np.int64), gone.values.to_numpy())] - first] = False
                rest = parts.slice(first, last - first)
                kept.append("\n".join((rest if stays.all() else rest.filter(pa.array(stays))).to_pylist()))
                dropped.append(int((~stays).sum()))
            columns = [batch.column(0), pa.array(kept, pa.string()), pa.array(np.diff(starts), pa.int64()), pa.array(dropped, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, names=[id_col, "kept", "n_lines", "n_dropped"])

    found = texts.join(gone, "id", "left").select(F.when(F.col("id") != NO_ID, F.col("id")).alias("id"), "text", "gone")
    return found.mapInArrow(cut, f"`{id_col}` long, kept string, n_lines long, n_dropped long")
