"""Removing passages that occur elsewhere in the corpus, byte for byte.

Every string of SPAN bytes that also starts anywhere else goes.  Suffixes are
sampled at anchors, places chosen by the text around them alone, so that both
copies of a passage are sampled alike.  Three rounds narrow them down: anchors whose
next bytes recur; stretches from one anchor to the next that recur whole; and, at
the edges that are left, single strings of SPAN bytes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marginlens.llm.shared_keys import Entries, repeated
from marginlens.llm.word_hashes import running, span_hashes
from marginlens.session import work_folder

#: Bytes of a string that may occur once only.
SPAN = 400
#: Bytes from an anchor on by which it is known.
REACH = 300


def _extreme(values: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """The least or greatest value of every window."""
    size, out = 1, values
    while 2 * size <= width:
        out, size = pick(out[:-size], out[size:]), 2 * size
    n = len(values) - width + 1
    return pick(out[:n], out[width - size : width - size + n])


def sampled(data: np.ndarray, sums: np.ndarray, span: int = SPAN, reach: int = REACH) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Places of the anchors, hashes of the ``reach`` bytes from every place, and the least in every string of ``span`` bytes.

    The place of a string's least hash is an anchor.  Others around it may be anchors
    too, owing to what surrounds the string.
    """
    starts = np.arange(len(data) - reach + 1)
    hashes = span_hashes(data, starts, starts + reach, sums)
    width = span - reach + 1
    least = _extreme(hashes, width, np.minimum)
    edge = np.zeros(width - 1, dtype=np.uint64)
    at = np.flatnonzero(_extreme(np.concatenate([edge, least, edge]), width, np.maximum) == hashes)
    return at, hashes, least


def _texts(batch: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray, int]]:
    """(key, bytes, row) of every text long enough to hold a repeated string."""
    for row, (key, text) in enumerate(zip(batch.column(0).to_pylist(), batch.column(1), strict=True)):
        text = text.as_py() or ""
        data = np.frombuffer(text.encode() if isinstance(text, str) else zstandard.decompress(text), dtype=np.uint8)
        if len(data) >= SPAN:
            yield key, data, row


def _anchor_entries(batch: pa.RecordBatch) -> Iterator[Entries]:
    for key, data, _ in _texts(batch):
        at, hashes, _ = sampled(data, running(data))
        yield hashes[at], np.full(len(at), key), at.astype(np.int32), np.ones(len(at), dtype=bool)


def _stretches(at: np.ndarray, known: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Where each stretch between neighbouring recurring anchors begins, and the next anchor."""
    both = np.isin(at, known, assume_unique=True)
    fits = both[:-1] & both[1:] & (at[1:] + SPAN <= size)
    return at[:-1][fits], at[1:][fits]


def _stretch_entries(batch: pa.RecordBatch) -> Iterator[Entries]:
    for key, data, row in _texts(batch):
        sums = running(data)
        begins, ends = _stretches(sampled(data, sums)[0], batch.column(2)[row].values.to_numpy(), len(data))
        yield span_hashes(data, begins, ends + SPAN, sums), np.full(len(begins), key), begins.astype(np.int32), np.ones(len(begins), dtype=bool)


def _marked(begins: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Which of ``size`` places lie in any of the ranges [begin, end)."""
    change = np.bincount(begins, minlength=size + 1) - np.bincount(ends, minlength=size + 1)
    return np.cumsum(change[:size]) > 0


def _covered(at: np.ndarray, known: np.ndarray, whole: np.ndarray, size: int) -> np.ndarray:
    """Which strings of SPAN bytes start within the recurring stretches that begin at ``whole``."""
    begins, ends = _stretches(at, known, size)
    chosen = np.isin(begins, whole)
    return _marked(begins[chosen], ends[chosen] + 1, size - SPAN + 1)


def _string_entries(batch: pa.RecordBatch) -> Iterator[Entries]:
    """Strings that no stretch settles ask; those of one copy of each stretch answer them."""
    for key, data, row in _texts(batch):
        sums = running(data)
        at, hashes, least = sampled(data, sums)
        known, whole, first = (batch.column(i)[row].values.to_numpy() for i in (2, 3, 4))
        # A string can recur only if its own least anchor does.
        recurring = np.full(len(hashes), np.iinfo(np.uint64).max)
        recurring[known] = hashes[known]
        asks = (_extreme(recurring, SPAN - REACH + 1, np.minimum) == least) & ~_covered(at, known, whole, len(data))
        starts = np.flatnonzero(asks | _covered(at, known, first, len(data)))
        yield span_hashes(data, starts, starts + SPAN, sums), np.full(len(starts), key), starts.astype(np.int32), asks[starts]


def _places(found: DataFrame, **columns: str) -> DataFrame:
    """(key, ...) with the places found in each text, never more than the text has bytes."""
    lists = (F.sort_array(F.collect_set(F.expr(how))).alias(name) for name, how in columns.items())
    return found.groupBy(F.col("owner").alias("key")).agg(*lists)


def _packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The batches with their second column, text, as compressed bytes, which halves what joins move."""
    pack = zstandard.ZstdCompressor()
    for batch in batches:
        texts = [pack.compress((text or "").encode()) for text in batch.column(1).to_pylist()]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.binary())], names=["key", "text"])


def _stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the session's shared folder and read back."""
    folder = work_folder(df.sparkSession, name)
    df.write.parquet(folder)
    return df.sparkSession.read.parquet(folder)


def row_key(id_col: str = "doc_id", text_col: str = "text") -> Column:
    """What tells a document's id and text in the results of ``shortened``."""
    return F.xxhash64(id_col, text_col)


def shortened(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(key, kept, n_spans) of the documents that lose bytes: their ``row_key``, the rest, the runs removed."""
    texts = documents.select(row_key(id_col, text_col).alias("key"), F.col(text_col).cast("string").alias("text"))
    known = _places(repeated(texts, _anchor_entries), known="place")
    suspects = _stored(texts.mapInArrow(_packed, "key long, text binary").join(known, "key"), "suspects")
    whole = _places(repeated(suspects, _stretch_entries), whole="place", first="CASE WHEN first THEN place END")
    none = F.array().cast("array<int>")
    narrowed = suspects.join(whole, "key", "left").select("key", "text", "known", *(F.coalesce(c, none).alias(c) for c in ("whole", "first")))
    narrowed = _stored(narrowed, "narrowed")
    single = _places(repeated(narrowed, _string_entries), single="place")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, rest, runs = [], [], []
            for key, data, row in _texts(batch):
                known, whole, alone = (batch.column(i)[row].values.to_numpy() for i in (2, 3, 4))
                starts = np.union1d(np.flatnonzero(_covered(sampled(data, running(data))[0], known, whole, len(data))), alone)
                gone = _marked(starts, starts + SPAN, len(data))
                if gone.any():
                    keys.append(key)
                    rest.append(data[~gone].tobytes())
                    runs.append(int(gone[0]) + int((gone[1:] & ~gone[:-1]).sum()))
            yield pa.RecordBatch.from_arrays([pa.array(keys, pa.int64()), pa.array(rest, pa.binary()), pa.array(runs, pa.int64())], names=["key", "kept", "n_spans"])

    settled = narrowed.join(single, "key", "left").select("key", "text", "known", "whole", F.coalesce("single", none).alias("single"))
    return settled.mapInArrow(cut, "key long, kept binary, n_spans long").dropDuplicates(["key"])


def remove_repeated(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: id, ``kept`` (its remaining bytes), n_bytes, n_removed, n_spans.

    Texts are their UTF-8 bytes, null being empty.  Strings are judged on the input
    and never span documents; of a passage that recurs, no copy stays.  Repeated rows
    are copies of each other.  Texts of fewer than SPAN bytes keep all.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit("")).cast("binary")
    rows = documents.select(F.col(id_col).alias("id"), row_key(id_col, text_col).alias("key"), text.alias("text"))
    done = rows.join(shortened(documents, id_col, text_col), "key", "left").withColumn("kept", F.coalesce("kept", "text"))
    size = lambda name: F.octet_length(name).cast("long")
    return done.select(
        F.col("id").alias(id_col), "kept", size("text").alias("n_bytes"), (size("text") - size("kept")).alias("n_removed"), F.coalesce("n_spans", F.lit(0).cast("long")).alias("n_spans")
    )
