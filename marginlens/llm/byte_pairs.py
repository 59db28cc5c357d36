"""Byte-level BPE: texts to token ids by a rank file, and ids back to bytes.

The rank file (one base64 token and its rank a line) is read on the driver and
broadcast; its size is fixed by the vocabulary.  Long texts are cut into pieces
before encoding, only where the split pattern always ends a match, so the ids
are those of the whole text while memory stays bounded by the piece.
"""

from __future__ import annotations

import base64
import functools
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: How text is split before merging; merges never cross a match.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Texts longer than this many characters are encoded piece by piece.
PIECE_CHARS = 1 << 16

#: Between a non-space and a space every match of the pattern ends.
_BOUNDARY = regex.compile(r"(?<=\S)(?=\s)")


def read_ranks(path: str) -> bytes:
    """The bytes of a rank file on the driver's disk."""
    with open(path, "rb") as file:
        return file.read()


@functools.lru_cache(maxsize=2)
def encoding(rank_file: bytes, pattern: str = SPLIT_PATTERN) -> tiktoken.Encoding:
    """The encoder of a rank file's content, without special tokens."""
    ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, rank_file.splitlines())}
    return tiktoken.Encoding("ranks", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})


def safe_pieces(text: str, size: int = PIECE_CHARS) -> Iterator[str]:
    """``text`` in pieces of at least ``size`` characters that can be encoded apart.

    A text with no space after ``size`` characters stays whole from there on.
    """
    start = 0
    while len(text) - start > size:
        cut = _BOUNDARY.search(text, start + size)
        if cut is None:
            break
        yield text[start : cut.start()]
        start = cut.start()
    yield text[start:]


def encode_text(encoder: tiktoken.Encoding, text: str | None) -> np.ndarray:
    """Token ids of one text; a null text has none."""
    if not text:
        return np.empty(0, dtype=np.int32)
    pieces = [encoder.encode_to_numpy(piece, disallowed_special=()) for piece in safe_pieces(text)]
    return np.concatenate(pieces).astype(np.int32)


def encode(df: DataFrame, rank_file: bytes, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: its id and ``token_ids``.

    Null and empty texts get an empty list; repeated rows and null ids are kept
    as they are; other columns are ignored.
    """
    ranks = df.sparkSession.sparkContext.broadcast(rank_file)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoding(ranks.value)
        for batch in batches:
            lists = [encode_text(encoder, text.as_py()) for text in batch.column(1)]
            ends = np.cumsum([0, *map(len, lists)], dtype=np.int32)
            values = np.concatenate(lists) if lists else np.empty(0, dtype=np.int32)
            ids = pa.ListArray.from_arrays(pa.array(ends), pa.array(values))
            yield pa.RecordBatch.from_arrays([batch.column(0), ids], names=["id", "token_ids"])

    kind = df.schema[id_col].dataType.simpleString()
    rows = df.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    return rows.mapInArrow(run, f"id {kind}, token_ids array<int>").withColumnRenamed("id", id_col)


def decode(df: DataFrame, rank_file: bytes, ids_col: str = "token_ids", into: str = "decoded") -> DataFrame:
    """``df`` with the bytes its token ids stand for, in the binary column ``into``.

    A null list decodes to no bytes.  Ids outside the vocabulary raise.
    """
    ranks = df.sparkSession.sparkContext.broadcast(rank_file)
    names = [name for name in df.columns if name != into]
    at = names.index(ids_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoding(ranks.value)
        for batch in batches:
            texts = [encoder.decode_bytes(ids.values.to_numpy().tolist()) if ids.is_valid else b"" for ids in batch.column(at)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.binary())], names=[*names, into])

    rows = df.select(*names)
    return rows.mapInArrow(run, ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema) + f", `{into}` binary")


def default_rank_file() -> str:
    """The English vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
