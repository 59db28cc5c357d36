"""Phrases whose words occur together far more often than apart.

Tasks count the sequences of up to three words in a trie that spills sorted runs, and
the runs of a prefix partition are merged.  A sequence of three words is counted only
if both its pairs may be frequent: a filter of fixed size tells, which may let a rare
one pass but never loses a frequent one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marginlens.llm.native import shards
from marginlens.llm.phrase_trie import PhraseTrie, merged
from marginlens.llm.word_hashes import byte_set, chunks, mixed, span_hashes, word_spans
from marginlens.session import materialize

#: Bytes that part words, and those that also end a piece; no phrase goes beyond a piece.
ENDS = b".,;:!?\x0a\x0b\x0c\x0d"
PARTS = byte_set(b"\x20\x09" + ENDS)
#: Occurrences that make a phrase a candidate.
MIN_COUNT = 10
#: Phrases returned for each language.
TOP = 2000
#: Bytes of text for each prefix partition.
PARTITION_BYTES = 16 << 20
#: Bits of the filter, whatever the corpus; sent to every executor.
FILTER_BITS = 1 << 27
_PIECE_BITS = 1 << 17

_RUN = "lang string, part int, words int, ids binary, counts binary, texts binary"
_COUNTED = "lang string, ids array<long>, n long, word string"


def _words(texts: list[bytes]) -> Iterator[tuple[bytes, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Chunks of text with where words begin and end, their ids, and whether the next word is in the same piece."""
    for _, held in chunks(texts):
        data = b"\n".join(held)
        array = np.frombuffer(data, dtype=np.uint8)
        starts, ends = word_spans(array, PARTS)
        piece = np.cumsum(byte_set(ENDS)[array], dtype=np.int32)[starts]
        yield data, starts, ends, span_hashes(array, starts, ends), piece[1:] == piece[:-1]


def _by_lang(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, list[bytes]]]:
    for batch in batches:
        held: dict[str, list[bytes]] = {}
        for lang, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            held.setdefault(lang, []).append(text.encode().lower())
        yield from held.items()


def _run(run: tuple[str, int, np.ndarray, np.ndarray], texts: bytes | None = None) -> pa.RecordBatch:
    lang, part, ids, counts = run
    # Ids go out column by column, so that equal first words stand together and compress.
    values = [lang, part, ids.shape[1], ids.T.tobytes(), counts.tobytes(), texts]
    kinds = (pa.string(), pa.int32(), pa.int32(), pa.binary(), pa.binary(), pa.binary())
    return pa.RecordBatch.from_arrays([pa.array([v], k) for v, k in zip(values, kinds)], names=["lang", "part", "words", "ids", "counts", "texts"])


def _short(partitions: int):
    """Runs of single words, with their texts, and of pairs."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        single, pairs, known = PhraseTrie(1, partitions), PhraseTrie(2, partitions), {}

        def named(runs) -> Iterator[pa.RecordBatch]:
            for run in runs:
                yield _run(run, b"\n".join(known[run[0]].pop(i) for i in run[2][:, 0].tolist()))

        for lang, texts in _by_lang(batches):
            texts_of = known.setdefault(lang, {})
            for data, starts, ends, ids, joined in _words(texts):
                distinct, first = np.unique(ids, return_index=True)
                for i, a, b in zip(distinct.tolist(), starts[first].tolist(), ends[first].tolist()):
                    if i not in texts_of:
                        texts_of[i] = data[a:b]
                yield from named(single.add(lang, ids[:, None]))
                yield from map(_run, pairs.add(lang, np.stack([ids[:-1], ids[1:]], axis=1)[joined]))
        yield from named(single.spill())
        yield from map(_run, pairs.spill())

    return count


def _bits(lang: str, first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """The place of each pair in the filter."""
    seed = np.frombuffer(lang.encode().ljust(8, b"\0")[:8], dtype=np.uint64)
    return (mixed(mixed(first + seed) ^ second) % np.uint64(FILTER_BITS)).astype(np.int64)


def _filter(pairs: DataFrame) -> np.ndarray:
    """A bit array, packed, with the place of every pair set; FILTER_BITS / 8 bytes reach the driver."""

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(1).flatten().to_numpy().view(np.uint64).reshape(-1, 2)
            langs = np.array(batch.column(0).to_pylist(), dtype=object)
            for lang in set(langs):
                own = ids[langs == lang]
                at = np.unique(_bits(lang, own[:, 0], own[:, 1]))
                yield pa.RecordBatch.from_arrays([pa.array((at // _PIECE_BITS).astype(np.int32)), pa.array((at % _PIECE_BITS).astype(np.int32))], names=["piece", "at"])

    def fill(table: pa.Table) -> pa.Table:
        bits = np.zeros(_PIECE_BITS, dtype=bool)
        bits[table["at"].to_numpy()] = True
        return pa.table({"piece": table["piece"][:1], "bits": pa.array([np.packbits(bits, bitorder="little").tobytes()])})

    out = np.zeros(FILTER_BITS // 8, dtype=np.uint8)
    filled = pairs.mapInArrow(place, "piece int, at int").groupBy("piece").applyInArrow(fill, "piece int, bits binary")
    for piece, bits in filled.toLocalIterator():
        out[piece * _PIECE_BITS // 8 : (piece + 1) * _PIECE_BITS // 8] = np.frombuffer(bits, dtype=np.uint8)
    return out


def _triples(partitions: int, frequent):
    """Runs of three words, both of whose pairs pass the filter."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        three = PhraseTrie(3, partitions)
        for lang, texts in _by_lang(batches):
            for _, _, _, ids, joined in _words(texts):
                at = np.flatnonzero(joined)
                bits = _bits(lang, ids[at], ids[at + 1])
                pair = np.zeros(max(len(ids) - 1, 0), dtype=bool)
                pair[at] = (frequent.value[bits >> 3] >> (bits & 7).astype(np.uint8)) & 1 > 0
                at = np.flatnonzero(pair[:-1] & pair[1:])
                yield from map(_run, three.add(lang, np.stack([ids[at], ids[at + 1], ids[at + 2]], axis=1)))
        yield from map(_run, three.spill())

    return count


def _merge(runs: DataFrame, min_count: int) -> DataFrame:
    """(lang, ids, n, word) of every frequent sequence; one without ids sums up the words of a partition, rare ones too."""

    def merge(table: pa.Table) -> pa.Table:
        lang, size = table["lang"][0].as_py(), table["words"][0].as_py()
        ids = np.concatenate([np.frombuffer(x, np.uint64).reshape(size, -1).T for x in table["ids"].to_pylist()])
        counts = np.frombuffer(b"".join(table["counts"].to_pylist()), np.int64)
        total, names = counts.sum(), None
        if size == 1:
            texts = b"\n".join(table["texts"].to_pylist()).split(b"\n")
            firsts = np.unique(ids[:, 0], return_index=True)[1]
        ids, counts = merged(ids, counts)
        frequent = counts >= min_count
        found, n = ids[frequent].view(np.int64).tolist(), counts[frequent].tolist()
        if size == 1:
            names = [texts[i].decode() for i in firsts[frequent].tolist()] + [None]
            found, n = [*found, []], [*n, total]
        columns = {"lang": [lang] * len(n), "ids": found, "n": n, "word": names or [None] * len(n)}
        return pa.table(columns, pa.schema({"lang": pa.string(), "ids": pa.list_(pa.int64()), "n": pa.int64(), "word": pa.string()}))

    return runs.groupBy("lang", "part", "words").applyInArrow(merge, _COUNTED)


def _score(both: Column, left: Column, right: Column) -> Column:
    """floor(1,000,000 * both² / (left * right)), exact for counts below 10**14."""
    wide = lambda c: c.cast("decimal(14,0)")
    squared = (wide(both) * wide(both)).cast("decimal(29,0)") * F.lit(1_000_000).cast("decimal(7,0)")
    return F.call_function("div", squared, wide(left) * wide(right))


def _candidates(counted: DataFrame) -> DataFrame:
    """(lang, phrase, a, l, r, score) of the frequent phrases that no longer one stands for."""
    word = lambda name: counted.where(F.size("ids") == 1).select(
        "lang", F.col("ids")[0].alias(name), F.col("n").alias(f"{name}_n"), F.col("word").alias(f"{name}_text")
    )
    two = counted.where(F.size("ids") == 2).select("lang", F.col("ids")[0].alias("x"), F.col("ids")[1].alias("y"), F.col("n").alias("a"))
    two = materialize(two.join(word("x"), ["lang", "x"]).join(word("y"), ["lang", "y"]))
    three = counted.where(F.size("ids") == 3).select("lang", *(F.col("ids")[i].alias(name) for i, name in enumerate("xyz")), F.col("n").alias("a"))
    head = two.select("lang", "x", "y", "x_n", "x_text", "y_text", F.col("a").alias("head_n"))
    tail = two.select("lang", F.col("x").alias("y"), F.col("y").alias("z"), F.col("y_n").alias("z_n"), F.col("y_text").alias("z_text"), F.col("a").alias("tail_n"))
    three = materialize(three.join(head, ["lang", "x", "y"]).join(tail, ["lang", "y", "z"]))

    inside = F.explode(F.array(F.struct("x", "y"), F.struct(F.col("y").alias("x"), F.col("z").alias("y"))))
    longer = three.select("lang", inside.alias("pair"), "a").groupBy("lang", "pair.x", "pair.y").agg(F.max("a").alias("longer_n"))
    alone = two.join(longer, ["lang", "x", "y"], "left").where(F.coalesce(100 * F.col("longer_n") < 50 * F.col("a"), F.lit(True)))
    pairs = alone.select("lang", F.concat_ws(" ", "x_text", "y_text").alias("phrase"), "a", F.col("x_n").alias("l"), F.col("y_n").alias("r"))
    pairs = pairs.withColumn("score", _score(F.col("a"), F.col("l"), F.col("r")))

    cut = lambda k, left, right: F.struct(_score(F.col("a"), F.col(left), F.col(right)).alias("score"), F.lit(k).alias("k"), F.col(left).alias("l"), F.col(right).alias("r"))
    weakest = F.least(cut(1, "x_n", "tail_n"), cut(2, "head_n", "z_n")).alias("cut")
    triples = three.select("lang", F.concat_ws(" ", "x_text", "y_text", "z_text").alias("phrase"), "a", weakest)
    return pairs.unionByName(triples.select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score"))


def mine(documents: DataFrame, text_col: str = "text", lang_col: str = "lang", min_count: int = MIN_COUNT, top: int = TOP) -> DataFrame:
    """The ``top`` phrases of two or three words of every language: lang, rank, phrase, a, l, r, n, score.

    A-Z counts as a-z.  ``a`` is how often the phrase occurs, at least ``min_count``
    times; ``l`` and ``r`` are how often its two parts do, cut where the score, ``a``² /
    (``l`` ``r``) in millionths, is least; ``n`` counts the language's words.  A pair
    gives way to a longer phrase with half of its occurrences.  Ties go by ``a``, then
    by the phrase.  A null language is ``und``; null and empty texts hold no words,
    and repeated rows count again.
    """
    rows = documents.select(F.coalesce(F.col(lang_col).cast("string"), F.lit("und")).alias("lang"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    partitions = shards(rows, "text", PARTITION_BYTES)
    short = materialize(_merge(rows.mapInArrow(_short(partitions), _RUN), min_count))
    frequent = rows.sparkSession.sparkContext.broadcast(_filter(short.where(F.size("ids") == 2).select("lang", "ids")))
    long = materialize(_merge(rows.mapInArrow(_triples(partitions, frequent), _RUN), min_count))
    frequent.unpersist()

    order = [F.col("score").desc(), F.col("a").desc(), F.col("phrase")]
    best = _candidates(short.union(long))
    # Ranked in parts first, so that no task sees all candidates of a language.
    best = best.withColumn("part", F.pmod(F.xxhash64("phrase"), F.lit(partitions)))
    best = best.withColumn("rank", F.row_number().over(Window.partitionBy("lang", "part").orderBy(*order))).where(F.col("rank") <= top)
    best = best.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order))).where(F.col("rank") <= top)
    n = short.where(F.size("ids") == 0).groupBy("lang").agg(F.sum("n").alias("n"))
    number = lambda name: F.col(name).cast("long").alias(name)
    return best.join(n, "lang").select("lang", number("rank"), "phrase", *map(number, ("a", "l", "r", "n", "score")))
