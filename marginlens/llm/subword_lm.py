"""Log-probability of texts under a word model that backs off to a subword lattice.

A word's probability is its discounted share of the training tokens plus the mass
so freed times its lattice likelihood: the sum over all ways to spell it from the
pieces of an existing vocabulary.  The piece weights start from the vocabulary's
ranks and are refitted to the distinct training words by expectation
maximisation.  Each distinct word of the corpus goes through the lattice once;
frequent words, whose number the corpus size cannot raise, are broadcast, and only
rare ones are shuffled.
"""

from __future__ import annotations

import base64
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marginlens.llm.word_hashes import chunks, running, span_hashes, word_spans
from marginlens.session import materialize

#: Longest piece of the lattice in bytes.
PIECE_BYTES = 12
#: A word is frequent if it makes up at least this share of the training tokens.
FREQUENT = 1 / (1 << 21)
#: Share of backed-off tokens taken to be ends of text.
END_SHARE = 0.001
#: Parts of the mixture at most.
MAX_CLASSES = 8
#: Smoothing of the base score.
ADDED = 0.1


@dataclass(frozen=True)
class Pieces:
    """A vocabulary of pieces: their hashes, ascending, natural log weights, and the chance that a word goes on after one."""

    hashes: np.ndarray
    logs: np.ndarray
    go_on: float


def read_pieces(rank_file: bytes) -> Pieces:
    """The lower-case, space-free pieces of a rank file, weighted by the inverse of their rank."""
    ranks: dict[bytes, int] = {}
    for line in rank_file.splitlines():
        token, rank = line.split()
        piece = base64.b64decode(token).strip().lower()
        if 0 < len(piece) <= PIECE_BYTES:
            ranks.setdefault(piece, int(rank))
    ranks |= {bytes([b]): len(ranks) for b in range(256) if bytes([b]) not in ranks}
    joined = np.frombuffer(b"".join(ranks), dtype=np.uint8)
    ends = np.cumsum([len(piece) for piece in ranks])
    hashes = span_hashes(joined, np.append(0, ends[:-1]), ends)
    weights = 1 / (np.array(list(ranks.values())) + 10.0)
    order = np.argsort(hashes)
    return Pieces(hashes[order], np.log(weights / weights.sum())[order], 0.6)


def lattice(words: list[bytes], pieces: Pieces, counts: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray | None, float]:
    """Natural log likelihood of each word over all its segmentations.

    With ``counts``, also how often each piece is expected in that many of the
    words, and the expected number of pieces.  Words of one length go together.
    """
    sizes = np.array([len(w) for w in words])
    out = np.zeros(len(words))
    expected, used = (np.zeros(len(pieces.logs)), 0.0) if counts is not None else (None, 0.0)
    order = np.argsort(sizes, kind="stable")
    cuts = np.flatnonzero(np.diff(sizes[order])) + 1
    for same in np.split(order, cuts):
        size = int(sizes[same[0]]) if len(same) else 0
        for part in np.array_split(same, 1 + len(same) * size // (1 << 19)) if size else []:
            n = len(part)
            data = np.frombuffer(b"".join(words[i] for i in part), dtype=np.uint8)
            first, sums = np.arange(n) * size, running(data)
            at, logs = [], []
            for length in range(1, min(PIECE_BYTES, size) + 1):
                starts = (np.arange(size - length + 1)[:, None] + first).ravel()
                hashes = span_hashes(data, starts, starts + length, sums)
                found = np.minimum(np.searchsorted(pieces.hashes, hashes), len(pieces.hashes) - 1)
                known = pieces.hashes[found] == hashes
                at.append(np.where(known, found, -1).reshape(-1, n))
                logs.append(np.where(known, pieces.logs[found] + math.log(pieces.go_on), -np.inf).reshape(-1, n))
            ahead = np.full((size + 1, n), -np.inf)
            ahead[0] = 0
            for end in range(1, size + 1):
                ahead[end] = np.logaddexp.reduce([ahead[end - m] + logs[m - 1][end - m] for m in range(1, min(PIECE_BYTES, end) + 1)])
            out[part] = ahead[size] + math.log((1 - pieces.go_on) / pieces.go_on)
            if counts is None:
                continue
            back = np.full((size + 1, n), -np.inf)
            back[size] = 0
            for start in range(size - 1, -1, -1):
                back[start] = np.logaddexp.reduce([logs[m - 1][start] + back[start + m] for m in range(1, min(PIECE_BYTES, size - start) + 1)])
            for m in range(1, min(PIECE_BYTES, size) + 1):
                share = np.exp(ahead[: size - m + 1] + logs[m - 1] + back[m:] - ahead[size]) * counts[part]
                known = at[m - 1] >= 0
                expected += np.bincount(at[m - 1][known], share[known], minlength=len(expected))
                used += float(share[known].sum())
    return out, expected, used


def _word_counts(documents: DataFrame, classes: int) -> DataFrame:
    """(word, count, count_0, ...): every distinct word with its training tokens, in all and by class."""
    names = ["count", *(f"count_{k}" for k in range(classes))]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [(t or "").encode().lower() for t in batch.column(0).to_pylist()]
            trains, own = batch.column(1).to_numpy(zero_copy_only=False).astype(bool), batch.column(2).to_numpy()
            weights = [trains, *(trains & (own == k) for k in range(classes))]
            counts: list[np.ndarray] = []
            hashes: list[np.ndarray] = []
            words: list[bytes] = []
            for first, held in chunks(texts):
                joined = b"\n".join(held)
                data = np.frombuffer(joined, dtype=np.uint8)
                starts, ends = word_spans(data)
                owner = np.searchsorted(np.cumsum([len(t) + 1 for t in held]), starts, side="right") + first
                distinct, at, place = np.unique(span_hashes(data, starts, ends), return_index=True, return_inverse=True)
                hashes.append(distinct)
                counts.append(np.array([np.bincount(place, w[owner], minlength=len(distinct)) for w in weights]))
                words += [joined[a:b] for a, b in zip(starts[at].tolist(), ends[at].tolist(), strict=True)]
            if words:
                _, at, place = np.unique(np.concatenate(hashes), return_index=True, return_inverse=True)
                totals = [pa.array(np.bincount(place, row).astype(np.int64)) for row in np.concatenate(counts, axis=1)]
                yield pa.RecordBatch.from_arrays([pa.array([words[i] for i in at], pa.binary()), *totals], names=["word", *names])

    rows = documents.select("text", "trains", "class")
    counted = rows.mapInArrow(run, "word binary, " + ", ".join(f"{name} long" for name in names))
    return counted.groupBy("word").agg(*(F.sum(name).alias(name) for name in names))


def _refit(words: DataFrame, pieces: Pieces) -> Pieces:
    """Piece weights after one step of expectation maximisation over the distinct training words."""
    sent = words.sparkSession.sparkContext.broadcast(pieces)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, used, n = np.zeros(len(sent.value.logs)), 0.0, 0
        for batch in batches:
            held = batch.column(0).to_pylist()
            _, expected, pieces_used = lattice(held, sent.value, np.ones(len(held)))
            total, used, n = total + expected, used + pieces_used, n + len(held)
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(np.append(at, [-1, -2])), pa.array(np.append(total[at], [used, n]))], names=["piece", "expected"])

    # As many rows as the vocabulary has pieces, and two.
    sums = words.where("count > 0").select("word").mapInArrow(run, "piece long, expected double")
    got = dict(sums.groupBy("piece").agg(F.sum("expected")).collect())
    used, n = got.pop(-1, 0.0), got.pop(-2, 0.0)
    if not n:
        return pieces
    total = np.zeros(len(pieces.logs))
    total[list(got)] = list(got.values())
    weights = total + 0.01
    return Pieces(pieces.hashes, np.log(weights / weights.sum()), min(max(1 - n / used, 0.01), 0.99))


def _discount(once: int, twice: int) -> float:
    """What absolute discounting takes from every count, by how many words occur once and twice."""
    return (once + 0.5) / (once + 2 * twice + 1)


def score(
    documents: DataFrame,
    rank_file: bytes,
    trains_col: str,
    class_col: str | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
    rounds: int = 3,
) -> DataFrame:
    """One row per document: id, n_tokens, n_known, train_tokens, base_score, score (both log10).

    Words are runs without white space, A-Z in lower case; the end of a text is one
    more token.  Rows whose ``trains_col`` is true teach the model; null is false.
    With ``class_col`` (a language, say) the model is a mixture with a part for each
    of the MAX_CLASSES most frequent classes, learnt from its rows; a text is scored
    under all parts, its own class unseen.  ``base_score`` is that of a plain word
    model with added counts.  A null text is empty and has its end only.  Equal rows
    get equal scores; without any training row only the vocabulary speaks.
    """
    spark = documents.sparkSession
    own = F.col(class_col) if class_col else F.lit("all")
    learnt = documents.where(F.col(trains_col)).groupBy(own.cast("string").alias("class")).count()
    texts = learnt.agg(F.coalesce(F.sum("count"), F.lit(0))).first()[0]
    parts = learnt.where("class is not null").orderBy(F.desc("count"), "class").limit(MAX_CLASSES).collect()
    number = F.coalesce(*(F.when(own == part["class"], k) for k, part in enumerate(parts)), F.lit(-1))
    rows = documents.select(
        F.col(id_col).alias("id"),
        F.col(text_col).cast("string").alias("text"),
        F.xxhash64(text_col).alias("key"),
        F.coalesce(trains_col, F.lit(False)).alias("trains"),
        number.alias("class"),
    )
    words = materialize(_word_counts(rows, len(parts)))
    names = ["count", *(f"count_{k}" for k in range(len(parts)))]
    seen = words.agg(
        *(
            F.coalesce(F.sum(how), F.lit(0)).alias(f"{name}_{label}")
            for name in names
            for label, how in (("n", F.col(name)), ("v", (F.col(name) > 0).cast("long")), ("once", (F.col(name) == 1).cast("long")), ("twice", (F.col(name) == 2).cast("long")))
        )
    ).first()
    ends = [texts, *(part["count"] for part in parts)]
    tokens = [seen[f"{name}_n"] + end for name, end in zip(names, ends, strict=True)]
    n, v = tokens[0], seen["count_v"] + (texts > 0)
    discounts = [_discount(seen[f"{name}_once"], seen[f"{name}_twice"]) for name in names]
    freed = [d * seen[f"{name}_v"] / size if size else 1.0 for d, name, size in zip(discounts, names, tokens, strict=True)]
    pieces = read_pieces(rank_file)
    for _ in range(rounds):
        pieces = _refit(words, pieces)
    sent = spark.sparkContext.broadcast(pieces)

    def shares(counts: list[np.ndarray], spelled: np.ndarray) -> list[np.ndarray]:
        """Log10 of a word's probability in each part: its own discounted share, then that of all, then the lattice.

        ``spelled`` is a natural log, as long words have likelihoods below any float.
        """
        with np.errstate(divide="ignore"):
            levels = [np.log(np.maximum(c - d, 0) / max(size, 1)) for c, d, size in zip(counts, discounts, tokens, strict=True)]
            backed_off = np.log(freed)
        every = np.logaddexp(levels[0], backed_off[0] + spelled)
        return [x / math.log(10) for x in [np.logaddexp(level, f + every) for level, f in zip(levels[1:], backed_off[1:], strict=True)] or [every]]

    parts_n = max(1, len(parts))
    logs = [f"log_{k}" for k in range(parts_n)]

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            held, counts = batch.column(0).to_pylist(), [c.to_numpy().astype(float) for c in batch.columns[1:]]
            stops = np.cumsum([len(w) for w in held])
            hashes = span_hashes(np.frombuffer(b"".join(held), dtype=np.uint8), np.append(0, stops[:-1]), stops) if held else np.empty(0, np.uint64)
            spelled = lattice(held, sent.value)[0] + math.log(1 - END_SHARE)
            found = [pa.array(share.astype(np.float32)) for share in shares(counts, spelled)]
            yield pa.RecordBatch.from_arrays([pa.array(hashes.view(np.int64)), batch.column(1), *found], names=["hash", "count", *logs])

    weighed = materialize(words.mapInArrow(weigh, "hash long, count long, " + ", ".join(f"{name} float" for name in logs)))
    # At most 1 / FREQUENT words can be that frequent.
    limit = max(1.0, n * FREQUENT)
    top = weighed.where(F.col("count") >= limit).toArrow().sort_by("hash")
    frequent = spark.sparkContext.broadcast([top[name].to_numpy() for name in ("hash", "count", *logs)])
    end_logs = [float(x[0]) for x in shares([np.array([end + d]) for end, d in zip(ends, discounts, strict=True)], np.log([END_SHARE]))]
    end_base = math.log10(texts + ADDED)

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """For each text a row with what its frequent words add, and one for each of its rare words."""
        known, known_counts, *known_logs = frequent.value
        values = [None, np.log10(known_counts + ADDED), *known_logs]
        start = [int(texts > 0), end_base, *end_logs]
        for batch in batches:
            data = [(t or "").encode().lower() for t in batch.column(1).to_pylist()]
            for first, held in chunks(data):
                joined, size = np.frombuffer(b"\n".join(held), dtype=np.uint8), len(held)
                starts, stops = word_spans(joined)
                hashes = span_hashes(joined, starts, stops).view(np.int64)
                owner = np.searchsorted(np.cumsum([len(t) + 1 for t in held]), starts, side="right")
                at = np.searchsorted(known, hashes)
                at[at == len(known)] = 0
                hit = known[at] == hashes if len(known) else np.zeros(len(hashes), dtype=bool)
                sums = [np.bincount(owner[hit], None if x is None else x[at[hit]], minlength=size) + s for x, s in zip(values, start, strict=True)]
                rare_owner, rare = owner[~hit], hashes[~hit]
                order = np.lexsort((rare, rare_owner))
                rare_owner, rare = rare_owner[order], rare[order]
                new = np.flatnonzero(np.append(True, (rare[1:] != rare[:-1]) | (rare_owner[1:] != rare_owner[:-1]))[: len(rare)])
                times = np.diff(np.append(new, len(rare)))
                at_row = pa.array(np.append(np.arange(size), rare_owner[new]) + first)
                own_key = batch.column(2).to_numpy()[first : first + size]
                padded = lambda x, kind, n=len(new): pa.array(np.append(x, np.zeros(n)).astype(kind))
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).take(at_row),
                        batch.column(2).take(at_row),
                        pa.array(np.append(own_key, rare[new])),
                        pa.array(np.append(np.zeros(size), times).astype(np.int64)),
                        padded(np.ones(size), np.int64),
                        padded(np.bincount(owner, minlength=size) + 1, np.int64),
                        padded(sums[0], np.int64),
                        *(padded(x, np.float64) for x in sums[1:]),
                    ],
                    names=["id", "key", "hash", "times", "copies", "tokens", "known", "base", *(f"sum_{k}" for k in range(parts_n))],
                )

    kind = documents.schema[id_col].dataType.simpleString()
    fields = f"id {kind}, key long, hash long, times long, copies long, tokens long, known long, base double, "
    found = rows.mapInArrow(look_up, fields + ", ".join(f"sum_{k} double" for k in range(parts_n)))
    rare = weighed.where(F.col("count") < limit)
    times = F.col("times")
    sums = (
        found.join(rare, "hash", "left")
        .groupBy("id", "key")
        .agg(
            F.sum("copies").alias("copies"),
            F.sum("tokens").alias("tokens"),
            F.sum(F.col("known") + F.when(F.col("count") > 0, times).otherwise(0)).alias("known"),
            F.sum(F.col("base") + F.coalesce(times * F.log10(F.col("count") + ADDED), F.lit(0.0))).alias("base"),
            *(F.sum(F.col(f"sum_{k}") + F.coalesce(times * F.col(f"log_{k}"), F.lit(0.0))).alias(f"sum_{k}") for k in range(parts_n)),
        )
    )
    # Equal rows were added up under one key; each gets its share back.
    each = sums.select("*", F.explode(F.sequence(F.lit(1).cast("long"), "copies")).alias("copy"))
    size = (F.col("tokens") / F.col("copies")).cast("long")
    priors = [math.log10(part["count"] / sum(p["count"] for p in parts)) for part in parts] or [0.0]
    under = F.array(*(F.col(f"sum_{k}") / F.col("copies") + prior for k, prior in enumerate(priors)))
    best = F.array_max(under)
    return each.select(
        F.col("id").alias(id_col),
        size.alias("n_tokens"),
        (F.col("known") / F.col("copies")).cast("long").alias("n_known"),
        F.lit(n).cast("long").alias("train_tokens"),
        (F.col("base") / F.col("copies") - size * math.log10(n + ADDED * (v + 1))).alias("base_score"),
        (best + F.log10(F.aggregate(under, F.lit(0.0), lambda a, x: a + F.pow(F.lit(10.0), x - best)))).alias("score"),
    )
