"""Shared lines go everywhere but in the last document, as plain counting says."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from marginlens.llm import repeated_lines
from marginlens.llm.perfect_hash import PerfectHash

SPACES = " \t\n\x0b\x0c\r"


def key(line: str) -> str:
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in line.strip(SPACES))


def expected(rows: list[tuple], min_documents: int = 3, min_chars: int = 20) -> Counter:
    held = {}
    for at, (doc_id, text) in enumerate(rows):
        for line in (text or "").split("\n"):
            if len(key(line)) >= min_chars:
                held.setdefault(key(line), {})[at] = -(1 << 63) if doc_id is None else doc_id
    keeper = {k: max(found.values()) for k, found in held.items() if len(found) >= min_documents}
    out = Counter()
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if (-(1 << 63) if doc_id is None else doc_id) >= keeper.get(key(x), -(1 << 63))]
        out[doc_id, "\n".join(kept), len(lines), len(lines) - len(kept)] += 1
    return out


def found(df) -> Counter:
    return Counter((r["doc_id"], r["kept"], r["n_lines"], r["n_dropped"]) for r in df.collect())


def test_equals_brute_force(spark):
    """Made-up lines: some in two documents, some in most, with other white space and capitals."""
    rng = random.Random(2)
    lines = [f"{rng.choice(['Shared', 'Öffentlich'])} line number {i} of the test" for i in range(60)] + ["short", "", "x" * 19, "é" * 20]
    vary = lambda x: rng.choice(["", " ", "\t"]) + (x.upper() if x.isascii() and rng.random() < 0.3 else x) + rng.choice(["", "\r", "  "])
    texts = ["\n".join(vary(lines[min(int(rng.expovariate(0.06)), 63)]) for _ in range(rng.randint(0, 12))) for _ in range(300)]
    rows = [(i * 5 - 700, text) for i, text in enumerate(texts)]
    for parts in (1, 9):
        df = spark.createDataFrame(rows, "doc_id long, text string").repartition(parts)
        assert found(repeated_lines.remove_shared_lines(df)) == expected(rows)
    assert found(repeated_lines.remove_shared_lines(df, min_documents=2, min_chars=5)) == expected(rows, 2, 5)


def test_odd_rows(documents, nothing):
    rows = [(r["doc_id"], r["text"]) for r in documents.collect()]
    assert found(repeated_lines.remove_shared_lines(documents)) == expected(rows)
    many = documents.union(documents).union(documents)
    assert found(repeated_lines.remove_shared_lines(many)) == expected(rows * 3)
    assert repeated_lines.remove_shared_lines(nothing).count() == 0


def test_perfect_hash_numbers_every_key_once():
    rng = np.random.default_rng(4)
    for n in (0, 1, 2, 1000, 50_000):
        high, low = rng.integers(0, 1 << 10, n, dtype=np.uint64), np.arange(n, dtype=np.uint64)
        slots = PerfectHash.build(high, low)
        assert sorted(slots.numbers(high, low)) == list(range(n))
        assert sum(slots.sizes) < 5 * n + 1000
        others = slots.numbers(high, low + np.uint64(n))
        assert ((others >= -1) & (others < n)).all()
