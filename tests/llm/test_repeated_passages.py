"""What is removed equals a search for every string of the length at every place."""

from __future__ import annotations

import random
from collections import Counter

from marginlens.llm.repeated_passages import SPAN, remove_repeated


def brute(texts: list[str | None]) -> list[tuple]:
    data = [(text or "").encode() for text in texts]
    times = Counter(d[i : i + SPAN] for d in data for i in range(len(d) - SPAN + 1))
    out = []
    for d in data:
        gone = bytearray(len(d))
        for i in range(len(d) - SPAN + 1):
            if times[d[i : i + SPAN]] > 1:
                gone[i : i + SPAN] = b"\x01" * SPAN
        spans = sum(1 for i, g in enumerate(gone) if g and not (i and gone[i - 1]))
        out.append((len(d), sum(gone), spans, bytes(b for b, g in zip(d, gone) if not g)))
    return out


def check(spark, texts):
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(6)
    got = {r["doc_id"]: (r["n_bytes"], r["n_removed"], r["n_spans"], bytes(r["kept"])) for r in remove_repeated(df).collect()}
    assert got == dict(enumerate(brute(texts)))


def test_matches_brute_force(spark, made_up):
    rng = random.Random(2)
    letters = lambda n: "".join(rng.choices("abcdé ", k=n))
    shared = [letters(n) for n in (380, 399, 401, 450, 520, 900, 2500)]
    texts = [row[1] for row in made_up]
    for _ in range(60):
        passage = rng.choice(shared)
        cut = rng.randint(0, len(passage) // 3)
        texts.append(letters(rng.randint(0, 300)) + passage[cut : rng.randint(2 * len(passage) // 3, len(passage))] + letters(rng.randint(0, 300)))
    texts += [shared[5] + "-" + shared[5], "ab" * 700, "z" * 400, "z" * 399, "q" * 401]
    check(spark, texts)


def test_matches_brute_force_on_the_corpus(spark, sf0001):
    table = spark.read.parquet(f"{sf0001}/documents.parquet").orderBy("doc_id").limit(120)
    check(spark, [row["text"] for row in table.collect()])


def test_repeated_rows_and_empty_tables(documents, nothing):
    assert remove_repeated(documents).count() == documents.count()
    assert remove_repeated(nothing).count() == 0
