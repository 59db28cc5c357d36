"""Phrases and their counts against plain counting of every sequence."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
from pyspark.sql import functions as F

from marginlens.llm import collocations
from marginlens.llm.phrase_trie import PhraseTrie, merged


def expected(rows: list[tuple], min_count: int, top: int) -> list[tuple]:
    counts, words = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\n-\r]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            piece = re.findall(r"[^ \t]+", piece)
            words[lang] += len(piece)
            counts[lang].update(tuple(piece[i : i + k]) for k in (1, 2, 3) for i in range(len(piece) - k + 1))
    out = []
    for lang, f in counts.items():
        frequent = {p: a for p, a in f.items() if len(p) > 1 and a >= min_count}
        found = []
        for p, a in frequent.items():
            if any(len(q) > len(p) and p in (q[:2], q[1:]) and 100 * b >= 50 * a for q, b in frequent.items()):
                continue
            score, _, l, r = min((1_000_000 * a * a // (f[p[:k]] * f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
            found.append((-score, -a, " ".join(p).encode(), l, r))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(found)[:top], 1):
            out.append((lang, rank, phrase.decode(), -a, l, r, words[lang], -score))
    return sorted(out)


def made_up(n: int) -> list[tuple]:
    """Invented texts in which some words keep company."""
    rng = random.Random(6)
    words = ["New", "york", "city", "état", "of", "the", "The", "a", "x-ray", "日本", "#1"] + [f"w{i}" for i in range(25)]
    rows = []
    for _ in range(n):
        text = ""
        for _ in range(rng.randint(0, 60)):
            text += rng.choice([rng.choice(words), "new york city", "of the", "état major"]) + rng.choice([" "] * 8 + [". ", ",", "\n", "\t ", " ; "])
        rows.append((rng.choice(["en", "en", "fr", None]), text))
    return rows + [("en", None), ("fr", ""), (None, " . ")]


def test_equals_plain_counting(spark):
    rows = made_up(400)
    df = spark.createDataFrame(rows, "lang string, text string").repartition(5)
    for top in (2000, 7):
        got = sorted(tuple(r) for r in collocations.mine(df, min_count=4, top=top).collect())
        assert got == expected(rows, 4, top) and got


def test_odd_rows(documents, nothing):
    rows = [(r["lang"], r["text"]) for r in documents.collect()]
    assert sorted(tuple(r) for r in collocations.mine(documents).collect()) == expected(rows, 10, 2000)
    assert collocations.mine(nothing).count() == 0


def test_scores_are_exact(spark):
    """Counts whose products pass 64 bits."""
    a, l, r = 9_999_999_999_999, 99_999_999_999_999, 31_415_926_535_897
    got = spark.range(1).select(collocations._score(*(F.lit(x) for x in (a, l, r)))).first()[0]
    assert got == 1_000_000 * a * a // (l * r)


def test_trie_spills_and_counts_everything():
    rng = np.random.default_rng(8)
    ids = rng.zipf(1.3, (60_000, 2)).astype(np.uint64)
    trie, runs = PhraseTrie(2, 5, capacity=3000), []
    for part in np.split(ids, 20):
        runs += trie.add("en", part)
        assert trie.sizes.total() <= 3000
    runs += trie.spill()
    found, counts = merged(np.concatenate([r[2] for r in runs]), np.concatenate([r[3] for r in runs]))
    assert len(runs) > 10 and dict(zip(map(tuple, found.tolist()), counts.tolist())) == Counter(map(tuple, ids.tolist()))
    for *_, keys, _ in runs:
        assert keys.tolist() == sorted(keys.tolist())
