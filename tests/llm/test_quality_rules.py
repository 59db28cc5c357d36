"""Counts equal a plain recount; cutoffs keep their guarantee on held-out documents."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

from pyspark.sql import functions as F

from marginlens.llm import quality_rules


def recount(text: str | None) -> tuple:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    grams = Counter(zip(words, words[1:], words[2:]))
    covered = {j for i, gram in enumerate(zip(words, words[1:], words[2:])) if grams[gram] > 1 for j in (i, i + 1, i + 2)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    symbols = len(re.findall(r"[#*$%&|<>]", text))
    n = len(words)
    return n, sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(covered), n < 50 or 100 * len(covered) > 50 * n


def test_counts_match_a_recount(documents):
    got = documents.select("text", quality_rules.measures(F.col("text")).alias("m")).collect()
    for row in got:
        assert tuple(row["m"])[:6] == recount(row["text"]), row["text"]


def test_counts_match_on_the_corpus(spark, sf0001):
    table = spark.read.parquet(f"{sf0001}/documents.parquet")
    for row in table.select("text", quality_rules.measures(F.col("text")).alias("m")).collect():
        assert tuple(row["m"])[:6] == recount(row["text"])


def test_allowed_rejections_is_the_exact_binomial_bound(spark):
    for n in (0, 10, 200, 1000):
        got = spark.range(1).select(quality_rules.allowed_rejections(F.lit(n).cast("long"), 0.02, 0.01)).first()[0]
        total, k = 0.0, -1
        while (total := total + math.comb(n, k + 1) * 0.02 ** (k + 1) * 0.98 ** (n - k - 1)) <= 0.01:
            k += 1
        assert got == k


def test_cutoffs_lose_few_good_documents_and_catch_bad_ones(spark):
    rng = random.Random(3)

    def row(i: int) -> tuple:
        good = i % 5 != 0
        return (rng.choice(["en", "de"]), good, abs(rng.gauss(0.02, 0.01)) if good else rng.uniform(0.03, 0.5), 0.0, rng.random() / 10, 0.05)

    schema = "lang string, good boolean, " + ", ".join(f"{rule} double" for rule in quality_rules.RULES)
    cutoffs = quality_rules.fit_cutoffs(spark.createDataFrame([row(i) for i in range(20000)], schema))
    held = [row(i) for i in range(20000)]
    for lang in ("en", "de"):
        cutoff = cutoffs[lang]["symbol_share"]
        lost = sum(r[2] > cutoff for r in held if r[0] == lang and r[1]) / sum(r[0] == lang and r[1] for r in held)
        caught = sum(r[2] > cutoff for r in held if r[0] == lang and not r[1]) / sum(r[0] == lang and not r[1] for r in held)
        assert lost <= 0.01 / len(quality_rules.RULES) and caught > 0.8


def test_languages_with_few_labels_are_pooled(spark):
    def cutoffs(sizes: dict) -> dict:
        rows = [(lang, i % 5 != 0, 0.01 if i % 5 else 0.5, 0.0, 0.0, 0.0) for lang, n in sizes.items() for i in range(n)]
        schema = "lang string, good boolean, " + ", ".join(f"{rule} double" for rule in quality_rules.RULES)
        return quality_rules.fit_cutoffs(spark.createDataFrame(rows, schema))

    # 0.8 of the rows are good; a proof takes 1753 good labels for one stratum, 2030 each for two.
    for sizes, names in (({"en": 2600, "de": 500, None: 50}, {"(others)"}), ({"en": 2600, "de": 1300, "fr": 1300}, {"en", "(others)"}), ({"en": 1000}, set())):
        got = cutoffs(sizes)
        assert set(got) == names and all(0.01 <= x["symbol_share"] < 0.5 for x in got.values())


def test_without_labels_only_the_base_rule_decides(documents, nothing):
    measured = documents.select("lang", quality_rules.measures(F.col("text")).alias("m"))
    empty = measured.limit(0).select("lang", F.lit(True).alias("good"), "m.*")
    assert quality_rules.fit_cutoffs(empty) == {}
    kept = measured.select((quality_rules.verdict(F.col("m"), F.col("lang"), {}) == ~F.col("m.base_failed")).alias("same"))
    assert kept.where("same").count() == documents.count()
    others = quality_rules.verdict(F.col("m"), F.col("lang"), {quality_rules.OTHERS: {"symbol_share": -1.0}})
    assert measured.where(others).count() == 0
