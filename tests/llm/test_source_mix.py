"""Every prefix of the mix holds each source within a block of its share."""

from __future__ import annotations

import math
import random
from fractions import Fraction

from marginlens.llm import source_mix


def test_timetable_stays_within_one_block_of_the_exact_weights():
    rng = random.Random(4)
    for n_sources in (1, 2, 7, 30, 300):
        weights = {f"s{i}": rng.random() ** 3 + 1e-4 for i in range(n_sources)}
        total, slots = sum(map(Fraction, weights.values())), 20000
        blocks = {name: math.ceil(slots * Fraction(weight) / total) for name, weight in weights.items()}
        rows = source_mix.timetable(weights, blocks).to_pylist()
        assert len(rows) == sum(blocks.values()) and len({r["slot"] for r in rows}) == len(rows)
        assert {r["slot"] for r in rows} >= set(range(slots))
        for r in rows:
            weight = Fraction(weights[r["source"]]) / total
            # So before and after the slot, the source is less than one block from its share.
            assert math.floor(r["block"] / weight) == r["release"] <= r["slot"] < r["deadline"] == math.ceil((r["block"] + 1) / weight)


def test_every_source_keeps_its_own_weight(spark):
    rows = spark.createDataFrame([(i, f"s{i % 250}", "x" * 99) for i in range(1000)], "doc_id long, source string, text string")
    mixed = source_mix.mix(rows, source_mix.tempered(source_mix.volumes(rows)), block_chars=100)
    assert mixed.where("mix.source = source").count() == 1000
    assert mixed.where("mix.slot < mix.release or mix.slot >= mix.deadline").count() == 0
    assert mixed.select("mix.slot").distinct().count() == 1000


def test_all_rows_get_a_place(documents, nothing):
    weights = source_mix.tempered(source_mix.volumes(documents))
    mixed = source_mix.mix(documents, weights, block_chars=500)
    assert mixed.count() == documents.count() and mixed.columns == [*documents.columns, "mix"]
    assert mixed.where("mix.slot < mix.release or mix.slot >= mix.deadline").count() == 0
    assert source_mix.mix(nothing, source_mix.tempered(source_mix.volumes(nothing))).count() == 0
