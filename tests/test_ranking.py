"""Running totals over a global order, against sums in plain Python."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from marginlens.functions.ranking import running_totals


def test_numbers_and_sums_follow_the_order(spark):
    rng = random.Random(3)
    rows = [(rng.choice(["a", "a", "a", None, "b"]), i, rng.randint(-5, 9)) for i in range(3000)]
    df = spark.createDataFrame(rows, "team string, id long, points long").repartition(7)
    order = [F.col("points").desc(), F.col("id")]
    got = running_totals(df, order, {"place": F.lit(1), "so_far": F.col("points")}, within=["team"]).collect()
    want = {}
    for team in ("a", "b", None):
        total = 0
        for place, row in enumerate(sorted((r for r in rows if r[0] == team), key=lambda r: (-r[2], r[1])), 1):
            total += row[2]
            want[row[1]] = (team, row[2], place, total)
    assert {r["id"]: (r["team"], r["points"], r["place"], r["so_far"]) for r in got} == want


def test_one_order_over_all_rows_and_none(spark):
    df = spark.range(1000).repartition(5)
    got = running_totals(df, [F.col("id").desc()], {"place": F.lit(1)}).collect()
    assert {r["id"]: r["place"] for r in got} == {i: 1000 - i for i in range(1000)}
    assert running_totals(df.limit(0), [F.col("id")], {"place": F.lit(1)}).count() == 0
