"""Fingerprints follow the text alone, and successors the order of ids."""

from __future__ import annotations

from pyspark.sql import functions as F

from marginlens.llm import syncmers


def test_likeness_and_successors(documents, nothing):
    marked = documents.withColumn("mark", syncmers.sketch(F.col("text")))
    followed = syncmers.with_next(marked, "doc_id", F.struct("doc_id", "mark"), "next").select("doc_id", "next.doc_id", "text", syncmers.likeness(F.col("mark"), F.col("mark"))).collect()
    ids = sorted((r[0] for r in followed), key=lambda x: (x is not None, x or 0))
    assert sorted(((r[0], r[1]) for r in followed), key=str) == sorted(zip(ids, ids[1:] + ids[:1]), key=str)
    assert all(r[3] == 1.0 for r in followed)
    assert syncmers.with_next(nothing, "doc_id", F.col("text"), "next").count() == 0


def test_anchors_do_not_depend_on_what_surrounds_them(spark):
    inner = " ".join(f"w{i * 7 % 31}" for i in range(40))
    rows = spark.createDataFrame([(inner,), (f"before it {inner} and after",)], "text string")
    alone, within = (r[0] for r in rows.select(syncmers.anchors(F.col("text"))).collect())
    assert [(a["at"] + 2, a["hash"]) for a in alone] == [(a["at"], a["hash"]) for a in within if 2 <= a["at"] <= 39]


def test_a_far_id_leaves_the_others_spread_over_ranges(spark):
    rows = spark.createDataFrame([(i,) for i in (*range(2000), 10**15)], "doc_id long")
    followed = syncmers.with_next(rows, "doc_id", F.col("doc_id"), "next").withColumn("task", F.spark_partition_id()).collect()
    assert {r["doc_id"]: r["next"] for r in followed} == {**{i: i + 1 for i in range(1999)}, 1999: 10**15, 10**15: 0}
    blocks = syncmers.ranges(rows, "doc_id")
    assert rows.groupBy(blocks).count().agg(F.max("count")).first()[0] < 20
