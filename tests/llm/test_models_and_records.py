"""Scores learn what they should; records link to their page."""

from __future__ import annotations

import random

from marginlens.llm import byte_pairs, subword_lm, toxicity, warc_records


def test_toxicity_finds_held_out_insults(spark, documents, nothing):
    rng = random.Random(8)
    words = [f"word{i}" for i in range(300)]
    rows = [(i, " ".join([*rng.choices(words, k=40), *(["numbskull"] if i % 5 == 0 else [])]), int(i % 5 == 0)) for i in range(1500)]
    df = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit(df, df.where("doc_id < 1000").select("doc_id", "toxic"))
    right = {r["doc_id"]: (r["score"] >= 0.3) == (r["doc_id"] % 5 == 0) for r in toxicity.score(df, model).collect()}
    assert sum(right[i] for i in range(1000, 1500)) > 490
    assert toxicity.score(documents, model).where("score between 0 and 1").count() == documents.count()
    assert toxicity.score(nothing, toxicity.fit(nothing, df.limit(0))).count() == 0


def test_likelihood_takes_odd_rows(documents, nothing):
    ranks = byte_pairs.read_ranks(byte_pairs.default_rank_file())
    teaches = documents.selectExpr("*", "doc_id % 2 = 0 AS trains")
    got = subword_lm.score(teaches, ranks, "trains", "lang").collect()
    assert len(got) == documents.count() and all(r["score"] < 0 and r["n_known"] <= r["n_tokens"] for r in got)
    assert subword_lm.score(nothing.selectExpr("*", "true AS trains"), ranks, "trains").count() == 0


def test_longer_unseen_words_are_less_likely(spark):
    rng = random.Random(2)
    junk = "".join(rng.choices("abcdefghijklmnopqrstuvwxyz0123456789", k=4000))
    rows = spark.createDataFrame([(n, junk[:n], False) for n in (1000, 2000, 4000)] + [(0, "some plain words to learn from", True)], "doc_id long, text string, trains boolean")
    got = {r["doc_id"]: r["score"] for r in subword_lm.score(rows, byte_pairs.read_ranks(byte_pairs.default_rank_file()), "trains").collect()}
    assert 1.8 < got[2000] / got[1000] < 2.2 and 1.8 < got[4000] / got[2000] < 2.2


def test_records_refer_to_their_page(spark):
    page = '<html lang="en"><title>T &amp; U</title><script>var t="</p>";</script><p>One <b>two</b><br>three &lt;4&gt;</p><a href="/x">go</a>'
    rows = spark.createDataFrame([(1, "http://a.test/", page), (2, None, None), (3, "http://b.test/", "")], "page_id long, url string, html string")
    got = warc_records.derivatives(rows, "2025-01-01T00:00:00Z").collect()
    assert len(got) == 6 and len({r["record_id"] for r in got}) == 6 and len({r["refers_to"] for r in got}) == 3
    first = {r["type"]: r for r in got if r["page_id"] == 1}
    assert first["conversion"]["payload"] == "One two\nthree <4>\ngo"
    assert "title: T & U\r\n" in first["metadata"]["payload"] and "outlink: /x\r\n" in first["metadata"]["payload"]
    for r in got:
        assert f"Content-Length: {len(r['payload'].encode())}\r\n" in r["headers"] and r["refers_to"] in r["headers"]
