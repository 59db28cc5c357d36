"""Derived records keep the page's text, refer to what the archive holds, and take linear time."""

from __future__ import annotations

import time

from marginlens.llm import warc_records

DATE = "2025-01-01T00:00:00Z"


def fields(payload: str) -> list[tuple[str, str]]:
    return [tuple(line.split(": ", 1)) for line in payload.split("\r\n") if line]


def test_headers_end_at_the_first_blank_line():
    for end in ("\n", "\r\n"):
        page = end.join(["HTTP/1.1 200 OK", "Server: x", "", "<title>T &amp; U</title>", "first", "", "second"])
        text, meta = (row[5] for row in warc_records.derive("1", "http://a.b", page, DATE))
        assert text == "first\nsecond"
        assert [v for k, v in fields(meta) if k == "source-header"] == ["HTTP/1.1 200 OK", "Server: x"] and ("title", "T & U") in fields(meta)


def test_unclosed_tags_take_one_scan():
    for bad in ("<title>", "<title", "<script", "<a href=\"x", "<html lang", "<!--", "</", "<style></style "):
        start = time.perf_counter()
        warc_records.derive("1", None, bad * (1_000_000 // len(bad)), DATE)
        assert time.perf_counter() - start < 5, bad


def test_given_ids_headers_and_digests_stay(spark):
    rows = [(1, "<p>a", "<urn:uuid:1>", "Server: y", "sha1:ABC"), (2, "<p>b", None, None, None)]
    pages = spark.createDataFrame([(i, "http://a", *rest) for i, *rest in rows], "page_id long, url string, html string, record string, headers string, digest string")
    made = warc_records.derivatives(pages, DATE, record_col="record", headers_col="headers", digest_col="digest").collect()
    own = [r for r in made if r["page_id"] == 1]
    assert {r["refers_to"] for r in own} == {"<urn:uuid:1>"} and len({r["record_id"] for r in made}) == 4
    meta = fields(next(r["payload"] for r in own if r["type"] == "metadata"))
    assert ("source-digest", "sha1:ABC") in meta and ("source-header", "Server: y") in meta
    plain = warc_records.derivatives(pages, DATE).where("page_id = 2").collect()
    assert sorted(plain) == sorted(r for r in made if r["page_id"] == 2)
    assert warc_records.derivatives(pages.limit(0), DATE).count() == 0
