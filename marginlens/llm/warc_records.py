"""Derivatives of archived web responses: linked metadata and plain-text conversion records.

Each response yields two WARC records that refer to it: its text, and fields that
describe it (digest, title, language, links, the headers it was served with).
Record ids follow from the response, so a rerun writes the same ones.
"""

from __future__ import annotations

import base64
import hashlib
import html
import re
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A tag ends before the next "<", so that unclosed ones cost one scan in all.
_MARKUP = re.compile(
    r"<!--.*?(?:-->|$)|<(script|style|noscript|template|title)\b[^<>]*>.*?(?:</\1\b[^<>]*>|$)|<(/?[a-z][a-z0-9]*)\b[^<>]*>|<[!?/][^<>]*>", re.I | re.S
)
_TITLE = re.compile(r"<title\b[^<>]*>", re.I)
_TITLE_END = re.compile(r"</title\b", re.I)
_LANG = re.compile(r"<html\b[^<>]*?\blang\s*=\s*[\"']?([\w-]+)", re.I)
_LINK = re.compile(r"<a\b[^<>]*?\bhref\s*=\s*(?:\"([^\"<>]*)\"|'([^'<>]*)'|([^\s<>\"']+))", re.I)
#: Status line and header lines up to the first blank line.
_HEAD = re.compile(r"HTTP/\d[^\n]*\n(?:[^\r\n][^\n]*\n)*\r?\n")
#: Elements that run on within a line; any other tag ends it.
INLINE = frozenset("a abbr b bdi bdo cite code data dfn em font i kbd mark q s samp small span strong sub sup time tt u var wbr".split())

SCHEMA = "type string, record_id string, refers_to string, target_uri string, headers string, payload string"


def plain_text(markup: str) -> str:
    """The text a reader sees, one line a block; scripts, styles, comments and the title go."""
    space = lambda m: "" if m[2] and m[2].lstrip("/").lower() in INLINE else "\n"
    lines = html.unescape(_MARKUP.sub(space, markup)).split("\n")
    return "\n".join(line for line in (" ".join(x.split()) for x in lines) if line)


def _digest(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def _urn(*parts: str) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, ' '.join(parts))}>"


def _one_line(value: str) -> str:
    return " ".join(value.split())


def _title(markup: str) -> str | None:
    begin = _TITLE.search(markup)
    end = begin and _TITLE_END.search(markup, begin.end())
    return _one_line(html.unescape(markup[begin.end() : end.start()])) if end else None


def derive(
    page_id: str, url: str | None, body: str | None, date: str, record: str | None = None, headers: str | None = None, digest: str | None = None
) -> list[tuple[str, ...]]:
    """The conversion and the metadata record of one response, as rows of SCHEMA.

    ``record``, ``headers`` and ``digest`` are those that the archive gave the response.
    """
    url, body = _one_line(url or ""), body or ""
    served = _HEAD.match(body) if body.startswith("HTTP/") else None
    markup = body[served.end() :] if served else body
    source_digest = digest or _digest(markup.encode())
    response = record or _urn("response", page_id, url, source_digest)
    headers = headers or (served[0] if served else "")
    title, lang = _title(markup), _LANG.search(markup)
    links = dict.fromkeys(_one_line(html.unescape(next(filter(None, m.groups()), ""))) for m in _LINK.finditer(markup))
    fields = [("source-digest", source_digest), ("source-length", str(len(markup.encode())))]
    fields += [("title", title)] if title is not None else []
    fields += [("language", lang[1])] if lang else []
    fields += [("source-header", line.strip()) for line in headers.splitlines() if line.strip()]
    fields += [("outlink", link) for link in links if link]
    rows = []
    for kind, content_type, payload in (
        ("conversion", "text/plain; charset=utf-8", plain_text(markup)),
        ("metadata", "application/warc-fields", "".join(f"{k}: {v}\r\n" for k, v in fields)),
    ):
        block = payload.encode()
        own = _urn(kind, response)
        head = [("WARC-Type", kind), ("WARC-Record-ID", own), ("WARC-Date", date), ("WARC-Refers-To", response)]
        head += [("WARC-Target-URI", url)] if url else []
        head += [("WARC-Block-Digest", _digest(block)), ("Content-Type", content_type), ("Content-Length", str(len(block)))]
        rows.append((kind, own, response, url, "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in head), payload))
    return rows


def derivatives(
    pages: DataFrame,
    date: str,
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
    record_col: str | None = None,
    headers_col: str | None = None,
    digest_col: str | None = None,
) -> DataFrame:
    """Two rows a page: its conversion and its metadata record, with the page's id.

    ``date`` is the archiving time in ISO 8601, written to every record.  A record's
    bytes are ``headers``, an empty line, ``payload`` and two line ends.  Null pages
    give empty texts; a null address leaves its header out; equal rows give equal
    records.  A page that begins with its HTTP header block keeps it in its metadata.

    If the archive's own record ids, header blocks and digests are at hand, name their
    columns: records then refer to those ids and repeat the rest unchanged.  Where one
    is null, it is made from the page.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, rows = [], []
            for page, url, body, *given in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                made = derive(str(page), url, body, date, *given)
                ids += [page] * len(made)
                rows += made
            columns = [pa.array(column, pa.string()) for column in zip(*rows)] or [pa.array([], pa.string())] * 6
            yield pa.RecordBatch.from_arrays([pa.array(ids, batch.schema.field(0).type), *columns], names=["id", *(f.split()[0] for f in SCHEMA.split(", "))])

    kind = pages.schema[id_col].dataType.simpleString()
    texts = {"url": url_col, "html": html_col, "record": record_col, "headers": headers_col, "digest": digest_col}
    rows = pages.select(F.col(id_col).alias("id"), *((F.col(c) if c else F.lit(None)).cast("string").alias(name) for name, c in texts.items()))
    return rows.mapInArrow(run, f"id {kind}, {SCHEMA}").withColumnRenamed("id", id_col)
