"""Merkle trees against a plain recursive build, and paths that expose a changed row."""

from __future__ import annotations

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from marginlens.llm import merkle, queries


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def leaf_of(*values) -> str:
    return digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def climb(nodes: list[str]) -> tuple[str, list[str]]:
    """The root of ``nodes`` and each node's siblings, level by level."""
    beside, holds = [""] * len(nodes), [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(i, min(i + 8, len(nodes))) for i in range(0, len(nodes), 8)]
        for run in runs:
            for at in run:
                for i in holds[at]:
                    beside[i] += "".join(nodes[j] for j in run if j != at)
        holds = [[i for at in run for i in holds[at]] for run in runs]
        nodes = [digest("".join(nodes[j] for j in run)) for run in runs]
    return nodes[0], beside


def expected(rows: list[tuple]) -> dict:
    """(leaf, subroot, root, digest of siblings) of each (doc_id, source, lang, n_chars, text)."""
    langs = sorted({r[2] for r in rows}, key=lambda x: (x is not None, (x or "").encode()))
    trees = {}
    for lang in langs:
        own = sorted((r for r in rows if r[2] == lang), key=lambda r: (r[0] is not None, r[0] or 0, leaf_of(*r)))
        trees[lang] = (own, *climb([leaf_of(*r) for r in own]))
    root, beyond = climb([trees[lang][1] for lang in langs])
    return {
        (row[0], row[2], leaf_of(*row)): (trees[lang][1], root, digest(beside + outer))
        for lang, outer in zip(langs, beyond)
        for row, beside in zip(trees[lang][0], trees[lang][2])
    }


@pytest.mark.parametrize("sizes", [{"en": 1}, {"en": 513, "de": 8, None: 1}, {"en": 4700, "de": 512, "fr": 9, "": 2}], ids=str)
def test_every_leaf_is_proved(spark, tmp_path, sizes):
    rng = random.Random(1)
    rows = [(0, rng.choice(["web", None]), lang, i, f"Text {i} é") for lang, n in sizes.items() for i in range(n)]
    rng.shuffle(rows)
    rows = [(i * 7, *row[1:]) for i, row in enumerate(rows)]
    spark.createDataFrame(rows, "doc_id long, source string, lang string, n_chars long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    want = expected(rows)
    langs = {r[0]: r[2] for r in rows}
    got = queries.merkle_manifest(spark, str(tmp_path)).collect()
    assert len(got) == len(rows)
    for r in got:
        assert (r["subroot"], r["root"], r["proof_sha256"]) == want[r["doc_id"], langs[r["doc_id"]], r["leaf"]]
        assert r["verified"] == (r["folded_root"] == r["root"])
        assert r["verified"] == (r["doc_id"] not in changed(rows))


def changed(rows: list[tuple]) -> set:
    import zlib

    return {r[0] for r in rows if zlib.crc32(str(r[0]).encode()) % 3 == 0}


def test_odd_rows(documents, nothing):
    """Null ids and texts, a repeated row and clashing column names."""
    columns = [F.col(c) for c in ("doc_id", "source", "lang", "text")]
    leaves = lambda df: df.select("doc_id", "lang", merkle.leaf(columns).alias("node"), F.lit(1).alias("root"), F.lit(2).alias("path"))
    proved = merkle.prove(leaves(documents), "node", "lang", "doc_id").select("row.*", F.col("root").alias("top"), merkle.fold(F.col("row.node"), F.col("path")).alias("folded")).collect()
    assert len(proved) == documents.count()
    assert {r["top"] for r in proved} == {r["folded"] for r in proved} and len({r["top"] for r in proved}) == 1
    assert merkle.prove(leaves(nothing), "node", "lang", "doc_id").count() == 0
