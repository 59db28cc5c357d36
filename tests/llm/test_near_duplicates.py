"""Near-duplicate groups equal those of comparing every pair."""

from __future__ import annotations

import random
from itertools import combinations

from marginlens.llm import components as linking
from marginlens.llm import near_duplicates
from marginlens.llm.components import components


def brute(rows: list[tuple]) -> dict:
    """{id: (set size, least id reachable)} by all pairs."""
    sets = []
    for _, text in rows:
        words = (text or "").encode().lower().split()
        size = min(5, len(words))
        sets.append({tuple(words[i : i + size]) for i in range(len(words) - size + 1)} if words else set())
    parent = list(range(len(rows)))

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for i, j in combinations(range(len(rows)), 2):
        if sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j]):
            parent[root(i)] = root(j)
    least = {}
    for i, (key, _) in enumerate(rows):
        least[root(i)] = min(key, least.get(root(i), key))
    return {key: (len(sets[i]), least[root(i)]) for i, (key, _) in enumerate(rows)}


def test_groups_match_all_pairs(spark, made_up, nothing):
    rng = random.Random(9)
    short = [f"{a} {b} {c} d e f g h"[: rng.randint(5, 15)] for a, b, c in (rng.choices("xyz", k=3) for _ in range(30))]
    rows = [row[:2] for row in made_up] + [(1000 + i, text) for i, text in enumerate(short)]
    got = near_duplicates.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string").repartition(7)).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in got} == brute(rows)
    assert near_duplicates.near_duplicates(nothing).count() == 0


def test_repeated_rows_and_null_ids_stay(documents):
    got = near_duplicates.near_duplicates(documents)
    assert got.count() == documents.count()
    assert got.where("doc_id is null").count() == 1


def test_whole_corpus_matches_all_pairs(spark, sf0001):
    table = spark.read.parquet(f"{sf0001}/documents.parquet")
    rows = [tuple(r) for r in table.select("doc_id", "text").collect()]
    got = near_duplicates.near_duplicates(table).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in got} == brute(rows)


def test_copies_that_differ_more_from_each_other_than_from_one(spark):
    """Made-up copies of one text, each with other edits: pairs of copies are below the threshold, the text links them all."""
    rng = random.Random(12)
    base = [f"w{i}" for i in range(220)]

    def copy(i: int) -> str:
        words = list(base)
        for at in rng.sample(range(220), 6):
            words[at] = f"edit{i}x{at}"
        return " ".join(words)

    rows = [(0, " ".join(base))] + [(i, copy(i)) for i in range(1, 200)]
    for some in (rows, rows[1:]):
        got = near_duplicates.near_duplicates(spark.createDataFrame(some, "doc_id long, text string").repartition(6)).collect()
        assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in got} == brute(some)


def test_a_pair_is_found_among_many_texts_with_one_passage(spark):
    passage = [f"shared{i}" for i in range(184)]
    text = lambda i, own: " ".join([*passage, *(f"own{i}x{j}" for j in range(own))])
    rows = [(i, text(i, 70)) for i in range(3000)] + [(5000, text(5000, 5)), (5001, text(5001, 5))]
    got = near_duplicates.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string").repartition(8)).collect()
    assert {r["doc_id"]: r["component_id"] for r in got} == {i: i for i, _ in rows} | {5001: 5000}


def test_tiles_connect_all_members_of_a_signature(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "TILE", 3)
    rows = [(7, i, i // 2, 100, [0] * 8, bytes(range(200))) for i in range(20)]
    members = spark.createDataFrame(rows, "key long, owner long, group long, size long, sketch array<long>, items binary")
    placed = near_duplicates._tiles(members).collect()
    met = {}
    for r in placed:
        met.setdefault((r["low"], r["high"]), set()).add(r["owner"])
    assert all(any({i, j} <= tile for tile in met.values()) for i, j in combinations(range(20), 2))
    for exact in (False, True):
        found = near_duplicates._linked(members, 75, exact).collect()
        assert len(found) <= len(placed) and all(a // 2 != b // 2 for a, b in found)
        groups = components(spark.createDataFrame([(a // 2, b // 2) for a, b in found], "a long, b long"))
        assert {r["component"] for r in groups.collect()} == {0} and groups.count() == 10


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)] + [(7, 7)]
    found = dict(components(spark.createDataFrame(links, "a long, b long")).collect())
    assert found == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 130)}


def test_components_span_the_links_of_several_tasks(spark, monkeypatch):
    monkeypatch.setattr(linking, "LINKS", 7)
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)] + [(7, 7)]
    found = components(spark.createDataFrame(links, "a long, b long")).collect()
    assert len(found) == 71 and dict(found) == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 130)}


def test_components_need_one_table_where_a_task_can_hold_the_links(spark, monkeypatch):
    written = []
    monkeypatch.setattr(linking, "materialize", lambda df: written.append(df) or df)
    assert components(spark.createDataFrame([(i, i + 1) for i in range(40)], "a long, b long")).count() == 41
    assert len(written) == 1


def test_of_signatures_with_the_same_owners_one_stays(spark):
    held = {1: (5, 6), 2: (5, 6), 3: (5, 6, 7), 4: (6, 7), 5: (7,)}
    members = spark.createDataFrame([(key, owner) for key, owners in held.items() for owner in owners], "key long, owner long")
    left = {(r["key"], r["owner"]) for r in near_duplicates._telling(members).collect()}
    assert left == {(1, 5), (1, 6), (3, 5), (3, 6), (3, 7), (4, 6), (4, 7)}
