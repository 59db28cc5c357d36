"""Comparing a Spark result with an independent DuckDB statement over the same tables."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import duckdb

INPUTS = ("accounts", "plans", "subscriptions", "invoices", "usage_metrics", "support_costs")


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for table in INPUTS:
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{folder}/{table}.parquet')")
    return con


def _norm(value):
    if isinstance(value, Decimal):
        return value.normalize() if value == value else value
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, float):
        return round(value, 9)
    return value


def _key(row):
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in row)


def rows_of(df) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def sql_rows(folder: str, sql: str) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in duck(folder).sql(sql).fetchall()]


def assert_matches(df, folder: str, sql: str, ordered: bool = False) -> int:
    """Assert that ``df`` equals the statement's result, as a multiset or in order."""
    got = rows_of(df)
    want = sql_rows(folder, sql)
    if not ordered:
        got, want = sorted(got, key=_key), sorted(want, key=_key)
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    for i, (g, w) in enumerate(zip(got, want)):
        assert g == w, f"row {i}: {g} != {w}"
    return len(got)
