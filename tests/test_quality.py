"""Integrity checks and reconciliation against independent SQL, plus planted faults."""

from __future__ import annotations

import datetime as dt

import pytest

from marginlens.operators import fact_sql, quality_sql
from marginlens.plans import jobs
from marginlens.schemas import INPUT_SCHEMAS
from tests.oracle import assert_matches

CASES = [
    ("check_not_null", quality_sql.CHECK_NOT_NULL_SQL),
    ("check_primary_keys", quality_sql.CHECK_PRIMARY_KEYS_SQL),
    ("check_foreign_keys", quality_sql.CHECK_FOREIGN_KEYS_SQL),
    ("check_domains", quality_sql.CHECK_DOMAINS_SQL),
    ("validation_summary", quality_sql.VALIDATION_SUMMARY_SQL),
    ("reconcile_fact_revenue", fact_sql.RECONCILE_FACT_REVENUE_SQL),
    ("unbilled_support_months", fact_sql.UNBILLED_SUPPORT_MONTHS_SQL),
    ("multi_subscription_accounts", fact_sql.MULTI_SUBSCRIPTION_ACCOUNTS_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_sql(spark, request, which, name, sql):
    folder = request.getfixturevalue(which)
    assert assert_matches(getattr(jobs, name)(spark, folder), folder, sql) > 0


def test_summary_has_every_rule(spark, odd):
    rows = jobs.validation_summary(spark, odd).collect()
    assert len(rows) == 28
    assert any(not r["passed"] for r in rows)


def test_quarantine_counts_follow_summary(spark, odd):
    summary = {(r["table_name"], r["rule"]): r["violations"] for r in jobs.validation_summary(spark, odd).collect()}
    keys = {r["table_name"]: r for r in jobs.check_primary_keys(spark, odd).collect()}
    listed = {
        (r["table_name"], r["rule"]): r["count"]
        for r in jobs.quarantine_invalid_rows(spark, odd).groupBy("table_name", "rule").count().collect()
    }
    for (table, rule), violations in summary.items():
        expected = violations
        if rule == "primary_key":
            expected = keys[table]["excess_rows"] + keys[table]["duplicate_keys"]
        assert listed.get((table, rule), 0) == expected, (table, rule)


def _tables(spark, **rows):
    out = {}
    for name, schema in INPUT_SCHEMAS.items():
        out[name] = spark.createDataFrame(rows.get(name, []), schema)
    return out


def test_read_table_routes(spark, sf0001):
    from marginlens.sources.tables import read_table

    by_folder = read_table(spark, "plans", sf0001)
    by_path = read_table(spark, f"{sf0001}/plans.parquet")
    by_folder.createOrReplaceTempView("plans_view")
    by_query = read_table(spark, "SELECT * FROM plans_view")
    assert by_folder.count() == by_path.count() == by_query.count() > 0
