"""The fact and every report against independent SQL at sf0.01."""

from __future__ import annotations

import datetime as dt

import pytest

from marginlens.operators import fact_sql, reports_sql
from marginlens.plans import jobs
from tests.oracle import assert_matches

CASES = [
    ("monthly_revenue", fact_sql.MONTHLY_REVENUE_SQL, False),
    ("monthly_support", fact_sql.MONTHLY_SUPPORT_SQL, False),
    ("monthly_discounts", fact_sql.MONTHLY_DISCOUNTS_SQL, False),
    ("account_profitability", fact_sql.ACCOUNT_PROFITABILITY_SQL, False),
    ("check_fact_conformance", fact_sql.FACT_CONFORMANCE_SQL, False),
    ("account_totals", reports_sql.ACCOUNT_TOTALS_SQL, False),
    ("top_accounts", reports_sql.TOP_ACCOUNTS_SQL, True),
    ("bottom_accounts", reports_sql.BOTTOM_ACCOUNTS_SQL, True),
    ("margin_leakage", reports_sql.MARGIN_LEAKAGE_SQL, True),
    ("support_pressure", reports_sql.SUPPORT_PRESSURE_SQL, True),
    ("low_margin_months", reports_sql.LOW_MARGIN_MONTHS_SQL, True),
    ("account_strategy", reports_sql.ACCOUNT_STRATEGY_SQL, True),
    ("recent_performance", reports_sql.RECENT_PERFORMANCE_SQL, False),
    ("margin_trend", reports_sql.MARGIN_TREND_SQL, True),
    ("recent_status", reports_sql.RECENT_STATUS_SQL, True),
    ("deterioration_labels", reports_sql.DETERIORATION_LABELS_SQL, False),
    ("lapsed_accounts", reports_sql.LAPSED_ACCOUNTS_SQL, False),
    ("account_scorecard", reports_sql.ACCOUNT_SCORECARD_SQL, False),
    ("segment_profitability", reports_sql.SEGMENT_PROFITABILITY_SQL, False),
    ("monthly_portfolio_summary", reports_sql.MONTHLY_PORTFOLIO_SUMMARY_SQL, False),
    ("account_lifetime", reports_sql.ACCOUNT_LIFETIME_SQL, False),
    ("cohort_profitability", reports_sql.COHORT_PROFITABILITY_SQL, False),
    ("usage_margin_bands", reports_sql.USAGE_MARGIN_BANDS_SQL, False),
    ("plan_profitability", reports_sql.PLAN_PROFITABILITY_SQL, False),
]


@pytest.mark.parametrize("name,sql,ordered", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, sf001, name, sql, ordered):
    n = assert_matches(getattr(jobs, name)(spark, sf001), sf001, sql, ordered)
    if name not in ("check_fact_conformance",):
        assert n > 0


def test_historical_performance_pinned(spark, sf001):
    df = jobs.historical_performance(spark, sf001, as_of=dt.date(2024, 12, 1))
    assert assert_matches(df, sf001, reports_sql.HISTORICAL_PERFORMANCE_SQL) > 0


@pytest.mark.parametrize("name,sql,ordered", CASES[:4] + CASES[5:7], ids=[c[0] for c in CASES[:4] + CASES[5:7]])
def test_odd_rows(spark, odd, name, sql, ordered):
    """Nulls, repeated rows and repeated keys give the same answers."""
    assert_matches(getattr(jobs, name)(spark, odd), odd, sql, ordered)
