"""Boundary cases of the fact and the period reports, on small rows built here."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest

from marginlens.operators import fact as fact_ops
from marginlens.operators import reports
from marginlens.schemas import FACT, INVOICES, PLANS, SUBSCRIPTIONS, SUPPORT_COSTS

M = dt.date(2024, 3, 1)


@pytest.fixture(scope="module")
def edge_fact(spark):
    """One month per account; each account isolates one rule of the fact."""
    invoices = spark.createDataFrame(
        [
            (1, 1, M, D("900.00")),
            (2, 2, M, D("500.00")),
            (3, 3, M, D("0.00")),
            (4, 4, M, D("1000.00")),
            (5, 5, M, D("1000.00")),
            (6, 6, M, D("100.00")),
            (7, 7, M, D("500.00")),
            (8, 8, M, D("300.00")),
            (9, 8, M, D("200.00")),
        ],
        INVOICES,
    )
    plans = spark.createDataFrame(
        [(1, "P1000", D("1000.00"), None, None), (2, "P500", D("500.00"), None, None), (3, "P100.50", D("100.50"), None, None)],
        PLANS,
    )
    subs = spark.createDataFrame(
        [
            (11, 1, 1, D("10.00"), None, None, "active"),
            (13, 3, 2, D("10.00"), None, None, "active"),
            (14, 4, 2, D("0.00"), None, None, "active"),
            (15, 5, 2, D("0.00"), None, None, "active"),
            (16, 6, 3, D("1.00"), None, None, "active"),
            (17, 7, 2, None, None, None, "active"),
            (18, 8, 2, D("10.00"), None, None, "active"),
        ],
        SUBSCRIPTIONS,
    )
    support = spark.createDataFrame(
        [
            (1, M, 1, None, D("120.00")),
            (3, M, 1, None, D("30.00")),
            (4, M, 1, None, D("955.05")),
            (5, M, 1, None, D("955.10")),
            (7, M, 1, None, D("600.00")),
            # Support in a month without an invoice never reaches the fact.
            (1, dt.date(2024, 4, 1), 1, None, D("75.00")),
        ],
        SUPPORT_COSTS,
    )
    exact = fact_ops.account_profitability(invoices, support, subs, plans)
    return {r["account_id"]: r for r in exact.collect()}, {
        r["account_id"]: r for r in fact_ops.stored_fact(exact).collect()
    }


@pytest.mark.parametrize(
    "account,discount,profit,margin,stored_margin",
    [
        (1, D("100.00"), D("680.00"), D("0.7556"), D("0.76")),
        (2, D("0.00"), D("500.00"), D("1.0000"), D("1.00")),
        (3, D("50.00"), D("-80.00"), None, None),
        (4, D("0.00"), D("44.95"), D("0.0450"), D("0.05")),
        (5, D("0.00"), D("44.90"), D("0.0449"), D("0.04")),
        (6, D("1.01"), D("99.00"), D("0.9900"), D("0.99")),
        (7, D("0.00"), D("-100.00"), D("-0.2000"), D("-0.20")),
        (8, D("50.00"), D("450.00"), D("0.9000"), D("0.90")),
    ],
)
def test_fact_rules(edge_fact, account, discount, profit, margin, stored_margin):
    exact, stored = edge_fact
    assert stored[account]["discount_amount"] == discount
    assert stored[account]["profit"] == profit
    assert exact[account]["margin_pct"] == margin
    assert stored[account]["margin_pct"] == stored_margin


def test_unbilled_support_and_single_row_per_month(edge_fact):
    exact, _ = edge_fact
    assert len(exact) == 8
    assert exact[8]["revenue"] == D("500.00")
    assert exact[6]["discount_amount"] == D("1.0050")
    assert exact[6]["profit"] == D("98.9950")


def test_low_margin_months_uses_the_stored_margin(spark, edge_fact):
    _, stored = edge_fact
    fact = spark.createDataFrame([tuple(r) for r in stored.values()], FACT)
    assert {r["account_id"] for r in reports.low_margin_months(fact).collect()} == {5, 7}


OLD, RECENT, LATEST = dt.date(2024, 8, 1), dt.date(2024, 9, 1), dt.date(2024, 12, 1)


@pytest.fixture(scope="module")
def period_fact(spark):
    def row(account, month, revenue, profit):
        return (account, month, D(revenue), D("0.00"), D("0.00"), D(profit), None)

    rows = [
        row(1, OLD, "1000", "200"), row(1, LATEST, "1000", "300"),
        row(2, OLD, "1000", "300"), row(2, RECENT, "1000", "250"),
        row(3, OLD, "1000", "300"), row(3, RECENT, "1000", "249.90"),
        row(4, OLD, "25000", "1250"), row(4, RECENT, "25000", "1250"),
        row(5, RECENT, "1000", "-10"),
        row(6, OLD, "1000", "100"),
        row(7, OLD, "1000", "100"), row(7, RECENT, "0", "-100"),
        row(8, OLD, "0", "-50"), row(8, RECENT, "1000", "0"),
        row(9, OLD, "25000", "2500"), row(9, RECENT, "25000.01", "2500"),
    ]
    return spark.createDataFrame(rows, FACT)


def test_trend_status_and_labels(period_fact):
    trend = {r["account_id"]: r["trend_status"] for r in reports.margin_trend(period_fact).collect()}
    status = {r["account_id"]: r["recent_status"] for r in reports.recent_status(period_fact).collect()}
    labels = {r["account_id"]: r["deteriorating_label"] for r in reports.deterioration_labels(period_fact).collect()}
    assert trend == {
        1: "Improving", 2: "Deteriorating", 3: "Deteriorating", 4: "Stable",
        5: "No History", 7: "Stable", 8: "No History", 9: "Stable",
    }
    assert status == {
        1: "Healthy", 2: "Healthy", 3: "Healthy", 4: "Watch Closely",
        5: "Urgent Risk", 7: None, 8: "Watch Closely", 9: "Healthy",
    }
    assert labels == {1: 0, 2: 0, 3: 1, 4: 0, 5: 1, 7: 0, 8: 0, 9: 0}
    lapsed = {r["account_id"] for r in reports.lapsed_accounts(period_fact).collect()}
    assert lapsed == {6}


def test_strategy_and_leakage(period_fact):
    strategy = {r["account_id"]: r["account_strategy"] for r in reports.account_strategy(period_fact).collect()}
    assert strategy == {
        1: "Maintain", 2: "Maintain", 3: "Maintain", 4: "Maintain", 5: "Fix or Exit",
        6: "Maintain", 7: "Fix or Exit", 8: "Fix or Exit", 9: "Grow",
    }
    assert {r["account_id"] for r in reports.margin_leakage(period_fact).collect()} == {4}


def test_recent_window_is_inclusive_and_global(period_fact):
    recent = {r["account_id"] for r in reports.recent_performance(period_fact).collect()}
    assert recent == {1, 2, 3, 4, 5, 7, 8, 9}


def test_historical_performance_counts_back_from_as_of(period_fact):
    pinned = {r["account_id"] for r in reports.historical_performance(period_fact, LATEST).collect()}
    assert pinned == {1, 2, 3, 4, 6, 7, 8, 9}
    everything = reports.historical_performance(period_fact).count()
    assert everything == 9
