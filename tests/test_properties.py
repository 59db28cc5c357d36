"""Randomised properties of the fact and the period reports (Hypothesis)."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from hypothesis import HealthCheck, Phase, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from marginlens.operators import fact as fact_ops
from marginlens.operators import reports
from marginlens.schemas import INVOICES, PLANS, SUBSCRIPTIONS, SUPPORT_COSTS

DATES = st.sampled_from(
    [dt.date(2024, m, 1) for m in range(1, 13)] + [dt.date(2024, 3, 15), dt.date(2024, 11, 27)]
)
AMOUNTS = st.one_of(
    st.none(), st.decimals(min_value=Decimal("-500"), max_value=Decimal("5000"), places=2)
)
ACCOUNTS = st.one_of(st.none(), st.integers(min_value=1, max_value=6))

invoice_rows = st.lists(
    st.tuples(st.integers(min_value=1, max_value=40), ACCOUNTS, DATES, AMOUNTS), min_size=1, max_size=30
)
support_rows = st.lists(
    st.tuples(
        st.integers(min_value=1, max_value=6),
        DATES,
        st.none(),
        st.none(),
        st.one_of(st.none(), st.decimals(min_value=Decimal("0"), max_value=Decimal("900"), places=2)),
    ),
    max_size=20,
)
subscription_rows = st.lists(
    st.tuples(
        st.integers(min_value=1, max_value=1000),
        ACCOUNTS,
        st.sampled_from([1, 2, None, 9]),
        st.one_of(st.none(), st.decimals(min_value=Decimal("-5"), max_value=Decimal("100.5"), places=2)),
    ),
    max_size=8,
    unique_by=lambda r: r[0],
)

# Each example is a Spark job, so examples are few and failing cases are not shrunk.
SETTINGS = settings(
    max_examples=12,
    deadline=None,
    suppress_health_check=list(HealthCheck),
    phases=[Phase.explicit, Phase.reuse, Phase.generate],
)


@SETTINGS
@given(invoice_rows, support_rows, subscription_rows)
def test_fact_properties(spark, invoices, support, subscriptions):
    inv = spark.createDataFrame(invoices, INVOICES)
    sup = spark.createDataFrame(support, SUPPORT_COSTS)
    subs = spark.createDataFrame([(*r, None, None, "active") for r in subscriptions], SUBSCRIPTIONS)
    plans = spark.createDataFrame([(1, "A", Decimal("500.00"), None, None), (2, "B", Decimal("100.50"), None, None)], PLANS)
    exact = fact_ops.account_profitability(inv, sup, subs, plans)
    rows = exact.collect()

    # One row per account and exact billing date, NULL account included.
    keys = {(r[1], r[2]) for r in invoices}
    assert {(r["account_id"], r["month"]) for r in rows} == keys
    assert len(rows) == len(keys)

    # Fact revenue equals invoiced revenue, date by date.
    for month in {k[1] for k in keys}:
        billed = [r[3] for r in invoices if r[2] == month and r[3] is not None]
        stored = [r["revenue"] for r in rows if r["month"] == month and r["revenue"] is not None]
        assert sum(billed, Decimal(0)) == sum(stored, Decimal(0))

    # Profit is revenue less support less discount, exactly.
    for r in rows:
        if r["revenue"] is not None:
            assert r["profit"] == r["revenue"] - r["support_cost"] - r["discount_amount"]
        else:
            assert r["profit"] is None


@SETTINGS
@given(invoice_rows)
def test_recent_and_historical_add_up(spark, invoices):
    inv = spark.createDataFrame([r for r in invoices if r[1] is not None] or [(1, 1, dt.date(2024, 1, 1), Decimal("1.00"))], INVOICES)
    empty_support = spark.createDataFrame([], SUPPORT_COSTS)
    empty_subs = spark.createDataFrame([], SUBSCRIPTIONS)
    plans = spark.createDataFrame([], PLANS)
    stored = fact_ops.stored_fact(fact_ops.account_profitability(inv, empty_support, empty_subs, plans))
    periods = {r["account_id"]: r for r in reports.account_periods(stored).collect()}
    totals = {r["account_id"]: r for r in reports.account_totals(stored).collect()}
    assert set(periods) == set(totals)
    for account, p in periods.items():
        parts = [v for v in (p["recent_revenue"], p["historical_revenue"]) if v is not None]
        expected = totals[account]["total_revenue"]
        assert (sum(parts, Decimal(0)) if parts else None) == expected
    recent = {r["account_id"] for r in reports.recent_performance(stored).collect()}
    assert recent == {a for a, p in periods.items() if p["has_recent"]}
    assert stored.groupBy("account_id", "month").count().where(F.col("count") > 1).count() == 0
