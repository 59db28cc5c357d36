"""Expected bills and billing leakage against independent SQL."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from marginlens.operators import billing, billing_sql
from marginlens.plans import jobs
from marginlens.schemas import PLANS, SUBSCRIPTIONS
from tests.oracle import assert_matches

CASES = [
    ("expand_months", billing_sql.EXPAND_MONTHS_SQL),
    ("bill_subscriptions", billing_sql.BILL_SUBSCRIPTIONS_SQL),
    ("billing_leakage", billing_sql.BILLING_LEAKAGE_SQL),
    ("billing_drift", billing_sql.BILLING_DRIFT_SQL),
    ("bill_overage", billing_sql.BILL_OVERAGE_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_sql(spark, request, which, name, sql):
    folder = request.getfixturevalue(which)
    assert assert_matches(getattr(jobs, name)(spark, folder), folder, sql) > 0


def test_bill_edge_cases(spark):
    plans = spark.createDataFrame([(1, "Basic", Decimal("500.00"), 10, None)], PLANS)
    subs = spark.createDataFrame(
        [
            (1, 10, 1, Decimal("10.00"), None, None, "active"),
            (2, 11, 1, Decimal("90.00"), None, None, "active"),
            (3, 12, 1, None, None, None, "active"),
            (4, 13, 9, Decimal("0.00"), None, None, "active"),
            (5, 14, None, Decimal("0.00"), None, None, "active"),
        ],
        SUBSCRIPTIONS,
    )
    bills = billing.bill_subscriptions(subs, plans, dt.date(2024, 1, 1), dt.date(2024, 3, 1))
    got = {(r["subscription_id"], r["billing_month"]): r["amount_billed"] for r in bills.collect()}
    assert len(got) == 9
    assert got[(1, dt.date(2024, 2, 1))] == Decimal("450.00")
    assert got[(2, dt.date(2024, 2, 1))] == Decimal("100.00")
    assert got[(3, dt.date(2024, 2, 1))] is None
    assert bills.select("invoice_id").distinct().count() == 9

