"""Approximate queries checked against exact brute-force answers."""

from __future__ import annotations

from bisect import bisect_left, bisect_right

from marginlens.plans import jobs
from tests.oracle import duck


def test_invoiced_accounts_within_five_percent(spark, sf001):
    estimates = {r["month"]: r["accounts"] for r in jobs.approx_invoiced_accounts_per_month(spark, sf001).collect()}
    exact = dict(
        duck(sf001)
        .sql(
            "SELECT CAST(date_trunc('month', billing_month) AS DATE), count(DISTINCT account_id) "
            "FROM invoices WHERE account_id IS NOT NULL GROUP BY 1"
        )
        .fetchall()
    )
    assert set(estimates) == set(exact)
    for month, count in exact.items():
        assert abs(estimates[month] - count) <= 0.05 * count, month


def test_margin_quantiles_rank_bound(spark, sf001):
    margins = sorted(
        r["profit_margin"]
        for r in jobs.account_totals(spark, sf001).collect()
        if r["profit_margin"] is not None
    )
    n = len(margins)
    rows = sorted((r["p"], r["margin"]) for r in jobs.account_margin_quantiles(spark, sf001).collect())
    assert [p for p, _ in rows] == [0.01, 0.05, 0.1, 0.25, 0.5, 0.75, 0.9, 0.95, 0.99]
    previous = None
    for p, value in rows:
        lo, hi = bisect_left(margins, value), bisect_right(margins, value)
        assert lo < hi, "quantile must be an input value"
        # Some rank the value holds (1-based lo+1 .. hi) lies within 0.01 n of p n.
        assert lo + 1 - 0.01 * n <= p * n <= hi + 0.01 * n
        assert previous is None or value >= previous
        previous = value
