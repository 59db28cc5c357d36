"""Portfolio reports against independent SQL and their own laws."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import numpy as np
import pytest
from pyspark.sql import functions as F

from marginlens.operators import billing, portfolio, portfolio_sql
from marginlens.plans import jobs
from marginlens.schemas import ACCOUNTS, FACT, INVOICES, SUBSCRIPTIONS
from tests.oracle import assert_matches, rows_of

CASES = ["revenue_movements", "status_transitions", "churn_survival", "profit_concentration", "margin_rollup", "uncovered_billing", "forecast_training_data"]


@pytest.mark.parametrize("name", CASES)
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_sql(spark, request, name, folder):
    where = request.getfixturevalue(folder)
    assert assert_matches(getattr(jobs, name)(spark, where), where, getattr(portfolio_sql, f"{name.upper()}_SQL")) > 0


def fact_of(spark, rows):
    """Fact rows of (account, month, revenue, profit), made up for the test."""
    return spark.createDataFrame([(a, m, D(r), D(0), D(0), D(p), None) for a, m, r, p in rows], FACT)


def month(i: int) -> dt.date:
    return dt.date(2023 + (i - 1) // 12, (i - 1) % 12 + 1, 1)


def test_movements_explain_the_change_across_a_gap(spark):
    fact = fact_of(spark, [(1, month(1), 100, 0), (1, month(2), 150, 0), (1, month(5), 70, 0), (2, month(2), 40, 0), (2, month(3), -40, 0), (3, dt.date(2023, 5, 9), 0, 0)])
    got = {r["month"].month: r for r in portfolio.revenue_movements(fact).collect()}
    assert sorted(got) == [1, 2, 3, 4, 5]
    moves = {m: tuple(int(r[c]) for c in portfolio.MOVEMENTS) for m, r in got.items()}
    assert moves == {1: (100, 0, 0, 0, 0), 2: (40, 0, 50, 0, 0), 3: (0, 0, 0, 0, -190), 4: (0, 0, 0, 0, 0), 5: (0, 70, 0, 0, 0)}
    assert all(r["opening_revenue"] + sum(r[c] for c in portfolio.MOVEMENTS) == r["closing_revenue"] for r in got.values())
    assert [got[m]["net_retention"] for m in (1, 2, 3, 4)] == [None, D("1.5000"), D("0.0000"), None]
    assert portfolio.revenue_movements(fact.limit(0)).count() == 0


def test_statuses_are_handed_on_across_a_gap(spark):
    """One customer pauses for five months and returns at a loss; the other earns nothing at all."""
    fact = fact_of(spark, [(1, month(1), 100, 50), (1, month(7), 100, -50), (2, month(6), 0, 0)])
    got = {(r["month"].month, r["from_status"], r["to_status"]): r["accounts"] for r in portfolio.status_transitions(fact).collect()}
    stays = {(m, "Healthy", "Healthy"): 1 for m in (2, 3, 4)}
    assert got == stays | {(5, "Healthy", "Not Billed"): 1, (6, "Not Billed", None): 1, (7, "Not Billed", "Urgent Risk"): 1, (7, None, None): 1}
    assert portfolio.status_transitions(fact.limit(0)).count() == 0


def test_survival_counts_those_who_have_not_left(spark):
    """A hand-worked curve: of four customers one leaves after two months and one after four; two still pay."""
    ends = {1: 2, 2: 4, 3: 12, 4: 12}
    fact = fact_of(spark, [(a, month(m), 10, 1) for a, end in ends.items() for m in range(1, end + 1)])
    accounts = spark.createDataFrame([(a, "x", None, None, None, "monthly", None, None) for a in ends], ACCOUNTS)
    got = {r["tenure"]: (r["at_risk"], r["departures"], round(r["survival"], 9)) for r in portfolio.churn_survival(fact, accounts).collect()}
    assert got[0] == (4, 0, 1.0) and got[1] == (4, 1, 0.75) and got[2] == (3, 0, 0.75) and got[3] == (3, 1, 0.5) and got[11] == (2, 0, 0.5)


def test_subtotals_add_up(spark, sf001):
    rows = jobs.margin_rollup(spark, sf001).collect()
    sums = {}
    for r in rows:
        key = r["by_region"], r["by_industry"], r["by_plan"]
        old = sums.get(key, (0, 0, 0))
        sums[key] = tuple(a + b for a, b in zip(old, (r["accounts"], r["total_revenue"], r["total_profit"])))
    assert len(sums) == 8 and len(set(sums.values())) == 1


def test_split_subscriptions_cover_the_same_months(spark):
    invoices = spark.createDataFrame([(i, 1, month(i), D("5.00")) for i in range(1, 13)], INVOICES)
    sub = lambda i, a, b: (i, 1, 1, None, a, b, None)
    whole = [sub(1, dt.date(2023, 3, 9), dt.date(2023, 6, 2)), sub(2, dt.date(2023, 9, 1), dt.date(2023, 9, 30))]
    split = [sub(1, dt.date(2023, 3, 9), dt.date(2023, 5, 2)), sub(3, dt.date(2023, 4, 1), dt.date(2023, 6, 1)), sub(4, dt.date(2023, 8, 1), dt.date(2023, 2, 1)), whole[1]]
    found = [sorted(rows_of(billing.uncovered_billing(invoices, spark.createDataFrame(s, SUBSCRIPTIONS))), key=str) for s in (whole, split)]
    assert found[0] == found[1]
    assert [r[1:4] for r in sorted(found[0], key=lambda r: r[1] or dt.date.min)] == [(None, month(2), 2), (month(7), month(8), 2), (month(10), None, 3)]


def made_up_names(spark, words: int, count: int):
    """Companies named by a few syllables, so that every part of a name is common."""
    draw = np.random.default_rng(1)
    names = [" ".join("".join(draw.choice(["ka", "lor", "min", "tes", "vu", "dran"], 3)) for _ in range(words)) for _ in range(count)]
    return spark.createDataFrame([*enumerate(names)], "account_id long, account_name string")


def test_ranks_and_shares(spark):
    fact = fact_of(spark, [(i, month(1), 100, 50 - i) for i in range(101)])
    got = sorted(portfolio.profit_concentration(fact).collect(), key=lambda r: r["profit_rank"])
    assert [r["profit_rank"] for r in got] == list(range(1, 102)) and [r["account_id"] for r in got] == list(range(101))
    assert got[-1]["running_profit"] == 0 and got[0]["profit_share"] is None and got[-1]["account_share"] == 1
    assert portfolio.profit_concentration(fact.where(F.lit(False))).count() == 0
