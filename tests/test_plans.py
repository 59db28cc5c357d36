"""Physical plans: no Python in report plans, no unpartitioned windows, pruning reaches the scan."""

from __future__ import annotations

import os
import re

import pytest

from marginlens.operators import reports
from marginlens.plans import jobs
from marginlens.sources.store import TableStore

REPORT_JOBS = [
    "account_profitability",
    "account_totals",
    "top_accounts",
    "margin_leakage",
    "support_pressure",
    "low_margin_months",
    "account_strategy",
    "recent_performance",
    "margin_trend",
    "recent_status",
    "deterioration_labels",
    "lapsed_accounts",
    "account_scorecard",
    "segment_profitability",
    "monthly_portfolio_summary",
    "account_lifetime",
    "cohort_profitability",
    "usage_margin_bands",
    "plan_profitability",
    "validation_summary",
    "quarantine_invalid_rows",
    "reconcile_fact_revenue",
    "billing_leakage",
    "billing_drift",
    "training_data",
    "prepare_features",
    "stratified_split",
]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def formatted(spark, df) -> str:
    mode = spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    return df._jdf.queryExecution().explainString(mode)


@pytest.mark.parametrize("name", REPORT_JOBS)
def test_no_python_and_no_unpartitioned_window(spark, sf0001, name):
    text = plan_text(getattr(jobs, name)(spark, sf0001))
    assert "PythonUDF" not in text and "EvalPython" not in text
    # A physical Window prints "Window [functions], [partition keys], [order]".
    for keys in re.findall(r"Window \[.*?\], \[(.*?)\], \[", text):
        assert keys.strip(), "window without partition keys"


def test_recent_report_skips_older_months(spark, sf0001, scratch):
    store = TableStore(spark, os.path.join(scratch, "store"))
    jobs._store_fact(spark, sf0001, store)
    df = reports.recent_performance(store.read("account_profitability"))
    assert re.search(r"PushedFilters: \[[^\]]*GreaterThanOrEqual\(month,ScalarSubquery", formatted(spark, df))


def test_filters_reach_the_scan(spark, sf0001):
    text = formatted(spark, jobs.low_margin_months(spark, sf0001))
    assert "ReadSchema: struct<account_id:bigint,billing_month:date,amount_billed:decimal(12,2)>" in text


def test_account_lifetime_holds_no_group_for_every_month(spark, sf0001):
    assert not re.search(r"keys=\[account_id#\d+L?, trunc", plan_text(jobs.account_lifetime(spark, sf0001)))


def test_invoices_and_support_are_added_up_without_a_join(spark, sf0001):
    assert "Join" not in plan_text(jobs.support_pressure(spark, sf0001))


def test_unbilled_support_is_found_without_a_join(spark, sf0001):
    assert "Join" not in plan_text(jobs.unbilled_support_months(spark, sf0001))


def test_overage_deals_account_months_to_every_task(spark, sf0001):
    assert "REPARTITION_BY_NUM" in plan_text(jobs.bill_overage(spark, sf0001))


def test_status_moves_are_summed_where_accounts_are_dealt(spark, sf0001):
    text = plan_text(jobs.status_transitions(spark, sf0001))
    assert "REPARTITION_BY_NUM" in text
    assert not re.search(r"Exchange hashpartitioning\(account_id#\d+L?, month", text)
