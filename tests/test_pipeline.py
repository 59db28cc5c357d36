"""Loading, storing, refreshing, appending, merging and exporting."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from marginlens.operators import fact as fact_ops
from marginlens.plans import pipeline
from marginlens.schemas import (
    ACCOUNTS,
    FACT_TABLE,
    INVOICES,
    PLANS,
    SUBSCRIPTIONS,
    SUPPORT_COSTS,
    USAGE_METRICS,
)
from marginlens.sources.store import TableStore
from marginlens.sources.tables import read_input

JAN, FEB = dt.date(2024, 1, 1), dt.date(2024, 2, 1)


def _same(a, b):
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def clean_tables(spark):
    """A small valid set of the six inputs; names are made up for the test."""
    return {
        "accounts": spark.createDataFrame(
            [
                (1, "Acme, \"Quoted\" Ltd", "Retail", 10, "Europe", "monthly", dt.date(2023, 1, 5), "active"),
                (2, "  Padded Name  ", None, None, " europe", "annual", None, "churned"),
                (3, "Ünïcödé 株式会社", "Energy", 5, None, None, None, None),
            ],
            ACCOUNTS,
        ),
        "plans": spark.createDataFrame([(1, "Basic", D("500.00"), 10, D("20.00")), (2, "Pro", D("1200.00"), None, None)], PLANS),
        "subscriptions": spark.createDataFrame(
            [
                (10, 1, 1, D("10.00"), dt.date(2023, 1, 5), None, "active"),
                (11, 2, 2, D("0.00"), None, dt.date(2024, 6, 30), "cancelled"),
                (12, None, None, D("100.00"), None, None, None),
            ],
            SUBSCRIPTIONS,
        ),
        "invoices": spark.createDataFrame(
            [(100, 1, JAN, D("450.00")), (101, 1, FEB, D("450.00")), (102, 2, JAN, D("1200.00")), (103, 2, dt.date(2024, 1, 17), D("-40.00"))],
            INVOICES,
        ),
        "usage_metrics": spark.createDataFrame([(1, JAN, 3, -5, 10), (2, JAN, None, None, None)], USAGE_METRICS),
        "support_costs": spark.createDataFrame([(1, JAN, 2, D("1.50"), D("90.00")), (3, JAN, 0, D("0.00"), D("0.00"))], SUPPORT_COSTS),
    }


def _write_text(folder, name, text):
    os.makedirs(folder, exist_ok=True)
    path = os.path.join(folder, name)
    with open(path, "w", encoding="utf-8") as handle:
        handle.write(text)
    return path


def test_store_fact_refuses_overflow_and_keeps_table(spark, scratch):
    tables = clean_tables(spark)
    store = TableStore(spark, os.path.join(scratch, "store"))
    args = (tables["support_costs"], tables["subscriptions"], tables["plans"])
    stored = pipeline.store_profitability_fact(store, tables["invoices"], *args).collect()
    # A one-cent invoice against a large support cost gives a margin below -1000.
    tiny = spark.createDataFrame([(300, 3, JAN, D("0.01"))], INVOICES)
    support = spark.createDataFrame([(3, JAN, 1, None, D("50.00"))], SUPPORT_COSTS)
    with pytest.raises(pipeline.ValidationFailed) as failure:
        pipeline.store_profitability_fact(store, tiny, support, tables["subscriptions"], tables["plans"])
    assert "account_profitability.overflow:margin_pct: 1" in failure.value.violations
    empty = spark.createDataFrame([], INVOICES)
    with pytest.raises(pipeline.ValidationFailed):
        pipeline.store_profitability_fact(store, empty, *args)
    assert sorted(map(tuple, store.read(FACT_TABLE).collect())) == sorted(map(tuple, stored))


def test_append_invoices(spark, scratch):
    tables = clean_tables(spark)
    store = TableStore(spark, os.path.join(scratch, "store"))
    store.replace({"accounts": tables["accounts"], "invoices": tables["invoices"]})
    good = spark.createDataFrame([(104, 3, FEB, D("10.00")), (105, None, FEB, D("1.00"))], INVOICES)
    after = pipeline.append_invoices(store, good)
    assert after.count() == 6
    bad = spark.createDataFrame([(106, 3, FEB, D("1.00")), (106, 3, FEB, D("1.00")), (107, 42, FEB, None)], INVOICES)
    with pytest.raises(pipeline.ValidationFailed) as failure:
        pipeline.append_invoices(store, bad)
    assert set(failure.value.violations) == {
        "invoices.primary_key: 1",
        "invoices.foreign_key:account_id: 1",
        "invoices.not_null:amount_billed: 1",
    }
    assert store.read("invoices").count() == 6
    with pytest.raises(pipeline.ValidationFailed):
        pipeline.append_invoices(store, spark.createDataFrame([(100, 1, JAN, D("1.00"))], INVOICES))


def test_merge_equals_full_build_and_is_idempotent(spark, scratch, sf001):
    tables = {t: read_input(spark, sf001, t) for t in ("invoices", "support_costs", "subscriptions", "plans")}
    cut = F.lit(dt.date(2024, 10, 1))
    rest = (tables["support_costs"], tables["subscriptions"], tables["plans"])
    store = TableStore(spark, os.path.join(scratch, "store"))
    pipeline.store_profitability_fact(store, tables["invoices"].where(F.col("billing_month") < cut), *rest)
    batch = tables["invoices"].where(F.col("billing_month") >= cut)
    # The batch also revisits an old account-month, as a late invoice would.
    late = tables["invoices"].where(F.col("billing_month") < cut).limit(1)
    everything = tables["invoices"].unionByName(late)
    batch = batch.unionByName(late)
    merged = pipeline.merge_invoice_batch(store, everything, batch, *rest)
    want = fact_ops.stored_fact(fact_ops.account_profitability(everything, *rest))
    _same(merged, want)
    again = pipeline.merge_invoice_batch(store, everything, batch, *rest)
    _same(again, want)


def test_export_round_trip(spark, scratch):
    tables = clean_tables(spark)
    store = TableStore(spark, os.path.join(scratch, "store"))
    pipeline.store_profitability_fact(store, tables["invoices"], tables["support_costs"], tables["subscriptions"], tables["plans"])
    path = os.path.join(scratch, "fact-csv")
    back = pipeline.export_fact_csv(store, path)
    _same(back, store.read(FACT_TABLE))
    header = next(
        open(os.path.join(path, f)).readline().strip() for f in sorted(os.listdir(path)) if f.endswith(".csv")
    )
    assert header == "account_id,month,revenue,support_cost,discount_amount,profit,margin_pct"


def test_report_refresh_commits_eleven_tables(spark, scratch, sf001):
    tables = {t: read_input(spark, sf001, t) for t in ("invoices", "support_costs", "subscriptions", "plans")}
    store = TableStore(spark, os.path.join(scratch, "store"))
    pipeline.store_profitability_fact(
        store, tables["invoices"], tables["support_costs"], tables["subscriptions"], tables["plans"]
    )
    counts = {r["report"]: r["rows"] for r in pipeline.run_profitability_reports(store, dt.date(2024, 12, 1)).collect()}
    assert set(counts) == set(pipeline.REPORT_NAMES)
    assert counts["top_accounts"] == 10
    for name in pipeline.REPORT_NAMES:
        assert store.read(name).count() == counts[name]


def test_store_recovers_from_an_unpublished_commit(spark, scratch):
    root = os.path.join(scratch, "store")
    store = TableStore(spark, root)
    tables = clean_tables(spark)
    store.replace({"plans": tables["plans"]})
    # Leftovers of a commit attempt that stopped before publishing its file.
    os.makedirs(os.path.join(root, "_commits", "commit=2", "_temporary", "0"))
    assert store.manifest()[0] == 1
    store.replace({"accounts": tables["accounts"]})
    assert store.manifest()[0] == 2
    assert set(store.tables()) == {"plans", "accounts"}


def test_append_table_checks_any_input(spark, scratch):
    tables = clean_tables(spark)
    store = TableStore(spark, os.path.join(scratch, "store"))
    store.replace({t: tables[t] for t in ("accounts", "plans", "subscriptions")})
    good = spark.createDataFrame([(20, 3, 2, D("5.00"), None, None, "active")], SUBSCRIPTIONS)
    assert pipeline.append_table(store, "subscriptions", good).count() == 4
    bad = spark.createDataFrame(
        [(10, 1, 1, D("5.00"), None, None, "active"), (21, 8, 7, D("100.01"), None, None, "Active")], SUBSCRIPTIONS
    )
    with pytest.raises(pipeline.ValidationFailed) as failure:
        pipeline.append_table(store, "subscriptions", bad)
    assert set(failure.value.violations) == {
        "subscriptions.primary_key: 1",
        "subscriptions.domain:discount_pct: 1",
        "subscriptions.domain:status: 1",
        "subscriptions.foreign_key:account_id: 1",
        "subscriptions.foreign_key:plan_id: 1",
    }
    assert store.read("subscriptions").count() == 4


def test_merge_keeps_the_recorded_row_count(spark, scratch):
    tables = clean_tables(spark)
    rest = (tables["support_costs"], tables["subscriptions"], tables["plans"])
    store = TableStore(spark, os.path.join(scratch, "store"))
    old = tables["invoices"].where(F.col("billing_month") == JAN)
    pipeline.store_profitability_fact(store, old, *rest)
    batch = spark.createDataFrame([(300, 1, JAN, D("5.00")), (301, 3, FEB, D("9.00"))], INVOICES)
    everything = old.unionByName(batch)
    merged = pipeline.merge_invoice_batch(store, everything, batch, *rest)
    recorded = {r["table_name"]: r["rows"] for r in store.row_counts().collect()}[FACT_TABLE]
    assert recorded == merged.count() == 3


def test_empty_and_stopped_merges_change_nothing(spark, scratch, monkeypatch):
    tables = clean_tables(spark)
    rest = (tables["support_costs"], tables["subscriptions"], tables["plans"])
    store = TableStore(spark, os.path.join(scratch, "store"))
    before = pipeline.store_profitability_fact(store, tables["invoices"], *rest)
    _same(pipeline.merge_invoice_batch(store, tables["invoices"], spark.createDataFrame([], INVOICES), *rest), before)
    batch = spark.createDataFrame([(300, 1, JAN, D("5.00"))], INVOICES)

    def stop(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as patched, pytest.raises(KeyboardInterrupt):
        patched.setattr(TableStore, "_publish", stop)
        pipeline.merge_invoice_batch(store, tables["invoices"].unionByName(batch), batch, *rest)
    _same(store.read(FACT_TABLE), before)
