"""Closing a month leaves the store as a refresh from all rows would, and reports read the store."""

from __future__ import annotations

import datetime as dt
from collections import Counter
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from marginlens.operators import fact_sql
from marginlens.plans import jobs, pipeline
from marginlens.plans.close import close_month, fingerprint
from marginlens.schemas import FACT_TABLE, INPUT_TABLES, INVOICES, SUPPORT_COSTS, USAGE_METRICS
from marginlens.sources.store import TableStore
from marginlens.sources.tables import read_inputs
from tests.oracle import assert_matches
from tests.test_pipeline import FEB, JAN, clean_tables

AS_OF = dt.date(2024, 12, 1)


def held(store, tables=(*INPUT_TABLES, FACT_TABLE, pipeline.QUARANTINE_TABLE)) -> dict:
    return {t: Counter(map(tuple, store.read(t).collect())) for t in tables}


@pytest.fixture(scope="module")
def closed(spark, sf001):
    """A store refreshed from rows up to November 2024, the rest delivered; what was listed and held before and after."""
    tables = read_inputs(spark, sf001)
    late = {"invoices": "billing_month >= '2024-12-01' OR amount_billed < 0", "usage_metrics": "usage_month >= '2024-12-01'", "support_costs": "support_month >= '2024-10-01'"}
    store = jobs.scratch_store(spark)
    pipeline.clean_refresh(store, tables | {t: tables[t].where(f"NOT coalesce({rule}, false)") for t, rule in late.items()})
    before = {(r["account_id"], r["month"]): r for r in store.read(FACT_TABLE).collect()}
    delivery = {t: tables[t].where(rule) for t, rule in late.items()}
    return store, delivery, before, close_month(store, delivery, AS_OF).collect()


def test_equals_a_refresh_from_all_rows(spark, sf001, closed):
    store = closed[0]
    assert_matches(store.read(FACT_TABLE), sf001, fact_sql.CLEAN_FACT_SQL)
    whole = jobs.scratch_store(spark)
    pipeline.clean_refresh(whole, read_inputs(spark, sf001))
    assert held(store) == held(whole)


def test_lists_what_changed(closed):
    store, _, before, changes = closed
    after = {(r["account_id"], r["month"]): r for r in store.read(FACT_TABLE).collect()}
    listed = {(r["account_id"], r["month"]): r for r in changes}
    assert set(listed) == {k for k in after if after[k] != before.get(k)} and len(listed) == len(changes)
    assert {r["change"] for r in changes} == {"added", "restated"}
    for k, r in listed.items():
        assert (r["change"] == "added") == (k not in before)
        assert (r["old_profit"], r["new_profit"]) == (before[k]["profit"] if k in before else None, after[k]["profit"])


def test_closing_again_changes_nothing(closed):
    store, delivery, _, _ = closed
    was = held(store)
    assert close_month(store, {t: rows.repartition(3) for t, rows in delivery.items()}, AS_OF).count() == 0
    assert held(store) == was


def test_reports_follow(closed):
    store = closed[0]
    assert set(pipeline.REPORT_NAMES) <= set(store.tables())
    totals = store.read("account_totals").agg(F.sum("total_revenue")).first()[0]
    assert totals == store.read(FACT_TABLE).agg(F.sum("revenue")).first()[0]


def test_corrections_and_faults(spark, monkeypatch):
    """A corrected usage row replaces the stored one; rows without a parent wait in quarantine; a stop changes nothing."""
    tables, store = clean_tables(spark), jobs.scratch_store(spark)
    pipeline.clean_refresh(store, tables)
    delivery = {
        "invoices": spark.createDataFrame([(101, 1, FEB, D("450.00")), (200, 3, FEB, D("9.00")), (201, 77, FEB, D("1.00")), (202, 1, FEB, None)], INVOICES),
        "usage_metrics": spark.createDataFrame([(1, JAN, 8, 1, 1)], USAGE_METRICS),
        "support_costs": spark.createDataFrame([(2, JAN, 1, D("1.00"), D("60.00"))], SUPPORT_COSTS),
    }
    was = held(store)

    def stop(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as patched, pytest.raises(KeyboardInterrupt):
        patched.setattr(TableStore, "_publish", stop)
        close_month(store, delivery, AS_OF)
    assert held(store) == was
    changes = {(r["account_id"], r["month"]): (r["change"], r["new_support_cost"]) for r in close_month(store, delivery, AS_OF).collect()}
    assert changes == {(3, FEB): ("added", D("0.00")), (2, JAN): ("restated", D("60.00"))}
    assert store.read("usage_metrics").where("account_id = 1").first()["active_users"] == 8
    reasons = Counter(r["reason"] for r in store.read(pipeline.QUARANTINE_TABLE).collect())
    assert reasons == {"primary_key": 2, "foreign_key:account_id": 1, "not_null:amount_billed": 1}
    everything = tables | {t: tables[t].unionByName(rows) for t, rows in delivery.items()}
    whole = jobs.scratch_store(spark)
    pipeline.clean_refresh(whole, everything)
    assert held(store) == held(whole)


def test_same_rows_have_the_same_fingerprint(spark):
    rows = [(i, 1, JAN, D("1.00")) for i in range(50)]
    one, other = (spark.createDataFrame(r, INVOICES) for r in (rows, rows[::-1]))
    assert fingerprint({"invoices": one}) == fingerprint({"invoices": other.repartition(4)})
    assert fingerprint({"invoices": one}) != fingerprint({"invoices": one.union(one)})


def test_jobs_read_the_stored_fact(spark, closed):
    """Over a store the reports, training and reconciliation start from what is stored, not from invoices."""
    store = closed[0]
    assert jobs.account_totals(spark, store).count() == store.read(FACT_TABLE).select("account_id").distinct().count()
    assert jobs.training_data(spark, store).count() == store.read(FACT_TABLE).count()
    assert jobs.reconcile_fact_revenue(spark, store).where("difference <> 0").count() == 0
    # An invoice that reached the store but not the fact.
    extra = spark.createDataFrame([(10**15, closed[3][0]["account_id"], dt.date(2024, 12, 1), D("12.34"))], INVOICES)
    tampered = TableStore(spark, store.root)
    entry = tampered.manifest()[1]["invoices"]
    tampered.append("invoices", extra)
    found = jobs.reconcile_fact_revenue(spark, store).where("difference <> 0").collect()
    assert [(r["month"], r["difference"]) for r in found] == [(dt.date(2024, 12, 1), D("-12.34"))]
    tampered.commit({"invoices": entry})
