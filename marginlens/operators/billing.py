"""What the price list implies should be billed, and how billing compares.

- :func:`expand_months` gives one row per subscription and month start.
- :func:`bill_subscriptions` prices each subscription-month at list price less
  discount, with a floor.
- :func:`billing_leakage` compares billed invoices per calendar month with the
  expected bills of the subscriptions in force.
- :func:`bill_overage` prices the users beyond those that the plans include.
- :func:`billing_drift` finds runs of consecutive months billed away from the
  price list.
- :func:`uncovered_billing` finds what was billed while no subscription was in force.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marginlens.functions.money import dec
from marginlens.session import dealt

PERIOD_START = dt.date(2022, 1, 1)
PERIOD_END = dt.date(2024, 12, 1)
FLOOR = 100


def months_in(start: dt.date, end: dt.date) -> int:
    return (end.year - start.year) * 12 + end.month - start.month + 1


def _with_months(df: DataFrame, start: dt.date, end: dt.date, *columns: str) -> DataFrame:
    months = F.sequence(F.lit(start), F.lit(end), F.expr("INTERVAL 1 MONTH"))
    return df.select(*columns, F.explode(months).alias("month"))


def expand_months(subscriptions: DataFrame, start: dt.date = PERIOD_START, end: dt.date = PERIOD_END) -> DataFrame:
    """One row per subscription and month start from ``start`` to ``end``, both included."""
    return _with_months(subscriptions, start, end, "subscription_id", "account_id")


def bill_subscriptions(
    subscriptions: DataFrame,
    plans: DataFrame,
    start: dt.date = PERIOD_START,
    end: dt.date = PERIOD_END,
    floor=FLOOR,
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """One invoice per priced subscription and month at the discounted list price.

    amount = max(base_price × (1 − discount_pct / 100), floor), rounded half away
    from zero to cents.  A NULL
    discount gives a NULL amount; NULL or unknown plans give no invoice.
    ``invoice_id`` is subscription_id × months + month index, unique and stable.
    Columns named in ``keep`` are carried from the subscriptions.
    """
    prices = plans.select("plan_id", "base_price")
    priced = _with_months(
        subscriptions.join(prices, "plan_id"),
        start,
        end,
        "subscription_id",
        "account_id",
        "discount_pct",
        "base_price",
        *keep,
    )
    price = F.col("base_price") * (F.lit(1) - F.col("discount_pct") * dec("0.01"))
    amount = F.when(F.col("discount_pct").isNull(), F.lit(None)).otherwise(
        F.round(F.greatest(price, dec(floor)), 2)
    )
    n_months = months_in(start, end)
    index = F.months_between(F.col("month"), F.lit(start)).cast("long")
    return priced.select(
        (F.col("subscription_id") * F.lit(n_months) + index).alias("invoice_id"),
        "subscription_id",
        "account_id",
        F.col("month").alias("billing_month"),
        amount.cast("decimal(12,2)").alias("amount_billed"),
        *keep,
    )


def billing_leakage(
    invoices: DataFrame,
    subscriptions: DataFrame,
    plans: DataFrame,
    start: dt.date = PERIOD_START,
    end: dt.date = PERIOD_END,
) -> DataFrame:
    """Billed against expected per account and calendar month.

    Expected sums the list-price bills of the subscriptions in force that month
    (started by its last day, not ended before its first).  Billed sums the
    invoices dated in that month.  A side with no rows is 0; a side whose
    values are all NULL is NULL; ``gap = billed − expected``.
    """
    bills = bill_subscriptions(
        subscriptions.where(F.col("account_id").isNotNull()),
        plans,
        start,
        end,
        keep=("start_date", "end_date"),
    )
    month_end = F.last_day(F.col("billing_month"))
    expected = (
        bills.where(
            (F.col("start_date").isNull() | (F.col("start_date") <= month_end))
            & (F.col("end_date").isNull() | (F.col("end_date") >= F.col("billing_month")))
        )
        .groupBy("account_id", F.col("billing_month").alias("month"))
        .agg(F.sum("amount_billed").alias("expected"), F.count(F.lit(1)).alias("_e"))
    )
    in_period = (F.col("billing_month") >= F.lit(start)) & (
        F.col("billing_month") < F.add_months(F.lit(end), 1)
    )
    billed = (
        invoices.where(F.col("account_id").isNotNull() & in_period)
        .groupBy("account_id", F.trunc("billing_month", "month").alias("month"))
        .agg(F.sum("amount_billed").alias("billed"), F.count(F.lit(1)).alias("_b"))
    )
    joined = expected.join(billed, ["account_id", "month"], "full")
    zero = F.lit(0).cast("decimal(22,2)")
    expected_v = F.when(F.col("_e").isNull(), zero).otherwise(F.col("expected")).cast("decimal(22,2)")
    billed_v = F.when(F.col("_b").isNull(), zero).otherwise(F.col("billed")).cast("decimal(22,2)")
    return joined.select(
        "account_id",
        "month",
        expected_v.alias("expected"),
        billed_v.alias("billed"),
        (billed_v - expected_v).cast("decimal(23,2)").alias("gap"),
    )


def bill_overage(usage: DataFrame, subscriptions: DataFrame, plans: DataFrame) -> DataFrame:
    """What each account owes per month for users beyond those its plans include.

    Repeated and corrected usage rows of a month count once, at the most active
    users.  The seats of all subscriptions in force that month add up; one plan
    without a seat limit makes them unlimited.  Extra users cost the lowest
    overage price among these plans, NULL if none has one.
    """
    active = usage.groupBy("account_id", F.trunc("usage_month", "month").alias("month")).agg(
        F.max("active_users").alias("active_users")
    )
    seats = subscriptions.join(plans, "plan_id").select(
        "account_id", "start_date", "end_date", "included_users", "overage_price"
    )
    in_force = (F.col("start_date").isNull() | (F.col("start_date") <= F.last_day("month"))) & (
        F.col("end_date").isNull() | (F.col("end_date") >= F.col("month"))
    )
    covered = (
        dealt(active.where(F.col("active_users").isNotNull()), "account_id")
        .join(seats, "account_id")
        .where(in_force)
        .groupBy("account_id", "month", "active_users")
        .agg(
            F.sum("included_users").alias("included_users"),
            F.count_if(F.col("included_users").isNull()).alias("unlimited"),
            F.min("overage_price").alias("price"),
        )
    )
    extra = F.col("active_users") - F.col("included_users")
    return covered.where((F.col("unlimited") == 0) & (extra > 0)).select(
        "account_id",
        "month",
        "active_users",
        "included_users",
        extra.alias("extra_users"),
        (extra * F.col("price")).cast("decimal(22,2)").alias("overage_amount"),
    )


DRIFT_TOLERANCE = "0.10"
DRIFT_MIN_MONTHS = 3


def billing_drift(
    invoices: DataFrame,
    subscriptions: DataFrame,
    plans: DataFrame,
    tolerance=DRIFT_TOLERANCE,
    min_months: int = DRIFT_MIN_MONTHS,
    start: dt.date = PERIOD_START,
    end: dt.date = PERIOD_END,
) -> DataFrame:
    """Runs of consecutive calendar months where billing departs from the price list.

    A month drifts when |billed − expected| > tolerance × expected (from
    :func:`billing_leakage`), so any billing where none was expected counts.
    One row per account and maximal run of at least ``min_months`` drifting
    months: first and last month, length and the summed gap.  The window that
    finds runs is partitioned by account and sees at most one row per month.
    """
    leakage = billing_leakage(invoices, subscriptions, plans, start, end)
    drifting = leakage.where(
        F.col("billed").isNotNull()
        & (F.abs(F.col("gap")) > F.col("expected") * dec(tolerance))
    )
    index = F.year("month") * 12 + F.month("month")
    order = Window.partitionBy("account_id").orderBy("month")
    runs = drifting.withColumn("_run", index - F.row_number().over(order))
    return (
        runs.groupBy("account_id", "_run")
        .agg(
            F.min("month").alias("first_month"),
            F.max("month").alias("last_month"),
            F.count(F.lit(1)).alias("months"),
            F.sum("gap").cast("decimal(23,2)").alias("total_gap"),
        )
        .where(F.col("months") >= min_months)
        .drop("_run")
    )


def uncovered_billing(invoices: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Every longest run of months that no subscription of an account covers, if an invoice is dated in it.

    A subscription covers the months it touches; a NULL start or end leaves that side
    open, and one that ends before it starts covers nothing.  The first or last month
    of a run without beginning or end is NULL.  Invoices are counted by account and
    month before they meet the runs.
    """
    first, last = F.trunc("start_date", "month"), F.trunc("end_date", "month")
    ever, never = F.lit("0001-01-01").cast("date"), F.lit("9999-12-01").cast("date")
    covers = F.coalesce(F.col("end_date") >= F.col("start_date"), F.lit(True)) & F.col("account_id").isNotNull()
    spans = subscriptions.where(covers).select("account_id", F.coalesce(first, ever).alias("first"), F.coalesce(last, never).alias("last"))
    by_start = Window.partitionBy("account_id").orderBy("first", "last")
    reached = F.max("last").over(by_start.rowsBetween(Window.unboundedPreceding, -1))
    # A gap lies before each span that starts later than the month after all before it, and one after the last.
    before = spans.select("account_id", F.add_months(reached, 1).alias("gap_first"), F.add_months("first", -1).alias("gap_last"), (F.col("first") == ever).alias("open"))
    before = before.where(~F.col("open")).drop("open")
    after = spans.groupBy("account_id").agg(F.max("last").alias("last")).where(F.col("last") < never)
    after = after.select("account_id", F.add_months("last", 1).alias("gap_first"), F.lit(None).cast("date").alias("gap_last"))
    gaps = before.union(after).where(F.coalesce(F.col("gap_first") <= F.col("gap_last"), F.lit(True)))
    months = invoices.groupBy("account_id", F.trunc("billing_month", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("invoices"), F.sum("amount_billed").alias("billed")
    )
    bare = spans.select("account_id").distinct()
    within = (F.col("month") >= F.coalesce("gap_first", ever)) & (F.col("month") <= F.coalesce("gap_last", never))
    found = months.join(gaps, "account_id").where(within)
    none = F.lit(None).cast("date")
    found = found.unionByName(months.join(bare, "account_id", "left_anti").withColumns({"gap_first": none, "gap_last": none}))
    return found.groupBy("account_id", F.col("gap_first").alias("first_month"), F.col("gap_last").alias("last_month")).agg(
        F.sum("invoices").alias("invoices"), F.sum("billed").cast("decimal(22,2)").alias("billed")
    )
