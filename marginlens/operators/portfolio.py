"""How revenue, profit and customers of the whole portfolio move and where they concentrate.

All of these read the stored fact.  Each first reduces it to one row per account, or per
account and calendar month, so nothing larger is shuffled or ranked.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marginlens.functions.money import ratio
from marginlens.functions.ranking import running_totals
from marginlens.operators.reports import LOOKBACK_MONTHS, account_periods, account_totals, margin_status
from marginlens.session import dealt

MONEY = "decimal(22,2)"


def calendar_month(date: str | Column) -> Column:
    return F.trunc(date, "month")


def month_number(date: str | Column) -> Column:
    """Months since the year 0, so that neighbouring months differ by one."""
    return F.year(date) * 12 + F.month(date)


MOVEMENTS = ("new_revenue", "returned_revenue", "expansion", "contraction", "lost_revenue")


def revenue_movements(fact: DataFrame) -> DataFrame:
    """Each calendar month's change in revenue, split by what the accounts did.

    An account's revenue in a month counts if it is positive.  It is new if no
    earlier month had any, returned if one had but not the previous, and lost in the
    month after the last of a run.  Months without any row are listed too.
    ``opening_revenue`` plus the five movements is ``closing_revenue``.
    """
    monthly = fact.groupBy("account_id", calendar_month("month").alias("month")).agg(F.sum("revenue").alias("revenue"))
    over = Window.partitionBy("account_id").orderBy("month")
    paid = monthly.where(F.col("revenue") > 0).select(
        "month",
        "revenue",
        F.lag("revenue").over(over).alias("earlier"),
        (month_number("month") - month_number(F.lag("month").over(over))).alias("since"),
        (month_number(F.lead("month").over(over)) - month_number("month")).alias("until"),
    )
    change = F.col("revenue") - F.col("earlier")
    goes_on = F.col("since") == 1
    now = {
        "closing_revenue": F.col("revenue"),
        "new_revenue": F.when(F.col("since").isNull(), F.col("revenue")),
        "returned_revenue": F.when(F.col("since") > 1, F.col("revenue")),
        "expansion": F.when(goes_on & (change > 0), change),
        "contraction": F.when(goes_on & (change < 0), change),
    }
    after = {"opening_revenue": F.col("revenue"), "lost_revenue": F.when(F.coalesce(F.col("until") > 1, F.lit(True)), -F.col("revenue"))}
    columns = ("opening_revenue", *MOVEMENTS, "closing_revenue")
    event = lambda month, values: F.struct(month.alias("month"), *(values.get(c, F.lit(None)).cast(MONEY).alias(c) for c in columns))
    events = paid.select(F.inline(F.array(event(F.col("month"), now), event(F.add_months("month", 1).cast("date"), after))))
    sums = events.groupBy("month").agg(*(F.sum(c).cast(MONEY).alias(c) for c in columns))
    span = fact.agg(calendar_month(F.min("month")).alias("first"), calendar_month(F.max("month")).alias("last"))
    months = span.where("first IS NOT NULL").select(F.explode(F.expr("sequence(first, last, INTERVAL 1 MONTH)")).alias("month"))
    filled = months.join(sums, "month", "left").select("month", *(F.coalesce(c, F.lit(0).cast(MONEY)).alias(c) for c in columns))
    kept = sum((F.col(c) for c in ("expansion", "contraction", "lost_revenue")), F.col("opening_revenue"))
    return filled.withColumn("net_retention", ratio(kept, "opening_revenue"))


def status_transitions(fact: DataFrame, lookback: int = LOOKBACK_MONTHS) -> DataFrame:
    """How many accounts went from one status to another, or kept theirs, in each calendar month.

    A month's status comes from the margin over that month and the ``lookback`` before
    it; without rows in them it is 'Not Billed', and NULL if their margin is.  Accounts
    not billed in either month are left out.  Later rows change no earlier month.
    """
    # All sums up to the last are by account, so its rows stay in the task that they are dealt to.
    rows = dealt(fact.select("account_id", "month", "revenue", "profit"), "account_id")
    monthly = rows.groupBy("account_id", calendar_month("month").alias("month")).agg(F.sum("revenue").alias("revenue"), F.sum("profit").alias("profit"))
    later = F.explode(F.sequence(F.lit(0), F.lit(lookback))).alias("later")
    seen = monthly.select("account_id", F.col("month").alias("billed"), "revenue", "profit", later)
    sums = seen.groupBy("account_id", F.add_months("billed", F.col("later")).alias("month")).agg(*(F.sum(c).cast(MONEY).alias(c) for c in ("revenue", "profit")))
    held = F.struct(margin_status(ratio("profit", "revenue")).alias("status"))
    # Every status is where an account arrives in its month and leaves from in the next.
    ends = F.inline(F.array(*(F.struct(F.add_months("month", i).alias("month"), F.lit(end).alias("end"), held.alias("held")) for i, end in enumerate(("to", "from")))))
    status = lambda end: F.max(F.when(F.col("end") == end, F.col("held")))
    named = lambda held: F.when(held.isNull(), "Not Billed").otherwise(held["status"]).alias
    moves = sums.select("account_id", ends).groupBy("account_id", "month").agg(status("from").alias("from"), status("to").alias("to"))
    span = fact.agg(calendar_month(F.min("month")).alias("first"), calendar_month(F.max("month")).alias("last"))
    within = (F.col("month") > span.select("first").scalar()) & (F.col("month") <= span.select("last").scalar())
    pairs = moves.where(within).groupBy("month", named(F.col("from"))("from_status"), named(F.col("to"))("to_status"))
    return pairs.agg(F.count(F.lit(1)).alias("accounts"))


def churn_survival(fact: DataFrame, accounts: DataFrame, lookback: int = LOOKBACK_MONTHS) -> DataFrame:
    """The share of customers who stay, by contract type and months since they signed up.

    An account is observed from its first to its last billed month.  If it has rows
    in the recent months its observation just ends; otherwise it left in the last one.
    Accounts that were not yet observed at a tenure do not count there, so customers
    who signed up before the first invoices do no harm.
    """
    periods = account_periods(fact, lookback).select("account_id", "last_month", "has_recent")
    spans = fact.groupBy("account_id").agg(F.min("month").alias("first_month")).join(periods, "account_id")
    known = spans.join(accounts.select("account_id", "contract_type", "signup_date"), "account_id")
    start = month_number(F.least("first_month", "signup_date"))
    tenure = lambda month: month_number(month) - start
    observed = known.select("contract_type", "has_recent", tenure("first_month").alias("enters"), tenure("last_month").alias("ends"))
    rows = observed.select("contract_type", F.explode(F.sequence("enters", "ends")).alias("tenure"), (~F.col("has_recent")).alias("left"), "ends")
    counts = rows.groupBy("contract_type", "tenure").agg(
        F.count(F.lit(1)).alias("at_risk"), F.count_if(F.col("left") & (F.col("tenure") == F.col("ends"))).alias("departures")
    )
    up_to = Window.partitionBy("contract_type").orderBy("tenure").rowsBetween(Window.unboundedPreceding, 0)
    return counts.withColumn("survival", F.product(1 - F.col("departures") / F.col("at_risk")).over(up_to))


def profit_concentration(fact: DataFrame) -> DataFrame:
    """Accounts by total profit, highest first, with how much of all profit they and all before them earn.

    Ranks and running sums follow from ranges of profit that tasks sum on their own,
    so no task sees all accounts.
    """
    totals = account_totals(fact).select("account_id", F.coalesce("total_profit", F.lit(0)).cast(MONEY).alias("total_profit"))
    order = [F.col("total_profit").desc(), F.col("account_id")]
    ranked = running_totals(totals, order, {"profit_rank": F.lit(1), "running_profit": F.col("total_profit")})
    whole = totals.agg(F.count(F.lit(1)).alias("n"), F.sum("total_profit").alias("profit"))
    return ranked.select(
        "account_id",
        F.col("profit_rank").cast("long").alias("profit_rank"),
        "total_profit",
        F.col("running_profit").cast("decimal(32,2)").alias("running_profit"),
        ratio(F.col("profit_rank").cast("decimal(19,0)"), whole.select(F.col("n").cast("decimal(19,0)")).scalar()).alias("account_share"),
        # Types wide enough for the sums and narrow enough to leave the quotient its places.
        ratio(F.col("running_profit").cast("decimal(26,2)"), whole.select(F.col("profit").cast("decimal(26,2)")).scalar()).alias("profit_share"),
    )


DIMENSIONS = ("region", "industry", "plan_id")


def margin_rollup(fact: DataFrame, accounts: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Revenue, profit and margin for every combination of region, industry and plan, subtotals included.

    Regions and industries are compared without regard to case and white space around
    them, blank ones being NULL.  An account counts under the plan of its latest
    subscription, so every selection of dimensions adds up to the grand total.
    """
    name = lambda c: F.nullif(F.lower(F.regexp_replace(c, r"^\s+|\s+$", "")), F.lit("")).alias(c)
    latest = F.max(F.struct("start_date", "subscription_id", "plan_id"))["plan_id"].alias("plan_id")
    plan = subscriptions.where(F.col("account_id").isNotNull()).groupBy("account_id").agg(latest)
    sums = fact.groupBy("account_id").agg(F.sum("revenue").alias("revenue"), F.sum("profit").alias("profit"))
    placed = sums.join(accounts.select("account_id", name("region"), name("industry")), "account_id", "left").join(plan, "account_id", "left")
    # Added up once for the finest cells; the subtotals are sums of those few.
    cells = placed.groupBy(*DIMENSIONS).agg(F.count(F.lit(1)).alias("accounts"), F.sum("revenue").alias("revenue"), F.sum("profit").alias("profit"))
    selected = [(F.grouping(c) == 0).alias(f"by_{c.removesuffix('_id')}") for c in DIMENSIONS]
    totals = [F.sum("accounts").alias("accounts"), F.sum("revenue").cast(MONEY).alias("total_revenue"), F.sum("profit").cast(MONEY).alias("total_profit")]
    rolled = cells.cube(*DIMENSIONS).agg(*selected, *totals).where("accounts > 0")
    return rolled.select("by_region", "by_industry", "by_plan", *DIMENSIONS, "accounts", "total_revenue", "total_profit", ratio("total_profit", "total_revenue").alias("profit_margin"))
