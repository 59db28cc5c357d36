"""Reports over the stored profitability fact.

Every report reads the fact in its stored two-place types.  Sums are exact and
ignore NULLs; margins are ratios of sums, rounded to 4 places before any
comparison.  Sort orders treat NULL as the largest value and break ties by
``account_id``, so every top-k set is unique.

Period reports share one shape: the latest month over the whole fact is a
scalar subquery evaluated once, and a single ``groupBy(account_id)`` computes
the all-time, recent and historical sums together with conditional sums,
instead of two aggregates and a join.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marginlens.functions.money import dec, ratio
from marginlens.operators.fact import priced_subscriptions

LOOKBACK_MONTHS = 3
TOP_K = 10
MAX_LEAKAGE_MARGIN = "0.10"
LOW_MARGIN = "0.05"
GROW_REVENUE = 50000
WATCH_MARGIN = "0.05"
DETERIORATION_DROP = "0.05"
MARGIN_QUANTILES = (0.01, 0.05, 0.1, 0.25, 0.5, 0.75, 0.9, 0.95, 0.99)

TOTALS_COLUMNS = ("account_id", "total_revenue", "total_profit", "profit_margin")
RECENT_COLUMNS = ("account_id", "recent_revenue", "recent_profit", "recent_margin")


def recent_cutoff(fact: DataFrame, lookback: int = LOOKBACK_MONTHS) -> Column:
    """Latest month of the whole fact minus ``lookback`` calendar months.

    The day is kept (clamped to the month's end), and the bound is inclusive,
    so a December maximum makes September to December recent.
    """
    return fact.select(F.add_months(F.max("month"), -lookback)).scalar()


def account_totals(fact: DataFrame) -> DataFrame:
    """All-time revenue, profit and margin (ratio of sums) per account."""
    return (
        fact.groupBy("account_id")
        .agg(F.sum("revenue").alias("total_revenue"), F.sum("profit").alias("total_profit"))
        .select(*TOTALS_COLUMNS[:3], ratio("total_profit", "total_revenue").alias("profit_margin"))
    )


def top_accounts(fact: DataFrame, k: int = TOP_K) -> DataFrame:
    """The ``k`` accounts with the highest total profit; NULL profit ranks first."""
    return account_totals(fact).orderBy(
        F.col("total_profit").desc_nulls_first(), F.col("account_id").asc()
    ).limit(k)


def bottom_accounts(fact: DataFrame, k: int = TOP_K) -> DataFrame:
    """The ``k`` accounts with the lowest total profit; NULL profit ranks last."""
    return account_totals(fact).orderBy(
        F.col("total_profit").asc_nulls_last(), F.col("account_id").asc()
    ).limit(k)


def margin_leakage(fact: DataFrame, max_margin=MAX_LEAKAGE_MARGIN) -> DataFrame:
    """Accounts with above-average revenue and an all-time margin below ``max_margin``.

    The mean is compared exactly as ``total_revenue × n > Σ total_revenue`` over
    the accounts with a revenue, so it is never rounded.
    """
    totals = account_totals(fact)
    grand = totals.agg(
        F.sum("total_revenue").alias("s"), F.count("total_revenue").alias("n")
    )
    grand_sum = grand.select("s").scalar()
    grand_n = grand.select("n").scalar()
    return totals.where(
        (F.col("total_revenue") * grand_n > grand_sum)
        & (F.col("profit_margin") < dec(max_margin))
    ).orderBy(F.col("profit_margin").asc_nulls_last(), F.col("account_id").asc())


def support_pressure(fact: DataFrame, k: int = TOP_K) -> DataFrame:
    """The ``k`` accounts with the highest support cost per unit of revenue.

    A NULL ratio (zero or NULL revenue) ranks above every value.
    """
    return (
        fact.groupBy("account_id")
        .agg(
            F.sum("support_cost").alias("total_support_cost"),
            F.sum("revenue").alias("total_revenue"),
        )
        .withColumn("support_cost_ratio", ratio("total_support_cost", "total_revenue"))
        .orderBy(F.col("support_cost_ratio").desc_nulls_first(), F.col("account_id").asc())
        .limit(k)
    )


def low_margin_months(fact: DataFrame, threshold=LOW_MARGIN) -> DataFrame:
    """Every account-month whose stored two-place margin is below ``threshold``."""
    return (
        fact.where(F.col("margin_pct") < dec(threshold))
        .select("account_id", "month", "revenue", "profit", "margin_pct")
        .orderBy(
            F.col("month").desc_nulls_first(),
            F.col("margin_pct").asc_nulls_last(),
            F.col("account_id").asc(),
        )
    )


def strategy(total_profit: Column, total_revenue: Column, grow_revenue=GROW_REVENUE) -> Column:
    """Grow, Maintain or Fix or Exit; NULL when profit or revenue leaves it open."""
    limit = dec(grow_revenue)
    return (
        F.when((total_profit > 0) & (total_revenue > limit), F.lit("Grow"))
        .when((total_profit > 0) & (total_revenue <= limit), F.lit("Maintain"))
        .when(total_profit <= 0, F.lit("Fix or Exit"))
    )


def account_strategy(fact: DataFrame, grow_revenue=GROW_REVENUE) -> DataFrame:
    """Every account with its all-time totals and strategy segment."""
    return (
        account_totals(fact)
        .select(
            "account_id",
            "total_revenue",
            "total_profit",
            F.col("profit_margin").alias("margin"),
            strategy(F.col("total_profit"), F.col("total_revenue"), grow_revenue).alias(
                "account_strategy"
            ),
        )
        .orderBy(F.col("total_profit").desc_nulls_first(), F.col("account_id").asc())
    )


def account_periods(fact: DataFrame, lookback: int = LOOKBACK_MONTHS) -> DataFrame:
    """One row per account with all-time, recent and historical sums in one pass.

    ``has_recent`` is true when the account has a row on or after the cutoff.
    """
    flagged = fact.withColumn("_recent", F.col("month") >= recent_cutoff(fact, lookback))
    recent = F.col("_recent")
    historical = ~F.col("_recent")
    return flagged.groupBy("account_id").agg(
        F.sum("revenue").alias("total_revenue"),
        F.sum("profit").alias("total_profit"),
        F.sum(F.when(recent, F.col("revenue"))).alias("recent_revenue"),
        F.sum(F.when(recent, F.col("profit"))).alias("recent_profit"),
        F.sum(F.when(historical, F.col("revenue"))).alias("historical_revenue"),
        F.sum(F.when(historical, F.col("profit"))).alias("historical_profit"),
        F.bool_or(recent).alias("has_recent"),
        F.max("month").alias("last_month"),
    )


def _with_margins(periods: DataFrame) -> DataFrame:
    return periods.withColumns(
        {
            "profit_margin": ratio("total_profit", "total_revenue"),
            "recent_margin": ratio("recent_profit", "recent_revenue"),
            "historical_margin": ratio("historical_profit", "historical_revenue"),
        }
    )


def trend_status(recent_margin: Column, historical_margin: Column) -> Column:
    return (
        F.when(historical_margin.isNull(), F.lit("No History"))
        .when(recent_margin > historical_margin, F.lit("Improving"))
        .when(recent_margin < historical_margin, F.lit("Deteriorating"))
        .otherwise(F.lit("Stable"))
    )


def margin_status(recent_margin: Column, watch_margin=WATCH_MARGIN) -> Column:
    limit = dec(watch_margin)
    return (
        F.when(recent_margin < 0, F.lit("Urgent Risk"))
        .when(recent_margin.between(F.lit(0), limit), F.lit("Watch Closely"))
        .when(recent_margin > limit, F.lit("Healthy"))
    )


def deterioration_label(recent_margin: Column, historical_margin: Column, drop=DETERIORATION_DROP) -> Column:
    """1 when the recent margin is negative or fell strictly more than ``drop``."""
    fell = historical_margin.isNotNull() & (recent_margin < historical_margin - dec(drop))
    return F.when((recent_margin < 0) | fell, F.lit(1)).otherwise(F.lit(0)).cast("int")


def recent_performance(fact: DataFrame, lookback: int = LOOKBACK_MONTHS) -> DataFrame:
    """Revenue, profit and margin over the recent months, per account with recent rows.

    Only recent rows are read: on the month-partitioned stored fact the cutoff
    becomes a partition filter, so older months are never scanned.
    """
    return (
        fact.where(F.col("month") >= recent_cutoff(fact, lookback))
        .groupBy("account_id")
        .agg(F.sum("revenue").alias("recent_revenue"), F.sum("profit").alias("recent_profit"))
        .withColumn("recent_margin", ratio("recent_profit", "recent_revenue"))
    )


def historical_performance(
    fact: DataFrame, as_of: dt.date | None = None, lookback: int = LOOKBACK_MONTHS
) -> DataFrame:
    """Revenue, profit and margin over months before ``as_of`` minus ``lookback`` months.

    ``as_of`` defaults to the day the job runs, which on old data selects every row.
    """
    reference = F.current_date() if as_of is None else F.lit(as_of)
    return (
        fact.where(F.col("month") < F.add_months(reference, -lookback))
        .groupBy("account_id")
        .agg(
            F.sum("revenue").alias("historical_revenue"),
            F.sum("profit").alias("historical_profit"),
        )
        .withColumn("historical_margin", ratio("historical_profit", "historical_revenue"))
    )


def margin_trend(fact: DataFrame, lookback: int = LOOKBACK_MONTHS) -> DataFrame:
    """Recent against historical margin for every account with recent rows."""
    return (
        _with_margins(account_periods(fact, lookback))
        .where(F.col("has_recent"))
        .select(
            *RECENT_COLUMNS,
            "historical_margin",
            trend_status(F.col("recent_margin"), F.col("historical_margin")).alias("trend_status"),
        )
        .orderBy(F.col("recent_margin").asc_nulls_last(), F.col("account_id").asc())
    )


def deterioration_causes(fact: DataFrame, lookback: int = LOOKBACK_MONTHS) -> DataFrame:
    """For each account with a falling margin, what support and discounts did to it.

    An effect is the historical less the recent share of a cost in revenue, so
    a cost that grew has a negative one.  The cost with the lower effect is the main cause.
    """
    recent = F.col("_recent")
    costs = {"profit": "margin", "support_cost": "support", "discount_amount": "discount"}
    sums = [
        F.sum(F.when(recent == now, F.col(c))).alias(f"{period}_{c}")
        for period, now in (("recent", True), ("historical", False))
        for c in ("revenue", *costs)
    ]
    periods = fact.withColumn("_recent", F.col("month") >= recent_cutoff(fact, lookback)).groupBy("account_id").agg(*sums)
    shares = periods.select(
        "account_id",
        *(ratio(f"{p}_{c}", f"{p}_revenue").alias(f"{p}_{name}") for p in ("recent", "historical") for c, name in costs.items()),
    )
    effect = lambda cost: (F.col(f"historical_{cost}") - F.col(f"recent_{cost}")).cast("decimal(18,4)")
    falling = shares.where(F.col("recent_margin") < F.col("historical_margin")).select(
        "account_id", "historical_margin", "recent_margin", effect("support").alias("support_effect"), effect("discount").alias("discount_effect")
    )
    support, discount = F.col("support_effect"), F.col("discount_effect")
    cause = F.when(support < discount, "support").when(discount < support, "discount").when(support == discount, "both")
    return falling.withColumn("main_cause", cause)


def recent_status(fact: DataFrame, watch_margin=WATCH_MARGIN, lookback: int = LOOKBACK_MONTHS) -> DataFrame:
    """Urgent Risk, Watch Closely or Healthy by recent margin, per recently active account."""
    return (
        recent_performance(fact, lookback)
        .withColumn("recent_status", margin_status(F.col("recent_margin"), watch_margin))
        .orderBy(F.col("recent_margin").asc_nulls_last(), F.col("account_id").asc())
    )


def deterioration_labels(fact: DataFrame, drop=DETERIORATION_DROP, lookback: int = LOOKBACK_MONTHS) -> DataFrame:
    """The binary deterioration label of every account with recent rows."""
    return (
        _with_margins(account_periods(fact, lookback))
        .where(F.col("has_recent"))
        .select(
            "account_id",
            deterioration_label(F.col("recent_margin"), F.col("historical_margin"), drop).alias(
                "deteriorating_label"
            ),
        )
    )


def lapsed_accounts(fact: DataFrame, lookback: int = LOOKBACK_MONTHS) -> DataFrame:
    """Accounts with fact rows but none in the recent months, with their history."""
    return (
        account_periods(fact, lookback)
        .where(~F.col("has_recent"))
        .select(
            "account_id",
            "last_month",
            F.col("total_revenue").alias("historical_revenue"),
            F.col("total_profit").alias("historical_profit"),
            ratio("total_profit", "total_revenue").alias("historical_margin"),
        )
    )


def account_scorecard(fact: DataFrame, accounts: DataFrame, lookback: int = LOOKBACK_MONTHS) -> DataFrame:
    """One row per customer: totals, strategy, trend, recent status and label.

    Customers without fact rows are kept with NULLs; fact accounts unknown to
    ``accounts`` are not listed.  All per-account values come from one
    aggregate of the fact.
    """
    periods = _with_margins(account_periods(fact, lookback))
    recent = F.col("has_recent")
    scores = periods.select(
        "account_id",
        "total_revenue",
        "total_profit",
        "profit_margin",
        strategy(F.col("total_profit"), F.col("total_revenue")).alias("account_strategy"),
        F.when(recent, trend_status(F.col("recent_margin"), F.col("historical_margin"))).alias(
            "trend_status"
        ),
        F.when(recent, margin_status(F.col("recent_margin"))).alias("recent_status"),
        F.when(recent, deterioration_label(F.col("recent_margin"), F.col("historical_margin")))
        .cast("int")
        .alias("deteriorating_label"),
    )
    return accounts.select("account_id", "account_name").join(scores, "account_id", "left")


def segment_profitability(fact: DataFrame, accounts: DataFrame) -> DataFrame:
    """All-time revenue, profit and margin per (region, industry) as stored.

    The fact is first reduced to one row per account, so the join to accounts
    and the group by segment see accounts, not account-months.
    """
    per_account = fact.groupBy("account_id").agg(
        F.sum("revenue").alias("revenue"), F.sum("profit").alias("profit")
    )
    return (
        per_account.join(accounts.select("account_id", "region", "industry"), "account_id")
        .groupBy("region", "industry")
        .agg(
            F.count("account_id").alias("accounts"),
            F.sum("revenue").cast("decimal(22,2)").alias("total_revenue"),
            F.sum("profit").cast("decimal(22,2)").alias("total_profit"),
        )
        .withColumn("profit_margin", ratio("total_profit", "total_revenue"))
    )


def monthly_portfolio_summary(fact: DataFrame, low_margin=LOW_MARGIN) -> DataFrame:
    """Portfolio totals per stored month, with the count of low-margin accounts."""
    return (
        fact.groupBy("month")
        .agg(
            F.count(F.lit(1)).alias("accounts"),
            F.sum("revenue").alias("total_revenue"),
            F.sum("support_cost").alias("total_support_cost"),
            F.sum("discount_amount").alias("total_discount"),
            F.sum("profit").alias("total_profit"),
            F.count_if(F.col("margin_pct") < dec(low_margin)).alias("low_margin_accounts"),
        )
        .select(
            "month",
            "accounts",
            "total_revenue",
            "total_support_cost",
            "total_discount",
            "total_profit",
            ratio("total_profit", "total_revenue").alias("margin"),
            "low_margin_accounts",
        )
    )


def account_margin_quantiles(
    fact: DataFrame, probabilities=MARGIN_QUANTILES, accuracy: int = 10_000
) -> DataFrame:
    """Approximate quantiles of the all-time account margin.

    Each value is an input margin whose rank lies within ``n / accuracy`` of
    ``p × n``; the sketch is merged across partitions, not collected.
    """
    probs = F.array(*[F.lit(float(p)) for p in probabilities])
    return (
        account_totals(fact)
        .where(F.col("profit_margin").isNotNull())
        .agg(F.percentile_approx("profit_margin", probs, accuracy).alias("q"))
        .select(F.posexplode("q").alias("i", "margin"))
        .select(
            F.element_at(probs, F.col("i") + 1).alias("p"),
            F.col("margin").cast("decimal(18,4)").alias("margin"),
        )
    )


def approx_invoiced_accounts_per_month(invoices: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct invoiced accounts per calendar month (HyperLogLog++)."""
    return (
        invoices.where(F.col("account_id").isNotNull())
        .groupBy(F.trunc("billing_month", "month").alias("month"))
        .agg(F.approx_count_distinct("account_id", rsd).alias("accounts"))
    )


# Bands of monthly active users: (label, lowest count, highest count or None).
USAGE_BANDS = (
    ("0", 0, 0),
    ("1-9", 1, 9),
    ("10-49", 10, 49),
    ("50-199", 50, 199),
    ("200+", 200, None),
)


def account_lifetime(fact: DataFrame) -> DataFrame:
    """Per account: first and last billing date, months billed and lifetime value.

    ``active_months`` counts distinct calendar months with a fact row;
    ``avg_monthly_revenue`` is total revenue over those months, to the cent.
    """
    month = F.trunc("month", "month")
    earlier = F.lag(month).over(Window.partitionBy("account_id").orderBy("month"))
    # Months are counted where they begin, as a distinct count would hold a group for every one of them.
    begun = fact.withColumn("begins", month.isNotNull() & ~month.eqNullSafe(earlier))
    per_account = begun.groupBy("account_id").agg(
        F.min("month").alias("first_month"),
        F.max("month").alias("last_month"),
        F.count_if("begins").alias("active_months"),
        F.sum("revenue").alias("total_revenue"),
        F.sum("profit").alias("total_profit"),
    )
    return per_account.withColumn(
        "avg_monthly_revenue",
        F.round(F.try_divide(F.col("total_revenue"), F.col("active_months")), 2).cast("decimal(22,2)"),
    )


def cohort_profitability(fact: DataFrame, accounts: DataFrame) -> DataFrame:
    """Revenue, profit and margin by signup-year cohort and billing year.

    Fact rows are reduced to one row per account and billing year before the
    join, so the join and the final grouping see accounts, not invoices.  A
    NULL signup date forms its own cohort; accounts unknown to ``accounts`` are
    left out.
    """
    per_year = fact.groupBy("account_id", F.year("month").alias("billing_year")).agg(
        F.sum("revenue").alias("revenue"), F.sum("profit").alias("profit")
    )
    cohorts = accounts.select("account_id", F.year("signup_date").alias("signup_year"))
    return (
        per_year.join(cohorts, "account_id")
        .groupBy("signup_year", "billing_year")
        .agg(
            F.count(F.lit(1)).alias("accounts"),
            F.sum("revenue").cast("decimal(22,2)").alias("total_revenue"),
            F.sum("profit").cast("decimal(22,2)").alias("total_profit"),
        )
        .withColumn("profit_margin", ratio("total_profit", "total_revenue"))
    )


def usage_band(active_users: Column) -> Column:
    band = F.lit(None).cast("string")
    for label, low, high in reversed(USAGE_BANDS):
        inside = active_users >= low if high is None else active_users.between(low, high)
        band = F.when(inside, F.lit(label)).otherwise(band)
    return F.when(active_users.isNull(), F.lit("unknown")).otherwise(band)


def usage_margin_bands(fact: DataFrame, usage_metrics: DataFrame) -> DataFrame:
    """Account-months, revenue, profit and margin by band of monthly active users.

    Each account-month takes the largest ``active_users`` among its usage rows
    (a corrected or repeated row counts once); a month without usage, or with
    only NULL counts, is 'unknown'.  Negative counts fall in no band (NULL).
    """
    users = usage_metrics.groupBy("account_id", F.col("usage_month").alias("month")).agg(
        F.max("active_users").alias("active_users")
    )
    return (
        fact.join(users, ["account_id", "month"], "left")
        .groupBy(usage_band(F.col("active_users")).alias("usage_band"))
        .agg(
            F.count(F.lit(1)).alias("account_months"),
            F.sum("revenue").alias("total_revenue"),
            F.sum("profit").alias("total_profit"),
        )
        .withColumn("profit_margin", ratio("total_profit", "total_revenue"))
    )


def plan_profitability(fact: DataFrame, subscriptions: DataFrame, plans: DataFrame) -> DataFrame:
    """All-time revenue, profit and margin of the accounts on each plan.

    An account belongs to a plan when it holds at least one priced subscription
    on it, whatever the dates or status; an account on several plans counts
    under each, so plan totals may add up to more than the portfolio.  The
    fact is reduced to one row per account before the join.
    """
    members = priced_subscriptions(subscriptions, plans).select("plan_id", "account_id").distinct()
    per_account = fact.groupBy("account_id").agg(
        F.sum("revenue").alias("revenue"), F.sum("profit").alias("profit")
    )
    return (
        members.join(per_account, "account_id")
        .groupBy("plan_id")
        .agg(
            F.count(F.lit(1)).alias("accounts"),
            F.sum("revenue").cast("decimal(22,2)").alias("total_revenue"),
            F.sum("profit").cast("decimal(22,2)").alias("total_profit"),
        )
        .withColumn("profit_margin", ratio("total_profit", "total_revenue"))
    )
