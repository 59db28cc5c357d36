"""The account × month profitability fact.

Revenue is what was invoiced for an account on an exact billing date; support
cost and the list-price discount of the account's subscriptions are charged
against it.  Invoices are already net of the discount and profit subtracts it
again: this double charge is the business rule the reports are built on, kept
on purpose.

Plan shape: invoices and support are aggregated to account-months together
(partial aggregation collapses the very large customer map-side), with a left
join to a per-account discount.
The discount is computed once per account and not per invoice, so several
invoices or subscriptions never fan rows out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marginlens.functions.money import dec, ratio

PROFITABILITY_COLUMNS = (
    "account_id",
    "month",
    "revenue",
    "support_cost",
    "discount_amount",
    "profit",
    "margin_pct",
)

# Largest absolute value each stored two-place column can hold (exclusive).
STORED_LIMITS = {
    "revenue": 10**10,
    "support_cost": 10**8,
    "discount_amount": 10**8,
    "profit": 10**10,
    "margin_pct": 10**3,
}


def monthly_revenue(invoices: DataFrame) -> DataFrame:
    """Sum of ``amount_billed`` per account and exact billing date.

    The date is not truncated: a prorated invoice dated mid-month forms its own
    row.  Repeated rows count again and NULL amounts are ignored.
    """
    return invoices.groupBy("account_id", F.col("billing_month").alias("month")).agg(
        F.sum("amount_billed").alias("revenue")
    )


def monthly_support(support_costs: DataFrame) -> DataFrame:
    """Sum of support ``cost`` per account and support month."""
    return support_costs.groupBy("account_id", F.col("support_month").alias("month")).agg(
        F.sum("cost").alias("support_cost")
    )


def priced_subscriptions(subscriptions: DataFrame, plans: DataFrame) -> DataFrame:
    """Subscriptions with an account and a plan found in the price list, with its price."""
    prices = plans.select("plan_id", "base_price")
    return subscriptions.where(F.col("account_id").isNotNull()).join(prices, "plan_id")


def account_discounts(subscriptions: DataFrame, plans: DataFrame) -> DataFrame:
    """Per account: number of priced subscriptions and the monthly discount they add.

    The discount is Σ base_price × discount_pct / 100 over the account's priced
    subscriptions, whatever their dates or status, exact to 4 places.  A NULL
    percentage adds nothing; the sum is NULL if every percentage is NULL.
    """
    priced = priced_subscriptions(subscriptions, plans)
    return priced.groupBy("account_id").agg(
        F.count(F.lit(1)).alias("subscriptions"),
        (F.sum(F.col("base_price") * F.col("discount_pct")) * dec("0.01"))
        .cast("decimal(22,4)")
        .alias("discount_per_month"),
    )


def monthly_discounts(invoices: DataFrame, subscriptions: DataFrame, plans: DataFrame) -> DataFrame:
    """The discount charged against every invoiced account-month of a priced account."""
    months = invoices.select("account_id", F.col("billing_month").alias("month")).distinct()
    discounts = account_discounts(subscriptions, plans)
    return months.join(discounts, "account_id").select(
        "account_id", "month", F.col("discount_per_month").alias("discount_amount")
    )


def profitability_with(revenue: DataFrame, support: DataFrame, discounts: DataFrame) -> DataFrame:
    """Exact profitability rows for account-month ``revenue`` rows.

    ``support`` is :func:`monthly_support` output and ``discounts`` is
    :func:`account_discounts` output.
    """
    return _less_costs(revenue.join(support, ["account_id", "month"], "left"), discounts)


def _less_costs(sums: DataFrame, discounts: DataFrame) -> DataFrame:
    """Exact profitability rows from the ``revenue`` and ``support_cost`` of account-months."""
    joined = sums.join(discounts.select("account_id", F.col("discount_per_month").alias("discount")), "account_id", "left")
    support_cost = F.coalesce(F.col("support_cost"), F.lit(0).cast("decimal(20,2)"))
    discount = F.coalesce(F.col("discount"), F.lit(0).cast("decimal(22,4)"))
    profit = (F.col("revenue") - support_cost - discount).cast("decimal(24,4)")
    return joined.select(
        "account_id",
        "month",
        F.col("revenue").cast("decimal(22,2)").alias("revenue"),
        support_cost.cast("decimal(20,2)").alias("support_cost"),
        discount.cast("decimal(22,4)").alias("discount_amount"),
        profit.alias("profit"),
        ratio(profit, F.col("revenue")).alias("margin_pct"),
    )


def profitability_from_revenue(
    revenue: DataFrame, support_costs: DataFrame, subscriptions: DataFrame, plans: DataFrame
) -> DataFrame:
    """Exact profitability rows for the given account-month revenue rows."""
    return profitability_with(
        revenue, monthly_support(support_costs), account_discounts(subscriptions, plans)
    )


def account_profitability(
    invoices: DataFrame, support_costs: DataFrame, subscriptions: DataFrame, plans: DataFrame
) -> DataFrame:
    """One exact row per invoiced account-month.

    Support in a month without an invoice is dropped; missing support or
    discount counts as 0; ``profit = revenue − support_cost − discount_amount``;
    ``margin_pct`` is profit / revenue to 4 places (a fraction), NULL when
    revenue is 0 or NULL.
    """
    billed = invoices.select("account_id", F.col("billing_month").alias("month"), "amount_billed", F.lit(1).alias("invoice"))
    support = support_costs.select("account_id", F.col("support_month").alias("month"), "cost").dropna(subset=["account_id", "month"])
    # Added up together: joining two sets of sums would hold and sort each of them.
    sums = billed.unionByName(support, allowMissingColumns=True).groupBy("account_id", "month").agg(
        F.sum("amount_billed").alias("revenue"), F.sum("cost").alias("support_cost"), F.count("invoice").alias("invoices")
    )
    # Only the discounts, one row an account, are held for the join; the account-months pass by unsorted.
    return _less_costs(sums.where("invoices > 0"), account_discounts(subscriptions, plans).hint("shuffle_hash"))


def stored_fact(profitability: DataFrame) -> DataFrame:
    """Round every measure half away from zero into its two-place stored type.

    Profit is rounded from its exact value, so it may differ by a cent from the
    difference of the stored columns.  The margin is rounded a second time, from
    its 4-place value: 0.04495 → 0.0450 → 0.05.  Values too large for their type
    raise under ANSI casting; :func:`fact_conformance` names them first.
    """
    return profitability.select(
        "account_id",
        "month",
        F.col("revenue").cast("decimal(12,2)").alias("revenue"),
        F.col("support_cost").cast("decimal(10,2)").alias("support_cost"),
        F.col("discount_amount").cast("decimal(10,2)").alias("discount_amount"),
        F.col("profit").cast("decimal(12,2)").alias("profit"),
        F.col("margin_pct").cast("decimal(5,2)").alias("margin_pct"),
    )


def conformance_rules() -> list[tuple[str, Column]]:
    """Each storage rule of the exact fact with the condition that breaks it."""
    rules = [("null_key", F.col("account_id").isNull())]
    for column, limit in STORED_LIMITS.items():
        rounded = F.abs(F.round(F.col(column).cast("decimal(38,4)"), 2))
        rules.append((f"overflow:{column}", rounded >= F.lit(limit)))
    return rules


def fact_conformance(profitability: DataFrame) -> DataFrame:
    """Rows of the exact fact that cannot be stored, one per broken rule.

    Rules: ``null_key`` for a NULL account, and ``overflow:<column>`` where the
    value rounded to 2 places reaches the limit of its stored type.
    """
    checks = [F.when(broken, F.lit(rule)) for rule, broken in conformance_rules()]
    return (
        profitability.select("account_id", "month", F.explode(F.array(*checks)).alias("rule"))
        .where(F.col("rule").isNotNull())
    )
