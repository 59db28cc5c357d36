"""Independent SQL statements of the fact queries, for DuckDB over the six input tables.

They restate what :mod:`marginlens.operators.fact` computes and serve as its
test oracle.  DuckDB divides decimals as doubles, so every ratio is computed on
exact integers: both operands are scaled to HUGEINT units and the quotient is
rounded half away from zero as ``(2·10⁴|n| + |d|) // (2|d|)``.
"""

from __future__ import annotations


def ratio_sql(numerator: str, denominator: str) -> str:
    """SQL for ``round(numerator / denominator, 4)`` with exact rounding, NULL on 0."""
    n = f"CAST(({numerator}) * 10000 AS HUGEINT)"
    d = f"CAST(({denominator}) * 10000 AS HUGEINT)"
    units = (
        f"sign({n}) * sign({d}) * ((20000 * abs({n}) + abs({d})) // nullif(2 * abs({d}), 0))"
    )
    return f"CAST(CAST({units} AS DECIMAL(38,0)) * 0.0001 AS DECIMAL(18,4))"


MONTHLY_REVENUE_SQL = """
SELECT account_id, billing_month AS month, CAST(sum(amount_billed) AS DECIMAL(22,2)) AS revenue
FROM invoices
GROUP BY account_id, billing_month
"""

MONTHLY_SUPPORT_SQL = """
SELECT account_id, support_month AS month, CAST(sum(cost) AS DECIMAL(20,2)) AS support_cost
FROM support_costs
GROUP BY account_id, support_month
"""

# Per-account discount of the priced subscriptions: Σ base_price × discount_pct / 100.
ACCOUNT_DISCOUNTS_SQL = """
SELECT s.account_id,
       count(*) AS subscriptions,
       CAST(CAST(sum(p.base_price * s.discount_pct) AS DECIMAL(38,4)) * 0.01 AS DECIMAL(22,4))
           AS discount_per_month
FROM subscriptions s JOIN plans p ON s.plan_id = p.plan_id
WHERE s.account_id IS NOT NULL
GROUP BY s.account_id
"""

MONTHLY_DISCOUNTS_SQL = f"""
WITH months AS (SELECT DISTINCT account_id, billing_month AS month FROM invoices),
     d AS ({ACCOUNT_DISCOUNTS_SQL})
SELECT m.account_id, m.month, d.discount_per_month AS discount_amount
FROM months m JOIN d ON m.account_id = d.account_id
"""

MULTI_SUBSCRIPTION_ACCOUNTS_SQL = f"""
SELECT account_id, subscriptions, discount_per_month
FROM ({ACCOUNT_DISCOUNTS_SQL}) d
WHERE subscriptions >= 2
"""

_EXACT_FACT = f"""
SELECT r.account_id, r.month, r.revenue,
       CAST(coalesce(s.support_cost, 0) AS DECIMAL(20,2)) AS support_cost,
       CAST(coalesce(d.discount_per_month, 0) AS DECIMAL(22,4)) AS discount_amount,
       CAST(r.revenue - coalesce(s.support_cost, 0) - coalesce(d.discount_per_month, 0)
            AS DECIMAL(24,4)) AS profit
FROM ({MONTHLY_REVENUE_SQL}) r
LEFT JOIN ({MONTHLY_SUPPORT_SQL}) s ON r.account_id = s.account_id AND r.month = s.month
LEFT JOIN ({ACCOUNT_DISCOUNTS_SQL}) d ON r.account_id = d.account_id
"""

ACCOUNT_PROFITABILITY_SQL = f"""
SELECT account_id, month, revenue, support_cost, discount_amount, profit,
       {ratio_sql('profit', 'revenue')} AS margin_pct
FROM ({_EXACT_FACT}) e
"""

# The stored fact: each column rounded half away from zero into its two-place type.
STORED_FACT_SQL = f"""
SELECT account_id, month,
       CAST(revenue AS DECIMAL(12,2)) AS revenue,
       CAST(support_cost AS DECIMAL(10,2)) AS support_cost,
       CAST(discount_amount AS DECIMAL(10,2)) AS discount_amount,
       CAST(profit AS DECIMAL(12,2)) AS profit,
       CAST(margin_pct AS DECIMAL(5,2)) AS margin_pct
FROM ({ACCOUNT_PROFITABILITY_SQL}) p
"""

# The same fact over valid rows only: with a parent and an amount, each key once, discounts in range.
CLEAN_FACT_SQL = f"""
WITH invoices AS (
  SELECT DISTINCT * FROM invoices
  WHERE amount_billed IS NOT NULL AND account_id IN (SELECT account_id FROM accounts)
),
support_costs AS (
  SELECT DISTINCT * FROM support_costs WHERE account_id IN (SELECT account_id FROM accounts)
),
subscriptions AS (
  SELECT DISTINCT * REPLACE (CASE WHEN discount_pct BETWEEN 0 AND 100 THEN discount_pct END AS discount_pct)
  FROM subscriptions
  WHERE (account_id IS NULL OR account_id IN (SELECT account_id FROM accounts))
    AND (plan_id IS NULL OR plan_id IN (SELECT plan_id FROM plans))
)
SELECT * FROM ({STORED_FACT_SQL}) f
"""

FACT_CONFORMANCE_SQL = f"""
WITH p AS ({ACCOUNT_PROFITABILITY_SQL}),
rules AS (
  SELECT account_id, month, 'null_key' AS rule FROM p WHERE account_id IS NULL
  UNION ALL SELECT account_id, month, 'overflow:revenue' FROM p WHERE abs(round(revenue, 2)) >= 1e10
  UNION ALL SELECT account_id, month, 'overflow:support_cost' FROM p WHERE abs(round(support_cost, 2)) >= 1e8
  UNION ALL SELECT account_id, month, 'overflow:discount_amount' FROM p WHERE abs(round(discount_amount, 2)) >= 1e8
  UNION ALL SELECT account_id, month, 'overflow:profit' FROM p WHERE abs(round(profit, 2)) >= 1e10
  UNION ALL SELECT account_id, month, 'overflow:margin_pct' FROM p WHERE abs(round(margin_pct, 2)) >= 1000
)
SELECT * FROM rules
"""

RECONCILE_FACT_REVENUE_SQL = f"""
WITH inv AS (
  SELECT billing_month AS month, CAST(sum(amount_billed) AS DECIMAL(22,2)) AS invoice_total
  FROM invoices WHERE account_id IS NOT NULL GROUP BY billing_month
), f AS (
  SELECT month, CAST(sum(revenue) AS DECIMAL(22,2)) AS fact_total
  FROM ({STORED_FACT_SQL}) s GROUP BY month
)
SELECT inv.month, inv.invoice_total, f.fact_total,
       CAST(f.fact_total - inv.invoice_total AS DECIMAL(23,2)) AS difference
FROM inv LEFT JOIN f ON inv.month = f.month
"""

UNBILLED_SUPPORT_MONTHS_SQL = """
SELECT s.account_id, s.support_month,
       CAST(sum(s.tickets) AS BIGINT) AS tickets,
       CAST(sum(s.cost) AS DECIMAL(20,2)) AS support_cost
FROM support_costs s
WHERE NOT EXISTS (
  SELECT 1 FROM invoices i
  WHERE i.account_id = s.account_id AND i.billing_month = s.support_month
)
GROUP BY s.account_id, s.support_month
"""
