"""Independent SQL statements of the billing queries, for DuckDB over the inputs.

The test oracle of :mod:`marginlens.operators.billing` over the 36 months
2022-01 to 2024-12 with a floor of 100.
"""

from __future__ import annotations

_MONTHS = """
SELECT CAST(m AS DATE) AS month, row_number() OVER (ORDER BY m) - 1 AS idx
FROM range(DATE '2022-01-01', DATE '2024-12-01' + INTERVAL 1 MONTH, INTERVAL 1 MONTH) r(m)
"""

EXPAND_MONTHS_SQL = f"""
SELECT s.subscription_id, s.account_id, m.month
FROM subscriptions s CROSS JOIN ({_MONTHS}) m
"""

BILL_SUBSCRIPTIONS_SQL = f"""
SELECT s.subscription_id * 36 + m.idx AS invoice_id, s.subscription_id, s.account_id,
       m.month AS billing_month,
       CASE WHEN s.discount_pct IS NOT NULL THEN
         CAST(greatest(p.base_price * (1 - s.discount_pct * 0.01), 100) AS DECIMAL(12,2)) END
         AS amount_billed
FROM subscriptions s JOIN plans p ON s.plan_id = p.plan_id CROSS JOIN ({_MONTHS}) m
"""

BILLING_LEAKAGE_SQL = f"""
WITH bills AS ({BILL_SUBSCRIPTIONS_SQL}),
expected AS (
  SELECT b.account_id, b.billing_month AS month, sum(b.amount_billed) AS expected, count(*) AS e
  FROM bills b JOIN subscriptions s ON b.subscription_id = s.subscription_id
  WHERE b.account_id IS NOT NULL
    AND (s.start_date IS NULL OR s.start_date <= last_day(b.billing_month))
    AND (s.end_date IS NULL OR s.end_date >= b.billing_month)
  GROUP BY ALL
),
billed AS (
  SELECT account_id, CAST(date_trunc('month', billing_month) AS DATE) AS month,
         sum(amount_billed) AS billed, count(*) AS b
  FROM invoices
  WHERE account_id IS NOT NULL
    AND billing_month >= DATE '2022-01-01' AND billing_month < DATE '2025-01-01'
  GROUP BY ALL
),
joined AS (
  SELECT coalesce(e.account_id, b.account_id) AS account_id, coalesce(e.month, b.month) AS month,
         CAST(CASE WHEN e.e IS NULL THEN 0 ELSE e.expected END AS DECIMAL(22,2)) AS expected,
         CAST(CASE WHEN b.b IS NULL THEN 0 ELSE b.billed END AS DECIMAL(22,2)) AS billed
  FROM expected e FULL JOIN billed b ON e.account_id = b.account_id AND e.month = b.month
)
SELECT account_id, month, expected, billed, CAST(billed - expected AS DECIMAL(23,2)) AS gap FROM joined
"""

BILL_OVERAGE_SQL = """
WITH used AS (
  SELECT account_id, CAST(date_trunc('month', usage_month) AS DATE) AS month, max(active_users) AS active_users
  FROM usage_metrics GROUP BY ALL
),
seats AS (
  SELECT u.account_id, u.month, u.active_users,
         CASE WHEN count(*) = count(p.included_users) THEN CAST(sum(p.included_users) AS BIGINT) END AS included_users,
         min(p.overage_price) AS price
  FROM used u, subscriptions s, plans p
  WHERE s.account_id = u.account_id AND p.plan_id = s.plan_id
    AND coalesce(s.start_date, DATE '0001-01-01') <= last_day(u.month)
    AND coalesce(s.end_date, DATE '9999-12-31') >= u.month
  GROUP BY ALL
)
SELECT account_id, month, active_users, included_users, active_users - included_users AS extra_users,
       CAST((active_users - included_users) * price AS DECIMAL(22,2)) AS overage_amount
FROM seats WHERE active_users > included_users
"""

BILLING_DRIFT_SQL = f"""
WITH l AS ({BILLING_LEAKAGE_SQL}),
d AS (
  SELECT *, year(month) * 12 + month(month)
            - row_number() OVER (PARTITION BY account_id ORDER BY month) AS run
  FROM l
  WHERE billed IS NOT NULL AND abs(gap) > expected * 0.10
)
SELECT account_id, min(month) AS first_month, max(month) AS last_month, count(*) AS months,
       CAST(sum(gap) AS DECIMAL(23,2)) AS total_gap
FROM d GROUP BY account_id, run HAVING count(*) >= 3
"""
