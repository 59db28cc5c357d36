"""Independent SQL statements of the portfolio, forecast and billing gap queries, for DuckDB over the inputs.

They work on dense grids of accounts and months, where the Spark code works on the rows
that exist.
"""

from __future__ import annotations

from marginlens.operators.fact_sql import CLEAN_FACT_SQL, ratio_sql

REVENUE_MOVEMENTS_SQL = f"""
WITH f AS ({CLEAN_FACT_SQL}),
months AS (
  SELECT CAST(m AS DATE) AS month
  FROM range((SELECT date_trunc('month', min(month)) FROM f), (SELECT max(month) + INTERVAL 1 DAY FROM f), INTERVAL 1 MONTH) r(m)
),
sums AS (SELECT account_id, CAST(date_trunc('month', month) AS DATE) AS month, sum(revenue) AS revenue FROM f GROUP BY ALL),
grid AS (
  SELECT a.account_id, m.month, greatest(coalesce(s.revenue, 0), 0) AS now
  FROM (SELECT DISTINCT account_id FROM f) a CROSS JOIN months m LEFT JOIN sums s ON s.account_id = a.account_id AND s.month = m.month
),
steps AS (
  SELECT month, now, coalesce(lag(now) OVER w, 0) AS before,
         coalesce(max(now) OVER (PARTITION BY account_id ORDER BY month ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS ever
  FROM grid WINDOW w AS (PARTITION BY account_id ORDER BY month)
),
t AS (
  SELECT month, sum(before) AS opening_revenue,
         sum(CASE WHEN ever = 0 THEN now ELSE 0 END) AS new_revenue,
         sum(CASE WHEN ever > 0 AND before = 0 THEN now ELSE 0 END) AS returned_revenue,
         sum(CASE WHEN before > 0 AND now > before THEN now - before ELSE 0 END) AS expansion,
         sum(CASE WHEN before > 0 AND now > 0 AND now < before THEN now - before ELSE 0 END) AS contraction,
         sum(CASE WHEN before > 0 AND now = 0 THEN -before ELSE 0 END) AS lost_revenue,
         sum(now) AS closing_revenue
  FROM steps GROUP BY month
)
SELECT *, {ratio_sql('opening_revenue + expansion + contraction + lost_revenue', 'opening_revenue')} AS net_retention FROM t
"""

STATUS_TRANSITIONS_SQL = f"""
WITH f AS ({CLEAN_FACT_SQL}),
months AS (
  SELECT CAST(m AS DATE) AS month
  FROM range((SELECT date_trunc('month', min(month)) FROM f), (SELECT max(month) + INTERVAL 1 DAY FROM f), INTERVAL 1 MONTH) r(m)
),
sums AS (
  SELECT a.account_id, m.month, count(f.month) AS n, {ratio_sql('sum(f.profit)', 'sum(f.revenue)')} AS margin
  FROM (SELECT DISTINCT account_id FROM f) a CROSS JOIN months m
  LEFT JOIN f ON f.account_id = a.account_id AND f.month >= m.month - INTERVAL 3 MONTH AND f.month < m.month + INTERVAL 1 MONTH
  GROUP BY ALL
),
states AS (
  SELECT account_id, month,
         CASE WHEN n = 0 THEN 'Not Billed' WHEN margin < 0 THEN 'Urgent Risk' WHEN margin <= 0.05 THEN 'Watch Closely' WHEN margin > 0.05 THEN 'Healthy' END AS status
  FROM sums
)
SELECT b.month, a.status AS from_status, b.status AS to_status, count(*) AS accounts
FROM states a JOIN states b ON a.account_id = b.account_id AND a.month = b.month - INTERVAL 1 MONTH
WHERE a.status IS DISTINCT FROM 'Not Billed' OR b.status IS DISTINCT FROM 'Not Billed'
GROUP BY ALL
"""

CHURN_SURVIVAL_SQL = f"""
WITH f AS ({CLEAN_FACT_SQL}),
spans AS (
  SELECT account_id, date_trunc('month', min(month)) AS first, date_trunc('month', max(month)) AS last,
         max(month) < (SELECT max(month) - INTERVAL 3 MONTH FROM f) AS has_left
  FROM f GROUP BY account_id
),
known AS (
  SELECT CASE WHEN contract_type IN ('monthly', 'annual') THEN contract_type END AS contract_type, has_left,
         datediff('month', least(first, coalesce(date_trunc('month', signup_date), first)), first) AS enters,
         datediff('month', least(first, coalesce(date_trunc('month', signup_date), first)), last) AS ends
  FROM spans JOIN accounts USING (account_id)
),
counts AS (
  SELECT contract_type, t AS tenure, count(*) AS at_risk, count(*) FILTER (WHERE has_left AND ends = t) AS departures
  FROM known JOIN range(0, 2000) r(t) ON t BETWEEN enters AND ends GROUP BY ALL
)
SELECT contract_type, CAST(tenure AS INT) AS tenure, at_risk, departures,
       product(1 - departures / at_risk) OVER (PARTITION BY contract_type ORDER BY tenure) AS survival
FROM counts
"""

PROFIT_CONCENTRATION_SQL = f"""
WITH t AS (SELECT account_id, CAST(sum(profit) AS DECIMAL(22,2)) AS total_profit FROM ({CLEAN_FACT_SQL}) f GROUP BY account_id),
r AS (
  SELECT account_id, row_number() OVER w AS profit_rank, total_profit, CAST(sum(total_profit) OVER w AS DECIMAL(32,2)) AS running_profit
  FROM t WINDOW w AS (ORDER BY total_profit DESC, account_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)
SELECT *, {ratio_sql('profit_rank', '(SELECT count(*) FROM t)')} AS account_share,
       {ratio_sql('running_profit', '(SELECT sum(total_profit) FROM t)')} AS profit_share
FROM r
"""

MARGIN_ROLLUP_SQL = f"""
WITH f AS (SELECT account_id, sum(revenue) AS revenue, sum(profit) AS profit FROM ({CLEAN_FACT_SQL}) c GROUP BY account_id),
s AS (
  SELECT account_id, plan_id,
         row_number() OVER (PARTITION BY account_id ORDER BY start_date DESC NULLS LAST, subscription_id DESC) AS place
  FROM subscriptions
  WHERE account_id IS NOT NULL AND (plan_id IS NULL OR plan_id IN (SELECT plan_id FROM plans))
),
p AS (
  SELECT f.*, nullif(lower(regexp_replace(region, '^\\s+|\\s+$', '', 'g')), '') AS region,
         nullif(lower(regexp_replace(industry, '^\\s+|\\s+$', '', 'g')), '') AS industry, s.plan_id
  FROM f JOIN accounts a ON a.account_id = f.account_id LEFT JOIN s ON s.account_id = f.account_id AND s.place = 1
),
t AS (
  SELECT grouping(region) = 0 AS by_region, grouping(industry) = 0 AS by_industry, grouping(plan_id) = 0 AS by_plan,
         region, industry, plan_id, count(*) AS accounts,
         CAST(sum(revenue) AS DECIMAL(22,2)) AS total_revenue, CAST(sum(profit) AS DECIMAL(22,2)) AS total_profit
  FROM p GROUP BY CUBE (region, industry, plan_id)
)
SELECT *, {ratio_sql('total_profit', 'total_revenue')} AS profit_margin FROM t
"""

UNCOVERED_BILLING_SQL = """
WITH inv AS (
  SELECT account_id, CAST(date_trunc('month', billing_month) AS DATE) AS month, count(*) AS invoices, sum(amount_billed) AS billed
  FROM (SELECT DISTINCT * FROM invoices WHERE amount_billed IS NOT NULL AND account_id IN (SELECT account_id FROM accounts))
  GROUP BY ALL
),
subs AS (
  SELECT account_id, coalesce(date_trunc('month', start_date), DATE '0001-01-01') AS first, coalesce(date_trunc('month', end_date), DATE '9999-12-01') AS last
  FROM subscriptions
  WHERE (plan_id IS NULL OR plan_id IN (SELECT plan_id FROM plans)) AND (end_date IS NULL OR start_date IS NULL OR end_date >= start_date)
),
bare AS (
  SELECT i.*, (SELECT max(last) FROM subs s WHERE s.account_id = i.account_id AND s.last < i.month) AS ended,
         (SELECT min(first) FROM subs s WHERE s.account_id = i.account_id AND s.first > i.month) AS begins
  FROM inv i
  WHERE NOT EXISTS (SELECT 1 FROM subs s WHERE s.account_id = i.account_id AND i.month BETWEEN s.first AND s.last)
)
SELECT account_id, CAST(ended + INTERVAL 1 MONTH AS DATE) AS first_month, CAST(begins - INTERVAL 1 MONTH AS DATE) AS last_month,
       CAST(sum(invoices) AS BIGINT) AS invoices, CAST(sum(billed) AS DECIMAL(22,2)) AS billed
FROM bare GROUP BY ALL
"""

FORECAST_TRAINING_DATA_SQL = f"""
WITH f AS ({CLEAN_FACT_SQL}),
u AS (
  SELECT * FROM usage_metrics WHERE account_id IN (SELECT account_id FROM accounts)
  QUALIFY row_number() OVER (PARTITION BY account_id, usage_month ORDER BY active_users DESC NULLS LAST, api_calls DESC NULLS LAST, feature_events DESC NULLS LAST) = 1
),
c AS (SELECT CAST(m AS DATE) AS cutoff FROM range(DATE '2022-04-01', DATE '2025-01-02', INTERVAL 1 MONTH) r(m)),
past AS (
  SELECT account_id, cutoff, sum(revenue) AS revenue, sum(profit) AS profit, sum(support_cost) AS support_cost
  FROM f JOIN c ON month >= cutoff - INTERVAL 3 MONTH AND month < cutoff GROUP BY ALL
),
used AS (
  SELECT account_id, cutoff, avg(active_users) AS active_users, avg(api_calls) AS api_calls
  FROM u JOIN c ON usage_month >= cutoff - INTERVAL 3 MONTH AND usage_month < cutoff GROUP BY ALL
),
coming AS (
  SELECT account_id, cutoff, sum(revenue) AS revenue, sum(profit) AS profit
  FROM f JOIN c ON month >= cutoff AND month < cutoff + INTERVAL 3 MONTH GROUP BY ALL
),
history AS (SELECT account_id, cutoff, sum(revenue) AS revenue, sum(profit) AS profit FROM f JOIN c ON month < cutoff GROUP BY ALL),
m AS (
  SELECT p.*, used.active_users, used.api_calls, {ratio_sql('p.profit', 'p.revenue')} AS margin, n.account_id IS NOT NULL AS known,
         {ratio_sql('n.profit', 'n.revenue')} AS after, {ratio_sql('h.profit', 'h.revenue')} AS before
  FROM past p JOIN history h USING (account_id, cutoff) LEFT JOIN coming n USING (account_id, cutoff) LEFT JOIN used USING (account_id, cutoff)
)
SELECT account_id, cutoff, CAST(revenue AS DECIMAL(22,2)) AS revenue, CAST(profit AS DECIMAL(22,2)) AS profit,
       CAST(support_cost AS DECIMAL(20,2)) AS support_cost, margin, active_users, api_calls,
       CASE WHEN known THEN CASE WHEN after < 0 OR after < before - 0.05 THEN 1 ELSE 0 END END AS deteriorating_label
FROM m
"""
