"""Independent SQL statements of the reports, for DuckDB over the six input tables.

The test oracle of :mod:`marginlens.operators.reports`.  Each statement derives
the stored fact with :data:`STORED_FACT_SQL` and then applies the report, with
exact ratios from :func:`ratio_sql`.  NULL sorts as the largest value.
The historical report pins its reference date to 2024-12-01.
"""

from __future__ import annotations

from marginlens.operators.fact_sql import CLEAN_FACT_SQL, STORED_FACT_SQL, ratio_sql

_F = f"({STORED_FACT_SQL})"

_TOTALS = f"""
SELECT account_id,
       CAST(sum(revenue) AS DECIMAL(22,2)) AS total_revenue,
       CAST(sum(profit) AS DECIMAL(22,2)) AS total_profit
FROM {_F} f GROUP BY account_id
"""

ACCOUNT_TOTALS_SQL = f"""
SELECT account_id, total_revenue, total_profit,
       {ratio_sql('total_profit', 'total_revenue')} AS profit_margin
FROM ({_TOTALS}) t
"""

TOP_ACCOUNTS_SQL = f"""
SELECT * FROM ({ACCOUNT_TOTALS_SQL}) t
ORDER BY total_profit DESC NULLS FIRST, account_id LIMIT 10
"""

BOTTOM_ACCOUNTS_SQL = f"""
SELECT * FROM ({ACCOUNT_TOTALS_SQL}) t
ORDER BY total_profit ASC NULLS LAST, account_id LIMIT 10
"""

MARGIN_LEAKAGE_SQL = f"""
WITH t AS ({ACCOUNT_TOTALS_SQL}),
     g AS (SELECT sum(total_revenue) AS s, count(total_revenue) AS n FROM t)
SELECT t.* FROM t, g
WHERE t.total_revenue * g.n > g.s
  AND t.profit_margin < 0.10
ORDER BY t.profit_margin ASC NULLS LAST, t.account_id
"""

SUPPORT_PRESSURE_SQL = f"""
WITH t AS (
  SELECT account_id,
         CAST(sum(support_cost) AS DECIMAL(20,2)) AS total_support_cost,
         CAST(sum(revenue) AS DECIMAL(22,2)) AS total_revenue
  FROM {_F} f GROUP BY account_id
)
SELECT account_id, total_support_cost, total_revenue,
       {ratio_sql('total_support_cost', 'total_revenue')} AS support_cost_ratio
FROM t
ORDER BY support_cost_ratio DESC NULLS FIRST, account_id LIMIT 10
"""

LOW_MARGIN_MONTHS_SQL = f"""
SELECT account_id, month, revenue, profit, margin_pct
FROM {_F} f WHERE margin_pct < 0.05
ORDER BY month DESC, margin_pct ASC, account_id
"""

ACCOUNT_STRATEGY_SQL = f"""
SELECT account_id, total_revenue, total_profit, profit_margin AS margin,
       CASE WHEN total_profit > 0 AND total_revenue > 50000 THEN 'Grow'
            WHEN total_profit > 0 AND total_revenue <= 50000 THEN 'Maintain'
            WHEN total_profit <= 0 THEN 'Fix or Exit' END AS account_strategy
FROM ({ACCOUNT_TOTALS_SQL}) t
ORDER BY total_profit DESC NULLS FIRST, account_id
"""

# All-time, recent and historical sums per account; recent means on or after the cutoff.
_PERIODS = f"""
WITH f AS {_F},
     c AS (SELECT CAST(max(month) - INTERVAL 3 MONTH AS DATE) AS cutoff FROM f)
SELECT f.account_id,
       CAST(sum(revenue) AS DECIMAL(22,2)) AS total_revenue,
       CAST(sum(profit) AS DECIMAL(22,2)) AS total_profit,
       CAST(sum(revenue) FILTER (WHERE month >= cutoff) AS DECIMAL(22,2)) AS recent_revenue,
       CAST(sum(profit) FILTER (WHERE month >= cutoff) AS DECIMAL(22,2)) AS recent_profit,
       CAST(sum(revenue) FILTER (WHERE month < cutoff) AS DECIMAL(22,2)) AS historical_revenue,
       CAST(sum(profit) FILTER (WHERE month < cutoff) AS DECIMAL(22,2)) AS historical_profit,
       count(*) FILTER (WHERE month >= cutoff) > 0 AS has_recent,
       max(month) AS last_month
FROM f, c GROUP BY f.account_id
"""

_MARGINS = f"""
SELECT *,
       {ratio_sql('total_profit', 'total_revenue')} AS profit_margin,
       {ratio_sql('recent_profit', 'recent_revenue')} AS recent_margin,
       {ratio_sql('historical_profit', 'historical_revenue')} AS historical_margin
FROM ({_PERIODS}) p
"""

_TREND_CASE = """
CASE WHEN historical_margin IS NULL THEN 'No History'
     WHEN recent_margin > historical_margin THEN 'Improving'
     WHEN recent_margin < historical_margin THEN 'Deteriorating'
     ELSE 'Stable' END
"""

_STATUS_CASE = """
CASE WHEN recent_margin < 0 THEN 'Urgent Risk'
     WHEN recent_margin BETWEEN 0 AND 0.05 THEN 'Watch Closely'
     WHEN recent_margin > 0.05 THEN 'Healthy' END
"""

_LABEL_CASE = """
CAST(CASE WHEN recent_margin < 0 THEN 1
          WHEN historical_margin IS NOT NULL AND recent_margin < historical_margin - 0.05 THEN 1
          ELSE 0 END AS INTEGER)
"""

RECENT_PERFORMANCE_SQL = f"""
SELECT account_id, recent_revenue, recent_profit, recent_margin
FROM ({_MARGINS}) m WHERE has_recent
"""

HISTORICAL_PERFORMANCE_SQL = f"""
WITH t AS (
  SELECT account_id,
         CAST(sum(revenue) AS DECIMAL(22,2)) AS historical_revenue,
         CAST(sum(profit) AS DECIMAL(22,2)) AS historical_profit
  FROM {_F} f WHERE month < DATE '2024-09-01' GROUP BY account_id
)
SELECT account_id, historical_revenue, historical_profit,
       {ratio_sql('historical_profit', 'historical_revenue')} AS historical_margin
FROM t
"""

MARGIN_TREND_SQL = f"""
SELECT account_id, recent_revenue, recent_profit, recent_margin, historical_margin,
       {_TREND_CASE} AS trend_status
FROM ({_MARGINS}) m WHERE has_recent
ORDER BY recent_margin ASC NULLS LAST, account_id
"""

RECENT_STATUS_SQL = f"""
SELECT account_id, recent_revenue, recent_profit, recent_margin, {_STATUS_CASE} AS recent_status
FROM ({_MARGINS}) m WHERE has_recent
ORDER BY recent_margin ASC NULLS LAST, account_id
"""

DETERIORATION_LABELS_SQL = f"""
SELECT account_id, {_LABEL_CASE} AS deteriorating_label
FROM ({_MARGINS}) m WHERE has_recent
"""

LAPSED_ACCOUNTS_SQL = f"""
SELECT account_id, last_month, total_revenue AS historical_revenue,
       total_profit AS historical_profit, profit_margin AS historical_margin
FROM ({_MARGINS}) m WHERE NOT has_recent
"""

ACCOUNT_SCORECARD_SQL = f"""
SELECT a.account_id, a.account_name, m.total_revenue, m.total_profit, m.profit_margin,
       CASE WHEN m.total_profit > 0 AND m.total_revenue > 50000 THEN 'Grow'
            WHEN m.total_profit > 0 AND m.total_revenue <= 50000 THEN 'Maintain'
            WHEN m.total_profit <= 0 THEN 'Fix or Exit' END AS account_strategy,
       CASE WHEN m.has_recent THEN {_TREND_CASE} END AS trend_status,
       CASE WHEN m.has_recent THEN {_STATUS_CASE} END AS recent_status,
       CASE WHEN m.has_recent THEN {_LABEL_CASE} END AS deteriorating_label
FROM accounts a LEFT JOIN ({_MARGINS}) m ON a.account_id = m.account_id
"""

SEGMENT_PROFITABILITY_SQL = f"""
WITH t AS (
  SELECT a.region, a.industry, count(DISTINCT f.account_id) AS accounts,
         CAST(sum(f.revenue) AS DECIMAL(22,2)) AS total_revenue,
         CAST(sum(f.profit) AS DECIMAL(22,2)) AS total_profit
  FROM {_F} f JOIN accounts a ON f.account_id = a.account_id
  GROUP BY a.region, a.industry
)
SELECT region, industry, accounts, total_revenue, total_profit,
       {ratio_sql('total_profit', 'total_revenue')} AS profit_margin
FROM t
"""

MONTHLY_PORTFOLIO_SUMMARY_SQL = f"""
WITH t AS (
  SELECT month, count(*) AS accounts,
         CAST(sum(revenue) AS DECIMAL(22,2)) AS total_revenue,
         CAST(sum(support_cost) AS DECIMAL(20,2)) AS total_support_cost,
         CAST(sum(discount_amount) AS DECIMAL(20,2)) AS total_discount,
         CAST(sum(profit) AS DECIMAL(22,2)) AS total_profit,
         count(*) FILTER (WHERE margin_pct < 0.05) AS low_margin_accounts
  FROM {_F} f GROUP BY month
)
SELECT month, accounts, total_revenue, total_support_cost, total_discount, total_profit,
       {ratio_sql('total_profit', 'total_revenue')} AS margin, low_margin_accounts
FROM t
"""

def _per_unit_cents(amount: str, count: str) -> str:
    """amount / count rounded half away from zero to cents, on exact integers."""
    cents = f"CAST(({amount}) * 100 AS HUGEINT)"
    units = f"sign({cents}) * ((2 * abs({cents}) + ({count})) // nullif(2 * ({count}), 0))"
    return f"CAST(CAST({units} AS DECIMAL(38,0)) * 0.01 AS DECIMAL(22,2))"


ACCOUNT_LIFETIME_SQL = f"""
SELECT account_id, min(month) AS first_month, max(month) AS last_month,
       count(DISTINCT date_trunc('month', month)) AS active_months,
       CAST(sum(revenue) AS DECIMAL(22,2)) AS total_revenue,
       CAST(sum(profit) AS DECIMAL(22,2)) AS total_profit,
       {_per_unit_cents('sum(revenue)', "count(DISTINCT date_trunc('month', month))")} AS avg_monthly_revenue
FROM {_F} f GROUP BY account_id
"""

COHORT_PROFITABILITY_SQL = f"""
WITH y AS (
  SELECT account_id, year(month) AS billing_year, sum(revenue) AS revenue, sum(profit) AS profit
  FROM {_F} f GROUP BY ALL
), t AS (
  SELECT year(a.signup_date) AS signup_year, y.billing_year, count(*) AS accounts,
         CAST(sum(y.revenue) AS DECIMAL(22,2)) AS total_revenue,
         CAST(sum(y.profit) AS DECIMAL(22,2)) AS total_profit
  FROM y JOIN accounts a ON y.account_id = a.account_id
  GROUP BY ALL
)
SELECT signup_year, billing_year, accounts, total_revenue, total_profit,
       {ratio_sql('total_profit', 'total_revenue')} AS profit_margin
FROM t
"""

USAGE_MARGIN_BANDS_SQL = f"""
WITH u AS (
  SELECT account_id, usage_month, max(active_users) AS active_users
  FROM usage_metrics GROUP BY ALL
), t AS (
  SELECT CASE WHEN u.active_users IS NULL THEN 'unknown'
              WHEN u.active_users = 0 THEN '0'
              WHEN u.active_users BETWEEN 1 AND 9 THEN '1-9'
              WHEN u.active_users BETWEEN 10 AND 49 THEN '10-49'
              WHEN u.active_users BETWEEN 50 AND 199 THEN '50-199'
              WHEN u.active_users >= 200 THEN '200+' END AS usage_band,
         count(*) AS account_months,
         CAST(sum(f.revenue) AS DECIMAL(22,2)) AS total_revenue,
         CAST(sum(f.profit) AS DECIMAL(22,2)) AS total_profit
  FROM {_F} f LEFT JOIN u ON f.account_id = u.account_id AND f.month = u.usage_month
  GROUP BY ALL
)
SELECT usage_band, account_months, total_revenue, total_profit,
       {ratio_sql('total_profit', 'total_revenue')} AS profit_margin
FROM t
"""

PLAN_PROFITABILITY_SQL = f"""
WITH members AS (
  SELECT DISTINCT s.plan_id, s.account_id
  FROM subscriptions s JOIN plans p ON s.plan_id = p.plan_id
  WHERE s.account_id IS NOT NULL
), per_account AS (
  SELECT account_id, sum(revenue) AS revenue, sum(profit) AS profit FROM {_F} f GROUP BY account_id
), t AS (
  SELECT m.plan_id, count(*) AS accounts,
         CAST(sum(a.revenue) AS DECIMAL(22,2)) AS total_revenue,
         CAST(sum(a.profit) AS DECIMAL(22,2)) AS total_profit
  FROM members m JOIN per_account a ON m.account_id = a.account_id
  GROUP BY m.plan_id
)
SELECT plan_id, accounts, total_revenue, total_profit,
       {ratio_sql('total_profit', 'total_revenue')} AS profit_margin
FROM t
"""

DETERIORATION_CAUSES_SQL = f"""
WITH f AS ({CLEAN_FACT_SQL}),
s AS (
  SELECT account_id, month >= (SELECT max(month) - INTERVAL 3 MONTH FROM f) AS recent, sum(revenue) AS revenue,
         sum(profit) AS profit, sum(support_cost) AS support, sum(discount_amount) AS discount
  FROM f GROUP BY ALL
),
m AS (
  SELECT account_id, recent,
         round(CAST(profit AS DECIMAL(38,10)) / nullif(revenue, 0), 4) AS margin,
         round(CAST(support AS DECIMAL(38,10)) / nullif(revenue, 0), 4) AS support,
         round(CAST(discount AS DECIMAL(38,10)) / nullif(revenue, 0), 4) AS discount
  FROM s
)
SELECT n.account_id, CAST(h.margin AS DECIMAL(18,4)) AS historical_margin, CAST(n.margin AS DECIMAL(18,4)) AS recent_margin,
       CAST(h.support - n.support AS DECIMAL(18,4)) AS support_effect,
       CAST(h.discount - n.discount AS DECIMAL(18,4)) AS discount_effect,
       CASE WHEN support_effect < discount_effect THEN 'support'
            WHEN discount_effect < support_effect THEN 'discount' ELSE 'both' END AS main_cause
FROM m n JOIN m h ON n.account_id = h.account_id AND n.recent AND NOT h.recent
WHERE n.margin < h.margin
"""
