"""Independent SQL statements of the integrity checks, for DuckDB over the six inputs.

The test oracle of :mod:`marginlens.operators.quality`.
"""

from __future__ import annotations

CHECK_NOT_NULL_SQL = """
SELECT 'accounts' AS table_name, 'account_id' AS column_name, count(*) FILTER (WHERE account_id IS NULL) AS violations FROM accounts
UNION ALL SELECT 'accounts', 'account_name', count(*) FILTER (WHERE account_name IS NULL) FROM accounts
UNION ALL SELECT 'plans', 'plan_id', count(*) FILTER (WHERE plan_id IS NULL) FROM plans
UNION ALL SELECT 'plans', 'plan_name', count(*) FILTER (WHERE plan_name IS NULL) FROM plans
UNION ALL SELECT 'plans', 'base_price', count(*) FILTER (WHERE base_price IS NULL) FROM plans
UNION ALL SELECT 'subscriptions', 'subscription_id', count(*) FILTER (WHERE subscription_id IS NULL) FROM subscriptions
UNION ALL SELECT 'invoices', 'invoice_id', count(*) FILTER (WHERE invoice_id IS NULL) FROM invoices
UNION ALL SELECT 'invoices', 'billing_month', count(*) FILTER (WHERE billing_month IS NULL) FROM invoices
UNION ALL SELECT 'invoices', 'amount_billed', count(*) FILTER (WHERE amount_billed IS NULL) FROM invoices
UNION ALL SELECT 'usage_metrics', 'account_id', count(*) FILTER (WHERE account_id IS NULL) FROM usage_metrics
UNION ALL SELECT 'usage_metrics', 'usage_month', count(*) FILTER (WHERE usage_month IS NULL) FROM usage_metrics
UNION ALL SELECT 'support_costs', 'account_id', count(*) FILTER (WHERE account_id IS NULL) FROM support_costs
UNION ALL SELECT 'support_costs', 'support_month', count(*) FILTER (WHERE support_month IS NULL) FROM support_costs
"""


def _key_check(table: str, key: str) -> str:
    complete = " AND ".join(f"{k} IS NOT NULL" for k in key.split(","))
    return f"""
SELECT '{table}' AS table_name, '{key}' AS key_columns,
       count(*) AS duplicate_keys, CAST(coalesce(sum(n - 1), 0) AS BIGINT) AS excess_rows
FROM (SELECT {key}, count(*) AS n FROM {table} WHERE {complete} GROUP BY {key} HAVING count(*) > 1) d
"""


CHECK_PRIMARY_KEYS_SQL = " UNION ALL ".join(
    _key_check(t, k)
    for t, k in (
        ("accounts", "account_id"),
        ("plans", "plan_id"),
        ("subscriptions", "subscription_id"),
        ("invoices", "invoice_id"),
        ("usage_metrics", "account_id,usage_month"),
        ("support_costs", "account_id,support_month"),
    )
)


def _ref_check(child: str, column: str, parent: str, parent_column: str) -> str:
    return f"""
SELECT '{child}' AS table_name, '{column}' AS column_name, '{parent}' AS parent_table,
       count(*) AS violations
FROM {child} c
WHERE c.{column} IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM {parent} p WHERE p.{parent_column} = c.{column})
"""


_REFERENCES = (
    ("subscriptions", "account_id", "accounts", "account_id"),
    ("subscriptions", "plan_id", "plans", "plan_id"),
    ("invoices", "account_id", "accounts", "account_id"),
    ("usage_metrics", "account_id", "accounts", "account_id"),
    ("support_costs", "account_id", "accounts", "account_id"),
)

CHECK_FOREIGN_KEYS_SQL = " UNION ALL ".join(_ref_check(*r) for r in _REFERENCES)

CHECK_DOMAINS_SQL = """
SELECT 'accounts' AS table_name, 'contract_type' AS column_name,
       count(*) FILTER (WHERE contract_type IS NOT NULL AND contract_type NOT IN ('monthly', 'annual')) AS violations
FROM accounts
UNION ALL SELECT 'accounts', 'status',
       count(*) FILTER (WHERE status IS NOT NULL AND status NOT IN ('active', 'churned')) FROM accounts
UNION ALL SELECT 'subscriptions', 'discount_pct',
       count(*) FILTER (WHERE discount_pct IS NOT NULL AND NOT (discount_pct BETWEEN 0 AND 100)) FROM subscriptions
UNION ALL SELECT 'subscriptions', 'status',
       count(*) FILTER (WHERE status IS NOT NULL AND status NOT IN ('active', 'cancelled')) FROM subscriptions
"""

VALIDATION_SUMMARY_SQL = f"""
WITH v AS (
  SELECT table_name, 'not_null:' || column_name AS rule, violations FROM ({CHECK_NOT_NULL_SQL}) a
  UNION ALL SELECT table_name, 'primary_key', excess_rows FROM ({CHECK_PRIMARY_KEYS_SQL}) b
  UNION ALL SELECT table_name, 'foreign_key:' || column_name, violations FROM ({CHECK_FOREIGN_KEYS_SQL}) c
  UNION ALL SELECT table_name, 'domain:' || column_name, violations FROM ({CHECK_DOMAINS_SQL}) d
)
SELECT table_name, rule, CAST(violations AS BIGINT) AS violations, violations = 0 AS passed FROM v
"""
