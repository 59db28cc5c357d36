"""Declared schemas and integrity rules of the billing inputs and the stored fact.

Everything the loaders, validators and the fact builder need to know about the
seven tables lives here, as data: column types, required columns, primary keys,
references and value domains.  Ids are 64-bit, money is exact decimal.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

DEC_12_2 = T.DecimalType(12, 2)
DEC_10_2 = T.DecimalType(10, 2)
DEC_8_2 = T.DecimalType(8, 2)
DEC_5_2 = T.DecimalType(5, 2)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


ACCOUNTS = _schema(
    ("account_id", T.LongType()),
    ("account_name", T.StringType()),
    ("industry", T.StringType()),
    ("company_size", T.IntegerType()),
    ("region", T.StringType()),
    ("contract_type", T.StringType()),
    ("signup_date", T.DateType()),
    ("status", T.StringType()),
)

PLANS = _schema(
    ("plan_id", T.LongType()),
    ("plan_name", T.StringType()),
    ("base_price", DEC_10_2),
    ("included_users", T.IntegerType()),
    ("overage_price", DEC_10_2),
)

SUBSCRIPTIONS = _schema(
    ("subscription_id", T.LongType()),
    ("account_id", T.LongType()),
    ("plan_id", T.LongType()),
    ("discount_pct", DEC_5_2),
    ("start_date", T.DateType()),
    ("end_date", T.DateType()),
    ("status", T.StringType()),
)

INVOICES = _schema(
    ("invoice_id", T.LongType()),
    ("account_id", T.LongType()),
    ("billing_month", T.DateType()),
    ("amount_billed", DEC_12_2),
)

USAGE_METRICS = _schema(
    ("account_id", T.LongType()),
    ("usage_month", T.DateType()),
    ("active_users", T.IntegerType()),
    ("api_calls", T.IntegerType()),
    ("feature_events", T.IntegerType()),
)

SUPPORT_COSTS = _schema(
    ("account_id", T.LongType()),
    ("support_month", T.DateType()),
    ("tickets", T.IntegerType()),
    ("support_hours", DEC_8_2),
    ("cost", DEC_10_2),
)

# The stored account-month profitability fact: every measure in a two-place type.
FACT = _schema(
    ("account_id", T.LongType()),
    ("month", T.DateType()),
    ("revenue", DEC_12_2),
    ("support_cost", DEC_10_2),
    ("discount_amount", DEC_10_2),
    ("profit", DEC_12_2),
    ("margin_pct", DEC_5_2),
)

FACT_TABLE = "account_profitability"

# Load order: parents before children.
INPUT_TABLES = (
    "accounts",
    "plans",
    "subscriptions",
    "invoices",
    "usage_metrics",
    "support_costs",
)

INPUT_SCHEMAS: dict[str, T.StructType] = {
    "accounts": ACCOUNTS,
    "plans": PLANS,
    "subscriptions": SUBSCRIPTIONS,
    "invoices": INVOICES,
    "usage_metrics": USAGE_METRICS,
    "support_costs": SUPPORT_COSTS,
}

SCHEMAS: dict[str, T.StructType] = {**INPUT_SCHEMAS, FACT_TABLE: FACT}

PRIMARY_KEYS: dict[str, tuple[str, ...]] = {
    "accounts": ("account_id",),
    "plans": ("plan_id",),
    "subscriptions": ("subscription_id",),
    "invoices": ("invoice_id",),
    "usage_metrics": ("account_id", "usage_month"),
    "support_costs": ("account_id", "support_month"),
    FACT_TABLE: ("account_id", "month"),
}

# Columns that may not be NULL: the declared NOT NULL columns plus every key column.
REQUIRED_COLUMNS: tuple[tuple[str, str], ...] = (
    ("accounts", "account_id"),
    ("accounts", "account_name"),
    ("plans", "plan_id"),
    ("plans", "plan_name"),
    ("plans", "base_price"),
    ("subscriptions", "subscription_id"),
    ("invoices", "invoice_id"),
    ("invoices", "billing_month"),
    ("invoices", "amount_billed"),
    ("usage_metrics", "account_id"),
    ("usage_metrics", "usage_month"),
    ("support_costs", "account_id"),
    ("support_costs", "support_month"),
)

# (child table, child column, parent table, parent column)
FOREIGN_KEYS: tuple[tuple[str, str, str, str], ...] = (
    ("subscriptions", "account_id", "accounts", "account_id"),
    ("subscriptions", "plan_id", "plans", "plan_id"),
    ("invoices", "account_id", "accounts", "account_id"),
    ("usage_metrics", "account_id", "accounts", "account_id"),
    ("support_costs", "account_id", "accounts", "account_id"),
)

# Allowed values: a set of exact strings or an inclusive numeric range.
DOMAINS: tuple[tuple[str, str, tuple], ...] = (
    ("accounts", "contract_type", ("in", ("monthly", "annual"))),
    ("accounts", "status", ("in", ("active", "churned"))),
    ("subscriptions", "discount_pct", ("between", (0, 100))),
    ("subscriptions", "status", ("in", ("active", "cancelled"))),
)

# Date column that places a row in a month, per input table.
MONTH_COLUMNS: dict[str, str] = {
    "invoices": "billing_month",
    "usage_metrics": "usage_month",
    "support_costs": "support_month",
}


def domain_violation(column: str, rule: tuple) -> Column:
    """True where a non-NULL value breaks its domain; NULL passes."""
    kind, allowed = rule
    c = F.col(column)
    if kind == "in":
        ok = c.isin(*allowed)
    elif kind == "between":
        low, high = allowed
        ok = c.between(F.lit(low), F.lit(high))
    else:
        raise ValueError(f"unknown domain rule {kind!r}")
    return c.isNotNull() & ~ok


def first_column(table: str) -> str:
    return SCHEMAS[table].fields[0].name
