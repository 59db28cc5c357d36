"""Load, refresh, append and merge pipelines over a :class:`TableStore`.

All of them validate before they write and commit at the end, so a failed or
stopped run leaves the previously stored tables exactly as they were:

- :func:`store_profitability_fact` rebuilds and stores the two-place fact.
- :func:`full_refresh` reloads the six inputs from header CSV files, checks
  every declared rule, and only then replaces all tables and the fact at once.
- :func:`clean_refresh` reloads the inputs, sets invalid rows aside in a
  quarantine table and stores the rest and its fact at once.
- :func:`append_invoices` appends a batch only if keys, references and
  required columns still hold over old and new rows together.
- :func:`merge_invoice_batch` recomputes just the account-months a late batch
  touches and replaces them in the stored fact.
- :func:`export_fact_csv` writes the stored fact as header CSV files.
- :func:`run_profitability_reports` refreshes every report from one read of
  the stored fact and commits them together.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marginlens.functions.pruning import range_filter
from marginlens.operators import fact as fact_ops
from marginlens.operators import cleaning, quality, reports
from marginlens.schemas import (
    DOMAINS,
    FACT_TABLE,
    FOREIGN_KEYS,
    INPUT_SCHEMAS,
    INPUT_TABLES,
    PRIMARY_KEYS,
    REQUIRED_COLUMNS,
    domain_violation,
)
from marginlens.session import materialize
from marginlens.sources.csv import read_csv, write_csv
from marginlens.sources.store import TableStore
from marginlens.sources.tables import conform


class ValidationFailed(ValueError):
    """Raised when input rules are broken; ``violations`` lists ``table.rule: count``."""

    def __init__(self, what: str, violations: list[str]):
        super().__init__(f"{what} refused; broken rules: " + "; ".join(violations))
        self.violations = violations


# Table versions written at the same time by one pipeline (each is its own Spark job).
CONCURRENT_WRITES = 4


def stage_all(store: TableStore, frames: dict[str, DataFrame]) -> dict[str, dict]:
    """Stage several new table versions concurrently; nothing is committed."""
    with ThreadPoolExecutor(max_workers=CONCURRENT_WRITES) as pool:
        futures = {name: pool.submit(store.stage, name, df) for name, df in frames.items()}
        return {name: future.result() for name, future in futures.items()}


def require_storable(profitability: DataFrame, may_be_empty: bool = False) -> int:
    """Raise unless the exact fact has rows (or may be empty), no NULL account and no overflow.

    One aggregate pass counts the rows and every broken rule; returns the row count.
    """
    rules = fact_ops.conformance_rules()
    counts = profitability.agg(
        F.count(F.lit(1)).alias("_rows"), *[F.count_if(broken).alias(rule) for rule, broken in rules]
    ).first()
    violations = [f"{FACT_TABLE}.{rule}: {counts[rule]}" for rule, _ in rules if counts[rule]]
    if counts["_rows"] == 0 and not may_be_empty:
        violations.append(f"{FACT_TABLE}.empty: 0 rows")
    if violations:
        raise ValidationFailed("storing the profitability fact", violations)
    return counts["_rows"]


def _storable_fact(invoices, support_costs, subscriptions, plans) -> tuple[DataFrame, int]:
    exact = materialize(fact_ops.account_profitability(invoices, support_costs, subscriptions, plans))
    rows = require_storable(exact)
    return fact_ops.stored_fact(exact), rows


def store_profitability_fact(
    store: TableStore,
    invoices: DataFrame,
    support_costs: DataFrame,
    subscriptions: DataFrame,
    plans: DataFrame,
) -> DataFrame:
    """Rebuild the fact, check it, and replace the stored fact (partitioned by month).

    Fails, keeping the previous table, on an empty result, a NULL account or a
    value that overflows its two-place type.  Returns the stored table.
    """
    fact, rows = _storable_fact(invoices, support_costs, subscriptions, plans)
    store.replace({FACT_TABLE: fact}, rows={FACT_TABLE: rows})
    return store.read(FACT_TABLE)


def validate(tables: dict[str, DataFrame], what: str) -> None:
    summary = quality.validation_summary(tables).collect()
    broken = quality.failed_rules(summary)
    if broken:
        raise ValidationFailed(what, broken)


def full_refresh(spark: SparkSession, csv_paths: dict[str, str], store: TableStore) -> DataFrame:
    """Reload all six inputs from header CSV files and rebuild the fact, all or nothing.

    Each file is parsed once into a new, uncommitted table version; every
    declared rule is checked on those versions; the fact is built from them and
    checked; and only then one commit makes the six tables and the fact current
    together.  Any failure raises and leaves the store unchanged.  Returns
    ``(table_name, rows)`` of the stored tables.
    """
    staged = stage_all(store, {t: read_csv(spark, t, csv_paths[t]) for t in INPUT_TABLES})
    _commit_inputs(store, staged, "full refresh")
    return store.row_counts().where(F.col("table_name").isin(*INPUT_TABLES, FACT_TABLE))


def _commit_inputs(store: TableStore, staged: dict[str, dict], what: str) -> None:
    """Check the staged inputs, build the fact from them and make all of it current together."""
    loaded = {t: store.spark.read.schema(INPUT_SCHEMAS[t]).parquet(*staged[t]["paths"]) for t in INPUT_TABLES}
    validate(loaded, what)
    fact, rows = _storable_fact(
        loaded["invoices"], loaded["support_costs"], loaded["subscriptions"], loaded["plans"]
    )
    store.commit({**staged, FACT_TABLE: store.stage(FACT_TABLE, fact, rows)})


QUARANTINE_TABLE = "quarantine"


def clean_refresh(store: TableStore, tables: dict[str, DataFrame]) -> DataFrame:
    """Reload all six inputs without their invalid rows and rebuild the fact, all or nothing.

    What is set aside goes to the ``quarantine`` table with its reason (see
    :mod:`marginlens.operators.cleaning`).  The rest must pass every declared
    rule before one commit replaces the inputs, the quarantine and the fact.
    Returns the stored fact.
    """
    screened = {t: materialize(cleaning.screen(t, tables)) for t in INPUT_TABLES}
    frames = {t: cleaning.kept(t, rows) for t, rows in screened.items()}
    staged = stage_all(store, {**frames, QUARANTINE_TABLE: cleaning.set_aside(screened)})
    _commit_inputs(store, staged, "clean refresh")
    return store.read(FACT_TABLE)


INVALID_ROWS_TABLE = "invalid_rows"


def quarantine_invalid_rows(store: TableStore, tables: dict[str, DataFrame]) -> DataFrame:
    """Write every row that breaks a declared rule, with the rule, to a table of its own; returns it."""
    store.replace({INVALID_ROWS_TABLE: quality.quarantine_invalid_rows(tables)})
    return store.read(INVALID_ROWS_TABLE)


def append_table(
    store: TableStore, table: str, batch: DataFrame, parents: dict[str, DataFrame] | None = None
) -> DataFrame:
    """Append a batch to a stored input table, refusing all of it if any rule would break.

    The table's declared rules are checked with the batch in place: its key
    over stored and new rows together, its required columns and value domains
    in the batch, and its references against the parent tables (the stored
    ones unless ``parents`` gives them).  Returns the stored table after the job.
    """
    stored = store.read(table)
    batch = materialize(conform(batch, table))
    key = list(PRIMARY_KEYS[table])
    complete = reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in key])
    repeated = (
        stored.select(*key)
        .unionByName(batch.select(*key))
        .where(complete)
        .groupBy(*key)
        .count()
        .where(F.col("count") > 1)
        .agg(F.coalesce(F.sum(F.col("count") - 1), F.lit(0)).alias("n"))
        .first()["n"]
    )
    counts = {f"{table}.primary_key": repeated}
    row_rules = [(f"{table}.not_null:{c}", F.col(c).isNull()) for t, c in REQUIRED_COLUMNS if t == table]
    row_rules += [(f"{table}.domain:{c}", domain_violation(c, r)) for t, c, r in DOMAINS if t == table]
    if row_rules:
        found = batch.agg(*[F.count_if(cond).alias(name) for name, cond in row_rules]).first()
        counts.update({name: found[name] for name, _ in row_rules})
    for child, column, parent, parent_column in FOREIGN_KEYS:
        if child != table:
            continue
        parent_rows = (parents or {}).get(parent)
        if parent_rows is None:
            parent_rows = store.read(parent)
        counts[f"{table}.foreign_key:{column}"] = (
            batch.where(F.col(column).isNotNull())
            .join(parent_rows.select(F.col(parent_column).alias(column)), column, "left_anti")
            .count()
        )
    broken = [f"{rule}: {n}" for rule, n in counts.items() if n]
    if broken:
        raise ValidationFailed(f"{table} batch", broken)
    store.append(table, batch)
    return store.read(table)


def append_invoices(store: TableStore, batch: DataFrame, accounts: DataFrame | None = None) -> DataFrame:
    """Append a batch of invoices, refusing all of it if any rule would break.

    Rules: no invoice id twice over stored and new rows together; every
    non-NULL account exists; no NULL id, billing date or amount.  Returns the
    stored invoices table after the job.
    """
    return append_table(store, "invoices", batch, None if accounts is None else {"accounts": accounts})


def restated(
    touched: DataFrame, invoices: DataFrame, support_costs: DataFrame, subscriptions: DataFrame, plans: DataFrame
) -> DataFrame:
    """Stored-type fact rows of the account-months ``touched`` (account_id, month), from all their invoices.

    Fails if one of them cannot be stored.  Only the span of the touched dates is read.
    """
    within = range_filter(touched, "month")
    # Invoices are summed before anything is joined, so an account's many invoices never meet in one task.
    sums = fact_ops.monthly_revenue(invoices.where(within("billing_month"))).alias("i")
    same = F.col("i.account_id").eqNullSafe(F.col("t.account_id")) & (F.col("i.month") == F.col("t.month"))
    revenue = sums.join(touched.alias("t"), same, "left_semi")
    support = support_costs.where(within("support_month"))
    exact = materialize(fact_ops.profitability_from_revenue(revenue, support, subscriptions, plans))
    require_storable(exact, may_be_empty=True)
    return fact_ops.stored_fact(exact)


def merge_invoice_batch(
    store: TableStore,
    invoices: DataFrame,
    batch: DataFrame,
    support_costs: DataFrame,
    subscriptions: DataFrame,
    plans: DataFrame,
) -> DataFrame:
    """Upsert the account-months a late invoice batch touches into the stored fact.

    ``invoices`` holds every invoice, the batch included (for example the
    stored table after :func:`append_invoices`).  Each account-month of the
    batch is recomputed from all its invoices; new ones are inserted; rows of
    other account-months are carried over.  The merged fact is one new version,
    published in one commit, so a stopped merge changes nothing and a repeated one
    gives the same table.  An empty batch changes nothing.  Returns the stored fact.
    """
    touched = materialize(batch.select("account_id", F.col("billing_month").alias("month")).distinct())
    if not touched.isEmpty():
        fresh = restated(touched, invoices, support_costs, subscriptions, plans)
        kept = store.read(FACT_TABLE).join(touched, ["account_id", "month"], "left_anti")
        store.replace({FACT_TABLE: kept.unionByName(fresh)})
    return store.read(FACT_TABLE)


def export_fact_csv(store: TableStore, path: str) -> DataFrame:
    """Write the stored fact to a folder of header CSV files; returns it read back by header."""
    write_csv(store.read(FACT_TABLE), path)
    return read_csv(store.spark, FACT_TABLE, path)


REPORT_NAMES = (
    "account_totals",
    "top_accounts",
    "bottom_accounts",
    "margin_leakage",
    "support_pressure",
    "low_margin_months",
    "account_strategy",
    "recent_performance",
    "historical_performance",
    "margin_trend",
    "recent_status",
)


def build_reports(fact: DataFrame, as_of: dt.date | None = None) -> dict[str, DataFrame]:
    """Every report over one fact, keyed by report name."""
    built = {}
    for name in REPORT_NAMES:
        if name == "historical_performance":
            built[name] = reports.historical_performance(fact, as_of)
        else:
            built[name] = getattr(reports, name)(fact)
    return built


def run_profitability_reports(store: TableStore, as_of: dt.date | None = None) -> DataFrame:
    """Refresh the eleven report tables from one read of the stored fact.

    The fact is read once and kept (spilling to disk if needed) while the
    reports are written concurrently; all eleven are committed together,
    replacing the previous ones.  Returns ``(report, rows)``.
    """
    fact = store.read(FACT_TABLE).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        staged = stage_all(store, build_reports(fact, as_of))
    finally:
        fact.unpersist()
    store.commit(staged)
    data = [(name, staged[name]["rows"]) for name in REPORT_NAMES]
    return store.spark.createDataFrame(data, "report string, rows bigint")
