"""Posting a month's delivery of invoices, usage and support into the lasting store."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marginlens.operators import cleaning
from marginlens.plans.pipeline import QUARANTINE_TABLE, build_reports, restated, stage_all
from marginlens.schemas import FACT_TABLE, INPUT_TABLES, MONTH_COLUMNS, PRIMARY_KEYS
from marginlens.session import materialize
from marginlens.sources.store import TableStore
from marginlens.sources.tables import conform

#: Fingerprints of the deliveries posted so far.
DELIVERIES_TABLE = "deliveries"

CHANGE_COLUMNS = ("revenue", "support_cost", "profit")


def fingerprint(delivery: dict[str, DataFrame]) -> str:
    """The same text for the same rows, in whatever order and files they come."""
    parts = []
    for table, rows in sorted(delivery.items()):
        h = F.xxhash64(*rows.columns)
        found = rows.agg(F.count(F.lit(1)), F.bit_xor(h), F.sum(h.cast("decimal(20,0)"))).first()
        parts.append(":".join(map(str, (table, *found))))
    return " ".join(parts)


def _screened(table: str, batch: DataFrame, stored: dict[str, DataFrame]) -> DataFrame:
    """``batch`` and the stored rows with its keys, each with the reason why it goes and whether it was ``stored``."""
    rivals = stored[table].join(batch.select(*PRIMARY_KEYS[table]).distinct(), list(PRIMARY_KEYS[table]), "left_semi")
    # Of equal rows the stored one stays.
    both = rivals.select(*batch.columns, F.lit(True).alias("stored")).unionByName(batch.withColumn("stored", F.lit(False)))
    return materialize(cleaning.screen(table, {**stored, table: both}))


def take_in(store: TableStore, table: str, batch: DataFrame, stored: dict[str, DataFrame]) -> tuple[dict, DataFrame, DataFrame]:
    """Stage a stored table with ``batch`` in it, under the rules of a clean refresh.

    Returns the table's entry, the rows that came or went, and what is set aside.
    ``stored`` holds the current inputs.
    """
    screened = _screened(table, batch, stored)
    new = cleaning.kept(table, screened.where("NOT stored")).drop("stored")
    gone = screened.where("stored AND reason IS NOT NULL").drop("stored")
    aside = cleaning.set_aside({table: screened.where("NOT stored OR reason IS NOT NULL").drop("stored")})
    if gone.isEmpty():
        entry = store.stage_more(table, new)
    else:
        rest = stored[table].join(gone.select(*PRIMARY_KEYS[table]), list(PRIMARY_KEYS[table]), "left_anti")
        entry = store.stage(table, rest.unionByName(new))
    return entry, new.unionByName(gone.drop("reason")), aside


def fact_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """(account_id, month, change, old_ and new_ values) of every fact row that ``after`` adds or restates.

    A row is restated if any column differs, one that ``after`` lacks included; its
    new values are then NULL.
    """
    values = [c for c in before.columns if c not in ("account_id", "month")]
    row = lambda df, name: df.select("account_id", "month", F.struct(*values).alias(name))
    both = row(before, "old").join(row(after, "new"), ["account_id", "month"], "full").where(~F.col("old").eqNullSafe(F.col("new")))
    change = F.when(F.col("old").isNull(), "added").otherwise("restated").alias("change")
    return both.select("account_id", "month", change, *(F.col(f"{p}.{c}").alias(f"{p}_{c}") for c in CHANGE_COLUMNS for p in ("old", "new")))


def close_month(store: TableStore, delivery: dict[str, DataFrame], as_of: dt.date | None = None) -> DataFrame:
    """Post a delivery into the store and list every fact row that it adds or restates.

    ``delivery`` maps input tables with a date (invoices, usage_metrics,
    support_costs) to new rows.  They pass the rules of
    :func:`~marginlens.plans.pipeline.clean_refresh` together with the stored rows
    that have the same keys: what fails goes to the quarantine table with its reason,
    also a stored row that a delivered one corrects.  Only the account-months that
    changed are computed anew, and the report tables follow from the new fact.

    All tables change in one commit, so a run that stops leaves the store as it was
    and can be repeated.  A delivery that was posted before changes nothing and lists
    nothing.  The store then holds what a refresh from all rows at once would hold.
    """
    delivery = {table: materialize(conform(rows, table)) for table, rows in delivery.items()}
    mark = fingerprint(delivery)
    stored = {t: store.read(t) for t in INPUT_TABLES}
    before = store.read(FACT_TABLE)
    posted = store.read(DELIVERIES_TABLE) if DELIVERIES_TABLE in store.tables() else store.spark.createDataFrame([], "fingerprint string")
    if not posted.where(F.col("fingerprint") == mark).isEmpty():
        return fact_changes(before.limit(0), before.limit(0))

    staged, aside, touched = {}, [], []
    for table, batch in delivery.items():
        staged[table], changed, out = take_in(store, table, batch, stored)
        aside.append(out)
        if table != "usage_metrics":
            touched.append(changed.select("account_id", F.col(MONTH_COLUMNS[table]).alias("month")))
        stored[table] = store.open(table, staged[table])

    staged[QUARANTINE_TABLE] = store.stage_more(QUARANTINE_TABLE, reduce(DataFrame.unionByName, aside))
    staged[DELIVERIES_TABLE] = store.stage(DELIVERIES_TABLE, posted.union(store.spark.createDataFrame([(mark,)], "fingerprint string")))

    months = before.select("account_id", "month").limit(0)
    months = materialize(reduce(DataFrame.union, touched, months).distinct())
    fresh = restated(months, *(stored[t] for t in ("invoices", "support_costs", "subscriptions", "plans")))
    carried = before.join(months, ["account_id", "month"], "left_anti")
    staged[FACT_TABLE] = store.stage(FACT_TABLE, carried.unionByName(fresh))
    changes = materialize(fact_changes(before.join(months, ["account_id", "month"], "left_semi"), fresh))

    staged |= stage_all(store, build_reports(store.open(FACT_TABLE, staged[FACT_TABLE]), as_of))
    store.commit(staged)
    return changes
