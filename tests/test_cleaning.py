"""The stored fact of valid rows, and what is set aside."""

from __future__ import annotations

import pytest

from marginlens.operators import fact_sql, reports_sql
from marginlens.plans import jobs, pipeline
from marginlens.schemas import INPUT_TABLES
from marginlens.sources.tables import read_inputs
from tests.oracle import assert_matches


def test_valid_rows_are_stored_and_the_rest_set_aside(spark, sf001):
    tables, store = read_inputs(spark, sf001), jobs.scratch_store(spark)
    fact = pipeline.clean_refresh(store, tables)
    assert assert_matches(fact, sf001, fact_sql.CLEAN_FACT_SQL) > 0
    gone = store.read(pipeline.QUARANTINE_TABLE).where("reason not like 'domain:%'")
    aside = dict(gone.groupBy("table_name").count().collect())
    for table in INPUT_TABLES:
        assert store.read(table).count() + aside.get(table, 0) == tables[table].count()


@pytest.mark.parametrize("name,sql", [("deterioration_causes", reports_sql.DETERIORATION_CAUSES_SQL)])
def test_matches_sql(spark, sf001, name, sql):
    assert assert_matches(getattr(jobs, name)(spark, sf001), sf001, sql) > 0
