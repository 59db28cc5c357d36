"""Text values that do not parse or fit fail the job, whatever the ANSI mode."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from marginlens.sources.tables import conform

GOOD = ("7", "8", "2024-05-01", "12.30")


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_bad_values_fail(spark, ansi):
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        load = lambda row: conform(spark.createDataFrame([row], "invoice_id string, account_id string, billing_month string, amount_billed string"), "invoices").collect()
        assert tuple(load(GOOD)[0]) == (7, 8, dt.date(2024, 5, 1), Decimal("12.30"))
        assert tuple(load(("7", None, "2024-05-01", None))[0])[1::2] == (None, None)
        for at, bad in ((2, "2024"), (2, "2024-05-01Tjunk"), (2, "garbage"), (3, "abc"), (3, "12.345"), (3, "99999999999.00"), (0, "1.5")):
            with pytest.raises(Exception, match="not a"):
                load(tuple(bad if i == at else value for i, value in enumerate(GOOD)))
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)
