"""Exact-decimal helpers shared by the fact and every report.

Money never passes through floating point: thresholds are converted with
``Decimal(str(x))`` and percentages are scaled by ``Decimal('0.01')`` so that
Spark keeps decimal arithmetic end to end.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

RATIO_TYPE = "decimal(18,4)"


def dec(x) -> Column:
    """A decimal literal for a Python number, without a float round trip."""
    return F.lit(Decimal(str(x)))


def ratio(numerator, denominator) -> Column:
    """a / b rounded half away from zero to 4 places; NULL when b is 0 or NULL."""
    num = F.col(numerator) if isinstance(numerator, str) else numerator
    den = F.col(denominator) if isinstance(denominator, str) else denominator
    return F.round(F.try_divide(num, den), 4).cast(RATIO_TYPE)
