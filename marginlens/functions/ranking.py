"""Running totals over a whole table in order, without bringing the table into one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marginlens.session import materialize

_RUN = "_run_of_rows"


def running_totals(df: DataFrame, order: Sequence[Column], totals: dict[str, Column], within: Sequence[str] = ()) -> DataFrame:
    """``df`` with each of ``totals`` summed over the row and all before it in ``order``, per group of ``within``.

    ``running_totals(df, order, {"place": F.lit(1)})`` numbers the rows from 1.  Rows
    are dealt to tasks by ranges of their order and summed there; only one row of
    sums a task and group is added up in sequence.  ``order`` should leave no ties:
    tied rows are summed in any order.  NULL is a group like others.
    """
    dealt = df.repartitionByRange(*(F.col(c) for c in within), *order)
    # Written once: the ranges may be drawn differently if the rows are computed anew.
    dealt = materialize(dealt.withColumn(_RUN, F.struct(*within, F.spark_partition_id().alias("part"))))
    earlier = Window.partitionBy(*(f"{_RUN}.{c}" for c in within)).orderBy(f"{_RUN}.part").rowsBetween(Window.unboundedPreceding, -1)
    sums = dealt.groupBy(_RUN).agg(*(F.sum(value).alias(f"{_RUN}_{name}") for name, value in totals.items()))
    before = sums.select(_RUN, *(F.sum(f"{_RUN}_{name}").over(earlier).alias(f"{_RUN}_{name}") for name in totals))
    up_to = Window.partitionBy(_RUN).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    total = lambda name, value: F.coalesce(F.col(f"{_RUN}_{name}"), F.lit(0)) + F.sum(value).over(up_to)
    return dealt.join(before, _RUN).select(*df.columns, *(total(name, value).alias(name) for name, value in totals.items()))
