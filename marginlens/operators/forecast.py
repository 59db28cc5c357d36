"""Forecasting which accounts' margins will deteriorate, from what was known at the time.

Every row stands at a cutoff, the start of a month: features come from the months before
it and the label from the months after.  A model is trained on earlier cutoffs than those
it is tested on, so its score is that of a real forecast.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marginlens.functions.money import ratio
from marginlens.operators import models
from marginlens.operators.portfolio import MONEY, calendar_month
from marginlens.operators.reports import deterioration_label

#: Calendar months that features look back and that labels look ahead.
HORIZON = 3

MEASURES = ("revenue", "profit", "support_cost")
USAGE = ("active_users", "api_calls")


def training_rows(fact: DataFrame, usage_metrics: DataFrame, first: dt.date, last: dt.date, horizon: int = HORIZON) -> DataFrame:
    """One row per account and cutoff from ``first`` to ``last`` with billing in the ``horizon`` months before.

    Sums, margin and mean usage cover those months.  The label compares the margin of
    the ``horizon`` months from the cutoff on with that of all months before; it is
    NULL if nothing is billed in them.  Rows dated from the cutoff on never touch a
    feature.  All cutoffs come from one pass: every account-month is added up once and
    handed to the cutoffs it matters to.
    """
    month = calendar_month("month").alias("month")
    monthly = fact.groupBy("account_id", month).agg(*(F.sum(c).alias(c) for c in MEASURES))
    so_far = Window.partitionBy("account_id").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    history = (F.sum(c).over(so_far).cast(MONEY).alias(f"{c}_so_far") for c in ("revenue", "profit"))
    used = usage_metrics.groupBy("account_id", calendar_month("usage_month").alias("month")).agg(
        *(F.sum(c).alias(c) for c in USAGE), *(F.count(c).alias(f"{c}_n") for c in USAGE)
    )
    billed = monthly.select("account_id", "month", F.lit(True).alias("billed"), *MEASURES, *history)
    # Dealt out by account before they are handed to several cutoffs, which then stay where they are.
    rows = billed.unionByName(used, allowMissingColumns=True).repartition("account_id")

    # Cutoffs 1 to ``horizon`` months later see a month before them, the others see it ahead.
    ahead = F.explode(F.sequence(F.lit(1 - horizon), F.lit(horizon))).alias("ahead")
    rows = rows.select("*", ahead).withColumn("cutoff", F.add_months("month", F.col("ahead")))
    rows = rows.where(F.col("cutoff").between(F.lit(first), F.lit(last)))
    past, coming = F.col("ahead") > 0, F.col("ahead") <= 0
    seen = lambda when, c: F.sum(F.when(when, F.col(c)))
    money = lambda when, c: seen(when, c).cast(MONEY)
    # One number at a time: with a struct of both, all rows would be sorted.
    latest = lambda c: F.max_by(F.when(past, F.col(c)), F.when(past & F.col("billed"), F.col("month"))).alias(c)
    found = rows.groupBy("account_id", "cutoff").agg(
        F.bool_or(past & F.col("billed")).alias("known"),
        F.bool_or(coming & F.col("billed")).alias("labelled"),
        *(money(past, c).alias(c) for c in MEASURES),
        *(seen(past, c).alias(c) for c in (*USAGE, *(f"{c}_n" for c in USAGE))),
        ratio(money(coming, "profit"), money(coming, "revenue")).alias("margin_after"),
        latest("revenue_so_far"),
        latest("profit_so_far"),
    )
    label = deterioration_label(F.col("margin_after"), ratio("profit_so_far", "revenue_so_far"))
    return found.where("known").select(
        "account_id",
        "cutoff",
        "revenue",
        "profit",
        F.col("support_cost").cast("decimal(20,2)").alias("support_cost"),
        ratio("profit", "revenue").alias("margin"),
        *(F.try_divide(F.col(c).cast("double"), F.col(f"{c}_n")).alias(c) for c in USAGE),
        F.when(F.col("labelled"), label).alias("deteriorating_label"),
    )


def standardised(train: DataFrame) -> list[Column]:
    """The model's features, NULL being 0, less their mean and divided by their deviation over ``train``."""
    spread = train.select(*models.feature_columns(train)).agg(
        *(f(c).alias(f"{c}_{name}") for c in models.FEATURES for name, f in (("mean", F.mean), ("sd", F.stddev_pop)))
    ).first()
    value = dict(zip(models.FEATURES, models.feature_columns(train)))
    # A feature that never varies says nothing.
    scale = lambda c: (value[c] - spread[f"{c}_mean"]) / spread[f"{c}_sd"] if spread[f"{c}_sd"] else F.lit(0.0)
    return [scale(c).alias(c) for c in models.FEATURES]


def forecast(rows: DataFrame, train_until: dt.date, cutoffs: list[dt.date]) -> DataFrame:
    """(account_id, cutoff, deteriorating_label, probability) at ``cutoffs``, learnt up to ``train_until``.

    ``rows`` are those of :func:`training_rows`.  The labels of a cutoff reach
    HORIZON - 1 months beyond it, so leave as many between training and test.  Fails
    if all training labels are equal.
    """
    train = rows.where((F.col("cutoff") <= F.lit(train_until)) & F.col("deteriorating_label").isNotNull())
    if train.isEmpty():
        raise ValueError("no labelled rows to train on")
    features = standardised(train)
    model = models.fit_logistic(train.select(*features, F.col("deteriorating_label").alias("label")))
    asked = rows.where(F.col("cutoff").isin(*cutoffs)).select("account_id", "cutoff", "deteriorating_label", *features)
    return asked.select("account_id", "cutoff", "deteriorating_label", models.logistic_probability(model, asked).alias("probability"))


def forecast_quality(predictions: DataFrame) -> DataFrame:
    """The classification report of the predictions whose outcome is known."""
    known = predictions.where(F.col("deteriorating_label").isNotNull())
    return models.classification_report(known.select(F.col("deteriorating_label").alias("label"), (F.col("probability") > 0.5).cast("int").alias("prediction")))
