"""The forecast learns from the past alone and matches an independent fit."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from marginlens.operators import forecast, models
from marginlens.plans import jobs
from marginlens.session import materialize
from marginlens.sources.tables import read_inputs

TEST = dt.date(2024, 10, 1)


@pytest.fixture(scope="module")
def rows(spark, sf001):
    return materialize(jobs.forecast_training_data(spark, sf001))


def newton(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Weights and intercept that minimise half the squared weights plus the log-loss."""
    x, w = np.c_[x, np.ones(len(x))], np.zeros(x.shape[1] + 1)
    penalty = np.diag([1.0] * (len(w) - 1) + [0.0])
    for _ in range(50):
        p = 1 / (1 + np.exp(-x @ w))
        w -= np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + penalty, x.T @ (p - y) + penalty @ w)
    return w


def test_probabilities_match_an_independent_fit(spark, rows):
    table = rows.toPandas()
    x = table[list(models.FEATURES)].astype(float).fillna(0).to_numpy()
    train = (table["cutoff"] <= dt.date(2024, 7, 1)) & table["deteriorating_label"].notna()
    x = (x - x[train].mean(axis=0)) / x[train].std(axis=0)
    w = newton(x[train], table["deteriorating_label"][train].astype(float).to_numpy())
    table["p"] = 1 / (1 + np.exp(-np.c_[x, np.ones(len(x))] @ w))
    want = {(r.account_id, r.cutoff): r.p for r in table[table["cutoff"] >= TEST].itertuples() if r.cutoff in (TEST, dt.date(2025, 1, 1))}
    got = {(r["account_id"], r["cutoff"]): r["probability"] for r in forecast.forecast(rows, dt.date(2024, 7, 1), [TEST, dt.date(2025, 1, 1)]).collect()}
    assert got == pytest.approx(want, rel=1e-4, abs=1e-6)


def test_later_rows_change_no_feature_and_no_model(spark, sf001, rows, scratch):
    """The tables cut off at the test date give the same features and forecasts for it."""
    for table, df in read_inputs(spark, sf001).items():
        date = {"invoices": "billing_month", "usage_metrics": "usage_month", "support_costs": "support_month"}.get(table)
        (df.where(F.col(date) < F.lit(TEST)) if date else df).write.parquet(f"{scratch}/{table}.parquet")
    early = materialize(jobs.forecast_training_data(spark, scratch))
    features = lambda df: df.where(F.col("cutoff") <= F.lit(TEST)).drop("deteriorating_label")
    assert features(early).exceptAll(features(rows)).isEmpty() and features(rows).exceptAll(features(early)).isEmpty()
    score = lambda df: {r["account_id"]: r["probability"] for r in forecast.forecast(df, dt.date(2024, 7, 1), [TEST]).collect()}
    assert score(early) == pytest.approx(score(rows), rel=1e-6)


def test_cutoffs_share_one_shuffle(spark, sf0001):
    """Rows are handed to several cutoffs after they were dealt out, and are not sorted to be added up."""
    plan = jobs.forecast_training_data(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert "SortAggregate" not in plan and "Exchange" not in plan[: plan.index("Generate explode")]


def test_one_class_is_refused(spark, rows):
    with pytest.raises(ValueError):
        forecast.forecast(rows.withColumn("deteriorating_label", F.lit(0)), dt.date(2024, 7, 1), [TEST])
    with pytest.raises(ValueError):
        forecast.forecast(rows.limit(0), dt.date(2024, 7, 1), [TEST])


def test_quality_of_the_known_cutoff_is_a_view(spark, sf0001):
    jobs.forecast_deterioration(spark, sf0001)
    report = {r["row_name"]: r for r in spark.table(jobs.FORECAST_QUALITY_VIEW).collect()}
    assert set(report) == {"0", "1", "accuracy", "macro avg", "weighted avg"} and report["accuracy"]["support"] > 0
