"""Replayed forecasts match models fitted one by one, and learn from the past alone."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from marginlens.operators import backtest, models
from marginlens.plans import jobs
from marginlens.session import materialize
from tests.test_forecast import newton


@pytest.fixture(scope="module")
def rows(spark, sf001):
    return materialize(jobs.forecast_training_data(spark, sf001))


def pairs_won(value: np.ndarray, label: np.ndarray) -> float | None:
    """The share of pairs in which a row labelled 1 has the higher value, over all pairs."""
    ones, zeros = value[label == 1], value[label == 0]
    if not len(ones) or not len(zeros):
        return None
    return float(((ones[:, None] > zeros).sum() + (ones[:, None] == zeros).sum() / 2) / (len(ones) * len(zeros)))


def test_matches_models_fitted_one_by_one(rows):
    got = {r["cutoff"]: r for r in backtest.forecast_backtest(rows, jobs.FIRST_REPLAY, jobs.TEST_CUTOFF).collect()}
    assert len(got) == 28
    table = rows.where("deteriorating_label IS NOT NULL").toPandas()
    every, label = table[list(models.FEATURES)].astype(float).fillna(0).to_numpy(), table["deteriorating_label"].to_numpy(dtype=float)
    for cutoff, r in got.items():
        month = cutoff.year * 12 + cutoff.month - 4
        train, test = table["cutoff"] <= dt.date(month // 12, month % 12 + 1, 1), table["cutoff"] == cutoff
        assert (r["training_rows"], r["test_rows"], r["deteriorated"]) == (train.sum(), test.sum(), label[test].sum())
        assert r["margin_auc"] == pytest.approx(pairs_won(-every[test, models.FEATURES.index("margin")], label[test]))
        x = (every - every[train].mean(axis=0)) / every[train].std(axis=0)
        w = newton(x[train], label[train])
        # The two fits may order nearly equal rows differently.
        assert r["auc"] == pytest.approx(pairs_won(np.c_[x, np.ones(len(x))][test] @ w, label[test]), abs=1e-3)


def test_later_rows_change_no_earlier_model(rows):
    cutoff = dt.date(2023, 6, 1)
    numbers = lambda df: [r for r in backtest.forecast_backtest(df, jobs.FIRST_REPLAY, jobs.TEST_CUTOFF).collect() if r["cutoff"] <= cutoff]
    early, whole = (sorted(map(tuple, numbers(df))) for df in (rows.where(F.col("cutoff") <= F.lit(cutoff)), rows))
    for a, b in zip(early, whole, strict=True):
        assert a[:4] == b[:4] and a[4:] == pytest.approx(b[4:], abs=1e-6)


def test_one_pass_serves_all_models(spark):
    """Made-up rows: each model learns from its own months though every row is read once, and a constant says nothing."""
    draw, months = np.random.default_rng(5), [dt.date(2023, m, 1) for m in range(1, 7)]
    x, cutoff = draw.normal(1e6, 3, (300, 6)), draw.integers(0, 6, 300)
    x[:, 5] = 0.1
    y = (x[:, 0] + draw.normal(0, 3, 300) > 1e6).astype(int)
    data = [(months[c], *map(float, v), int(k)) for c, v, k in zip(cutoff, x, y)]
    rows = spark.createDataFrame(data, "cutoff date, " + ", ".join(f"{c} double" for c in models.FEATURES) + ", label int")
    weights, _ = backtest.fit_each(rows, dt.date(2023, 4, 1), dt.date(2023, 9, 1), 3)
    assert len(weights) == 6
    for month, w in weights.items():
        known = cutoff <= month.month - 4
        scaled = (x[known] - x[known].mean(axis=0)) / np.where(np.arange(6) == 5, 1, x[known].std(axis=0))
        scaled[:, 5] = 0
        assert w == pytest.approx(newton(scaled, y[known]), abs=1e-5)


def test_nothing_to_learn_from(rows):
    """Without rows, or with one outcome only, every month is still listed."""
    for df in (rows.limit(0), rows.withColumn("deteriorating_label", F.lit(0))):
        report = backtest.forecast_backtest(df, jobs.FIRST_REPLAY, jobs.TEST_CUTOFF)
        assert report.count() == 28 and report.where("auc IS NOT NULL OR margin_auc IS NOT NULL").count() == 0
