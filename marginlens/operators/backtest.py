"""Replaying the deterioration forecast at every past month, to see how well it would have done.

The models of all cutoffs are fitted side by side: a pass over the rows adds up slopes
and curvatures for each, and only those few numbers a model reach the driver.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marginlens.functions.ranking import running_totals
from marginlens.operators import models
from marginlens.operators.forecast import HORIZON
from marginlens.session import materialize

#: Passes over the rows after which fitting fails; ten are usual.
PASSES = 60


def _with_models(rows: DataFrame, last: dt.date, first: dt.date, horizon: int) -> DataFrame:
    """Each labelled row once for every cutoff whose model may learn from it."""
    start = F.greatest(F.add_months("cutoff", horizon), F.lit(first))
    known = rows.where(F.col("label").isNotNull() & (start <= F.lit(last)))
    return known.withColumn("model", F.explode(F.sequence(start, F.lit(last), F.expr("INTERVAL 1 MONTH"))))


def _score(df: DataFrame, weights: dict[dt.date, np.ndarray], spread: dict[dt.date, tuple], on: str) -> DataFrame:
    """``df`` with ``x``, its features as the model of month ``on`` scales them and a 1, and the model's ``score``."""
    table = [(m, w.tolist(), *(values.tolist() for values in spread[m])) for m, w in weights.items()]
    fitted = df.sparkSession.createDataFrame(table, f"{on} date, w array<double>, mean array<double>, sd array<double>")
    # One row a month.
    joined = df.join(F.broadcast(fitted), on)
    scaled = [F.when(F.col("sd")[i] > 0, (F.col(c) - F.col("mean")[i]) / F.col("sd")[i]).otherwise(0.0) for i, c in enumerate(models.FEATURES)]
    x = joined.withColumn("x", F.array(*scaled, F.lit(1.0)))
    return x.withColumn("score", sum((F.col("w")[i] * F.col("x")[i] for i in range(len(scaled) + 1)), F.lit(0.0)))


def _month(dates: np.ndarray) -> np.ndarray:
    """Dates as numbers of months."""
    return dates.astype("datetime64[M]").astype(np.int64)


def _spreads(rows: DataFrame, months: list[dt.date], horizon: int) -> dict[dt.date, tuple[np.ndarray, np.ndarray]]:
    """(means, deviations) of what the model of each month learns from, without months whose labels are all equal."""
    moments = (f(c) for f in (F.mean, F.var_pop, F.min, F.max) for c in models.FEATURES)
    found = rows.groupBy("cutoff").agg(F.count(F.lit(1)), F.min("label"), F.max("label"), F.array(*moments)).collect()
    out = {}
    for month in months:
        known = [r for r in found if _month(np.datetime64(r[0])) + horizon <= _month(np.datetime64(month))]
        if not known or min(r[2] for r in known) == max(r[3] for r in known):
            continue
        n = np.array([r[1] for r in known], dtype=float)[:, None]
        mean, var, least, most = np.array([r[4] for r in known]).reshape(len(known), 4, -1).transpose(1, 0, 2)
        middle = (n * mean).sum(axis=0) / n.sum()
        deviation = np.sqrt((n * (var + (mean - middle) ** 2)).sum(axis=0) / n.sum())
        out[month] = middle, np.where(least.min(axis=0) == most.max(axis=0), 0.0, deviation)
    return out


def _slopes(rows: DataFrame, tried: dict[dt.date, np.ndarray], spread: dict[dt.date, tuple], horizon: int) -> dict[dt.date, tuple]:
    """(loss, slope, curvature) of every model in ``tried`` over the rows it learns from, by one pass over ``rows``."""
    size = len(models.FEATURES) + 1
    center, scale = spread[max(spread)]
    scale = np.where(scale > 0, scale, 1.0)
    # Rows are scaled alike for all models; ``own`` turns that into the scale of each.
    own = {}
    for month in tried:
        mean, sd = spread[month]
        own[month] = np.diag([*np.divide(scale, sd, out=np.zeros(size - 1), where=sd > 0), 1.0])
        own[month][:-1, -1] = np.divide(center - mean, sd, out=np.zeros(size - 1), where=sd > 0)
    months = [*tried]
    weights = [own[m].T @ tried[m] for m in months]
    until = [int(_month(np.datetime64(m))) - horizon for m in months]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((len(months), 1 + size + size * size))
        for batch in batches:
            cutoff = _month(batch.column(0).to_numpy(zero_copy_only=False).astype("datetime64[D]"))
            order = np.argsort(cutoff, kind="stable")
            label = batch.column(1).to_numpy()[order].astype(float)
            x = np.column_stack([*(batch.column(i + 2).to_numpy() for i in range(size - 1)), np.ones(len(order))])[order]
            x[:, :-1] = (x[:, :-1] - center) / scale
            for i, end in enumerate(np.searchsorted(cutoff[order], until, side="right").tolist()):
                score, known = x[:end] @ weights[i], x[:end]
                small = np.exp(-np.abs(score))
                p = np.where(score >= 0, 1.0, small) / (1 + small)
                sums[i, 0] += (np.maximum(score, 0) + np.log1p(small) - label[:end] * score).sum()
                sums[i, 1 : 1 + size] += (p - label[:end]) @ known
                sums[i, 1 + size :] += ((known * (p * (1 - p))[:, None]).T @ known).ravel()
        yield pa.RecordBatch.from_arrays([pa.array(range(len(months)), pa.int32()), pa.array(list(sums), pa.list_(pa.float64()))], names=["model", "sums"])

    parts = rows.select("cutoff", "label", *models.FEATURES).mapInArrow(run, "model int, sums array<double>")
    added = parts.groupBy("model").agg(F.array(*(F.sum(F.col("sums")[i]) for i in range(1 + size + size * size)))).collect()
    out = {}
    for i, total in added:
        turn, total = own[months[i]], np.array(total)
        out[months[i]] = total[0], turn @ total[1 : 1 + size], turn @ total[1 + size :].reshape(size, size) @ turn.T
    return out


def fit_each(rows: DataFrame, first: dt.date, last: dt.date, horizon: int) -> tuple[dict[dt.date, np.ndarray], dict[dt.date, tuple]]:
    """Weights, intercept last, and (means, deviations) of the logistic model of every month start from ``first`` to ``last``.

    Each minimises half the squared weights plus the log-loss over the standardised
    rows of cutoffs at least ``horizon`` months earlier, by Newton steps that are
    halved where they overshoot.  Models whose labels are all equal are left out.
    """
    start = first.year * 12 + first.month - 1
    months = [dt.date(m // 12, m % 12 + 1, 1) for m in range(start, last.year * 12 + last.month)]
    spread = _spreads(rows, months, horizon)
    size = len(models.FEATURES) + 1
    penalty = np.diag([1.0] * (size - 1) + [0.0])
    done, best = {}, {m: (np.inf, np.zeros(size)) for m in spread}
    tried = {m: np.zeros(size) for m in spread}
    for _ in range(PASSES):
        if not tried:
            return done, spread
        for month, (loss, slope, curve) in _slopes(rows, tried, spread, horizon).items():
            w = tried[month]
            value = loss + w @ penalty @ w / 2
            if value > best[month][0] + 1e-9 * abs(value):
                tried[month] = (w + best[month][1]) / 2
                continue
            step = np.linalg.lstsq(curve + penalty, slope + penalty @ w, rcond=None)[0]
            best[month], tried[month] = (value, w), w - step
            if np.abs(step).max() < 1e-7:
                done[month] = tried.pop(month)
    raise RuntimeError(f"the models of {sorted(tried)} did not settle in {PASSES} passes")


def _auc(scored: DataFrame) -> DataFrame:
    """(cutoff, kind, auc): how often a row labelled 1 scores above one labelled 0, a tie being half."""
    count = lambda label: F.count_if(F.col("label") == label)
    levels = scored.groupBy("cutoff", "kind", "value").agg(count(1).alias("ones"), count(0).alias("zeros"))
    ranked = running_totals(levels, [F.col("value")], {"up_to": F.col("zeros")}, within=["cutoff", "kind"])
    won = F.sum(F.col("ones") * (F.col("up_to") - F.col("zeros") / 2))
    return ranked.groupBy("cutoff", "kind").agg(F.try_divide(won, F.sum("ones").cast("double") * F.sum("zeros")).alias("auc"))


def forecast_backtest(rows: DataFrame, first: dt.date, last: dt.date, horizon: int = HORIZON) -> DataFrame:
    """How well the forecast, and the margin alone, tell failing accounts at every month start from ``first`` to ``last``.

    ``rows`` are those of :func:`~marginlens.operators.forecast.training_rows`.  The
    model of a cutoff learns from cutoffs at least ``horizon`` months earlier, whose
    outcome was known by then.  ``auc`` is the chance that an account that fails gets
    the higher probability than one that does not, ``margin_auc`` that it has the
    lower margin.  Without such a pair, or without both outcomes to learn from, they
    are NULL.
    """
    rows = materialize(rows.select("cutoff", *models.feature_columns(rows), F.col("deteriorating_label").cast("int").alias("label")))
    weights, spread = fit_each(rows.where(F.col("label").isNotNull()), first, last, horizon)
    tests = rows.where(F.col("label").isNotNull() & F.col("cutoff").between(F.lit(first), F.lit(last)))
    score = lambda kind, value: ("cutoff", "label", F.lit(kind).alias("kind"), value.alias("value"))
    forecasts = _score(tests, weights, spread, "cutoff").select(*score("auc", 1 / (1 + F.exp(-F.col("score")))))
    aucs = _auc(forecasts.unionByName(tests.select(*score("margin_auc", -F.col("margin"))))).groupBy("cutoff")
    aucs = aucs.agg(*(F.max(F.when(F.col("kind") == kind, F.col("auc"))).alias(kind) for kind in ("auc", "margin_auc")))
    counted = tests.groupBy("cutoff").agg(F.count("label").alias("test_rows"), F.sum("label").alias("deteriorated"))
    # Rows are counted per cutoff first, so few of them are handed to the models.
    per_cutoff = rows.where("label IS NOT NULL").groupBy("cutoff").agg(F.count("label").alias("label"))
    learnt = _with_models(per_cutoff, last, first, horizon).groupBy(F.col("model").alias("cutoff")).agg(F.sum("label").alias("training_rows"))
    months = rows.sparkSession.range(1).select(F.explode(F.sequence(F.lit(first), F.lit(last), F.expr("INTERVAL 1 MONTH"))).alias("cutoff"))
    report = months.join(learnt, "cutoff", "left").join(counted, "cutoff", "left").join(aucs, "cutoff", "left")
    numbers = (F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("training_rows", "test_rows", "deteriorated"))
    return report.select("cutoff", *numbers, "auc", "margin_auc")
