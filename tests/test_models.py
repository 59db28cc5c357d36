"""Training set, features, split and models."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from marginlens.operators import forest, models, models_sql
from marginlens.plans import jobs
from tests.oracle import assert_matches


@pytest.fixture(scope="module")
def features(spark, sf001):
    return jobs.prepare_features(spark, sf001).cache()


def test_training_data_matches_sql(spark, sf001):
    df = jobs.training_data(spark, sf001)
    assert assert_matches(df, sf001, models_sql.TRAINING_DATA_SQL) > 0
    assert spark.table(models.TRAINING_VIEW).count() == df.count()


def test_prepare_features_matches_sql(spark, sf001):
    assert assert_matches(jobs.prepare_features(spark, sf001), sf001, models_sql.PREPARE_FEATURES_SQL) > 0


def _newton(X, y):
    """Reference L2 logistic fit: damped Newton on the ½|w|² + Σ log-loss objective."""
    s = X.std(0)
    s[s == 0] = 1
    A = np.c_[X / s, np.ones(len(y))]
    P = np.diag(np.r_[1 / s**2, 0.0])

    def objective(t):
        z = A @ t
        return 0.5 * t @ P @ t + np.sum(np.logaddexp(0, z) - y * z)

    theta = np.zeros(A.shape[1])
    for _ in range(200):
        p = 0.5 * (1 + np.tanh(A @ theta / 2))
        g = A.T @ (p - y) + P @ theta
        H = (A * (p * (1 - p))[:, None]).T @ A + P
        step = np.linalg.solve(H, g)
        a, f0 = 1.0, objective(theta)
        while objective(theta - a * step) > f0 - 1e-4 * a * (g @ step) and a > 1e-12:
            a *= 0.5
        theta = theta - a * step
        if np.abs(a * step).max() < 1e-13:
            break
    return np.r_[theta[:-1] / s, theta[-1]]


def _objective(X, y, w, b):
    z = X @ w + b
    return 0.5 * w @ w + np.sum(np.logaddexp(0, z) - y * z)


def test_logistic_reaches_the_penalised_optimum(spark, features):
    pdf = features.toPandas()
    X = pdf[list(models.FEATURES)].to_numpy(float)
    y = pdf["label"].to_numpy(float)
    model = models.fit_logistic(features)
    reference = _newton(X, y)
    got = _objective(X, y, model.coefficients.toArray(), model.intercept)
    best = _objective(X, y, reference[:-1], reference[-1])
    assert (got - best) / best < 1e-6
    coef = {r["feature"]: r["coefficient"] for r in models.coefficients(model, spark).collect()}
    assert set(coef) == set(models.FEATURES) | {"intercept"}
    for i, name in enumerate(models.FEATURES):
        assert coef[name] == pytest.approx(reference[i], rel=0.01)


def test_logistic_refuses_one_class(spark, features):
    with pytest.raises(ValueError):
        models.fit_logistic(features.where(F.col("label") == 0))


def test_split_is_exact_and_layout_independent(spark, features):
    split = models.stratified_split(features)
    counts = {(r["label"], r["split"]): r["count"] for r in split.groupBy("label", "split").count().collect()}
    n = features.count()
    per_class = {c: counts.get((c, "test"), 0) + counts.get((c, "train"), 0) for c in (0, 1)}
    t = math.ceil(0.25 * n)
    assert counts[(0, "test")] + counts[(1, "test")] == t
    for c in (0, 1):
        assert counts[(c, "test")] - (t * per_class[c]) // n in (0, 1)
    shuffled = models.stratified_split(features.repartition(5).orderBy(F.rand(7)))
    key = ["account_id", "month", *models.FEATURES, "label", "split"]
    assert split.select(*key).exceptAll(shuffled.select(*key)).count() == 0
    assert split.count() == n


def test_largest_remainder_ties_go_to_smaller_label():
    assert models._largest_remainder({0: 2, 1: 2}, 0.25) == {0: 1, 1: 0}
    assert models._largest_remainder({0: 6, 1: 3}, 0.25) == {0: 2, 1: 1}


def test_classification_report_fixture(spark):
    rows = [(0, 0)] * 6 + [(0, 1)] + [(1, 0)] * 2 + [(1, 1)] * 3
    report = {
        r["row_name"]: r
        for r in models.classification_report(spark.createDataFrame(rows, "label int, prediction int")).collect()
    }
    assert report["0"]["precision"] == pytest.approx(0.75)
    assert report["0"]["recall"] == pytest.approx(6 / 7)
    assert report["0"]["f1"] == pytest.approx(0.8, abs=1e-4)
    assert report["1"]["recall"] == pytest.approx(0.6)
    assert report["1"]["f1"] == pytest.approx(0.6667, abs=1e-4)
    assert report["accuracy"]["f1"] == pytest.approx(0.75)
    assert report["accuracy"]["precision"] is None
    assert report["macro avg"]["recall"] == pytest.approx(0.7286, abs=1e-4)
    assert report["weighted avg"]["f1"] == pytest.approx(0.7444, abs=1e-4)
    assert [report[k]["support"] for k in ("0", "1", "macro avg")] == [7, 5, 12]


def test_classification_report_zero_denominators(spark):
    rows = [(0, 0), (0, 0)]
    report = {
        r["row_name"]: r
        for r in models.classification_report(spark.createDataFrame(rows, "label int, prediction int")).collect()
    }
    assert report["1"]["precision"] == 0.0 and report["1"]["f1"] == 0.0
    assert report["accuracy"]["f1"] == 1.0


def test_forest_is_reproducible_and_ranks_features(spark, features):
    split = models.stratified_split(features).cache()
    train = split.where(F.col("split") == "train").drop("split")
    test = split.where(F.col("split") == "test").drop("split")
    first = models.predict_forest(models.fit_forest(train), test)
    model = models.fit_forest(train.repartition(3))
    second = models.predict_forest(model, test)
    assert first.exceptAll(second).count() == 0
    assert first.count() == test.count()
    assert first.where((F.col("probability") < 0) | (F.col("probability") > 1)).count() == 0
    importance = models.feature_importance(model, spark).collect()
    assert len(importance) == 6
    assert sum(r["importance"] for r in importance) == pytest.approx(1.0, abs=1e-9)
    assert all(r["importance"] >= 0 for r in importance)


def test_forest_recovers_a_planted_signal(spark):
    rng = np.random.default_rng(3)
    n = 400
    x = rng.normal(size=(n, 6))
    label = (x[:, 1] > 0).astype(int)
    rows = [(i, None, *map(float, x[i]), int(label[i])) for i in range(n)]
    df = spark.createDataFrame(
        rows,
        "account_id long, month date, revenue double, profit double, support_cost double, "
        "margin double, active_users double, api_calls double, label int",
    )
    model = models.fit_forest(df)
    ranking = models.feature_importance(model, spark).collect()
    assert ranking[0]["feature"] == "profit"
    accuracy = models.predict_forest(model, df).where(F.col("prediction") == F.col("label")).count() / n
    assert accuracy > 0.9


def _planted(spark, n):
    """Made-up rows whose label follows from two features."""
    x = np.random.default_rng(5).normal(size=(n, 6))
    rows = [(i, None, *map(float, x[i]), int(x[i, 1] + x[i, 3] > 0)) for i in range(n)]
    return spark.createDataFrame(rows, "account_id long, month date, " + ", ".join(f"{f} double" for f in models.FEATURES) + ", label int")


def test_forest_does_not_depend_on_its_tasks(spark, monkeypatch):
    monkeypatch.setattr(forest, "BLOCK_ROWS", 100)
    df = _planted(spark, 600)
    few, many = (models.fit_forest(df.repartition(p), partitions=p) for p in (1, 5))
    for name in ("feature", "cut", "share", "decrease"):
        assert np.array_equal(getattr(few, name), getattr(many, name))


def test_forest_takes_equal_rows_as_one_with_a_count(spark):
    df = _planted(spark, 50)
    copies = df.withColumn("copy", F.explode(F.sequence(F.lit(1), F.lit(40)))).drop("copy")
    thresholds = forest._thresholds(copies, models.FEATURES)
    rows = [r for block in forest._blocks(copies, models.FEATURES, "label", thresholds, 4).collect() for r in block["rows"]]
    assert len(rows) <= 50 and sum(r["n"] for r in rows) == 2000


def test_bootstrap_draws_follow_the_poisson_distribution():
    counts = np.repeat([1, 3, 40], 100_000)
    drawn = forest._poisson(np.random.default_rng(1), counts)
    for n in (1, 3, 40):
        assert drawn[counts == n].mean() == pytest.approx(n, rel=0.02)
        assert drawn[counts == n].var() == pytest.approx(n, rel=0.03)


def test_drawing_by_table_equals_counting_the_steps():
    copies = np.random.default_rng(3).integers(1, 5, 50_000)
    for counts in (copies, np.ones(50_000, int)):
        numbers = np.frombuffer(np.random.default_rng(4).bytes(4 * int(counts.sum())), np.uint32)
        single = (numbers[:, None] >= forest.POISSON_STEPS).sum(axis=1)
        assert np.array_equal(forest._drawn_singly(np.random.default_rng(4), counts), np.add.reduceat(single, np.cumsum(counts) - counts))


@pytest.mark.parametrize("nodes", [1, 4, 32])
def test_each_row_is_asked_for_the_feature_of_its_node(nodes):
    rng = np.random.default_rng(5)
    bins, node = rng.integers(0, forest.BINS, (6, 1000), np.uint8), rng.integers(0, nodes, 1000, np.uint8)
    feature = rng.integers(0, 6, nodes)
    assert forest._asked(bins, node, feature).tolist() == [bins[feature[n], row] for row, n in enumerate(node)]


def test_best_split_equals_brute_force():
    counts = np.random.default_rng(2).integers(0, 9, (4, forest.CANDIDATES, forest.BINS, 2)).astype(float)
    counts[:, 1] = counts[:, 0, ::-1]
    found = forest._splits(counts, np.tile([3, 5], (4, 1)))
    gini = lambda n: 1 - ((n / n.sum()) ** 2).sum()
    for node in range(4):
        gains = {}
        for c, feature in enumerate((3, 5)):
            for cut in range(forest.BINS - 1):
                left, right = counts[node, c, : cut + 1].sum(0), counts[node, c, cut + 1 :].sum(0)
                if left.sum() and right.sum():
                    whole = left + right
                    gains[feature, cut] = gini(whole) - (left.sum() * gini(left) + right.sum() * gini(right)) / whole.sum()
        assert found["gain"][node] == pytest.approx(max(gains.values()))
        assert gains[found["feature"][node], found["cut"][node]] == pytest.approx(max(gains.values()))


def test_split_of_heavily_repeated_rows(spark, monkeypatch):
    """One row repeated many times is split exactly and expanded in chunks."""
    monkeypatch.setattr(models, "SPLIT_CHUNK", 7)
    row = (1, None, 1.0, 1.0, 1.0, 0.5, 1.0, 1.0, 1)
    others = [(i, None, float(i), 0.0, 0.0, 0.0, 0.0, 0.0, i % 2) for i in range(2, 30)]
    df = spark.createDataFrame(
        [row] * 50 + others,
        "account_id long, month date, revenue double, profit double, support_cost double, "
        "margin double, active_users double, api_calls double, label int",
    )
    split = models.stratified_split(df)
    n = df.count()
    counts = {(r["label"], r["split"]): r["count"] for r in split.groupBy("label", "split").count().collect()}
    assert split.count() == n
    assert counts.get((0, "test"), 0) + counts.get((1, "test"), 0) == math.ceil(0.25 * n)
    ones = 50 + sum(1 for o in others if o[-1] == 1)
    assert counts[(1, "test")] - (math.ceil(0.25 * n) * ones) // n in (0, 1)
    assert split.drop("split").exceptAll(df).count() == 0 and df.exceptAll(split.drop("split")).count() == 0


def test_report_agrees_with_mllib_evaluator(spark, features):
    from pyspark.ml.evaluation import MulticlassClassificationEvaluator

    predictions = features.withColumn("prediction", (F.col("margin") < 0).cast("double")).withColumn(
        "label", F.col("label").cast("double")
    )
    ours = {r["row_name"]: r for r in models.classification_report(predictions).collect()}
    evaluator = MulticlassClassificationEvaluator(labelCol="label", predictionCol="prediction")
    assert ours["accuracy"]["f1"] == pytest.approx(evaluator.evaluate(predictions, {evaluator.metricName: "accuracy"}))
    assert ours["weighted avg"]["precision"] == pytest.approx(
        evaluator.evaluate(predictions, {evaluator.metricName: "weightedPrecision"})
    )
    assert ours["weighted avg"]["recall"] == pytest.approx(
        evaluator.evaluate(predictions, {evaluator.metricName: "weightedRecall"})
    )
