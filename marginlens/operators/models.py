"""Training data, features, an exact stratified split, and the deterioration models.

The label says whether an account's recent margin is negative or fell more
than five points against its history.  One label is copied to all of an
account's months, the split is by row, and the features include the recent
months that define the label, so held-out scores overstate forecast skill.

Models are fitted on executors, the logistic one by MLlib; the driver holds only
the fitted coefficients or trees.  Scoring with the logistic model is a plain
column expression, so it stays inside whole-stage code generation.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marginlens.functions.money import ratio
from marginlens.session import materialize
from marginlens.operators import forest
from marginlens.operators.reports import deterioration_labels

FEATURES = ("revenue", "profit", "support_cost", "margin", "active_users", "api_calls")
TRACE = ("account_id", "month")
TRAINING_VIEW = "ml_account_training_data"

# Stratified split: rows are ordered inside each class by a seeded hash; hash
# ranges form ordered buckets so exact ranks need no single-task window.
SPLIT_BUCKET_BITS = 12
# Identical rows are ranked once and expand in chunks of this many copies.
SPLIT_CHUNK = 100_000

# Random forest defaults.
FOREST_TREES = 200
FOREST_DEPTH = 6
FOREST_PARTITIONS = 48


def training_data(fact: DataFrame, usage_metrics: DataFrame, labels: DataFrame | None = None) -> DataFrame:
    """Every stored fact row with its month's usage and its account's label.

    Repeated usage rows for an account-month repeat the fact row; a fact row
    with no usage keeps NULL usage.  Accounts without recent rows get a NULL
    label, copied to all their months.
    """
    labels = deterioration_labels(fact) if labels is None else labels
    usage = usage_metrics.select(
        "account_id", F.col("usage_month").alias("month"), "active_users", "api_calls"
    )
    return (
        fact.join(usage, ["account_id", "month"], "left")
        .join(labels, "account_id", "left")
        .select(
            "account_id",
            "month",
            "revenue",
            "profit",
            "support_cost",
            ratio("profit", "revenue").alias("margin"),
            "active_users",
            "api_calls",
            "deteriorating_label",
        )
    )


def register_training_view(training: DataFrame, name: str = TRAINING_VIEW) -> None:
    """Make the training set queryable by SQL under ``name``."""
    training.createOrReplaceTempView(name)


def feature_columns(df: DataFrame) -> list[Column]:
    """The six features as doubles, NULL replaced by 0.0, unscaled."""
    return [F.coalesce(F.col(f).cast("double"), F.lit(0.0)).alias(f) for f in FEATURES]


def prepare_features(training: DataFrame) -> DataFrame:
    """Labelled rows only (a NULL label is dropped, never filled), with numeric features."""
    return training.where(F.col("deteriorating_label").isNotNull()).select(
        *TRACE, *feature_columns(training), F.col("deteriorating_label").cast("int").alias("label")
    )


def _largest_remainder(counts: dict[int, int], test_size) -> dict[int, int]:
    """Test rows per class: floor shares of ceil(test_size × n), rest by largest remainder."""
    n = sum(counts.values())
    frac = Fraction(str(test_size))
    t = -((-frac.numerator * n) // frac.denominator)
    quotas = {c: (t * k) // n for c, k in counts.items()}
    remainders = {c: (t * k) % n for c, k in counts.items()}
    missing = t - sum(quotas.values())
    for c in sorted(counts, key=lambda c: (-remainders[c], c))[:missing]:
        quotas[c] += 1
    return quotas


def stratified_split(features: DataFrame, test_size=0.25, seed: int = 42, label: str = "label") -> DataFrame:
    """Tag every row 'train' or 'test' with exact, class-proportional test sizes.

    With n rows and n_c of class c, the test set has ceil(test_size × n) rows,
    shared as floor(t × n_c / n) per class plus one each to the largest
    remainders (ties to the smaller label).  Inside a class, rows go to test in
    the order of a seeded hash of their values, so the split is the same for
    any partitioning or row order.

    Identical rows are first collapsed to one row with a count, so even a row
    repeated a huge number of times is ranked as one entry.  Ranks come from
    per-bucket counts (a small table) plus running counts inside each hash
    bucket; each collapsed row then sends its first ``quota − start`` copies to
    test and expands back to its original multiplicity.
    """
    columns = features.columns
    distinct = features.groupBy(*columns).agg(F.count(F.lit(1)).alias("_k"))
    h = F.xxhash64(F.lit(seed), *[F.col(c) for c in columns])
    # The collapsed rows are read three times below; write them once.
    keyed = materialize(
        distinct.withColumn("_h", h).withColumn("_b", F.shiftright(F.col("_h"), 64 - SPLIT_BUCKET_BITS))
    )
    bucket_counts = keyed.groupBy(label, "_b").agg(F.sum("_k").alias("_n"))
    class_counts = {
        r[label]: r["n"] for r in bucket_counts.groupBy(label).agg(F.sum("_n").alias("n")).collect()
    }
    if not class_counts:
        return features.withColumn("split", F.lit(None).cast("string"))
    quotas = _largest_remainder(class_counts, test_size)
    quota = F.lit(0)
    for c in sorted(quotas):
        quota = F.when(F.col(label) == F.lit(c), F.lit(quotas[c])).otherwise(quota)

    offsets = bucket_counts.withColumn(
        "_offset",
        F.sum("_n").over(Window.partitionBy(label).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)),
    ).select(label, "_b", F.coalesce("_offset", F.lit(0)).alias("_offset"))
    before = (
        Window.partitionBy(label, "_b")
        .orderBy("_h", *columns)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    ranked = keyed.join(F.broadcast(offsets), [label, "_b"]).withColumn(
        "_start", F.col("_offset") + F.coalesce(F.sum("_k").over(before), F.lit(0))
    )
    to_test = F.least(F.greatest(quota - F.col("_start"), F.lit(0)), F.col("_k"))
    ranked = ranked.withColumn("_test", to_test).select(*columns, "_h", "_k", "_test")
    return _expand_copies(ranked, columns)


def _copies(count: Column, tests: Column) -> Column:
    """``tests`` copies tagged 'test' then the rest 'train', as an array (bounded by the caller)."""
    return F.explode(
        F.concat(
            F.array_repeat(F.lit("test"), tests.cast("int")),
            F.array_repeat(F.lit("train"), (count - tests).cast("int")),
        )
    ).alias("split")


def _expand_copies(ranked: DataFrame, columns: list[str]) -> DataFrame:
    """Give every collapsed row back its multiplicity, in bounded pieces.

    Every row is cut into chunks of at most SPLIT_CHUNK copies, spread over tasks
    by a shuffle and expanded there, so no task or array ever holds a whole hot
    group.
    """
    chunk = F.lit(SPLIT_CHUNK)
    pieces = ranked.withColumn(
        "_c", F.explode(F.sequence(F.lit(0).cast("long"), F.floor((F.col("_k") - 1) / chunk).cast("long")))
    ).withColumn("_lo", F.col("_c") * chunk)
    pieces = pieces.withColumns(
        {
            "_size": F.least(F.col("_k") - F.col("_lo"), chunk),
            "_ct": F.least(F.greatest(F.col("_test") - F.col("_lo"), F.lit(0)), F.least(F.col("_k") - F.col("_lo"), chunk)),
        }
    ).repartition("_h", "_c")
    return pieces.select(*columns, _copies(F.col("_size"), F.col("_ct")))


def _assembled(df: DataFrame) -> DataFrame:
    return VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(df)


def require_two_classes(df: DataFrame, label: str = "label") -> None:
    classes = df.select(label).distinct().limit(3).count()
    if classes < 2:
        raise ValueError("cannot fit a classifier: the rows hold fewer than two label classes")


def fit_logistic(train: DataFrame, c: float = 1.0) -> LogisticRegressionModel:
    """L2-penalised logistic regression on the six raw features.

    Minimises ½|w|² + C Σ log-loss with an unpenalised intercept.  MLlib
    minimises (1/n) Σ log-loss + (λ/2)|w|², so λ = 1 / (C n); with
    ``standardization=False`` the penalty applies to the raw coefficients.
    """
    require_two_classes(train)
    n = train.count()
    lr = LogisticRegression(
        featuresCol="features",
        labelCol="label",
        family="binomial",
        maxIter=1000,
        tol=1e-12,
        regParam=1.0 / (c * n),
        elasticNetParam=0.0,
        standardization=False,
        fitIntercept=True,
    )
    return lr.fit(_assembled(train))


def coefficients(model: LogisticRegressionModel, spark) -> DataFrame:
    """One row per coefficient: the six features and the intercept."""
    rows = [(f, float(w)) for f, w in zip(FEATURES, model.coefficients.toArray())]
    rows.append(("intercept", float(model.intercept)))
    return spark.createDataFrame(rows, "feature string, coefficient double")


def logistic_probability(model: LogisticRegressionModel, features: DataFrame) -> Column:
    """P(y = 1) as a column expression over the feature columns of ``features``."""
    score = F.lit(float(model.intercept))
    for name, weight in zip(FEATURES, model.coefficients.toArray()):
        score = score + F.lit(float(weight)) * F.col(name)
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-score))


def predict_logistic(model: LogisticRegressionModel, features: DataFrame, keep=TRACE + ("label",)) -> DataFrame:
    p = logistic_probability(model, features)
    return features.select(
        *keep, p.alias("probability"), F.when(p > 0.5, 1).otherwise(0).cast("int").alias("prediction")
    )


def predict_deterioration(model: LogisticRegressionModel, training: DataFrame) -> DataFrame:
    """Score every training row, labelled or not, with the logistic model."""
    features = training.select(*TRACE, *feature_columns(training), "deteriorating_label")
    return predict_logistic(model, features, keep=TRACE + ("deteriorating_label",))


def fit_forest(train: DataFrame, seed: int = 42, partitions: int = FOREST_PARTITIONS) -> forest.Forest:
    """200 Gini trees of depth ≤ 6 on bootstrap samples, 2 candidate features per split.

    The same rows and ``seed`` give the same trees in any order and partitioning.
    """
    require_two_classes(train)
    return forest.fit(train, FEATURES, "label", FOREST_TREES, FOREST_DEPTH, seed, partitions)


def predict_forest(model: forest.Forest, features: DataFrame) -> DataFrame:
    """Mean class-1 share over the trees, and prediction 1 when it exceeds 0.5."""
    scored = forest.predict(model, features, FEATURES, (*TRACE, "label"))
    return scored.withColumn("prediction", F.when(F.col("probability") > 0.5, 1).otherwise(0).cast("int"))


def feature_importance(model: forest.Forest, spark) -> DataFrame:
    """The six features ranked by the forest's normalised Gini importance."""
    rows = [(f, float(v)) for f, v in zip(FEATURES, model.importances())]
    return spark.createDataFrame(rows, "feature string, importance double").orderBy(
        F.col("importance").desc(), F.col("feature")
    )


def _safe_div(a: Column, b: Column) -> Column:
    return F.when(b == 0, F.lit(0.0)).otherwise(a.cast("double") / b.cast("double"))


def classification_report(predictions: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """Per-class precision, recall, F1 and support, accuracy, macro and weighted means.

    One aggregate pass counts the confusion matrix; the five report rows are
    column arithmetic on it.  A zero denominator gives 0.
    """
    y, p = F.col(label), F.col(prediction)
    counts = predictions.agg(
        F.count_if((y == 1) & (p == 1)).alias("tp"),
        F.count_if((y == 0) & (p == 1)).alias("fp"),
        F.count_if((y == 1) & (p == 0)).alias("fn"),
        F.count_if((y == 0) & (p == 0)).alias("tn"),
    )
    tp, fp, fn, tn = (F.col(c) for c in ("tp", "fp", "fn", "tn"))

    def scores(tp_: Column, fp_: Column, fn_: Column) -> tuple[Column, Column, Column]:
        precision = _safe_div(tp_, tp_ + fp_)
        recall = _safe_div(tp_, tp_ + fn_)
        f1 = F.when(precision + recall == 0, F.lit(0.0)).otherwise(
            2 * precision * recall / (precision + recall)
        )
        return precision, recall, f1

    p0, r0, f0 = scores(tn, fn, fp)
    p1, r1, f1 = scores(tp, fp, fn)
    s0, s1 = tn + fp, tp + fn
    n = s0 + s1

    def weighted(a: Column, b: Column) -> Column:
        return F.when(n == 0, F.lit(0.0)).otherwise((a * s0 + b * s1) / n)

    null = F.lit(None).cast("double")
    rows = [
        ("0", p0, r0, f0, s0),
        ("1", p1, r1, f1, s1),
        ("accuracy", null, null, _safe_div(tp + tn, n), n),
        ("macro avg", (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1) / 2, n),
        ("weighted avg", weighted(p0, p1), weighted(r0, r1), weighted(f0, f1), n),
    ]
    structs = [
        F.struct(
            F.lit(name).alias("row_name"),
            pr.cast("double").alias("precision"),
            rc.cast("double").alias("recall"),
            f.cast("double").alias("f1"),
            s.cast("bigint").alias("support"),
        )
        for name, pr, rc, f, s in rows
    ]
    return counts.select(F.explode(F.array(*structs)).alias("r")).select("r.*")
