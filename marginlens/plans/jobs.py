"""Jobs over the input tables or a lasting store: each reads what it needs and returns a DataFrame.

These are the entry points a scheduler or notebook calls.  Each takes a
``SparkSession`` and where the tables are: a folder holding ``<table>.parquet`` for
the six inputs, or a :class:`~marginlens.sources.store.TableStore`.  Over a store,
reports, training and reconciliation read the stored fact.  Over a folder they derive
the same values from the inputs, so that a report needs no load step before it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marginlens.operators import fact as fact_ops
from marginlens.operators import backtest, billing, cleaning, forecast, matching, models, portfolio, quality, reconcile, reports
from marginlens.plans import accounts, pipeline
from marginlens.schemas import FACT_TABLE
from marginlens.session import materialize, work_folder
from marginlens.sources.store import TableStore
from marginlens.sources.tables import read_inputs, read_table


Source = str | TableStore


def _inputs(spark: SparkSession, folder: Source, *tables: str) -> list[DataFrame]:
    return [read_table(spark, t, folder) for t in tables]


def profitability(spark: SparkSession, folder: Source) -> DataFrame:
    """The exact profitability fact built from the inputs."""
    invoices, support, subs, plans = _inputs(
        spark, folder, "invoices", "support_costs", "subscriptions", "plans"
    )
    return fact_ops.account_profitability(invoices, support, subs, plans)


def fact(spark: SparkSession, folder: Source) -> DataFrame:
    """The fact as a store holds it, or derived from a folder's inputs."""
    if isinstance(folder, TableStore):
        return read_table(spark, FACT_TABLE, folder)
    return fact_ops.stored_fact(profitability(spark, folder))


def _valid_inputs(spark: SparkSession, folder: Source, *tables: str) -> list[DataFrame]:
    """Inputs without the rows that ``clean_refresh`` sets aside; a store holds only such."""
    if isinstance(folder, TableStore):
        return _inputs(spark, folder, *tables)
    inputs = read_inputs(spark, folder)
    return [cleaning.kept(t, cleaning.screen(t, inputs)) for t in tables]


def valid_fact(spark: SparkSession, folder: Source) -> DataFrame:
    """The fact over valid rows only, the one that ``clean_refresh`` stores."""
    if isinstance(folder, TableStore):
        return fact(spark, folder)
    valid = _valid_inputs(spark, folder, "invoices", "support_costs", "subscriptions", "plans")
    return fact_ops.stored_fact(fact_ops.account_profitability(*valid))


# Building the fact


def monthly_revenue(spark: SparkSession, folder: Source) -> DataFrame:
    """Billed revenue per account and exact billing date."""
    return fact_ops.monthly_revenue(read_table(spark, "invoices", folder))


def monthly_support(spark: SparkSession, folder: Source) -> DataFrame:
    """Support cost per account and support month."""
    return fact_ops.monthly_support(read_table(spark, "support_costs", folder))


def monthly_discounts(spark: SparkSession, folder: Source) -> DataFrame:
    """List-price discount charged against every invoiced account-month."""
    invoices, subs, plans = _inputs(spark, folder, "invoices", "subscriptions", "plans")
    return fact_ops.monthly_discounts(invoices, subs, plans)


def account_profitability(spark: SparkSession, folder: Source) -> DataFrame:
    """Exact revenue, support, discount, profit and margin per invoiced account-month."""
    return profitability(spark, folder)


def check_fact_conformance(spark: SparkSession, folder: Source) -> DataFrame:
    """Fact rows that cannot be stored: NULL account or a value overflowing its two-place type."""
    return fact_ops.fact_conformance(profitability(spark, folder))


# Reports


def account_totals(spark: SparkSession, folder: Source) -> DataFrame:
    """All-time revenue, profit and margin per account."""
    return reports.account_totals(fact(spark, folder))


def top_accounts(spark: SparkSession, folder: Source) -> DataFrame:
    """The ten accounts with the highest total profit."""
    return reports.top_accounts(fact(spark, folder))


def bottom_accounts(spark: SparkSession, folder: Source) -> DataFrame:
    """The ten accounts with the lowest total profit."""
    return reports.bottom_accounts(fact(spark, folder))


def margin_leakage(spark: SparkSession, folder: Source) -> DataFrame:
    """Accounts with above-average revenue but a margin below ten percent."""
    return reports.margin_leakage(fact(spark, folder))


def support_pressure(spark: SparkSession, folder: Source) -> DataFrame:
    """The ten accounts with the highest support cost per unit of revenue."""
    return reports.support_pressure(fact(spark, folder))


def low_margin_months(spark: SparkSession, folder: Source) -> DataFrame:
    """Every account-month whose stored margin is below five percent."""
    return reports.low_margin_months(fact(spark, folder))


def account_strategy(spark: SparkSession, folder: Source) -> DataFrame:
    """Every account sorted into Grow, Maintain or Fix or Exit."""
    return reports.account_strategy(fact(spark, folder))


def recent_performance(spark: SparkSession, folder: Source) -> DataFrame:
    """Revenue, profit and margin per account over the latest months."""
    return reports.recent_performance(fact(spark, folder))


def historical_performance(spark: SparkSession, folder: Source, as_of: dt.date | None = None) -> DataFrame:
    """Revenue, profit and margin before three months ahead of ``as_of`` (default today)."""
    return reports.historical_performance(fact(spark, folder), as_of)


def margin_trend(spark: SparkSession, folder: Source) -> DataFrame:
    """Recent against historical margin for every recently active account."""
    return reports.margin_trend(fact(spark, folder))


def recent_status(spark: SparkSession, folder: Source) -> DataFrame:
    """Urgent Risk, Watch Closely or Healthy by recent margin."""
    return reports.recent_status(fact(spark, folder))


def deterioration_labels(spark: SparkSession, folder: Source) -> DataFrame:
    """The deterioration label of every recently active account."""
    return reports.deterioration_labels(fact(spark, folder))


def lapsed_accounts(spark: SparkSession, folder: Source) -> DataFrame:
    """Accounts billed in the past but not in the latest months."""
    return reports.lapsed_accounts(fact(spark, folder))


def account_scorecard(spark: SparkSession, folder: Source) -> DataFrame:
    """One row per customer with totals, strategy, trend, status and label."""
    return reports.account_scorecard(fact(spark, folder), read_table(spark, "accounts", folder))


def segment_profitability(spark: SparkSession, folder: Source) -> DataFrame:
    """All-time revenue, profit and margin by region and industry."""
    return reports.segment_profitability(fact(spark, folder), read_table(spark, "accounts", folder))


def monthly_portfolio_summary(spark: SparkSession, folder: Source) -> DataFrame:
    """Portfolio totals per billing date, with the count of low-margin accounts."""
    return reports.monthly_portfolio_summary(fact(spark, folder))


def account_margin_quantiles(spark: SparkSession, folder: Source) -> DataFrame:
    """Approximate quantiles of the all-time account margin."""
    return reports.account_margin_quantiles(fact(spark, folder))


def approx_invoiced_accounts_per_month(spark: SparkSession, folder: Source) -> DataFrame:
    """Approximate distinct invoiced accounts per calendar month."""
    return reports.approx_invoiced_accounts_per_month(read_table(spark, "invoices", folder))


def account_lifetime(spark: SparkSession, folder: Source) -> DataFrame:
    """First and last billing date, months billed and lifetime value per account."""
    return reports.account_lifetime(fact(spark, folder))


def cohort_profitability(spark: SparkSession, folder: Source) -> DataFrame:
    """Revenue, profit and margin by signup-year cohort and billing year."""
    return reports.cohort_profitability(fact(spark, folder), read_table(spark, "accounts", folder))


def plan_profitability(spark: SparkSession, folder: Source) -> DataFrame:
    """All-time revenue, profit and margin of the accounts on each plan."""
    subs, plans = _inputs(spark, folder, "subscriptions", "plans")
    return reports.plan_profitability(fact(spark, folder), subs, plans)


def usage_margin_bands(spark: SparkSession, folder: Source) -> DataFrame:
    """Revenue, profit and margin of account-months by band of active users."""
    return reports.usage_margin_bands(fact(spark, folder), read_table(spark, "usage_metrics", folder))


def revenue_movements(spark: SparkSession, folder: Source) -> DataFrame:
    """Each month's change in revenue by new, returned, growing, shrinking and lost customers."""
    return portfolio.revenue_movements(materialize(valid_fact(spark, folder)))


def status_transitions(spark: SparkSession, folder: Source) -> DataFrame:
    """How customers move between Healthy, Watch Closely and Urgent Risk, month by month."""
    return portfolio.status_transitions(materialize(valid_fact(spark, folder)))


def churn_survival(spark: SparkSession, folder: Source) -> DataFrame:
    """How long customers on monthly and annual contracts stay."""
    (accounts,) = _valid_inputs(spark, folder, "accounts")
    return portfolio.churn_survival(materialize(valid_fact(spark, folder)), accounts)


def profit_concentration(spark: SparkSession, folder: Source) -> DataFrame:
    """How few customers earn most of the profit, and what the loss-making ones take from it."""
    return portfolio.profit_concentration(materialize(valid_fact(spark, folder)))


def margin_rollup(spark: SparkSession, folder: Source) -> DataFrame:
    """Margin by region, industry and plan in every combination, with subtotals."""
    accounts, subs = _valid_inputs(spark, folder, "accounts", "subscriptions")
    return portfolio.margin_rollup(valid_fact(spark, folder), accounts, subs)


def duplicate_accounts(spark: SparkSession, folder: Source) -> DataFrame:
    """Accounts that may be the same company as an earlier one, by their names."""
    return matching.duplicate_accounts(read_table(spark, "accounts", folder))


# Integrity checks


def check_not_null(spark: SparkSession, folder: Source) -> DataFrame:
    """NULL counts of every required input column."""
    return quality.check_not_null(read_inputs(spark, folder))


def check_primary_keys(spark: SparkSession, folder: Source) -> DataFrame:
    """Repeated key values in each input."""
    return quality.check_primary_keys(read_inputs(spark, folder))


def check_foreign_keys(spark: SparkSession, folder: Source) -> DataFrame:
    """Rows whose account or plan reference has no parent."""
    return quality.check_foreign_keys(read_inputs(spark, folder))


def check_domains(spark: SparkSession, folder: Source) -> DataFrame:
    """Values outside the allowed sets and ranges."""
    return quality.check_domains(read_inputs(spark, folder))


def validation_summary(spark: SparkSession, folder: Source) -> DataFrame:
    """Every input rule with its violation count: the gate before a reload writes."""
    return quality.validation_summary(read_inputs(spark, folder))


def quarantine_invalid_rows(spark: SparkSession, folder: Source) -> DataFrame:
    """Every input row that breaks a rule, with the rule, written to the store's table ``invalid_rows``."""
    store = folder if isinstance(folder, TableStore) else scratch_store(spark)
    return pipeline.quarantine_invalid_rows(store, read_inputs(spark, folder))


# Reconciliation


def reconcile_fact_revenue(spark: SparkSession, folder: Source) -> DataFrame:
    """Revenue of the stored fact against invoices per billing date; a folder's fact is stored first."""
    invoices = read_table(spark, "invoices", folder)
    if isinstance(folder, TableStore):
        return reconcile.reconcile_fact_revenue(invoices, fact(spark, folder))
    store = scratch_store(spark)
    store.replace({FACT_TABLE: fact(spark, folder)})
    return reconcile.reconcile_fact_revenue(invoices, fact(spark, store))


def unbilled_support_months(spark: SparkSession, folder: Source) -> DataFrame:
    """Support incurred in account-months without an invoice."""
    support, invoices = _inputs(spark, folder, "support_costs", "invoices")
    return reconcile.unbilled_support_months(support, invoices)


def multi_subscription_accounts(spark: SparkSession, folder: Source) -> DataFrame:
    """Accounts whose several priced subscriptions each add a discount."""
    subs, plans = _inputs(spark, folder, "subscriptions", "plans")
    return reconcile.multi_subscription_accounts(subs, plans)


# Stored tables


def scratch_store(spark: SparkSession) -> TableStore:
    """A new, empty table store under the session's shared checkpoint folder."""
    return TableStore(spark, work_folder(spark, "store"))


def _store_fact(spark: SparkSession, folder: Source, store: TableStore) -> DataFrame:
    invoices, support, subs, plans = _inputs(
        spark, folder, "invoices", "support_costs", "subscriptions", "plans"
    )
    return pipeline.store_profitability_fact(store, invoices, support, subs, plans)


def store_profitability_fact(spark: SparkSession, folder: Source) -> DataFrame:
    """Build, check and store the two-place fact in a new store; returns the stored table."""
    return _store_fact(spark, folder, scratch_store(spark))


def clean_refresh(spark: SparkSession, folder: Source) -> DataFrame:
    """Store the valid rows of every input, set the others aside and return the fact of the valid ones."""
    return pipeline.clean_refresh(scratch_store(spark), read_inputs(spark, folder))


def merge_duplicate_accounts(spark: SparkSession, folder: Source) -> DataFrame:
    """Make one account of those registered under one name, and judge each such company as a whole.

    A given store is changed; from a folder a new store is filled first.
    """
    if isinstance(folder, TableStore):
        return accounts.merge_duplicate_accounts(folder)
    store = scratch_store(spark)
    pipeline.clean_refresh(store, read_inputs(spark, folder))
    return accounts.merge_duplicate_accounts(store)


def deterioration_causes(spark: SparkSession, folder: Source) -> DataFrame:
    """Whether support or discounts eat the falling margin of an account, over valid rows."""
    return reports.deterioration_causes(materialize(valid_fact(spark, folder)))


def export_fact_csv(spark: SparkSession, folder: Source) -> DataFrame:
    """Store the fact, export it as header CSV and return it read back from the files."""
    store = scratch_store(spark)
    _store_fact(spark, folder, store)
    return pipeline.export_fact_csv(store, work_folder(spark, "fact-csv"))


def run_profitability_reports(spark: SparkSession, folder: Source, as_of: dt.date | None = None) -> DataFrame:
    """Store the fact, then refresh all eleven report tables from it."""
    store = scratch_store(spark)
    _store_fact(spark, folder, store)
    return pipeline.run_profitability_reports(store, as_of)


# Training and evaluation


def training_set(spark: SparkSession, folder: Source) -> DataFrame:
    """Training rows from the fact, which is written once because rows and labels both read it."""
    stored = materialize(fact(spark, folder))
    return models.training_data(stored, read_table(spark, "usage_metrics", folder))


def training_data(spark: SparkSession, folder: Source) -> DataFrame:
    """The training set, also registered as the view ``ml_account_training_data``."""
    training = training_set(spark, folder)
    models.register_training_view(training)
    return training


def prepare_features(spark: SparkSession, folder: Source) -> DataFrame:
    """Labelled training rows as six numeric features and a label."""
    return models.prepare_features(training_set(spark, folder))


def stratified_split(spark: SparkSession, folder: Source) -> DataFrame:
    """Labelled rows tagged train or test with exact class-proportional sizes."""
    return models.stratified_split(prepare_features(spark, folder))


def _split(spark: SparkSession, folder: Source) -> DataFrame:
    """The split, written once: models fit and score from these files."""
    return materialize(stratified_split(spark, folder))


def fit_logistic(spark: SparkSession, folder: Source) -> DataFrame:
    """Coefficients of the logistic model fitted on every labelled row."""
    features = materialize(prepare_features(spark, folder))
    return models.coefficients(models.fit_logistic(features), spark)


def predict_deterioration(spark: SparkSession, folder: Source) -> DataFrame:
    """Every training row scored by the logistic model fitted on the labelled rows."""
    training = materialize(training_set(spark, folder))
    model = models.fit_logistic(models.prepare_features(training))
    return models.predict_deterioration(model, training)


def classification_report(spark: SparkSession, folder: Source) -> DataFrame:
    """The report for the rule 'deteriorating when the month's margin is negative'."""
    features = prepare_features(spark, folder)
    predictions = features.withColumn("prediction", (features["margin"] < 0).cast("int"))
    return models.classification_report(predictions)


def _forest(spark: SparkSession, folder: Source):
    split = _split(spark, folder)
    train = split.where(split["split"] == "train").drop("split")
    test = split.where(split["split"] == "test").drop("split")
    return models.fit_forest(train), test


def fit_forest(spark: SparkSession, folder: Source) -> DataFrame:
    """Forest predictions for the held-out rows."""
    model, test = _forest(spark, folder)
    return models.predict_forest(model, test)


def feature_importance(spark: SparkSession, folder: Source) -> DataFrame:
    """The six features ranked by the forest's impurity importance."""
    model, _ = _forest(spark, folder)
    return models.feature_importance(model, spark)


def train_evaluate_logistic(spark: SparkSession, folder: Source) -> DataFrame:
    """Fit the logistic model on the train rows and report on the held-out rows."""
    split = _split(spark, folder)
    train = split.where(split["split"] == "train").drop("split")
    test = split.where(split["split"] == "test").drop("split")
    model = models.fit_logistic(train)
    return models.classification_report(models.predict_logistic(model, test))


def train_evaluate_forest_with_ranking(spark: SparkSession, folder: Source) -> tuple[DataFrame, DataFrame]:
    """The forest's held-out report and its feature importance ranking."""
    model, test = _forest(spark, folder)
    report = models.classification_report(models.predict_forest(model, test))
    return report, models.feature_importance(model, spark)


FOREST_RANKING_VIEW = "forest_feature_importance"


def train_evaluate_forest(spark: SparkSession, folder: Source) -> DataFrame:
    """The forest's held-out report; its feature ranking is registered as a view alongside."""
    report, ranking = train_evaluate_forest_with_ranking(spark, folder)
    ranking.createOrReplaceTempView(FOREST_RANKING_VIEW)
    return report


#: Cutoffs of the forecast: from the first with three months of billing before it to the month after the last.
FIRST_CUTOFF, LAST_CUTOFF = dt.date(2022, 4, 1), dt.date(2025, 1, 1)
#: The latest cutoff whose outcome is known, and the last one whose labels end before it.
TEST_CUTOFF, TRAIN_UNTIL = dt.date(2024, 10, 1), dt.date(2024, 7, 1)
#: First month start at which the forecast is replayed; the first outcomes are known by then.
FIRST_REPLAY = dt.date(2022, 7, 1)
FORECAST_QUALITY_VIEW = "forecast_quality"


def forecast_training_data(spark: SparkSession, folder: Source) -> DataFrame:
    """What was known of every account at each past month, and whether its margin then deteriorated."""
    (usage,) = _valid_inputs(spark, folder, "usage_metrics")
    return forecast.training_rows(valid_fact(spark, folder), usage, FIRST_CUTOFF, LAST_CUTOFF)


def forecast_deterioration(spark: SparkSession, folder: Source) -> DataFrame:
    """How likely each account's margin deteriorates over the next three months; the test quality is a view alongside."""
    rows = materialize(forecast_training_data(spark, folder))
    predictions = forecast.forecast(rows, TRAIN_UNTIL, [TEST_CUTOFF, LAST_CUTOFF])
    forecast.forecast_quality(predictions.where(F.col("cutoff") == F.lit(TEST_CUTOFF))).createOrReplaceTempView(FORECAST_QUALITY_VIEW)
    return predictions


def forecast_backtest(spark: SparkSession, folder: Source) -> DataFrame:
    """How well the forecast would have done at every past month, next to the margin alone."""
    return backtest.forecast_backtest(forecast_training_data(spark, folder), FIRST_REPLAY, TEST_CUTOFF)


# Billing expectations


def expand_months(spark: SparkSession, folder: Source) -> DataFrame:
    """One row per subscription and month start of the billing period."""
    return billing.expand_months(read_table(spark, "subscriptions", folder))


def bill_subscriptions(spark: SparkSession, folder: Source) -> DataFrame:
    """The invoices the price list implies for every priced subscription-month."""
    subs, plans = _inputs(spark, folder, "subscriptions", "plans")
    return billing.bill_subscriptions(subs, plans)


def billing_leakage(spark: SparkSession, folder: Source) -> DataFrame:
    """Billed against expected per account and calendar month."""
    invoices, subs, plans = _inputs(spark, folder, "invoices", "subscriptions", "plans")
    return billing.billing_leakage(invoices, subs, plans)


def bill_overage(spark: SparkSession, folder: Source) -> DataFrame:
    """What accounts owe for users beyond those that their plans include."""
    usage, subs, plans = _inputs(spark, folder, "usage_metrics", "subscriptions", "plans")
    return billing.bill_overage(usage, subs, plans)


def billing_drift(spark: SparkSession, folder: Source) -> DataFrame:
    """Runs of consecutive months billed away from the price list."""
    invoices, subs, plans = _inputs(spark, folder, "invoices", "subscriptions", "plans")
    return billing.billing_drift(invoices, subs, plans)


def uncovered_billing(spark: SparkSession, folder: Source) -> DataFrame:
    """Periods in which an account was billed although no subscription was in force."""
    return billing.uncovered_billing(*_valid_inputs(spark, folder, "invoices", "subscriptions"))
