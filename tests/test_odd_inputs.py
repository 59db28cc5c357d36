"""Every job over the odd copy of the tables: NULLs, repeated rows and repeated keys."""

from __future__ import annotations

import pytest

from marginlens.__main__ import available_jobs, main
from marginlens.plans.pipeline import ValidationFailed

# Fitting models over this copy is covered elsewhere; it only repeats the slow part.
SKIPPED = {
    "fit_logistic",
    "fit_forest",
    "predict_deterioration",
    "feature_importance",
    "train_evaluate_logistic",
    "train_evaluate_forest",
    "train_evaluate_forest_with_ranking",
}
# A NULL account cannot be stored, so jobs that store the fact must refuse.
STORING = {"store_profitability_fact", "export_fact_csv", "run_profitability_reports"}


@pytest.mark.parametrize("name", sorted(set(available_jobs()) - SKIPPED))
def test_job_over_odd_rows(spark, odd, name):
    job = available_jobs()[name]
    if name in STORING:
        with pytest.raises(ValidationFailed) as failure:
            job(spark, odd).collect()
        assert any("null_key" in v for v in failure.value.violations)
        return
    df = job(spark, odd)
    df.write.format("noop").mode("overwrite").save()


def test_cli_lists_and_runs(spark, sf0001, scratch, capsys):
    assert main(["--list"]) == 0
    assert "top_accounts" in capsys.readouterr().out
    out = f"{scratch}/top"
    assert main(["top_accounts", sf0001, "--out", out]) == 0
    assert spark.read.parquet(out).count() == 10
