"""Laws that the results of model, tuning and loading jobs keep on any history."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F
from aerolag.plans import model_jobs, report_jobs


def test_errors_by_group_add_up_to_the_test_error(spark, small_dir):
    total = model_jobs.delay_regression_eval(spark, small_dir).first()
    groups = model_jobs.delay_error_by_group(spark, small_dir).collect()
    assert {g["column_name"] for g in groups} == set(model_jobs.ERROR_GROUPS)
    for column in model_jobs.ERROR_GROUPS:
        own = [g for g in groups if g["column_name"] == column]
        assert sum(g["n_test"] for g in own) == total["n_test"]
        assert sum(g["n_test"] * g["rmse"] ** 2 for g in own) / total["n_test"] == pytest.approx(total["rmse"] ** 2)
    assert all(g["rmse"] >= abs(g["mean_error"]) - 1e-9 for g in groups)


def test_each_year_is_tested_on_all_before_it(spark, small_dir):
    rows = sorted(model_jobs.year_ahead_backtest(spark, small_dir).collect())
    assert len(rows) >= 2
    for before, row in zip(rows, rows[1:]):
        assert row["n_train"] == before["n_train"] + before["n_test"]
    # Without the last year, the years before it keep their rows.
    shorter = tempfile.mkdtemp(prefix="history-")
    history = spark.read.parquet(os.path.join(small_dir, "ontime.parquet"))
    history.where(F.col("Year") < rows[-1]["Year"]).write.parquet(os.path.join(shorter, "ontime.parquet"))
    again = sorted(model_jobs.year_ahead_backtest(spark, shorter).collect())
    assert [tuple(r)[:3] for r in again] == [tuple(r)[:3] for r in rows[:-1]]
    assert [r["rmse"] for r in again] == pytest.approx([r["rmse"] for r in rows[:-1]])


def test_penalty_grid_chooses_the_lowest_error(spark, small_dir):
    rows = model_jobs.regularized_regression_grid(spark, small_dir).collect()
    assert len(rows) == len(model_jobs.REG_PARAMS) * len(model_jobs.ELASTIC_NETS)
    (chosen,) = [r for r in rows if r["chosen"]]
    assert chosen["rmse"] == min(r["rmse"] for r in rows)


def test_cross_validated_grid_chooses_and_tests_one_setting(spark, small_dir):
    rows = model_jobs.cv_grid_search(spark, small_dir, folds=2).collect()
    assert [(r["reg_param"], r["elastic_net"]) for r in rows] == [(a, b) for a in model_jobs.REG_PARAMS for b in model_jobs.ELASTIC_NETS]
    (chosen,) = [r for r in rows if r["chosen"]]
    assert chosen["mean_rmse"] == min(r["mean_rmse"] for r in rows)
    assert all((r["test_rmse"] is None) != r["chosen"] for r in rows)
    assert len({r["mean_rmse"] for r in rows if r["reg_param"] == 0}) == 1


def test_quantiles_lie_within_their_rank_error(spark, small_dir):
    delays = report_jobs.distinct_history(spark, small_dir).where("ArrDelay is not null").select("UniqueCarrier", "ArrDelay").toPandas()
    rows = report_jobs.delay_quantiles_by_carrier(spark, small_dir).collect()
    names = [c for c in rows[0].asDict() if c.startswith("p")]
    assert len(names) == 3
    for r in rows:
        own = delays.ArrDelay[delays.UniqueCarrier == r["UniqueCarrier"]]
        for name, share in zip(names, (0.5, 0.9, 0.99)):
            if len(own):
                assert (own < r[name]).mean() - 0.01 <= share <= (own <= r[name]).mean() + 0.01


def test_folds_cover_every_row_once(spark, small_dir):
    rows = model_jobs.cross_validated_regression(spark, small_dir).collect()
    folds, (summary,) = [r for r in rows if r["fold"] is not None], [r for r in rows if r["fold"] is None]
    n = sum(r["n_test"] for r in folds)
    assert n > 0 and all(r["n_train"] + r["n_test"] == n for r in folds)
    assert summary["rmse"] == pytest.approx(sum(r["rmse"] for r in folds) / len(folds))


def test_forest_importances_are_shares(spark, small_dir):
    rows = model_jobs.forest_feature_importance(spark, small_dir).collect()
    values = [r["importance"] for r in sorted(rows, key=lambda r: r["rank"])]
    assert values == sorted(values, reverse=True) and sum(values) == pytest.approx(1.0)


@pytest.mark.parametrize("job", [model_jobs.random_forest_delay, model_jobs.gbt_delay])
def test_trees_beat_the_mean(spark, small_dir, job):
    row = job(spark, small_dir).first()
    assert row["rmse"] < row["baseline_rmse"]
