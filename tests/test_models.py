"""Feature preparation, least squares and metrics on hand-written rows, and model laws on the tables."""

from __future__ import annotations

import math
import os
import tempfile

import numpy as np
import pytest
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F

from aerolag.ml import examples as ex
from aerolag.ml import models as md
from aerolag.operators import cleaning
from aerolag.plans import model_jobs


def test_codes_rank_by_frequency_then_code_point(spark):
    train = spark.createDataFrame([("b",), ("a",), ("c",), ("c",), (None,)], "v string")
    prep = ex.fit_preparation(train, numeric=[], categorical=["v"])
    assert prep.labels["v"] == ["c", "a", "b"]
    test = spark.createDataFrame([("a",), ("b",), ("c",), ("z",), (None,)], "v string")
    codes = [r["v_code"] for r in prep.model.stages[0].transform(test).collect()]
    assert codes == [1.0, 2.0, 0.0, 3.0, 3.0]


def test_codes_from_counts_of_other_folds_are_those_of_their_rows(spark):
    rows = spark.createDataFrame([(0, "b"), (0, "b"), (0, "b"), (1, "a"), (1, "c"), (2, "c"), (2, None), (2, "b")], "fold int, v string")
    counts = ex.category_counts(rows, ["v"], by=["fold"])
    others = counts.where("fold != 0").groupBy("column_name", "value").agg(F.sum("n_rows").alias("n_rows"))
    found = ex.fit_preparation(rows.where("fold != 0"), [], ["v"], counts=others)
    assert found.labels == ex.fit_preparation(rows.where("fold != 0"), [], ["v"]).labels == {"v": ["c", "a", "b"]}


def test_means_fill_train_and_test_gaps_without_truncation(spark):
    train = spark.createDataFrame([(1,), (2,), (2,), (None,)], "x int")
    prep = ex.fit_preparation(train, numeric=["x"], categorical=[])
    assert prep.means["x"] == pytest.approx(5 / 3)
    test = spark.createDataFrame([(100,), (None,)], "x int")
    filled = [r["features"][0] for r in prep.transform(test).collect()]
    assert filled == [100.0, pytest.approx(5 / 3)]


def test_least_squares_recovers_exact_coefficients(spark):
    rows = [(Vectors.dense([0.0, 0.0]), 3.0), (Vectors.dense([1.0, 0.0]), 5.0), (Vectors.dense([0.0, 1.0]), 2.0),
            (Vectors.dense([2.0, 3.0]), 4.0)]
    model = md.fit_linear(spark.createDataFrame(rows, ["features", "ArrDelay"]))
    assert list(model.coefficients) == [pytest.approx(2.0), pytest.approx(-1.0)]
    assert model.intercept == pytest.approx(3.0)


def test_rmse(spark):
    scored = spark.createDataFrame([(1.0, 2.0), (2.0, 2.0), (3.0, 5.0)], "ArrDelay double, prediction double")
    assert md.regression_metrics(scored).rmse == pytest.approx(math.sqrt(5 / 3))


def test_empty_training_set_fails_clearly(spark):
    empty = spark.createDataFrame([], "features vector, ArrDelay double".replace("vector", "array<double>"))
    with pytest.raises(ValueError, match="empty"):
        md.fit_linear(empty)


@pytest.mark.parametrize("weights", [(1.0, 0.2), (0.8, 0.0), (-0.1, 0.5), (0.8,)])
def test_split_rejects_bad_weights(weights):
    with pytest.raises(ValueError):
        ex.check_weights(weights)


def test_split_is_repeatable_and_near_its_weight(spark, mid_dir):
    a = model_jobs.split_flights(spark, mid_dir)
    b = a.repartition(7)
    n = a.count()
    assert n >= 10_000
    share = a.where("side = 'train'").count() / n
    assert abs(share - 0.8) <= 0.01
    key = ["Date", "UniqueCarrier", "FlightNum", "Origin", "Dest", "TailNum", "CRSDepTime"]
    assert a.groupBy(*key, "side").count().exceptAll(b.groupBy(*key, "side").count()).count() == 0


def test_coefficients_equal_brute_force_least_squares(spark, small_dir):
    rows = ex.fit_rows(model_jobs.cleaned_history(spark, small_dir))
    prep = ex.fit_preparation(rows)
    data = ex.examples(prep.transform(rows), side_col=None).collect()
    x = np.array([r["features"] for r in data])
    y = np.array([r["label"] for r in data])
    design = np.hstack([np.ones((len(x), 1)), x])
    expected, *_ = np.linalg.lstsq(design, y, rcond=None)
    got = {r["term"]: r["coefficient"] for r in model_jobs.delay_coefficients(spark, small_dir).collect()}
    pred_expected = design @ expected
    pred_got = got["intercept"] + x @ np.array([got[f] for f in ex.FEATURE_NAMES])
    assert np.allclose(pred_got, pred_expected, atol=1e-6)


def test_regression_beats_the_mean_and_metrics_agree(spark, mid_dir):
    row = model_jobs.delay_regression_eval(spark, mid_dir).first()
    assert row["rmse"] < row["baseline_rmse"]
    assert abs(row["n_train"] / (row["n_train"] + row["n_test"]) - 0.8) <= 0.01
    m = model_jobs.regression_metrics(spark, mid_dir).first()
    assert m["r2"] == pytest.approx(1 - (m["rmse"] / m["baseline_rmse"]) ** 2)


def test_saved_model_scores_like_the_fitted_one(spark, small_dir):
    rows = ex.fit_rows(model_jobs.cleaned_history(spark, small_dir))
    prep = ex.fit_preparation(rows)
    model = md.DelayModel(prep, md.fit_linear(prep.transform(rows)))
    path = os.path.join(tempfile.mkdtemp(prefix="model-"), "delay")
    model.save(path)
    before = model.transform(rows).select(F.sum("prediction")).first()[0]
    after = md.load_pipeline(path).transform(rows).select(F.sum("prediction")).first()[0]
    assert after == pytest.approx(before)


def test_one_hot_width_is_constant(spark, small_dir):
    df = model_jobs.one_hot_training_examples(spark, small_dir)
    widths = {r[0] for r in df.select(F.size("features")).distinct().collect()}
    assert len(widths) == 1


def test_indicators_stand_at_the_code_of_each_value(spark):
    rows = spark.createDataFrame([(1, "b"), (2, "b"), (3, "a"), (4, "c"), (5, "c"), (6, "c")], "n int, c string")
    prep = ex.fit_preparation(rows, ["n"], ["c"])
    odd = rows.unionByName(spark.createDataFrame([(7, "new"), (8, None)], "n int, c string"))
    prepared = prep.transform(odd)
    found = {r["n"]: r["f"] for r in prepared.select("n", ex.one_hot_features(prepared, prep, ["n"], ["c"]).alias("f")).collect()}
    places = {"c": [1.0, 0.0], "b": [0.0, 1.0]}
    assert found == {r["n"]: [float(r["n"]), *places.get(r["c"], [0.0, 0.0])] for r in odd.collect()}


def test_a_feature_without_values_is_left_out(spark, small_dir, capsys):
    history = spark.read.parquet(os.path.join(small_dir, "ontime.parquet")).withColumn("Distance", F.lit(None).cast("int"))
    rows = ex.fit_rows(cleaning.clean_flights(history, drop_dep_time=True))
    prep = ex.fit_preparation(rows)
    assert "without any value: Distance" in capsys.readouterr().out
    model = md.fit_linear(prep.transform(rows))
    coefficients = dict(zip(ex.FEATURE_NAMES, model.coefficients))
    assert coefficients.pop("Distance") == 0.0
    assert all(math.isfinite(c) for c in coefficients.values()) and any(coefficients.values())


def test_cleaned_history_is_deduplicated_once(spark, small_dir):
    plan = model_jobs.split_flights(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and "Aggregate" not in plan


def test_rows_are_put_in_order_once_for_all_passes_of_a_fit(spark):
    class Passes:
        def fit(self, rows):
            self.rows, self.level = rows, rows.storageLevel
            return rows.count()

    passes = Passes()
    assert md.fit_in_fixed_order(passes, spark.range(100)) == 100
    assert passes.level.useDisk and not passes.level.useMemory and not passes.rows.storageLevel.useDisk
