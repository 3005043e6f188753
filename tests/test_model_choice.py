"""Laws of the jobs that choose the delay model, its features and their encoding."""

from __future__ import annotations

import os
import tempfile

import numpy as np
import pytest
from pyspark.ml.linalg import Vectors

from aerolag.layout import LABEL
from aerolag.ml.encodings import with_mean_delays, with_sparse_indicators
from aerolag.plans import model_jobs


@pytest.fixture(scope="module")
def plain_error(spark, small_dir):
    return model_jobs.delay_regression_eval(spark, small_dir).first()


def test_mean_delays_never_see_their_own_fold(spark):
    data = [("a", 0, 10), ("a", 1, 20), ("a", 1, 40), ("b", 0, 7), ("a", None, 999), ("c", None, 999), (None, 0, 3)]
    rows = spark.createDataFrame([(i, *d) for i, d in enumerate(data)], f"id int, c string, fold int, {LABEL} int")
    found = {r["id"]: r["c_mean_delay"] for r in with_mean_delays(rows, ["c"], "fold", 2).collect()}
    assert found == {0: 30.0, 1: 10.0, 2: 10.0, 3: 30.0, 4: pytest.approx(70 / 3), 5: 16.0, 6: 30.0}


def test_indicators_are_stored_sparsely(spark):
    codes = [0.0, 1.0, 2.0, 3.0]  # with 3 labels the last code and one beyond it give zeros
    rows = with_sparse_indicators(spark.createDataFrame([(5.0, c, 0.0) for c in codes], "n double, c double, d double"), {"c": 3, "d": 1}, ["n"], "v")
    assert rows.columns == ["n", "c", "d", "v"]
    assert {r["c"]: r["v"].toArray().tolist() for r in rows.collect()} == {0.0: [5, 1, 0], 1.0: [5, 0, 1], 2.0: [5, 0, 0], 3.0: [5, 0, 0]}
    wide = with_sparse_indicators(spark.createDataFrame([(5.0, 7.0)], "n double, c double"), {"c": 5_000}, ["n"], "v").first()["v"]
    assert wide == Vectors.sparse(5_000, {0: 5.0, 8: 1.0})
