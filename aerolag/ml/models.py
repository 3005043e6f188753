"""Regression models of arrival delay and their evaluation.

Least squares uses MLlib's normal-equation solver: executors sum the small
Gram matrix of the 13 features, only that matrix reaches the driver. Trees use
MLlib's distributed random forest and gradient boosting. Metrics are single
global aggregates over scored rows.
"""

from __future__ import annotations

import math
import uuid
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.errors import AnalysisException
from pyspark.ml import Estimator, Model, PipelineModel
from pyspark.ml.regression import (
    GBTRegressionModel,
    GBTRegressor,
    LinearRegression,
    LinearRegressionModel,
    RandomForestRegressionModel,
    RandomForestRegressor,
)
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolag.layout import LABEL
from aerolag.ml.examples import FEATURES_COL, FittedPreparation

PREDICTION = "prediction"


def _require_rows(df: DataFrame, what: str = "training set") -> None:
    if df.limit(1).count() == 0:
        raise ValueError(f"the {what} is empty; nothing to fit")


def linear_estimator(reg_param: float = 0.0, elastic_net: float = 0.0, label: str = LABEL) -> LinearRegression:
    """Least squares with an intercept; a penalty when ``reg_param`` > 0 (features standardised)."""
    return LinearRegression(
        featuresCol=FEATURES_COL,
        labelCol=label,
        predictionCol=PREDICTION,
        regParam=reg_param,
        elasticNetParam=elastic_net,
        standardization=True,
        fitIntercept=True,
        solver="auto",
        maxIter=100,
    )


def forest_estimator(num_trees: int = 20, max_depth: int = 5, seed: int = 42, label: str = LABEL) -> RandomForestRegressor:
    return RandomForestRegressor(
        featuresCol=FEATURES_COL, labelCol=label, predictionCol=PREDICTION,
        numTrees=num_trees, maxDepth=max_depth, seed=seed,
    )


def gbt_estimator(
    rounds: int = 20, max_depth: int = 5, step_size: float = 0.1, seed: int = 42, label: str = LABEL
) -> GBTRegressor:
    return GBTRegressor(
        featuresCol=FEATURES_COL, labelCol=label, predictionCol=PREDICTION, lossType="squared",
        maxIter=rounds, maxDepth=max_depth, stepSize=step_size, seed=seed,
    )


def fit_linear(
    prepared_train: DataFrame, reg_param: float = 0.0, elastic_net: float = 0.0, label: str = LABEL
) -> LinearRegressionModel:
    _require_rows(prepared_train)
    return linear_estimator(reg_param, elastic_net, label).fit(prepared_train.withColumn(label, F.col(label).cast("double")))


def in_fixed_order(examples: DataFrame, rows_per_partition: int = 250_000) -> DataFrame:
    """The same rows in partitions and an order that depend on the rows alone.

    Trees draw their samples partition by partition, so without this the same seed gives
    another model whenever the number of shuffle partitions changes.
    """
    place = F.xxhash64(*examples.columns)
    partitions = max(8, -(-examples.count() // rows_per_partition))
    return examples.repartition(partitions, place).sortWithinPartitions(place)


def fit_in_fixed_order(estimator: Estimator, examples: DataFrame) -> Model:
    """Fit on ``in_fixed_order``, which is put in order once for all passes of the fit.

    The ordered rows lie on disk: tree fits fill the memory with their own form of them.
    """
    ordered = in_fixed_order(examples).persist(StorageLevel.DISK_ONLY)
    try:
        return estimator.fit(ordered)
    finally:
        ordered.unpersist()


def fit_random_forest(
    prepared_train: DataFrame, num_trees: int = 20, max_depth: int = 5, seed: int = 42, label: str = LABEL
) -> RandomForestRegressionModel:
    _require_rows(prepared_train)
    rf = forest_estimator(num_trees, max_depth, seed, label)
    return fit_in_fixed_order(rf, prepared_train.withColumn(label, F.col(label).cast("double")))


def fit_gbt(
    prepared_train: DataFrame, rounds: int = 20, max_depth: int = 5, step_size: float = 0.1, seed: int = 42,
    label: str = LABEL,
) -> GBTRegressionModel:
    _require_rows(prepared_train)
    gbt = gbt_estimator(rounds, max_depth, step_size, seed, label)
    return fit_in_fixed_order(gbt, prepared_train.withColumn(label, F.col(label).cast("double")))


@dataclass(frozen=True)
class Metrics:
    n: int
    rmse: float | None
    mse: float | None
    mae: float | None
    r2: float | None
    baseline_rmse: float | None


def regression_metrics(
    scored: DataFrame, baseline_mean: float | None = None, label: str = LABEL, prediction: str = PREDICTION
) -> Metrics:
    """RMSE, MSE, MAE and R-squared in one aggregate.

    R-squared is against the mean label of ``scored``; ``baseline_rmse`` predicts
    ``baseline_mean`` for every row (the scored mean label when not given).
    """
    y = F.col(label).cast("double")
    err = y - F.col(prediction)
    r = scored.agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(err * err).alias("sse"),
        F.sum(F.abs(err)).alias("sae"),
        F.sum(y).alias("sy"),
        F.sum(y * y).alias("syy"),
    ).first()
    n = r["n"]
    if not n:
        return Metrics(0, None, None, None, None, None)
    mean_y = r["sy"] / n
    sst = max(r["syy"] - n * mean_y * mean_y, 0.0)
    mse = r["sse"] / n
    base = mean_y if baseline_mean is None else baseline_mean
    # sum((y - b)^2) = syy - 2 b sy + n b^2
    base_sse = max(r["syy"] - 2 * base * r["sy"] + n * base * base, 0.0)
    return Metrics(
        n=n,
        rmse=math.sqrt(mse),
        mse=mse,
        mae=r["sae"] / n,
        r2=(1.0 - r["sse"] / sst) if sst > 0 else None,
        baseline_rmse=math.sqrt(base_sse / n),
    )


def mean_label(df: DataFrame, label: str = LABEL) -> float | None:
    return df.agg(F.avg(F.col(label).cast("double"))).first()[0]


@dataclass
class DelayModel:
    """A fitted feature preparation followed by a fitted regression, as one pipeline."""

    preparation: FittedPreparation
    regression: LinearRegressionModel

    @property
    def pipeline(self) -> PipelineModel:
        return PipelineModel(stages=[*self.preparation.model.stages, self.regression])

    def transform(self, df: DataFrame) -> DataFrame:
        return self.pipeline.transform(df)

    def save(self, path: str) -> None:
        """Save to a new folder; one that exists is left as it is and raises an error."""
        self.pipeline.write().save(path)


def load_pipeline(path: str) -> PipelineModel:
    """Load a saved delay pipeline; scoring with it never refits."""
    return PipelineModel.load(path)


def publish(spark: SparkSession, model: DelayModel, folder: str) -> str:
    """Save ``model`` as the newest version in ``folder``; earlier versions stay.

    A version counts once it is entered in the list of versions, after it was saved, so that
    readers never meet half a model.
    """
    path = f"{folder}/{uuid.uuid4().hex}"
    model.save(path)
    entry = spark.range(1).select(F.lit(path).alias("path"), F.current_timestamp().alias("published_at"))
    entry.write.mode("append").parquet(f"{folder}/versions")
    return path


def latest_version(spark: SparkSession, folder: str) -> str | None:
    """Path of the version published last, None if there is none."""
    try:
        versions = spark.read.schema("path string, published_at timestamp").parquet(f"{folder}/versions")
    except AnalysisException:  # the folder doesn't exist yet
        return None
    newest = versions.orderBy(F.desc("published_at")).first()
    return newest["path"] if newest else None
