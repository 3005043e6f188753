"""Encodings of categories: sparse indicators, and mean delays that don't let a row see its own label."""

from __future__ import annotations

from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerolag.layout import LABEL
from aerolag.session import broadcast_if_small, written_once

MEAN_SUFFIX = "_mean_delay"


def with_mean_delays(rows: DataFrame, columns: list[str], fold: str, folds: int) -> DataFrame:
    """Add ``<column>_mean_delay``: the mean label of train rows with the same value.

    Train rows carry a ``fold`` from 0 on and only see rows of other folds; rows whose fold
    is null, such as test rows, see all train rows and give nothing. A value without any
    such row gets the mean label of all rows that count.
    """
    train = rows.where(F.col(fold).isNotNull())
    pairs = ", ".join(f"'{c}', CAST(`{c}` AS STRING)" for c in columns)
    long = train.select(fold, LABEL, F.expr(f"stack({len(columns)}, {pairs}) AS (column_name, value)"))
    # One total per column, value and fold: bounded by the categories, whatever the rows.
    sums = written_once(long.groupBy("column_name", "value", fold).agg(F.sum(LABEL).alias("s"), F.count(LABEL).alias("n")), "delay-sums")
    overall = {r[fold]: (r["s"], r["n"]) for r in sums.where(F.col("column_name") == columns[0]).groupBy(fold).agg(F.sum("s").alias("s"), F.sum("n").alias("n")).collect()}

    # Fold number ``folds`` stands for rows outside the training set.
    own = F.when(F.col("seen_by") == F.col(fold), 0).otherwise(1)
    seen = sums.withColumn("seen_by", F.explode(F.sequence(F.lit(0), F.lit(folds))))
    means = seen.groupBy("column_name", "value", "seen_by").agg((F.sum(F.col("s") * own) / F.nullif(F.sum(F.col("n") * own), F.lit(0))).alias("mean"))
    means = broadcast_if_small(written_once(means, "delay-means"))

    rest = F.lit(None).cast("double")
    for seen_by in range(folds + 1):
        others = [v for f, v in overall.items() if f != seen_by]
        n = sum(v[1] for v in others)
        rest = F.when(F.col("_seen_by") == seen_by, F.lit(sum(v[0] for v in others) / n if n else 0.0)).otherwise(rest)

    out = rows.withColumn("_seen_by", F.coalesce(F.col(fold), F.lit(folds)))
    for c in columns:
        own_means = means.where(F.col("column_name") == c).select(F.col("value").alias("_value"), F.col("seen_by").alias("_by"), F.col("mean").alias("_mean"))
        joined = out.join(own_means, (F.col(c).cast("string") == F.col("_value")) & (F.col("_seen_by") == F.col("_by")), "left")
        out = joined.withColumn(c + MEAN_SUFFIX, F.coalesce("_mean", rest)).drop("_value", "_by", "_mean")
    return out.drop("_seen_by")


def with_sparse_indicators(rows: DataFrame, sizes: dict[str, int], numeric: list[str], name: str) -> DataFrame:
    """Add the vector ``name``: the ``numeric`` columns, then k - 1 indicators per column of codes.

    ``sizes`` gives the number of labels k of each column of codes. The last code and all
    beyond it give zeros. Only what isn't zero is kept, so that a fit costs each row a few
    products, however many categories there are.
    """
    coded = {c: k for c, k in sizes.items() if k > 1}
    if coded:
        shown = [f"{c}_shown" for c in coded]
        # The encoder only learns the highest code of each column.
        highest = rows.sparkSession.createDataFrame([tuple(float(k - 1) for k in coded.values())], [f"{c}_capped" for c in coded])
        encoder = OneHotEncoder(inputCols=highest.columns, outputCols=shown, dropLast=True).fit(highest)
        capped = {f"{c}_capped": F.least(F.col(c), F.lit(float(k - 1))) for c, k in coded.items()}
        rows = encoder.transform(rows.withColumns(capped)).drop(*capped)
    else:
        shown = []
    return VectorAssembler(inputCols=[*numeric, *shown], outputCol=name, handleInvalid="keep").transform(rows).drop(*shown)
