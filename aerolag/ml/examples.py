"""Labelled examples for the arrival-delay model.

The fitted state of the feature preparation is small and bounded by the
categories seen, never by rows: one frequency-ranked dictionary per categorical
column and one mean per numeric column. Both are computed by Spark aggregates
and baked into MLlib stages (a ``StringIndexerModel`` and a ``SQLTransformer``),
so the whole preparation is a ``PipelineModel`` that can be saved, loaded and
applied to batches or streams without refitting.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.feature import SQLTransformer, StringIndexerModel, VectorAssembler
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aerolag.layout import CATEGORICAL_FEATURES, FEATURES, LABEL, NUMERIC_FEATURES, require_columns

# Default weights and seed of the repeatable train/test split.
DEFAULT_WEIGHTS = (0.8, 0.2)
DEFAULT_SEED = 42
# Columns hashed to place a row: one flight's versions land on the same side.
SPLIT_KEY = ["Date", "UniqueCarrier", "FlightNum", "Origin", "Dest"]
# Hash buckets of the split; weights are honoured to 1/SPLIT_BUCKETS.
SPLIT_BUCKETS = 10_000
# Dictionaries larger than this are refused rather than collected for the indexer.
MAX_DICTIONARY_LABELS = 5_000_000

CODE_SUFFIX = "_code"
FEATURES_COL = "features"


def fit_rows(cleaned: DataFrame) -> DataFrame:
    """Rows usable for fitting: a recorded label and every categorical column present."""
    require_columns(cleaned.columns, CATEGORICAL_FEATURES + [LABEL])
    cond = F.col(LABEL).isNotNull()
    for c in CATEGORICAL_FEATURES:
        cond = cond & F.col(c).isNotNull()
    return cleaned.where(cond)


def scorable_rows(cleaned: DataFrame) -> DataFrame:
    """Rows that can be scored: every categorical column present (the label may be null)."""
    cond = F.lit(True)
    for c in CATEGORICAL_FEATURES:
        cond = cond & F.col(c).isNotNull()
    return cleaned.where(cond)


def hash_unit(key: list[str], seed: int, buckets: int = SPLIT_BUCKETS) -> Column:
    """A repeatable bucket in ``[0, buckets)`` from the md5 of the seed and the key columns.

    Independent of partitioning and of row order, and reproducible in any SQL
    engine with md5.
    """
    text = F.concat_ws("|", F.lit(str(seed)), *[F.col(c).cast("string") for c in key])
    head = F.substring(F.md5(text), 1, 8)
    return (F.conv(head, 16, 10).cast("long") % buckets).cast("int")


def check_weights(weights: tuple[float, ...]) -> tuple[float, ...]:
    """Each weight strictly between 0 and 1; returned normalised to sum 1."""
    if len(weights) < 2 or any(not (0.0 < w < 1.0) for w in weights):
        raise ValueError(f"split weights must each lie strictly between 0 and 1, got {weights}")
    total = float(sum(weights))
    return tuple(w / total for w in weights)


def split_sides(
    df: DataFrame,
    weights: tuple[float, float] = DEFAULT_WEIGHTS,
    seed: int = DEFAULT_SEED,
    key: list[str] | None = None,
    side_col: str = "side",
) -> DataFrame:
    """Add ``side`` = train or test by hashing the flight key with the seed."""
    w_train, _ = check_weights(weights)
    cut = int(round(w_train * SPLIT_BUCKETS))
    side = F.when(hash_unit(key or SPLIT_KEY, seed) < cut, F.lit("train")).otherwise(F.lit("test"))
    return df.withColumn(side_col, side)


def category_dictionaries(rows: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Per column and value: its count and its code, ranked by falling count, ties by code point.

    Values are counted per (column, value) with partial aggregation in every task;
    the ranking window then runs over the dictionary, whose size is the number of
    distinct values, not rows.
    """
    return ranked_codes(category_counts(rows, columns))


def category_counts(rows: DataFrame, columns: list[str] | None = None, by: list[str] | None = None) -> DataFrame:
    """How many rows have each value of each column, counted apart for every group of ``by``."""
    columns, by = CATEGORICAL_FEATURES if columns is None else columns, by or []
    pairs = ", ".join(f"'{c}', CAST(`{c}` AS STRING)" for c in columns)
    long = rows.selectExpr(*by, f"stack({len(columns)}, {pairs}) AS (column_name, value)").where("value IS NOT NULL")
    return long.groupBy(*by, "column_name", "value").agg(F.count(F.lit(1)).alias("n_rows"))


def ranked_codes(counts: DataFrame) -> DataFrame:
    """Codes of the values in ``counts``, which has one row for each column and value."""
    rank = Window.partitionBy("column_name").orderBy(F.col("n_rows").desc(), F.col("value").asc())
    return counts.select("column_name", "value", "n_rows", (F.row_number().over(rank) - 1).cast("double").alias("code"))


def feature_means(rows: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Per numeric feature: non-null count and mean (exact integer sum over the count)."""
    columns = NUMERIC_FEATURES if columns is None else columns
    aggs = []
    for c in columns:
        col = F.col(c)
        total = F.sum(col.cast("decimal(38,0)")) if _is_integral(rows, c) else F.sum(col.cast("double"))
        aggs += [F.count(col).alias(f"n_{c}"), total.alias(f"s_{c}")]
    wide = rows.agg(*aggs)
    pairs = ", ".join(f"'{c}', n_{c}, CAST(s_{c} AS DOUBLE)" for c in columns)
    long = wide.selectExpr(f"stack({len(columns)}, {pairs}) AS (feature, n_non_null, total)")
    return long.select(
        "feature",
        F.col("n_non_null").cast("long").alias("n_non_null"),
        F.when(F.col("n_non_null") > 0, F.col("total") / F.col("n_non_null")).alias("mean"),
    )


def _is_integral(df: DataFrame, c: str) -> bool:
    from pyspark.sql.types import IntegralType

    return isinstance(df.schema[c].dataType, IntegralType)


@dataclass
class FittedPreparation:
    """Fitted feature preparation: dictionaries, means and the stages applying them."""

    dictionaries: DataFrame | None
    labels: dict[str, list[str]]
    means: dict[str, float | None]
    model: PipelineModel

    def transform(self, df: DataFrame) -> DataFrame:
        return self.model.transform(df)


def _double_literal(x: float) -> str:
    return f"CAST('{x!r}' AS DOUBLE)"


def preparation_stages(
    labels: dict[str, list[str]],
    means: dict[str, float | None],
    numeric: list[str] | None = None,
    categorical: list[str] | None = None,
) -> PipelineModel:
    """Stages that code categories, fill numeric gaps with the means and assemble ``features``.

    Unseen values and nulls get the column's number of labels as code. A numeric column
    without a mean, having had no value when fitted, is left out: its place in the vector
    is 0 for every row. The label column is passed through untouched.
    """
    numeric = NUMERIC_FEATURES if numeric is None else numeric
    categorical = CATEGORICAL_FEATURES if categorical is None else categorical
    stages = []
    if categorical:
        stages.append(
            StringIndexerModel.from_arrays_of_labels(
                [labels[c] for c in categorical],
                inputCols=categorical,
                outputCols=[c + CODE_SUFFIX for c in categorical],
                handleInvalid="keep",
            )
        )
    filled = [
        f"CAST(0 AS DOUBLE) AS `{c}__x`"
        if means.get(c) is None
        else f"coalesce(CAST(`{c}` AS DOUBLE), {_double_literal(means[c])}) AS `{c}__x`"
        for c in numeric
    ]
    # "+ 0.0" drops the nominal metadata of the codes: they are plain magnitudes here
    codes = [f"`{c}{CODE_SUFFIX}` + 0.0 AS `{c}__x`" for c in categorical]
    fill = SQLTransformer(statement=f"SELECT *, {', '.join(filled + codes)} FROM __THIS__")
    assembler = VectorAssembler(
        inputCols=[f"{c}__x" for c in numeric + categorical], outputCol=FEATURES_COL, handleInvalid="keep"
    )
    return PipelineModel(stages=[*stages, fill, assembler])


def fit_preparation(
    train: DataFrame,
    numeric: list[str] | None = None,
    categorical: list[str] | None = None,
    max_labels: int = MAX_DICTIONARY_LABELS,
    counts: DataFrame | None = None,
) -> FittedPreparation:
    """Fit dictionaries and means on ``train`` (two aggregate jobs) and build the stages.

    ``counts`` are the ``category_counts`` of ``train`` where they are known already.

    The dictionaries reach the driver because MLlib's indexer holds them there;
    their size is checked against ``max_labels`` first.
    """
    numeric = NUMERIC_FEATURES if numeric is None else numeric
    categorical = CATEGORICAL_FEATURES if categorical is None else categorical
    dictionaries = ranked_codes(category_counts(train, categorical) if counts is None else counts) if categorical else None
    rows = dictionaries.select("column_name", "value", "code").limit(max_labels + 1).collect() if categorical else []
    if len(rows) > max_labels:
        raise ValueError(f"more than {max_labels} category labels; refusing to collect them")
    labels: dict[str, list[str]] = {c: [] for c in categorical}
    for row in sorted(rows, key=lambda r: (r["column_name"], r["code"])):
        labels[row["column_name"]].append(row["value"])
    means = {r["feature"]: r["mean"] for r in feature_means(train, numeric).collect()} if numeric else {}
    for c in numeric:
        if means[c] is None:
            print(f"left out of the model, without any value: {c}")
    return FittedPreparation(dictionaries, labels, means, preparation_stages(labels, means, numeric, categorical))


def examples(prepared: DataFrame, side_col: str | None = "side") -> DataFrame:
    """Output form of examples: side, the feature array and the label as a double."""
    from pyspark.ml.functions import vector_to_array

    cols = [] if side_col is None else [F.col(side_col)]
    return prepared.select(*cols, vector_to_array(F.col(FEATURES_COL)).alias("features"), F.col(LABEL).cast("double").alias("label"))


def one_hot_features(
    df: DataFrame, prep: FittedPreparation, numeric: list[str] | None = None, categorical: list[str] | None = None
) -> Column:
    """Six filled numeric features, then k - 1 indicators per categorical column.

    For a column with k labels, position i is 1.0 when the code is i; the last
    code, unseen values and nulls give all zeros. Built from SQL array functions,
    so no fitting pass and no Python.
    """
    del df
    numeric = NUMERIC_FEATURES if numeric is None else numeric
    categorical = CATEGORICAL_FEATURES if categorical is None else categorical
    parts = [F.array(*[F.col(f"{c}__x") for c in numeric])]
    for c in categorical:
        k = len(prep.labels[c])
        if k <= 1:
            parts.append(F.array().cast("array<double>"))
            continue
        parts += _indicators(F.col(f"{c}__x"), k - 1)
    return F.concat(*parts)


def _indicators(code: Column, n: int) -> list[Column]:
    """Arrays that together hold ``n`` numbers: 1.0 at the place of ``code`` and 0.0 elsewhere."""
    # Runs of zeros are filled in one go, which matters with thousands of places on every row.
    place = F.least(code.cast("int"), F.lit(n))
    known = (place < n).cast("int")
    return [F.array_repeat(F.lit(0.0), place), F.array_repeat(F.lit(1.0), known), F.array_repeat(F.lit(0.0), n - known - place)]


FEATURE_NAMES = FEATURES


# Reference SQL (DuckDB) of the examples, over a view named ontime. It follows
# the branch where DepTime is dropped, as on data where it copies CRSDepTime.
def _examples_sql() -> dict[str, str]:
    from aerolag.operators.cleaning import CLEAN_FLIGHTS_SQL

    cats = CATEGORICAL_FEATURES
    not_null = " AND ".join(f"{c} IS NOT NULL" for c in cats)
    side = (
        "CASE WHEN CAST('0x' || substr(md5(concat_ws('|', '42', Date, UniqueCarrier, CAST(FlightNum AS VARCHAR), "
        "Origin, Dest)), 1, 8) AS BIGINT) % 10000 < 8000 THEN 'train' ELSE 'test' END"
    )
    split = f"WITH c AS ({CLEAN_FLIGHTS_SQL}) SELECT *, {side} AS side FROM c WHERE ArrDelay IS NOT NULL"
    fit = f"WITH c AS ({CLEAN_FLIGHTS_SQL}) SELECT * FROM c WHERE ArrDelay IS NOT NULL AND {not_null}"

    def dictionaries(rows: str) -> str:
        long = " UNION ALL ".join(f"SELECT '{c}' AS column_name, {c} AS value FROM {rows}" for c in cats)
        return (
            f"SELECT column_name, value, n_rows, CAST(row_number() OVER (PARTITION BY column_name "
            f"ORDER BY n_rows DESC, value) - 1 AS DOUBLE) AS code "
            f"FROM (SELECT column_name, value, count(*) AS n_rows FROM ({long}) GROUP BY ALL)"
        )

    def means(rows: str) -> str:
        return " UNION ALL ".join(
            f"SELECT '{c}' AS feature, count({c}) AS n_non_null, avg({c}) AS mean FROM {rows}" for c in NUMERIC_FEATURES
        )

    numeric = ", ".join(
        f"coalesce(CAST(s.{c} AS DOUBLE), (SELECT mean FROM m WHERE feature = '{c}'))" for c in NUMERIC_FEATURES
    )
    codes = ", ".join(
        f"coalesce(d{i}.code, (SELECT CAST(count(*) AS DOUBLE) FROM d WHERE column_name = '{c}'))"
        for i, c in enumerate(cats)
    )
    joins = " ".join(
        f"LEFT JOIN d AS d{i} ON d{i}.column_name = '{c}' AND d{i}.value = s.{c}" for i, c in enumerate(cats)
    )
    examples = f"""
WITH s AS (SELECT * FROM ({split}) WHERE {not_null}),
t AS (SELECT * FROM s WHERE side = 'train'),
d AS ({dictionaries('t')}),
m AS ({means('t')})
SELECT s.side, list_value({numeric}, {codes}) AS features, CAST(s.ArrDelay AS DOUBLE) AS label
FROM s {joins}
"""
    return {
        "split": split,
        "dictionaries": f"WITH f AS ({fit}) {dictionaries('f')}",
        "means": f"WITH f AS ({fit}) {means('f')}",
        "examples": examples,
    }


_SQL = _examples_sql()
SPLIT_FLIGHTS_SQL = _SQL["split"]
CATEGORY_DICTIONARIES_SQL = _SQL["dictionaries"]
FEATURE_MEANS_SQL = _SQL["means"]
TRAINING_EXAMPLES_SQL = _SQL["examples"]


def _coefficients_sql() -> str:
    """Least squares in SQL: covariances of the prepared features with each other and the label,
    Gauss-Jordan elimination on that 13 x 14 system, then the intercept from the means."""
    from aerolag.operators.cleaning import CLEAN_FLIGHTS_SQL

    cats = CATEGORICAL_FEATURES
    k = len(FEATURES)
    not_null = " AND ".join(f"{c} IS NOT NULL" for c in cats)
    long = " UNION ALL ".join(f"SELECT '{c}' AS column_name, {c} AS value FROM f" for c in cats)
    numeric = ", ".join(f"coalesce(CAST(f.{c} AS DOUBLE), (SELECT avg({c}) FROM f))" for c in NUMERIC_FEATURES)
    codes = ", ".join(f"d{i}.code" for i in range(len(cats)))
    joins = " ".join(f"LEFT JOIN d AS d{i} ON d{i}.column_name = '{c}' AND d{i}.value = f.{c}" for i, c in enumerate(cats))
    names = ", ".join(f"({i + 1}, '{n}')" for i, n in enumerate(FEATURES))
    return f"""
WITH RECURSIVE f AS (
  SELECT * FROM ({CLEAN_FLIGHTS_SQL}) WHERE ArrDelay IS NOT NULL AND {not_null}
), d AS (
  SELECT column_name, value, CAST(row_number() OVER (PARTITION BY column_name ORDER BY n DESC, value) - 1 AS DOUBLE) AS code
  FROM (SELECT column_name, value, count(*) AS n FROM ({long}) GROUP BY ALL)
), x AS (
  SELECT list_value({numeric}, {codes}, CAST(f.ArrDelay AS DOUBLE)) AS v FROM f {joins}
), cov AS (
  SELECT i, j, covar_pop(v[i], v[j]) AS a FROM x, range(1, {k + 1}) p(i), range(1, {k + 2}) q(j) GROUP BY i, j
), gj(step, i, j, a) AS (
  SELECT 1, i, j, a FROM cov
  UNION ALL
  SELECT step + 1, i, j, CASE WHEN i = step THEN a / piv ELSE a - ik * kj / piv END
  FROM (SELECT *, max(a) FILTER (WHERE i = step AND j = step) OVER () AS piv,
               max(a) FILTER (WHERE j = step) OVER (PARTITION BY i) AS ik,
               max(a) FILTER (WHERE i = step) OVER (PARTITION BY j) AS kj
        FROM gj WHERE step <= {k})
), coef AS (SELECT i, a AS coefficient FROM gj WHERE step = {k + 1} AND j = {k + 1}),
means AS (SELECT i, avg(v[i]) AS mu FROM x, range(1, {k + 2}) p(i) GROUP BY i),
names(i, term) AS (VALUES {names})
SELECT 'intercept' AS term,
       (SELECT mu FROM means WHERE i = {k + 1}) - (SELECT sum(c.coefficient * m.mu) FROM coef c JOIN means m USING (i))
         AS coefficient
UNION ALL
SELECT n.term, c.coefficient FROM coef c JOIN names n USING (i)
"""


DELAY_COEFFICIENTS_SQL = _coefficients_sql()


def _model_sql(fit_rows_sql: str, score_rows_sql: str, select_sql: str) -> str:
    """SQL that fits codes, means and least squares on ``fit_rows_sql`` and scores ``score_rows_sql``.

    ``select_sql`` reads ``scored`` (score rows with ``prediction``), ``coef``
    (i, coefficient), ``b0`` (intercept) and ``f`` (fit rows).
    """
    cats = CATEGORICAL_FEATURES
    k = len(FEATURES)
    long = " UNION ALL ".join(f"SELECT '{c}' AS column_name, {c} AS value FROM f" for c in cats)

    def features(alias: str) -> str:
        numeric = ", ".join(f"coalesce(CAST({alias}.{c} AS DOUBLE), (SELECT avg({c}) FROM f))" for c in NUMERIC_FEATURES)
        codes = ", ".join(
            f"coalesce(d{i}.code, (SELECT k FROM kk WHERE column_name = '{c}'))" for i, c in enumerate(cats)
        )
        return f"list_value({numeric}, {codes})"

    def joins(alias: str) -> str:
        return " ".join(
            f"LEFT JOIN d AS d{i} ON d{i}.column_name = '{c}' AND d{i}.value = {alias}.{c}" for i, c in enumerate(cats)
        )

    return f"""
WITH RECURSIVE f AS ({fit_rows_sql}), s AS ({score_rows_sql}),
d AS (
  SELECT column_name, value, CAST(row_number() OVER (PARTITION BY column_name ORDER BY n DESC, value) - 1 AS DOUBLE) AS code
  FROM (SELECT column_name, value, count(*) AS n FROM ({long}) GROUP BY ALL)
), kk AS (SELECT column_name, CAST(count(*) AS DOUBLE) AS k FROM d GROUP BY column_name),
x AS (SELECT list_concat({features('f')}, [CAST(f.ArrDelay AS DOUBLE)]) AS v FROM f {joins('f')}),
cov AS (
  SELECT i, j, covar_pop(v[i], v[j]) AS a FROM x, range(1, {k + 1}) p(i), range(1, {k + 2}) q(j) GROUP BY i, j
), gj(step, i, j, a) AS (
  SELECT 1, i, j, a FROM cov
  UNION ALL
  SELECT step + 1, i, j, CASE WHEN i = step THEN a / piv ELSE a - ik * kj / piv END
  FROM (SELECT *, max(a) FILTER (WHERE i = step AND j = step) OVER () AS piv,
               max(a) FILTER (WHERE j = step) OVER (PARTITION BY i) AS ik,
               max(a) FILTER (WHERE i = step) OVER (PARTITION BY j) AS kj
        FROM gj WHERE step <= {k})
), coef AS (SELECT i, a AS coefficient FROM gj WHERE step = {k + 1} AND j = {k + 1}),
means AS (SELECT i, avg(v[i]) AS mu FROM x, range(1, {k + 2}) p(i) GROUP BY i),
b0 AS (
  SELECT (SELECT mu FROM means WHERE i = {k + 1}) - (SELECT sum(c.coefficient * m.mu) FROM coef c JOIN means m USING (i))
    AS intercept
), w AS (SELECT list(coefficient ORDER BY i) AS w FROM coef),
scored AS (
  SELECT s.*, (SELECT intercept FROM b0) + list_dot_product({features('s')}, (SELECT w FROM w)) AS prediction
  FROM s {joins('s')}
)
{select_sql}
"""


def evaluation_sql(cleaned_sql: str, extra_columns: str = "") -> str:
    """Train/test evaluation SQL over the cleaned rows of ``cleaned_sql``."""
    return _scoring_sqls(cleaned_sql, extra_columns)["evaluation"]


def _scoring_sqls(clean_sql: str | None = None, extra_columns: str = "") -> dict[str, str]:
    from aerolag.operators.cleaning import CLEAN_FLIGHTS_SQL

    clean = clean_sql or CLEAN_FLIGHTS_SQL
    not_null = " AND ".join(f"{c} IS NOT NULL" for c in CATEGORICAL_FEATURES)
    fit = f"SELECT * FROM ({clean}) WHERE ArrDelay IS NOT NULL AND {not_null}"
    unlabelled = f"SELECT * FROM ({clean}) WHERE ArrDelay IS NULL AND {not_null}"
    ids = "Date, UniqueCarrier, FlightNum, Origin, Dest, CRSDepTime"
    side = (
        "CASE WHEN CAST('0x' || substr(md5(concat_ws('|', '42', Date, UniqueCarrier, CAST(FlightNum AS VARCHAR), "
        "Origin, Dest)), 1, 8) AS BIGINT) % 10000 < 8000 THEN 'train' ELSE 'test' END"
    )
    train = f"SELECT * FROM ({fit}) WHERE {side} = 'train'"
    test = f"SELECT * FROM ({fit}) WHERE {side} = 'test'"
    metrics = """
SELECT count(*) AS n, sqrt(avg((ArrDelay - prediction) ^ 2)) AS rmse, avg((ArrDelay - prediction) ^ 2) AS mse,
       avg(abs(ArrDelay - prediction)) AS mae,
       1 - sum((ArrDelay - prediction) ^ 2) / sum((ArrDelay - (SELECT avg(ArrDelay) FROM scored)) ^ 2) AS r2,
       sqrt(avg((ArrDelay - (SELECT avg(ArrDelay) FROM scored)) ^ 2)) AS baseline_rmse
FROM scored
"""
    evaluation = f"""
SELECT {extra_columns}(SELECT count(*) FROM f) AS n_train, (SELECT count(*) FROM scored) AS n_test, (SELECT intercept FROM b0) AS intercept,
       sqrt(avg((ArrDelay - prediction) ^ 2)) AS rmse,
       sqrt(avg((ArrDelay - (SELECT avg(ArrDelay) FROM f)) ^ 2)) AS baseline_rmse
FROM scored
"""
    return {
        "score": _model_sql(fit, fit, f"SELECT {ids}, CAST(ArrDelay AS DOUBLE) AS label, prediction FROM scored"),
        "metrics": _model_sql(fit, fit, metrics),
        "unlabelled": _model_sql(fit, unlabelled, f"SELECT {ids}, prediction FROM scored"),
        "evaluation": _model_sql(train, test, evaluation),
    }


_SCORING = _scoring_sqls()
SCORE_FLIGHTS_SQL = _SCORING["score"]
REGRESSION_METRICS_SQL = _SCORING["metrics"]
SCORE_UNLABELLED_SQL = _SCORING["unlabelled"]
DELAY_REGRESSION_EVAL_SQL = _SCORING["evaluation"]
