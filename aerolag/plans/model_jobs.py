"""Model jobs: examples, fitted state, least squares, trees, tuning and scoring.

Jobs that fit keep the cleaned model rows persisted (memory, spilling to disk)
while they run several passes over them, and release them before returning.
Their one-row results are built from the scalars the fit produced.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolag.layout import FEATURES, FLIGHT_COLUMNS, FLIGHT_KEY, LABEL, SCORE_ID_COLUMNS
from aerolag.ml import examples as ex
from aerolag.ml import models as md
from aerolag.ml.selection import product_sums, rmse_with, rows_with_sums
from aerolag.operators import cleaning, feed
from aerolag.session import scratch_path, written_once
from aerolag.sources.tables import read_table

# Penalty grid of the tuned linear model: strengths and L1/L2 mixes.
REG_PARAMS = [0.0, 0.01, 0.1, 1.0]
ELASTIC_NETS = [0.0, 0.5, 1.0]


def cleaned_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned history, ready for any number of passes: it was scanned and deduplicated once."""
    cleaned, report = cleaning.clean_flights_with_report(read_table(spark, data_dir, "ontime"))
    print(f"DepTime agreement: {report.agreement_pct}%; drop DepTime: {report.drop_dep_time}")
    return cleaned


def labelled_rows(cleaned: DataFrame) -> DataFrame:
    return cleaned.where(F.col(LABEL).isNotNull())


def split_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled cleaned flights with a repeatable train/test side."""
    return ex.split_sides(labelled_rows(cleaned_history(spark, data_dir)))


@dataclass
class Evaluation:
    model: md.DelayModel
    predictions: DataFrame
    n_train: int
    n_test: int
    train_mean: float | None
    metrics: md.Metrics


def _sides(rows: DataFrame, weights, seed) -> DataFrame:
    return ex.split_sides(ex.fit_rows(rows), weights, seed)


def train_and_evaluate(sided: DataFrame) -> Evaluation:
    """Fit preparation and least squares on train rows, score and measure test rows."""
    train = sided.where(F.col("side") == "train")
    test = sided.where(F.col("side") == "test")
    counts = {r["side"]: r["n"] for r in sided.groupBy("side").agg(F.count(F.lit(1)).alias("n")).collect()}
    n_train, n_test = counts.get("train", 0), counts.get("test", 0)
    if n_train == 0:
        raise ValueError("the training set is empty; nothing to fit")
    prep = ex.fit_preparation(train)
    reg = md.fit_linear(prep.transform(train))
    model = md.DelayModel(prep, reg)
    train_mean = md.mean_label(train)
    predictions = model.transform(test)
    metrics = md.regression_metrics(predictions, baseline_mean=train_mean)
    print(f"Test RMSE: {metrics.rmse}")
    return Evaluation(model, predictions, n_train, n_test, train_mean, metrics)


def training_examples(spark: SparkSession, data_dir: str, weights=ex.DEFAULT_WEIGHTS, seed=ex.DEFAULT_SEED) -> DataFrame:
    """Labelled examples: side, the 13 features (codes and means fitted on train) and the label."""
    cleaned = cleaned_history(spark, data_dir)
    sided = ex.split_sides(ex.fit_rows(cleaned), weights, seed)
    prep = ex.fit_preparation(sided.where(F.col("side") == "train"))
    return ex.examples(prep.transform(sided))


def one_hot_training_examples(spark: SparkSession, data_dir: str, weights=ex.DEFAULT_WEIGHTS, seed=ex.DEFAULT_SEED) -> DataFrame:
    """Examples with one indicator per category (k - 1 per column) in place of frequency codes."""
    cleaned = cleaned_history(spark, data_dir)
    sided = ex.split_sides(ex.fit_rows(cleaned), weights, seed)
    prep = ex.fit_preparation(sided.where(F.col("side") == "train"))
    prepared = prep.transform(sided)
    features = ex.one_hot_features(prepared, prep).alias("features")
    return prepared.select("side", features, F.col(LABEL).cast("double").alias("label"))


def _one_row(spark: SparkSession, schema: str, values: tuple) -> DataFrame:
    return spark.createDataFrame([values], schema)


def delay_regression_eval(spark: SparkSession, data_dir: str, weights=ex.DEFAULT_WEIGHTS, seed=ex.DEFAULT_SEED) -> DataFrame:
    """Least squares on train examples; test RMSE next to the train-mean baseline."""
    cleaned = cleaned_history(spark, data_dir)
    sided = _sides(cleaned, weights, seed).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        ev = train_and_evaluate(sided)
    finally:
        sided.unpersist()
    return _one_row(
        spark,
        "n_train bigint, n_test bigint, intercept double, rmse double, baseline_rmse double",
        (ev.n_train, ev.n_test, float(ev.model.regression.intercept), ev.metrics.rmse, ev.metrics.baseline_rmse),
    )


# Columns whose values the delay model's errors are reported for.
ERROR_GROUPS = ["DayOfWeek", "CRSDepTime", "CRSArrTime", "UniqueCarrier", "Origin", "Dest"]


def delay_error_by_group(spark: SparkSession, data_dir: str, weights=ex.DEFAULT_WEIGHTS, seed=ex.DEFAULT_SEED) -> DataFrame:
    """Where the delay model errs most, and in which direction, over the test rows.

    ``mean_error`` is positive where the model predicts too much delay.
    """
    predictions = train_and_evaluate(_sides(cleaned_history(spark, data_dir), weights, seed)).predictions
    errors = predictions.select(*ERROR_GROUPS, (F.col(md.PREDICTION) - F.col(LABEL)).alias("error"))
    return (
        errors.unpivot("error", ERROR_GROUPS, "column_name", "value")
        .groupBy("column_name", "value")
        .agg(
            F.count(F.lit(1)).alias("n_test"),
            F.avg("error").alias("mean_error"),
            F.sqrt(F.avg(F.col("error") * F.col("error"))).alias("rmse"),
        )
    )


def year_ahead_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test the delay model as it would be used: fitted on all earlier years, for every year
    but the first. A history of one year gives no rows."""
    history = cleaning.dedupe_flights(read_table(spark, data_dir, "ontime"))
    path = scratch_path(spark, "flights-by-year")
    ex.fit_rows(cleaning.label_flights(history, keep_year=True)).write.parquet(path)
    rows = spark.read.parquet(path)
    years = sorted(r["Year"] for r in rows.where("Year is not null").select("Year").distinct().collect())
    out = []
    for year in years[1:]:
        train, test = rows.where(F.col("Year") < year), rows.where(F.col("Year") == year)
        prep = ex.fit_preparation(train)
        model = md.DelayModel(prep, md.fit_linear(prep.transform(train)))
        m = md.regression_metrics(model.transform(test), baseline_mean=md.mean_label(train))
        out.append((year, train.count(), m.n, m.rmse, m.baseline_rmse))
    return spark.createDataFrame(out, "Year int, n_train bigint, n_test bigint, rmse double, baseline_rmse double")


def _full_fit(spark: SparkSession, data_dir: str, cleaned: DataFrame | None = None) -> tuple[DataFrame, md.DelayModel]:
    rows = ex.fit_rows(cleaned if cleaned is not None else cleaned_history(spark, data_dir))
    prep = ex.fit_preparation(rows)
    reg = md.fit_linear(prep.transform(rows))
    return rows, md.DelayModel(prep, reg)


def category_dictionaries(spark: SparkSession, data_dir: str) -> DataFrame:
    # DepTime is no feature, so whether to drop it need not be measured
    history = read_table(spark, data_dir, "ontime")
    return ex.category_dictionaries(ex.fit_rows(cleaning.clean_flights(history, drop_dep_time=True)))


def feature_means(spark: SparkSession, data_dir: str) -> DataFrame:
    # DepTime is no feature, so whether to drop it need not be measured
    history = read_table(spark, data_dir, "ontime")
    return ex.feature_means(ex.fit_rows(cleaning.clean_flights(history, drop_dep_time=True)))


def delay_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Intercept and the 13 least-squares coefficients fitted on all labelled flights."""
    cleaned = cleaned_history(spark, data_dir)
    _, model = _full_fit(spark, data_dir, cleaned)
    reg = model.regression
    rows = [("intercept", float(reg.intercept))] + [(f, float(c)) for f, c in zip(FEATURES, reg.coefficients.toArray())]
    return spark.createDataFrame(rows, "term string, coefficient double")


def score_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every labelled cleaned flight with its prediction from the model fitted on them all."""
    cleaned = cleaned_history(spark, data_dir)
    rows, model = _full_fit(spark, data_dir, cleaned)
    scored = model.transform(rows)
    return scored.select(*SCORE_ID_COLUMNS, F.col(LABEL).cast("double").alias("label"), "prediction")


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """RMSE, MSE, MAE and R-squared of the fitted model over its rows, with the mean baseline."""
    cleaned = cleaned_history(spark, data_dir)
    rows, model = _full_fit(spark, data_dir, cleaned)
    m = md.regression_metrics(model.transform(rows))
    return _one_row(
        spark, "n bigint, rmse double, mse double, mae double, r2 double, baseline_rmse double",
        (m.n, m.rmse, m.mse, m.mae, m.r2, m.baseline_rmse),
    )


def score_unlabelled_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predictions for cleaned flights without a recorded arrival delay."""
    cleaned = cleaned_history(spark, data_dir)
    rows, model = _full_fit(spark, data_dir, cleaned)
    unlabelled = ex.scorable_rows(cleaned.where(F.col(LABEL).isNull()))
    return model.transform(unlabelled).select(*SCORE_ID_COLUMNS, "prediction")


def _prepared_sides(cleaned: DataFrame, weights, seed):
    """Train and test examples with fitted features, persisted for repeated fitting passes."""
    sided = _sides(cleaned, weights, seed)
    train = sided.where(F.col("side") == "train")
    prep = ex.fit_preparation(train)
    prepared = prep.transform(sided).select("side", ex.FEATURES_COL, F.col(LABEL).cast("double").alias(LABEL))
    prepared = prepared.persist(StorageLevel.MEMORY_AND_DISK)
    p_train = prepared.where(F.col("side") == "train")
    p_test = prepared.where(F.col("side") == "test")
    return prepared, p_train, p_test, prep


def _counts(prepared: DataFrame) -> tuple[int, int]:
    c = {r["side"]: r["n"] for r in prepared.groupBy("side").agg(F.count(F.lit(1)).alias("n")).collect()}
    return c.get("train", 0), c.get("test", 0)


def random_forest_delay(spark: SparkSession, data_dir: str, num_trees: int = 20, max_depth: int = 5, seed: int = 42) -> DataFrame:
    cleaned = cleaned_history(spark, data_dir)
    prepared, train, test, _ = _prepared_sides(cleaned, ex.DEFAULT_WEIGHTS, ex.DEFAULT_SEED)
    try:
        n_train, n_test = _counts(prepared)
        rf = md.fit_random_forest(train, num_trees, max_depth, seed)
        m = md.regression_metrics(rf.transform(test), baseline_mean=md.mean_label(train))
    finally:
        prepared.unpersist()
    return _one_row(
        spark, "n_train bigint, n_test bigint, num_trees int, max_depth int, rmse double, baseline_rmse double",
        (n_train, n_test, num_trees, max_depth, m.rmse, m.baseline_rmse),
    )


def gbt_delay(spark: SparkSession, data_dir: str, rounds: int = 20, max_depth: int = 5, step_size: float = 0.1, seed: int = 42) -> DataFrame:
    cleaned = cleaned_history(spark, data_dir)
    prepared, train, test, _ = _prepared_sides(cleaned, ex.DEFAULT_WEIGHTS, ex.DEFAULT_SEED)
    try:
        n_train, n_test = _counts(prepared)
        gbt = md.fit_gbt(train, rounds, max_depth, step_size, seed)
        m = md.regression_metrics(gbt.transform(test), baseline_mean=md.mean_label(train))
    finally:
        prepared.unpersist()
    return _one_row(
        spark, "n_train bigint, n_test bigint, rounds int, max_depth int, rmse double, baseline_rmse double",
        (n_train, n_test, rounds, max_depth, m.rmse, m.baseline_rmse),
    )


def model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least squares, random forest and boosted trees on one split: RMSE, MAE, R-squared."""
    cleaned = cleaned_history(spark, data_dir)
    prepared, train, test, _ = _prepared_sides(cleaned, ex.DEFAULT_WEIGHTS, ex.DEFAULT_SEED)
    try:
        fitted = [
            ("linear", md.fit_linear(train)),
            ("random_forest", md.fit_random_forest(train)),
            ("gbt", md.fit_gbt(train)),
        ]
        results = [(name, md.regression_metrics(m.transform(test))) for name, m in fitted]
    finally:
        prepared.unpersist()
    best = min(range(len(results)), key=lambda i: (results[i][1].rmse, i))
    rows = [(name, m.rmse, m.mae, m.r2, i == best) for i, (name, m) in enumerate(results)]
    return spark.createDataFrame(rows, "model string, rmse double, mae double, r2 double, best boolean")


def forest_feature_importance(spark: SparkSession, data_dir: str, num_trees: int = 20, max_depth: int = 5, seed: int = 42) -> DataFrame:
    """The 13 features ranked by their importance in the fitted random forest."""
    cleaned = cleaned_history(spark, data_dir)
    prepared, train, _, _ = _prepared_sides(cleaned, ex.DEFAULT_WEIGHTS, ex.DEFAULT_SEED)
    try:
        rf = md.fit_random_forest(train, num_trees, max_depth, seed)
    finally:
        prepared.unpersist()
    imp = rf.featureImportances.toArray()
    order = sorted(range(len(FEATURES)), key=lambda i: (-imp[i], i))
    rows = [(r + 1, FEATURES[i], float(imp[i])) for r, i in enumerate(order)]
    return spark.createDataFrame(rows, "rank int, feature string, importance double")


def _pick(results: list[tuple[float, float, float | None]]) -> int:
    """Index of the lowest error; ties to smaller reg_param, then smaller elastic_net."""
    valid = [i for i, r in enumerate(results) if r[2] is not None]
    return min(valid, key=lambda i: (results[i][2], results[i][0], results[i][1]))


def regularized_regression_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Penalised least squares over the strength/mix grid, chosen by test RMSE."""
    cleaned = cleaned_history(spark, data_dir)
    prepared, train, test, _ = _prepared_sides(cleaned, ex.DEFAULT_WEIGHTS, ex.DEFAULT_SEED)
    results = []
    try:
        for reg in REG_PARAMS:
            for en in ELASTIC_NETS:
                if reg == 0 and results:  # without a penalty its mix means nothing
                    results.append((reg, en, *results[0][2:]))
                    continue
                model = md.fit_linear(train, reg, en)
                m = md.regression_metrics(model.transform(test))
                nonzero = int(sum(1 for c in model.coefficients.toArray() if c != 0.0))
                results.append((reg, en, m.rmse, nonzero))
    finally:
        prepared.unpersist()
    chosen = _pick([(r[0], r[1], r[2]) for r in results])
    rows = [(r[0], r[1], r[2], r[3], i == chosen) for i, r in enumerate(results)]
    return spark.createDataFrame(rows, "reg_param double, elastic_net double, rmse double, n_nonzero int, chosen boolean")


def cv_grid_search(spark: SparkSession, data_dir: str, folds: int = 5, seed: int = ex.DEFAULT_SEED) -> DataFrame:
    """Grid settings chosen by k-fold cross-validated RMSE on train rows, refitted and tested.

    The train rows are added up once for every fold; all settings are fitted and measured on these sums.
    """
    cleaned = cleaned_history(spark, data_dir)
    prepared, train, test, _ = _prepared_sides(cleaned, ex.DEFAULT_WEIGHTS, ex.DEFAULT_SEED)
    try:
        sums = product_sums(with_folds(train, folds, seed), len(FEATURES), "fold")
        if len(sums) < folds:
            raise ValueError(f"only {len(sums)} of {folds} folds have rows; too few to cross-validate")
        params = [(reg, en) for reg in REG_PARAMS for en in ELASTIC_NETS]
        # Without a penalty its mix means nothing, so one fit stands for all mixes.
        stands_for = {(reg, en): (reg, en if reg else ELASTIC_NETS[0]) for reg, en in params}
        fitted = sorted(set(stands_for.values()))
        found = {p: [] for p in fitted}
        for fold in sums.values():
            others = rows_with_sums(spark, sum(sums.values()) - fold).persist()
            for reg, en in fitted:
                model = md.linear_estimator(reg, en).setWeightCol("weight").fit(others)
                found[reg, en].append(rmse_with(model.coefficients.toArray(), model.intercept, fold))
            others.unpersist()
        errors = {p: sum(rmses) / folds for p, rmses in found.items()}
        means = [errors[stands_for[p]] for p in params]
        chosen = _pick([(p[0], p[1], means[i]) for i, p in enumerate(params)])
        best = md.fit_linear(train, params[chosen][0], params[chosen][1])
        test_rmse = md.regression_metrics(best.transform(test)).rmse
    finally:
        prepared.unpersist()
    rows = [
        (p[0], p[1], float(means[i]), i == chosen, test_rmse if i == chosen else None) for i, p in enumerate(params)
    ]
    return spark.createDataFrame(rows, "reg_param double, elastic_net double, mean_rmse double, chosen boolean, test_rmse double")


def with_folds(df: DataFrame, folds: int, seed: int) -> DataFrame:
    """Repeatable fold numbers for prepared rows, hashed from the features and label."""
    from pyspark.ml.functions import vector_to_array

    key = F.concat_ws("|", F.lit(str(seed)), F.array_join(vector_to_array(ex.FEATURES_COL).cast("array<string>"), ","), F.col(LABEL).cast("string"))
    fold = (F.conv(F.substring(F.md5(key), 1, 8), 16, 10).cast("long") % folds).cast("int")
    return df.withColumn("fold", fold)


def cross_validated_regression(spark: SparkSession, data_dir: str, folds: int = 5, seed: int = ex.DEFAULT_SEED) -> DataFrame:
    """k-fold cross-validation that refits codes, means and coefficients in every fold."""
    out = []
    cleaned = cleaned_history(spark, data_dir)
    rows = ex.fit_rows(cleaned).withColumn("fold", (ex.hash_unit(ex.SPLIT_KEY, seed) % folds).cast("int"))
    rows = rows.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        sizes = {r["fold"]: r["n"] for r in rows.groupBy("fold").agg(F.count(F.lit(1)).alias("n")).collect()}
        total = sum(sizes.values())
        # Values are counted once for each fold; every fit adds up the counts of its own folds.
        counts = written_once(ex.category_counts(rows, by=["fold"]), "counts-by-fold")
        for f in range(folds):
            train = rows.where(F.col("fold") != f)
            test = rows.where(F.col("fold") == f)
            seen = counts.where(F.col("fold") != f).groupBy("column_name", "value").agg(F.sum("n_rows").alias("n_rows"))
            prep = ex.fit_preparation(train, counts=seen)
            model = md.DelayModel(prep, md.fit_linear(prep.transform(train)))
            m = md.regression_metrics(model.transform(test))
            out.append((f, total - sizes.get(f, 0), sizes.get(f, 0), m.rmse))
    finally:
        rows.unpersist()
    rmses = [r[3] for r in out if r[3] is not None]
    summary = (None, sum(r[1] for r in out), sum(r[2] for r in out), sum(rmses) / len(rmses) if rmses else None)
    return spark.createDataFrame(out + [summary], "fold int, n_train bigint, n_test bigint, rmse double")


def score_feed_flights(pipeline, current: DataFrame) -> DataFrame:
    """Score current feed versions with a saved pipeline: cleaning row rules, then the model.

    Flight key columns are kept; rows with a missing categorical column are skipped.
    """
    flown = cleaning.filter_flown_flights(cleaning.drop_leakage_columns(current.select(*FLIGHT_COLUMNS)))
    labelled = cleaning.label_flights(cleaning.distinct_rows(flown), keep_year=True)
    scored = pipeline.transform(ex.scorable_rows(labelled))
    return scored.select(*FLIGHT_KEY, LABEL, "prediction")


def save_delay_model(spark: SparkSession, data_dir: str, model_path: str) -> str:
    """Fit the delay model on all labelled history flights and save its pipeline to ``model_path``."""
    cleaned = cleaned_history(spark, data_dir)
    _, model = _full_fit(spark, data_dir, cleaned)
    model.save(model_path)
    return model_path


def save_and_apply_model(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Fit on the history and save; load the saved pipeline and score current feed flights."""
    model_path = save_delay_model(spark, data_dir, model_path or scratch_path(spark, "delay-model"))
    # scoring side: only the saved folder is shared with the fitting side
    loaded = md.load_pipeline(model_path)
    current = feed.latest_flight_status(read_table(spark, data_dir, "ontime_feed"))
    return score_feed_flights(loaded, current)
