"""Univariate and multivariate profiles of flight records, and data-quality reports.

Every profile pre-aggregates inside each task before shuffling: unpivoted
columns are counted per (column, value) first, so a shuffle carries distinct
values, never raw rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aerolag.functions.clock import clock_text, date_key, day_part, is_valid_clock, weekday_name
from aerolag.layout import CLOCK_COLUMNS, DAY_PART_COLUMNS, FLIGHT_FIELDS
from aerolag.operators.cleaning import DAY_PART_CASE, WEEKDAY_CASE


def _unpivot(df: DataFrame, columns: list[str], name_col: str, value_col: str) -> DataFrame:
    """Long form of ``columns``: one row per (input row, column)."""
    pairs = ", ".join(f"'{c}', `{c}`" for c in columns)
    return df.selectExpr(f"stack({len(columns)}, {pairs}) AS ({name_col}, {value_col})")


def preview(df: DataFrame, n: int = 10, order_by: list[str] | None = None) -> DataFrame:
    """The first ``n`` rows of a stage for inspection; ordered first when ``order_by`` is given,
    which makes the preview repeatable (a top-k per task, then one small merge)."""
    return (df.orderBy(*order_by) if order_by else df).limit(n)


def weekday_names(df: DataFrame) -> DataFrame:
    """One row per non-null DayOfWeek value with its English name and row count."""
    counts = df.where(F.col("DayOfWeek").isNotNull()).groupBy("DayOfWeek").agg(F.count(F.lit(1)).alias("n_rows"))
    return counts.select("DayOfWeek", weekday_name("DayOfWeek").alias("weekday"), "n_rows")


def date_keys(df: DataFrame) -> DataFrame:
    """One row per distinct (Year, Month, DayofMonth) with its unpadded key and row count."""
    counts = df.groupBy("Year", "Month", "DayofMonth").agg(F.count(F.lit(1)).alias("n_rows"))
    return counts.select(
        "Year", "Month", "DayofMonth", date_key("Year", "Month", "DayofMonth").alias("date_key"), "n_rows"
    )


def _clock_value_counts(df: DataFrame, columns: list[str]) -> DataFrame:
    long = _unpivot(df.select(*columns), columns, "column_name", "hhmm").where(F.col("hhmm").isNotNull())
    return long.groupBy("hhmm").agg(F.count(F.lit(1)).alias("n_rows"))


def clock_formats(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Every distinct non-null clock value of the four time columns as HH:MM text."""
    counts = _clock_value_counts(df, columns or CLOCK_COLUMNS)
    return counts.select("hhmm", clock_text("hhmm").alias("clock"), "n_rows")


def day_parts(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Every distinct non-null departure/arrival time value with its day part."""
    counts = _clock_value_counts(df, columns or DAY_PART_COLUMNS)
    return counts.select("hhmm", day_part("hhmm").alias("day_part"), "n_rows")


def invalid_times_report(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Per (column, value): how many rows hold a value that is not a valid hhmm time."""
    columns = columns or CLOCK_COLUMNS
    long = _unpivot(df.select(*columns), columns, "column_name", "value")
    bad = long.where(F.col("value").isNotNull() & ~is_valid_clock("value"))
    return bad.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n_rows"))


def column_profile(df: DataFrame) -> DataFrame:
    """Counts, nulls, distinct values, range, mean and sample deviation of every column.

    Two aggregation levels: (column, value) frequencies, computed partially in
    every task, then one row per column from those frequencies. Integer sums are
    exact decimals, so the mean and deviation lose nothing to rounding at scale.
    """
    int_cols = [f.name for f in df.schema.fields if isinstance(f.dataType, T.IntegralType)]
    columns = df.columns
    long_parts = []
    for c in columns:
        is_int = c in int_cols
        long_parts.append(
            f"'{c}', {'true' if is_int else 'false'}, "
            + (f"CAST(`{c}` AS BIGINT), CAST(NULL AS STRING)" if is_int else f"CAST(NULL AS BIGINT), CAST(`{c}` AS STRING)")
        )
    long = df.selectExpr(
        f"stack({len(columns)}, {', '.join(long_parts)}) AS (column_name, is_int, ival, sval)"
    )
    freq = long.groupBy("column_name", "is_int", "ival", "sval").agg(F.count(F.lit(1)).alias("cnt"))
    present = F.col("ival").isNotNull() | F.col("sval").isNotNull()
    cnt = F.col("cnt").cast("decimal(38,0)")
    x = F.col("ival").cast("decimal(38,0)")
    per_col = freq.groupBy("column_name").agg(
        F.first("is_int").alias("is_int"),
        F.sum("cnt").alias("n_rows"),
        F.sum(F.when(~present, F.col("cnt")).otherwise(0)).alias("n_null"),
        F.count(F.when(present, F.lit(1))).alias("n_distinct"),
        F.min("ival").alias("imin"),
        F.max("ival").alias("imax"),
        F.min("sval").alias("smin"),
        F.max("sval").alias("smax"),
        F.sum(F.when(F.col("ival").isNotNull(), cnt)).alias("n"),
        F.sum(F.when(F.col("ival").isNotNull(), cnt * x)).alias("s1"),
        F.sum(F.when(F.col("ival").isNotNull(), cnt * x * x)).alias("s2"),
    )
    n = F.col("n")
    mean = F.when(F.col("is_int") & (n > 0), (F.col("s1").cast("double") / n.cast("double")))
    # sample variance from exact sums: (n * s2 - s1^2) / (n * (n - 1))
    var_num = (n * F.col("s2") - F.col("s1") * F.col("s1")).cast("double")
    var = var_num / (n.cast("double") * (n.cast("double") - 1.0))
    stddev = F.when(F.col("is_int") & (n >= 2), F.sqrt(F.greatest(var, F.lit(0.0))))
    out = per_col.select(
        "column_name",
        F.col("n_rows").cast("long").alias("n_rows"),
        F.col("n_null").cast("long").alias("n_null"),
        F.col("n_distinct").cast("long").alias("n_distinct"),
        F.when(F.col("is_int"), F.col("imin").cast("string")).otherwise(F.col("smin")).alias("min_value"),
        F.when(F.col("is_int"), F.col("imax").cast("string")).otherwise(F.col("smax")).alias("max_value"),
        mean.alias("mean"),
        stddev.alias("stddev"),
    )
    return out


# Columns correlated pairwise, in the order pairs are listed.
CORRELATION_COLUMNS = [
    "DepDelay",
    "ArrDelay",
    "TaxiOut",
    "Distance",
    "CRSElapsedTime",
    "Month",
    "DayofMonth",
    "FlightNum",
]


def numeric_correlations(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Pearson correlation of every column pair over rows where both are present.

    One global aggregate computes all pairs at once; zero variance or fewer than
    two rows gives null.
    """
    columns = columns or CORRELATION_COLUMNS
    pairs = [(a, b) for i, a in enumerate(columns) for b in columns[i + 1 :]]
    aggs = []
    for i, (a, b) in enumerate(pairs):
        both = F.col(a).isNotNull() & F.col(b).isNotNull()
        aggs.append(F.count(F.when(both, F.lit(1))).alias(f"n{i}"))
        x, y = (F.when(both, F.col(c).cast("double")) for c in (a, b))
        aggs.append(F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y)).alias(f"c{i}"))
    wide = df.agg(*aggs)
    rows = ", ".join(f"'{a}', '{b}', n{i}, c{i}" for i, (a, b) in enumerate(pairs))
    long = wide.selectExpr(f"stack({len(pairs)}, {rows}) AS (col_a, col_b, n, corr)")
    # Rounding can carry the quotient of proportional columns past 1.
    within = F.greatest(F.lit(-1.0), F.least(F.lit(1.0), F.col("corr")))
    corr = F.when((F.col("n") >= 2) & F.col("corr").isNotNull() & ~F.isnan("corr"), within)
    return long.select("col_a", "col_b", F.col("n").cast("long").alias("n"), corr.alias("corr"))


def delay_histogram(df: DataFrame, bin_minutes: int = 15, cap: int = 300) -> DataFrame:
    """Arrival delay in ``bin_minutes`` bins, delays of ``cap`` or more in one bin."""
    d = F.col("ArrDelay")
    bin_start = F.least(F.floor(d / bin_minutes) * bin_minutes, F.lit(cap)).cast("int")
    counts = df.where(d.isNotNull()).groupBy(bin_start.alias("bin_start")).agg(F.count(F.lit(1)).alias("n_rows"))
    total = F.sum("n_rows").over(_whole())
    return counts.select("bin_start", "n_rows", (F.col("n_rows") / total).alias("share"))


def _whole():
    """A window over the whole (already aggregated, small) result."""
    from pyspark.sql import Window

    return Window.partitionBy()


def duplicate_flight_report(df: DataFrame, key: list[str] | None = None) -> DataFrame:
    """Flight keys held by two or more rows, with the number of distinct versions.

    The rows are hash-partitioned once on the flight key; counting full-row
    versions and then keys both reuse that partitioning, so there is one shuffle.
    """
    key = key or ["Year", "Month", "DayofMonth", "UniqueCarrier", "FlightNum", "Origin", "CRSDepTime"]
    versions = df.repartition(*key).groupBy(*df.columns).agg(F.count(F.lit(1)).alias("cnt"))
    per_key = versions.groupBy(*key).agg(
        F.sum("cnt").cast("long").alias("n_rows"), F.count(F.lit(1)).cast("long").alias("n_versions")
    )
    return per_key.where(F.col("n_rows") >= 2)


# Reference SQL (DuckDB) of the profiles, over a view named ontime.

WEEKDAY_NAME_SQL = f"""
SELECT DayOfWeek, {WEEKDAY_CASE.format(d='DayOfWeek')} AS weekday, count(*) AS n_rows
FROM ontime WHERE DayOfWeek IS NOT NULL GROUP BY DayOfWeek
"""

DATE_KEY_SQL = """
SELECT Year, Month, DayofMonth,
       concat_ws('/', CAST(Year AS VARCHAR), CAST(Month AS VARCHAR), CAST(DayofMonth AS VARCHAR)) AS date_key,
       count(*) AS n_rows
FROM ontime GROUP BY Year, Month, DayofMonth
"""

CLOCK_FORMAT_SQL = """
WITH v AS (
  SELECT DepTime AS t FROM ontime UNION ALL SELECT CRSDepTime FROM ontime
  UNION ALL SELECT ArrTime FROM ontime UNION ALL SELECT CRSArrTime FROM ontime
)
SELECT t AS hhmm, printf('%02d:%02d', CAST(trunc(t / 100) AS INTEGER), t % 100) AS clock, count(*) AS n_rows
FROM v WHERE t IS NOT NULL GROUP BY t
"""

DAY_PART_SQL = f"""
WITH v AS (SELECT DepTime AS t FROM ontime UNION ALL SELECT CRSDepTime FROM ontime UNION ALL SELECT CRSArrTime FROM ontime)
SELECT t AS hhmm, {DAY_PART_CASE.format(t='t')} AS day_part, count(*) AS n_rows
FROM v WHERE t IS NOT NULL GROUP BY t
"""

INVALID_TIMES_SQL = """
WITH v AS (
  SELECT 'DepTime' AS column_name, DepTime AS value FROM ontime
  UNION ALL SELECT 'CRSDepTime', CRSDepTime FROM ontime
  UNION ALL SELECT 'ArrTime', ArrTime FROM ontime
  UNION ALL SELECT 'CRSArrTime', CRSArrTime FROM ontime
)
SELECT column_name, value, count(*) AS n_rows FROM v
WHERE value IS NOT NULL AND (value < 0 OR value > 2400 OR (value <> 2400 AND value % 100 > 59))
GROUP BY column_name, value
"""


def _profile_branch(c: str, is_int: bool) -> str:
    if is_int:
        return (
            f"SELECT '{c}' AS column_name, count(*) AS n_rows, count(*) - count({c}) AS n_null, "
            f"count(DISTINCT {c}) AS n_distinct, CAST(min({c}) AS VARCHAR) AS min_value, "
            f"CAST(max({c}) AS VARCHAR) AS max_value, avg({c}) AS mean, stddev_samp({c}) AS stddev FROM ontime"
        )
    return (
        f"SELECT '{c}', count(*), count(*) - count({c}), count(DISTINCT {c}), min({c}), max({c}), "
        f"CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE) FROM ontime"
    )


COLUMN_PROFILE_SQL = "\nUNION ALL\n".join(
    _profile_branch(c, kind == "int") for c, kind in FLIGHT_FIELDS
)


def _corr_branch(a: str, b: str) -> str:
    both = f"{a} IS NOT NULL AND {b} IS NOT NULL"
    return (
        f"SELECT '{a}' AS col_a, '{b}' AS col_b, count(*) FILTER (WHERE {both}) AS n, "
        f"CASE WHEN count(*) FILTER (WHERE {both}) >= 2 AND var_pop({a}) FILTER (WHERE {both}) > 0 "
        f"AND var_pop({b}) FILTER (WHERE {both}) > 0 THEN corr({a}, {b}) FILTER (WHERE {both}) END AS corr FROM f"
    )


NUMERIC_CORRELATIONS_SQL = (
    "WITH f AS (SELECT DISTINCT * FROM ontime WHERE Cancelled = 0)\n"
    + "\nUNION ALL\n".join(
        _corr_branch(a, b) for i, a in enumerate(CORRELATION_COLUMNS) for b in CORRELATION_COLUMNS[i + 1 :]
    )
)

DELAY_HISTOGRAM_SQL = """
WITH d AS (SELECT DISTINCT * FROM ontime),
b AS (SELECT CAST(least(floor(ArrDelay / 15) * 15, 300) AS INTEGER) AS bin_start FROM d WHERE ArrDelay IS NOT NULL)
SELECT bin_start, count(*) AS n_rows, count(*) / sum(count(*)) OVER () AS share FROM b GROUP BY bin_start
"""

DUPLICATE_FLIGHT_REPORT_SQL = """
WITH v AS (SELECT *, count(*) AS cnt FROM ontime GROUP BY ALL)
SELECT Year, Month, DayofMonth, UniqueCarrier, FlightNum, Origin, CRSDepTime,
       CAST(sum(cnt) AS BIGINT) AS n_rows, count(*) AS n_versions
FROM v GROUP BY Year, Month, DayofMonth, UniqueCarrier, FlightNum, Origin, CRSDepTime
HAVING sum(cnt) >= 2
"""
