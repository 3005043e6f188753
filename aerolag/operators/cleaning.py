"""Cleaning of raw flight records into the model table.

The steps run in a fixed order: drop the columns unknown at take-off, keep flown
flights with a positive scheduled duration, remove repeated rows, then derive the
weekday name, the date key and day parts. Whether ``DepTime`` stays is decided
once per run from how often actual and scheduled departures fall in the same
part of the day.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerolag.functions.clock import date_key, day_part, match_flag, weekday_name
from aerolag.layout import (
    CANCELLATION_COLUMNS,
    DAY_PART_COLUMNS,
    EXCLUDED_FROM_MODEL,
    LEAKAGE_COLUMNS,
    require_columns,
)
from aerolag.session import written_once

log = logging.getLogger("aerolag")

# The 17 columns left once leakage and cancellation columns are dropped, in layout order.
FLOWN_COLUMNS = [
    "Year", "Month", "DayofMonth", "DayOfWeek", "DepTime", "CRSDepTime", "CRSArrTime", "UniqueCarrier",
    "FlightNum", "TailNum", "CRSElapsedTime", "ArrDelay", "DepDelay", "Origin", "Dest", "Distance", "TaxiOut",
]

# Agreement percentage above which DepTime is taken as a copy of CRSDepTime.
DEFAULT_AGREEMENT_THRESHOLD = 70.0


def drop_leakage_columns(df: DataFrame) -> DataFrame:
    """Remove the ten columns only known after take-off; rows are untouched."""
    require_columns(df.columns, LEAKAGE_COLUMNS)
    return df.drop(*LEAKAGE_COLUMNS)


def filter_flown_flights(df: DataFrame) -> DataFrame:
    """Keep ``Cancelled = 0`` and ``CRSElapsedTime > 0`` (null fails both), then drop
    the cancellation columns. Diverted flights stay."""
    require_columns(df.columns, CANCELLATION_COLUMNS + ["CRSElapsedTime"])
    kept = df.where((F.col("Cancelled") == 0) & (F.col("CRSElapsedTime") > 0))
    return kept.drop(*CANCELLATION_COLUMNS)


def distinct_rows(df: DataFrame) -> DataFrame:
    """Each distinct row once, comparing every column with null equal to null.

    One shuffle hashed on all columns; hot values of any single column do not skew it.
    """
    return df.distinct()


def dedupe_flights(df: DataFrame) -> DataFrame:
    """Raw records to distinct flown rows: leakage dropped, filtered, deduplicated."""
    return distinct_rows(filter_flown_flights(drop_leakage_columns(df)))


def label_flights(df: DataFrame, keep_year: bool = False) -> DataFrame:
    """Weekday names, the date key and day parts, in place of the raw integers.

    ``DayOfWeek`` becomes a name, the three schedule/departure times become day
    parts, ``Year`` is folded into ``Date`` (appended last) and dropped unless
    ``keep_year`` asks to keep it as an identifying column.
    """
    require_columns(df.columns, ["Year", "Month", "DayofMonth", "DayOfWeek"])
    cols = []
    for c in df.columns:
        if c == "Year" and not keep_year:
            continue
        if c == "DayOfWeek":
            cols.append(weekday_name(c).alias(c))
        elif c in DAY_PART_COLUMNS:
            cols.append(day_part(c).alias(c))
        else:
            cols.append(F.col(c))
    cols.append(date_key("Year", "Month", "DayofMonth").alias("Date"))
    return df.select(*cols)


@dataclass(frozen=True)
class Agreement:
    """How often DepTime and CRSDepTime fall in the same day part."""

    n_rows: int
    n_agree: int
    agreement_pct: float | None
    drop_dep_time: bool


def agreement_columns(df: DataFrame, threshold: float = DEFAULT_AGREEMENT_THRESHOLD) -> DataFrame:
    """One row: rows, agreeing rows, the percentage and the drop decision.

    ``df`` holds day-part labels in ``DepTime`` and ``CRSDepTime``. A single global
    aggregate, partially computed in every task.
    """
    agg = df.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.coalesce(F.sum(match_flag("DepTime", "CRSDepTime")), F.lit(0)).cast("long").alias("n_agree"),
    )
    pct = F.when(F.col("n_rows") > 0, F.col("n_agree") * 100.0 / F.col("n_rows"))
    return agg.select(
        "n_rows",
        "n_agree",
        pct.alias("agreement_pct"),
        F.coalesce(pct > F.lit(threshold), F.lit(False)).alias("drop_dep_time"),
    )


def dep_time_agreement(df: DataFrame, threshold: float = DEFAULT_AGREEMENT_THRESHOLD) -> DataFrame:
    """Agreement of deduplicated raw rows, after mapping both times to day parts."""
    parts = df.select(day_part("DepTime").alias("DepTime"), day_part("CRSDepTime").alias("CRSDepTime"))
    return agreement_columns(parts, threshold)


def measure_agreement(labelled: DataFrame, threshold: float = DEFAULT_AGREEMENT_THRESHOLD) -> Agreement:
    """Run the agreement aggregate once and bring its single row back."""
    row = agreement_columns(labelled, threshold).first()
    return Agreement(row["n_rows"], row["n_agree"], row["agreement_pct"], bool(row["drop_dep_time"]))


def clean_flights_with_report(
    df: DataFrame,
    threshold: float = DEFAULT_AGREEMENT_THRESHOLD,
    drop_dep_time: bool | None = None,
) -> tuple[DataFrame, Agreement | None]:
    """The model table and the DepTime decision.

    With ``drop_dep_time`` left as None the deduplicated rows are written once, the
    agreement is measured on them and reported, and the table continues from them; passing a decision skips the measurement, which is how a fitted
    model reapplies the choice it was trained with.
    """
    labelled = label_flights(dedupe_flights(df))
    report = None
    if drop_dep_time is None:
        labelled = written_once(labelled, "labelled-flights")
        report = measure_agreement(labelled, threshold)
        log.info(
            "DepTime agreement %s%% over %d rows; drop DepTime: %s",
            report.agreement_pct,
            report.n_rows,
            report.drop_dep_time,
        )
        drop_dep_time = report.drop_dep_time
    if drop_dep_time:
        labelled = labelled.drop("DepTime")
    return labelled, report


def clean_flights(
    df: DataFrame,
    threshold: float = DEFAULT_AGREEMENT_THRESHOLD,
    drop_dep_time: bool | None = None,
) -> DataFrame:
    """Raw 29-column records to the cleaned, labelled model table."""
    return clean_flights_with_report(df, threshold, drop_dep_time)[0]


def unusable_columns(cleaned: DataFrame) -> DataFrame:
    """Per cleaned column: non-null count, whether it is all null, whether the model drops it.

    One global aggregate of ``count(column)`` per column, then a stack into rows.
    """
    counts = cleaned.agg(*[F.count(F.col(c)).alias(c) for c in cleaned.columns])
    pairs = ", ".join(f"'{c}', `{c}`" for c in cleaned.columns)
    stacked = counts.selectExpr(f"stack({len(cleaned.columns)}, {pairs}) AS (column_name, n_non_null)")
    all_null = F.col("n_non_null") == 0
    return stacked.select(
        "column_name",
        F.col("n_non_null").cast("long").alias("n_non_null"),
        all_null.alias("all_null"),
        (all_null | F.col("column_name").isin(EXCLUDED_FROM_MODEL)).alias("dropped"),
    )


# Reference SQL (DuckDB) of the cleaning steps, over a view named ontime.

# Day part of an hhmm time t, as ``day_part`` computes it.
DAY_PART_CASE = (
    "CASE WHEN {t} IS NULL OR {t} < 0 OR {t} > 2400 OR ({t} <> 2400 AND {t} % 100 > 59) THEN NULL "
    "WHEN {t} = 2400 OR {t} < 600 THEN 'Night' WHEN {t} < 1200 THEN 'Morning' "
    "WHEN {t} < 1800 THEN 'Afternoon' ELSE 'Evening' END"
)
WEEKDAY_CASE = (
    "CASE {d} WHEN 1 THEN 'Monday' WHEN 2 THEN 'Tuesday' WHEN 3 THEN 'Wednesday' WHEN 4 THEN 'Thursday' "
    "WHEN 5 THEN 'Friday' WHEN 6 THEN 'Saturday' WHEN 7 THEN 'Sunday' END"
)
DATE_KEY_SQL_EXPR = "concat_ws('/', CAST(Year AS VARCHAR), CAST(Month AS VARCHAR), CAST(DayofMonth AS VARCHAR))"

KEPT_19 = (
    "Year, Month, DayofMonth, DayOfWeek, DepTime, CRSDepTime, CRSArrTime, UniqueCarrier, FlightNum, TailNum, "
    "CRSElapsedTime, ArrDelay, DepDelay, Origin, Dest, Distance, TaxiOut, Cancelled, CancellationCode"
)
KEPT_17 = (
    "Year, Month, DayofMonth, DayOfWeek, DepTime, CRSDepTime, CRSArrTime, UniqueCarrier, FlightNum, TailNum, "
    "CRSElapsedTime, ArrDelay, DepDelay, Origin, Dest, Distance, TaxiOut"
)

DROP_LEAKAGE_COLUMNS_SQL = f"SELECT {KEPT_19} FROM ontime"

FLOWN_FLIGHTS_SQL = f"SELECT {KEPT_17} FROM ontime WHERE Cancelled = 0 AND CRSElapsedTime > 0"

def deduped_flights_sql(source: str = "ontime") -> str:
    """Distinct flown rows of ``source`` (a table name or a parenthesised query)."""
    return f"SELECT DISTINCT {KEPT_17} FROM {source} WHERE Cancelled = 0 AND CRSElapsedTime > 0"


DEDUPED_FLIGHTS_SQL = deduped_flights_sql()

DEP_TIME_AGREEMENT_SQL = f"""
WITH d AS ({DEDUPED_FLIGHTS_SQL}),
p AS (SELECT {DAY_PART_CASE.format(t='DepTime')} AS a, {DAY_PART_CASE.format(t='CRSDepTime')} AS b FROM d),
c AS (SELECT count(*) AS n_rows, CAST(count(*) FILTER (WHERE a = b) AS BIGINT) AS n_agree FROM p)
SELECT n_rows, n_agree,
       CASE WHEN n_rows > 0 THEN n_agree * 100.0 / n_rows END AS agreement_pct,
       coalesce(CASE WHEN n_rows > 0 THEN n_agree * 100.0 / n_rows END > 70, false) AS drop_dep_time
FROM c
"""

# The branch taken when agreement is above 70 percent: DepTime dropped.
def clean_flights_sql(source: str = "ontime") -> str:
    return f"""
WITH d AS ({deduped_flights_sql(source)})
SELECT Month, DayofMonth, {WEEKDAY_CASE.format(d='DayOfWeek')} AS DayOfWeek,
       {DAY_PART_CASE.format(t='CRSDepTime')} AS CRSDepTime, {DAY_PART_CASE.format(t='CRSArrTime')} AS CRSArrTime,
       UniqueCarrier, FlightNum, TailNum, CRSElapsedTime, ArrDelay, DepDelay, Origin, Dest, Distance, TaxiOut,
       {DATE_KEY_SQL_EXPR} AS Date
FROM d
"""


CLEAN_FLIGHTS_SQL = clean_flights_sql()

UNUSABLE_COLUMNS_SQL = f"""
WITH c AS ({CLEAN_FLIGHTS_SQL}),
n AS (SELECT {', '.join(f"count({c}) AS {c}" for c in ['Month', 'DayofMonth', 'DayOfWeek', 'CRSDepTime', 'CRSArrTime', 'UniqueCarrier', 'FlightNum', 'TailNum', 'CRSElapsedTime', 'ArrDelay', 'DepDelay', 'Origin', 'Dest', 'Distance', 'TaxiOut', 'Date'])} FROM c)
SELECT column_name, CAST(n_non_null AS BIGINT) AS n_non_null, n_non_null = 0 AS all_null,
       n_non_null = 0 OR column_name IN ('TailNum', 'TaxiOut') AS dropped
FROM (UNPIVOT n ON COLUMNS(*) INTO NAME column_name VALUE n_non_null)
"""
