"""How far new flight files have moved away from the history that a model was fitted on."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aerolag.session import written_once

NUMBERS = ["Month", "DayofMonth", "FlightNum", "CRSElapsedTime", "DepDelay", "Distance"]
TEXTS = ["DayOfWeek", "CRSArrTime", "CRSDepTime", "UniqueCarrier", "Origin", "Dest"]

VALUE = ["column_name", "number", "text"]


def _value_counts(rows: DataFrame, by: list[str]) -> DataFrame:
    """Rows per column and value, nulls included; counted in every task before they are sent."""
    parts = [f"'{c}', CAST({c} AS DOUBLE), CAST(NULL AS STRING)" for c in NUMBERS] + [f"'{c}', CAST(NULL AS DOUBLE), {c}" for c in TEXTS]
    long = rows.select(*by, F.expr(f"stack({len(parts)}, {', '.join(parts)}) AS (column_name, number, text)"))
    return long.groupBy(*by, *VALUE).agg(F.count(F.lit(1)).alias("n"))


def _as_share(value: Column) -> Column:
    """Keep rounding from carrying a share below 0 or above 1; null stays null."""
    return F.when(value.isNotNull(), F.greatest(F.least(value, F.lit(1.0)), F.lit(0.0)))


def input_drift(new_flights: DataFrame, history: DataFrame, by: str = "file_name") -> DataFrame:
    """One row per ``by`` and column: missing values, values the history lacks, and the shift.

    For numbers ``shift`` is the largest difference between both cumulative distributions,
    for text half the summed difference between the shares of every value. Both inputs
    shrink to counts per value first; nothing after that depends on the number of rows.
    """
    counts = written_once(_value_counts(new_flights, [by]), "new-value-counts")
    missing = F.col("number").isNull() & F.col("text").isNull()
    past = _value_counts(history, []).where(~missing).withColumnRenamed("n", "h")

    # Share of the history at or below every value that occurs on either side.
    known = counts.where(~missing).select(*VALUE).distinct()
    either = known.join(past, [known[c].eqNullSafe(past[c]) for c in VALUE], "full").select(
        *[F.coalesce(known[c], past[c]).alias(c) for c in VALUE], F.coalesce("h", F.lit(0)).alias("h")
    )
    upto = Window.partitionBy("column_name").orderBy("number", "text").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = Window.partitionBy("column_name")
    shares = either.select(
        *[F.col(c).alias(f"_{c}") for c in VALUE], "h", F.sum("h").over(upto).alias("h_upto"), F.sum("h").over(whole).alias("h_all")
    )

    own = Window.partitionBy(by, "column_name")
    own_upto = own.orderBy("number", "text").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    present = F.when(~missing, F.col("n"))
    placed = counts.select(
        by, *VALUE, "n", F.sum("n").over(own).alias("n_rows"), F.sum(present).over(own).alias("n_all"), F.sum(present).over(own_upto).alias("n_upto")
    )
    joined = placed.join(shares, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in VALUE], "left")

    share, h_share = F.col("n") / F.col("n_all"), F.col("h") / F.col("h_all")
    at = F.abs(F.col("n_upto") / F.col("n_all") - F.col("h_upto") / F.col("h_all"))
    below = F.abs((F.col("n_upto") - F.col("n")) / F.col("n_all") - (F.col("h_upto") - F.col("h")) / F.col("h_all"))
    compared = ~missing & (F.col("h_all") > 0)
    result = joined.groupBy(by, "column_name").agg(
        F.first("n_rows").alias("n_rows"),
        F.coalesce(F.sum(F.when(missing, F.col("n"))), F.lit(0)).alias("n_null"),
        F.sum(F.when(compared, F.when(F.col("h") == 0, share).otherwise(0.0))).alias("unseen_share"),
        F.max(F.when(compared, F.greatest(at, below))).alias("number_shift"),
        # Values that only the history has add their own share: all of it but what is met here.
        (F.sum(F.when(compared, F.abs(share - h_share) - h_share)) + 1).alias("text_shift"),
    )
    shift = F.when(F.col("column_name").isin(NUMBERS), F.col("number_shift")).otherwise(F.col("text_shift") / 2)
    return result.select(
        by,
        "column_name",
        "n_rows",
        (F.col("n_null") / F.col("n_rows")).alias("null_share"),
        _as_share(F.col("unseen_share")).alias("unseen_share"),
        _as_share(shift).alias("shift"),
    )


def input_drift_sql(new_flights: str, history: str) -> str:
    """Reference SQL (DuckDB) over two queries, comparing every file with the history value by value."""
    parts = []
    for c in [*NUMBERS, *TEXTS]:
        numeric = c in NUMBERS
        shift = (
            f"(SELECT max(abs((SELECT avg(CAST(a.{c} <= v.v AS INT)) FROM new a WHERE a.file_name = f.file_name AND a.{c} IS NOT NULL) "
            f"- (SELECT avg(CAST(b.{c} <= v.v AS INT)) FROM past b WHERE b.{c} IS NOT NULL))) "
            f"FROM (SELECT {c} AS v FROM new UNION SELECT {c} FROM past) v WHERE v.v IS NOT NULL)"
            if numeric
            else f"(SELECT sum(abs(coalesce(x.s, 0) - coalesce(y.s, 0))) / 2 FROM "
            f"(SELECT a.{c} AS v, count(*) / sum(count(*)) OVER () AS s FROM new a WHERE a.file_name = f.file_name AND a.{c} IS NOT NULL GROUP BY a.{c}) x "
            f"FULL JOIN (SELECT b.{c} AS v, count(*) / sum(count(*)) OVER () AS s FROM past b WHERE b.{c} IS NOT NULL GROUP BY b.{c}) y ON x.v = y.v)"
        )
        parts.append(
            f"SELECT f.file_name, '{c}' AS column_name, f.n_rows, f.null_{c} AS null_share, f.unseen_{c} AS unseen_share, "
            f"CASE WHEN f.null_{c} < 1 THEN {shift} END AS shift FROM f"
        )
    measures = ", ".join(
        f"avg(CAST({c} IS NULL AS INT)) AS null_{c}, "
        f"avg(CASE WHEN {c} IS NOT NULL THEN CAST({c} NOT IN (SELECT {c} FROM past WHERE {c} IS NOT NULL) AS INT) END) AS unseen_{c}"
        for c in [*NUMBERS, *TEXTS]
    )
    return f"WITH new AS ({new_flights}), past AS ({history}), f AS (SELECT file_name, count(*) AS n_rows, {measures} FROM new GROUP BY file_name) " + " UNION ALL ".join(parts)
