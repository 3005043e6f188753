"""Grouped delay, cancellation and diversion reports over flight records.

Reports take records as given; callers pass distinct rows where exact repeats
must count once (see ``aerolag.operators.cleaning.distinct_rows``). Every report
is a grouped aggregate whose partial aggregation runs in each task before the
shuffle, so a dominating hub or carrier costs one pre-aggregated row per task,
not a skewed reducer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aerolag.functions.clock import departure_hour
from aerolag.operators.cleaning import CLEAN_FLIGHTS_SQL



def _count_if(cond: Column) -> Column:
    return F.count(F.when(cond, F.lit(1)))


def _share(part: Column, whole: Column) -> Column:
    return F.when(whole > 0, part / whole)


def _arrival_stats() -> list[Column]:
    d = F.col("ArrDelay")
    return [
        F.count(F.lit(1)).alias("n_scheduled"),
        _count_if(F.col("Cancelled") == 1).alias("n_cancelled"),
        F.count(d).alias("n_arrived"),
        F.avg(d).alias("mean_arr_delay"),
        F.avg("DepDelay").alias("mean_dep_delay"),
        _count_if(d >= 15).alias("n_late"),
    ]


def delay_by_carrier(flights: DataFrame) -> DataFrame:
    """Per carrier: scheduled, cancelled and arrived flights, mean delays, late share, worst delay."""
    g = flights.groupBy("UniqueCarrier").agg(*_arrival_stats(), F.max("ArrDelay").alias("max_arr_delay"))
    return g.select(
        "UniqueCarrier",
        "n_scheduled",
        "n_cancelled",
        "n_arrived",
        "mean_arr_delay",
        "mean_dep_delay",
        _share(F.col("n_late"), F.col("n_arrived")).alias("late_share"),
        "max_arr_delay",
    )


def delay_by_origin(flights: DataFrame) -> DataFrame:
    """Per origin airport: scheduled, cancelled and arrived flights, mean delays and taxi-out, late share."""
    g = flights.groupBy("Origin").agg(*_arrival_stats(), F.avg("TaxiOut").alias("mean_taxi_out"))
    return g.select(
        "Origin",
        "n_scheduled",
        "n_cancelled",
        "n_arrived",
        "mean_arr_delay",
        "mean_dep_delay",
        "mean_taxi_out",
        _share(F.col("n_late"), F.col("n_arrived")).alias("late_share"),
    )


def route_delay_stats(flights: DataFrame) -> DataFrame:
    """Per directed (Origin, Dest) route: arrivals, mean and sample deviation of delay, mean distance."""
    return flights.groupBy("Origin", "Dest").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count("ArrDelay").alias("n_arrived"),
        F.avg("ArrDelay").alias("mean_arr_delay"),
        F.stddev_samp("ArrDelay").alias("stddev_arr_delay"),
        F.avg("Distance").alias("mean_distance"),
    )


def delay_rollup(flights: DataFrame) -> DataFrame:
    """Flown flights and mean arrival delay by (Year, Month, carrier) with rollup subtotals.

    ``grouping_level`` is 0 for full groups, 1 per year-month, 2 per year and 3 overall.
    """
    flown = flights.where(F.col("Cancelled") == 0)
    g = flown.rollup("Year", "Month", "UniqueCarrier").agg(
        (F.grouping("Year") + F.grouping("Month") + F.grouping("UniqueCarrier")).cast("int").alias("grouping_level"),
        F.count(F.lit(1)).alias("n_flights"),
        F.count("ArrDelay").alias("n_arrived"),
        F.avg("ArrDelay").alias("mean_arr_delay"),
    )
    return g.select("Year", "Month", "UniqueCarrier", "grouping_level", "n_flights", "n_arrived", "mean_arr_delay")


def cancellation_rates(flights: DataFrame) -> DataFrame:
    """Cancellation rate per carrier and month, split by reason code A to D."""
    cancelled = F.col("Cancelled") == 1
    code = F.col("CancellationCode")
    g = flights.groupBy("UniqueCarrier", "Year", "Month").agg(
        F.count(F.lit(1)).alias("n_scheduled"),
        _count_if(cancelled).alias("n_cancelled"),
        *[_count_if(cancelled & (code == c)).alias(f"n_code_{c.lower()}") for c in ["A", "B", "C", "D"]],
    )
    return g.select(
        "UniqueCarrier",
        "Year",
        "Month",
        "n_scheduled",
        "n_cancelled",
        (F.col("n_cancelled") / F.col("n_scheduled")).alias("cancel_rate"),
        "n_code_a",
        "n_code_b",
        "n_code_c",
        "n_code_d",
    )


# Output names of the five cause sums, in layout order of the cause columns.
CAUSE_OUTPUTS = [
    ("CarrierDelay", "carrier_min"),
    ("WeatherDelay", "weather_min"),
    ("NASDelay", "nas_min"),
    ("SecurityDelay", "security_min"),
    ("LateAircraftDelay", "late_aircraft_min"),
]


def delay_cause_breakdown(flights: DataFrame) -> DataFrame:
    """Minutes of delay by reported cause per carrier and year, for arrivals 15+ minutes late."""
    late = flights.where(F.col("ArrDelay") >= 15)
    no_cause = F.lit(True)
    for c, _ in CAUSE_OUTPUTS:
        no_cause = no_cause & F.col(c).isNull()
    sums = [F.coalesce(F.sum(F.col(c).cast("long")), F.lit(0)).alias(name) for c, name in CAUSE_OUTPUTS]
    g = late.groupBy("UniqueCarrier", "Year").agg(
        F.count(F.lit(1)).alias("n_delayed"), *sums, _count_if(no_cause).alias("n_without_cause")
    )
    total = sum((F.col(name) for _, name in CAUSE_OUTPUTS), F.lit(0).cast("long"))
    return g.select(
        "UniqueCarrier", "Year", "n_delayed", *[name for _, name in CAUSE_OUTPUTS], "n_without_cause",
        total.alias("total_min"),
    )


def on_time_performance(flights: DataFrame, late_minutes: int = 15) -> DataFrame:
    """Monthly on-time rate per carrier; cancelled and diverted flights are not on time."""
    on_time = (
        (F.col("Cancelled") == 0) & (F.col("Diverted") == 0) & F.col("ArrDelay").isNotNull()
        & (F.col("ArrDelay") < late_minutes)
    )
    g = flights.groupBy("UniqueCarrier", "Year", "Month").agg(
        F.count(F.lit(1)).alias("n_scheduled"), _count_if(on_time).alias("n_on_time")
    )
    return g.withColumn("on_time_rate", F.col("n_on_time") / F.col("n_scheduled"))


def top_delayed_routes(flights: DataFrame, n: int = 20, min_arrived: int = 20) -> DataFrame:
    """The ``n`` routes with the highest mean arrival delay among those with enough arrivals.

    Ordered by mean delay, then arrivals, then codes; a top-k reduction per task
    keeps only ``n`` routes in flight before the final merge.
    """
    g = flights.groupBy("Origin", "Dest").agg(
        F.count("ArrDelay").alias("n_arrived"), F.avg("ArrDelay").alias("mean_arr_delay")
    )
    order = [F.col("mean_arr_delay").desc(), F.col("n_arrived").desc(), F.col("Origin").asc(), F.col("Dest").asc()]
    top = g.where(F.col("n_arrived") >= min_arrived).orderBy(*order).limit(n)
    rank = F.row_number().over(Window.orderBy(*order)).cast("int")
    return top.select(rank.alias("rank"), "Origin", "Dest", "n_arrived", "mean_arr_delay")


def taxi_out_congestion(flights: DataFrame) -> DataFrame:
    """Mean and longest taxi-out per origin and scheduled departure hour, flown flights only."""
    hour = departure_hour("CRSDepTime")
    rows = flights.where((F.col("Cancelled") == 0) & F.col("TaxiOut").isNotNull()).select(
        "Origin", hour.alias("hour"), "TaxiOut"
    )
    return rows.where(F.col("hour").isNotNull()).groupBy("Origin", "hour").agg(
        F.count(F.lit(1)).alias("n_rows"), F.avg("TaxiOut").alias("mean_taxi_out"), F.max("TaxiOut").alias("max_taxi_out")
    )


def diversion_rates(flights: DataFrame) -> DataFrame:
    """Share of departed flights diverted, per destination and month."""
    g = flights.where(F.col("Cancelled") == 0).groupBy("Dest", "Year", "Month").agg(
        F.count(F.lit(1)).alias("n_departed"), _count_if(F.col("Diverted") == 1).alias("n_diverted")
    )
    return g.withColumn("diversion_rate", F.col("n_diverted") / F.col("n_departed"))


def hourly_departure_profile(flights: DataFrame) -> DataFrame:
    """Flights and departure delay by scheduled departure hour, flown flights only."""
    rows = flights.where(F.col("Cancelled") == 0).select(departure_hour("CRSDepTime").alias("hour"), "DepDelay")
    g = rows.where(F.col("hour").isNotNull()).groupBy("hour").agg(
        F.count(F.lit(1)).alias("n_flights"),
        F.count("DepDelay").alias("n_departed"),
        F.avg("DepDelay").alias("mean_dep_delay"),
        _count_if(F.col("DepDelay") >= 15).alias("n_dep_late"),
    )
    return g.select(
        "hour", "n_flights", "n_departed", "mean_dep_delay",
        _share(F.col("n_dep_late"), F.col("n_departed")).alias("dep_late_share"),
    )


def day_part_delay(cleaned: DataFrame) -> DataFrame:
    """Mean arrival delay by scheduled departure day part and weekday name, nulls as groups."""
    return cleaned.groupBy("CRSDepTime", "DayOfWeek").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count("ArrDelay").alias("n_arrived"), F.avg("ArrDelay").alias("mean_arr_delay")
    )


def route_distance_check(flights: DataFrame) -> DataFrame:
    """Per route: null and distinct distances, the usual (modal, ties to smaller) distance and rows off it.

    Distances are counted per (route, distance) first, then reduced per route by
    taking the maximum of (count, -distance): no window and no per-route sort.
    """
    per_value = flights.groupBy("Origin", "Dest", "Distance").agg(F.count(F.lit(1)).alias("cnt"))
    known = F.col("Distance").isNotNull()
    g = per_value.groupBy("Origin", "Dest").agg(
        F.sum("cnt").alias("n_rows"),
        F.coalesce(F.sum(F.when(~known, F.col("cnt"))), F.lit(0)).alias("n_null"),
        F.count(F.when(known, F.lit(1))).alias("n_distinct"),
        F.sum(F.when(known, F.col("cnt"))).alias("n_known"),
        F.max(F.when(known, F.struct(F.col("cnt").alias("c"), (-F.col("Distance")).alias("neg")))).alias("mode"),
    )
    usual = (-F.col("mode.neg")).cast("int")
    return g.select(
        "Origin",
        "Dest",
        F.col("n_rows").cast("long").alias("n_rows"),
        F.col("n_null").cast("long").alias("n_null"),
        F.col("n_distinct").cast("long").alias("n_distinct"),
        usual.alias("usual_distance"),
        F.coalesce(F.col("n_known") - F.col("mode.c"), F.lit(0)).cast("long").alias("n_off"),
    )


def delay_quantiles_by_carrier(flights: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of arrival delay per carrier.

    A mergeable quantile sketch per carrier (rank error about 1/``accuracy``), so
    the largest carrier is summarised in every task instead of sorted in one.
    """
    arrived = flights.where(F.col("ArrDelay").isNotNull())
    q = F.percentile_approx("ArrDelay", [0.5, 0.9, 0.99], accuracy)
    g = arrived.groupBy("UniqueCarrier").agg(F.count(F.lit(1)).alias("n_arrived"), q.alias("_q"))
    return g.select(
        "UniqueCarrier", "n_arrived", *[F.col("_q")[i].cast("int").alias(n) for i, n in enumerate(["p50", "p90", "p99"])]
    )


def distinct_tails_approx(flights: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct tail numbers per carrier (HyperLogLog++, relative error about ``rsd``)."""
    return flights.groupBy("UniqueCarrier").agg(
        F.count(F.lit(1)).alias("n_rows"), F.approx_count_distinct("TailNum", rsd).cast("long").alias("approx_tails")
    )


# Reference SQL (DuckDB) of the reports, over a view named ontime.
_DISTINCT = "WITH d AS (SELECT DISTINCT * FROM ontime)\n"
_LATE_SHARE = "CASE WHEN count(ArrDelay) > 0 THEN count(*) FILTER (WHERE ArrDelay >= 15) / count(ArrDelay) END"

DELAY_BY_CARRIER_SQL = _DISTINCT + f"""
SELECT UniqueCarrier, count(*) AS n_scheduled, count(*) FILTER (WHERE Cancelled = 1) AS n_cancelled,
       count(ArrDelay) AS n_arrived, avg(ArrDelay) AS mean_arr_delay, avg(DepDelay) AS mean_dep_delay,
       {_LATE_SHARE} AS late_share, max(ArrDelay) AS max_arr_delay
FROM d GROUP BY UniqueCarrier
"""

DELAY_BY_ORIGIN_SQL = _DISTINCT + f"""
SELECT Origin, count(*) AS n_scheduled, count(*) FILTER (WHERE Cancelled = 1) AS n_cancelled,
       count(ArrDelay) AS n_arrived, avg(ArrDelay) AS mean_arr_delay, avg(DepDelay) AS mean_dep_delay,
       avg(TaxiOut) AS mean_taxi_out, {_LATE_SHARE} AS late_share
FROM d GROUP BY Origin
"""

ROUTE_DELAY_STATS_SQL = _DISTINCT + """
SELECT Origin, Dest, count(*) AS n_rows, count(ArrDelay) AS n_arrived, avg(ArrDelay) AS mean_arr_delay,
       stddev_samp(ArrDelay) AS stddev_arr_delay, avg(Distance) AS mean_distance
FROM d GROUP BY Origin, Dest
"""

DELAY_ROLLUP_SQL = _DISTINCT + """
SELECT Year, Month, UniqueCarrier,
       CAST(grouping(Year) + grouping(Month) + grouping(UniqueCarrier) AS INTEGER) AS grouping_level,
       count(*) AS n_flights, count(ArrDelay) AS n_arrived, avg(ArrDelay) AS mean_arr_delay
FROM d WHERE Cancelled = 0 GROUP BY ROLLUP (Year, Month, UniqueCarrier)
"""

CANCELLATION_RATES_SQL = _DISTINCT + """
SELECT UniqueCarrier, Year, Month, count(*) AS n_scheduled, count(*) FILTER (WHERE Cancelled = 1) AS n_cancelled,
       count(*) FILTER (WHERE Cancelled = 1) / count(*) AS cancel_rate,
       count(*) FILTER (WHERE Cancelled = 1 AND CancellationCode = 'A') AS n_code_a,
       count(*) FILTER (WHERE Cancelled = 1 AND CancellationCode = 'B') AS n_code_b,
       count(*) FILTER (WHERE Cancelled = 1 AND CancellationCode = 'C') AS n_code_c,
       count(*) FILTER (WHERE Cancelled = 1 AND CancellationCode = 'D') AS n_code_d
FROM d GROUP BY UniqueCarrier, Year, Month
"""

DELAY_CAUSE_BREAKDOWN_SQL = _DISTINCT + """
, g AS (
  SELECT UniqueCarrier, Year, count(*) AS n_delayed,
         CAST(coalesce(sum(CarrierDelay), 0) AS BIGINT) AS carrier_min,
         CAST(coalesce(sum(WeatherDelay), 0) AS BIGINT) AS weather_min,
         CAST(coalesce(sum(NASDelay), 0) AS BIGINT) AS nas_min,
         CAST(coalesce(sum(SecurityDelay), 0) AS BIGINT) AS security_min,
         CAST(coalesce(sum(LateAircraftDelay), 0) AS BIGINT) AS late_aircraft_min,
         count(*) FILTER (WHERE CarrierDelay IS NULL AND WeatherDelay IS NULL AND NASDelay IS NULL
                          AND SecurityDelay IS NULL AND LateAircraftDelay IS NULL) AS n_without_cause
  FROM d WHERE ArrDelay >= 15 GROUP BY UniqueCarrier, Year
)
SELECT *, carrier_min + weather_min + nas_min + security_min + late_aircraft_min AS total_min FROM g
"""

ON_TIME_PERFORMANCE_SQL = _DISTINCT + """
SELECT UniqueCarrier, Year, Month, count(*) AS n_scheduled,
       count(*) FILTER (WHERE Cancelled = 0 AND Diverted = 0 AND ArrDelay < 15) AS n_on_time,
       count(*) FILTER (WHERE Cancelled = 0 AND Diverted = 0 AND ArrDelay < 15) / count(*) AS on_time_rate
FROM d GROUP BY UniqueCarrier, Year, Month
"""

TOP_DELAYED_ROUTES_SQL = _DISTINCT + """
, g AS (SELECT Origin, Dest, count(ArrDelay) AS n_arrived, avg(ArrDelay) AS mean_arr_delay
        FROM d GROUP BY Origin, Dest HAVING count(ArrDelay) >= 20)
SELECT CAST(row_number() OVER (ORDER BY mean_arr_delay DESC, n_arrived DESC, Origin, Dest) AS INTEGER) AS rank,
       Origin, Dest, n_arrived, mean_arr_delay
FROM g ORDER BY rank LIMIT 20
"""

_HOUR = "CASE WHEN CRSDepTime BETWEEN 0 AND 2359 AND CRSDepTime % 100 <= 59 THEN CAST(trunc(CRSDepTime / 100) AS INTEGER) END"

TAXI_OUT_CONGESTION_SQL = _DISTINCT + f"""
, h AS (SELECT Origin, {_HOUR} AS hour, TaxiOut FROM d WHERE Cancelled = 0 AND TaxiOut IS NOT NULL)
SELECT Origin, hour, count(*) AS n_rows, avg(TaxiOut) AS mean_taxi_out, max(TaxiOut) AS max_taxi_out
FROM h WHERE hour IS NOT NULL GROUP BY Origin, hour
"""

DIVERSION_RATES_SQL = _DISTINCT + """
SELECT Dest, Year, Month, count(*) AS n_departed, count(*) FILTER (WHERE Diverted = 1) AS n_diverted,
       count(*) FILTER (WHERE Diverted = 1) / count(*) AS diversion_rate
FROM d WHERE Cancelled = 0 GROUP BY Dest, Year, Month
"""

HOURLY_DEPARTURE_PROFILE_SQL = _DISTINCT + f"""
, h AS (SELECT {_HOUR} AS hour, DepDelay FROM d WHERE Cancelled = 0)
SELECT hour, count(*) AS n_flights, count(DepDelay) AS n_departed, avg(DepDelay) AS mean_dep_delay,
       CASE WHEN count(DepDelay) > 0 THEN count(*) FILTER (WHERE DepDelay >= 15) / count(DepDelay) END AS dep_late_share
FROM h WHERE hour IS NOT NULL GROUP BY hour
"""

DAY_PART_DELAY_SQL = f"""
WITH c AS ({CLEAN_FLIGHTS_SQL})
SELECT CRSDepTime, DayOfWeek, count(*) AS n_rows, count(ArrDelay) AS n_arrived, avg(ArrDelay) AS mean_arr_delay
FROM c GROUP BY CRSDepTime, DayOfWeek
"""

ROUTE_DISTANCE_CHECK_SQL = _DISTINCT + """
, v AS (SELECT Origin, Dest, Distance, count(*) AS cnt FROM d GROUP BY Origin, Dest, Distance),
m AS (SELECT Origin, Dest, Distance AS usual, cnt AS usual_cnt,
             row_number() OVER (PARTITION BY Origin, Dest ORDER BY cnt DESC, Distance) AS r
      FROM v WHERE Distance IS NOT NULL)
SELECT v.Origin, v.Dest, CAST(sum(v.cnt) AS BIGINT) AS n_rows,
       CAST(coalesce(sum(v.cnt) FILTER (WHERE v.Distance IS NULL), 0) AS BIGINT) AS n_null,
       count(v.Distance) AS n_distinct, any_value(m.usual) AS usual_distance,
       CAST(coalesce(sum(v.cnt) FILTER (WHERE v.Distance IS NOT NULL), 0) - coalesce(any_value(m.usual_cnt), 0) AS BIGINT) AS n_off
FROM v LEFT JOIN m ON v.Origin = m.Origin AND v.Dest = m.Dest AND m.r = 1
GROUP BY v.Origin, v.Dest
"""


def route_delay_trend(flights: DataFrame) -> DataFrame:
    """Monthly mean arrival delay per route next to the same month one year before.

    Both sides are the per-(route, year, month) aggregate, so the self-join
    shuffles aggregated rows only; ``change`` is null when the route has no
    arrivals in that month of the previous year.
    """
    monthly = flights.where(F.col("ArrDelay").isNotNull()).groupBy("Origin", "Dest", "Year", "Month").agg(
        F.count(F.lit(1)).alias("n_arrived"), F.avg("ArrDelay").alias("mean_arr_delay")
    )
    before = monthly.select(
        "Origin", "Dest", (F.col("Year") + 1).alias("Year"), "Month", F.col("mean_arr_delay").alias("prev_year_mean")
    )
    joined = monthly.join(before, ["Origin", "Dest", "Year", "Month"], "left")
    return joined.select(
        "Origin", "Dest", "Year", "Month", "n_arrived", "mean_arr_delay", "prev_year_mean",
        (F.col("mean_arr_delay") - F.col("prev_year_mean")).alias("change"),
    )


ROUTE_DELAY_TREND_SQL = _DISTINCT + """
, m AS (SELECT Origin, Dest, Year, Month, count(*) AS n_arrived, avg(ArrDelay) AS mean_arr_delay
        FROM d WHERE ArrDelay IS NOT NULL GROUP BY Origin, Dest, Year, Month)
SELECT m.Origin, m.Dest, m.Year, m.Month, m.n_arrived, m.mean_arr_delay, p.mean_arr_delay AS prev_year_mean,
       m.mean_arr_delay - p.mean_arr_delay AS change
FROM m LEFT JOIN m p ON p.Origin = m.Origin AND p.Dest = m.Dest AND p.Year = m.Year - 1 AND p.Month = m.Month
"""
