"""Features derived from other flights: congestion at the airport and delay carried along a day.

All of them are known when an aircraft takes off, so that a delay model may use them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aerolag.functions.clock import is_valid_clock
from aerolag.operators.lookups import LEG_KEY, previous_leg_delay
from aerolag.session import broadcast_if_small

DEPARTURE = ["Year", "Month", "DayofMonth", "CRSDepTime", "UniqueCarrier", "FlightNum", "Origin", "DepDelay"]

CONGESTION_MINUTES = 60
# Minutes of an airport's departures that one window group holds, before the overlap.
SLICE_MINUTES = 720

# Arrival delay from which a leg is late.
LATE_MINUTES = 15


def departure_congestion(flights: DataFrame, minutes: int = CONGESTION_MINUTES) -> DataFrame:
    """Per departure: how many left the same airport in the ``minutes`` before it, and their mean delay.

    An airport's departures are cut into slices of time, so that a hub is shared by many
    tasks. The end of each slice is also dealt to the next one, which only looks back at it.
    """
    date = F.expr("try_cast(concat_ws('-', lpad(Year, 4, '0'), Month, DayofMonth) as date)")
    usable = (F.col("Cancelled") == 0) & F.col("DepDelay").isNotNull() & is_valid_clock("CRSDepTime", allow_2400=False) & date.isNotNull()
    clock = F.floor(F.col("CRSDepTime") / 100) * 60 + F.col("CRSDepTime") % 100
    left_at = F.unix_date(date).cast("long") * 1440 + clock + F.col("DepDelay")
    departures = flights.where(usable).select(*DEPARTURE).distinct().withColumn("_left", left_at)

    length = max(SLICE_MINUTES, minutes)
    own = F.floor(F.col("_left") / length)
    slices = F.when(F.pmod("_left", F.lit(length)) >= length - minutes, F.array(own, own + 1)).otherwise(F.array(own))
    dealt = departures.withColumn("_slice", F.explode(slices))
    before = Window.partitionBy("Origin", "_slice").orderBy("_left").rangeBetween(-minutes, -1)
    counted = dealt.select(
        *DEPARTURE,
        (F.col("_slice") == own).alias("_own"),
        F.count(F.lit(1)).over(before).alias("n_before"),
        F.avg("DepDelay").over(before).alias("mean_delay_before"),
    )
    return counted.where("_own").drop("_own")


def delay_cascades(legs: DataFrame, late_minutes: int = LATE_MINUTES) -> DataFrame:
    """Unbroken runs of late legs of one aircraft and day: where each began and what followed.

    ``legs`` is the result of ``previous_leg_delay``. Among late legs alone, the number of a
    leg less its place stays the same exactly as long as no other leg lies between.
    """
    aircraft_day = ["TailNum", "Year", "Month", "DayofMonth"]
    place = F.row_number().over(Window.partitionBy(*aircraft_day).orderBy("leg_of_day"))
    late = legs.where(F.col("ArrDelay") >= late_minutes).withColumn("_run", F.col("leg_of_day") - place)
    first = F.min_by(F.struct("leg_of_day", "CRSDepTime", "FlightNum", "Origin", "ArrDelay"), "leg_of_day").alias("first")
    runs = late.groupBy(*aircraft_day, "_run").agg(first, F.count(F.lit(1)).alias("n_legs"), F.sum("ArrDelay").alias("total"))
    return runs.select(
        *aircraft_day,
        F.col("first.leg_of_day").alias("first_leg"),
        "first.CRSDepTime",
        "first.FlightNum",
        "first.Origin",
        "n_legs",
        F.col("first.ArrDelay").alias("first_delay"),
        (F.col("total") - F.col("first.ArrDelay")).alias("later_delay"),
    )


def with_aircraft_features(rows: DataFrame, flights: DataFrame, planes: DataFrame) -> DataFrame:
    """``rows`` with ``plane_age`` and ``prev_arr_delay``, null where a flight has none.

    ``rows`` hold flight columns as recorded; legs are taken from all ``flights``. Both
    joins are on keys that occur once, so that no row is lost or doubled.
    """
    built = F.when(F.col("year").rlike("^[0-9]{4}$") & (F.col("year") != "0000"), F.col("year").cast("int"))
    register = planes.groupBy(F.col("tailnum").alias("TailNum")).agg(F.min(built).alias("_built"))
    legs = previous_leg_delay(flights, planes).select(*LEG_KEY, "prev_arr_delay")
    aged = rows.join(broadcast_if_small(register), "TailNum", "left").withColumn("plane_age", F.col("Year") - F.col("_built"))
    return aged.join(legs, LEG_KEY, "left").select(*rows.columns, "plane_age", "prev_arr_delay")


# Reference SQL (DuckDB), over views named ontime and planes.

DEPARTURE_CONGESTION_SQL = """
WITH d AS (
  SELECT DISTINCT Year, Month, DayofMonth, CRSDepTime, UniqueCarrier, FlightNum, Origin, DepDelay,
         datediff('day', DATE '1970-01-01', TRY_CAST(printf('%04d-%02d-%02d', Year, Month, DayofMonth) AS DATE)) * 1440
           + CRSDepTime // 100 * 60 + CRSDepTime % 100 + DepDelay AS left_at
  FROM ontime WHERE Cancelled = 0 AND DepDelay IS NOT NULL AND CRSDepTime BETWEEN 0 AND 2359 AND CRSDepTime % 100 < 60
    AND TRY_CAST(printf('%04d-%02d-%02d', Year, Month, DayofMonth) AS DATE) IS NOT NULL)
SELECT Year, Month, DayofMonth, CRSDepTime, UniqueCarrier, FlightNum, Origin, DepDelay,
       count(*) OVER w AS n_before, avg(DepDelay) OVER w AS mean_delay_before
FROM d WINDOW w AS (PARTITION BY Origin ORDER BY left_at RANGE BETWEEN 60 PRECEDING AND 1 PRECEDING)
"""

DELAY_CASCADES_SQL = """
WITH legs AS (
  SELECT TailNum, Year, Month, DayofMonth, CRSDepTime, FlightNum, Origin, max(ArrDelay) AS ArrDelay
  FROM ontime WHERE Cancelled = 0 AND TailNum IN (SELECT tailnum FROM planes) GROUP BY ALL),
numbered AS (
  SELECT *, CAST(row_number() OVER w AS INTEGER) AS leg, coalesce(lag(ArrDelay) OVER w, 0) AS before
  FROM legs WINDOW w AS (PARTITION BY TailNum, Year, Month, DayofMonth ORDER BY CRSDepTime, FlightNum, Origin)),
begun AS (
  SELECT *, sum(CASE WHEN before >= 15 THEN 0 ELSE 1 END) OVER (
    PARTITION BY TailNum, Year, Month, DayofMonth ORDER BY leg) AS cascade
  FROM numbered WHERE ArrDelay >= 15)
SELECT TailNum, Year, Month, DayofMonth, min(leg) AS first_leg, arg_min(CRSDepTime, leg) AS CRSDepTime,
       arg_min(FlightNum, leg) AS FlightNum, arg_min(Origin, leg) AS Origin, count(*) AS n_legs,
       arg_min(ArrDelay, leg) AS first_delay, CAST(sum(ArrDelay) - arg_min(ArrDelay, leg) AS BIGINT) AS later_delay
FROM begun GROUP BY TailNum, Year, Month, DayofMonth, cascade
"""
