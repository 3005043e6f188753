"""Derived features and drift on hand-made flights."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from aerolag.operators import derived, drift, profiling
from tests.oracle import normalized


def _departures(spark, rows):
    schema = "Year int, Month int, DayofMonth int, CRSDepTime int, UniqueCarrier string, FlightNum int, Origin string, DepDelay int, Cancelled int"
    return spark.createDataFrame([(*r, 0) if len(r) == 8 else r for r in rows], schema)


def test_congestion_counts_the_hour_before_across_slices_and_dates(spark):
    rows = [
        (2007, 3, 9, 2330, "AA", 1, "HUB", 0),
        (2007, 3, 9, 2330, "AA", 1, "HUB", 0),  # a repeated row counts once
        (2007, 3, 9, 2300, "AA", 2, "HUB", 90),  # leaves at 00:30 of the next day
        (2007, 3, 10, 30, "AA", 3, "HUB", 0),  # the same minute: neither counts for the other
        (2007, 3, 10, 31, "AA", 4, "HUB", -1),
        (2007, 3, 10, 31, "AA", 5, "HUB", 0),
        (2007, 3, 10, 131, "AA", 6, "HUB", 0),
        (2007, 3, 10, 31, "AA", 7, "SPOKE", 0),
        (2007, 2, 30, 31, "AA", 8, "HUB", 0),  # no such date
        (2007, 3, 10, 61, "AA", 9, "HUB", 0),  # no such time
        (2007, 3, 10, 30, "AA", 10, "HUB", 0, 1),
    ]
    found = {r["FlightNum"]: (r["n_before"], r["mean_delay_before"]) for r in derived.departure_congestion(_departures(spark, rows)).collect()}
    assert found == {1: (0, None), 2: (1, 0.0), 3: (1, 0.0), 4: (1, 0.0), 5: (3, pytest.approx(89 / 3)), 6: (1, 0.0), 7: (0, None)}


def test_cascades_end_at_legs_on_time_or_without_delay(spark):
    delays = [20, 15, 14, 30, None, 16, 17, 99]
    legs = [("N1", 2007, 3, 9, 600 + i, i, "AAA", d, i + 1) for i, d in enumerate(delays)] + [("N2", 2007, 3, 9, 600, 7, "BBB", 40, 1)]
    table = spark.createDataFrame(legs, "TailNum string, Year int, Month int, DayofMonth int, CRSDepTime int, FlightNum int, Origin string, ArrDelay int, leg_of_day int")
    found = derived.delay_cascades(table).select("TailNum", "first_leg", "n_legs", "first_delay", "later_delay").collect()
    assert sorted(map(tuple, found)) == [("N1", 1, 2, 20, 15), ("N1", 4, 1, 30, 0), ("N1", 6, 3, 16, 116), ("N2", 1, 1, 40, 0)]


def _drift_rows(spark, rows):
    """Rows of (file, number, text) with all compared columns alike."""
    df = spark.createDataFrame(rows, "file_name string, number int, value string")
    return df.select("file_name", *[F.col("number").alias(c) for c in drift.NUMBERS], *[F.col("value").alias(c) for c in drift.TEXTS])


def test_drift_compares_each_file_with_the_history(spark):
    history = _drift_rows(spark, [("h", 1, "a"), ("h", 2, "a"), ("h", 4, "b"), ("h", 8, None)])
    new = [("same", 1, "a"), ("same", 2, "a"), ("same", 4, "b"), ("same", 8, None)]
    new += [("far", 9, "c"), ("far", 9, "a"), ("far", None, None), ("empty", None, None), ("between", 3, "b")]
    found = {(r["file_name"], r["column_name"]): tuple(r)[2:] for r in drift.input_drift(_drift_rows(spark, new), history).collect()}
    assert len(found) == 4 * 12
    assert found["same", "Month"] == (4, 0.0, 0.0, 0.0)
    assert found["same", "Dest"] == (4, 0.25, 0.0, pytest.approx(0.0))
    assert found["far", "Distance"] == (3, pytest.approx(1 / 3), 1.0, 1.0)
    assert found["far", "Origin"] == (3, pytest.approx(1 / 3), 0.5, pytest.approx(0.5))
    assert found["empty", "Month"] == (1, 1.0, None, None) == found["empty", "Dest"]
    assert found["between", "Month"] == (1, 0.0, 1.0, 0.5)
    assert found["between", "Dest"] == (1, 0.0, 0.0, pytest.approx(2 / 3))
    nothing = drift.input_drift(_drift_rows(spark, new), history.limit(0)).collect()
    assert len(nothing) == 4 * 12 and all(r["shift"] is None and r["unseen_share"] is None for r in nothing)


def test_a_file_keeps_its_drift_when_others_leave(spark):
    history = _drift_rows(spark, [("h", i % 7, "abc"[i % 3]) for i in range(50)])
    new = _drift_rows(spark, [(f"f{i % 3}", i % 9, "abcd"[i % 4]) for i in range(60)])
    together = drift.input_drift(new, history).where("file_name = 'f1'").collect()
    alone = drift.input_drift(new.where("file_name = 'f1'"), history).collect()
    assert normalized(map(tuple, together)) == normalized(map(tuple, alone))


def test_correlations_stay_within_one(spark):
    rows = spark.createDataFrame([(0.1 * i, 0.3 * i) for i in range(1, 40)], "a double, b double")
    found = profiling.numeric_correlations(rows, ["a", "b"]).first()
    assert found["corr"] <= 1.0 and found["corr"] == pytest.approx(1.0)
    assert profiling.numeric_correlations(rows.withColumn("b", F.lit(1.0)), ["a", "b"]).first()["corr"] is None
