"""Column expressions on hand-written values, including the odd ones."""

from __future__ import annotations

from pyspark.sql import functions as F

from aerolag.functions import clock_text, date_key, day_part, departure_hour, match_flag, normalize_code, weekday_name


def _values(spark, col, rows, schema):
    return [r[0] for r in spark.createDataFrame(rows, schema).select(col).collect()]


def test_weekday_name(spark):
    got = _values(spark, weekday_name("d"), [(1,), (7,), (0,), (8,), (-1,), (None,)], "d int")
    assert got == ["Monday", "Sunday", None, None, None, None]


def test_date_key_skips_null_parts(spark):
    got = _values(spark, date_key("y", "m", "d"), [(1987, 10, 3), (2001, None, 5), (2007, 3, 9)], "y int, m int, d int")
    assert got == ["1987/10/3", "2001/5", "2007/3/9"]


def test_clock_text_without_validation(spark):
    got = _values(spark, clock_text("t"), [(5,), (1159,), (2400,), (1075,), (2507,), (None,)], "t int")
    assert got == ["00:05", "11:59", "24:00", "10:75", "25:07", None]


def test_day_part_boundaries(spark):
    rows = [(t,) for t in [0, 5, 559, 2400, 600, 601, 1159, 1175, 1200, 1201, 1759, 1800, 2359, None, -1, 2401, 2460]]
    got = _values(spark, day_part("t"), rows, "t int")
    assert got == [
        "Night", "Night", "Night", "Night", "Morning", "Morning", "Morning", None, "Afternoon", "Afternoon",
        "Afternoon", "Evening", "Evening", None, None, None, None,
    ]


def test_day_part_ranges_are_a_parameter(spark):
    parts = [("Early", 0, 1200), ("Late", 1200, 2400)]
    got = _values(spark, day_part("t", parts), [(0,), (1159,), (1200,), (2400,)], "t int")
    assert got == ["Early", "Early", "Late", "Early"]


def test_departure_hour(spark):
    got = _values(spark, departure_hour("t"), [(0,), (959,), (2359,), (2400,), (1075,), (None,)], "t int")
    assert got == [0, 9, 23, None, None, None]


def test_match_flag_nulls_never_match(spark):
    rows = [("a", "a"), ("a", "b"), ("a", None), (None, None)]
    got = _values(spark, match_flag("x", "y"), rows, "x string, y string")
    assert got == [1, 0, 0, 0]


def test_normalize_code(spark):
    got = _values(spark, normalize_code("c"), [(" ab ",), ("XY",), (None,)], "c string")
    assert got == ["AB", "XY", None]
    assert F is not None
