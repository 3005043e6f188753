"""Cleaning steps and the DepTime decision on hand-written flight rows."""

from __future__ import annotations

import pytest

from aerolag.layout import FLIGHT_COLUMNS, FLIGHT_SCHEMA, LEAKAGE_COLUMNS
from aerolag.operators import cleaning


def _flight(**values):
    base = dict.fromkeys(FLIGHT_COLUMNS)
    base.update(Year=2007, Month=3, DayofMonth=9, DayOfWeek=5, CRSDepTime=800, CRSArrTime=1000,
                UniqueCarrier="AA", FlightNum=1, Origin="AAA", Dest="BBB", Cancelled=0, Diverted=0,
                CRSElapsedTime=120, DepTime=805, ArrDelay=3, DepDelay=5)
    base.update(values)
    return tuple(base[c] for c in FLIGHT_COLUMNS)


def test_drop_leakage_keeps_rows_and_order(spark):
    df = spark.createDataFrame([_flight(), _flight()], FLIGHT_SCHEMA)
    out = cleaning.drop_leakage_columns(df)
    assert out.count() == 2
    assert out.columns == [c for c in FLIGHT_COLUMNS if c not in LEAKAGE_COLUMNS]


def test_drop_leakage_rejects_missing_columns(spark):
    with pytest.raises(ValueError):
        cleaning.drop_leakage_columns(spark.createDataFrame([(1,)], "Year int"))


def test_filter_flown_rejects_nulls(spark):
    rows = [_flight(Cancelled=c, CRSElapsedTime=e) for c, e in [(0, 60), (1, 60), (None, 60), (0, 0), (0, -5), (0, None)]]
    out = cleaning.filter_flown_flights(cleaning.drop_leakage_columns(spark.createDataFrame(rows, FLIGHT_SCHEMA)))
    assert [r["CRSElapsedTime"] for r in out.collect()] == [60]
    assert "Cancelled" not in out.columns and "CancellationCode" not in out.columns


def test_dedupe_collapses_leakage_only_differences(spark):
    rows = [_flight(), _flight(), _flight(TaxiIn=9), _flight(TailNum="N1"), _flight(TailNum="N2")]
    out = cleaning.dedupe_flights(spark.createDataFrame(rows, FLIGHT_SCHEMA))
    assert out.count() == 3
    assert cleaning.distinct_rows(out).count() == 3


def test_clean_flights_labels_and_decision(spark):
    rows = [_flight(FlightNum=i, DepTime=805, CRSDepTime=800) for i in range(8)]
    rows += [_flight(FlightNum=10 + i, DepTime=1300, CRSDepTime=800) for i in range(2)]
    table, report = cleaning.clean_flights_with_report(spark.createDataFrame(rows, FLIGHT_SCHEMA))
    assert (report.n_rows, report.n_agree, report.drop_dep_time) == (10, 8, True)
    assert "DepTime" not in table.columns and "Year" not in table.columns
    assert table.columns[-1] == "Date"
    first = table.where("FlightNum = 0").first()
    assert (first["DayOfWeek"], first["CRSDepTime"], first["Date"]) == ("Friday", "Morning", "2007/3/9")


@pytest.mark.parametrize("agree,expected", [(7, False), (8, True)])
def test_dep_time_threshold_is_strict(spark, agree, expected):
    rows = [_flight(FlightNum=i, DepTime=805 if i < agree else 1300) for i in range(10)]
    agreement = cleaning.dep_time_agreement(cleaning.dedupe_flights(spark.createDataFrame(rows, FLIGHT_SCHEMA))).first()
    assert agreement["drop_dep_time"] is expected
    table, _ = cleaning.clean_flights_with_report(spark.createDataFrame(rows, FLIGHT_SCHEMA))
    assert ("DepTime" in table.columns) is (not expected)


def test_agreement_on_empty_input(spark):
    empty = spark.createDataFrame([], FLIGHT_SCHEMA)
    row = cleaning.dep_time_agreement(cleaning.dedupe_flights(empty)).first()
    assert (row["n_rows"], row["agreement_pct"], row["drop_dep_time"]) == (0, None, False)


def test_unusable_columns(spark):
    df = spark.createDataFrame([(None, 1), (None, None)], "a int, TaxiOut int")
    got = {r["column_name"]: (r["n_non_null"], r["all_null"], r["dropped"]) for r in cleaning.unusable_columns(df).collect()}
    assert got == {"a": (0, True, True), "TaxiOut": (1, False, True)}


def test_clean_flights_plan_stays_in_the_jvm(spark, mid_dir):
    import os

    df = spark.read.parquet(os.path.join(mid_dir, "ontime.parquet"))
    plan = cleaning.clean_flights(df, drop_dep_time=True)._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan and "Scan ExistingRDD" not in plan
    assert "PushedFilters: [IsNotNull(Cancelled), IsNotNull(CRSElapsedTime), EqualTo(Cancelled,0), GreaterThan(CRSE" in plan
    # the leakage columns are never read
    assert "ReadSchema: struct<Year:int,Month:int,DayofMonth:int,DayOfWeek:int,DepTime:int,CRSDepTime:int,CRSArrTime:int," in plan


def test_correlation_with_a_constant_column_is_null(spark):
    from aerolag.operators.profiling import numeric_correlations

    df = spark.createDataFrame([(1, 2.0, 7), (2, 4.0, 7), (3, 6.0, 7)], "a int, b double, c int")
    found = {(r.col_a, r.col_b): r["corr"] for r in numeric_correlations(df, ["a", "b", "c"]).collect()}
    assert abs(found["a", "b"] - 1) < 1e-12 and found["a", "c"] is None and found["b", "c"] is None


def test_preview_returns_stored_rows(spark, small_dir):
    from aerolag.plans.report_jobs import preview

    table = spark.read.parquet(f"{small_dir}/ontime.parquet")
    few = preview(spark, small_dir, 4)
    assert few.columns == table.columns and few.count() == 4 and few.exceptAll(table).count() == 0
