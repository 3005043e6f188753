"""Queries that group or sort whole records use more tasks for more rows, whatever the session's setting."""

from __future__ import annotations

import pytest

from aerolag import session
from aerolag.plans import report_jobs

ROWS = 900


@pytest.fixture(scope="module")
def repeated_flights(spark, small_dir, tmp_path_factory) -> str:
    """Flights that differ in their number only, with the registers beside them."""
    folder = str(tmp_path_factory.mktemp("flights"))
    one = spark.read.parquet(f"{small_dir}/ontime.parquet").where("Cancelled = 0 and TailNum is not null").limit(1)
    spark.range(ROWS).crossJoin(one.drop("FlightNum")).selectExpr("cast(id as int) as FlightNum", "*").drop("id").write.parquet(f"{folder}/ontime.parquet")
    spark.read.parquet(f"{small_dir}/planes.parquet").write.parquet(f"{folder}/planes.parquet")
    return folder


JOBS = [
    "previous_leg_delay",
    "delay_cascades",
    "taxi_out_congestion",
    "cancellation_rates",
    "delay_by_carrier",
    "delay_by_origin",
    "delay_histogram",
    "hourly_departure_profile",
    "on_time_performance",
    "delay_quantiles_by_carrier",
]


@pytest.mark.parametrize("job", JOBS)
def test_tasks_grow_with_rows(spark, repeated_flights, monkeypatch, job):
    monkeypatch.setattr(session, "ROWS_PER_TASK", 50)
    spark.conf.set("spark.sql.debug.maxToStringFields", "100")  # show plans whole
    plan = getattr(report_jobs, job)(spark, repeated_flights)._jdf.queryExecution().executedPlan().toString()
    spark.conf.unset("spark.sql.debug.maxToStringFields")
    assert f", {ROWS // 50})" in plan


@pytest.mark.parametrize(("rows", "tasks"), [(1, 8), (40_000_000, 160), (180_000_000, 200), (400_000_000, 400)])
def test_rows_are_dealt_without_sorting_as_long_as_shares_stay_small(spark, rows, tasks):
    assert session.spread(spark.range(1), ["id"], rows).rdd.getNumPartitions() == tasks
