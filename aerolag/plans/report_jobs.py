"""Exploratory and operational reports over the flight history and its registers.

Reports that count exact repeats once read ``distinct_history``: a single
shuffle hashed on all 29 columns, after which each report is a grouped
aggregate. When several reports run together, write the distinct history once
(or keep it in the shared checkpoint folder) and point the reports at it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from aerolag.operators import cleaning, derived, lookups, profiling, reports
from aerolag.session import spread
from aerolag.sources.tables import read_table


def _ontime(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "ontime")


def distinct_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """History rows with exact repeats removed."""
    history = _ontime(spark, data_dir)
    return cleaning.distinct_rows(spread(history, history.columns))


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.column_profile(_ontime(spark, data_dir))


def numeric_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    flown = distinct_history(spark, data_dir).where("Cancelled = 0")
    return profiling.numeric_correlations(flown)


def delay_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.delay_histogram(distinct_history(spark, data_dir))


def invalid_times_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.invalid_times_report(_ontime(spark, data_dir))


def duplicate_flight_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.duplicate_flight_report(_ontime(spark, data_dir))


def delay_by_carrier(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.delay_by_carrier(distinct_history(spark, data_dir))


def delay_by_origin(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.delay_by_origin(distinct_history(spark, data_dir))


def route_delay_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.route_delay_stats(distinct_history(spark, data_dir))


def delay_rollup_year_month_carrier(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.delay_rollup(distinct_history(spark, data_dir))


def cancellation_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.cancellation_rates(distinct_history(spark, data_dir))


def delay_cause_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.delay_cause_breakdown(distinct_history(spark, data_dir))


def on_time_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.on_time_performance(distinct_history(spark, data_dir))


def top_delayed_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.top_delayed_routes(distinct_history(spark, data_dir))


def taxi_out_congestion(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.taxi_out_congestion(distinct_history(spark, data_dir))


def diversion_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.diversion_rates(distinct_history(spark, data_dir))


def hourly_departure_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.hourly_departure_profile(distinct_history(spark, data_dir))


def day_part_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.day_part_delay(cleaning.clean_flights(_ontime(spark, data_dir), drop_dep_time=True))


def route_distance_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.route_distance_check(distinct_history(spark, data_dir))


def enrich_with_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    return lookups.enrich_with_lookups(
        _ontime(spark, data_dir), read_table(spark, data_dir, "carriers"), read_table(spark, data_dir, "airports")
    )


def orphan_codes_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return lookups.orphan_codes_report(
        _ontime(spark, data_dir),
        read_table(spark, data_dir, "carriers"),
        read_table(spark, data_dir, "airports"),
        read_table(spark, data_dir, "planes"),
    )


def plane_age_feature(spark: SparkSession, data_dir: str) -> DataFrame:
    return lookups.plane_age_feature(distinct_history(spark, data_dir), read_table(spark, data_dir, "planes"))


def delay_by_manufacturer_age(spark: SparkSession, data_dir: str) -> DataFrame:
    return lookups.delay_by_manufacturer_age(plane_age_feature(spark, data_dir))


def tail_utilization(spark: SparkSession, data_dir: str) -> DataFrame:
    return lookups.tail_utilization(distinct_history(spark, data_dir), read_table(spark, data_dir, "planes"))


def previous_leg_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    return lookups.previous_leg_delay(_ontime(spark, data_dir), read_table(spark, data_dir, "planes"))


def carrier_delay_propagation(spark: SparkSession, data_dir: str) -> DataFrame:
    return lookups.carrier_delay_propagation(_ontime(spark, data_dir), read_table(spark, data_dir, "planes"))


def departure_congestion(spark: SparkSession, data_dir: str) -> DataFrame:
    """How busy and how late an airport was in the hour before every departure."""
    return derived.departure_congestion(_ontime(spark, data_dir))


def delay_cascades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of late legs of one aircraft, traced back to the leg where the delay began."""
    return derived.delay_cascades(previous_leg_delay(spark, data_dir))


def preview(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """A few raw flight records with all their columns."""
    return profiling.preview(_ontime(spark, data_dir), n)


def delay_quantiles_by_carrier(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.delay_quantiles_by_carrier(distinct_history(spark, data_dir))


def distinct_tails_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.distinct_tails_approx(_ontime(spark, data_dir))


def route_delay_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.route_delay_trend(distinct_history(spark, data_dir))
