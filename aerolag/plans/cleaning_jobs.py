"""Cleaning and column-derivation jobs over the loaded flight history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from aerolag.operators import cleaning, profiling
from aerolag.sources.tables import read_table


def _ontime(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "ontime")


def drop_leakage_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every history row without the ten columns unknown at take-off."""
    return cleaning.drop_leakage_columns(_ontime(spark, data_dir))


def filter_flown_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flown flights with a positive scheduled duration, cancellation columns dropped."""
    return cleaning.filter_flown_flights(cleaning.drop_leakage_columns(_ontime(spark, data_dir)))


def dedupe_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct flown rows over the 17 remaining columns."""
    return cleaning.dedupe_flights(_ontime(spark, data_dir))


def dep_time_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often DepTime and CRSDepTime share a day part, and whether DepTime is dropped."""
    return cleaning.dep_time_agreement(cleaning.dedupe_flights(_ontime(spark, data_dir)))


def clean_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned, labelled model table; the DepTime decision is measured and printed once."""
    table, report = cleaning.clean_flights_with_report(_ontime(spark, data_dir))
    print(f"DepTime agreement: {report.agreement_pct}% of {report.n_rows} rows; drop DepTime: {report.drop_dep_time}")
    return table


def unusable_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which cleaned columns hold no values and which the model leaves out."""
    return cleaning.unusable_columns(cleaning.clean_flights(_ontime(spark, data_dir)))


def weekday_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekday numbers of the records with their names and row counts."""
    return profiling.weekday_names(_ontime(spark, data_dir))


def date_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every flight date with its unpadded year/month/day key."""
    return profiling.date_keys(_ontime(spark, data_dir))


def clock_format(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every clock value of the four time columns as HH:MM."""
    return profiling.clock_formats(_ontime(spark, data_dir))


def day_part(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every departure/arrival clock value with its part of the day."""
    return profiling.day_parts(_ontime(spark, data_dir))
