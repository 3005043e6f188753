"""Batch jobs over the feed of new and corrected flight records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from aerolag.operators import cleaning, feed
from aerolag.session import scratch_path
from aerolag.sources.tables import read_table
from aerolag.streaming.sinks import path_exists


def dedupe_feed_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed.dedupe_feed_messages(read_table(spark, data_dir, "ontime_feed"))


def latest_flight_status(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed.latest_flight_status(read_table(spark, data_dir, "ontime_feed"))


def upsert_feed_into_flights(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Write the merged flight table (history rows not superseded, plus current feed versions) and read it back.

    A new ``out_path`` starts with the history; a table from an earlier run gets the feed merged in.
    """
    out_path = out_path or scratch_path(spark, "merged-flights")
    current = latest_flight_status(spark, data_dir)
    if path_exists(spark, out_path):
        feed.merge_feed_into_table(spark, out_path, current)
    else:
        feed.start_merged_table(read_table(spark, data_dir, "ontime"), current, out_path)
    return feed.read_merged_table(spark, out_path)


def late_correction_report(spark: SparkSession, data_dir: str) -> DataFrame:
    history = cleaning.distinct_rows(read_table(spark, data_dir, "ontime"))
    return feed.late_correction_report(history, latest_flight_status(spark, data_dir))


def feed_lateness_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed.feed_lateness_profile(dedupe_feed_messages(spark, data_dir))
