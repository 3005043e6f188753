"""Feed streams: final tables equal their batch definitions, across batches and restarts."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from aerolag.streaming import feed_streams as fs
from aerolag.streaming.sinks import merge_newest, parquet_stream
from tests.oracle import assert_same


@pytest.fixture(scope="module")
def feed_parts(spark, small_dir):
    """The small feed cut into four files by publication time, to stream in several batches."""
    folder = tempfile.mkdtemp(prefix="feed-parts-")
    feed = spark.read.parquet(os.path.join(small_dir, "ontime_feed.parquet"))
    ranked = feed.withColumn("_part", F.ntile(4).over(Window.orderBy("published_at", "message_id")))
    paths = []
    for i in range(1, 5):
        p = os.path.join(folder, f"part{i}")
        ranked.where(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(p)
        paths.append(p)
    return paths


def _stream_in_two_runs(spark, feed_parts, start):
    """Stream the first two parts, stop, then restart on all four parts from the same checkpoint."""
    landing = tempfile.mkdtemp(prefix="feed-landing-")
    root = tempfile.mkdtemp(prefix="feed-run-")

    def link(parts):
        for p in parts:
            for f in os.listdir(p):
                if f.endswith(".parquet"):
                    dst = os.path.join(landing, os.path.basename(p) + "-" + f)
                    if not os.path.exists(dst):
                        os.symlink(os.path.join(p, f), dst)

    link(feed_parts[:2])
    start(parquet_stream(spark, landing, max_files_per_trigger=1), root)
    link(feed_parts)
    start(parquet_stream(spark, landing, max_files_per_trigger=1), root)
    return root


def test_latest_status_survives_restart(spark, small_dir, feed_parts):
    def start(stream, root):
        fs.start_latest_status(stream, f"{root}/table", f"{root}/checkpoint")

    root = _stream_in_two_runs(spark, feed_parts, start)
    assert_same(fs.read_status_table(spark, f"{root}/table"), small_dir, fs.STREAM_LATEST_STATUS_SQL)


def test_clean_feed_survives_restart(spark, small_dir, feed_parts):
    def start(stream, root):
        writer = fs.clean_feed_messages(stream).writeStream.format("parquet").option("path", f"{root}/table")
        fs._run_to_end(writer, f"{root}/checkpoint")

    root = _stream_in_two_runs(spark, feed_parts, start)
    got = spark.read.parquet(f"{root}/table").select(*fs.CLEAN_FEED_COLUMNS)
    assert_same(got, small_dir, fs.STREAM_CLEAN_FEED_SQL)


def test_daily_delays_match_batch_definition(spark, mid_dir):
    root = tempfile.mkdtemp(prefix="daily-")
    got = fs.stream_daily_carrier_delays(spark, mid_dir, root=root)
    assert_same(got, mid_dir, fs.STREAM_DAILY_DELAYS_SQL)


def test_latest_status_matches_batch_job(spark, mid_dir):
    root = tempfile.mkdtemp(prefix="latest-")
    assert_same(fs.stream_latest_flight_status(spark, mid_dir, root=root), mid_dir, fs.STREAM_LATEST_STATUS_SQL)


@pytest.mark.parametrize("newest_first", [False, True])
def test_daily_delays_in_any_order_of_batches(spark, small_dir, feed_parts, newest_first):
    parts = feed_parts[::-1] if newest_first else feed_parts
    root = _stream_in_two_runs(spark, parts, fs.start_daily_totals)
    assert_same(fs.read_daily_totals(spark, root), small_dir, fs.STREAM_DAILY_DELAYS_SQL)


def test_newest_version_stays_when_older_and_dateless_rows_follow(spark):
    folder = tempfile.mkdtemp(prefix="merge-newest-")
    schema = "day int, flight int, version int, delay int"
    batches = [[(1, 7, 2, 20), (2, 7, 1, 5), (None, 7, 1, 3)], [(1, 7, 1, 10), (1, 8, 1, 0)], [(None, 7, 2, 4)], []]
    for i, rows in enumerate(batches):
        for _ in range(2):  # a batch replayed after a failure changes nothing
            merge_newest(spark.createDataFrame(rows, schema), i, f"{folder}/table", ["day", "flight"], ["version"], ["day"], f"{folder}/staging")
    got = {tuple(r) for r in spark.read.parquet(f"{folder}/table").select("day", "flight", "version", "delay").collect()}
    assert got == {(1, 7, 2, 20), (1, 8, 1, 0), (2, 7, 1, 5), (None, 7, 2, 4)}
