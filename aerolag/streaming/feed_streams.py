"""Streaming jobs over the feed of new and corrected flight records.

Every job reads the feed as a parquet file stream, keeps its progress in a
checkpoint folder below the shared ``spark.checkpoint.dir`` (or a caller-given
root), and writes through an exactly-once or idempotent sink, so a stop and
restart between (or inside) micro-batches neither loses nor repeats a message.
The ``(spark, data_dir)`` entry points run the stream to the end of the
available feed (``availableNow``) and return the resulting table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolag.layout import FLIGHT_KEY, LABEL
from aerolag.ml import examples as ex
from aerolag.ml import models as md
from aerolag.operators import cleaning, feed
from aerolag.session import scratch_path
from aerolag.sources.tables import table_path
from aerolag.streaming.sinks import merge_newest, overwrite_partitions, parquet_stream, rows_of_partitions

# Columns kept per flight by the streamed current-status table.
STATUS_COLUMNS = ["message_id", "published_at", "ArrDelay", "DepDelay", "Cancelled", "Diverted"]

# Hours after the start of a flight date at which its daily totals close.
DAY_CLOSE_HOURS = 72


def _run_to_end(writer, checkpoint: str) -> None:
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


# ---------------------------------------------------------------- current status

FLIGHT_DATE = ["Year", "Month", "DayofMonth"]


def start_latest_status(messages: DataFrame, out_path: str, checkpoint: str) -> None:
    """Keep the latest (published_at, message_id) version of every flight in a table partitioned by flight date.

    The table is the only state: a correction is applied however late it is published, and
    rewrites no more than its own day.
    """
    versions = feed.normalize_feed_codes(messages).select(*FLIGHT_KEY, *STATUS_COLUMNS)
    staging = f"{checkpoint.rstrip('/')}/staging"

    def write(batch: DataFrame, batch_id: int) -> None:
        merge_newest(batch, batch_id, out_path, FLIGHT_KEY, ["published_at", "message_id"], FLIGHT_DATE, staging)

    _run_to_end(versions.writeStream.foreachBatch(write), f"{checkpoint.rstrip('/')}/state")


def read_status_table(spark: SparkSession, out_path: str) -> DataFrame:
    return spark.read.parquet(out_path).select(*FLIGHT_KEY, *STATUS_COLUMNS)


def stream_latest_flight_status(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    root = root or scratch_path(spark, "latest-status")
    start_latest_status(parquet_stream(spark, table_path(data_dir, "ontime_feed")), f"{root}/table", f"{root}/checkpoint")
    return read_status_table(spark, f"{root}/table")


# ---------------------------------------------------------------- cleaned feed

CLEAN_FEED_COLUMNS = ["message_id", "published_at", *cleaning.FLOWN_COLUMNS]


def clean_feed_messages(messages: DataFrame) -> DataFrame:
    """Each message once, codes normalised, leakage dropped, flown flights with a positive schedule.

    Every id seen stays in the stream state, so a redelivery is dropped however late it comes.
    """
    once = feed.dedupe_feed_messages(messages)
    flown = cleaning.filter_flown_flights(cleaning.drop_leakage_columns(feed.normalize_feed_codes(once)))
    return flown.select(*CLEAN_FEED_COLUMNS)


def stream_clean_feed(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    root = root or scratch_path(spark, "clean-feed")
    cleaned = clean_feed_messages(parquet_stream(spark, table_path(data_dir, "ontime_feed")))
    writer = cleaned.writeStream.format("parquet").option("path", f"{root}/table").outputMode("append")
    _run_to_end(writer, f"{root}/checkpoint")
    return spark.read.parquet(f"{root}/table").select(*CLEAN_FEED_COLUMNS)


# ---------------------------------------------------------------- daily totals

# A flight's on-time versions share one key; every late message has a key of its own.
DAY_KEY = ["flight_date", "UniqueCarrier", "FlightNum", "Origin", "late_message_id"]


def versions_by_day(messages: DataFrame, close_hours: int = DAY_CLOSE_HOURS) -> DataFrame:
    """Feed messages as versions of the flights of a day.

    A message is late when published ``close_hours`` or more after its flight date began
    (00:00 UTC). That depends on the message alone, not on what arrived before it.
    """
    late = F.unix_micros("published_at") - feed.flight_day_start_micros() >= F.lit(close_hours * 3_600_000_000)
    return feed.normalize_feed_codes(messages, ["UniqueCarrier", "Origin"]).select(
        F.try_to_date(F.format_string("%04d-%02d-%02d", "Year", "Month", "DayofMonth"), "yyyy-MM-dd").alias("flight_date"),
        "UniqueCarrier",
        "FlightNum",
        "Origin",
        F.when(late, F.col("message_id")).alias("late_message_id"),
        "published_at",
        "message_id",
        "Cancelled",
        "ArrDelay",
    )


def daily_totals(versions: DataFrame) -> DataFrame:
    """Totals per flight date and carrier over the newest on-time versions, and the late messages ignored."""
    on_time = F.col("late_message_id").isNull()
    return versions.groupBy("flight_date", "UniqueCarrier").agg(
        F.count_if(on_time).alias("n_flights"),
        F.count_if(on_time & (F.col("Cancelled") == 1)).alias("n_cancelled"),
        F.count(F.when(on_time, F.col("ArrDelay"))).alias("n_arrived"),
        F.avg(F.when(on_time, F.col("ArrDelay"))).alias("mean_arr_delay"),
        F.count("late_message_id").alias("n_late_ignored"),
    )


def start_daily_totals(messages: DataFrame, root: str) -> None:
    """Keep flight versions below ``root`` and the daily totals of every date that messages touch."""

    def write(batch: DataFrame, batch_id: int) -> None:
        versions = f"{root}/versions"
        merge_newest(batch, batch_id, versions, DAY_KEY, ["published_at", "message_id"], ["flight_date"], f"{root}/staging")
        kept = batch.sparkSession.read.schema(batch.schema).parquet(versions)
        overwrite_partitions(daily_totals(rows_of_partitions(kept, batch, ["flight_date"])), f"{root}/table", ["flight_date"])

    _run_to_end(versions_by_day(messages).writeStream.foreachBatch(write), f"{root}/checkpoint")


def read_daily_totals(spark: SparkSession, root: str) -> DataFrame:
    table = spark.read.parquet(f"{root}/table")
    return table.select("flight_date", *[c for c in table.columns if c != "flight_date"])


def stream_daily_carrier_delays(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    root = root or scratch_path(spark, "daily-delays")
    start_daily_totals(parquet_stream(spark, table_path(data_dir, "ontime_feed")), root)
    return read_daily_totals(spark, root)


# ---------------------------------------------------------------- scoring


def score_feed_messages(messages: DataFrame, pipeline) -> DataFrame:
    """Each message once, cleaned by the row rules, scored by a saved pipeline without refitting."""
    once = feed.normalize_feed_codes(feed.dedupe_feed_messages(messages))
    flown = cleaning.filter_flown_flights(cleaning.drop_leakage_columns(once))
    labelled = cleaning.label_flights(flown)
    scored = pipeline.transform(ex.scorable_rows(labelled))
    return scored.select("message_id", LABEL, "prediction")


def stream_score_feed(spark: SparkSession, data_dir: str, root: str | None = None, model_path: str | None = None) -> DataFrame:
    """Score streamed feed messages with the delay model saved from the history."""
    from aerolag.plans.model_jobs import save_delay_model

    root = root or scratch_path(spark, "score-feed")
    model_path = model_path or save_delay_model(spark, data_dir, f"{root}/model")
    pipeline = md.load_pipeline(model_path)
    scored = score_feed_messages(parquet_stream(spark, table_path(data_dir, "ontime_feed")), pipeline)
    writer = scored.writeStream.format("parquet").option("path", f"{root}/table").outputMode("append")
    _run_to_end(writer, f"{root}/checkpoint")
    return spark.read.parquet(f"{root}/table").select("message_id", LABEL, "prediction")



# Reference SQL (DuckDB) of the streamed tables at the end of the feed, over a view named ontime_feed.
STREAM_LATEST_STATUS_SQL = f"""
WITH n AS (SELECT * REPLACE (upper(trim(UniqueCarrier)) AS UniqueCarrier, upper(trim(Origin)) AS Origin) FROM ontime_feed),
r AS (SELECT *, row_number() OVER (PARTITION BY {', '.join(FLIGHT_KEY)} ORDER BY published_at DESC, message_id DESC) AS rn FROM n)
SELECT {', '.join(FLIGHT_KEY)}, {', '.join(STATUS_COLUMNS)} FROM r WHERE rn = 1
"""

STREAM_CLEAN_FEED_SQL = f"""
WITH m AS (SELECT DISTINCT * FROM ontime_feed)
SELECT {', '.join(c if c not in ('UniqueCarrier', 'Origin', 'Dest') else f'upper(trim({c})) AS {c}' for c in CLEAN_FEED_COLUMNS)}
FROM m WHERE Cancelled = 0 AND CRSElapsedTime > 0
"""

STREAM_DAILY_DELAYS_SQL = f"""
WITH m AS (
  SELECT DISTINCT message_id, published_at, make_date(Year, Month, DayofMonth) AS flight_date,
         upper(trim(UniqueCarrier)) AS UniqueCarrier, FlightNum, upper(trim(Origin)) AS Origin, Cancelled, ArrDelay
  FROM ontime_feed
), t AS (
  SELECT *, epoch_us(published_at) - epoch_us(CAST(flight_date AS TIMESTAMP)) >= {DAY_CLOSE_HOURS} * 3600000000 AS is_late FROM m
), latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY flight_date, UniqueCarrier, FlightNum, Origin
                                 ORDER BY published_at DESC, message_id DESC) AS rn
    FROM t WHERE NOT is_late) WHERE rn = 1
), keys AS (SELECT DISTINCT flight_date, UniqueCarrier FROM t),
agg AS (
  SELECT flight_date, UniqueCarrier, count(*) AS n_flights, count(*) FILTER (WHERE Cancelled = 1) AS n_cancelled,
         count(ArrDelay) AS n_arrived, avg(ArrDelay) AS mean_arr_delay
  FROM latest GROUP BY flight_date, UniqueCarrier
), late AS (SELECT flight_date, UniqueCarrier, count(*) AS n FROM t WHERE is_late GROUP BY ALL)
SELECT k.flight_date, k.UniqueCarrier, coalesce(a.n_flights, 0) AS n_flights, coalesce(a.n_cancelled, 0) AS n_cancelled,
       coalesce(a.n_arrived, 0) AS n_arrived, a.mean_arr_delay, coalesce(l.n, 0) AS n_late_ignored
FROM keys k LEFT JOIN agg a USING (flight_date, UniqueCarrier) LEFT JOIN late l USING (flight_date, UniqueCarrier)
"""
