"""Feed resolution and merging on hand-written messages, including odd ones."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from aerolag.layout import FLIGHT_COLUMNS, FLIGHT_SCHEMA
from aerolag.operators import feed

FEED_SCHEMA = "message_id long, published_at timestamp, " + ", ".join(
    f"{f.name} {f.dataType.simpleString()}" for f in FLIGHT_SCHEMA.fields
)


def _msg(mid, hour, **values):
    row = dict.fromkeys(FLIGHT_COLUMNS)
    row.update(Year=2008, Month=12, DayofMonth=1, DayOfWeek=1, CRSDepTime=800, CRSArrTime=1000,
               UniqueCarrier="AA", FlightNum=1, Origin="AAA", Dest="BBB", Cancelled=0, Diverted=0, ArrDelay=5)
    row.update(values)
    return (mid, dt.datetime(2008, 12, 1, hour), *[row[c] for c in FLIGHT_COLUMNS])


def test_latest_version_wins_and_codes_are_normalised(spark):
    # made-up feed messages: a redelivery, a late correction with stray case and blanks, a second flight
    rows = [_msg(1, 1), _msg(1, 1), _msg(3, 9, UniqueCarrier="aa", Origin="AAA ", ArrDelay=40), _msg(2, 2, FlightNum=2)]
    df = spark.createDataFrame(rows, FEED_SCHEMA)
    assert feed.dedupe_feed_messages(df).count() == 3
    latest = {r["FlightNum"]: r for r in feed.latest_flight_status(df).collect()}
    assert latest[1]["message_id"] == 3 and latest[1]["ArrDelay"] == 40 and latest[1]["UniqueCarrier"] == "AA"
    assert latest[1]["Origin"] == "AAA"


def test_cancellation_by_correction_sticks(spark):
    rows = [_msg(1, 1), _msg(2, 5, Cancelled=1, ArrDelay=None)]
    latest = feed.latest_flight_status(spark.createDataFrame(rows, FEED_SCHEMA)).first()
    assert latest["Cancelled"] == 1


def test_merge_twice_gives_the_same_table(spark, small_dir):
    from aerolag.plans import feed_jobs

    path = os.path.join(tempfile.mkdtemp(prefix="merge-"), "flights")
    a = feed_jobs.upsert_feed_into_flights(spark, small_dir, path)
    b = feed_jobs.upsert_feed_into_flights(spark, small_dir, path)
    assert sorted(os.listdir(path)) == ["merge=00000000", "merge=00000001"]
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    keys = ["Year", "Month", "DayofMonth", "UniqueCarrier", "FlightNum", "Origin"]
    assert b.where("source = 'feed'").groupBy(*keys).count().where("count > 1").count() == 0


def test_merge_writes_only_months_of_the_feed(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="merge-"), "flights")
    rows = lambda *messages: spark.createDataFrame(list(messages), FEED_SCHEMA)
    # made-up flights: a repeated one in October, one each in November and December
    history = rows(_msg(0, 0, Month=10), _msg(0, 0, Month=10), _msg(0, 0, Month=11, UniqueCarrier="aa "), _msg(0, 0))
    feed.start_merged_table(history, feed.latest_flight_status(rows(_msg(1, 1, FlightNum=2))), path)
    feed.merge_feed_into_table(spark, path, feed.latest_flight_status(rows(_msg(2, 2, Month=11, ArrDelay=70), _msg(3, 2, Year=2009, Month=1))))
    assert sorted(os.listdir(f"{path}/merge=00000001/Year=2008")) == ["Month=11"]
    os.makedirs(f"{path}/merge=00000002/Year=2008/Month=12")  # a merge that broke off
    merged = feed.read_merged_table(spark, path)
    assert merged.columns == [*FLIGHT_COLUMNS, "source"]
    found = sorted((r.Year, r.Month, r.FlightNum, r.ArrDelay, r.source) for r in merged.collect())
    assert found == [
        (2008, 10, 1, 5, "history"),
        (2008, 11, 1, 70, "feed"),
        (2008, 12, 1, 5, "history"),
        (2008, 12, 2, 5, "feed"),
        (2009, 1, 1, 5, "feed"),
    ]
    feed.merge_feed_into_table(spark, path, feed.latest_flight_status(rows()))
    feed.merge_feed_into_table(spark, path, feed.latest_flight_status(rows(_msg(4, 3, FlightNum=3))))
    assert feed.read_merged_table(spark, path).count() == 6


def test_history_is_dealt_once_for_repeats_and_merge(spark):
    # made-up flights: one twice, one that the feed corrects
    history = spark.createDataFrame([_msg(0, 0), _msg(0, 0), _msg(0, 0, FlightNum=2, Origin="aaa ")], FEED_SCHEMA).select(*FLIGHT_COLUMNS)
    current = spark.createDataFrame([_msg(1, 1, FlightNum=2, ArrDelay=70)], FEED_SCHEMA).select(*FLIGHT_COLUMNS)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as with a feed too large to broadcast
    merged = feed.merge_feed_into_flights(history, current)
    plan = merged._jdf.queryExecution().executedPlan().toString()
    found = sorted((r.FlightNum, r.ArrDelay, r.source) for r in merged.collect())
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert found == [(1, 5, "history"), (2, 70, "feed")]
    assert plan.count("Exchange hashpartitioning") == 2  # one for each side
