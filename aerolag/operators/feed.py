"""The feed of new and corrected flight records.

A feed message is one record; redelivered messages repeat the whole row with
the same ``message_id``. Later messages for the same flight correct earlier
ones. The current version of a flight is its message with the latest
``published_at`` (ties to the larger ``message_id``), chosen by a grouped
maximum over a struct: partial maxima are taken in every task, so a flight with
many corrections never gathers its messages in one place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from aerolag.functions.codes import normalize_code
from aerolag.layout import CODE_COLUMNS, FLIGHT_COLUMNS, FLIGHT_KEY, FLIGHT_SCHEMA
from aerolag.session import spread, written_once

# Lateness buckets of a message after its flight date, in hours: (label, lower, upper).
LATENESS_BUCKETS: list[tuple[str, float | None, float | None]] = [
    ("before", None, 0),
    ("0-24h", 0, 24),
    ("24-48h", 24, 48),
    ("48-72h", 48, 72),
    ("3-7d", 72, 168),
    ("7-14d", 168, 336),
    ("14d+", 336, None),
]


def dedupe_feed_messages(feed: DataFrame) -> DataFrame:
    """One row per message_id; redelivered copies are whole copies, so any copy will do."""
    return feed.dropDuplicates(["message_id"])


def normalize_feed_codes(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Trim and upper-case carrier and airport codes in place."""
    columns = columns or CODE_COLUMNS
    return df.withColumns({c: normalize_code(c) for c in columns})


def latest_per_key(df: DataFrame, key: list[str], order: list[str]) -> DataFrame:
    """The row with the greatest ``order`` values for every ``key``, all other columns kept.

    A grouped max over a struct whose leading fields are the ordering columns.
    """
    rest = [c for c in df.columns if c not in key and c not in order]
    best = F.max(F.struct(*[F.col(c) for c in order + rest])).alias("_v")
    g = df.groupBy(*key).agg(best)
    return g.select(*key, *[F.col(f"_v.{c}").alias(c) for c in order + rest])


def latest_flight_status(feed: DataFrame) -> DataFrame:
    """Current version of every flight in the feed, with codes normalised."""
    normalized = normalize_feed_codes(feed)
    latest = latest_per_key(normalized, FLIGHT_KEY, ["published_at", "message_id"])
    others = [c for c in FLIGHT_COLUMNS if c not in FLIGHT_KEY]
    return latest.select(*FLIGHT_KEY, "message_id", "published_at", *others)


def _normalized_key(prefix: str = "_k_") -> list[Column]:
    return [
        (normalize_code(c) if c in CODE_COLUMNS else F.col(c)).alias(prefix + c) for c in FLIGHT_KEY
    ]


def merge_feed_into_flights(history: DataFrame, current: DataFrame) -> DataFrame:
    """History rows not superseded by the feed, plus every current feed version.

    History codes are normalised for matching only; its rows keep their stored
    values, and their ``source`` if they have one. Exact repeats in the history count once.

    The history is dealt by flight key once, which brings both repeats and the feed's versions
    of a flight together (flight keys are near-unique, so no key is hot).
    """
    codes = {c: "_k_" + c for c in FLIGHT_KEY if c in CODE_COLUMNS}
    keys, rows = [codes.get(c, c) for c in FLIGHT_KEY], history.count()
    keyed = spread(history.withColumns({k: normalize_code(c) for c, k in codes.items()}), keys, rows).distinct()
    source_keys = spread(current.select(*FLIGHT_KEY).withColumnsRenamed(codes), keys, rows)
    kept = keyed.join(source_keys.hint("shuffle_hash"), keys, "left_anti")
    source = F.col("source") if "source" in history.columns else F.lit("history").alias("source")
    old = kept.select(*FLIGHT_COLUMNS, source)
    new = current.select(*FLIGHT_COLUMNS, F.lit("feed").alias("source"))
    return old.unionByName(new)


def _month_folder(year: int | None, month: int | None) -> str:
    part = lambda value: "__HIVE_DEFAULT_PARTITION__" if value is None else value
    return f"Year={part(year)}/Month={part(month)}"


def _folders(spark: SparkSession, path: str, pattern: str) -> list[str]:
    """Files and folders below ``path`` that fit ``pattern``, in order."""
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(path)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return sorted(f.getPath().toString() for f in fs.globStatus(jvm.org.apache.hadoop.fs.Path(root, pattern)) or [])


def _newest_months(spark: SparkSession, path: str) -> dict[str, str]:
    """For each month of the flight table at ``path`` the folder that the last merge into it wrote.

    A merge counts once it has ended, so one that broke off changes nothing.
    """
    ended = {done.rsplit("/", 1)[0] for done in _folders(spark, path, "merge=*/_SUCCESS")}
    months: dict[str, str] = {}
    for folder in _folders(spark, path, "merge=*/Year=*/Month=*"):
        merge, year, month = folder.rsplit("/", 2)
        if merge in ended:
            months[f"{year}/{month}"] = folder
    return months


def _read_months(spark: SparkSession, path: str, folders: list[str]) -> DataFrame:
    schema = StructType([*FLIGHT_SCHEMA.fields, StructField("source", StringType())])
    if not folders:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("basePath", path).parquet(*folders).select(*schema.names)


def _write_merge(rows: DataFrame, path: str, number: int) -> None:
    together = rows.hint("rebalance", F.col("Year"), F.col("Month"))
    together.write.partitionBy("Year", "Month").parquet(f"{path}/merge={number:08d}")


def start_merged_table(history: DataFrame, current: DataFrame, path: str) -> None:
    """Write the distinct rows of ``history``, merged with the feed's ``current`` versions, as a new table."""
    _write_merge(merge_feed_into_flights(history.select(*FLIGHT_COLUMNS), current), path, 0)


def merge_feed_into_table(spark: SparkSession, path: str, current: DataFrame) -> None:
    """Merge current feed versions into the flight table that ``start_merged_table`` wrote to ``path``.

    Only months that the feed has flights in are read, and written anew beside the old ones, so the
    cost follows the feed and not the history, and readers that have started keep their files.
    Merging the same feed again gives the same rows. Feeds are merged in the order they were published.
    """
    current = written_once(current, "current-flights")
    touched = {_month_folder(*row) for row in current.select("Year", "Month").distinct().collect()}
    if not touched:
        return
    months = _newest_months(spark, path)
    before = _read_months(spark, path, [folder for month, folder in months.items() if month in touched])
    last = _folders(spark, path, "merge=*")[-1].rsplit("=", 1)[1]
    _write_merge(merge_feed_into_flights(before, current), path, int(last) + 1)


def read_merged_table(spark: SparkSession, path: str) -> DataFrame:
    """A merged flight table in layout order, with its ``source`` column: history or feed."""
    return _read_months(spark, path, list(_newest_months(spark, path).values()))


def late_correction_report(history: DataFrame, current: DataFrame) -> DataFrame:
    """Flights whose current feed version changes the recorded arrival delay or cancellation.

    ``history`` holds distinct history rows. A key is reported when the feed's
    (ArrDelay, Cancelled) pair, null equal to null, matches none of its rows.
    """
    hist = history.select(*_normalized_key(""), F.col("ArrDelay").alias("h_arr"), F.col("Cancelled").alias("h_can"))
    feed = current.select(
        *FLIGHT_KEY,
        F.col("ArrDelay").alias("feed_arr_delay"),
        F.col("Cancelled").alias("feed_cancelled"),
        "published_at",
    )
    joined = hist.join(feed, FLIGHT_KEY, "inner")
    same = F.col("h_arr").eqNullSafe(F.col("feed_arr_delay")) & F.col("h_can").eqNullSafe(F.col("feed_cancelled"))
    g = joined.groupBy(*FLIGHT_KEY, "feed_arr_delay", "feed_cancelled", "published_at").agg(
        F.count(F.lit(1)).alias("n_ontime_rows"), F.max(same.cast("int")).alias("_any_same")
    )
    return g.where(F.col("_any_same") == 0).select(
        *FLIGHT_KEY, "n_ontime_rows", "feed_arr_delay", "feed_cancelled", "published_at"
    )


def flight_day_start_micros(year: str = "Year", month: str = "Month", day: str = "DayofMonth") -> Column:
    """Microseconds since the epoch of the flight date at 00:00 UTC, independent of session time zone."""
    text = F.format_string("%04d-%02d-%02d", F.col(year), F.col(month), F.col(day))
    d = F.try_to_date(text, "yyyy-MM-dd")
    return F.unix_date(d).cast("long") * F.lit(86_400_000_000)


def feed_lateness_profile(messages: DataFrame) -> DataFrame:
    """Messages per lateness bucket (publication time after the flight date) and their share."""
    hours = (F.unix_micros("published_at") - flight_day_start_micros()) / F.lit(3_600_000_000)
    bucket = None
    for label, lo, hi in LATENESS_BUCKETS:
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (hours >= lo)
        if hi is not None:
            cond = cond & (hours < hi)
        bucket = F.when(cond, F.lit(label)) if bucket is None else bucket.when(cond, F.lit(label))
    counts = messages.groupBy(bucket.alias("bucket")).agg(F.count(F.lit(1)).alias("n_messages"))
    from pyspark.sql import Window

    total = F.sum("n_messages").over(Window.partitionBy())
    return counts.select("bucket", "n_messages", (F.col("n_messages") / total).alias("share"))


# Reference SQL (DuckDB), over views named ontime and ontime_feed.
_OTHER_COLUMNS = ", ".join(c for c in FLIGHT_COLUMNS if c not in FLIGHT_KEY)
_KEY = ", ".join(FLIGHT_KEY)

DEDUPE_FEED_MESSAGES_SQL = "SELECT DISTINCT * FROM ontime_feed"

LATEST_FLIGHT_STATUS_SQL = f"""
WITH n AS (
  SELECT * REPLACE (upper(trim(UniqueCarrier)) AS UniqueCarrier, upper(trim(Origin)) AS Origin,
                    upper(trim(Dest)) AS Dest)
  FROM ontime_feed
), r AS (
  SELECT *, row_number() OVER (PARTITION BY {_KEY} ORDER BY published_at DESC, message_id DESC) AS rn FROM n
)
SELECT {_KEY}, message_id, published_at, {_OTHER_COLUMNS} FROM r WHERE rn = 1
"""

MERGED_FLIGHTS_SQL = f"""
WITH h AS (SELECT DISTINCT * FROM ontime), l AS ({LATEST_FLIGHT_STATUS_SQL})
SELECT {', '.join('h.' + c for c in FLIGHT_COLUMNS)}, 'history' AS source FROM h
WHERE NOT EXISTS (
  SELECT 1 FROM l WHERE l.Year = h.Year AND l.Month = h.Month AND l.DayofMonth = h.DayofMonth
    AND l.UniqueCarrier = upper(trim(h.UniqueCarrier)) AND l.FlightNum = h.FlightNum
    AND l.Origin = upper(trim(h.Origin)))
UNION ALL
SELECT {', '.join(FLIGHT_COLUMNS)}, 'feed' FROM l
"""

LATE_CORRECTION_SQL = f"""
WITH h AS (
  SELECT Year, Month, DayofMonth, upper(trim(UniqueCarrier)) AS UniqueCarrier, FlightNum,
         upper(trim(Origin)) AS Origin, ArrDelay, Cancelled
  FROM (SELECT DISTINCT * FROM ontime)
), l AS ({LATEST_FLIGHT_STATUS_SQL})
SELECT l.Year, l.Month, l.DayofMonth, l.UniqueCarrier, l.FlightNum, l.Origin, count(*) AS n_ontime_rows,
       l.ArrDelay AS feed_arr_delay, l.Cancelled AS feed_cancelled, l.published_at
FROM h JOIN l USING ({_KEY})
GROUP BY l.Year, l.Month, l.DayofMonth, l.UniqueCarrier, l.FlightNum, l.Origin, l.ArrDelay, l.Cancelled, l.published_at
HAVING NOT bool_or(h.ArrDelay IS NOT DISTINCT FROM l.ArrDelay AND h.Cancelled IS NOT DISTINCT FROM l.Cancelled)
"""

FEED_LATENESS_SQL = """
WITH m AS (SELECT DISTINCT * FROM ontime_feed),
h AS (SELECT (epoch_us(published_at) - epoch_us(CAST(make_date(Year, Month, DayofMonth) AS TIMESTAMP))) / 3600000000.0 AS hours FROM m),
b AS (SELECT CASE WHEN hours < 0 THEN 'before' WHEN hours < 24 THEN '0-24h' WHEN hours < 48 THEN '24-48h'
                  WHEN hours < 72 THEN '48-72h' WHEN hours < 168 THEN '3-7d' WHEN hours < 336 THEN '7-14d'
                  ELSE '14d+' END AS bucket FROM h)
SELECT bucket, count(*) AS n_messages, count(*) / sum(count(*)) OVER () AS share FROM b GROUP BY bucket
"""
