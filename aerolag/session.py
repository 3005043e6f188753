"""Session-level helpers: the shared checkpoint folder and size-checked broadcasts."""

from __future__ import annotations

import logging
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

log = logging.getLogger("aerolag")

# Rows that one task holds when it groups or sorts whole flight records.
ROWS_PER_TASK = 250_000
# Tasks up to which Spark deals rows straight to files; for more it gathers and sorts them in memory first.
UNSORTED_TASKS = 200
# Rows below which a lookup or dictionary side is broadcast to every task.
DEFAULT_BROADCAST_ROWS = 2_000_000


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as named by ``spark.checkpoint.dir``.

    Jobs that must cut lineage or stage data write below this folder so that work
    survives the loss of an executor. The setting is read, never invented here.
    """
    root = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder before running this job"
        )
    return root.rstrip("/")


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A fresh folder name below the shared checkpoint folder for one run's staging data."""
    return f"{checkpoint_root(spark)}/aerolag-{purpose}-{uuid.uuid4().hex}"


def written_once(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` below the shared checkpoint folder and continue from those files.

    For results that several later passes read: each pass reads only its columns, nothing is
    computed twice, and the loss of an executor costs none of it.
    """
    path = scratch_path(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def spread(df: DataFrame, columns: list[str], rows: int | None = None) -> DataFrame:
    """``df`` dealt by ``columns`` to more tasks the more rows it has, so that none holds more as it grows.

    ``rows`` saves the count where the number, or a bound on it, is known. Beyond
    ``UNSORTED_TASKS`` each task first takes up to four times the rows: that costs it less
    memory than sorting costs the tasks that deal them.
    """
    rows = df.count() if rows is None else rows
    tasks = -(-rows // ROWS_PER_TASK)
    if tasks > UNSORTED_TASKS:
        tasks = max(UNSORTED_TASKS, -(-tasks // 4))
    return df.repartition(max(8, tasks), *columns)


def broadcast_if_small(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast only after counting it.

    The count is one cheap job over a lookup or an already aggregated table. Above
    ``max_rows`` the frame is returned unchanged, so the planner falls back to a
    shuffled join (and adaptive execution may still broadcast it at run time).
    """
    n = df.count()
    if n <= max_rows:
        return F.broadcast(df)
    log.info("side of %d rows exceeds %d; joining without a broadcast hint", n, max_rows)
    return df
