"""Loading landing files into a typed flight table, once and incrementally.

Accepted rows go to a parquet table partitioned by ``Year``; malformed lines and
every line of a file with a bad header go, as raw text, to a quarantine table.

The incremental loader records which files it loaded in a manifest. Each run
writes its rows under a fresh load id, then commits by writing one small
manifest file naming the run's files. Readers only see loads present in the
manifest, so a run stopped at any point leaves nothing visible and the next run
loads those files again; a committed file is never loaded twice.
"""

from __future__ import annotations

import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolag.layout import FLIGHT_COLUMNS, FLIGHT_FIELDS
from aerolag.session import broadcast_if_small
from aerolag.sources.landing import LINE_COLUMNS, quarantine_lines, scan_landing_lines

TABLE_COLUMNS = ["file_name", "line_number", *FLIGHT_COLUMNS]
# Declared, so that folders without a file yet can be read as well.
TABLE_SCHEMA = ", ".join(["file_name string", "line_number bigint", *(f"{name} {kind}" for name, kind in FLIGHT_FIELDS)])
QUARANTINE_SCHEMA = "file_name string, line_number bigint, line string"
MANIFEST_SCHEMA = "file_name string, load_id string"


def accepted_rows(lines: DataFrame) -> DataFrame:
    """Rows of files with a valid header that are not malformed."""
    return scan_landing_lines(lines).where(~F.col("malformed")).select(*TABLE_COLUMNS)


def load_landing_files(lines: DataFrame, table_path: str, quarantine_path: str) -> None:
    """Write the typed table (partitioned by Year) and the quarantine, both to new folders.

    Rows are written by the tasks that parsed them, without a shuffle: landing
    files hold one year each, so a task writes to few partitions.
    """
    accepted_rows(lines).write.partitionBy("Year").parquet(table_path)
    quarantine_lines(lines).write.parquet(quarantine_path)


def read_loaded_table(spark: SparkSession, table_path: str) -> DataFrame:
    """The typed table in layout order (partition discovery moves ``Year`` last)."""
    return spark.read.schema(TABLE_SCHEMA).parquet(table_path).select(*TABLE_COLUMNS)


class IncrementalLandingLoad:
    """A typed flight table fed run by run with files not loaded before."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.data_path = f"{self.root}/data"
        self.quarantine_path = f"{self.root}/quarantine"
        self.manifest_path = f"{self.root}/loaded_files"

    def _exists(self, path: str) -> bool:
        jvm = self.spark.sparkContext._jvm
        hpath = jvm.org.apache.hadoop.fs.Path(path)
        fs = hpath.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        return bool(fs.exists(hpath))

    def loaded_files(self) -> DataFrame:
        """Committed ``(file_name, load_id)`` pairs."""
        if not self._exists(self.manifest_path):
            return self.spark.createDataFrame([], MANIFEST_SCHEMA)
        return self.spark.read.schema(MANIFEST_SCHEMA).parquet(self.manifest_path).select("file_name", "load_id")

    def _committed_ids(self) -> list[str]:
        # one id per committed run: bounded by the number of runs, not by data
        return [r["load_id"] for r in self.loaded_files().select("load_id").distinct().collect()]

    def load(self, lines: DataFrame) -> str | None:
        """Load the files of ``lines`` not committed before; returns the load id, or None if none were new."""
        known = broadcast_if_small(self.loaded_files().select("file_name").distinct())
        # the new lines feed several passes (file list, rows, quarantine); keep them while loading
        fresh = lines.join(known, "file_name", "left_anti").select(*LINE_COLUMNS).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            files = fresh.select("file_name").distinct()
            if files.limit(1).count() == 0:
                return None
            load_id = uuid.uuid4().hex
            tag = F.lit(load_id).alias("load_id")
            accepted = accepted_rows(fresh).select("*", tag)
            accepted.write.mode("append").partitionBy("Year", "load_id").parquet(self.data_path)
            rejected = quarantine_lines(fresh).select("*", tag)
            rejected.write.mode("append").partitionBy("load_id").parquet(self.quarantine_path)
            self._commit(files, load_id)
            return load_id
        finally:
            fresh.unpersist()

    def _commit(self, files: DataFrame, load_id: str) -> None:
        # a single small file: it appears whole or not at all
        files.select("file_name", F.lit(load_id).alias("load_id")).coalesce(1).write.mode("append").parquet(
            self.manifest_path
        )

    def table(self) -> DataFrame:
        """Rows of committed loads only, in layout order."""
        ids = self._committed_ids()
        if not ids or not self._exists(self.data_path):
            return self.spark.createDataFrame([], TABLE_SCHEMA)
        data = self.spark.read.schema(f"{TABLE_SCHEMA}, load_id string").parquet(self.data_path)
        return data.where(F.col("load_id").isin(ids)).select(*TABLE_COLUMNS)

    def quarantine(self) -> DataFrame:
        ids = self._committed_ids()
        if not ids or not self._exists(self.quarantine_path):
            return self.spark.createDataFrame([], QUARANTINE_SCHEMA)
        data = self.spark.read.schema(f"{QUARANTINE_SCHEMA}, load_id string").parquet(self.quarantine_path)
        return data.where(F.col("load_id").isin(ids)).select(*LINE_COLUMNS)
