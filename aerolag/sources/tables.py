"""Parquet tables of a flight data folder.

A data folder holds one parquet dataset per table: ``ontime`` (the loaded
history), ``ontime_csv_lines`` (raw landing files, one row per line),
``ontime_feed`` (new and corrected records), and the ``carriers``, ``airports``
and ``planes`` lookups.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLES = ["ontime", "ontime_csv_lines", "ontime_feed", "carriers", "airports", "planes"]


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table; the parquet scan prunes columns and pushes filters itself."""
    return spark.read.parquet(table_path(data_dir, name))
