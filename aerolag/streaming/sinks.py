"""Sources and idempotent sinks for the feed streams.

``merge_newest`` brings one micro-batch of versioned rows into a parquet table that keeps
the newest version of every key. Only the partitions the batch touches are rewritten. Their
new contents are staged under the stream's checkpoint folder first and then swapped in with
a dynamic partition overwrite. Keeping the newest version gives the same table whatever the
order and batching of the rows, and when a batch is replayed after a failure.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolag.operators.feed import latest_per_key
from aerolag.session import broadcast_if_small


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath))


def is_directory(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory())


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a staging folder this module created for the current batch."""
    fs, hpath = _fs(spark, path)
    fs.delete(hpath, True)


def parquet_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A streaming read of a parquet dataset: a folder of files, or one file given by its path."""
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if is_directory(spark, path):
        return reader.parquet(path)
    folder, name = os.path.split(path.rstrip("/"))
    return reader.option("pathGlobFilter", name).parquet(folder)


def rows_of_partitions(table: DataFrame, touched: DataFrame, partition_cols: list[str]) -> DataFrame:
    """Rows of ``table`` in the partitions that ``touched`` has rows for.

    Rows without a value for a partition column match nothing in a join, so they are always included.
    """
    parts = broadcast_if_small(touched.select(*partition_cols).distinct())
    unknown = F.concat(*[F.col(c).cast("string") for c in partition_cols]).isNull()
    return table.join(parts, partition_cols, "left_semi").unionByName(table.where(unknown))


def overwrite_partitions(rows: DataFrame, table_path: str, partition_cols: list[str]) -> None:
    """Replace the partitions that ``rows`` has rows for; large ones are written by several tasks."""
    (
        rows.hint("rebalance", *[F.col(c) for c in partition_cols])
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_cols)
        .parquet(table_path)
    )


def merge_newest(
    batch: DataFrame,
    batch_id: int,
    table_path: str,
    key: list[str],
    version: list[str],
    partition_cols: list[str],
    staging_root: str,
) -> None:
    """Keep, for every ``key``, the row with the greatest ``version`` of ``table_path`` and ``batch``.

    ``partition_cols`` belong to the key, so existing rows are read only from the partitions
    present in the batch.
    """
    spark = batch.sparkSession
    staging = f"{staging_root.rstrip('/')}/batch={batch_id}"
    # staging left by an interrupted attempt of this batch is reused and left in place
    created_here = not path_exists(spark, staging)
    changes_path = f"{staging}/changes"
    merged_path = f"{staging}/merged"
    if not path_exists(spark, f"{merged_path}/_SUCCESS"):
        if not path_exists(spark, f"{changes_path}/_SUCCESS"):
            latest_per_key(batch, key, version).write.mode("overwrite").parquet(changes_path)
        merged = spark.read.schema(batch.schema).parquet(changes_path)
        if path_exists(spark, table_path):
            table = spark.read.schema(batch.schema).parquet(table_path)
            existing = rows_of_partitions(table, merged, partition_cols)
            merged = latest_per_key(existing.unionByName(merged), key, version)
        merged.write.mode("overwrite").parquet(merged_path)
    overwrite_partitions(spark.read.schema(batch.schema).parquet(merged_path), table_path, partition_cols)
    if created_here:
        remove_own_folder(spark, staging)
