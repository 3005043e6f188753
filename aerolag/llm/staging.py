"""Intermediate tables in the shared checkpoint folder, and packed input rows."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerolag.session import scratch_path


def staged(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` below the shared checkpoint folder and read it back.

    Later passes read only the columns they need, and a lost executor costs no
    recomputation of what came before.
    """
    path = scratch_path(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def packed(docs: DataFrame, **columns) -> DataFrame:
    """``docs`` as one struct column ``row`` beside ``columns``, so that no names clash."""
    return docs.select(F.struct("*").alias("row"), *[c.alias(k) for k, c in columns.items()])


def unpacked(df: DataFrame) -> DataFrame:
    """The original columns of a packed frame."""
    return df.select("row.*")


def written_position(df: DataFrame) -> Column:
    """A number that rises in the order in which the rows of a Parquet folder were written.

    Spark reads files in any order, but each row knows its file, numbered by the task that
    wrote it, and its place inside. Rows that don't come from files are taken as they come.
    """
    try:
        df.select("_metadata.row_index")
    except AnalysisException:
        return F.monotonically_increasing_id()
    name = F.col("_metadata.file_name")
    task, file = (F.regexp_extract(name, pattern, 1).cast("long") for pattern in (r"^part-(\d+)", r"-c(\d+)"))
    return F.shiftleft(task * 1000 + file, 32) + F.col("_metadata.row_index")
