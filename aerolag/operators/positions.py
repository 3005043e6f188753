"""Row numbers for tables of any size, without gathering rows in one task.

Tasks write their rows once, each with a mark that rises within the task. Numbers then
follow from how many rows each block of the stored table holds. They rest on what was
stored alone: nothing is read or cut a second time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aerolag.session import broadcast_if_small, written_once

_MARK = "_mark"


def store_in_order(rows: DataFrame, purpose: str) -> DataFrame:
    """Write ``rows`` once, remembering the order in which every task saw its own."""
    return written_once(rows.withColumn(_MARK, F.monotonically_increasing_id()), purpose)


def number_stored(stored: DataFrame, name: str, block: str, within: list[str] | None = None) -> DataFrame:
    """Add ``name``, numbering rows from 1 by ``block`` and their order inside it.

    ``stored`` comes from ``store_in_order``, and one task saw all rows of a block in a
    row. With ``within``, every group of these columns is numbered on its own.
    """
    within = within or []
    blocks = stored.groupBy(*within, block).agg(F.min(_MARK).alias("_first"), F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*within).orderBy(block).rowsBetween(Window.unboundedPreceding, -1)
    offsets = blocks.select(*within, block, "_first", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    placed = stored.join(broadcast_if_small(offsets), [*within, block])
    number = F.col("_offset") + F.col(_MARK) - F.col("_first") + 1
    return placed.select(*[c for c in stored.columns if c not in (_MARK, block)], number.cast("long").alias(name))


def in_random_order(rows: DataFrame, key: Column, purpose: str, name: str = "position") -> DataFrame:
    """Number all ``rows`` from 1 in the order of ``key``, such as a hash of each row with a seed."""
    spread = rows.withColumn("_key", key).repartitionByRange("_key").sortWithinPartitions("_key")
    stored = store_in_order(spread.drop("_key").withColumn("_part", F.spark_partition_id()), purpose)
    return number_stored(stored, name, "_part")
