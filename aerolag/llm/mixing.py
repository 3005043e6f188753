"""Mix sources to target weights by weighted fair queueing.

Every document of a source queues in a shuffled order. The virtual finish time of a
document is the number of words its source has sent up to its end, divided by the
source's target. Sorting all queues together by finish time interleaves the sources in
proportion to their targets, and the mix ends where the total budget is used up. A
source whose target exceeds its size queues again, up to ``max_repeats`` times.

Running sums never gather a source in one task: documents fall into hashed slices of
about the square root of their number, sums per slice are added up first, and the sum
inside a slice starts from there.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aerolag.llm.staging import packed, staged
from aerolag.session import broadcast_if_small
from aerolag.sources.tables import read_table

WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Number of runs of anything but ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...], max_repeats: int) -> DataFrame:
    """Words to take from each source: its share of all words by weight, at most
    ``max_repeats`` times its size, with the excess shared out again by weight.

    ``sizes`` has one row per ``source`` with its ``source_size``. Sources are ranked by
    code point, null last, and take the weights in turn. Sources reach their limit in
    the order of limit per weight, so one pass in that order finds the final share.
    """
    ranked = sizes.withColumn("rank", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())))
    by_limit = Window.orderBy("limit_per_weight", "rank")
    everything = Window.partitionBy()
    return (
        ranked.withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.col("rank") - 1) % len(weights) + 1))
        .withColumn("limit", F.col("source_size") * F.lit(float(max_repeats)))
        .withColumn("limit_per_weight", F.col("limit") / F.col("weight"))
        .withColumn("total", F.sum("source_size").over(everything).cast("double"))
        .withColumn("limits_before", F.sum("limit").over(by_limit) - F.col("limit"))
        .withColumn("weights_left", F.sum("weight").over(everything) - F.sum("weight").over(by_limit) + F.col("weight"))
        .withColumn("share", (F.col("total") - F.col("limits_before")) / F.col("weights_left"))
        # The first source below its limit fixes the share of all that follow it.
        .withColumn("final", F.min(F.when(F.col("limit_per_weight") > F.col("share"), F.struct("limit_per_weight", "rank", "share"))).over(everything)["share"])
        .select(
            "source",
            "source_size",
            F.least(F.col("limit"), F.coalesce(F.col("final") * F.col("weight"), F.col("limit"))).alias("target"),
        )
    )


def mix_sources(
    docs: DataFrame,
    size: Column,
    id_col: str = "doc_id",
    source_col: str = "source",
    weights: tuple[float, ...] = (5, 2, 1),
    max_repeats: int = 3,
    seed: int = 17,
) -> DataFrame:
    """One row per input row: ``row`` (the input's columns), its ``size`` in words,
    ``source_size``, ``target``, ``copies`` (how often the mix takes it) and
    ``finish`` (virtual finish time of its first copy, the order of the mix).

    Null and empty texts have size 0 and are never taken; a null source is a source of
    its own. Repeated rows queue one by one. An empty table gives an empty result. The
    order depends on ids and ``seed`` alone, so reruns agree.
    """
    queue = staged(
        packed(
            docs,
            source=F.col(source_col).cast("string"),
            size=size,
            place=F.xxhash64(F.col(id_col), F.lit(seed)),
        ),
        "mix-sizes",
    )
    slices = math.isqrt(queue.count()) + 1
    # Null-safe key of a source: joins and windows then treat null like any other name.
    queue = queue.withColumn("key", F.coalesce(F.concat(F.lit("="), "source"), F.lit(""))).withColumn("slice", F.pmod("place", F.lit(slices)))

    slice_sums = staged(queue.groupBy("key", "source", "slice").agg(F.sum("size").alias("slice_size")), "mix-slices")
    sizes = slice_sums.groupBy("source").agg(F.sum("slice_size").alias("source_size"))
    targets = source_targets(sizes, weights, max_repeats).withColumn("key", F.coalesce(F.concat(F.lit("="), "source"), F.lit(""))).drop("source")
    earlier = Window.partitionBy("key").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = slice_sums.select("key", "slice", F.coalesce(F.sum("slice_size").over(earlier), F.lit(0)).alias("offset"))

    in_slice = Window.partitionBy("key", "slice").orderBy("place", "size").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    queued = (
        queue.join(offsets, ["key", "slice"])
        .withColumn("sent", F.col("offset") + F.sum("size").over(in_slice))
        .join(broadcast_if_small(staged(targets, "mix-targets")), "key")
        .select("row", "size", "source_size", "target", "sent")
    )
    last = _last_finish(queued, slices, max_repeats)
    finishes = [(F.col("sent") + F.col("source_size") * k) / F.col("target") for k in range(max_repeats)]
    copies = sum((F.when(f <= F.lit(last), 1).otherwise(0) for f in finishes[1:]), F.when(finishes[0] <= F.lit(last), 1).otherwise(0))
    taken = F.when((F.col("size") > 0) & (F.col("target") > 0), copies).otherwise(0)
    return queued.select("row", "size", "source_size", "target", taken.alias("copies"), F.when(F.col("target") > 0, finishes[0]).alias("finish"))


def _last_finish(queued: DataFrame, slices: int, max_repeats: int) -> float:
    """Finish time at which the mix has used up the budget, the size of all documents."""
    copies = (
        queued.where("size > 0 and target > 0")
        .select("size", F.explode(F.sequence(F.lit(0), F.lit(max_repeats - 1))).alias("copy"), "sent", "source_size", "target")
        .select("size", ((F.col("sent") + F.col("copy") * F.col("source_size")) / F.col("target")).alias("finish"))
        # A source is never more than one document behind, so nearly all of the budget
        # is used by time 1; what ends much later shares one last slice of the sum.
        .withColumn("slice", F.floor(F.least(F.col("finish"), F.lit(2.0)) * slices))
    )
    budget = queued.agg(F.sum("size")).first()[0] or 0
    running = Window.orderBy("slice")
    sums = copies.groupBy("slice").agg(F.sum("size").alias("words")).withColumn("upto", F.sum("words").over(running))
    cut = sums.where(F.col("upto") > budget).orderBy("slice").select("slice", (F.col("upto") - F.col("words")).alias("before")).first()
    if cut is None:
        return float("inf")
    in_cut = copies.where(F.col("slice") == cut["slice"]).withColumn("upto", F.sum("size").over(Window.orderBy("finish")) + cut["before"])
    last = in_cut.where(F.col("upto") <= budget).agg(F.max("finish")).first()[0]
    return last if last is not None else cut["slice"] / slices


def mixed_rows(mixed: DataFrame) -> DataFrame:
    """The mix itself, in its order: every row as often as it is taken, input columns only."""
    copies = mixed.where("copies > 0").withColumn("copy", F.explode(F.sequence(F.lit(0), F.col("copies") - 1)))
    return copies.orderBy(F.col("finish") + F.col("copy") * F.col("source_size") / F.col("target")).select("row.*")


def documents_mixed_to_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a 5:2:1 mix of the sources takes."""
    docs = read_table(spark, data_dir, "documents")
    # Only ids, sources and sizes pass through the queue.
    mixed = mix_sources(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")), F.col("size"))
    return mixed.select(F.col("row.doc_id").alias("doc_id"), "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))
