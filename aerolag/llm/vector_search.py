"""Nearest vectors by Euclidean distance, found through stable random projections.

Projecting on Gaussian directions keeps distances in a known way: the squared projected
distance over the squared true one follows a chi-square distribution. Each block of rows
keeps a kd-tree over a few projected dimensions. A search visits leaves in the order of
their projected distance and compares whole vectors there. It stops when a vector closer
than the ones found would hardly be projected as far away as the next leaf.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aerolag.llm.vectors import as_matrix, usable_vectors
from aerolag.sources.tables import read_table

# Even, which gives the chi-square distribution a closed form.
PROJECTED = 8
LEAF = 64
BLOCK_ROWS = 8_192
QUERY_ROWS = 4_096
# Tasks that a search is spread over at most; each takes more pairs of blocks beyond that.
MOST_TASKS = 10_000
# Chance that a nearer vector would have been met before a search stops.
CONFIDENCE = 0.97


def chi_square_share(x: np.ndarray) -> np.ndarray:
    """Chi-square distribution function with ``PROJECTED`` degrees of freedom."""
    half, term = x / 2, np.ones_like(x)
    total = term.copy()
    for i in range(1, PROJECTED // 2):
        term = term * half / i
        total += term
    return 1 - np.exp(-half) * total


def kd_leaves(points: np.ndarray) -> list[np.ndarray]:
    """Leaves of a kd-tree that splits the widest dimension in halves."""
    todo, leaves = [np.arange(len(points))], []
    while todo:
        rows = todo.pop()
        if len(rows) <= LEAF:
            leaves.append(rows)
            continue
        own = points[rows]
        order = np.argpartition(own[:, np.ptp(own, axis=0).argmax()], len(rows) // 2)
        todo += [rows[order[: len(rows) // 2]], rows[order[len(rows) // 2 :]]]
    return leaves


def search_block(ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, k: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and distances of the ``k`` nearest rows of a block for each query, padded with -1
    and infinity. A query never finds rows of its own id; ties go to the smaller id."""
    directions = np.random.default_rng(seed).standard_normal((vectors.shape[1], PROJECTED))
    points, targets = vectors @ directions, queries @ directions
    leaves = kd_leaves(points)
    width = max(map(len, leaves))
    members = np.stack([np.pad(rows, (0, width - len(rows)), constant_values=-1) for rows in leaves])
    low, high = (np.stack([f(points[rows], axis=0) for rows in leaves]) for f in (np.min, np.max))
    away = np.stack([(np.maximum(np.maximum(low - t, t - high), 0) ** 2).sum(1) for t in targets])
    order = np.argsort(away, axis=1)

    found = np.full((len(queries), k), -1, dtype=np.int64)
    nearest = np.full((len(queries), k), np.inf)
    active = np.arange(len(queries))
    for step in range(len(leaves)):
        leaf = order[active, step]
        reach = away[active, leaf]
        with np.errstate(invalid="ignore", divide="ignore"):
            going = ~(chi_square_share(np.where(reach > 0, reach / nearest[active, -1] ** 2, 0.0)) >= CONFIDENCE)
        active, leaf = active[going], leaf[going]
        if not len(active):
            break
        for some in np.array_split(np.arange(len(active)), max(1, len(active) // 256)):
            who, rows = active[some], members[leaf[some]]
            apart = np.sqrt(((vectors[rows] - queries[who][:, None]) ** 2).sum(2))
            apart[(rows < 0) | (ids[rows] == query_ids[who][:, None])] = np.inf
            all_ids, all_apart = np.hstack([found[who], ids[rows]]), np.hstack([nearest[who], apart])
            best = np.lexsort((all_ids, all_apart), axis=1)[:, :k]
            found[who], nearest[who] = np.take_along_axis(all_ids, best, 1), np.take_along_axis(all_apart, best, 1)
    return found, nearest


def nearest_vectors(rows: DataFrame, queries: DataFrame, k: int = 10, seed: int = 3) -> DataFrame:
    """``query_id``, ``rank``, ``vec_id`` and ``score`` (distance) of the ``k`` nearest rows.

    Both frames have ``vec_id`` and ``embedding``, all of one length. Vectors that are null,
    zero or not finite take no part. With fewer candidates than ``k`` all are returned.
    A query given more than once is answered once; repeated rows are candidates of their own.

    Queries meet the rows in blocks, so neither side has to fit anywhere. The rows are cut into
    slices, and every pair of a slice and a block of queries can be a task of its own.
    """
    rows, queries = (usable_vectors(df.select("vec_id", "embedding"), F.col("embedding")) for df in (rows, queries))
    queries = queries.dropDuplicates(["vec_id"])
    blocks, slices = max(1, ceil(queries.count() / QUERY_ROWS)), max(1, ceil(rows.count() / BLOCK_ROWS))
    # A number of partitions that is given stays, however few bytes they hold.
    dealt = lambda df: df.repartition(min(blocks * slices, MOST_TASKS), "query_block", "slice")
    each = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    grouped = (
        queries.groupBy(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int").alias("query_block"))
        .agg(F.collect_list(F.struct("vec_id", "embedding")).alias("queries"))  # about QUERY_ROWS
    )

    def packed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), BLOCK_ROWS):
                part = batch.iloc[at : at + BLOCK_ROWS]
                yield pd.DataFrame({"ids": [part.vec_id.to_numpy(np.int64).tobytes()], "vectors": [as_matrix(part.embedding).tobytes()]})

    def searched(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                ids = np.frombuffer(row.ids, np.int64)
                query_ids = np.array([q["vec_id"] for q in row.queries], dtype=np.int64)
                targets = as_matrix([q["embedding"] for q in row.queries])
                found, nearest = search_block(ids, np.frombuffer(row.vectors).reshape(len(ids), -1), query_ids, targets, k, seed)
                real = found >= 0
                real &= np.isfinite(nearest)
                yield pd.DataFrame({"query_id": np.repeat(query_ids, k)[real.ravel()], "vec_id": found[real], "score": nearest[real]})

    index = rows.mapInPandas(packed, "ids binary, vectors binary").withColumn("slice", F.pmod(F.xxhash64("ids"), F.lit(slices)).cast("int"))
    pairs = dealt(index.withColumn("query_block", each(blocks))).join(dealt(grouped.withColumn("slice", each(slices))), ["query_block", "slice"])
    near = pairs.select("ids", "vectors", "queries").mapInPandas(searched, "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return near.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest embeddings of every hundredth one, among all others."""
    vectors = read_table(spark, data_dir, "embeddings")
    return nearest_vectors(vectors, vectors.where("vec_id % 100 = 0"))
