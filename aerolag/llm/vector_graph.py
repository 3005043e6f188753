"""Near-duplicate vectors by search in a robust-pruned neighbour graph.

Vectors of one direction are copies and searched for as one, with the smallest id of them;
pruning would leave a crowd of copies hardly any links.

Vectors are dealt to overlapping shards, each around a centre. How many shards a vector is
in follows from how often it shares one with an invented partner that is just in range.
Every shard links its vectors to near ones and drops links that a shorter detour replaces.
The neighbour lists of all shards are united, and each vector is searched for: greedily
from the medoid of a shard and from its own place, then on through everything within range. Every link found
is checked by its cosine. A brute-force audit of some vectors measures the recall; when
it is too low, shards overlap more and the search runs again. When that can't help any
more, an error is raised.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolag.llm.components import connected_components
from aerolag.llm.shingles import mixed
from aerolag.llm.staging import staged
from aerolag.llm.vectors import as_matrix, usable_vectors
from aerolag.session import broadcast_if_small
from aerolag.sources.tables import read_table

log = logging.getLogger("aerolag")

COSINE = 0.9
# Vectors that centres are picked from, and how alike two centres may be.
CENTRE_SAMPLE, CENTRE_COSINE = 4_096, 0.5
SHARD_ROWS = 2_000
OVERLAP = 2
# Share of partners just in range that shards have to bring together, and vectors that it is measured on.
TOGETHER, PARTNERED = 0.97, 1_000
DEGREE, CANDIDATES, DETOUR = 16, 48, 1.2
# Vectors whose neighbours a task prunes, and that it searches for, in one step.
PRUNED, SEARCHED = 128, 32
# Expansion goes on through vectors a little out of range.
EXPAND_COSINE = 0.8
AUDITED, RECALL = 200, 0.95
# Decimals of unit vectors that copies agree in.
DECIMALS = 12


def unit_rows(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def directions(units: np.ndarray) -> np.ndarray:
    """A key for each unit vector, equal for copies."""
    weights = np.random.default_rng(3).integers(1, 1 << 63, units.shape[1], dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    places = np.rint(units * 10.0**DECIMALS).astype(np.int64).view(np.uint64)
    return mixed((places * weights).sum(1, dtype=np.uint64)).view(np.int64)


def pick_centres(sample: np.ndarray, wanted: int) -> np.ndarray:
    """Up to ``wanted`` vectors of the sample, none close to another."""
    picked = sample[:1]
    for vector in sample[1:]:
        if len(picked) >= wanted:
            break
        if (picked @ vector).max() < CENTRE_COSINE:
            picked = np.vstack([picked, vector])
    return picked


def needed_overlap(units: np.ndarray, centres: np.ndarray) -> int:
    """In how many shards each vector has to be for links to be found.

    Real links can be too rare to measure that, so each vector gets a partner at the lowest
    linked cosine, in a random direction.
    """
    aside = np.random.default_rng(5).standard_normal(units.shape)
    aside -= (aside * units).sum(1, keepdims=True) * units
    aside /= np.maximum(np.linalg.norm(aside, axis=1, keepdims=True), 1e-9)
    partners = COSINE * units + (1 - COSINE**2) ** 0.5 * aside
    own, other = (np.argsort(-(v @ centres.T), axis=1, kind="stable") for v in (units, partners))
    overlap = min(OVERLAP, len(centres))
    while overlap < len(centres) and (own[:, :overlap, None] == other[:, None, :overlap]).any((1, 2)).mean() < TOGETHER:
        overlap += 1
    return overlap


def pruned_neighbours(units: np.ndarray, seed: int) -> list[np.ndarray]:
    """Neighbours of each vector: near ones and some at random, without those that a
    chosen neighbour is ``DETOUR`` times closer to."""
    n, rng = len(units), np.random.default_rng(seed)
    out = []
    for at in range(0, n, PRUNED):
        alike = units[at : at + PRUNED] @ units.T
        rows = np.arange(len(alike))
        alike[rows, at + rows] = -2
        near = np.argpartition(-alike, min(CANDIDATES, n - 1), axis=1)[:, :CANDIDATES] if n > CANDIDATES else np.tile(np.arange(n), (len(alike), 1))
        some = np.sort(np.concatenate([near, rng.integers(0, n, (len(alike), CANDIDATES // 4))], axis=1), axis=1)
        left = some != (at + rows)[:, None]
        left[:, 1:] &= some[:, 1:] != some[:, :-1]
        order = np.argsort(-np.take_along_axis(alike, some, 1), axis=1, kind="stable")
        some, left = np.take_along_axis(some, order, 1), np.take_along_axis(left, order, 1)
        far = np.sqrt(np.maximum(2 - 2 * np.take_along_axis(alike, some, 1), 0))
        vectors = units[some]
        chosen = np.full((len(alike), DEGREE), -1)
        for k in range(DEGREE):
            best = left.argmax(1)
            chosen[:, k] = np.where(left[rows, best], some[rows, best], -1)
            between = np.sqrt(np.maximum(2 - 2 * (vectors @ vectors[rows, best][:, :, None])[:, :, 0], 0))
            left &= DETOUR * between > far
            left[rows, best] = False
        out += [row[row >= 0] for row in chosen]
    return out


def search_ranges(units: np.ndarray, neighbours: np.ndarray, medoid: int, targets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of a target's place and that of another vector within ``COSINE`` of it.

    ``neighbours`` has one row per vector, padded with the vector's own place. The targets
    are searched for together, each on its own way through the graph.
    """
    wanted, rows = units[targets], np.arange(len(targets))
    place, alike, moving = np.full(len(targets), medoid), wanted @ units[medoid], rows
    while len(moving):  # greedy descent from the medoid
        around = neighbours[place[moving]]
        to = (units[around] @ wanted[moving][:, :, None])[:, :, 0]
        best = to.argmax(1)[:, None]
        to, around = np.take_along_axis(to, best, 1)[:, 0], np.take_along_axis(around, best, 1)[:, 0]
        closer = to > alike[moving]
        moving = moving[closer]
        place[moving], alike[moving] = around[closer], to[closer]
    apart = place != targets
    row, node = np.concatenate([rows, rows[apart]]), np.concatenate([targets, place[apart]])
    seen = np.zeros((len(targets), len(units)), dtype=bool)
    seen[row, node] = True
    found = []
    while len(row):
        to = np.einsum("ij,ij->i", units[node], wanted[row])
        linked = (to >= COSINE) & (node != targets[row])
        onward = to >= (EXPAND_COSINE if found else -np.inf)  # starts lead on, however far they are
        found.append((targets[row[linked]], node[linked]))
        row, node = np.repeat(row[onward], neighbours.shape[1]), neighbours[node[onward]].ravel()
        new = ~seen[row, node]
        row, node = np.divmod(np.unique(row[new] * len(units) + node[new]), len(units))
        seen[row, node] = True
    one, other = zip(*found)
    return np.concatenate(one), np.concatenate(other)


def _lowest_reachable(n: int, links: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """The smallest of ``n`` places that each can reach over the links."""
    lowest = np.arange(n)
    while True:
        before = lowest.copy()
        for one, other in links:
            np.minimum.at(lowest, one, lowest[other])
            np.minimum.at(lowest, other, lowest[one])
        lowest = lowest[lowest]
        if (before == lowest).all():
            return lowest


def _shards(vectors: DataFrame, centres: np.ndarray, overlap: int) -> DataFrame:
    """Each vector in its nearest ``overlap`` shards. A shard of many blocks becomes one
    task for each pair of blocks, so that no task grows with a crowd of copies."""
    overlap = min(overlap, len(centres))

    def nearest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                alike = unit_rows(as_matrix(batch.embedding)) @ centres.T
                yield batch.assign(centres=list(np.sort(np.argsort(-alike, axis=1, kind="stable")[:, :overlap], axis=1)))

    dealt = staged(vectors.mapInPandas(nearest, "vec_id long, embedding array<double>, copies long, centres array<int>").withColumn("centre", F.explode("centres")), "shards")
    sizes = dealt.groupBy("centre").agg(F.ceil(F.count("*") / SHARD_ROWS).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("vec_id"), F.col("blocks")).cast("int")
    pair = lambda other: F.struct(F.least("block", other).alias("i"), F.greatest("block", other).alias("j"))
    return (
        dealt.join(broadcast_if_small(sizes), "centre")
        .withColumn("block", own)
        .withColumn("pair", F.explode(F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), pair)))
        .select("centre", "pair.i", "pair.j", "block", "vec_id", "embedding", "copies", "centres")
    )


def _build(shard: pd.DataFrame) -> pd.DataFrame:
    shard = shard.sort_values("vec_id")
    ids = shard.vec_id.to_numpy()
    lists = pruned_neighbours(unit_rows(as_matrix(shard.embedding)), 1)
    return pd.DataFrame({"vec_id": ids, "near": [ids[n] for n in lists]})


def _search(shard: pd.DataFrame) -> pd.DataFrame:
    """Links of each vector that belong to this task, copies of the other end included, and
    the smallest id linked here.

    Two vectors may share several shards and blocks; their link counts in the first only.
    """
    shard = shard.sort_values("vec_id").reset_index(drop=True)
    ids, units = shard.vec_id.to_numpy(), unit_rows(as_matrix(shard.embedding))
    n = len(ids)
    width = max(1, max(map(len, shard.near)))
    neighbours = np.tile(np.arange(n)[:, None], (1, 2 * width))
    reverse: list[list[int]] = [[] for _ in range(n)]
    for i, near in enumerate(shard.near):
        at = np.minimum(np.searchsorted(ids, near), n - 1)
        at = at[ids[at] == near]
        neighbours[i, : len(at)] = at
        for j in at:
            reverse[j].append(i)
    for i, back in enumerate(reverse):  # links lead both ways, as far as there is room
        neighbours[i, width : width + min(len(back), width)] = back[:width]
    medoid = int((units @ units.mean(0)).argmax())
    copies = shard.copies.to_numpy()
    blocks, centres, centre = shard.block.to_numpy(), np.stack(shard.centres), int(shard.centre[0])
    same_blocks = shard.i[0] == shard.j[0]
    counts, links = np.zeros(n, dtype=np.int64), []
    for at in range(0, n, SEARCHED):
        one, other = search_ranges(units, neighbours, medoid, np.arange(at, min(at + SEARCHED, n)))
        first = np.full(len(one), np.iinfo(np.int32).max)
        for shared in centres.T:  # the first centre of both
            shared = shared[other]
            first = np.where((centres[one] == shared[:, None]).any(1), np.minimum(first, shared), first)
        own = (first == centre) & (same_blocks | (blocks[one] != blocks[other]))
        np.add.at(counts, one[own], copies[other[own]])
        links.append((one.astype(np.int32), other.astype(np.int32)))
    lowest = _lowest_reachable(n, links)
    return pd.DataFrame({"vec_id": ids, "n_links": counts, "low": ids[lowest]})


def linked_vectors(rows: DataFrame, seed: int = 7) -> DataFrame:
    """``vec_id``, ``n_links``, ``component_id`` and ``kept`` for every row of ``rows``, which
    has ``vec_id`` and ``embedding`` (all of one length).

    Two vectors are linked when their cosine is at least ``COSINE``. Vectors that are null,
    zero or not finite link with nothing. Rows of one ``vec_id`` count as one vector.
    """
    usable = usable_vectors(rows, F.col("embedding")).select("vec_id", F.col("embedding").cast("array<double>")).dropDuplicates(["vec_id"])
    every = staged(_with_directions(usable), "vectors")
    groups = staged(every.groupBy("direction").agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("copies")), "directions")
    vectors = staged(every.select("vec_id", "embedding").join(groups.select("vec_id", "copies"), "vec_id"), "distinct-vectors")
    total = vectors.count()
    found = vectors.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("low"))
    if total > 1:
        sample = vectors.orderBy(F.xxhash64("vec_id", F.lit(seed)), "vec_id").limit(CENTRE_SAMPLE).toPandas()
        units = unit_rows(as_matrix(sample.embedding))
        centres = pick_centres(units, 1 + total // SHARD_ROWS)
        audited = sample.vec_id[:AUDITED]
        true = (_brute_force_counts(vectors, units[:AUDITED]) - sample.copies[:AUDITED]).sum()
        overlap = needed_overlap(units[:PARTNERED], centres)
        while True:
            found = _found(vectors, centres, overlap)
            own = found.where(F.col("vec_id").isin(audited.tolist())).agg(F.sum("n_links")).first()[0] or 0
            recall = own / true if true else 1.0
            log.info("links found: %.3f of those of %d audited vectors, %d shards each", recall, len(audited), overlap)
            if recall >= RECALL:
                break
            if overlap >= len(centres):
                raise RuntimeError(f"only {recall:.3f} of the links of {len(audited)} audited vectors were found; {RECALL} are needed")
            overlap *= 2
    counts = found.groupBy("vec_id").agg(F.sum("n_links").alias("n_links"))
    components = connected_components(found.select(F.col("vec_id").alias("a"), F.col("low").alias("b"))).withColumnsRenamed({"node": "vec_id"})
    of_groups = groups.join(counts, "vec_id").join(components, "vec_id", "left")
    of_groups = of_groups.select("direction", (F.col("n_links") + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "vec_id").alias("component_id"))
    linked = every.select("vec_id", "direction").join(broadcast_if_small(staged(of_groups, "linked-directions")), "direction").drop("direction")
    return (
        rows.select("vec_id")
        .join(linked, "vec_id", "left")
        .select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"))
        .withColumn("kept", F.col("vec_id") == F.col("component_id"))
    )


def _with_directions(vectors: DataFrame) -> DataFrame:
    def keyed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                yield batch.assign(direction=directions(unit_rows(as_matrix(batch.embedding))))

    return vectors.mapInPandas(keyed, "vec_id long, embedding array<double>, direction long")


def _found(vectors: DataFrame, centres: np.ndarray, overlap: int) -> DataFrame:
    """Links per task and vector, from a graph over shards that overlap ``overlap`` times."""
    shards = _shards(vectors, centres, overlap)
    lists = shards.groupBy("centre", "i", "j").applyInPandas(_build, "vec_id long, near array<long>")
    # One short list per shard and pair of blocks, at most.
    united = lists.groupBy("vec_id").agg(F.array_distinct(F.flatten(F.collect_list("near"))).alias("near"))
    # Shards look small on disk, but grow too large to broadcast as vectors repeat for each block.
    searched = shards.join(united.hint("merge"), "vec_id").groupBy("centre", "i", "j").applyInPandas(_search, "vec_id long, n_links long, low long")
    return staged(searched, "vector-links")


def _brute_force_counts(vectors: DataFrame, audited: np.ndarray) -> np.ndarray:
    """How many vectors, copies included, are in range of each audited one, itself included."""

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(len(audited), dtype=np.int64)
        for batch in batches:
            if len(batch):
                total += batch.copies.to_numpy() @ (unit_rows(as_matrix(batch.embedding)) @ audited.T >= COSINE)
        yield pd.DataFrame({"place": np.arange(len(audited)), "n": total})

    return vectors.mapInPandas(counted, "place int, n long").groupBy("place").agg(F.sum("n").alias("n")).orderBy("place").toPandas().n.to_numpy()


def embeddings_with_near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate links and groups of all embeddings."""
    return linked_vectors(read_table(spark, data_dir, "embeddings"))
