"""Find texts whose word shingles overlap by a Jaccard similarity, with prefix filtering.

All shingles have one order, rare ones first. Two sets as similar as asked must share a
shingle among the first few of each, so only those prefixes are joined. A pair that meets
there is dropped when its lengths differ too much (length filter), when too few shingles
are left behind the place where it meets (positional filter), or when those fall into
different hash ranges (suffix filter). What remains is compared in full, once.

Texts with equal sets are one class from the start. In a large group of near copies each
text is first compared with one other for each shingle. Sets that this leaves in different
groups meet a few others for each shingle, different ones each time, and are compared with
the closest of those, until that links hardly any more. What is still in different groups then
meets in all pairs. A
sketch of each whole set, an exact bound on how much two sets can share, drops most pairs
that fall just short of the similarity.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aerolag.llm.components import connected_components
from aerolag.llm.shingles import mixed, shingle_sets
from aerolag.llm.staging import staged
from aerolag.session import broadcast_if_small
from aerolag.sources.tables import read_table

# Similarity of linked texts, in hundredths.
SIMILARITY = 75
# Shingle frequencies are counted in this many hashed buckets, 2 ** BUCKET_BITS.
BUCKET_BITS = 19
# Texts per shingle above which its rows are spread over several tasks.
HOT_SHINGLE = 20_000
# A sketch has one bit for each of 64 * SKETCH_WORDS hash values: whether the set holds an odd
# number of shingles with it. Two sets differ in at least as many shingles as sketch bits.
SKETCH_WORDS = 16
SKETCH = [f"sketch_{i}" for i in range(SKETCH_WORDS)]
# Sets of other groups that a set meets at each shingle before all of them meet.
MET_AT_ONCE = 3
# That goes on until a meeting links no more than this share of the sets left apart.
FEW_LINKS = 0.01
# A suffix is described by its size in four hash ranges, 15 bits each; longer ones aren't.
RANGE_BITS, RANGES = 15, 4


def _prefix_length(n: int, similarity: int) -> int:
    return n - -(-similarity * n // 100) + 1


def row_key(doc_id: Column, text: Column) -> Column:
    """A key that rows share only when both their id and their text are equal."""
    return F.xxhash64(doc_id.isNull(), doc_id, text.isNull(), text)


def shingle_profile(docs: DataFrame) -> DataFrame:
    """``row_key``, ``doc_id``, ``set_key`` (equal for equal sets) and ``n_shingles`` per row of
    ``docs``, and one row per task that has ``counts`` instead: shingles in each hashed bucket."""

    def profile(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = np.zeros(1 << BUCKET_BITS, dtype=np.int64)
        for batch in batches:
            keys, sizes = [], []
            for own in shingle_sets(batch.text.tolist()):
                keys.append(int(mixed(own).sum(dtype=np.uint64).astype(np.int64)))
                sizes.append(len(own))
                np.add.at(counts, (own >> np.uint64(64 - BUCKET_BITS)).astype(np.int64), 1)
            yield batch[["row_key", "has_id", "doc_id"]].assign(set_key=keys, n_shingles=sizes, counts=None)
        yield pd.DataFrame({"row_key": [None], "has_id": [None], "doc_id": [None], "set_key": [None], "n_shingles": [None], "counts": [zlib.compress(counts.tobytes(), 1)]})

    # A column of numbers with nulls would lose digits in pandas.
    doc_id = F.col("doc_id")
    rows = docs.select(row_key(doc_id, F.col("text")).alias("row_key"), doc_id.isNotNull().alias("has_id"), F.coalesce(doc_id, F.lit(0)).cast("long").alias("doc_id"), "text")
    found = rows.mapInPandas(profile, "row_key long, has_id boolean, doc_id long, set_key long, n_shingles long, counts binary")
    return found.withColumn("doc_id", F.when(F.col("has_id"), F.col("doc_id"))).drop("has_id")


def bucket_counts(profile: DataFrame) -> np.ndarray:
    """Shingles in each bucket over all texts; tasks add up in a tree, so little reaches the driver."""
    unpack = lambda row: np.frombuffer(zlib.decompress(row[0]), np.int64)
    return profile.where("counts is not null").select("counts").rdd.map(unpack).treeReduce(np.add)


def prefixes(docs: DataFrame, counts: np.ndarray, similarity: int) -> DataFrame:
    """Prefix rows of every set: ``shingle``, ``salt``, ``set_key``, size ``n``, place ``at``
    in the set's order and ``rest``, the hash ranges of what follows."""
    ranks = counts.astype(np.uint32)

    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        met: set[int] = set()
        for batch in batches:
            columns: list[list] = [[], [], [], [], [], []]
            held = 0
            for own in shingle_sets(batch.text.tolist()):
                n = len(own)
                key = int(mixed(own).sum(dtype=np.uint64).astype(np.int64))
                if not n or key in met:  # copies have the same rows
                    continue
                met.add(key)
                frequency = ranks[(own >> np.uint64(64 - BUCKET_BITS)).astype(np.int64)]
                order = np.argsort(frequency, kind="stable")
                length = _prefix_length(n, similarity)
                ranges = ((own[order] >> np.uint64(8)) & np.uint64(RANGES - 1)).astype(np.int64)
                rest = np.full(length, -1, dtype=np.int64)
                if n < 1 << RANGE_BITS:
                    rest[:] = 0
                    for r in range(RANGES):
                        inside = (ranges == r).cumsum()
                        rest |= (inside[-1] - inside[:length]) << (RANGE_BITS * r)
                # Salts of frequent shingles start at 1; 0 marks all others.
                spread = frequency[order[:length]].astype(np.int64) // HOT_SHINGLE
                for column, values in zip(columns, (own[order[:length]].view(np.int64), np.where(spread > 0, 1 + key % (spread + 1), 0), np.full(length, key), np.full(length, n), np.arange(length), rest)):
                    column.append(values)
                held += length
                if held > 500_000:
                    yield _frame(columns)
                    columns, held = [[], [], [], [], [], []], 0
            if held:
                yield _frame(columns)

    return docs.select("text").mapInPandas(rows, "shingle long, salt int, set_key long, n int, at int, rest long")


def _frame(columns: list[list]) -> pd.DataFrame:
    return pd.DataFrame(dict(zip(("shingle", "salt", "set_key", "n", "at", "rest"), map(np.concatenate, columns))))


def _sketches(texts: DataFrame) -> DataFrame:
    """``set_key`` and the sketch of every set in ``texts``."""

    def sketch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            bits = np.zeros((len(batch), 64 * SKETCH_WORDS), dtype=np.uint8)
            for own, row in zip(shingle_sets(batch.text.tolist()), bits):
                row[:] = np.bincount((own >> np.uint64(16)).astype(np.int64) % len(row), minlength=len(row)) & 1
            words = np.packbits(bits, axis=1).view(np.int64)
            yield pd.DataFrame({"set_key": batch.set_key, **dict(zip(SKETCH, words.T))})

    return texts.select("set_key", "text").mapInPandas(sketch, ", ".join(f"{c} long" for c in ["set_key", *SKETCH]))


def _differing() -> Column:
    """How many shingles sets ``a`` and ``b`` differ in at least, by their sketches."""
    return sum((F.bit_count(F.col(f"a.{c}").bitwiseXOR(F.col(f"b.{c}"))) for c in SKETCH), F.lit(0))


def _candidates(left: DataFrame, right: DataFrame, similarity: int, condition: Column, differing: Column) -> DataFrame:
    """Pairs of set keys that meet at a shingle and pass all filters, each once, with the
    number of shingles in which they are known to differ."""
    a, b = F.col("a.n"), F.col("b.n")
    needed = (a + b) * similarity / (100.0 + similarity) - 1e-6
    ahead = F.least(a - F.col("a.at"), b - F.col("b.at"))
    part = lambda side, r: F.shiftright(F.col(side + ".rest"), RANGE_BITS * r).bitwiseAND((1 << RANGE_BITS) - 1)
    shared = sum((F.least(part("a", r), part("b", r)) for r in range(1, RANGES)), F.least(part("a", 0), part("b", 0)))
    return (
        left.alias("a")
        .join(
            right.alias("b"),
            (F.col("a.shingle") == F.col("b.shingle"))
            & condition
            & (F.least(a, b) * 100 >= F.greatest(a, b) * similarity)
            & (ahead >= needed)
            & (differing <= a + b - 2 * needed)
            & ((F.col("a.rest") < 0) | (F.col("b.rest") < 0) | (shared + 1 >= needed)),
        )
        .select(F.least("a.set_key", "b.set_key").alias("a"), F.greatest("a.set_key", "b.set_key").alias("b"), differing.alias("differing"))
        .distinct()
    )


def _verified(pairs: DataFrame, texts: DataFrame, similarity: int) -> DataFrame:
    """Those of ``pairs`` whose texts are as similar as asked."""

    def check(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            linked = []
            for x, y in zip(shingle_sets(batch.text_a.tolist()), shingle_sets(batch.text_b.tolist())):
                shared = len(np.intersect1d(x, y, assume_unique=True))
                linked.append(100 * shared >= similarity * (len(x) + len(y) - shared))
            yield batch.loc[linked, ["a", "b"]]

    of = lambda side: texts.select(F.col("set_key").alias(side), F.col("text").alias(f"text_{side}"))
    return pairs.join(of("a"), "a").join(of("b"), "b").select("a", "b", "text_a", "text_b").mapInPandas(check, "a long, b long")


def _some_of_each_shingle(rows: DataFrame, *orders: Column) -> DataFrame:
    """For each shingle the rows that come first by each of ``orders``."""
    row = F.struct(*[c for c in rows.columns if c != "shingle"])
    first = rows.groupBy("shingle").agg(F.array_distinct(F.array(*[F.min_by(row, order) for order in orders])).alias("first"))
    return first.select("shingle", F.explode("first").alias("one")).select("shingle", "one.*")


def _left_apart(rows: DataFrame, links: DataFrame) -> DataFrame:
    """Those of ``rows`` whose shingle occurs in sets that the links leave in different
    groups, with the ``group_key`` of each set."""
    groups = connected_components(links).withColumnsRenamed({"node": "set_key", "component": "group"})
    grouped = staged(rows.join(groups, "set_key", "left").withColumn("group_key", F.coalesce("group", "set_key")).drop("group"), "grouped")
    several = grouped.groupBy("shingle").agg(F.min("group_key").alias("low"), F.max("group_key").alias("high")).where("low < high")
    return grouped.join(several.select("shingle"), "shingle")


def _closest(candidates: DataFrame) -> DataFrame:
    """For every set the pair with the one that its sketch differs least from."""
    both = candidates.union(candidates.select("b", "a", "differing")).toDF("one", "other", "differing")
    nearest = both.groupBy("one").agg(F.min(F.struct("differing", "other")).alias("nearest"))
    return nearest.select(F.least("one", "nearest.other").alias("a"), F.greatest("one", "nearest.other").alias("b")).distinct()


def _similar_sets(met: DataFrame, texts: DataFrame, similarity: int) -> DataFrame:
    """Links that connect all sets which any chain of similar sets connects.

    The first meetings grow with the number of rows, whatever the size of a group: each set
    meets one other for each of its shingles. Only sets that these leave in different groups
    meet in all pairs.
    """
    one = _some_of_each_shingle(met, F.xxhash64("set_key"))
    pairs = _candidates(met, one, similarity, F.col("a.set_key") != F.col("b.set_key"), F.lit(0))
    links = staged(_verified(pairs, texts, similarity), "links")
    apart = staged(_left_apart(met, links).join(_sketches(texts), "set_key"), "apart")
    seed = 0
    while True:  # now other sets for every shingle, so that a set meets many of a large group
        some = _some_of_each_shingle(apart, *[F.xxhash64("set_key", "shingle", F.lit(seed + i)) for i in range(MET_AT_ONCE)])
        seed += MET_AT_ONCE
        pairs = _candidates(apart, some, similarity, F.col("a.group_key") != F.col("b.group_key"), _differing())
        found = staged(_verified(_closest(pairs), texts, similarity), "links")
        n_found = found.count()
        if n_found:
            links = links.union(found)
            apart = staged(_left_apart(apart.drop("group_key"), links), "apart")
        if n_found <= FEW_LINKS * apart.select("set_key").distinct().count():
            break
    pairs = _candidates(apart, apart, similarity, F.col("a.group_key") < F.col("b.group_key"), _differing())
    return links.union(staged(_verified(pairs, texts, similarity), "links"))


def document_groups(docs: DataFrame, similarity: int = SIMILARITY) -> DataFrame:
    """``row_key``, ``doc_id``, ``n_shingles``, ``group_key`` and ``component_id`` for every row
    of ``docs`` with ``doc_id`` and ``text``.

    Rows that links connect have one ``group_key``; ``component_id`` is the smallest
    ``doc_id`` among them, null when none has an id. Ids play no part in the links, so rows
    without an id, and different texts with one id, are grouped like all others.

    Texts without words link with nothing, not even each other. Repeated rows stay.
    """
    profile = staged(shingle_profile(docs), "shingle-profile")
    members = profile.where("counts is null").drop("counts")
    classes = members.where("n_shingles > 0").groupBy("set_key").agg(F.min("doc_id").alias("class_id"), F.min("row_key").alias("row_key"))
    if members.isEmpty():
        return members.select("row_key", "doc_id", "n_shingles", F.col("row_key").alias("group_key"), F.col("doc_id").alias("component_id"))

    # Most shingles of a prefix belong to one set alone and go at once. Frequent ones are
    # spread by salt and stay in any case.
    together = Window.partitionBy("shingle", "salt")
    frequent = F.max("salt").over(together) > 0
    counts = bucket_counts(profile)
    met = staged(
        prefixes(docs, counts, similarity)
        .withColumn("several", (F.min("set_key").over(together) < F.max("set_key").over(together)) | frequent)
        .where("several")
        .drop("several", "salt")
        .dropDuplicates(["shingle", "set_key"]),
        "shingles-met",
    )
    wanted = met.select("set_key").distinct().join(classes, "set_key").select("set_key", "row_key")
    keyed = docs.select(row_key(F.col("doc_id"), F.col("text")).alias("row_key"), "text")
    texts = staged(keyed.join(broadcast_if_small(staged(wanted, "wanted")), "row_key").dropDuplicates(["set_key"]).select("set_key", "text"), "met-texts")

    links = _similar_sets(met, texts, similarity)
    linked = staged(connected_components(links).toDF("set_key", "group_key").join(classes.select("set_key", "class_id"), "set_key"), "linked-sets")
    smallest = staged(linked.groupBy("group_key").agg(F.min("class_id").alias("smallest_id")), "smallest-ids")
    of_sets = linked.select("set_key", "group_key").join(broadcast_if_small(smallest), "group_key")
    ids = classes.select("set_key", "class_id").join(of_sets, "set_key", "left").select(
        "set_key",
        F.coalesce("group_key", "set_key").alias("group_key"),
        F.when(F.col("group_key").isNull(), F.col("class_id")).otherwise(F.col("smallest_id")).alias("component_id"),
    )
    return (
        members.withColumn("set_key", F.when(F.col("n_shingles") > 0, F.col("set_key")))
        .join(ids, "set_key", "left")
        .select(
            "row_key",
            "doc_id",
            "n_shingles",
            F.coalesce("group_key", "row_key").alias("group_key"),
            F.when(F.col("group_key").isNull(), F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id"),
        )
    )


def similar_documents(docs: DataFrame, similarity: int = SIMILARITY) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of ``document_groups``, for every row."""
    return document_groups(docs, similarity).select("doc_id", "n_shingles", "component_id")


def documents_with_near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near copies that each document belongs to."""
    return similar_documents(read_table(spark, data_dir, "documents"))
