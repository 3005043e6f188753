"""Phrases whose words stand together far more often than apart.

Every word of a corpus begins a suffix. Suffixes are sorted by their first words with a
multikey quicksort that runs over all tasks: depth by depth, suffixes are routed by the
words looked at so far, and each task splits its own into smaller, equal and greater ones
around a pivot, one word at a time. Partitions of equal suffixes are the phrases, and
their sizes the counts. A partition below the least count is abandoned at once, and no
suffix behind it goes to the next depth.

Words are read as hashes that differ between languages, so that languages never mix.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aerolag.llm.shingles import mixed
from aerolag.llm.staging import staged
from aerolag.sources.tables import read_table

LONGEST = 3
LEAST_COUNT = 10
# Percent of a phrase's occurrences that must lie in one longer phrase to make it a mere part.
COVERED = 50
TOP = 2_000
NO_LANGUAGE = "und"

# Bytes between words, and those that also end a piece: no phrase goes across them.
BREAKS = b".,;:!?\n\x0b\x0c\r"
BLANKS = b" \t"
SEPARATOR = re.compile(rb"[.,;:!?\n\x0b\x0c\r \t]")
# Bytes read and suffixes sorted together in one task.
STEP_BYTES = 1 << 20
TOGETHER = 1 << 20
# Frequent phrases are remembered as bits of this many places, to leave out longer ones
# early. Where two share a place some are only left out later.
PLACE_BITS = 26
CHUNK_BITS = 15

_IS_BREAK = np.isin(np.arange(256), list(BREAKS))
_IS_WORD = ~np.isin(np.arange(256), list(BREAKS + BLANKS))
_ODD = np.uint64(0x9E3779B97F4A7C15)


def _parts(text: str, words_ahead: int) -> Iterator[tuple[bytes, int]]:
    """A text with A-Z in lower case, in parts of about ``STEP_BYTES``, and the length of each.

    A part ends between words and is followed by the next ``words_ahead`` words, so that
    phrases that begin in it are whole.
    """
    data = text.encode("utf-8", "replace").lower()
    ahead = re.compile(rb"(?:[.,;:!?\n\x0b\x0c\r \t]*[^.,;:!?\n\x0b\x0c\r \t]+){0,%d}" % words_ahead)
    start = 0
    while start < len(data):
        cut = SEPARATOR.search(data, start + STEP_BYTES)
        end = cut.start() if cut else len(data)
        yield data[start : ahead.match(data, end).end() if cut else end], end - start
        start = end


@dataclass
class Words:
    """The words of some parts of texts: id, piece, and whether each begins in its part's own bytes."""

    ids: np.ndarray
    piece: np.ndarray
    own: np.ndarray
    part: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    data: bytes
    part_langs: list[str]


class WordReader:
    """Turns texts into arrays of word hashes; ``seed`` chooses the hash."""

    def __init__(self, words_ahead: int = 0, seed: int = 0):
        self.words_ahead = words_ahead
        rng = np.random.default_rng(seed)
        self.byte_values = np.where(_IS_WORD, rng.integers(1, 1 << 63, 256, dtype=np.uint64), np.uint64(0))
        self.powers = np.ones(1, dtype=np.uint64)
        self.languages: dict[str, int] = {}

    def read(self, batch: pa.RecordBatch) -> Iterator[Words]:
        """Groups of about ``STEP_BYTES`` from the columns ``lang`` and ``text``."""
        group: list[tuple[bytes, int, str]] = []
        size = 0
        for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text")):
            for data, own in _parts(text.as_py() or "", self.words_ahead):
                group.append((data, own, lang))
                size += len(data)
                if size >= STEP_BYTES:
                    yield self._words(group)
                    group, size = [], 0
        if group:
            yield self._words(group)

    def _words(self, group: list[tuple[bytes, int, str]]) -> Words:
        joined = b"\n".join(data for data, _, _ in group)
        data = np.frombuffer(joined, np.uint8)
        solid = np.concatenate([[False], _IS_WORD[data], [False]])
        edges = np.flatnonzero(solid[1:] != solid[:-1])
        starts, ends = edges[::2], edges[1::2]
        borders = np.cumsum([0] + [len(d) + 1 for d, _, _ in group])[:-1]
        part = np.searchsorted(borders, starts, "right") - 1
        own = starts < (borders + [n for _, n, _ in group])[part]
        piece = np.cumsum(_IS_BREAK[data], dtype=np.int32)[starts]
        ids = mixed(self._hashes(data, starts) ^ self._salts(group)[part])
        return Words(ids, piece, own, part, starts, ends, joined, [lang for _, _, lang in group])

    def _salts(self, group: list[tuple[bytes, int, str]]) -> np.ndarray:
        for lang in {g[2] for g in group}.difference(self.languages):
            self.languages[lang] = int.from_bytes(hashlib.blake2b(lang.encode("utf-8", "replace"), digest_size=8).digest(), "little")
        return np.array([self.languages[g[2]] for g in group], dtype=np.uint64)

    def _hashes(self, data: np.ndarray, starts: np.ndarray) -> np.ndarray:
        if not len(starts):
            return np.zeros(0, np.uint64)
        gaps = np.diff(np.append(starts, len(data)))
        if gaps.max() > len(self.powers):
            self.powers = np.full(int(gaps.max()), _ODD)
            self.powers[0] = 1
            np.cumprod(self.powers, out=self.powers)
        place = np.arange(starts[0], len(data)) - np.repeat(starts, gaps)
        return np.add.reduceat(self.byte_values[data[starts[0] :]] * self.powers[place], starts - starts[0])


def phrase_keys(words: np.ndarray) -> np.ndarray:
    """One hash for each column of word ids."""
    keys = words[0]
    for row in words[1:]:
        keys = mixed(keys * _ODD + row)
    return keys


def frequent_runs(words: np.ndarray, weights: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Multikey three-way quicksort of pointers to suffixes; the columns of ``words`` are suffixes.

    Returns a pointer to one of each group of equal suffixes with a total weight of
    ``least`` or more, and that weight. All partitions are split at the same time.
    """
    pointers, sizes, depths = np.arange(words.shape[1]), np.array([words.shape[1]]), np.array([0])
    found, counts = [np.zeros(0, np.int64)], [np.zeros(0)]
    while len(pointers):
        partition = np.repeat(np.arange(len(sizes)), sizes)
        keys = words[depths[partition], pointers]
        pivots = keys[np.cumsum(sizes) - sizes + sizes // 2][partition]
        rest = []
        for equal, side in ((False, keys < pivots), (True, keys == pivots), (False, keys > pivots)):
            at = np.flatnonzero(side)
            of = partition[at]
            total = np.bincount(of, weights[pointers[at]], len(sizes))
            kept = total >= least
            if equal:  # whole phrases are done, others go one word deeper
                last = kept & (depths == len(words) - 1)
                _, first = np.unique(of, return_index=True)
                first = first[last[of[first]]]
                found.append(pointers[at[first]])
                counts.append(total[of[first]])
                kept &= ~last
            at = at[kept[of]]
            rest.append((pointers[at], np.bincount(of, minlength=len(sizes))[kept], depths[kept] + equal))
        pointers, sizes, depths = map(np.concatenate, zip(*rest))
    return np.concatenate(found), np.concatenate(counts).astype(np.int64)


def word_counts(docs: DataFrame, seed: int = 0) -> DataFrame:
    """``lang``, ``word``, its ``key`` and count ``n`` over ``docs`` with ``lang`` and ``text``."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = WordReader(seed=seed)
        for batch in batches:
            for found in reader.read(batch):
                keys, at, n = np.unique(found.ids, return_index=True, return_counts=True)
                words = [found.data[a:b].decode() for a, b in zip(found.starts[at].tolist(), found.ends[at].tolist())]
                langs = [found.part_langs[i] for i in found.part[at]]
                yield pa.RecordBatch.from_pydict({"lang": pa.array(langs, pa.string()), "word": pa.array(words, pa.string()), "key": keys.view(np.int64), "n": n.astype(np.int64)})

    parts = docs.select("lang", "text").mapInArrow(counted, "lang string, word string, key long, n long")
    return parts.groupBy("lang", "word", "key").agg(F.sum("n").alias("n"))


def frequent_places(phrases: DataFrame) -> np.ndarray:
    """Bits of the places that the ``key`` of any phrase falls on; of a fixed size."""
    place = F.shiftrightunsigned("key", 64 - PLACE_BITS)
    chunks = phrases.groupBy(F.shiftright(place, CHUNK_BITS).alias("chunk")).agg(F.bitmap_construct_agg(place % (1 << CHUNK_BITS)).alias("bits"))
    bits = np.zeros((1 << PLACE_BITS - CHUNK_BITS, 1 << CHUNK_BITS - 3), dtype=np.uint8)
    for r in chunks.collect():
        bits[r["chunk"]] = np.frombuffer(r["bits"], np.uint8)
    return bits.ravel()


def _is_frequent(places: np.ndarray, keys: np.ndarray) -> np.ndarray:
    at = keys >> np.uint64(64 - PLACE_BITS)
    return (places[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8) & np.uint8(1)).astype(bool)


def frequent_phrases(docs: DataFrame, shorter: DataFrame, length: int, least: int, n_words: int, seed: int = 0) -> DataFrame:
    """``words`` (ids), ``key`` and count ``n`` of phrases of ``length`` words that occur ``least`` times.

    ``shorter`` holds the frequent phrases with one word less; a phrase can only be
    frequent if both of those inside it are. ``n_words`` in all decides how many groups
    the suffixes are routed to.
    """
    places, groups = frequent_places(shorter), -(-n_words // TOGETHER)

    def routed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader, held, size = WordReader(length - 1, seed), [], 0
        for batch in batches:
            for found in reader.read(batch):
                n = max(len(found.ids) - length + 1, 0)
                at = np.flatnonzero(found.own[:n] & (found.piece[:n] == found.piece[len(found.piece) - n :]))
                words = np.stack([found.ids[at + i] for i in range(length)])
                words = words[:, _is_frequent(places, phrase_keys(words[:-1]))]
                held.append(words[:, _is_frequent(places, phrase_keys(words[1:]))])
                size += held[-1].shape[1]
                if size >= TOGETHER:
                    yield _by_group(np.concatenate(held, axis=1), groups)
                    held, size = [], 0
        if size:
            yield _by_group(np.concatenate(held, axis=1), groups)

    def sorted_group(table: pa.Table) -> pa.Table:
        words = np.concatenate([np.frombuffer(b.as_py(), np.uint64).reshape(length, -1) for b in table.column("words")], axis=1)
        weights = np.concatenate([np.frombuffer(b.as_py(), np.uint32) for b in table.column("counts")])
        found, n = frequent_runs(words, weights, least)
        words = words[:, found]
        lists = pa.ListArray.from_arrays(pa.array(np.arange(len(n) + 1) * length, pa.int32()), pa.array(words.T.ravel().view(np.int64)))
        return pa.table({"words": lists, "key": phrase_keys(words).view(np.int64), "n": n})

    sent = docs.select("lang", "text").mapInArrow(routed, "place int, words binary, counts binary")
    return sent.groupBy("place").applyInArrow(sorted_group, "words array<long>, key long, n long")


def _by_group(words: np.ndarray, groups: int) -> pa.RecordBatch:
    """Each different suffix once with its count, packed by the group that its words lead to."""
    keys = phrase_keys(words)
    order = np.argsort(keys)
    keys, words = keys[order], words[:, order]
    new = np.concatenate([[True], (words[:, 1:] != words[:, :-1]).any(0)])
    at = np.flatnonzero(new)
    counts = np.diff(np.append(at, len(keys))).astype(np.uint32)
    words, group = words[:, at], (keys[at] >> np.uint64(32)) * np.uint64(groups) >> np.uint64(32)
    place, first = np.unique(group, return_index=True)
    bounds = list(zip(first, [*first[1:], len(at)]))
    return pa.RecordBatch.from_pydict(
        {
            "place": pa.array(place.astype(np.int32)),
            "words": pa.array([words[:, a:b].tobytes() for a, b in bounds], pa.binary()),
            "counts": pa.array([counts[a:b].tobytes() for a, b in bounds], pa.binary()),
        }
    )


def _word_table(docs: DataFrame, least: int) -> tuple[DataFrame, int]:
    """All words with their counts, and the seed under which no frequent word shares its key."""
    for seed in range(8):
        words = staged(word_counts(docs, seed), "words")
        shared = words.groupBy("key").agg(F.count("*").alias("words"), F.max("n").alias("most")).where((F.col("words") > 1) & (F.col("most") >= least))
        if shared.isEmpty():
            return words, seed
    raise RuntimeError("words share their hashes under every seed")


def mine_collocations(
    docs: DataFrame, text: Column, lang: Column, longest: int = LONGEST, least: int = LEAST_COUNT, covered: int = COVERED, top: int = TOP
) -> DataFrame:
    """The ``top`` phrases of 2 to ``longest`` words of each language by how firmly they hold together.

    A phrase occurs ``a`` times, and the two parts of its loosest cut ``l`` and ``r`` times;
    its ``score`` is a * a / (l * r) in millionths. Phrases are left out if a longer one
    covers ``covered`` percent of their occurrences. Null texts count as empty and null
    languages as ``und``; a repeated row counts each time. ``n`` counts the language's words.
    """
    docs = docs.select(F.coalesce(lang, F.lit(NO_LANGUAGE)).alias("lang"), text.alias("text")).where("text is not null")
    all_words, seed = _word_table(docs, least)
    sizes = all_words.groupBy("lang").agg(F.sum("n").alias("n"))
    n_words = all_words.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    frequent = all_words.where(F.col("n") >= least)

    counts = [frequent.select(F.array("key").alias("words"), "key", "n")]
    for length in range(2, longest + 1):
        counts.append(staged(frequent_phrases(docs, counts[-1], length, least, max(n_words, 1), seed), f"phrases-{length}"))
    known, phrases = counts[0], counts[1]
    for more in counts[1:]:
        known = known.unionByName(more)
    for more in counts[2:]:
        phrases = phrases.unionByName(more)
    phrases, known = phrases.select("words", F.col("n").alias("a")), known.select("words", "n")

    scored = _scored(_uncovered(phrases, covered), known)
    named = _named(scored, frequent).join(F.broadcast(sizes), "lang")
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    # Ranked in shares first, so that no task sees all phrases of a language.
    share = Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(64))).orderBy(*order)
    best = named.withColumn("rank", F.row_number().over(share)).where(F.col("rank") <= top)
    ranked = best.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long"))
    return ranked.where(F.col("rank") <= top).select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def _uncovered(phrases: DataFrame, covered: int) -> DataFrame:
    """Phrases that no longer one covers to the given percentage."""
    inside = phrases.where(F.size("words") > 2).select(
        F.col("a").alias("longer"),
        F.explode(
            F.expr("flatten(transform(sequence(2, size(words) - 1), m -> transform(sequence(1, size(words) - m + 1), i -> slice(words, i, m))))")
        ).alias("words"),
    )
    most = inside.groupBy("words").agg(F.max("longer").alias("longer"))
    return phrases.join(most, "words", "left").where(F.col("longer").isNull() | (100 * F.col("longer") < covered * F.col("a"))).drop("longer")


def _scored(phrases: DataFrame, known: DataFrame) -> DataFrame:
    """Each phrase with the counts of its loosest cut; of equal scores the first cut counts."""
    cuts = phrases.select("words", "a", F.explode(F.expr("sequence(1, size(words) - 1)")).alias("k"))
    parts = cuts.select("*", F.expr("slice(words, 1, k)").alias("first"), F.expr("slice(words, k + 1, size(words) - k)").alias("second"))
    both = parts.join(known.select(F.col("words").alias("first"), F.col("n").alias("l")), "first").join(
        known.select(F.col("words").alias("second"), F.col("n").alias("r")), "second"
    )
    score = F.expr("(1000000 * cast(a as decimal(15, 0)) * cast(a as decimal(15, 0))) div (cast(l as decimal(19, 0)) * cast(r as decimal(19, 0)))")
    loosest = F.min(F.struct(score.cast("long").alias("score"), "k", "l", "r")).alias("cut")
    return both.groupBy("words", "a").agg(loosest).select("words", "a", "cut.score", "cut.l", "cut.r")


def _named(phrases: DataFrame, words: DataFrame) -> DataFrame:
    """Word ids turned back into the language and the text of each phrase."""
    each = phrases.select("*", F.posexplode("words").alias("place", "key")).join(words.select("key", "lang", "word"), "key")
    spelled = F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("place", "word"))), lambda w: w["word"]), " ")
    return each.groupBy("words", "a", "l", "r", "score").agg(F.first("lang").alias("lang"), spelled.alias("phrase"))


def documents_with_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The firmest phrases of every language in the documents."""
    docs = read_table(spark, data_dir, "documents").select("text", "lang")
    return mine_collocations(docs, F.col("text"), F.col("lang"))
