"""Remove passages that a corpus repeats, by sorting suffixes that may repeat.

A byte goes when some string of ``LENGTH`` bytes covers it that starts elsewhere as well.
Sorting the suffixes of a whole corpus would carry every byte hundreds of times, so most
are settled before:

1. Every window of ``LENGTH`` bytes is named by its smallest hashed gram. Equal windows
   have equal names, and neighbouring windows mostly share one, which makes a *run*.
2. Runs that are equal as a whole repeat as a whole. A run with a name of its own, and
   without a gram that repeats inside it, cannot repeat at all.
3. What is left, mostly the borders of copied passages, is sorted suffix by suffix, each
   name in one task: by keys of 8 bytes up to ``SHALLOW``, then by fingerprints of the
   bytes up to each of ``DEPTHS``, as only equal strings matter and not their order.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from aerolag.llm.piece_encoder import runs as slices_of
from aerolag.llm.shingles import _BYTE, _powers_below, mixed
from aerolag.llm.staging import staged
from aerolag.sources.tables import read_table

LENGTH = 400
GRAM = 24
SHALLOW = 16
# Depths between which suffixes are compared by fingerprint.
DEPTHS = (SHALLOW, 96, LENGTH)
# Runs of one name that a task compares; more are compared in pairs of blocks.
BLOCK_RUNS = 4_000
WINDOWS_TOGETHER = 1_500_000
STEP_BYTES = 1 << 20
# Spans below which they are sent to every task instead of moving the texts.
SENT_SPANS = 1_000_000


def _prefix_hash(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sums from which ``_fingerprints`` gets the hash of any substring."""
    powers, inverses = _powers_below(len(data) + 1)
    upto = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_BYTE[data] * powers[: len(data)], out=upto[1:])
    return upto, inverses


def _fingerprints(upto: np.ndarray, inverses: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    return mixed((upto[ends] - upto[starts]) * inverses[starts])


def window_runs(texts: list[bytes]) -> pd.DataFrame:
    """Runs of windows of each text: ``text`` (its place), ``name``, first window ``start``,
    number of windows ``n``, ``print`` of all their bytes, and whether a gram repeats inside."""
    data = np.frombuffer(b"".join(texts), np.uint8)
    sizes = np.array([len(t) for t in texts], dtype=np.int64)
    begins = np.cumsum(sizes) - sizes
    long = sizes >= LENGTH
    if not long.any():
        return pd.DataFrame({"text": [], "name": [], "start": [], "n": [], "print": [], "inner": []})
    upto, inverses = _prefix_hash(data)
    grams = mixed((upto[GRAM:] - upto[:-GRAM]) * inverses[: len(data) - GRAM + 1])
    width = LENGTH - GRAM + 1
    names, size = grams, 1
    while size * 2 <= width:
        names = np.minimum(names[:-size], names[size:])
        size *= 2
    names = np.minimum(names[: len(names) - (width - size)], names[width - size :])

    inside = np.zeros(len(names) + 1, dtype=np.int8)
    np.add.at(inside, begins[long], 1)
    np.add.at(inside, begins[long] + sizes[long] - LENGTH + 1, -1)
    inside = np.cumsum(inside[:-1], dtype=np.int8) > 0
    fresh = np.ones(len(names) + 1, dtype=bool)
    fresh[1:-1] = names[1:] != names[:-1]
    fresh[begins[long]] = True
    fresh[begins[long] + sizes[long] - LENGTH + 1] = True
    starts, lasts = np.flatnonzero(fresh[:-1] & inside), np.flatnonzero(fresh[1:] & inside)

    views = np.lib.stride_tricks.sliding_window_view(grams, width)
    inner = np.zeros(len(starts), dtype=bool)
    for at in range(0, len(starts), 4096):
        some = slice(at, at + 4096)
        first = (views[starts[some]] == names[starts[some], None]).argmax(1) + starts[some]
        last = lasts[some] + width - 1 - (views[lasts[some]] == names[starts[some], None])[:, ::-1].argmax(1)
        inner[some] = first != last
    text = np.searchsorted(begins, starts, side="right") - 1
    while (wrong := sizes[text] == 0).any():  # empty texts begin where the next one does
        text[wrong] -= 1
    return pd.DataFrame(
        {
            "text": text,
            "name": names[starts].view(np.int64),
            "start": starts - begins[text],
            "n": lasts - starts + 1,
            "print": _fingerprints(upto, inverses, starts, lasts + LENGTH).view(np.int64),
            "inner": inner,
        }
    )


def repeated_windows(runs: list[bytes]) -> list[np.ndarray]:
    """For each run of windows, given as its bytes, which windows start elsewhere as well."""
    data = np.frombuffer(b"".join(runs), np.uint8)
    counts = np.array([len(r) - LENGTH + 1 for r in runs], dtype=np.int64)
    begins = np.cumsum([0] + [len(r) for r in runs[:-1]])
    offsets = np.cumsum(counts) - counts
    at = np.repeat(begins - offsets, counts) + np.arange(counts.sum())
    suffixes, group = at, np.zeros(len(at), dtype=np.int64)
    eight = np.ndarray((len(data) - 7,), ">u8", data, strides=(1,))
    for depth in range(0, SHALLOW, 8):
        suffixes, group = _split(suffixes, group, eight[suffixes + depth].astype(np.uint64))
    upto, inverses = _prefix_hash(data)
    for depth, upon in zip(DEPTHS, DEPTHS[1:]):
        suffixes, group = _split(suffixes, group, _fingerprints(upto, inverses, suffixes + depth, suffixes + upon))
    marked = np.zeros(len(data) + 1, dtype=bool)
    marked[suffixes] = True
    return [marked[b : b + c] for b, c in zip(begins, counts)]


def _split(suffixes: np.ndarray, group: np.ndarray, key: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order each group by ``key`` and keep the parts with more than one suffix."""
    order = np.argsort(key, kind="stable")
    if len(group) and group[0] != group[-1]:
        order = order[np.argsort(group[order], kind="stable")]
    key, group = key[order], group[order]
    fresh = np.ones(len(key) + 1, dtype=bool)
    fresh[1:-1] = (key[1:] != key[:-1]) | (group[1:] != group[:-1])
    kept = ~(fresh[:-1] & fresh[1:])
    return suffixes[order][kept], np.cumsum(fresh[:-1])[kept]


def _runs_of(texts: DataFrame) -> DataFrame:
    def found(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for some in slices_of([len(t) for t in batch.text], STEP_BYTES):
                part = batch.iloc[some]
                out = window_runs(part.text.tolist())
                if len(out):
                    yield out.assign(text_key=part.text_key.to_numpy()[out.text.to_numpy(np.int64)]).drop(columns="text")

    return texts.mapInPandas(found, "name long, start int, n int, print long, inner boolean, text_key long")


def _with_spans(texts: DataFrame, spans: DataFrame, how: str) -> DataFrame:
    """Join ``spans`` (any struct columns) to their texts, as one list for each text."""
    lists = spans.groupBy("text_key").agg(F.collect_list(F.struct(*[c for c in spans.columns if c != "text_key"])).alias("spans"))
    return texts.join(F.broadcast(lists) if spans.count() <= SENT_SPANS else lists, "text_key", how)


def _sorted_spans(texts: DataFrame, open_runs: DataFrame) -> DataFrame:
    """Sort the suffixes of ``open_runs`` and return repeated stretches as ``text_key``, ``start``, ``end``.

    Each run is sorted once, however many rows of ``texts`` are copies of its text.
    """

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [(key, s["name"], s["i"], s["j"], s["start"], s["wanted"], text[s["start"] : s["start"] + s["n"] + LENGTH - 1]) for key, text, spans in zip(batch.text_key, batch.text, batch.spans) for s in spans]
            yield pd.DataFrame(rows, columns=["text_key", "name", "i", "j", "start", "wanted", "bytes"])

    def stretches(runs: pd.DataFrame) -> pd.DataFrame:
        rows = []
        for key, start, wanted, marks in zip(runs.text_key, runs.start, runs.wanted, repeated_windows(runs.bytes.tolist())):
            if wanted and marks.any():
                edges = np.flatnonzero(np.diff(np.concatenate([[0], marks.view(np.int8), [0]])))
                rows += [(key, start + a, start + b - 1 + LENGTH) for a, b in zip(edges[::2], edges[1::2])]
        return pd.DataFrame(rows, columns=["text_key", "start", "end"])

    def by_name(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: list[pd.DataFrame] = []
        windows = 0
        for batch in batches:
            for _, runs in batch.groupby((batch[["name", "i", "j"]].diff() != 0).any(axis=1).cumsum().floordiv(500), sort=False):
                last = held[-1].iloc[-1] if held else None
                same = last is not None and (last[["name", "i", "j"]] == runs.iloc[0][["name", "i", "j"]]).all()
                if windows > WINDOWS_TOGETHER and not same:
                    yield stretches(pd.concat(held))
                    held, windows = [], 0
                held.append(runs)
                windows += int(runs.bytes.str.len().sum())
        if held:
            yield stretches(pd.concat(held))

    cut_runs = _with_spans(texts.dropDuplicates(["text_key"]), open_runs, "inner").select("text_key", "text", "spans").mapInPandas(cut, "text_key long, name long, i int, j int, start int, wanted boolean, bytes binary")
    together = cut_runs.repartition("name", "i", "j").sortWithinPartitions("name", "i", "j")
    return together.mapInPandas(by_name, "text_key long, start int, end int")


def repeated_spans(texts: DataFrame) -> DataFrame:
    """``text_key``, ``start`` and ``end`` of stretches that repeat; they may overlap.

    ``texts`` has ``text_key``, equal for equal texts only, and ``text`` as binary.
    """
    runs = staged(_runs_of(texts), "runs")
    kinds = staged(
        runs.groupBy("name", "n", "print").agg(F.count("*").alias("copies"), F.max("inner").alias("inner"), F.min(F.struct("text_key", "start")).alias("first")),
        "run-kinds",
    )
    whole = runs.join(kinds.where("copies > 1").select("name", "n", "print"), ["name", "n", "print"])
    whole = whole.select("text_key", "start", (F.col("start") + F.col("n") + (LENGTH - 1)).alias("end")).distinct()

    names = kinds.groupBy("name").agg(F.count("*").alias("kinds"), F.min("copies").alias("fewest"), F.max("inner").alias("inner"))
    names = names.where("inner or (kinds > 1 and fewest = 1)").select("name", F.ceil(F.col("kinds") / BLOCK_RUNS).cast("int").alias("blocks"))
    block = F.pmod(F.xxhash64("print", "n"), F.col("blocks")).cast("int")
    pairs = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda other: F.struct(F.least("block", other).alias("i"), F.greatest("block", other).alias("j")))
    open_runs = (
        kinds.join(names, "name")
        .withColumn("block", block)
        .withColumn("pair", F.explode(pairs))
        .select("first.text_key", "name", "pair.i", "pair.j", "first.start", "n", (F.col("copies") == 1).alias("wanted"))
    )
    return staged(whole.union(_sorted_spans(texts, staged(open_runs, "open-runs"))), "repeated-spans")


def without_repeats(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """All rows of ``docs`` with a struct ``cleaned``: the remaining bytes ``kept``, and
    ``n_bytes``, ``n_removed`` and ``n_spans`` (removed stretches).

    Texts count as UTF-8, null as empty. Repeated rows and exact copies of at least
    ``LENGTH`` bytes repeat each other and lose everything. A cut may fall inside a
    character, so ``kept`` is binary.
    """
    text = F.coalesce(F.col(text_col), F.lit("")).cast("binary")
    keyed = docs.select(F.struct("*").alias("row"), text.alias("text"), F.xxhash64(text).alias("text_key"))
    spans = repeated_spans(keyed.select("text_key", "text").where(F.octet_length("text") >= LENGTH))

    @F.pandas_udf("kept binary, n_bytes long, n_removed long, n_spans long")
    def cleaned(texts: pd.Series, lists: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([_cut_out(t, s) for t, s in zip(texts, lists)], columns=["kept", "n_bytes", "n_removed", "n_spans"])

    return _with_spans(keyed, spans, "left").select("row.*", cleaned("text", "spans").alias("cleaned"))


@F.pandas_udf(StringType())
def whole_characters(kept: pd.Series) -> pd.Series:
    """Remaining bytes as text, without characters that a cut went through."""
    return pd.Series([k.decode("utf-8", "ignore") if k is not None else None for k in kept], dtype=object)


def _cut_out(text: bytes, spans) -> tuple[bytes, int, int, int]:
    kept, at, merged = [], 0, 0
    end = -1
    for start, upon in sorted((s["start"], s["end"]) for s in (spans if spans is not None else ())):
        if start > end:
            merged += 1
            kept.append(text[at:start])
        end = at = max(end, upon)
    kept.append(text[at:])
    rest = b"".join(kept)
    return rest, len(text), len(text) - len(rest), merged


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each document loses to repeated passages, and a digest of what remains."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return without_repeats(docs).select(
        "doc_id", "cleaned.n_bytes", "cleaned.n_removed", "cleaned.n_spans", F.sha2("cleaned.kept", 256).alias("kept_sha256")
    )
