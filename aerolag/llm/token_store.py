"""Token ids of a corpus in compressed files, in document order.

A token folder is a Parquet dataset whose rows are segments: some consecutive documents,
how many ids each has, and their ids in range-coded blocks (see ``range_coder``). A
document never crosses a segment, and each segment knows where it starts in its part, so
any part of the corpus can be read alone and every id keeps its place in the whole.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aerolag.llm.piece_encoder import PieceEncoder, plain_tokenizer, runs, tokenizer_json
from aerolag.llm.range_coder import BLOCK, decode_blocks, encode_blocks
from aerolag.session import broadcast_if_small, scratch_path
from aerolag.sources.tables import read_table

TOKENIZER_FILE = "byte_bpe_50k.json"
END_ID = 2
# Ids of a segment, and ids coded together in one task.
SEGMENT_IDS = 65_536
TOGETHER_IDS = 8_000_000

SEGMENTS = "part int, segment int, start long, n_ids long, doc_ids array<long>, doc_tokens array<long>, blocks array<binary>"

# White space as the split pattern of byte-level BPE sees it. A run of it keeps its last
# character for the next word.
BLANKS = "\\t-\\r \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000"
PIECE = re.compile(f" ?[^{BLANKS}]+|[{BLANKS}]+(?![^{BLANKS}])|[{BLANKS}]+")


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int = END_ID) -> None:
    """Encode ``text`` of every row and write the ids to ``path`` in ascending ``doc_id`` order.

    ``tokenizer`` is the content of a byte-level BPE tokenizer file. Each document ends
    with ``end_id``; null and empty texts have that id alone. Repeated rows are separate
    documents.
    """

    def segments(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        own = plain_tokenizer(tokenizer)
        encoder = PieceEncoder(own)
        special = [t.content for t in own.get_added_tokens_decoder().values()]
        end = np.array([end_id], dtype="<u4").tobytes()

        def encoded(texts: list[str | None]) -> list[bytes]:
            # Special tokens cut a text before white space is split, so such texts go whole.
            whole = [t is not None and any(s in t for s in special) for t in texts]
            pieces = encoder.encode([[] if w or not t else PIECE.findall(t) for t, w in zip(texts, whole)])
            return [(np.array(own.encode(t, add_special_tokens=False).ids, "<u4").tobytes() if w else p) + end for t, w, p in zip(texts, whole, pieces)]

        part, number, start = TaskContext.get().partitionId(), 0, 0
        doc_ids: list[int] = []
        ids: list[bytes] = []
        held = 0
        for batch in batches:
            texts = batch.text.tolist()
            for some in runs([len(t) if t else 0 for t in texts], 2_000_000):
                new = encoded(texts[some])
                doc_ids += batch.doc_id.iloc[some].tolist()
                ids += new
                held += sum(map(len, new)) // 4
                if held >= TOGETHER_IDS:
                    rows = _segments(part, number, start, doc_ids, ids)
                    yield rows
                    number, start, doc_ids, ids, held = number + len(rows), start + held, [], [], 0
        if doc_ids:
            yield _segments(part, number, start, doc_ids, ids)

    in_order = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    in_order.mapInPandas(segments, SEGMENTS).write.option("compression", "none").parquet(path)


def _segments(part: int, number: int, start: int, doc_ids: list[int], ids: list[bytes]) -> pd.DataFrame:
    rows, blocks, owner = [], [], []
    for some in runs([len(i) // 4 for i in ids], SEGMENT_IDS):
        joined = np.frombuffer(b"".join(ids[some]), "<u4")
        own = [joined[at : at + BLOCK] for at in range(0, len(joined), BLOCK)]
        blocks += own
        owner += [len(rows)] * len(own)
        rows.append([part, number + len(rows), start, len(joined), doc_ids[some], [len(i) // 4 for i in ids[some]], []])
        start += len(joined)
    for row, payload in zip(owner, encode_blocks(blocks)):
        rows[row][-1].append(payload)
    return pd.DataFrame(rows, columns=[c.split()[0] for c in SEGMENTS.split(", ")])


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id``, ``start`` (ids of all documents before it) and ``ids`` (little-endian
    unsigned 32-bit integers) of every document in a token folder."""
    files = spark.read.schema(SEGMENTS).parquet(path)
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = files.groupBy("part").agg(F.sum("n_ids").alias("ids_in_part"))
    offsets = sizes.select("part", F.coalesce(F.sum("ids_in_part").over(before), F.lit(0)).alias("offset"))

    def documents(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for some in runs(batch.n_ids.tolist(), TOGETHER_IDS):
                yield from _documents(batch.iloc[some])

    placed = files.join(broadcast_if_small(offsets), "part").select("n_ids", (F.col("start") + F.col("offset")).alias("start"), "doc_ids", "doc_tokens", "blocks")
    return placed.mapInPandas(documents, "doc_id long, start long, ids binary")


def _documents(segments: pd.DataFrame) -> Iterable[pd.DataFrame]:
    payloads, counts = [], []
    for n, blocks in zip(segments.n_ids, segments.blocks):
        payloads += list(blocks)
        counts += [min(BLOCK, n - at) for at in range(0, n, BLOCK)]
    ids = np.concatenate(decode_blocks(payloads, counts)).astype("<u4").tobytes()
    at = 0
    for segment in segments.itertuples():
        sizes = np.asarray(segment.doc_tokens)
        ends = np.cumsum(sizes)
        starts = ends - sizes
        yield pd.DataFrame({"doc_id": segment.doc_ids, "start": segment.start + starts, "ids": [ids[at + 4 * a : at + 4 * b] for a, b in zip(starts, ends)]})
        at += 4 * int(segment.n_ids)


def documents_in_token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the ids of all documents to token files and report each document from them."""
    path = scratch_path(spark, "tokens")
    write_token_files(read_table(spark, data_dir, "documents"), path, tokenizer_json(TOKENIZER_FILE))
    return read_token_files(spark, path).select("doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
