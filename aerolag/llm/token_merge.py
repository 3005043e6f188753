"""BPE encoding and decoding of whole texts, with tree concatenation for unsplit ones.

The tokenizer drops white space, so what lies between white space is encoded on its own.
A run without any, such as a text in a script without blanks or a long key, can still be
of any length. It is cut in halves down to leaves that are encoded side by side. Each
joint is then mended: a window around it is encoded anew, and grows until it agrees with
the left half on one side and with the right half on the other. BPE is settled by
neighbouring tokens alone, so what both sides agree on is what the whole run would give.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from aerolag.llm.piece_encoder import PieceEncoder, plain_tokenizer, runs, tokenizer_json
from aerolag.sources.tables import read_table

TOKENIZER_FILE = "word_bpe_49k.json"
# Characters of an unsplit run above which it is cut, and of the leaves it is cut into.
LONG_RUN = 4_096
LEAF = 2_048
# Tokens in a row that a window and a half must share to agree.
AGREED = 3
FIRST_WINDOW = 64
# Bytes of texts that are encoded together.
TOGETHER_BYTES = 1_000_000

Token = tuple[int, int, int]  # start and end character, id


def encode_long_run(tokenizer: Tokenizer, text: str, leaf: int = LEAF) -> list[int]:
    """Ids of ``text``, the same as encoding it in one go."""
    edges = [*range(0, len(text), leaf), len(text)]
    spans = list(zip(edges, edges[1:]))
    encoded = tokenizer.encode_batch([text[a:b] for a, b in spans], add_special_tokens=False)
    level = [(a, b, _tokens(e, a)) for (a, b), e in zip(spans, encoded)]
    while len(level) > 1:
        joined = [_joined(tokenizer, text, left, right) for left, right in zip(level[::2], level[1::2])]
        level = joined + level[len(joined) * 2 :]
    return [t[2] for t in level[0][2]] if level else []


def _tokens(encoding, offset: int) -> list[Token]:
    return [(a + offset, b + offset, i) for (a, b), i in zip(encoding.offsets, encoding.ids)]


def _joined(tokenizer: Tokenizer, text: str, left: tuple, right: tuple) -> tuple[int, int, list[Token]]:
    start, joint, before = left
    _, end, after = right
    reach = FIRST_WINDOW
    while True:
        low = max((t[0] for t in before[-2 * reach :] if t[0] <= joint - reach), default=start) if joint - reach > start else start
        high = min((t[1] for t in after[: 2 * reach] if t[1] >= joint + reach), default=end) if joint + reach < end else end
        window = _tokens(tokenizer.encode(text[low:high], add_special_tokens=False), low)
        place = {t: i for i, t in enumerate(window)}
        # The outermost tokens of a window may be cut short, so they settle nothing.
        from_left = (0, 0) if low == start else _agreement(before, window, place, range(len(before) - AGREED, -1, -1), lambda t: low < t[0] and t[1] < joint)
        from_right = (len(after), len(window)) if high == end else _agreement(after, window, place, range(len(after) - AGREED + 1), lambda t: joint < t[0] and t[1] < high)
        if from_left and from_right and from_left[1] <= from_right[1]:
            return start, end, before[: from_left[0]] + window[from_left[1] : from_right[1]] + after[from_right[0] :]
        reach *= 2


def _agreement(half: list[Token], window: list[Token], place: dict, order: range, inside) -> tuple[int, int] | None:
    """Where ``AGREED`` tokens in a row are the same in a half and in the window.

    Tokens that share a character with a neighbour have no place of their own and don't count.
    """
    met = False
    for i in order:
        some = half[i : i + AGREED]
        if not (inside(some[0]) and inside(some[-1])):
            if met:
                return None
            continue
        met = True
        at = place.get(some[0])
        if at is not None and window[at : at + AGREED] == some and all(a[1] <= b[0] for a, b in zip(some, some[1:])):
            if (i == 0 or half[i - 1][1] <= some[0][0]) and (at == 0 or window[at - 1][1] <= some[0][0]):
                return i, at
    return None


class TextCoder:
    """Encodes texts and decodes ids with one tokenizer, as a Python worker holds it."""

    def __init__(self, tokenizer: str):
        self.tokenizer = own = plain_tokenizer(tokenizer)
        self.encoder = PieceEncoder(own, lambda run: encode_long_run(own, run), LONG_RUN)
        # Without a decoder the library puts one blank between tokens.
        self.names = None if own.decoder else [own.id_to_token(i) or "" for i in range(max(own.get_vocab(with_added_tokens=True).values()) + 1)]

    def encode(self, texts: list[str | None]) -> list[bytes]:
        # Bytes split at ASCII white space alone, which every split pattern honours.
        return self.encoder.encode([t.encode("utf-8", "replace").split() if t else [] for t in texts])

    def decode(self, ids: bytes) -> str:
        numbers = np.frombuffer(ids, "<u4").tolist()
        return " ".join(map(self.names.__getitem__, numbers)) if self.names else self.tokenizer.decode(numbers, skip_special_tokens=False)


def _runs(column: pa.Array, most: int) -> Iterator[list]:
    """Values of a column in runs of about ``most`` bytes. Results are handed on run by run,
    so that a worker never holds those of a whole batch of long texts."""
    sizes = pc.fill_null(pc.binary_length(column), 0).to_pylist()
    return (column[some].to_pylist() for some in runs(sizes, most))


def encode_texts(docs: DataFrame, tokenizer: str, text: Column) -> DataFrame:
    """All rows of ``docs`` with ``ids``: little-endian unsigned 32-bit integers.

    ``tokenizer`` is the content of a tokenizer file whose split pattern drops white
    space. Null, empty and blank texts give no ids. A column ``ids`` is replaced.
    """

    @F.arrow_udf("binary")
    def encoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        coder = TextCoder(tokenizer)
        for batch in batches:
            for texts in _runs(batch, TOGETHER_BYTES):
                yield pa.array(coder.encode(texts), pa.binary())

    return docs.withColumn("ids", encoded(text))


def decode_ids(docs: DataFrame, tokenizer: str) -> DataFrame:
    """All rows of ``docs`` with ``decoded``, the text of their ``ids``, special tokens included."""

    @F.arrow_udf("string")
    def decoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        coder = TextCoder(tokenizer)
        for batch in batches:
            for ids in _runs(batch, TOGETHER_BYTES):
                yield pa.array(map(coder.decode, ids), pa.string())

    return docs.withColumn("decoded", decoded("ids"))


def encoded_and_decoded(tokenizer: str, text: Column) -> Column:
    """A struct of ``ids`` and ``decoded``, as ``encode_texts`` and ``decode_ids`` give them.

    Both are made by the same worker, so that each task holds one tokenizer.
    """

    @F.arrow_udf("ids binary, decoded string")
    def both(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        coder = TextCoder(tokenizer)
        for batch in batches:
            for texts in _runs(batch, TOGETHER_BYTES):
                ids = coder.encode(texts)
                columns = [pa.array(ids, pa.binary()), pa.array(map(coder.decode, ids), pa.string())]
                yield pa.StructArray.from_arrays(columns, names=["ids", "decoded"])

    return both(text)


def documents_encoded_and_decoded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count and digests of ids and decoded text for every document."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    tokenizer = tokenizer_json(TOKENIZER_FILE)
    both = docs.select("doc_id", encoded_and_decoded(tokenizer, F.col("text")).alias("both")).select("doc_id", "both.*")
    return both.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )
