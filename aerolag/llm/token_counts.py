"""Token counts of whole texts, without keeping the tokens.

A BPE model with marked word beginnings can only join characters that stand side by side
in one of its pieces. A text may therefore be cut between any two characters that no piece
holds together, and its parts counted apart. Every cut before a blank is of that kind, so
a batch of texts is cut into words, each different word is encoded once, and the counts
are added up. Words too long to be encoded at once are cut further by the same rule.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from aerolag.llm.piece_encoder import runs
from aerolag.sources.tables import read_table

MODEL_FILE = "piece_bpe_32k.model"
# Tokens that a model's context holds; longer documents are marked.
TOKEN_LIMIT = 4_096
# Bytes of text encoded together, and characters encoded in one go.
BATCH_BYTES = 2_000_000
LONG_WORD = 8_192
# Characters of the words that one Python worker remembers; beyond that it starts anew.
REMEMBERED_CHARS = 8_000_000

# The mark that stands for a blank inside pieces.
MARK = "▁"
WORD = re.compile(" +[^ ]*")


def model_content(name: str, folder: str | None = None) -> bytes:
    """Content of a model file, read where the job is planned and sent with it.

    ``folder`` defaults to the one that the environment variable TOKENIZER_DIR names.
    """
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as f:
        return f.read()


class TokenCounter:
    """Counts the tokens of texts, remembering those of words met before.

    Takes models that leave characters as they are, mark the start of a text like a blank,
    never join a blank to the character before it, and spell unknown characters in bytes;
    others raise an error.
    """

    def __init__(self, model: bytes, long_word: int = LONG_WORD):
        self.processor = own = SentencePieceProcessor(model_proto=model)
        self.long_word = long_word
        ids = range(own.get_piece_size())
        pieces = [own.id_to_piece(i) for i in ids if not (own.is_byte(i) or own.is_control(i) or own.is_unknown(i))]
        self.joined = {a + b for piece in pieces for a, b in zip(piece, piece[1:])}
        crossing = any(a != MARK == b for a, b in self.joined)
        if crossing or not any(map(own.is_byte, ids)) or own.normalize("Ａ  a ") != f"{MARK}Ａ{MARK * 2}a{MARK}":
            raise ValueError("texts of this model can't be cut at blanks")
        # A character outside all pieces, put before a part, keeps it apart from the mark at its start.
        used = set().union(*pieces)
        self.guard = next(c for c in map(chr, range(1, 0x110000)) if c not in used)
        self.guard_tokens = len(own.encode(self.guard))
        self.known: dict[str, int] = {}
        self.known_chars = 0

    def count(self, texts: list[str | None]) -> list[int]:
        """Tokens of each text; null and empty ones have none."""
        words = [WORD.findall(" " + t.replace(MARK, " ")) if t else [] for t in texts]
        new = list(set().union(*words).difference(self.known))
        self.known.update(zip(new, self._tokens(new)))
        found = [sum(map(self.known.__getitem__, some)) for some in words]
        self.known_chars += sum(map(len, new))
        if self.known_chars > REMEMBERED_CHARS:
            self.known, self.known_chars = {}, 0
        return found

    def _tokens(self, words: list[str]) -> list[int]:
        """Tokens of words, each with the blanks before it. The first blank is the mark that
        the model itself puts before a text."""
        parts, owner, extra = [], [], np.zeros(len(words), dtype=np.int64)
        for i, word in enumerate(words):
            if len(word) == 1:  # the mark alone
                extra[i] = 1
                continue
            own = self._parts(word[1:]) if len(word) > self.long_word else [word[1:]]
            extra[i] = -self.guard_tokens * (len(own) - 1)
            parts += own
            owner += [i] * len(own)
        for at in range(0, len(parts), 20_000):
            some = self.processor.encode(parts[at : at + 20_000], num_threads=1)
            np.add.at(extra, owner[at : at + 20_000], [len(ids) for ids in some])
        return extra.tolist()

    def _parts(self, word: str) -> list[str]:
        """A long word in parts, cut where no piece holds both neighbours."""
        marked, parts, start = word.replace(" ", MARK), [], 0
        for at in range(1, len(word)):
            if at - start >= self.long_word and marked[at - 1 : at + 1] not in self.joined:
                parts.append(word[start:at])
                start = at
        parts.append(word[start:])
        return [parts[0], *(self.guard + part for part in parts[1:])]


def token_counts(model: bytes, text: Column) -> Column:
    """Number of tokens of ``text``, without those that begin or end a sequence; 0 for null."""

    @F.arrow_udf("long")
    def counted(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counter = TokenCounter(model)
        for batch in batches:
            sizes = pc.fill_null(pc.binary_length(batch), 0).to_pylist()
            found: list[int] = []
            for some in runs(sizes, BATCH_BYTES):
                found += counter.count(batch[some].to_pylist())
            yield pa.array(found, pa.int64())

    return counted(text)


def documents_with_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it is longer than a model's context."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    counted = docs.select("doc_id", n_bytes.alias("n_bytes"), token_counts(model_content(MODEL_FILE), F.col("text")).alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)
