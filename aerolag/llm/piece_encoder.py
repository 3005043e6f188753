"""Encode texts piece by piece, remembering the ids of pieces met before.

A BPE tokenizer never merges across the pieces its split pattern makes, so equal pieces
always get equal ids. Natural text repeats its words; most then cost one dictionary look.
"""

from __future__ import annotations

import os

import numpy as np
from tokenizers import Tokenizer

# Bytes of pieces and ids that one Python worker remembers, with what Python adds to each;
# the memory is emptied when it is full.
REMEMBERED_BYTES = 32_000_000
OVERHEAD = 170


def tokenizer_json(name: str, folder: str | None = None) -> str:
    """Content of a tokenizer file, read where the job is planned and sent with it.

    ``folder`` defaults to the one that the environment variable TOKENIZER_DIR names.
    """
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


def plain_tokenizer(content: str) -> Tokenizer:
    """The tokenizer without truncation and padding, working in one thread: a Spark task has one core."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(content)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


class PieceEncoder:
    """Ids of pieces as little-endian unsigned 32-bit integers."""

    def __init__(self, tokenizer: Tokenizer, encode_long=None, long_piece: int = 0):
        self.tokenizer = tokenizer
        self.encode_long = encode_long
        self.long_piece = long_piece
        self.known: dict = {}
        self.known_bytes = 0

    def encode(self, texts_pieces: list[list]) -> list[bytes]:
        """Ids of each text, given as its list of pieces (all str or all bytes)."""
        new = list(set().union(*texts_pieces).difference(self.known))
        self._learn(new)
        found = [b"".join(map(self.known.__getitem__, pieces)) for pieces in texts_pieces]
        self.known_bytes += sum(OVERHEAD + len(p) + len(self.known[p]) for p in new)
        if self.known_bytes > REMEMBERED_BYTES:
            self.known, self.known_bytes = {}, 0
        return found

    def _learn(self, pieces: list) -> None:
        short = [p for p in pieces if not self.long_piece or len(p) <= self.long_piece]
        for at in range(0, len(short), 4_000):
            some = short[at : at + 4_000]
            texts = [p.decode("utf-8", "replace") if isinstance(p, bytes) else p for p in some]
            for piece, found in zip(some, self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)):
                self.known[piece] = np.array(found.ids, dtype="<u4").tobytes()
        if len(short) < len(pieces):
            for piece in pieces:
                if len(piece) > self.long_piece:
                    text = piece.decode("utf-8", "replace") if isinstance(piece, bytes) else piece
                    self.known[piece] = np.array(self.encode_long(text), dtype="<u4").tobytes()


def runs(sizes: list[int], most: int) -> list[slice]:
    """Consecutive runs whose sizes add up to about ``most``, to bound the memory of a step."""
    bounds, total = [0], 0
    for i, size in enumerate(sizes):
        if total and total + size > most:
            bounds.append(i)
            total = 0
        total += size
    return [slice(a, b) for a, b in zip(bounds, [*bounds[1:], len(sizes)]) if b > a]
