"""Adaptive range coding of token ids in independent blocks.

Three predictors guess the next id: the one that last followed the same two ids, the one
that last followed the same single id, and the recent ids themselves. A range coder
writes which guess was right, with odds that mix two adaptive counts: one for the present
state of the guesses and one for the block as a whole. Where a guess leaves bits open,
they follow as plain bytes.

Every block starts from nothing, so blocks can be read alone and many blocks advance
together: each step below codes one id of every block.
"""

from __future__ import annotations

import zlib

import numpy as np

BLOCK = 2_048
SLOTS = 512
RECENT = 256

# What a step can say about an id: guessed from two ids, from one, among the recent ones
# (one byte names the place), or none of these, with its two or four bytes.
BY_TWO, BY_ONE, BY_RECENT, SHORT, WIDE = range(5)
STATES = 4
PLAIN_BYTES = np.array([0, 0, 1, 2, 4])
PLAIN_MASK = np.array([0, 0, 0xFF, 0xFFFF, 0xFFFFFFFF], dtype=np.uint32)

FULL, HALF, LOW = np.uint64(1 << 48), np.uint64(1 << 32), np.uint64((1 << 32) - 1)
WORD = np.uint64(16)

# The five counts of a set of odds share one number, 12 bits each. Multiplying by ONES
# turns every count into the sum up to it. Two sets are added up, so each stays below 2048.
BITS = np.array([0, 12, 24, 36, 48], dtype=np.uint64)
ONES = np.uint64(sum(1 << b for b in range(0, 60, 12)))
HALVED = np.uint64(sum(0x7FF << b for b in range(0, 60, 12)))
COUNT, TOTAL_AT = np.uint64(0xFFF), np.uint64(48)
HALVE_EVERY, HALVE_ABOVE = 32, 1_200
# A little below 1 / total, so that the parts of a range never add up to more than it.
PART = np.concatenate([[0], (1 - 2.0**-40) / np.arange(1, 4096)])
IN_STATE_STEP, OVERALL_STEP = np.uint64(24) << BITS, np.uint64(8) << BITS


class _Model:
    """Guesses and odds of all blocks that advance together."""

    def __init__(self, lanes: int):
        self.slot_base = np.arange(lanes) * SLOTS
        self.recent_base = np.arange(lanes) * RECENT
        self.state_base = np.arange(lanes) * STATES
        self.by_two = np.zeros(lanes * SLOTS, dtype=np.uint32)
        self.by_one = np.zeros(lanes * SLOTS, dtype=np.uint32)
        self.recent = np.zeros(lanes * RECENT, dtype=np.uint32)
        self.in_state = np.full(lanes * STATES, ONES)
        self.overall = np.full(lanes, ONES)
        self.last = np.zeros(lanes, dtype=np.uint32)
        self.before = np.zeros(lanes, dtype=np.uint32)
        self.hit = np.zeros(lanes, dtype=np.int64)
        self.steps = 0

    def guess(self, n: int) -> None:
        """Guesses and cumulative odds for the first ``n`` blocks."""
        mixed = self.last[:n] * np.uint32(0x9E3779B1)
        self.at_one = self.slot_base[:n] + (mixed >> np.uint32(23))
        self.at_two = self.slot_base[:n] + ((mixed ^ self.before[:n]) * np.uint32(0x85EBCA6B) >> np.uint32(23))
        self.one, self.two = self.by_one[self.at_one], self.by_two[self.at_two]
        self.state = self.state_base[:n] + self.hit[:n] + (self.one == self.two)
        self.counts = self.in_state[self.state] + self.overall[:n]
        self.upto = self.counts * ONES
        self.total = (self.upto >> TOTAL_AT & COUNT).astype(np.int64)

    def learn(self, n: int, ids: np.ndarray, kind: np.ndarray) -> None:
        """Take in the coded ids of the first ``n`` blocks."""
        self.by_one[self.at_one] = ids
        self.by_two[self.at_two] = ids
        self.recent[self.recent_base[:n] + (ids & np.uint32(RECENT - 1))] = ids
        self.in_state[self.state] += IN_STATE_STEP[kind]
        self.overall[:n] += OVERALL_STEP[kind]
        self.before[:n] = self.last[:n]
        self.last[:n] = ids
        self.hit[:n] = (kind <= BY_ONE) * 2
        self.steps += 1
        if self.steps % HALVE_EVERY == 0:
            for odds in (self.in_state, self.overall):
                high = (odds * ONES >> TOTAL_AT) & COUNT > HALVE_ABOVE
                odds[high] = (odds[high] >> np.uint64(1) & HALVED) + ONES


def encode_blocks(blocks: list[np.ndarray]) -> list[bytes]:
    """Each block of unsigned 32-bit ids as bytes: coded length, coded words, plain bytes, CRC32.

    Blocks may have any length; an empty block gives a payload without words.
    """
    order = np.argsort([-len(b) for b in blocks], kind="stable")
    sizes = np.array([len(blocks[i]) for i in order], dtype=np.int64)
    lanes, steps = len(blocks), int(sizes.max(initial=0))
    ids = np.zeros((steps, lanes), dtype=np.uint32)
    for lane, i in enumerate(order):
        ids[: len(blocks[i]), lane] = blocks[i]
    kinds = np.zeros((steps, lanes), dtype=np.uint8)
    words = np.zeros((lanes, steps * 2 + 8), dtype="<u2")
    used = np.zeros(lanes, dtype=np.int64)
    low, span = np.zeros(lanes, dtype=np.uint64), np.full(lanes, FULL, dtype=np.uint64)
    model = _Model(lanes)
    for step in range(steps):
        n = int(np.searchsorted(-sizes, -step, side="left"))
        now = ids[step, :n]
        model.guess(n)
        kind = np.where(now < 65_536, SHORT, WIDE)
        kind[model.recent[model.recent_base[:n] + (now & np.uint32(RECENT - 1))] == now] = BY_RECENT
        kind[model.one == now] = BY_ONE
        kind[model.two == now] = BY_TWO
        kinds[step, :n] = kind
        _narrow(low, span, model, n, kind, _unit(span, model, n))
        due = np.flatnonzero(span[:n] < HALF)
        while len(due):
            words[due, used[due]] = low[due] >> np.uint64(32)
            used[due] += 1
            due = _shift(low, span, due)
        model.learn(n, now, kind)
    for shift in (32, 16, 0):
        words[np.arange(lanes), used] = (low >> np.uint64(shift)) & np.uint64(0xFFFF)
        used += 1
    out: list[bytes] = [b""] * lanes
    for lane, i in enumerate(order):
        own, kind = ids[: sizes[lane], lane], kinds[: sizes[lane], lane]
        plain = np.where(kind == BY_RECENT, own % RECENT, own).astype("<u4").view(np.uint8).reshape(-1, 4)
        plain = plain[np.arange(4) < PLAIN_BYTES[kind][:, None]].tobytes()
        body = int(used[lane]).to_bytes(4, "little") + words[lane, : used[lane]].tobytes() + plain
        out[i] = body + zlib.crc32(body).to_bytes(4, "little")
    return out


def decode_blocks(payloads: list[bytes], counts: list[int]) -> list[np.ndarray]:
    """The ids of each block; ``counts`` says how many it has. A damaged block raises an error."""
    for payload in payloads:
        if zlib.crc32(payload[:-4]).to_bytes(4, "little") != payload[-4:]:
            raise ValueError("a token block does not match its checksum")
    order = np.argsort([-c for c in counts], kind="stable")
    sizes = np.array([counts[i] for i in order], dtype=np.int64)
    lanes, steps = len(payloads), int(sizes.max(initial=0))
    lengths = np.array([int.from_bytes(payloads[i][:4], "little") for i in order], dtype=np.int64)
    words = np.zeros((lanes, int(lengths.max(initial=0)) + 4), dtype=np.uint64)
    plain_start = np.zeros(lanes, dtype=np.int64)
    plain, total = [], 0
    for lane, i in enumerate(order):
        words[lane, : lengths[lane]] = np.frombuffer(payloads[i], "<u2", lengths[lane], 4)
        plain.append(payloads[i][4 + 2 * lengths[lane] : -4])
        plain_start[lane] = total
        total += len(plain[-1])
    joined = b"".join(plain) + bytes(4)
    # The four bytes from any place on, as one number.
    plain_at = np.ndarray((total + 1,), "<u4", joined, strides=(1,))
    ids = np.zeros((steps, lanes), dtype=np.uint32)
    used = np.full(lanes, 3)
    code = (words[:, 0] << np.uint64(32)) | (words[:, 1] << WORD) | words[:, 2] if lanes else np.zeros(0, np.uint64)
    low, span = np.zeros(lanes, dtype=np.uint64), np.full(lanes, FULL, dtype=np.uint64)
    model = _Model(lanes)
    for step in range(steps):
        n = int(np.searchsorted(-sizes, -step, side="left"))
        model.guess(n)
        unit, ahead = _unit(span, model, n), code[:n] - low[:n]
        kind = np.zeros(n, dtype=np.int64)
        for bits in BITS[:-1]:
            kind += ahead >= unit * ((model.upto >> bits) & COUNT)
        _narrow(low, span, model, n, kind, unit)
        due = np.flatnonzero(span[:n] < HALF)
        while len(due):
            code[due] = ((code[due] & LOW) << WORD) | words[due, used[due]]
            used[due] += 1
            due = _shift(low, span, due)
        now = np.where(kind == BY_TWO, model.two, model.one)
        rest = np.flatnonzero(kind >= BY_RECENT)
        kinds = kind[rest]
        value = plain_at[plain_start[rest]] & PLAIN_MASK[kinds]
        plain_start[rest] += PLAIN_BYTES[kinds]
        now[rest] = np.where(kinds == BY_RECENT, model.recent[model.recent_base[rest] + (value & np.uint32(RECENT - 1))], value)
        ids[step, :n] = now
        model.learn(n, now, kind)
    out: list[np.ndarray] = [np.zeros(0, np.uint32)] * lanes
    for lane, i in enumerate(order):
        out[i] = np.ascontiguousarray(ids[: sizes[lane], lane])
    return out


def _unit(span: np.ndarray, model: _Model, n: int) -> np.ndarray:
    """Width of one count in each range."""
    return (span[:n] * PART[model.total]).astype(np.uint64)


def _narrow(low: np.ndarray, span: np.ndarray, model: _Model, n: int, kind: np.ndarray, unit: np.ndarray) -> None:
    """Keep the part of each range that stands for ``kind``."""
    bits = BITS[kind]
    share = (model.counts >> bits) & COUNT
    low[:n] += unit * (((model.upto >> bits) & COUNT) - share)
    span[:n] = unit * share


def _shift(low: np.ndarray, span: np.ndarray, due: np.ndarray) -> np.ndarray:
    """Move ranges up by the word just written; returns those that need another one.

    A range that crosses the border of its first word ends there, so no word ever changes
    after it is written.
    """
    rest, width = low[due] & LOW, span[due]
    width = np.minimum(width, HALF - rest)
    low[due], span[due] = rest << WORD, width << WORD
    return due[span[due] < HALF]
