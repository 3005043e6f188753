"""Word shingles of texts as 64-bit hashes, for many texts at a time."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

WORDS = 5
# Bytes hashed in one step.
STEP_BYTES = 1 << 20

_ODD = 0x9E3779B97F4A7C15
_rng = np.random.default_rng(20_11)
_BYTE = _rng.integers(1, 1 << 63, 256, dtype=np.uint64)
_PLACE = _rng.integers(1, 1 << 62, WORDS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_SOLID = np.ones(256, dtype=bool)
_SOLID[list(b" \t\n\x0b\x0c\r")] = False
_powers: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(29))


def _powers_below(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd number and of its inverse modulo 2**64."""
    size = 1 << max(n - 1, STEP_BYTES - 1).bit_length()
    if size not in _powers:
        _powers.clear()
        factors = np.ones((2, size), dtype=np.uint64)
        factors[:, 1:] = np.array([[_ODD], [pow(_ODD, -1, 1 << 64)]], dtype=np.uint64)
        _powers[size] = tuple(np.cumprod(factors, axis=1, dtype=np.uint64))
    return _powers[size]


def _word_hashes(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash and first byte of every word in ``data``."""
    solid = np.concatenate([[False], _SOLID[data], [False]])
    edges = np.flatnonzero(solid[1:] != solid[:-1])
    starts, ends = edges[::2], edges[1::2]
    powers, inverses = _powers_below(len(data) + 1)
    upto = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_BYTE[data] * powers[: len(data)], out=upto[1:])
    return mixed((upto[ends] - upto[starts]) * inverses[starts]), starts


def shingle_sets(texts: list[str | None]) -> Iterator[np.ndarray]:
    """The distinct shingles of each text, as sorted hashes.

    Words are runs of anything but ASCII white space, with A-Z in lower case. A text with
    fewer words than a shingle has one shingle of all its words; one without words, and
    null, has none.
    """
    group: list[bytes] = []
    size = 0
    for text in texts:
        data = text.encode("utf-8", "replace").lower() if text else b""
        if group and size + len(data) > STEP_BYTES:
            yield from _sets(group)
            group, size = [], 0
        group.append(data)
        size += len(data) + 1
    yield from _sets(group)


def _sets(texts: list[bytes]) -> Iterator[np.ndarray]:
    if not texts:
        return
    hashes, starts = _word_hashes(np.frombuffer(b"\n".join(texts), np.uint8))
    borders = np.cumsum([0] + [len(t) + 1 for t in texts])
    words = np.searchsorted(starts, borders)
    n = len(hashes) - WORDS + 1
    runs = np.zeros(max(n, 0), dtype=np.uint64)
    for i in range(WORDS if n > 0 else 0):
        runs += hashes[i : i + n] * _PLACE[i]
    runs = mixed(runs)
    for a, b in zip(words, words[1:]):
        if b - a >= WORDS:
            found = np.sort(runs[a : b - WORDS + 1])
            yield found[np.concatenate([[True], found[1:] != found[:-1]])]
        elif b > a:
            yield mixed(np.array([(hashes[a:b] * _PLACE[: b - a]).sum(dtype=np.uint64) + np.uint64(b - a)], dtype=np.uint64))
        else:
            yield np.zeros(0, dtype=np.uint64)
