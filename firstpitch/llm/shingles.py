"""Hashed word shingles of many texts at once, with numpy inside a task."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Bytes of text hashed together; arrays of eight times this size are held.
SLICE = 2_000_000

_rng = np.random.Generator(np.random.PCG64(20))
_BYTES = _rng.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BYTES[65:91] = _BYTES[97:123]  # A-Z count as a-z
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_BYTES[_SPACE] = 0
_BASE = 0x9E3779B97F4A7C15
_MIX = np.uint64(0xBF58476D1CE4E5B9)


def mixed(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(31))) * _MIX
    return h ^ (h >> np.uint64(29))


class _Powers:
    """Powers of the hash's base and of its inverse modulo 2**64, as far as needed."""

    up = np.ones(1, np.uint64)
    down = np.ones(1, np.uint64)

    @classmethod
    def reach(cls, n: int) -> None:
        while len(cls.up) < n:
            size = len(cls.up)
            cls.up = np.concatenate([cls.up, cls.up * np.uint64(pow(_BASE, size, 2**64))])
            cls.down = np.concatenate([cls.down, cls.down * np.uint64(pow(_BASE, -size, 2**64))])


def _words(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A hash for every word, and for every text where its words begin."""
    solid = ~_SPACE[data]
    first = solid.copy()
    first[1:] &= ~solid[:-1]
    inside = starts[starts < len(data)]
    first[inside] = solid[inside]
    at = np.flatnonzero(first)
    _Powers.reach(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTES[data] * _Powers.up[: len(data)], out=sums[1:])
    ends = np.append(at[1:], len(data))
    return mixed((sums[ends] - sums[at]) * _Powers.down[at]), np.searchsorted(at, starts)


def shingle_sets(texts: pa.Array, size: int = 3) -> Iterator[np.ndarray]:
    """For each text the sorted hashes of its distinct shingles of ``size``
    lower-cased (A-Z) words; of fewer words, one for them all; none for a text
    without words or a null."""
    texts = texts.cast(pa.large_string()).fill_null("")
    if len(texts) == 0:
        return
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    i = 0
    while i < len(texts):
        j = max(int(np.searchsorted(offsets, offsets[i] + SLICE, "right")) - 1, i + 1)
        words, begin = _words(data[offsets[i] : offsets[j]], offsets[i : j + 1] - offsets[i])
        rolled = np.zeros(max(len(words) - size + 1, 0), np.uint64)
        for k in range(size):
            rolled += words[k : k + len(rolled)] * np.uint64(pow(_BASE, k + 1, 2**64))
        rolled = mixed(rolled)
        for a, b in zip(begin[:-1].tolist(), begin[1:].tolist(), strict=True):
            if b - a >= size:
                yield np.unique(rolled[a : b - size + 1])
            elif b > a:
                yield mixed(np.array([sum(int(w) * pow(_BASE, k + 7, 2**64) for k, w in enumerate(words[a:b])) % 2**64], np.uint64))
            else:
                yield np.zeros(0, np.uint64)
        i = j
