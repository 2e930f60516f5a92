"""Vectorised word splitting and hashing for batches of UTF-8 texts.

Words are found on raw bytes, so a batch of documents costs a few NumPy passes instead of one
Python object per word. Each word gets a 64-bit polynomial hash read off one running sum.
A-Z count as lower case in both alphabets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

BASE = 0x9E3779B97F4A7C15
CHUNK_BYTES, CHUNK_TEXTS = 1 << 20, 1000


def _codes(separators: set[int]) -> np.ndarray:
    codes = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64)
    codes[65:91] = codes[97:123]
    codes[sorted(separators)] = 0
    return codes


#: Words are runs of anything but ASCII white space.
SPACED = _codes({0x20, *range(0x09, 0x0E)})
#: Words are runs of ASCII letters and digits and of all characters beyond ASCII.
ALPHANUMERIC = _codes({*range(0x00, 0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)})

_powers = np.ones((2, 1), dtype=np.uint64)


def _power_table(n: int) -> np.ndarray:
    """Powers of BASE and of its inverse modulo 2^64, at least ``n`` of each."""
    global _powers
    if _powers.shape[1] < n:
        steps = np.empty((2, n), dtype=np.uint64)
        steps[:, 0] = 1
        steps[0, 1:] = BASE
        steps[1, 1:] = pow(BASE, -1, 1 << 64)
        _powers = np.cumprod(steps, axis=1, dtype=np.uint64)
    return _powers


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every bit depends on all others."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_hashes(texts: list[bytes], codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of ``texts`` in order, and where each text's words start (n + 1 bounds)."""
    data = np.frombuffer(b"\n" + b"\n".join(texts) + b"\n", dtype=np.uint8)
    values = codes[data]
    inside = values != 0
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    before, last = edges[::2], edges[1::2]
    powers = _power_table(len(data))
    values *= powers[0, :len(data)]
    sums = np.cumsum(values, dtype=np.uint64)
    hashes = mix((sums[last] - sums[before]) * powers[1, before])
    offsets = np.cumsum([0, *(len(t) + 1 for t in texts)])
    return hashes, np.searchsorted(before, offsets)


def chunks(texts: list[bytes | None]) -> Iterator[tuple[int, list[bytes]]]:
    """Runs of at most CHUNK_TEXTS texts and about CHUNK_BYTES, with each run's first index; null counts as empty."""
    first, held, size = 0, [], 0
    for k, text in enumerate(texts):
        held.append(text or b"")
        size += len(held[-1])
        if size >= CHUNK_BYTES or len(held) >= CHUNK_TEXTS:
            yield first, held
            first, held, size = k + 1, [], 0
    if held:
        yield first, held
