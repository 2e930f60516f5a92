"""Elias-Fano lists: sorted integers in little more than the bits that their gaps need, searchable in place.

The upper bits are kept in unary in one bit vector, the lower bits side by side. All calls take whole arrays.
"""

from __future__ import annotations

import numpy as np

ONE = np.uint64(1)


def _pack(values: np.ndarray, width: int) -> np.ndarray:
    """``values`` of ``width`` bits each, side by side in 64-bit words."""
    words = np.zeros(len(values) * width // 64 + 2, dtype=np.uint64)
    if width:
        at = np.arange(len(values), dtype=np.int64) * width
        word, bit = at >> 6, (at & 63).astype(np.uint64)
        np.bitwise_or.at(words, word, values << bit)
        np.bitwise_or.at(words, word + 1, (values >> ONE) >> (np.uint64(63) - bit))
    return words


def _nth_zero(words: np.ndarray, n: np.ndarray) -> np.ndarray:
    """The place of zero number ``n`` (from 0) of each 64-bit word."""
    place, rest = np.zeros_like(n), n.copy()
    for width in (32, 16, 8, 4, 2, 1):
        part = (words >> place.astype(np.uint64)) & np.uint64((1 << width) - 1)
        zeros = width - np.bitwise_count(part).astype(np.int64)
        above = rest >= zeros
        rest -= np.where(above, zeros, 0)
        place += np.where(above, width, 0)
    return place


class EliasFano:
    """A sorted list of distinct or repeated unsigned 64-bit integers."""

    def __init__(self, values: np.ndarray):
        self.size = len(values)
        top = int(values[-1]) if self.size else 0
        self.width = max(0, (top // max(1, self.size)).bit_length() - 1)
        self.low = _pack(values & np.uint64((1 << self.width) - 1), self.width)
        high = (values >> np.uint64(self.width)).astype(np.int64)
        self.buckets = (top >> self.width) + 1
        bits = np.zeros(((self.size + self.buckets) // 64 + 1) * 64, dtype=np.uint8)
        bits[high + np.arange(self.size)] = 1
        self.high = np.packbits(bits, bitorder="little").view(np.uint64)
        self.zeros = np.concatenate([[0], np.cumsum(64 - np.bitwise_count(self.high).astype(np.int64))])

    def _bucket_start(self, bucket: np.ndarray) -> np.ndarray:
        """How many values stand in buckets before ``bucket``."""
        zero = np.maximum(bucket - 1, 0)
        word = np.searchsorted(self.zeros, zero, side="right") - 1
        place = (word << 6) + _nth_zero(self.high[word], zero - self.zeros[word])
        return np.where(bucket > 0, place - zero, 0)

    def _lower(self, at: np.ndarray) -> np.ndarray:
        if not self.width:
            return np.zeros(len(at), dtype=np.uint64)
        bit = at * self.width
        word, shift = bit >> 6, (bit & 63).astype(np.uint64)
        both = (self.low[word] >> shift) | ((self.low[word + 1] << ONE) << (np.uint64(63) - shift))
        return both & np.uint64((1 << self.width) - 1)

    def successor(self, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each value, the index of the first entry that is not smaller, and whether it is equal."""
        bucket = np.minimum(values >> np.uint64(self.width), np.uint64(self.buckets)).astype(np.int64)
        at = self._bucket_start(np.minimum(bucket, self.buckets))
        end = self._bucket_start(np.minimum(bucket + 1, self.buckets))
        wanted = values & np.uint64((1 << self.width) - 1)
        equal, left = np.zeros(len(values), dtype=bool), np.flatnonzero(at < end)
        while len(left):
            lower = self._lower(at[left])
            equal[left[lower == wanted[left]]] = True
            left = left[lower < wanted[left]]
            at[left] += 1
            left = left[at[left] < end[left]]
        return at, equal

    def __getitem__(self, index: np.ndarray) -> np.ndarray:
        """Values at ``index``: the inverse of the encoding."""
        ones = np.arange(1, len(self.high) + 1) * 64 - self.zeros[1:]
        word = np.searchsorted(ones, index, side="right")
        before = np.where(word > 0, ones[np.maximum(word - 1, 0)], 0)
        place = (word << 6) + _nth_zero(~self.high[word], index - before)
        return ((place - index).astype(np.uint64) << np.uint64(self.width)) | self._lower(index)
