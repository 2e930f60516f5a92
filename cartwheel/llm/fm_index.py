"""FM-index over a sequence of integer symbols (Ferragina and Manzini 2000), for batches of queries.

The Burrows-Wheeler transform is kept as a wavelet matrix: one bit vector for each bit of the symbols, with running
counts for each 64-bit word. Suffix positions are kept for every eighth place of the sequence only.
"""

from __future__ import annotations

import numpy as np

SAMPLE = 8


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes in sorted order, by prefix doubling."""
    n, width = len(symbols), 1
    rank = np.unique(symbols, return_inverse=True)[1].astype(np.int64)
    while True:
        key = rank * (n + 1)
        key[:n - width] += rank[width:] + 1
        order = np.argsort(key, kind="stable")
        ranked = key[order]
        rank = np.empty(n, dtype=np.int64)
        rank[order] = np.concatenate([[0], np.cumsum(ranked[1:] != ranked[:-1])])
        if rank[order[-1]] == n - 1:
            return order
        width *= 2


class Bits:
    """A bit vector that counts the ones before any position."""

    def __init__(self, bits: np.ndarray):
        padded = np.zeros((len(bits) // 64 + 1) * 64, dtype=np.uint8)
        padded[:len(bits)] = bits
        self.words = np.packbits(padded, bitorder="little").view(np.uint64)
        self.before = np.concatenate([[0], np.cumsum(np.bitwise_count(self.words), dtype=np.int64)])

    def ones(self, position: np.ndarray) -> np.ndarray:
        word, bit = position >> 6, (position & 63).astype(np.uint64)
        return self.before[word] + np.bitwise_count(self.words[word] & ((np.uint64(1) << bit) - np.uint64(1)))

    def get(self, position: np.ndarray) -> np.ndarray:
        return (self.words[position >> 6] >> (position & 63).astype(np.uint64)) & np.uint64(1) == 1


class FmIndex:
    """Count and locate patterns in ``symbols``, which are all above 0."""

    def __init__(self, symbols: np.ndarray):
        text = np.append(symbols.astype(np.int64), 0)
        order = suffix_array(text)
        last = text[order - 1]
        self.below = np.concatenate([[0], np.cumsum(np.bincount(text))])
        self.levels = []
        for shift in reversed(range(int(text.max()).bit_length())):
            bits = (last >> shift) & 1
            self.levels.append((shift, Bits(bits), int((bits == 0).sum())))
            last = np.concatenate([last[bits == 0], last[bits == 1]])
        sampled = order % SAMPLE == 0
        self.sampled, self.positions = Bits(sampled), order[sampled]

    def rank(self, symbol: np.ndarray, position: np.ndarray) -> np.ndarray:
        """How often each symbol stands in the transform before each position."""
        start = np.zeros_like(position)
        for shift, bits, zeros in self.levels:
            one = (symbol >> shift) & 1 == 1
            ones, ones_at_start = bits.ones(position), bits.ones(start)
            position = np.where(one, zeros + ones, position - ones)
            start = np.where(one, zeros + ones_at_start, start - ones_at_start)
        return position - start

    def search(self, patterns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Suffix ranges ``[low, high)`` of equally long patterns (one a row), by backward search."""
        low = np.zeros(len(patterns), dtype=np.int64)
        possible = (patterns < len(self.below) - 1).all(axis=1)
        high = np.where(possible, self.below[-1], 0)
        left = np.flatnonzero(possible)
        for column in reversed(range(patterns.shape[1])):
            symbol = patterns[left, column]
            low[left] = self.below[symbol] + self.rank(symbol, low[left])
            high[left] = self.below[symbol] + self.rank(symbol, high[left])
            left = left[low[left] < high[left]]
        return low, np.maximum(low, high)

    def locate(self, row: np.ndarray) -> np.ndarray:
        """Text positions of suffixes given by their rank, walking back to the next sampled one."""
        found, steps, left = np.zeros_like(row), 0, np.arange(len(row))
        row = row.copy()
        while len(left):
            here = self.sampled.get(row[left])
            done = left[here]
            found[done] = self.positions[self.sampled.ones(row[done])] + steps
            left, steps = left[~here], steps + 1
            at, symbol = row[left], np.zeros(len(left), dtype=np.int64)
            for shift, bits, zeros in self.levels:
                one = bits.get(at)
                symbol |= one.astype(np.int64) << shift
                ones = bits.ones(at)
                at = np.where(one, zeros + ones, at - ones)
            row[left] = self.below[symbol] + self.rank(symbol, row[left])
        return found
