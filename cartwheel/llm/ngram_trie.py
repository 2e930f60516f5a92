"""A compact trie of words and the words before them, with quantised smoothed probabilities.

The first level holds the words, the second the contexts of each word. Contexts are stored relative to their
word (its index in the first level goes before the context's bits), so the whole level is one sorted Elias-Fano list and
a successor search within the word's range finds a context. All arrays lie in one memory-mapped file.
"""

from __future__ import annotations

import tempfile

import numpy as np

from cartwheel.llm.elias_fano import EliasFano

LEVELS = (1 << 16) - 1


class Quantised:
    """Real numbers as 16-bit steps between the smallest and the largest."""

    def __init__(self, values: np.ndarray):
        self.start = float(values.min()) if len(values) else 0.0
        self.step = (float(values.max()) - self.start) / LEVELS if len(values) else 0.0
        self.codes = np.rint((values - self.start) / (self.step or 1.0)).astype(np.uint16)

    def __getitem__(self, index: np.ndarray) -> np.ndarray:
        return self.start + self.step * self.codes[index]


class NgramTrie:
    """Smoothed bigram weights ``count(context, word) + unit * (count(word) + 1)`` as base-10 logarithms.

    ``words`` are sorted hashes with their ``counts``; ``pairs`` are sorted ``word index << 32 | context`` with
    ``pair_counts``. ``unit`` is the weight of one word count in the prior that every context shares.
    """

    def __init__(self, words: np.ndarray, counts: np.ndarray, pairs: np.ndarray, pair_counts: np.ndarray, unit: float):
        self.unseen = float(np.log10(unit))
        self.words, self.contexts = EliasFano(words), EliasFano(pairs)
        owner = (pairs >> np.uint64(32)).astype(np.int64)
        self.pointers = EliasFano(np.searchsorted(owner, np.arange(len(words) + 1)).astype(np.uint64))
        self.alone = Quantised(np.log10(unit * (counts + 1)))
        self.together = Quantised(np.log10(pair_counts + unit * (counts[owner] + 1)))
        self._map()

    def _map(self) -> None:
        """Move all arrays to a memory-mapped file without a name, which the system removes with the trie."""
        parts = [(part, name) for part in (self.words, self.pointers, self.contexts) for name in ("low", "high", "zeros")]
        parts += [(self.alone, "codes"), (self.together, "codes")]
        with tempfile.TemporaryFile() as file:
            places = []
            for part, name in parts:
                array = getattr(part, name)
                file.write(b"\0" * (-file.tell() % 8))
                places.append((part, name, array.dtype, len(array), file.tell()))
                file.write(array.tobytes())
            file.flush()
            for part, name, dtype, size, at in places:
                if size:
                    setattr(part, name, np.memmap(file, dtype, "r", at, (size,)))

    def weights(self, words: np.ndarray, pairs_word: np.ndarray, contexts: np.ndarray) -> np.ndarray:
        """Log weight of each pair of ``words[pairs_word]`` and a context."""
        index, known = self.words.successor(words)
        index, known = index[pairs_word], known[pairs_word]
        out = np.full(len(contexts), self.unseen)
        out[known] = self.alone[index[known]]
        key = (index[known].astype(np.uint64) << np.uint64(32)) | contexts[known]
        at, seen = self.contexts.successor(key)
        out[np.flatnonzero(known)[seen]] = self.together[at[seen]]
        return out

    def contexts_of(self, word: np.ndarray) -> np.ndarray:
        """How many different contexts each known word (by index) has, from the pointers."""
        return (self.pointers[word + 1] - self.pointers[word]).astype(np.int64)
