"""SuperMinHash signatures (Ertl 2017), computed for many sets at once.

Every element ranks the slots of the signature by a permutation of its own and offers slot ``p(j)``
the value ``j + u``, with ``u`` uniform in [0, 1). A slot keeps the smallest offer. Because an
element's ranks differ from slot to slot, the slots are negatively correlated and the estimate
varies less than with independent hash functions. All sets advance through ``j`` together; a set
stops once every slot holds an offer below ``j + 1``, since later ones cannot win.
"""

from __future__ import annotations

import numpy as np

from cartwheel.llm.words import mix


def signatures(elements: np.ndarray, owner: np.ndarray, sets: int, slots: int) -> np.ndarray:
    """``(sets, slots)`` array of 32-bit values; equal slots estimate the Jaccard similarity.

    ``elements`` are distinct 64-bit hashes per set and ``owner`` is the set of each. ``slots`` is a
    prime, so that ``a * j + b`` modulo ``slots`` runs through a permutation. Empty sets get zeros.
    """
    best = np.full(sets * slots, np.iinfo(np.uint64).max, dtype=np.uint64)
    step = (elements >> np.uint64(40)).astype(np.int64) % (slots - 1) + 1
    slot = (elements & np.uint64(0xFFFFFF)).astype(np.int64) % slots
    base = owner.astype(np.int64) * slots
    for j in range(slots):
        if not len(elements):
            break
        u = mix(elements + np.uint64((j * 0x9E3779B97F4A7C15) % (1 << 64))) >> np.uint64(32)
        np.minimum.at(best, base + slot, u | np.uint64(j << 32))
        open_sets = best.reshape(sets, slots).max(axis=1) >= np.uint64((j + 1) << 32)
        if not open_sets.all():
            keep = open_sets[base // slots]
            elements, step, slot, base = elements[keep], step[keep], slot[keep], base[keep]
        slot = (slot + step) % slots
    found = best.reshape(sets, slots)
    folded = (found & np.uint64(0xFFFFFFFF)) ^ ((found >> np.uint64(32)) * np.uint64(0x9E3779B1) & np.uint64(0xFFFFFFFF))
    return np.where(found == np.iinfo(np.uint64).max, 0, folded).astype(np.uint32)
