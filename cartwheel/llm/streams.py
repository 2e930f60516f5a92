"""Work on groups of rows without one Python call, or one table in memory, per group."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def whole_groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Tables that each hold one or more complete groups, from batches in which equal keys adjoin."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(key)
        same = pc.fill_null(pc.equal(keys, keys[-1]), not keys[-1].is_valid).to_numpy(zero_copy_only=False)
        cut = int(np.argmax(same))
        if held and (cut or held[-1].column(key)[-1] != keys[0]):
            yield pa.Table.from_batches([*held, batch.slice(0, cut)])
            held = []
        elif cut:
            yield pa.Table.from_batches([batch.slice(0, cut)])
        held.append(batch.slice(cut))
    if held:
        yield pa.Table.from_batches(held)


def group_bounds(keys: np.ndarray) -> np.ndarray:
    """Starts of the runs of equal values in ``keys``, and its length."""
    return np.concatenate([[0], np.flatnonzero(keys[1:] != keys[:-1]) + 1, [len(keys)]]).astype(np.int64)


def packed(rows: list[np.ndarray]) -> pa.Array:
    """One binary value for each array."""
    return pa.array([r.tobytes() for r in rows], pa.binary())
