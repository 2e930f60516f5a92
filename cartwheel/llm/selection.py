"""The exact k-th key of a table by weighted medians of medians, and places in its order.

Each task takes the median of the keys left in its partition. The median of these, each weighted by the keys behind it, has at
least a quarter of all keys on either side, so one side of that size can be left out each time. A few numbers
for each partition reach the driver, never keys as such. Keys are pairs ``(key, id)`` in ascending order.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from cartwheel.llm.storage import saved

Key = tuple[int, int]
#: Below every key.
START: Key = (-(1 << 63), -(1 << 63))
SIDES = "below long, same long, above long, below_key long, below_id long, above_key long, above_id long"


def _around(pivot: Key):
    """Counts of a partition's keys below, at and above ``pivot``, with the median of those below and above."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = pa.Table.from_batches(batches, pa.schema([("key", pa.int64()), ("id", pa.int64())]))
        keys, ids = (held[c].to_numpy() for c in ("key", "id"))
        order = np.lexsort((ids, keys))
        keys, ids = keys[order], ids[order]
        below = int(((keys < pivot[0]) | ((keys == pivot[0]) & (ids < pivot[1]))).sum())
        same = int(((keys == pivot[0]) & (ids == pivot[1])).sum())
        above = len(keys) - below - same

        def median(first: int, n: int) -> list:
            return [keys[first + n // 2], ids[first + n // 2]] if n else [None, None]

        if len(keys):
            row = [below, same, above, *median(0, below), *median(below + same, above)]
            yield pa.RecordBatch.from_arrays([pa.array([v], pa.int64()) for v in row], [c.split()[0] for c in SIDES.split(", ")])
    return run


def _weighted_median(medians: list[tuple[Key, int]]) -> Key:
    half, seen = sum(n for _, n in medians) / 2, 0
    for key, n in sorted(medians):
        seen += n
        if seen >= half:
            break
    return key


def kth_key(keys: DataFrame, k: int) -> Key | None:
    """The ``k``-th smallest pair of ``keys (key, id)`` from 1, repeats counted; None if there is none. ``keys`` is a stored table without nulls."""
    low, high, pivot = START, None, START
    while k > 0:
        left = keys.where((F.col("key") > low[0]) | ((F.col("key") == low[0]) & (F.col("id") > low[1])))
        if high is not None:
            left = left.where((F.col("key") < high[0]) | ((F.col("key") == high[0]) & (F.col("id") < high[1])))
        sides = left.select("key", "id").mapInArrow(_around(pivot), SIDES).collect()
        below, same = sum(r.below for r in sides), sum(r.same for r in sides)
        if below < k <= below + same:
            return pivot
        if k <= below:
            high, medians = pivot, [((r.below_key, r.below_id), r.below) for r in sides if r.below]
        else:
            low, k = pivot, k - below - same
            medians = [((r.above_key, r.above_id), r.above) for r in sides if r.above]
        if not medians:
            return None
        pivot = _weighted_median(medians)
    return None


def with_places(rows: DataFrame, order: list[Column], name: str) -> DataFrame:
    """``rows`` with their place in ``order`` from 1 as column ``name``, counted range by range rather than in one task."""
    ranged = saved(rows.repartitionByRange(*order).withColumn("__range", F.spark_partition_id()), "places")
    before = Window.orderBy("__range").rowsBetween(Window.unboundedPreceding, -1)
    starts = (ranged.groupBy("__range").agg(F.count(F.lit(1)).alias("n"))
              .select("__range", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("__start")))
    place = F.col("__start") + F.row_number().over(Window.partitionBy("__range").orderBy(*order))
    return ranged.join(F.broadcast(starts), "__range").withColumn(name, place).drop("__range", "__start")
