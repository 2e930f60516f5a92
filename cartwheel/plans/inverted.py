"""Exact top-k by dot product for sparse vectors without negative values, through inverted lists.

Text vectors use few of their slots, so both sides come and travel as the slots in use with their weights. Both sides are cut into blocks as in
:mod:`cartwheel.plans.topk`. A task turns its item block into one list of items per slot, and a query adds up only the lists
of its own slots, the promising ones first. Each list has a greatest weight, which bounds what the lists still to come can add:
once that is less than what separates the best ``k`` items from others, only items near the top are looked up in the rest.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window, functions as F

from cartwheel.functions.scoring import absolute_tie_key
from cartwheel.plans.topk import TIE_DECIMALS

#: Rows of a block, at about 200 bytes each.
BLOCK_ROWS = 65536
#: More than rounding can add up to; scores this near to each other are compared in full.
SLACK = 1e-8


class InvertedBlock:
    """Lists of items by slot, for items numbered in the order of their keys."""

    def __init__(self, slots: list[np.ndarray], weights: list[np.ndarray]):
        self.n = len(slots)
        rows, slot = np.repeat(np.arange(self.n), [len(s) for s in slots]), np.concatenate(slots).astype(np.int64)
        order = np.argsort(slot, kind="stable")
        cuts = np.flatnonzero(np.diff(slot[order])) + 1
        first = slot[order][np.concatenate([[0], cuts])] if len(order) else []
        lists = zip(np.split(rows[order], cuts), np.split(np.concatenate(weights)[order], cuts))
        self.lists = {int(s): (r, w, w.max()) for s, (r, w) in zip(first, lists)}

    def best(self, slots: np.ndarray, weights: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``k`` items with the highest scores, equal ones by number, and their scores."""
        own = sorted(((w * self.lists[s][2], s, w) for s, w in zip(slots.tolist(), weights.tolist()) if s in self.lists), reverse=True)
        scores, left, take = np.zeros(self.n), sum(most for most, _, _ in own), min(k, self.n)
        near = None
        for most, slot, weight in own:
            rows, values, _ = self.lists[slot]
            # A short list is added faster than the bound is found.
            if near is None and most < left and len(rows) > self.n // 8:
                least = np.partition(scores, self.n - take)[self.n - take]
                if left + SLACK < least:
                    near = np.flatnonzero(scores >= least - left - SLACK)
            if near is None:
                scores[rows] += weight * values
            else:
                at = np.minimum(np.searchsorted(rows, near), len(rows) - 1)
                found = rows[at] == near
                scores[near[found]] += weight * values[at[found]]
            left -= most
        rounded = np.round(scores, TIE_DECIMALS)
        top = np.flatnonzero(rounded >= np.partition(rounded, self.n - take)[self.n - take])
        top = top[np.lexsort((top, -rounded[top]))][:take]
        return top, scores[top]


def _search(k: int):
    def run(key, queries: pd.DataFrame, items: pd.DataFrame) -> pd.DataFrame:
        if queries.empty or items.empty:
            return pd.DataFrame({"qkey": pd.Series(dtype=object), "ikey": pd.Series(dtype=object), "score": pd.Series(dtype="float64")})
        items = items.sort_values("ikey", kind="stable")
        block, keys = InvertedBlock(items["slots"].tolist(), items["weights"].tolist()), items["ikey"].to_numpy()
        found = [block.best(s, w, k) for s, w in zip(queries["slots"], queries["weights"])]
        return pd.DataFrame({"qkey": np.repeat(queries["qkey"].to_numpy(), [len(top) for top, _ in found]),
                             "ikey": keys[np.concatenate([top for top, _ in found])], "score": np.concatenate([s for _, s in found])})
    return run


def inverted_top_k(queries: DataFrame, items: DataFrame, k: int, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Top ``k`` items per query by dot product: ``(qkey, rank, ikey, score)``.

    ``queries`` has ``qkey`` and ``terms``, ``items`` has ``ikey`` and ``terms``: arrays of ``slot`` and ``weight``, no slot twice
    and no weight below zero. Ties within 1e-9 go to the smaller item key, and items that share no slot with a query score 0.
    """
    def sparse(rows: DataFrame, key: str) -> tuple[DataFrame, int]:
        blocks = max(1, math.ceil(rows.agg(F.count(F.lit(1))).first()[0] / block_rows))
        return rows.select(key, F.col("terms.slot").alias("slots"), F.col("terms.weight").alias("weights"),
                           F.pmod(F.xxhash64(key), F.lit(blocks).cast("long")).alias("own")), blocks

    def every(blocks: int) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long")))

    (q, q_blocks), (i, i_blocks) = sparse(queries, "qkey"), sparse(items, "ikey")
    q = q.select("qkey", "slots", "weights", F.col("own").alias("qb"), every(i_blocks).alias("ib"))
    i = i.select("ikey", "slots", "weights", F.col("own").alias("ib"), every(q_blocks).alias("qb"))
    partial = (q.groupBy("qb", "ib").cogroup(i.groupBy("qb", "ib"))
               .applyInPandas(_search(k), "qkey string, ikey string, score double"))
    w = Window.partitionBy("qkey").orderBy(absolute_tie_key(F.col("score")).desc(), F.col("ikey").asc())
    return (partial.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select("qkey", F.col("rank").cast("int").alias("rank"), "ikey", "score"))
