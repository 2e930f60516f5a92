"""Exact top-k by dot product between two vector tables, without a cross join.

Both sides are cut into blocks by a hash of their key. Each query block is
sent to every item block (and vice versa) through an equi-join on the block
pair, so one task holds at most one query block and one item block. Inside the
task NumPy multiplies the two blocks and keeps only the ``k`` best items per
query; the per-block winners are then merged by a per-query row limit. The
work is the inherent queries x items product, but no pair is ever emitted as a
row and no task holds more than two bounded blocks.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window, functions as F

from cartwheel.functions.scoring import absolute_tie_key

#: Rows of a block: 32 MB of 256 numbers each. A side is copied once for each block of the other.
QUERY_BLOCK_ROWS = ITEM_BLOCK_ROWS = 16384
TIE_DECIMALS = 9


def top_k_block(k: int, exclude_self: bool):
    """The cogroup function that keeps each query's ``k`` best items of one block pair."""
    def run(key, queries: pd.DataFrame, items: pd.DataFrame) -> pd.DataFrame:
        empty = pd.DataFrame({"qkey": pd.Series(dtype=object), "ikey": pd.Series(dtype=object),
                              "score": pd.Series(dtype="float64")})
        if queries.empty or items.empty:
            return empty
        items = items.sort_values("ikey", kind="stable").reset_index(drop=True)
        ikeys = items["ikey"].to_numpy()
        imat = np.vstack(items["ivec"].to_numpy()).astype(np.float64)
        out = []
        for start in range(0, len(queries), 256):
            part = queries.iloc[start:start + 256]
            qmat = np.vstack(part["qvec"].to_numpy()).astype(np.float64)
            scores = qmat @ imat.T
            rounded = np.round(scores, TIE_DECIMALS)
            qkeys = part["qkey"].to_numpy()
            if exclude_self:
                same = qkeys[:, None] == ikeys[None, :]
                rounded[same] = -np.inf
            take = min(k, len(ikeys))
            kth = np.partition(rounded, rounded.shape[1] - take, axis=1)[:, rounded.shape[1] - take]
            for row in range(len(qkeys)):
                cand = np.nonzero((rounded[row] >= kth[row]) & (rounded[row] > -np.inf))[0]
                # items are sorted by key, so index order breaks score ties by key
                order = cand[np.lexsort((cand, -rounded[row, cand]))][:take]
                out.append(pd.DataFrame({"qkey": qkeys[row], "ikey": ikeys[order],
                                         "score": scores[row, order]}))
        return pd.concat(out, ignore_index=True) if out else empty
    return run


def blocked_top_k(queries: DataFrame, items: DataFrame, k: int, exclude_self: bool = False,
                  query_block_rows: int = QUERY_BLOCK_ROWS,
                  item_block_rows: int = ITEM_BLOCK_ROWS) -> DataFrame:
    """Top ``k`` items per query by dot product: ``(qkey, rank, ikey, score)``.

    ``queries`` has ``qkey`` (string) and ``qvec``; ``items`` has ``ikey``
    (string) and ``ivec``; vectors are ARRAY<DOUBLE> of one length. Ties within
    1e-9 go to the smaller item key. With ``exclude_self`` an item never
    matches the query of the same key.
    """
    n_queries, n_items = (queries.agg(F.count(F.lit(1))).first()[0],
                          items.agg(F.count(F.lit(1))).first()[0])
    q_blocks = max(1, math.ceil(n_queries / query_block_rows))
    i_blocks = max(1, math.ceil(n_items / item_block_rows))
    # All block keys are BIGINT: equal keys of different types would hash to different tasks and never meet.
    def own(key: str, blocks: int) -> Column:
        return F.pmod(F.xxhash64(key), F.lit(blocks).cast("bigint"))

    def every(blocks: int) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(blocks - 1).cast("bigint")))

    q = queries.select("qkey", "qvec", own("qkey", q_blocks).alias("qb"), every(i_blocks).alias("ib"))
    i = items.select("ikey", "ivec", own("ikey", i_blocks).alias("ib"), every(q_blocks).alias("qb"))
    partial = (q.groupBy("qb", "ib").cogroup(i.groupBy("qb", "ib"))
               .applyInPandas(top_k_block(k, exclude_self), "qkey string, ikey string, score double"))
    w = Window.partitionBy("qkey").orderBy(absolute_tie_key(F.col("score")).desc(), F.col("ikey").asc())
    return (partial.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select("qkey", F.col("rank").cast("int").alias("rank"), "ikey", "score"))
