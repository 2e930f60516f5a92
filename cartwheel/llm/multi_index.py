"""Nearest neighbours through an inverted multi-index (Babenko and Lempitsky 2012).

Vectors are cut in two halves, and each half is quantised by its own centroids. A pair of centroids is a cell, so few
centroids make many fine cells. A query walks the cells by the sum of its two centroid distances, with a heap, until they
hold the wanted share of all rows; the entries of these cells are then ranked by their exact distance.

The share is measured: for held-out queries, it is what covers nearly all true neighbours in a sample.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window, functions as F

from cartwheel.llm.storage import saved

SAMPLE_ROWS, SAMPLE_QUERIES = 10_000, 200
MAX_CENTROIDS = 64
RECALL = 0.97
BLOCK_ROWS = 8192


def kmeans(points: np.ndarray, k: int, rounds: int = 15) -> np.ndarray:
    centres = points[np.random.default_rng(7).choice(len(points), k, replace=False)].copy()
    for _ in range(rounds):
        own = squared(points, centres).argmin(axis=1)
        counts = np.bincount(own, minlength=k)
        sums = np.zeros_like(centres)
        np.add.at(sums, own, points)
        centres[counts > 0] = sums[counts > 0] / counts[counts > 0, None]
    return centres


def squared(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Squared distances of all rows of ``a`` and ``b``."""
    return np.maximum((a * a).sum(axis=1)[:, None] + (b * b).sum(axis=1)[None, :] - 2 * a @ b.T, 0)


class MultiIndex:
    """Centroids of both halves and the number of rows in each cell."""

    def __init__(self, left: np.ndarray, right: np.ndarray):
        self.left, self.right = left, right
        self.sizes = np.zeros(len(left) * len(right), dtype=np.int64)

    def cells(self, vectors: np.ndarray) -> np.ndarray:
        half = self.left.shape[1]
        return squared(vectors[:, :half], self.left).argmin(axis=1) * len(self.right) + squared(vectors[:, half:], self.right).argmin(axis=1)

    def walk(self, vector: np.ndarray) -> Iterator[int]:
        """All cells, nearest sum of centroid distances first."""
        half = self.left.shape[1]
        a, b = squared(vector[None, :half], self.left)[0], squared(vector[None, half:], self.right)[0]
        by_a, by_b = np.argsort(a, kind="stable"), np.argsort(b, kind="stable")
        heap = [(a[by_a[0]] + b[by_b[0]], 0, 0)]
        while heap:
            _, i, j = heapq.heappop(heap)
            yield int(by_a[i]) * len(self.right) + int(by_b[j])
            if j + 1 < len(b):
                heapq.heappush(heap, (a[by_a[i]] + b[by_b[j + 1]], i, j + 1))
            if j == 0 and i + 1 < len(a):
                heapq.heappush(heap, (a[by_a[i + 1]] + b[by_b[0]], i + 1, 0))

    def visit(self, vector: np.ndarray, rows: int) -> list[int]:
        """The first cells of the walk that hold ``rows`` rows or more; empty ones are left out."""
        found, held = [], 0
        for cell in self.walk(vector):
            if held >= rows:
                break
            if self.sizes[cell]:
                found.append(cell)
                held += self.sizes[cell]
        return found


def needed_share(index: MultiIndex, sample: np.ndarray, k: int, recall: float) -> float:
    """Share of the rows that queries must see so that ``recall`` of their true neighbours in ``sample`` are among them."""
    cells = index.cells(sample)
    inside = np.bincount(cells, minlength=len(index.sizes))
    shares = []
    for q in range(0, len(sample), max(1, len(sample) // SAMPLE_QUERIES)):
        order = np.fromiter(index.walk(sample[q]), np.int64)
        before = np.empty(len(order))
        before[order] = np.cumsum(inside[order]) - inside[order]
        near = np.argsort(squared(sample[q:q + 1], sample)[0], kind="stable")
        shares.extend(before[cells[near[near != q][:k]]] / len(sample))
    return float(np.quantile(shares, recall)) + 1 / len(sample) if shares else 1.0


def _matrix(vectors: pd.Series) -> np.ndarray:
    return np.stack(vectors.to_numpy()).astype(np.float64)


def _nearest(k: int):
    def run(key, queries: pd.DataFrame, entries: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(queries) and len(entries):
            entries = entries.sort_values("vec_id")
            ids, cells, vectors = entries["vec_id"].to_numpy(), entries["cell"].to_numpy(), _matrix(entries["vector"])
            for start in range(0, len(queries), 256):
                part = queries.iloc[start:start + 256]
                wanted = _matrix(part["vector"])
                rough = squared(wanted, vectors)
                slack = 1e-9 * (1 + (wanted * wanted).sum(axis=1) + (vectors * vectors).sum(axis=1).max())
                for row, (query, own) in enumerate(zip(part["query_id"], part["cells"])):
                    near = np.where(np.isin(cells, own) & (ids != query), rough[row], np.inf)
                    bound = np.partition(near, k - 1)[k - 1] if len(near) > k else np.inf
                    close = np.flatnonzero((near <= bound + slack[row]) & np.isfinite(near))
                    exact = np.sqrt(((vectors[close] - wanted[row]) ** 2).sum(axis=1))
                    best = np.argsort(exact, kind="stable")[:k]
                    out.append(pd.DataFrame({"query_id": query, "vec_id": ids[close[best]], "score": exact[best]}))
        return pd.concat(out) if out else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
    return run


def usable(vectors: DataFrame) -> DataFrame:
    """``vec_id, vector`` in double precision, of vectors that are finite throughout and not zero; one for each id."""
    number = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    vector = F.transform("embedding", lambda x: x.cast("double"))
    return (vectors.select(F.col("vec_id").cast("long").alias("vec_id"), vector.alias("vector"))
            .where("vec_id IS NOT NULL AND vector IS NOT NULL")
            .where(F.forall("vector", number) & F.exists("vector", lambda x: x != 0))
            .groupBy("vec_id").agg(F.min("vector").alias("vector")))


def nearest_neighbours(vectors: DataFrame, is_query: Column, k: int = 10, recall: float = RECALL) -> DataFrame:
    """The ``k`` nearest other rows of each query: ``query_id, rank, vec_id, score``, by Euclidean distance.

    ``is_query`` selects queries by ``vec_id``. The centroids and the share of rows to visit come from about SAMPLE_ROWS
    rows; every row is indexed. Distances are exact, and ties go to the smaller id. Vectors that are null or zero, or hold
    null or non-finite numbers, take no part. An id that repeats counts once, with its smallest vector. All vectors have one length.
    """
    rows = saved(usable(vectors), "multi_index")
    n = rows.count()
    spark = rows.sparkSession
    if n < 2:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    chosen = F.pmod(F.xxhash64("vec_id"), F.lit(1_000_000)) < math.ceil(min(1.0, SAMPLE_ROWS / n) * 1_000_000)
    sample = _matrix(rows.where(chosen).select("vector").limit(2 * SAMPLE_ROWS).toPandas()["vector"]) if n > 20 else _matrix(rows.toPandas()["vector"])
    half = (sample.shape[1] + 1) // 2
    centroids = max(1, min(MAX_CENTROIDS, math.isqrt(n // 16), len(sample)))
    index = MultiIndex(kmeans(sample[:, :half], centroids), kmeans(sample[:, half:], centroids))
    share = needed_share(index, sample, k, recall)

    @F.pandas_udf("long")
    def cell_of(vector: pd.Series) -> pd.Series:
        return pd.Series(index.cells(_matrix(vector)))

    placed = saved(rows.withColumn("cell", cell_of("vector")), "multi_index")
    sizes = placed.groupBy("cell").count().toPandas()
    index.sizes[sizes["cell"].to_numpy()] = sizes["count"].to_numpy()
    target = max(k + 1, math.ceil(share * n))

    # Neighbouring cells share a block; a cell of many rows is dealt to several blocks of its own.
    first = np.cumsum(index.sizes) - index.sizes
    block, parts = first // BLOCK_ROWS * (1 << 20), np.maximum(1, -(-index.sizes // BLOCK_ROWS))
    by_cell = spark.createDataFrame(pd.DataFrame({"cell": np.arange(len(block)), "block": block, "parts": parts}))
    entries = (placed.join(by_cell, "cell")
               .withColumn("block", F.col("block") + F.when(F.col("parts") > 1, F.col("cell") * 0 + 1 + F.pmod(F.xxhash64("vec_id"), "parts")).otherwise(0)))

    @F.pandas_udf("array<long>")
    def visited(vector: pd.Series) -> pd.Series:
        return pd.Series([index.visit(v, target) for v in _matrix(vector)])

    asked = (rows.where(is_query).select(F.col("vec_id").alias("query_id"), "vector", F.explode(visited("vector")).alias("cell"))
             .join(by_cell, "cell")
             .withColumn("block", F.explode(F.when(F.col("parts") > 1, F.transform(F.sequence(F.lit(1).cast("long"), "parts"), lambda p: F.col("block") + p))
                                            .otherwise(F.array("block"))))
             .groupBy("query_id", "block").agg(F.first("vector").alias("vector"), F.collect_set("cell").alias("cells")))
    found = (asked.groupBy("block").cogroup(entries.groupBy("block"))
             .applyInPandas(_nearest(k), "query_id long, vec_id long, score double"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", F.col("rank").cast("int").alias("rank"), "vec_id", "score")
