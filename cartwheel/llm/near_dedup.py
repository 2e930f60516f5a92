"""Near-duplicate documents by SuperMinHash, banding, exact verification and connected components.

1. Each text becomes a set of word shingles with a SuperMinHash signature. Equal sets collapse to
   one representative first, so a text copied a million times costs one row from here on.
2. Representatives that share all slots of a band meet in a bucket. In each bucket, members are
   compared with a few leaders by signature alone. That splits a bucket into families without
   comparing all of its pairs, and drops chance meetings.
3. Families are connected into clusters. Only their texts are turned into shingles again. Every pair
   inside a cluster is then checked on the full sets, as products of 0/1 matrices over blocks of
   documents; a block pair reports a spanning forest of its links, never the pairs.
4. Components of the verified links are the near-duplicate groups; the smallest id stays.

With 30 bands of 5 slots, a pair at a similarity of 0.8 misses all bands once in 150,000.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from cartwheel.llm.components import components
from cartwheel.llm.storage import broadcast_if_small, saved
from cartwheel.llm.streams import group_bounds, packed, whole_groups
from cartwheel.llm.superminhash import signatures
from cartwheel.llm.words import SPACED, chunks, mix, word_hashes

BANDS, BAND_SLOTS, SLOTS = 30, 5, 151
#: Signature agreement that puts two members of a bucket into one family; far below any threshold in use.
FAMILY_AGREEMENT = 0.5
BLOCK_DOCUMENTS, BLOCK_SHINGLES = 512, 1 << 20
BUCKET_ROWS = 20_000


def shingle_sets(texts: list[bytes], words: int) -> list[np.ndarray]:
    """Sorted distinct hashes of each text's runs of ``words`` words; a shorter text is one run."""
    hashes, bounds = word_hashes(texts, SPACED)
    runs = np.zeros(len(hashes), dtype=np.uint64)
    for k in range(words):
        runs[:len(hashes) - k] = runs[:len(hashes) - k] * np.uint64(0x9E3779B97F4A7C15) + hashes[k:]
    runs = mix(runs)
    sets = []
    for start, end in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        if end - start >= words:
            own = np.sort(runs[start:end - words + 1])
            sets.append(own[np.concatenate([[True], own[1:] != own[:-1]])])
        else:
            whole = sum(int(h) * (2 * k + 3) for k, h in enumerate(hashes[start:end])) % (1 << 64)
            sets.append(np.array([whole] if end > start else [], dtype=np.uint64))
    return sets


def _describe(words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, texts = batch.column(0), batch.column(1).to_pylist()
            for first, held in chunks(texts):
                sets = shingle_sets(held, words)
                sizes = np.array([len(s) for s in sets])
                elements = np.concatenate(sets)
                sig = signatures(elements, np.repeat(np.arange(len(sets)), sizes), len(sets), SLOTS)
                bands = np.zeros((len(sets), BANDS), dtype=np.uint64)
                for slot in range(BAND_SLOTS):
                    bands = mix(bands + sig[:, slot:BANDS * BAND_SLOTS:BAND_SLOTS].astype(np.uint64)
                                + np.arange(BANDS, dtype=np.uint64))
                sums = np.concatenate([[np.uint64(0)], np.cumsum(mix(elements), dtype=np.uint64)])
                ends = np.cumsum(sizes)
                keys = sums[ends] - sums[ends - sizes]
                lists = pa.ListArray.from_arrays(np.arange(len(sets) + 1, dtype=np.int32) * BANDS,
                                                 bands.ravel().view(np.int64))
                yield pa.RecordBatch.from_arrays(
                    [ids.slice(first, len(held)), pa.array(sizes), pa.array(keys.view(np.int64)), lists,
                     packed(list(sig.astype(np.uint8)))], ["doc_id", "n_shingles", "set_key", "bands", "sketch"])
    return run


def _families(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links from each bucket's members to the first earlier leader that they resemble."""
    for table in whole_groups(batches, "bucket"):
        nodes = table.column("node").to_numpy()
        owner = np.repeat(*(lambda b: (b[:-1], np.diff(b)))(group_bounds(table.column("bucket").to_numpy())))
        sketch = np.frombuffer(b"".join(table.column("sketch").to_pylist()), np.uint8).reshape(-1, SLOTS)
        left, a, b = np.arange(len(nodes)), [], []
        while len(left):
            starts = group_bounds(owner[left])
            leader = np.repeat(left[starts[:-1]], np.diff(starts))
            alike = (sketch[left] == sketch[leader]).mean(axis=1) >= FAMILY_AGREEMENT
            linked = alike & (left != leader)
            a.append(nodes[left[linked]])
            b.append(nodes[leader[linked]])
            left = left[~alike]
        yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(a)), pa.array(np.concatenate(b))], ["a", "b"])


def _sets(words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, held in chunks(batch.column("text").to_pylist()):
                part = batch.slice(first, len(held))
                yield pa.RecordBatch.from_arrays(
                    [part.column("node"), part.column("cluster"), packed(shingle_sets(held, words))],
                    ["node", "cluster", "shingles"])
    return run


def similar_pairs(sets: list[np.ndarray], percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Index pairs whose sets have ``100 * intersection >= percent * union``, by matrix products."""
    sizes = np.array([len(s) for s in sets])
    values, column, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    row = np.repeat(np.arange(len(sets)), sizes)
    shared = counts[column] > 1
    row, column = row[shared], (np.cumsum(counts > 1) - 1)[column[shared]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    common = np.zeros((len(sets), len(sets)), dtype=np.float64)
    width = 4096
    edges = np.searchsorted(column, np.arange(0, (column[-1] if len(column) else 0) + width + 1, width))
    for k, (start, end) in enumerate(zip(edges[:-1], edges[1:])):
        part = np.zeros((len(sets), width), dtype=np.float32)
        part[row[start:end], column[start:end] - k * width] = 1
        common += part @ part.T
    union = sizes[:, None] + sizes[None, :] - common
    return np.nonzero(np.triu(100 * common >= percent * union, 1))


def _forest(n: int, a: np.ndarray, b: np.ndarray) -> tuple[list[int], list[int]]:
    """A spanning forest of the links: the same components from fewer than ``n`` of them."""
    parent = list(range(n))

    def root(x: int) -> int:
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for x, y in zip(a.tolist(), b.tolist()):
        x, y = sorted((root(x), root(y)))
        parent[y] = x
    joined = [x for x in range(n) if root(x) != x]
    return joined, [root(x) for x in joined]


def _verify(percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "task"):
            nodes = table.column("node").to_numpy()
            sets = [np.frombuffer(x, np.uint64) for x in table.column("shingles").to_pylist()]
            bounds, out = group_bounds(table.column("task").to_numpy()), ([], [])
            for start, end in zip(bounds[:-1], bounds[1:]):
                if end - start > 1:
                    joined, roots = _forest(end - start, *similar_pairs(sets[start:end], percent))
                    out[0].append(nodes[start:end][joined])
                    out[1].append(nodes[start:end][roots])
            if out[0]:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in out], ["a", "b"])
    return run


def _candidates(described: DataFrame) -> DataFrame:
    """Representatives in clusters of possible near copies: ``(node, cluster)``."""
    nodes = described.select(F.col("doc_id").alias("node"), "bands", "sketch")
    members = nodes.select("node", F.explode("bands").alias("bucket"))
    buckets = (members.groupBy("bucket").agg(F.count(F.lit(1)).alias("n"), F.min("node").alias("anchor"))
               .where("n > 1").withColumn("parts", F.ceil(F.col("n") / BUCKET_ROWS)))
    # A very large bucket is dealt to several tasks; its anchor goes to each, so that the parts stay connected.
    met = (members.join(buckets, "bucket")
           .withColumn("part", F.when(F.col("node") == F.col("anchor"), F.sequence(F.lit(0).cast("long"), F.col("parts") - 1))
                       .otherwise(F.array(F.pmod(F.xxhash64("node"), "parts"))))
           .select("node", F.explode("part").alias("part"), "bucket"))
    placed = (met.select("node", F.xxhash64("bucket", "part").alias("bucket"))
              .join(nodes.select("node", "sketch"), "node"))
    links = (placed.repartition("bucket").sortWithinPartitions("bucket", F.xxhash64("node", "bucket"))
             .mapInArrow(_families, "a long, b long"))
    return components(links).select("node", F.col("root").alias("cluster"))


def near_duplicates(documents: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Near-duplicate groups: ``doc_id, n_shingles, component_id, kept``, a row for each document.

    Two documents are linked if their sets of ``words``-word shingles (ASCII case ignored) share at
    least ``percent`` per cent of their union. ``component_id`` is the smallest id reachable and
    ``kept`` marks its document. A text of fewer words is one shingle. Null and blank texts have no
    shingles and stay on their own. Rows that repeat an id are one document to the links, each with
    its own ``n_shingles``. A row without an id has a null ``component_id`` and is kept. Other columns are ignored.
    """
    described = saved(documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
                      .mapInArrow(_describe(words), "doc_id long, n_shingles long, set_key long, bands array<long>, sketch binary"),
                      "near_dedup")
    filled = described.where("n_shingles > 0 AND doc_id IS NOT NULL")
    groups = saved(filled.groupBy("set_key", "n_shingles").agg(F.min("doc_id").alias("node")), "near_dedup")
    first = filled.join(groups.select("set_key", "n_shingles", F.col("node").alias("doc_id")),
                        ["set_key", "n_shingles", "doc_id"], "left_semi").dropDuplicates(["doc_id", "set_key"])
    clusters = saved(_candidates(first), "near_dedup")

    shape = (clusters.join(first.select(F.col("doc_id").alias("node"), F.col("n_shingles").alias("n")), "node")
             .groupBy("cluster").agg(F.greatest(F.ceil(F.count(F.lit(1)) / BLOCK_DOCUMENTS),
                                                F.ceil(F.sum("n") / BLOCK_SHINGLES)).alias("blocks")))
    texts = (documents.select(F.col("doc_id").cast("long").alias("node"), F.col("text").cast("binary").alias("text"))
             .join(broadcast_if_small(clusters), "node").mapInArrow(_sets(words), "node long, cluster long, shingles binary"))
    block = F.pmod(F.xxhash64("node"), "blocks")
    tasks = (texts.join(shape, "cluster").withColumn("block", block)
             .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
             .select("node", "shingles", F.xxhash64("cluster", F.least("block", "other"), F.greatest("block", "other")).alias("task")))
    links = (tasks.repartition("task").sortWithinPartitions("task").mapInArrow(_verify(percent), "a long, b long"))
    same_id = filled.join(groups, ["set_key", "n_shingles"]).select(F.col("doc_id").alias("a"), F.col("node").alias("b"))
    roots = components(links.unionByName(same_id))
    out = described.join(roots, described["doc_id"] == roots["node"], "left")
    component = F.coalesce("root", "doc_id")
    return out.select("doc_id", "n_shingles", component.alias("component_id"),
                      F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept"))
