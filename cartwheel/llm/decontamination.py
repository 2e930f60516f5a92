"""Benchmark passages in training documents, found with one FM-index for each shard of documents.

A shard is one Arrow batch. Words that no benchmark item holds cannot be part of a match, so the index covers only the runs
of benchmark words that are long enough for the shortest phrase; this changes no result. All phrases are then searched
backwards at once, and their places are merged into spans of hit words.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F, types as T

from cartwheel.llm.fm_index import FmIndex
from cartwheel.llm.storage import saved
from cartwheel.llm.words import ALPHANUMERIC, chunks, mix, word_hashes

#: Benchmark text that one pass holds in memory; larger benchmarks take more passes.
BLOCK_BYTES = 8 << 20
#: Passes that run in one stage, each in a Python worker of its own; then the documents are written and read again.
STAGE_PASSES = 4
#: Phrases that are searched at once.
SEARCHED = 1 << 16
SPAN = T.ArrayType(T.StructType([T.StructField("start", T.LongType()), T.StructField("end", T.LongType())]))
ADDED = {"n_words": T.LongType(), "spans": SPAN, "items": T.ArrayType(T.StringType())}


@dataclass
class Windows:
    """Distinct phrases of ``size`` words: where each first starts in the benchmark, and the items that hold it.

    The holders of phrase ``k`` are ``holders[bounds[k]:bounds[k + 1]]``, as places in the list of items.
    """

    size: int
    starts: np.ndarray
    bounds: np.ndarray
    holders: np.ndarray


@dataclass
class Phrases:
    """Benchmark texts as one sequence of word numbers, and the distinct phrases in it by their length."""

    vocabulary: np.ndarray
    words: np.ndarray
    items: list[str]
    windows: list[Windows]

    @classmethod
    def of(cls, rows: list[tuple[str, bytes]], window: int) -> "Phrases":
        found = [word_hashes(held, ALPHANUMERIC) for _, held in chunks([text for _, text in rows])]
        hashes = np.concatenate([np.zeros(0, np.uint64), *(h for h, _ in found)])
        counts = np.concatenate([np.zeros(0, np.int64), *(np.diff(b) for _, b in found)])
        first, sizes = np.cumsum(counts) - counts, np.minimum(counts, window)
        windows = []
        for size in np.unique(sizes[sizes > 0]).tolist():
            own = np.flatnonzero(sizes == size)
            held = counts[own] - size + 1
            item = np.repeat(own, held)
            starts = np.arange(len(item)) - np.repeat(np.cumsum(held) - held, held) + first[item]
            key = np.zeros(len(starts), dtype=np.uint64)
            for k in range(size):
                key = mix(key + hashes[starts + k])
            order = np.lexsort((item, key))
            key, item, starts = key[order], item[order], starts[order]
            new_key = np.ones(len(key), dtype=bool)
            new_key[1:] = key[1:] != key[:-1]
            new_pair = new_key.copy()
            new_pair[1:] |= item[1:] != item[:-1]
            bounds = np.append(np.flatnonzero(new_key[new_pair]), new_pair.sum())
            windows.append(Windows(size, starts[new_key].astype(np.int32), bounds.astype(np.int32), item[new_pair].astype(np.int32)))
        vocabulary = np.unique(hashes)
        return cls(vocabulary, np.searchsorted(vocabulary, hashes).astype(np.int32), [item for item, _ in rows], windows)


def _benchmark_runs(texts: list[bytes | None], phrases: Phrases) -> tuple[np.ndarray, ...]:
    """Words of each text; then the runs of known words: symbols (1 separates runs), their documents and word places."""
    shortest = min((w.size for w in phrases.windows), default=1)
    counts, parts = [], [(np.zeros(0, np.int64),) * 3]
    for first, held in chunks(texts):
        hashes, bounds = word_hashes(held, ALPHANUMERIC)
        counts.append(np.diff(bounds))
        if not len(phrases.vocabulary):
            continue
        symbol = np.searchsorted(phrases.vocabulary, hashes)
        at = np.flatnonzero(phrases.vocabulary[np.minimum(symbol, len(phrases.vocabulary) - 1)] == hashes)
        doc = np.searchsorted(bounds, at, side="right") - 1
        starts = np.ones(len(at), dtype=bool)
        starts[1:] = (at[1:] != at[:-1] + 1) | (doc[1:] != doc[:-1])
        run = np.cumsum(starts) - 1
        kept = np.bincount(run)[run] >= shortest if len(run) else starts
        at, doc, starts = at[kept], doc[kept], starts[kept]
        place = np.arange(len(at)) + np.cumsum(starts)
        part = [np.full(len(at) + int(starts.sum()), fill, dtype=np.int64) for fill in (1, -1, -1)]
        part[0][place], part[1][place], part[2][place] = symbol[at] + 2, doc + first, at - bounds[doc]
        parts.append(tuple(part))
    return np.concatenate([np.zeros(0, np.int64), *counts]), *(np.concatenate(x) for x in zip(*parts))


def find_phrases(texts: list[bytes | None], phrases: Phrases) -> tuple[np.ndarray, list[list[tuple[int, int]]], list[set[str]]]:
    """For each text: its words, the merged spans ``[start, end)`` of words inside any phrase, and the items found."""
    n_words, symbols, doc, word = _benchmark_runs(texts, phrases)
    spans: list[list[tuple[int, int]]] = [[] for _ in texts]
    items: list[set[str]] = [set() for _ in texts]
    if len(symbols):
        index, change = FmIndex(symbols), np.zeros(len(symbols) + 1, dtype=np.int64)
        for windows, begin in ((w, k) for w in phrases.windows for k in range(0, len(w.starts), SEARCHED)):
            starts = windows.starts[begin:begin + SEARCHED]
            low, high = index.search(phrases.words[starts[:, None] + np.arange(windows.size)].astype(np.int64) + 2)
            which = np.repeat(np.arange(len(low)), high - low)
            rows = np.arange(len(which)) - np.repeat(np.cumsum(high - low) - high + low, high - low) + low[which]
            places = index.locate(rows)
            np.add.at(change, places, 1)
            np.add.at(change, places + windows.size, -1)
            for d, w in set(zip(doc[places].tolist(), (which + begin).tolist())):
                items[d].update(phrases.items[k] for k in windows.holders[windows.bounds[w]:windows.bounds[w + 1]])
        inside = np.concatenate([[False], np.cumsum(change)[:-1] > 0, [False]])
        edges = np.flatnonzero(inside[1:] != inside[:-1])
        for start, end in zip(edges[::2], edges[1::2]):
            spans[doc[start]].append((int(word[start]), int(word[end - 1]) + 1))
    return n_words, spans, items


def merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    out: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out


def _search(phrases: Phrases, schema: T.StructType):
    from pyspark.sql.pandas.types import to_arrow_schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        arrow = to_arrow_schema(schema)
        for batch in batches:
            n_words, spans, items = find_phrases(batch.column("__text").to_pylist(), phrases)
            before = zip(batch.column("spans").to_pylist(), batch.column("items").to_pylist())
            for k, (old, held) in enumerate(before):
                if old:
                    spans[k] = merged(spans[k] + [(s["start"], s["end"]) for s in old])
                    items[k].update(held)
            added = {"n_words": n_words, "spans": [[{"start": a, "end": b} for a, b in s] for s in spans],
                     "items": [sorted(i) for i in items]}
            yield pa.RecordBatch.from_arrays([pa.array(added[f.name], f.type) if f.name in added else batch.column(f.name)
                                              for f in arrow], schema=arrow)
    return run


def find_benchmark_passages(documents: DataFrame, benchmark: DataFrame, window: int = 13) -> DataFrame:
    """``documents`` with ``n_words``, ``spans`` (hit words, end exclusive) and ``items`` (sorted item ids).

    Words are runs of ASCII letters and digits and of all characters beyond ASCII, in ASCII lower case. A document word is
    hit if it lies in an occurrence of ``window`` consecutive words of a benchmark item, or of a whole item with
    fewer words. Null texts have no words, items without words match nothing, and an empty benchmark hits nothing.
    Repeated rows are searched alike. Columns of ``documents`` with the added names are replaced.
    """
    items = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item"), F.col("text").cast("binary").alias("text")).where("text IS NOT NULL").distinct()
    blocks = max(1, math.ceil((items.agg(F.sum(F.length("text"))).first()[0] or 0) / BLOCK_BYTES))
    own = [c for c in documents.columns if c not in ADDED]
    out = documents.select(*own, F.col("text").cast("binary").alias("__text"),
                           *[F.lit(None).cast(kind).alias(name) for name, kind in ADDED.items()])
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == block).collect()
        phrases = Phrases.of([(r["item"], bytes(r["text"])) for r in rows], window)
        out = out.mapInArrow(_search(phrases, out.schema), out.schema)
        if block + 1 < blocks and (block + 1) % STAGE_PASSES == 0:
            out = saved(out, "decontamination")
    return out.drop("__text")


def contamination(documents: DataFrame, benchmark: DataFrame, window: int = 13, percent: int = 5) -> DataFrame:
    """:func:`find_benchmark_passages` with ``n_hit`` words and ``contaminated``: hit, and at least ``percent`` per cent of the words."""
    n_hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return (find_benchmark_passages(documents, benchmark, window).withColumn("n_hit", n_hit)
            .withColumn("contaminated", (F.col("n_hit") > 0) & (100 * F.col("n_hit") >= percent * F.col("n_words"))))
