"""Documents drawn so that the sample resembles a target text collection (importance resampling).

Words, or runs of words, are hashed into buckets and counted over all documents and all target texts. A bucket's gain is the
logarithm of how much more often the target uses it. A document weighs the mean gain of its words; Gumbel noise turns the
weights into draws without replacement, and the highest scores win. The lowest winning score is found by medians, without a sort of all.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from cartwheel.llm.selection import kth_key, with_places
from cartwheel.llm.storage import saved
from cartwheel.llm.words import ALPHANUMERIC

#: Separators become spaces and A-Z lower case, byte by byte.
_BREAKS = bytes(32 if not code else byte + 32 if 65 <= byte <= 90 else byte for byte, code in enumerate(ALPHANUMERIC.tolist()))
LAST_ID = (1 << 63) - 1


def feature_buckets(text: bytes | None, runs: int, buckets: int) -> tuple[np.ndarray, int]:
    """Buckets of all runs of 1 to ``runs`` words in ``text``, and its number of words."""
    words = (text or b"").translate(_BREAKS).split()
    found = [zlib.crc32(w) for w in words]
    for n in range(2, runs + 1):
        found += [zlib.crc32(b" ".join(words[i:i + n])) for i in range(len(words) - n + 1)]
    return np.array(found, dtype=np.int64) % buckets, len(words)


def _counts(runs: int, buckets: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, dtype=np.int64)
        for batch in batches:
            for text in batch.column("text").to_pylist():
                total += np.bincount(feature_buckets(text, runs, buckets)[0], minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "n"])
    return run


def bucket_counts(texts: DataFrame, runs: int, buckets: int) -> list[int]:
    """How often each bucket occurs in all of ``texts``; every task adds up its own first."""
    found = texts.select(F.col("text").cast("binary").alias("text")).mapInArrow(_counts(runs, buckets), "bucket long, n long")
    total = [0] * buckets
    for row in found.groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        total[row.bucket] = row.n
    return total


def bucket_gains(corpus: list[int], target: list[int]) -> np.ndarray:
    """Thousandths of the log ratio of target to corpus frequency, each count raised by one, rounded down."""
    all_corpus, all_target, n = sum(corpus), sum(target), len(corpus)
    return np.array([math.floor(1000 * math.log((t + 1) * (all_corpus + n) / ((s + 1) * (all_target + n))))
                     for s, t in zip(corpus, target)], dtype=np.int64)


def _weights(gains: np.ndarray, runs: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in batch.column("text").to_pylist():
                found, n_words = feature_buckets(text, runs, len(gains))
                rows.append((n_words, len(found), int(gains[found].sum()) // len(found) if len(found) else 0))
            columns = [pa.array(c, pa.int64()) for c in zip(*rows)] or [pa.array([], pa.int64())] * 3
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], ["doc_id", "n_words", "n_features", "weight"])
    return run


def sample_like_target(documents: DataFrame, target: DataFrame, percent: int = 10, min_words: int = 20, runs: int = 1,
                       buckets: int = 10_000, seed: int = 2024) -> DataFrame:
    """Weight, score and place in the sample of each document: ``doc_id, n_features, weight, score, rank``.

    Of the documents with at least ``min_words`` words, the ``percent`` with the highest scores are drawn and ranked from 1, ties by
    the smaller ``doc_id``, null last; the others have no rank. ``target`` needs a column ``text``. Null and empty texts have no words and weigh 0.
    The noise in a score depends on ``seed`` and the id only, so reruns agree; repeated rows are documents of their own. Other columns are ignored.
    """
    gains = bucket_gains(bucket_counts(documents, runs, buckets), bucket_counts(target, runs, buckets))
    weighed = (documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
               .mapInArrow(_weights(gains, runs), "doc_id long, n_words long, n_features long, weight long"))
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))).cast("binary"), 256)
    chance = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296
    scored = saved(weighed.withColumn("score", F.col("weight") + F.floor(-1000 * F.log(-F.log(chance))))
                   .withColumn("key", -F.col("score")).withColumn("id", F.coalesce("doc_id", F.lit(LAST_ID))), "target_sampling")
    long_enough = F.col("n_words") >= min_words
    wanted = scored.where(long_enough).count() * percent // 100
    last = kth_key(scored.where(long_enough), wanted)
    drawn = F.lit(False) if last is None else long_enough & ((F.col("key") < last[0]) | ((F.col("key") == last[0]) & (F.col("id") <= last[1])))
    ranked = with_places(scored.where(drawn), [F.col("key"), F.col("id")], "rank")
    # Copies of one row can share the last place; only as many as wanted are drawn.
    ranked = ranked.withColumn("rank", F.when(F.col("rank") <= wanted, F.col("rank")))
    others = scored.where(~drawn).withColumn("rank", F.lit(None).cast("long"))
    return ranked.unionByName(others).select("doc_id", "n_features", "weight", "score", "rank")
