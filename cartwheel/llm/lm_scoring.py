"""Bigram language-model scores of documents, from word shards that never leave their task.

The chance of a word ``w`` after a word ``h`` is ``(count(h, w) + prior * P(w)) / (count(h) + prior)``, where ``P`` is the
word's smoothed share of all training tokens. The numerator needs counts of ``w`` alone, and the denominator counts of ``h``. So all
tokens are dealt out once by their word: each shard counts its words and pairs, compiles them into
a compact trie, looks up all of its tokens there, and returns one partial sum for each document.

A first pass counts tokens and finds words with a large share of them, and a second counts those words in full. Such words are
spread over all shards by the word before them, and every shard gets their counts.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, functions as F

from cartwheel.llm.ngram_trie import NgramTrie
from cartwheel.llm.storage import saved
from cartwheel.llm.words import SPACED, chunks, mix, word_hashes

START, END = np.uint64(1), np.uint64(2)
PRIOR = 50.0
SHARDS, SHARD_TOKENS = 64, 2_000_000
#: A word with this share of all tokens is spread over the shards; there are at most 500 of them.
HOT_SHARE = 0.002
REGISTERS = 1 << 14
PART_BYTES = 8 << 20


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray, np.ndarray]]:
    """Slices of about PART_BYTES of text with their tokens, the token before each, and each token's row."""
    for batch in batches:
        texts = batch.column("text").to_pylist()
        first, size = 0, 0
        for k, text in enumerate(texts):
            size += len(text)
            if size < PART_BYTES and k + 1 < len(texts):
                continue
            held = texts[first:k + 1]
            found = [word_hashes(some, SPACED) for _, some in chunks(held)]
            hashes = np.concatenate([h for h, _ in found])
            bounds = np.concatenate([[0], np.cumsum(np.concatenate([np.diff(b) for _, b in found]))])
            ends = bounds[1:] + np.arange(len(held))
            tokens = np.empty(len(hashes) + len(held), dtype=np.uint64)
            is_end = np.zeros(len(tokens), dtype=bool)
            is_end[ends] = True
            tokens[is_end], tokens[~is_end] = END, hashes
            before = np.concatenate([[START], tokens[:-1]])
            before[before == END] = START
            yield batch.slice(first, len(held)), tokens, before, np.repeat(np.arange(len(held)), np.diff(bounds) + 1)
            first, size = k + 1, 0


def _survey(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Training tokens (kind 0), words common in a slice (1), and registers that estimate the distinct words (2)."""
    registers, total = np.zeros(REGISTERS, dtype=np.int64), 0
    for rows, tokens, _, owner in _parts(batches):
        words, counts = np.unique(tokens[rows.column("train").to_numpy(zero_copy_only=False)[owner]], return_counts=True)
        total += int(counts.sum())
        spread = mix(words)
        rest = (spread >> np.uint64(14)).astype(np.float64) + 1
        np.maximum.at(registers, (spread & np.uint64(REGISTERS - 1)).astype(np.int64), np.maximum(51 - np.frexp(rest)[1], 1))
        common = counts >= HOT_SHARE * counts.sum()
        yield _table(kind=np.full(common.sum(), 1), key=words[common].view(np.int64), value=counts[common])
    yield _table(kind=np.array([0]), key=np.array([0]), value=np.array([total]))
    yield _table(kind=np.full(REGISTERS, 2), key=np.arange(REGISTERS), value=registers)


def _table(**columns: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c) for c in columns.values()], list(columns))


def _distinct(registers: np.ndarray) -> float:
    """HyperLogLog estimate (Flajolet et al. 2007) with linear counting for small sets."""
    m = len(registers)
    estimate = 0.7213 / (1 + 1.079 / m) * m * m / np.sum(2.0 ** -registers)
    empty = int((registers == 0).sum())
    return m * math.log(m / empty) if estimate <= 2.5 * m and empty else float(estimate)


def _hot_counts(hot: np.ndarray):
    """How often each word of ``hot`` stands in the training texts of a task."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(hot), dtype=np.int64)
        for _, tokens, _, _ in _parts(batches):
            place = np.minimum(np.searchsorted(hot, tokens), len(hot) - 1)
            counts += np.bincount(place[hot[place] == tokens], minlength=len(hot))
        yield _table(place=np.arange(len(hot)), held=counts)
    return run


def _deal(shards: int, hot: np.ndarray):
    """One row for each slice and shard with tokens of it: these as packed arrays, sorted by word."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, tokens, before, owner in _parts(batches):
            train = rows.column("train").to_numpy(zero_copy_only=False)
            ids = rows.column("doc_id").fill_null(0).to_numpy().astype(np.int64)
            version = np.array([(xxhash.xxh32_intdigest(t) >> 1) for t in rows.column("text").to_pylist()], dtype=np.int64)
            version = np.where(rows.column("doc_id").is_null().to_numpy(zero_copy_only=False), -1 - version, version)
            place = np.searchsorted(hot, tokens)
            is_hot = hot[np.minimum(place, len(hot) - 1)] == tokens if len(hot) else np.zeros(len(tokens), bool)
            shard = (mix(np.where(is_hot, before, tokens)) >> np.uint64(33)).astype(np.int64) % shards
            context = (mix(before) >> np.uint64(32)).astype(np.uint32)
            order = np.lexsort((tokens, shard))
            for own in np.split(order, np.flatnonzero(np.diff(shard[order])) + 1):
                words, counts = np.unique(tokens[own], return_counts=True)
                docs, doc = np.unique(owner[own], return_inverse=True)
                packed = [words, counts.astype(np.uint32), context[own], doc.astype(np.uint16 if len(docs) <= 1 << 16 else np.uint32),
                          ids[docs], version[docs].astype(np.int64), train[docs]]
                yield pa.RecordBatch.from_arrays([pa.array([int(shard[own[0]])]), *(pa.array([x.tobytes()], pa.binary()) for x in packed)], FIELDS)
    return run


FIELDS = ["shard", "words", "counts", "contexts", "docs", "ids", "versions", "train"]
DEALT = "shard long, " + ", ".join(f"{name} binary" for name in FIELDS[1:])


def _score(hot: np.ndarray, hot_counts: np.ndarray, unit: float, prior: float):
    def run(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
        def read(name: str, kind) -> list[np.ndarray]:
            return [np.frombuffer(x, kind) for x in rows.column(name).to_pylist()]

        ids, contexts = read("ids", np.int64), np.concatenate(read("contexts", np.uint32))
        first = np.cumsum([0, *map(len, ids)])
        docs = np.concatenate([np.frombuffer(x, np.uint16 if len(i) <= 1 << 16 else np.uint32) + start
                               for x, i, start in zip(rows.column("docs").to_pylist(), ids, first)])
        train = np.concatenate(read("train", np.bool_))
        words, word = np.unique(np.repeat(np.concatenate(read("words", np.uint64)), np.concatenate(read("counts", np.uint32))),
                                return_inverse=True)
        pairs, pair = np.unique(word.astype(np.uint64) << np.uint64(32) | contexts, return_inverse=True)
        learnt = train[docs]
        counts = np.bincount(word[learnt], minlength=len(words))
        if len(hot):
            place = np.minimum(np.searchsorted(hot, words), len(hot) - 1)
            shared = hot[place] == words
            counts[shared] = hot_counts[place[shared]]
        pair_counts = np.bincount(pair[learnt], minlength=len(pairs))

        known, met = counts > 0, pair_counts > 0
        number = (np.cumsum(known) - 1).astype(np.uint64)
        owner = (pairs >> np.uint64(32)).astype(np.int64)
        context = pairs & np.uint64(0xFFFFFFFF)
        trie = NgramTrie(words[known], counts[known], number[owner[met]] << np.uint64(32) | context[met], pair_counts[met], unit)
        after = np.where(words == END, 0.0, -np.log10(counts + prior))
        score = trie.weights(words, owner, context)[pair] + after[word]

        total = lambda weights=None: np.bincount(docs, weights, minlength=first[-1])
        own = known & ~np.isin(words, hot)
        ids, versions = np.concatenate(ids), np.concatenate(read("versions", np.int64))
        out = {"doc_id": [*ids, 0], "version": [*versions, None], "rows": [*total(words[word] == END).astype(np.int64), 0],
               "n_tokens": [*total(), 0], "n_known": [*total(known[word]).astype(np.int64), int(own.sum())],
               "base": [*total(np.log10(counts + 1.0)[word]), 0.0], "score": [*total(score), 0.0]}
        return pa.table({k: pa.array(v, pa.float64() if k in ("base", "score") else pa.int64()) for k, v in out.items()})
    return run


def lm_scores(documents: DataFrame, train: Column, prior: float = PRIOR) -> DataFrame:
    """Log probabilities of all documents under a bigram model of those where ``train`` holds.

    Returns ``doc_id, n_tokens, n_known, train_tokens, base_score, score`` with a row for each document. Tokens are
    words between white space in ASCII lower case, and one end for each text; a null text has the end alone. ``base_score`` is the add-one unigram
    score, exact; ``score`` is the bigram model's, from probabilities in 16 bits. ``train`` that is null counts as true. Repeated
    rows are scored alike. Without training documents all scores are those of one unknown word.
    """
    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("text"), F.lit("")).cast("binary").alias("text"),
                            F.coalesce(train, F.lit(True)).alias("train"))
    survey = (rows.mapInArrow(_survey, "kind long, key long, value long").groupBy("kind", "key")
              .agg(F.sum("value").alias("total"), F.max("value").alias("most")).toPandas())
    by_kind = {k: survey[survey["kind"] == k] for k in range(3)}
    tokens = int(by_kind[0]["total"].sum())
    vocabulary = _distinct(by_kind[2]["most"].to_numpy()) if tokens else 0.0
    common = by_kind[1][by_kind[1]["total"] >= HOT_SHARE * tokens]
    hot = np.sort(common["key"].to_numpy(dtype=np.int64).view(np.uint64))
    shards = max(SHARDS, math.ceil(tokens / SHARD_TOKENS))
    hot_counts = np.zeros(len(hot), dtype=np.int64)
    if len(hot):
        held = rows.where("train").mapInArrow(_hot_counts(hot), "place long, held long").groupBy("place").agg(F.sum("held").alias("held")).toPandas()
        hot_counts[held["place"]] = held["held"]

    unit = prior / (tokens + vocabulary + 1)
    partial = (rows.mapInArrow(_deal(shards, hot), DEALT).groupBy("shard")
               .applyInArrow(_score(hot, hot_counts, unit, prior), "doc_id long, version long, rows long, n_tokens long, n_known long, base double, score double"))
    sums = saved(partial.groupBy("doc_id", "version").agg(*[F.sum(c).alias(c) for c in ("rows", "n_tokens", "n_known", "base", "score")]), "lm_scoring")
    distinct = (sums.where("version IS NULL").agg(F.sum("n_known")).first()[0] or 0) + len(hot)
    first_words = rows.where("train").count()
    each = {c: F.col(c) / F.col("rows") for c in ("n_tokens", "n_known", "base", "score")}
    doc_id = F.when(F.col("version") >= 0, F.col("doc_id"))
    return (sums.where("version IS NOT NULL").withColumn("copy", F.explode(F.sequence(F.lit(1).cast("long"), F.col("rows"))))
            .select(doc_id.alias("doc_id"), each["n_tokens"].cast("long").alias("n_tokens"), each["n_known"].cast("long").alias("n_known"),
                    F.lit(tokens).cast("long").alias("train_tokens"),
                    (each["base"] - each["n_tokens"] * math.log10(tokens + distinct + 1)).alias("base_score"),
                    (each["score"] - math.log10(first_words + prior)).alias("score")))
