"""Quality of documents from weak labels: labelling rules, a label model, and a linear scorer.

1. Eight rules measure a text and vote bad, good or nothing. They overlap: each kind of junk is seen by two of them or more.
2. Spark counts how often each combination of votes occurs over all documents. Expectation-maximisation (Dawid and
   Skene 1979) on these few counts estimates how accurate each rule is, and so how likely each combination means junk.
3. These chances label a bounded sample, on which a logistic scorer of hashed character pairs is trained. It
   scores every document, also those on which no rule votes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F, types as T

from cartwheel.llm.words import SPACED, chunks, word_hashes

#: Measures with the bounds of a good vote (at most) and of a bad vote (at least).
RULES = {
    "symbols": (0.05, 0.5),        # #$%&*@^~ for each word
    "doubled_marks": (0.02, 0.3),  # a punctuation mark right after the same mark, for each word
    "exclamations": (0.1, 0.4),    # for each word
    "capitals": (0.2, 0.5),        # share of the ASCII letters
    "bars": (0.02, 0.15),          # for each word
    "lone_marks": (0.05, 0.15),    # marks with white space on both sides, for each word
    "repeats": (0.05, 0.25),       # words equal to the word before, for each word
    "monotony": (0.4, 0.7),        # 1 / (1 + distinct words / sqrt(2 * words))
}
BUCKETS = 1024
SAMPLE_DOCUMENTS = 4000
MIN_WORDS = 5


def _table(members: str) -> np.ndarray:
    table = np.zeros(256, dtype=bool)
    table[list(members.encode())] = True
    return table


SYMBOLS, MARKS = _table("#$%&*@^~"), _table("!\"#$%&'*+,-./:;<=>?@^_|~")
UPPER, LOWER, SPACES = _table("ABCDEFGHIJKLMNOPQRSTUVWXYZ"), _table("abcdefghijklmnopqrstuvwxyz"), _table(" \t\n\x0b\x0c\r")


def measures(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Words of each text, and a row of all rules' measures for each."""
    data = np.frombuffer(b"\n" + b"\n".join(texts) + b"\n", dtype=np.uint8)
    offsets = np.cumsum([1, *(len(t) + 1 for t in texts)])
    per_text = lambda flags: np.add.reduceat(flags, offsets[:-1], dtype=np.int64) if len(texts) else np.zeros(0)
    hashes, bounds = word_hashes(texts, SPACED)
    words = np.diff(bounds)
    marks, spaces = MARKS[data], SPACES[data]
    doubled, lone = np.zeros(len(data), dtype=bool), np.zeros(len(data), dtype=bool)
    doubled[1:] = marks[1:] & (data[1:] == data[:-1])
    lone[1:-1] = marks[1:-1] & spaces[:-2] & spaces[2:]
    repeated = np.concatenate([[0], np.cumsum(hashes[1:] == hashes[:-1]), [0]])[:len(hashes) + 1] if len(hashes) else np.zeros(1)
    repeats = repeated[np.maximum(bounds[1:] - 1, 0)] - repeated[np.minimum(bounds[:-1], np.maximum(bounds[1:] - 1, 0))]
    distinct = np.array([len(np.unique(hashes[a:b])) for a, b in zip(bounds[:-1], bounds[1:])])
    upper, lower = per_text(UPPER[data]), per_text(LOWER[data])
    each = np.maximum(words, 1)
    return words, np.column_stack([
        per_text(SYMBOLS[data]) / each, per_text(doubled) / each, per_text(data == ord("!")) / each, upper / np.maximum(upper + lower, 1),
        per_text(data == ord("|")) / each, per_text(lone) / each, repeats / each, 1 / (1 + distinct / np.sqrt(2 * each))])


def votes(texts: list[bytes]) -> np.ndarray:
    """One number for each text: a digit to base 3 for each rule, 0 no vote, 1 good, 2 bad."""
    words, found = measures(texts)
    bounds = np.array(list(RULES.values()))
    digit = np.where(found >= bounds[:, 1], 2, np.where(found <= bounds[:, 0], 1, 0))
    digit[words < MIN_WORDS] = 0
    return digit @ 3 ** np.arange(len(RULES))


def features(texts: list[bytes]) -> np.ndarray:
    """Square roots of the shares of hashed character pairs and of repeated words in each text."""
    data = np.frombuffer(b"\n".join(texts) + b"\n", dtype=np.uint8).astype(np.uint32)
    sizes = np.array([len(t) + 1 for t in texts])
    owner = np.repeat(np.arange(len(texts)), sizes)
    pair = ((data[:-1] << 8 | data[1:]) * np.uint32(2654435761) >> np.uint32(22)).astype(np.int64) % BUCKETS
    counts = np.bincount(owner[:-1] * BUCKETS + pair, minlength=len(texts) * BUCKETS).reshape(-1, BUCKETS)
    _, found = measures(texts)
    return np.column_stack([np.sqrt(counts / sizes[:, None]), np.sqrt(found[:, -2:]), np.ones(len(texts))]).astype(np.float32)


def junk_chances(patterns: np.ndarray, counts: np.ndarray, rounds: int = 200) -> np.ndarray:
    """Chance that each combination of votes means junk, by expectation-maximisation over its counts."""
    digits = patterns[:, None] // 3 ** np.arange(len(RULES)) % 3
    chance = np.where((digits == 2).any(axis=1), 0.9, 0.05)
    silent = (digits == 0).all(axis=1)
    for _ in range(rounds):
        log_odds = np.zeros(len(patterns))
        weight = np.stack([counts * (1 - chance), counts * chance]) * ~silent + 1e-12
        log_odds += np.log(weight[1].sum() + 1) - np.log(weight[0].sum() + 1)
        for rule in range(len(RULES)):
            tally = np.stack([np.bincount(digits[:, rule], w, minlength=3) for w in weight]) + 0.1
            share = tally / tally.sum(axis=1, keepdims=True)
            log_odds += np.log(share[1] / share[0])[digits[:, rule]]
        chance = 1 / (1 + np.exp(-np.clip(log_odds, -50, 50)))
    return np.where(silent, 0.0, chance)


def fit_scorer(x: np.ndarray, chance: np.ndarray, steps: int = 300, rate: float = 4.0, decay: float = 1e-5) -> np.ndarray:
    """Weights of a logistic model of ``chance``, by accelerated gradient descent; both classes weigh the same."""
    share = np.clip(chance.mean(), 1e-3, 1 - 1e-3)
    weight = ((chance / share + (1 - chance) / (1 - share)) / 2).astype(np.float32)
    chance = chance.astype(np.float32)
    w = previous = np.zeros(x.shape[1], dtype=np.float32)
    for step in range(steps):
        ahead = w + np.float32(step / (step + 3)) * (w - previous)
        error = (1 / (1 + np.exp(-np.clip(x @ ahead, -50, 50))) - chance) * weight
        previous, w = w, ahead - np.float32(rate) * (error @ x / np.float32(len(x)) + np.float32(decay) * ahead)
    return w


def _votes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for _, held in chunks(batch.column(0).to_pylist()):
            pattern, count = np.unique(votes(held), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(pattern), pa.array(count)], ["pattern", "n"])


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for _, held in chunks(batch.column(0).to_pylist()):
            yield pa.RecordBatch.from_arrays([pa.array(votes(held)), pa.array([r.tobytes() for r in features(held)], pa.binary())], ["pattern", "x"])


def _scores(weights: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            junk = [features(held) @ weights for _, held in chunks(batch.column("__text").to_pylist())]
            quality = 1 / (1 + np.exp(np.clip(np.concatenate(junk), -50, 50)))
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(quality.astype(np.float64))], [*batch.schema.names[:-1], "quality"])
    return run


def score_quality(documents: DataFrame, sample_documents: int = SAMPLE_DOCUMENTS) -> DataFrame:
    """``documents`` with ``quality`` from 0 (junk) to 1, learnt from the documents themselves.

    Label statistics cover all documents. The scorer is fitted on about ``sample_documents`` of them, chosen by
    a hash of the text. Null texts and texts without words have a quality of 0; repeated rows score alike. A column named
    ``quality`` is replaced.
    """
    text = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    counted = documents.select(text).mapInArrow(_votes, "pattern long, n long").groupBy("pattern").agg(F.sum("n").alias("n")).toPandas()
    patterns, counts = counted["pattern"].to_numpy(np.int64), counted["n"].to_numpy(np.float64)
    weights = np.zeros(BUCKETS + 3)
    if len(patterns):
        share = min(1.0, sample_documents / counts.sum())
        chosen = F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < int(share * 1_000_000) + 1
        sample = documents.where(chosen).select(text).mapInArrow(_features, "pattern long, x binary").limit(2 * sample_documents).toPandas()
        if len(sample):
            chance = dict(zip(patterns.tolist(), junk_chances(patterns, counts)))
            x = np.frombuffer(b"".join(sample["x"]), np.float32).reshape(len(sample), -1)
            weights = fit_scorer(x, sample["pattern"].map(chance).fillna(0.0).to_numpy())
    own = [c for c in documents.columns if c != "quality"]
    schema = T.StructType([*documents.select(*own).schema, T.StructField("quality", T.DoubleType())])
    scored = documents.select(*own, text.alias("__text")).mapInArrow(_scores(weights), schema)
    return scored.withColumn("quality", F.when(F.col("text").rlike(r"[^\x20\x09-\x0D]"), F.col("quality")).otherwise(0.0))


def keep_good(documents: DataFrame, least: float = 0.3) -> DataFrame:
    """The documents with a quality of ``least`` or more, with their own columns."""
    return score_quality(documents).where(F.col("quality") >= least).select(*documents.columns)
