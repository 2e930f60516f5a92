"""Licence notices in documents, by ordered rules.

A document is scanned only if it holds the keyword of some rule, and then only by the rules whose keyword it holds. A detection
that lies inside one of a higher priority is dropped, so "General Public License version 3" is not reported as plain GPL too.
Three phrases always count, whatever the rules say: they are the floor that later filters rely on.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Iterator
from itertools import accumulate

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from cartwheel.llm.license_rules import Rule, rules
from cartwheel.llm.words import ALPHANUMERIC, chunks, word_hashes

BASE_PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}
_BREAKS = bytes(32 if not code else byte + 32 if 65 <= byte <= 90 else byte for byte, code in enumerate(ALPHANUMERIC.tolist()))


class Scanner:
    """The rules with an automaton of their keywords; built once in each task."""

    def __init__(self, ordered: list[Rule]):
        self.rules = ordered
        self.automaton = ahocorasick.Automaton()
        for word in {k for r in ordered for k in r.keywords} | {"license"}:
            self.automaton.add_word(word, word)
        self.automaton.make_automaton()

    def scan(self, text: bytes) -> tuple[list[int], set[str], set[str], float]:
        """Word places of base phrases, base labels, all labels, and the highest confidence."""
        line = b" ".join(text.translate(_BREAKS).split()).decode(errors="replace")
        keywords = {word for _, word in self.automaton.iter(line)}
        places, base = [], set()
        for phrase, label in BASE_PHRASES.items() if "license" in keywords else ():
            at = word = 0
            for match in re.finditer(rf"(?<![^ ]){phrase}(?![^ ])", line):
                word += line.count(" ", at, match.start())
                at = match.start()
                places.append(word)
                base.add(label)
        labels, score = set(base), 0.6 * bool(base)
        spans: list[tuple[int, int]] = []
        # Starts of the kept spans in order, and how far the spans up to each reach: one of them holds a match if they reach its end.
        starts, reach = [], []
        for rule in self.rules:
            if not keywords.isdisjoint(rule.keywords):
                found = [match.span() for match in rule.pattern.finditer(line)]
                found = [(a, b) for a, b in found if not (before := bisect_right(starts, a)) or reach[before - 1] < b]
                if found:
                    labels.add(rule.label)
                    score = max(score, rule.confidence)
                    spans = sorted(spans + found)
                    starts, reach = [a for a, _ in spans], list(accumulate((b for _, b in spans), max))
        return places, base, labels, score


FIELDS = {"n_words": pa.int64(), "n_base": pa.int64(), "first_word": pa.int64(), "last_word": pa.int64(),
          "base_labels": pa.string(), "labels": pa.string(), "score": pa.float64()}


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    scanner = Scanner(rules())
    for batch in batches:
        for first, held in chunks(batch.column("text").to_pylist()):
            rows = []
            for text in held:
                places, base, labels, score = scanner.scan(text)
                rows.append((len(places), min(places, default=None), max(places, default=None), ",".join(sorted(base)), ",".join(sorted(labels)), score))
            n_words = np.diff(word_hashes(held, ALPHANUMERIC)[1])
            columns = [n_words, *zip(*rows)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(first, len(held)),
                                              *(pa.array(c, kind) for c, kind in zip(columns, FIELDS.values()))], ["doc_id", *FIELDS])


def scan_licenses(documents: DataFrame) -> DataFrame:
    """Licences named in each document: ``doc_id, n_words, n_base, first_word, last_word, base_labels, labels, score``.

    ``n_base`` counts the places of the three base phrases, and ``first_word`` and ``last_word`` are their outermost word numbers from 0 (null
    without any). ``labels`` lists base and rule labels, sorted, and ``score`` is the confidence of the clearest notice. A null text is empty: no
    words, no labels, score 0. Repeated rows are scanned alike; other columns are ignored.
    """
    return (documents.selectExpr("doc_id", "cast(text as binary) as text")
            .mapInArrow(_scan, "doc_id long, n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double"))
