"""Neighbour search, components and compact indexes against brute force."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from cartwheel.llm.components import components
from cartwheel.llm.elias_fano import EliasFano
from cartwheel.llm.fm_index import FmIndex
from cartwheel.llm.multi_index import nearest_neighbours


def test_neighbours_reach_recall_and_skip_bad_vectors(spark):
    rng = np.random.default_rng(2)
    rows = [(i, v.tolist()) for i, v in enumerate(rng.normal(size=(1500, 16)).astype(np.float32))]
    for i in range(100, 1400, 3):
        rows[i] = (i, rows[100][1])  # one very common vector
    bad = [(2000, None), (2100, [0.0] * 16), (2200, [float("nan")] * 16), (2300, [None] * 16)]
    vectors = spark.createDataFrame(rows + bad, "vec_id long, embedding array<float>")
    got = nearest_neighbours(vectors, F.col("vec_id") % 100 == 0).orderBy("query_id", "rank").toPandas()
    data, hits = np.array([v for _, v in rows]), 0
    assert sorted(got["query_id"].unique()) == list(range(0, 1500, 100))
    for query, own in got.groupby("query_id"):
        distance = np.sqrt(((data - data[query]) ** 2).sum(axis=1))
        distance[query] = np.inf
        hits += len(set(np.lexsort((np.arange(1500), distance))[:10]) & set(own["vec_id"]))
        assert np.allclose(own["score"], distance[own["vec_id"]], atol=1e-12) and list(own["rank"]) == list(range(1, 11))
    assert hits >= 0.9 * 150
    assert nearest_neighbours(vectors.limit(0), F.col("vec_id") == 0).count() == 0


def test_components(spark):
    chain = [(k, k + 1) for k in range(40)] + [(100, k) for k in range(101, 150)] + [(7, 7)]
    got = {r.node: r.root for r in components(spark.createDataFrame(chain, "a long, b long")).collect()}
    assert got == {**{k: 0 for k in range(41)}, **{k: 100 for k in range(100, 150)}}
    assert components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_elias_fano_and_fm_index():
    rng = np.random.default_rng(4)
    for n, top in ((0, 5), (1, 0), (1000, 1 << 62), (5000, 900), (300, (1 << 64) - 1)):
        values = np.sort(rng.integers(0, top, n, dtype=np.uint64, endpoint=True))
        held, asked = EliasFano(values), np.concatenate([values, rng.integers(0, top, 200, dtype=np.uint64, endpoint=True)])
        at, equal = held.successor(asked)
        assert (held[np.arange(n)] == values).all() and (at == np.searchsorted(values, asked)).all() and (equal == np.isin(asked, values)).all()
    text = rng.integers(1, 4, 700)
    index = FmIndex(text)
    for pattern in rng.integers(1, 6, (40, 3)):
        low, high = index.search(pattern[None])
        places = sorted(index.locate(np.arange(low[0], high[0])))
        assert places == [k for k in range(698) if (text[k:k + 3] == pattern).all()]
