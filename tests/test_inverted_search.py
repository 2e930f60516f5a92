"""Search through inverted lists against all scores, and through a stored index."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from cartwheel import jobs
from cartwheel.operators import retrieval
from cartwheel.plans.inverted import InvertedBlock, inverted_top_k
from cartwheel.session import run_folder
from cartwheel.sources import snapshots
from tests.compare import assert_same_rows


def made_up_vectors(rng, n, slots=24):
    """Sparse unit vectors with a slot that nearly all use, repeated ones and some of zeros only."""
    counts = rng.poisson(0.12, (n, slots)).astype(float)
    counts[:, 0] = rng.integers(0, 4, n)
    counts[n // 2:n // 2 + n // 10] = counts[0]
    counts[-n // 20:] = 0
    return counts / np.maximum(np.linalg.norm(counts, axis=1, keepdims=True), 1e-12)


def brute_force(queries, items, k):
    scores = np.round(queries @ items.T, 9)
    return [np.lexsort((np.arange(len(items)), -row))[:k].tolist() for row in scores]


@pytest.mark.parametrize("k", [1, 5, 700])
def test_a_block_finds_the_same_items_as_all_scores(k):
    rng = np.random.default_rng(k)
    items, queries = made_up_vectors(rng, 600), made_up_vectors(rng, 80)
    block = InvertedBlock([np.flatnonzero(v) for v in items], [v[v != 0] for v in items])
    got = [block.best(np.flatnonzero(q), q[q != 0], k) for q in queries]
    assert [top.tolist() for top, _ in got] == brute_force(queries, items, k)
    assert all(np.allclose(scores, items[top] @ q) for (top, scores), q in zip(got, queries))


def test_blocks_together_find_the_same_items(spark):
    rng = np.random.default_rng(9)
    items, queries = made_up_vectors(rng, 200), made_up_vectors(rng, 30)

    def frame(vectors, key):
        rows = [(f"{i:03}", [(int(s), float(v[s])) for s in np.flatnonzero(v)]) for i, v in enumerate(vectors)]
        return spark.createDataFrame(rows, f"{key} string, terms array<struct<slot:int,weight:double>>")

    hits = inverted_top_k(frame(queries, "qkey"), frame(items, "ikey"), 4, block_rows=16).orderBy("qkey", "rank").collect()
    assert [int(r.ikey) for r in hits] == [i for top in brute_force(queries, items, 4) for i in top]
    none = frame(items, "ikey").limit(0)
    assert inverted_top_k(frame(queries, "qkey"), none, 4).collect() == []


def test_recommendations_from_the_stored_index_embed_query_texts_only(spark, sf0001):
    table = run_folder(spark, "test_index")
    snapshots.publish(jobs.product_index(spark, sf0001), table)
    stored = jobs.recommend_products(spark, sf0001, index=table)
    assert "description" not in stored._jdf.queryExecution().optimizedPlan().toString().replace("description_", "")
    assert_same_rows(stored.collect(), jobs.recommend_products(spark, sf0001).collect())


def test_sync_embeds_changed_texts_only(spark):
    columns = "product_id string, name string, category string, price double, description string"
    old = spark.createDataFrame([("a", "A", "x", 1.0, "red hat"), ("b", "B", "x", 1.0, None), ("c", "C", "x", 1.0, "gone"), ("d", "D", "x", 1.0, "old")], columns)
    new = spark.createDataFrame([("a", "A2", "y", 2.0, "red hat"), ("b", "B", "x", 1.0, None), ("d", "D", "x", 1.0, "new"), ("e", "E", "x", 1.0, "more")], columns)
    index = retrieval.product_index_build(old)
    assert {r.product_id for r in retrieval.texts_to_embed(index, new).collect()} == {"d", "e"}
    # Marked vectors show which were taken from the stored index.
    marked = index.withColumn("embedding", F.array(F.lit(-1.0)))
    assert {r.product_id for r in retrieval.product_index_sync(marked, new).where("embedding[0] = -1").collect()} == {"a", "b"}
    assert_same_rows(retrieval.product_index_sync(index, new).collect(), retrieval.product_index_build(new).collect())
