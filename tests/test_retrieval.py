"""Vector index and nearest-neighbour search against NumPy brute force."""

from __future__ import annotations

import hashlib

import numpy as np
import regex
from pyspark.sql import functions as F

from cartwheel import jobs
from cartwheel.operators import retrieval
from cartwheel.plans.topk import blocked_top_k
from cartwheel.sources.tables import read_raw


def hashed(text):
    v = np.zeros(256)
    for tok in regex.split(r"[^\p{L}\p{N}]+", (text or "").lower()):
        if tok:
            v[int(hashlib.md5(tok.encode("utf-8")).hexdigest()[:8], 16) % 256] += 1
    n = np.linalg.norm(v)
    return v / n if n > 0 else v


def brute_top_k(qvecs, items, k, exclude_self=False):
    keys = sorted(items)
    mat = np.array([items[key] for key in keys])
    out = {}
    for q, vec in qvecs.items():
        scores = mat @ vec
        order = sorted(range(len(keys)), key=lambda j: (-round(scores[j], 9), keys[j]))
        if exclude_self:
            order = [j for j in order if keys[j] != q]
        out[q] = [(keys[j], scores[j]) for j in order[:k]]
    return out


def test_index_matches_reference_hashing(spark, sf0001):
    rows = {r.product_id: (r.embedding, r.description)
            for r in retrieval.product_index_build(read_raw(spark, sf0001, "products"))
            .join(read_raw(spark, sf0001, "products").select("product_id", "description"), "product_id").collect()}
    for emb, desc in rows.values():
        assert np.allclose(emb, hashed(desc))


def test_similarity_search_matches_brute_force(spark, sf0001):
    queries = ["Denim Tops style recommendations", "waterproof coat", "", "COAT waterproof"]
    got = {}
    for r in jobs.similarity_search(spark, sf0001, queries=queries).collect():
        got.setdefault(r.query, []).append((r.rank, r.product_id, r.score))
    products = {r.product_id: hashed(r.description) for r in read_raw(spark, sf0001, "products").collect()}
    want = brute_top_k({q: hashed(q) for q in queries}, products, 5)
    for q in queries:
        ranked = [(pid, s) for _, pid, s in sorted(got[q])]
        assert [p for p, _ in ranked] == [p for p, _ in want[q]]
        assert np.allclose([s for _, s in ranked], [s for _, s in want[q]])
    assert [p for _, p, _ in sorted(got["waterproof coat"])] == [p for _, p, _ in sorted(got["COAT waterproof"])]


def test_blocking_does_not_change_results(spark):
    rng = np.random.default_rng(3)
    qs = [(f"q{i}", rng.normal(size=8).tolist()) for i in range(37)]
    items = [(f"i{i:03d}", rng.normal(size=8).tolist()) for i in range(91)]
    qdf = spark.createDataFrame(qs, "qkey string, qvec array<double>")
    idf = spark.createDataFrame(items, "ikey string, ivec array<double>")
    one = blocked_top_k(qdf, idf, 4).collect()
    many = blocked_top_k(qdf, idf, 4, query_block_rows=5, item_block_rows=7).collect()
    key = lambda r: (r.qkey, r.rank)
    assert [(r.qkey, r.rank, r.ikey) for r in sorted(one, key=key)] == \
           [(r.qkey, r.rank, r.ikey) for r in sorted(many, key=key)]
    want = brute_top_k({q: np.array(v) for q, v in qs}, {i: np.array(v) for i, v in items}, 4)
    for r in one:
        assert want[r.qkey][r.rank - 1][0] == r.ikey


def _unit_vectors(spark, base):
    vecs = {}
    for r in read_raw(spark, base, "product_embeddings").where(F.col("model_version") == "emb-v1").collect():
        if r.embedding is None:
            continue
        v = np.array(r.embedding, dtype=np.float64)
        if np.linalg.norm(v) > 0:
            vecs[r.product_id] = v / np.linalg.norm(v)
    known = {r.product_id for r in read_raw(spark, base, "products").select("product_id").collect()}
    return {k: v for k, v in vecs.items() if k in known}


def test_similar_products_exact(spark, sf0001):
    vecs = _unit_vectors(spark, sf0001)
    want = brute_top_k(vecs, vecs, 10, exclude_self=True)
    got = {}
    for r in jobs.similar_products(spark, sf0001).collect():
        got.setdefault(r.product_id, []).append((r.rank, r.neighbor_id))
    assert set(got) == set(vecs)
    for pid, rows in got.items():
        assert [n for _, n in sorted(rows)] == [n for n, _ in want[pid]]


def test_similar_products_approx_recall(spark, sf001):
    vecs = _unit_vectors(spark, sf001)
    want = brute_top_k(vecs, vecs, 10, exclude_self=True)
    got = {}
    for r in jobs.similar_products_approx(spark, sf001).collect():
        got.setdefault(r.product_id, set()).add(r.neighbor_id)
        assert np.isclose(r.score, float(vecs[r.product_id] @ vecs[r.neighbor_id]), atol=1e-6)
    hits = sum(len(got.get(p, set()) & {n for n, _ in w}) for p, w in want.items())
    assert hits >= 0.9 * sum(len(w) for w in want.values())
    assert sum(1 for p in vecs if len(got.get(p, ())) == 10) >= 0.99 * len(vecs)


def test_sync_equals_rebuild(spark, sf0001):
    synced = retrieval.product_index_sync(retrieval.product_index_build(read_raw(spark, sf0001, "products")),
                                          jobs.merged_catalog(spark, sf0001))
    rebuilt = retrieval.product_index_build(jobs.merged_catalog(spark, sf0001))
    cols = ["product_id", "name", "category", "price", "embedding"]
    assert synced.select(*cols).exceptAll(rebuilt.select(*cols)).count() == 0
    assert rebuilt.select(*cols).exceptAll(synced.select(*cols)).count() == 0
    again = retrieval.product_index_sync(synced, jobs.merged_catalog(spark, sf0001))
    assert again.select(*cols).exceptAll(synced.select(*cols)).count() == 0


def test_recommendations_fallback_and_shape(spark, sf0001):
    recs = jobs.recommend_products(spark, sf0001)
    customers = read_raw(spark, sf0001, "customer_profiles").count()
    assert recs.select("customer_id").distinct().count() == customers
    counts = {r[0]: r[1] for r in recs.groupBy("customer_id").count().collect()}
    assert set(counts.values()) == {5}
    gold_ids = {r.customer_id for r in jobs.current_interests(spark, sf0001).collect()}
    texts = {r.customer_id: r.query_text for r in recs.select("customer_id", "query_text").distinct().collect()}
    for cid, text in texts.items():
        assert text.endswith(" style recommendations")
        if cid not in gold_ids:
            assert text == "Denim Tops style recommendations"
