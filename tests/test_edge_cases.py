"""Inputs that once gave wrong results: made-up rows, each with its expected answer."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from cartwheel import jobs
from cartwheel.functions.scoring import relative_tie_key
from cartwheel.functions.text import parse_whole
from cartwheel.operators import customers, governance, retrieval
from cartwheel.plans.topk import blocked_top_k


def test_top_k_is_whole_over_many_partitions(spark):
    vectors = np.random.default_rng(1).normal(size=(60, 8))
    rows = [(f"p{i:02}", v.tolist()) for i, v in enumerate(vectors)]
    items = spark.createDataFrame(rows, "ikey string, ivec array<double>")
    queries = items.select(F.col("ikey").alias("qkey"), F.col("ivec").alias("qvec"))
    scores = vectors @ vectors.T
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        for alone in (True, False):
            got = blocked_top_k(queries, items, 5, alone, query_block_rows=7, item_block_rows=4).orderBy("qkey", "rank").collect()
            want = [f"p{j:02}" for i in range(60) for j in [j for j in np.argsort(-scores[i]) if not (alone and j == i)][:5]]
            assert [r.ikey for r in got] == want
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")


def test_json_with_trailing_text_is_not_parsed(spark):
    texts = ['{"a": 1}', '{"a": 1} Hope this helps!', '[{"a": 1}] x', "", None, '{"a": 1}, {"b": 2}', '{"a": 1}] thanks', ' [1, 2]\n', '1], [2', '{"a": 1},']
    got = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string").select("i", parse_whole("t").isNotNull().alias("ok"))
    assert [r.ok for r in got.orderBy("i").collect()] == [True, False, False, False, False, False, False, True, False, False]


def test_scores_tie_across_a_power_of_ten(spark):
    keys = spark.createDataFrame([(9.999999999999998,), (10.0,), (10.1,)], "s double").select(relative_tie_key(F.col("s")).alias("k")).collect()
    assert keys[0].k == keys[1].k < keys[2].k


def test_lookup_keys_and_search_terms(spark, sf0001):
    assert [r[0] for r in customers.keys_frame(spark, ["\t CUST-1\n"], trim=True).collect()] == ["CUST-1"]
    people = spark.createDataFrame([("1", "a\\b", "x", "e", "Gold")], "customer_id string, first_name string, last_name string, email string, loyalty_tier string")
    assert governance.customer_name_search(people, "A\\B").count() == 1


def test_callable_text_model(spark, sf0001):
    index = retrieval.embed_with_model(jobs.typed_products(spark, sf0001), lambda texts: np.array([[len(t), 1.0] for t in texts]))
    assert all(abs(sum(x * x for x in r.embedding) - 1) < 1e-9 for r in index.collect())


def test_sketches_estimate_days_and_weeks(spark, sf0001):
    clicks = jobs.typed_clicks(spark, sf0001).join(jobs.typed_customers(spark, sf0001).select("customer_id", "loyalty_tier"), "customer_id").toPandas()
    clicks["day"] = clicks["timestamp"].dt.date
    got = jobs.daily_tier_category_sketches(spark, sf0001).toPandas()
    assert got["event_count"].sum() == len(clicks)
    for row in got.sample(20, random_state=1).itertuples():
        same = clicks[(clicks["loyalty_tier"].fillna("") == (row.loyalty_tier or "")) & (clicks["category"].fillna("") == (row.category or ""))]
        age = same["day"].map(lambda d: (row.day - d).days)
        exact = same[(age >= 0) & (age < 7)]["customer_id"].nunique()
        assert abs(row.unique_customers_7d - exact) <= max(1, 0.1 * exact)
