"""Recommendation and store jobs on made-up rows and against plainer versions of themselves."""

from __future__ import annotations

import json
from datetime import datetime, timedelta, timezone

from cartwheel import jobs
from cartwheel.operators import recommend, retrieval

CLOCK = datetime(2026, 12, 1, tzinfo=timezone.utc)


def _catalog(spark):
    """Made-up products: two new, one exactly 30 days old, one of the future."""
    rows = [("p1", "denim shirt", 1), ("p2", "wool hat", 29), ("p3", "denim denim", 30), ("p4", "denim shirt", -1)]
    return spark.createDataFrame([(i, text, "c", 1.0, text, CLOCK - timedelta(days=age)) for i, text, age in rows],
                                 "product_id string, name string, category string, price double, description string, created_at timestamp")


def test_new_arrivals_match_preferences_with_recent_products_alone(spark):
    products = _catalog(spark)
    shoppers = spark.createDataFrame([("a", "denim|shirt|x|wool"), ("b", "|denim"), ("c", None), ("d", "")],
                                     "customer_id string, preferred_categories string")
    rows = recommend.new_arrival_recommendations(shoppers, products, retrieval.product_index_build(products), CLOCK).collect()
    assert sorted((r.customer_id, r.query_text, r["rank"], r.product_id) for r in rows) == [
        ("a", "denim shirt x", 1, "p1"), ("a", "denim shirt x", 2, "p2")]


def test_search_terms_are_the_three_latest_distinct_events(spark):
    def click(event, hours, term, customer="a", kind="search"):
        return event, customer, kind, term, CLOCK - timedelta(hours=hours)

    clicks = spark.createDataFrame(
        [click("e1", 4, "oldest"), click("e2", 3, "wool"), click("e3", 2, "denim"), click("e3", 2, "denim"), click("e4", 2, "hat"),
         click("e5", 1, ""), click("e6", 1, "view", kind="product_view"), click("e7", 168, "late", "b"), click("e8", 1, "x", "")],
        "event_id string, customer_id string, event_type string, search_term string, timestamp timestamp")
    rows = recommend.search_term_recommendations(clicks, retrieval.product_index_build(_catalog(spark)), CLOCK, k=1).collect()
    assert [(r.customer_id, r.query_text) for r in rows] == [("a", "hat denim wool")] and rows[0].product_id == "p2"


def test_assistant_contexts_hold_what_their_json_says(spark, sf0001):
    rows = jobs.style_assistant_batch(spark, sf0001).collect()
    assert len(rows) == jobs.typed_customers(spark, sf0001).count()
    for row in rows:
        held = json.loads(row.context_json)
        assert held["customer_id"] == row.customer_id and len(row.candidates) == 5 and len(row.purchases) <= 5
        assert [c["product_id"] for c in held["candidates"]] == [c.product_id for c in row.candidates]
        assert [i.rank for i in row.interests] == list(range(1, len(row.interests) + 1))


def test_sketched_tier_counts_stay_near_the_exact_ones(spark, sf001):
    exact = {(r.loyalty_tier, r.category): r for r in jobs.tier_category_breakdown(spark, sf001).collect()}
    rows = jobs.tier_category_breakdown_approx(spark, sf001).collect()
    assert {(r.loyalty_tier, r.category) for r in rows} == set(exact)
    for row in rows:
        true = exact[row.loyalty_tier, row.category]
        assert row.event_count == true.event_count
        assert abs(row.unique_customers - true.unique_customers) <= max(1, 0.05 * true.unique_customers)


def test_offer_store_holds_the_accepted_offers(spark, sf001):
    stored = jobs.offer_store_refresh(spark, sf001)
    accepted = jobs.conform_offers(spark, sf001).where("accepted").select(*stored.columns)
    assert stored.count() > 0 and stored.exceptAll(accepted).isEmpty() and accepted.exceptAll(stored).isEmpty()


def test_learned_index_has_a_vector_for_each_product(spark, sf0001):
    rows = jobs.embed_products_with_model(spark, sf0001, dims=8).collect()
    assert len({r.product_id for r in rows}) == len(rows) == jobs.typed_products(spark, sf0001).count()
    assert {len(r.embedding) for r in rows} == {8}


def test_cutting_cells_into_blocks_keeps_the_neighbours(spark, sf0001, monkeypatch):
    whole = sorted(jobs.similar_products_approx(spark, sf0001).select("product_id", "rank", "neighbor_id").collect())
    monkeypatch.setattr(retrieval, "ITEM_BLOCK_ROWS", 7)
    monkeypatch.setattr(retrieval, "QUERY_BLOCK_ROWS", 11)
    assert whole == sorted(jobs.similar_products_approx(spark, sf0001).select("product_id", "rank", "neighbor_id").collect())
