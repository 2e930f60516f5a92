"""Hand-worked intent scoring cases: decay, weights, look-back boundaries, ranking."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

import pytest

from cartwheel.operators import intent, loads

UTC = timezone.utc
AS_OF = datetime(2026, 12, 1, 12, tzinfo=UTC)
CLICKS = "event_id string, session_id string, customer_id string, product_id string, event_type string, " \
         "search_term string, category string, timestamp timestamp, device_type string, referrer string"
PRODUCTS = "product_id string, name string, category string, subcategory string, price double, " \
           "brand string, description string, tags string, created_at timestamp"


def _click(eid, cust, etype, product, category, ts):
    return (eid, "S1", cust, product, etype, None, category, ts, "mobile", "direct")


@pytest.fixture(scope="module")
def silver(spark):
    products = spark.createDataFrame(
        [("P1", "Slim Jean", "Denim", "Jeans", 50.0, "B", "slim jean", None, AS_OF)], PRODUCTS)
    h = timedelta(hours=1)
    rows = [
        _click("e1", "C1", "add_to_cart", "P1", "Tops", AS_OF),
        _click("e2", "C1", "search", None, "Denim", AS_OF - 48 * h),
        _click("e3", "C1", "product_view", "P9", "Tops", AS_OF - 96 * h),
        _click("e4", "C1", "purchase", None, "Footwear", AS_OF - 48 * h),
        _click("e5", "C1", "page_view", None, "Outerwear", AS_OF - 144 * h),
        _click("e6", "C2", "add_to_cart", None, "Accessories", datetime(2026, 11, 24, tzinfo=UTC)),
        _click("e7", "C2", "page_view", None, "Tops", datetime(2026, 11, 24, 6, tzinfo=UTC)),
        _click("e8", None, "add_to_cart", "P1", "Denim", AS_OF),
        _click("e9", "C3", "page_view", "", "Tops", AS_OF + 48 * h),
    ]
    clicks = loads.normalize_clicks(spark.createDataFrame(rows, CLICKS))
    return intent.score_events(clicks, products, AS_OF)


def test_scores(silver):
    got = {r.event_id: (r.category, r.event_weight, round(r.intent_score, 6)) for r in silver.collect()}
    assert got["e1"] == ("Denim", 5, 5.0)
    assert got["e2"] == ("Denim", 3, 1.5)
    assert got["e3"] == ("Tops", 2, 0.5)
    assert got["e4"] == ("Footwear", 1, 0.5)
    assert got["e5"] == ("Outerwear", 1, 0.125)
    assert got["e6"] == ("Accessories", 5, 0.371627)
    assert got["e7"] == ("Tops", 1, 0.081052)
    assert got["e9"] == ("Tops", 1, 2.0)
    assert len(got) == 9


def test_gold(silver):
    gold = intent.current_interests(silver, AS_OF)
    got = sorted((r.customer_id, r.category, round(r.intent_score, 6), r.rank) for r in gold.collect())
    assert got == [("C1", "Denim", 6.5, 1), ("C1", "Footwear", 0.5, 2), ("C1", "Tops", 0.5, 3),
                   ("C2", "Tops", 0.081052, 1), ("C3", "Tops", 2.0, 1)]


def test_frozen_scores_do_not_fade(silver):
    later = AS_OF + timedelta(hours=48)
    gold = {(r.customer_id, r.category): r.intent_score for r in intent.current_interests(silver, later).collect()}
    assert round(gold[("C1", "Denim")], 6) == 6.5
    assert ("C2", "Tops") not in gold


def test_ranks_are_one_to_k(spark, sf0001):
    from cartwheel import jobs
    gold = jobs.current_interests(spark, sf0001)
    per = {}
    for r in gold.collect():
        per.setdefault(r.customer_id, []).append(r.rank)
        assert r.customer_id is not None
    assert all(sorted(v) == list(range(1, len(v) + 1)) and len(v) <= 3 for v in per.values())


def test_browsing_history_positions(spark, sf0001):
    from cartwheel import jobs
    rows = jobs.browsing_history(spark, sf0001).collect()
    per = {}
    for r in rows:
        per.setdefault(r.customer_id, []).append((r.pos, r.timestamp))
    for items in per.values():
        items.sort()
        assert [p for p, _ in items] == list(range(1, len(items) + 1)) and len(items) <= 20
        assert all(a[1] >= b[1] for a, b in zip(items, items[1:]))


def test_rescore_decays_again(silver):
    later = AS_OF + timedelta(hours=48)
    gold = {(r.customer_id, r.category): r.intent_score
            for r in intent.current_interests(silver, later, rescore=True).collect()}
    assert round(gold[("C1", "Denim")], 6) == 3.25
