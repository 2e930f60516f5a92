"""Offer and session rule checks, keyed upserts and session derivation."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import functions as F

from cartwheel import jobs
from cartwheel.operators import intent, offers
from cartwheel.schemas import RAW

UTC = timezone.utc
AS_OF = datetime(2026, 12, 1, tzinfo=UTC)
EXP = AS_OF + timedelta(days=3)


def _offer(oid, disc=10, otype="discount", cust="C1", code="X10", rel=0.5, product="P1"):
    return (oid, cust, code, product, rel, otype, disc, EXP, None, None)


def test_conform_offers_reasons(spark):
    rows = [
        _offer("a", disc=50), _offer("b", disc=51), _offer("c", disc=None), _offer("d", otype="coupon"),
        _offer("e"), _offer("e", rel=0.9), _offer("f"), _offer("f"),
        _offer(None, cust=None), _offer("g", code="Z" * 51), _offer("h", rel=1.7),
    ]
    df = spark.createDataFrame(rows, RAW["personalized_offers"])
    got = offers.conform_offers(df, AS_OF).collect()
    by_id = {}
    for r in got:
        by_id.setdefault(r.offer_id, []).append(r)
    assert by_id["a"][0].accepted and by_id["c"][0].accepted and by_id["h"][0].accepted
    assert by_id["b"][0].reasons == ["bad_discount_pct"]
    assert by_id["d"][0].reasons == ["bad_offer_type"]
    assert len(by_id["e"]) == 2 and all(r.reasons == ["duplicate_key"] for r in by_id["e"])
    assert len(by_id["f"]) == 1 and by_id["f"][0].accepted
    assert by_id["g"][0].reasons == ["too_long_offer_code"]
    generated = [r for r in got if r.offer_id not in "abcdefgh"]
    assert len(generated) == 1 and generated[0].reasons == ["missing_customer_id"]
    assert len(generated[0].offer_id) == 36 and generated[0].created_at == AS_OF.replace(tzinfo=None)
    again = {r.offer_id for r in offers.conform_offers(df, AS_OF).collect()}
    assert again == set(by_id)


def test_offer_upsert_idempotent(spark, sf0001):
    existing = offers.conform_offers(jobs.raw_offers(spark, sf0001), AS_OF).where("accepted") \
        .select(*offers.OFFER_COLUMNS)
    new = offers.offers_from_recommendations(jobs.recommendations(spark, sf0001), AS_OF)
    once = offers.offer_upsert(existing, new)
    twice = offers.offer_upsert(once, new)
    assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0
    keys = once.groupBy(*offers.UPSERT_KEY).count().where("count > 1").join(
        new.select(*offers.UPSERT_KEY), offers.UPSERT_KEY, "left_semi")
    assert keys.count() == 0


def test_session_state_snapshot_matches_gold_at_session_start(spark, sf0001):
    silver = jobs.silver(spark, sf0001)
    state = jobs.session_state(spark, sf0001).orderBy("session_id").limit(40).collect()
    starts = {r.session_id: r.started for r in silver.where(F.col("customer_id").isNotNull())
              .groupBy("session_id").agg(F.min("timestamp").alias("started")).collect()}
    for row in state[:12]:
        started = starts[row.session_id].replace(tzinfo=UTC)
        rescored = jobs.intent.score_events(jobs.typed_clicks(spark, sf0001), jobs.typed_products(spark, sf0001),
                                            started)
        gold = intent.current_interests(rescored, started).where(F.col("customer_id") == row.customer_id)
        want = [(g.category, g.rank, g.intent_score) for g in gold.orderBy("rank").collect()]
        got = [(s.category, s.rank, s.intent_score) for s in row.intent_snapshot]
        assert [(c, k) for c, k, _ in got] == [(c, k) for c, k, _ in want]
        assert all(abs(a[2] - b[2]) <= 1e-9 * max(1.0, abs(b[2])) for a, b in zip(got, want))
