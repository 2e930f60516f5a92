"""Each job against its reference SQL on the sf0.01 tables."""

from __future__ import annotations

import pytest

from cartwheel import jobs
from cartwheel.operators import carts, catalog, customers, governance, intent, loads, marketing, offers, outcomes, quality
from tests.compare import assert_same_rows, duckdb_rows

CASES = {
    "load_products": loads.LOAD_PRODUCTS_SQL,
    "load_customer_profiles": loads.LOAD_CUSTOMER_PROFILES_SQL,
    "load_purchase_history": loads.LOAD_PURCHASE_HISTORY_SQL,
    "load_clickstream_events": loads.LOAD_CLICKSTREAM_EVENTS_SQL,
    "score_events": intent.SCORE_EVENTS_SQL,
    "current_interests": intent.CURRENT_INTERESTS_SQL,
    "current_interests_frozen": intent.CURRENT_INTERESTS_FROZEN_SQL,
    "recent_interest_48h": intent.RECENT_INTEREST_48H_SQL,
    "browsing_history": intent.BROWSING_HISTORY_SQL,
    "lifetime_value": marketing.LIFETIME_VALUE_SQL,
    "churn_risk": marketing.CHURN_RISK_SQL,
    "recent_category_interest": marketing.RECENT_CATEGORY_INTEREST_SQL,
    "lapsed_top_browsers": marketing.LAPSED_TOP_BROWSERS_SQL,
    "lapsed_top_browsers_approx": marketing.LAPSED_TOP_BROWSERS_SQL,
    "tier_category_breakdown": marketing.TIER_CATEGORY_BREAKDOWN_SQL,
    "tier_category_daily_trend": marketing.TIER_CATEGORY_DAILY_TREND_SQL,
    "customer_lookup": customers.CUSTOMER_LOOKUP_SQL,
    "purchase_summary": customers.PURCHASE_SUMMARY_SQL,
    "recent_purchases": customers.RECENT_PURCHASES_SQL,
    "high_value_segment_exact": governance.HIGH_VALUE_SEGMENT_EXACT_SQL,
    "masked_customer_view": governance.MASKED_CUSTOMER_VIEW_SQL,
    "customer_name_search": governance.CUSTOMER_NAME_SEARCH_SQL,
    "active_offers": offers.ACTIVE_OFFERS_SQL,
    "offer_summary": offers.OFFER_SUMMARY_SQL,
    "catalog_merge": catalog.CATALOG_MERGE_SQL,
    "portal_customer_table": customers.PORTAL_CUSTOMER_TABLE_SQL,
    "reengagement_audience": customers.REENGAGEMENT_AUDIENCE_SQL,
    "silver_catalog_backfill": catalog.SILVER_BACKFILL_SQL,
    "interest_backtest": outcomes.INTEREST_BACKTEST_SQL,
    "carted_together": carts.CARTED_TOGETHER_SQL,
    "price_drop_alerts": carts.PRICE_DROP_ALERTS_SQL,
    "key_integrity_check": quality.KEY_INTEGRITY_SQL,
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql(spark, sf001, name):
    got = getattr(jobs, name)(spark, sf001).collect()
    assert_same_rows(got, duckdb_rows(sf001, CASES[name]))
