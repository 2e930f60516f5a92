"""Customer lookups and setup checks on made-up rows with hand-worked answers."""

from __future__ import annotations

from datetime import datetime

import pytest

from cartwheel import jobs
from cartwheel.operators import customers, quality
from cartwheel.session import run_folder


def test_interest_lookup_returns_the_asked_shoppers_in_rank_order(spark):
    gold = spark.createDataFrame([("a", "Denim", 2), ("a", "Shoes", 1), ("a", "Hats", 4), ("b", "Hats", 1), (None, "Hats", 1)],
                                 "customer_id string, category string, rank int")
    keys = spark.createDataFrame([("a",), ("a",), ("z",), (None,)], "customer_id string")
    assert [tuple(r) for r in customers.interest_lookup(gold, keys).collect()] == [("a", "Shoes", 1), ("a", "Denim", 2)]


def test_loyalty_profile_keeps_shoppers_without_purchases(spark):
    profiles = spark.createDataFrame(
        [("a", "Gold", 10, 0.9, True, "25-34", "F", ["Denim"], datetime(2026, 1, 1)),
         ("b", "Silver", 0, None, None, None, None, None, None)],
        "customer_id string, loyalty_tier string, loyalty_points int, ltv_score double, is_high_value boolean, "
        "age_bucket string, gender string, preferred_categories array<string>, last_purchase_date timestamp")
    bought = spark.createDataFrame([("a", "t1", 10.0), ("a", "t2", 2.5), ("gone", "t3", 9.0)],
                                   "customer_id string, transaction_id string, total_amount double")
    rows = customers.loyalty_profile(profiles, bought).orderBy("customer_id").collect()
    assert [(r.customer_id, r.is_high_value, r.total_orders, r.total_spend) for r in rows] == [("a", True, 2, 12.5), ("b", False, 0, 0.0)]


def test_row_counts_and_segment_share(spark):
    tables = {"full": spark.range(5), "empty": spark.range(0)}
    rows = quality.row_count_check(tables, {"full": 5, "empty": 1}).collect()
    assert [tuple(r) for r in rows] == [("full", 5, 5, True), ("empty", 1, 0, False)]
    for flagged, total, passed in ((9, 100, True), (12, 100, True), (8, 100, False), (13, 100, False), (0, 0, False)):
        table = spark.range(total).selectExpr(f"id < {flagged} AS is_high_value")
        row = quality.segment_share_check(table).first()
        assert (row.flagged, row.total, row.passed) == (flagged, total, passed)


def test_setup_fails_on_missing_rows_and_leaves_its_report(spark, sf0001, monkeypatch):
    counts = jobs.raw_counts(spark, sf0001)
    monkeypatch.setattr(jobs, "raw_counts", lambda spark, base: counts | {"products": counts["products"] + 1})
    root = run_folder(spark, "test_failing_setup")
    with pytest.raises(jobs.SetupCheckFailed):
        jobs.run_setup(spark, sf0001, root)
    failed = spark.read.parquet(f"{root}/check_report").where("check = 'row_count' AND NOT passed").collect()
    assert [r.subject for r in failed] == ["products"]


def test_audit_finds_all_tags_and_the_mask(spark, sf0001):
    rows = jobs.governance_audit(spark, sf0001).collect()
    assert len(rows) == 5 and {r.status for r in rows} == {"ok"}
