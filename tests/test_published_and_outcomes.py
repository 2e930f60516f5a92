"""Published tables, erasure, baskets and outcomes on made-up rows with hand-worked answers."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from cartwheel import jobs
from cartwheel.operators import catalog, customers, offers, outcomes
from cartwheel.session import run_folder, table_folder
from cartwheel.sources import snapshots

NOON = datetime(2026, 11, 1, 12, tzinfo=timezone.utc)


def test_erasure_trims_ids_and_keeps_rows_without_customer(spark):
    table = spark.createDataFrame([("a", 1), (" a\t", 2), ("A", 3), ("", 4), (None, 5), ("b", 6), ("b", 6)], "customer_id string, n int")
    keys = customers.keys_frame(spark, ["a ", "a", " ", None, "unknown"], trim=True)
    left = customers.without_customers(table, keys)
    assert sorted(r.n for r in left.collect()) == [3, 4, 5, 6, 6]
    assert customers.without_customers(left, keys).count() == 5


def test_erasure_reports_all_tables_and_cleans_derived_ones(spark, sf0001):
    derived = run_folder(spark, "test_derived") + "/interests"
    snapshots.publish(jobs.purchase_summary(spark, sf0001).select("customer_id"), derived)
    before = snapshots.read_current(spark, derived).count()
    rows = {r.table_name: r for r in jobs.erase_customers(spark, sf0001, derived=[derived]).collect()}
    assert list(rows) == jobs.CUSTOMER_TABLES and rows["customer_profiles"].rows_erased == 3
    assert all(r.rows_before == r.rows_erased + r.rows_left for r in rows.values())
    assert snapshots.read_current(spark, derived).count() == before - 3


def test_erasure_finds_the_published_tables(spark, sf0001):
    jobs.publish_marketing_tables(spark, sf0001)
    names = ["customer_profiles", "purchase_history", "clickstream_silver", "customer_current_interests"]
    gone = "customer_id IN ('CUST-000000001', 'CUST-000000002', 'CUST-000000003')"
    before = {n: (spark.table(f"marketing.{n}").count(), spark.table(f"marketing.{n}").where(gone).count()) for n in names}
    assert before["customer_profiles"][1] == 3 and before["clickstream_silver"][1] > 0
    jobs.erase_customers(spark, sf0001)
    for n, (rows, erased) in before.items():
        assert spark.table(f"marketing.{n}").where(gone).isEmpty() and spark.table(f"marketing.{n}").count() == rows - erased


def test_erasure_reaches_the_tables_of_other_jobs(spark, sf0001):
    jobs.portal_customer_table(spark, sf0001)
    jobs.publish_role_views(spark, sf0001)
    gone, stored = "customer_id = 'CUST-000000002'", table_folder(spark, "portal_customers")
    view = f"{jobs.CUSTOMER_VIEWS}.customer_profiles_support_role"
    before = snapshots.read_current(spark, stored).count()
    assert not snapshots.read_current(spark, stored).where(gone).isEmpty() and not spark.table(view).where(gone).isEmpty()
    jobs.erase_customers(spark, sf0001, customer_ids=["CUST-000000002"])
    assert snapshots.read_current(spark, stored).where(gone).isEmpty() and snapshots.read_current(spark, stored).count() == before - 1
    assert spark.table(view).where(gone).isEmpty()


def test_recommendation_outcomes_count_each_action_once_within_the_week(spark):
    def at(hours):
        return NOON + timedelta(hours=hours)

    asked = spark.createDataFrame([(1, 0, "a", "p", NOON), (1, 1, "a", "p", NOON), (2, 0, "", "p", NOON), (3, 0, "a", None, NOON), (4, 0, None, "p", NOON)],
                                  "response_id long, pos int, customer_id string, product_id string, requested_at timestamp")
    clicks = spark.createDataFrame(
        [("e1", "a", "p", "product_view", at(0)), ("e2", "a", "p", "add_to_cart", at(168)), ("e2", "a", "p", "add_to_cart", at(168)),
         ("e3", "a", "p", None, at(1)), ("e4", "a", "p", "add_to_cart", at(169)), ("e5", None, "p", "add_to_cart", at(1)), ("e6", "", "p", "search", at(1))],
        "event_id string, customer_id string, product_id string, event_type string, timestamp timestamp")
    bought = spark.createDataFrame([("t1", "a", "p", 1, at(2)), ("t1", "a", "p", 1, at(2)), ("t2", "a", "p", -1, at(3)), ("t3", "a", "q", 1, at(3))],
                                   "transaction_id string, customer_id string, product_id string, quantity int, purchase_date timestamp")
    rows = outcomes.recommendation_outcomes(asked, clicks, bought).collect()
    assert sorted((r.response_id, r.pos, r.clicks, r.cart_adds, r.purchases) for r in rows) == [
        (1, 0, 2, 1, 1), (1, 1, 2, 1, 1), (2, 0, 0, 0, 0), (4, 0, 0, 0, 0)]


def test_baskets_order_offers_and_take_the_latest_session(spark):
    later = NOON + timedelta(days=1)
    stored = spark.createDataFrame(
        [("o1", "a", "x", None, 0.5, later), ("o2", "a", "y", "p", float("nan"), later), ("o3", "a", "x", "p", 0.9, later),
         ("o4", "a", "x", "p", 0.5, later), ("o5", "a", "z", "p", 1.0, NOON), ("o6", "b", "z", "p", 0.0, later)],
        "offer_id string, customer_id string, offer_code string, product_id string, relevance_score double, expires_at timestamp"
    ).selectExpr("*", "'bundle' AS offer_type", "CAST(NULL AS INT) AS discount_pct", "expires_at AS created_at")
    sessions = spark.createDataFrame(
        [("s1", "a", NOON, "Hats", [("p", 1, 2.0)]), ("s2", "a", NOON, "Denim", [("q", 2, 3.0)]), ("s3", "c", later, None, [])],
        "session_id string, customer_id string, last_seen timestamp, current_category string, "
        "cart_items array<struct<product_id:string,quantity:int,price:double>>")
    a, b = offers.offer_baskets(stored, sessions, NOON).orderBy("customer_id").collect()
    assert a.offer_ids == ["o2", "o3", "o1", "o4"] and [o.offer_code for o in a.offers] == ["y", "x", "x", "x"]
    assert (a.session_id, a.current_category, a.cart_items[0].product_id) == ("s2", "Denim", "q")
    assert (b.customer_id, b.offer_ids, b.session_id, b.cart_items) == ("b", ["o6"], None, [])


def test_backfill_changes_known_products_alone_and_settles(spark):
    silver = spark.createDataFrame([("e1", "p", "old", "Hats"), ("e2", "gone", "kept", "Hats"), ("e3", None, None, "Bags"), ("e4", "n", "old", "Hats")],
                                   "event_id string, product_id string, product_name string, category string")
    now = spark.createDataFrame([("p", "new", "Denim"), ("n", None, None)], "product_id string, name string, category string")
    once = catalog.backfill_silver(silver, now)
    assert sorted((r.event_id, r.product_name, r.category) for r in once.collect()) == [
        ("e1", "new", "Denim"), ("e2", "kept", "Hats"), ("e3", None, "Bags"), ("e4", None, "Hats")]
    assert sorted(once.collect()) == sorted(catalog.backfill_silver(once, now).collect())


def test_marketers_read_masked_tables_by_name_and_can_publish_again(spark, sf0001):
    first = jobs.publish_marketing_tables(spark, sf0001, database="marketing_check").collect()
    assert sorted(first) == sorted(jobs.publish_marketing_tables(spark, sf0001, database="marketing_check").collect())
    assert {r.column_name for r in first if r.masked} == {"email", "first_name", "last_name", "credit_card_last4"}
    profiles = spark.table("marketing_check.customer_profiles")
    assert profiles.columns[-1] == "is_high_value" and profiles.where("email != '****'").isEmpty()
