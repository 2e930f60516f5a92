"""Carted products and table keys, on rows made up for the tests."""

from __future__ import annotations

from datetime import datetime, timezone

from cartwheel.operators import carts, quality


def day(n: int) -> datetime:
    return datetime(2026, 11, n, tzinfo=timezone.utc)


def test_companions_rank_by_shared_carts_then_share(spark):
    held = {"s1": "abc", "s2": "ab", "s3": "a", "s4": "cz", "s5": "d"}
    rows = [(s, p, "add_to_cart") for s, products in held.items() for p in products] * 2 + [("s3", "d", "product_view"), (None, "a", "add_to_cart"), ("s5", None, "add_to_cart")]
    clicks = spark.createDataFrame(rows, "session_id string, product_id string, event_type string")
    products = spark.createDataFrame([(p,) for p in "abcd"], "product_id string")
    got = [tuple(r) for r in carts.carted_together(clicks, products).orderBy("product_id", "rank").collect()]
    assert got == [("a", 1, "b", 2, 2 / 3), ("a", 2, "c", 1, 1 / 4), ("b", 1, "a", 2, 2 / 3), ("b", 2, "c", 1, 1 / 3),
                   ("c", 1, "b", 1, 1 / 3), ("c", 2, "a", 1, 1 / 4)]
    assert carts.carted_together(clicks, products, k=1).count() == 3 and carts.carted_together(clicks.limit(0), products).isEmpty()


def test_only_unbought_products_that_became_cheaper_raise_alerts(spark):
    products = spark.createDataFrame([("p", "P", 10.0), ("q", "Q", 10.0), ("r", "R", float("nan")), ("s", "S", 10.0)], "product_id string, name string, price double")
    changes = spark.createDataFrame(
        [(1, "p", "upsert", "P2", 20.0, day(5)), (2, "p", "upsert", "P3", 15.0, day(5)), (3, "p", "upsert", "P4", 12.0, day(20)), (4, "p", "upsert", "late", 1.0, day(30)),
         (5, "q", "delete", None, None, day(5)), (6, "q", "upsert", "Q2", 5.0, day(10)), (7, "r", "upsert", "R2", 1.0, day(10)), (8, "s", "delete", None, None, day(10))],
        "change_id long, product_id string, op string, name string, price double, changed_at timestamp")
    clicks = spark.createDataFrame(
        [("a", "p", day(5)), ("a", "p", day(2)), ("b", "p", day(4)), ("c", "p", day(6)), ("d", "p", day(6)), ("e", "q", day(4)), ("f", "q", day(6)), ("g", "r", day(4)),
         ("h", "s", day(4)), (None, "p", day(6)), ("", "p", day(6)), ("c", "p", day(29))], "customer_id string, product_id string, timestamp timestamp").selectExpr("*", "'add_to_cart' AS event_type")
    purchases = spark.createDataFrame([("a", "p", 1, day(5)), ("d", "p", 1, day(7)), ("e", "q", -1, day(9)), ("e", "q", 1, day(27))],
                                      "customer_id string, product_id string, quantity int, purchase_date timestamp")
    got = carts.price_drops(clicks, products, changes, purchases, day(25)).orderBy("customer_id").collect()
    assert [(r.customer_id, r.product_id, r.name, r.carted_at.day, r.old_price, r.new_price) for r in got] == [
        ("a", "p", "P4", 5, 15.0, 12.0), ("c", "p", "P4", 6, 15.0, 12.0), ("e", "q", "Q2", 4, 10.0, 5.0)]


def test_rows_that_break_a_key_are_found_with_their_text(spark):
    table = spark.createDataFrame([("a", 1), ("a", 1), ("b", 2), (None, 3), ("", 4), ("c ", 5)], "product_id string, n int")
    assert sorted(r.row for r in quality.repeated_keys(table, "product_id").collect()) == [
        '{"n":3}', '{"product_id":"","n":4}', '{"product_id":"a","n":1}', '{"product_id":"a","n":1}']
    known = spark.createDataFrame([("a",), ("c",), (None,)], "product_id string")
    assert sorted(r.key_value for r in quality.unmatched_keys(table, "product_id", known).collect()) == ["b", "c "]
