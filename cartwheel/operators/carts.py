"""What shoppers put in their carts: products carted together, and carted products that became cheaper."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window, functions as F

from cartwheel.functions.time import ts_lit
from cartwheel.operators.catalog import CATALOG_MERGE_SQL

IN_CART = "event_type = 'add_to_cart'"


def carted_together(clicks: DataFrame, products: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` products most often in one cart with each catalog product, with the share of their carts that hold both.

    A cart is the set of catalog products put in it during one session. Each pair of a cart is counted once, from the
    smaller id to the larger, and mirrored after the counts are summed. Repeated clicks change nothing.
    """
    carts = (clicks.where(IN_CART).where("session_id IS NOT NULL").select("session_id", "product_id").distinct()
             .join(products.select("product_id"), "product_id", "left_semi"))
    other = carts.select("session_id", F.col("product_id").alias("companion_id"))
    pairs = (carts.join(other, "session_id").where(F.col("product_id") < F.col("companion_id"))
             .groupBy("product_id", "companion_id").agg(F.count(F.lit(1)).alias("together")))
    held = carts.groupBy("product_id").agg(F.count(F.lit(1)).alias("carts"))
    scored = (pairs.join(held, "product_id")
              .join(held.select(F.col("product_id").alias("companion_id"), F.col("carts").alias("companion_carts")), "companion_id")
              .withColumn("score", F.col("together") / (F.col("carts") + F.col("companion_carts") - F.col("together"))))
    both_ways = F.inline(F.array(F.struct("product_id", "companion_id"),
                                 F.struct(F.col("companion_id").alias("product_id"), F.col("product_id").alias("companion_id"))))
    best = Window.partitionBy("product_id").orderBy(F.desc("together"), F.desc("score"), "companion_id")
    return (scored.select(both_ways, "together", "score").withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("product_id", "rank", "companion_id", "together", "score"))


def price_drops(clicks: DataFrame, products: DataFrame, changes: DataFrame, purchases: DataFrame, as_of: datetime) -> DataFrame:
    """Products that shoppers put in a cart, did not buy since, and can have for less at ``as_of``.

    The price at the latest cart add is compared with the present one; prices between them don't matter. Only catalog
    versions dearer than the present one can matter, so carts meet these few rows alone.
    """
    now = ts_lit(as_of)
    # Each version of a product holds from its own change to the next; of changes at one instant the last one counts.
    given = products.select("product_id", "name", "price", F.lit("upsert").alias("op"), F.lit(None).cast("timestamp").alias("since"),
                            F.lit(None).cast("long").alias("change_id"))
    feed = (changes.where(F.col("changed_at") <= now)
            .select("product_id", "name", "price", "op", F.col("changed_at").alias("since"), "change_id"))
    in_turn = Window.partitionBy("product_id").orderBy(F.col("since").asc_nulls_first(), "change_id")
    versions = given.unionByName(feed).withColumn("number", F.row_number().over(in_turn)).withColumn("until", F.lead("since").over(in_turn))
    last = Window.partitionBy("product_id").orderBy("number").rowsBetween(Window.currentRow, Window.unboundedFollowing)
    present = F.last(F.struct("op", "name", "price")).over(last)
    priced = F.col("price").isNotNull() & ~F.isnan("price") & (F.col("op") != "delete")
    dearer = (versions.withColumn("present", present)
              .where(priced & (F.col("present.op") != "delete") & (F.col("present.price") < F.col("price")))
              .select("product_id", F.col("present.name").alias("name"), "since", "until", F.col("price").alias("old_price"),
                      F.col("present.price").alias("new_price")))
    pair = ["customer_id", "product_id"]
    carted = (clicks.where(IN_CART).where((F.col("timestamp") <= now) & (F.col("customer_id") != "") & (F.col("product_id") != ""))
              .join(dearer.select("product_id").distinct(), "product_id", "left_semi")
              .groupBy(*pair).agg(F.max("timestamp").alias("carted_at")))
    bought = (purchases.where((F.col("quantity") > 0) & (F.col("purchase_date") <= now))
              .groupBy(*pair).agg(F.max("purchase_date").alias("bought_at")))
    return (carted.join(dearer, "product_id")
            .where((F.col("since").isNull() | (F.col("since") <= F.col("carted_at"))) & (F.col("until").isNull() | (F.col("carted_at") < F.col("until"))))
            .join(bought, pair, "left").where(F.col("bought_at").isNull() | (F.col("bought_at") <= F.col("carted_at")))
            .select(*pair, "name", "carted_at", "old_price", "new_price"))


# Reference SQL (DuckDB dialect), used by the tests.
CARTED_TOGETHER_SQL = """
WITH carts AS (
  SELECT DISTINCT session_id, product_id FROM clickstream_events
  WHERE event_type = 'add_to_cart' AND product_id IN (SELECT product_id FROM products)
), held AS (SELECT product_id, count(*) AS n FROM carts GROUP BY 1
), pairs AS (
  SELECT a.product_id, b.product_id AS companion_id, count(*) AS together
  FROM carts a JOIN carts b ON a.session_id = b.session_id AND a.product_id <> b.product_id GROUP BY 1, 2
), scored AS (
  SELECT p.*, together::DOUBLE / (x.n + y.n - together) AS score
  FROM pairs p JOIN held x ON x.product_id = p.product_id JOIN held y ON y.product_id = p.companion_id
)
SELECT * FROM (
  SELECT product_id, row_number() OVER (PARTITION BY product_id ORDER BY together DESC, score DESC, companion_id) AS rank,
         companion_id, together, score FROM scored) WHERE rank <= 10
"""

PRICE_DROP_ALERTS_SQL = f"""
WITH product_changes AS (SELECT * FROM main.product_changes WHERE changed_at <= TIMESTAMPTZ '2026-12-01 00:00:00+00'),
present AS ({CATALOG_MERGE_SQL}),
carted AS (
  SELECT customer_id, product_id, max("timestamp") AS carted_at FROM clickstream_events
  WHERE event_type = 'add_to_cart' AND "timestamp" <= TIMESTAMPTZ '2026-12-01 00:00:00+00' AND customer_id <> '' AND product_id <> ''
  GROUP BY 1, 2
), latest AS (
  SELECT c.*, arg_max(struct_pack(op := h.op, price := h.price), (h.changed_at, h.change_id)) AS change
  FROM carted c LEFT JOIN product_changes h ON h.product_id = c.product_id AND h.changed_at <= c.carted_at GROUP BY ALL
), priced AS (
  SELECT l.customer_id, l.product_id, l.carted_at,
         CASE WHEN change.op IS NULL THEN p.price WHEN change.op <> 'delete' THEN change.price END AS old_price
  FROM latest l LEFT JOIN products p ON p.product_id = l.product_id
)
SELECT d.customer_id, d.product_id, n.name, d.carted_at, d.old_price, n.price AS new_price
FROM priced d JOIN present n ON n.product_id = d.product_id
WHERE n.price < d.old_price AND NOT isnan(d.old_price) AND NOT EXISTS (
  SELECT 1 FROM purchase_history b WHERE b.customer_id = d.customer_id AND b.product_id = d.product_id AND b.quantity > 0
    AND b.purchase_date > d.carted_at AND b.purchase_date <= TIMESTAMPTZ '2026-12-01 00:00:00+00')
"""
