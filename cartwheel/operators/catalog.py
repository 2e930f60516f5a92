"""Catalog change feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from cartwheel.operators.intent import SCORE_EVENTS_SQL
from cartwheel.plans.joins import left_join_spread_nulls

IMAGE_COLUMNS = ["name", "category", "subcategory", "price", "brand", "description", "tags", "created_at"]


def catalog_merge(products: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply the change feed: the latest change per product wins.

    Latest = greatest ``changed_at``, then greatest ``change_id``. An upsert's
    image replaces the row entirely (NULLs included); a delete removes it.
    The current rows and the changes are unioned and reduced per product in a
    single aggregation, one shuffle with no join; a product that changes many
    times is combined map-side.
    """
    current = products.select(
        "product_id", F.lit(0).alias("src"), F.lit(None).cast("timestamp").alias("changed_at"),
        F.lit(None).cast("long").alias("change_id"), F.lit("upsert").alias("op"), *IMAGE_COLUMNS)
    feed = changes.select(
        "product_id", F.lit(1).alias("src"), "changed_at", "change_id", "op", *IMAGE_COLUMNS)
    latest = (current.unionByName(feed)
              .groupBy("product_id")
              .agg(F.max(F.struct("src", "changed_at", "change_id", "op", *IMAGE_COLUMNS)).alias("r")))
    return (latest.where(F.col("r.op") != "delete")
            .select("product_id", *[F.col(f"r.{c}").alias(c) for c in IMAGE_COLUMNS]))


def backfill_silver(silver: DataFrame, catalog: DataFrame) -> DataFrame:
    """Stored silver clicks with the names and categories of the present ``catalog``; scores stay frozen.

    A product without a category leaves the stored one. Clicks on unknown or deleted products stay as they are.
    """
    current = catalog.select(F.col("product_id").alias("__pid"), F.col("name").alias("__name"), F.col("category").alias("__category"))
    joined = left_join_spread_nulls(silver, current, "product_id", "__pid", spread_by="event_id")
    return (joined.withColumn("product_name", F.when(F.col("__pid").isNotNull(), F.col("__name")).otherwise(F.col("product_name")))
            .withColumn("category", F.coalesce("__category", "category"))
            .select(*silver.columns))


# Reference SQL (DuckDB dialect), used by the tests.
CATALOG_MERGE_SQL = """
WITH latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY changed_at DESC, change_id DESC) AS rn
    FROM product_changes) WHERE rn = 1
)
SELECT p.product_id, p.name, p.category, p.subcategory, p.price, p.brand, p.description, p.tags, p.created_at
FROM products p WHERE p.product_id NOT IN (SELECT product_id FROM latest)
UNION ALL
SELECT product_id, name, category, subcategory, price, brand, description, tags, created_at
FROM latest WHERE op <> 'delete'
"""

SILVER_BACKFILL_SQL = f"""
SELECT s.event_id, s.session_id, s.customer_id, s.event_type, s.search_term, coalesce(c.category, s.category) AS category,
       CASE WHEN c.product_id IS NOT NULL THEN c.name ELSE s.product_name END AS product_name, s.product_id, s."timestamp",
       s.device_type, s.referrer, s.event_weight, s.intent_score
FROM ({SCORE_EVENTS_SQL}) s LEFT JOIN ({CATALOG_MERGE_SQL}) c ON c.product_id = s.product_id
"""
