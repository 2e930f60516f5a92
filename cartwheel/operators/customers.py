"""Customer views, restated from one shopper per request to whole-table jobs.

A list of requested IDs narrows a job through a semi join, so the same plan
serves one shopper or all of them.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from cartwheel.functions.time import ts_lit
from cartwheel.operators.intent import CURRENT_INTERESTS_SQL
from cartwheel.operators.marketing import LAPSED_TOP_BROWSERS_SQL, money_sum


WHITE_SPACE = " \t\n\x0b\x0c\r"


def keys_frame(spark: SparkSession, keys, trim: bool = False) -> DataFrame:
    """Distinct requested customer IDs as a one-column DataFrame."""
    df = spark.createDataFrame([(k,) for k in keys], "customer_id string")
    if trim:
        df = df.select(F.btrim(F.col("customer_id"), F.lit(WHITE_SPACE)).alias("customer_id"))
    return df.distinct()


def customer_lookup(customers: DataFrame, keys: DataFrame) -> DataFrame:
    """Full profile rows for the requested IDs (matched exactly, each once)."""
    return customers.join(keys, "customer_id", "left_semi")


def without_customers(table: DataFrame, keys: DataFrame) -> DataFrame:
    """``table`` without the rows of the trimmed IDs in ``keys``, whatever white space surrounds a row's own ID.

    Blank and NULL IDs name nobody, so rows without a customer always stay.
    """
    named = keys.where("customer_id != ''").select(F.col("customer_id").alias("__erased"))
    return table.join(named, F.btrim(table["customer_id"], F.lit(WHITE_SPACE)) == named["__erased"], "left_anti")


def purchase_totals(purchases: DataFrame) -> DataFrame:
    return (purchases.groupBy("customer_id")
            .agg(F.count(F.lit(1)).alias("total_orders"), money_sum("total_amount").alias("total_spend")))


def purchase_summary(customers: DataFrame, purchases: DataFrame) -> DataFrame:
    """Line count and spend for every profile; zero for shoppers who never bought.

    Purchases are aggregated per customer first, so a hot buyer is one row
    by the time it meets the profile join.
    """
    return (customers.select("customer_id")
            .join(purchase_totals(purchases), "customer_id", "left")
            .select("customer_id",
                    F.coalesce(F.col("total_orders"), F.lit(0)).cast("long").alias("total_orders"),
                    F.coalesce(F.col("total_spend"), F.lit(0.0)).alias("total_spend")))


def loyalty_profile(flagged: DataFrame, purchases: DataFrame) -> DataFrame:
    """Loyalty card per profile: ``flagged`` is typed profiles with ``is_high_value``."""
    totals = purchase_summary(flagged, purchases)
    return (flagged.join(totals, "customer_id", "left")
            .select("customer_id", "loyalty_tier", "loyalty_points", "ltv_score",
                    F.coalesce(F.col("is_high_value"), F.lit(False)).alias("is_high_value"),
                    "age_bucket", "gender", "preferred_categories", "last_purchase_date",
                    "total_orders", "total_spend"))


def interest_lookup(gold: DataFrame, keys: DataFrame, k: int = 3) -> DataFrame:
    """Gold rows of the requested customers with rank <= k, in rank order."""
    return (gold.where(F.col("rank") <= k).join(keys, "customer_id", "left_semi")
            .orderBy("customer_id", "rank"))


def recent_purchases(purchases: DataFrame, products: DataFrame, n: int = 5) -> DataFrame:
    """Each customer's ``n`` newest purchase lines of known products (pos 1 = newest).

    The catalog join comes before the limit, so unknown products take no slot.
    """
    known = purchases.join(products.select("product_id", "name", "category"), "product_id")
    w = Window.partitionBy("customer_id").orderBy(F.col("purchase_date").desc(),
                                                  F.col("transaction_id").asc())
    return (known.withColumn("pos", F.row_number().over(w)).where(F.col("pos") <= n)
            .select("customer_id", F.col("pos").cast("int").alias("pos"), "transaction_id",
                    "product_id", "name", "category", "total_amount", "purchase_date"))


def active_offer_counts(offers: DataFrame, as_of: datetime) -> DataFrame:
    """Rows per customer with ``expires_at > as_of`` (repeats counted)."""
    return (offers.where(F.col("expires_at") > ts_lit(as_of))
            .groupBy("customer_id").agg(F.count(F.lit(1)).alias("active_offers")))


def top_categories(gold: DataFrame) -> DataFrame:
    """Each customer's gold categories as one array in rank order."""
    return (gold.groupBy("customer_id")
            .agg(F.sort_array(F.collect_list(F.struct("rank", "category"))).alias("__ranked"))
            .select("customer_id", F.col("__ranked.category").alias("top_categories")))


def portal_customer_table(masked: DataFrame, purchases: DataFrame, offers: DataFrame,
                          gold: DataFrame, as_of: datetime) -> DataFrame:
    """One serving row per shopper: masked profile, spend, live offers, top interests.

    Every side is reduced to one row per customer before the joins, so the
    joins are one-to-one on ``customer_id``.
    """
    base = masked.select("customer_id", "first_name", "last_name", "email", "credit_card_last4",
                         "loyalty_tier", "loyalty_points", "ltv_score")
    return (base
            .join(purchase_totals(purchases), "customer_id", "left")
            .join(active_offer_counts(offers, as_of), "customer_id", "left")
            .join(top_categories(gold), "customer_id", "left")
            .select(*base.columns,
                    F.coalesce(F.col("total_orders"), F.lit(0)).cast("long").alias("total_orders"),
                    F.coalesce(F.col("total_spend"), F.lit(0.0)).alias("total_spend"),
                    F.coalesce(F.col("active_offers"), F.lit(0)).cast("long").alias("active_offers"),
                    F.coalesce(F.col("top_categories"), F.array().cast("array<string>"))
                    .alias("top_categories")))


def reengagement_audience(lapsed: DataFrame, masked: DataFrame, gold: DataFrame,
                          offers: DataFrame, as_of: datetime) -> DataFrame:
    """Lapsed top browsers with masked names, top interest and live offer count."""
    names = masked.select("customer_id", "first_name", "last_name")
    top = gold.where(F.col("rank") == 1).select("customer_id", F.col("category").alias("top_category"))
    return (lapsed.drop("first_name", "last_name")
            .join(names, "customer_id", "left")
            .join(top, "customer_id", "left")
            .join(active_offer_counts(offers, as_of), "customer_id", "left")
            .select("customer_id", "first_name", "last_name", "loyalty_tier", "ltv_score",
                    "last_purchase_date", "top_category",
                    F.coalesce(F.col("active_offers"), F.lit(0)).cast("long").alias("active_offers")))


# Reference SQL (DuckDB dialect) with the default parameters, used by the tests.
CUSTOMER_LOOKUP_SQL = """
SELECT customer_id, first_name, last_name, email, credit_card_last4, age_bucket, gender, loyalty_tier,
       loyalty_points, ltv_score, string_split(preferred_categories, '|') AS preferred_categories,
       last_purchase_date, created_at
FROM customer_profiles
WHERE customer_id IN (SELECT trim(k) FROM (VALUES ('CUST-000000001'), (' CUST-000000002 '),
                      ('CUST-000000002'), ('cust-000000003'), ('CUST-999999999')) AS t(k))
"""

PURCHASE_SUMMARY_SQL = """
SELECT c.customer_id, CAST(coalesce(p.n, 0) AS BIGINT) AS total_orders, coalesce(p.spend, 0.0) AS total_spend
FROM customer_profiles c
LEFT JOIN (SELECT customer_id, count(*) AS n,
                  CAST(sum(CAST(total_amount AS DECIMAL(38, 10))) AS DOUBLE) AS spend
           FROM purchase_history GROUP BY customer_id) p ON p.customer_id = c.customer_id
"""

RECENT_PURCHASES_SQL = """
WITH k AS (
  SELECT h.*, p.name, p.category,
         row_number() OVER (PARTITION BY h.customer_id ORDER BY h.purchase_date DESC, h.transaction_id ASC) AS pos
  FROM purchase_history h JOIN products p ON p.product_id = h.product_id
)
SELECT customer_id, CAST(pos AS INTEGER) AS pos, transaction_id, product_id, name, category, total_amount,
       purchase_date
FROM k WHERE pos <= 5
"""

LIVE_OFFERS_SQL = """
SELECT customer_id, count(*) AS n FROM personalized_offers
WHERE expires_at > TIMESTAMPTZ '2026-12-01 00:00:00+00' GROUP BY customer_id
"""

PORTAL_CUSTOMER_TABLE_SQL = f"""
SELECT c.customer_id, '****' AS first_name, '****' AS last_name, '****' AS email, '****' AS credit_card_last4, loyalty_tier,
       loyalty_points, ltv_score, coalesce(b.orders, 0) AS total_orders, coalesce(b.spend, 0.0) AS total_spend,
       coalesce(o.n, 0) AS active_offers, coalesce(i.categories, []) AS top_categories
FROM customer_profiles c
LEFT JOIN (SELECT customer_id, count(*) AS orders, CAST(sum(CAST(total_amount AS DECIMAL(38, 10))) AS DOUBLE) AS spend
           FROM purchase_history GROUP BY customer_id) b USING (customer_id)
LEFT JOIN ({LIVE_OFFERS_SQL}) o USING (customer_id)
LEFT JOIN (SELECT customer_id, list(category ORDER BY rank) AS categories FROM ({CURRENT_INTERESTS_SQL}) GROUP BY customer_id) i
  USING (customer_id)
"""

REENGAGEMENT_AUDIENCE_SQL = f"""
SELECT l.customer_id, '****' AS first_name, '****' AS last_name, l.loyalty_tier, l.ltv_score, l.last_purchase_date,
       i.category AS top_category, coalesce(o.n, 0) AS active_offers
FROM ({LAPSED_TOP_BROWSERS_SQL}) l LEFT JOIN ({LIVE_OFFERS_SQL}) o USING (customer_id)
LEFT JOIN (SELECT * FROM ({CURRENT_INTERESTS_SQL}) WHERE rank = 1) i USING (customer_id)
"""
