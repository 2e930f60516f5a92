"""Typed loads of the four raw retail tables.

Loads neither drop nor merge rows: repeated deliveries, returns and dirty
values survive; only types and delimited lists change.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

PIPE = r"\|"


def split_pipe(text: Column) -> Column:
    """Pipe-joined text to an array, empty pieces kept; NULL stays NULL."""
    return F.split(text, PIPE, -1)


def empty_to_null(col: Column) -> Column:
    return F.nullif(col, F.lit(""))


def load_products(raw: DataFrame) -> DataFrame:
    return raw.select(
        "product_id", "name", "category", "subcategory",
        F.col("price").cast("double").alias("price"), "brand", "description",
        split_pipe(F.col("tags")).alias("tags"),
        F.col("created_at").cast("timestamp").alias("created_at"),
    )


def load_customer_profiles(raw: DataFrame) -> DataFrame:
    return raw.select(
        "customer_id", "first_name", "last_name", "email",
        F.col("credit_card_last4").cast("string").alias("credit_card_last4"),
        "age_bucket", "gender", "loyalty_tier",
        F.col("loyalty_points").cast("int").alias("loyalty_points"),
        F.col("ltv_score").cast("double").alias("ltv_score"),
        split_pipe(F.col("preferred_categories")).alias("preferred_categories"),
        F.col("last_purchase_date").cast("date").alias("last_purchase_date"),
        F.col("created_at").cast("timestamp").alias("created_at"),
    )


def load_purchase_history(raw: DataFrame) -> DataFrame:
    return raw.select(
        "transaction_id", "customer_id", "product_id",
        F.col("quantity").cast("int").alias("quantity"),
        F.col("unit_price").cast("double").alias("unit_price"),
        F.col("total_amount").cast("double").alias("total_amount"),
        F.col("purchase_date").cast("timestamp").alias("purchase_date"),
        "channel",
    )


CLICK_COLUMNS = ["event_id", "session_id", "customer_id", "product_id", "event_type",
                 "search_term", "category", "timestamp", "device_type", "referrer"]


def normalize_clicks(raw: DataFrame, keep_landed_at: bool = False) -> DataFrame:
    """Empty customer, product and search-term text becomes NULL; nothing else changes."""
    cols = [
        "event_id", "session_id",
        empty_to_null(F.col("customer_id")).alias("customer_id"),
        empty_to_null(F.col("product_id")).alias("product_id"),
        "event_type",
        empty_to_null(F.col("search_term")).alias("search_term"),
        "category", F.col("timestamp").cast("timestamp").alias("timestamp"),
        "device_type", "referrer",
    ]
    if keep_landed_at:
        cols.append(F.col("landed_at").cast("timestamp").alias("landed_at"))
    return raw.select(*cols)


def load_clickstream_events(raw: DataFrame) -> DataFrame:
    """The ten event columns (arrival time is not carried into the typed table)."""
    return normalize_clicks(raw)


# Reference SQL (DuckDB dialect) stating what each load returns, used by the tests.
LOAD_PRODUCTS_SQL = """
SELECT product_id, name, category, subcategory, price, brand, description,
       string_split(tags, '|') AS tags, created_at
FROM products
"""

LOAD_CUSTOMER_PROFILES_SQL = """
SELECT customer_id, first_name, last_name, email, credit_card_last4, age_bucket, gender, loyalty_tier,
       loyalty_points, ltv_score, string_split(preferred_categories, '|') AS preferred_categories,
       last_purchase_date, created_at
FROM customer_profiles
"""

LOAD_PURCHASE_HISTORY_SQL = """
SELECT transaction_id, customer_id, product_id, quantity, unit_price, total_amount, purchase_date, channel
FROM purchase_history
"""

TYPED_CLICKS_SQL = """
SELECT event_id, session_id, NULLIF(customer_id, '') AS customer_id, NULLIF(product_id, '') AS product_id,
       event_type, NULLIF(search_term, '') AS search_term, category, "timestamp", device_type, referrer
FROM clickstream_events
"""

LOAD_CLICKSTREAM_EVENTS_SQL = TYPED_CLICKS_SQL
