"""Marketing analytics over profiles, purchases and raw clicks.

These read the click's own category label (not the catalog's), count every
event type as browsing, and use "now minus N days" windows with no upper bound.
Hot shoppers are absorbed by partial aggregation: clicks are reduced to one
row per (customer, category[, day]) before any join or distinct count.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, functions as F

from cartwheel.functions.time import ts_lit, utc_date, utc_day
from cartwheel.operators.governance import approx_percent_rank_at_least, percent_rank_at_least
from cartwheel.plans.joins import distinct_keys

MONEY = "decimal(38,10)"
"""Money is summed as decimal so totals do not depend on row order."""

PROFILE_COLUMNS = ["customer_id", "first_name", "last_name", "loyalty_tier", "ltv_score",
                   "last_purchase_date"]


def money_sum(col: str) -> Column:
    return F.sum(F.col(col).cast(MONEY)).cast("double")


def lifetime_value(purchases: DataFrame) -> DataFrame:
    """Spend (NULL totals ignored, returns count negatively) and line count per buying customer."""
    return (purchases.groupBy("customer_id")
            .agg(money_sum("total_amount").alias("lifetime_value"),
                 F.count(F.lit(1)).alias("total_orders")))


def _lapsed(as_of: datetime, idle_days: int) -> Column:
    return F.col("last_purchase_date") < F.lit(utc_date(as_of) - timedelta(days=idle_days))


def _browsers(clicks: DataFrame, since: datetime, category: str | None = None) -> DataFrame:
    cond = F.col("timestamp") > ts_lit(since)
    if category is not None:
        cond = cond & (F.col("category") == F.lit(category))
    return distinct_keys(clicks.where(cond), "customer_id")


def churn_risk(customers: DataFrame, clicks: DataFrame, as_of: datetime, min_ltv: float = 70,
               idle_days: int = 30, browse_days: int = 7) -> DataFrame:
    """High-LTV shoppers idle for more than ``idle_days`` who clicked in the last ``browse_days``."""
    at_risk = customers.where((F.col("ltv_score") > F.lit(min_ltv)) & _lapsed(as_of, idle_days))
    recent = _browsers(clicks, as_of - timedelta(days=browse_days))
    return at_risk.join(recent, "customer_id", "left_semi").select(*PROFILE_COLUMNS)


def recent_category_interest(clicks: DataFrame, as_of: datetime, days: int = 7) -> DataFrame:
    """Events and distinct sessions per (customer, raw category) over the last ``days``.

    Anonymous clicks form a NULL-customer group of their own.
    """
    return (clicks.where(F.col("timestamp") > ts_lit(as_of - timedelta(days=days)))
            .groupBy("customer_id", "category")
            .agg(F.count(F.lit(1)).alias("browse_count"),
                 F.countDistinct("session_id").alias("sessions")))


def lapsed_top_browsers(customers: DataFrame, clicks: DataFrame, as_of: datetime,
                        category: str = "Denim", pct: float = 0.9, idle_days: int = 30,
                        browse_days: int = 30, approximate: bool = False) -> DataFrame:
    """Top-decile LTV shoppers (percent rank over all profiles) idle for ``idle_days``
    who clicked ``category`` in the last ``browse_days``; highest score first."""
    rank_test = (approx_percent_rank_at_least if approximate else percent_rank_at_least)(
        customers, "ltv_score", pct)
    top = customers.where(rank_test & _lapsed(as_of, idle_days))
    browsed = _browsers(clicks, as_of - timedelta(days=browse_days), category)
    return (top.join(browsed, "customer_id", "left_semi")
            .select(*PROFILE_COLUMNS)
            .orderBy(F.col("ltv_score").desc(), F.col("customer_id").asc()))


def _recent_per_customer(clicks: DataFrame, as_of: datetime, days: int, by_day: bool) -> DataFrame:
    keys = ["customer_id", "category"] + (["day"] if by_day else [])
    recent = clicks.where((F.col("timestamp") > ts_lit(as_of - timedelta(days=days)))
                          & F.col("customer_id").isNotNull())
    if by_day:
        recent = recent.withColumn("day", utc_day(F.col("timestamp")))
    return recent.groupBy(*keys).agg(F.count(F.lit(1)).alias("events"))


def tier_category_breakdown(clicks: DataFrame, customers: DataFrame, as_of: datetime,
                            days: int = 7) -> DataFrame:
    """Events and distinct customers per (loyalty tier, raw category) over the last ``days``.

    Clicks without a matching profile drop out. Each pre-aggregated
    (customer, category) row is unique, so distinct customers is a row count.
    """
    per_customer = _recent_per_customer(clicks, as_of, days, by_day=False)
    joined = per_customer.join(customers.select("customer_id", "loyalty_tier"), "customer_id")
    return (joined.groupBy("loyalty_tier", "category")
            .agg(F.sum("events").cast("long").alias("event_count"),
                 F.count(F.lit(1)).alias("unique_customers"))
            .orderBy(F.col("loyalty_tier").asc_nulls_last(), F.col("event_count").desc(),
                     F.col("category").asc_nulls_last()))


def daily_tier_category_sketches(clicks: DataFrame, customers: DataFrame, as_of: datetime,
                                 days: int = 7, lg_config_k: int = 12) -> DataFrame:
    """Per (day, tier, category): event count and a mergeable HLL sketch of customers.

    Daily sketches can be stored and merged over any range of days without
    revisiting clicks.
    """
    per_day = _recent_per_customer(clicks, as_of, days, by_day=True)
    joined = per_day.join(customers.select("customer_id", "loyalty_tier"), "customer_id")
    return (joined.groupBy("day", "loyalty_tier", "category")
            .agg(F.sum("events").cast("long").alias("event_count"),
                 F.hll_sketch_agg("customer_id", lg_config_k).alias("customers_sketch")))


def sketch_day_ranges(sketches: DataFrame, days: int = 7) -> DataFrame:
    """Stored daily sketches with distinct customers of each day and of the ``days`` dates ending with it.

    Every sketch goes to the dates whose range holds it and is merged there, so no click is read again.
    """
    keys = ["day", "loyalty_tier", "category"]
    ahead = F.explode(F.sequence("day", F.date_add("day", days - 1)))
    merged = (sketches.select("loyalty_tier", "category", "customers_sketch", ahead.alias("day")).groupBy(*keys)
              .agg(F.hll_sketch_estimate(F.hll_union_agg("customers_sketch", True)).cast("long").alias("in_range"))
              .withColumnsRenamed({key: f"__{key}" for key in keys}))
    same = F.lit(True)
    for key in keys:
        same = same & F.col(key).eqNullSafe(F.col(f"__{key}"))
    return sketches.join(merged, same).select(
        *keys, "event_count", F.col("customers_sketch").alias("customer_sketch"),
        F.hll_sketch_estimate("customers_sketch").cast("long").alias("unique_customers"), F.col("in_range").alias(f"unique_customers_{days}d"))


def tier_category_breakdown_approx(clicks: DataFrame, customers: DataFrame, as_of: datetime,
                                   days: int = 7) -> DataFrame:
    """As :func:`tier_category_breakdown` with distinct customers merged from daily HLL sketches."""
    daily = daily_tier_category_sketches(clicks, customers, as_of, days)
    return (daily.groupBy("loyalty_tier", "category")
            .agg(F.sum("event_count").cast("long").alias("event_count"),
                 F.hll_sketch_estimate(F.hll_union_agg("customers_sketch", True))
                 .cast("long").alias("unique_customers"))
            .orderBy(F.col("loyalty_tier").asc_nulls_last(), F.col("event_count").desc(),
                     F.col("category").asc_nulls_last()))


def tier_category_daily_trend(clicks: DataFrame, customers: DataFrame, as_of: datetime,
                              days: int = 7) -> DataFrame:
    """Events and distinct customers per (UTC day, loyalty tier, raw category)."""
    per_day = _recent_per_customer(clicks, as_of, days, by_day=True)
    joined = per_day.join(customers.select("customer_id", "loyalty_tier"), "customer_id")
    return (joined.groupBy("day", "loyalty_tier", "category")
            .agg(F.sum("events").cast("long").alias("event_count"),
                 F.count(F.lit(1)).alias("unique_customers")))


# Reference SQL (DuckDB dialect) at the default clock 2026-12-01 00:00:00 UTC, used by the tests.
LIFETIME_VALUE_SQL = """
SELECT customer_id, CAST(sum(CAST(total_amount AS DECIMAL(38, 10))) AS DOUBLE) AS lifetime_value,
       CAST(count(*) AS BIGINT) AS total_orders
FROM purchase_history GROUP BY customer_id
"""

CHURN_RISK_SQL = """
SELECT c.customer_id, c.first_name, c.last_name, c.loyalty_tier, c.ltv_score, c.last_purchase_date
FROM customer_profiles c
WHERE c.ltv_score > 70 AND c.last_purchase_date < DATE '2026-11-01'
  AND EXISTS (SELECT 1 FROM clickstream_events e
              WHERE e.customer_id = c.customer_id AND e."timestamp" > TIMESTAMPTZ '2026-11-24 00:00:00+00')
"""

RECENT_CATEGORY_INTEREST_SQL = """
SELECT NULLIF(customer_id, '') AS customer_id, category, CAST(count(*) AS BIGINT) AS browse_count,
       CAST(count(DISTINCT session_id) AS BIGINT) AS sessions
FROM clickstream_events WHERE "timestamp" > TIMESTAMPTZ '2026-11-24 00:00:00+00'
GROUP BY NULLIF(customer_id, ''), category
"""

LAPSED_TOP_BROWSERS_SQL = """
WITH ranked AS (
  SELECT *, percent_rank() OVER (ORDER BY ltv_score ASC NULLS FIRST) AS pct FROM customer_profiles
)
SELECT customer_id, first_name, last_name, loyalty_tier, ltv_score, last_purchase_date
FROM ranked r
WHERE pct >= 0.90 AND last_purchase_date < DATE '2026-11-01'
  AND EXISTS (SELECT 1 FROM clickstream_events e
              WHERE e.customer_id = r.customer_id AND e.category = 'Denim'
                AND e."timestamp" > TIMESTAMPTZ '2026-11-01 00:00:00+00')
ORDER BY ltv_score DESC, customer_id
"""

TIER_CATEGORY_BREAKDOWN_SQL = """
SELECT c.loyalty_tier, e.category, CAST(count(*) AS BIGINT) AS event_count,
       CAST(count(DISTINCT e.customer_id) AS BIGINT) AS unique_customers
FROM clickstream_events e JOIN customer_profiles c ON c.customer_id = e.customer_id
WHERE e."timestamp" > TIMESTAMPTZ '2026-11-24 00:00:00+00'
GROUP BY c.loyalty_tier, e.category
ORDER BY c.loyalty_tier ASC NULLS LAST, event_count DESC, e.category ASC NULLS LAST
"""

TIER_CATEGORY_DAILY_TREND_SQL = """
SELECT CAST(timezone('UTC', e."timestamp") AS DATE) AS day, c.loyalty_tier, e.category,
       CAST(count(*) AS BIGINT) AS event_count, CAST(count(DISTINCT e.customer_id) AS BIGINT) AS unique_customers
FROM clickstream_events e JOIN customer_profiles c ON c.customer_id = e.customer_id
WHERE e."timestamp" > TIMESTAMPTZ '2026-11-24 00:00:00+00'
GROUP BY 1, 2, 3
"""
