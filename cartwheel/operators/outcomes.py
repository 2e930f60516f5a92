"""How well forecasts and recommendations did, measured on what shoppers did next."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession, functions as F

from cartwheel.functions.scoring import event_weight, intent_decay
from cartwheel.functions.time import lookback_midnight, ts_lit
from cartwheel.operators.intent import enrich_events, rank_interests


def interest_backtest(events: DataFrame, products: DataFrame, cutoffs: list[datetime], half_lives: list[int],
                      days: int = 7, k: int = 3) -> DataFrame:
    """Hits of the top ``k`` interests among the categories put in carts in the ``days`` after each cutoff.

    A forecast sees only events that had landed by its cutoff. ``events`` are typed clicks with ``landed_at``.
    Every event is read and enriched once: it carries one score for each half-life and cutoff that can see it, and
    is summed per shopper and category before the first shuffle. Each pair of cutoff and half-life has a row.
    """
    scores = [f"score_{h}" for h in half_lives]
    weight, at, landed = event_weight(F.col("event_type")), F.col("timestamp"), F.col("landed_at")
    views = [F.struct(
        ts_lit(c).alias("cutoff"),
        ((landed <= ts_lit(c)) & (at > ts_lit(lookback_midnight(c, days)))).alias("seen"),
        ((landed > ts_lit(c)) & (at > ts_lit(c)) & (at <= ts_lit(c + timedelta(days=days)))
         & F.coalesce(F.col("event_type") == "add_to_cart", F.lit(False)) & F.col("category").isNotNull()).alias("followed"),
        *[intent_decay(weight, at, c, h).alias(name) for h, name in zip(half_lives, scores)]) for c in cutoffs]
    sums = (enrich_events(events.where(F.col("customer_id").isNotNull()), products)
            .select("customer_id", "category", F.inline(F.array(*views))).where("seen OR followed")
            .groupBy("cutoff", "customer_id", "category")
            .agg(F.max("seen").alias("seen"), F.max("followed").alias("followed"),
                 *[F.sum(F.when(F.col("seen"), F.col(name))).alias(name) for name in scores]))
    by_half_life = F.inline(F.array(*[F.struct(F.lit(h).alias("half_life_hours"), F.col(name).alias("score"))
                                      for h, name in zip(half_lives, scores)]))
    forecasts = rank_interests(sums.where("seen").select("cutoff", "customer_id", "category", by_half_life),
                               ["cutoff", "half_life_hours", "customer_id"], k, "score")
    carts = sums.where("followed").select("cutoff", "customer_id", F.col("category").alias("bought"))
    hit = F.coalesce(F.col("category") == F.col("bought"), F.lit(False))
    results = (forecasts.join(carts, ["cutoff", "customer_id"])
               .groupBy("cutoff", "half_life_hours", "customer_id")
               .agg(F.max(hit & (F.col("rank") == 1)).alias("top1"), F.max(hit).alias("top3"))
               .groupBy("cutoff", "half_life_hours")
               .agg(F.count(F.lit(1)).alias("customers"), F.count_if("top1").alias("top1_hits"), F.count_if("top3").alias("top3_hits")))
    return _pairs(events.sparkSession, cutoffs, half_lives).join(results, ["cutoff", "half_life_hours"], "left").fillna(0)


def _pairs(spark: SparkSession, cutoffs: list[datetime], half_lives: list[int]) -> DataFrame:
    return spark.createDataFrame([(c, h) for c in cutoffs for h in half_lives], "cutoff timestamp, half_life_hours int")


def recommendation_outcomes(recommended: DataFrame, clicks: DataFrame, purchases: DataFrame, days: int = 7) -> DataFrame:
    """Clicks, cart adds and purchases of each recommended product by its shopper within ``days``.

    ``recommended`` has a row per ``response_id`` and ``pos`` with customer, product and ``requested_at``. Repeated
    deliveries of a click or purchase count once, returns don't count, and an empty customer matches nothing.
    """
    keys = ["customer_id", "product_id"]
    actions = (clicks.select(*keys, F.col("timestamp").alias("at"), F.lit("click").alias("kind"), F.col("event_id").alias("id"),
                             (F.col("event_type") == "add_to_cart").alias("in_cart"))
               .unionByName(purchases.where("quantity > 0").select(
                   *keys, F.col("purchase_date").alias("at"), F.lit("purchase").alias("kind"),
                   F.col("transaction_id").alias("id"), F.lit(False).alias("in_cart")))
               .where("customer_id != '' AND product_id != ''").alias("a"))
    asked = recommended.where("product_id != ''").select("response_id", "pos", *keys, "requested_at").alias("r")
    within = ((F.col("a.at") > F.col("requested_at"))
              & (F.col("a.at") <= F.col("requested_at") + F.make_dt_interval(F.lit(days))))
    own = ["response_id", "pos", "r.customer_id", "r.product_id", "requested_at"]
    distinct = (asked.join(actions, (F.col("r.customer_id") == F.col("a.customer_id"))
                           & (F.col("r.product_id") == F.col("a.product_id")) & within, "left")
                .groupBy(*own, "kind", "id").agg(F.max("in_cart").alias("in_cart")))
    return (distinct.groupBy("response_id", "pos", "customer_id", "product_id", "requested_at")
            .agg(F.count_if(F.col("kind") == "click").alias("clicks"), F.count_if("in_cart").alias("cart_adds"),
                 F.count_if(F.col("kind") == "purchase").alias("purchases")))


# Reference SQL (DuckDB dialect) at the default cutoffs and half-lives, used by the tests.
INTEREST_BACKTEST_SQL = """
WITH pairs AS (
  SELECT c AS cutoff, CAST(h AS INTEGER) AS hl
  FROM unnest([TIMESTAMPTZ '2026-11-10 00:00:00+00', TIMESTAMPTZ '2026-11-17 00:00:00+00',
               TIMESTAMPTZ '2026-11-24 00:00:00+00']) AS x(c), unnest([24, 48, 96]) AS y(h)
), e AS (
  SELECT NULLIF(c.customer_id, '') AS customer_id, c.event_type, c."timestamp" AS clicked_at, c.landed_at,
         CASE WHEN p.product_id IS NOT NULL THEN p.category ELSE c.category END AS category,
         CASE c.event_type WHEN 'add_to_cart' THEN 5 WHEN 'search' THEN 3 WHEN 'product_view' THEN 2 ELSE 1 END AS weight
  FROM clickstream_events c LEFT JOIN products p ON p.product_id = c.product_id
), f AS (
  SELECT cutoff, hl, customer_id, category, row_number() OVER (
           PARTITION BY cutoff, hl, customer_id
           ORDER BY sum(weight * pow(2.0, -(epoch(cutoff) - floor(epoch(clicked_at))) / (hl * 3600.0))) DESC, category NULLS LAST) AS rnk
  FROM e JOIN pairs ON landed_at <= cutoff AND clicked_at > cutoff - INTERVAL 7 DAY
  WHERE customer_id IS NOT NULL GROUP BY cutoff, hl, customer_id, category
), o AS (
  SELECT DISTINCT cutoff, customer_id, category
  FROM e JOIN (SELECT DISTINCT cutoff FROM pairs) ON landed_at > cutoff AND clicked_at > cutoff AND clicked_at <= cutoff + INTERVAL 7 DAY
  WHERE event_type = 'add_to_cart' AND customer_id IS NOT NULL AND category IS NOT NULL
), r AS (
  SELECT f.cutoff, hl, f.customer_id, coalesce(bool_or(f.category = o.category AND rnk = 1), false) AS top1,
         coalesce(bool_or(f.category = o.category), false) AS top3
  FROM f JOIN o ON f.cutoff = o.cutoff AND f.customer_id = o.customer_id WHERE rnk <= 3 GROUP BY ALL
)
SELECT pairs.cutoff, pairs.hl AS half_life_hours, count(customer_id) AS customers,
       count(*) FILTER (top1) AS top1_hits, count(*) FILTER (top3) AS top3_hits
FROM pairs LEFT JOIN r ON pairs.cutoff = r.cutoff AND pairs.hl = r.hl GROUP BY ALL
"""
