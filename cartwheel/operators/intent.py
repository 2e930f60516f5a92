"""Shopper intent: score clicks with time decay and rank each shopper's categories.

Silver (``score_events``) attaches the catalog product, weights the event type
and decays the weight by age at a scoring clock. Gold (``current_interests``)
sums silver scores per shopper and category over a look-back and keeps the top
three. Scores are frozen when silver is written; gold re-filters the look-back
at its own refresh time but never re-decays a stored score.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window, functions as F

from cartwheel.functions.scoring import event_weight, intent_decay, relative_tie_key
from cartwheel.functions.time import lookback_midnight, ts_lit
from cartwheel.plans.joins import left_join_spread_nulls

SILVER_COLUMNS = ["event_id", "session_id", "customer_id", "event_type", "search_term", "category",
                  "product_name", "product_id", "timestamp", "device_type", "referrer",
                  "event_weight", "intent_score"]
GOLD_COLUMNS = ["customer_id", "category", "intent_score", "rank", "updated_at"]


def enrich_events(events: DataFrame, products: DataFrame) -> DataFrame:
    """Left-join the catalog: a known product's category and name replace the event's own."""
    catalog = products.select(
        F.col("product_id").alias("__pid"),
        F.col("category").alias("__p_category"),
        F.col("name").alias("__p_name"),
        F.lit(True).alias("__known"),
    )
    joined = left_join_spread_nulls(events, catalog, "product_id", "__pid", spread_by="event_id")
    return (joined
            .withColumn("category", F.when(F.col("__known"), F.col("__p_category"))
                        .otherwise(F.col("category")))
            .withColumn("product_name", F.col("__p_name"))
            .drop("__pid", "__p_category", "__p_name", "__known"))


def score_events(events: DataFrame, products: DataFrame, as_of: datetime,
                 weights: dict | None = None, half_life_hours: float = 48.0) -> DataFrame:
    """Silver rows: one per click (repeats kept, nothing filtered), 13 columns.

    ``events`` are typed clicks (empty IDs already NULL); ``as_of`` is the
    scoring clock. Works unchanged on a streaming DataFrame.
    """
    enriched = enrich_events(events, products)
    weight = event_weight(F.col("event_type"), weights)
    return (enriched
            .withColumn("event_weight", weight)
            .withColumn("intent_score", intent_decay(F.col("event_weight"), F.col("timestamp"),
                                                     as_of, half_life_hours))
            .select(*SILVER_COLUMNS))


def rank_interests(sums: DataFrame, group: list[str], k: int, score: str = "intent_score") -> DataFrame:
    """Keep the top ``k`` categories per ``group`` by summed score.

    Sums equal within ~1e-9 relative tie and fall back to category ascending,
    NULL last. Spark plans the rank filter as a per-task group limit before the
    shuffle, so a hot shopper never ships more than ``k`` rows per task.
    """
    w = Window.partitionBy(*group).orderBy(
        relative_tie_key(F.col(score)).desc(), F.col("category").asc_nulls_last())
    return sums.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)


def current_interests(silver: DataFrame, as_of: datetime, days: int = 7, k: int = 3,
                      rescore: bool = False, half_life_hours: float = 48.0) -> DataFrame:
    """Gold: each known shopper's top ``k`` categories by summed intent score.

    Keeps silver rows with a customer and an event time strictly after
    midnight UTC starting the date ``days`` before ``as_of``'s date (no upper
    bound: future-dated clicks count). ``updated_at`` is ``as_of``. Stored
    scores are summed as they are (decay frozen at ingest); ``rescore=True``
    decays every weight again at ``as_of`` instead.
    """
    since = lookback_midnight(as_of, days)
    if rescore:
        silver = silver.withColumn("intent_score", intent_decay(F.col("event_weight"), F.col("timestamp"),
                                                                as_of, half_life_hours))
    sums = (silver
            .where(F.col("customer_id").isNotNull() & (F.col("timestamp") > ts_lit(since)))
            .groupBy("customer_id", "category")
            .agg(F.sum("intent_score").alias("intent_score")))
    return (rank_interests(sums, ["customer_id"], k)
            .select("customer_id", "category", "intent_score",
                    F.col("rank").cast("int").alias("rank"), ts_lit(as_of).alias("updated_at")))


def recent_interest_48h(silver: DataFrame, as_of: datetime, hours: int = 48) -> DataFrame:
    """Summed intent per known shopper and silver category over the last ``hours``."""
    since = as_of - timedelta(hours=hours)
    return (silver
            .where(F.col("customer_id").isNotNull() & (F.col("timestamp") > ts_lit(since)))
            .groupBy("customer_id", "category")
            .agg(F.sum("intent_score").alias("recent_score")))


def browsing_history(silver: DataFrame, n: int = 20) -> DataFrame:
    """Each known shopper's ``n`` most recent scored clicks, newest first (pos 1).

    Ties on time go to the smaller event id; copies of one event that differ
    are then ordered by product, type and category so the result is repeatable.
    """
    w = Window.partitionBy("customer_id").orderBy(
        F.col("timestamp").desc(), F.col("event_id").asc(), F.col("product_id").asc_nulls_last(),
        F.col("event_type").asc_nulls_last(), F.col("category").asc_nulls_last())
    return (silver.where(F.col("customer_id").isNotNull())
            .withColumn("pos", F.row_number().over(w))
            .where(F.col("pos") <= n)
            .select("customer_id", F.col("pos").cast("int").alias("pos"), "event_id", "event_type",
                    "category", "product_id", "product_name", "timestamp", "intent_score"))


# Reference SQL (DuckDB dialect) at the default clock 2026-12-01 00:00:00 UTC, used by the tests.
SCORE_EVENTS_SQL = """
WITH e AS (
  SELECT event_id, session_id, NULLIF(customer_id, '') AS customer_id, NULLIF(product_id, '') AS product_id,
         event_type, NULLIF(search_term, '') AS search_term, category, "timestamp", device_type, referrer
  FROM clickstream_events
), w AS (
  SELECT e.*, p.product_id AS p_id, p.category AS p_category, p.name AS p_name,
         CAST(CASE e.event_type WHEN 'add_to_cart' THEN 5 WHEN 'search' THEN 3
                                WHEN 'product_view' THEN 2 ELSE 1 END AS INTEGER) AS event_weight
  FROM e LEFT JOIN products p ON p.product_id = e.product_id
)
SELECT event_id, session_id, customer_id, event_type, search_term,
       CASE WHEN p_id IS NOT NULL THEN p_category ELSE category END AS category,
       p_name AS product_name, product_id, "timestamp", device_type, referrer, event_weight,
       event_weight * pow(2.0, -(epoch(TIMESTAMPTZ '2026-12-01 00:00:00+00')
                                 - floor(epoch("timestamp"))) / 172800.0) AS intent_score
FROM w
"""

CURRENT_INTERESTS_SQL = f"""
WITH s AS ({SCORE_EVENTS_SQL}),
g AS (
  SELECT customer_id, category, sum(intent_score) AS intent_score
  FROM s WHERE customer_id IS NOT NULL AND "timestamp" > TIMESTAMPTZ '2026-11-24 00:00:00+00'
  GROUP BY customer_id, category
), r AS (
  SELECT *, row_number() OVER (PARTITION BY customer_id
                               ORDER BY intent_score DESC, category ASC NULLS LAST) AS rnk
  FROM g
)
SELECT customer_id, category, intent_score, CAST(rnk AS INTEGER) AS rank,
       TIMESTAMPTZ '2026-12-01 00:00:00+00' AS updated_at
FROM r WHERE rnk <= 3
"""

CURRENT_INTERESTS_FROZEN_SQL = f"""
WITH s AS ({SCORE_EVENTS_SQL}),
g AS (
  SELECT customer_id, category, sum(intent_score) AS intent_score
  FROM s WHERE customer_id IS NOT NULL AND "timestamp" > TIMESTAMPTZ '2026-11-26 00:00:00+00'
  GROUP BY customer_id, category
), r AS (
  SELECT *, row_number() OVER (PARTITION BY customer_id
                               ORDER BY intent_score DESC, category ASC NULLS LAST) AS rnk
  FROM g
)
SELECT customer_id, category, intent_score, CAST(rnk AS INTEGER) AS rank,
       TIMESTAMPTZ '2026-12-03 00:00:00+00' AS updated_at
FROM r WHERE rnk <= 3
"""

RECENT_INTEREST_48H_SQL = f"""
WITH s AS ({SCORE_EVENTS_SQL})
SELECT customer_id, category, sum(intent_score) AS recent_score
FROM s WHERE customer_id IS NOT NULL AND "timestamp" > TIMESTAMPTZ '2026-11-29 00:00:00+00'
GROUP BY customer_id, category
"""

BROWSING_HISTORY_SQL = f"""
WITH s AS ({SCORE_EVENTS_SQL}),
r AS (
  SELECT *, row_number() OVER (PARTITION BY customer_id
                               ORDER BY "timestamp" DESC, event_id ASC, product_id ASC NULLS LAST,
                                        event_type ASC NULLS LAST, category ASC NULLS LAST) AS pos
  FROM s WHERE customer_id IS NOT NULL
)
SELECT customer_id, CAST(pos AS INTEGER) AS pos, event_id, event_type, category, product_id, product_name,
       "timestamp", intent_score
FROM r WHERE pos <= 20
"""
