"""Offer state: active offers, rule checks and upserts of recommendation scores.

The state table's rules (key, required columns, lengths, offer types and the
discount range) are applied as an operator: rows that break a rule are set
aside with their reasons instead of failing the whole write.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window, functions as F

from cartwheel.functions.ids import uuid_from
from cartwheel.functions.time import ts_lit
from cartwheel.schemas import CART_ITEMS

OFFER_COLUMNS = ["offer_id", "customer_id", "offer_code", "product_id", "relevance_score",
                 "offer_type", "discount_pct", "expires_at", "created_at", "session_id"]
OFFER_TYPES = ("discount", "bundle", "loyalty_bonus")
"""Allowed offer types."""
MAX_DISCOUNT = 50


def active_offers(offers: DataFrame, as_of: datetime) -> DataFrame:
    """Offers with ``expires_at > as_of`` as stored, most relevant first (NULL relevance first)."""
    return (offers.where(F.col("expires_at") > ts_lit(as_of))
            .select(*OFFER_COLUMNS)
            .orderBy(F.col("customer_id").asc(), F.col("relevance_score").desc_nulls_first(),
                     F.col("offer_id").asc()))


def offer_summary(active: DataFrame) -> DataFrame:
    """Count, mean relevance and largest discount of active offers per customer."""
    return (active.groupBy("customer_id")
            .agg(F.count(F.lit(1)).alias("active_offers"),
                 F.avg("relevance_score").alias("avg_relevance"),
                 F.max("discount_pct").alias("max_discount")))


BASKET_FIELDS = ["offer_code", "product_id", "relevance_score", "offer_type", "discount_pct", "expires_at", "created_at"]


def offer_baskets(offers: DataFrame, sessions: DataFrame, as_of: datetime) -> DataFrame:
    """Each customer's stored offers still open at ``as_of``, most relevant first, beside their latest session and cart.

    Equal relevance is ordered by the other fields. Customers without a session have NULLs and an empty cart.
    """
    score = F.col("relevance_score")
    order = [F.when(F.isnan(score), 0).otherwise(1).alias("not_nan"), (-score).alias("negated")]
    ranked = (offers.where(F.col("expires_at") > ts_lit(as_of)).groupBy("customer_id")
              .agg(F.sort_array(F.collect_list(F.struct(*order, *BASKET_FIELDS, "offer_id"))).alias("o"))
              .select("customer_id", F.transform("o", lambda x: F.struct(*[x[f].alias(f) for f in BASKET_FIELDS])).alias("offers"),
                      F.col("o.offer_id").alias("offer_ids")))
    latest = (sessions.groupBy("customer_id")
              .agg(F.max(F.struct("last_seen", "session_id", "current_category", "cart_items")).alias("s")))
    return ranked.join(latest, "customer_id", "left").select(
        "customer_id", "offers", "offer_ids", "s.session_id", "s.last_seen", "s.current_category",
        F.coalesce("s.cart_items", F.array().cast(CART_ITEMS)).alias("cart_items"))


def _reasons(*checks: tuple[Column, str]) -> Column:
    return F.array_compact(F.array(*[F.when(cond, F.lit(name)) for cond, name in checks]))


def _too_long(col: str, limit: int) -> tuple[Column, str]:
    return F.coalesce(F.length(F.col(col)) > limit, F.lit(False)), f"too_long_{col}"


def _missing(col: str) -> tuple[Column, str]:
    return F.col(col).isNull(), f"missing_{col}"


def conform_offers(rows: DataFrame, as_of: datetime) -> DataFrame:
    """Fill defaults and check each distinct offer row against the table's rules.

    Defaults: a missing ``offer_id`` becomes UUID text derived from the row's
    other values (so reruns agree), relevance 0 and creation time ``as_of``.
    Output: one row per distinct input row, with ``reasons`` in rule order and
    ``accepted`` when there are none. Relevance outside 0..1 is accepted.
    """
    others = [c for c in OFFER_COLUMNS if c != "offer_id"]
    filled = (rows.select(*OFFER_COLUMNS)
              .withColumn("offer_id", F.coalesce(F.col("offer_id"), uuid_from(*[F.col(c) for c in others]))))
    # Hash-partitioning on offer_id satisfies both the distinct (all columns)
    # and the per-key window, so one shuffle serves both.
    distinct_rows = filled.repartition("offer_id").dropDuplicates()
    key_rows = F.count(F.lit(1)).over(Window.partitionBy("offer_id"))
    checked = distinct_rows.withColumn("__key_rows", key_rows).select(
        "offer_id", "customer_id", "offer_code", "product_id",
        F.coalesce(F.col("relevance_score"), F.lit(0.0)).alias("relevance_score"),
        "offer_type", "discount_pct", "expires_at",
        F.coalesce(F.col("created_at"), ts_lit(as_of)).alias("created_at"),
        "session_id",
        _reasons(
            (F.col("__key_rows") > 1, "duplicate_key"),
            _missing("customer_id"), _missing("offer_code"), _missing("offer_type"),
            _missing("expires_at"),
            _too_long("customer_id", 50), _too_long("offer_code", 50), _too_long("product_id", 50),
            _too_long("session_id", 100),
            (~F.coalesce(F.col("offer_type").isin(*OFFER_TYPES), F.lit(False)), "bad_offer_type"),
            (F.col("discount_pct").isNotNull()
             & ~F.col("discount_pct").between(0, MAX_DISCOUNT), "bad_discount_pct"),
        ).alias("reasons"),
    )
    return checked.withColumn("accepted", F.size("reasons") == 0).select(
        *OFFER_COLUMNS, "accepted", "reasons")


def offers_from_recommendations(recommendations: DataFrame, as_of: datetime,
                                expiry_days: int = 7, discount_pct: int = 10) -> DataFrame:
    """One discount offer per recommended product.

    Code = upper-cased category + discount; relevance = score clamped to 0..1;
    the offer id is UUID text of (customer, code, product), so re-running
    produces the same rows.
    """
    code = F.concat(F.upper(F.col("category")), F.lit(str(discount_pct)))
    return (recommendations
            .select("customer_id", code.alias("offer_code"), "product_id",
                    F.least(F.greatest(F.col("score"), F.lit(0.0)), F.lit(1.0)).alias("relevance_score"))
            .select(uuid_from(F.col("customer_id"), F.col("offer_code"), F.col("product_id")).alias("offer_id"),
                    "customer_id", "offer_code", "product_id", "relevance_score",
                    F.lit("discount").alias("offer_type"), F.lit(discount_pct).cast("int").alias("discount_pct"),
                    ts_lit(as_of + timedelta(days=expiry_days)).alias("expires_at"),
                    ts_lit(as_of).alias("created_at"), F.lit(None).cast("string").alias("session_id")))


UPSERT_KEY = ["customer_id", "offer_code", "product_id"]


def offer_upsert(existing: DataFrame, new_offers: DataFrame) -> DataFrame:
    """New offers replace every existing offer with the same (customer, code, product)."""
    new_keys = new_offers.select(*UPSERT_KEY).distinct()
    kept = existing.join(new_keys, [existing[c].eqNullSafe(new_keys[c]) for c in UPSERT_KEY], "left_anti")
    return kept.select(*OFFER_COLUMNS).unionByName(new_offers.select(*OFFER_COLUMNS))


# Reference SQL (DuckDB dialect) at the default clock 2026-12-01 00:00:00 UTC, used by the tests.
ACTIVE_OFFERS_SQL = """
SELECT offer_id, customer_id, offer_code, product_id, relevance_score, offer_type, discount_pct,
       expires_at, created_at, session_id
FROM personalized_offers WHERE expires_at > TIMESTAMPTZ '2026-12-01 00:00:00+00'
ORDER BY customer_id ASC, relevance_score DESC NULLS FIRST, offer_id ASC
"""

OFFER_SUMMARY_SQL = """
SELECT customer_id, CAST(count(*) AS BIGINT) AS active_offers, avg(relevance_score) AS avg_relevance,
       max(discount_pct) AS max_discount
FROM personalized_offers WHERE expires_at > TIMESTAMPTZ '2026-12-01 00:00:00+00'
GROUP BY customer_id
"""
