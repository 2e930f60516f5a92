"""Declared schemas of the raw and typed retail tables.

Schemas are always declared, never inferred: inference would read card digits
such as ``0042`` as the number 42, and a file stream refuses to start without
a schema.
"""

from pyspark.sql import types as T

S, D, I, L = T.StringType(), T.DoubleType(), T.IntegerType(), T.LongType()
TS, DT = T.TimestampType(), T.DateType()


def _struct(*fields):
    return T.StructType([T.StructField(name, kind, True) for name, kind in fields])


PRODUCT_FIELDS = [
    ("product_id", S), ("name", S), ("category", S), ("subcategory", S), ("price", D),
    ("brand", S), ("description", S), ("tags", S), ("created_at", TS),
]

RAW = {
    "products": _struct(*PRODUCT_FIELDS),
    "product_changes": _struct(
        ("change_id", L), ("product_id", S), ("op", S),
        *[f for f in PRODUCT_FIELDS if f[0] != "product_id"], ("changed_at", TS),
    ),
    "product_embeddings": _struct(
        ("product_id", S), ("model_version", S), ("embedding", T.ArrayType(T.FloatType())),
        ("embedded_at", TS),
    ),
    "customer_profiles": _struct(
        ("customer_id", S), ("first_name", S), ("last_name", S), ("email", S),
        ("credit_card_last4", S), ("age_bucket", S), ("gender", S), ("loyalty_tier", S),
        ("loyalty_points", I), ("ltv_score", D), ("preferred_categories", S),
        ("last_purchase_date", DT), ("created_at", TS),
    ),
    "purchase_history": _struct(
        ("transaction_id", S), ("customer_id", S), ("product_id", S), ("quantity", I),
        ("unit_price", D), ("total_amount", D), ("purchase_date", TS), ("channel", S),
    ),
    "clickstream_events": _struct(
        ("event_id", S), ("session_id", S), ("customer_id", S), ("product_id", S),
        ("event_type", S), ("search_term", S), ("category", S), ("timestamp", TS),
        ("device_type", S), ("referrer", S), ("landed_at", TS),
    ),
    "personalized_offers": _struct(
        ("offer_id", S), ("customer_id", S), ("offer_code", S), ("product_id", S),
        ("relevance_score", D), ("offer_type", S), ("discount_pct", I), ("expires_at", TS),
        ("created_at", TS), ("session_id", S),
    ),
    "active_sessions": _struct(
        ("session_id", S), ("customer_id", S), ("last_seen", TS), ("current_category", S),
        ("cart_items", S), ("intent_snapshot", S),
    ),
    "recommendation_responses": _struct(
        ("response_id", L), ("customer_id", S), ("requested_at", TS), ("response_text", S),
    ),
}

CUSTOMER_TYPED = _struct(
    ("customer_id", S), ("first_name", S), ("last_name", S), ("email", S),
    ("credit_card_last4", S), ("age_bucket", S), ("gender", S), ("loyalty_tier", S),
    ("loyalty_points", I), ("ltv_score", D), ("preferred_categories", T.ArrayType(S)),
    ("last_purchase_date", DT), ("created_at", TS),
)

CART_ITEMS = T.ArrayType(_struct(("product_id", S), ("quantity", I), ("price", D)))
INTENT_SNAPSHOT = T.ArrayType(_struct(("category", S), ("intent_score", D), ("rank", I)))

PII_COLUMNS = ("email", "first_name", "last_name", "credit_card_last4")
"""Personal-data columns of customer profiles, tagged pii=true and masked."""
