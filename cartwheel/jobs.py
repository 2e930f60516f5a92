"""Ready-to-run jobs over a folder of raw retail tables.

Each job takes ``(spark, base)``, where ``base`` holds one Parquet table per
raw dataset (``products.parquet``, ``clickstream_events.parquet``, ...), and
returns a DataFrame over the whole tables. Jobs that publish tables write
them under the shared ``spark.checkpoint.dir`` and return what they wrote.
"""

from __future__ import annotations

from datetime import date, datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, functions as F

from cartwheel import AS_OF
from cartwheel.functions.masking import register_mask_function, tagged_columns
from cartwheel.functions.time import utc_day
from cartwheel.operators import (carts, catalog, customers, governance, intent, loads, marketing, offers, outcomes, quality,
                                 recommend, retrieval, sessions)
from cartwheel.schemas import CUSTOMER_TYPED, PII_COLUMNS
from cartwheel.session import run_folder, table_folder
from cartwheel.sources import csv as csv_io, snapshots
from cartwheel.sources.ranges import key_ranges, range_number
from cartwheel.sources.tables import move_table, point_table, read_raw, replace_table, state_table_scan, stored_tables


def typed_products(spark: SparkSession, base: str) -> DataFrame:
    return loads.load_products(read_raw(spark, base, "products"))


def typed_customers(spark: SparkSession, base: str) -> DataFrame:
    return loads.load_customer_profiles(read_raw(spark, base, "customer_profiles"))


def typed_purchases(spark: SparkSession, base: str) -> DataFrame:
    return loads.load_purchase_history(read_raw(spark, base, "purchase_history"))


def typed_clicks(spark: SparkSession, base: str) -> DataFrame:
    return loads.load_clickstream_events(read_raw(spark, base, "clickstream_events"))


def silver(spark: SparkSession, base: str, as_of: datetime = AS_OF) -> DataFrame:
    return intent.score_events(typed_clicks(spark, base), typed_products(spark, base), as_of)


def gold(spark: SparkSession, base: str, as_of: datetime = AS_OF) -> DataFrame:
    return intent.current_interests(silver(spark, base, as_of), as_of)


# --- typed loads -----------------------------------------------------------

def load_products(spark, base):
    return typed_products(spark, base)


def load_customer_profiles(spark, base):
    return typed_customers(spark, base)


def load_purchase_history(spark, base):
    return typed_purchases(spark, base)


def load_clickstream_events(spark, base):
    return typed_clicks(spark, base)


# --- intent ----------------------------------------------------------------

def score_events(spark, base, as_of: datetime = AS_OF):
    return silver(spark, base, as_of)


def current_interests(spark, base, as_of: datetime = AS_OF):
    return gold(spark, base, as_of)


def current_interests_frozen(spark, base, ingest_as_of: datetime = AS_OF,
                             refresh_as_of: datetime = datetime(2026, 12, 3, tzinfo=AS_OF.tzinfo)):
    """Gold republished at ``refresh_as_of`` from scores frozen at ``ingest_as_of``."""
    return intent.current_interests(silver(spark, base, ingest_as_of), refresh_as_of)


def recent_interest_48h(spark, base, as_of: datetime = AS_OF):
    return intent.recent_interest_48h(silver(spark, base, as_of), as_of)


def browsing_history(spark, base, as_of: datetime = AS_OF):
    return intent.browsing_history(silver(spark, base, as_of))


# --- governance --------------------------------------------------------------

MASKED_ROLE = "marketing_role"


def csv_round_trip(spark, base):
    """Export typed profiles as headered CSV and read the folder back."""
    folder = run_folder(spark, "csv_round_trip") + "/customer_profiles_csv"
    csv_io.csv_export(typed_customers(spark, base), folder)
    return csv_io.csv_scan(spark, folder, CUSTOMER_TYPED)


CLUSTER_KEYS = {
    "products": ["category", "brand"],
    "customer_profiles": ["loyalty_tier", "age_bucket"],
    "purchase_history": ["customer_id", "purchase_date"],
    "clickstream_events": ["customer_id", "event_type"],
}


def _typed_tables(spark, base):
    return {
        "products": typed_products(spark, base),
        "customer_profiles": typed_customers(spark, base),
        "purchase_history": typed_purchases(spark, base),
        "clickstream_events": typed_clicks(spark, base),
    }


def clustered_tables_write(spark, base):
    """Write the four typed tables laid out by their filter keys; rows written per table."""
    root = run_folder(spark, "clustered_tables_write")
    typed = _typed_tables(spark, base)
    for name, keys in CLUSTER_KEYS.items():
        snapshots.clustered_write(typed[name], keys, f"{root}/{name}")
    counts = [spark.read.parquet(f"{root}/{name}").agg(F.count(F.lit(1)).alias("rows"))
              .select(F.lit(name).alias("table_name"), "rows") for name in CLUSTER_KEYS]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def tag_pii_columns(spark, base):
    """Tag the PII columns, write the table, and report each column's tag as read back."""
    path = run_folder(spark, "tag_pii_columns") + "/customer_profiles"
    governance.tag_pii_columns(typed_customers(spark, base)).write.parquet(path)
    written = spark.read.parquet(path)
    tagged = set(tagged_columns(written))
    return spark.createDataFrame([(c, c in tagged) for c in written.columns], "column_name string, pii boolean")


def high_value_segment(spark, base):
    """Write customer profiles with ``is_high_value`` and return the flags as written."""
    path = run_folder(spark, "high_value_segment")
    governance.high_value_segment(typed_customers(spark, base)).write.parquet(path)
    return spark.read.parquet(path).select("customer_id", "ltv_score", "is_high_value")


def high_value_segment_exact(spark, base):
    return governance.high_value_segment(typed_customers(spark, base), exact=True).select(
        "customer_id", "ltv_score", "is_high_value")


#: Customer profiles lie in a database of their own; readers are given the other one, which holds only the views of their roles.
CUSTOMER_VAULT, CUSTOMER_VIEWS = "customer_vault", "customer_views"


def store_customers(spark, path: str) -> str:
    """Let the table behind all role views read the profiles in the folder ``path``; returns its name."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {CUSTOMER_VIEWS} LOCATION '{table_folder(spark, CUSTOMER_VIEWS)}'")
    return point_table(spark, "customer_profiles", CUSTOMER_VAULT, table_folder(spark, CUSTOMER_VAULT), path)


def publish_role_views(spark, base, roles=(MASKED_ROLE, "support_role")):
    """Store the customer profiles, publish each role's lasting view of them, and report what the role can read there."""
    table = store_customers(spark, snapshots.publish(typed_customers(spark, base), table_folder(spark, "customer_profiles")))
    views = {role: governance.publish_role_view(spark, table, role, CUSTOMER_VIEWS) for role in roles}
    return reduce(DataFrame.unionByName, [quality.readable_report(spark.table(view), role) for role, view in views.items()])


def masked_profiles(spark, base, role: str = MASKED_ROLE) -> DataFrame:
    """The rows of a role's customer view, for use in other jobs; nothing is published."""
    return governance.masked_customer_view(typed_customers(spark, base), role)


def masked_customer_view(spark, base, role: str = MASKED_ROLE):
    """Publish the customer view of ``role``, the only customer table that it reads, and return its rows as found there."""
    governance.role_view_name(role)
    table = store_customers(spark, snapshots.publish(typed_customers(spark, base), table_folder(spark, "customer_profiles")))
    return spark.table(governance.publish_role_view(spark, table, role, CUSTOMER_VIEWS))


def customer_name_search(spark, base, term: str = "Ri", role: str = "support_role"):
    return governance.customer_name_search(masked_profiles(spark, base, role), term)


def customer_name_search_masked(spark, base, term: str = "Ri"):
    return customer_name_search(spark, base, term, MASKED_ROLE)


# --- marketing ---------------------------------------------------------------

def lifetime_value(spark, base):
    return marketing.lifetime_value(typed_purchases(spark, base))


def churn_risk(spark, base, as_of: datetime = AS_OF):
    return marketing.churn_risk(typed_customers(spark, base), typed_clicks(spark, base), as_of)


def recent_category_interest(spark, base, as_of: datetime = AS_OF):
    return marketing.recent_category_interest(typed_clicks(spark, base), as_of)


def lapsed_top_browsers(spark, base, as_of: datetime = AS_OF, category: str = "Denim"):
    return marketing.lapsed_top_browsers(typed_customers(spark, base), typed_clicks(spark, base), as_of,
                                         category)


def lapsed_top_browsers_approx(spark, base, as_of: datetime = AS_OF, category: str = "Denim"):
    return marketing.lapsed_top_browsers(typed_customers(spark, base), typed_clicks(spark, base), as_of,
                                         category, approximate=True)


def tier_category_breakdown(spark, base, as_of: datetime = AS_OF):
    return marketing.tier_category_breakdown(typed_clicks(spark, base), typed_customers(spark, base), as_of)


def tier_category_breakdown_approx(spark, base, as_of: datetime = AS_OF):
    return marketing.tier_category_breakdown_approx(typed_clicks(spark, base), typed_customers(spark, base),
                                                    as_of)


def daily_tier_category_sketches(spark, base, as_of: datetime = AS_OF):
    """Write daily customer sketches of all days, then estimate days and weeks from the stored table."""
    path = run_folder(spark, "daily_tier_category_sketches")
    all_days = (as_of.date() - date(1970, 1, 1)).days
    marketing.daily_tier_category_sketches(typed_clicks(spark, base), typed_customers(spark, base), as_of, all_days).write.parquet(path)
    return marketing.sketch_day_ranges(spark.read.parquet(path))


def tier_category_daily_trend(spark, base, as_of: datetime = AS_OF):
    return marketing.tier_category_daily_trend(typed_clicks(spark, base), typed_customers(spark, base), as_of)


def reengagement_audience(spark, base, as_of: datetime = AS_OF, role: str = MASKED_ROLE):
    lapsed = lapsed_top_browsers(spark, base, as_of)
    return customers.reengagement_audience(
        lapsed, masked_profiles(spark, base, role), gold(spark, base, as_of),
        state_table_scan(spark, base, "personalized_offers"), as_of)


# --- customer views ----------------------------------------------------------

LOOKUP_KEYS = ["CUST-000000001", " CUST-000000002 ", "CUST-000000002", "cust-000000003", "CUST-999999999"]
INTEREST_KEYS = ["CUST-000000001", "CUST-000000002", "CUST-000000002", "cust-000000003"]


def customer_lookup(spark, base, keys=tuple(LOOKUP_KEYS)):
    return customers.customer_lookup(typed_customers(spark, base), customers.keys_frame(spark, keys, trim=True))


def purchase_summary(spark, base):
    return customers.purchase_summary(typed_customers(spark, base), typed_purchases(spark, base))


def loyalty_profile(spark, base):
    flagged = governance.high_value_segment(typed_customers(spark, base))
    return customers.loyalty_profile(flagged, typed_purchases(spark, base))


def interest_lookup(spark, base, as_of: datetime = AS_OF, keys=tuple(INTEREST_KEYS), k: int = 3):
    return customers.interest_lookup(gold(spark, base, as_of), customers.keys_frame(spark, keys), k)


def recent_purchases(spark, base, n: int = 5):
    return customers.recent_purchases(typed_purchases(spark, base), typed_products(spark, base), n)


def portal_customer_table(spark, base, as_of: datetime = AS_OF, role: str = MASKED_ROLE):
    """Precompute the portal's serving table, written sorted by customer_id."""
    table = customers.portal_customer_table(
        masked_profiles(spark, base, role), typed_purchases(spark, base),
        state_table_scan(spark, base, "personalized_offers"), gold(spark, base, as_of), as_of)
    folder = snapshots.publish(table.repartitionByRange("customer_id"), table_folder(spark, "portal_customers"), sort_by=["customer_id"])
    return spark.read.parquet(folder)


# --- offers and sessions -----------------------------------------------------

def raw_offers(spark, base):
    return state_table_scan(spark, base, "personalized_offers")


def active_offers(spark, base, as_of: datetime = AS_OF):
    return offers.active_offers(raw_offers(spark, base), as_of)


def offer_summary(spark, base, as_of: datetime = AS_OF):
    return offers.offer_summary(offers.active_offers(raw_offers(spark, base), as_of))


def conform_offers(spark, base, as_of: datetime = AS_OF):
    return offers.conform_offers(raw_offers(spark, base), as_of)


def publish_offer_store(spark, base, table: str, as_of: datetime = AS_OF) -> str:
    """Check raw offers, quarantine rejects with reasons, publish the accepted snapshot."""
    checked = offers.conform_offers(raw_offers(spark, base), as_of)
    staged = f"{table}/_staged/{datetime.now().strftime('%Y%m%d%H%M%S%f')}"
    checked.write.parquet(staged)
    conformed = spark.read.parquet(staged)
    snapshots.publish(conformed.where(~F.col("accepted")), f"{table}/_quarantine")
    return snapshots.publish(conformed.where(F.col("accepted")).select(*offers.OFFER_COLUMNS), f"{table}/offers")


def offer_store_refresh(spark, base, as_of: datetime = AS_OF):
    table = table_folder(spark, "offer_store")
    return spark.read.parquet(publish_offer_store(spark, base, table, as_of))


def product_index(spark, base, index: str | None = None) -> DataFrame:
    """The published index at the address ``index``, so that only query texts are embedded; without one, the catalog is embedded here."""
    return snapshots.read_current(spark, index) if index else retrieval.product_index_build(typed_products(spark, base))


def recommendations(spark, base, as_of: datetime = AS_OF, k: int = 5, index: str | None = None) -> DataFrame:
    return recommend.recommend_products(typed_customers(spark, base), gold(spark, base, as_of),
                                        product_index(spark, base, index), k)


def offer_upsert(spark, base, as_of: datetime = AS_OF, index: str | None = None):
    """Turn current recommendation scores into offers and publish the new offer state."""
    table = table_folder(spark, "offer_store")
    existing = spark.read.parquet(publish_offer_store(spark, base, table, as_of))
    new = offers.offers_from_recommendations(recommendations(spark, base, as_of, index=index), as_of)
    merged = offers.offer_upsert(existing, new)
    return spark.read.parquet(snapshots.publish(merged, f"{table}/offers"))


def offer_store_parallel_read(spark, base, parts: int = 16):
    """Read the offer table in key ranges of similar size, store the rows read as a snapshot, and report its ranges.

    ``base`` is a folder or a JDBC address. Rows without a key form the last range."""
    stored = state_table_scan(spark, base, "personalized_offers", parts=parts)
    ranges = key_ranges(stored, "offer_id", parts)
    numbered = stored.withColumn("part", range_number(F.col("offer_id"), ranges))
    folder = snapshots.publish(numbered.repartition("part"), table_folder(spark, "offer_snapshot"), partition_by=["part"])
    return (spark.read.parquet(folder).groupBy("part")
            .agg(F.min("offer_id").alias("first_id"), F.max("offer_id").alias("last_id"), F.count(F.lit(1)).alias("row_count")))


def conform_sessions(spark, base, as_of: datetime = AS_OF):
    return sessions.conform_sessions(state_table_scan(spark, base, "active_sessions"), as_of)


def session_store_upsert(spark, base, as_of: datetime = AS_OF):
    """Merge accepted session updates and publish the session table as a new version."""
    checked = sessions.conform_sessions(state_table_scan(spark, base, "active_sessions"), as_of)
    merged = sessions.session_store_upsert(checked.where(F.col("accepted")))
    table = table_folder(spark, "sessions")
    return spark.read.parquet(snapshots.publish(merged, table, sort_by=["session_id"]))


def session_state(spark, base, as_of: datetime = AS_OF):
    return sessions.session_state(silver(spark, base, as_of), typed_products(spark, base))


# --- catalog and retrieval ---------------------------------------------------

#: Address of the published index below the table folder; recommendation jobs take it as ``index``.
PRODUCT_INDEX = "product_index"


def merged_catalog(spark, base):
    return catalog.catalog_merge(read_raw(spark, base, "products"), read_raw(spark, base, "product_changes"))


def catalog_merge(spark, base):
    """Apply the change feed to the given catalog and publish the result as a new table version.

    The input catalog stays readable as it is until the new version is complete."""
    table = table_folder(spark, "products")
    return spark.read.parquet(snapshots.publish(merged_catalog(spark, base), table))


def product_index_build(spark, base):
    """Embed every description and publish the index."""
    table = table_folder(spark, PRODUCT_INDEX)
    folder = snapshots.publish(product_index(spark, base), table)
    return spark.read.parquet(folder).select(*retrieval.INDEX_COLUMNS)


def product_index_sync(spark, base):
    """Bring the stored index in line with the change feed; only new or changed text is embedded. The first run builds the index."""
    table = table_folder(spark, PRODUCT_INDEX)
    if snapshots.current_version(spark, table) is None:
        snapshots.publish(product_index(spark, base), table)
    synced = retrieval.product_index_sync(snapshots.read_current(spark, table), merged_catalog(spark, base))
    return spark.read.parquet(snapshots.publish(synced, table)).select(*retrieval.INDEX_COLUMNS)


SEARCH_QUERIES = ["Denim Tops style recommendations", "waterproof coat", ""]


def similarity_search(spark, base, queries=tuple(SEARCH_QUERIES), k: int = 5, index: str | None = None):
    texts = spark.createDataFrame([(q,) for q in queries], "query string")
    return retrieval.similarity_search(product_index(spark, base, index), texts, k)


def recommend_products(spark, base, as_of: datetime = AS_OF, k: int = 5, index: str | None = None):
    return recommendations(spark, base, as_of, k, index)


def search_term_recommendations(spark, base, as_of: datetime = AS_OF, k: int = 5, index: str | None = None):
    return recommend.search_term_recommendations(read_raw(spark, base, "clickstream_events"),
                                                 product_index(spark, base, index), as_of, k)


def new_arrival_recommendations(spark, base, as_of: datetime = AS_OF, k: int = 5, index: str | None = None):
    return recommend.new_arrival_recommendations(read_raw(spark, base, "customer_profiles"),
                                                 typed_products(spark, base), product_index(spark, base, index),
                                                 as_of, k)


def style_assistant_batch(spark, base, as_of: datetime = AS_OF, index: str | None = None):
    """Build every shopper's assistant context and write the context table."""
    docs = recommend.style_assistant_batch(
        typed_customers(spark, base), gold(spark, base, as_of),
        customers.recent_purchases(typed_purchases(spark, base), typed_products(spark, base)),
        recommendations(spark, base, as_of, index=index))
    return spark.read.parquet(snapshots.publish(docs, table_folder(spark, "assistant_contexts")))


def parse_recommendations(spark, base):
    return recommend.parse_recommendations(read_raw(spark, base, "recommendation_responses"))


def similar_products(spark, base, model_version: str = "emb-v1", k: int = 10):
    return retrieval.similar_products(read_raw(spark, base, "products"),
                                      read_raw(spark, base, "product_embeddings"), model_version, k)


def similar_products_approx(spark, base, model_version: str = "emb-v1", k: int = 10):
    return retrieval.similar_products_approx(read_raw(spark, base, "products"),
                                             read_raw(spark, base, "product_embeddings"), model_version, k)


# --- quality and setup -------------------------------------------------------

def raw_counts(spark, base) -> dict[str, int]:
    return {name: read_raw(spark, base, name).count() for name in CLUSTER_KEYS}


def row_count_check(spark, base, expected: dict | None = None):
    return quality.row_count_check(_typed_tables(spark, base), expected or raw_counts(spark, base))


def segment_share_check(spark, base):
    return quality.segment_share_check(governance.high_value_segment(typed_customers(spark, base)))


class SetupCheckFailed(RuntimeError):
    """A row-count or high-value-share check of the setup job failed."""


def governed_customers(spark, base) -> DataFrame:
    """Customer profiles with the high-value flag and the tags of personal data."""
    return governance.tag_pii_columns(governance.high_value_segment(typed_customers(spark, base)))


def run_setup(spark, base, root: str, role: str = MASKED_ROLE) -> DataFrame:
    """Load, flag, tag, mask and validate; the check report is written before any failure."""
    typed = _typed_tables(spark, base)
    typed["customer_profiles"] = governed_customers(spark, base)
    for name, keys in CLUSTER_KEYS.items():
        snapshots.clustered_write(typed[name], keys, f"{root}/{name}")
    register_mask_function(spark)
    written = {name: spark.read.parquet(f"{root}/{name}") for name in CLUSTER_KEYS}
    governance.publish_role_view(spark, store_customers(spark, f"{root}/customer_profiles"), role, CUSTOMER_VIEWS)
    expected = raw_counts(spark, base)
    tagged = set(tagged_columns(written["customer_profiles"]))
    checks = [quality.row_count_check({n: written[n]}, {n: expected[n]})
              .select(F.lit("row_count").alias("check"), F.col("table_name").alias("subject"),
                      F.col("expected").cast("string").alias("expected"),
                      F.col("actual").cast("string").alias("actual"), "passed")
              for n in CLUSTER_KEYS]
    share = quality.segment_share_check(written["customer_profiles"])
    checks.append(share.select(F.lit("high_value_share").alias("check"),
                               F.lit("customer_profiles").alias("subject"), F.lit("9-12").alias("expected"),
                               F.format_number(F.col("pct"), 2).alias("actual"), "passed"))
    static = [("pii_tag", c, "true", str(c in tagged).lower(), c in tagged) for c in PII_COLUMNS]
    has_mask = spark.catalog.functionExists("mask_pii")
    static.append(("mask_function", "mask_pii", "true", str(has_mask).lower(), has_mask))
    checks.append(spark.createDataFrame(
        static, "check string, subject string, expected string, actual string, passed boolean"))
    report = checks[0]
    for c in checks[1:]:
        report = report.unionByName(c)
    report.write.parquet(f"{root}/check_report")
    result = spark.read.parquet(f"{root}/check_report")
    failed = result.where(F.col("check").isin("row_count", "high_value_share") & ~F.col("passed")).count()
    if failed:
        raise SetupCheckFailed(f"{failed} setup checks failed; see {root}/check_report")
    return result


def setup_governed_tables(spark, base):
    return run_setup(spark, base, run_folder(spark, "setup_governed_tables"))


def governance_audit(spark, base):
    """Audit the tags of the customer table as written; the other tables of the setup are not touched."""
    path = run_folder(spark, "governance_audit") + "/customer_profiles"
    snapshots.clustered_write(governed_customers(spark, base), CLUSTER_KEYS["customer_profiles"], path)
    register_mask_function(spark)
    return quality.governance_audit(spark, spark.read.parquet(path), list(PII_COLUMNS))


def embed_products_with_model(spark, base, dims: int = 32):
    """Index built with a learned text model instead of hashed words.

    The model here is MLlib Word2Vec trained on the catalog's own
    descriptions; any fitted Transformer or batch embedding callable can be
    passed to :func:`cartwheel.operators.retrieval.embed_with_model` instead.
    """
    from pyspark.ml.feature import Word2Vec

    from cartwheel.functions.text import tokens

    products = typed_products(spark, base)
    tokenised = products.withColumn("tokens", tokens(F.col("description")))
    partitions = max(1, spark.sparkContext.defaultParallelism // 2)
    model = Word2Vec(vectorSize=dims, minCount=1, inputCol="tokens", outputCol="vector", seed=42,
                     maxIter=2, numPartitions=partitions).fit(tokenised)
    return retrieval.embed_with_model(products, model)


# --- published tables and follow-up ------------------------------------------

def publish_marketing_tables(spark, base, as_of: datetime = AS_OF, database: str = "marketing"):
    """Publish the four tables that marketers query by name, personal data masked, and report their columns as read back."""
    root = run_folder(spark, "publish_marketing_tables")
    tables = {
        "customer_profiles": governance.masked_customer_view(governance.high_value_segment(typed_customers(spark, base)), MASKED_ROLE),
        "purchase_history": typed_purchases(spark, base),
        "clickstream_silver": snapshots.clustered(silver(spark, base, as_of), ["customer_id", "category"]),
        "customer_current_interests": gold(spark, base, as_of),
    }
    published = [quality.column_report(replace_table(df, name, database, f"{root}/schema", f"{root}/{name}"), name)
                 for name, df in tables.items()]
    return reduce(DataFrame.unionByName, published)


def silver_catalog_backfill(spark, base, as_of: datetime = AS_OF):
    """Store silver by event date, then publish a version with the changed catalog's names and categories.

    The first version stays readable until the second is complete, and its scores are kept."""
    table = run_folder(spark, "silver_catalog_backfill") + "/silver"

    def store(rows: DataFrame) -> DataFrame:
        dated = rows.withColumn("event_date", utc_day(F.col("timestamp"))).hint("rebalance", "event_date")
        folder = snapshots.publish(dated, table, ["event_date", "customer_id", "category"], ["event_date"])
        return spark.read.parquet(folder).select(*intent.SILVER_COLUMNS)

    return store(catalog.backfill_silver(store(silver(spark, base, as_of)), merged_catalog(spark, base)))


def offer_baskets(spark, base, as_of: datetime = AS_OF):
    """Publish each shopper's open offers with their latest session and cart, sorted for lookup by customer.

    ``base`` is a folder or a JDBC address; offers and sessions are checked, stored and read back first."""
    stored = spark.read.parquet(publish_offer_store(spark, base, table_folder(spark, "offer_store"), as_of))
    baskets = offers.offer_baskets(stored, session_store_upsert(spark, base, as_of), as_of)
    folder = snapshots.publish(baskets.repartitionByRange("customer_id"), table_folder(spark, "offer_baskets"), sort_by=["customer_id"])
    return spark.read.parquet(folder)


#: Stored tables, published by the jobs above, that hold a customer_id.
CUSTOMER_STATES = ["customer_profiles", "portal_customers", "offer_store/offers", "offer_store/_quarantine", "offer_snapshot", "sessions", "offer_baskets", "assistant_contexts",
                   "key_violations"]
CUSTOMER_TABLES = ["customer_profiles", "purchase_history", "clickstream_events", "personalized_offers", "active_sessions",
                   "recommendation_responses"]


def erase_customers(spark, base, customer_ids=("CUST-000000001", "CUST-000000002", "CUST-000000003"), derived=(), database: str = "marketing"):
    """Write a version of every customer table without the given shoppers and report the rows removed.

    Everything that the jobs here have published gets a new version without them too, at the same address or under the same name: the
    tables in CUSTOMER_STATES, those of ``database`` and of the role views, and the published tables in the folders that ``derived`` names.
    Files of earlier versions are never deleted here: expire them with the storage's own retention."""
    root, keys = run_folder(spark, "erase_customers"), customers.keys_frame(spark, customer_ids, trim=True)
    published = [t for t in (table_folder(spark, name) for name in CUSTOMER_STATES) if snapshots.current_version(spark, t)]
    for table in (*published, *derived):
        snapshots.publish(customers.without_customers(snapshots.read_current(spark, table), keys), table)
    for name in stored_tables(spark, database, "customer_id") + stored_tables(spark, CUSTOMER_VAULT, "customer_id"):
        move_table(customers.without_customers(spark.table(name), keys), name, f"{root}/{name.replace('`', '')}")
    reports = []
    for name in CUSTOMER_TABLES:
        given = state_table_scan(spark, base, name)
        left = spark.read.parquet(snapshots.publish(customers.without_customers(given, keys), f"{root}/{name}"))
        counts = given.agg(F.count(F.lit(1)).alias("rows_before")).withColumn("rows_left", left.agg(F.count(F.lit(1))).scalar())
        reports.append(counts.select(F.lit(name).alias("table_name"), "rows_before",
                                     (F.col("rows_before") - F.col("rows_left")).alias("rows_erased"), "rows_left"))
    return reduce(DataFrame.unionByName, reports)


BACKTEST_CUTOFFS = [datetime(2026, 11, day, tzinfo=AS_OF.tzinfo) for day in (10, 17, 24)]


def interest_backtest(spark, base, cutoffs=tuple(BACKTEST_CUTOFFS), half_lives=(24, 48, 96)):
    """How often interests at each cutoff and half-life foretold the categories put in carts in the next week."""
    events = loads.normalize_clicks(read_raw(spark, base, "clickstream_events"), keep_landed_at=True)
    return outcomes.interest_backtest(events, typed_products(spark, base), list(cutoffs), list(half_lives))


def recommendation_outcomes(spark, base, days: int = 7):
    """Whether each product that the assistant recommended was clicked, put in the cart or bought within ``days``."""
    asked = read_raw(spark, base, "recommendation_responses").select("response_id", "requested_at")
    return outcomes.recommendation_outcomes(parse_recommendations(spark, base).join(asked, "response_id"),
                                            typed_clicks(spark, base), typed_purchases(spark, base), days)


def carted_together(spark, base, k: int = 10):
    """For every product the ``k`` products most often put in the same cart, to complete carts and build bundles."""
    return carts.carted_together(typed_clicks(spark, base), typed_products(spark, base), k)


def price_drop_alerts(spark, base, as_of: datetime = AS_OF):
    """Shoppers who left a product in their cart that now costs less."""
    return carts.price_drops(typed_clicks(spark, base), typed_products(spark, base), read_raw(spark, base, "product_changes"),
                             typed_purchases(spark, base), as_of)


KEY_VIOLATIONS = "key_violations"


def key_integrity_check(spark, base):
    """Check the keys of the retail tables and publish the rows that break them, with the broken rule, for repair.

    Each row is kept as JSON in the table KEY_VIOLATIONS; the tables themselves stay unchanged."""
    raw = {name: read_raw(spark, base, name) for name in (*quality.PRIMARY_KEYS, "personalized_offers")}
    found = [(table, column, "primary_key", quality.repeated_keys(raw[table], column)) for table, column in quality.PRIMARY_KEYS.items()]
    found += [(table, column, "foreign_key", quality.unmatched_keys(raw[table], column, raw[known])) for table, column, known in quality.FOREIGN_KEYS]
    broken = reduce(DataFrame.unionByName, [rows.select(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), F.lit(rule).alias("rule"), "*")
                                            for table, column, rule, rows in found])
    rules = spark.createDataFrame([rule[:3] for rule in found], "table_name string, column_name string, rule string")
    sizes = reduce(DataFrame.unionByName, [rows.agg(F.count(F.lit(1)).alias("row_count")).withColumn("table_name", F.lit(name)) for name, rows in raw.items()])
    violations = spark.read.parquet(snapshots.publish(broken, table_folder(spark, KEY_VIOLATIONS)))
    return quality.key_report(violations, rules.join(sizes, "table_name"))
