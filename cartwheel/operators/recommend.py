"""Recommendations for every shopper at once.

Shoppers are never paired with products. Each job first reduces shoppers to
their query texts; only the distinct texts are searched, and the results are
joined back by text. Many shoppers share a text, so the search is a small
fraction of the shopper count.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window, functions as F

from cartwheel.functions.text import parse_whole
from cartwheel.functions.time import ts_lit
from cartwheel.operators.loads import split_pipe
from cartwheel.operators.retrieval import embed_queries, search_index

FALLBACK_INTERESTS = "Denim Tops"
"""Interests used for a shopper with no current interests."""
QUERY_SUFFIX = " style recommendations"
REC_COLUMNS = ["customer_id", "query_text", "rank", "product_id", "name", "category", "price", "score"]


def _recommend(shopper_texts: DataFrame, index: DataFrame, k: int) -> DataFrame:
    # The texts feed both the search and the join back; a reliable checkpoint in
    # the shared checkpoint folder keeps the click aggregation from running twice.
    shopper_texts = shopper_texts.checkpoint()
    hits = search_index(index, embed_queries(shopper_texts, "query_text"), k)
    return (shopper_texts.join(hits.withColumnRenamed("query", "query_text"), "query_text")
            .select(*REC_COLUMNS))


def interest_query_texts(customers: DataFrame, gold: DataFrame) -> DataFrame:
    """Per shopper: gold categories in rank order + ' style recommendations'."""
    joined = (gold.groupBy("customer_id")
              .agg(F.array_join(F.sort_array(F.collect_list(F.struct("rank", "category")))["category"], " ")
                   .alias("interests")))
    return (customers.select("customer_id").join(joined, "customer_id", "left")
            .select("customer_id",
                    F.concat(F.coalesce(F.col("interests"), F.lit(FALLBACK_INTERESTS)), F.lit(QUERY_SUFFIX))
                    .alias("query_text")))


def recommend_products(customers: DataFrame, gold: DataFrame, index: DataFrame, k: int = 5) -> DataFrame:
    """``k`` products per shopper retrieved with a text built from current interests."""
    return _recommend(interest_query_texts(customers, gold), index, k)


def search_term_texts(clicks: DataFrame, as_of: datetime, days: int = 7, terms: int = 3) -> DataFrame:
    """Per shopper: the ``terms`` latest searches of the last ``days``, newest first, space-joined.

    Repeated deliveries of one event count once. Copies are removed per
    (customer, event) before the per-shopper limit, and the limit runs per
    task first, so a hot shopper contributes only ``terms`` rows per task.
    """
    searches = (clicks.where((F.col("event_type") == "search")
                             & F.col("customer_id").isNotNull() & (F.col("customer_id") != "")
                             & F.col("search_term").isNotNull() & (F.col("search_term") != "")
                             & (F.col("timestamp") > ts_lit(as_of - timedelta(days=days))))
                .select("customer_id", "event_id", "timestamp", "search_term")
                .dropDuplicates(["customer_id", "event_id"]))
    w = Window.partitionBy("customer_id").orderBy(F.col("timestamp").desc(), F.col("event_id").desc())
    latest = searches.withColumn("n", F.row_number().over(w)).where(F.col("n") <= terms)
    return (latest.groupBy("customer_id")
            .agg(F.array_join(F.sort_array(F.collect_list(F.struct("n", "search_term")))["search_term"], " ")
                 .alias("query_text")))


def search_term_recommendations(clicks: DataFrame, index: DataFrame, as_of: datetime,
                                k: int = 5) -> DataFrame:
    return _recommend(search_term_texts(clicks, as_of), index, k)


def new_arrival_recommendations(customers_raw: DataFrame, products: DataFrame, index: DataFrame,
                                as_of: datetime, k: int = 5, days: int = 30) -> DataFrame:
    """Preferred categories (first three, space-joined) matched against recent products."""
    prefs = split_pipe(F.col("preferred_categories"))
    texts = (customers_raw.select("customer_id", prefs.alias("p"))
             .where(F.col("p").isNotNull() & (F.length(F.col("p")[0]) > 0))
             .select("customer_id", F.array_join(F.slice("p", 1, 3), " ").alias("query_text")))
    fresh = products.where((F.col("created_at") > ts_lit(as_of - timedelta(days=days)))
                           & (F.col("created_at") <= ts_lit(as_of))).select("product_id")
    return _recommend(texts, index.join(fresh, "product_id", "left_semi"), k)


INTEREST_ITEM = "struct<category:string,intent_score:double,rank:int>"
PURCHASE_ITEM = ("struct<product_id:string,name:string,category:string,total_amount:double,"
                 "purchase_date:timestamp>")
CANDIDATE_ITEM = "struct<product_id:string,name:string,category:string,price:double,score:double>"


def style_assistant_batch(customers: DataFrame, gold: DataFrame, recent: DataFrame,
                          recommendations: DataFrame) -> DataFrame:
    """One assistant context document per shopper: interests, recent purchases, candidates.

    Each list is built by one ordered aggregation per customer; absent lists
    are empty arrays, and ``context_json`` is the same content as JSON text.
    """
    interests = (gold.groupBy("customer_id")
                 .agg(F.sort_array(F.collect_list(F.struct("rank", "category", "intent_score"))).alias("l"))
                 .select("customer_id", F.transform("l", lambda s: F.struct(
                     s["category"].alias("category"), s["intent_score"].alias("intent_score"),
                     s["rank"].alias("rank"))).alias("interests")))
    purchases = (recent.groupBy("customer_id")
                 .agg(F.sort_array(F.collect_list(F.struct(
                     "pos", "product_id", "name", "category", "total_amount", "purchase_date"))).alias("l"))
                 .select("customer_id", F.transform("l", lambda s: F.struct(
                     s["product_id"].alias("product_id"), s["name"].alias("name"),
                     s["category"].alias("category"), s["total_amount"].alias("total_amount"),
                     s["purchase_date"].alias("purchase_date"))).alias("purchases")))
    candidates = (recommendations.groupBy("customer_id")
                  .agg(F.first("query_text").alias("query_text"),
                       F.sort_array(F.collect_list(F.struct(
                           "rank", "product_id", "name", "category", "price", "score"))).alias("l"))
                  .select("customer_id", "query_text", F.transform("l", lambda s: F.struct(
                      s["product_id"].alias("product_id"), s["name"].alias("name"),
                      s["category"].alias("category"), s["price"].alias("price"),
                      s["score"].alias("score"))).alias("candidates")))
    doc = (customers.select("customer_id")
           .join(candidates, "customer_id", "left")
           .join(interests, "customer_id", "left")
           .join(purchases, "customer_id", "left")
           .select("customer_id", "query_text",
                   F.coalesce("interests", F.array().cast(f"array<{INTEREST_ITEM}>")).alias("interests"),
                   F.coalesce("purchases", F.array().cast(f"array<{PURCHASE_ITEM}>")).alias("purchases"),
                   F.coalesce("candidates", F.array().cast(f"array<{CANDIDATE_ITEM}>")).alias("candidates")))
    return doc.withColumn("context_json", F.to_json(F.struct(
        "customer_id", "query_text", "interests", "purchases", "candidates"),
        {"ignoreNullFields": "false", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}))


def parse_recommendations(responses: DataFrame) -> DataFrame:
    """Assistant answers as product rows.

    A response that is one JSON object gives a row per element of
    ``recommended_products`` (pos from 0) with the top-level ``reasoning`` as
    summary; a missing or empty list gives one row of NULL items. Anything
    else, code fences included, is kept whole in ``raw_text``.
    """
    parsed = responses.select(
        "response_id", "customer_id", "response_text",
        parse_whole("response_text").alias("v"),
    ).withColumn("is_object", F.coalesce(F.schema_of_variant("v").startswith("OBJECT"), F.lit(False)))
    items = F.try_variant_get(F.col("v"), "$.recommended_products", "array<variant>")
    exploded = parsed.select(
        "response_id", "customer_id", "response_text", "is_object", "v",
        F.posexplode_outer(F.when(F.col("is_object"), items)).alias("pos", "item"))

    def field(name: str, kind: str = "string"):
        return F.try_variant_get(F.col("item"), f"$.{name}", kind)

    price_kind = F.schema_of_variant(F.variant_get(F.col("item"), "$.price", "variant"))
    numeric_price = price_kind.isin("BIGINT", "DOUBLE", "FLOAT", "INT") | price_kind.startswith("DECIMAL")
    obj = F.col("is_object")
    return exploded.select(
        "response_id", "customer_id", obj.alias("parsed"),
        F.when(obj, F.col("pos")).cast("int").alias("pos"),
        F.when(obj, field("product_id")).alias("product_id"),
        F.when(obj, field("name")).alias("name"),
        F.when(obj, field("category")).alias("category"),
        F.when(obj & F.coalesce(numeric_price, F.lit(False)), field("price", "double")).alias("price"),
        F.when(obj, field("reasoning")).alias("item_reasoning"),
        F.when(obj, F.try_variant_get(F.col("v"), "$.reasoning", "string")).alias("summary"),
        F.when(~obj, F.col("response_text")).alias("raw_text"),
    )
