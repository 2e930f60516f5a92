"""Product vector index and nearest-neighbour search.

The default embedder is the hashed bag of words in
:mod:`cartwheel.functions.text`: lexical, not semantic, but deterministic and
computed JVM-side. ``embed_with_model`` plugs in any learned model instead.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.ml import Transformer
from pyspark.sql import DataFrame, Window, functions as F, types as T

from cartwheel.functions.scoring import absolute_tie_key
from cartwheel.functions.text import hashed_terms, laid_out, norm, unit_vector
from cartwheel.plans.inverted import inverted_top_k
from cartwheel.plans.topk import ITEM_BLOCK_ROWS, QUERY_BLOCK_ROWS, blocked_top_k, top_k_block

INDEX_COLUMNS = ["product_id", "name", "category", "price", "embedding"]


def product_index_build(products: DataFrame) -> DataFrame:
    """Hashed description vector beside id, name, category and price.

    ``terms`` holds the vector without its zeros, which is all that a search
    reads, and ``description_md5`` lets a later sync re-embed only changed text.
    """
    return products.select(
        "product_id", "name", "category", "price",
        hashed_terms(F.col("description")).alias("terms"),
        F.md5(F.coalesce(F.col("description"), F.lit(""))).alias("description_md5"),
        F.col("description").isNull().alias("description_null"),
    ).withColumn("embedding", laid_out(F.col("terms")))


def texts_to_embed(index: DataFrame, catalog: DataFrame) -> DataFrame:
    """Products of ``catalog`` that are new to ``index`` or have another description there: what a sync embeds."""
    same = index.select("product_id", F.col("description_md5").alias("__md5"))
    now = catalog.withColumn("__md5", F.md5(F.coalesce(F.col("description"), F.lit(""))))
    return now.join(same, ["product_id", "__md5"], "left_anti").drop("__md5")


def product_index_sync(index: DataFrame, catalog: DataFrame) -> DataFrame:
    """Bring ``index`` in line with the merged ``catalog``.

    Products gone from the catalog drop out, metadata is refreshed from the
    catalog, and only new or changed descriptions are embedded again: the
    vector expression sits in a CASE branch that unchanged rows never reach.
    """
    old = index.select("product_id", F.col("terms").alias("__old_terms"), F.col("embedding").alias("__old_vec"),
                       F.col("description_md5").alias("__old_md5"))
    md5 = F.md5(F.coalesce(F.col("description"), F.lit("")))
    unchanged = F.col("__old_vec").isNotNull() & (F.col("__old_md5") == md5)
    return (catalog.join(old, "product_id", "left")
            .select("product_id", "name", "category", "price",
                    F.when(unchanged, F.col("__old_terms")).otherwise(hashed_terms(F.col("description"))).alias("terms"),
                    md5.alias("description_md5"), F.col("description").isNull().alias("description_null"),
                    F.when(unchanged, F.col("__old_vec")).alias("embedding"))
            .withColumn("embedding", F.coalesce("embedding", laid_out(F.col("terms")))))


def embed_queries(texts: DataFrame, text_col: str = "query") -> DataFrame:
    """Distinct query texts with their hashed vectors, without zeros, as ``(qkey, terms)``."""
    return (texts.select(F.col(text_col).alias("qkey")).where(F.col("qkey").isNotNull()).distinct()
            .select("qkey", hashed_terms(F.col("qkey")).alias("terms")))


def search_index(index: DataFrame, query_vectors: DataFrame, k: int = 5) -> DataFrame:
    """Top ``k`` products per query vector: ``query, rank, product_id, name, category, price, score``.

    The score is the dot product of unit vectors (cosine), 0 when either is all
    zeros; ties within 1e-9 go to the smaller product id.
    """
    items = index.select(F.col("product_id").alias("ikey"), "terms")
    hits = inverted_top_k(query_vectors, items, k)
    meta = index.select(F.col("product_id").alias("ikey"), "name", "category", "price")
    return (hits.join(meta, "ikey")
            .select(F.col("qkey").alias("query"), "rank", F.col("ikey").alias("product_id"),
                    "name", "category", "price", "score"))


def similarity_search(index: DataFrame, texts: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` products most similar to each distinct query text."""
    return search_index(index, embed_queries(texts), k)


def model_vectors(products: DataFrame, embeddings: DataFrame, model_version: str) -> DataFrame:
    """Catalog products with a usable vector of ``model_version``, scaled to unit length.

    Products without a vector, with a NULL vector or with a zero-norm vector
    are not candidates.
    """
    vecs = (embeddings.where((F.col("model_version") == model_version) & F.col("embedding").isNotNull())
            .select("product_id", F.transform("embedding", lambda x: x.cast("double")).alias("v")))
    joined = vecs.join(products.select("product_id"), "product_id", "left_semi")
    return (joined.where(norm(F.col("v")) > 0)
            .select("product_id", unit_vector(F.col("v")).alias("unit")))


def similar_products(products: DataFrame, embeddings: DataFrame, model_version: str = "emb-v1",
                     k: int = 10) -> DataFrame:
    """Exact ``k`` nearest other products by cosine of the model vectors."""
    unit = model_vectors(products, embeddings, model_version).checkpoint()
    hits = blocked_top_k(unit.select(F.col("product_id").alias("qkey"), F.col("unit").alias("qvec")),
                         unit.select(F.col("product_id").alias("ikey"), F.col("unit").alias("ivec")),
                         k, exclude_self=True)
    return hits.select(F.col("qkey").alias("product_id"), "rank", F.col("ikey").alias("neighbor_id"),
                       "score")


#: Products whose exact neighbours show how many cells must be searched, and the share of those neighbours to reach.
RECALL_QUERIES, RECALL_TARGET = 500, 0.96


def similar_products_approx(products: DataFrame, embeddings: DataFrame, model_version: str = "emb-v1",
                            k: int = 10, clusters: int | None = None, probes: int | None = None,
                            seed: int = 7) -> DataFrame:
    """Approximate ``k`` nearest neighbours through an inverted-file index.

    MLlib k-means partitions the unit vectors into cells; each product is
    compared only with the products of its ``probes`` nearest cells, block by
    block, and scores are exact cosines. Without ``probes``, the exact
    neighbours of RECALL_QUERIES products tell how many cells reach
    RECALL_TARGET, so recall holds as the catalog grows.
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.functions import array_to_vector

    unit = model_vectors(products, embeddings, model_version).checkpoint()
    n = unit.agg(F.count(F.lit(1))).first()[0]
    if n == 0:
        return unit.select(F.col("product_id"), F.lit(1).alias("rank"),
                           F.col("product_id").alias("neighbor_id"), F.lit(0.0).alias("score")).limit(0)
    cells = clusters or max(1, int(round(np.sqrt(n) / 2)))
    features = unit.select(array_to_vector("unit").alias("features")).checkpoint()
    centers = np.array(KMeans(k=cells, seed=seed, maxIter=20).fit(features).clusterCenters())
    probes = probes or _probes_for_recall(unit, centers, k)
    hits = _cell_top_k(unit.withColumn("cells", _nearest_cells(centers, probes)("unit")).checkpoint(), k)
    w = Window.partitionBy("qkey").orderBy(absolute_tie_key(F.col("score")).desc(), F.col("ikey").asc())
    best = hits.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return best.select(F.col("qkey").alias("product_id"), F.col("rank").cast("int").alias("rank"),
                       F.col("ikey").alias("neighbor_id"), "score")


def _nearest_cells(centers: np.ndarray, count: int):
    """The ``count`` cells whose centres are nearest to a vector, nearest first; the first is the vector's own."""
    @F.pandas_udf("array<int>")
    def cells(vectors: pd.Series) -> pd.Series:
        if vectors.empty:
            return vectors
        nearness = np.vstack(vectors.to_numpy()) @ centers.T - (centers ** 2).sum(axis=1) / 2
        return pd.Series(list(np.argsort(-nearness, axis=1, kind="stable")[:, :count].astype(np.int32)))
    return cells


def _probes_for_recall(unit: DataFrame, centers: np.ndarray, k: int) -> int:
    queries = (unit.orderBy(F.xxhash64("product_id"), "product_id").limit(RECALL_QUERIES)
               .select(F.col("product_id").alias("qkey"), F.col("unit").alias("qvec")).checkpoint())
    exact = blocked_top_k(queries, unit.select(F.col("product_id").alias("ikey"), F.col("unit").alias("ivec")), k, exclude_self=True)
    order = queries.select("qkey", _nearest_cells(centers, len(centers))("qvec").alias("order"))
    own = unit.select(F.col("product_id").alias("ikey"), _nearest_cells(centers, 1)("unit")[0].alias("cell"))
    place = F.array_position("order", F.col("cell"))
    reached = exact.join(order, "qkey").join(own, "ikey").agg(F.percentile(place, RECALL_TARGET)).first()[0]
    return int(np.ceil(reached or 1))


def _cell_top_k(members: DataFrame, k: int) -> DataFrame:
    """Best items of each probed cell; a large cell is cut into blocks, and each pair of blocks is one task's group."""
    queries = members.select(F.col("product_id").alias("qkey"), F.col("unit").alias("qvec"), F.explode("cells").alias("cell"))
    items = members.select(F.col("product_id").alias("ikey"), F.col("unit").alias("ivec"), F.col("cells")[0].alias("cell"))

    def blocks(rows: DataFrame, size: int, name: str) -> DataFrame:
        return rows.groupBy("cell").agg(F.ceil(F.count(F.lit(1)) / size).alias(name))

    def every(count: str):
        return F.explode(F.sequence(F.lit(0).cast("long"), F.col(count) - 1))

    # One row for each cell, about half the square root of the catalog's size.
    sizes = F.broadcast(blocks(queries, QUERY_BLOCK_ROWS, "q_blocks").join(blocks(items, ITEM_BLOCK_ROWS, "i_blocks"), "cell"))
    q = queries.join(sizes, "cell").select("qkey", "qvec", "cell", F.pmod(F.xxhash64("qkey"), "q_blocks").alias("qb"), every("i_blocks").alias("ib"))
    i = items.join(sizes, "cell").select("ikey", "ivec", "cell", F.pmod(F.xxhash64("ikey"), "i_blocks").alias("ib"), every("q_blocks").alias("qb"))
    return (q.groupBy("cell", "qb", "ib").cogroup(i.groupBy("cell", "qb", "ib"))
            .applyInPandas(top_k_block(k, True), "qkey string, ikey string, score double"))


def embed_with_model(products: DataFrame, embedder: Callable[[list], np.ndarray] | Transformer,
                     text_col: str = "description", batch_rows: int = 256) -> DataFrame:
    """Index built with a caller-supplied learned text model instead of hashed words.

    ``embedder`` is either a fitted Spark ML ``Transformer`` that maps a token
    array column ``tokens`` to a vector column ``vector``, or a Python callable
    from a list of texts to an (n, d) array, run through an Arrow-batched
    iterator pandas UDF so the model loads once per task.
    """
    from cartwheel.functions.text import tokens, unit_vector

    if isinstance(embedder, Transformer):
        from pyspark.ml.functions import vector_to_array
        tokenised = products.withColumn("tokens", tokens(F.col(text_col)))
        vectors = embedder.transform(tokenised)
        return vectors.select("product_id", "name", "category", "price",
                              unit_vector(vector_to_array("vector").cast("array<double>")).alias("embedding"))

    @F.pandas_udf(T.ArrayType(T.DoubleType()))
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            mat = np.asarray(embedder(texts.fillna("").tolist()), dtype=np.float64)
            lengths = np.linalg.norm(mat, axis=1, keepdims=True)
            mat = np.divide(mat, lengths, out=np.zeros_like(mat), where=lengths > 0)
            yield pd.Series(list(mat))

    return products.select("product_id", "name", "category", "price",
                           encode(F.col(text_col)).alias("embedding"))
