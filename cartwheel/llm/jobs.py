"""Ready-to-run jobs over a folder of Parquet tables: ``(spark, base)`` in, a DataFrame out.

``base`` holds ``documents`` (doc_id, text, source), ``benchmark`` (item_id, text), ``embeddings`` (vec_id, embedding) and ``pages`` (page_id, url).
Digest columns let two runs, or a run and its reader, be compared without moving texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from cartwheel.llm.decontamination import contamination
from cartwheel.llm.fill_in_middle import fill_in_middle, restored_text
from cartwheel.llm.license_scan import scan_licenses
from cartwheel.llm.line_dedup import drop_common_lines
from cartwheel.llm.lm_scoring import lm_scores
from cartwheel.llm.mixing import mix_sources
from cartwheel.llm.multi_index import nearest_neighbours
from cartwheel.llm.near_dedup import near_duplicates
from cartwheel.llm.pseudonyms import replace_personal_data
from cartwheel.llm.quality import score_quality
from cartwheel.llm.target_sampling import sample_like_target
from cartwheel.llm.url_rules import RULES_SCHEMA, judge_urls

#: Key of the pseudonyms when the session sets none; anyone can undo these.
OPEN_KEY = "cartwheel-open-key"
FOLDS, HELD_OUT_FOLD = 7, 2
QUERY_EVERY = 100
#: Places on the web that the corpus takes or leaves, unless a longer rule says otherwise.
URL_RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow")]


def documents(spark: SparkSession, base: str) -> DataFrame:
    return spark.read.parquet(f"{base}/documents.parquet")


def document_quality(spark: SparkSession, base: str) -> DataFrame:
    """Quality of each document from 0 to 1, and whether the corpus keeps it."""
    return score_quality(documents(spark, base).select("doc_id", "text")).select("doc_id", "quality", (F.col("quality") >= 0.3).alias("kept"))


def benchmark_contamination(spark: SparkSession, base: str) -> DataFrame:
    """Words of each document inside benchmark passages, and the items that they come from."""
    found = contamination(documents(spark, base).select("doc_id", "text"), spark.read.parquet(f"{base}/benchmark.parquet"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated", "spans")


def vector_neighbours(spark: SparkSession, base: str) -> DataFrame:
    """The ten nearest rows of every hundredth vector."""
    return nearest_neighbours(spark.read.parquet(f"{base}/embeddings.parquet"), F.col("vec_id") % QUERY_EVERY == 0)


def source_mix(spark: SparkSession, base: str) -> DataFrame:
    """Copies of each document that bring the sources to their target shares."""
    return mix_sources(documents(spark, base)).select("doc_id", "size", "source_size", "target", "taken", "source", "copies")


def pseudonymised_documents(spark: SparkSession, base: str) -> DataFrame:
    """All documents with personal data replaced, under the key in ``spark.cartwheel.pseudonymKey``."""
    key = spark.conf.get("spark.cartwheel.pseudonymKey", OPEN_KEY)
    return replace_personal_data(documents(spark, base).select("doc_id", "text"), key.encode())


def license_notices(spark: SparkSession, base: str) -> DataFrame:
    """Licences named in each document."""
    return scan_licenses(documents(spark, base))


def near_duplicate_groups(spark: SparkSession, base: str) -> DataFrame:
    """Groups of documents that share four fifths of their word pairs."""
    return near_duplicates(documents(spark, base), words=2, percent=80)


def common_line_removal(spark: SparkSession, base: str) -> DataFrame:
    """Lines dropped from each document because ten documents or more hold them, and a digest of what stays."""
    return (drop_common_lines(documents(spark, base).select("doc_id", "text"))
            .select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256")))


def held_out(doc_id: Column) -> Column:
    return F.crc32(doc_id.cast("string").cast("binary")) % FOLDS == HELD_OUT_FOLD


def language_model_scores(spark: SparkSession, base: str) -> DataFrame:
    """Log probability of each document, learnt from six of seven folds."""
    scores = lm_scores(documents(spark, base), ~held_out(F.col("doc_id")))
    return scores.select("doc_id", F.coalesce(held_out(F.col("doc_id")), F.lit(False)).alias("held_out"), "n_tokens", "n_known",
                         "train_tokens", "base_score", "score")


def page_verdicts(spark: SparkSession, base: str) -> DataFrame:
    """Whether the corpus may take each page, by the rules for its host and path."""
    return judge_urls(spark.read.parquet(f"{base}/pages.parquet"), spark.createDataFrame(URL_RULES, RULES_SCHEMA))


def gap_filling_documents(spark: SparkSession, base: str) -> DataFrame:
    """How each document is cut for gap filling, with digests of the output and of the text restored from it."""
    cut = fill_in_middle(documents(spark, base).select("doc_id", "text"))
    return cut.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
                      F.sha2(restored_text(F.col("output"), F.col("form")), 256).alias("restored_sha256"))


def benchmark_like_sample(spark: SparkSession, base: str) -> DataFrame:
    """A tenth of the documents, drawn for words that the benchmarks use."""
    return sample_like_target(documents(spark, base), spark.read.parquet(f"{base}/benchmark.parquet"))
