"""From raw documents to a training corpus: quality, lines, near copies, benchmarks, mix.

``run(spark, base)`` takes the documents in ``base`` through all stages. Each stage is written as Parquet under
``spark.checkpoint.dir`` and read again, so a lost executor never sets the corpus back by more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from cartwheel.llm.decontamination import contamination
from cartwheel.llm.line_dedup import document_key, drop_common_lines
from cartwheel.llm.mixing import mix_sources
from cartwheel.llm.near_dedup import near_duplicates
from cartwheel.llm.quality import keep_good
from cartwheel.llm.storage import broadcast_if_small, saved
from cartwheel.session import configure


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    configure(spark)
    return keep_good(docs)


def without_common_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the lines that ten documents share. A group of near copies counts once here, so its text stays whole for the next stage."""
    configure(spark)
    groups = near_duplicates(docs.select(document_key().alias("doc_id"), "text")).where(~F.col("kept"))
    cleaned = drop_common_lines(docs, groups=saved(groups.select("doc_id", "component_id").distinct(), "near_copies"))
    if "n_chars" in docs.columns:
        cleaned = cleaned.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return cleaned.select(*docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies. Rows that repeat an id stay or go together; rows without one stay."""
    configure(spark)
    copies = saved(near_duplicates(docs).where(~F.col("kept")).select("doc_id").distinct(), "near_copies")
    return docs.join(broadcast_if_small(copies), "doc_id", "left_anti").select(*docs.columns)


def without_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents of which less than a twentieth stands in a benchmark."""
    configure(spark)
    found = contamination(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return found.where(~F.col("contaminated")).select(*docs.columns)


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The corpus: as many rows of each document as the mix takes copies, numbered by ``copy`` from 1."""
    configure(spark)
    copies = saved(mix_sources(docs).where("copies > 0").groupBy("doc_id").agg(F.max("copies").alias("__copies")), "copies")
    return (docs.join(broadcast_if_small(copies), docs["doc_id"].eqNullSafe(copies["doc_id"])).drop(copies["doc_id"])
            .withColumn("copy", F.explode(F.sequence(F.lit(1).cast("long"), "__copies"))).drop("__copies"))


STAGES = [
    ("quality", good_documents),
    ("line_dedup", without_common_lines),
    ("near_dedup", one_of_each_group),
    ("decontamination", without_benchmarks),
    ("mixing", mixed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The mixed corpus from ``documents`` and ``benchmark`` in ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), f"corpus_{name}")
    return docs
