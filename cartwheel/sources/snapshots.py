"""Versioned table snapshots on plain Parquet.

Each publish writes a complete new version folder, then appends one row to the
table's ``_versions`` log. Readers resolve the newest logged version, so the
previous version stays readable until the new one is fully written: the log
append is the switch. This assumes one writer per table.
"""

from __future__ import annotations

import datetime as _dt
import math
import uuid

from pyspark.sql import DataFrame, SparkSession, functions as F

LOG = "_versions"


def _log_path(table: str) -> str:
    return f"{table.rstrip('/')}/{LOG}"


def current_version(spark: SparkSession, table: str) -> str | None:
    """Folder of the newest published version of ``table``, or None."""
    try:
        log = spark.read.parquet(_log_path(table))
    except Exception as err:  # no version published yet
        if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
            return None
        raise
    row = log.orderBy(F.col("seq").desc()).select("folder").first()
    return None if row is None else row["folder"]


def publish(df: DataFrame, table: str, sort_by: list[str] | None = None,
            partition_by: list[str] | None = None) -> str:
    """Write ``df`` as the next version of ``table`` and switch readers to it."""
    spark = df.sparkSession
    previous = spark.read.parquet(_log_path(table)).agg(F.max("seq")).first()[0] \
        if current_version(spark, table) else None
    seq = (previous or 0) + 1
    folder = f"{table.rstrip('/')}/v{seq:06d}-{uuid.uuid4().hex[:8]}"
    out = df.sortWithinPartitions(*sort_by) if sort_by else df
    writer = out.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(folder)
    entry = spark.createDataFrame(
        [(seq, folder, _dt.datetime.now(_dt.timezone.utc))], "seq long, folder string, committed_at timestamp")
    entry.coalesce(1).write.mode("append").parquet(_log_path(table))
    return folder


def read_current(spark: SparkSession, table: str) -> DataFrame:
    folder = current_version(spark, table)
    if folder is None:
        raise FileNotFoundError(f"no published version of {table}")
    return spark.read.parquet(folder)


#: Rows that one file of a clustered table holds, at about 100 bytes a row a few hundred MB.
FILE_ROWS = 4_000_000


def clustered(df: DataFrame, keys: list[str], partitions: int | None = None) -> DataFrame:
    """``df`` laid out by ``keys`` for writing: range-partitioned and sorted.

    Each file covers a narrow key range, so Parquet min/max statistics let
    filters on the keys skip files and row groups. ``__row_hash`` is a final
    range key so that a single hot key value (a NULL or very active shopper)
    is split across several files instead of one task. The number of files
    follows the row count, with at least one for each core.
    """
    n = partitions or max(df.sparkSession.sparkContext.defaultParallelism, math.ceil(df.count() / FILE_ROWS))
    spread = F.xxhash64(*[F.col(c) for c in df.columns])
    return df.repartitionByRange(n, *[F.col(k).asc_nulls_first() for k in keys], spread).sortWithinPartitions(*keys)


def clustered_write(df: DataFrame, keys: list[str], path: str, partitions: int | None = None) -> None:
    """Write ``df`` to ``path`` as :func:`clustered` lays it out, replacing what is there."""
    clustered(df, keys, partitions).write.mode("overwrite").parquet(path)
