"""Tables kept as a base with small change files over it, merged when they are read.

A change replaces all rows of some keys, so a small update of a large table writes its own rows only. Readers take a key's
rows from the newest change that names it, else from the base. :func:`compact` writes the merged rows as the next base.
Base and changes are listed in one log, whose newest entry is the switch. This assumes one writer per table.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, functions as F

LOG, LOG_SCHEMA = "_log", "version long, folder string, is_base boolean"


def _entries(spark: SparkSession, table: str) -> list:
    """The newest base and the changes since, oldest first."""
    try:
        log = spark.read.schema(LOG_SCHEMA).parquet(f"{table}/{LOG}")
    except Exception as err:  # nothing written yet
        if "PATH_NOT_FOUND" in str(err):
            return []
        raise
    newest = log.where("is_base").agg(F.max("version")).scalar()
    return log.where(F.col("version") >= newest).orderBy("version").collect()


def _write(table: str, version: int, is_base: bool, **parts: DataFrame) -> None:
    folder = f"{table}/{version:09d}-{uuid.uuid4().hex[:8]}"
    for name, rows in parts.items():
        rows.write.parquet(f"{folder}/{name}")
    spark = rows.sparkSession
    spark.createDataFrame([(version, folder, is_base)], LOG_SCHEMA).coalesce(1).write.mode("append").parquet(f"{table}/{LOG}")


def start(rows: DataFrame, table: str) -> None:
    """Write ``rows`` as the base of ``table``; earlier changes no longer count."""
    entries = _entries(rows.sparkSession, table)
    _write(table, entries[-1].version + 1 if entries else 1, True, rows=rows)


def change(rows: DataFrame, keys: DataFrame, table: str) -> int:
    """Replace the rows of all ``keys`` (one column, no NULL) by ``rows``; returns the number of changes over the base."""
    entries = _entries(rows.sparkSession, table)
    version = F.lit(entries[-1].version + 1).cast("long")
    _write(table, entries[-1].version + 1, False, rows=rows.withColumn("__version", version), keys=keys.distinct().withColumn("__version", version))
    return len(entries)


def read(spark: SparkSession, table: str) -> DataFrame | None:
    """The current rows of ``table``; None before its base is written."""
    entries = _entries(spark, table)
    if not entries:
        return None
    base, changes = spark.read.parquet(f"{entries[0].folder}/rows"), [e.folder for e in entries[1:]]
    if not changes:
        return base
    keys, rows = (spark.read.parquet(*[f"{folder}/{part}" for folder in changes]) for part in ("keys", "rows"))
    key = keys.columns[0]
    newest = keys.groupBy(key).agg(F.max("__version").alias("__version"))
    merged = base.join(newest, key, "left_anti").unionByName(rows.join(newest, [key, "__version"], "left_semi").drop("__version"))
    return merged.select(*base.columns)


def compact(spark: SparkSession, table: str) -> None:
    """Write the merged rows as the new base."""
    start(read(spark, table), table)
