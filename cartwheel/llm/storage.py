"""Intermediate tables in the shared folder, so that a lost executor costs no recomputation."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from cartwheel.session import run_folder


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` under ``spark.checkpoint.dir`` and read it back, which cuts its lineage."""
    path = run_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


#: Rows of two or three numbers that every executor can hold beside its work.
BROADCAST_ROWS = 2_000_000


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """``df`` (saved, with narrow rows) marked for broadcast if it has at most BROADCAST_ROWS rows.

    Joined to texts, it then leaves them where they are; a larger one is joined by a shuffle.
    """
    return F.broadcast(df) if df.count() <= BROADCAST_ROWS else df
