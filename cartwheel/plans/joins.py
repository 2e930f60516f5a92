"""Join helpers that keep hot keys from landing in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

NULL_SPREAD = 1024


def left_join_spread_nulls(left: DataFrame, right: DataFrame, left_key: str, right_key: str,
                           spread_by: str, spread: int = NULL_SPREAD) -> DataFrame:
    """Left outer equi-join where NULL keys on the left are spread over many tasks.

    A NULL key never matches, yet in a shuffle join every NULL-key row hashes to
    one partition. The left side joins on a surrogate that replaces NULL with a
    value no right key can take (a NUL-prefixed bucket of ``spread_by``), so
    those rows are shuffled evenly and still find no partner. When the right
    side is small enough for Spark's size-checked broadcast, no shuffle happens.
    """
    surrogate = F.coalesce(
        F.col(left_key),
        F.concat(F.lit("\u0000"), F.pmod(F.xxhash64(F.col(spread_by)), F.lit(spread)).cast("string")),
    )
    keyed = left.withColumn("__join_key", surrogate)
    return keyed.join(right, keyed["__join_key"] == right[right_key], "left").drop("__join_key")


def distinct_keys(df: DataFrame, *keys: str) -> DataFrame:
    """Distinct key rows; partial aggregation collapses hot keys before the shuffle,
    so a semi join against the result never receives one key's full row count."""
    return df.select(*keys).where(F.col(keys[0]).isNotNull()).distinct()
