"""Deterministic identifiers."""

from __future__ import annotations

from pyspark.sql import Column, functions as F


def uuid_from(*cols: Column) -> Column:
    """UUID-form text (name-based, MD5) determined by the given values.

    The values are serialised as a JSON array so NULLs and separators cannot
    collide; retries and reruns give the same id.
    """
    digest = F.md5(F.to_json(F.array(*[c.cast("string") for c in cols])))
    variant = F.substring(F.lower(F.hex(
        (F.conv(F.substring(digest, 17, 1), 16, 10).cast("int").bitwiseAND(3)).bitwiseOR(8))), -1, 1)
    return F.concat_ws(
        "-",
        F.substring(digest, 1, 8),
        F.substring(digest, 9, 4),
        F.concat(F.lit("3"), F.substring(digest, 14, 3)),
        F.concat(variant, F.substring(digest, 18, 3)),
        F.substring(digest, 21, 12),
    )
