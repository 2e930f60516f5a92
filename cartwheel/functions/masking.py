"""PII tags and masks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

MASKED_ROLE = "marketing_role"
"""The reader role whose view of personal data is masked (a deny-list of one)."""
MASK = "****"
PII_TAG = "pii"


def mask_value(value: Column, role: str) -> Column:
    """``****`` for the masked role (NULLs included), the value for anyone else."""
    return F.lit(MASK) if role == MASKED_ROLE else value


def register_mask_function(spark: SparkSession) -> None:
    """Register ``mask_pii(val, reader_role)`` as a SQL function for SQL readers."""
    spark.sql(
        "CREATE OR REPLACE TEMPORARY FUNCTION mask_pii(val STRING, reader_role STRING) "
        f"RETURNS STRING RETURN CASE WHEN reader_role = '{MASKED_ROLE}' THEN '{MASK}' ELSE val END"
    )


def tag_columns(df: DataFrame, columns, tags: dict) -> DataFrame:
    """Attach ``tags`` to the column metadata of ``columns``; values are unchanged.

    The metadata travels with the schema into Parquet files and back.
    """
    out = df
    for name in columns:
        meta = dict(out.schema[name].metadata)
        meta.update(tags)
        out = out.withMetadata(name, meta)
    return out


def tagged_columns(df: DataFrame, tag: str = PII_TAG) -> list[str]:
    """Names of the columns whose metadata carries ``tag`` = true."""
    return [f.name for f in df.schema.fields if f.metadata.get(tag) in (True, "true")]
