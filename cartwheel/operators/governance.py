"""PII tagging, masking and the high-value segment."""

from __future__ import annotations

import hashlib
import math
import re

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from cartwheel.functions.masking import MASK, MASKED_ROLE, PII_TAG, mask_value, tag_columns
from cartwheel.plans.order_stats import kth_smallest
from cartwheel.schemas import PII_COLUMNS

APPROX_ACCURACY = 100_000
"""percentile_approx accuracy: rank error at most n / 100,000."""


def tag_pii_columns(customers: DataFrame, columns=PII_COLUMNS) -> DataFrame:
    """Customer profiles with ``pii=true`` in the metadata of the personal-data columns."""
    return tag_columns(customers, columns, {PII_TAG: True})


def masked_customer_view(customers: DataFrame, role: str, columns=PII_COLUMNS) -> DataFrame:
    """Profiles as ``role`` may read them: the PII columns are ``****`` for the masked role."""
    if not role:
        raise ValueError("role is required")
    return customers.select(*[
        mask_value(F.col(c), role).alias(c) if c in columns else F.col(c) for c in customers.columns
    ])


def role_view_name(role: str) -> str:
    """The name of a role's customer view. Catalogs ignore case and roles don't, so a role with other than a-z, 0-9 and _ goes by its hash."""
    if not role:
        raise ValueError("role is required")
    return "customer_profiles_" + (role if re.fullmatch(r"[a-z0-9_]+", role) else hashlib.sha256(role.encode()).hexdigest()[:32])


def publish_role_view(spark: SparkSession, table: str, role: str, database: str, columns=PII_COLUMNS) -> str:
    """Create or replace the lasting view through which ``role`` reads the catalog table ``table``, and return its name.

    Every session that uses the catalog finds the view. It holds the mask, not a copy of the rows, so it follows the table.
    """
    view = f"`{database}`.`{role_view_name(role)}`"
    masked = columns if role == MASKED_ROLE else ()
    shown = [f"'{MASK}' AS `{c}`" if c in masked else f"`{c}`" for c in spark.table(table).columns]
    spark.sql(f"CREATE OR REPLACE VIEW {view} AS SELECT {', '.join(shown)} FROM {table}")
    return view


def customer_name_search(masked: DataFrame, term: str) -> DataFrame:
    """Masked-view rows whose lower-cased first or last name is LIKE ``%term%``.

    The term is not trimmed; ``%`` and ``_`` are wildcards and a backslash is itself.
    Searching the masked view means a masked reader can never find a real name.
    """
    pattern = "%" + term.lower().replace("\\", "\\\\") + "%"
    hit = F.lower(F.col("first_name")).like(pattern) | F.lower(F.col("last_name")).like(pattern)
    return masked.where(F.coalesce(hit, F.lit(False))).select(
        "customer_id", "first_name", "last_name", "email", "loyalty_tier")


def _flag(score: Column, cutoff: Column) -> Column:
    return F.when(score.isNull() | cutoff.isNull(), F.lit(None).cast("boolean")).otherwise(score >= cutoff)


def ltv_cutoff(customers: DataFrame, q: float = 0.9, exact: bool = False) -> Column:
    """Scalar cutoff: the LTV score at 1-based position ceil(q * n) of the sorted non-NULL scores.

    ``exact=False`` uses Spark's streaming quantile sketch (one pass, partial
    aggregation); ``exact=True`` locates the exact element without a global sort.
    """
    if exact:
        return kth_smallest(customers, "ltv_score", lambda n_all, n_null, n_value: F.ceil(F.lit(q) * n_value))
    return customers.agg(F.percentile_approx("ltv_score", q, APPROX_ACCURACY)).scalar()


def high_value_segment(customers: DataFrame, q: float = 0.9, exact: bool = False) -> DataFrame:
    """Adds ``is_high_value``: LTV score at or above the q-quantile cutoff; NULL score gives NULL.

    One cutoff serves every row, so equal scores always get equal flags.
    """
    cutoff = ltv_cutoff(customers, q, exact)
    return customers.withColumn("is_high_value", _flag(F.col("ltv_score"), cutoff))


def percent_rank_at_least(customers: DataFrame, score: str, pct: float) -> Column:
    """Row predicate: ``percent_rank() over (order by score) >= pct``, computed without a global window.

    percent_rank = (rows with a smaller score, NULLs smallest) / (n - 1). With
    t the least count for which t / (n - 1) >= pct in double arithmetic, a row
    passes exactly when its score exceeds the t-th smallest score.
    """
    def threshold(n_all: Column, n_null: Column) -> Column:
        denom = n_all - 1
        t0 = F.ceil(F.lit(pct) * denom)
        return (F.when(n_all <= 1, F.lit(None))
                .when((t0 - 1) / denom >= pct, t0 - 1)
                .when(t0 / denom >= pct, t0)
                .otherwise(t0 + 1)) - n_null

    if pct <= 0:
        return F.lit(True)
    j = (customers.groupBy().agg(F.count(F.lit(1)).alias("n_all"),
                                  F.count_if(F.col(score).isNull()).alias("n_null"))
         .select(threshold(F.col("n_all"), F.col("n_null"))).scalar())
    cutoff = kth_smallest(customers, score, lambda n_all, n_null, n_value: threshold(n_all, n_null))
    value = F.col(score)
    return value.isNotNull() & ((j <= 0) | (value > cutoff))


def approx_percent_rank_at_least(customers: DataFrame, score: str, pct: float,
                                 accuracy: int = APPROX_ACCURACY) -> Column:
    """Approximate form of :func:`percent_rank_at_least` from one quantile sketch.

    NULL scores are placed below every number, and the cutoff is the sketch's
    value near 1-based position ``ceil(pct * (n - 1))`` (rank error at most
    n / ``accuracy``); rows pass when their score exceeds it. The sketch is
    merged from per-task partials, so no sort of the table is needed. Equal
    scores always get the same answer.
    """
    value = F.col(score)
    n_rows = customers.agg(F.count(F.lit(1)).alias("n")).first()["n"]
    if n_rows <= 1 or pct > 1:
        return F.lit(False)
    if pct <= 0:
        return F.lit(True)
    # percentile_approx takes a literal fraction, hence the row count first.
    fraction = min(1.0, max(0.0, (math.ceil(pct * (n_rows - 1)) - 0.5) / n_rows))
    ordered = F.coalesce(value, F.lit(float("-inf")))
    cutoff = customers.agg(F.percentile_approx(ordered, fraction, accuracy)).scalar()
    return value.isNotNull() & (value > cutoff)


# Reference SQL (DuckDB dialect) with the default parameters, used by the tests.
HIGH_VALUE_SEGMENT_EXACT_SQL = """
WITH s AS (SELECT ltv_score, row_number() OVER (ORDER BY ltv_score) AS pos,
                  count(*) OVER () AS n FROM customer_profiles WHERE ltv_score IS NOT NULL),
cut AS (SELECT min(ltv_score) AS c FROM s WHERE pos = CAST(ceil(0.9 * n) AS BIGINT))
SELECT customer_id, ltv_score,
       CASE WHEN ltv_score IS NULL OR (SELECT c FROM cut) IS NULL THEN NULL
            ELSE ltv_score >= (SELECT c FROM cut) END AS is_high_value
FROM customer_profiles
"""

MASKED_CUSTOMER_VIEW_SQL = """
SELECT customer_id, '****' AS first_name, '****' AS last_name, '****' AS email, '****' AS credit_card_last4,
       age_bucket, gender, loyalty_tier, loyalty_points, ltv_score,
       string_split(preferred_categories, '|') AS preferred_categories, last_purchase_date, created_at
FROM customer_profiles
"""

ROLE_VIEWS_SQL = """
WITH seen AS (
  SELECT role, customer_id, CASE WHEN masked THEN '****' ELSE first_name END AS first_name, CASE WHEN masked THEN '****' ELSE last_name END AS last_name,
         CASE WHEN masked THEN '****' ELSE email END AS email, CASE WHEN masked THEN '****' ELSE credit_card_last4 END AS credit_card_last4,
         age_bucket, gender, loyalty_tier, CAST(loyalty_points AS VARCHAR) AS loyalty_points, CAST(ltv_score AS VARCHAR) AS ltv_score,
         preferred_categories, CAST(last_purchase_date AS VARCHAR) AS last_purchase_date, CAST(created_at AS VARCHAR) AS created_at
  FROM customer_profiles, (VALUES ('marketing_role', true), ('support_role', false)) roles(role, masked))
SELECT role, column_name, count(*) AS row_count, count(*) FILTER (value = '****') AS masked, count(*) FILTER (value <> '****') AS readable
FROM seen UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE role))) GROUP BY role, column_name
"""

CUSTOMER_NAME_SEARCH_SQL = """
SELECT customer_id, first_name, last_name, email, loyalty_tier
FROM customer_profiles
WHERE lower(first_name) LIKE '%ri%' OR lower(last_name) LIKE '%ri%'
"""
