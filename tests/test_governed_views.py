"""Lasting customer views, one for each reader role."""

from __future__ import annotations

import pytest

from cartwheel import jobs
from cartwheel.functions.masking import MASK
from cartwheel.operators import governance
from cartwheel.schemas import PII_COLUMNS
from tests.compare import assert_same_rows, duckdb_rows

SHOWN = f"{jobs.CUSTOMER_VIEWS}.customer_profiles_marketing_role"


def test_each_role_reads_its_own_columns(spark, sf001):
    first = jobs.publish_role_views(spark, sf001, roles=("marketing_role", "support_role", "marketing_role")).collect()
    assert_same_rows(first, duckdb_rows(sf001, governance.ROLE_VIEWS_SQL))
    assert_same_rows(first, jobs.publish_role_views(spark, sf001).collect())


def test_no_search_or_other_role_unmasks_the_marketing_view(spark, sf0001, sf001):
    jobs.masked_customer_view(spark, sf0001)
    readable = " OR ".join(f"{c} IS DISTINCT FROM '{MASK}'" for c in PII_COLUMNS)
    assert jobs.customer_name_search(spark, sf0001).count() > 0
    assert jobs.masked_customer_view(spark, sf0001, "Marketing_Role").where("email LIKE '%@%'").count() > 0
    other = spark.newSession()
    assert other.table(SHOWN).where(readable).isEmpty() and other.table(SHOWN).count() == jobs.typed_customers(spark, sf0001).count()
    # A new version of the table shows in the views at once, masked as before.
    jobs.masked_customer_view(spark, sf001, "support_role")
    assert spark.table(SHOWN).where(readable).isEmpty() and spark.table(SHOWN).count() == jobs.typed_customers(spark, sf001).count()


def test_role_names_keep_their_case_and_are_required():
    names = {governance.role_view_name(r) for r in ("marketing_role", "Marketing_role", "marketing role", "marketing_role ")}
    assert len({n.lower() for n in names}) == 4
    with pytest.raises(ValueError):
        governance.role_view_name("")
