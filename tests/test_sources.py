"""CSV round trip, clustered layout, versioned snapshots and PII tags."""

from __future__ import annotations

import tempfile
import uuid
from datetime import date, datetime

from pyspark.sql import functions as F

from cartwheel.functions.masking import tagged_columns
from cartwheel.operators import governance, loads
from cartwheel.sources import snapshots


def _scratch(spark):
    return f"{tempfile.gettempdir()}/cartwheel-test-{uuid.uuid4().hex}"


def test_clustered_write_keeps_rows_and_orders_files(spark, sf0001):
    from cartwheel import jobs
    clicks = jobs.typed_clicks(spark, sf0001)
    folder = _scratch(spark)
    snapshots.clustered_write(clicks, ["customer_id", "event_type"], folder, partitions=4)
    back = spark.read.parquet(folder)
    assert back.exceptAll(clicks).count() == 0 and clicks.exceptAll(back).count() == 0
    ranges = (back.withColumn("f", F.input_file_name()).groupBy("f")
              .agg(F.min("customer_id").alias("lo"), F.max("customer_id").alias("hi")).orderBy("lo").collect())
    assert len(ranges) >= 2


def test_snapshot_versions(spark):
    table = _scratch(spark)
    assert snapshots.current_version(spark, table) is None
    first = snapshots.publish(spark.range(3), table)
    assert snapshots.read_current(spark, table).count() == 3
    second = snapshots.publish(spark.range(5), table)
    assert second != first and snapshots.read_current(spark, table).count() == 5
    assert spark.read.parquet(first).count() == 3


def test_pii_tags_survive_parquet(spark, sf0001):
    from cartwheel import jobs
    folder = _scratch(spark)
    governance.tag_pii_columns(jobs.typed_customers(spark, sf0001)).write.parquet(folder)
    back = spark.read.parquet(folder)
    assert set(tagged_columns(back)) == {"email", "first_name", "last_name", "credit_card_last4"}
    derived = back.select(F.upper("email").alias("email_upper"))
    assert tagged_columns(derived) == []


def test_masked_search_finds_no_real_name(spark, sf0001):
    from cartwheel import jobs
    real = jobs.customer_name_search(spark, sf0001, term="Ri", role="support_role").count()
    masked = jobs.customer_name_search(spark, sf0001, term="Ri", role="marketing_role").count()
    stars = jobs.customer_name_search(spark, sf0001, term="**", role="marketing_role").count()
    assert real > 0 and masked == 0 and stars == jobs.typed_customers(spark, sf0001).count()


def test_replace_table_by_name(spark):
    from cartwheel.sources.tables import replace_table
    db = f"cartwheel_test_{uuid.uuid4().hex[:8]}"
    location = _scratch(spark)
    first = replace_table(spark.range(3), "replace_check", database=db, location=location)
    assert first.count() == 3
    second = replace_table(spark.range(7), "replace_check", database=db, location=location)
    assert second.count() == 7 and spark.table(f"{db}.replace_check").count() == 7
