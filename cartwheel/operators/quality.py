"""Data-quality checks reported as DataFrames."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from cartwheel.functions.masking import MASK, PII_TAG, tagged_columns


def row_count_check(tables: dict[str, DataFrame], expected: dict[str, int]) -> DataFrame:
    """One row per expected table: expected and actual row counts and whether they agree."""
    rows = [tables[name].agg(F.count(F.lit(1)).alias("actual"))
            .select(F.lit(name).alias("table_name"), F.lit(int(count)).cast("long").alias("expected"),
                    F.col("actual").cast("long").alias("actual"))
            for name, count in expected.items()]
    return reduce(DataFrame.unionByName, rows).withColumn("passed", F.col("actual") == F.col("expected"))


def segment_share_check(flagged: DataFrame, lo: float = 9.0, hi: float = 12.0) -> DataFrame:
    """Share of rows flagged high-value, which must lie within [lo, hi] percent."""
    return (flagged.agg(F.count_if(F.col("is_high_value")).cast("long").alias("flagged"),
                        F.count(F.lit(1)).cast("long").alias("total"))
            .withColumn("pct", F.when(F.col("total") > 0, F.col("flagged") * 100.0 / F.col("total")))
            .withColumn("passed", F.coalesce(F.col("pct").between(lo, hi), F.lit(False))))


def governance_audit(spark: SparkSession, table: DataFrame, expected: list[str],
                     mask_function: str = "mask_pii") -> DataFrame:
    """Tag and mask audit of a written table.

    ``pii_tag`` rows for the expected columns (ok when tagged, else warn),
    ``unexpected_pii_tag`` warnings for other tagged columns, and one
    ``mask_function`` row that fails when the mask rule is not registered.
    Only the schema and the catalog are read, never table data.
    """
    tagged = set(tagged_columns(table, PII_TAG))
    rows = [("pii_tag", c, "ok" if c in tagged else "warn") for c in expected]
    rows += [("unexpected_pii_tag", c, "warn") for c in sorted(tagged - set(expected))]
    rows.append(("mask_function", mask_function,
                 "ok" if spark.catalog.functionExists(mask_function) else "fail"))
    return spark.createDataFrame(rows, "check string, subject string, status string")


def readable_report(view: DataFrame, role: str) -> DataFrame:
    """What ``role`` can read in ``view``: one row per column with its rows, the masked ones and those with a readable value."""
    counts = view.agg(F.count(F.lit(1)).alias("rows"), *[
        F.struct(F.count(F.col(f.name)).alias("filled"), (F.count_if(F.col(f.name) == MASK) if f.dataType == T.StringType() else F.lit(0).cast("long"))
                 .alias("masked")).alias(f"c{i}") for i, f in enumerate(view.schema.fields)])
    return counts.select(F.inline(F.array(*[F.struct(
        F.lit(role).alias("role"), F.lit(name).alias("column_name"), F.col("rows").alias("row_count"), F.col(f"c{i}.masked").alias("masked"),
        (F.col(f"c{i}.filled") - F.col(f"c{i}.masked")).alias("readable")) for i, name in enumerate(view.columns)])))


def column_report(table: DataFrame, name: str) -> DataFrame:
    """One row per column of ``table``: position, type, rows, filled rows, and whether all its values are masked."""
    fields = table.schema.fields
    counts = table.agg(F.count(F.lit(1)).alias("rows"), *[
        F.struct(F.count(F.col(f.name)).alias("filled"),
                 (F.count_if(F.col(f.name) == MASK) if f.dataType == T.StringType() else F.lit(0)).alias("masked")).alias(f"c{i}")
        for i, f in enumerate(fields)])
    report = F.inline(F.array(*[F.struct(
        F.lit(name).alias("table_name"), F.lit(i + 1).alias("position"), F.lit(f.name).alias("column_name"),
        F.lit(f.dataType.simpleString()).alias("data_type"), F.col("rows").alias("row_count"), F.col(f"c{i}.filled").alias("filled"),
        ((F.col("rows") > 0) & (F.col(f"c{i}.masked") == F.col("rows"))).alias("masked")) for i, f in enumerate(fields)]))
    return counts.select(report)


def _with_key(table: DataFrame, column: str) -> DataFrame:
    """Each row's value of ``column`` (NULL if missing or empty), its shopper, and the whole row as JSON."""
    shopper = F.col("customer_id") if "customer_id" in table.columns else F.lit(None).cast("string")
    return table.select(F.nullif(F.col(column), F.lit("")).alias("key_value"), shopper.alias("customer_id"), F.to_json(F.struct("*")).alias("row"))


def repeated_keys(table: DataFrame, column: str) -> DataFrame:
    """Rows whose ``column`` is missing or also stands in another row, exact repeats included."""
    rows = _with_key(table, column)
    repeated = rows.where("key_value IS NOT NULL").groupBy("key_value").count().where("count > 1").select("key_value")
    return rows.where("key_value IS NULL").unionByName(rows.join(repeated, "key_value", "left_semi"))


def unmatched_keys(table: DataFrame, column: str, known: DataFrame) -> DataFrame:
    """Rows whose ``column`` is not missing and has no equal in the same column of ``known``."""
    return _with_key(table, column).where("key_value IS NOT NULL").join(known.select(F.col(column).alias("key_value")), "key_value", "left_anti")


def key_report(violations: DataFrame, rules: DataFrame) -> DataFrame:
    """One row for each of ``rules (table_name, column_name, rule, row_count)``: the rows and values that break it, and whether none does."""
    keys = ["table_name", "column_name", "rule"]
    found = (violations.groupBy(*keys, "key_value").agg(F.count(F.lit(1)).alias("n"))
             .groupBy(*keys).agg(F.sum("n").alias("bad_rows"), F.count("key_value").alias("bad_values")))
    return (rules.join(found, keys, "left").fillna(0, ["bad_rows", "bad_values"])
            .select(*keys, "row_count", "bad_rows", "bad_values", (F.col("bad_rows") == 0).alias("passed")))


# Keys of the retail tables: the column that identifies a row, and columns that refer to another table.
PRIMARY_KEYS = {"products": "product_id", "customer_profiles": "customer_id", "purchase_history": "transaction_id",
                "clickstream_events": "event_id"}
FOREIGN_KEYS = [("purchase_history", "customer_id", "customer_profiles"), ("purchase_history", "product_id", "products"),
                ("clickstream_events", "customer_id", "customer_profiles"), ("clickstream_events", "product_id", "products"),
                ("personalized_offers", "product_id", "products")]

# Reference SQL (DuckDB dialect), used by the tests.
KEY_INTEGRITY_SQL = " UNION ALL ".join([f"""
SELECT '{table}' AS table_name, '{column}' AS column_name, 'primary_key' AS rule, count(*) AS row_count,
       count(*) FILTER (coalesce({column}, '') = '' OR n > 1) AS bad_rows,
       count(DISTINCT {column}) FILTER ({column} <> '' AND n > 1) AS bad_values, bad_rows = 0 AS passed
FROM (SELECT {column}, count(*) OVER (PARTITION BY {column}) AS n FROM {table})""" for table, column in PRIMARY_KEYS.items()] + [f"""
SELECT '{table}', '{column}', 'foreign_key', count(*), count(*) FILTER (bad), count(DISTINCT {column}) FILTER (bad), count(*) FILTER (bad) = 0
FROM (SELECT {column}, coalesce({column}, '') <> '' AND {column} NOT IN (SELECT {column} FROM {known}) AS bad FROM {table})"""
    for table, column, known in FOREIGN_KEYS])
