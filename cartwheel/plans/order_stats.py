"""Exact order statistics without a global sort.

A global window (``percent_rank`` over the whole table) moves every row into
one task. Here a quantile sketch, merged from all tasks, first says between
which two values the wanted position must lie. The rows below and between them
are then counted exactly, with a sketch of each part, and the search goes on in
the part that holds the position. Each pass leaves less than a thousandth of
the rows, and a sketch of few rows names the value itself.
"""

from __future__ import annotations

from typing import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

#: Values that a KLL sketch keeps. It is exact up to that many rows.
SKETCH_SIZE = 16384


def rows_before(counts: DataFrame, col: str, amount: str) -> DataFrame:
    """``counts`` with ``before``: the total ``amount`` of all rows with a smaller ``col``, which no two rows share.

    Totals run within ranges of ``col``, and each range starts where the ranges before it end, so no task sees all rows.
    """
    ranged = counts.repartitionByRange(col).withColumn("__range", F.spark_partition_id()).checkpoint()
    earlier = Window.orderBy("__range").rowsBetween(Window.unboundedPreceding, -1)
    starts = (ranged.groupBy("__range").agg(F.sum(amount).alias("__total"))
              .select("__range", F.coalesce(F.sum("__total").over(earlier), F.lit(0)).alias("__start")))
    within = Window.partitionBy("__range").orderBy(col).rowsBetween(Window.unboundedPreceding, -1)
    return (ranged.join(F.broadcast(starts), "__range")  # one row for each range
            .withColumn("before", F.col("__start") + F.coalesce(F.sum(amount).over(within), F.lit(0))).drop("__range", "__start"))


def _around(spark: SparkSession, sketch: bytes, n: int, k: int, size: int) -> tuple[float, float]:
    """Two values of a sketch of ``n`` rows between which the ``k``-th smallest lies, almost surely; equal if the sketch is exact."""
    error, middle = 4 / size ** 0.9 if n > size else 0.0, (k - 0.5) / n
    ranks = {"low": max(0.0, middle - error), "high": min(1.0, middle + error)}
    # Without a table to read, this is worked out while planning and runs no job.
    return tuple(spark.sql("SELECT kll_sketch_get_quantile_double(:sketch, :low), kll_sketch_get_quantile_double(:sketch, :high)",
                           args={"sketch": bytearray(sketch), **ranks}).first())


def kth_smallest(df: DataFrame, col: str, position: Callable[[Column, Column, Column], Column], sketch_size: int = SKETCH_SIZE) -> Column:
    """The ``k``-th smallest non-NULL value of the number column ``col`` (1-based, repeats counted), as a literal.

    ``position(n_all, n_null, n_value)`` gives ``k`` from the table's counts.
    The result is NULL when ``k`` is outside ``1..n_value``. NaN is the greatest value.
    """
    spark, value = df.sparkSession, F.col(col).cast("double")
    number = F.when(~F.isnan(value), value)

    def sketch(condition: Column) -> Column:
        return F.kll_sketch_agg_double(F.when(condition, number), F.lit(sketch_size))

    whole = df.agg(F.count(F.lit(1)).alias("all"), F.count(value).alias("values"), F.count(number).alias("n"), sketch(F.lit(True)).alias("sketch"))
    place = position(F.col("all"), F.col("all") - F.col("values"), F.col("values")).cast("long")
    k, n_values, n, seen = whole.select(place, "values", "n", "sketch").first()
    if k is None or not 1 <= k <= n_values:
        return F.lit(None).cast("double")
    if k > n:
        return F.lit(float("nan"))
    rows = df
    while True:
        # One pass counts the rows at both values and in the three parts that they make, and sketches each part for the next pass.
        low, high = _around(spark, seen, n, k, sketch_size)
        parts = {"below": number < low, "low": number == low, "inside": (number > low) & (number < high),
                 "high": (number == high) & F.lit(high > low), "above": number > high}
        counts = rows.agg(*[F.struct(F.count_if(c).alias("n"), (F.lit(None) if name in ("low", "high") else sketch(c)).alias("sketch")).alias(name)
                            for name, c in parts.items()]).first()
        for held in parts:
            if k <= counts[held].n:
                break
            k -= counts[held].n
        if held in ("low", "high"):
            return F.lit(low if held == "low" else high)
        rows, n, seen = rows.where(parts[held]), counts[held].n, counts[held].sketch
