"""Key ranges of similar size, so that a whole table can be read in parallel with every row read once.

Keys are counted and put into cells, short runs of keys in order, of which there are a few dozen for each range. A key with
many rows has a cell of its own. Only the cells reach the driver, which joins neighbours to ranges. A database counts its
cells itself, through one query over the key; then each range is read by a task of its own.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from cartwheel.plans.order_stats import rows_before

CELLS_PER_RANGE = 16


@dataclass(frozen=True)
class Cell:
    """Keys from ``first`` to ``last`` with their rows."""

    first: str
    last: str
    rows: int


def joined(cells: list[Cell], parts: int) -> list[Cell]:
    """Neighbouring ``cells`` joined to at most ``parts`` ranges, as even as they can be.

    A range has up to twice the mean rows, more only if it is a single key.
    """
    mean = sum(c.rows for c in cells) / parts
    for share in range(CELLS_PER_RANGE, 2 * CELLS_PER_RANGE + 1):
        found: list[Cell] = []
        for cell in cells:
            if found and found[-1].rows + cell.rows <= mean * share / CELLS_PER_RANGE:
                found[-1] = Cell(found[-1].first, cell.last, found[-1].rows + cell.rows)
            else:
                found.append(cell)
        if len(found) <= parts:
            break
    return found


def key_ranges(table: DataFrame, key: str, parts: int) -> list[Cell]:
    """At most ``parts`` ranges of ``key`` by code point that cover all its values except NULL."""
    counts = table.where(F.col(key).isNotNull()).groupBy(F.col(key).alias("key")).agg(F.count(F.lit(1)).alias("n"))
    placed = rows_before(counts, "key", "n")
    size = F.greatest(F.lit(1.0), placed.agg(F.sum("n")).scalar() / F.lit(float(parts * CELLS_PER_RANGE)))
    # A key larger than a cell reaches the end of the cell in which it starts, so it follows all others there.
    cells = (placed.groupBy(F.floor(F.col("before") / size).alias("cell"), (F.col("n") > size).alias("alone"))
             .agg(F.min("key").alias("first"), F.max("key").alias("last"), F.sum("n").alias("rows")))
    return joined([Cell(r["first"], r["last"], r["rows"]) for r in cells.orderBy("cell", "alone").collect()], parts)


def range_number(key: Column, ranges: list[Cell]) -> Column:
    """The range of each row from 1; rows without a key come last."""
    firsts = F.array(*[F.lit(r.first) for r in ranges]).cast("array<string>")
    return F.when(key.isNull(), len(ranges) + 1).otherwise(F.size(F.filter(firsts, lambda first: first <= key)))


def cells_sql(table: str, key: str, parts: int) -> str:
    """A query by which a database counts the cells of ``table``; ``key`` is an expression that orders by code point."""
    return f"""SELECT min(k) AS first_key, max(k) AS last_key, sum(n) AS key_rows FROM (
  SELECT k, n, floor((sum(n) OVER (ORDER BY k) - n) * {parts * CELLS_PER_RANGE}.0 / sum(n) OVER ()) AS cell,
         n * {parts * CELLS_PER_RANGE}.0 > sum(n) OVER () AS alone
  FROM (SELECT {key} AS k, count(*) AS n FROM {table} WHERE {key} IS NOT NULL GROUP BY {key}) counted) placed
GROUP BY cell, alone"""


def predicates(ranges: list[Cell], key: str) -> list[str]:
    """SQL conditions that hold for each row of a table exactly once: one for each range and one for rows without a key.

    The first and the last range are open, so keys written since the count are read too.
    """
    def text(value: str) -> str:
        return "'" + value.replace("'", "''") + "'"

    found = []
    for place, r in enumerate(ranges):
        bounds = [f"{key} >= {text(r.first)}"] if place else []
        bounds += [f"{key} < {text(ranges[place + 1].first)}"] if place + 1 < len(ranges) else []
        found.append(" AND ".join(bounds))
    return [p for p in found if p] + ([f"{key} IS NOT NULL"] if len(ranges) < 2 else []) + [f"{key} IS NULL"]


def read_in_ranges(spark: SparkSession, url: str, table: str, key: str, parts: int, properties: dict | None = None) -> DataFrame:
    """A database table with a task for each key range."""
    cells = spark.read.jdbc(url, f"({cells_sql(table, key, parts)}) cells", properties=properties or {}).orderBy("first_key")
    ranges = joined(sorted((Cell(r[0], r[1], int(r[2])) for r in cells.collect()), key=lambda c: c.first), parts)
    return spark.read.jdbc(url, table, predicates=predicates(ranges, key), properties=properties or {})
