"""Key ranges cover every row once and stay even, in Spark and in the SQL that a database gets."""

from __future__ import annotations

import duckdb
import pytest
from pyspark.sql import functions as F

from cartwheel import jobs
from cartwheel.sources import ranges, snapshots
from cartwheel.sources.tables import read_raw
from cartwheel.session import table_folder

#: Made-up keys: many single ones, quotes, cases and letters beyond ASCII, one key with a third of the rows, and some without a key.
KEYS = [f"k{i:03}" for i in range(300)] + ["K'1", "Ä", "", "😀"] * 3 + ["k100"] * 200 + ["k2"] * 45 + [None] * 40


def check(sizes, parts):
    """``sizes`` maps each range to its rows by key."""
    mean = sum(sum(keys.values()) for keys in sizes) / parts
    assert len(sizes) <= parts and all(len(keys) == 1 or sum(keys.values()) <= 2 * mean for keys in sizes)
    assert all(max(a) < min(b) for a, b in zip(sizes, sizes[1:]))


@pytest.mark.parametrize("parts", [1, 4, 16, 1000])
def test_ranges_are_even_and_cover_each_key_once(spark, parts):
    table = spark.createDataFrame([(k,) for k in KEYS], "k string")
    found = ranges.key_ranges(table, "k", parts)
    read = table.groupBy(ranges.range_number(F.col("k"), found).alias("part"), "k").count().collect()
    sizes = {}
    for r in read:
        sizes.setdefault(r.part, {})[r.k] = r["count"]
    assert sizes.pop(len(found) + 1) == {None: 40} and sorted(sizes) == list(range(1, len(found) + 1))
    assert [sum(sizes[p].values()) for p in sorted(sizes)] == [r.rows for r in found]
    check([sizes[p] for p in sorted(sizes)], parts)


@pytest.mark.parametrize("parts", [1, 16])
def test_a_database_counts_the_same_and_reads_each_row_once(parts):
    # DuckDB orders text by code point, as the key expression must.
    db = duckdb.connect()
    db.execute("CREATE TABLE offers (k VARCHAR)")
    db.executemany("INSERT INTO offers VALUES (?)", [(k,) for k in KEYS])
    cells = sorted((ranges.Cell(a, b, int(n)) for a, b, n in db.execute(ranges.cells_sql("offers", "k", parts)).fetchall()), key=lambda c: c.first)
    found = ranges.joined(cells, parts)
    sizes = [dict(db.execute(f"SELECT k, count(*) FROM offers WHERE {p} GROUP BY k").fetchall()) for p in ranges.predicates(found, "k")]
    assert sizes.pop() == {None: 40} and sum(sum(s.values()) for s in sizes) == len(KEYS) - 40
    check(sizes, parts)


def test_an_empty_table_has_no_ranges(spark):
    assert ranges.key_ranges(spark.createDataFrame([], "k string"), "k", 4) == [] and ranges.predicates([], "k") == ["k IS NOT NULL", "k IS NULL"]


def test_the_offer_snapshot_holds_all_rows(spark, sf001):
    report = jobs.offer_store_parallel_read(spark, sf001).orderBy("part").collect()
    read, raw = snapshots.read_current(spark, table_folder(spark, "offer_snapshot")).drop("part"), read_raw(spark, sf001, "personalized_offers")
    assert read.exceptAll(raw).isEmpty() and raw.exceptAll(read).isEmpty()
    assert sum(r.row_count for r in report) == raw.count() and [r.part for r in report] == list(range(1, len(report) + 1))
    assert report[-1].first_id is None and 8 <= len(report) <= 17
