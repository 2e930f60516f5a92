"""State tables in hash partitions: updates touch their own partitions, and streamed sessions equal the batch job."""

from __future__ import annotations

from cartwheel import AS_OF
from cartwheel.session import run_folder
from cartwheel.sources import changes


def test_changes_replace_their_keys_and_settle_in_a_new_base(spark):
    table = run_folder(spark, "test_changes")
    assert changes.read(spark, table) is None

    def rows(*pairs):
        return spark.createDataFrame(list(pairs), "owner string, n int")

    def keys(*names):
        return spark.createDataFrame([(n,) for n in names], "owner string")

    def current():
        return sorted(changes.read(spark, table).collect(), key=str)

    changes.start(rows(("a", 1), ("a", 1), ("b", 2), (None, 3)), table)
    assert current() == sorted([("a", 1), ("a", 1), ("b", 2), (None, 3)], key=str)
    assert changes.change(rows(("a", 4), ("c", 5)), keys("a", "c", "a"), table) == 1
    assert changes.change(rows(("c", 6)), keys("b", "c"), table) == 2
    assert changes.change(rows(("c", 6)), keys("b", "c"), table) == 3
    expected = sorted([("a", 4), ("c", 6), (None, 3)], key=str)
    assert current() == expected
    changes.compact(spark, table)
    assert current() == expected and changes.change(rows(("a", 7)), keys("a"), table) == 1
    assert current() == sorted([("a", 7), ("c", 6), (None, 3)], key=str)
