"""Generic checks return exactly their violating rows on small frames with odd rows."""

from __future__ import annotations

from collections import Counter

from shelfprice.operators import checks as C

AS_OF = "2026-10-01T12:00:00Z"


def _frame(spark):
    # Made-up rows for the test: NULLs, a repeated row and a repeated key.
    rows = [
        (1, "a", 5.0, "in_stock", "2026-10-01 12:30:00"),
        (2, "a", -1.0, "in_stock", "2026-10-01 13:00:01"),
        (3, None, None, "sold", None),
        (3, None, None, "sold", None),
        (4, "b", 0.0, None, "2026-09-30 00:00:00"),
        (None, "c", 11.0, "low_stock", "2026-10-01 13:00:00"),
    ]
    return spark.createDataFrame(rows, "id int, k string, x double, label string, t string").selectExpr(
        "id", "k", "x", "label", "CAST(t AS TIMESTAMP) AS t")


def _rows(df):
    return Counter(tuple(r) for r in df.collect())


def test_not_null_returns_the_null_rows(spark):
    got = C.check_not_null(_frame(spark), "k", carry=["id"])
    assert _rows(got) == Counter({(3,): 2})


def test_unique_counts_repeated_non_null_values(spark):
    df = _frame(spark)
    assert _rows(C.check_unique(df, "id")) == Counter({("3", 2): 1})
    assert _rows(C.check_unique(df, "k")) == Counter({("a", 2): 1})


def test_accepted_values_lists_each_outsider_once(spark):
    got = C.check_accepted_values(_frame(spark), "label", ["in_stock", "low_stock"])
    assert _rows(got) == Counter({("sold", 2): 1})


def test_relationships_finds_orphans_and_ignores_null_keys(spark):
    parent = spark.createDataFrame([("a",), ("a",), (None,)], "k string")
    got = C.check_relationships(_frame(spark), "k", parent, "k", carry=["id", "k"])
    assert _rows(got) == Counter({(4, "b"): 1, (None, "c"): 1})


def test_non_negative_keeps_nulls(spark):
    assert _rows(C.check_non_negative(_frame(spark), "x", carry=["id"])) == Counter({(2, -1.0): 1})


def test_not_in_future_allows_the_tolerance(spark):
    got = C.check_not_in_future(_frame(spark), "t", AS_OF, hours=1, carry=["id"], alias=None)
    assert _rows(got) == Counter({(2,): 1})


def test_value_between_is_inclusive(spark):
    got = C.check_value_between(_frame(spark), "x", 0, 10, carry=["id"])
    assert _rows(got) == Counter({(2, -1.0): 1, (None, 11.0): 1})


def test_unique_combination_groups_nulls_together(spark):
    got = C.check_unique_combination(_frame(spark), ["id", "k"])
    assert _rows(got) == Counter({(3, None, 2): 1})
