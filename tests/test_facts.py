"""Loads into the price fact, and which stored rows a load is compared with."""

from __future__ import annotations

import datetime as dt

from shelfprice import jobs
from shelfprice.plans.ingestion import _reach


def at(month, day=1, year=2026):
    return dt.datetime(year, month, day)


def test_reach_holds_for_the_same_months_and_sources(spark):
    rows = spark.createDataFrame([("api", at(12, 31)), ("api", at(1, 1, 2027)), ("web", at(3, 5))],
                                 "source string, observed_at timestamp")
    other = spark.createDataFrame(
        [(1, "api", at(12, 1)), (2, "web", at(1, 31, 2027)), (3, "api", at(3, 31)), (4, "api", at(2, 28)),
         (5, "api", at(4, 1)), (6, "dataset", at(3, 5)), (7, "api", at(2, 1, 2027))],
        "id int, source string, observed_at timestamp")
    assert sorted(r.id for r in other.filter(_reach(rows)).collect()) == [1, 2, 3]
    assert other.filter(_reach(rows.limit(0))).count() == 0
    # A month in each of 70 years: more than the ranges of one filter, yet every one is within them.
    many = spark.createDataFrame([("api", at(6, 1, 1950 + i)) for i in range(70)], rows.schema)
    assert many.filter(_reach(many)).count() == 70


def test_facts_are_streamed_from_a_table_stored_as_a_folder(spark, small, tmp_path):
    t = jobs.Tables(spark, small)
    for name in ("raw_observations", "category_mapping", "currency_rates"):
        t.get(name).repartition(2).write.parquet(f"{tmp_path}/{name}.parquet")
    streamed = jobs.stream_price_facts(spark, str(tmp_path))
    wanted = jobs.rebuild_price_facts(spark, small)
    assert streamed.count() == wanted.count() > 0
    assert streamed.exceptAll(wanted).isEmpty()
