"""Product periods, category trends and reject causes on small rows with worked-out results."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from decimal import Decimal

import pytest

from shelfprice import jobs
from shelfprice.operators.history import TRACKED, category_price_trend, product_history
from shelfprice.operators.reports import reject_causes


def at(month, day):
    return dt.datetime(2026, month, day)


def conformed(spark, rows):
    """Rows of product, id, time, category and price; the other attributes stay the same."""
    df = spark.createDataFrame(
        [(p, i, t, t, c, price and Decimal(price)) for p, i, t, c, price in rows],
        "product_key string, observation_id string, observed_at timestamp, loaded_at timestamp, category string, "
        "price decimal(12,2)")
    return df.selectExpr("*", "cast(price AS decimal(18,2)) AS price_usd", "'n' AS product_name",
                         "cast(null AS string) AS brand", "'USD' AS currency", "'in_stock' AS availability",
                         "cast(null AS decimal(3,2)) AS rating")


def test_periods_split_at_changes_and_returns(spark):
    rows = [("a", "1", at(1, 1), "Toys", "5"), ("a", "2", at(1, 2), "Toys", "5"), ("a", "3", at(1, 3), "Toys", "6"),
            ("a", "4", at(1, 4), "Toys", "5"), ("a", "5", at(1, 5), "Games", "5"), ("b", "6", at(1, 1), "Toys", None)]
    got = {(r.product_key, r.version): (r.category, r.price, r.valid_from, r.valid_to, r.is_current,
                                        r.observation_count) for r in product_history(conformed(spark, rows)).collect()}
    assert got == {
        ("a", 1): ("Toys", 5, at(1, 1), at(1, 3), False, 2), ("a", 2): ("Toys", 6, at(1, 3), at(1, 4), False, 1),
        ("a", 3): ("Toys", 5, at(1, 4), at(1, 5), False, 1), ("a", 4): ("Games", 5, at(1, 5), None, True, 1),
        ("b", 1): ("Toys", None, at(1, 1), None, True, 1)}


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_periods_equal_a_walk_through_each_product(spark, data_root, tables):
    folder = str(data_root / tables)
    rows = sorted(jobs.conform_observations(spark, folder).collect(), key=lambda r: r.observation_id, reverse=True)
    rows.sort(key=lambda r: (r.product_key, r.observed_at, r.loaded_at))
    want, last = [], None
    for r in rows:
        values = (r.product_key, *[r[name] for name in TRACKED])
        if values != last:
            want.append([*values, r.observed_at, 0])
            last = values
        want[-1][-1] += 1
    got = product_history(jobs.conform_observations(spark, folder)).select(
        "product_key", *TRACKED, "valid_from", "observation_count").collect()
    assert Counter(map(tuple, got)) == Counter(map(tuple, want))


def test_trend_compares_the_same_products(spark):
    rows = [("a", "1", at(1, 1), "Toys", "99"), ("a", "2", at(1, 9), "Toys", "10"), ("b", "3", at(1, 2), "Toys", "20"),
            ("a", "4", at(3, 1), "Toys", "20"), ("b", "5", at(3, 1), "Games", "10"), ("c", "6", at(3, 1), "Toys", "1"),
            ("d", "7", at(3, 1), "Toys", None)]
    got = {(r.month.month, r.category): (r.product_count, r.median_price_usd, r.matched_products, r.price_ratio)
           for r in category_price_trend(conformed(spark, rows)).collect()}
    ratio = got[3, "Toys"][3]
    assert math.isclose(ratio, 2)
    assert got == {(1, "Toys"): (2, 15, 0, None), (3, "Toys"): (3, Decimal("10.50"), 1, ratio),
                   (3, "Games"): (1, 10, 1, 0.5)}


def test_reject_causes_count_a_record_once(spark):
    price, whole = (["price"], "m", "missing"), (None, "m", None)
    rows = [("api", "r1", [price, price, None], at(1, 1)), ("api", "r2", [price, whole], at(1, 2)),
            ("api", "r2", [], at(1, 3)), ("web", "r3", [(["items", None, "0"], "m", "type")], at(1, 4))]
    df = spark.createDataFrame(rows, "source string, source_run_id string, errors array<struct<loc:array<string>,"
                                     "msg:string,type:string>>, rejected_at timestamp")
    got = {tuple(r)[:3]: tuple(r)[3:] for r in reject_causes(df).collect()}
    assert got == {("api", "price", "missing"): (2, 2, Decimal("0.6667"), at(1, 1), at(1, 2)),
                   ("api", "", ""): (1, 1, Decimal("0.3333"), at(1, 2), at(1, 2)),
                   ("web", "items.0", "type"): (1, 1, 1, at(1, 4), at(1, 4))}


def test_finishing_runs_twice_alerts_once(spark, small, tmp_path):
    before = {r.run_id: r for r in jobs.current_runs(spark, small).collect()}
    lost = min(r.run_id for r in before.values() if r.status == "failed" or r.status == "running")
    finish = {"root": str(tmp_path), "undeliverable": [lost]}
    first = {r.run_id: r for r in jobs.finish_runs(spark, small, **finish).collect()}
    alerts = spark.read.parquet(f"{tmp_path}/alert_log")
    sent = alerts.filter("delivered").count()
    assert set(first) == set(before) and all(r.status != "running" for r in first.values())
    for run_id, run in first.items():
        if run.status == "failed" and before[run_id].alerted_at is None:
            assert (run.alerted_at is None) == (run_id == lost)
        else:
            assert run.alerted_at == before[run_id].alerted_at
    again = {r.run_id: r for r in jobs.finish_runs(spark, small, **finish).collect()}
    assert again == first
    assert spark.read.parquet(f"{tmp_path}/alert_log").filter("delivered").count() == sent


def test_outcomes_of_a_run_join_the_stored_ones(spark, small):
    stored = {r.result_id: r for r in jobs._t(spark, small).quality_results.collect()}
    after = {r.result_id: r for r in jobs.append_quality_results(spark, small).collect()}
    new = [after[i] for i in sorted(set(after) - set(stored))]
    assert all(after[i] == r for i, r in stored.items())
    assert [r.result_id for r in new] == list(range(max(stored) + 1, max(stored) + 1 + len(new)))
    assert len({r.pipeline_run_id for r in new}) == 1
    gate = [r for r in new if r.layer == "ingestion"]
    assert gate and new[:len(gate)] == gate and gate[0].check_name == "ingestion.min_rows_extracted"
    assert sum(r.layer == "warehouse" and r.status != "skipped" for r in new) == 138
