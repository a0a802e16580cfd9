"""Warehouse tables built by Spark equal their plain SQL statements.

Runs over the smallest stored tables and over the odd copy that holds NULLs,
repeated rows and repeated keys.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from shelfprice import jobs
from shelfprice.operators import warehouse as W
from shelfprice.operators import warehouse_sql as Q
from shelfprice.plans import warehouse_build as B
from shelfprice.plans.refresh import refresh_marts, write_marts

from .sqlcheck import assert_same_rows

CASES = [
    ("stage_observations", Q.STAGE_OBSERVATIONS_SQL),
    ("conform_observations", Q.CONFORM_OBSERVATIONS_SQL),
    ("rebuild_price_facts", Q.PRICE_FACTS_SQL),
    ("price_statistics", Q.PRICE_STATISTICS_SQL),
    ("price_changes", Q.PRICE_CHANGES_SQL),
]


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, data_root, tables, name, sql):
    folder = str(data_root / tables)
    n = assert_same_rows(getattr(jobs, name)(spark, folder), folder, sql)
    assert n > 0


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_marts_match_sql(spark, data_root, tables):
    folder = str(data_root / tables)
    views = {"product_latest": jobs.product_latest(spark, folder)}
    views["category_metrics"] = jobs.category_metrics(spark, folder)
    assert assert_same_rows(views["category_metrics"], folder, Q.CATEGORY_METRICS_SQL, **views) > 0
    assert assert_same_rows(jobs.price_comparison(spark, folder), folder, Q.PRICE_COMPARISON_SQL, **views) > 0


def at(day, hour=0):
    return dt.datetime(2026, 1, day, hour)


@pytest.fixture(scope="module")
def observations(spark):
    """Two catalogued products, one of them renamed and tied in time, and one of an unknown source."""
    rows = [
        ("b", "p1", "api", "1", "Old name", "Acme", "Toys", "10.00", at(1), at(1)),
        ("d", "p1", "api", "1", "New name", None, "Toys", "12.00", at(3), at(4)),
        ("c", "p1", "api", "1", "Tied, higher id loses", "Acme", "Games", "11.00", at(3), at(3)),
        ("e", "p1", "api", "1", "Tied on both times", "Acme", "Games", "15.01", at(3), at(4)),
        ("a", "p2", "web", "2", "Only once", "Zeta", "Toys", "7.00", at(2), at(9)),
        ("f", "p3", "ftp", "3", "Not catalogued", "Zeta", "Toys", "1.00", at(5), at(5)),
    ]
    df = spark.createDataFrame(
        [(*r[:7], Decimal(r[7]), *r[8:]) for r in rows],
        "observation_id string, product_key string, source string, source_product_id string, product_name string, "
        "brand string, category string, price decimal(12,2), observed_at timestamp, loaded_at timestamp")
    return df.selectExpr(
        "*", "category AS source_category", "'shop' AS retailer", "'USD' AS currency",
        "cast(price AS decimal(18,2)) AS price_usd", "'in_stock' AS availability", "true AS is_available",
        "cast(null AS decimal(3,2)) AS rating", "1 AS stock_quantity", "cast(null AS decimal(5,2)) AS discount_pct",
        "'u' AS product_url")


@pytest.fixture(scope="module")
def catalog(spark):
    return spark.createDataFrame(
        [(s, s.upper(), "pull", "http://x", c, "d") for s, c in (("api", "USD"), ("web", ""), ("dataset", "EUR"))],
        "source string, display_name string, acquisition_method string, base_url string, default_currency string, "
        "description string")


def test_source_dimension_counts_products_and_keeps_silent_sources(observations, catalog):
    got = {r.source_key: (r.default_currency, r.product_count, r.first_observed_at, r.last_observed_at)
           for r in W.dim_source(catalog, observations).collect()}
    assert got == {"api": ("USD", 1, at(1), at(3)), "web": (None, 1, at(2), at(2)), "dataset": ("EUR", 0, None, None)}


def test_product_dimension_takes_descriptors_from_the_latest_row(observations):
    got = {r.product_key: (r.source_key, r.product_name, r.brand, r.first_observed_at, r.last_observed_at,
                           r.observation_count) for r in W.dim_product(observations).collect()}
    assert got == {"p1": ("api", "New name", None, at(1), at(3), 4), "p2": ("web", "Only once", "Zeta", at(2), at(2), 1),
                   "p3": ("ftp", "Not catalogued", "Zeta", at(5), at(5), 1)}


def test_latest_state_and_comparison(observations, catalog):
    state = W.product_state(observations, catalog)
    latest = {r.product_key: (r.source_name, r.product_name, r.price, r.last_observed_at, r.observation_count)
              for r in W.product_latest(state).collect()}
    assert latest == {"p1": ("API", "New name", Decimal("12.00"), at(3), 4),
                      "p2": ("WEB", "Only once", Decimal("7.00"), at(2), 1)}
    compared = {r.product_key: (r.latest_price, r.previous_price, r.price_change_pct, r.min_price, r.max_price,
                                r.avg_price, r.category_median_price_usd, r.category_price_index)
                for r in W.price_comparison(observations, state, W.category_metrics(state)).collect()}
    d = Decimal
    assert compared == {
        "p1": (d("12.00"), d("15.01"), d("-20.05"), d("10.00"), d("15.01"), d("12.00"), d("9.50"), d("1.263")),
        "p2": (d("7.00"), None, None, d("7.00"), d("7.00"), d("7.00"), d("9.50"), d("0.737"))}


def test_medians_of_odd_even_and_repeated_values(spark):
    groups = {"one": ["3.00"], "even": ["1.00", "2.01"], "odd": ["5.00", "1.00", "2.00"],
              "repeated": ["1.00", "1.00", "1.00", "9.00"], "half": ["1.00", "1.00", "9.00", "9.00"], "none": [None]}
    df = spark.createDataFrame([(g, v and Decimal(v)) for g, vs in groups.items() for v in vs],
                               "g string, v decimal(18,2)")
    got = {r.g: r["median"] for r in W.exact_medians(df, ["g"], "v").collect()}
    assert got == {"one": 3, "even": Decimal("1.505"), "odd": 2, "repeated": 1, "half": 5}


def test_refresh_lists_what_a_load_changed(spark, observations, catalog, tmp_path):
    earlier = observations.filter("observation_id IN ('b', 'c', 'f')")
    stored = write_marts(earlier, catalog, f"{tmp_path}/old")
    rows = refresh_marts(stored, observations, catalog, f"{tmp_path}/new").collect()
    assert sorted(map(tuple, rows)) == [
        ("category_metrics", "Games", "removed"), ("category_metrics", "Toys", "added"),
        ("dim_product", "p1", "changed"), ("dim_product", "p2", "added"),
        ("dim_source", "web", "changed"),
        ("price_comparison", "p1", "changed"), ("price_comparison", "p2", "added"),
        ("product_latest", "p1", "changed"), ("product_latest", "p2", "added")]
    unchanged = refresh_marts(stored, earlier, catalog, f"{tmp_path}/same")
    assert unchanged.count() == 0


def test_a_build_computes_its_checks_once(spark, tmp_path, monkeypatch):
    """Every table fails a check, so that the build has nothing else to do."""
    computed = spark.sparkContext.accumulator(0)

    def count(name):
        computed.add(1)
        return name

    rows = [(f"check {name}", name, "critical", "fail") for name, needed in B.LINEAGE.items() if not needed]
    outcomes = spark.createDataFrame(rows, "check_name string, table_name string, severity string, status string")
    outcomes = outcomes.withColumn("check_name", F.udf(count, "string")("check_name"))
    monkeypatch.setattr(B.S, "run_check_suite", lambda *_: outcomes)
    built = B.build_warehouse(spark, {}, str(tmp_path), "2026-10-01T12:00:00Z")
    assert {r.status for r in built.collect()} == {"skipped"}
    assert computed.value == len(rows) == spark.read.parquet(f"{tmp_path}/quality_results").count()
