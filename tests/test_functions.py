"""Column expressions checked on small hand-made rows, odd values included."""

from __future__ import annotations

import random
from decimal import Decimal
from urllib.robotparser import RobotFileParser

import pytest
from pyspark.sql import functions as F

from shelfprice.functions import columns as FN
from shelfprice.operators.normalize import parse_zoned_time, wide_decimal
from shelfprice.sources.web_pages import flag_robots_allowed


def _one(spark, values, fn, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    rows = df.select("v", fn(F.col("v")).alias("out")).collect()
    return {r["v"]: r["out"] for r in rows}


def test_classify_availability(spark):
    got = _one(spark, [
        "In Stock", "  in_stock ", "IN-STOCK (5 left)", "Only 2 left - Low Stock", "low stock",
        "Limited supply", "Sold Out", "out   of\tstock", "Unavailable", "available now",
        "backorder", "", "   ", None,
    ], FN.classify_availability)
    assert got == {
        "In Stock": "in_stock", "  in_stock ": "in_stock", "IN-STOCK (5 left)": "in_stock",
        "Only 2 left - Low Stock": "unknown", "low stock": "low_stock",
        "Limited supply": "low_stock", "Sold Out": "out_of_stock",
        "out   of\tstock": "out_of_stock", "Unavailable": "out_of_stock",
        "available now": "in_stock", "backorder": "unknown", "": "unknown", "   ": "unknown",
        None: "unknown",
    }


def test_price_text(spark):
    texts = ["£51.77", "Â£51.77", "$ 10", "€3,5", "£1,234.56", "-£5", "call for price", "9,50 €", ""]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    rows = df.select("t", FN.price_amount("t").alias("a"), FN.price_currency("t").alias("c")).collect()
    got = {r["t"]: (r["a"], r["c"]) for r in rows}
    assert got == {
        "£51.77": (Decimal("51.77"), "GBP"), "Â£51.77": (Decimal("51.77"), "GBP"),
        "$ 10": (Decimal("10.00"), "USD"), "€3,5": (Decimal("3.50"), "EUR"),
        "£1,234.56": (Decimal("1.23"), "GBP"), "-£5": (Decimal("5.00"), "GBP"),
        "call for price": (None, None), "9,50 €": (None, None), "": (None, None),
    }


def test_star_rating(spark):
    got = _one(spark, ["One", "FIVE", "zero", "Three", "six", None], FN.star_rating)
    assert got == {"One": 1, "FIVE": 5, "zero": 0, "Three": 3, "six": None, None: None}


def test_url_slug(spark):
    got = _one(spark, [
        "https://shop.example/catalogue/a-light-in-the-attic_1000/index.html",
        "https://shop.example/catalogue/widget-9/?ref=x#top",
        "catalogue/plain-item/",
        "https://shop.example/index.html",
        "https://shop.example/",
    ], FN.url_slug)
    assert got == {
        "https://shop.example/catalogue/a-light-in-the-attic_1000/index.html": "a-light-in-the-attic_1000",
        "https://shop.example/catalogue/widget-9/?ref=x#top": "widget-9",
        "catalogue/plain-item/": "plain-item",
        "https://shop.example/index.html": None,
        "https://shop.example/": None,
    }


@pytest.mark.parametrize("text,expected", [
    ("home-decoration", "Home-Decoration"),
    ("mens shoes", "Mens Shoes"),
    ("SKIN-CARE", "Skin-Care"),
    ("3d printers", "3d Printers"),
    ("a/b_c", "A/B_C"),
])
def test_title_case(spark, text, expected):
    assert _one(spark, [text], FN.title_case)[text] == expected


def test_blank_to_null_and_strip(spark):
    got = _one(spark, ["  x  ", "\t\n", "", None, "a b"], FN.blank_to_null)
    assert got == {"  x  ": "x", "\t\n": None, "": None, None: None, "a b": "a b"}


def test_product_key_matches_md5(spark):
    import hashlib
    row = spark.createDataFrame([("api", "17")], "s string, i string").select(
        FN.product_key("s", "i").alias("k")).first()
    assert row["k"] == hashlib.md5(b"api|17").hexdigest()


def test_seconds_and_hours_between(spark):
    df = spark.createDataFrame([("2026-01-01 00:00:00", "2026-01-01 01:30:00.123456")], "a string, b string")
    row = df.select(
        FN.seconds_between(F.col("b").cast("timestamp"), F.col("a").cast("timestamp")).alias("s"),
        FN.hours_between(F.col("b").cast("timestamp"), F.col("a").cast("timestamp")).alias("h"),
    ).first()
    assert row["s"] == Decimal("5400.123")
    assert row["h"] == Decimal("1.50003429333333333333")


def test_seconds_between_rounds_half_away_from_zero(spark):
    df = spark.createDataFrame([("2026-01-01 00:00:00", "2026-01-01 00:05:18.730834"),
                                ("2026-01-01 00:00:01.0005", "2026-01-01 00:00:00")], "a string, b string")
    got = [r["s"] for r in df.select(
        FN.seconds_between(F.col("b").cast("timestamp"), F.col("a").cast("timestamp")).alias("s")).collect()]
    assert got == [Decimal("318.731"), Decimal("-1.001")]


def test_times_with_short_offsets_or_without_seconds(spark):
    texts = {"2026-09-01 10:00:00+00": 10, "2026-09-01T10:00:00+02": 8, "2026-09-01T10:00Z": 10, "2026-09-01T10:00-03": 13,
             "2026-09-01T10:00:00.5+0230": 7, "2026-09-01T10:00:00": None, "2026-09-01": None}
    rows = spark.createDataFrame(list(texts.items()), "text string, hour int")
    found = rows.select("hour", F.hour(parse_zoned_time(F.col("text"))).alias("found")).collect()
    assert all(r.hour == r.found for r in found)


def test_excess_decimals_stay_visible(spark):
    texts = ["19.99", "19.990000000000", "19.990000000000002", "0.0000000000001", "1e-30", "1.001", "5", "0e-30"]
    rows = spark.createDataFrame([(t,) for t in texts], "text string").withColumn("value", wide_decimal(F.col("text")))
    assert [r[0] for r in rows.select(F.col("value") == F.round("value", 2)).collect()] == [
        True, True, False, False, False, False, True, True]


def test_robots_rules_equal_the_standard_parser(spark):
    """Made-up robots.txt files, judged line by line by Python's own parser."""
    draw = random.Random(4)
    files, urls = [], ["https://x.example", "https://x.example/a/b", "https://x.example/b?q=1", "https://x.example/a%20c"]
    for i in range(60):
        groups = []
        for _ in range(draw.randint(0, 3)):
            agents = draw.choice([["*"], ["other"], ["price"], ["other", "Price-Collector"], ["Price-Collector", "other"]])
            agents = [f"User-agent: {name}" for name in agents]
            rules = [f"{draw.choice(['Allow', 'disallow', 'Disallow'])}: {draw.choice(['', '/', '/a', '/a/b', '/b?q', '/a c'])}"
                     f"{draw.choice(['', ' # why'])}" for _ in range(draw.randint(1, 4))]
            groups.append("\n".join([*agents, *rules]))
        files.append((i, str(i), "web", "https://x.example/robots.txt", 200, "\n\n".join(groups)))
    landed = spark.createDataFrame(files, "landed_id long, source_run_id string, source string, url string, http_status int, body string")
    needed = spark.createDataFrame([(f[1], u) for f in files for u in urls], "source_run_id string, url string")
    found = {(r.source_run_id, r.url): r.allowed for r in flag_robots_allowed(landed, needed).collect()}
    for _, run, _, _, _, body in files:
        parser = RobotFileParser()
        parser.parse(body.splitlines())
        parser.modified()
        assert [found[run, u] for u in urls] == [parser.can_fetch("price-collector", u) for u in urls], body
