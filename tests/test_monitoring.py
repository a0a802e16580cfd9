"""Monitoring queries, stock times and dated exchange rates against plain walks through the rows."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict
from decimal import ROUND_HALF_UP, Decimal
from fractions import Fraction

import pytest

from shelfprice import jobs
from shelfprice.operators import monitoring as M
from shelfprice.operators.history import convert_at_daily_rates, time_in_stock


def at(day, hour=0, month=1):
    return dt.datetime(2026, month, day, hour)


def test_loads_are_reconciled_by_the_first_discrepancy(spark):
    runs = spark.createDataFrame(
        [("ok", "api", "success", 2, 1), ("less", "api", "success", 3, 0), ("more", "web", "success", 0, 5),
         ("failed", "web", "failed", 0, 0), ("rejects", "web", "success", 0, 1), ("idle", "web", "failed", 0, 0)],
        "source_run_id string, source string, status string, rows_loaded long, rows_rejected long")
    raw = spark.createDataFrame([(x,) for x in ["ok", "ok", "less", "more", "failed", "lost"]], "source_run_id string")
    rejects = spark.createDataFrame([("ok",), ("gone",)], "source_run_id string")
    got = {r.source_run_id: (r.stored_rows, r.stored_rejects, r.finding) for r in M.reconcile_loads(runs, raw, rejects).collect()}
    assert got == {"ok": (2, 1, "consistent"), "less": (1, 0, "rows_missing"), "more": (1, 0, "rows_surplus"),
                   "failed": (1, 0, "uncommitted_rows"), "rejects": (0, 0, "rejects_differ"), "idle": (0, 0, "consistent"),
                   "lost": (1, 0, "unknown_attempt"), "gone": (0, 1, "unknown_attempt")}


def test_incidents_last_until_the_check_passes(spark):
    rows = [("c", None, "pass", "info", 1, "r1"), ("c", None, "fail", "warning", 2, "r1"), ("c", None, "skipped", "critical", 3, "r2"),
            ("c", None, "error", "critical", 4, "r2"), ("c", None, "fail", "info", 4, "r2"), ("c", None, "pass", "info", 5, "r3"),
            ("c", None, "pass", "info", 6, "r3"), ("c", None, "fail", "info", 7, "r4"), ("c", "api", "fail", "info", 1, "r1"),
            ("c", "api", "pass", "info", 1, "r1"), ("d", None, "pass", "info", 1, "r1")]
    df = spark.createDataFrame([(i, n, s, status, sev, at(day), run) for i, (n, s, status, sev, day, run) in enumerate(rows)],
                               "result_id long, check_name string, source string, status string, severity string, "
                               "checked_at timestamp, pipeline_run_id string")
    assert set(map(tuple, M.check_incidents(df).collect())) == {
        ("c", None, 1, "critical", at(2), at(4), at(5), 3, 2), ("c", None, 2, "info", at(7), at(7), None, 1, 1),
        ("c", "api", 1, "info", at(1), at(1), at(1), 1, 1)}


@pytest.mark.parametrize("block", [M.BLOCK, 4])
def test_degrading_sources_equal_a_walk_through_each_source(spark, monkeypatch, block):
    """With blocks of four attempts, most windows reach over several blocks."""
    monkeypatch.setattr(M, "BLOCK", block)
    rows = [(f"{s}{i:02d}", s, "failed" if i % 9 == 4 else "success", at(1 + i % 28), (i * 7) % 5 * 10, (i * 3) % 4 * (i > 8))
            for s in "ab" for i in range(40)]
    df = spark.createDataFrame(rows, "source_run_id string, source string, status string, started_at timestamp, "
                                     "rows_extracted long, rows_rejected long")
    want = {}
    for source in "ab":
        runs = sorted((r for r in rows if r[1] == source and r[2] == "success"), key=lambda r: (r[3], r[0]))
        for i, run in enumerate(runs):
            def figures(part):
                size = sum(r[4] for r in part)
                return (Fraction(sum(r[5] for r in part), size) if size else Fraction(0)), Fraction(size, len(part))
            now, before = runs[max(0, i - 2):i + 1], runs[max(0, i - 5):max(0, i - 2)]
            (share, size), (old_share, old_size) = figures(now), figures(before) if before else (None, None)
            want[run[0]] = (float(share), before and float(old_share), float(size), before and float(old_size),
                            bool(before) and (share > 2 * old_share or size < old_size / 2))
    got = {r.source_run_id: tuple(r)[3:] for r in M.degrading_sources(df, n=3).collect()}
    assert got.keys() == want.keys()
    for run, values in want.items():
        assert got[run][4] == values[4], run
        assert [x or 0 for x in got[run][:4]] == pytest.approx([x or 0 for x in values[:4]])


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_stock_times_equal_a_walk_through_each_product(spark, data_root, tables):
    conformed = jobs.conform_observations(spark, str(data_root / tables))
    rows = sorted(conformed.collect(), key=lambda r: r.observation_id, reverse=True)
    rows.sort(key=lambda r: (r.product_key, r.observed_at, r.loaded_at))
    now = dt.datetime(2026, 8, 15, 6)
    products, tracked, available, stockouts = defaultdict(set), Counter(), Counter(), Counter()
    for i, row in enumerate(rows):
        following = rows[i + 1] if i + 1 < len(rows) and rows[i + 1].product_key == row.product_key else None
        start, end = row.observed_at, min(now, following.observed_at) if following else now
        while start < end:
            month = start.date().replace(day=1)
            border = min(end, dt.datetime.combine((month + dt.timedelta(32)).replace(day=1), dt.time()))
            tracked[month, row.category] += (border - start).total_seconds() / 3600
            available[month, row.category] += row.is_available * (border - start).total_seconds() / 3600
            products[month, row.category].add(row.product_key)
            start = border
        if following and row.is_available and not following.is_available and following.observed_at <= now:
            stockouts[following.observed_at.date().replace(day=1), following.category] += 1
    got = {(r.month, r.category): r for r in time_in_stock(conformed, "2026-08-15T06:00:00Z").collect()}
    assert got.keys() == tracked.keys()
    for key, row in got.items():
        assert (row.products, row.stockouts) == (len(products[key]), stockouts[key])
        assert row.tracked_hours == pytest.approx(tracked[key])
        assert row.available_share == pytest.approx(available[key] / tracked[key])


def test_prices_take_the_latest_rate_up_to_their_day(spark):
    rates = spark.createDataFrame([("EUR", at(2), "1.1"), ("EUR", at(5), "1.25"), ("USD", at(1), "1")],
                                  "currency string, rate_date timestamp, daily_rate string").selectExpr(
        "currency", "date(rate_date) AS rate_date", "cast(daily_rate AS decimal(18,8)) AS daily_rate")
    rows = [("a", "EUR", 1, None), ("b", "EUR", 2, (2, "1.1")), ("c", "EUR", 4, (2, "1.1")), ("d", "EUR", 5, (5, "1.25")),
            ("e", "EUR", 9, (5, "1.25")), ("f", "eur", 9, None), ("g", "USD", 1, (1, "1"))]
    fact = spark.createDataFrame([(i, at(day), c) for i, c, day, _ in rows], "observation_id string, at timestamp, currency string"
                                 ).selectExpr("observation_id", "'p' AS product_key", "date(at) AS observed_date", "currency",
                                              "cast(0.30 AS decimal(12,2)) AS price", "cast(7 AS decimal(18,2)) AS price_usd")
    got = {r.observation_id: (r.rate_date, r.daily_rate, r.price_usd) for r in convert_at_daily_rates(fact, rates).collect()}
    assert got == {i: (None, None, None) if rate is None else
                   (at(rate[0]).date(), Decimal(rate[1]), (Decimal("0.30") * Decimal(rate[1])).quantize(Decimal("0.01"), ROUND_HALF_UP))
                   for i, _, _, rate in rows}
