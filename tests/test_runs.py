"""Run state folded from events equals replaying the events one by one."""

from __future__ import annotations

import datetime as dt
from decimal import ROUND_HALF_UP, Decimal

import pandas as pd
import pytest

from shelfprice import jobs
from shelfprice.operators.runs import current_runs
from shelfprice.plans import sinks
from shelfprice.session import new_output_root

EVENT_SCHEMA = ("event_id long, run_id string, action string, pipeline string, trigger string, "
                "status string, event_at timestamp, rows_extracted long, rows_loaded long, "
                "rows_rejected long, error_summary string, metadata string")
ALERT_SCHEMA = ("alert_id long, run_id string, attempted_at timestamp, channel string, "
                "recipient string, delivered boolean, error string")


def _replay(events: list[dict], alerts: list[dict]) -> dict:
    """The rules applied event by event, in (event_at, event_id) order, copies once."""
    seen, runs = set(), {}
    for e in sorted(events, key=lambda e: (e["event_at"], e["event_id"])):
        key = tuple(sorted((k, str(v)) for k, v in e.items()))
        if key in seen:
            continue
        seen.add(key)
        run = runs.get(e["run_id"])
        if e["action"] in ("start", "ensure") and run is None:
            runs[e["run_id"]] = {
                "pipeline": e["pipeline"], "trigger": e["trigger"] or "manual", "status": "running",
                "started_at": e["event_at"], "finished_at": None, "totals": (None, None, None),
                "error_summary": None}
        elif e["action"] == "start":
            run.update(status="running", finished_at=None, error_summary=None)
        elif e["action"] == "finish" and run is not None:
            run.update(status=e["status"], finished_at=e["event_at"], error_summary=e["error_summary"],
                       totals=(e["rows_extracted"], e["rows_loaded"], e["rows_rejected"]))
    out = {}
    for run_id, r in runs.items():
        sent = [a["attempted_at"] for a in alerts if a["run_id"] == run_id and a["delivered"]]
        duration = None
        if r["finished_at"] is not None:
            secs = Decimal((r["finished_at"] - r["started_at"]) // dt.timedelta(microseconds=1)) / 10**6
            duration = secs.quantize(Decimal("0.001"), rounding=ROUND_HALF_UP)
        out[run_id] = (r["pipeline"], r["trigger"], r["status"], r["started_at"], r["finished_at"],
                       duration, *r["totals"], r["error_summary"], min(sent) if sent else None)
    return out


def _records(pdf: pd.DataFrame) -> list[dict]:
    pdf = pdf.astype(object).where(pdf.notna(), None)
    recs = pdf.to_dict("records")
    for r in recs:
        for k, v in r.items():
            if isinstance(v, pd.Timestamp):
                r[k] = v.tz_convert("UTC").tz_localize(None).to_pydatetime() if v.tzinfo else v.to_pydatetime()
    return recs


def _folded(df) -> dict:
    return {r.run_id: tuple(r)[1:] for r in df.collect()}


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_fold_equals_replay_on_stored_events(spark, data_root, tables):
    folder = data_root / tables
    events = spark.read.parquet(str(folder / "run_events.parquet"))
    alerts = spark.read.parquet(str(folder / "alert_log.parquet"))
    want = _replay(_records(pd.read_parquet(folder / "run_events.parquet")),
                   _records(pd.read_parquet(folder / "alert_log.parquet")))
    assert _folded(current_runs(events, alerts)) == want


def test_fold_equals_replay_on_edge_cases(spark):
    t = lambda m: dt.datetime(2026, 9, 1, 6, m, 0)
    # Made-up events for the test.
    rows = [
        # r1: finish before any start is ignored; start, finish, restart, ensure (no-op).
        (1, "r1", "finish", "daily", None, "failed", t(0), 9, 9, 9, "early", None),
        (2, "r1", "start", "daily", None, None, t(1), None, None, None, None, None),
        (3, "r1", "finish", "daily", None, "failed", t(2), 10, 7, 3, "api: timeout", None),
        (4, "r1", "start", "daily", "scheduled", None, t(3), None, None, None, None, None),
        (5, "r1", "ensure", "other", "manual", None, t(4), None, None, None, None, None),
        # r2: ensure creates; a copied finish counts once; same instant ordered by id.
        (6, "r2", "ensure", "daily", "backfill", None, t(5), None, None, None, None, None),
        (8, "r2", "finish", "daily", None, "success", t(6), 5, 5, 0, None, None),
        (8, "r2", "finish", "daily", None, "success", t(6), 5, 5, 0, None, None),
        (7, "r2", "finish", "daily", None, "failed", t(6), 1, 1, 1, "x", None),
        # r3: only a finish, never created.
        (9, "r3", "finish", "daily", None, "success", t(7), 1, 1, 0, None, None),
    ]
    alerts = [(1, "r2", t(9), "email", "ops", False, "smtp"), (2, "r2", t(10), "email", "ops", True, None),
              (3, "r2", t(11), "email", "ops", True, None)]
    events_df = spark.createDataFrame(rows, EVENT_SCHEMA)
    alerts_df = spark.createDataFrame(alerts, ALERT_SCHEMA)
    names = EVENT_SCHEMA.replace(",", "").split()[::2]
    anames = ALERT_SCHEMA.replace(",", "").split()[::2]
    want = _replay([dict(zip(names, r)) for r in rows], [dict(zip(anames, a)) for a in alerts])
    got = _folded(current_runs(events_df, alerts_df))
    assert set(got) == {"r1", "r2"}
    assert got["r1"][2] == "running" and got["r1"][4] is None and got["r1"][6] == 10
    assert got["r2"][2] == "success" and got["r2"][10] == t(10)
    assert got == want


def test_operations_marts_show_the_runs_of_the_day(spark, small, monkeypatch):
    root = new_output_root(spark, "day")
    listed, committed_raw = [], sinks.committed_raw
    monkeypatch.setattr(sinks, "committed_raw", lambda *args: listed.append(args) or committed_raw(*args))
    health = {r.run_id: r for r in jobs.refresh_operations_marts(spark, small, root=root).collect()}
    assert len(listed) == 1  # a file for each batch: listing them takes long
    added = spark.read.parquet(f"{root}/raw_observations").count() + spark.read.parquet(f"{small}/raw_observations.parquet").count()
    metrics = spark.read.parquet(f"{root}/operations/source_metrics")
    assert metrics.agg({"observation_count": "sum"}).first()[0] == added
    before = {r.run_id: r for r in jobs.run_health(spark, small).collect()}
    day = {r.run_id: r for r in spark.read.parquet(f"{root}/run_events").filter("action = 'finish'").collect()}
    assert day and set(health) == set(before) | set(day)
    for run_id, row in health.items():
        if run_id in day:
            assert (row.status, row.rows_loaded) == (day[run_id].status, day[run_id].rows_loaded)
        else:
            assert row == type(row)(*[before[run_id][c] for c in row.__fields__])
    batches = {r[0] for name in ("landed", "feed_rows") for r in spark.read.parquet(f"{small}/{name}.parquet")
               .select("source_run_id").distinct().collect()}
    assert sum(r.source_runs for r in health.values()) == sum(r.source_runs for r in before.values()) + len(batches)
    results = spark.read.parquet(f"{root}/operations/data_quality_mart")
    assert results.count() == results.select("result_id").distinct().count()
