"""Run bookkeeping: current run state, attempts, health, verdicts and alerts.

Run state is folded from append-only events with aggregates; nothing is
updated in place.  Per-run groups are small (a run has a handful of events
and attempts), and every "latest" pick is a ``max_by`` aggregate that Spark
combines map-side.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import hours_between, seconds_between, ts, whole_milliseconds_between

EXPECTED_SOURCES = ("api", "web", "dataset")
SUMMARY_LIMIT = 4000
FAILING = ("fail", "error")


def _event_key() -> Column:
    return F.struct("event_at", "event_id")


def current_runs(run_events: DataFrame, alert_log: DataFrame) -> DataFrame:
    """Current state of every run, folded from its events in (event_at, event_id) order."""
    # Copies of an event carry the same (event_at, event_id) key and content, so
    # every pick below is the same with or without them: no dedup shuffle.
    events = run_events
    creating = F.col("action").isin("start", "ensure")
    created = events.groupBy("run_id").agg(
        F.min_by(F.struct("pipeline", "trigger", "event_at", "event_id"),
                 F.when(creating, _event_key())).alias("c")
    ).filter(F.col("c").isNotNull())
    after = events.join(created, ["run_id"], "inner").filter(
        _event_key() >= F.struct(F.col("c.event_at"), F.col("c.event_id")))
    effective = F.col("action").isin("start", "finish") | (F.col("event_id") == F.col("c.event_id"))
    is_finish = F.col("action") == "finish"
    state = after.groupBy("run_id").agg(
        F.first("c").alias("c"),
        F.max_by(F.struct("action", "status", "event_at", "error_summary"),
                 F.when(effective, _event_key())).alias("last"),
        F.max_by(F.struct("rows_extracted", "rows_loaded", "rows_rejected"),
                 F.when(is_finish, _event_key())).alias("totals"),
    )
    alerted = alert_log.filter(F.col("delivered")).groupBy("run_id").agg(
        F.min("attempted_at").alias("alerted_at"))
    finished = F.col("last.action") == "finish"
    started_at = F.col("c.event_at")
    finished_at = F.when(finished, F.col("last.event_at"))
    return state.join(alerted, ["run_id"], "left").select(
        "run_id",
        F.col("c.pipeline").alias("pipeline"),
        F.coalesce(F.col("c.trigger"), F.lit("manual")).alias("trigger"),
        F.when(finished, F.col("last.status")).otherwise(F.lit("running")).alias("status"),
        started_at.alias("started_at"),
        finished_at.alias("finished_at"),
        seconds_between(finished_at, started_at).alias("duration_seconds"),
        F.col("totals.rows_extracted").cast("bigint").alias("rows_extracted"),
        F.col("totals.rows_loaded").cast("bigint").alias("rows_loaded"),
        F.col("totals.rows_rejected").cast("bigint").alias("rows_rejected"),
        F.when(finished, F.col("last.error_summary")).alias("error_summary"),
        "alerted_at",
    )


SOURCE_RUN_COLUMNS = (
    "source_run_id", "pipeline_run_id", "source", "source_mode", "status", "started_at",
    "finished_at", "duration_seconds", "rows_extracted", "rows_valid", "rows_loaded",
    "rows_duplicate", "rows_rejected", "http_requests", "error_type", "error_summary",
)


def source_run_history(source_runs: DataFrame) -> DataFrame:
    """Every attempt with its duration in whole milliseconds, NULL while running."""
    return source_runs.withColumn(
        "duration_seconds", whole_milliseconds_between(F.col("finished_at"), F.col("started_at"))
    ).select(*SOURCE_RUN_COLUMNS)


def latest_attempts(source_runs: DataFrame, failed_only: bool = False) -> DataFrame:
    """Latest attempt per run and source; the failed filter applies after ranking."""
    fields = ["source_run_id", "status", "started_at", "rows_extracted", "rows_loaded",
              "rows_rejected", "error_summary"]
    latest = source_runs.groupBy("pipeline_run_id", "source").agg(
        F.max_by(F.struct(*fields), F.struct("started_at", "source_run_id")).alias("a")
    ).select("pipeline_run_id", "source", *[F.col(f"a.{c}").alias(c) for c in fields])
    if failed_only:
        latest = latest.filter(~F.col("status").eqNullSafe(F.lit("success")))
    return latest


def data_quality_mart(results: DataFrame, runs: DataFrame) -> DataFrame:
    """Every check outcome with its run's start time; unknown runs are kept."""
    starts = runs.select(F.col("run_id").alias("pipeline_run_id"),
                         F.col("started_at").alias("pipeline_started_at"))
    return results.join(starts, ["pipeline_run_id"], "left").select(
        "result_id", "pipeline_run_id", "pipeline_started_at", "check_name", "layer", "severity",
        "status", "source", "observed_value", "threshold", "details", "checked_at",
    )


def _check_counts(results: DataFrame) -> DataFrame:
    failing = F.col("status").isin(*FAILING)
    return results.groupBy(F.col("pipeline_run_id").alias("run_id")).agg(
        F.count(F.lit(1)).alias("checks_total"),
        F.count_if((F.col("severity") == "critical") & failing).alias("critical_failures"),
        F.count_if((F.col("severity") == "warning") & failing).alias("warnings"),
    )


def run_health(runs: DataFrame, source_runs: DataFrame, results: DataFrame, as_of: str) -> DataFrame:
    """One row per run with attempt and check counts and a health class."""
    attempts = source_runs.groupBy(F.col("pipeline_run_id").alias("run_id")).agg(
        F.count(F.lit(1)).alias("source_runs"),
        F.count_if(F.col("status") == "failed").alias("failed_source_runs"),
    )
    df = runs.join(attempts, ["run_id"], "left").join(_check_counts(results), ["run_id"], "left")
    zero = F.lit(0).cast("bigint")
    n = {c: F.coalesce(F.col(c), zero).cast("bigint")
         for c in ("source_runs", "failed_source_runs", "checks_total", "critical_failures", "warnings")}
    abandoned = (F.col("status") == "running") & (
        F.col("started_at") < ts(as_of) - F.make_dt_interval(F.lit(0), F.lit(6)))
    health = (
        F.when(abandoned, "abandoned")
        .when(F.col("status") == "running", "running")
        .when((F.col("status") == "failed") | (n["critical_failures"] > 0), "critical")
        .when(n["warnings"] > 0, "warning")
        .otherwise("healthy")
    )
    return df.select(
        "run_id", "pipeline", "trigger", "status", "started_at", "finished_at", "duration_seconds",
        *[F.coalesce(F.col(c), zero).alias(c) for c in ("rows_extracted", "rows_loaded", "rows_rejected")],
        *[n[c].alias(c) for c in n],
        health.alias("health"), "error_summary", "alerted_at",
    )


def source_metrics(dim_src: DataFrame, source_runs: DataFrame, results: DataFrame,
                   fact: DataFrame, as_of: str, stale_hours: int = 26) -> DataFrame:
    """Per source: volume, last attempt, last success, staleness and 7-day counters."""
    now = ts(as_of)
    week_ago = now - F.make_dt_interval(F.lit(7))
    volume = fact.groupBy("source").agg(
        F.count(F.lit(1)).alias("observation_count"), F.max("loaded_at").alias("last_loaded_at"))
    recent = F.col("started_at") >= week_ago
    last_fields = ["status", "source_mode", "started_at", "duration_seconds", "rows_extracted",
                   "rows_loaded", "rows_rejected", "error_summary"]
    attempts = source_runs.groupBy("source").agg(
        F.max_by(F.struct(*last_fields), F.struct("started_at", "source_run_id")).alias("last"),
        F.max(F.when(F.col("status") == "success", F.col("finished_at"))).alias("last_success_at"),
        F.count_if(recent).alias("runs_7d"),
        F.count_if(recent & (F.col("status") == "failed")).alias("failed_runs_7d"),
        F.sum(F.when(recent, F.col("rows_rejected"))).alias("rows_rejected_7d"),
    )
    checks = results.filter(
        (F.col("checked_at") >= week_ago) & F.col("status").isin(*FAILING)
        & F.col("severity").isin("critical", "warning")
    ).groupBy("source").agg(F.count(F.lit(1)).alias("failed_checks_7d"))
    zero = F.lit(0).cast("bigint")
    df = (
        dim_src.select(F.col("source_key").alias("source"), "display_name", "acquisition_method",
                       "product_count", "last_observed_at")
        .join(volume, ["source"], "left").join(attempts, ["source"], "left").join(checks, ["source"], "left")
    )
    since = F.round(hours_between(now, F.col("last_success_at")), 2).cast("decimal(18,2)")
    stale = F.col("last_success_at").isNull() | (
        F.col("last_success_at") < now - F.make_dt_interval(F.lit(0), F.lit(stale_hours)))
    return df.select(
        "source", "display_name", "acquisition_method", "product_count",
        F.coalesce("observation_count", zero).cast("bigint").alias("observation_count"),
        "last_observed_at", "last_loaded_at",
        F.col("last.status").alias("last_run_status"),
        F.col("last.source_mode").alias("last_run_mode"),
        F.col("last.started_at").alias("last_run_started_at"),
        F.col("last.duration_seconds").alias("last_run_duration_seconds"),
        F.col("last.rows_extracted").alias("last_run_rows_extracted"),
        F.col("last.rows_loaded").alias("last_run_rows_loaded"),
        F.col("last.rows_rejected").alias("last_run_rows_rejected"),
        F.col("last.error_summary").alias("last_run_error"),
        "last_success_at",
        since.alias("hours_since_last_success"),
        stale.alias("is_stale"),
        *[F.coalesce(c, zero).cast("bigint").alias(c)
          for c in ("runs_7d", "failed_runs_7d", "rows_rejected_7d", "failed_checks_7d")],
    )


def quality_summary(results: DataFrame) -> DataFrame:
    """Outcome count per run, severity and status."""
    return (
        results.groupBy("pipeline_run_id", "severity", "status")
        .agg(F.count(F.lit(1)).alias("outcomes"))
        .orderBy("pipeline_run_id", "severity", "status")
    )


def transform_outcome(results: DataFrame) -> DataFrame:
    """Per run: warehouse-build critical failures and warnings that did not pass."""
    built = results.filter(F.col("layer") == "dbt")
    out = built.groupBy("pipeline_run_id").agg(
        F.count_if((F.col("severity") == "critical") & F.col("status").isin(*FAILING)).alias("critical_failures"),
        F.count_if((F.col("severity") == "warning") & (F.col("status") != "pass")).alias("warnings"),
    )
    return out.withColumn("failed", F.col("critical_failures") > 0)


def _source_problem(source: str) -> Column:
    s = F.col(f"`{source}`")
    text = F.concat(F.lit(f"{source}: "), s["status"], F.lit(" ("),
                    F.coalesce(s["error_summary"], F.lit("no error summary")), F.lit(")"))
    return (F.when(s.isNull(), F.lit(f"{source}: no source run recorded"))
            .when(~s["status"].eqNullSafe(F.lit("success")), text))


def run_verdicts(runs: DataFrame, source_runs: DataFrame, results: DataFrame,
                 expected: Sequence[str] = EXPECTED_SOURCES) -> DataFrame:
    """Final verdict of every run from stored attempts and check outcomes.

    Only as many failing checks per run as can still appear in the summary
    (which is cut at 4000 characters) are kept, chosen by a partial group
    limit before the shuffle; the summary is therefore exact.
    """
    latest = latest_attempts(source_runs)
    totals = latest.groupBy(F.col("pipeline_run_id").alias("run_id")).agg(
        *[F.sum(c).cast("bigint").alias(c) for c in ("rows_extracted", "rows_loaded", "rows_rejected")])
    per_source = (
        latest.filter(F.col("source").isin(list(expected)))
        .groupBy(F.col("pipeline_run_id").alias("run_id"))
        .pivot("source", list(expected))
        .agg(F.first(F.struct("status", "error_summary")))
    )
    prefix = "critical check failed: "
    keep = SUMMARY_LIMIT // (len(prefix) + 4) + 1
    failing = results.filter((F.col("severity") == "critical") & F.col("status").isin(*FAILING))
    w = Window.partitionBy("pipeline_run_id").orderBy("result_id")
    first = failing.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") <= keep)
    check_text = F.concat(F.lit(prefix), F.col("check_name"), F.lit(" ["),
                          F.coalesce(F.col("source"), F.lit("-")), F.lit("]"))
    checks = first.groupBy(F.col("pipeline_run_id").alias("run_id")).agg(
        F.array_sort(F.collect_list(F.struct("result_id", check_text.alias("t")))).alias("_checks"))
    df = (runs.select("run_id").join(per_source, ["run_id"], "left")
          .join(checks, ["run_id"], "left").join(totals, ["run_id"], "left"))
    for s in expected:
        if s not in df.columns:
            df = df.withColumn(s, F.lit(None).cast("struct<status:string,error_summary:string>"))
    problems = F.concat(
        F.filter(F.array(*[_source_problem(s) for s in expected]), lambda x: x.isNotNull()),
        F.coalesce(F.transform(F.col("_checks"), lambda x: x["t"]), F.array().cast("array<string>")),
    )
    summary = F.substring(F.array_join(problems, "; "), 1, SUMMARY_LIMIT)
    return df.select(
        "run_id",
        F.when(F.size(problems) > 0, "failed").otherwise("success").alias("status"),
        *[F.coalesce(F.col(c), F.lit(0).cast("bigint")).alias(c)
          for c in ("rows_extracted", "rows_loaded", "rows_rejected")],
        F.when(F.size(problems) > 0, summary).alias("error_summary"),
    )


def pending_alerts(runs: DataFrame, alert_log: DataFrame, named: Sequence[str] = (),
                   force: bool = False) -> DataFrame:
    """Runs that still need a failure alert."""
    delivered = alert_log.filter(F.col("delivered")).select("run_id").distinct()
    is_named = F.col("run_id").isin(list(named)) if named else F.lit(False)
    candidates = runs.join(delivered.withColumn("_sent", F.lit(True)), ["run_id"], "left")
    unsent = F.col("_sent").isNull()
    cond = ((F.col("status") == "failed") & unsent) | ((F.col("status") == "running") & is_named & unsent)
    if force:
        cond = cond | is_named
    return candidates.filter(cond).select("run_id", "status", "started_at", "error_summary")


def failure_reports(runs: DataFrame, source_runs: DataFrame, results: DataFrame,
                    alert_log: DataFrame, named: Sequence[str] = (), force: bool = False,
                    shown: int = 20) -> DataFrame:
    """Report content for each run needing an alert.

    Only the first ``shown`` failing checks of a run are kept per map task
    (partial group limit) and the rest are counted, so no run's full list of
    failures is gathered in one place.
    """
    from .reports import severity_rank
    pending = pending_alerts(runs, alert_log, named, force).select("run_id")
    state = runs.join(pending, ["run_id"], "left_semi")
    failed_src = latest_attempts(source_runs).filter(~F.col("status").eqNullSafe(F.lit("success")))
    sources = failed_src.groupBy(F.col("pipeline_run_id").alias("run_id")).agg(
        F.array_sort(F.collect_list(F.struct("source", "status"))).alias("_s"))
    failing = results.filter(F.col("status").isin(*FAILING))
    w = Window.partitionBy("pipeline_run_id").orderBy(severity_rank(F.col("severity")), "result_id")
    top = failing.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") <= shown)
    label = F.concat(F.col("check_name"), F.lit(" ["), F.coalesce(F.col("source"), F.lit("-")), F.lit("]"))
    shown_checks = top.groupBy(F.col("pipeline_run_id").alias("run_id")).agg(
        F.array_sort(F.collect_list(F.struct("_r", label.alias("t")))).alias("_c"))
    counts = failing.groupBy(F.col("pipeline_run_id").alias("run_id")).agg(F.count(F.lit(1)).alias("_n"))
    df = (state.join(sources, ["run_id"], "left").join(shown_checks, ["run_id"], "left")
          .join(counts, ["run_id"], "left"))
    empty = F.array().cast("array<string>")
    lines = F.filter(F.transform(F.split(F.col("error_summary"), ";"), lambda x: F.trim(x)), lambda x: x != "")
    return df.select(
        "run_id", "status", "started_at", "finished_at", "duration_seconds", "rows_extracted",
        "rows_loaded", "rows_rejected",
        F.coalesce(lines, empty).alias("error_lines"),
        F.coalesce(F.transform("_s", lambda x: F.concat(x["source"], F.lit(": "), x["status"])), empty)
        .alias("failed_sources"),
        F.coalesce(F.transform("_c", lambda x: x["t"]), empty).alias("failing_checks"),
        F.greatest(F.coalesce(F.col("_n"), F.lit(0)) - F.lit(shown), F.lit(0)).cast("bigint").alias("more_checks"),
    )


def trace_lineage(raw: DataFrame, source_runs: DataFrame, runs: DataFrame) -> DataFrame:
    """Link each raw row to the attempt and run that loaded it."""
    attempts = source_runs.select(
        "source_run_id", "source_mode", F.col("status").alias("attempt_status"),
        F.col("started_at").alias("attempt_started_at"),
        F.col("pipeline_run_id").alias("_attempt_run"))
    run_info = runs.select(F.col("run_id").alias("pipeline_run_id"), F.col("trigger").alias("run_trigger"),
                           F.col("started_at").alias("run_started_at"))
    return (
        raw.select("id", "record_hash", "source_run_id", "pipeline_run_id")
        .join(attempts, ["source_run_id"], "left")
        .join(run_info, ["pipeline_run_id"], "left")
        .select("id", "record_hash", "source_run_id", "pipeline_run_id", "source_mode",
                "attempt_status", "attempt_started_at", "run_trigger", "run_started_at",
                F.when(F.col("_attempt_run").isNotNull(),
                       F.col("_attempt_run") == F.col("pipeline_run_id")).alias("lineage_consistent"))
    )
