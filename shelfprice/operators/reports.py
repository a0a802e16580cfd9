"""Report frames behind the dashboards and runbooks: rankings, top-k and KPIs.

Top-k reports use ``orderBy().limit(n)`` (planned as a partial top-k per task);
ranks over an unbounded set use ``sequence_within``, which range-partitions
instead of funnelling rows through one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import ts
from .runs import FAILING
from .sequence import sequence_within


def severity_rank(c: Column) -> Column:
    return F.when(c == "critical", 0).when(c == "warning", 1).when(c == "info", 2).otherwise(3)


def _ranked_top(df: DataFrame, order: list[Column], n: int, rank_col: str = "rank") -> DataFrame:
    """The first ``n`` rows in ``order`` with their 1-based rank."""
    top = df.orderBy(*order).limit(n)
    return top.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))


def _ranked_all(df: DataFrame, order: list[Column], rank_col: str = "rank") -> DataFrame:
    """Every row with its 1-based rank in ``order``."""
    keyed = df.withColumn("_all", F.lit(0))
    out = sequence_within(keyed, ["_all"], order, position_col=rank_col)
    return out.drop("_all").withColumn(rank_col, F.col(rank_col).cast("int"))


def recent_runs(health: DataFrame, n: int = 50) -> DataFrame:
    cols = ["run_id", "status", "health", "started_at", "finished_at", "duration_seconds",
            "rows_extracted", "rows_loaded", "rows_rejected", "critical_failures", "warnings"]
    order = [F.col("started_at").desc_nulls_last(), F.col("run_id").desc()]
    return _ranked_top(health.select(*cols), order, n)


def last_finished_run(health: DataFrame) -> DataFrame:
    cols = ["run_id", "status", "health", "started_at", "finished_at", "critical_failures", "warnings"]
    done = health.filter(F.col("status") != "running")
    return done.agg(F.max_by(F.struct(*cols), F.struct("started_at", "run_id")).alias("r")) \
        .filter(F.col("r").isNotNull()).select(*[F.col(f"r.{c}").alias(c) for c in cols])


def recent_source_runs(history: DataFrame, n: int = 150) -> DataFrame:
    cols = ["source_run_id", "pipeline_run_id", "source", "status", "started_at", "duration_seconds",
            "rows_extracted", "rows_loaded", "rows_rejected", "error_type"]
    order = [F.col("started_at").desc_nulls_last(), F.col("source_run_id").desc()]
    return _ranked_top(history.select(*cols), order, n)


def quality_findings(quality: DataFrame, as_of: str, by_severity: bool = True) -> DataFrame:
    cols = ["result_id", "pipeline_run_id", "check_name", "layer", "severity", "status", "source",
            "observed_value", "checked_at"]
    week_ago = ts(as_of) - F.make_dt_interval(F.lit(7))
    failing = quality.filter(F.col("status").isin(*FAILING)).select(*cols)
    if by_severity:
        rows = failing.filter(F.col("checked_at") >= week_ago)
        order = [severity_rank(F.col("severity")), F.col("checked_at").desc(), F.col("result_id").desc()]
        return _ranked_top(rows, order, 200)
    rows = failing.filter(F.col("checked_at") > week_ago)
    return _ranked_top(rows, [F.col("checked_at").desc(), F.col("result_id").desc()], 100)


def failed_checks(results: DataFrame, run_id: str | None = None) -> DataFrame:
    """One run's failing or errored outcomes by severity, then recorded order."""
    if run_id is None:
        newest = results.agg(F.max_by("pipeline_run_id", F.struct("checked_at", "result_id")).alias("_run"))
        rows = results.join(F.broadcast(newest), F.col("pipeline_run_id") == F.col("_run"), "left_semi")
    else:
        rows = results.filter(F.col("pipeline_run_id") == run_id)
    rows = rows.filter(F.col("status").isin(*FAILING)).select(
        "result_id", "check_name", "severity", "status",
        F.coalesce(F.col("source"), F.lit("-")).alias("source"), "observed_value", "threshold")
    rows = rows.withColumn("_sev", severity_rank(F.col("severity")))
    return _ranked_all(rows, [F.col("_sev").asc(), F.col("result_id").asc()]).drop("_sev")


def price_history(fact: DataFrame, product: str | None = None) -> DataFrame:
    """One product's prices over time, oldest first."""
    key = product or default_history_product()
    rows = fact.filter(F.col("product_key") == key).select(
        "observation_id", "observed_at", "loaded_at", "price", "currency", "price_usd", "availability",
        "product_key")
    order = [F.col("observed_at").asc(), F.col("loaded_at").asc(), F.col("observation_id").asc()]
    out = sequence_within(rows, ["product_key"], order, position_col="seq")
    return out.select("observation_id", "observed_at", "price", "currency", "price_usd", "availability", "seq")


def default_history_product() -> str:
    """Key of the dataset product shown when no product is chosen."""
    import hashlib
    return hashlib.md5("dataset|KM-0000001".encode()).hexdigest()


def run_duration_series(runs: DataFrame, start: str, end: str) -> DataFrame:
    return (
        runs.filter(F.col("finished_at").between(ts(start), ts(end)))
        .select("run_id", "finished_at", "status", "duration_seconds")
        .orderBy("finished_at", "run_id")
    )


def source_volume_series(source_runs: DataFrame, start: str, end: str) -> DataFrame:
    return (
        source_runs.filter(F.col("started_at").between(ts(start), ts(end)))
        .select("source_run_id", "source", "started_at", "rows_loaded", "rows_rejected")
        .orderBy("started_at", "source_run_id")
    )


def source_freshness_report(metrics: DataFrame) -> DataFrame:
    return metrics.select(
        "source", "last_run_status", "last_run_started_at", "last_success_at",
        "hours_since_last_success", "is_stale", "runs_7d", "failed_runs_7d", "rows_rejected_7d",
        "failed_checks_7d",
    ).orderBy("source")


def category_ranking(metrics: DataFrame) -> DataFrame:
    rows = metrics.select("category", "product_count", "median_price_usd", "availability_ratio")
    return _ranked_all(rows, [F.col("product_count").desc(), F.col("category").asc()])


def slow_source_runs(history: DataFrame, as_of: str) -> DataFrame:
    week_ago = ts(as_of) - F.make_dt_interval(F.lit(7))
    rows = history.filter(F.col("started_at") > week_ago).select(
        "source_run_id", "source", "status", "started_at", "duration_seconds", "rows_extracted")
    order = [F.col("status").desc(), F.col("duration_seconds").desc_nulls_first(), F.col("source_run_id").asc()]
    return _ranked_all(rows, order)


def recent_rejects(rejected: DataFrame, n: int = 20, source_run_id: str | None = None) -> DataFrame:
    rows = rejected if source_run_id is None else rejected.filter(F.col("source_run_id") == source_run_id)
    rows = rows.select("reject_id", "source", "source_run_id", "source_record_ref", "errors",
                       "raw_payload", "rejected_at")
    return _ranked_top(rows, [F.col("rejected_at").desc(), F.col("reject_id").desc()], n)


def reject_causes(rejects: DataFrame) -> DataFrame:
    """Failing field and error type of each source's rejects, with counts, share of its rejects and time span.

    A record counts once for each of its causes, however often it repeats one.
    """
    cause = F.transform(F.filter("errors", lambda e: e.isNotNull()), lambda e: F.struct(
        F.coalesce(F.array_join(e["loc"], "."), F.lit("")).alias("field"),
        F.coalesce(e["type"], F.lit("")).alias("error_type")))
    totals = rejects.groupBy("source").agg(F.count(F.lit(1)).alias("total"))
    counted = (rejects.select("source", "source_run_id", "rejected_at", F.explode(F.array_distinct(cause)).alias("c"))
               .groupBy("source", "c.field", "c.error_type")
               .agg(F.count(F.lit(1)).alias("rejects"), F.count_distinct("source_run_id").alias("batches"),
                    F.min("rejected_at").alias("first_rejected_at"), F.max("rejected_at").alias("last_rejected_at")))
    share = F.col("rejects").cast("decimal(20,0)") / F.col("total").cast("decimal(20,0)")
    return counted.join(totals, ["source"]).select(
        "source", "field", "error_type", "rejects", "batches", F.round(share, 4).cast("decimal(5,4)").alias("share"),
        "first_rejected_at", "last_rejected_at")


# ----------------------------------------------------------------- KPIs ----

def overview_kpis(latest: DataFrame, fact: DataFrame, metrics: DataFrame, health: DataFrame) -> DataFrame:
    """Exactly one row of headline numbers, each a scalar aggregate of its input."""
    return latest.agg(F.count(F.lit(1)).cast("bigint").alias("products")).select(
        "products",
        fact.agg(F.count(F.lit(1)).cast("bigint")).scalar().alias("observations"),
        metrics.agg(F.count_if(~F.col("is_stale")).cast("bigint")).scalar().alias("fresh_sources"),
        metrics.agg(F.count(F.lit(1)).cast("bigint")).scalar().alias("sources"),
        metrics.agg(F.max("hours_since_last_success")).scalar().alias("worst_freshness_hours"),
        health.agg(F.max(F.when(F.col("status") == "success", F.col("finished_at")))).scalar()
        .alias("last_success_finished_at"),
    )


def operations_kpis(metrics: DataFrame, latest: DataFrame, quality: DataFrame, as_of: str) -> DataFrame:
    """One row: stale sources, products and failing critical checks in the last 7 days."""
    week_ago = ts(as_of) - F.make_dt_interval(F.lit(7))
    failing = ((F.col("severity") == "critical") & F.col("status").isin(*FAILING)
               & (F.col("checked_at") > week_ago))
    return metrics.agg(F.count_if(F.col("is_stale")).cast("bigint").alias("stale_sources")).select(
        "stale_sources",
        latest.agg(F.count(F.lit(1)).cast("bigint")).scalar().alias("products"),
        quality.agg(F.count_if(failing).cast("bigint")).scalar().alias("critical_failures_7d"),
    )


def gold_readiness(latest: DataFrame, fact: DataFrame, health: DataFrame,
                   enabled: Sequence[str] = ("api", "web", "dataset")) -> DataFrame:
    """Three readiness checks on the published layer."""
    rows = latest.agg(F.count(F.lit(1)).alias("v")).select(
        F.lit("latest_mart_rows").alias("check"), (F.col("v") >= 1).alias("passed"), F.col("v").cast("bigint").alias("value"))
    srcs = fact.agg(F.count_distinct("source").alias("v")).select(
        F.lit("sources_in_fact").alias("check"), (F.col("v") == len(enabled)).alias("passed"),
        F.col("v").cast("bigint").alias("value"))
    last = health.filter(F.col("status") != "running").agg(
        F.max_by("status", F.struct("started_at", "run_id")).alias("s")
    ).select(
        F.lit("last_finished_run").alias("check"),
        F.coalesce(F.col("s") == "success", F.lit(False)).alias("passed"),
        F.when(F.col("s").isNotNull(), F.when(F.col("s") == "success", 1).otherwise(0)).cast("bigint").alias("value"),
    )
    return rows.unionByName(srcs).unionByName(last)
