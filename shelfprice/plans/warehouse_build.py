"""Warehouse build: every layer table checked before it is published.

Tables are derived lazily, the conformed layer is materialized once (every
other table reads it), the whole rule suite runs as one query, and only then
are tables written.  A table is skipped, keeping its previous content, when
it or any table it needs has a failing critical rule.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import runs as R
from ..operators import suite as S
from ..operators import warehouse as W
from ..session import materialize
from . import sinks
from .facts import MONTH, with_month

# Each layer table and the tables it is built from.
LINEAGE = {
    "stage_observations": [],
    "conform_observations": ["stage_observations"],
    "dim_source": ["conform_observations"],
    "dim_product": ["conform_observations"],
    "rebuild_price_facts": ["conform_observations"],
    "product_latest": ["dim_source", "dim_product", "rebuild_price_facts"],
    "category_metrics": ["product_latest"],
    "price_comparison": ["product_latest", "category_metrics", "rebuild_price_facts"],
    "source_run_history": [],
    "run_health": [],
    "source_metrics": ["dim_source", "rebuild_price_facts"],
    "data_quality_mart": [],
}


def layer_tables(raw: DataFrame, catalog: DataFrame, mapping: DataFrame, rates: DataFrame,
                 source_runs: DataFrame, run_events: DataFrame, alert_log: DataFrame,
                 quality: DataFrame, as_of: str) -> dict[str, DataFrame]:
    """All tables the build publishes and the rules read, lazily."""
    staged = W.stage_observations(raw)
    conformed = materialize(W.conform_observations(staged, mapping, rates))
    fact = W.rebuild_price_facts(conformed)
    dsrc = W.dim_source(catalog, conformed)
    dprod = W.dim_product(conformed)
    state = materialize(W.product_state(conformed, catalog))
    latest = W.product_latest(state)
    metrics = W.category_metrics(latest)
    runs = R.current_runs(run_events, alert_log)
    return {
        "raw_observations": raw, "source_catalog": catalog, "category_mapping": mapping,
        "currency_rates": rates, "source_runs": source_runs, "quality_results": quality,
        "current_runs": runs, "stage_observations": staged, "conform_observations": conformed,
        "dim_source": dsrc, "dim_product": dprod, "rebuild_price_facts": fact, "product_latest": latest,
        "category_metrics": metrics, "price_comparison": W.price_comparison(fact, state, metrics),
        "source_run_history": R.source_run_history(source_runs),
        "run_health": R.run_health(runs, source_runs, quality, as_of),
        "source_metrics": R.source_metrics(dsrc, source_runs, quality, fact, as_of),
        "data_quality_mart": R.data_quality_mart(quality, runs),
    }


def skipped_tables(failed_critical: set[str]) -> set[str]:
    """Layer tables that are skipped given the tables with a failing critical rule."""
    out: set[str] = set()

    def blocked(name: str) -> bool:
        return name in failed_critical or any(blocked(dep) for dep in LINEAGE[name])

    for name in LINEAGE:
        if blocked(name):
            out.add(name)
    return out


def build_warehouse(spark: SparkSession, tables: dict[str, DataFrame], root: str, as_of: str,
                    pipeline_run_id: str | None = None, results_root: str | None = None) -> DataFrame:
    """Check every layer table, publish the passing ones, and report each table's status.

    The check outcomes join the quality results under ``results_root``, by
    default those of ``root``.
    """
    results_root = results_root or root
    try:
        outcomes = materialize(S.run_check_suite(spark, tables, as_of))
        rows = outcomes.select("check_name", "table_name", "severity", "status").collect()
        failed = {r.table_name for r in rows if r.severity == "critical" and r.status == "fail"}
        skipped = skipped_tables(failed)
        results = []
        for name in LINEAGE:
            if name in skipped:
                results.append((name, "skipped", None))
                continue
            df = tables[name]
            path = f"{root}/{name}"
            if name == "rebuild_price_facts":
                with_month(df).write.mode("overwrite").partitionBy(MONTH).parquet(path)
                written = spark.read.parquet(path)
            else:
                df.write.mode("overwrite").parquet(path)
                written = spark.read.parquet(path)
            results.append((name, "built", written.count()))
        sinks.append_quality_results(
            outcomes.withColumn("pipeline_run_id", F.lit(pipeline_run_id).cast("string"))
            .withColumn("checked_at", F.lit(as_of).cast("timestamp")), results_root)
    except Exception as exc:
        failure = spark.createDataFrame(
            [(pipeline_run_id, "warehouse.build", "warehouse", "critical", "error",
              f"{type(exc).__name__}: {exc}"[:4000], dt.datetime.now(dt.timezone.utc))],
            "pipeline_run_id string, check_name string, layer string, severity string, status string, "
            "details string, checked_at timestamp")
        sinks.append_quality_results(failure, results_root)
        raise
    return spark.createDataFrame(results, "table_name string, status string, row_count bigint")
