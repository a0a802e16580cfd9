"""A whole run: ingest every source, build the warehouse, record checks and verdicts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import ts
from ..operators import checks as C
from ..operators import runs as R
from ..operators import warehouse as W
from ..session import materialize
from . import sinks
from .ingestion import ingest_source
from .warehouse_build import build_warehouse, layer_tables

EXPECTED = ("api", "web", "dataset")


def ingest_all(spark: SparkSession, landed: DataFrame, feed_rows: DataFrame, raw: DataFrame, root: str,
               as_of: str, sources: Sequence[str] = EXPECTED, **options) -> list[str]:
    """Ingest each source and write its sinks; a failing source does not stop the others."""
    failures = []
    for source in sources:
        try:
            result = ingest_source(source, landed, feed_rows, raw, as_of, **options)
            sinks.write_raw(result.new_rows, root)
            sinks.write_rejects(result.rejects, root)
            sinks.append_quality_results(result.outcomes, root)
            sinks.write_source_runs(result.source_runs, root)
        except Exception as exc:
            failures.append(f"{source}: {type(exc).__name__}: {exc}"[:4000])
    return failures


EVENT_COLUMNS = ("event_id", "run_id", "action", "pipeline", "trigger", "status", "event_at", "rows_extracted",
                 "rows_loaded", "rows_rejected", "error_summary")


def append_run_events(events: DataFrame, action: str, status: Column, event_at: Column, stored: DataFrame,
                      root: str) -> None:
    """Append one event per run to the log under ``root``; ids go on from those of ``stored`` and the log."""
    path = f"{root}/run_events"
    log = sinks.stored_table(events.sparkSession, path)
    ids = stored.select("event_id") if log is None else stored.select("event_id").unionByName(log.select("event_id"))
    last = ids.agg(F.max("event_id")).first()[0] or 0
    start = action == "start"
    totals = {c: F.lit(None).cast("bigint") if start else F.col(c) for c in
              ("rows_extracted", "rows_loaded", "rows_rejected")}
    events.select(
        (F.monotonically_increasing_id() + last + 1).alias("event_id"), "run_id", F.lit(action).alias("action"),
        F.lit("retail_prices").alias("pipeline"), F.lit("manual" if start else None).cast("string").alias("trigger"),
        status.alias("status"), event_at.alias("event_at"), *[c.cast("bigint").alias(n) for n, c in totals.items()],
        (F.lit(None) if start else F.col("error_summary")).cast("string").alias("error_summary"),
    ).select(*EVENT_COLUMNS).write.mode("append").parquet(path)


def with_history(stored: DataFrame, new: DataFrame) -> DataFrame:
    """Stored rows and those of this run, in the stored table's columns."""
    return stored.unionByName(new.select(*[c for c in stored.columns if c in new.columns]), allowMissingColumns=True)


OPERATIONS_MARTS = ("run_health", "source_run_history", "data_quality_mart", "source_metrics")


def publish_operations_marts(spark: SparkSession, t, conformed: DataFrame, root: str, as_of: str) -> None:
    """Store the operations marts anew, over the stored run records and those that the day added under ``root``.

    They come last, so that they show the day's runs with their verdicts.  ``conformed`` holds the observations of
    the raw layer, those that the day added included.
    """
    results = spark.read.parquet(f"{root}/quality_results")
    last = t.quality_results.agg(F.max("result_id")).first()[0] or 0
    results = with_history(t.quality_results, results.withColumn("result_id", F.col("result_id") + last + 1))
    attempts = with_history(t.source_runs, spark.read.parquet(f"{root}/source_runs"))
    runs = materialize(R.current_runs(with_history(t.run_events, spark.read.parquet(f"{root}/run_events")), t.alert_log))
    marts = {
        "run_health": R.run_health(runs, attempts, results, as_of),
        "source_run_history": R.source_run_history(attempts),
        "data_quality_mart": R.data_quality_mart(results, runs),
        "source_metrics": R.source_metrics(W.dim_source(t.source_catalog, conformed), attempts, results,
                                           W.rebuild_price_facts(conformed), as_of),
    }
    for name in OPERATIONS_MARTS:
        marts[name].write.mode("overwrite").parquet(f"{root}/operations/{name}")


def daily_run(spark: SparkSession, t, root: str, as_of: str, expected: Sequence[str] = EXPECTED,
              shared_run: str | None = None) -> DataFrame:
    """Run every pipeline run found in the saved inputs and return each run's verdict.

    The warehouse is built and checked once for all runs; its outcomes are
    recorded under the id ``shared_run``.

    A source whose job breaks doesn't stop the others; once all verdicts are
    recorded, its error is raised.
    """
    runs = (t.landed.select(F.col("pipeline_run_id").alias("run_id"), F.col("fetched_at").alias("t"))
            .unionByName(t.feed_rows.select(F.col("pipeline_run_id").alias("run_id"), F.col("delivered_at").alias("t")))
            .groupBy("run_id").agg(F.min("t").alias("started_at")))
    append_run_events(runs, "start", F.lit("running"), F.col("started_at"), t.run_events, root)
    failures = ingest_all(spark, t.landed, t.feed_rows, t.raw_observations, root, as_of, expected)

    # The day's rows lie in a file for each batch, which are listed and opened once.
    new_raw = materialize(sinks.committed_raw(spark, root))
    raw = with_history(t.raw_observations, new_raw)
    attempts = spark.read.parquet(f"{root}/source_runs")
    outcomes = spark.read.parquet(f"{root}/quality_results")

    tables = layer_tables(raw, t.source_catalog, t.category_mapping, t.currency_rates,
                          with_history(t.source_runs, attempts), t.run_events, t.alert_log,
                          with_history(t.quality_results, outcomes), as_of)
    build_warehouse(spark, tables, f"{root}/warehouse", as_of, shared_run, results_root=root)
    fresh = C.source_freshness(raw, as_of).withColumn("pipeline_run_id", F.lit(shared_run).cast("string"))
    sinks.append_quality_results(fresh, root, as_of)

    gate = outcomes.filter(F.col("layer") == "ingestion")
    verdicts = materialize(R.run_verdicts(runs.select("run_id"), attempts, gate, expected))
    append_run_events(verdicts, "finish", F.col("status"), ts(as_of), t.run_events, root)
    R.quality_summary(spark.read.parquet(f"{root}/quality_results")).write.mode("overwrite").parquet(
        f"{root}/quality_summary")
    publish_operations_marts(spark, t, tables["conform_observations"], root, as_of)
    if failures:
        raise RuntimeError("; ".join(failures))
    return spark.read.parquet(f"{root}/run_events").filter(F.col("action") == "finish").select(
        "run_id", "status", "rows_extracted", "rows_loaded", "rows_rejected", "error_summary")
