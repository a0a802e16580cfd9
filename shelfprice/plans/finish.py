"""Finishing runs: their verdicts, failure alerts, and the check outcomes of one run."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import ts
from ..operators import runs as R
from ..session import materialize
from . import sinks
from .daily import append_run_events, with_history


def append_alerts(pending: DataFrame, stored: DataFrame, root: str, as_of: str,
                  undeliverable: Sequence[str] = ()) -> None:
    """Record one delivery attempt for each pending run in the alert log under ``root``."""
    last = stored.agg(F.max("alert_id")).first()[0] or 0
    delivered = ~F.col("run_id").isin(list(undeliverable))
    pending.select(
        (F.monotonically_increasing_id() + last + 1).alias("alert_id"), "run_id", ts(as_of).alias("attempted_at"),
        F.lit("email").alias("channel"), F.lit(None).cast("string").alias("recipient"),
        delivered.alias("delivered"), F.when(~delivered, "not deliverable").alias("error"),
    ).write.mode("append").parquet(f"{root}/alert_log")


def finish_runs(events: DataFrame, alerts: DataFrame, source_runs: DataFrame, results: DataFrame, root: str,
                as_of: str, run_ids: Sequence[str] | None = None, undeliverable: Sequence[str] = ()) -> DataFrame:
    """Finish open runs, alert the failed ones that never were, and return the state of all runs.

    New events and alerts are appended under ``root``, and what lies there
    already counts as well, so a second run with the same ``root`` finishes and
    alerts nothing again.
    """
    spark = events.sparkSession

    def all_rows(stored: DataFrame, name: str) -> DataFrame:
        added = sinks.stored_table(spark, f"{root}/{name}")
        return stored if added is None else with_history(stored, added)

    state = R.current_runs(all_rows(events, "run_events"), all_rows(alerts, "alert_log"))
    chosen = F.col("status") == "running" if run_ids is None else F.col("run_id").isin(list(run_ids))
    verdicts = materialize(R.run_verdicts(state.filter(chosen), source_runs, results))
    append_run_events(verdicts, "finish", F.col("status"), ts(as_of), events, root)

    events, known = all_rows(events, "run_events"), all_rows(alerts, "alert_log")
    pending = materialize(R.pending_alerts(R.current_runs(events, known), known))
    append_alerts(pending, known, root, as_of, undeliverable)
    return R.current_runs(events, all_rows(alerts, "alert_log"))


GATE_ORDER = ("min_rows_extracted", "reject_ratio", "no_rejected_records", "rows_loaded")


def append_run_outcomes(stored: DataFrame, gate: DataFrame, suite: DataFrame, skipped: Sequence[str], run_id: str,
                        root: str, as_of: str) -> DataFrame:
    """All quality results after appending one run's gate outcomes, check outcomes and skipped tables.

    Ids count on from the greatest stored one: first the gate's, by batch, then
    the warehouse's.  One run has a few outcomes per batch and one per check, so
    they are numbered together.
    """
    spark = stored.sparkSession
    step = F.array_position(F.array(*[F.lit(f"ingestion.{name}") for name in GATE_ORDER]), F.col("check_name"))
    names = spark.createDataFrame([(name,) for name in skipped], "check_name string")
    checks = suite.select("check_name", "severity", "status", "source", "observed_value", "threshold").unionByName(
        names.withColumns({"severity": F.lit("warning"), "status": F.lit("skipped")}), allowMissingColumns=True)
    new = gate.withColumns({"part": F.lit(0), "step": step}).unionByName(
        checks.withColumns({"part": F.lit(1), "step": F.lit(0).cast("bigint"), "layer": F.lit("warehouse")}),
        allowMissingColumns=True)
    earlier = sinks.stored_table(spark, f"{root}/quality_results")
    known = stored.select("result_id") if earlier is None else stored.select("result_id").union(earlier.select("result_id"))
    last = known.agg(F.max("result_id")).first()[0] or 0
    number = F.row_number().over(Window.orderBy("part", "source_run_id", "step", "check_name"))
    new = new.withColumns({"pipeline_run_id": F.lit(run_id), "checked_at": ts(as_of),
                           "result_id": (number + last).cast("bigint")})
    path = sinks.append_quality_results(new, root)
    return with_history(stored, spark.read.parquet(path))
