"""Slow or hidden trouble in ingestion that no single run's checks report.

Sources and checks have few names and many rows, so no step here puts all rows of
one name into one task.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .sequence import sequence_within

SEVERITIES = ("info", "warning", "critical")  # mildest first
BLOCK = 10_000  # attempts of one source that a task goes through at a time


def reconcile_loads(source_runs: DataFrame, raw: DataFrame, rejects: DataFrame) -> DataFrame:
    """What each attempt reported beside what is stored of it, with the first discrepancy as ``finding``."""
    def stored(rows: DataFrame, name: str) -> DataFrame:
        return rows.groupBy("source_run_id").agg(F.count(F.lit(1)).alias(name))

    known = source_runs.select("source_run_id", "source", "status", "rows_loaded", "rows_rejected", F.lit(True).alias("known"))
    both = (known.join(stored(raw, "stored_rows"), ["source_run_id"], "full")
            .join(stored(rejects, "stored_rejects"), ["source_run_id"], "full")
            .fillna(0, ["stored_rows", "stored_rejects"]))
    loaded, rows = F.col("rows_loaded"), F.col("stored_rows")
    finding = (F.when(F.col("known").isNull(), "unknown_attempt")
               .when((F.col("status") != "success") & (rows > 0), "uncommitted_rows")
               .when(rows < loaded, "rows_missing").when(rows > loaded, "rows_surplus")
               .when(F.col("stored_rejects") != F.col("rows_rejected"), "rejects_differ").otherwise("consistent"))
    return both.select("source_run_id", "source", "status", "rows_loaded", "stored_rows", "rows_rejected",
                       "stored_rejects", finding.alias("finding"))


def check_incidents(results: DataFrame) -> DataFrame:
    """Each check's failures, joined into incidents that last until the check passes again.

    Outcomes that are neither a failure nor a pass don't count.
    """
    check = ["check_name", "source"]
    rows = results.filter(F.col("status").isin("fail", "error", "pass")).select(
        *check, "checked_at", "result_id", "pipeline_run_id", "severity", (F.col("status") == "pass").cast("long").alias("passed"))
    placed = sequence_within(rows, check, [F.col("checked_at"), F.col("result_id")], running=["passed"])
    failed = F.col("passed") == 0
    # A pass closes the stretch that began after the pass before it.
    stretches = placed.groupBy(*check, (F.col("running_passed") - F.col("passed")).alias("stretch")).agg(
        F.max(F.when(failed, F.array_position(F.lit(list(SEVERITIES)), F.col("severity")))).alias("gravest"),
        F.min(F.when(failed, F.col("checked_at"))).alias("started_at"),
        F.max(F.when(failed, F.col("checked_at"))).alias("last_failed_at"),
        F.max(F.when(~failed, F.col("checked_at"))).alias("ended_at"),
        F.count_if(failed).alias("failures"), F.count_distinct(F.when(failed, F.col("pipeline_run_id"))).alias("runs"),
    ).filter("failures > 0")
    severity = F.try_element_at(F.lit(list(SEVERITIES)), F.nullif(F.col("gravest"), F.lit(0)).cast("int"))
    return sequence_within(stretches, check, [F.col("stretch")], position_col="incident_no").select(
        *check, "incident_no", severity.alias("severity"), "started_at", "last_failed_at", "ended_at", "failures", "runs")


def degrading_sources(source_runs: DataFrame, n: int = 7, factor: float = 2) -> DataFrame:
    """Every successful attempt with the reject share and size of its source's last ``n`` deliveries and the ``n`` before.

    ``degrading`` marks rejects that grew to more than ``factor`` times their
    earlier share, and deliveries that shrank to less than that part.
    """
    runs = source_runs.filter("status = 'success'").select(
        "source_run_id", "source", "started_at", "rows_extracted", "rows_rejected")
    placed = sequence_within(runs, ["source"], [F.col("started_at"), F.col("source_run_id")])
    # Each block also gets the attempts before it that its first ones look back on.
    own, reach = F.floor((F.col("position") - 1) / BLOCK), F.floor((F.col("position") + 2 * n - 2) / BLOCK)
    blocks = placed.withColumn("own", own).withColumn("block", F.explode(F.sequence(own, reach)))
    order = Window.partitionBy("source", "block").orderBy("position")

    def totals(first: int, last: int) -> tuple[Column, Column, Column]:
        frame = order.rowsBetween(first, last)
        return (F.sum("rows_rejected").over(frame), F.sum("rows_extracted").over(frame),
                F.count("rows_extracted").over(frame))

    names = ("rejected", "extracted", "attempts")
    sums = dict(zip([*names, *[f"earlier_{name}" for name in names]], [*totals(1 - n, 0), *totals(1 - 2 * n, -n)], strict=True))
    rows = blocks.withColumns(sums).filter("block = own")

    def ratio(prefix: str) -> Column:
        extracted = F.col(f"{prefix}extracted")
        return F.when(extracted > 0, F.col(f"{prefix}rejected") / extracted).when(extracted == 0, 0.0)

    def exact(name: str) -> Column:
        return F.col(name).cast("decimal(18,0)")

    # Products of whole numbers, as quotients would be rounded.
    times = F.lit(Decimal(str(factor)))
    nothing = F.lit(0).cast("decimal(18,0)")
    worse = F.when(F.col("extracted") == 0, F.lit(False)).when(F.col("earlier_extracted") == 0, F.col("rejected") > nothing).otherwise(
        exact("rejected") * exact("earlier_extracted") > times * (exact("earlier_rejected") * exact("extracted")))
    smaller = times * (exact("extracted") * exact("earlier_attempts")) < exact("earlier_extracted") * exact("attempts")
    return rows.select(
        "source_run_id", "source", "started_at", ratio("").alias("reject_ratio"), ratio("earlier_").alias("earlier_reject_ratio"),
        (F.col("extracted") / F.col("attempts")).alias("rows_per_run"),
        F.try_divide("earlier_extracted", "earlier_attempts").alias("earlier_rows_per_run"),
        F.coalesce((F.col("earlier_attempts") > 0) & (worse | smaller), F.lit(False)).alias("degrading"))
