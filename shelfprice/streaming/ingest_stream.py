"""Streaming ingestion of landed pages and feed rows into the raw layer.

A batch may arrive in any number of files and micro-batches.  All that has arrived is
kept, and a micro-batch computes every batch that it adds to anew from all its pages or
rows, so links between pages, structure checks and the gate always judge the whole of
what is there.  The result is a new version of the batch; readers take the latest
committed version of each.

Every write goes to partitions named after the micro-batch, and the source runs are
written last and commit it: a micro-batch that is replayed after its commit is skipped,
one that was interrupted is written again over its own partitions.  Which batch a record
belongs to, if several carry it, is decided on reading: the earliest one that passed the
gate.  No event-time watermark is used, so late observations are always kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..plans import ingestion as I
from ..plans.sinks import HASH_COLUMNS, by_batch, stored_table
from .files import stream_table

BATCH = ("source", "source_run_id")


def _write(df: DataFrame, path: str, kind: str, version: int, *partitions: str) -> None:
    rows = by_batch(df) if partitions else df
    (rows.withColumns({"kind": F.lit(kind), "version": F.lit(version)}).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("kind", "version", *partitions).parquet(path))


def _current(spark: SparkSession, root: str, table: str) -> DataFrame | None:
    """The rows of each batch's latest committed version; None before the first commit."""
    rows, runs = stored_table(spark, f"{root}/{table}"), stored_table(spark, f"{root}/source_runs")
    if rows is None or runs is None:
        return None
    latest = runs.groupBy(*BATCH).agg(F.max("version").alias("version"))
    return rows.join(latest, [*BATCH, "version"], "left_semi")


def _arrived(spark: SparkSession, rows: DataFrame, root: str, kind: str, version: int) -> DataFrame:
    """Keep what has arrived, and return all of it that belongs to the batches among ``rows``."""
    path = f"{root}/arrived_{kind}"
    _write(rows, path, kind, version)
    kept = spark.read.parquet(path).filter(F.col("version") <= version)
    return kept.join(rows.select("source_run_id").distinct(), ["source_run_id"], "left_semi").select(*rows.columns)


def _batch_writer(spark: SparkSession, base_raw: DataFrame, root: str, as_of: str, sources: tuple[str, ...],
                  kind: str):
    def write(rows: DataFrame, version: int) -> None:
        if rows.isEmpty():
            return
        arrived = _arrived(spark, rows, root, kind, version)
        for source in sources:
            runs = stored_table(spark, f"{root}/source_runs")
            if runs is not None and not runs.filter((F.col("kind") == kind) & (F.col("version") == version)
                                                    & (F.col("source") == source)).isEmpty():
                continue
            checked = I.check(I.extract_source(source, arrived, arrived), as_of)
            stored = base_raw.select(*HASH_COLUMNS)
            others = _current(spark, root, "raw_observations")
            if others is not None:
                others = others.join(checked.batches.select("source_run_id"), ["source_run_id"], "left_anti")
                stored = stored.unionByName(others.select(*HASH_COLUMNS))
            result = I.load(checked, stored, as_of)
            # All records that passed, also those that another batch carries: that one may yet change.
            passed = I.unseen(checked, base_raw).select("source_run_id", "record_seq", "record_hash")
            times = checked.batches.select("source_run_id", "batch_at")
            _write(I.raw_rows(checked.hashed, passed, as_of).join(times, ["source_run_id"]),
                   f"{root}/raw_observations", kind, version, *BATCH)
            _write(result.rejects, f"{root}/rejected_records", kind, version, *BATCH)
            _write(result.outcomes, f"{root}/quality_results", kind, version, *BATCH)
            _write(result.source_runs, f"{root}/source_runs", kind, version, *BATCH)
    return write


def stream_ingest(spark: SparkSession, input_dir: str, base_raw: DataFrame, root: str, checkpoint: str,
                  as_of: str, pages_glob: str = "landed*.parquet", feed_glob: str = "feed_rows*.parquet",
                  max_files_per_trigger: int | None = None) -> list:
    """Run one query per input (saved pages, feed rows) until the input is drained.

    Both inputs are files, or folders of files, in ``input_dir`` told apart by their name patterns.
    """
    queries = []
    for glob, sources, kind in ((pages_glob, ("api", "web"), "pages"), (feed_glob, ("dataset",), "feed")):
        stream = stream_table(spark, input_dir, glob, max_files_per_trigger)
        q = (stream.writeStream.foreachBatch(_batch_writer(spark, base_raw, root, as_of, sources, kind))
             .option("checkpointLocation", f"{checkpoint}/{kind}").trigger(availableNow=True).start())
        q.awaitTermination()
        queries.append(q)
    return queries


def streamed_raw(spark: SparkSession, root: str) -> DataFrame:
    """The raw rows of the stream: each record once, from the earliest batch that carries it."""
    rows = _current(spark, root, "raw_observations")
    owners = rows.groupBy("record_hash").agg(
        F.min_by("source_run_id", F.struct("batch_at", "source_run_id")).alias("source_run_id"))
    return rows.join(owners, ["record_hash", "source_run_id"], "left_semi").select(
        "record_hash", "source_run_id", "pipeline_run_id", "source", "source_product_id",
        F.col("price").cast("decimal(12,2)").alias("price"), "currency", "observed_at", "loaded_at")
