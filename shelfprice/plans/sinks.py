"""Writers for the raw layer, rejects, check outcomes, source runs and marts.

Append-only tables are partitioned by source and batch so that one batch's
files can be found (and ignored, if its attempt never committed) without a
scan.  The source-run row of an attempt is written last: readers treat an
attempt's raw and reject partitions as committed only when that row exists.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import ts

HASH_COLUMNS = ("record_hash", "source", "observed_at")  # what tells whether an observation is stored


def by_batch(rows: DataFrame) -> DataFrame:
    """Bring each batch's rows together, so that it is written as one file, or a few if it is large."""
    return rows.hint("rebalance", "source_run_id")


def _append_by_batch(rows: DataFrame, path: str) -> str:
    """Append ``rows`` partitioned by source and batch.

    Each task moves its own files into place, as one process would take long for the files of many
    batches.  So an interrupted write can leave whole files behind, which readers of attempts don't see.
    """
    by_batch(rows).write.mode("append").option("mapreduce.fileoutputcommitter.algorithm.version", "2").partitionBy(
        "source", "source_run_id").parquet(path)
    return path


def write_raw(rows: DataFrame, root: str) -> str:
    """Append new raw rows, partitioned by source and batch."""
    return _append_by_batch(rows, f"{root}/raw_observations")


def write_rejects(rejects: DataFrame, root: str) -> str:
    """Append every reject of every attempt, partitioned by source and batch."""
    return _append_by_batch(rejects, f"{root}/rejected_records")


def stored_table(spark: SparkSession, path: str) -> DataFrame | None:
    """The table at ``path``, or None where nothing has been written yet."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


def known_hashes(spark: SparkSession, raw: DataFrame, root: str) -> DataFrame:
    """Record hashes, sources and times of the raw table and of what earlier runs appended under ``root``."""
    hashes = raw.select(*HASH_COLUMNS)
    appended = stored_table(spark, f"{root}/raw_observations")
    return hashes if appended is None else hashes.unionByName(appended.select(*HASH_COLUMNS))


def append_quality_results(outcomes: DataFrame, root: str, as_of: str | None = None) -> str:
    """Append check outcomes from any layer to one table.

    Result ids grow in the order of appending, unless the outcomes bring their own.  Outcomes without a time of their
    own get ``as_of``, or else the present.
    """
    path = f"{root}/quality_results"
    spark = outcomes.sparkSession
    earlier = stored_table(spark, path)
    last = -1 if earlier is None else earlier.agg(F.max("result_id")).first()[0] or 0
    cols = ["pipeline_run_id", "source_run_id", "check_name", "layer", "severity", "status", "source",
            "observed_value", "threshold", "details", "checked_at"]
    df = outcomes
    for c in cols:
        if c not in df.columns:
            df = df.withColumn(c, F.lit(None).cast("timestamp" if c == "checked_at" else
                                                   "decimal(24,4)" if c in ("observed_value", "threshold")
                                                   else "string"))
    now = ts(as_of) if as_of else F.current_timestamp()
    df = df.withColumn("checked_at", F.coalesce("checked_at", now))
    ids = F.col("result_id") if "result_id" in df.columns else F.monotonically_increasing_id() + last + 1
    df = df.select(ids.alias("result_id"), *cols)
    df.write.mode("append").parquet(path)
    return path


def write_source_runs(runs: DataFrame, root: str) -> str:
    """Append attempt rows; written after the attempt's data, as its commit record."""
    path = f"{root}/source_runs"
    runs.write.mode("append").parquet(path)
    return path


def committed_raw(spark: SparkSession, root: str) -> DataFrame:
    """Raw rows of attempts whose source-run row was written."""
    raw = spark.read.parquet(f"{root}/raw_observations")
    runs = spark.read.parquet(f"{root}/source_runs").select("source_run_id").distinct()
    return raw.join(runs, ["source_run_id"], "left_semi")


def publish_marts(tables: Mapping[str, DataFrame], views: Mapping[str, DataFrame], root: str) -> None:
    """Store each of ``tables`` under ``root`` and register all by name; ``views`` are computed when read.

    Publishing again replaces the stored tables.
    """
    for name, df in tables.items():
        df.write.mode("overwrite").option("path", f"{root}/{name}").format("parquet").saveAsTable(name)
    for name, df in views.items():
        df.createOrReplaceTempView(name)
