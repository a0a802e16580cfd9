"""Spark session settings and the shared work folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every entry point relies on: UTC wall clock, adaptive execution with
# skew splitting, and Arrow for the few pandas-backed steps.
SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Small shuffles keep all cores busy too: rows are few where each takes long, as in writing a file for each batch.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "32KB",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings that results depend on (the UTC zone above all)."""
    for key, value in SESSION_SETTINGS.items():
        spark.conf.set(key, value)
    return spark


def build_session(master: str | None = None, app_name: str = "shelfprice",
                  shuffle_partitions: int | None = None) -> SparkSession:
    builder = SparkSession.builder.appName(app_name).config("spark.ui.enabled", "false").config(
        "spark.cleaner.referenceTracking.cleanCheckpoints", "true")
    if master:
        builder = builder.master(master)
    for key, value in SESSION_SETTINGS.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder, as named in ``spark.checkpoint.dir``.

    Only a local-mode session without the setting gets a fresh folder of its
    own; on a cluster the setting is required.
    """
    path = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not path:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set; name a shared folder for job output")
        import tempfile
        path = tempfile.mkdtemp(prefix="shelfprice-")
        spark.sparkContext.setCheckpointDir(path)
        path = spark.sparkContext.getCheckpointDir() or path
    return path.rstrip("/")


def new_output_root(spark: SparkSession, job: str) -> str:
    """A fresh folder for one job run under the shared folder."""
    return f"{shared_dir(spark)}/{job}-{uuid.uuid4().hex[:12]}"


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The reliable checkpoint folder, set on the context from the session setting if needed."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(shared_dir(spark))
    return spark.sparkContext.getCheckpointDir()


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and cut its lineage.

    Used where one intermediate feeds many branches of a job (parsed pages,
    validated candidates).  The rows go to the cluster's shared checkpoint
    folder, so a lost executor does not force recomputing the parse, and Spark
    deletes them once the frame is no longer in use; without a configured
    folder the frame is only persisted.
    """
    if checkpoint_dir(df.sparkSession):
        return df.checkpoint(eager=True)
    return df.persist()
