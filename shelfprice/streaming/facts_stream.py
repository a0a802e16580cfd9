"""Price facts maintained by a Structured Streaming query over the raw layer.

Each micro-batch is conformed against static reference tables and written
into its own ``batch_id`` partition with dynamic partition overwrite, so a
replayed micro-batch rewrites the same files instead of adding rows.
Progress lives in the query's checkpoint, not in a loaded_at high-water mark.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import warehouse as W
from ..plans.facts import MONTH, with_month
from .files import stream_table


def stream_price_facts(spark: SparkSession, raw_dir: str, mapping: DataFrame, rates: DataFrame,
                       fact_path: str, checkpoint: str, file_glob: str = "*.parquet",
                       max_files_per_trigger: int | None = None):
    """Start the stream over the raw files in ``raw_dir`` matching ``file_glob``.

    Returns the running query (``availableNow`` trigger).
    """
    stream = stream_table(spark, raw_dir, file_glob, max_files_per_trigger)
    mapping = mapping.select("source", "source_category", "canonical_category").dropDuplicates(
        ["source", "source_category"]).persist()
    rates = rates.select("currency", "usd_rate").dropDuplicates(["currency"]).persist()

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        conformed = W.conform_observations(W.stage_observations(batch), mapping, rates)
        out = with_month(W.rebuild_price_facts(conformed)).withColumn("batch_id", F.lit(batch_id))
        (out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("batch_id", MONTH).parquet(fact_path))

    return (stream.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())


def read_streamed_facts(spark: SparkSession, fact_path: str) -> DataFrame:
    return spark.read.parquet(fact_path).drop("batch_id", MONTH).select(*W.FACT_COLUMNS)
