"""A stream over the raw layer that reports each product which has become cheaper.

Rows count in the order of loading, wherever a file or micro-batch ends.  Every
micro-batch writes its drops, and the current price of each product it touched,
to partitions of its own.  A replayed one starts from the prices before it and
rewrites the same partitions, so a restart neither loses nor repeats a drop.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.columns import product_key
from ..plans.sinks import stored_table
from .files import stream_table

DROPS_SCHEMA = """id long, product_key string, product_name string, observed_at timestamp, currency string,
    previous_price decimal(12,2), price decimal(12,2), drop_pct decimal(18,2)"""


def _write(rows: DataFrame, path: str, batch_id: int) -> None:
    (rows.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(path))


def stream_price_drops(spark: SparkSession, raw_dir: str, root: str, file_glob: str = "*.parquet",
                       max_files_per_trigger: int | None = None):
    """Start the stream over the raw files in ``raw_dir``; drops and progress are kept under ``root``."""
    stream = stream_table(spark, raw_dir, file_glob, max_files_per_trigger)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        # The smallest place is that of the current observation.
        place = F.struct((-F.unix_micros("observed_at")).alias("observed"), (-F.unix_micros("loaded_at")).alias("loaded"),
                         "record_hash", "id")
        rows = batch.select("id", product_key("source", "source_product_id").alias("product_key"), "product_name", "observed_at",
                            "currency", "loaded_at", F.struct(place.alias("place"), "price").alias("seen"))
        stored = stored_table(spark, f"{root}/current_prices")
        if stored is not None:
            known = (stored.filter(F.col("batch_id") < batch_id)
                     .join(rows.select("product_key").distinct(), ["product_key"], "left_semi")
                     .groupBy("product_key").agg(F.min("seen").alias("seen")))
            rows = rows.unionByName(known, allowMissingColumns=True)
        # What was current before this batch has no id and comes first.
        arrival = Window.partitionBy("product_key").orderBy(F.col("id").isNotNull(), "loaded_at", "id")
        before = F.min("seen").over(arrival.rowsBetween(Window.unboundedPreceding, -1))
        price, previous = F.col("seen.price"), F.col("before.price")
        drops = rows.withColumn("before", before).filter((F.col("seen.place") < F.col("before.place")) & (price < previous))
        _write(drops.select("id", "product_key", "product_name", "observed_at", "currency", previous.alias("previous_price"),
                            price.alias("price"), F.round(F.try_divide((previous - price) * 100, previous), 2)
                            .cast("decimal(18,2)").alias("drop_pct")), f"{root}/price_drops", batch_id)
        _write(rows.groupBy("product_key").agg(F.min("seen").alias("seen")), f"{root}/current_prices", batch_id)

    return (stream.writeStream.foreachBatch(write_batch)
            .option("checkpointLocation", f"{root}/_checkpoint").trigger(availableNow=True).start())


def read_price_drops(spark: SparkSession, root: str) -> DataFrame:
    """Every drop reported so far."""
    drops = stored_table(spark, f"{root}/price_drops")
    return spark.createDataFrame([], DROPS_SCHEMA) if drops is None else drops.drop("batch_id")
