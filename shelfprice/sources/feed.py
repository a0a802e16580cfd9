"""Delivered CSV feeds: records from feed rows or from the files themselves.

Files are read as lines, so a large file is split among many tasks.  A line break
belongs to a quoted field if an odd number of quotes stands before it; counting the
quotes of each part of a file tells every part how it begins, and counting records
the same way gives every record its number in the file.  A file's first record, its
header, then names the cells of the others.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# The columns a feed file must carry, in the order files list them.
REQUIRED_COLUMNS = ("source_product_id", "product_name", "brand", "category", "price", "currency",
                    "availability", "source", "observed_at")
# Optional columns known to the feed, then extra ones kept in the payload.
FEED_COLUMNS = REQUIRED_COLUMNS + ("product_url", "rating", "promo_code")


def feed_records(feed_rows: DataFrame) -> DataFrame:
    """One source record per delivered feed row.

    The payload holds every column the file has (blank cells as ''); columns
    the file lacks are NULL in the table and absent from the payload.
    """
    present = [c for c in FEED_COLUMNS if c in feed_rows.columns]
    payload = F.col("raw_payload") if "raw_payload" in feed_rows.columns else F.to_json(F.struct(*present))
    return feed_rows.select(
        "pipeline_run_id", "source_run_id",
        F.col("record_no").cast("bigint").alias("record_seq"),
        F.concat_ws(":", F.col("file_name"), F.col("record_no").cast("string"),
                    F.coalesce(F.col("source_product_id"), F.lit(""))).alias("record_ref"),
        F.col("file_name").alias("source_url"),
        F.col("delivered_at").alias("extracted_at"),
        payload.alias("raw_payload"),
        *present,
    )


def feed_structure_errors(feed_rows: DataFrame) -> DataFrame:
    """Batches whose file lacks a required column (NULL on every row)."""
    present = [c for c in REQUIRED_COLUMNS if c in feed_rows.columns]
    counts = feed_rows.groupBy("source_run_id").agg(
        *[F.count(c).alias(c) for c in present])
    missing = F.array_compact(F.array(
        *[F.when(F.col(c) == 0, F.lit(c)) for c in present],
        *[F.lit(c) for c in REQUIRED_COLUMNS if c not in present],
    ))
    return counts.select(
        "source_run_id", F.lit("dataset").alias("source"), missing.alias("_missing")
    ).filter(F.size("_missing") > 0).select(
        "source_run_id", "source",
        F.concat(F.lit("dataset is missing columns: "), F.array_join("_missing", ", ")).alias("error"))


def _csv_records(spark: SparkSession, root: str) -> DataFrame:
    """``file_name``, ``record_no`` (the header is 1) and ``text`` of every record of the files under ``root``."""
    prefix = re.escape(root.rstrip("/")) + "/(.*)$"
    lines = (spark.read.option("recursiveFileLookup", "true").option("pathGlobFilter", "*.csv").option("lineSep", "\n")
             .text(root).select(F.regexp_extract("_metadata.file_path", prefix, 1).alias("file_name"),
                                F.col("_metadata.file_block_start").alias("part"),
                                F.monotonically_increasing_id().alias("line"), "value",
                                F.regexp_count("value", F.lit('"')).alias("quotes")))
    in_part = Window.partitionBy("file_name", "part").orderBy("line")
    before = in_part.rowsBetween(Window.unboundedPreceding, -1)
    odd = F.coalesce(F.sum("quotes").over(before), F.lit(0)) % 2
    filled = F.col("value").rlike("[^\\r]")  # an empty line outside quotes is no record
    lines = lines.withColumn("odd", odd).withColumns({
        # Whether a record starts here if the part begins outside quotes, or inside.
        "even_start": (filled & (F.col("odd") == 0)).cast("int"), "odd_start": (filled & (F.col("odd") == 1)).cast("int")})
    parts = lines.groupBy("file_name", "part").agg(F.sum("quotes").alias("n"), F.sum("even_start").alias("even"),
                                                   F.sum("odd_start").alias("odd_records"))
    earlier = Window.partitionBy("file_name").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.withColumn("inside", F.coalesce(F.sum("n").over(earlier), F.lit(0)) % 2 == 1)
    records = F.when(F.col("inside"), F.col("odd_records")).otherwise(F.col("even"))
    parts = parts.withColumn("records", records).select(
        "file_name", "part", "inside", F.coalesce(F.sum("records").over(earlier), F.lit(0)).alias("records_before"))
    start = F.when(F.col("inside"), F.col("odd_start")).otherwise(F.col("even_start"))
    lines = lines.join(parts, ["file_name", "part"]).withColumn("start", start).withColumn(
        "record_no", F.col("records_before") + F.sum("start").over(in_part))
    quoted = F.col("inside") != (F.col("odd") == 1)  # the line begins within quotes
    whole = (F.col("start") == 1) & (F.col("quotes") % 2 == 0)
    several = lines.filter(~whole & ((F.col("start") == 1) | quoted)).groupBy("file_name", "record_no").agg(
        F.array_sort(F.collect_list(F.struct("part", "line", "value"))).alias("lines"))
    text = F.array_join(F.transform("lines", lambda x: x["value"]), "\n")
    return lines.filter(whole).select("file_name", "record_no", "value").unionByName(
        several.select("file_name", "record_no", text.alias("value"))).select(
        "file_name", "record_no", F.regexp_replace("value", "\\A\ufeff|\\r\\z", "").alias("text"))


def _with_cells(records: DataFrame, columns: int) -> DataFrame:
    """Add the fields of each record as an array of texts; blank ones are '', missing ones NULL."""
    schema = ", ".join(f"c{i} string" for i in range(columns))
    fields = F.from_csv("text", F.lit(schema), {"quote": '"', "escape": '"', "emptyValue": "", "nullValue": "\u0000",
                                                "maxColumns": str(columns + 20_000)})
    # A step of its own, so that each record is parsed once and not once a field.
    return records.withColumn("fields", fields).select(
        "*", F.array(*[F.col(f"fields.c{i}") for i in range(columns)]).alias("cells")).drop("text", "fields")


def read_feed_files(spark: SparkSession, root: str, deliveries: DataFrame) -> DataFrame:
    """The records of the CSV files under ``root`` as feed rows, every value as text.

    ``deliveries`` maps each ``file_name`` (relative to ``root``) to its ``source_run_id``,
    ``pipeline_run_id`` and ``delivered_at``.  Feed columns that a file lacks are NULL; ``raw_payload``
    holds every column of its header.  Of columns with the same name the last one counts.  Cells that a
    short record lacks read as '', and surplus cells are dropped.
    """
    records = _csv_records(spark, root)
    headers = records.filter(F.col("record_no") == 1)
    width = (headers.agg(F.max(F.regexp_count("text", F.lit(",")))).first()[0] or 0) + 1
    headers = _with_cells(headers, width).select(
        "file_name", F.filter("cells", lambda x: x.isNotNull()).alias("header"))
    last = F.filter(F.sequence(F.lit(1), F.size("header")), lambda i: ~F.array_contains(
        F.slice("header", i + 1, F.size("header")), F.element_at("header", i)))
    headers = headers.withColumn("places", last)
    rows = _with_cells(records.filter(F.col("record_no") > 1), width).join(headers, ["file_name"])
    payload = F.map_from_arrays(F.transform("places", lambda i: F.element_at("header", i)),
                                F.transform("places", lambda i: F.coalesce(F.element_at("cells", i), F.lit(""))))
    rows = rows.withColumn("payload", payload).join(
        deliveries.select("file_name", "source_run_id", "pipeline_run_id", "delivered_at"), ["file_name"])
    return rows.select("file_name", F.col("record_no").cast("long").alias("record_no"), "pipeline_run_id", "source_run_id",
                       "delivered_at", *[F.try_element_at("payload", F.lit(c)).alias(c) for c in FEED_COLUMNS],
                       F.to_json("payload").alias("raw_payload"))


def read_dataset_csv(spark: SparkSession, root: str, deliveries: DataFrame) -> DataFrame:
    """Source records from the CSV files under ``root``; see ``read_feed_files``."""
    return feed_records(read_feed_files(spark, root, deliveries)).select(
        "source_run_id", "record_seq", "record_ref", "source_url", "extracted_at", "raw_payload")
