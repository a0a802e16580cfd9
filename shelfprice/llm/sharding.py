"""Balanced shards by sampled splitters.

Records are ordered by a key that starts with the hash of their text and ends
with that of their id.  Equal texts are neighbours, so a shard holds most of a
group of copies together, yet a group larger than a shard can be cut anywhere.
A sample that takes records in proportion to their size gives quantiles of the
key; they cut the records into ranges of about equal size, and ranges with many
rows are subdivided.  The exact size of all earlier ranges plus a running sum
within its own range places every record, so the shards differ by about one
record whatever the sample held.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import materialize
from .labelled import draw

RANGES_PER_SHARD = 8
SAMPLE_PER_RANGE = 60
ROWS_PER_PART = 50_000


def _splitters(records: DataFrame, total: int, ranges: int) -> list[int]:
    """Quantiles of ``key`` in a sample that holds a record with a chance in proportion to its size."""
    chance = F.col("size") * (ranges * SAMPLE_PER_RANGE / max(1, total))
    cuts = [i / ranges for i in range(1, ranges)]
    found = records.filter(draw("key") < chance).agg(F.percentile_approx("key", cuts, 100_000)).first()[0]
    return sorted(set(found or []))


def assign_shards(docs: DataFrame, shards: int, text: str = "text", key: str = "doc_id") -> DataFrame:
    """One row per document: ``doc_id``, ``size``, ``text_crc32``, ``shard`` and ``slot``.

    ``size`` is the text's UTF-8 bytes plus eight for the id.  Shards are
    numbered from 0 and have nearly equal sizes; ``slot`` counts a shard's rows
    from 0 without gaps.  A NULL text counts as empty, rows with a NULL id and
    repeated rows are placed like others, and an empty table gives no rows.
    With fewer records than shards some shards stay empty.
    """
    content = F.coalesce(F.col(text).cast("string"), F.lit(""))
    upper = F.shiftleft(F.shiftright(F.xxhash64(content), 32), 32)
    lower = F.xxhash64(F.col(key).cast("long"), F.lit("place")).bitwiseAND(F.lit(0xFFFFFFFF))
    records = materialize(docs.select(
        F.col(key).cast("long").alias("doc_id"), (F.octet_length(content) + 8).cast("long").alias("size"),
        F.crc32(content.cast("binary")).alias("text_crc32"), upper.bitwiseOR(lower).alias("key")))
    total = records.agg(F.sum("size")).first()[0] or 0
    splitters = _splitters(records, total, shards * RANGES_PER_SHARD)
    bounds = [-(1 << 63), *splitters, (1 << 63) - 1]

    array = F.array(*[F.lit(x).cast("long") for x in splitters]) if splitters else F.array().cast("array<bigint>")
    ranged = records.withColumn("range", F.size(F.filter(array, lambda bound: bound <= F.col("key"))))
    limits = F.array(*[F.lit(x).cast("double") for x in bounds])
    rows = ranged.groupBy("range").agg(F.ceil(F.count(F.lit(1)) / ROWS_PER_PART).alias("parts"))
    low, high = F.get(limits, F.col("range")), F.get(limits, F.col("range") + 1)
    share = (F.col("key").cast("double") - low) / F.greatest(high - low, F.lit(1.0))
    ranged = (ranged.join(F.broadcast(rows), "range")  # one row for each of the fixed number of ranges
              .withColumn("part", F.least(F.floor(share * F.col("parts")), F.col("parts") - 1)).drop("parts"))

    earlier = Window.orderBy("range", "part").rowsBetween(Window.unboundedPreceding, -1)
    parts = (ranged.groupBy("range", "part").agg(F.sum("size").alias("bytes"), F.count(F.lit(1)).alias("rows"))
             .select("range", "part", F.coalesce(F.sum("bytes").over(earlier), F.lit(0)).alias("bytes_before"),
                     F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("rows_before")))
    inside = Window.partitionBy("range", "part").orderBy("key", "doc_id", "size", "text_crc32")
    running = inside.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    middle = F.col("bytes_before") + F.sum("size").over(running) - F.col("size") / 2
    placed = materialize(ranged.join(parts, ["range", "part"]).select(
        "doc_id", "size", "text_crc32",
        F.least(F.floor(middle * shards / F.lit(max(1, total))), F.lit(shards - 1)).cast("int").alias("shard"),
        (F.col("rows_before") + F.row_number().over(inside)).alias("place")))
    first: Column = F.min("place").alias("first")
    return (placed.join(F.broadcast(placed.groupBy("shard").agg(first)), "shard")
            .select("doc_id", "size", "text_crc32", "shard", (F.col("place") - F.col("first")).alias("slot")))
