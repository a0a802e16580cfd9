"""Position and predecessor of every row inside its group, safe for hot groups.

A plain ``Window.partitionBy(group)`` sends each group to one task, so a group
holding a third of the table would stall the whole job.  Here the rows are
range-partitioned on (group, order) first, so a hot group is cut into
contiguous chunks spread over many tasks.  Each chunk is numbered locally; a
small per-chunk summary then supplies the row offset and the last row of the
preceding chunk, which fixes positions and predecessors across chunk borders.
The numbered chunks are checkpointed once, so the summary and the rows it is
joined back to always agree on the chunk boundaries.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import materialize


def sequence_within(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[Column],
    previous: Sequence[str] = (),
    position_col: str = "position",
    count_col: str | None = None,
    previous_prefix: str = "previous_",
    running: Sequence[str] = (),
    partitions: int | None = None,
) -> DataFrame:
    """Add each row's 1-based position in ``order`` within ``group``.

    ``order`` must be a total order within a group (sort expressions such as
    ``F.col('t').asc()``).  For every name in ``previous`` a column
    ``previous_prefix + name`` holds that column's value on the preceding row
    (NULL on the first), and for every name in ``running`` a column ``running_name``
    that column's sum up to and including the row.  ``count_col`` adds the group's row count.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    group = list(group)
    order = list(order)

    chunked = (
        df.repartitionByRange(n, *[F.col(g) for g in group], *order)
        .withColumn("_chunk", F.spark_partition_id())
    )
    local_w = Window.partitionBy(*group, "_chunk").orderBy(*order)
    local = chunked.withColumn("_pos", F.row_number().over(local_w))
    for name in previous:
        local = local.withColumn(f"_prev_{name}", F.lag(name).over(local_w))
    so_far = local_w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    for name in running:
        local = local.withColumn(f"_run_{name}", F.sum(name).over(so_far))
    # Range bounds come from sampling, so every use of the chunked rows must
    # see the same chunks: write them once before the summary is joined back.
    local = materialize(local)

    last_cols = [F.col(name) for name in previous]
    aggs = [F.count(F.lit(1)).alias("_n"), *[F.sum(name).alias(f"_sum_{name}") for name in running]]
    if previous:
        aggs.append(F.max_by(F.struct(*last_cols), F.col("_pos")).alias("_last"))
    stats = local.groupBy(*group, "_chunk").agg(*aggs)
    chunk_w = Window.partitionBy(*group).orderBy("_chunk")
    earlier = chunk_w.rowsBetween(Window.unboundedPreceding, -1)
    stats = stats.withColumn("_offset", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
    for name in running:
        stats = stats.withColumn(f"_before_{name}", F.coalesce(F.sum(f"_sum_{name}").over(earlier), F.lit(0)))
    if count_col:
        stats = stats.withColumn("_total", F.sum("_n").over(Window.partitionBy(*group)))
    if previous:
        stats = stats.withColumn("_prev_last", F.lag("_last").over(chunk_w))

    keep = ["_offset"] + (["_total"] if count_col else []) + (["_prev_last"] if previous else [])
    keep += [f"_before_{name}" for name in running]
    # Null-safe on the group keys, so rows of a NULL group keep their numbers.
    keyed = stats.select(*[F.col(g).alias(f"_key{i}") for i, g in enumerate(group)],
                         F.col("_chunk").alias("_key_chunk"), *keep)
    cond = [local[g].eqNullSafe(keyed[f"_key{i}"]) for i, g in enumerate(group)]
    out = local.join(keyed, [*cond, local["_chunk"] == keyed["_key_chunk"]], "inner").drop(
        *[f"_key{i}" for i in range(len(group))], "_key_chunk")
    out = out.withColumn(position_col, (F.col("_pos") + F.col("_offset")).cast("bigint"))
    for name in previous:
        out = out.withColumn(
            previous_prefix + name,
            F.when(F.col("_pos") == 1, F.col(f"_prev_last.{name}")).otherwise(F.col(f"_prev_{name}")),
        )
    for name in running:
        out = out.withColumn(f"running_{name}", F.coalesce(f"_run_{name}", F.lit(0)) + F.col(f"_before_{name}"))
    if count_col:
        out = out.withColumn(count_col, F.col("_total").cast("bigint"))
    drop = ["_chunk", "_pos", *keep, *[f"_prev_{name}" for name in previous], *[f"_run_{name}" for name in running]]
    return out.drop(*drop)
