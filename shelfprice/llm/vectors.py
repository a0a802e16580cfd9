"""What the vector searches share: usable vectors, blocks of rows, and the final ranking."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def usable_vectors(table: DataFrame, key: str, vector: str, *more: str) -> DataFrame:
    """``vec_id``, ``vector`` (doubles) and ``more`` columns of the rows whose vector is complete and finite.

    Rows with a NULL id, a NULL or empty vector, or a NULL or non-finite
    component are left out.  Rows repeated in full count once.
    """
    values = F.transform(F.col(vector), lambda x: x.cast("double"))
    wrong = F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return (table.select(F.col(key).cast("long").alias("vec_id"), values.alias("vector"), *more)
            .filter(F.col("vec_id").isNotNull() & (F.size("vector") > 0) & ~wrong).distinct())


def block_of(rows: int, block_rows: int, *salt: str) -> tuple[int, Column]:
    """How many blocks of about ``block_rows`` hold ``rows`` rows, and the block of each."""
    blocks = max(1, -(-rows // block_rows))
    return blocks, F.pmod(F.xxhash64("vec_id", *map(F.lit, salt)), F.lit(blocks)).cast("int")


def matrix(column: pa.ChunkedArray, dtype: type) -> np.ndarray:
    """A column of vectors of one length as a matrix."""
    column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).astype(dtype, copy=False).reshape(len(column), -1)


def ranked(found: DataFrame, k: int, score: Column) -> DataFrame:
    """The ``k`` first rows of every query by ``score``, ties to the smaller id."""
    order = Window.partitionBy("query_id").orderBy(score, "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
