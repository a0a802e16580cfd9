"""Bounded training samples, and logistic calibration."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def draw(*columns: Column | str, seed: int = 0) -> Column:
    """A number from 0 to 1 that depends on the columns' values and the seed alone."""
    return F.pmod(F.xxhash64(*columns, F.lit(seed)), F.lit(1 << 30)) / float(1 << 30)


def hashed_sample(table: DataFrame, rows: int, total: int, *columns: str, seed: int = 0) -> DataFrame:
    """``rows`` of the ``total`` rows of ``table``, chosen by the hash of ``columns``.

    About twice as many are drawn first, so the final sort stays small however
    large the table is.
    """
    chance = draw(*columns, seed=seed)
    return table.filter(chance < 2 * rows / max(1, total)).orderBy(chance, *columns).limit(rows)


def labelled_documents(docs: DataFrame, labels: DataFrame, per_label: int, text: str = "text",
                       key: str = "doc_id", seed: int = 0) -> DataFrame:
    """``sample_key``, ``text`` and ``label`` of at most ``per_label`` documents of each label.

    ``labels`` has the columns ``key`` and ``label``.  The choice goes by a
    seeded hash of the id, so it doesn't depend on how rows are partitioned.
    Rows without id, label or text are left out, and of repeated labels the
    largest counts.
    """
    known = (labels.select(F.col(key).alias("sample_key"), "label").dropna()
             .groupBy("sample_key").agg(F.max("label").alias("label")))
    chance = draw("sample_key", seed=seed)
    wanted = F.lit(False)
    for row in known.groupBy("label").count().collect():  # one row per label
        wanted |= (F.col("label") == row["label"]) & (chance < 2 * per_label / row["count"])
    order = Window.partitionBy("label").orderBy(chance, "sample_key")
    chosen = (known.filter(wanted).withColumn("place", F.row_number().over(order))
              .filter(F.col("place") <= per_label).drop("place"))
    rows = docs.select(F.col(key).alias("sample_key"), F.col(text).cast("string").alias("text")).dropna()
    # At most per_label rows of each label, so the documents aren't shuffled.
    return rows.join(F.broadcast(chosen), "sample_key").dropDuplicates(["sample_key"])


def labelled_sample(docs: DataFrame, labels: DataFrame, per_label: int, text: str = "text",
                    key: str = "doc_id", seed: int = 0) -> pa.Table:
    """``text`` and ``label`` of the ``labelled_documents``, in the order of their ids, as an Arrow table."""
    found = labelled_documents(docs, labels, per_label, text, key, seed)
    return found.orderBy("sample_key").select("text", "label").toArrow()


def fit_logistic(features: np.ndarray, target: np.ndarray, weight: np.ndarray, penalty: float = 1e-2) -> np.ndarray:
    """Weights of a logistic model, the last one its constant, by Newton steps with a small ridge penalty."""
    x = np.column_stack([features, np.ones(len(features))])
    beta = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        gradient = x.T @ (weight * (target - p)) - penalty * beta
        curve = (x * (weight * p * (1 - p))[:, None]).T @ x + penalty * np.eye(len(beta))
        step = np.linalg.solve(curve, gradient)
        beta += np.clip(step, -5, 5)
        if np.abs(step).max() < 1e-6:
            break
    return beta
