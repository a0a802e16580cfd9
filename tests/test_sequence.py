"""Numbering within groups equals a brute-force numbering, also for a hot group."""

from __future__ import annotations

import random

import pandas as pd
from pyspark.sql import functions as F

from shelfprice.operators.sequence import sequence_within


def _rows():
    """One group holds a third of the rows; one group key is NULL; times repeat."""
    rnd = random.Random(7)
    rows = []
    for i in range(3000):
        g = "hot" if i % 3 == 0 else (None if i % 97 == 0 else f"g{rnd.randrange(40)}")
        rows.append((i, g, rnd.randrange(50), None if i % 11 == 0 else rnd.randrange(1000)))
    return rows


def _expected(rows):
    pdf = pd.DataFrame(rows, columns=["id", "g", "t", "v"]).astype({"v": "object"})
    pdf["gk"] = pdf["g"].fillna("\u0000null")
    pdf = pdf.sort_values(["gk", "t", "id"], ascending=[True, True, False])
    pdf["position"] = pdf.groupby("gk").cumcount() + 1
    pdf["previous_v"] = pdf.groupby("gk")["v"].shift(1)
    pdf["n"] = pdf.groupby("gk")["id"].transform("size")
    out = {}
    for r in pdf.itertuples(index=False):
        prev = None if r.position == 1 or pd.isna(r.previous_v) else int(r.previous_v)
        out[r.id] = (int(r.position), prev, int(r.n))
    return out


def test_positions_and_predecessors_match_brute_force(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, "id long, g string, t int, v long")
    got = sequence_within(df, ["g"], [F.col("t").asc(), F.col("id").desc()], previous=["v"],
                          count_col="n", partitions=8)
    assert got.columns == ["id", "g", "t", "v", "position", "previous_v", "n"]
    seen = {r.id: (r.position, r.previous_v, r.n) for r in got.collect()}
    assert len(seen) == len(rows)
    assert seen == _expected(rows)

