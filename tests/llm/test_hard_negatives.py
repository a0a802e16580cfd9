"""Hard negatives compared with scoring every pair."""

import math

import numpy as np
from pyspark.sql import functions as F

from shelfprice.llm.hard_negatives import Summaries, mine_hard_negatives

SCHEMA = "vec_id long, embedding array<double>, label int, rank string"


def brute_force(rows):
    """Anchors are ids divisible by 5; every other usable row is scored."""
    usable = {(r[0], tuple(r[1]), r[2]) for r in rows
              if None not in r[:3] and None not in r[1] and all(map(math.isfinite, r[1])) and len(r[1]) == 6}
    usable = [(i, [math.floor(256 * x) for x in v], label) for i, v, label in usable]
    out = set()
    for anchor, vector, label in usable:
        if anchor % 5:
            continue
        scored = sorted((-sum(x * y for x, y in zip(vector, v, strict=True)), i, other)
                        for i, v, other in usable if i != anchor)
        for score, positive, _ in [row for row in scored if row[2] == label][:5]:
            inside = [row for row in scored if row[2] != label and -50 * score <= -100 * row[0] <= -95 * score]
            out |= {(anchor, positive, rank, i, -score, -s) for rank, (s, i, _) in enumerate(inside[:3], 1)}
    return out


def test_equals_scoring_every_pair(spark, monkeypatch):
    monkeypatch.setattr("shelfprice.llm.hard_negatives.CANDIDATE_BLOCK", 60)
    rng = np.random.default_rng(3)
    rows = [(i, rng.normal(0.2, 0.3, 6).tolist(), int(rng.integers(4)), "x") for i in range(300)]
    rows += [(300 + i, rows[i % 7][1], i % 4, "copy") for i in range(40)]  # ties
    rows += [rows[5], rows[5], (400, None, 1, ""), (405, [0.1] * 5 + [None], 1, ""), (410, [0.1] * 6, None, ""),
             (415, [float("nan")] * 6, 2, ""), (420, [0.5] * 5, 2, ""), (None, [0.1] * 6, 2, ""), (425, [0.0] * 6, 3, "")]
    table = spark.createDataFrame(rows, SCHEMA)
    found = [tuple(r) for r in mine_hard_negatives(table, F.col("vec_id") % 5 == 0, F.col("label")).collect()]
    assert len(found) == len(set(found)) > 300
    assert set(found) == brute_force(rows)


def test_empty_table_gives_no_rows(spark):
    table = spark.createDataFrame([], SCHEMA)
    assert mine_hard_negatives(table, F.col("vec_id") % 5 == 0, F.col("label")).count() == 0


def test_summaries_bound_every_score():
    rng = np.random.default_rng(4)
    x, y = rng.integers(-300, 300, (20, 10)), rng.integers(-300, 300, (50, 10))
    for segments in (1, 3, 10):
        low, high = Summaries.of(y, segments).bounds(np.arange(50), Summaries.of(x, segments), 7)
        assert (low <= y @ x[7]).all() and (y @ x[7] <= high).all()
    assert np.allclose(low, high, rtol=1e-3, atol=5)  # segments of one component leave nothing open
