"""Approximate nearest neighbours: inverted lists with an adaptive dimension scan.

K-means centres, fitted on a bounded sample, divide the vectors into lists, and a
query probes the lists whose centres are nearest.  Within a list all vectors are
rotated by one random orthogonal matrix and read in blocks of columns.  After a
rotation the first ``d`` of ``D`` coordinates estimate the whole distance, so a
hypothesis test can give up a candidate early: when its partial distance, scaled
to all dimensions, exceeds the best distances known by more than chance allows.
The survivors' distances are computed in full on the original vectors.

How many lists a query needs is measured on the sample: the fewest that find
``TARGET_RECALL`` of its true neighbours.  A list larger than a block is split,
so many copies of one vector spread over tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import materialize
from .labelled import hashed_sample
from .vectors import matrix, ranked, usable_vectors

SAMPLE_ROWS = 20_000
MOST_LISTS = 1_024
TEST_QUERIES = 200
TARGET_RECALL = 0.99
LIST_BLOCK = 8_192
COLUMNS = 16
DOUBT = 2.1  # how far, in units of 1/sqrt(d), a scaled partial distance may exceed the bound


def squared_distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.maximum((a * a).sum(1)[:, None] + (b * b).sum(1) - 2 * a @ b.T, 0)


def fit_centres(sample: np.ndarray, lists: int, seed: int = 0, passes: int = 8) -> np.ndarray:
    """K-means centres of ``sample``; an empty list restarts at a random vector."""
    random = np.random.default_rng(seed)
    centres = sample[random.choice(len(sample), lists, replace=False)]
    for _ in range(passes):
        nearest = squared_distances(sample, centres).argmin(1)
        counts = np.bincount(nearest, minlength=lists)
        order = np.argsort(nearest, kind="stable")
        filled = np.flatnonzero(counts)
        sums = np.add.reduceat(sample[order], (np.cumsum(counts) - counts)[filled])
        centres = sample[random.choice(len(sample), lists)]
        centres[filled] = sums / counts[filled, None]
    return centres


def probes_needed(sample: np.ndarray, centres: np.ndarray, k: int) -> int:
    """The fewest lists in which queries from the sample find enough of their true neighbours."""
    queries = sample[:TEST_QUERIES]
    nearest = np.concatenate([squared_distances(sample[i:i + 4096], centres).argmin(1)
                              for i in range(0, len(sample), 4096)])
    true = np.argsort(squared_distances(queries, sample), axis=1)[:, 1:k + 1]
    order = np.argsort(np.argsort(squared_distances(queries, centres), axis=1), axis=1)
    place = np.sort(np.take_along_axis(order, nearest[true], 1).ravel())
    return int(place[int(np.ceil(TARGET_RECALL * len(place))) - 1]) + 1 if len(place) else len(centres)


def scan_list(queries: pa.Table, candidates: pa.Table, rotation: np.ndarray, k: int) -> pa.Table:
    """The ``k`` nearest candidates that the scan leaves for every query of a list."""
    out = {"query_id": [], "vec_id": [], "score": []}
    if len(queries) and len(candidates):
        candidates = candidates.sort_by("vec_id")
        ids, vectors = candidates["vec_id"].to_numpy(), matrix(candidates["vector"], np.float64)
        turned = vectors @ rotation
        size = turned.shape[1]
        step = max(1, min(256, 2_000_000 // len(ids)))
        for low in range(0, len(queries), step):
            part = queries.slice(low, step)
            query_ids, wanted = part["vec_id"].to_numpy(), matrix(part["vector"], np.float64)
            goals = wanted @ rotation
            partial = squared_distances(goals[:, :COLUMNS], turned[:, :COLUMNS])
            partial[query_ids[:, None] == ids] = np.inf
            # An upper bound of the k-th distance: the whole distances of the k that look nearest so far.
            few = min(k, len(ids))
            likely = np.argpartition(partial, few - 1, axis=1)[:, :few]
            whole = ((goals[:, None, :] - turned[likely]) ** 2).sum(2)
            whole[np.isinf(np.take_along_axis(partial, likely, 1))] = np.inf
            bound = whole.max(1) if few == k else np.full(len(goals), np.inf)
            seen = min(COLUMNS, size)
            row, column = np.nonzero(np.isfinite(partial) & (
                partial * (size / seen) <= bound[:, None] * (1 + DOUBT / np.sqrt(seen)) ** 2 + 1e-12))
            reached = partial[row, column]
            while seen < size:
                more = slice(seen, seen + COLUMNS)
                reached = reached + ((goals[row, more] - turned[column, more]) ** 2).sum(1)
                seen = min(seen + COLUMNS, size)
                limit = 1.0 if seen == size else (1 + DOUBT / np.sqrt(seen)) ** 2
                near = reached * (size / seen) <= bound[row] * limit * (1 + 1e-9) + 1e-12
                row, column, reached = row[near], column[near], reached[near]
            score = np.sqrt(((wanted[row] - vectors[column]) ** 2).sum(1))
            order = np.lexsort((column, score, row))
            row, column, score = row[order], column[order], score[order]
            best = np.arange(len(row)) - np.searchsorted(row, row) < k
            for name, values in (("query_id", query_ids[row]), ("vec_id", ids[column]), ("score", score)):
                out[name].append(values[best])
    types = {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
    return pa.table({name: pa.array(np.concatenate(x) if x else [], types[name]) for name, x in out.items()})


def nearest_neighbours(table: DataFrame, is_query: Column, k: int, key: str = "vec_id",
                       vector: str = "embedding", seed: int = 0) -> DataFrame:
    """Each query's ``k`` nearest rows found: ``query_id``, ``rank``, ``vec_id`` and ``score``, the distance.

    ``is_query``, over ``vec_id``, says which rows are queries; every other row
    is a candidate.  Ties go to the smaller id.  Vectors that are NULL, empty,
    incomplete, not finite or zero take no part, nor do those of another length
    than most have.  Repeated rows count once.  A query probes more lists until
    they hold ``k`` candidates, so it gets fewer only if there are fewer.
    """
    spark = table.sparkSession
    rows = usable_vectors(table, key, vector).filter(F.exists("vector", lambda x: x != 0))
    rows = materialize(rows)
    length = rows.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    if length is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    rows = rows.filter(F.size("vector") == length["n"])
    sample = hashed_sample(rows, SAMPLE_ROWS, length["count"], "vec_id", seed=seed).select("vector").toArrow()
    sample = matrix(sample["vector"], np.float64)
    lists = max(1, min(MOST_LISTS, round(length["count"] ** 0.5), len(sample) // 8))
    centres = fit_centres(sample, lists, seed)
    probes = probes_needed(sample, centres, k)
    rotation = np.linalg.qr(np.random.default_rng(seed).standard_normal((length["n"], length["n"])))[0]
    model = spark.sparkContext.broadcast((centres, rotation))  # at most MOST_LISTS + length vectors

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                near = squared_distances(matrix(pa.chunked_array([batch.column(1)]), np.float64), model.value[0])
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(near.argmin(1), pa.int32())],
                                                 names=["vec_id", "vector", "list"])

    listed = materialize(rows.mapInArrow(assign, "vec_id long, vector array<double>, list int"))
    sizes = {row["list"]: row["count"] for row in listed.groupBy("list").count().collect()}  # one row per list
    held = np.array([sizes.get(i, 0) for i in range(lists)])
    blocks = np.maximum(1, -(-held // LIST_BLOCK))

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                order = np.argsort(squared_distances(matrix(pa.chunked_array([batch.column(1)]), np.float64),
                                                     model.value[0]), axis=1, kind="stable")
                before = np.cumsum(held[order], axis=1) - held[order]
                row, place = np.nonzero((np.arange(lists) < probes) | (before <= k))
                chosen = order[row, place]
                again = np.repeat(np.arange(len(row)), blocks[chosen])
                block = np.arange(len(again)) - np.repeat(np.cumsum(blocks[chosen]) - blocks[chosen], blocks[chosen])
                taken = batch.take(pa.array(row[again]))
                yield pa.RecordBatch.from_arrays(
                    [*taken.columns, pa.array(chosen[again], pa.int32()), pa.array(block, pa.int32())],
                    names=["vec_id", "vector", "list", "block"])

    asked = rows.filter(is_query).mapInArrow(probe, "vec_id long, vector array<double>, list int, block int")
    split = F.get(F.array(*[F.lit(int(x)) for x in blocks]), F.col("list"))
    stored = listed.withColumn("block", F.pmod(F.xxhash64("vec_id"), split).cast("int"))

    def search(queries: pa.Table, candidates: pa.Table) -> pa.Table:
        return scan_list(queries, candidates, model.value[1], k)

    found = (asked.groupBy("list", "block").cogroup(stored.groupBy("list", "block"))
             .applyInArrow(search, "query_id long, vec_id long, score double"))
    return ranked(found, k, F.col("score"))
