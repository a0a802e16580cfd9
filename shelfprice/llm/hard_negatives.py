"""Hard negatives for contrastive training, found exactly by segment summary filtering.

Every vector is cut into segments, and for each segment its mean and its
deviation (the length of what remains once the mean is taken off) are stored.
The inner product of two vectors is the product of their means plus that of what
remains, and the latter lies between minus and plus the product of the
deviations.  So the summaries bound every score from both sides.  A block of
candidates is filtered by the bounds of few long segments, the survivors by those
of more and shorter segments, and only the last survivors are scored exactly.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import materialize
from .vectors import block_of, matrix, usable_vectors

SEGMENTS = (4, 16)  # segments per vector at each level
CANDIDATE_BLOCK = 16_384
QUERY_BLOCK = 1_024
ROUNDING = 1e-6  # widens the bounds by more than floating point can be wrong


def products(vectors: np.ndarray, rows: np.ndarray, query: np.ndarray) -> np.ndarray:
    """Inner products of ``query`` with these rows, which are only copied together where they are few."""
    return vectors[rows] @ query if 4 * len(rows) < len(vectors) else (vectors @ query)[rows]


@dataclass
class Summaries:
    """Means and deviations of all segments, scaled so that bounds are plain matrix products."""

    means: np.ndarray
    deviations: np.ndarray

    @classmethod
    def of(cls, weights: np.ndarray, segments: int) -> Summaries:
        parts = np.array_split(weights.astype(float), min(segments, weights.shape[1]), axis=1)
        length = np.linalg.norm(weights.astype(float), axis=1)
        means = [part.mean(axis=1) for part in parts]
        rest = [np.linalg.norm(part - mean[:, None], axis=1) for part, mean in zip(parts, means, strict=True)]
        return cls(np.stack([mean * part.shape[1] ** 0.5 for part, mean in zip(parts, means, strict=True)], axis=1),
                   np.stack(rest, axis=1) + ROUNDING * length[:, None])

    def bounds(self, rows: np.ndarray, query: Summaries, at: int) -> tuple[np.ndarray, np.ndarray]:
        """The least and the greatest score that each row can have with one query."""
        centre = products(self.means, rows, query.means[at])
        spread = products(self.deviations, rows, query.deviations[at])
        return centre - spread, centre + spread


def best_within(levels: list[tuple[Summaries, Summaries]], queries: np.ndarray, candidates: np.ndarray, at: int,
                rows: np.ndarray, k: int, ranges: list[tuple[float, float]]) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each range the ``k`` highest scores in it of query ``at`` among ``rows``, ties to the first row."""
    for query, summary in levels:
        least, most = summary.bounds(rows, query, at)
        wanted = np.zeros(len(rows), bool)
        for low, high in ranges:
            sure = least[(least >= low) & (most <= high)]
            floor = np.partition(sure, len(sure) - k)[len(sure) - k] if len(sure) >= k else low
            wanted |= (most >= floor) & (least <= high)
        rows = rows[wanted]
    scores = products(candidates, rows, queries[at])
    found = []
    for low, high in ranges:
        inside = np.flatnonzero((scores >= low) & (scores <= high))
        if len(inside) > k:
            inside = inside[scores[inside] >= np.partition(scores[inside], len(inside) - k)[len(inside) - k]]
        inside = inside[np.lexsort((rows[inside], -scores[inside]))[:k]]
        found.append((rows[inside], scores[inside]))
    return found


POSITIVE = "anchor_id long, vec_id long, score long"
NEGATIVE = "anchor_id long, positive_id long, positive_score long, vec_id long, score long"


def _names(schema: str) -> list[str]:
    return [column.split()[0] for column in schema.split(", ")]


def search_block(anchors: pa.Table, candidates: pa.Table, k: int, shares: tuple[int, int] | None) -> pa.Table:
    """A block's best candidates for every anchor.

    Without ``shares`` these are the best of the anchor's label.  With them, the
    best of other labels are sought for each of the anchor's ``positives``, whose
    score lies between these percentages of the positive's.
    """
    names = _names(NEGATIVE if shares else POSITIVE)
    out: list[np.ndarray] = []
    if len(anchors) and len(candidates):
        candidates = candidates.sort_by("vec_id")
        ids, labels = candidates["vec_id"].to_numpy(), candidates["label"].to_pylist()
        _, labels = np.unique(np.array([*labels, *anchors["label"].to_pylist()]), return_inverse=True)
        weights, queries = matrix(candidates["weights"], np.int64), matrix(anchors["weights"], np.int64)
        if weights.shape[1] * float(np.abs(weights).max()) * float(np.abs(queries).max()) < 2 ** 53:
            weights, queries = weights.astype(float), queries.astype(float)  # exact, and much faster to multiply
        levels = [(Summaries.of(queries, n), Summaries.of(weights, n)) for n in SEGMENTS]
        positives = anchors["positives"].to_pylist() if shares else None
        for at, anchor in enumerate(anchors["vec_id"].to_numpy()):
            same = labels[:len(ids)] == labels[len(ids) + at]
            if not shares:
                rows, scores = best_within(levels, queries, weights, at, np.flatnonzero(same & (ids != anchor)), k,
                                           [(-np.inf, np.inf)])[0]
                out.append(np.stack([np.full(len(rows), anchor), ids[rows], scores.astype(np.int64)], axis=1))
                continue
            ranges = [(-(-shares[0] * positive["score"] // 100), shares[1] * positive["score"] // 100)
                      for positive in positives[at]]
            best = best_within(levels, queries, weights, at, np.flatnonzero(~same & (ids != anchor)), k, ranges)
            for positive, (rows, scores) in zip(positives[at], best, strict=True):
                fixed = np.full((len(rows), 3), [anchor, positive["vec_id"], positive["score"]], np.int64)
                out.append(np.column_stack([fixed, ids[rows], scores.astype(np.int64)]))
    found = np.concatenate(out).astype(np.int64) if out else np.zeros((0, len(names)), np.int64)
    return pa.table(dict(zip(names, found.T.copy(), strict=True)))


def _first(found: DataFrame, keys: list[str], k: int) -> DataFrame:
    order = Window.partitionBy(*keys).orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)


def mine_hard_negatives(table: DataFrame, is_anchor: Column, label: Column, positives: int = 5, negatives: int = 3,
                        shares: tuple[int, int] = (50, 95), scale: float = 256.0, key: str = "vec_id",
                        vector: str = "embedding") -> DataFrame:
    """For each anchor and each of its positives, the hardest rows of other labels that aren't likely positives too.

    Components become integers, ``floor(scale * x)``, and a score is an inner
    product with the anchor.  An anchor's positives are the rows of its label with
    the highest scores.  Its negatives for a positive are the highest-scoring rows
    of other labels whose score lies between ``shares`` percent of the positive's;
    a positive with a score below zero has none.  Ties go to the smaller id.

    ``is_anchor`` is over ``vec_id``, ``label`` over the table's columns.  Rows with
    a NULL id or label, or a vector that is NULL, empty, incomplete or not finite,
    take no part, nor do vectors of another length than most have.  Rows repeated in
    full count once.  Anchors without positives and an empty table give no rows.
    """
    labelled = table.select(F.col(key).alias("id"), F.struct(F.col(vector).alias("vector"), label.alias("label")).alias("row"))
    weights = F.transform("vector", lambda x: F.floor(x * scale).cast("long"))
    rows = usable_vectors(labelled.filter("row.label IS NOT NULL"), "id", "row.vector", "row.label")
    rows = materialize(rows.select("vec_id", "label", weights.alias("weights")))
    length = rows.groupBy(F.size("weights").alias("n")).count().orderBy(F.desc("count"), "n").first()
    rows = rows.filter(F.size("weights") == (length["n"] if length else 0))
    anchors = rows.filter(is_anchor)
    candidate_blocks, candidate_block = block_of(rows.count(), CANDIDATE_BLOCK)
    anchor_blocks, anchor_block = block_of(anchors.count(), QUERY_BLOCK, "query")
    right = (rows.withColumn("c", candidate_block)
             .withColumn("q", F.explode(F.sequence(F.lit(0), F.lit(anchor_blocks - 1)))).groupBy("q", "c"))

    def search(anchors: DataFrame, k: int, schema: str, shares: tuple[int, int] | None = None) -> DataFrame:
        left = (anchors.withColumn("q", anchor_block)
                .withColumn("c", F.explode(F.sequence(F.lit(0), F.lit(candidate_blocks - 1)))).groupBy("q", "c"))

        def block(anchors: pa.Table, candidates: pa.Table) -> pa.Table:
            return search_block(anchors, candidates, k, shares)

        return left.cogroup(right).applyInArrow(block, schema)

    best = _first(search(anchors, positives, POSITIVE), ["anchor_id"], positives)
    best = best.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_list(F.struct("vec_id", "score")).alias("positives"))
    found = search(materialize(anchors.join(best, "vec_id")), negatives, NEGATIVE, shares)
    return _first(found, ["anchor_id", "positive_id"], negatives).select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score",
        F.col("score").alias("negative_score"))
