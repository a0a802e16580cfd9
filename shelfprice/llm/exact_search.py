"""Exhaustive top-k search by inner product, term at a time over inverted lists.

Vectors are sparse rows of integer weights; a term is a component's number.
Candidates are dealt into blocks, and a task holds one block's postings: for
each term the rows that have it and their weights.  A query walks through its
terms, adds each weighted posting list to a dense array of scores, and keeps the
best of the block by partial selection.  A final ranking merges the blocks.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import materialize
from .vectors import block_of, matrix, ranked, usable_vectors

CANDIDATE_BLOCK = 16_384
QUERY_BLOCK = 4_096


def score_block(queries: pa.Table, candidates: pa.Table, k: int) -> pa.Table:
    """The ``k`` best candidates of a block for every query."""
    if not len(queries) or not len(candidates):
        return pa.table({name: pa.array([], pa.int64()) for name in ("query_id", "vec_id", "score")})
    candidates = candidates.sort_by("vec_id")
    ids, weights = candidates["vec_id"].to_numpy(), matrix(candidates["weights"], np.int64)
    postings = []
    for term in np.ascontiguousarray(weights.T):
        rows = np.flatnonzero(term)
        postings.append((slice(None), term) if len(rows) == len(term) else (rows, term[rows]))
    out = []
    for query, terms in zip(queries["vec_id"].to_numpy(), matrix(queries["weights"], np.int64), strict=True):
        scores = np.zeros(len(ids), np.int64)
        for term in np.flatnonzero(terms):
            rows, values = postings[term]
            scores[rows] += terms[term] * values
        own = slice(*np.searchsorted(ids, [query, query + 1]))
        others = np.ones(len(ids), bool)
        others[own] = False
        if not others.all():
            places = np.flatnonzero(others)
            scores = scores[places]
        else:
            places = np.arange(len(ids))
        if len(scores) > k:
            least = np.partition(scores, len(scores) - k)[len(scores) - k]
            above = np.flatnonzero(scores > least)
            best = np.append(above, np.flatnonzero(scores == least)[:k - len(above)])
        else:
            best = np.arange(len(scores))
        out.append((np.full(len(best), query), ids[places[best]], scores[best]))
    query_id, vec_id, score = map(np.concatenate, zip(*out, strict=True))
    return pa.table({"query_id": query_id, "vec_id": vec_id, "score": score})


def top_inner_products(table: DataFrame, is_query: Column, k: int, scale: float = 256.0, key: str = "vec_id",
                       vector: str = "embedding") -> DataFrame:
    """Each query's ``k`` rows with the largest inner product: ``query_id``, ``rank``, ``vec_id``, ``score``.

    Components become integer weights, ``floor(scale * x)``.  ``is_query``, over
    ``vec_id``, says which rows are queries; every other row is a candidate.
    Ties go to the smaller id.  Vectors that are NULL, empty, incomplete or not
    finite take no part, nor do those of another length than most have.
    Repeated rows count once.  Fewer candidates than ``k`` give fewer rows.
    """
    weights = F.transform("vector", lambda x: F.floor(x * scale).cast("long"))
    rows = materialize(usable_vectors(table, key, vector).select("vec_id", weights.alias("weights")))
    length = rows.groupBy(F.size("weights").alias("n")).count().orderBy(F.desc("count"), "n").first()
    rows = rows.filter(F.size("weights") == (length["n"] if length else 0))
    queries = rows.filter(is_query)
    candidate_blocks, candidate_block = block_of(rows.count(), CANDIDATE_BLOCK)
    query_blocks, query_block = block_of(queries.count(), QUERY_BLOCK, "query")

    def each(count: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))

    left = queries.withColumn("q", query_block).withColumn("c", each(candidate_blocks)).groupBy("q", "c")
    right = rows.withColumn("c", candidate_block).withColumn("q", each(query_blocks)).groupBy("q", "c")

    def search(queries: pa.Table, candidates: pa.Table) -> pa.Table:
        return score_block(queries, candidates, k)

    found = left.cogroup(right).applyInArrow(search, "query_id long, vec_id long, score long")
    return ranked(found, k, F.col("score").desc())
