"""Near-duplicate documents by ProbMinHash signatures, banding and verification.

Two documents are near duplicates when the sets of their five-word shingles have
a Jaccard similarity of 0.8 or more, or when a chain of such documents links them.

1. Each document gets a ProbMinHash signature: every shingle emits a Poisson
   process whose rate is its weight, each arrival falls into a random slot, and
   the slot keeps the shingle of its earliest arrival.  A shingle stops once
   its next arrival is later than every slot's best.  Two signatures agree in a
   slot with exactly the probability Jaccard similarity of the weights.  A
   shingle's weight is 1 plus the logarithm of its count, so that one sentence
   repeated hundreds of times doesn't outweigh the rest of a document.
2. Texts that agree in all four slots of any of twenty bands meet in a bucket
   (a pair at 0.8 is missed with probability 3e-5).  Equal texts were merged
   before, so a group of exact copies is one row here.
3. A bucket isn't expanded into pairs.  Every member is compared exactly with
   the bucket's pivot, a different one in each band.  Members that end up
   connected need no more comparisons.  A bucket that still holds several
   components is compared in blocks of bounded size: a task gets two blocks of
   texts, not their pairs, and returns the few links that join components.
4. Connected components of the verified links are the classes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import materialize
from .components import connected_components
from .storage import Scratch, schema_with, unused_name
from .text import Chunk, chunks, doc_index, mix

SHINGLE_WORDS = 5
THRESHOLD = 0.8
BANDS, ROWS = 20, 4
BLOCK = 256  # members of a bucket that are compared with as many others at once
MATRIX_COLUMNS = 4096

_STEP = np.uint64(0xD1342543DE82EF95)


def text_keys(chunk: Chunk) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A 64-bit key of each document's word sequence, the word hashes and each document's first word."""
    starts, ends, bounds = chunk.words()
    words = chunk.hasher()(starts, ends)
    place = np.arange(len(words)) - bounds[doc_index(bounds)]
    sums = np.zeros(len(words) + 1, np.uint64)
    np.cumsum(mix(words + (place.astype(np.uint64) + np.uint64(1)) * _STEP), out=sums[1:])
    return sums[bounds[1:]] - sums[bounds[:-1]], words, bounds


def shingles(keys: np.ndarray, words: np.ndarray, bounds: np.ndarray, length: int):
    """Every document's distinct shingles: document, hash and count, in that order.

    A document shorter than a shingle has one, made of all its words.  A hash keeps
    its upper 32 bits, whatever documents are read with it, and the others are zero.
    """
    counts = np.diff(bounds)
    doc = doc_index(bounds)
    whole = np.flatnonzero((counts > 0) & (counts < length))
    hashes = np.zeros(max(0, len(words) - length + 1), np.uint64)
    for i in range(length):
        hashes = (hashes + words[i:i + len(hashes)]) * _STEP
    inside = np.flatnonzero(np.arange(len(hashes)) + length <= bounds[doc[:len(hashes)] + 1])
    doc = np.append(doc[inside], whole).astype(np.uint64)
    hashes = np.append(mix(hashes[inside]), keys[whole])
    half = np.uint64(32)
    ordered = np.sort((doc << half) | (hashes >> half))
    first = np.flatnonzero(np.append(True, ordered[1:] != ordered[:-1])) if len(ordered) else np.zeros(0, np.int64)
    weight = np.diff(np.append(first, len(ordered)))
    return (ordered[first] >> half).astype(np.int64), ordered[first] << half, weight


def signatures(doc: np.ndarray, element: np.ndarray, weight: np.ndarray, documents: int, slots: int) -> np.ndarray:
    """ProbMinHash signatures, one row per document; rows of documents without elements are zero."""
    earliest = np.full(documents * slots, np.inf)
    winner = np.zeros(documents * slots, np.uint64)
    time = np.zeros(len(doc))
    element_draws = element
    while len(doc):
        element_draws = element_draws + _STEP
        draw = mix(element_draws)
        time = time - np.log(((draw >> np.uint64(11)) + np.uint64(1)) * 2.0**-53) / weight
        slot = doc * slots + ((draw & np.uint64(0x7FF)).astype(np.int64) * slots >> 11)
        np.minimum.at(earliest, slot, time)
        won = earliest[slot] == time
        winner[slot[won]] = element[won]
        going = time < earliest.reshape(documents, slots).max(1)[doc]
        doc, element, weight, time = doc[going], element[going], weight[going], time[going]
        element_draws = element_draws[going]
    return winner.reshape(documents, slots)


def _sign(batches: Iterator[pa.RecordBatch], bands: int, rows: int, length: int) -> Iterator[pa.RecordBatch]:
    band_seeds = mix(np.arange(1, bands + 1, dtype=np.uint64))
    for batch in batches:
        for chunk in chunks(batch.column(1)):
            n = chunk.documents
            keys, words, bounds = text_keys(chunk)
            doc, element, weight = shingles(keys, words, bounds, length)
            winner = signatures(doc, element, 1 + np.log(weight), n, bands * rows).reshape(n, bands, rows)
            buckets = np.tile(band_seeds, (n, 1))
            for i in range(rows):
                buckets = mix(buckets * _STEP + winner[:, :, i])
            filled = np.diff(bounds) > 0
            sizes = np.bincount(doc, minlength=n) * 4
            kept = (element >> np.uint64(32)).astype(np.uint32)
            yield pa.record_batch([
                batch.column(0).slice(chunk.first, n),
                pa.array(keys.view(np.int64)),
                pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(filled * bands)), pa.int32()),
                                         pa.array(buckets[filled].ravel().view(np.int64))),
                pa.Array.from_buffers(pa.binary(), n, [
                    None, pa.py_buffer(np.append(0, np.cumsum(sizes)).astype(np.int32)), pa.py_buffer(kept)]),
            ], ["id", "text_key", "buckets", "shingles"])


def jaccard(a: np.ndarray, b: np.ndarray) -> float:
    """Jaccard similarity of two sorted sets."""
    both = len(np.intersect1d(a, b, assume_unique=True))
    return both / max(1, len(a) + len(b) - both)


def _link_members(members: pa.Table, threshold: float) -> pa.Table:
    """Links that join the members of one block of a bucket as far as their similarities do.

    Shared shingles are counted for all members at once, by products of
    member-by-shingle matrices a few thousand columns wide.
    """
    keys = members["text_key"].to_numpy()
    component = members["component"].to_numpy()
    sets = [np.frombuffer(x.as_buffer(), np.uint32) for x in members["shingles"]]
    sizes = np.array([len(x) for x in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    _, column, seen = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    owner, column = owner[seen[column] > 1], (np.cumsum(seen > 1) - 1)[column[seen[column] > 1]]
    shared = np.zeros((len(sets), len(sets)), np.float32)
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    for low in range(0, int(column[-1]) + 1 if len(column) else 0, MATRIX_COLUMNS):
        part = slice(*np.searchsorted(column, [low, low + MATRIX_COLUMNS]))
        matrix = np.zeros((len(sets), MATRIX_COLUMNS), np.float32)
        matrix[owner[part], column[part] - low] = 1
        shared += matrix @ matrix.T
    similar = shared / (sizes[:, None] + sizes - shared) >= threshold
    similar |= component[:, None] == component
    root = np.arange(len(sets))
    while True:
        least = np.where(similar, root, len(sets)).min(1)
        if (least == root).all():
            break
        root = least
    linked = component != component[root]
    return pa.table({"a": keys[linked], "b": keys[root[linked]]})


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        left, right = ([np.frombuffer(x.as_buffer(), np.uint32) for x in batch.column(i)] for i in (2, 3))
        found = [jaccard(a, b) for a, b in zip(left, right, strict=True)]
        yield pa.record_batch([batch.column(0), batch.column(1), pa.array(found, pa.float64())],
                              ["a", "b", "similarity"])


def _verify(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The exact similarity of each pair of text keys ``a`` and ``b``."""
    left = texts.select(F.col("text_key").alias("a"), F.col("shingles").alias("left"))
    right = texts.select(F.col("text_key").alias("b"), F.col("shingles").alias("right"))
    joined = pairs.join(left, "a").join(right, "b").select("a", "b", "left", "right")
    return joined.mapInArrow(_compare, "a long, b long, similarity double")


def classify_texts(signed: DataFrame, scratch: Scratch, threshold: float = THRESHOLD) -> DataFrame:
    """Map the text keys that have near duplicates to the smallest key of their class."""
    spark = signed.sparkSession
    texts = scratch.save(signed.groupBy("text_key").agg(F.first("buckets").alias("buckets"),
                                                        F.first("shingles").alias("shingles")))
    members = texts.select("text_key", F.explode("buckets").alias("bucket"))
    pivots = (members.groupBy("bucket")
              .agg(F.count(F.lit(1)).alias("n"), F.min_by("text_key", F.xxhash64("text_key", "bucket")).alias("pivot"))
              .filter("n > 1").drop("n"))
    met = scratch.save(members.join(pivots, "bucket"))
    pairs = met.filter("text_key <> pivot").select(
        F.greatest("text_key", "pivot").alias("a"), F.least("text_key", "pivot").alias("b")).distinct()
    tested = scratch.save(_verify(pairs, texts))
    links = tested.filter(F.col("similarity") >= threshold).select("a", "b")
    classes = materialize(connected_components(links))

    # What the pivots left apart: all members of each bucket that still holds several components.
    placed = (met.join(classes.withColumnRenamed("node", "text_key"), "text_key", "left")
              .select("bucket", "text_key", F.coalesce("component", "text_key").alias("component")))
    parted = (placed.groupBy("bucket")
              .agg(F.count(F.lit(1)).alias("n"), F.min("component").alias("low"), F.max("component").alias("high"))
              .filter("n > 2 and low <> high")
              .select("bucket", F.ceil(F.col("n") / BLOCK).cast("int").alias("blocks")))
    block = F.pmod(F.xxhash64("text_key"), F.col("blocks")).cast("int")
    groups = (placed.join(parted, "bucket").withColumn("block", block)
              .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
              .select("bucket", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"),
                      "text_key", "component")
              .join(texts.select("text_key", "shingles"), "text_key"))

    def link(members: pa.Table) -> pa.Table:
        return _link_members(members, threshold)

    more = scratch.save(groups.groupBy("bucket", "low", "high").applyInArrow(link, "a long, b long"))
    if more.isEmpty():
        return classes
    return materialize(connected_components(links.unionByName(more)))


def sign_documents(docs: DataFrame, text: str, key: str) -> DataFrame:
    """``id``, ``text_key``, ``buckets`` and ``shingles`` of every document."""
    plain = docs.select(F.col(key).cast("long").alias("id"), F.col(text).cast("string").alias("text"))
    return plain.mapInArrow(lambda batches: _sign(batches, BANDS, ROWS, SHINGLE_WORDS),
                            "id long, text_key long, buckets array<long>, shingles binary")


def near_duplicate_classes(docs: DataFrame, text: str = "text", key: str = "doc_id",
                           threshold: float = THRESHOLD) -> DataFrame:
    """One row per document: ``doc_id``, ``class_id`` and ``class_size``.

    ``class_id`` is the smallest id in the document's class; a document without
    near duplicates is a class of its own.  Texts that differ only in blanks or
    in the case of ASCII letters are equal.  NULL and empty texts and texts of
    blanks have no shingles: they equal each other and nothing else.  Repeated
    rows stay, each with its class; rows whose id is NULL take part, and a class
    of such rows alone has a NULL ``class_id``.
    """
    with Scratch(docs.sparkSession, "near-duplicates") as scratch:
        signed = scratch.save(sign_documents(docs, text, key))
        classes = classify_texts(signed, scratch, threshold)
        rows = signed.select("id", "text_key").join(classes.withColumnRenamed("node", "text_key"), "text_key", "left")
        rows = rows.select("id", F.coalesce("component", "text_key").alias("component"))
        sizes = rows.groupBy("component").agg(F.min("id").alias("class_id"), F.count(F.lit(1)).alias("class_size"))
        return materialize(rows.join(sizes, "component").select(F.col("id").alias("doc_id"), "class_id", "class_size"))


def drop_near_duplicates(docs: DataFrame, text: str = "text", key: str = "doc_id",
                         threshold: float = THRESHOLD) -> DataFrame:
    """``docs`` with one document of each near-duplicate class, that with the smallest id (NULLs last)."""
    column = unused_name(docs, "text_key")
    position = unused_name(docs, "position")

    def keyed(batches):
        for batch in batches:
            found = [text_keys(chunk)[0].view(np.int64) for chunk in chunks(batch.column(batch.num_columns - 1))]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(np.concatenate(found) if found else [], pa.int64())],
                names=[*batch.schema.names[:-1], column])

    with Scratch(docs.sparkSession, "near-duplicates") as scratch:
        signed = scratch.save(sign_documents(docs, text, key))
        classes = classify_texts(signed, scratch, threshold)
        first = signed.groupBy("text_key").agg(F.min("id").alias("id"))
        kept = materialize(
            first.join(classes.withColumnRenamed("node", "text_key"), "text_key", "left")
            .groupBy(F.coalesce("component", "text_key").alias("component"))
            .agg(F.min_by("text_key", F.struct(F.col("id").isNull(), "id", "text_key")).alias(column)).select(column))
    with_text = docs.withColumn(column, F.col(text).cast("string"))
    copies = Window.partitionBy(column).orderBy(F.col(key).asc_nulls_last())
    return (with_text.mapInArrow(keyed, schema_with(docs, column, "long"))
            .withColumn(position, F.row_number().over(copies)).filter(F.col(position) == 1)
            .join(kept, column, "left_semi").select(*docs.columns))
