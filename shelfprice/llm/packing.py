"""Harmonic packing of tokenized documents into training sequences of one length.

A piece of length ``n`` belongs to class ``k`` when ``k`` such pieces fit a
sequence but ``k + 1`` don't, and a sequence of class ``k`` takes exactly ``k``
pieces.  No bin has to know what another holds: the pieces of each class are
numbered, and number divided by ``k`` is the sequence.  A document that would
fill its slot badly is cut first: it gives off the longest piece that fills a
slot exactly, and the rest, which is then much shorter, is placed the same way.
So padding stays near one percent with two or three pieces to a document.

What is left of each class is less than one sequence.  These last pieces, whose
number depends on the capacity alone, are packed first-fit by falling length.
"""

from __future__ import annotations

import base64
import os
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..operators.sequence import sequence_within
from ..session import materialize

CAPACITY = 2048
END_ID = 1
TEXT_END, TEXT_END_ID = "<|endoftext|>", 50256  # the vocabulary's own mark, which a text may hold
RANKS = "byte_bpe_50k.tiktoken"

# How byte-level BPE splits text into the pieces that it encodes on their own.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@lru_cache(maxsize=2)
def load_encoding(path: str) -> tiktoken.Encoding:
    """The tokenizer of a rank file: a base64 token and its id on each line."""
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding(os.path.basename(path), pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def encode(encoding: tiktoken.Encoding, text: str) -> list[int]:
    """The ids of a text; each end-of-text mark in it is one id, and what lies between is encoded on its own."""
    first, *others = text.split(TEXT_END)
    ids = encoding.encode_ordinary(first)
    for part in others:
        ids += [TEXT_END_ID, *encoding.encode_ordinary(part)]
    return ids


def cut(length: int, capacity: int = CAPACITY) -> list[tuple[int, int]]:
    """Cut a document into pieces: the length and the class of each, in order."""
    pieces = [(capacity, 1)] * (length // capacity)
    rest = length % capacity
    while rest:
        fits = capacity // rest
        if capacity // fits - rest <= rest // 64:
            return [*pieces, (rest, fits)]
        pieces.append((capacity // (fits + 1), fits + 1))
        rest -= capacity // (fits + 1)
    return pieces


PIECE = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, per_sequence int"


def _pieces(batches: Iterator[pa.RecordBatch], path: str, capacity: int, keep_ids: bool) -> Iterator[pa.RecordBatch]:
    encoding = load_encoding(path)
    names = [column.split()[0] for column in PIECE.split(", ")] + ["ids"] * keep_ids
    for batch in batches:
        rows = []
        for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
            ids = np.array([*encode(encoding, text or ""), END_ID], "<u4")
            start = 0
            for length, fits in cut(len(ids), capacity):
                part = ids[start:start + length]
                rows.append((doc_id, start, length, zlib.crc32(part), len(ids), fits, *[part] * keep_ids))
                start += length
        types = [*[pa.int64()] * 5, pa.int32(), *[pa.list_(pa.int32())] * keep_ids]
        columns = zip(*rows, strict=True) if rows else [[]] * len(names)
        yield pa.record_batch([pa.array(x, t) for x, t in zip(columns, types, strict=True)], names)


def first_fit(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """The bin of each piece when longer pieces choose the first bin with room before shorter ones."""
    room = np.full(len(lengths), capacity)
    bins = np.zeros(len(lengths), np.int64)
    for i in np.argsort(-lengths, kind="stable"):
        bins[i] = np.argmax(room >= lengths[i])
        room[bins[i]] -= lengths[i]
    return bins


def pack_documents(docs: DataFrame, text: str = "text", key: str = "doc_id", tokenizer_dir: str | None = None,
                   capacity: int = CAPACITY, keep_ids: bool = False) -> DataFrame:
    """One row per piece of a document, with its place in a training sequence.

    ``start`` counts the document's ids before the piece, ``offset`` the ids
    before it in its sequence, ``ids_crc32`` is the checksum of its ids as
    little-endian 32-bit numbers, and ``keep_ids`` adds the ids themselves.
    Every document ends with id 1, so NULL and empty texts give one piece of
    one id.  Repeated rows are packed each on its own, and a NULL id stays
    NULL.  An empty table gives no pieces.  ``tokenizer_dir`` holds the rank
    file on every machine; it defaults to the environment's TOKENIZER_DIR.
    """
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANKS)
    plain = docs.select(F.col(key).cast("long").alias("doc_id"), F.col(text).cast("string").alias("text"))
    pieces = plain.mapInArrow(lambda batches: _pieces(batches, path, capacity, keep_ids),
                              PIECE + ", ids array<int>" * keep_ids)
    numbered = materialize(sequence_within(materialize(pieces), ["per_sequence"],
                                           [F.col("doc_id"), F.col("start"), F.col("ids_crc32")],
                                           position_col="number", count_col="in_class"))
    full = F.floor(F.col("in_class") / F.col("per_sequence"))
    # One row per class: where the numbers of its sequences begin.
    earlier = Window.orderBy("per_sequence").rowsBetween(Window.unboundedPreceding, -1)
    classes = (numbered.groupBy("per_sequence").agg(F.first("in_class").alias("in_class"))
               .select("per_sequence", full.alias("full"), F.coalesce(F.sum(full).over(earlier), F.lit(0)).alias("base")))
    placed = (numbered.join(F.broadcast(classes), "per_sequence")
              .withColumn("bin", F.floor((F.col("number") - 1) / F.col("per_sequence"))))
    whole = placed.filter("bin < full").withColumn("sequence_id", F.col("base") + F.col("bin"))

    def pack_rest(rest: pa.Table) -> pa.Table:
        bins = first_fit(rest["length"].to_numpy(), capacity)
        return rest.append_column("sequence_id", pa.array(bins))

    rest = placed.filter("bin = full").select("per_sequence", "number", "length")
    rest = rest.groupBy().applyInArrow(pack_rest,
                                        "per_sequence int, number long, length long, sequence_id long")
    after = classes.agg(F.coalesce(F.sum("full"), F.lit(0)).alias("after"))
    rest = rest.crossJoin(F.broadcast(after)).select("per_sequence", "number",
                                                     (F.col("sequence_id") + F.col("after")).alias("sequence_id"))
    last = placed.filter("bin = full").join(F.broadcast(rest), ["per_sequence", "number"])
    columns = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "per_sequence", "number",
               *["ids"] * keep_ids]
    before = (Window.partitionBy("sequence_id").orderBy("per_sequence", "number")
              .rowsBetween(Window.unboundedPreceding, -1))
    return (whole.select(columns).unionByName(last.select(columns))
            .withColumn("offset", F.coalesce(F.sum("length").over(before), F.lit(0)))
            .drop("per_sequence", "number"))
