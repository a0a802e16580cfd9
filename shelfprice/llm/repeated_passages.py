"""Passages that repeat across documents, found with suffix arrays and cut out to the byte.

A passage counts as repeated where one of its strings of a given length also starts in a
document with a smaller id.  Such a string is known by its landmark: of the short strings in
it, the first with the smallest hash.  Equal strings have equal landmarks, so what can repeat
always meets in one place:

1. Documents are stored in chunks, and each chunk reports its landmarks.  Most occur in one
   document only and need no further work.
2. For the others a chunk sends the text around the landmark, once for equal text.  Texts with
   equal landmarks meet in one shard, whose suffixes are sorted by induction; places that share
   a prefix of the full length are equal strings, and the smallest id among them is their first.
3. Each chunk gets one bit back for every string it sent and cuts out what is covered.

A landmark at the edge of a very common passage has different surroundings everywhere and could
fill a shard.  Its strings are sent one by one and meet by their own hash instead, so they spread.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .storage import Scratch
from .suffix_array import common_prefixes, suffix_array
from .text import chunks, mix

CHUNK_BYTES = 8_000_000  # text of one chunk of documents
SLICE_BYTES = 1_000_000  # text that is hashed at once
BUCKET_BYTES = 64_000_000  # text per group of landmarks
SHARD_BYTES = 1_500_000  # text of one suffix array
WIDE = 8  # a landmark with more different surroundings in a chunk counts as wide there
HOT_CHUNKS = 64  # landmarks that are wide in more chunks than this are sent string by string

_WORD = np.uint64(0x9E3779B97F4A7C15)
_LOW = np.uint64(0xFFFFFFFF)
_HIGH = np.uint64(32)


def _hashes(data: np.ndarray, size: int) -> np.ndarray:
    """A 64-bit hash of the ``size`` bytes (8 or more) that start at each place."""
    words = np.ascontiguousarray(sliding_window_view(data, 8)).view(np.uint64).ravel()
    places = len(data) - size + 1
    total = np.zeros(places, np.uint64)
    for offset in (*range(0, size - 8, 8), size - 8):
        total ^= total >> _HIGH
        total += words[offset:offset + places]
        total *= _WORD
    return total


def _first_smallest(values: np.ndarray, width: int) -> np.ndarray:
    """The place of the first smallest value in each window; only the upper half of a value counts."""
    marked = (values & ~_LOW) | np.arange(len(values), dtype=np.uint64)
    least, span = marked, 1
    while span * 2 <= width:
        least = np.minimum(least[:-span], least[span:])
        span *= 2
    windows = len(values) - width + 1
    return (np.minimum(least[:windows], least[width - span:][:windows]) & _LOW).astype(np.int64)


@dataclass
class Runs:
    """Neighbouring strings of one document with one landmark: the document, the first and last start, the hash."""

    document: np.ndarray
    first: np.ndarray
    last: np.ndarray
    landmark: np.ndarray


def find_runs(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, length: int) -> Runs:
    """All strings of ``length`` bytes within documents that lie next to each other, as runs."""
    size = max(8, length // 2 - 1)
    if len(data) < length:
        return Runs(*(np.zeros(0, np.int64) for _ in range(3)), np.zeros(0, np.uint64))
    values = _hashes(data, size)
    landmark = _first_smallest(values, length - size + 1)
    new = np.append(True, landmark[1:] != landmark[:-1])
    new[starts[ends - starts >= length]] = True
    begins = np.flatnonzero(new)
    document = np.searchsorted(starts, begins, "right") - 1
    last = np.minimum(np.append(begins[1:], len(landmark)) - 1, ends[document] - length)
    inside = last >= begins
    begins = begins[inside]
    return Runs(document[inside], begins, last[inside], mix(values[landmark[begins]]))


def _cut(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """The given byte ranges as an array of binary values."""
    offsets = np.append(0, np.cumsum(lengths))
    at = np.repeat((starts - offsets[:-1]).astype(np.int32), lengths)
    at += np.arange(offsets[-1], dtype=np.int32)
    return pa.Array.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(offsets.astype(np.int64)),
                                                                  pa.py_buffer(data[at])])


class DocumentChunk:
    """The documents of one chunk, their strings, and what has to be asked about them."""

    def __init__(self, table: pa.Table, length: int, buckets: int):
        self.length, self.buckets = length, buckets
        self.ids = table["doc_id"].combine_chunks()
        self.known = self.ids.is_valid().to_numpy(zero_copy_only=False)
        self.owner = pc.fill_null(self.ids, 0).to_numpy()
        text = table["text"].combine_chunks()
        self.whole = next(chunks(text, 1 << 62))
        parts = []
        for part in chunks(text, SLICE_BYTES):
            runs = find_runs(part.data, part.starts, part.ends, length)
            shift = self.whole.starts[part.first]
            parts.append((runs.document + part.first, runs.first + shift, runs.last + shift, runs.landmark))
        runs = Runs(*map(np.concatenate, zip(*parts, strict=True)))
        keep = self.known[runs.document]
        self.runs = Runs(runs.document[keep], runs.first[keep], runs.last[keep], runs.landmark[keep])
        code = self._code(self.runs.landmark)
        self.codes, self.code_of = np.unique(code, return_inverse=True)

    def _code(self, hashes: np.ndarray) -> np.ndarray:
        """The bucket in the upper half, the lower half of the hash below."""
        return ((hashes >> _HIGH) % np.uint64(self.buckets)) << _HIGH | (hashes & _LOW)

    def _texts(self, chosen: np.ndarray) -> pa.DictionaryArray:
        """The text around each of the chosen landmarks, equal text once."""
        first = self.runs.first[chosen]
        return _cut(self.whole.data, first, self.runs.last[chosen] - first + self.length).dictionary_encode()

    def landmarks(self) -> Iterator[tuple[int, bytes, bytes, bytes]]:
        """For each bucket its landmarks in order, one bit for each that several ids share, and one for each wide one."""
        owner = self.owner[self.runs.document]
        least = np.full(len(self.codes), np.iinfo(np.int64).max)
        most = np.full(len(self.codes), np.iinfo(np.int64).min)
        np.minimum.at(least, self.code_of, owner)
        np.maximum.at(most, self.code_of, owner)
        several = least < most
        frequent = np.flatnonzero((np.bincount(self.code_of, minlength=len(self.codes)) > WIDE)[self.code_of])
        texts = self._texts(frequent)
        code = np.zeros(len(texts.dictionary), np.int64)
        code[texts.indices.to_numpy()] = self.code_of[frequent]
        wide = np.bincount(code, minlength=len(self.codes)) > WIDE
        for bucket, at in _by_bucket(self.codes >> _HIGH):
            yield (bucket, (self.codes[at] & _LOW).astype(np.uint32).tobytes(), np.packbits(several[at]).tobytes(),
                   np.packbits(wide[at]).tobytes())

    def ask(self, replies: pa.Table) -> None:
        """Collect the strings with shared landmarks, equal text once, ordered by bucket and key."""
        shared, hot = np.zeros(len(self.codes), bool), np.zeros(len(self.codes), bool)
        bits = {bucket: (a, b) for bucket, a, b in zip(*(replies[c].to_pylist() for c in ("bucket", "shared", "hot")),
                                                       strict=True)}
        for bucket, at in _by_bucket(self.codes >> _HIGH):
            shared[at], hot[at] = (_bits(x, at.stop - at.start) for x in bits[bucket])
        chosen = np.flatnonzero(shared[self.code_of])
        single = hot[self.code_of[chosen]]
        count = np.where(single, self.runs.last[chosen] - self.runs.first[chosen] + 1, 1)
        offset = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
        chosen, single = np.repeat(chosen, count), np.repeat(single, count)
        self.document = self.runs.document[chosen]
        self.first = self.runs.first[chosen] + offset
        self.strings = np.where(single, 1, self.runs.last[chosen] - self.runs.first[chosen] + 1)
        key = self.runs.landmark[chosen]
        if single.any():
            at = self.first[single]
            key[single] = mix(_hashes(self.whole.data, self.length)[at])
        pieces = _cut(self.whole.data, self.first, self.strings + self.length - 1).dictionary_encode()
        piece = pieces.indices.to_numpy()
        owner = np.full(len(pieces.dictionary), np.iinfo(np.int64).max)
        np.minimum.at(owner, piece, self.owner[self.document])
        code = np.zeros(len(owner), np.uint64)
        code[piece] = self._code(key)
        order = np.argsort(code, kind="stable")
        place = np.empty(len(order), np.int64)
        place[order] = np.arange(len(order))
        self.piece, self.piece_owner, self.piece_code = place[piece], owner[order], code[order]
        self.pieces = pieces.dictionary.take(pa.array(order))

    def questions(self) -> pa.Table:
        """For each bucket the keys, the smallest ids and the texts that it has to compare."""
        found = list(_by_bucket(self.piece_code >> _HIGH))
        keys = (self.piece_code & _LOW).astype(np.uint32)
        edges = pa.array([0, *(at.stop for _, at in found)], pa.int32())
        return pa.table({"bucket": pa.array([bucket for bucket, _ in found], pa.int64()),
                         "keys": pa.array([keys[at].tobytes() for _, at in found], pa.binary()),
                         "owners": pa.array([self.piece_owner[at].tobytes() for _, at in found], pa.binary()),
                         "texts": pa.ListArray.from_arrays(edges, self.pieces.cast(pa.binary()))})

    def repeated(self, answers: pa.Table) -> np.ndarray:
        """Whether each byte of the chunk is covered by a string that starts in a document with a smaller id."""
        strings = pc.binary_length(self.pieces).to_numpy() - self.length + 1
        offsets = np.append(0, np.cumsum(strings))
        earlier = np.zeros(offsets[-1], bool)
        bits = dict(zip(answers["bucket"].to_pylist(), answers["earlier"].to_pylist(), strict=True))
        for bucket, at in _by_bucket(self.piece_code >> _HIGH):
            low, high = offsets[at.start], offsets[at.stop]
            earlier[low:high] = _bits(bits[bucket], high - low)
        within = np.arange(self.strings.sum()) - np.repeat(np.cumsum(self.strings) - self.strings, self.strings)
        gone = (earlier[np.repeat(offsets[self.piece], self.strings) + within]
                | np.repeat(self.owner[self.document] > self.piece_owner[self.piece], self.strings))
        change = np.zeros(len(self.whole.data) + 1, np.int32)
        begins = (np.repeat(self.first, self.strings) + within)[gone]
        change[begins] += 1  # every start occurs once
        change[begins + self.length] -= 1
        return np.cumsum(change[:-1], dtype=np.int32) > 0


def _by_bucket(buckets: np.ndarray) -> Iterator[tuple[int, slice]]:
    """Each distinct value of a sorted array with its places."""
    edges = np.flatnonzero(np.append(True, buckets[1:] != buckets[:-1])[:len(buckets)])
    for start, stop in zip(edges.tolist(), [*edges[1:].tolist(), len(buckets)], strict=len(edges) > 0):
        yield int(buckets[start]), slice(start, stop)


def _bits(packed: bytes, count: int) -> np.ndarray:
    return np.unpackbits(np.frombuffer(packed, np.uint8), count=count).astype(bool)


def _shared_landmarks(table: pa.Table) -> pa.Table:
    """For each chunk's landmarks in one bucket: whether several ids hold them, and whether very many chunks find them wide."""
    keys = [np.frombuffer(x, np.uint32) for x in table["keys"].to_pylist()]
    several, wide = (np.concatenate([_bits(x, len(k)) for x, k in zip(table[c].to_pylist(), keys, strict=True)])
                     for c in ("several", "wide"))
    values, place, count = np.unique(np.concatenate(keys), return_inverse=True, return_counts=True)
    shared = count > 1
    shared[place[several]] = True
    hot = np.bincount(place[wide], minlength=len(values)) > HOT_CHUNKS
    ends = np.cumsum([len(k) for k in keys])[:-1]
    packed = [[np.packbits(x).tobytes() for x in np.split(flags[place], ends)] for flags in (shared, hot)]
    return pa.table({"bucket": table["bucket"], "chunk": table["chunk"], "shared": packed[0], "hot": packed[1]})


def first_owners(pieces: pa.Array, owner: np.ndarray, length: int) -> np.ndarray:
    """For every string of ``length`` bytes in distinct ``pieces``, the smallest owner of a piece that holds it."""
    sizes = pc.binary_length(pieces).to_numpy()
    data = np.frombuffer(pieces.buffers()[2], np.uint8)
    offsets = np.frombuffer(pieces.buffers()[1], np.int64)[pieces.offset:pieces.offset + len(pieces) + 1]
    begins = np.append(0, np.cumsum(sizes + 1))
    text = np.full(begins[-1] + 1, 257, np.int16)  # ends every piece
    text[-1] = 0
    inside = np.arange(sizes.sum()) + np.repeat(np.arange(len(sizes)), sizes)
    text[inside] = data[offsets[0]:offsets[-1]].astype(np.int16) + 1
    strings = sizes - length + 1
    starts = np.arange(strings.sum()) + np.repeat(begins[:-1] - (np.cumsum(strings) - strings), strings)
    number = np.full(len(text), -1, np.int32)
    number[starts] = np.arange(len(starts))

    array = suffix_array(text)
    shares = common_prefixes(text, array)
    ordered = number[array]
    chosen = ordered >= 0  # equal strings are neighbours, with no other suffix between them
    ordered, new = ordered[chosen], (shares < length)[chosen]
    group = np.cumsum(new) - 1
    first = np.minimum.reduceat(np.repeat(owner, strings)[ordered], np.flatnonzero(new))
    out = np.empty(len(ordered), np.int64)
    out[ordered] = first[group]
    return out


def _compare(table: pa.Table, length: int) -> pa.Table:
    """For each chunk's texts in one bucket: one bit per string, whether a smaller id than the chunk's holds it."""
    sent = [len(x) // 4 for x in table["keys"].to_pylist()]
    keys = np.frombuffer(b"".join(table["keys"].to_pylist()), np.uint32)
    owner = np.frombuffer(b"".join(table["owners"].to_pylist()), np.int64)
    texts = table["texts"].combine_chunks().flatten().cast(pa.large_binary()).dictionary_encode()
    piece = texts.indices.to_numpy()
    count = len(texts.dictionary)
    least, key = np.full(count, np.iinfo(np.int64).max), np.zeros(count, np.uint32)
    np.minimum.at(least, piece, owner)
    key[piece] = keys
    strings = pc.binary_length(texts.dictionary).to_numpy() - length + 1
    offsets = np.append(0, np.cumsum(strings))
    first = np.repeat(least, strings)
    # A text that is the only one with its key has been merged with all its equals; the others are sorted,
    # in shards of about equal size that never part equal keys.
    _, same, texts_of_key = np.unique(key, return_inverse=True, return_counts=True)
    order = np.flatnonzero(texts_of_key[same] > 1)
    order = order[np.argsort(key[order], kind="stable")]
    total = np.cumsum(strings[order] + length)
    borders = np.flatnonzero(np.append(True, key[order][1:] != key[order][:-1])[:len(order)])
    shard = (total[borders] - 1) // SHARD_BYTES
    starts = borders[np.append(True, shard[1:] != shard[:-1])[:len(borders)]]
    for at in np.split(order, starts[1:]) if len(order) else []:
        own = strings[at]
        first[np.arange(own.sum()) + np.repeat(offsets[at] - (np.cumsum(own) - own), own)] = first_owners(
            texts.dictionary.take(pa.array(at)), least[at], length)
    own = strings[piece]
    within = np.arange(own.sum()) - np.repeat(np.cumsum(own) - own, own)
    earlier = first[np.repeat(offsets[piece], own) + within] < np.repeat(owner, own)
    ends = np.append(0, np.cumsum(own))[np.cumsum(sent)[:-1]]
    bits = [np.packbits(x).tobytes() for x in np.split(earlier, ends)]
    return pa.table({"bucket": table["bucket"], "chunk": table["chunk"], "earlier": bits})


def _in_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number the documents' chunks, so that none is much larger than CHUNK_BYTES."""
    first, total = TaskContext.get().partitionId() << 32, 0
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch["text"]), 0).to_numpy(zero_copy_only=False).astype(np.int64)
        before = total + np.cumsum(sizes) - sizes
        total += int(sizes.sum())
        yield pa.record_batch([pa.array(first + before // CHUNK_BYTES), *batch.columns, pa.array(sizes)],
                              ["chunk", "doc_id", "text", "size"])


RESULT = "doc_id long, n_bytes long, removed array<struct<start:long,end:long>>, kept binary"


def _without(chunk: DocumentChunk, gone: np.ndarray) -> pa.Table:
    """The columns of RESULT for each document, without the bytes that are ``gone``."""
    starts, ends = chunk.whole.starts, chunk.whole.ends
    kept = np.append(0, np.cumsum(~gone, dtype=np.int32))
    text = pa.Array.from_buffers(pa.large_binary(), len(starts), [
        None, pa.py_buffer(np.append(0, kept[ends]).astype(np.int64)), pa.py_buffer(chunk.whole.data[~gone])])
    filled = starts[ends > starts]
    opens, closes = gone.copy(), gone.copy()
    opens[1:] &= ~gone[:-1]
    opens[filled] = gone[filled]
    closes[:-1] &= ~gone[1:]
    closes[filled[1:] - 1] = gone[filled[1:] - 1]
    begin, end = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    bounds = np.append(np.searchsorted(begin, starts), len(begin)).astype(np.int32)
    shift = np.repeat(starts, np.diff(bounds))
    spans = pa.StructArray.from_arrays([pa.array(begin - shift), pa.array(end - shift)], ["start", "end"])
    return pa.table({"doc_id": chunk.ids, "n_bytes": pa.array(ends - starts),
                     "removed": pa.ListArray.from_arrays(pa.array(bounds), spans), "kept": text.cast(pa.binary())})


def remove_repeats(docs: DataFrame, scratch: Scratch, length: int = 50, text: str = "text",
                   key: str = "doc_id") -> DataFrame:
    """Every document without the bytes that repeat an earlier document, and where they were.

    A byte goes if a string of ``length`` bytes over it, within its document, also starts in
    a document with a smaller id.  All strings are judged on the texts as given.  ``removed``
    lists the spans that went, in bytes; ``kept`` is what remains, as bytes, since a span can
    begin or end within a character.

    NULL texts read as empty.  Documents without an id stay whole, and nothing is removed for
    their sake.  Rows that share an id are one document in this respect: they don't
    remove each other's text.  An empty table gives no rows.  The result reads tables in ``scratch``.
    """
    spark = docs.sparkSession
    groups = int(spark.conf.get("spark.sql.shuffle.partitions"))
    plain = docs.select(F.col(key).cast("long").alias("doc_id"), F.col(text).cast("string").alias("text"))
    # Stored by chunk, so that three steps can group by chunk without moving the texts again.
    stored = scratch.save_by(plain.mapInArrow(_in_chunks, "chunk long, doc_id long, text string, size long"),
                             "chunk", groups)
    size = stored.agg(F.coalesce(F.sum("size"), F.lit(0))).first()[0]
    buckets = max(groups, -(-size // BUCKET_BYTES))
    by_chunk = stored.select("chunk", "doc_id", "text").groupBy("chunk")

    def landmarks(table: pa.Table) -> pa.Table:
        found = list(DocumentChunk(table, length, buckets).landmarks())
        bucket, *packed = zip(*found, strict=True) if found else ([], [], [], [])
        return pa.table({"bucket": pa.array(bucket, pa.int64()), "chunk": pa.array([table["chunk"][0].as_py()] * len(found),
                         pa.int64()), **{name: pa.array(bits, pa.binary()) for name, bits in
                                         zip(("keys", "several", "wide"), packed, strict=True)}})

    def questions(table: pa.Table, replies: pa.Table) -> pa.Table:
        chunk = DocumentChunk(table, length, buckets)
        chunk.ask(replies)
        found = chunk.questions()
        return found.add_column(1, "chunk", pa.array([table["chunk"][0].as_py()] * len(found), pa.int64()))

    def remaining(table: pa.Table, answers: pa.Table) -> pa.Table:
        chunk = DocumentChunk(table, length, buckets)
        shared = answers.filter(pc.is_valid(answers["shared"]))
        chunk.ask(shared)
        return _without(chunk, chunk.repeated(answers.filter(pc.is_valid(answers["earlier"]))))

    found = by_chunk.applyInArrow(landmarks, "bucket long, chunk long, keys binary, several binary, wide binary")
    replies = scratch.save(found.groupBy("bucket").applyInArrow(
        _shared_landmarks, "bucket long, chunk long, shared binary, hot binary"))
    asked = by_chunk.cogroup(replies.groupBy("chunk")).applyInArrow(
        questions, "bucket long, chunk long, keys binary, owners binary, texts array<binary>")
    answers = scratch.save(asked.groupBy("bucket").applyInArrow(
        lambda table: _compare(table, length), "bucket long, chunk long, earlier binary"))
    both = replies.unionByName(answers, allowMissingColumns=True)
    return by_chunk.cogroup(both.groupBy("chunk")).applyInArrow(remaining, RESULT)
