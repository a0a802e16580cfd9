"""How the tokens of two tokenizers line up, document by document and over the corpus.

Both tokenizers cut the same bytes, so each token is known by the byte at which
it ends, and lining them up means merging two rising lists of ends.  The merge is
cut by its diagonals: after ``d`` steps of the merge, a binary search tells how many
ends came from the first list, so pieces of equal work start and stop at known
places and need nothing from each other.  Every end in a piece closes one overlap
of a token with a token.  Ends that both lists have cut the text into groups, and
a group that runs over the edge of a piece is stitched from both sides.

Words are encoded once per chunk of text: neither tokenizer has a token that
reaches from a visible character over a following blank, so what lies between such
places is encoded on its own with the same result.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .packing import RANKS, load_encoding
from .storage import Scratch
from .text import chunks

PIECES = "piece_bpe_32k.model"
CHUNK_BYTES = 600_000
PIECE_STEPS = 1 << 16
WORD_END = r"([^\s\v\x{85}\p{Z}]) "  # a visible character and the blank after it
MARK = "\0"


class TokenTable:
    """The bytes of every token of one tokenizer, and its ids as text in two forms: within a list and at its end."""

    def __init__(self, tokens: list[bytes], last: str):
        self.tokens = tokens
        self.lengths = np.array([len(token) for token in tokens], np.int32)
        self.names = np.array([f"{i}{end}" for end in (",", last) for i in range(len(tokens))], object)

    def spells(self, ids: list[int], text: bytes) -> bool:
        return b"".join(map(self.tokens.__getitem__, ids)) == text


class TokenizerPair:
    """A byte-level BPE (A) and a piece model with byte fallback (B), read from a folder."""

    def __init__(self, folder: str):
        self.bytes_bpe = load_encoding(os.path.join(folder, RANKS))
        self.pieces = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, PIECES))
        self.a = TokenTable([self.bytes_bpe.decode_single_token_bytes(i) for i in range(self.bytes_bpe.n_vocab)], "|")
        names = [self.pieces.id_to_piece(i) for i in range(self.pieces.get_piece_size())]
        self.b = TokenTable([bytes([int(name[3:5], 16)]) if self.pieces.is_byte(i) else name.replace("▁", " ").encode()
                             for i, name in enumerate(names)], ";")

    def encode(self, words: list[str]) -> tuple[list[list[int]], list[list[int]], np.ndarray]:
        """The ids of a blank and each word by A and by B, and whether both spell exactly these bytes."""
        a = [self.bytes_bpe.encode_ordinary(" " + word) for word in words]
        b = self.pieces.encode(words, num_threads=1)
        blank = [self.pieces.piece_to_id("▁")]
        b = [ids if word else blank for ids, word in zip(b, words, strict=True)]
        same = [self.a.spells(x, text) and self.b.spells(y, text)
                for x, y, text in zip(a, b, ((" " + word).encode() for word in words), strict=True)]
        return a, b, np.array(same, bool)


@lru_cache(maxsize=1)
def load_pair(folder: str) -> TokenizerPair:
    return TokenizerPair(folder)


def split_words(texts: pa.Array) -> tuple[list[str], np.ndarray, np.ndarray]:
    """The distinct words of all texts, the word at each place, and where each text begins (one more at the end).

    A text without words has none; one that holds the mark used for cutting is one word.
    """
    marked = pc.split_pattern(pc.replace_substring_regex(texts, WORD_END, r"\1" + MARK), MARK)
    if pc.any(pc.match_substring(texts, MARK)).as_py():
        marked = pa.array([[text] if MARK in text else words for text, words in
                           zip(texts.to_pylist(), marked.to_pylist(), strict=True)], pa.list_(texts.type))
    words = marked.flatten().dictionary_encode()
    bounds = np.append(0, np.cumsum(pc.list_value_length(marked).to_numpy(zero_copy_only=False)))
    return words.dictionary.to_pylist(), words.indices.to_numpy(), bounds.astype(np.int64)


def merge_path(a: np.ndarray, b: np.ndarray, diagonals: np.ndarray) -> np.ndarray:
    """How many of ``a`` are among the first ``diagonals`` items of both sorted lists merged; ``a`` goes first in ties."""
    low, high = np.maximum(0, diagonals - len(b)), np.minimum(diagonals, len(a))
    while (low < high).any():
        open_ = low < high
        middle = (low + high) // 2
        before = np.zeros(len(low), bool)
        before[open_] = a[middle[open_]] <= b[(diagonals - middle - 1)[open_]]
        low, high = np.where(open_ & before, middle + 1, low), np.where(open_ & ~before, middle, high)
    return low


def overlaps(a: np.ndarray, b: np.ndarray, steps: int = PIECE_STEPS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Every overlap of tokens that end at bytes ``a`` and ``b``: both tokens' places, and whether both end there."""
    diagonals = np.append(np.arange(0, len(a) + len(b), steps), len(a) + len(b))
    edges_a = merge_path(a, b, diagonals)
    edges_b = diagonals - edges_a
    found = []
    for a0, a1, b0, b1 in zip(edges_a, edges_a[1:], edges_b, edges_b[1:], strict=False):
        ends_a, ends_b = a[a0:a1], b[b0:b1]
        partner_b = b0 + np.searchsorted(ends_b, ends_a)
        partner_a = a0 + np.searchsorted(ends_a, ends_b)
        # An end of b that a shares was closed by a, in this piece or as the last step of the one before.
        shared = a[np.minimum(partner_a, len(a) - 1)] == ends_b
        if a0 and b1 > b0:
            shared[0] |= a[a0 - 1] == ends_b[0]
        own = np.flatnonzero(~shared)
        place_a = np.append(np.arange(a0, a1), partner_a[own])
        place_b = np.append(partner_b, b0 + own)
        order = np.argsort(np.append(ends_a, ends_b[own]), kind="stable")
        found.append((place_a[order], place_b[order]))
    place_a, place_b = map(np.concatenate, zip(*found, strict=True))
    return place_a, place_b, a[place_a] == b[place_b]


def gather(lists: list[list[int]], at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The lists at these places one after the other, and the length of each."""
    lengths = np.array([len(ids) for ids in lists], np.int64)
    flat = np.array([i for ids in lists for i in ids], np.int32)
    first = (np.cumsum(lengths) - lengths)[at]
    lengths = lengths[at]
    shift = np.repeat(first - (np.cumsum(lengths) - lengths), lengths)
    return flat[np.arange(len(shift)) + shift], lengths


ALIGNED = ("doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, "
           "pairs array<long>, times array<int>")


def align_chunk(tokenizers: TokenizerPair, texts: pa.Array) -> list[tuple]:
    """The columns of ALIGNED after the id, for each text."""
    words, at, bounds = split_words(texts)
    lists_a, lists_b, same = tokenizers.encode(words)
    wrong = np.append(0, np.cumsum(~same[at]))
    usable = (wrong[bounds[1:]] == wrong[bounds[:-1]]) & (pc.binary_length(texts).to_numpy(zero_copy_only=False) > 0)
    out = [(0, 0, 0, 0, "", [], [])] * len(texts)
    documents = np.flatnonzero(usable)
    if not len(documents):
        return out
    at = at[np.repeat(usable, np.diff(bounds))]
    word_bounds = np.append(0, np.cumsum(np.diff(bounds)[documents]))

    def tokens(lists: list[list[int]], table: TokenTable) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        ids, lengths = gather(lists, at)
        return ids, np.cumsum(table.lengths[ids], dtype=np.int64), np.append(0, np.cumsum(lengths))[word_bounds]

    a, ends_a, first_a = tokens(lists_a, tokenizers.a)
    b, ends_b, first_b = tokens(lists_b, tokenizers.b)
    link_a, link_b, closes = overlaps(ends_a, ends_b)
    last_a, last_b = link_a[closes], link_b[closes]  # the tokens that close each group

    # The groups as text: within each group the ids of A, then those of B.
    text = np.empty(len(a) + len(b), object)
    place, closing = np.arange(len(a)), np.zeros(len(a), np.int64)
    closing[last_a] = len(tokenizers.a.tokens)
    text[place + np.append(0, last_b + 1)[np.searchsorted(last_a, place)]] = tokenizers.a.names[a + closing]
    place, closing = np.arange(len(b)), np.zeros(len(b), np.int64)
    closing[last_b] = len(tokenizers.b.tokens)
    text[place + last_a[np.searchsorted(last_b, place)] + 1] = tokenizers.b.names[b + closing]
    text = text.tolist()

    links = a[link_a].astype(np.int64) << 32 | b[link_b]
    first_link, first_group = np.searchsorted(link_a, first_a), np.searchsorted(last_a, first_a)
    for i, document in enumerate(documents):
        groups = "".join(text[first_a[i] + first_b[i]:first_a[i + 1] + first_b[i + 1]])[:-1]
        pairs, times = np.unique(links[first_link[i]:first_link[i + 1]], return_counts=True)
        out[document] = (first_a[i + 1] - first_a[i], first_b[i + 1] - first_b[i], first_group[i + 1] - first_group[i],
                         first_link[i + 1] - first_link[i], hashlib.sha256(groups.encode()).hexdigest(), pairs, times)
    return out


GROUP_BYTES = 32_000_000  # text of the documents whose counts are looked up together
RESULT = ("doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, "
          "groups_sha256 string")


def _align(batches: Iterator[pa.RecordBatch], folder: str) -> Iterator[pa.RecordBatch]:
    tokenizers = load_pair(folder)
    types = [pa.int64()] * 5 + [pa.string(), pa.list_(pa.int64()), pa.list_(pa.int32())]
    names = ["part", *(column.split()[0] for column in ALIGNED.split(", "))]
    first, done = TaskContext.get().partitionId() << 32, 0
    for batch in batches:
        texts = pc.fill_null(batch.column(1).cast(pa.large_string()), "")
        for chunk in chunks(texts, CHUNK_BYTES):
            part = pa.array([first + done // GROUP_BYTES] * chunk.documents, pa.int64())
            done += len(chunk.data)
            ids = batch.column(0).slice(chunk.first, chunk.documents)
            columns = zip(*align_chunk(tokenizers, texts.slice(chunk.first, chunk.documents)), strict=True)
            yield pa.record_batch([part, ids, *(pa.array(x, t) for x, t in zip(columns, types[1:], strict=True))], names)


def _add_counts(table: pa.Table, counts: pa.Table) -> pa.Table:
    """The columns of RESULT from those of ALIGNED and the counts of all their pairs."""
    counts = counts.sort_by("pair")
    pairs, times = (table[c].combine_chunks() for c in ("pairs", "times"))
    bounds = np.append(0, np.cumsum(pc.list_value_length(pairs).to_numpy(zero_copy_only=False)))
    at = np.searchsorted(counts["pair"].to_numpy(), pairs.flatten().to_numpy())
    times = times.flatten().to_numpy().astype(np.int64)
    for name, weight in (("n_best", "best"), ("count_sum", "count")):
        total = np.append(0, np.cumsum(times * counts[weight].to_numpy().astype(np.int64)[at]))[bounds]
        table = table.append_column(name, pa.array(np.diff(total)))
    return table.select([column.split()[0] for column in RESULT.split(", ")])


def align_tokenizers(docs: DataFrame, text: str = "text", key: str = "doc_id",
                     tokenizer_dir: str | None = None) -> DataFrame:
    """How the tokens of a byte-level BPE (A) and a piece model (B) line up in each document.

    Both encode a blank and the text, without special tokens.  Groups are the
    shortest runs of bytes that begin and end with tokens of both; ``groups_sha256``
    is the digest of ``a1,a2|b1;a3|b2,b3``.  A link is an overlap of one token of A
    with one of B.  The count of a pair of ids is the number of rows in which it is
    linked; ``count_sum`` adds up the counts of a document's links, and ``n_best`` is
    the number of links whose count no other pair with the same id of A exceeds.

    Texts that are NULL, empty or not spelt exactly by both tokenizers have no
    tokens: zeros and an empty digest.  Repeated rows each count, and a NULL id stays
    NULL.  An empty table gives no rows.  ``tokenizer_dir`` holds the vocabularies on
    every machine; it defaults to the environment's TOKENIZER_DIR.

    Documents are stored in parts of a bounded size, and each part looks up every pair
    once, however many of its documents link it.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    spark = docs.sparkSession
    plain = docs.select(F.col(key).cast("long").alias("doc_id"), F.col(text).cast("string").alias("text"))
    with Scratch(spark, "alignment") as scratch:
        aligned = scratch.save_by(plain.mapInArrow(lambda batches: _align(batches, folder), f"part long, {ALIGNED}"),
                                  "part", int(spark.conf.get("spark.sql.shuffle.partitions")))
        pairs = aligned.select("part", F.explode("pairs").alias("pair"))
        same_a = Window.partitionBy(F.shiftright("pair", 32))
        # Written, so that Spark knows the size and broadcasts the counts only while they are small.
        counts = scratch.save(pairs.groupBy("pair").count()
                              .withColumn("best", (F.col("count") == F.max("count").over(same_a)).cast("int")))
        wanted = pairs.distinct().join(counts, "pair").withColumnRenamed("part", "of")
        return aligned.groupBy("part").cogroup(wanted.groupBy("of")).applyInArrow(_add_counts, RESULT).checkpoint()
