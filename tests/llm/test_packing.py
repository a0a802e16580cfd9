import os
import zlib
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from shelfprice.llm.packing import CAPACITY, END_ID, RANKS, cut, encode, load_encoding, pack_documents

from .data import SCHEMA, odd_documents, words


def test_cut_covers_every_length():
    for length in range(1, 3 * CAPACITY):
        pieces = cut(length)
        assert sum(n for n, _ in pieces) == length
        assert all(n * fits <= CAPACITY for n, fits in pieces)


def test_end_of_text_marks_are_one_id():
    folder = os.environ["TOKENIZER_DIR"]
    tokenizer = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    encoding = load_encoding(os.path.join(folder, RANKS))
    for text in ("one  <|endoftext|>  two", "<|endoftext|><|endoftext|>\n", "a<|endoftext|>b <|endoftext|", ""):
        assert encode(encoding, text) == tokenizer.encode(text, add_special_tokens=False).ids


def _check(docs, pieces):
    """Every id of every document lies in one piece, and sequences have no gaps."""
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    wanted = sorted((r.doc_id or -1, zlib.crc32(np.array(
        [*tokenizer.encode(r.text or "", add_special_tokens=False).ids, END_ID], "<u4"))) for r in docs.collect())
    rows = pieces.collect()
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for r in rows:
        by_doc[r.doc_id or -1].append(r)
        by_sequence[r.sequence_id].append(r)
        assert r.ids_crc32 == zlib.crc32(np.array(r.ids, "<u4")) and len(r.ids) == r.length
    for doc_id, checksum in wanted:
        ids, at = [], 0
        while at < by_doc[doc_id][0].doc_tokens:
            part = next(r for r in by_doc[doc_id] if r.start == at)
            ids += part.ids
            at += part.length
        assert zlib.crc32(np.array(ids, "<u4")) == checksum
    for placed in by_sequence.values():
        at = 0
        for r in sorted(placed, key=lambda r: r.offset):
            assert r.offset == at
            at += r.length
        assert at <= CAPACITY
    return sum(r.length for r in rows) / CAPACITY / len(by_sequence)


def test_round_trip_with_little_padding(spark):
    docs = spark.createDataFrame([(i, " ".join(words(i, 20 + 9 * i)), "en", "a", 1) for i in range(150)], SCHEMA)
    assert _check(docs, pack_documents(docs, keep_ids=True)) > 0.97


def test_odd_rows(spark):
    docs = odd_documents(spark)
    pieces = pack_documents(docs, keep_ids=True)
    assert pieces.filter("doc_id = 2").count() == 1
    _check(docs.distinct(), pack_documents(docs.distinct(), keep_ids=True))
    assert pack_documents(docs.limit(0)).count() == 0
