"""Suffix arrays compared with sorting, and removed passages with a search of every string."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfprice.llm import repeated_passages
from shelfprice.llm.repeated_passages import remove_repeats
from shelfprice.llm.storage import Scratch
from shelfprice.llm.suffix_array import common_prefixes, suffix_array

from .data import SCHEMA, odd_documents, words


@pytest.mark.parametrize("short", [0, 1 << 18])
def test_suffixes_are_sorted_and_their_prefixes_measured(monkeypatch, short):
    monkeypatch.setattr("shelfprice.llm.suffix_array.SHORT", short)
    rng = np.random.default_rng(1)
    for i in range(600):
        part = rng.integers(1, rng.integers(2, 7), rng.integers(0, 50))
        text = np.append(np.tile(part, 1 + i % 3), 0).astype(np.int16)
        plain = text.tolist()
        order = sorted(range(len(plain)), key=lambda at: plain[at:])
        array = suffix_array(text)
        assert array.tolist() == order
        shares = [0]
        for a, b in zip(order, order[1:], strict=False):
            same = 0
            while plain[a + same] == plain[b + same]:
                same += 1
            shares.append(same)
        assert common_prefixes(text, array).tolist() == shares


def brute_force(rows, length):
    first = {}
    texts = [(doc, (text or "").encode()) for doc, text, *_ in rows]
    for doc, text in texts:
        for at in range(len(text) - length + 1 if doc is not None else 0):
            string = text[at:at + length]
            first[string] = min(doc, first.get(string, doc))
    out = []
    for doc, text in texts:
        gone = [False] * len(text)
        for at in range(len(text) - length + 1 if doc is not None else 0):
            if first[text[at:at + length]] < doc:
                gone[at:at + length] = [True] * length
        spans = [at for at in range(len(text) + 1)
                 if (at < len(text) and gone[at]) != (at > 0 and gone[at - 1])]
        out.append((doc, len(text), list(zip(spans[::2], spans[1::2], strict=True)),
                    bytes(b for b, g in zip(text, gone, strict=True) if not g)))
    return sorted(out, key=str)


def found(spark, docs, length=50):
    with Scratch(spark, "repeats") as scratch:
        rows = remove_repeats(docs, scratch, length).collect()
    return sorted([(r.doc_id, r.n_bytes, [tuple(s) for s in r.removed], bytes(r.kept)) for r in rows], key=str)


@pytest.mark.parametrize("hot_chunks", [64, 1, 0])
def test_equals_a_search_of_every_string(spark, monkeypatch, hot_chunks):
    monkeypatch.setattr(repeated_passages, "WIDE", hot_chunks)
    monkeypatch.setattr(repeated_passages, "HOT_CHUNKS", hot_chunks)
    draw = random.Random(5)
    passages = [" ".join(words(seed, 12)) for seed in range(4)] + ["ab" * 60, "é" * 40, "x" * 49]
    rows = []
    for doc in range(120):
        parts = [" ".join(words(1000 + doc * 7 + i, draw.randint(0, 15))) for i in range(3)]
        rows.append((doc - 5, parts[0] + draw.choice(passages) + parts[1] + draw.choice(passages) + parts[2], "en", "a", 1))
    rows += [(200 + i, rows[i][1], None, None, None) for i in range(10)]  # exact copies
    rows += [rows[3], (7, rows[8][1], "en", "b", 0)]  # a repeated row, and an id used twice
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    result = found(spark, docs)
    assert result == brute_force(rows, 50)
    assert sum(bool(row[2]) for row in result) > 60


def test_odd_documents_and_clashing_names(spark):
    docs = odd_documents(spark)
    rows = [tuple(r) for r in docs.collect()]
    assert found(spark, docs.withColumn("chunk", F.lit("x")).withColumn("bucket", F.lit(1))) == brute_force(rows, 50)


def test_empty_table(spark):
    assert found(spark, spark.createDataFrame([], SCHEMA)) == []
