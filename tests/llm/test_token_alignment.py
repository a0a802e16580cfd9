"""Aligned tokens compared with a plain alignment of whole texts by the tokenizers' own libraries."""

import hashlib
import os
from collections import Counter

import numpy as np
import pyarrow as pa
import sentencepiece
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from shelfprice.llm import token_alignment
from shelfprice.llm.token_alignment import align_chunk, align_tokenizers, load_pair, merge_path, overlaps

FOLDER = os.environ["TOKENIZER_DIR"]
# Made up to hold every kind of blank, mark and special string.
TEXTS = ["Plain words, and it's fine.", "", None, " leading and trailing ", "two  blanks   three\n\n  lines\r\n\tend",
         "one ▁ sign of the piece model", "<s> text <|endoftext|> more</s> <0x0A>", "café über naïve 你好 \U0001f600",
         "wide　 blank  here\x85 and\x0b there\x1c x", "nul\0 byte here", " ", "  ", "\n", "a", "Plain words, and it's fine.",
         "1234567 89.5 -- ::: ;;", "word " * 3000, "x" * 5000, "ﬁ ligature ａ", "é combining ​ zero"]


def plain_alignment(texts):
    a_model = Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json"))
    a_model.encode_special_tokens = True
    b_model = sentencepiece.SentencePieceProcessor(model_file=os.path.join(FOLDER, "piece_bpe_32k.model"))
    visible = sorted(ByteLevel.alphabet())
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]  # bytes that stand for themselves
    others = [i for i in range(256) if i not in shown]
    decode = {chr(i): i for i in shown} | {chr(256 + n): i for n, i in enumerate(others)}
    assert sorted(decode) == visible
    rows, counts = [], Counter()
    for text in texts:
        wanted = (" " + (text or "")).encode()
        a, b = a_model.encode(" " + (text or ""), add_special_tokens=False).ids, b_model.encode(text or "")
        a_bytes = [bytes(decode[c] for c in a_model.id_to_token(i)) for i in a]
        b_bytes = [bytes([int(b_model.id_to_piece(i)[3:5], 16)]) if b_model.is_byte(i)
                   else b_model.id_to_piece(i).replace("▁", " ").encode() for i in b]
        if not text or b"".join(a_bytes) != wanted or b"".join(b_bytes) != wanted:
            rows.append(None)
            continue
        owners = [[i for i, token in enumerate(tokens) for _ in token] for tokens in (a_bytes, b_bytes)]
        links = sorted(set(zip(*owners, strict=True)))
        ends = [set(np.cumsum([len(token) for token in tokens]).tolist()) for tokens in (a_bytes, b_bytes)]
        groups, start = [], 0
        for end in sorted(ends[0] & ends[1]):
            parts = [list(dict.fromkeys(owner[start:end])) for owner in owners]
            groups.append("|".join(",".join(str(ids[i]) for i in part) for ids, part in zip((a, b), parts, strict=True)))
            start = end
        rows.append((len(a), len(b), groups, [(a[i], b[j]) for i, j in links]))
        counts.update(set(rows[-1][3]))
    best = Counter()
    for (a_id, _), n in counts.items():
        best[a_id] = max(best[a_id], n)
    return [(0, 0, 0, 0, 0, 0, "") if row is None else
            (row[0], row[1], len(row[2]), len(row[3]), sum(counts[link] == best[link[0]] for link in row[3]),
             sum(counts[link] for link in row[3]), hashlib.sha256(";".join(row[2]).encode()).hexdigest()) for row in rows]


def test_equals_plain_alignment(spark):
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")
    found = {row[0]: tuple(row)[1:] for row in align_tokenizers(docs).collect()}
    expected = plain_alignment(TEXTS)
    assert sum(row[0] > 0 for row in expected) > 12
    assert [found[i] for i in range(len(TEXTS))] == expected


def test_random_texts_in_small_pieces(monkeypatch):
    monkeypatch.setattr(token_alignment.overlaps, "__defaults__", (7,))
    rng = np.random.default_rng(8)
    letters = list("aeiou tn \n .,'é你\r 　<>0x9") + ["ing", " the", "'ll", "́"]
    texts = ["".join(rng.choice(letters, rng.integers(1, 60))) for _ in range(1500)]
    found = align_chunk(load_pair(FOLDER), pa.array(texts, pa.large_string()))
    expected = plain_alignment(texts)
    assert [row[:5] for row in found] == [(*row[:4], row[6]) for row in expected]


def test_merge_path_splits_the_merge():
    rng = np.random.default_rng(9)
    for _ in range(200):
        a, b = (np.unique(rng.integers(1, 40, rng.integers(1, 25))) for _ in range(2))
        a, b = np.append(a, 40), np.append(b, 40)
        merged = sorted([(end, 0) for end in a] + [(end, 1) for end in b])
        taken = merge_path(a, b, np.arange(len(merged) + 1))
        assert taken.tolist() == [sum(side == 0 for _, side in merged[:d]) for d in range(len(merged) + 1)]
        links = [list(map(tuple, np.transpose(overlaps(a, b, steps)))) for steps in (1, 3, 1000)]
        assert links[0] == links[1] == links[2] and len(links[0]) == len({*a.tolist(), *b.tolist()})


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, row string, pairs int")
    assert align_tokenizers(docs).count() == 0
