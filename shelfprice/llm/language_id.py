"""Language identification that treats every document as a mixture of languages.

Each language has a model of byte trigrams.  A document's words get their
likelihood in every language, and expectation-maximisation finds the proportions
in which the languages make up the text.  Sets of one, two and more languages
are tried, the strongest first; a further language is kept only if it raises the
log-likelihood by more than a penalty that grows with the logarithm of the
length, as the Bayesian information criterion asks.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .labelled import labelled_sample
from .storage import schema_with, unused_name
from .text import Chunk, chunks

SAMPLE_PER_LANGUAGE = 2_000
TABLE_BITS = 18
PASSES = 8
PENALTY = 1.0
UNDETERMINED = "und"
LANGUAGE_TYPE = "struct<name:string,share:double,all:array<string>>"

# ASCII other than letters separates words; all bytes of other scripts belong to them.
_NO_LETTER = np.array([i < 128 and not chr(i).isalpha() for i in range(256)])
_FOLD = np.array([0 if _NO_LETTER[i] else i + 32 if i < 91 else i for i in range(256)], np.uint32)


def _trigrams(chunk: Chunk) -> np.ndarray:
    """The table place of the trigram around every byte; blanks stand outside the chunk's ends."""
    folded = np.concatenate([[0], _FOLD[chunk.data], [0]]).astype(np.uint32)
    code = (folded[:-2] << 16) | (folded[1:-1] << 8) | folded[2:]
    return (code * np.uint32(2654435761)) >> np.uint32(32 - TABLE_BITS)


def _fit_shares(chance: np.ndarray, first: np.ndarray, share: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expectation-maximisation from ``share``: each document's proportions and log-likelihood, less a constant.

    ``chance`` has a row for each word and ``first`` each document's first row.
    """
    length = np.diff(np.append(first, len(chance)))
    share = share.astype(np.float32)
    for _ in range(PASSES):
        part = chance * np.repeat(share, length, axis=0)
        part /= np.maximum(part.sum(1), 1e-30)[:, None]
        share = np.add.reduceat(part, first) / length[:, None].astype(np.float32)
    whole = np.einsum("ij,ij->i", chance, np.repeat(share, length, axis=0))
    return share, np.add.reduceat(np.log(np.maximum(whole, 1e-30), dtype=np.float64), first)


def _log_likelihood(chance: np.ndarray, first: np.ndarray, share: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each document's log-likelihood at ``share``, less a constant, and a bound for that at any other proportions.

    By Jensen's inequality no proportions gain more than the document's length
    times the logarithm of the largest mean ratio of a language's chance to the
    mixture's.
    """
    length = np.diff(np.append(first, len(chance)))
    whole = np.maximum(np.einsum("ij,ij->i", chance, np.repeat(share, length, axis=0)), 1e-30)
    likelihood = np.add.reduceat(np.log(whole, dtype=np.float64), first)
    ratio = np.add.reduceat((chance + np.float32(1e-30)) / whole[:, None], first, dtype=np.float64)
    return likelihood, likelihood + length * np.log(ratio.max(1) / length)


@dataclass
class LanguageModel:
    """Languages and the log-likelihood of each trigram in each of them."""

    languages: list[str]
    likelihood: np.ndarray

    def mixtures(self, chunk: Chunk) -> np.ndarray:
        """Each document's language proportions; rows of documents without words are zero."""
        starts, ends, bounds = chunk.words(_NO_LETTER)
        count = np.diff(bounds)
        shares = np.zeros((len(count), len(self.languages)))
        filled = np.flatnonzero(count)
        if not len(filled):
            return shares
        sums = np.zeros((len(chunk.data) + 1, len(self.languages)))
        np.cumsum(self.likelihood[_trigrams(chunk)], axis=0, out=sums[1:])
        words = sums[ends] - sums[starts]
        best = words.max(1)
        chance = np.exp(words - best[:, None]).astype(np.float32)
        first, length = bounds[:-1][filled], count[filled]
        full, _ = _fit_shares(chance, first, np.full((len(filled), len(self.languages)), 1 / len(self.languages)))
        order = np.argsort(np.argsort(-full, axis=1, kind="stable"), axis=1)
        chosen = (order == 0).astype(np.float32)
        # Only where some mixture could outweigh the penalty of a second language are sets compared.
        most = _log_likelihood(chance, first, full)[1]
        mixed = np.flatnonzero(most - _log_likelihood(chance, first, chosen)[0] > PENALTY * np.log(length + 1))
        if len(mixed):
            inside = np.repeat(np.isin(np.arange(len(filled)), mixed), length)
            chance, length, full, order = chance[inside], length[mixed], full[mixed], order[mixed]
            first = np.cumsum(length) - length
            best_share, score = _fit_shares(chance, first, (order == 0).astype(np.float32))
            for size in range(2, len(self.languages) + 1):
                wider = np.where(order < size, full + 1e-6, 0)
                share, likelihood = _fit_shares(chance, first, wider / wider.sum(1)[:, None])
                likelihood = likelihood - PENALTY * (size - 1) * np.log(length + 1)
                better = likelihood > score
                best_share[better], score[better] = share[better], likelihood[better]
            chosen[mixed] = best_share
        shares[filled] = chosen
        return shares


def learn_languages(docs: DataFrame, language: str = "lang", text: str = "text", key: str = "doc_id",
                    per_language: int = SAMPLE_PER_LANGUAGE) -> LanguageModel:
    """Learn each language's trigrams from at most ``per_language`` documents that name it."""
    sample = labelled_sample(docs, docs.select(key, F.col(language).cast("string").alias("label")),
                             per_language, text, key)
    labels = np.array(sample["label"].to_pylist(), dtype=object)
    languages = sorted(set(labels))
    counts = np.full((len(languages), 1 << TABLE_BITS), 0.5)
    for chunk in chunks(sample["text"]):
        places = _trigrams(chunk)
        owner = np.repeat(np.arange(chunk.documents), chunk.ends - chunk.starts) + chunk.first
        for i, name in enumerate(languages):
            counts[i] += np.bincount(places[labels[owner] == name], minlength=counts.shape[1])
    likelihood = np.log(counts / counts.sum(1)[:, None])
    return LanguageModel(languages, np.ascontiguousarray(likelihood.T.astype(np.float32)))


def with_language(docs: DataFrame, model: LanguageModel, text: str = "text", result: str = "language") -> DataFrame:
    """``docs`` with a struct ``result``: ``name``, its ``share`` of the text, and ``all`` languages found.

    ``name`` is the largest language of the mixture.  It is ``und``, with share 0
    and no languages, where the text is NULL or has no letter, and everywhere if
    nothing was learned.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)  # a table of a fixed size for each language
    letters = unused_name(docs, "letters")

    def identified(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = np.array([*shared.value.languages, UNDETERMINED], dtype=object)
        for batch in batches:
            shares = np.zeros((len(batch), 1))
            if len(names) > 1 and len(batch):
                shares = np.concatenate([shared.value.mixtures(chunk)
                                         for chunk in chunks(batch.column(batch.num_columns - 1))])
            best = np.where(shares.max(1) > 0, shares.argmax(1), len(names) - 1) if len(batch) else np.zeros(0, int)
            rows = [{"name": names[i], "share": min(1.0, float(s.max())),
                     "all": [names[j] for j in np.argsort(-s, kind="stable") if s[j] > 0]}
                    for i, s in zip(best, shares, strict=True)]
            kind = pa.struct([("name", pa.string()), ("share", pa.float64()), ("all", pa.list_(pa.string()))])
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(rows, kind)],
                                             names=[*batch.schema.names[:-1], result])

    content: Column = F.col(text).cast("string")
    plain = docs.withColumn(letters, F.when(F.regexp_like(content, F.lit(r"\p{L}")), content))
    return plain.mapInArrow(identified, schema_with(docs, result, LANGUAGE_TYPE))
