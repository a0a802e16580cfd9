"""Toxicity scores from two Kneser-Ney word models, one of toxic and one of ordinary text.

Each model discounts its word counts and gives what it takes off to a lower
order: the number of distinct words it has seen with the same beginning.  So a
word that was never seen is judged by its relatives, which matters in languages
that build new words from a stem.  Beginnings back off to counts that both models
share; there a rare expression is as likely in either, and it says nothing.

A document's evidence is the difference of its log-likelihoods per word, over the
whole text and in its worst passage of a few words.  A logistic model, fitted on
labelled documents that the counts haven't seen, turns both into a probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import materialize
from .labelled import draw, fit_logistic, labelled_documents
from .storage import schema_with
from .text import NON_WORD, Chunk, chunks, doc_index

SAMPLE_PER_LABEL = 5_000
STEM_BYTES = 4
DISCOUNT = 0.9
PASSAGE_WORDS = 2
TABLE_BITS = 21
CHECK_BITS = 16


def _word_keys(chunk: Chunk) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A key for each word, the table place of its beginning, and each document's first word.

    The upper bits of a key are the word's table place; the rest tell it from others there.
    """
    starts, ends, bounds = chunk.words(NON_WORD)
    hashes = chunk.hasher()
    return ((hashes(starts, ends) >> np.uint64(64 - TABLE_BITS - CHECK_BITS)).view(np.int64),
            (hashes(starts, np.minimum(ends, starts + STEM_BYTES)) >> np.uint64(64 - TABLE_BITS)).view(np.int64),
            bounds)


@dataclass
class ToxicityModel:
    """Log-likelihood ratios by word and by beginning, and the logistic weights.

    ``checks`` tells which word stands at each table place.
    """

    words: np.ndarray
    checks: np.ndarray
    stems: np.ndarray
    logistic: np.ndarray

    def features(self, chunk: Chunk) -> np.ndarray:
        """Per document: mean ratio, ratio of the worst passage, and the logarithm of the length."""
        words, stems, bounds = _word_keys(chunk)
        place = words >> CHECK_BITS
        known = self.checks[place] == (words & ((1 << CHECK_BITS) - 1))
        ratio = np.where(known, self.words[place], self.stems[stems])
        sums = np.append(0.0, np.cumsum(ratio, dtype=np.float64))
        count = np.diff(bounds)
        mean = (sums[bounds[1:]] - sums[bounds[:-1]]) / np.maximum(count, 1)
        last = bounds[1:][doc_index(bounds)]
        first = np.arange(len(ratio))
        passage = (sums[np.minimum(first + PASSAGE_WORDS, last)] - sums[first]) / PASSAGE_WORDS
        worst = np.zeros(len(count))
        if len(passage):
            worst[count > 0] = np.maximum.reduceat(passage, bounds[:-1][count > 0])
        return np.column_stack([mean, worst, np.log1p(count)])

    def score(self, chunk: Chunk) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.features(chunk) @ self.logistic[:-1] + self.logistic[-1], -30, 30)))


def _kneser_ney(both: np.ndarray, toxic: np.ndarray, ordinary: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The tables of a model, from distinct words in order and their counts in both kinds of text.

    A word is one number: its key in the upper bits, the table place of its
    beginning in the lower ones.  Of words that share a place the most frequent
    gets it; the others, like words seen once, are judged by their beginnings.
    """
    size = 1 << TABLE_BITS
    known = toxic + ordinary > 0
    both, toxic, ordinary = both[known], toxic[known], ordinary[known]
    word, stem = both >> TABLE_BITS, both & (size - 1)
    family = np.bincount(stem, minlength=size)
    shared = (family + 1) / (family.sum() + size)
    by_stem, by_word, seen = [], [], np.zeros(len(both))
    for own in (toxic, ordinary):
        kinds = both[own > 0]
        relatives = np.bincount(kinds & (size - 1), minlength=size)
        lower = (np.maximum(relatives - DISCOUNT, 0)
                 + DISCOUNT * np.count_nonzero(relatives) * shared) / max(1, len(kinds))
        spread = DISCOUNT * len(kinds) / max(1, own.sum())
        seen += own
        by_stem.append(spread * lower)
        by_word.append(np.maximum(own - DISCOUNT, 0) / max(1, own.sum()) + spread * lower[stem] / family[stem])
    words, checks = np.zeros(size, np.float32), np.full(size, -1, np.int32)
    often = np.flatnonzero(seen > 1)
    often = often[np.argsort(seen[often], kind="stable")]
    place = word[often] >> CHECK_BITS
    with np.errstate(divide="ignore", invalid="ignore"):
        words[place] = np.log(by_word[0][often] / by_word[1][often])
        stems = np.log(by_stem[0] / by_stem[1]).astype(np.float32)
    checks[place] = word[often] & ((1 << CHECK_BITS) - 1)
    return words, checks, np.nan_to_num(stems, posinf=0, neginf=0)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each word occurs in texts of each label and use (columns ``text``, ``label``, ``unseen``)."""
    for batch in batches:
        group = batch["label"].to_numpy().astype(np.int64) * 2 + batch["unseen"].to_numpy(zero_copy_only=False)
        for chunk in chunks(batch["text"]):
            words, stems, bounds = _word_keys(chunk)
            code = (words << TABLE_BITS) | stems
            of = group[doc_index(bounds) + chunk.first]
            for value in np.unique(of):
                found, count = np.unique(code[of == value], return_counts=True)
                yield pa.record_batch([pa.array(found), pa.array(np.full(len(found), value)), pa.array(count)],
                                      ["word", "used", "n"])


def learn_toxicity(docs: DataFrame, labels: DataFrame, text: str = "text", key: str = "doc_id",
                   per_label: int = SAMPLE_PER_LABEL) -> ToxicityModel:
    """Learn from at most ``per_label`` documents of each label; ``labels`` has ``key`` and ``label`` (0 or 1).

    Two thirds of them give the first word counts and the rest the logistic model;
    then the counts are taken from all.  Texts stay on the executors: the driver gets
    the counts of distinct words and three figures for each document of that third.
    Without enough rows of both labels every document scores the share of label 1.
    """
    toxic_share = labels.agg(F.avg("label")).first()[0] or 0.0
    constant = np.log(np.clip(toxic_share, 1e-6, 1 - 1e-6) / (1 - np.clip(toxic_share, 1e-6, 1 - 1e-6)))
    empty = np.zeros(1 << TABLE_BITS, np.float32)
    model = ToxicityModel(empty, np.full(1 << TABLE_BITS, -1, np.int32), empty, np.array([0, 0, 0, constant]))
    sample = materialize(labelled_documents(docs, labels, per_label, text, key).select(
        "text", F.col("label").cast("int").alias("label"), (draw("sample_key", seed=1) < 1 / 3).alias("unseen")))
    rows = {(r["label"], r["unseen"]): r["count"] for r in sample.groupBy("label", "unseen").count().collect()}
    if len(rows) < 4 or min(rows.values()) < 2:
        return model

    counted = sample.mapInArrow(_count_words, "word long, used long, n long").groupBy("word").agg(
        *[F.sum(F.when(F.col("used") == i, F.col("n")).otherwise(0)).alias(str(i)) for i in range(4)])
    table = counted.orderBy("word").toArrow()
    words = table["word"].to_numpy()
    ordinary, ordinary_unseen, toxic, toxic_unseen = (table[str(i)].to_numpy().astype(float) for i in range(4))
    model.words, model.checks, model.stems = _kneser_ney(words, toxic, ordinary)

    shared = docs.sparkSession.sparkContext.broadcast(model)  # tables of a fixed size

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in chunks(batch["text"]):
                found = shared.value.features(chunk)
                label = batch["label"].slice(chunk.first, chunk.documents)
                yield pa.record_batch([label, *map(pa.array, found.T)], ["label", "mean", "worst", "length"])

    seen = sample.filter("unseen").mapInArrow(features, "label int, mean double, worst double, length double").toArrow()
    shared.unpersist()
    target = seen["label"].to_numpy()
    weight = np.where(target == 1, toxic_share / max(1, target.sum()), (1 - toxic_share) / max(1, (1 - target).sum()))
    model.logistic = fit_logistic(np.column_stack([seen[c].to_numpy() for c in ("mean", "worst", "length")]), target,
                                  weight * len(target))
    model.words, model.checks, model.stems = _kneser_ney(words, toxic + toxic_unseen, ordinary + ordinary_unseen)
    return model


def with_toxicity(docs: DataFrame, model: ToxicityModel, score: str = "score", text: str = "text") -> DataFrame:
    """``docs`` with the probability, in column ``score``, that each whole text is toxic.

    NULL, empty and wordless texts get the score of a document without evidence.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)  # tables of a fixed size

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [shared.value.score(chunk) for chunk in chunks(batch.column(batch.num_columns - 1))]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(np.concatenate(found) if found else [], pa.float64())],
                names=[*batch.schema.names[:-1], score])

    plain = docs.withColumn(score, F.col(text).cast("string"))
    return plain.mapInArrow(scored, schema_with(docs, score, "double"))
