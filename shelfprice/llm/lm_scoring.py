"""Log-likelihood of whole documents under a recurrent, class-factored language model.

A word's chance is that of its class, given everything before it in the document,
times its share of that class.  The most frequent words are classes of their own;
all others share a class with words that end alike, and within it a word counts by
how often the corpus has it, plus one.  So the softmax stays small while the
vocabulary grows with the corpus, and a word that was never seen has a chance too.

The network learns from all training documents: a small sample gives it a start,
from which every task trains on its share of them, and the results are averaged.
The word counts cover all training documents too.  Counts of the most frequent words
travel with the tasks; every rarer word of a document is joined with the table of
counts.  Frequent words never enter that join, so it has no hot keys.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import materialize
from .labelled import hashed_sample
from .recurrent import STEPS, ClassNetwork, start_network, train_further
from .storage import Scratch
from .text import Chunk, chunks

SAMPLE_DOCUMENTS = 2_000  # for the network's start
SHARE = 4_000_000  # words that one task trains on
STREAMS = 512
TOP_WORDS = 47  # with the end of a document and the endings: 128 classes
ENDINGS = 80
KEPT_WORDS = 65_536


def _words(chunk: Chunk) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Every word's hash and ending class, and each document's first word."""
    starts, ends, bounds = chunk.words()
    hashes = chunk.hasher()
    ending = hashes(np.maximum(starts, ends - 2), ends) % np.uint64(ENDINGS)
    return hashes(starts, ends).view(np.int64), ending.astype(np.int16) + 1 + TOP_WORDS, bounds


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [_words(chunk)[:2] for chunk in chunks(batch.column(0))]
        if found:
            words, ending = (np.concatenate(x) for x in zip(*found, strict=True))
            words, first, count = np.unique(words, return_index=True, return_counts=True)
            yield pa.record_batch([pa.array(words), pa.array(ending[first], pa.int16()), pa.array(count)],
                                  ["word", "ending", "n"])


@dataclass
class LanguageModel:
    """The class network and the counts of frequent words, sorted by their hash.

    ``kind`` gives each frequent word's class, ``share`` for each class the
    logarithm of its total, by which counts plus one are divided.
    """

    network: ClassNetwork
    words: np.ndarray
    counts: np.ndarray
    kind: np.ndarray
    share: np.ndarray
    documents: int

    def look_up(self, words: np.ndarray, ending: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Class and count of every word; the count is -1 where the model doesn't carry it."""
        if not len(self.words):
            return ending, np.full(len(words), -1)
        place = np.minimum(np.searchsorted(self.words, words), len(self.words) - 1)
        known = self.words[place] == words
        return np.where(known, self.kind[place], ending), np.where(known, self.counts[place], -1)

    def score(self, column: pa.Array) -> pa.RecordBatch:
        """Per document what can be said without the rarer words, and the hashes of those."""
        classes, rare, lengths, parts = [], [], [], []
        for chunk in chunks(column):
            words, ending, bounds = _words(chunk)
            kind, count = self.look_up(words, ending)
            carried = count >= 0
            plain = np.where(carried, np.log10(np.maximum(count, 0) + 1.0), 0)
            own = kind <= TOP_WORDS
            # Sums by document; the end of the document is one more known token.
            sums = np.zeros((len(words) + 1, 4))
            np.cumsum(np.column_stack([plain, np.where(own, 0, plain - self.share[kind]), carried, ~carried]),
                      axis=0, out=sums[1:])
            parts.append(sums[bounds[1:]] - sums[bounds[:-1]])
            classes.append(np.insert(kind.astype(np.uint8), bounds[1:], 0))
            lengths.append(np.diff(bounds) + 1)
            rare.append(words[~carried])
        length, part = np.concatenate(lengths), np.concatenate(parts)
        neural = self.network.log_likelihood(np.concatenate(classes), np.cumsum(length) - length, length)
        ends = np.append(0, np.cumsum(part[:, 3])).astype(np.int32)
        return pa.record_batch([
            pa.array(length), pa.array(part[:, 2].astype(np.int64) + (self.documents > 0)),
            pa.array(part[:, 0] + np.log10(self.documents + 1)), pa.array(part[:, 1] + neural / np.log(10)),
            pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(rare)))],
            ["n_tokens", "n_known", "base", "score", "rare"])


def _train_on_all(train_texts: DataFrame, model: LanguageModel, tokens: int) -> ClassNetwork:
    """The mean of the networks that tasks train, from ``model``'s on, each on its share of the documents.

    A document's share follows from its key and words, so the result doesn't depend on how the table is stored.
    """
    start, looked_up = model.network, train_texts.sparkSession.sparkContext.broadcast(model)

    def classes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            streams = []
            for chunk in chunks(batch.column(1)):
                words, ending, bounds = _words(chunk)
                kind = looked_up.value.look_up(words, ending)[0].astype(np.uint8)
                streams += [kind[a:b].tobytes() + b"\0" for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
            yield pa.record_batch([batch.column(0), pa.array(streams, pa.binary())], ["key", "classes"])

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        text = np.frombuffer(b"".join(x for batch in batches for x in batch.column(1).to_pylist()), np.uint8)
        if len(text):
            streams = int(min(STREAMS, max(1, len(text) // (8 * STEPS))))
            network = train_further(start, text, -(-len(text) // (streams * STEPS)), streams, 0.003)
            yield pa.record_batch([pa.array([len(text)]), pa.array([network.flat().astype(float)])], ["n", "weights"])

    key_type = train_texts.schema["key"].dataType.simpleString()
    shares = (train_texts.select("key", "text").mapInArrow(classes, f"key {key_type}, classes binary")
              .repartition(-(-tokens // SHARE), "key", "classes").sortWithinPartitions("key", "classes"))
    weights = (shares.mapInArrow(learn, "n long, weights array<double>").select("n", F.posexplode("weights"))
               .groupBy("pos").agg((F.sum(F.col("n") * F.col("col")) / F.sum("n")).alias("mean")).orderBy("pos").toArrow())
    return start.with_weights(weights["mean"].to_numpy()) if len(weights) else start


def learn_language_model(train: DataFrame, counts: DataFrame, seed: int = 0) -> LanguageModel:
    """Fit the network to all of ``train`` (``key`` and ``text``) and take the frequent words from ``counts``."""
    documents = train.count()
    top = counts.orderBy(F.desc("n"), "word").limit(KEPT_WORDS).toArrow()
    words, n, kind = top["word"].to_numpy(), top["n"].to_numpy(), top["ending"].to_numpy().copy()
    totals = np.ones(1 + TOP_WORDS + ENDINGS)
    for row in counts.groupBy("ending").agg(F.sum(F.col("n") + 1).alias("total")).collect():  # one row per ending
        totals[row["ending"]] += row["total"]
    own = min(TOP_WORDS, len(words))
    np.subtract.at(totals, kind[:own], n[:own] + 1)
    kind[:own] = np.arange(1, own + 1)
    order = np.argsort(words)
    model = LanguageModel(None, words[order], n[order], kind[order], np.log10(totals), documents)
    sample = hashed_sample(train, SAMPLE_DOCUMENTS, documents, "key", "text", seed=seed).toArrow()
    streams = [np.zeros(0, np.uint8)]
    for chunk in chunks(sample["text"]):
        found, ending, bounds = _words(chunk)
        streams.append(np.insert(model.look_up(found, ending)[0].astype(np.uint8), bounds[1:], 0))
    model.network = start_network(np.concatenate(streams), len(totals), seed=seed)
    model.network = _train_on_all(train, model, int(totals.sum()) + documents)
    return model


def score_documents(docs: DataFrame, train: Column, text: str = "text", key: str = "doc_id") -> DataFrame:
    """One row per document with its log10-likelihoods, learned from the rows where ``train`` holds.

    Words stand between blanks, with ASCII letters in lower case, and the end of
    a document is one more token.  ``n_tokens`` counts them, ``n_known`` those
    that training documents have, and ``train_tokens`` all tokens of these.
    ``base_score`` is the likelihood by smoothed word frequencies alone, ``score``
    that of the recurrent model.  NULL and empty texts consist of their end.
    Repeated rows are scored and counted each, and ``doc_id`` may be NULL.
    Without training documents every word is unknown and the scores stay finite.
    Words are told apart by 64-bit hashes.
    """
    spark = docs.sparkSession
    content = F.coalesce(F.col(text).cast("string"), F.lit("")).alias("text")
    trained = docs.filter(train).select(F.col(key).alias("key"), content)
    with Scratch(spark, "lm-scoring") as scratch:
        counts = scratch.save(trained.select("text").mapInArrow(_count_words, "word long, ending short, n long")
                              .groupBy("word").agg(F.first("ending").alias("ending"), F.sum("n").alias("n")))
        model = learn_language_model(trained, counts)
        known = counts.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n"), F.count(F.lit(1)).alias("v")).first()
        tokens, kinds = known["n"] + model.documents, known["v"] + (model.documents > 0)
        shared = spark.sparkContext.broadcast(model)  # KEPT_WORDS counts and a small network

        def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                if len(batch):
                    found = shared.value.score(batch.column(1))
                    yield pa.RecordBatch.from_arrays([batch.column(0), *found.columns],
                                                     names=["doc_id", *found.schema.names])

        scored = docs.select(F.col(key).cast("long").alias("doc_id"), content).mapInArrow(
            score, "doc_id long, n_tokens long, n_known long, base double, score double, rare array<long>")
        scored = scratch.save(scored.withColumn("row", F.monotonically_increasing_id()))
        rare = (scored.select("row", F.explode("rare").alias("word")).join(counts.select("word", "n"), "word", "left")
                .groupBy("row").agg(F.count("n").alias("more"),
                                    F.sum(F.log10(F.coalesce("n", F.lit(0)) + 1)).alias("log")))
        log = F.coalesce("log", F.lit(0.0))
        return materialize(scored.join(rare, "row", "left").select(
            "doc_id", "n_tokens", (F.col("n_known") + F.coalesce("more", F.lit(0))).alias("n_known"),
            F.lit(tokens).cast("long").alias("train_tokens"),
            (F.col("base") + log - F.col("n_tokens") * float(np.log10(tokens + kinds + 1))).alias("base_score"),
            (F.col("score") + log).alias("score")))
