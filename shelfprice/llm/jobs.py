"""Runnable corpus jobs: each takes a session and the folder of stored tables.

Every job applies one operator to a whole table.  Where a model is learned, a
fixed share of the documents, chosen by the checksum of the id, is held out, so
that ``held_out`` rows show how well it works on text it hasn't seen.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .exact_search import top_inner_products
from .hard_negatives import mine_hard_negatives
from .language_id import learn_languages, with_language
from .lm_scoring import score_documents
from .mixing import mix_sources
from .near_duplicates import near_duplicate_classes
from .packing import pack_documents
from .repeated_passages import remove_repeats
from .secret_scan import learn_secrets, with_secrets
from .sharding import assign_shards
from .storage import Scratch
from .token_alignment import align_tokenizers
from .toxicity import learn_toxicity, with_toxicity
from .vector_search import nearest_neighbours

SHARDS = 24

# The mixture's tree and targets: mostly prose, half of it English, sources evenly.
MIX_WEIGHTS = {("prose",): 9.0, ("table",): 1.0, ("prose", "en"): 3.0}
MIX_BUDGET = 0.8


def mix_levels() -> dict[str, Column]:
    """The levels of the mixture's tree: whether a document holds tables or prose, its language, its source."""
    return {"domain": F.when(F.col("text").contains(" | "), "table").otherwise("prose"),
            "language": F.col("lang"), "source": F.col("source")}


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _held_out(folds: int, fold: int) -> Column:
    """Whether the checksum of ``doc_id`` falls into the fold; never for a NULL id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == fold, F.lit(False))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the class of near duplicates it belongs to."""
    return near_duplicate_classes(_table(spark, folder, "documents"))


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """The documents of a weighted training mixture, by epoch, with the tokens taken of each."""
    docs = _table(spark, folder, "documents").select("doc_id", "text", "lang", "source")
    mixed = mix_sources(docs, mix_levels(), MIX_WEIGHTS, MIX_BUDGET, max_epochs=2)
    return mixed.select("doc_id", "mix.*")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every piece of every document with its place in a training sequence."""
    return pack_documents(_table(spark, folder, "documents"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest neighbours found for every hundredth vector."""
    return nearest_neighbours(_table(spark, folder, "embeddings"), F.col("vec_id") % 100 == 0, 10)


def balanced_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's shard and slot; shards are nearly equal in bytes."""
    return assign_shards(_table(spark, folder, "documents"), SHARDS).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's probability of being toxic, learned from four fifths of the labels."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    held_out = _held_out(5, 0)
    labels = _table(spark, folder, "labels").filter(~held_out).select("doc_id", F.col("toxic").alias("label"))
    scored = with_toxicity(docs, learn_toxicity(docs, labels))
    return scored.select("doc_id", held_out.alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's main language and its share of the text, learned from three quarters of the documents."""
    docs = _table(spark, folder, "documents").select("doc_id", "text", "lang")
    held_out = _held_out(4, 2)
    found = with_language(docs.select("doc_id", "text"), learn_languages(docs.filter(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), F.col("language.name").alias("lang_pred"),
                        F.col("language.share").alias("score"), F.col("language.all").alias("languages"))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's secrets: counts by pattern, a digest of the patterns' spans, and all spans as text."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    found = with_secrets(docs, learn_secrets(docs)).select("doc_id", "secrets")

    def joined(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    known = F.filter("secrets", lambda s: s["kind"] != "model")
    return found.select("doc_id", count("assign"), count("access"), count("hex"),
                        F.sha2(joined(known).cast("binary"), 256).alias("base_sha256"),
                        joined(F.col("secrets")).alias("spans"))


def top_vector_products(spark: SparkSession, folder: str) -> DataFrame:
    """The five largest inner products of every fiftieth vector, exactly."""
    return top_inner_products(_table(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0, 5)


def document_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's log-likelihood by word frequencies and by the recurrent model."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    held_out = _held_out(7, 2)
    return score_documents(docs, ~held_out).select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known",
                                                   "train_tokens", "base_score", "score")


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's length, what repeats an earlier document, and a digest of the rest."""
    with Scratch(spark, "repeats") as scratch:
        kept = remove_repeats(_table(spark, folder, "documents"), scratch)
        gone = F.aggregate("removed", F.lit(0).cast("long"), lambda total, span: total + span["end"] - span["start"])
        return kept.select("doc_id", "n_bytes", gone.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"),
                           F.sha2("kept", 256).alias("kept_sha256")).checkpoint()


def aligned_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two public tokenizers line up in every document."""
    return align_tokenizers(_table(spark, folder, "documents"))


def hard_negatives(spark: SparkSession, folder: str) -> DataFrame:
    """Three hard negatives for each of the five best positives of every fiftieth vector.

    A seventh of the labels is moved to the next class, as noise that the mining has to bear.
    """
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return mine_hard_negatives(_table(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0, label)
