"""From raw documents to packed training sequences, stage by stage.

Each stage takes the documents that the one before it kept, and its result is
written to the cluster's shared folder and read again, so a later failure never
repeats earlier work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfprice.llm.jobs import MIX_BUDGET, MIX_WEIGHTS, mix_levels
from shelfprice.llm.mixing import mix_sources
from shelfprice.llm.near_duplicates import drop_near_duplicates
from shelfprice.llm.packing import pack_documents
from shelfprice.llm.secret_scan import learn_secrets, redact, with_secrets
from shelfprice.llm.storage import unused_name
from shelfprice.llm.toxicity import learn_toxicity, with_toxicity
from shelfprice.session import new_output_root


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the model, learned from the stored labels, doesn't find toxic."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").select("doc_id", F.col("toxic").alias("label"))
    score = unused_name(docs, "score")
    return with_toxicity(docs, learn_toxicity(docs, labels), score).filter(F.col(score) < 0.5).select(*docs.columns)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return drop_near_duplicates(docs)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with a mark in place of each secret."""
    spans = unused_name(docs, "secrets")
    clean = with_secrets(docs, learn_secrets(docs), result=spans).withColumn("text", redact("text", spans))
    changed = F.when(F.size(spans) > 0, F.length("text").cast("long")).otherwise(F.col("n_chars"))
    return clean.withColumn("n_chars", changed).select(*docs.columns)


def choose_mixture(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents of the weighted mixture, each at most once."""
    return mix_sources(docs, mix_levels(), MIX_WEIGHTS, MIX_BUDGET).select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every piece of every document with its place in a training sequence."""
    return pack_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_copies),
    ("secrets", redact_secrets),
    ("mixture", choose_mixture),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the stored documents; returns the packed pieces."""
    folder = new_output_root(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        path = f"{folder}/{name.replace(' ', '-')}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
