"""The record contract: cleaning, validation, content hash and in-batch dedup.

Validation is a set of column predicates evaluated in one projection; the
errors of a record form an ``array<struct<loc, msg, type>>`` so that a
record's failures travel with it to the reject table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import AVAILABILITY_CLASSES, blank_to_null, record_hash, strip_text, ts
from .normalize import ERROR_TYPE, error

KNOWN_SOURCES = ("api", "web", "dataset")
MAX_FUTURE_HOURS = 1


def clean_candidates(candidates: DataFrame) -> DataFrame:
    """Strip text, upper-case currency, and turn blank brand and category into NULL."""
    return candidates.withColumns({
        "source_product_id": strip_text("source_product_id"),
        "product_name": strip_text("product_name"),
        "brand": blank_to_null("brand"),
        "category": blank_to_null("category"),
        "currency": F.upper(strip_text("currency")),
        "product_url": strip_text("product_url"),
    })


def _two_places(c) -> F.Column:
    return c == F.round(c, 2)


def validate_observations(candidates: DataFrame, as_of: str) -> DataFrame:
    """Cleaned candidates with ``errors``, ``error_fields`` and ``valid``.

    A parse failure reports only itself; the future-time rule is checked
    only when every field passes.
    """
    df = clean_candidates(candidates)
    c = F.col
    length = F.length
    price, rating, url = c("price"), c("rating"), c("product_url")
    field_errors = F.array_compact(F.array(
        F.when(~c("source").isin(*KNOWN_SOURCES) | c("source").isNull(),
               error("source", "unknown source", "enum")),
        F.when(c("source_product_id").isNull() | (length("source_product_id") < 1)
               | (length("source_product_id") > 200),
               error("source_product_id", "must have 1 to 200 characters", "string_length")),
        F.when(c("product_name").isNull() | (length("product_name") < 1) | (length("product_name") > 500),
               error("product_name", "must have 1 to 500 characters", "string_length")),
        F.when(length("brand") > 200, error("brand", "must have at most 200 characters", "string_length")),
        F.when(length("category") > 200, error("category", "must have at most 200 characters", "string_length")),
        F.when(price.isNull() | (price < 0) | ~_two_places(price) | (F.abs(price) >= F.lit(10 ** 10)),
               error("price", "must be >= 0 with at most 12 digits and 2 decimals", "decimal")),
        F.when(c("currency").isNull() | ~c("currency").rlike(r"^[A-Z]{3}\z"),
               error("currency", "must be three letters A-Z", "string_pattern")),
        F.when(~c("availability").isin(*AVAILABILITY_CLASSES) | c("availability").isNull(),
               error("availability", "unknown availability", "enum")),
        F.when(rating.isNotNull() & ((rating < 0) | (rating > 5) | ~_two_places(rating)),
               error("rating", "must be between 0 and 5 with at most 2 decimals", "decimal")),
        F.when(url.isNotNull() & ((length(url) > 2000)
                                  | ~(url.startswith("http://") | url.startswith("https://"))),
               error("product_url", "must be an http(s) URL of at most 2000 characters", "url")),
        F.when(c("observed_at").isNull(), error("observed_at", "field required", "missing")),
    )).cast(f"array<{ERROR_TYPE}>")
    future_limit = ts(as_of) + F.make_dt_interval(F.lit(0), F.lit(MAX_FUTURE_HOURS))
    future = F.array(error(None, "observed_at is more than 1 hour after ingestion", "value_error"))
    errors = (
        F.when(c("parse_failed"), c("parse_errors"))
        .when(F.size("field_errors") > 0, c("field_errors"))
        .when(c("observed_at") > future_limit, future)
        .otherwise(F.array().cast(f"array<{ERROR_TYPE}>"))
    )
    fields = F.array_sort(F.array_distinct(F.transform("errors", lambda e: F.coalesce(F.try_element_at(e["loc"], F.lit(1)), F.lit("")))))
    # One step after the other, so that none repeats the conversions of the one before.
    return (
        df.withColumn("field_errors", field_errors)
        .withColumn("errors", errors).drop("field_errors")
        .withColumns({"error_fields": fields, "valid": F.size("errors") == 0})
    )


def with_hash(validated: DataFrame) -> DataFrame:
    """Content hash of every valid record (NULL for rejects)."""
    h = record_hash(
        "source", "source_product_id", "observed_at", "product_name", "brand", "category",
        F.col("price").cast("decimal(12,2)"), "currency", "availability",
        F.col("rating").cast("decimal(3,2)"))
    return validated.withColumn("record_hash", F.when(F.col("valid"), h))


def typed_observations(validated: DataFrame) -> DataFrame:
    """Valid records with contract types and their content hash."""
    if "record_hash" not in validated.columns:
        validated = with_hash(validated)
    ok = validated.filter(F.col("valid"))
    return ok.withColumn("price", F.col("price").cast("decimal(12,2)")).withColumn(
        "rating", F.col("rating").cast("decimal(3,2)"))


def dedup_batch(hashed: DataFrame) -> DataFrame:
    """First record per content hash within each batch, and how many carried it.

    An aggregate, so repeated hashes are combined map-side before the shuffle.
    """
    return hashed.groupBy("source_run_id", "record_hash").agg(
        F.min("record_seq").alias("record_seq"),
        F.count(F.lit(1)).alias("copies"),
    )


def split_rejects(validated: DataFrame, as_of: str) -> DataFrame:
    """Rejected records with errors, payload, reference and URL."""
    return validated.filter(~F.col("valid")).select(
        "source_run_id", "record_seq", "source", F.col("record_ref").alias("source_record_ref"),
        "source_url", "errors", "raw_payload", ts(as_of).alias("rejected_at"),
        *[c for c in ("pipeline_run_id",) if c in validated.columns],
    )
