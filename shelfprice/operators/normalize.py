"""Source records to observation candidates, one normalizer per source.

A candidate carries the observation fields, a ``parse_failed`` flag and the
parse errors (``loc``, ``msg``, ``type``).  Nothing here throws on bad input:
every conversion is a ``try_*`` expression, so a malformed value becomes a
reject instead of failing the job.  Prices and ratings are kept at a wide
decimal scale so that excess decimals are still visible to the contract.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.columns import classify_availability, price_amount, price_currency, star_rating, strip_text, url_slug

WIDE = "decimal(38,12)"
ERROR_TYPE = "struct<loc:array<string>,msg:string,type:string>"
_INTEGERS = ("TINYINT", "SMALLINT", "INT", "BIGINT")
_NUMERIC = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"
_ZONED_TIME = r"^\d{4}-\d{2}-\d{2}[Tt ]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?([Zz]|[+-]\d{2}(:?\d{2})?)$"
API_BASE_URL = "https://api.pricefeed.example"

CANDIDATE_COLUMNS = (
    "source_run_id", "record_seq", "source", "source_product_id", "product_name", "brand",
    "category", "price", "currency", "availability", "rating", "product_url", "observed_at",
    "parse_failed",
)


def error(field: str | None, msg: str, kind: str) -> Column:
    """One error entry; ``field`` None gives an empty location (whole record)."""
    loc = F.array(F.lit(field)) if field else F.array().cast("array<string>")
    return F.struct(loc.alias("loc"), F.lit(msg).alias("msg"), F.lit(kind).alias("type"))


def _errors(*pairs: tuple[Column, Column]) -> Column:
    return F.array_compact(F.array(*[F.when(bad, err) for bad, err in pairs])).cast(f"array<{ERROR_TYPE}>")


CONTEXT_COLUMNS = ("pipeline_run_id", "record_ref", "source_url", "raw_payload", "extracted_at")


def _context(records: DataFrame) -> list[str]:
    """Record columns carried through normalization for lineage and rejects."""
    return [c for c in CONTEXT_COLUMNS if c in records.columns]


def public_candidates(df: DataFrame) -> DataFrame:
    """Candidate columns as published: prices and ratings at decimal(24,6)."""
    return df.select(*[F.col(c).cast("decimal(24,6)").alias(c) if c in ("price", "rating") else c
                       for c in CANDIDATE_COLUMNS])


# ------------------------------------------------------------------- API ----

def wide_decimal(text: Column) -> Column:
    """Numeric text as a wide decimal; NULL for other text.

    Digits beyond the wide scale would be rounded away, so a number that has some keeps an excess
    decimal in their place and can't pass for a rounder one.
    """
    value = F.when(text.rlike(_NUMERIC), text.try_cast(WIDE))
    lost = text.rlike(r"\.\d{12}\d*[1-9]") | (text.rlike(r"[1-9].*[eE]-") & (value == 0))
    return F.when(lost, F.round(value, 2) + F.lit("0.001").cast(WIDE)).otherwise(value).cast(WIDE)


def _is_number(t: Column) -> Column:
    return t.isin(*_INTEGERS) | t.startswith("DECIMAL") | t.isin("DOUBLE", "FLOAT")


def _failed(candidates: DataFrame, errors: Column) -> DataFrame:
    """Add the parse errors and whether there are any, each computed once."""
    return candidates.withColumn("parse_errors", errors).withColumn("parse_failed", F.size("parse_errors") > 0)


API_FIELDS = ("id", "title", "category", "price", "brand", "rating", "stock", "availabilityStatus")


def normalize_api(records: DataFrame, base_url: str = API_BASE_URL) -> DataFrame:
    """Candidates from API product records (``_v`` holds the parsed product).

    Each field is read once, then converted, then judged: a step only names columns of the one before.
    """
    c = F.col
    keys = ["source_run_id", "record_seq", *_context(records)]
    fields = records.select(*keys, *[F.try_variant_get("_v", f"$.{f}", "variant").alias(f"v_{f}") for f in API_FIELDS])
    fields = fields.select(*keys, *[F.schema_of_variant(f"v_{f}").alias(f"type_{f}") for f in API_FIELDS],
                           *[F.try_variant_get(f"v_{f}", "$", "string").alias(f"text_{f}") for f in API_FIELDS])
    numbers, texts = ("id", "price", "rating", "stock"), ("title", "category", "brand", "availabilityStatus")
    fields = fields.select(
        *keys, *[(c(f"type_{f}").isNotNull() & (c(f"type_{f}") != "VOID")).alias(f"has_{f}") for f in API_FIELDS],
        *[F.when(_is_number(c(f"type_{f}")) | (c(f"type_{f}") == "STRING"), strip_text(f"text_{f}")).alias(f) for f in numbers],
        *[F.when(c(f"type_{f}") == "STRING", c(f"text_{f}")).alias(f) for f in texts])
    fields = fields.withColumns({f: wide_decimal(c(f)) for f in numbers})
    fields = fields.withColumns({f: F.when(c(f) == F.floor(f), c(f).cast("decimal(38,0)")) for f in ("id", "stock")}
                                | {"label": classify_availability("availabilityStatus")})
    errs = _errors(
        (c("id").isNull(), error("source_product_id", "id must be an integer", "int_parsing")),
        (c("title").isNull(), error("product_name", "title must be a string", "string_type")),
        (c("category").isNull(), error("category", "category must be a string", "string_type")),
        (c("price").isNull(), error("price", "price must be a number", "decimal_parsing")),
        (c("has_brand") & c("brand").isNull(), error("brand", "brand must be a string", "string_type")),
        (c("has_rating") & c("rating").isNull(), error("rating", "rating must be a number", "decimal_parsing")),
        (c("has_stock") & c("stock").isNull(), error("stock", "stock must be an integer", "int_parsing")),
        (c("has_availabilityStatus") & c("availabilityStatus").isNull(),
         error("availability", "availabilityStatus must be a string", "string_type")),
    )
    availability = (F.when((c("label") == "unknown") & c("stock").isNotNull(),
                           F.when(c("stock") > 0, "in_stock").otherwise("out_of_stock"))
                    .otherwise(c("label")))
    spid = c("id").cast("string")
    return _failed(fields, errs).select(
        "source_run_id", "record_seq", F.lit("api").alias("source"),
        spid.alias("source_product_id"), c("title").alias("product_name"), "brand", "category", "price",
        F.lit("USD").alias("currency"), availability.alias("availability"),
        F.round("rating", 2).cast(WIDE).alias("rating"),
        F.concat(F.lit(base_url.rstrip("/") + "/products/"), spid).alias("product_url"),
        c("extracted_at").alias("observed_at"), "parse_failed", "parse_errors", *_context(records),
    )


# ------------------------------------------------------------------- web ----

def web_card_records(cards: DataFrame) -> DataFrame:
    """Source records for listing cards: payload is the parsed card."""
    payload = F.to_json(F.struct("title", "product_url", "price_text", "availability_text",
                                 "rating_text", "image_url", "category"), {"ignoreNullFields": "false"})
    return cards.select(
        F.lit("web").alias("source"), "pipeline_run_id", "source_run_id", "record_seq",
        F.col("product_url").alias("record_ref"), F.col("page_url").alias("source_url"),
        F.col("fetched_at").alias("extracted_at"), payload.alias("raw_payload"),
        "title", "product_url", "price_text", "availability_text", "rating_text", "image_url", "category",
    )


def normalize_web(records: DataFrame) -> DataFrame:
    """Candidates from parsed listing cards: price, slug, availability, stars, in that order."""
    c = F.col
    cards = records.select(
        "source_run_id", "record_seq", c("title").alias("product_name"), "category", "product_url", "rating_text",
        price_amount("price_text").alias("price"), price_currency("price_text").alias("currency"),
        url_slug("product_url").alias("source_product_id"), star_rating("rating_text").alias("stars"),
        classify_availability("availability_text").alias("availability"), *_context(records))
    first = (
        F.when(c("price").isNull() | c("currency").isNull(),
               F.array(error(None, "unrecognised price text", "price_parsing")))
        .when(c("source_product_id").isNull(), F.array(error(None, "no product id in the product URL", "slug_parsing")))
        .when(c("rating_text").isNotNull() & c("stars").isNull(),
              F.array(error(None, "unknown star rating", "rating_parsing")))
        .otherwise(F.array().cast(f"array<{ERROR_TYPE}>"))
    ).cast(f"array<{ERROR_TYPE}>")
    return _failed(cards, first).select(
        "source_run_id", "record_seq", F.lit("web").alias("source"), "source_product_id", "product_name",
        F.lit(None).cast("string").alias("brand"), "category", c("price").cast(WIDE).alias("price"), "currency",
        "availability", c("stars").cast(WIDE).alias("rating"), "product_url", c("extracted_at").alias("observed_at"),
        "parse_failed", "parse_errors", *_context(records),
    )


# --------------------------------------------------------------- dataset ----

def parse_zoned_time(c: Column) -> Column:
    """ISO 8601 text with 'Z' or a numeric offset as a UTC timestamp; naive text gives NULL."""
    full = F.regexp_replace(c, r"^(.{10}.\d{2}:\d{2})([Zz+-])", "$1:00$2")  # with seconds
    full = F.regexp_replace(full, r"([+-]\d{2})$", "$1:00")  # and minutes of the offset
    return F.when(c.rlike(_ZONED_TIME), F.try_to_timestamp(full))


def normalize_dataset(records: DataFrame) -> DataFrame:
    """Candidates from CSV feed records (one text column per feed column).

    Each field is stripped once, then converted, then judged: a step only names columns of the one before.
    """
    c = F.col
    fields = ("source_product_id", "product_name", "price", "currency", "source", "observed_at",
              "brand", "category", "availability", "product_url", "rating")
    rows = records.select("source_run_id", "record_seq", *_context(records), *[strip_text(f).alias(f) for f in fields])
    rows = rows.withColumns({f: F.when(c(f) != "", c(f)) for f in fields})
    rows = rows.withColumns({
        "price": wide_decimal(c("price")), "rating": wide_decimal(c("rating")), "has_rating": c("rating").isNotNull(),
        "observed_at": parse_zoned_time(c("observed_at")), "availability": classify_availability("availability")})
    errs = _errors(
        (c("source_product_id").isNull(), error("source_product_id", "field required", "missing")),
        (c("product_name").isNull(), error("product_name", "field required", "missing")),
        (c("price").isNull(), error("price", "price is not a number", "decimal_parsing")),
        (c("currency").isNull(), error("currency", "field required", "missing")),
        (c("source").isNull(), error("source", "retailer required", "missing")),
        (c("has_rating") & c("rating").isNull(), error("rating", "rating is not a number", "decimal_parsing")),
        (c("observed_at").isNull(), error("observed_at", "time needs a zone", "datetime_parsing")),
    )
    return _failed(rows, errs).select(
        "source_run_id", "record_seq", F.lit("dataset").alias("source"), "source_product_id", "product_name", "brand",
        "category", "price", "currency", "availability", "rating", "product_url", "observed_at", "parse_failed",
        "parse_errors", *_context(records),
    )
