"""Column expressions shared by every layer.

Everything here returns a ``Column`` built from Spark's own functions, so the
expressions stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space at either end of a string.  ``\z`` anchors at the very
# end, so a trailing newline is removed too.
_STRIP_PATTERN = r"(?U)^\s+|\s+\z"

# Availability classes of the record contract.
AVAILABILITY_CLASSES = ("in_stock", "low_stock", "out_of_stock", "unknown")

# Free-text availability prefixes and the class each one selects, checked in
# this order.
AVAILABILITY_PREFIXES = (
    ("out of stock", "out_of_stock"),
    ("sold out", "out_of_stock"),
    ("unavailable", "out_of_stock"),
    ("low stock", "low_stock"),
    ("limited", "low_stock"),
    ("in stock", "in_stock"),
    ("available", "in_stock"),
)

# Star-rating words on listing cards and their values.
STAR_WORDS = {"zero": 0, "one": 1, "two": 2, "three": 3, "four": 4, "five": 5}

# Currency symbols on listing cards and the ISO code each stands for.
PRICE_SYMBOLS = {"£": "GBP", "$": "USD", "€": "EUR"}

# First currency symbol, optional spaces, digits and an optional one- or
# two-digit fraction after '.' or ','.
PRICE_PATTERN = r"([£$€])\s*(\d+(?:[.,]\d{1,2})?)"


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_text(c: str | Column) -> Column:
    """Remove leading and trailing Unicode white space; NULL stays NULL."""
    return F.regexp_replace(col_of(c), _STRIP_PATTERN, "")


def blank_to_null(c: str | Column) -> Column:
    """Strip, then turn an empty string into NULL."""
    s = strip_text(c)
    return F.when(s == "", F.lit(None).cast("string")).otherwise(s)


def collapse_spaces(c: str | Column) -> Column:
    """Collapse runs of white space to one space and trim the ends."""
    return strip_text(F.regexp_replace(col_of(c), r"(?U)\s+", " "))


def title_case(c: str | Column) -> Column:
    """Upper-case the first letter of every word, lower-case the rest.

    A word starts after any character that is neither a letter nor a digit,
    so ``home-decoration`` becomes ``Home-Decoration``.
    """
    pieces = F.split(col_of(c), r"(?<=[^\p{L}\p{N}])")
    return F.array_join(F.transform(pieces, lambda p: F.initcap(p)), "")


def classify_availability(c: str | Column) -> Column:
    """Map free availability text to one of the four availability classes."""
    text = collapse_spaces(F.translate(F.lower(col_of(c)), "_-", "  "))
    prefix = F.regexp_extract(text, f"^({'|'.join(p for p, _ in AVAILABILITY_PREFIXES)})", 1)
    classes = F.create_map(*[F.lit(x) for pair in AVAILABILITY_PREFIXES for x in pair])
    return F.coalesce(F.try_element_at(classes, prefix), F.lit("unknown"))


def star_rating(c: str | Column) -> Column:
    """Number for a star-rating word, any letter case; NULL otherwise."""
    pairs = []
    for word, value in STAR_WORDS.items():
        pairs += [F.lit(word), F.lit(value)]
    return F.try_element_at(F.create_map(*pairs), F.lower(col_of(c)))


def price_amount(c: str | Column) -> Column:
    """Amount of the first currency-marked price in the text, as decimal(12,2)."""
    digits = F.regexp_extract(col_of(c), PRICE_PATTERN, 2)
    return F.when(digits != "", F.translate(digits, ",", ".").try_cast("decimal(12,2)"))


def price_currency(c: str | Column) -> Column:
    """ISO code of the first currency-marked price in the text."""
    symbol = F.regexp_extract(col_of(c), PRICE_PATTERN, 1)
    pairs = []
    for sym, code in PRICE_SYMBOLS.items():
        pairs += [F.lit(sym), F.lit(code)]
    return F.try_element_at(F.create_map(*pairs), symbol)


def url_slug(c: str | Column) -> Column:
    """Last non-empty path segment of a URL other than ``index.html``."""
    path = F.regexp_extract(col_of(c), r"^(?:[A-Za-z][A-Za-z0-9+.-]*://[^/?#]*)?([^?#]*)", 1)
    segments = F.filter(F.split(path, "/"), lambda s: (s != "") & (s != "index.html"))
    return F.when(F.size(segments) > 0, F.try_element_at(segments, F.lit(-1)))


def product_key(source: str | Column, product_id: str | Column) -> Column:
    """Product identity: MD5 of source, a vertical bar and the source's id."""
    return F.md5(F.concat(col_of(source), F.lit("|"), col_of(product_id)))


def record_hash(
    source, source_product_id, observed_at, product_name, brand, category, price, currency,
    availability, rating,
) -> Column:
    """Content hash of an observation.

    SHA-256 of compact JSON with sorted keys; every value is a string or null,
    decimals carry exactly two places and the time is reduced to its UTC date.
    """
    def money(c):
        return col_of(c).cast("decimal(20,2)").cast("string")

    doc = F.struct(
        col_of(availability).alias("availability"),
        col_of(brand).alias("brand"),
        col_of(category).alias("category"),
        col_of(currency).alias("currency"),
        F.date_format(col_of(observed_at), "yyyy-MM-dd").alias("observed_date"),
        money(price).alias("price"),
        col_of(product_name).alias("product_name"),
        money(rating).alias("rating"),
        col_of(source).alias("source"),
        col_of(source_product_id).alias("source_product_id"),
    )
    return F.sha2(F.to_json(doc, {"ignoreNullFields": "false"}), 256)


def hours_between(later: Column, earlier: Column) -> Column:
    """Elapsed hours as a decimal with 20 places, so later rounding is not a double rounding."""
    micros = (F.unix_micros(later) - F.unix_micros(earlier)).cast("decimal(30,12)")
    return micros / F.lit(3_600_000_000).cast("decimal(11,0)")


def seconds_between(later: Column, earlier: Column) -> Column:
    """Elapsed seconds rounded half away from zero to milliseconds, as decimal(12,3)."""
    micros = (F.unix_micros(later) - F.unix_micros(earlier)).cast("decimal(20,0)")
    return F.round(micros / F.lit(1_000_000).cast("decimal(7,0)"), 3).cast("decimal(12,3)")


def whole_milliseconds_between(later: Column, earlier: Column) -> Column:
    """Elapsed seconds cut to whole milliseconds, as decimal(12,3)."""
    micros = F.unix_micros(later) - F.unix_micros(earlier)
    whole = (micros - micros % 1000).cast("decimal(20,0)")
    return (whole / F.lit(1_000_000).cast("decimal(7,0)")).cast("decimal(12,3)")


def ts(value: str) -> Column:
    """Timestamp literal from ISO text."""
    return F.lit(value).cast("timestamp")
