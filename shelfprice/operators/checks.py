"""Data-quality checks that return their violating rows.

A check passes when it returns no rows.  The generic checks take any table
and column; the singular ones encode cross-table rules of the warehouse.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import hours_between, ts

RESULT_TYPE = "decimal(24,4)"


def _carry(df: DataFrame, carry: Sequence[str], column: str, alias: str | None) -> list:
    cols = [F.col(c) for c in carry]
    if alias:
        cols.append(F.col(column).alias(alias))
    return cols


def check_not_null(df: DataFrame, column: str, carry: Sequence[str] = ()) -> DataFrame:
    """Rows whose column is NULL, with the carried columns."""
    return df.filter(F.col(column).isNull()).select(*(carry or df.columns))


def check_unique(df: DataFrame, column: str) -> DataFrame:
    """One row per non-NULL value that occurs more than once."""
    return (
        df.filter(F.col(column).isNotNull())
        .groupBy(F.col(column).cast("string").alias("value"))
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .filter(F.col("occurrences") > 1)
    )


def check_accepted_values(df: DataFrame, column: str, values: Sequence[str]) -> DataFrame:
    """One row per distinct non-NULL value outside the list (exact comparison)."""
    return (
        df.filter(F.col(column).isNotNull() & ~F.col(column).isin(list(values)))
        .groupBy(F.col(column).cast("string").alias("value"))
        .agg(F.count(F.lit(1)).alias("occurrences"))
    )


def check_relationships(child: DataFrame, column: str, parent: DataFrame, field: str,
                        carry: Sequence[str] = ()) -> DataFrame:
    """Child rows whose non-NULL key equals no parent value."""
    keys = parent.select(F.col(field).alias("_parent_key")).filter(F.col("_parent_key").isNotNull()).distinct()
    return (
        child.filter(F.col(column).isNotNull())
        .join(keys, F.col(column) == F.col("_parent_key"), "left_anti")
        .select(*(carry or child.columns))
    )


def check_non_negative(df: DataFrame, column: str, carry: Sequence[str] = (),
                       alias: str | None = "value") -> DataFrame:
    """Rows whose value is below zero; NULL passes."""
    return df.filter(F.col(column) < 0).select(*_carry(df, carry, column, alias))


def check_not_in_future(df: DataFrame, column: str, as_of: str, hours: int = 1,
                        carry: Sequence[str] = (), alias: str | None = "value") -> DataFrame:
    """Rows whose time is strictly later than the clock plus the tolerance."""
    limit = ts(as_of) + F.make_dt_interval(F.lit(0), F.lit(hours))
    return df.filter(F.col(column) > limit).select(*_carry(df, carry, column, alias))


def check_value_between(df: DataFrame, column: str, lo, hi, carry: Sequence[str] = (),
                        alias: str | None = "value") -> DataFrame:
    """Non-NULL values outside the inclusive range."""
    c = F.col(column)
    return df.filter(c.isNotNull() & ((c < F.lit(lo)) | (c > F.lit(hi)))).select(
        *_carry(df, carry, column, alias))


def check_unique_combination(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Repeated column tuples; NULLs group together."""
    return (
        df.groupBy(*columns).agg(F.count(F.lit(1)).alias("occurrences"))
        .filter(F.col("occurrences") > 1)
    )


# ------------------------------------------------------- singular checks ----

def unmapped_categories(conformed: DataFrame, mapping: DataFrame) -> DataFrame:
    """Distinct (source, label) pairs with no canonical mapping, NULL labels included."""
    keys = mapping.select("source", "source_category").filter(
        F.col("source").isNotNull() & F.col("source_category").isNotNull()).distinct()
    return (
        conformed.select("source", "source_category").distinct()
        .join(keys, ["source", "source_category"], "left_anti")
    )


def products_missing_from_latest(fact: DataFrame, latest: DataFrame) -> DataFrame:
    """Fact products that have no row in the latest-state mart."""
    return (
        fact.select("product_key", "source").distinct()
        .join(latest.select("product_key"), ["product_key"], "left_anti")
    )


def latest_mismatches(fact: DataFrame, latest: DataFrame) -> DataFrame:
    """Products whose mart time differs from their newest fact time."""
    newest = fact.groupBy("product_key").agg(F.max("observed_at").alias("fact_observed_at"))
    return (
        latest.select("product_key", F.col("last_observed_at").alias("mart_observed_at"))
        .join(newest, ["product_key"], "inner")
        .filter(~F.col("mart_observed_at").eqNullSafe(F.col("fact_observed_at")))
    )


def conflicting_prices(fact: DataFrame) -> DataFrame:
    """Product and instant pairs observed with more than one distinct price."""
    return (
        fact.groupBy("product_key", "observed_at")
        .agg(F.count_distinct("price").alias("distinct_prices"))
        .filter(F.col("distinct_prices") > 1)
    )


def price_swings(comparison: DataFrame, limit: float = 50) -> DataFrame:
    """Latest price changes beyond the limit either way; exactly the limit passes."""
    pct = F.col("price_change_pct")
    return comparison.filter(pct.isNotNull() & ((pct < -limit) | (pct > limit))).select(
        "product_key", "latest_price", "previous_price", "price_change_pct")


# ---------------------------------------------------------- freshness ----

def source_freshness(raw: DataFrame, as_of: str, warn: int = 26, error: int = 72,
                     exempt: Sequence[str] = ("dataset",)) -> DataFrame:
    """Freshness outcome per crawled source from its newest load time."""
    newest = raw.filter(~F.col("source").isin(list(exempt))).groupBy("source").agg(
        F.max("loaded_at").alias("_newest"))
    hours = F.bround(hours_between(ts(as_of), F.col("_newest")), 2)
    over_error = hours > F.lit(error)
    over_warn = hours > F.lit(warn)
    return newest.select(
        "source",
        F.concat(F.lit("freshness.raw."), F.col("source"), F.lit("_products")).alias("check_name"),
        F.lit("freshness").alias("layer"),
        F.when(over_error, "critical").otherwise("warning").alias("severity"),
        F.when(over_error | over_warn, "fail").otherwise("pass").alias("status"),
        hours.cast(RESULT_TYPE).alias("observed_value"),
        F.when(over_error, F.lit(error)).otherwise(F.lit(warn)).cast(RESULT_TYPE).alias("threshold"),
    )
