"""Product explorer: filtered current state with facets and medians."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .sequence import sequence_within
from .warehouse import exact_medians

EXPLORER_COLUMNS = (
    "product_key", "source", "source_name", "product_name", "brand", "category", "retailer",
    "price", "currency", "price_usd", "availability", "rating", "last_observed_at",
)


def filter_products(df: DataFrame, sources: Sequence[str] = (), categories: Sequence[str] = (),
                    brands: Sequence[str] = (), search: str = "") -> DataFrame:
    """AND of optional membership filters and a literal, case-insensitive name search.

    An empty list filters nothing; a NULL value never matches a list.
    """
    for name, values in (("source", sources), ("category", categories), ("brand", brands)):
        if values:
            df = df.filter(F.col(name).isin(list(values)))
    if search:
        df = df.filter(F.lower(F.col("product_name")).contains(F.lit(search.lower())))
    return df


def product_explorer(latest: DataFrame, comparison: DataFrame, sources: Sequence[str] = (),
                     categories: Sequence[str] = (), brands: Sequence[str] = (),
                     search: str = "") -> DataFrame:
    """Current state plus price change and category index for the filtered products."""
    kept = filter_products(latest.select(*EXPLORER_COLUMNS), sources, categories, brands, search)
    extra = comparison.select("product_key", "price_change_pct", "category_price_index")
    return (
        kept.join(extra, ["product_key"], "inner")
        .orderBy(F.col("category").asc_nulls_last(), F.col("price_usd").asc_nulls_last(),
                 F.col("product_key").asc())
    )


def category_source_medians(explorer: DataFrame) -> DataFrame:
    """Unrounded median USD price and product count per category and source."""
    keys = ["category", "source"]
    medians = exact_medians(explorer, keys, "price_usd").select(
        *keys, F.col("median").cast("decimal(24,6)").alias("median_price_usd"))
    return explorer.groupBy(*keys).agg(F.count(F.lit(1)).alias("products")).join(medians, keys, "left")


def explorer_facets(latest: DataFrame, explorer: DataFrame) -> DataFrame:
    """Distinct filter values with product counts, plus matched and total counts."""
    values = latest.select(F.explode(F.array(
        F.struct(F.lit("source").alias("facet"), F.col("source").alias("value")),
        F.struct(F.lit("category").alias("facet"), F.col("category").alias("value")),
        F.struct(F.lit("brand").alias("facet"), F.col("brand").alias("value")),
    )).alias("f")).select("f.facet", "f.value").filter(F.col("value").isNotNull())
    counted = values.groupBy("facet", "value").agg(F.count(F.lit(1)).alias("products"))
    ranked = sequence_within(counted, ["facet"], [F.col("value").asc()])
    totals = latest.agg(F.count(F.lit(1)).alias("products")).select(
        F.lit("total").alias("facet"), F.lit(None).cast("string").alias("value"),
        F.lit(0).alias("position"), "products")
    matched = explorer.agg(F.count(F.lit(1)).alias("products")).select(
        F.lit("matched").alias("facet"), F.lit(None).cast("string").alias("value"),
        F.lit(0).alias("position"), "products")
    cols = ["facet", "value", F.col("position").cast("int"), F.col("products").cast("bigint")]
    return ranked.select(*cols).unionByName(matched.select(*cols)).unionByName(totals.select(*cols))
