"""Star schema and price marts built from the raw observation layer.

Lineage: raw -> staged -> conformed -> (dim_source, dim_product, price fact)
-> product_latest -> category_metrics -> price_comparison.

Per-product state is computed with aggregates (``min_by`` over an ordering
key) so that Spark combines rows map-side before the shuffle; a product that
holds a large share of all rows then costs one partial row per map task
instead of one overloaded reducer.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import product_key, title_case
from .sequence import sequence_within

STAGED_COLUMNS = (
    "observation_id", "source", "source_product_id", "product_name", "brand", "source_category",
    "retailer", "price", "currency", "availability", "rating", "stock_quantity", "discount_pct",
    "sku", "product_url", "observed_at", "loaded_at", "source_run_id", "pipeline_run_id",
)

CONFORMED_COLUMNS = (
    "observation_id", "product_key", "source", "source_product_id", "product_name", "brand",
    "source_category", "category", "retailer", "price", "currency", "price_usd", "availability",
    "is_available", "rating", "stock_quantity", "discount_pct", "product_url", "observed_at",
    "observed_date", "loaded_at", "source_run_id", "pipeline_run_id",
)

FACT_COLUMNS = (
    "observation_id", "product_key", "source", "observed_at", "observed_date", "price",
    "currency", "price_usd", "availability", "is_available", "rating", "stock_quantity",
    "discount_pct", "loaded_at", "source_run_id", "pipeline_run_id",
)

DIM_PRODUCT_COLUMNS = (
    "product_key", "source_key", "source_product_id", "product_name", "brand", "category",
    "source_category", "retailer", "product_url", "first_observed_at", "last_observed_at",
    "observation_count",
)

LATEST_COLUMNS = (
    "product_key", "source", "source_name", "source_product_id", "product_name", "brand",
    "category", "retailer", "price", "currency", "price_usd", "availability", "is_available",
    "rating", "stock_quantity", "discount_pct", "product_url", "last_observed_at",
    "first_observed_at", "observation_count",
)

UNCATEGORISED = "Uncategorised"
_INTEGER_VARIANTS = ("TINYINT", "SMALLINT", "INT", "BIGINT")


def latest_first_key() -> Column:
    """Ordering key whose minimum is a product's latest observation.

    Latest means observed_at descending, then loaded_at descending, then
    observation_id ascending; negated epoch micros turn both descents into
    ascents so one ``min_by`` picks the row.
    """
    return F.struct(
        (-F.unix_micros("observed_at")).alias("o"),
        (-F.unix_micros("loaded_at")).alias("l"),
        F.col("observation_id").alias("i"),
    )


def latest_order() -> list[Column]:
    return [F.col("observed_at").desc(), F.col("loaded_at").desc(), F.col("observation_id").asc()]


# ---------------------------------------------------------------- staging ----

def stage_observations(raw: DataFrame, api_retailer: str = "api", web_retailer: str = "web") -> DataFrame:
    """Common observation shape for all three sources.

    The API payload is parsed once into a variant; stock and discount are kept
    only when their JSON type fits, so a bad value becomes NULL instead of an
    error.
    """
    src = F.col("source")
    payload = F.col("_v")
    stock = F.try_variant_get(payload, "$.stock", "int")
    stock_type = F.schema_of_variant(F.try_variant_get(payload, "$.stock", "variant"))
    discount = F.try_variant_get(payload, "$.discountPercentage", "decimal(5,2)")
    discount_type = F.schema_of_variant(F.try_variant_get(payload, "$.discountPercentage", "variant"))
    is_number = discount_type.isin(*_INTEGER_VARIANTS) | discount_type.startswith("DECIMAL") | (
        discount_type.isin("DOUBLE", "FLOAT"))
    return (
        raw.withColumn("_v", F.when(src == "api", F.try_parse_json("raw_payload")))
        .select(
            F.col("record_hash").alias("observation_id"),
            "source", "source_product_id", "product_name", "brand",
            F.lower(F.trim(F.col("category"))).alias("source_category"),
            F.when(src == "api", F.lit(api_retailer))
            .when(src == "web", F.lit(web_retailer))
            .when(src == "dataset", F.get_json_object("raw_payload", "$.source"))
            .alias("retailer"),
            "price", "currency", "availability", "rating",
            F.when(src == "api", F.when(stock_type.isin(*_INTEGER_VARIANTS), stock))
            .cast("int").alias("stock_quantity"),
            F.when(src == "api", F.when(is_number, discount)).cast("decimal(5,2)").alias("discount_pct"),
            F.when(src == "api", F.try_variant_get(payload, "$.sku", "string")).alias("sku"),
            "product_url", "observed_at", "loaded_at", "source_run_id", "pipeline_run_id",
        )
    )


def conform_observations(staged: DataFrame, mapping: DataFrame, rates: DataFrame) -> DataFrame:
    """Product key, canonical category, USD price, availability flag and UTC date.

    The mapping is reduced to one row per (source, label) first so that
    repeated mapping rows cannot multiply observations.  Spark picks the join
    method from the measured sizes.
    """
    canon = mapping.select("source", "source_category", "canonical_category").dropDuplicates(
        ["source", "source_category"])
    fx = rates.select("currency", "usd_rate").dropDuplicates(["currency"])
    joined = (
        staged.join(canon, ["source", "source_category"], "left")
        .join(fx, ["currency"], "left")
    )
    return joined.select(
        "observation_id",
        product_key("source", "source_product_id").alias("product_key"),
        "source", "source_product_id", "product_name", "brand", "source_category",
        F.coalesce(
            F.col("canonical_category"), title_case("source_category"), F.lit(UNCATEGORISED)
        ).alias("category"),
        "retailer", "price", "currency",
        F.round(F.col("price") * F.col("usd_rate"), 2).cast("decimal(18,2)").alias("price_usd"),
        "availability",
        F.coalesce(F.col("availability").isin("in_stock", "low_stock"), F.lit(False)).alias("is_available"),
        "rating", "stock_quantity", "discount_pct", "product_url", "observed_at",
        F.to_date("observed_at").alias("observed_date"),
        "loaded_at", "source_run_id", "pipeline_run_id",
    )


def conformed_from_raw(raw: DataFrame, mapping: DataFrame, rates: DataFrame) -> DataFrame:
    return conform_observations(stage_observations(raw), mapping, rates)


# ------------------------------------------------------------------- facts ----

def rebuild_price_facts(conformed: DataFrame) -> DataFrame:
    """The 16 fact columns for every conformed observation."""
    return conformed.select(*FACT_COLUMNS)


# -------------------------------------------------------------- dimensions ----

def dim_source(catalog: DataFrame, conformed: DataFrame) -> DataFrame:
    """Every catalogued source with distinct products and observation span."""
    per_source = conformed.groupBy("source").agg(
        F.count_distinct("product_key").alias("product_count"),
        F.min("observed_at").alias("first_observed_at"),
        F.max("observed_at").alias("last_observed_at"),
    )
    return (
        catalog.join(per_source, ["source"], "left")
        .select(
            F.col("source").alias("source_key"), "display_name", "acquisition_method", "base_url",
            F.when(F.col("default_currency") != "", F.col("default_currency")).alias("default_currency"),
            "description",
            F.coalesce("product_count", F.lit(0)).cast("bigint").alias("product_count"),
            "first_observed_at", "last_observed_at",
        )
    )


def dim_product(conformed: DataFrame) -> DataFrame:
    """Type-1 product dimension: descriptors of each product's latest row."""
    desc = ["source", "source_product_id", "product_name", "brand", "category", "source_category",
            "retailer", "product_url", "observed_at"]
    state = conformed.groupBy("product_key").agg(
        F.min_by(F.struct(*desc), latest_first_key()).alias("d"),
        F.min("observed_at").alias("first_observed_at"),
        F.count(F.lit(1)).alias("observation_count"),
    )
    return state.select(
        "product_key",
        F.col("d.source").alias("source_key"),
        *[F.col(f"d.{c}").alias(c) for c in desc[1:-1]],
        "first_observed_at",
        F.col("d.observed_at").alias("last_observed_at"),
        F.col("observation_count").cast("bigint"),
    )


# ----------------------------------------------------------- latest state ----

def _price_range() -> list[Column]:
    """Lowest, highest and exact mean native price of a group of observations."""
    mean = F.try_divide(F.sum("price"), F.count("price").cast("decimal(20,0)"))
    return [F.min("price").alias("min_price"), F.max("price").alias("max_price"),
            F.round(mean, 2).cast("decimal(12,2)").alias("avg_price")]


def product_state(conformed: DataFrame, catalog: DataFrame) -> DataFrame:
    """Each product's latest observation, source name and price range, in one aggregation.

    Products whose source is not catalogued are dropped by the inner join.
    The price marts all derive from this table, which has one row per product
    however long the history is.
    """
    fields = ["source", "source_product_id", "product_name", "brand", "category", "retailer", "price",
              "currency", "price_usd", "availability", "is_available", "rating", "stock_quantity",
              "discount_pct", "product_url", "observed_at"]
    state = conformed.groupBy("product_key").agg(
        F.min_by(F.struct(*fields), latest_first_key()).alias("s"),
        F.min("observed_at").alias("first_observed_at"),
        F.count(F.lit(1)).alias("observation_count"),
        *_price_range(),
    ).select("product_key", "s.*", "first_observed_at", "observation_count", "min_price", "max_price", "avg_price")
    names = catalog.select("source", F.col("display_name").alias("source_name"))
    return state.withColumnRenamed("observed_at", "last_observed_at").join(names, ["source"], "inner").select(
        *LATEST_COLUMNS, "min_price", "max_price", "avg_price")


def product_latest(state: DataFrame) -> DataFrame:
    """Current state of every catalogued product."""
    return state.select(*LATEST_COLUMNS)


# ------------------------------------------------------------ price history ----

def price_statistics(fact: DataFrame) -> DataFrame:
    """Min, max and exact mean native price and fact count per product."""
    return fact.groupBy("product_key").agg(
        *_price_range(), F.count(F.lit(1)).alias("observation_count"))


def price_changes(fact: DataFrame) -> DataFrame:
    """Every fact with the previous observation's price and its recency rank.

    Facts are numbered oldest first (observed_at, loaded_at, observation_id
    descending), the reverse of the latest order, by the skew-safe
    ``sequence_within``.
    """
    order = [F.col("observed_at").asc(), F.col("loaded_at").asc(), F.col("observation_id").desc()]
    seq = sequence_within(
        fact.select("observation_id", "product_key", "observed_at", "loaded_at", "price", "price_usd"),
        ["product_key"], order, previous=["price"], position_col="_seq", count_col="_n",
    )
    return seq.select(
        "observation_id", "product_key", "observed_at", "loaded_at", "price", "price_usd",
        "previous_price",
        (F.col("_n") - F.col("_seq") + 1).cast("bigint").alias("recency_rank"),
    )


def previous_prices(fact: DataFrame) -> DataFrame:
    """Native price of each product's last observation but one.

    The rank filter is planned with a partial group limit before the shuffle,
    so at most two rows per product leave each map task.
    """
    w = Window.partitionBy("product_key").orderBy(*latest_order())
    return (fact.select("product_key", "observed_at", "loaded_at", "observation_id", "price")
            .withColumn("_r", F.row_number().over(w)).filter(F.col("_r") == 2)
            .select("product_key", F.col("price").alias("previous_price")))


# ------------------------------------------------------------------- marts ----

def exact_medians(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Interpolated median of a decimal column per group, as ``median``; groups without values are left out.

    Equal values are counted first.  The middle is then found from running
    counts, so a group's values stream through a sort that can spill.
    """
    counted = df.filter(F.col(value).isNotNull()).groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_n"))
    group = Window.partitionBy(*keys)
    placed = counted.withColumn("_last", F.sum("_n").over(group.orderBy(value))).withColumn(
        "_all", F.sum("_n").over(group))
    holds_middle = (F.col("_last") * 2 >= F.col("_all")) & ((F.col("_last") - F.col("_n")) * 2 <= F.col("_all"))
    middle = (F.min(value) + F.max(value)) * F.lit("0.5").cast("decimal(2,1)")
    return placed.filter(holds_middle).groupBy(*keys).agg(middle.alias("median"))


def category_metrics(latest: DataFrame) -> DataFrame:
    """Category profile over current product state."""
    n = F.count(F.lit(1))
    medians = exact_medians(latest, ["category"], "price_usd").select(
        "category", F.round("median", 2).cast("decimal(18,2)").alias("median_price_usd"))
    return latest.groupBy("category").agg(
        n.alias("product_count"),
        F.count_distinct("source").alias("source_count"),
        F.array_join(F.sort_array(F.collect_set("source")), ", ").alias("sources"),
        F.count_distinct("brand").alias("brand_count"),
        F.round(F.try_divide(F.sum("price_usd"), F.count("price_usd").cast("decimal(20,0)")), 2)
        .cast("decimal(18,2)").alias("avg_price_usd"),
        F.min("price_usd").alias("min_price_usd"),
        F.max("price_usd").alias("max_price_usd"),
        F.round(F.count_if("is_available").cast("decimal(20,0)") / n.cast("decimal(20,0)"), 4)
        .cast("decimal(5,4)").alias("availability_ratio"),
        F.round(F.try_divide(F.sum("rating"), F.count("rating").cast("decimal(20,0)")), 2)
        .cast("decimal(3,2)").alias("avg_rating"),
        F.max("last_observed_at").alias("last_observed_at"),
    ).join(medians, ["category"], "left").select(
        "category", F.col("product_count").cast("bigint"), F.col("source_count").cast("bigint"),
        "sources", F.col("brand_count").cast("bigint"), "avg_price_usd", "median_price_usd",
        "min_price_usd", "max_price_usd", "availability_ratio", "avg_rating", "last_observed_at",
    )


def price_comparison(fact: DataFrame, state: DataFrame, metrics: DataFrame) -> DataFrame:
    """Price now, change since the previous observation, and category index."""
    medians = metrics.select("category", F.col("median_price_usd").alias("category_median_price_usd"))
    change = F.try_divide((F.col("price") - F.col("previous_price")) * F.lit(100), F.col("previous_price"))
    index = F.try_divide(F.col("price_usd"), F.col("category_median_price_usd"))
    return (
        state.join(previous_prices(fact), ["product_key"], "left")
        .join(medians, ["category"], "left")
        .select(
            "product_key", "source", "product_name", "brand", "category", "retailer", "currency",
            F.col("price").cast("decimal(12,2)").alias("latest_price"),
            F.col("previous_price").cast("decimal(12,2)"),
            F.round(change, 2).cast("decimal(18,2)").alias("price_change_pct"),
            "min_price", "max_price", "avg_price", "observation_count",
            F.col("price_usd").alias("latest_price_usd"),
            "category_median_price_usd",
            F.round(index, 3).cast("decimal(18,3)").alias("category_price_index"),
            "last_observed_at",
        )
    )
