"""Prices and listings over time: validity periods, monthly category trends and stock, prices at dated exchange rates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import ts
from ..session import materialize
from .sequence import sequence_within
from .warehouse import exact_medians, latest_first_key

TRACKED = ("product_name", "brand", "category", "price", "currency", "availability", "rating")


def product_history(conformed: DataFrame) -> DataFrame:
    """Validity periods of every product's tracked attributes, oldest first.

    A period starts where an attribute differs from the observation before it,
    so a return to earlier values is a new period.  Both numberings are safe for
    a product with very many observations.
    """
    rows = conformed.select("product_key", "observed_at", "loaded_at", "observation_id", *TRACKED)
    order = [F.col("observed_at").asc(), F.col("loaded_at").asc(), F.col("observation_id").desc()]
    placed = sequence_within(rows, ["product_key"], order, previous=TRACKED, count_col="observations")
    same = F.lit(True)
    for name in TRACKED:
        same &= F.col(name).eqNullSafe(F.col(f"previous_{name}"))
    starts = placed.filter((F.col("position") == 1) | ~same).select(
        "product_key", *TRACKED, F.col("observed_at").alias("valid_from"), F.col("position").alias("first"),
        "observations")
    # Counted from the newest period back, so that each one's predecessor is the period that ends it.
    periods = sequence_within(starts, ["product_key"], [F.col("first").desc()], previous=["valid_from", "first"],
                              position_col="back", count_col="versions")
    return periods.select(
        "product_key", (F.col("versions") - F.col("back") + 1).alias("version"), *TRACKED, "valid_from",
        F.col("previous_valid_from").alias("valid_to"), (F.col("back") == 1).alias("is_current"),
        (F.coalesce("previous_first", F.col("observations") + 1) - F.col("first")).alias("observation_count"))


def category_price_trend(conformed: DataFrame) -> DataFrame:
    """Monthly median price of each category, and the mean price change of the products seen before.

    Every product enters a month with its latest observation there.  Its price is
    compared with that of the last earlier month in which it was seen, so that
    products that come and go don't move the trend.
    """
    closing = materialize(
        conformed.groupBy("product_key", F.trunc("observed_at", "month").alias("month"))
        .agg(F.min_by(F.struct("category", "price_usd"), latest_first_key()).alias("last"))
        .select("product_key", "month", "last.*"))
    keys = ["month", "category"]
    before = F.lag("price_usd").over(Window.partitionBy("product_key").orderBy("month"))
    ratio = F.when((F.col("price_usd") > 0) & (F.col("before") > 0),
                   F.col("price_usd").cast("double") / F.col("before").cast("double"))
    medians = exact_medians(closing, keys, "price_usd").select(
        *keys, F.round("median", 2).cast("decimal(18,2)").alias("median_price_usd"))
    return (closing.withColumn("before", before).withColumn("ratio", ratio).groupBy(*keys)
            .agg(F.count(F.lit(1)).alias("product_count"), F.count("ratio").alias("matched_products"),
                 F.exp(F.avg(F.log("ratio"))).alias("price_ratio"))
            .join(medians, keys, "left")
            .select(*keys, "product_count", "median_price_usd", "matched_products", "price_ratio"))


def time_in_stock(conformed: DataFrame, as_of: str) -> DataFrame:
    """Per month and category: how long its products were tracked and available, and how often they ran out.

    An observation holds until the product's next one, the last until ``as_of``.
    """
    rows = conformed.select("product_key", "observed_at", "loaded_at", "observation_id", "category", "is_available")
    order = [F.col("observed_at").asc(), F.col("loaded_at").asc(), F.col("observation_id").desc()]
    placed = sequence_within(rows, ["product_key"], order, previous=["observed_at", "category", "is_available"],
                             count_col="observations")
    now = ts(as_of)

    def period(prefix: str, end: Column) -> Column:
        return F.struct(F.col(f"{prefix}category").alias("category"), F.col(f"{prefix}is_available").alias("is_available"),
                        F.col(f"{prefix}observed_at").alias("since"), F.least(end, now).alias("until"))

    # Each observation ends the period of the one before; the last one has a period of its own besides.
    periods = F.array(F.when(F.col("position") > 1, period("previous_", F.col("observed_at"))),
                      F.when(F.col("position") == F.col("observations"), period("", now)))
    spans = placed.select("product_key", F.inline(F.array_compact(periods))).filter("since < until")
    moment = F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), F.lit("0.000001").cast("decimal(18,6)"))
    months = F.sequence(F.trunc("since", "month"), F.trunc(F.col("until") - moment, "month"), F.expr("interval 1 month"))
    spans = spans.withColumn("month", F.explode(months))
    begin, finish = F.col("month").cast("timestamp"), F.add_months("month", 1).cast("timestamp")
    length = F.unix_micros(F.least("until", finish)) - F.unix_micros(F.greatest("since", begin))
    tracked = spans.withColumn("length", length).groupBy("month", "category").agg(
        F.count_distinct("product_key").alias("products"), F.sum("length").alias("tracked"),
        F.sum(F.when(F.col("is_available"), F.col("length")).otherwise(0)).alias("available"))
    ran_out = placed.filter(F.col("previous_is_available") & ~F.col("is_available") & (F.col("observed_at") <= now))
    stockouts = ran_out.groupBy(F.trunc("observed_at", "month").alias("month"), "category").agg(
        F.count(F.lit(1)).alias("stockouts"))
    return tracked.join(stockouts, ["month", "category"], "left").select(
        "month", "category", "products", (F.col("tracked") / 3.6e9).alias("tracked_hours"),
        (F.col("available") / F.col("tracked")).alias("available_share"),
        F.coalesce("stockouts", F.lit(0)).cast("long").alias("stockouts"))


def convert_at_daily_rates(fact: DataFrame, rates: DataFrame) -> DataFrame:
    """Every fact with its price in USD at the latest rate up to the day of its observation.

    ``rates`` has ``currency``, ``rate_date`` and ``daily_rate``.  The rate is looked
    up once for each currency and day of the facts, so late facts are no special case.
    Facts before the first rate of their currency, or without any, keep NULL.
    """
    dated = rates.groupBy("currency", F.col("rate_date").alias("observed_date")).agg(F.max("daily_rate").alias("daily_rate"))
    days = fact.select("currency", "observed_date").distinct()
    newest = F.last(F.when(F.col("daily_rate").isNotNull(), F.struct("observed_date", "daily_rate")), ignorenulls=True)
    found = days.withColumn("asked", F.lit(True)).join(dated, ["currency", "observed_date"], "full").withColumn(
        "rate", newest.over(Window.partitionBy("currency").orderBy("observed_date"))).filter("asked and rate is not null").select(
        "currency", "observed_date", F.col("rate.observed_date").alias("rate_date"), "rate.daily_rate")
    return fact.join(found, ["currency", "observed_date"], "left").select(
        "observation_id", "product_key", "observed_date", "price", "currency", "rate_date",
        F.col("daily_rate").cast("decimal(18,8)").alias("daily_rate"),
        F.round(F.col("price") * F.col("daily_rate"), 2).cast("decimal(18,2)").alias("price_usd"),
        F.col("price_usd").alias("static_price_usd"))
