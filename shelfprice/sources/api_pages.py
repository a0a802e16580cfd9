"""Saved API responses: page selection, envelope checks and product records.

Each page body is parsed once into a variant.  A batch's page window is capped
at ``max_pages`` rows before any window function runs, so per-batch windows
stay small whatever the batch size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_INTEGERS = ("TINYINT", "SMALLINT", "INT", "BIGINT")


def _is_type(v: Column, *prefixes: str) -> Column:
    t = F.schema_of_variant(v)
    cond = F.lit(False)
    for p in prefixes:
        cond = cond | t.startswith(p)
    return F.coalesce(v.isNotNull() & cond, F.lit(False))


def _non_negative_int(v: Column, field: str) -> Column:
    x = F.try_variant_get(v, f"$.{field}", "variant")
    return _is_type(x, *_INTEGERS) & F.coalesce(F.try_variant_get(x, "$", "bigint") >= 0, F.lit(False))


def parsed_api_pages(landed: DataFrame) -> DataFrame:
    """API pages with their envelope parsed and judged readable or not."""
    pages = landed.filter((F.col("source") == "api") & F.col("page_no").isNotNull()).select(
        "landed_id", "source", "pipeline_run_id", "source_run_id", "page_no", "url", "fetched_at",
        "http_status", F.try_parse_json("body").alias("_v"))
    products = F.try_variant_get(F.col("_v"), "$.products", "array<variant>")
    readable = (
        (F.col("http_status") == 200)
        & _is_type(F.col("_v"), "OBJECT")
        & F.coalesce(F.forall(products, lambda x: _is_type(x, "OBJECT")), F.lit(False))
        & _non_negative_int(F.col("_v"), "total")
        & _non_negative_int(F.col("_v"), "skip")
        & _non_negative_int(F.col("_v"), "limit")
    )
    return pages.select(
        "landed_id", "source", "pipeline_run_id", "source_run_id", "page_no", "url", "fetched_at",
        readable.alias("readable"),
        F.when(readable, products).alias("products"),
        F.when(readable, F.try_variant_get(F.col("_v"), "$.total", "bigint")).alias("total"),
    )


def select_api_pages(landed: DataFrame, max_pages: int = 20) -> DataFrame:
    """Pages read per batch: in order from 1 up to an empty page, the total, or the cap.

    Adds ``products_on_page``, ``readable`` and ``first_seq`` (record number of
    the page's first product in its batch).
    """
    pages = parsed_api_pages(landed).filter(F.col("page_no").between(1, max_pages))
    # Of a page saved more than once the first copy is read.
    copies = Window.partitionBy("source_run_id", "page_no").orderBy("landed_id")
    pages = pages.withColumn("_copy", F.row_number().over(copies)).filter(F.col("_copy") == 1).drop("_copy")
    w = Window.partitionBy("source_run_id").orderBy("page_no", "landed_id")
    n = F.size(F.col("products"))
    pages = pages.withColumn("products_on_page", F.when(F.col("readable"), n).cast("bigint"))
    running = F.sum(F.coalesce(F.col("products_on_page"), F.lit(0))).over(w)
    stop = (~F.col("readable")) | (F.col("products_on_page") == 0) | (running >= F.col("total")) | (
        F.col("page_no") == max_pages)
    ranked = (
        pages.withColumn("_running", running)
        .withColumn("_stop", stop.cast("int"))
        .withColumn("_pos", F.row_number().over(w))
        .withColumn("_stops_before", F.coalesce(
            F.sum("_stop").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    )
    taken = ranked.filter((F.col("_pos") == F.col("page_no")) & (F.col("_stops_before") == 0))
    return taken.select(
        "landed_id", "source", "pipeline_run_id", "source_run_id", F.col("page_no").cast("int"),
        "products_on_page", "url", "fetched_at", "readable", "products",
        (F.col("_running") - F.coalesce(F.col("products_on_page"), F.lit(0)) + 1).alias("first_seq"),
    )


def api_structure_errors(selected: DataFrame) -> DataFrame:
    """Batches with a selected page that is not a readable envelope."""
    return selected.filter(~F.col("readable")).groupBy("source_run_id").agg(
        F.first("source").alias("source"),
        F.concat(F.lit("unexpected products envelope on page "),
                 F.min("page_no").cast("string")).alias("error"))


def explode_api_pages(selected: DataFrame) -> DataFrame:
    """One source record per product object on the selected pages of sound batches."""
    broken = api_structure_errors(selected).select("source_run_id")
    good = selected.join(broken, ["source_run_id"], "left_anti")
    rows = good.select(
        "source", "pipeline_run_id", "source_run_id", "url", "fetched_at", "first_seq",
        F.posexplode("products").alias("pos", "p"))
    return rows.select(
        "source", "pipeline_run_id", "source_run_id",
        (F.col("first_seq") + F.col("pos")).cast("bigint").alias("record_seq"),
        F.try_variant_get(F.col("p"), "$.id", "string").alias("record_ref"),
        F.col("url").alias("source_url"),
        F.col("fetched_at").alias("extracted_at"),
        F.to_json(F.col("p")).alias("raw_payload"),
        F.col("p").alias("_v"),
    )
