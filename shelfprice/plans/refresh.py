"""Refreshing the stored dimensions and marts after a load, with a list of what changed."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators import warehouse as W
from ..session import materialize

# Each refreshed mart and its key.
MARTS = {"dim_source": "source_key", "dim_product": "product_key", "product_latest": "product_key",
         "category_metrics": "category", "price_comparison": "product_key"}


def write_marts(conformed: DataFrame, catalog: DataFrame, root: str) -> dict[str, DataFrame]:
    """Build all marts in full, store each in its own folder under ``root``, and read them back."""
    state = materialize(W.product_state(conformed, catalog))
    metrics = W.category_metrics(state)
    built = {"dim_source": W.dim_source(catalog, conformed), "dim_product": W.dim_product(conformed),
             "product_latest": W.product_latest(state), "category_metrics": metrics,
             "price_comparison": W.price_comparison(conformed, state, metrics)}
    for name, mart in built.items():
        mart.write.parquet(f"{root}/{name}")
    return {name: conformed.sparkSession.read.parquet(f"{root}/{name}") for name in MARTS}


def changed_rows(old: DataFrame, new: DataFrame, key: str) -> DataFrame:
    """``row_key`` and ``change`` of the rows that were added, removed or changed; NULL equals NULL."""
    others = [c for c in new.columns if c != key]
    before = old.select(F.col(key).alias("row_key"), F.struct(*others).alias("before"))
    after = new.select(F.col(key).alias("row_key"), F.struct(*others).alias("after"))
    change = (F.when(F.col("before").isNull(), "added").when(F.col("after").isNull(), "removed")
              .when(~F.col("before").eqNullSafe(F.col("after")), "changed"))
    return before.join(after, "row_key", "full").select("row_key", change.alias("change")).dropna(subset="change")


def refresh_marts(stored: Mapping[str, DataFrame], conformed: DataFrame, catalog: DataFrame, root: str) -> DataFrame:
    """Store every mart anew under ``root``, a fresh folder, and list each row that differs from ``stored``."""
    fresh = write_marts(conformed, catalog, root)
    return reduce(DataFrame.unionByName, [
        changed_rows(stored[name], fresh[name], key).select(F.lit(name).alias("mart"), "row_key", "change")
        for name, key in MARTS.items()])
