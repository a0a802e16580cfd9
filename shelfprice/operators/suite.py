"""The default rule set of warehouse data checks, evaluated in few passes.

Rules are declared as data.  Row-level rules of a table are fused into one
aggregate of ``count_if`` terms; all uniqueness rules share one shuffle of
(rule, key) pairs, all relationship rules one anti-join on (rule, key), and
the singular checks one count.  The outcome is a single DataFrame with one
row per rule, so the whole suite runs as one Spark query.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import ts
from . import checks as C

SOURCES = ("api", "web", "dataset")
AVAILABILITY = ("in_stock", "low_stock", "out_of_stock", "unknown")
RUN_STATUS = ("running", "success", "failed")
SEVERITIES = ("critical", "warning", "info")
ACQUISITION = ("http_api", "web_scraping", "file_dataset")
HEALTH = ("running", "abandoned", "critical", "warning", "healthy")

ROW_KINDS = ("not_null", "accepted_values", "non_negative", "not_in_future", "value_between")


@dataclass(frozen=True)
class Rule:
    table: str
    kind: str
    columns: tuple[str, ...]
    severity: str = "critical"
    source: str | None = None
    values: tuple = ()
    parent: tuple[str, str] | None = None
    singular: str | None = None

    @property
    def name(self) -> str:
        scope = f"{self.table}.{self.source}" if self.source else self.table
        what = self.singular or "_".join(self.columns)
        return f"warehouse.{scope}.{self.kind}.{what}"


def default_rules() -> list[Rule]:
    """The 138 default bindings, table by table."""
    r: list[Rule] = []
    for s in SOURCES:
        t = "raw_observations"
        r.append(Rule(t, "unique", ("record_hash",), source=s))
        r += [Rule(t, "not_null", (c,), source=s)
              for c in ("record_hash", "source_product_id", "price", "observed_at", "raw_payload")]
        r.append(Rule(t, "non_negative", ("price",), source=s))
    r += [
        Rule("current_runs", "unique", ("run_id",)),
        Rule("current_runs", "not_null", ("run_id",)),
        Rule("current_runs", "accepted_values", ("status",), values=RUN_STATUS),
        Rule("source_runs", "unique", ("source_run_id",)),
        Rule("source_runs", "not_null", ("source_run_id",)),
        Rule("quality_results", "accepted_values", ("severity",), values=SEVERITIES),
        Rule("source_catalog", "unique", ("source",)),
        Rule("source_catalog", "not_null", ("source",)),
        Rule("source_catalog", "accepted_values", ("acquisition_method",), values=ACQUISITION),
        Rule("currency_rates", "unique", ("currency",)),
        Rule("currency_rates", "not_null", ("currency",)),
        Rule("currency_rates", "not_null", ("usd_rate",)),
        Rule("currency_rates", "non_negative", ("usd_rate",)),
        Rule("category_mapping", "unique_combination", ("source", "source_category")),
    ]
    for s in SOURCES:
        t = "stage_observations"
        r.append(Rule(t, "unique", ("observation_id",), source=s))
        r += [Rule(t, "not_null", (c,), source=s) for c in (
            "observation_id", "source", "source_product_id", "product_name", "retailer", "price",
            "currency", "observed_at", "loaded_at")]
        r += [
            Rule(t, "non_negative", ("price",), source=s),
            Rule(t, "relationship", ("currency",), source=s, parent=("currency_rates", "currency")),
            Rule(t, "accepted_values", ("availability",), source=s, values=AVAILABILITY),
            Rule(t, "value_between", ("rating",), source=s, values=(0, 5)),
            Rule(t, "not_in_future", ("observed_at",), source=s),
        ]
    t = "conform_observations"
    r.append(Rule(t, "unique", ("observation_id",)))
    r += [Rule(t, "not_null", (c,)) for c in ("observation_id", "product_key", "category", "price_usd")]
    r.append(Rule(t, "non_negative", ("price_usd",)))
    r += [
        Rule("dim_source", "unique", ("source_key",)),
        Rule("dim_source", "not_null", ("source_key",)),
        Rule("dim_source", "not_null", ("acquisition_method",)),
        Rule("dim_product", "unique_combination", ("source_key", "source_product_id")),
        Rule("dim_product", "unique", ("product_key",)),
    ]
    r += [Rule("dim_product", "not_null", (c,)) for c in (
        "product_key", "source_key", "product_name", "category", "observation_count")]
    r.append(Rule("dim_product", "relationship", ("source_key",), parent=("dim_source", "source_key")))
    t = "rebuild_price_facts"
    r.append(Rule(t, "unique", ("observation_id",)))
    r += [Rule(t, "not_null", (c,)) for c in (
        "observation_id", "product_key", "source", "price", "price_usd", "observed_at")]
    r += [
        Rule(t, "relationship", ("product_key",), parent=("dim_product", "product_key")),
        Rule(t, "relationship", ("source",), parent=("dim_source", "source_key")),
        Rule(t, "non_negative", ("price",)),
        Rule(t, "non_negative", ("price_usd",)),
        Rule(t, "not_in_future", ("observed_at",)),
    ]
    t = "product_latest"
    r += [
        Rule(t, "unique", ("product_key",)),
        Rule(t, "relationship", ("product_key",), parent=("dim_product", "product_key")),
        Rule(t, "not_null", ("product_key",)),
        Rule(t, "not_null", ("price_usd",)),
        Rule(t, "not_null", ("last_observed_at",)),
        Rule(t, "non_negative", ("price_usd",)),
        Rule(t, "not_in_future", ("last_observed_at",)),
        Rule("category_metrics", "unique", ("category",)),
        Rule("category_metrics", "not_null", ("category",)),
        Rule("category_metrics", "not_null", ("product_count",)),
        Rule("category_metrics", "value_between", ("availability_ratio",), values=(0, 1)),
        Rule("price_comparison", "unique", ("product_key",)),
        Rule("price_comparison", "not_null", ("product_key",)),
        Rule("price_comparison", "value_between", ("price_change_pct",), severity="warning", values=(-50, 50)),
        Rule("source_metrics", "unique", ("source",)),
        Rule("source_metrics", "not_null", ("source",)),
        Rule("source_metrics", "not_null", ("is_stale",)),
        Rule("run_health", "unique", ("run_id",)),
        Rule("run_health", "not_null", ("run_id",)),
        Rule("run_health", "accepted_values", ("health",), values=HEALTH),
        Rule("source_run_history", "unique", ("source_run_id",)),
        Rule("source_run_history", "not_null", ("source_run_id",)),
        Rule("source_run_history", "accepted_values", ("status",), values=RUN_STATUS),
        Rule("data_quality_mart", "unique", ("result_id",)),
        Rule("data_quality_mart", "not_null", ("result_id",)),
        Rule("conform_observations", "singular", (), severity="warning", singular="unmapped_categories"),
        Rule("product_latest", "singular", (), singular="products_missing_from_latest"),
        Rule("product_latest", "singular", (), singular="latest_mismatches"),
        Rule("rebuild_price_facts", "singular", (), singular="conflicting_prices"),
    ]
    return r


def _scoped(df: DataFrame, rule: Rule) -> DataFrame:
    return df.filter(F.col("source") == rule.source) if rule.source else df


def _row_violation(rule: Rule, as_of: str) -> Column:
    c = F.col(rule.columns[0])
    if rule.kind == "not_null":
        bad = c.isNull()
    elif rule.kind == "accepted_values":
        bad = c.isNotNull() & ~c.isin(list(rule.values))
    elif rule.kind == "non_negative":
        bad = c < 0
    elif rule.kind == "not_in_future":
        bad = c > ts(as_of) + F.make_dt_interval(F.lit(0), F.lit(1))
    elif rule.kind == "value_between":
        lo, hi = rule.values
        bad = c.isNotNull() & ((c < F.lit(lo)) | (c > F.lit(hi)))
    else:
        raise ValueError(rule.kind)
    if rule.source:
        bad = bad & (F.col("source") == rule.source)
    return F.coalesce(bad, F.lit(False))


def _singular(name: str, tables: Mapping[str, DataFrame]) -> DataFrame:
    if name == "unmapped_categories":
        return C.unmapped_categories(tables["conform_observations"], tables["category_mapping"])
    if name == "products_missing_from_latest":
        return C.products_missing_from_latest(tables["rebuild_price_facts"], tables["product_latest"])
    if name == "latest_mismatches":
        return C.latest_mismatches(tables["rebuild_price_facts"], tables["product_latest"])
    if name == "conflicting_prices":
        return C.conflicting_prices(tables["rebuild_price_facts"])
    raise ValueError(name)


def violation_counts(tables: Mapping[str, DataFrame], rules: Sequence[Rule], as_of: str) -> DataFrame:
    """(check_name, violations) for every rule that has at least one violation."""
    parts: list[DataFrame] = []
    by_table: dict[str, list[Rule]] = {}
    for rule in rules:
        if rule.kind in ROW_KINDS:
            by_table.setdefault(rule.table, []).append(rule)
    for table, trs in by_table.items():
        sums = tables[table].agg(*[F.count_if(_row_violation(x, as_of)).alias(f"c{i}")
                                   for i, x in enumerate(trs)])
        pairs = F.array(*[F.struct(F.lit(x.name).alias("check_name"), F.col(f"c{i}").alias("violations"))
                          for i, x in enumerate(trs)])
        parts.append(sums.select(F.inline(pairs)))

    keyed = []
    for rule in rules:
        if rule.kind == "unique":
            key = F.col(rule.columns[0]).cast("string")
            keyed.append(_scoped(tables[rule.table], rule).filter(key.isNotNull())
                         .select(F.lit(rule.name).alias("check_name"), key.alias("k")))
        elif rule.kind == "unique_combination":
            key = F.to_json(F.struct(*rule.columns), {"ignoreNullFields": "false"})
            keyed.append(_scoped(tables[rule.table], rule)
                         .select(F.lit(rule.name).alias("check_name"), key.alias("k")))
    if keyed:
        repeated = (reduce(DataFrame.unionByName, keyed).groupBy("check_name", "k").count()
                    .filter(F.col("count") > 1))
        parts.append(repeated.groupBy("check_name").agg(F.count(F.lit(1)).alias("violations")))

    children, parents = [], []
    for rule in rules:
        if rule.kind == "relationship":
            key = F.col(rule.columns[0]).cast("string")
            children.append(_scoped(tables[rule.table], rule).filter(key.isNotNull())
                            .select(F.lit(rule.name).alias("check_name"), key.alias("k")))
            ptable, pfield = rule.parent
            parents.append(tables[ptable].select(F.lit(rule.name).alias("check_name"),
                                                 F.col(pfield).cast("string").alias("k")))
    if children:
        orphans = reduce(DataFrame.unionByName, children).join(
            reduce(DataFrame.unionByName, parents).distinct(), ["check_name", "k"], "left_anti")
        parts.append(orphans.groupBy("check_name").agg(F.count(F.lit(1)).alias("violations")))

    singles = [_singular(x.singular, tables).select(F.lit(x.name).alias("check_name"))
               for x in rules if x.kind == "singular"]
    if singles:
        parts.append(reduce(DataFrame.unionByName, singles).groupBy("check_name")
                     .agg(F.count(F.lit(1)).alias("violations")))
    return reduce(DataFrame.unionByName, [p.select("check_name", F.col("violations").cast("bigint"))
                                          for p in parts])


def run_check_suite(spark: SparkSession, tables: Mapping[str, DataFrame], as_of: str,
                    rules: Sequence[Rule] | None = None, layer: str = "warehouse") -> DataFrame:
    """One outcome per rule: violation count against threshold 0 at the rule's severity."""
    rules = list(rules or default_rules())
    meta = spark.createDataFrame(
        [(x.name, x.table, x.kind, ",".join(x.columns) or x.singular, x.severity, x.source, i)
         for i, x in enumerate(rules)],
        "check_name string, table_name string, check_type string, target string, severity string, "
        "source string, seq int",
    )
    counts = violation_counts(tables, rules, as_of)
    n = F.coalesce(F.col("violations"), F.lit(0))
    return (
        meta.join(counts, ["check_name"], "left")
        .select(
            "check_name", "table_name", "check_type", "target", F.lit(layer).alias("layer"),
            "severity", F.when(n > 0, "fail").otherwise("pass").alias("status"), "source",
            n.cast("decimal(24,4)").alias("observed_value"),
            F.lit(0).cast("decimal(24,4)").alias("threshold"), "seq",
        )
    )


def suite_tables(t, as_of: str) -> dict[str, DataFrame]:
    """All tables the default rules read, derived from the stored tables.

    The conformed observations feed most of the other tables, so they are
    computed once and checkpointed; everything else stays lazy.
    """
    from ..session import materialize
    from . import runs as R
    from . import warehouse as W
    staged = W.stage_observations(t.raw_observations)
    conformed = materialize(W.conform_observations(staged, t.category_mapping, t.currency_rates))
    fact = W.rebuild_price_facts(conformed)
    dsrc = W.dim_source(t.source_catalog, conformed)
    dprod = W.dim_product(conformed)
    state = materialize(W.product_state(conformed, t.source_catalog))
    latest = W.product_latest(state)
    metrics = W.category_metrics(latest)
    runs = R.current_runs(t.run_events, t.alert_log)
    out = {
        "raw_observations": t.raw_observations,
        "source_catalog": t.source_catalog,
        "category_mapping": t.category_mapping,
        "currency_rates": t.currency_rates,
        "source_runs": t.source_runs,
        "quality_results": t.quality_results,
        "current_runs": runs,
        "stage_observations": staged,
        "conform_observations": conformed,
        "dim_source": dsrc,
        "dim_product": dprod,
        "rebuild_price_facts": fact,
        "product_latest": latest,
        "category_metrics": metrics,
        "price_comparison": W.price_comparison(fact, state, metrics),
        "source_run_history": R.source_run_history(t.source_runs),
        "run_health": R.run_health(runs, t.source_runs, t.quality_results, as_of),
        "source_metrics": R.source_metrics(dsrc, t.source_runs, t.quality_results, fact, as_of),
        "data_quality_mart": R.data_quality_mart(t.quality_results, runs),
    }
    return out
