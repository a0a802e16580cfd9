"""Runnable jobs: each takes a Spark session and the folder holding the stored
tables and returns the job's result as a DataFrame.

Jobs that write (ingestion, fact loads, the warehouse build, streams) write
into a fresh folder under the cluster's shared folder (``spark.checkpoint.dir``)
and return what they wrote, read back.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .functions import columns as FN
from .operators import artifacts as A
from .operators import checks as C
from .operators import contract as K
from .operators import explorer as E
from .operators import history as H
from .operators import monitoring as M
from .operators import normalize as N
from .operators import reports as P
from .operators import runs as R
from .operators import suite as S
from .operators import warehouse as W
from .plans import attempts as AT
from .plans import daily as D
from .plans import facts as FX
from .plans import finish as PF
from .plans import ingestion as I
from .plans import sinks
from .plans import warehouse_build as B
from .session import configure, materialize, new_output_root
from .sources import api_pages as AP
from .sources import feed as FD
from .sources import web_pages as WP
from .sources.tables import Tables
from .streaming import facts_stream as XF
from .streaming import ingest_stream as XI
from .streaming import price_drops as XD

# The clock the jobs run at unless told otherwise.
AS_OF = "2026-10-01T12:00:00Z"
# Time range of the duration and volume series.
SERIES_START = "2026-09-01T00:00:00Z"


def _t(spark: SparkSession, folder: str) -> Tables:
    configure(spark)
    return Tables(spark, folder)


def _conformed(t: Tables) -> DataFrame:
    return W.conformed_from_raw(t.raw_observations, t.category_mapping, t.currency_rates)


def _fact(t: Tables) -> DataFrame:
    return W.rebuild_price_facts(_conformed(t))


def _state(t: Tables) -> DataFrame:
    """The one-row-per-product table, computed once for all that derives from it."""
    return materialize(W.product_state(_conformed(t), t.source_catalog))


def _latest(t: Tables) -> DataFrame:
    return W.product_latest(W.product_state(_conformed(t), t.source_catalog))


def _runs(t: Tables) -> DataFrame:
    return R.current_runs(t.run_events, t.alert_log)


# ---------------------------------------------------------------- warehouse ----

def stage_observations(spark: SparkSession, folder: str) -> DataFrame:
    return W.stage_observations(_t(spark, folder).raw_observations)


def conform_observations(spark: SparkSession, folder: str) -> DataFrame:
    return _conformed(_t(spark, folder))


def dim_source(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return W.dim_source(t.source_catalog, _conformed(t))


def dim_product(spark: SparkSession, folder: str) -> DataFrame:
    return W.dim_product(_conformed(_t(spark, folder)))


def product_latest(spark: SparkSession, folder: str) -> DataFrame:
    return _latest(_t(spark, folder))


def price_statistics(spark: SparkSession, folder: str) -> DataFrame:
    return W.price_statistics(_fact(_t(spark, folder)))


def price_changes(spark: SparkSession, folder: str) -> DataFrame:
    return W.price_changes(_fact(_t(spark, folder)))


def category_metrics(spark: SparkSession, folder: str) -> DataFrame:
    return W.category_metrics(_state(_t(spark, folder)))


def _comparison(t: Tables, state: DataFrame | None = None) -> DataFrame:
    state = state or _state(t)
    return W.price_comparison(_fact(t), state, W.category_metrics(state))


def price_comparison(spark: SparkSession, folder: str) -> DataFrame:
    return _comparison(_t(spark, folder))


def _explorer(t: Tables, sources=(), categories=(), brands=(), search="", state: DataFrame | None = None) -> DataFrame:
    state = state or _state(t)
    return E.product_explorer(state, _comparison(t, state), sources, categories, brands, search)


def product_explorer(spark: SparkSession, folder: str, sources: Sequence[str] = (),
                     categories: Sequence[str] = (), brands: Sequence[str] = (), search: str = "") -> DataFrame:
    return _explorer(_t(spark, folder), sources, categories, brands, search)


def category_source_medians(spark: SparkSession, folder: str, sources: Sequence[str] = (),
                            categories: Sequence[str] = (), brands: Sequence[str] = (),
                            search: str = "") -> DataFrame:
    return E.category_source_medians(E.filter_products(_latest(_t(spark, folder)), sources, categories, brands, search))


def explorer_facets(spark: SparkSession, folder: str, sources: Sequence[str] = (),
                    categories: Sequence[str] = (), brands: Sequence[str] = (), search: str = "") -> DataFrame:
    t = _t(spark, folder)
    state = _state(t)
    return E.explorer_facets(state, _explorer(t, sources, categories, brands, search, state))


def rebuild_price_facts(spark: SparkSession, folder: str) -> DataFrame:
    """Full rebuild: write the fact table anew, by observation month."""
    t = _t(spark, folder)
    path = new_output_root(spark, "price_facts") + "/fct_price_observation"
    FX.write_fact(_fact(t), path)
    return FX.read_fact(spark, path).select(*W.FACT_COLUMNS)


def incremental_price_facts_from(spark: SparkSession, conformed: DataFrame, fact_path: str) -> DataFrame:
    """Load conformed rows after the fact's high-water mark into the fact at ``fact_path``."""
    FX.load_increment(spark, conformed, fact_path)
    return FX.read_fact(spark, fact_path).select(*W.FACT_COLUMNS)


def evolve_fact_schema_from(spark: SparkSession, delta: DataFrame, fact_path: str) -> DataFrame:
    """Append delta rows that carry an extra column to the fact at ``fact_path``."""
    return FX.evolve_fact_schema(spark, delta, fact_path)


def stream_price_facts(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the raw layer into the fact; the checkpoint keeps the progress."""
    t = _t(spark, folder)
    root = new_output_root(spark, "fact_stream")
    q = XF.stream_price_facts(spark, t.folder, t.category_mapping, t.currency_rates,
                              f"{root}/fct_price_observation", f"{root}/_checkpoint",
                              file_glob="raw_observations*.parquet")
    q.awaitTermination()
    return XF.read_streamed_facts(spark, f"{root}/fct_price_observation")


def stream_price_drops(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Stream the raw layer and return every price drop reported; with the same ``root`` it goes on where it stopped."""
    t = _t(spark, folder)
    root = root or new_output_root(spark, "price_drops")
    XD.stream_price_drops(spark, t.folder, root, file_glob="raw_observations*.parquet").awaitTermination()
    return XD.read_price_drops(spark, root)


# ------------------------------------------------------------------ checks ----

def check_not_null(spark: SparkSession, folder: str) -> DataFrame:
    return C.check_not_null(_conformed(_t(spark, folder)), "price_usd", ["observation_id", "source", "currency"])


def check_unique(spark: SparkSession, folder: str) -> DataFrame:
    return C.check_unique(_t(spark, folder).raw_observations, "record_hash")


def check_accepted_values(spark: SparkSession, folder: str) -> DataFrame:
    return C.check_accepted_values(_t(spark, folder).quality_results, "status",
                                   ("pass", "fail", "error", "skipped"))


def check_relationships(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return C.check_relationships(W.stage_observations(t.raw_observations), "currency", t.currency_rates,
                                 "currency", ["observation_id", "currency"])


def check_non_negative(spark: SparkSession, folder: str) -> DataFrame:
    return C.check_non_negative(_t(spark, folder).source_runs, "rows_rejected", ["source_run_id"])


def check_not_in_future(spark: SparkSession, folder: str, as_of: str = AS_OF, hours: int = 1) -> DataFrame:
    return C.check_not_in_future(_t(spark, folder).raw_observations, "observed_at", as_of, hours, ["id"])


def check_value_between(spark: SparkSession, folder: str, lo=0, hi=5) -> DataFrame:
    return C.check_value_between(_t(spark, folder).raw_observations, "rating", lo, hi, ["id"])


def check_unique_combination(spark: SparkSession, folder: str) -> DataFrame:
    return C.check_unique_combination(_fact(_t(spark, folder)), ["product_key", "observed_at"])


def unmapped_categories(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return C.unmapped_categories(_conformed(t), t.category_mapping)


def products_missing_from_latest(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    conformed = _conformed(t)
    return C.products_missing_from_latest(W.rebuild_price_facts(conformed),
                                          W.product_latest(W.product_state(conformed, t.source_catalog)))


def latest_mismatches(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    conformed = _conformed(t)
    return C.latest_mismatches(W.rebuild_price_facts(conformed),
                               W.product_latest(W.product_state(conformed, t.source_catalog)))


def conflicting_prices(spark: SparkSession, folder: str) -> DataFrame:
    return C.conflicting_prices(_fact(_t(spark, folder)))


def price_swings(spark: SparkSession, folder: str, limit: float = 50) -> DataFrame:
    return C.price_swings(_comparison(_t(spark, folder)), limit)


def source_freshness(spark: SparkSession, folder: str, as_of: str = AS_OF, warn: int = 26,
                     error: int = 72) -> DataFrame:
    """Freshness outcome of each crawled source, appended to the quality results."""
    outcomes = C.source_freshness(_t(spark, folder).raw_observations, as_of, warn, error)
    path = sinks.append_quality_results(outcomes, new_output_root(spark, "freshness"), as_of)
    return spark.read.parquet(path).select(*outcomes.columns)


def classify_freshness_artifacts(spark: SparkSession, folder: str) -> DataFrame:
    return A.classify_freshness_artifacts(_t(spark, folder).build_artifacts)


def classify_build_results(spark: SparkSession, folder: str) -> DataFrame:
    return A.classify_build_results(_t(spark, folder).build_artifacts)


def run_check_suite(spark: SparkSession, folder: str, as_of: str = AS_OF) -> DataFrame:
    t = _t(spark, folder)
    return S.run_check_suite(spark, S.suite_tables(t, as_of), as_of)


# ---------------------------------------------------------------- sources ----

def check_source_structure(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    api = AP.api_structure_errors(AP.select_api_pages(t.landed.filter(F.col("source") == "api")))
    web = I.web_crawl(t.landed)[5].withColumn("source", F.lit("web"))
    feed = FD.feed_structure_errors(t.feed_rows)
    cols = ["source_run_id", "source", "error"]
    return api.select(*cols).unionByName(web.select(*cols)).unionByName(feed.select(*cols))


def select_api_pages(spark: SparkSession, folder: str, max_pages: int = 20) -> DataFrame:
    return AP.select_api_pages(_t(spark, folder).landed, max_pages).select(
        "landed_id", "source_run_id", "page_no", "products_on_page")


def explode_api_pages(spark: SparkSession, folder: str, max_pages: int = 20) -> DataFrame:
    return AP.explode_api_pages(AP.select_api_pages(_t(spark, folder).landed, max_pages)).select(
        "source_run_id", "record_seq", "record_ref", "source_url", "extracted_at", "raw_payload")


def _parsed(t: Tables) -> DataFrame:
    return WP.parse_web_pages(t.landed)


def extract_category_links(spark: SparkSession, folder: str) -> DataFrame:
    return WP.extract_category_links(_parsed(_t(spark, folder))).select("landed_id", "source_run_id", "name", "url")


def extract_listings(spark: SparkSession, folder: str) -> DataFrame:
    return WP.extract_listings(_parsed(_t(spark, folder)))


def select_categories(spark: SparkSession, folder: str,
                      wanted: Sequence[str] = WP.WANTED_CATEGORIES) -> DataFrame:
    return WP.select_categories(_parsed(_t(spark, folder)), wanted)


def walk_listing_pages(spark: SparkSession, folder: str, max_pages: int = 3) -> DataFrame:
    parsed = _parsed(_t(spark, folder))
    return WP.walk_listing_pages(WP.select_categories(parsed), parsed, max_pages).select(
        "source_run_id", "category", "page_index", "landed_id", "url")


def flag_robots_allowed(spark: SparkSession, folder: str, agent: str = WP.CRAWLER_AGENT) -> DataFrame:
    return I.web_crawl(_t(spark, folder).landed, agent=agent)[4]


def read_dataset_csv_files(spark: SparkSession, root: str, deliveries: DataFrame) -> DataFrame:
    """Records of the delivered CSV files under ``root`` (see ``sources.feed``)."""
    return FD.read_dataset_csv(spark, root, deliveries)


# -------------------------------------------------------------- normalize ----

def _web_candidates(t: Tables) -> DataFrame:
    return I.extract_web(t.landed).candidates


def normalize_api(spark: SparkSession, folder: str, base_url: str = N.API_BASE_URL) -> DataFrame:
    return N.public_candidates(I.extract_api(_t(spark, folder).landed, base_url=base_url).candidates)


def normalize_web(spark: SparkSession, folder: str) -> DataFrame:
    return N.public_candidates(_web_candidates(_t(spark, folder)))


def normalize_dataset(spark: SparkSession, folder: str) -> DataFrame:
    """Candidates of every feed row; a column that a file lacks counts as blank."""
    return N.public_candidates(N.normalize_dataset(FD.feed_records(_t(spark, folder).feed_rows)))


def _all_candidates(t: Tables, broken_feeds: bool = False) -> DataFrame:
    """Candidates of all sources; ``broken_feeds`` adds those of files without a required column."""
    feed = N.normalize_dataset(FD.feed_records(t.feed_rows)) if broken_feeds else \
        I.extract_dataset(t.feed_rows).candidates
    parts = [I.extract_api(t.landed).candidates, _web_candidates(t), feed]
    cols = list(N.CANDIDATE_COLUMNS) + ["parse_errors", *N.CONTEXT_COLUMNS]
    out = parts[0].select(*cols)
    for p in parts[1:]:
        out = out.unionByName(p.select(*cols))
    return out


def _validated(t: Tables, as_of: str, *columns: str) -> DataFrame:
    """``columns`` of every validated record, computed once: a filter on them would repeat their conversion."""
    return materialize(K.with_hash(K.validate_observations(_all_candidates(t), as_of)).select(*columns))


def _hashed(t: Tables, as_of: str) -> DataFrame:
    """Batch, number and content hash of every valid record."""
    return _validated(t, as_of, "source_run_id", "record_seq", "record_hash").dropna(subset="record_hash")


REJECT_COLUMNS = ("source_run_id", "record_seq", "source", "record_ref", "source_url", "errors", "raw_payload", "valid")


def validate_observations(spark: SparkSession, folder: str, as_of: str = AS_OF) -> DataFrame:
    candidates = _all_candidates(_t(spark, folder), broken_feeds=True)
    return K.validate_observations(candidates, as_of).select("source_run_id", "record_seq", "source", "valid",
                                                             "error_fields")


def with_record_hash(spark: SparkSession, folder: str, as_of: str = AS_OF) -> DataFrame:
    return _hashed(_t(spark, folder), as_of)


def dedup_batch(spark: SparkSession, folder: str, as_of: str = AS_OF) -> DataFrame:
    return K.dedup_batch(_hashed(_t(spark, folder), as_of))


def split_rejects(spark: SparkSession, folder: str, as_of: str = AS_OF) -> DataFrame:
    """Rejects of every readable batch, written partitioned by source and batch."""
    rejects = K.split_rejects(_validated(_t(spark, folder), as_of, *REJECT_COLUMNS), as_of)
    path = sinks.write_rejects(rejects, new_output_root(spark, "rejects"))
    return spark.read.parquet(path).select(
        "source_run_id", "record_seq", "source", "source_record_ref", "source_url", "errors",
        "raw_payload", "rejected_at")


def write_rejects(spark: SparkSession, folder: str, as_of: str = AS_OF) -> DataFrame:
    """The store of rejects after every readable batch, blocked ones included, has written its own."""
    validated = _validated(_t(spark, folder), as_of, *REJECT_COLUMNS, "pipeline_run_id")
    runs = validated.select("source_run_id", "pipeline_run_id").distinct()
    rejects = K.split_rejects(validated, as_of).drop("pipeline_run_id").join(runs, "source_run_id")
    path = sinks.write_rejects(rejects, new_output_root(spark, "rejects"))
    return spark.read.parquet(path).select(
        "source_run_id", "record_seq", "pipeline_run_id", "source", "source_record_ref", "source_url", "errors",
        "raw_payload", "rejected_at")


def classify_availability(spark: SparkSession, folder: str) -> DataFrame:
    texts = _t(spark, folder).feed_rows.select(F.col("availability").alias("availability_text")).distinct()
    return texts.select("availability_text", FN.classify_availability("availability_text").alias("availability"))


def _listing_texts(t: Tables, col: str) -> DataFrame:
    return WP.extract_listings(_parsed(t)).select(col).distinct()


def extract_prices(spark: SparkSession, folder: str) -> DataFrame:
    texts = _listing_texts(_t(spark, folder), "price_text")
    amount = FN.price_amount("price_text")
    return texts.select("price_text", amount.alias("amount"), FN.price_currency("price_text").alias("currency"),
                        amount.isNotNull().alias("matched"))


def map_star_ratings(spark: SparkSession, folder: str) -> DataFrame:
    texts = _listing_texts(_t(spark, folder), "rating_text")
    stars = FN.star_rating("rating_text")
    return texts.select("rating_text", stars.cast("int").alias("rating"),
                        (F.col("rating_text").isNull() | stars.isNotNull()).alias("known"))


def derive_product_slugs(spark: SparkSession, folder: str) -> DataFrame:
    texts = _listing_texts(_t(spark, folder), "product_url")
    return texts.select("product_url", FN.url_slug("product_url").alias("slug"))


# -------------------------------------------------------------- ingestion ----

def _ingest_job(spark: SparkSession, folder: str, source: str, as_of: str, max_reject_ratio: float,
                min_rows: int, root: str | None = None, feed_rows: DataFrame | None = None) -> DataFrame:
    """Ingest one source and append its rows, rejects, outcomes and attempts under ``root``.

    A later run with the same ``root`` skips what is stored there and records its
    attempts under ids of their own; without one the output goes to a fresh folder.
    """
    t = _t(spark, folder)
    root = root or new_output_root(spark, f"ingest_{source}")
    if feed_rows is None and source == "dataset":
        feed_rows = t.feed_rows
    checked = I.check(I.extract_source(source, t.landed, feed_rows), as_of, max_reject_ratio, min_rows)
    attempts = AT.begin(checked.batches, root, keep_first_id=True)
    result = I.load(checked, AT.known_hashes(spark, t.raw_observations, root), as_of, max_reject_ratio, min_rows)
    runs = materialize(result.source_runs)
    AT.write_rows(result, attempts, root)
    AT.end(replace(result, source_runs=runs), attempts, root)
    return runs.select(*I.SOURCE_RUN_OUTPUT)


def rerun_ingestion_of(spark: SparkSession, folder: str, feed_rows: DataFrame, as_of: str = AS_OF,
                       root: str | None = None) -> DataFrame:
    """Ingest all batches three times, the first time interrupted, and report every attempt.

    ``feed_rows`` are the records of the delivered files.
    """
    t = _t(spark, folder)
    root = root or new_output_root(spark, "rerun")
    sources = {source: I.check(I.extract_source(source, t.landed, feed_rows), as_of) for source in D.EXPECTED}
    for interrupted in (True, False, False):
        AT.attempt_all(spark, sources, t.raw_observations, root, as_of, interrupted)
    return AT.attempt_report(spark, root)


def ingest_api_pages(spark: SparkSession, folder: str, as_of: str = AS_OF, max_reject_ratio: float = 0.2,
                     min_rows: int = 1, root: str | None = None) -> DataFrame:
    return _ingest_job(spark, folder, "api", as_of, max_reject_ratio, min_rows, root)


def ingest_web_pages(spark: SparkSession, folder: str, as_of: str = AS_OF, max_reject_ratio: float = 0.2,
                     min_rows: int = 1, root: str | None = None) -> DataFrame:
    return _ingest_job(spark, folder, "web", as_of, max_reject_ratio, min_rows, root)


def ingest_dataset_feed(spark: SparkSession, folder: str, as_of: str = AS_OF, max_reject_ratio: float = 0.2,
                        min_rows: int = 1, root: str | None = None, feed_rows: DataFrame | None = None) -> DataFrame:
    """Ingest ``feed_rows``, as read from the delivered CSV files, or else the stored feed table."""
    return _ingest_job(spark, folder, "dataset", as_of, max_reject_ratio, min_rows, root, feed_rows)


def _all_ingest(t: Tables, as_of: str, max_reject_ratio: float = 0.2, min_rows: int = 1):
    return [I.ingest_source(s, t.landed, t.feed_rows, t.raw_observations, as_of, max_reject_ratio, min_rows)
            for s in ("api", "web", "dataset")]


def batch_counts(spark: SparkSession, folder: str, as_of: str = AS_OF) -> DataFrame:
    parts = [r.counts for r in _all_ingest(_t(spark, folder), as_of)]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def ingestion_gate(spark: SparkSession, folder: str, as_of: str = AS_OF, max_reject_ratio: float = 0.2,
                   min_rows: int = 1) -> DataFrame:
    """Gate and load outcomes of every batch, appended to the quality results."""
    parts = [r.outcomes for r in _all_ingest(_t(spark, folder), as_of, max_reject_ratio, min_rows)]
    outcomes = parts[0].unionByName(parts[1]).unionByName(parts[2])
    path = sinks.append_quality_results(outcomes, new_output_root(spark, "gate"))
    return spark.read.parquet(path).select("source_run_id", "check_name", "source", "layer", "severity",
                                           "status", "observed_value", "threshold")


def append_new_observations(spark: SparkSession, folder: str, as_of: str = AS_OF,
                            root: str | None = None) -> DataFrame:
    """Feed observations that neither the raw table nor ``root`` holds, appended there by source and batch."""
    t = _t(spark, folder)
    root = root or new_output_root(spark, "append")
    result = I.ingest_source("dataset", None, t.feed_rows, sinks.known_hashes(spark, t.raw_observations, root), as_of)
    rows = materialize(result.new_rows)
    sinks.write_raw(rows, root)
    return rows.select(
        "record_hash", "source_run_id", "pipeline_run_id", "source", "source_product_id", "product_name",
        "brand", "category", "price", "currency", "availability", "rating", "product_url", "observed_at",
        "loaded_at")


def stream_ingest(spark: SparkSession, folder: str, as_of: str = AS_OF) -> DataFrame:
    t = _t(spark, folder)
    root = new_output_root(spark, "ingest_stream")
    XI.stream_ingest(spark, t.folder, t.raw_observations, root, f"{root}/_checkpoint", as_of)
    return XI.streamed_raw(spark, root)


def _newest_delivery(t: Tables) -> str | None:
    """The run that received the newest feed delivery."""
    return t.feed_rows.agg(F.max_by("pipeline_run_id", F.struct("delivered_at", "pipeline_run_id"))).first()[0]


def daily_run(spark: SparkSession, folder: str, as_of: str = AS_OF, root: str | None = None) -> DataFrame:
    t = _t(spark, folder)
    return D.daily_run(spark, t, root or new_output_root(spark, "daily_run"), as_of, shared_run=_newest_delivery(t))


def refresh_operations_marts(spark: SparkSession, folder: str, as_of: str = AS_OF, root: str | None = None) -> DataFrame:
    """The health of every run after the day's runs, attempts and check outcomes have been recorded."""
    root = root or new_output_root(spark, "daily_run")
    daily_run(spark, folder, as_of, root)
    return spark.read.parquet(f"{root}/operations/run_health").select(
        "run_id", "status", "rows_extracted", "rows_loaded", "rows_rejected", "source_runs", "failed_source_runs", "health")


def build_warehouse(spark: SparkSession, folder: str, as_of: str = AS_OF) -> DataFrame:
    t = _t(spark, folder)
    tables = B.layer_tables(t.raw_observations, t.source_catalog, t.category_mapping, t.currency_rates,
                            t.source_runs, t.run_events, t.alert_log, t.quality_results, as_of)
    return B.build_warehouse(spark, tables, new_output_root(spark, "warehouse"), as_of)


# ---------------------------------------------------------------- ops ----

def current_runs(spark: SparkSession, folder: str) -> DataFrame:
    return _runs(_t(spark, folder))


def source_run_history(spark: SparkSession, folder: str) -> DataFrame:
    return R.source_run_history(_t(spark, folder).source_runs)


def latest_attempts(spark: SparkSession, folder: str, failed_only: bool = False) -> DataFrame:
    return R.latest_attempts(_t(spark, folder).source_runs, failed_only)


def data_quality_mart(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return R.data_quality_mart(t.quality_results, _runs(t))


def _health(t: Tables, as_of: str) -> DataFrame:
    return R.run_health(_runs(t), t.source_runs, t.quality_results, as_of)


def run_health(spark: SparkSession, folder: str, as_of: str = AS_OF) -> DataFrame:
    return _health(_t(spark, folder), as_of)


def _source_metrics(t: Tables, as_of: str, stale_hours: int = 26) -> DataFrame:
    conformed = _conformed(t)
    return R.source_metrics(W.dim_source(t.source_catalog, conformed), t.source_runs, t.quality_results,
                            W.rebuild_price_facts(conformed), as_of, stale_hours)


def source_metrics(spark: SparkSession, folder: str, as_of: str = AS_OF, stale_hours: int = 26) -> DataFrame:
    return _source_metrics(_t(spark, folder), as_of, stale_hours)


def overview_kpis(spark: SparkSession, folder: str, as_of: str = AS_OF) -> DataFrame:
    t = _t(spark, folder)
    conformed = _conformed(t)
    latest = W.product_latest(W.product_state(conformed, t.source_catalog))
    return P.overview_kpis(latest, W.rebuild_price_facts(conformed), _source_metrics(t, as_of), _health(t, as_of))


def operations_kpis(spark: SparkSession, folder: str, as_of: str = AS_OF) -> DataFrame:
    t = _t(spark, folder)
    return P.operations_kpis(_source_metrics(t, as_of), _latest(t), R.data_quality_mart(t.quality_results, _runs(t)),
                             as_of)


def gold_readiness(spark: SparkSession, folder: str, as_of: str = AS_OF,
                   enabled: Sequence[str] = ("api", "web", "dataset")) -> DataFrame:
    t = _t(spark, folder)
    conformed = _conformed(t)
    return P.gold_readiness(W.product_latest(W.product_state(conformed, t.source_catalog)),
                            W.rebuild_price_facts(conformed), _health(t, as_of), enabled)


def recent_runs(spark: SparkSession, folder: str, n: int = 50, as_of: str = AS_OF) -> DataFrame:
    return P.recent_runs(_health(_t(spark, folder), as_of), n)


def last_finished_run(spark: SparkSession, folder: str, as_of: str = AS_OF) -> DataFrame:
    return P.last_finished_run(_health(_t(spark, folder), as_of))


def recent_source_runs(spark: SparkSession, folder: str, n: int = 150) -> DataFrame:
    return P.recent_source_runs(R.source_run_history(_t(spark, folder).source_runs), n)


def quality_findings(spark: SparkSession, folder: str, as_of: str = AS_OF, by_severity: bool = True) -> DataFrame:
    t = _t(spark, folder)
    return P.quality_findings(R.data_quality_mart(t.quality_results, _runs(t)), as_of, by_severity)


def failed_checks(spark: SparkSession, folder: str, run_id: str | None = None) -> DataFrame:
    return P.failed_checks(_t(spark, folder).quality_results, run_id)


def price_history(spark: SparkSession, folder: str, product_key: str | None = None) -> DataFrame:
    return P.price_history(_fact(_t(spark, folder)), product_key)


def run_duration_series(spark: SparkSession, folder: str, start: str = SERIES_START, end: str = AS_OF) -> DataFrame:
    return P.run_duration_series(_runs(_t(spark, folder)), start, end)


def source_volume_series(spark: SparkSession, folder: str, start: str = SERIES_START, end: str = AS_OF) -> DataFrame:
    return P.source_volume_series(_t(spark, folder).source_runs, start, end)


def source_freshness_report(spark: SparkSession, folder: str, as_of: str = AS_OF) -> DataFrame:
    return P.source_freshness_report(_source_metrics(_t(spark, folder), as_of))


def category_ranking(spark: SparkSession, folder: str) -> DataFrame:
    return P.category_ranking(W.category_metrics(_state(_t(spark, folder))))


def slow_source_runs(spark: SparkSession, folder: str, as_of: str = AS_OF) -> DataFrame:
    return P.slow_source_runs(R.source_run_history(_t(spark, folder).source_runs), as_of)


def recent_rejects(spark: SparkSession, folder: str, n: int = 20, source_run_id: str | None = None) -> DataFrame:
    return P.recent_rejects(_t(spark, folder).rejected_records, n, source_run_id)


def reject_causes(spark: SparkSession, folder: str) -> DataFrame:
    return P.reject_causes(_t(spark, folder).rejected_records)


def product_history(spark: SparkSession, folder: str) -> DataFrame:
    return H.product_history(_conformed(_t(spark, folder)))


def category_price_trend(spark: SparkSession, folder: str) -> DataFrame:
    return H.category_price_trend(_conformed(_t(spark, folder)))


def time_in_stock(spark: SparkSession, folder: str, as_of: str = AS_OF) -> DataFrame:
    return H.time_in_stock(_conformed(_t(spark, folder)), as_of)


def convert_at_daily_rates_of(spark: SparkSession, folder: str, rates: DataFrame) -> DataFrame:
    """Every price fact in USD at the rate of its day; ``rates`` are the delivered exchange rates."""
    return H.convert_at_daily_rates(_fact(_t(spark, folder)), rates)


def reconcile_loads(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return M.reconcile_loads(t.source_runs, t.raw_observations, t.rejected_records)


def check_incidents(spark: SparkSession, folder: str) -> DataFrame:
    return M.check_incidents(_t(spark, folder).quality_results)


def degrading_sources(spark: SparkSession, folder: str, n: int = 7, factor: float = 2) -> DataFrame:
    return M.degrading_sources(_t(spark, folder).source_runs, n, factor)


def finish_runs(spark: SparkSession, folder: str, run_ids: Sequence[str] | None = None, as_of: str = AS_OF,
                undeliverable: Sequence[str] = (), root: str | None = None) -> DataFrame:
    """Finish open runs (or ``run_ids``), alert failed ones, and show the state of all runs."""
    t = _t(spark, folder)
    return PF.finish_runs(t.run_events, t.alert_log, t.source_runs, t.quality_results,
                          root or new_output_root(spark, "finish"), as_of, run_ids, undeliverable)


def append_quality_results(spark: SparkSession, folder: str, run_id: str | None = None, as_of: str = AS_OF,
                           root: str | None = None) -> DataFrame:
    """The quality results after one run, by default that of the newest delivery, has appended its outcomes."""
    t = _t(spark, folder)
    run_id = run_id or _newest_delivery(t)
    gate = reduce(DataFrame.unionByName, [r.outcomes for r in _all_ingest(t, as_of)])
    suite = materialize(S.run_check_suite(spark, S.suite_tables(t, as_of), as_of))
    broken = suite.filter("severity = 'critical' AND status = 'fail'").select("table_name").distinct().collect()
    skipped = sorted(B.skipped_tables({r.table_name for r in broken}))
    return PF.append_run_outcomes(t.quality_results, gate.filter(F.col("pipeline_run_id") == run_id), suite, skipped,
                                  run_id, root or new_output_root(spark, "quality"), as_of)


def pending_alerts(spark: SparkSession, folder: str, named: Sequence[str] = (), force: bool = False) -> DataFrame:
    t = _t(spark, folder)
    return R.pending_alerts(_runs(t), t.alert_log, named, force)


def failure_reports(spark: SparkSession, folder: str, named: Sequence[str] = (), force: bool = False) -> DataFrame:
    t = _t(spark, folder)
    return R.failure_reports(_runs(t), t.source_runs, t.quality_results, t.alert_log, named, force)


def run_verdicts(spark: SparkSession, folder: str, expected: Sequence[str] = R.EXPECTED_SOURCES) -> DataFrame:
    t = _t(spark, folder)
    return R.run_verdicts(_runs(t), t.source_runs, t.quality_results, expected)


def trace_lineage(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return R.trace_lineage(t.raw_observations, t.source_runs, _runs(t))


def quality_summary(spark: SparkSession, folder: str) -> DataFrame:
    return R.quality_summary(_t(spark, folder).quality_results)


def transform_outcome(spark: SparkSession, folder: str) -> DataFrame:
    return R.transform_outcome(_t(spark, folder).quality_results)


def publish_marts(spark: SparkSession, folder: str, as_of: str = AS_OF, root: str | None = None) -> DataFrame:
    """Publish the warehouse by name: seven stored tables and five views, listed with their row counts."""
    tables = {
        "dim_source": dim_source(spark, folder), "dim_product": dim_product(spark, folder),
        "rebuild_price_facts": rebuild_price_facts(spark, folder), "product_latest": product_latest(spark, folder),
        "category_metrics": category_metrics(spark, folder), "price_comparison": price_comparison(spark, folder),
        "source_metrics": source_metrics(spark, folder, as_of),
    }
    views = {
        "stage_observations": stage_observations(spark, folder),
        "conform_observations": conform_observations(spark, folder),
        "source_run_history": source_run_history(spark, folder), "run_health": run_health(spark, folder, as_of),
        "data_quality_mart": data_quality_mart(spark, folder),
    }
    sinks.publish_marts(tables, views, root or new_output_root(spark, "marts"))
    listing = [spark.table(name).agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit(name).alias("table_name"), F.lit("table" if name in tables else "view").alias("kind"), "row_count")
        for name in (*tables, *views)]
    return reduce(DataFrame.unionByName, listing)
