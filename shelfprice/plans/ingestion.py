"""Batch ingestion: saved inputs to validated, deduplicated, gated raw rows.

For every batch (one source attempt) the job counts records, validates them,
deduplicates by content hash, applies the ingestion gate and appends only
hashes that the raw layer does not hold yet.  A hash seen in several admitted
batches is loaded by the earliest one, so batches behave as if run one after
another in arrival order, while Spark evaluates all of them in one plan.

Only per-batch counters and per-rule outcomes are small; everything else
stays distributed.  The existing raw layer is never shuffled whole, and a load
of recent observations doesn't scan it whole either.  A hash covers the source
and the date of its observation, so only stored rows of the same sources and
months can match; file statistics and partitions exclude the others.  The
candidate hashes are semi-joined into these (the candidates are the small side
and can be broadcast by adaptive execution), and only the matches return.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import seconds_between, ts
from ..session import materialize
from ..operators import contract as K
from ..operators import normalize as N
from ..sources import api_pages as AP
from ..sources import feed as FD
from ..sources import web_pages as WP

SCHEMA_ERROR = "SourceSchemaError"
ACQUISITION_ERROR = "AcquisitionError"
GATE_ERROR = "QualityGateFailed"
RESULT_TYPE = "decimal(24,4)"
MONTH_RANGES = 50  # in a filter on stored rows

RAW_COLUMNS = (
    "record_hash", "source_run_id", "pipeline_run_id", "source", "source_product_id", "product_name",
    "brand", "category", "price", "currency", "availability", "rating", "product_url", "observed_at",
    "ingested_at", "loaded_at", "source_url", "raw_payload",
)


@dataclass
class Extraction:
    """What one source yields before validation.

    ``batches``: source_run_id, pipeline_run_id, source, batch_at, error_type, error.
    ``candidates``: normalized records of the batches without an error.
    """
    batches: DataFrame
    candidates: DataFrame


@dataclass
class IngestResult:
    source_runs: DataFrame
    counts: DataFrame
    outcomes: DataFrame
    new_rows: DataFrame
    rejects: DataFrame
    validated: DataFrame


def _batches(df: DataFrame, time_col: str, errors: DataFrame) -> DataFrame:
    base = df.groupBy("source_run_id").agg(
        F.first("pipeline_run_id").alias("pipeline_run_id"),
        F.first("source").alias("source"),
        F.min(time_col).alias("batch_at"),
    )
    return base.join(errors.select("source_run_id", "error_type", "error"), ["source_run_id"], "left")


# ----------------------------------------------------------------- sources ----

def extract_api(landed: DataFrame, max_pages: int = 20, base_url: str = N.API_BASE_URL) -> Extraction:
    api = landed.filter(F.col("source") == "api")
    selected = materialize(AP.select_api_pages(api, max_pages))  # read for errors and for records
    errors = AP.api_structure_errors(selected).withColumn("error_type", F.lit(SCHEMA_ERROR))
    batches = _batches(api, "fetched_at", errors)
    records = AP.explode_api_pages(selected)
    return Extraction(batches, N.normalize_api(records, base_url))


def web_crawl(landed: DataFrame, wanted: Sequence[str] = WP.WANTED_CATEGORIES, max_pages: int = 3,
              agent: str = WP.CRAWLER_AGENT):
    """Parsed pages, category choice, walked pages and per-batch crawl errors."""
    web = landed.filter(F.col("source") == "web")
    parsed = materialize(WP.parse_web_pages(web))
    selected = WP.select_categories(parsed, wanted)
    walked = WP.walk_listing_pages(selected, parsed, max_pages)
    homes = parsed.filter(F.col("is_home")).groupBy("source_run_id").agg(
        F.min_by(F.struct("url", "has_sidebar"), "landed_id").alias("h"))
    needed = walked.select("source_run_id", "url").unionByName(homes.select("source_run_id", F.col("h.url").alias("url")))
    robots = WP.flag_robots_allowed(web, needed, agent)
    forbidden = robots.filter(~F.col("allowed")).groupBy("source_run_id").agg(
        F.concat(F.lit("robots.txt forbids "), F.min("url")).alias("error"))
    page_info = parsed.select("landed_id", "heading", "bad_cards")
    bad_pages = walked.join(page_info, ["landed_id"], "inner").filter(
        F.col("heading").isNull() | (F.col("bad_cards") > 0)).groupBy("source_run_id").agg(
        F.concat(F.lit("listing page without heading or card link: "), F.min("url")).alias("error"))
    batch_ids = web.select("source_run_id").distinct()
    no_sidebar = batch_ids.join(homes, ["source_run_id"], "left").filter(
        F.col("h").isNull() | ~F.col("h.has_sidebar")).select(
        "source_run_id", F.lit("home page without the category sidebar").alias("error"))
    structural = no_sidebar.unionByName(bad_pages).groupBy("source_run_id").agg(F.min("error").alias("error"))
    errors = (
        forbidden.withColumn("error_type", F.lit(ACQUISITION_ERROR))
        .unionByName(structural.join(forbidden.select("source_run_id"), ["source_run_id"], "left_anti")
                     .withColumn("error_type", F.lit(SCHEMA_ERROR)))
        .withColumn("source", F.lit("web"))
    )
    return parsed, selected, walked, errors, robots, structural


def web_cards(parsed: DataFrame, walked: DataFrame) -> DataFrame:
    """Cards of the walked pages numbered in walk order (category, page, card)."""
    pages = walked.join(parsed.select("landed_id", "pipeline_run_id", "fetched_at", "heading",
                                      F.size("cards").alias("_n"), "cards"), ["landed_id"], "inner")
    w = Window.partitionBy("source_run_id").orderBy("seq", "page_index")
    pages = pages.withColumn("_offset", F.coalesce(
        F.sum("_n").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    cards = pages.select("source_run_id", "pipeline_run_id", "fetched_at", F.col("url").alias("page_url"),
                         F.col("heading").alias("category"), "_offset", F.explode("cards").alias("c"))
    return cards.select(
        "source_run_id", "pipeline_run_id", "fetched_at", "page_url", "category",
        (F.col("_offset") + F.col("c.card_no")).cast("bigint").alias("record_seq"),
        F.col("c.title").alias("title"), F.col("c.product_url").alias("product_url"),
        F.col("c.price_text").alias("price_text"), F.col("c.availability_text").alias("availability_text"),
        F.col("c.rating_text").alias("rating_text"), F.col("c.image_url").alias("image_url"),
    )


def extract_web(landed: DataFrame, wanted: Sequence[str] = WP.WANTED_CATEGORIES, max_pages: int = 3,
                agent: str = WP.CRAWLER_AGENT) -> Extraction:
    web = landed.filter(F.col("source") == "web")
    parsed, _, walked, errors, _, _ = web_crawl(web, wanted, max_pages, agent)
    batches = _batches(web, "fetched_at", errors.select("source_run_id", "error_type", "error"))
    broken = errors.select("source_run_id")
    cards = web_cards(parsed, walked).join(broken, ["source_run_id"], "left_anti")
    return Extraction(batches, N.normalize_web(N.web_card_records(cards)))


def extract_dataset(feed_rows: DataFrame) -> Extraction:
    errors = FD.feed_structure_errors(feed_rows).withColumn("error_type", F.lit(SCHEMA_ERROR))
    batches = _batches(feed_rows.withColumn("source", F.lit("dataset")), "delivered_at", errors)
    records = FD.feed_records(feed_rows).join(errors.select("source_run_id"), ["source_run_id"], "left_anti")
    return Extraction(batches, N.normalize_dataset(records))


# ------------------------------------------------------------------ ingest ----

@dataclass
class Checked:
    """Validated and gated batches, before anything is compared with stored rows.

    ``candidates`` holds one row per content hash of every admitted batch, and
    ``reach`` is the condition that all stored rows with such a hash meet.
    """
    batches: DataFrame
    sound: DataFrame
    validated: DataFrame
    hashed: DataFrame
    gated: DataFrame
    candidates: DataFrame
    reach: Column


def check(extraction: Extraction, as_of: str, max_reject_ratio: float = 0.2, min_rows: int = 1) -> Checked:
    """Validate, deduplicate and gate every batch."""
    # What every output of the job is derived from is computed once.
    batches = materialize(extraction.batches)
    facts = ("source_run_id", "pipeline_run_id", "source", "batch_at")
    sound = batches.filter(F.col("error_type").isNull()).select(*facts)
    # A batch that robots.txt forbids is well formed, but nothing was extracted from it.
    counted = sound.unionByName(batches.filter(F.col("error_type") == ACQUISITION_ERROR).select(*facts))
    validated = materialize(K.with_hash(K.validate_observations(extraction.candidates, as_of)))
    hashed = K.typed_observations(validated)
    dedup = K.dedup_batch(hashed)

    per_batch = validated.groupBy("source_run_id").agg(
        F.count(F.lit(1)).alias("rows_extracted"),
        F.count_if(~F.col("valid")).alias("rows_rejected"))
    valid = dedup.groupBy("source_run_id").agg(F.count(F.lit(1)).alias("rows_valid"))
    zero = F.lit(0).cast("bigint")
    counts = (
        counted.join(per_batch, ["source_run_id"], "left").join(valid, ["source_run_id"], "left")
        .select("source_run_id", "pipeline_run_id", "source", "batch_at",
                *[F.coalesce(c, zero).cast("bigint").alias(c)
                  for c in ("rows_extracted", "rows_rejected", "rows_valid")])
    )
    ratio = F.when(F.col("rows_extracted") > 0, F.bround(
        F.col("rows_rejected").cast("decimal(20,0)") / F.col("rows_extracted").cast("decimal(20,0)"), 4)
    ).otherwise(F.lit(0)).cast(RESULT_TYPE)
    gated = materialize(counts.withColumn("reject_ratio", ratio).withColumn(
        "admitted", (F.col("rows_extracted") >= min_rows) & (F.col("reject_ratio") <= F.lit(max_reject_ratio))))
    admitted = gated.filter("admitted").select("source_run_id", "batch_at")
    return Checked(batches, sound, validated, hashed, gated, dedup.join(admitted, ["source_run_id"], "inner"),
                   _reach(hashed))


def _reach(hashed: DataFrame) -> Column:
    """Holds for rows of the same sources that were observed in the same months, or between months close together."""
    month = F.year("observed_at") * 12 + F.month("observed_at") - 1
    found = hashed.select("source", month.alias("month")).distinct().collect()  # a few for each source
    months = sorted({row["month"] for row in found})
    gaps = sorted(range(1, len(months)), key=lambda i: months[i - 1] - months[i])[:MONTH_RANGES - 1]
    cuts = [0, *sorted(i for i in gaps if months[i] - months[i - 1] > 1), len(months)]

    def start(number: int) -> Column:
        return ts(f"{number // 12:04d}-{number % 12 + 1:02d}-01T00:00:00Z")

    within = F.lit(False)
    for low, high in zip(cuts[:-1], cuts[1:], strict=True):
        if low < high:
            within |= (F.col("observed_at") >= start(months[low])) & (F.col("observed_at") < start(months[high - 1] + 1))
    return within & F.col("source").isin(*{row["source"] for row in found})


def unseen(checked: Checked, stored: DataFrame) -> DataFrame:
    """Candidates whose hash ``stored`` doesn't hold; only matching hashes of the large side are moved."""
    candidates = checked.candidates
    known = stored.filter(checked.reach).select("record_hash").join(candidates.select("record_hash").distinct(), ["record_hash"],
                                              "left_semi")
    return candidates.join(known, ["record_hash"], "left_anti")


def raw_rows(hashed: DataFrame, chosen: DataFrame, as_of: str) -> DataFrame:
    """The chosen records (by batch, number and hash) as rows of the raw layer."""
    return hashed.join(chosen, ["source_run_id", "record_seq", "record_hash"], "inner").select(
        "record_hash", "source_run_id", "pipeline_run_id", "source", "source_product_id", "product_name",
        "brand", "category", "price", "currency", "availability", "rating", "product_url", "observed_at",
        ts(as_of).alias("ingested_at"), ts(as_of).alias("loaded_at"), "source_url", "raw_payload")


def load(checked: Checked, raw: DataFrame, as_of: str, max_reject_ratio: float = 0.2,
         min_rows: int = 1) -> IngestResult:
    """Select the rows to append for every batch: the admitted hashes that ``raw`` doesn't hold."""
    zero = F.lit(0).cast("bigint")
    fresh = unseen(checked, raw)
    winners = materialize(fresh.groupBy("record_hash").agg(
        F.min_by(F.struct("source_run_id", "record_seq"), F.struct("batch_at", "source_run_id")).alias("w")
    ).select("record_hash", F.col("w.source_run_id").alias("source_run_id"),
             F.col("w.record_seq").alias("record_seq")))
    loaded = winners.groupBy("source_run_id").agg(F.count(F.lit(1)).alias("rows_loaded"))

    full = checked.gated.join(loaded, ["source_run_id"], "left").withColumn(
        "rows_loaded", F.when(F.col("admitted"), F.coalesce("rows_loaded", zero)).otherwise(zero).cast("bigint"))
    full = full.withColumn("rows_duplicate", F.when(F.col("admitted"), F.col("rows_valid") - F.col("rows_loaded"))
                           .otherwise(zero).cast("bigint"))
    full = full.withColumn("in_batch_duplicates",
                           F.col("rows_extracted") - F.col("rows_valid") - F.col("rows_rejected"))

    counts_out = full.select("source_run_id", "source", "rows_extracted", "rows_valid", "rows_rejected",
                             "rows_loaded", "rows_duplicate", "in_batch_duplicates")
    outcomes = gate_outcomes(full, max_reject_ratio, min_rows, as_of)
    runs = source_run_rows(checked.batches, full, as_of, max_reject_ratio)
    new_rows = raw_rows(checked.hashed, winners, as_of)
    rejects = K.split_rejects(checked.validated.join(checked.sound.select("source_run_id"), ["source_run_id"],
                                                     "left_semi"), as_of)
    return IngestResult(runs, counts_out, outcomes, new_rows, rejects, checked.validated)


def ingest(extraction: Extraction, raw: DataFrame, as_of: str, max_reject_ratio: float = 0.2,
           min_rows: int = 1) -> IngestResult:
    """Validate, deduplicate, gate and select the rows to append for every batch."""
    return load(check(extraction, as_of, max_reject_ratio, min_rows), raw, as_of, max_reject_ratio, min_rows)


def gate_outcomes(full: DataFrame, max_reject_ratio: float, min_rows: int, as_of: str) -> DataFrame:
    """Gate outcomes per batch, plus the load metric for admitted batches."""
    def row(name, severity, passed, observed, threshold):
        return F.struct(
            F.lit(name).alias("check_name"), F.lit(severity).alias("severity"),
            F.when(passed, "pass").otherwise("fail").alias("status"),
            observed.cast(RESULT_TYPE).alias("observed_value"),
            threshold.cast(RESULT_TYPE).alias("threshold"))
    checks = F.array(
        row("ingestion.min_rows_extracted", "critical", F.col("rows_extracted") >= min_rows,
            F.col("rows_extracted"), F.lit(min_rows)),
        row("ingestion.reject_ratio", "critical", F.col("reject_ratio") <= F.lit(max_reject_ratio),
            F.col("reject_ratio"), F.lit(max_reject_ratio)),
        row("ingestion.no_rejected_records", "warning", F.col("rows_rejected") == 0,
            F.col("rows_rejected"), F.lit(0)),
    )
    load = F.array(row("ingestion.rows_loaded", "info", F.lit(True), F.col("rows_loaded"),
                       F.lit(None).cast(RESULT_TYPE)))
    all_checks = F.when(F.col("admitted"), F.concat(checks, load)).otherwise(checks)
    return full.select("source_run_id", "pipeline_run_id", "source", F.inline(all_checks)).select(
        "source_run_id", "pipeline_run_id", "check_name", "source", F.lit("ingestion").alias("layer"),
        "severity", "status", "observed_value", "threshold", ts(as_of).alias("checked_at"))


def source_run_rows(batches: DataFrame, full: DataFrame, as_of: str, max_reject_ratio: float,
                    source_mode: str = "replay") -> DataFrame:
    """One attempt row per batch: status, counts and error."""
    counts = full.select("source_run_id", "rows_extracted", "rows_valid", "rows_loaded", "rows_duplicate",
                         "rows_rejected", "admitted", "reject_ratio")
    df = batches.join(counts, ["source_run_id"], "left")
    zero = F.lit(0).cast("bigint")
    broken = F.col("error_type").isNotNull()
    blocked = ~broken & ~F.coalesce(F.col("admitted"), F.lit(False))
    gate_msg = F.concat(F.lit("critical ingestion checks failed: reject ratio "),
                        F.col("reject_ratio").cast("string"), F.lit(f" (max {max_reject_ratio}), "),
                        F.col("rows_extracted").cast("string"), F.lit(" rows extracted"))
    finished = ts(as_of)
    return df.select(
        "source_run_id", "pipeline_run_id", "source", F.lit(source_mode).alias("source_mode"),
        F.when(broken | blocked, "failed").otherwise("success").alias("status"),
        *[F.when(broken, zero).otherwise(F.coalesce(c, zero)).cast("bigint").alias(c)
          for c in ("rows_extracted", "rows_valid", "rows_rejected")],
        *[F.when(broken | blocked, zero).otherwise(F.coalesce(c, zero)).cast("bigint").alias(c)
          for c in ("rows_loaded", "rows_duplicate")],
        F.when(broken, F.col("error_type")).when(blocked, F.lit(GATE_ERROR)).alias("error_type"),
        F.when(broken, F.substring("error", 1, 4000)).when(blocked, gate_msg).alias("error_summary"),
        F.col("batch_at").alias("started_at"),
        finished.alias("finished_at"),
        seconds_between(finished, F.col("batch_at")).alias("duration_seconds"),
        F.lit(None).cast("bigint").alias("http_requests"),
    )


SOURCE_RUN_OUTPUT = ("source_run_id", "pipeline_run_id", "source", "status", "rows_extracted", "rows_valid",
                     "rows_loaded", "rows_duplicate", "rows_rejected", "error_type")


def extract_source(source: str, landed: DataFrame | None, feed_rows: DataFrame | None, **options) -> Extraction:
    """All batches of one source, before validation."""
    if source == "api":
        return extract_api(landed, options.get("max_pages", 20), options.get("base_url", N.API_BASE_URL))
    if source == "web":
        return extract_web(landed, options.get("wanted", WP.WANTED_CATEGORIES),
                           options.get("max_pages", 3), options.get("agent", WP.CRAWLER_AGENT))
    if source == "dataset":
        return extract_dataset(feed_rows)
    raise ValueError(f"unknown source {source!r}")


def ingest_source(source: str, landed: DataFrame | None, feed_rows: DataFrame | None, raw: DataFrame,
                  as_of: str, max_reject_ratio: float = 0.2, min_rows: int = 1, **options) -> IngestResult:
    """Ingest all batches of one source."""
    return ingest(extract_source(source, landed, feed_rows, **options), raw, as_of, max_reject_ratio, min_rows)
