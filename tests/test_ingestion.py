"""Reruns, restarts and odd deliveries of the ingestion jobs, over small stored tables."""

import csv
import json

import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from shelfprice import jobs
from shelfprice.functions.columns import whole_milliseconds_between
from shelfprice.operators.contract import validate_observations
from shelfprice.operators.normalize import normalize_dataset
from shelfprice.plans import sinks
from shelfprice.plans.ingestion import extract_api
from shelfprice.session import new_output_root
from shelfprice.sources.api_pages import select_api_pages
from shelfprice.sources.feed import feed_records, read_dataset_csv
from shelfprice.streaming.ingest_stream import stream_ingest, streamed_raw


def test_rerun_adds_nothing(spark, small):
    root = new_output_root(spark, "rerun")
    first = jobs.append_new_observations(spark, small, root=root).count()
    assert first > 0
    assert jobs.append_new_observations(spark, small, root=root).count() == 0
    assert spark.read.parquet(f"{root}/raw_observations").count() == first


def test_stream_equals_the_batch_jobs_however_batches_arrive(spark, small, tmp_path):
    """Every crawl and delivery is split over two files, read one at a time; a restart adds nothing."""
    for name in ("landed", "feed_rows"):
        rows = pq.read_table(f"{small}/{name}.parquet")
        for part in range(2):
            pq.write_table(rows.take(list(range(part, len(rows), 2))), tmp_path / f"{name}{part}.parquet")
    t = jobs.Tables(spark, small)
    raw = t.raw_observations.limit(0)
    expected = set()
    for source in ("api", "web", "dataset"):
        result = jobs.I.ingest_source(source, t.landed, t.feed_rows, raw, jobs.AS_OF)
        expected |= {tuple(r) for r in result.new_rows.select("record_hash", "source_run_id").collect()}
    root = new_output_root(spark, "stream")
    for _ in range(2):
        stream_ingest(spark, str(tmp_path), raw, root, f"{root}/_checkpoint", jobs.AS_OF, max_files_per_trigger=1)
        found = [tuple(r) for r in streamed_raw(spark, root).select("record_hash", "source_run_id").collect()]
        assert len(found) == len(set(found)) and set(found) == expected


def test_stream_reads_tables_stored_as_folders(spark, small, tmp_path):
    """The tables lie in folders with two files each, so the names of the files don't tell the table."""
    t = jobs.Tables(spark, small)
    for name in ("landed", "feed_rows", "raw_observations"):
        t.get(name).repartition(2).write.parquet(f"{tmp_path}/{name}.parquet")
    files, folders = [{tuple(r) for r in jobs.stream_ingest(spark, folder).select("record_hash", "source_run_id").collect()}
                      for folder in (small, str(tmp_path))]
    assert files and folders == files


def test_a_page_saved_twice_is_read_once(spark, small):
    landed = spark.read.parquet(f"{small}/landed.parquet")
    again = landed.filter("source = 'api' and page_no = 2").withColumn("landed_id", F.col("landed_id") + 10 ** 9)
    pages = [sorted(select_api_pages(x).select("landed_id", "first_seq").collect()) for x in (landed, landed.union(again))]
    assert pages[0] == pages[1] and len(pages[0]) > 2


def test_every_feed_row_gets_a_candidate(spark, data_root):
    folder = str(data_root / "sf0.01")
    found = jobs.normalize_dataset(spark, folder)
    assert found.count() == spark.read.parquet(f"{folder}/feed_rows.parquet").count()
    assert found.filter("product_name = '' or currency = ''").count() == 0


def test_every_well_formed_batch_is_counted(spark, data_root):
    folder = str(data_root / "sf0.01")
    broken = jobs.check_source_structure(spark, folder).select("source_run_id")
    batches = spark.read.parquet(f"{folder}/landed.parquet").select("source_run_id").union(
        spark.read.parquet(f"{folder}/feed_rows.parquet").select("source_run_id")).distinct()
    counted = jobs.batch_counts(spark, folder).select("source_run_id")
    assert sorted(counted.collect()) == sorted(batches.join(broken, "source_run_id", "left_anti").collect())


def test_durations_are_cut_to_milliseconds(spark):
    times = spark.sql("select timestamp'2026-01-01 00:00:01.9999' later, timestamp'2026-01-01 00:00:00' earlier")
    found = times.select(whole_milliseconds_between(F.col("later"), F.col("earlier"))).first()[0]
    assert str(found) == "1.999"


def test_wide_csv_keeps_all_columns(spark, tmp_path):
    names = ["source_product_id", *[f"extra{i}" for i in range(400)]]
    (tmp_path / "wide.csv").write_text(",".join(names) + "\n" + ",".join(["p1", *map(str, range(400))]) + "\n")
    deliveries = spark.sql("select 'wide.csv' file_name, 's' source_run_id, 'p' pipeline_run_id, "
                           "timestamp'2026-01-01' delivered_at")
    row = read_dataset_csv(spark, f"file:{tmp_path}", deliveries).first()
    assert '"extra399":"399"' in row.raw_payload and row.record_ref == "wide.csv:2:p1"


def test_large_csv_file_is_read_in_parts(spark, tmp_path):
    """Quoted line breaks, quotes and blank lines at every place where a part can begin; the text is made up."""
    cells = ["plain", 'a "quoted" word', "two\nlines", 'end "\n\n" of, it', "", "x,y", "\n"]
    rows = [[f"p{i}", cells[i % 7], cells[(i * 3 + 1) % 7]] for i in range(60)]
    with open(tmp_path / "feed.csv", "w", newline="", encoding="utf-8") as file:
        out = csv.writer(file, lineterminator="\n")
        out.writerow(["source_product_id", "brand", "brand"])
        out.writerows(rows[:30])
        file.write("\n")
        out.writerows(rows[30:])
    deliveries = spark.sql("select 'feed.csv' file_name, 's' source_run_id, 'p' pipeline_run_id, "
                           "timestamp'2026-01-01' delivered_at")
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        for part in ("97", "211", "128m"):
            spark.conf.set("spark.sql.files.maxPartitionBytes", part)
            found = read_dataset_csv(spark, f"file:{tmp_path}", deliveries).orderBy("record_seq").collect()
            assert [(r.record_seq, json.loads(r.raw_payload)) for r in found] == [
                (i + 2, {"source_product_id": row[0], "brand": row[2]}) for i, row in enumerate(rows)]
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)


def test_rejects_are_stored_as_split(spark, small):
    stored, split = jobs.write_rejects(spark, small), jobs.split_rejects(spark, small)
    assert sorted(stored.select(split.columns[:3]).collect()) == sorted(split.select(split.columns[:3]).collect())
    assert stored.filter("pipeline_run_id is null").count() == 0


def test_each_batch_is_written_to_one_file(spark, tmp_path):
    rows = spark.range(4000, numPartitions=8).select(
        "id", F.lit("api").alias("source"), (F.col("id") % 50).cast("string").alias("source_run_id"))
    for write in (sinks.write_raw, sinks.write_rejects):
        path = write(rows, str(tmp_path))
        assert spark.read.parquet(path).count() == 4000
        assert len(spark.read.parquet(path).inputFiles()) == 50


def test_publishing_again_replaces_tables(spark, small):
    root = new_output_root(spark, "marts")
    first = sorted(jobs.publish_marts(spark, small, root=root).collect())
    assert len(first) == 12 and sorted(jobs.publish_marts(spark, small, root=root).collect()) == first


def test_small_rejects_of_many_batches_are_written_by_several_tasks(spark, tmp_path):
    """Made-up rejects: little data, but a file for each of 200 batches."""
    rejects = spark.range(2_000).select(F.lit("api").alias("source"), F.concat(F.lit("b"), F.col("id") % 200).alias("source_run_id"),
                                        F.sha2(F.col("id").cast("string"), 512).alias("raw_payload"))
    path = sinks.write_rejects(rejects, str(tmp_path))
    files = [file.name for file in tmp_path.rglob("*.parquet")]
    assert len(files) == 200 and len({name.split("-")[1] for name in files}) > 1
    assert spark.read.parquet(path).select("raw_payload").distinct().count() == 2_000


def test_fields_are_converted_once(spark, small):
    """The plan strips each text field for the record, for the contract, and no more often for every use of it."""
    records = feed_records(spark.read.parquet(f"{small}/feed_rows.parquet"))
    checked = validate_observations(normalize_dataset(records), jobs.AS_OF)
    shown = "spark.sql.debug.maxToStringFields"
    spark.conf.set(shown, "1000")
    try:
        plan = checked._jdf.queryExecution().optimizedPlan().toString()
    finally:
        spark.conf.unset(shown)
    assert 0 < plan.count("regexp_replace(") < 40


def test_api_pages_are_parsed_once(spark, small):
    """Errors and records both come from the stored selection of pages, so neither parses the bodies again."""
    found = extract_api(spark.read.parquet(f"{small}/landed.parquet"))
    for frame in (found.batches, found.candidates):
        assert "parse_json" not in frame._jdf.queryExecution().analyzed().toString().lower()
    assert found.candidates.count() > 0
