"""Streamed price drops against a plain walk through the rows in the order of loading."""

from __future__ import annotations

from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import Window
from pyspark.sql import functions as F

from shelfprice import jobs
from shelfprice.streaming.price_drops import read_price_drops, stream_price_drops


def _walk(rows):
    current, drops = {}, set()
    for row in sorted(rows, key=lambda r: (r.loaded_at, r.id)):
        product, last = (row.source, row.source_product_id), None
        if product in current:
            last = current[product]
            if row.observed_at == last.observed_at and row.loaded_at == last.loaded_at:
                if (row.record_hash, row.id) > (last.record_hash, last.id):
                    continue
            elif (row.observed_at, row.loaded_at) < (last.observed_at, last.loaded_at):
                continue
        current[product] = row
        if last and row.price < last.price:
            share = (last.price - row.price) * 100 / last.price
            drops.add((row.id, last.price, row.price, share.quantize(Decimal("0.01"), ROUND_HALF_UP)))
    return drops


def test_drops_do_not_depend_on_files_or_restarts(spark, data_root, tmp_path):
    raw = spark.read.parquet(str(data_root / "odd" / "raw_observations.parquet"))
    part = F.ntile(4).over(Window.orderBy("loaded_at", "id"))
    parts = raw.withColumn("part", part).persist()
    want = _walk(raw.collect())
    assert want
    for number in range(1, 5):
        parts.filter(F.col("part") == number).drop("part").coalesce(1).write.mode("append").parquet(f"{tmp_path}/raw")
        if number != 2:  # the second and third file arrive together
            stream_price_drops(spark, f"{tmp_path}/raw", f"{tmp_path}/out").awaitTermination()
    got = [(r.id, r.previous_price, r.price, r.drop_pct) for r in read_price_drops(spark, f"{tmp_path}/out").collect()]
    assert len(got) == len(set(got)) and set(got) == want


def test_drops_of_a_table_stored_as_a_folder(spark, data_root, tmp_path):
    folder = str(data_root / "odd")
    spark.read.parquet(f"{folder}/raw_observations.parquet").repartition(3).write.parquet(f"{tmp_path}/raw_observations.parquet")
    found = [sorted(jobs.stream_price_drops(spark, path).select("id", "price").collect()) for path in (folder, str(tmp_path))]
    assert found[0] and found[0] == found[1]
