"""Reading the stored tables of the price platform.

Every table is one Parquet dataset named after it inside a folder.  Readers
only name columns; Spark prunes the rest at the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Tables of the platform, in lineage order.
TABLES = (
    "source_catalog", "category_mapping", "currency_rates", "landed", "feed_rows",
    "raw_observations", "source_runs", "run_events", "quality_results",
    "rejected_records", "build_artifacts", "alert_log",
)


class Tables:
    """Lazy access to the platform tables stored under one folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self._frames: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in TABLES:
            raise AttributeError(name)
        return self.get(name)

    def get(self, name: str) -> DataFrame:
        if name not in self._frames:
            self._frames[name] = self.spark.read.parquet(f"{self.folder}/{name}.parquet")
        return self._frames[name]
