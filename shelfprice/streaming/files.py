"""Reading stored tables as streams."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def stream_table(spark: SparkSession, folder: str, file_glob: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream over what matches ``file_glob`` in ``folder``: single files, and folders with the files of a table."""
    path = f"{folder}/{file_glob}"
    reader = spark.readStream.schema(spark.read.parquet(path).schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)
