"""Intermediate tables in the cluster's shared folder, removed once the job is done with them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DataType, StructField, StructType

from ..session import new_output_root


class Scratch:
    """A fresh folder under the shared folder, for tables that several steps of one job read.

    Written tables cut lineage, survive lost executors and, unlike checkpoints,
    let a later step read only the columns it needs.  Leaving the ``with``
    block deletes the folder, so whatever outlives it must be checkpointed.
    """

    def __init__(self, spark: SparkSession, job: str):
        self.spark = spark
        self.root = new_output_root(spark, job)
        self._tables = 0
        self._names: list[str] = []

    def __enter__(self) -> Scratch:
        return self

    def __exit__(self, *failure) -> None:
        for name in self._names:
            self.spark.sql(f"DROP TABLE IF EXISTS {name}")
        jvm = self.spark.sparkContext._jvm
        path = jvm.org.apache.hadoop.fs.Path(self.root)
        path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)

    def save(self, df: DataFrame) -> DataFrame:
        self._tables += 1
        path = f"{self.root}/{self._tables}"
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def save_by(self, df: DataFrame, column: str, buckets: int) -> DataFrame:
        """Like ``save``, but laid out so that later steps can group or join by ``column`` without a shuffle."""
        self._tables += 1
        name = f"{self.root.rsplit('/', 1)[-1].replace('-', '_')}_{self._tables}"
        self._names.append(name)
        df.write.bucketBy(buckets, column).option("path", f"{self.root}/{self._tables}").saveAsTable(name)
        return self.spark.table(name)


def unused_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores in front until no column of ``df`` has it."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = "_" + name
    return name


def schema_with(df: DataFrame, name: str, kind: str) -> StructType:
    """The schema of ``df`` and one more column."""
    return StructType([*df.schema.fields, StructField(name, DataType.fromDDL(kind))])
