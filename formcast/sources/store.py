"""Writing stored tables into the shared folder and reading them back."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from formcast.session import new_output_dir

SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


@contextmanager
def dropped_shuffles(spark: SparkSession) -> Iterator[None]:
    """Have Spark delete the shuffle files of each query as it ends: its result is stored, so nothing reads them again."""
    before = spark.conf.get(SHUFFLE_CLEANUP, None)
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(SHUFFLE_CLEANUP)
        else:
            spark.conf.set(SHUFFLE_CLEANUP, before)


def stored(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as a new Parquet table under the shared folder and return the table read back.

    The read-back plan starts at the files, so later iterative steps do not recompute (or, after a lost
    executor, replay) the lineage that produced them.
    """
    path = new_output_dir(spark, name)
    with dropped_shuffles(spark):
        write_table(df, path)
    return spark.read.parquet(path)


class Renewed:
    """A table that a job writes anew in each of its steps. A version is deleted once the next one is written."""

    def __init__(self, spark: SparkSession, name: str) -> None:
        self.spark, self.name, self.path = spark, name, ""

    def put(self, df: DataFrame) -> DataFrame:
        """Write the next version, which may read the one before, and return it read back."""
        before, path = self.path, new_output_dir(self.spark, self.name)
        with dropped_shuffles(self.spark):
            write_table(df, path)
        self.path = path
        if before:
            old = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(before)
            old.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(old, True)
        return self.spark.read.parquet(path)
