"""Sets of tables that change together: readers see all of a new version or all of the one before.

Each version is written to a folder of its own. What makes it current is one empty file whose name holds the version's
number and folder, created last. That is a single operation on file systems and object stores alike; nothing is renamed.
A run that stops earlier leaves files that no reader looks at.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from formcast.sources.store import write_table


def _commits(spark: SparkSession, root: str) -> tuple:
    """The file system, the folder of commit files, and their names in order."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{root}/_commits")
    fs = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, folder, sorted(x.getPath().getName() for x in fs.listStatus(folder)) if fs.exists(folder) else []


def publish(spark: SparkSession, tables: dict[str, DataFrame], root: str) -> None:
    """Write ``tables`` as the next version of the set in ``root``."""
    version = uuid.uuid4().hex
    for name, table in tables.items():
        write_table(table, f"{root}/{version}/{name}")
    fs, folder, done = _commits(spark, root)
    number = int(done[-1].split("-")[0]) + 1 if done else 1
    fs.createNewFile(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder, f"{number:012d}-{version}"))


def published(spark: SparkSession, root: str, name: str) -> DataFrame | None:
    """Table ``name`` of the current version, or None before the first one."""
    _, _, done = _commits(spark, root)
    return spark.read.parquet(f"{root}/{done[-1].split('-')[1]}/{name}") if done else None
