"""Tables kept as committed increments: one Parquet folder per applied batch.

A batch is staged under ``_staging`` and renamed to ``batch=<id>`` only after Spark's write has
committed, so readers (which skip underscore-prefixed paths) see either all of a batch or none of it.
Applying a batch whose folder already exists does nothing, so a re-run after a failure, or a replay of
a streaming micro-batch with the same id, never doubles rows.

Readers merge the increments with an aggregate (for example the latest version per key), so batches
may be applied in any order. Batch ids start with a letter so that partition discovery keeps them as
text.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath))


def batch_path(table: str, batch: str) -> str:
    return f"{table.rstrip('/')}/batch={batch}"


def committed_batches(spark: SparkSession, table: str) -> list[str]:
    """Ids of the batches committed to ``table`` (sorted as text)."""
    if not path_exists(spark, table):
        return []
    fs, hpath = _fs(spark, table)
    out = []
    for status in fs.listStatus(hpath):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith("batch="):
            out.append(name[len("batch="):])
    return sorted(out)


def apply_batch(spark: SparkSession, df: DataFrame, table: str, batch: str) -> bool:
    """Write ``df`` as batch ``batch`` of ``table`` unless that batch is already committed.

    Returns True when the batch was written by this call.
    """
    target = batch_path(table, batch)
    if path_exists(spark, target):
        return False
    staging = f"{table.rstrip('/')}/_staging/{batch}-{uuid.uuid4().hex}"
    df.write.mode("errorifexists").parquet(staging)
    fs, src = _fs(spark, staging)
    _, dst = _fs(spark, target)
    fs.mkdirs(dst.getParent())
    if not fs.rename(src, dst):
        if path_exists(spark, target):
            fs.delete(src, True)
            return False
        raise OSError(f"could not commit batch {batch} of {table}")
    return True


def read_increments(spark: SparkSession, table: str, schema=None) -> DataFrame | None:
    """All committed batches of ``table`` with a string ``batch`` column, or None if there are none."""
    if not committed_batches(spark, table):
        return None
    reader = spark.read.option("basePath", table)
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.parquet(batch_path(table, "*"))
    return df.withColumn("batch", df["batch"].cast("string"))

