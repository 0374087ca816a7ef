"""Reading the games table from a relational database in parallel slices.

The read is split into ranges of ``games_id`` between its minimum and maximum, one JDBC query per
slice, so executors read in parallel and every row falls in exactly one slice (Spark's partitioned JDBC
read leaves the first and last slices open-ended). Column types come from the declared schema rather
than from the driver's type mapping, NaN in double columns becomes null, and rows are returned in game
date order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formcast.sources.tables import GAMES_DOUBLE_COLUMNS, GAMES_SCHEMA, nan_to_null


def _ddl(schema) -> str:
    return ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schema.fields)


def id_bounds(spark: SparkSession, url: str, table: str, properties: dict[str, str]) -> tuple[int, int] | None:
    """Smallest and largest ``games_id`` in the source table, computed by the database."""
    bounds = (
        spark.read.format("jdbc")
        .options(url=url, query=f"SELECT MIN(games_id) AS lo, MAX(games_id) AS hi FROM {table}", **properties)
        .load()
        .first()
    )
    if bounds is None or bounds[0] is None:
        return None
    return int(bounds[0]), int(bounds[1])


def read_games_jdbc(
    spark: SparkSession,
    url: str,
    table: str = "games",
    slices: int = 64,
    properties: dict[str, str] | None = None,
    fetch_size: int = 10_000,
) -> DataFrame:
    """All rows of ``table`` read in ``slices`` parallel ``games_id`` ranges, typed by the declared schema."""
    props = dict(properties or {})
    bounds = id_bounds(spark, url, table, props)
    reader = spark.read.format("jdbc").options(
        url=url,
        dbtable=table,
        fetchsize=str(fetch_size),
        customSchema=_ddl(GAMES_SCHEMA),
        **props,
    )
    if bounds is not None and bounds[1] > bounds[0]:
        reader = reader.options(
            partitionColumn="games_id",
            lowerBound=str(bounds[0]),
            upperBound=str(bounds[1] + 1),
            numPartitions=str(max(1, slices)),
        )
    rows = reader.load().select(*[F.col(f.name).cast(f.dataType) for f in GAMES_SCHEMA.fields])
    return nan_to_null(rows, GAMES_DOUBLE_COLUMNS).orderBy(F.col("Game_Date").asc_nulls_last(), F.col("games_id"))
