"""Lay a corpus out in shards along a Hilbert curve, so that readers with filters on metadata skip most files.

Each metadata column is cut into ranges that hold equal shares of the rows, which makes every document a cell of a
small grid. A Hilbert curve runs through all cells and only ever steps to a neighbour. The documents are written in
its order and cut into runs of equal length. Each run then spans a small range of every column, not only of the first,
and the minima and maxima that Parquet keeps tell which runs a filter can skip.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from formcast.operators.joins import join_per_fold
from formcast.sources.store import stored

DIMENSIONS = ("lang", "source", "n_chars")
# Pieces that the rows are dealt into for counting: about this many in all, and how few rows a piece has at least.
PIECES = 1 << 16
PIECE_ROWS = 100


def hilbert_positions(dimensions: int, bits: int) -> np.ndarray:
    """The place on the curve of each cell of a grid with 2**bits levels a side; the first dimension varies fastest.

    Skilling's method: undo the rotations of the finer levels from the top down, then read the Gray code.
    """
    cells = np.arange(1 << (dimensions * bits))
    axes = [cells >> (d * bits) & ((1 << bits) - 1) for d in range(dimensions)]
    for level in range(bits - 1, 0, -1):
        below = (1 << level) - 1
        for d in range(dimensions):
            high = axes[d] >> level & 1 == 1
            swapped = np.where(high, 0, (axes[0] ^ axes[d]) & below)
            axes[0] = np.where(high, axes[0] ^ below, axes[0] ^ swapped)
            if d:
                axes[d] = axes[d] ^ swapped
    for d in range(1, dimensions):
        axes[d] = axes[d] ^ axes[d - 1]
    turned = np.zeros_like(cells)
    for level in range(bits - 1, 0, -1):
        turned = np.where(axes[-1] >> level & 1, turned ^ ((1 << level) - 1), turned)
    place = np.zeros_like(cells)
    for level in range(bits - 1, -1, -1):
        for axis in axes:
            place = place << 1 | ((axis ^ turned) >> level & 1)
    return place


def _cuts(spark: SparkSession, documents: DataFrame, column: str, levels: int) -> list:
    """The least values of the ranges, after the first, that the rows fall into when ``column`` is cut into ``levels`` equal shares.

    Counts of the distinct values are sorted over all executors; only the cuts come to the driver.
    """
    values = documents.select(F.col(column).alias("value")).filter("value is not null").groupBy("value").agg(F.count(F.lit(1)).alias("n"))
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    values = stored(spark, values.repartitionByRange(partitions, "value").withColumn("part", F.spark_partition_id()), "column_values")
    # One row per partition.
    parts = values.groupBy("part").agg(F.sum("n").alias("rows"))
    parts = parts.select("part", F.sum("rows").over(Window.orderBy("part")).alias("upto"), "rows", F.sum("rows").over(Window.partitionBy()).alias("total"))
    before = F.col("upto") - F.col("rows") + F.sum("n").over(Window.partitionBy("part").orderBy("value")) - F.col("n")
    level = F.floor(before * levels / F.col("total"))
    lows = join_per_fold(values, parts, ["part"]).select("value", level.alias("level")).groupBy("level").agg(F.min("value").alias("low"))
    return sorted(row["low"] for row in lows.filter("level > 0").collect())


def _level(column: str, cuts: list) -> Column:
    """How many cuts a value has reached; nulls come first."""
    reached = F.lit(0)
    for cut in cuts:
        reached = reached + F.coalesce((F.col(column) >= F.lit(cut)).cast("int"), F.lit(0))
    return reached


def shard_by_curve(
    spark: SparkSession,
    documents: DataFrame,
    folder: str,
    dimensions: tuple[str, ...] = DIMENSIONS,
    shards: int = 8,
    bits: int = 4,
) -> DataFrame:
    """Write ``documents`` to ``folder``, one subfolder per shard, and return them read back with shard and slot.

    A shard is a run along the curve through ``dimensions``; their sizes differ by one row at most. The slot is a row's
    place in its shard, from 0 without gaps, and the order of the files' rows. Documents of one cell are in an order
    that looks random but depends only on doc_id and metadata.

    Needs doc_id, text and the dimensions, which may hold nulls (they count as least). All columns are written, but
    shard and slot replace columns of those names. Repeated rows are kept, each with its own slot. An empty table
    gives none. At most 16 bits in all number the cells.
    """
    if bits * len(dimensions) > 16:
        raise ValueError("the grid has too many cells")
    columns = [c for c in documents.columns if c not in ("shard", "slot")]
    documents = documents.select(*columns)
    cell = F.lit(0)
    for d, column in enumerate(dimensions):
        cell = cell + _level(column, _cuts(spark, documents, column, 1 << bits)) * (1 << (d * bits))
    places = F.lit(hilbert_positions(len(dimensions), bits).astype(np.int32))
    placed = documents.withColumns({"_curve": F.get(places, cell), "_place": F.xxhash64("doc_id", *dimensions)})

    # At most 2**16 cells, each cut into pieces by the hash, so that a cell with most of the rows is no single task.
    cells = stored(spark, placed.groupBy("_curve").agg(F.count(F.lit(1)).alias("_rows")), "curve_cells")
    total, filled = cells.agg(F.coalesce(F.sum("_rows"), F.lit(0)), F.count(F.lit(1))).first()
    cells = cells.select("_curve", F.ceil(F.col("_rows") / max(PIECE_ROWS, total / PIECES)).alias("_pieces"), (F.sum("_rows").over(Window.orderBy("_curve")) - F.col("_rows")).alias("_start"))
    pieced = join_per_fold(placed, cells, ["_curve"], count=filled).withColumn("_piece", F.pmod("_place", "_pieces")).drop("_pieces")
    pieces = pieced.groupBy("_curve", "_start", "_piece").agg(F.count(F.lit(1)).alias("_rows"))
    earlier = F.sum("_rows").over(Window.partitionBy("_curve").orderBy("_piece")) - F.col("_rows")
    pieces = stored(spark, pieces.select("_curve", "_piece", (F.col("_start") + earlier).alias("_before")), "curve_pieces")

    # Rows are dealt by ranges of the curve, so each task writes one run of it.
    partitions = max(shards, int(spark.conf.get("spark.sql.shuffle.partitions")))
    dealt = join_per_fold(pieced.drop("_start"), pieces, ["_curve", "_piece"]).repartitionByRange(partitions, "_curve", "_piece")
    within = Window.partitionBy("_curve", "_piece").orderBy("_place", "doc_id", F.crc32("text"))
    ranked = dealt.withColumn("_rank", F.col("_before") + F.row_number().over(within) - 1)
    shard = F.floor(F.col("_rank") * shards / F.lit(max(total, 1))).cast("int")
    first = F.ceil(F.col("shard") * F.lit(total) / shards)
    sharded = ranked.withColumn("shard", shard).withColumn("slot", (F.col("_rank") - first).cast("long")).select(*columns, "shard", "slot")
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(folder)
    schema = T.StructType([*(T.StructField(f.name, f.dataType) for f in documents.schema), T.StructField("slot", T.LongType()), T.StructField("shard", T.IntegerType())])
    return spark.read.schema(schema).parquet(folder)
