"""Merging batches of scraped game rows into a stored current-games table.

The stored table is a folder of committed batches (see ``formcast.sources.increments``). Applying a
batch reduces it to the latest version of each logical key and commits it atomically under the batch's
id; a batch whose id is already committed is skipped, so re-running a batch changes nothing. Reading the
table merges every committed batch with the same latest-version rule (greatest ``scraped_at``, ties to
the greater ``games_id``), which is associative and commutative: the table is the same whatever order
the batches were applied in, and an older version that arrives late never replaces a newer one.

Each read is one aggregate over the committed batches with map-side combining; ``compact`` writes that
merged result as a single new batch when the number of batches grows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from formcast.sources.increments import apply_batch, committed_batches
from formcast.streaming.games import apply_games, current_view


def upsert_games(spark: SparkSession, batch: DataFrame, table: str, batch_id: str) -> bool:
    """Merge one batch of raw game rows into ``table``; returns False when ``batch_id`` was already applied."""
    if batch_id in committed_batches(spark, table):
        return False
    apply_games(spark, batch, table, batch_id)
    return True


def read_current(spark: SparkSession, table: str) -> DataFrame | None:
    """The merged current-games table: one row per logical key with all 37 columns, or None if empty."""
    return current_view(spark, table)


def compact(spark: SparkSession, table: str, batch_id: str) -> bool:
    """Commit the merged table as one more batch; later reads merge it with any newer batches.

    Older batches stay in place (they are superseded, never wrong); removing them is left to the
    table's retention policy.
    """
    merged = read_current(spark, table)
    if merged is None:
        return False
    return apply_batch(spark, merged, table, batch_id)
