"""Joining fact rows to small per-fold or per-key tables.

A per-fold table (scaling statistics, selections, coefficients) has one row per fold, so its size is set
by the number of folds, not by the data. It is broadcast while that count is within a limit, so the fact
rows keep their own partitioning and are processed in parallel; beyond the limit Spark's ordinary
shuffled join is used. Without the hint a planner that sees both sides as small may broadcast the fact
rows instead and stream the one-partition per-fold table, putting all of the work in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest per-fold table (in rows) that is broadcast; each row holds a few dozen numbers.
PER_FOLD_BROADCAST_ROWS = 100_000


def join_per_fold(rows: DataFrame, per_fold: DataFrame, keys: list[str], how: str = "inner", count: int | None = None) -> DataFrame:
    """Join ``rows`` to ``per_fold`` on ``keys``, broadcasting ``per_fold`` when its row count is bounded.

    ``count`` is the row count of ``per_fold`` when the caller knows it; otherwise it is counted.
    """
    n = per_fold.count() if count is None else count
    side = F.broadcast(per_fold) if n <= PER_FOLD_BROADCAST_ROWS else per_fold
    return rows.join(side, keys, how)
