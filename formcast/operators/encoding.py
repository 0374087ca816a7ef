"""Target encoding learned on a fold's training rows and applied to all of its rows.

The lookup is a grouped mean of the label per (fold, column, value) over training rows; it is joined
back with left joins, so a value never seen in training (or a null) encodes as null. A training row's
own label is part of its encoding. The lookup has one row per distinct category value and fold. It is
stored once, and each column's part is broadcast if its row count allows. Callers pass stored rows, as they are
read both to learn and to encode.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formcast.operators.joins import join_per_fold
from formcast.sources.store import stored


def category_win_rates(train: DataFrame, fold_keys: list[str], columns: list[str], label: str) -> DataFrame:
    """Per (fold, column_name, value): training rows with that value and their mean label."""
    entries = [F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in columns]
    long = train.where(F.col(label).isNotNull()).select(
        *fold_keys, label, F.explode(F.array(*entries)).alias("_e")
    ).select(*fold_keys, label, "_e.*")
    return (
        long.where(F.col("value").isNotNull())
        .groupBy(*fold_keys, "column_name", "value")
        .agg(F.count(F.lit(1)).alias("rows"), F.avg(F.col(label).cast("double")).alias("win_rate"))
    )


def _encode(rows: DataFrame, rates: DataFrame, fold_keys: list[str], sources: dict[str, str], prefix: str) -> DataFrame:
    """Add ``prefix + c`` for each column c of ``sources``, looked up among the values of the column it names."""
    rates = stored(rows.sparkSession, rates, "win_rates")
    sizes = {r["column_name"]: r["count"] for r in rates.groupBy("column_name").count().collect()}
    out = rows
    for c, source in sources.items():
        lookup = rates.where(F.col("column_name") == source).select(
            *fold_keys, F.col("value").alias("_value"), F.col("win_rate").alias(f"{prefix}{c}")
        )
        keyed = out.withColumn("_value", F.col(c).cast("string"))
        out = join_per_fold(keyed, lookup, [*fold_keys, "_value"], "left", sizes.get(source, 0)).drop("_value")
    return out


def target_encode(
    rows: DataFrame, train: DataFrame, fold_keys: list[str], columns: list[str], label: str, prefix: str = "enc_"
) -> DataFrame:
    """Add ``prefix + c`` for each column: the column's own training-row label mean per value."""
    rates = category_win_rates(train, fold_keys, columns, label)
    return _encode(rows, rates, fold_keys, {c: c for c in columns}, prefix)


def target_encode_shared(
    rows: DataFrame,
    train: DataFrame,
    fold_keys: list[str],
    entity: str,
    other: str,
    label: str,
    prefix: str = "enc_",
) -> DataFrame:
    """Encode ``entity`` and ``other`` with one lookup learned from ``entity``: the other column then
    carries that team's own training win rate."""
    rates = category_win_rates(train, fold_keys, [entity], label)
    return _encode(rows, rates, fold_keys, {entity: entity, other: entity}, prefix)
