"""Latest-version selection for re-scraped rows.

A logical key may be scraped many times; the current row is the one with the greatest version order
(``scraped_at``, then ``games_id``). Spark drops older copies inside each map task before the shuffle, so a key
with a huge number of re-scrapes doesn't land whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

GAME_KEY = ["FullTeam", "Season", "Game_Week"]
VERSION_ORDER = ["scraped_at", "games_id"]


def latest_versions(
    df: DataFrame,
    key: list[str] = GAME_KEY,
    order: list[str] = VERSION_ORDER,
    versions_col: str | None = None,
) -> DataFrame:
    """One row per ``key`` (nulls compare equal): the row greatest in ``order``, all columns unchanged.

    Columns that the caller doesn't use aren't read, and filters on the key reach the scan. With
    ``versions_col`` the number of input rows of the key is added under that name, by an aggregate that needs
    every column.
    """
    if versions_col:
        packed = F.struct(*order, *[c for c in df.columns if c not in order and c not in key])
        grouped = df.groupBy(*key).agg(F.max(packed).alias("_latest"), F.count(F.lit(1)).alias(versions_col))
        return grouped.select(*[F.col(c) if c in key else F.col(f"_latest.{c}") for c in df.columns], versions_col)
    newest_first = Window.partitionBy(*key).orderBy(*[F.col(c).desc() for c in order])
    return df.withColumn("_age", F.row_number().over(newest_first)).where("_age = 1").drop("_age")


def first_and_latest(
    df: DataFrame,
    key: list[str] = GAME_KEY,
    order: list[str] = VERSION_ORDER,
) -> DataFrame:
    """Per key: ``versions``, the earliest row as ``first`` and the latest as ``latest`` (structs).

    Earliest means least ``order`` with the same field order, so ties on the first field go to the
    smaller value of the next.
    """
    others = [c for c in df.columns if c not in order]
    packed = F.struct(*[F.col(c) for c in order], *[F.col(c) for c in others])
    return df.groupBy(*key).agg(
        F.count(F.lit(1)).alias("versions"),
        F.min(packed).alias("first"),
        F.max(packed).alias("latest"),
    )
