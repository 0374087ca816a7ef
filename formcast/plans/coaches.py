"""Point-in-time matching of games to coach tenures, and career records per coach.

A game row matches a tenure of the same team whose date range holds the game date (an open end runs
forever). The join is an equality join on the team code with a range filter: a team's games and
tenures are both bounded by the seasons it played, so no key grows with the table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from formcast.functions.columns import name_key


def tenure_at_game(current: DataFrame, tenures: DataFrame) -> DataFrame:
    """Per games_id: the matching tenure with the latest start (then larger id) and the match count."""
    t = tenures.select(
        "Tm",
        "tenure_id",
        "coach_id",
        F.col("Coach").alias("tenure_coach"),
        "start_date",
        "end_date",
    )
    matched = current.select("games_id", "Tm", "Game_Date").join(t, "Tm").where(
        (F.col("start_date") <= F.col("Game_Date"))
        & (F.col("end_date").isNull() | (F.col("Game_Date") <= F.col("end_date")))
    )
    return matched.groupBy("games_id").agg(
        F.max(F.struct("start_date", "tenure_id", "coach_id", "tenure_coach")).alias("_t"),
        F.count(F.lit(1)).alias("_matches"),
    )


def tenures_by(key: str, rows: DataFrame, tenures: DataFrame) -> DataFrame:
    """Per value of ``key``, the ``tenures`` of all team codes that its rows have: few, however many rows there are."""
    tenure = F.struct("start_date", "tenure_id", "coach_id", F.col("Coach").alias("tenure_coach"), "end_date", "Tm")
    return rows.select(key, "Tm").distinct().join(tenures, "Tm").groupBy(key).agg(F.collect_list(tenure).alias("tenures"))


def tenure_in_force() -> Column:
    """From ``tenures``, what ``tenure_at_game`` finds: the tenure of the row's team on its day with the latest start, then id."""

    def holds(t: Column) -> Column:
        day = F.col("Game_Date")
        return (t["Tm"] == F.col("Tm")) & (t["start_date"] <= day) & (t["end_date"].isNull() | (day <= t["end_date"]))

    return F.array_max(F.filter("tenures", holds))


def coach_at_game(current: DataFrame, tenures: DataFrame) -> DataFrame:
    """Each current game row with the tenure in force that day and whether the scraped name agrees."""
    best = tenure_at_game(current, tenures)
    joined = current.select("games_id", "Tm", "Game_Date", "Coach").join(best, "games_id", "left")
    scraped, official = name_key("Coach"), name_key(F.col("_t.tenure_coach"))
    return joined.select(
        "games_id",
        "Tm",
        "Game_Date",
        "Coach",
        F.col("_t.tenure_id").alias("tenure_id"),
        F.col("_t.coach_id").alias("coach_id"),
        F.col("_t.tenure_coach").alias("tenure_coach"),
        F.when(scraped.isNotNull() & official.isNotNull(), scraped == official).alias("matches"),
        F.coalesce(F.col("_matches") > 1, F.lit(False)).alias("overlapping"),
    )


def coach_records(current: DataFrame, tenures: DataFrame) -> DataFrame:
    """Career record per coach person over the games matched to that person's tenures."""
    best = tenure_at_game(current, tenures).select("games_id", F.col("_t.coach_id").alias("coach_id"))
    games = current.select("games_id", "Tm", "PF", "PA").join(best, "games_id")
    record = games.groupBy("coach_id").agg(
        F.count_distinct("Tm").alias("teams"),
        F.count(F.lit(1)).alias("games"),
        F.count_if(F.col("PF") > F.col("PA")).alias("wins"),
        F.count_if(F.col("PF") < F.col("PA")).alias("losses"),
        F.count_if(F.col("PF") == F.col("PA")).alias("ties"),
    )
    names = tenures.groupBy("coach_id").agg(F.max(F.struct("start_date", "tenure_id", "Coach")).alias("_n"))
    return record.join(names, "coach_id", "left").select(
        "coach_id",
        F.col("_n.Coach").alias("Coach"),
        "teams",
        "games",
        "wins",
        "losses",
        "ties",
        ((F.col("wins") + F.col("ties") / 2.0) / F.col("games")).alias("win_pct"),
    )
