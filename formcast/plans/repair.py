"""Put known faults of the scraped games right, and log every value that changes.

The repairs build on each other: links lose their query strings first, since they tell which rows are one game; then
week, weekday and surface, the season record and days of rest recounted from the results, and the names of coach and
venue as the registers have them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from formcast.functions.columns import name_key
from formcast.operators.joins import join_per_fold
from formcast.operators.versions import latest_versions
from formcast.plans.coaches import tenure_in_force, tenures_by
from formcast.sources.snapshots import publish
from formcast.sources.store import stored
from formcast.sources.tables import GAMES_COLUMNS, GAMES_DOUBLE_COLUMNS, nan_to_null

REPAIRED = ["Coach", "Game_Day", "Game_Week", "Link", "Record", "Rest", "Stadium", "Surface"]


def _missing_weeks(games: DataFrame) -> DataFrame:
    """Per ``_season``, a map from the links of games without a week to the week that any row of the same game has."""
    lost = games.where("Game_Week is null").select("_season", "Season", "Link").distinct()
    known = games.where("Game_Week is not null").select("Season", "Link", "Game_Week")
    weeks = known.join(lost, ["Season", "Link"]).groupBy("_season", "Season", "Link").agg(F.min("Game_Week").alias("week"))
    entries = F.collect_list(F.struct(F.struct("Season", "Link"), "week"))
    return weeks.groupBy("_season").agg(F.map_from_entries(entries).alias("_weeks"))


def repaired_games(games: DataFrame, tenures: DataFrame, venues: DataFrame) -> DataFrame:
    """One repaired row per team, season and link, with the values before as ``_old`` and the sorted names of those changed.

    Of several scrapes the latest counts. Coach and venue stay as scraped if the registers don't know them.

    Whole rows are shuffled once, by a hash of team and season. What the repairs look up elsewhere comes as one small
    row per hash, so it is joined where the rows are.
    """
    link = F.substring_index("Link", "?", 1)
    hashed = games.withColumn("_season", F.xxhash64("FullTeam", "Season"))
    slim = hashed.select("_season", "Season", "Tm", "Game_Week", link.alias("Link"))
    linked = hashed.repartition("_season").withColumn("_old", F.struct(*REPAIRED)).withColumn("Link", link)
    key = ["_season", "FullTeam", "Season"]
    rows = latest_versions(nan_to_null(linked, GAMES_DOUBLE_COLUMNS), [*key, "Link"], ["scraped_at", "games_id"])
    rows = rows.join(_missing_weeks(slim), "_season", "left").join(tenures_by("_season", slim, tenures), "_season", "left")
    week = F.when(F.col("Link").isNotNull(), F.element_at("_weeks", F.struct("Season", "Link")))
    rows = rows.withColumns({"Game_Week": F.coalesce("Game_Week", week), "_coach": tenure_in_force()["tenure_coach"]}).drop("_weeks", "tenures")

    season = Window.partitionBy(*key).orderBy("Game_Date", "games_id")
    wins = F.count_if(F.col("PF") > F.col("PA")).over(season.rowsBetween(Window.unboundedPreceding, 0))
    rows = rows.withColumns(
        {
            "Game_Day": F.date_format("Game_Date", "EEE"),
            "Surface": F.lower(F.trim("Surface")),
            "Record": F.concat_ws("/", wins, F.row_number().over(season)),
            "Rest": F.date_diff("Game_Date", F.lag("Game_Date").over(season)),
        }
    )
    register = venues.groupBy(name_key("Stadium").alias("_key")).agg(F.min_by("Stadium", "venue_id").alias("_venue")).where("_key != ''")
    rows = join_per_fold(rows.withColumn("_key", name_key("Stadium")), register, ["_key"], "left")
    rows = rows.withColumns({"Coach": F.coalesce("_coach", "Coach"), "Stadium": F.coalesce("_venue", "Stadium")})
    changed = [F.when(~F.col(c).eqNullSafe(F.col(f"_old.{c}")), F.lit(c)) for c in REPAIRED]
    return rows.select(*GAMES_COLUMNS, "_old", F.array_compact(F.array(*changed)).alias("changed"))


def change_log(repaired: DataFrame) -> DataFrame:
    """One row per changed value: games_id, column, and both values as text."""
    values = [F.struct(F.lit(c).alias("column"), F.col(f"_old.{c}").cast("string").alias("old"), F.col(c).cast("string").alias("new")) for c in REPAIRED]
    log = repaired.where(F.size("changed") > 0).select("games_id", "changed", F.explode(F.array(*values)).alias("_value"))
    return log.where(F.array_contains("changed", F.col("_value.column"))).select("games_id", "_value.*")


def repair_games(spark: SparkSession, games: DataFrame, tenures: DataFrame, venues: DataFrame, root: str) -> DataFrame:
    """Write the repaired table and its change log as one new version in ``root``; returns the table with ``changed``.

    Readers find them there as ``games`` and ``changes``.
    """
    repaired = stored(spark, repaired_games(games, tenures, venues), "repaired_games")
    publish(spark, {"games": repaired.select(*GAMES_COLUMNS), "changes": change_log(repaired)}, root)
    return repaired.select(*GAMES_COLUMNS, "changed")
