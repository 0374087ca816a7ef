"""Ratings of teams by their scoring margins, adjusted for the strength of everyone they met."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formcast.operators.potentials import node_values
from formcast.sources.store import stored


def team_ratings(spark: SparkSession, current: DataFrame) -> DataFrame:
    """Per season and team: games, mean margin, mean rating of the opponents met and the team's own rating, in points.

    A rating difference is the margin to expect between two teams. The ratings fit all margins of a season best, and
    sum to 0 within each group of teams that are linked by games, so leagues that never meet don't affect each other.
    A team known only as an opponent is rated too, but has no games, margin or schedule.
    """
    rows = current.where(F.col("Season").isNotNull() & F.col("FullTeam").isNotNull() & F.col("Opp").isNotNull())
    margin = (F.col("PF") - F.col("PA")).cast("long")
    met = rows.groupBy("Season", F.col("FullTeam").alias("node"), F.col("Opp").alias("other"))
    met = stored(spark, met.agg(F.count(F.lit(1)).alias("n"), F.sum(margin).alias("difference")), "team_meetings")
    ratings = stored(spark, node_values(spark, met, "Season"), "team_values")
    opponents = ratings.select("Season", F.col("node").alias("other"), F.col("value").alias("_opponent"))
    records = met.join(opponents, ["Season", "other"], "left").groupBy("Season", "node").agg(
        F.sum("n").alias("games"),
        F.sum("difference").alias("_margin"),
        F.sum(F.col("n") * F.coalesce("_opponent", F.lit(0.0))).alias("_schedule"),
    )
    return ratings.join(records, ["Season", "node"], "full").select(
        "Season",
        F.col("node").alias("team"),
        F.coalesce("games", F.lit(0)).cast("long").alias("games"),
        (F.col("_margin") / F.col("games")).alias("avg_margin"),
        (F.col("_schedule") / F.col("games")).alias("schedule"),
        F.coalesce("value", F.lit(0.0)).alias("rating"),
    )
