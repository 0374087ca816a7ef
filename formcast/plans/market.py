"""Betting-line feed: cleaning, closing lines, consensus, movement and the point-in-time market line.

Repeated deliveries share a ``move_id`` and are dropped first. Kick-off is 13:00 on the date in a game's
Link. Every "latest line" is a ``max`` of a struct ordered by (posted_at, move_id), so it is an ordinary
aggregate with map-side combining rather than a sort of each group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formcast.functions.columns import link_kickoff


def unique_lines(lines: DataFrame) -> DataFrame:
    """One row per move_id (rows sharing one are identical copies)."""
    return lines.dropDuplicates(["move_id"])


def clean_lines(lines: DataFrame, late_after_hours: int = 1) -> DataFrame:
    """Deduplicated lines with ``late`` (received over an hour after posting) and ``after_kickoff``."""
    late = F.col("received_at") > F.col("posted_at") + F.expr(f"INTERVAL {int(late_after_hours)} HOURS")
    after = F.col("posted_at") >= link_kickoff("Link")
    return unique_lines(lines).withColumns(
        {"late": F.coalesce(late, F.lit(False)), "after_kickoff": F.coalesce(after, F.lit(False))}
    )


def pre_kickoff(lines: DataFrame) -> DataFrame:
    return unique_lines(lines).where(F.col("posted_at") < link_kickoff("Link"))


def closing_lines(lines: DataFrame) -> DataFrame:
    """Per (Link, book, Tm): the last line posted before kick-off and how many such lines there were."""
    last = F.max(F.struct("posted_at", "move_id", "spread", "total", "moneyline"))
    per = pre_kickoff(lines).groupBy("Link", "book", "Tm").agg(last.alias("_c"), F.count(F.lit(1)).alias("lines"))
    return per.select(
        "Link",
        "book",
        "Tm",
        F.col("_c.spread").alias("spread"),
        F.col("_c.total").alias("total"),
        F.col("_c.moneyline").alias("moneyline"),
        F.col("_c.posted_at").alias("posted_at"),
        "lines",
    )


def consensus_closing_line(lines: DataFrame, games: DataFrame) -> DataFrame:
    """Median over bookmakers of their closing line per game, on each team's side."""
    closing = (
        pre_kickoff(lines)
        .groupBy("Link", "book")
        .agg(F.max(F.struct("posted_at", "move_id", "Tm", "spread")).alias("_c"))
        .select("Link", "book", F.col("_c.Tm").alias("quoted"), F.col("_c.spread").alias("spread"))
    )
    sides = games.select("Link", F.col("Tm").alias("_other")).distinct()
    quoted = closing.select("Link", "book", F.col("quoted").alias("Tm"), "spread")
    others = closing.join(sides, "Link").where(F.col("_other") != F.col("quoted")).select(
        "Link", "book", F.col("_other").alias("Tm"), (-F.col("spread")).alias("spread")
    )
    both = quoted.unionByName(others)
    return both.groupBy("Link", "Tm").agg(
        F.count_distinct("book").alias("books"),
        F.median("spread").alias("median_spread"),
        F.min("spread").alias("min_spread"),
        F.max("spread").alias("max_spread"),
    )


def line_movement(lines: DataFrame) -> DataFrame:
    """Per (Link, book): opening and closing pre-kick-off spread on one fixed side, and the move."""
    counted = pre_kickoff(lines)
    side = counted.groupBy("Link").agg(F.min("Tm").alias("side_tm"))
    on_side = counted.join(side, "Link").withColumn(
        "_value", F.when(F.col("Tm") == F.col("side_tm"), F.col("spread")).otherwise(-F.col("spread"))
    )
    per = on_side.groupBy("Link", "book").agg(
        F.first("side_tm").alias("side_tm"),
        F.min(F.struct("posted_at", "move_id", "_value")).alias("_open"),
        F.max(F.struct("posted_at", "move_id", "_value")).alias("_close"),
        F.count(F.lit(1)).alias("postings"),
    )
    return per.select(
        "Link",
        "book",
        "side_tm",
        F.col("_open._value").alias("opening_spread"),
        F.col("_close._value").alias("closing_spread"),
        (F.col("_close._value") - F.col("_open._value")).alias("movement"),
        "postings",
    )


def market_line_as_of(current: DataFrame, lines: DataFrame) -> DataFrame:
    """Each game row with the latest line known (posted and received) before midnight of game day."""
    games = current.select("games_id", "Link", F.col("Tm").alias("_tm"), "Game_Date")
    cut = F.to_timestamp(F.col("Game_Date"))
    candidates = games.join(unique_lines(lines), "Link").where(
        (F.col("posted_at") < cut) & (F.col("received_at") < cut)
    )
    value = F.when(F.col("Tm") == F.col("_tm"), F.col("spread")).otherwise(-F.col("spread"))
    best = candidates.groupBy("games_id").agg(
        F.max(F.struct("posted_at", "move_id", value.alias("value"), "book")).alias("_m")
    )
    joined = current.select("games_id", "Link", "Tm", "Spread").join(best, "games_id", "left")
    return joined.select(
        "games_id",
        "Link",
        "Tm",
        "Spread",
        F.col("_m.value").alias("market_spread"),
        F.col("_m.book").alias("market_book"),
        F.col("_m.posted_at").alias("market_posted_at"),
        (F.col("Spread") - F.col("_m.value")).alias("gap"),
    )


def betting_returns(predictions: DataFrame, games: DataFrame, closing: DataFrame) -> DataFrame:
    """Per season and bookmaker: the return of a bet of 1 on every predicted winner at the closing moneyline.

    ``predictions`` has games_id, Season, probability and predicted; ``closing`` one line per game, book and team. A
    tie returns the stake. ``market_rate`` is the mean chance that the odds imply, to compare with the model's and with
    how often the bets won. Lines without odds (0) and predictions without a line place no bet.
    """
    games = games.select("games_id", "Tm", F.substring_index("Link", "?", 1).alias("Link"), "PF", "PA")
    bets = predictions.where("predicted = 1").join(games, "games_id").join(closing.select("Link", "Tm", "book", "moneyline"), ["Link", "Tm"])
    line, stake = F.col("moneyline"), F.abs("moneyline")
    earned = F.when(F.col("PF") < F.col("PA"), -1.0).when(F.col("PF") == F.col("PA"), 0.0).when(line > 0, line / 100).otherwise(100 / stake)
    return (
        bets.where(line != 0)
        .groupBy("Season", "book")
        .agg(
            F.count(F.lit(1)).alias("bets"),
            F.count_if(F.col("PF") > F.col("PA")).alias("won"),
            F.sum(earned).alias("profit"),
            F.avg(earned).alias("roi"),
            F.avg((F.col("PF") > F.col("PA")).cast("double")).alias("win_rate"),
            F.avg("probability").alias("model_rate"),
            F.avg(F.when(line > 0, 100 / (100 + stake)).otherwise(stake / (100 + stake))).alias("market_rate"),
        )
    )
