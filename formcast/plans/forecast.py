"""Forecasts of how a season ends from its first weeks: team strengths, expected wins and chances of a division title."""

from __future__ import annotations

from collections import Counter
from functools import cache

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from formcast.operators.versions import latest_versions
from formcast.session import new_output_dir
from formcast.sources.store import dropped_shuffles, stored, write_table

KNOWN_WEEKS = 8
# Title chances are worked out exactly where that takes at most so many numbers at once. Other divisions are played out
# BLOCKS * DRAWS times; their chances then are off by 0.0011 (one deviation) at most.
CELLS = 2_000_000
BLOCKS, DRAWS = 5, 40_000


def games_by_side(games: DataFrame) -> DataFrame:
    """Two rows per game, one for each team: Season, Link, Tm, other, edge, won, half_wins and week.

    ``games`` holds all scrapes; the latest row of a team's game counts. Links may carry a query string, which isn't
    part of the game's name. ``edge`` is 1 for the home side, -1 for the guests and 0 on neutral ground. A game's week
    is the smallest that any scrape gives; games without a week, or without exactly two teams, are left out.
    """
    named = games.select("Season", "Tm", F.substring_index("Link", "?", 1).alias("Link"), "Game_Week", "PF", "PA", "HA", "scraped_at", "games_id")
    weeks = named.groupBy("Season", "Link").agg(F.min("Game_Week").alias("week")).where(F.col("week").isNotNull())
    latest = latest_versions(named, ["Season", "Link", "Tm"])
    side = F.struct("Tm", "HA", "PF", "PA")
    pairs = latest.groupBy("Season", "Link").agg(F.count(F.lit(1)).alias("_rows"), F.min(side).alias("a"), F.max(side).alias("b")).where("_rows = 2")
    both = pairs.join(weeks, ["Season", "Link"]).withColumn("_s", F.explode(F.array(F.struct(F.col("a").alias("own"), F.col("b").alias("other")), F.struct(F.col("b").alias("own"), F.col("a").alias("other")))))
    own, other = F.col("_s.own"), F.col("_s.other")
    return both.select(
        "Season",
        "Link",
        "week",
        own["Tm"].alias("Tm"),
        other["Tm"].alias("other"),
        (own["HA"] - other["HA"]).cast("double").alias("edge"),
        (own["PF"] > own["PA"]).cast("double").alias("won"),
        F.when(own["PF"] > own["PA"], 2).when(own["PF"] == own["PA"], 1).otherwise(0).alias("half_wins"),
    )


def with_win_chance(sides: DataFrame, known_weeks: int = KNOWN_WEEKS) -> DataFrame:
    """Adds ``chance``, each row's chance of a win by the strengths that its season's first weeks show.

    Every team of a season has a strength and every season a home edge. They minimise the log-loss over both rows of
    each game of the known weeks, plus half of all their squares. One sparse logistic regression fits all seasons at
    once: seasons share no coefficient, so each gets what it would get alone. Teams without a known game have strength 0.
    """
    names = sides.withColumns({"_own": F.concat_ws("|", "Season", "Tm"), "_other": F.concat_ws("|", "Season", "other"), "_home": F.concat("Season", F.lit("|"))})
    # The home edge of a season has the name of a team without a name.
    labels = names.select(F.explode(F.array("_own", "_home")).alias("_own")).distinct()
    indexer = StringIndexer(inputCol="_own", outputCol="_i", stringOrderType="alphabetAsc").fit(labels)
    size = len(indexer.labels)
    for column, place in (("_own", "_i"), ("_other", "_j"), ("_home", "_h")):
        names = indexer.setInputCol(column).setOutputCol(place).transform(names)

    entries = [F.struct(F.col(at).cast("int").alias("at"), value.alias("value")) for at, value in (("_i", F.lit(1.0)), ("_j", F.lit(-1.0)), ("_h", F.col("edge")))]
    entry = F.array_sort(F.array(*entries))
    # Stored as the fields of a sparse vector, and read back as one.
    vector = F.struct(F.lit(0).cast("byte").alias("type"), F.lit(size).alias("size"), entry["at"].alias("indices"), entry["value"].alias("values"))
    path = new_output_dir(sides.sparkSession, "season_schedule")
    with dropped_shuffles(sides.sparkSession):
        write_table(names.select(*sides.columns, vector.alias("features")), path)
    rows = sides.sparkSession.read.schema(T.StructType([*sides.schema, T.StructField("features", VectorUDT())])).parquet(path)
    known = rows.where(F.col("week") <= known_weeks)
    n = known.count()
    if n == 0:
        return rows.drop("features").withColumn("chance", F.lit(0.5))
    # The trainer minimises the mean loss, so the penalty is shared out over the rows too.
    trainer = LogisticRegression(labelCol="won", fitIntercept=False, standardization=False, regParam=1.0 / n, maxIter=1000, tol=1e-14)
    chances = trainer.fit(known).transform(rows)
    return chances.select(*sides.columns, vector_to_array("probability")[1].alias("chance"))


@cache
def _quadrature(teams: int) -> tuple[np.ndarray, np.ndarray]:
    """Points and weights that integrate polynomials of degree ``teams`` - 1 from 0 to 1 exactly."""
    points, weights = np.polynomial.legendre.leggauss(teams // 2 + 1)
    return (points + 1) / 2, weights / 2


def exact_shares(half_wins: list[int], schedules: list[list], met: Counter, cells: int = CELLS) -> np.ndarray | None:
    """Each team's chance of the most wins, shared among those that are level, or None if that takes over ``cells`` numbers.

    Every way in which the games between these teams can end is followed, ways with the same wins as one. Given those,
    the teams' other games are independent.
    """
    teams = len(half_wins)
    between: dict[int, tuple[float, np.ndarray]] = {}
    others = []
    for i, games in enumerate(schedules):
        ends = np.ones(1)
        for seed, first, chance in games:
            if met[seed] == 1:
                ends = np.convolve(ends, [1 - chance, chance])
            else:
                between.setdefault(seed, (chance if first else 1 - chance, np.zeros((2, teams), int)))[1][0 if first else 1, i] = 1
        others.append(ends)
    low = min(half_wins)
    size = max(wins + 2 * len(games) for wins, games in zip(half_wins, schedules, strict=True)) - low + 1
    wins, chances = np.zeros((1, teams), int), np.ones(1)
    for chance, won in between.values():
        wins = np.concatenate([wins + won[0], wins + won[1]])
        chances = np.concatenate([chance * chances, (1 - chance) * chances])
        if len(wins) > 64:
            wins, same = np.unique(wins, axis=0, return_inverse=True)
            chances = np.bincount(same.ravel(), chances)
        if len(wins) * teams * size > cells:
            return None
    level, below = np.empty((2, teams, len(wins), size))
    for i, ends in enumerate(others):
        # The chance of every total of half wins, for each number of wins against the other teams here.
        totals = np.zeros((wins[:, i].max() + 1, size))
        for more, row in enumerate(totals):
            start = half_wins[i] - low + 2 * more
            row[start : start + 2 * len(ends) : 2] = ends
        level[i], below[i] = totals[wins[:, i]], (totals.cumsum(axis=1) - totals)[wins[:, i]]
    shares = np.zeros(teams)
    # A team that is level with n others gets 1 / (n + 1), the integral of z^n.
    for z, weight in zip(*_quadrature(teams), strict=True):
        factors = below + z * level
        rest = np.ones_like(factors)
        for i in range(1, teams):
            rest[i] = rest[i - 1] * factors[i - 1]
        after = np.ones_like(factors[0])
        for i in reversed(range(teams)):
            rest[i] *= after
            after = after * factors[i]
        shares += weight * ((level * rest).sum(axis=2) @ chances)
    return shares


def drawn_shares(half_wins: list[int], schedules: list[list], met: Counter, blocks: int, draws: int) -> np.ndarray:
    """Like ``exact_shares``, from playing out the games ``blocks`` * ``draws`` times.

    A game's draws follow from its name, so both of its teams see the same result, and reruns agree.
    """
    shares = np.zeros(len(half_wins))
    for block in range(blocks):
        wins = np.repeat(np.array(half_wins, np.int16)[:, None], draws, axis=1)
        for own, games in zip(wins, schedules, strict=True):
            others, ends = [], np.ones(1)
            for seed, first, chance in games:
                if met[seed] == 1:
                    # Nobody else here sees the games against other divisions: their wins are drawn all at once.
                    others.append(seed)
                    ends = np.convolve(ends, [1 - chance, chance])
                    continue
                luck = np.random.default_rng([seed % 2**64, block]).random(draws)
                own += np.int16(2) * ((luck < chance) if first else (luck >= 1 - chance))
            if others:
                luck = np.random.default_rng([others[0] % 2**64, block]).random(draws)
                own += 2 * np.searchsorted(ends.cumsum()[:-1], luck, side="right").astype(np.int16)
        top = wins == wins.max(axis=0)
        shares += (top / top.sum(axis=0)).mean(axis=1)
    return shares / blocks


def title_chances(teams: DataFrame, coming: DataFrame, blocks: int = BLOCKS, draws: int = DRAWS) -> DataFrame:
    """Per Season and team_id: the chance of the most wins in its division, shared among those that are level.

    ``teams`` has Season, league, division, team_id and half_wins so far; ``coming`` has Season, team_id, Link, first
    (whether the team is the first of the game's two) and chance. Chances are exact, but for divisions with so many
    games among themselves that the rest of the season has to be played out many times instead.
    """
    games = coming.groupBy("Season", "team_id").agg(F.array_sort(F.collect_list(F.struct(F.xxhash64("Season", "Link").alias("seed"), "first", "chance"))).alias("games"))
    side = F.struct("team_id", "half_wins", F.coalesce("games", F.array().cast(games.schema["games"].dataType)).alias("games"))
    divisions = teams.join(games, ["Season", "team_id"], "left").groupBy("Season", "league", "division").agg(F.array_sort(F.collect_list(side)).alias("sides"))

    @F.udf("array<struct<team_id: long, title_chance: double>>")
    def shares(sides: list) -> list:
        half_wins, schedules = [side.half_wins for side in sides], [side.games for side in sides]
        met = Counter(seed for games in schedules for seed, _, _ in games)
        found = exact_shares(half_wins, schedules, met)
        if found is None:
            found = drawn_shares(half_wins, schedules, met, blocks, draws)
        return [(side.team_id, float(share)) for side, share in zip(sides, found, strict=True)]

    return divisions.select("Season", F.explode(shares("sides")).alias("_s")).select("Season", "_s.*")


def season_forecast(games: DataFrame, teams: DataFrame, known_weeks: int = KNOWN_WEEKS) -> DataFrame:
    """Per season and registered team with a game in it: wins so far, expected and final wins, and the title chance.

    Only games up to ``known_weeks`` tell how strong teams are, so later results change nothing but ``final_wins``.
    Ties count as half a win; coming games are taken to have none.
    """
    spark = games.sparkSession
    sides = stored(spark, with_win_chance(games_by_side(games), known_weeks), "win_chances")
    register = teams.select("team_id", "Tm", "league", "division")
    known = F.col("week") <= known_weeks
    totals = sides.groupBy("Season", "Tm").agg(
        F.sum(F.when(known, F.col("half_wins")).otherwise(0)).alias("half_wins"),
        F.count_if(~known).alias("games_left"),
        F.sum(F.when(~known, F.col("chance")).otherwise(0.0)).alias("_coming"),
        F.sum("half_wins").alias("_final"),
    )
    records = stored(spark, register.join(totals, "Tm"), "season_records")
    coming = sides.where(~known).withColumn("first", F.col("Tm") < F.col("other")).join(register.select("team_id", "Tm"), "Tm")
    chances = title_chances(records, coming)
    return records.join(chances, ["Season", "team_id"]).select(
        "Season",
        "team_id",
        "Tm",
        "league",
        "division",
        (F.col("half_wins") / 2).alias("wins"),
        "games_left",
        (F.col("half_wins") / 2 + F.col("_coming")).alias("expected_wins"),
        (F.col("_final") / 2).alias("final_wins"),
        "title_chance",
    )
