"""Pre-game form features per team and season.

Every query here starts from the current games (one row per team, season and week, the latest scrape
winning) and works inside windows over ``(FullTeam, Season)``. After the latest-version aggregate a group
holds one row per week, so the windows are small however large the table grows, and all window columns of
one query share one exchange.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from formcast.functions.columns import ratio_to_percent, weekday_code
from formcast.operators.versions import GAME_KEY, latest_versions
from formcast.operators.windows import (
    ewma_columns,
    ewma_multi,
    fold_ewma,
    group_window,
    lag_keep_singleton,
    trailing_means,
)
from formcast.sources.tables import GAMES_DOUBLE_COLUMNS, nan_to_null

ENTITY = ["FullTeam", "Season"]

# Statistics whose lagged exponentially weighted means form the feature table, in output order.
EMA_INPUTS = [
    "Duration",
    "PF",
    "PA",
    "First_Downs",
    "Total_Yards",
    "Turnovers",
    "Third_Down_Conv_",
    "Fourth_Down_Conv_",
    "Time_of_Possession",
    "Penalties",
    "Penalty_Yards",
    "Spread",
]
EMA_COLUMNS = [f"EMA_{c}" for c in EMA_INPUTS]

# Game context carried unchanged after the means, in output order.
CONTEXT_COLUMNS = [
    "Opp",
    "Coach",
    "Stadium",
    "Surface",
    "Roof",
    "Game_Week",
    "Game_Day",
    "Link",
    "Attendance",
    "Spread",
    "Over_Under",
    "Temperature",
    "Humidity",
    "Wind",
    "Rest",
    "HA",
    "Result",
    "Beat_Spread",
    "Record",
]

FEATURE_TABLE_COLUMNS = ["games_id", "FullTeam", "Season", *EMA_COLUMNS, *CONTEXT_COLUMNS]

# The modelling columns, in the order a model table presents them.
MODEL_COLUMNS = [
    "EMA_Duration",
    "EMA_PF",
    "EMA_PA",
    "EMA_First_Downs",
    "EMA_Total_Yards",
    "EMA_Turnovers",
    "EMA_Third_Down_Conv_",
    "EMA_Fourth_Down_Conv_",
    "HA",
    "Game_Day",
    "EMA_Time_of_Possession",
    "EMA_Penalties",
    "EMA_Penalty_Yards",
    "EMA_Spread",
    "Result",
    "Season",
    "Game_Week",
    "Spread",
    "Rest",
    "FullTeam",
    "Opp",
    "Coach",
    "Stadium",
    "Surface",
    "Roof",
]


def week_order() -> list[Column]:
    """Step order within a team season: week (nulls last), then row id."""
    return [F.col("Game_Week").asc_nulls_last(), F.col("games_id").asc()]


def date_order() -> list[Column]:
    """Calendar order within a team season: game date, then row id."""
    return [F.col("Game_Date").asc_nulls_last(), F.col("games_id").asc()]


def current_games(games: DataFrame, versions_col: str | None = None) -> DataFrame:
    """One row per (FullTeam, Season, Game_Week), null weeks equal: latest scraped_at, then games_id."""
    return latest_versions(games, GAME_KEY, ["scraped_at", "games_id"], versions_col)


def _has_history() -> Column:
    """Whether every statistic was seen in an earlier game of the season.

    Told from counts, as Spark would work out the means once more to filter by them.
    """
    earlier = group_window(ENTITY, week_order()).rowsBetween(Window.unboundedPreceding, -1)
    return F.least(*[F.count(F.col(c)).over(earlier) for c in EMA_INPUTS]) > 0


def _in_group(df: DataFrame) -> DataFrame:
    return df.where(F.col("FullTeam").isNotNull() & F.col("Season").isNotNull())


def feature_table(current: DataFrame, alpha: float = 0.6) -> DataFrame:
    """Each team's form going into each game.

    Lagged season-to-date weighted means of the 12 statistics (rows lacking any are dropped), the previous
    game's record (parsed to a win percentage) and cover flag in date order, the weekday as a code, and
    the game context unchanged.
    """
    rows = _in_group(nan_to_null(current, GAMES_DOUBLE_COLUMNS))
    with_lags = rows.withColumns(
        {
            "_prev_record": lag_keep_singleton("Record", ENTITY, date_order()),
            "_prev_cover": lag_keep_singleton("Beat_Spread", ENTITY, date_order()),
            "_complete": _has_history(),
        }
    )
    means = ewma_columns(with_lags, EMA_INPUTS, ENTITY, week_order(), alpha=alpha, lagged=True)
    out = means.where("_complete").withColumns(
        {
            "Game_Day": weekday_code("Game_Day"),
            "Record": ratio_to_percent("_prev_record"),
            "Beat_Spread": F.col("_prev_cover"),
        }
    )
    return out.select(*FEATURE_TABLE_COLUMNS)


def model_table(features: DataFrame) -> DataFrame:
    """The 25 modelling columns (with games_id), ordered by season, week (nulls last) and games_id."""
    return features.select("games_id", *MODEL_COLUMNS).orderBy(
        F.col("Season").asc_nulls_last(), F.col("Game_Week").asc_nulls_last(), F.col("games_id").asc()
    )


def model_rows(features: DataFrame) -> DataFrame:
    """The model table's rows without the presentation sort, for jobs that regroup them anyway."""
    return features.select("games_id", *MODEL_COLUMNS)


LAG_INPUTS = ["PF", "PA", "Total_Yards", "Turnovers", "Spread", "Record"]


def lag_features(current: DataFrame, columns: list[str] = LAG_INPUTS) -> DataFrame:
    """Previous-game values ``Shifted_<c>`` in week order; a one-row group keeps its own values.

    Rows where any shifted value is null are dropped, and only games_id and the shifted columns remain.
    """
    rows = _in_group(nan_to_null(current, GAMES_DOUBLE_COLUMNS))
    shifted = rows.withColumns({f"Shifted_{c}": lag_keep_singleton(c, ENTITY, week_order()) for c in columns})
    names = [f"Shifted_{c}" for c in columns]
    return shifted.select("games_id", *names).dropna(how="any", subset=names)


EWMA_FORM_INPUTS = ["PF", "PA", "Third_Down_Conv_", "Fourth_Down_Conv_"]


def ewma_form(current: DataFrame, alpha: float = 0.6, columns: list[str] = EWMA_FORM_INPUTS) -> DataFrame:
    """Season-to-date weighted means including the current game, one row per current row."""
    rows = _in_group(nan_to_null(current, GAMES_DOUBLE_COLUMNS))
    means = ewma_columns(rows, columns, ENTITY, week_order(), alpha=alpha, lagged=False, prefix="ewm_")
    return means.select("games_id", "FullTeam", "Season", "Game_Week", *[f"ewm_{c}" for c in columns])


def point_differential_form(current: DataFrame, alpha: float = 0.6) -> DataFrame:
    """Point differential per row and its lagged season-to-date weighted mean."""
    rows = _in_group(current).withColumn("Point_Diff", (F.col("PF") - F.col("PA")).cast("int"))
    means = ewma_columns(rows, ["Point_Diff"], ENTITY, week_order(), alpha=alpha, lagged=True)
    return means.select("games_id", "FullTeam", "Season", "Game_Week", "Point_Diff", "EMA_Point_Diff")


TRAILING_INPUTS = ["PF", "PA", "Total_Yards", "Turnovers"]


def trailing_form(current: DataFrame, rows: int = 4) -> DataFrame:
    """Mean of the previous ``rows`` games of the season (rows, not weeks) per statistic."""
    base = _in_group(current)
    means = trailing_means(base, TRAILING_INPUTS, ENTITY, week_order(), rows=rows)
    return means.select(
        "games_id", "FullTeam", "Season", "Game_Week", "games_in_window", *[f"avg4_{c}" for c in TRAILING_INPUTS]
    )


def opponent_form(features: DataFrame) -> DataFrame:
    """Each feature row next to its opponent's row of the same game (same Link, FullTeam = this Opp).

    The pairing is an equi-join on (Link, team name); a partner is used only when exactly one exists.
    """
    mine = features.select("games_id", "Link", "Opp", "EMA_PF", "EMA_PA", "EMA_Spread")
    partners = (
        features.groupBy("Link", "FullTeam")
        .agg(
            F.count(F.lit(1)).alias("_partners"),
            F.first("EMA_PF").alias("_pf"),
            F.first("EMA_PA").alias("_pa"),
            F.first("EMA_Spread").alias("_spread"),
        )
        .where(F.col("_partners") == 1)
        .select(
            F.col("Link").alias("_link"),
            F.col("FullTeam").alias("_team"),
            F.col("_pf").alias("opp_EMA_PF"),
            F.col("_pa").alias("opp_EMA_PA"),
            F.col("_spread").alias("opp_EMA_Spread"),
        )
    )
    joined = mine.join(
        partners, (mine["Link"] == partners["_link"]) & (mine["Opp"] == partners["_team"]), "left"
    )
    return joined.select(
        "games_id",
        "Link",
        "EMA_PF",
        "EMA_PA",
        "EMA_Spread",
        "opp_EMA_PF",
        "opp_EMA_PA",
        "opp_EMA_Spread",
        (F.col("EMA_PF") - F.col("opp_EMA_PA")).alias("edge_PF"),
    )


def form_as_known(games: DataFrame, alpha: float = 0.6) -> DataFrame:
    """Each current game's pre-game form from only what had been scraped before its day, whatever came later.

    ``games`` holds all scraped versions. A version counts for a game if it is of an earlier week of the same team
    season and was scraped before midnight of the game's day; of each week the latest such version counts. ``known``
    is their number, ``unknown`` that of earlier weeks played but not scraped by then, and ``revised`` that of the
    counted versions that a later scrape has replaced.

    All cuts are at midnight, so of the versions of one day only the last can count. Dropping the others first bounds
    what a team season's window holds, however often its rows were scraped.
    """
    key = [*GAME_KEY, "_day"]
    columns = ["games_id", "scraped_at", "FullTeam", "Season", "Game_Week", "Game_Date", *EMA_INPUTS]
    rows = nan_to_null(games.select(*columns), GAMES_DOUBLE_COLUMNS).withColumn("_day", F.to_date("scraped_at"))
    daily = latest_versions(rows, key, ["scraped_at", "games_id"])
    season = Window.partitionBy(*ENTITY)
    newest = F.max(F.struct("scraped_at", "games_id")).over(Window.partitionBy(*GAME_KEY))
    marked = daily.repartition(*ENTITY).withColumn("_current", newest["games_id"] == F.col("games_id"))
    version = F.struct("Game_Week", "scraped_at", "games_id", "_current", *EMA_INPUTS)
    history = F.array_sort(F.collect_list(F.when(F.col("Game_Week").isNotNull(), version)).over(season))
    earlier = F.filter("_history", lambda v: F.coalesce(v["Game_Week"] < F.col("Game_Week"), F.lit(True)))
    in_time = F.filter("_earlier", lambda v: v["scraped_at"] < F.to_timestamp("Game_Date"))

    def last_of_week(v: Column, i: Column) -> Column:
        return ~v["Game_Week"].eqNullSafe(F.get("_in_time", i + 1)["Game_Week"])

    current = (
        marked.withColumn("_history", history)
        .where("_current")
        .withColumn("_earlier", earlier)
        .withColumn("_in_time", in_time)
        .withColumn("_known", F.filter("_in_time", last_of_week))
    )
    weeks_played = F.size(F.filter("_earlier", lambda v: v["_current"]))
    return current.select(
        "games_id",
        *GAME_KEY,
        F.size("_known").cast("long").alias("known"),
        (weeks_played - F.size("_known")).cast("long").alias("unknown"),
        F.size(F.filter("_known", lambda v: ~v["_current"])).cast("long").alias("revised"),
        *[fold_ewma(F.col("_known"), c, 1.0 - alpha).alias(f"EMA_{c}") for c in EMA_INPUTS],
    )


def model_rows_for_alphas(current: DataFrame, alphas: list[float]) -> DataFrame:
    """Model rows rebuilt for each smoothing factor, stacked with an ``alpha`` column.

    All factors share one window over the team-season history; the rows kept (those with all 12 lagged
    inputs present) are the same for every factor.
    """
    rows = _in_group(nan_to_null(current, GAMES_DOUBLE_COLUMNS))
    means, names = ewma_multi(rows.withColumn("_complete", _has_history()), EMA_INPUTS, ENTITY, week_order(), alphas, lagged=True)
    per_alpha = [
        F.struct(
            F.lit(float(alpha)).alias("alpha"),
            *[F.col(names[a][c]).alias(f"EMA_{c}") for c in EMA_INPUTS],
        )
        for a, alpha in enumerate(alphas)
    ]
    stacked = means.where("_complete").select(
        "games_id", "FullTeam", "Season", "Game_Week", "Result", "Rest", "Spread", F.explode(F.array(*per_alpha)).alias("_a")
    )
    return stacked.select(
        "games_id", "FullTeam", "Season", "Game_Week", "Result", "Rest", "Spread", "_a.*"
    )
