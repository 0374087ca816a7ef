"""Data-quality checks on the scraped games and the register tables.

Row rules are column expressions evaluated in one scan; group rules (a game's two rows, a team's
season) are grouped aggregates or small windows over keys with bounded group sizes. Nothing here
collects rows to the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from formcast.functions.columns import RECORD_PATTERN, WEEKDAYS, name_key, record_parts
from formcast.operators.versions import GAME_KEY, first_and_latest
from formcast.sources.tables import GAMES_COLUMNS, GAMES_DOUBLE_COLUMNS, any_nan

MAX_WEEK = 18


def _as_text(c: Column) -> Column:
    return c.cast("string")


def load_violations(games: DataFrame) -> Column:
    """Array of the load rules a raw row breaks (empty when it passes)."""
    season_start = F.make_date(F.col("Season"), F.lit(1), F.lit(1))
    season_end = F.make_date(F.col("Season") + 1, F.lit(3), F.lit(31))
    rules = [
        ("result", ~F.col("Result").isin(0, 1) | F.col("Result").isNull()),
        ("home", ~F.col("HA").isin(0, 1) | F.col("HA").isNull()),
        ("week", (F.col("Game_Week") < 1) | (F.col("Game_Week") > MAX_WEEK)),
        ("points", (F.col("PF") < 0) | (F.col("PA") < 0)),
        (
            "date",
            F.col("Game_Date").isNull()
            | (F.col("Game_Date") < season_start)
            | (F.col("Game_Date") > season_end),
        ),
    ]
    flags = [F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in rules]
    return F.filter(F.array(*flags), lambda x: x.isNotNull())


def split_valid(games: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid rows with NaN turned into null, quarantined raw rows with ``reasons`` and ``reason``)."""
    checked = games.withColumn("_violations", load_violations(games))
    valid = checked.where(F.size("_violations") == 0).drop("_violations")
    valid = valid.withColumns({c: F.nanvl(F.col(c), F.lit(None).cast("double")) for c in GAMES_DOUBLE_COLUMNS})
    bad = checked.where(F.size("_violations") > 0).select(
        *GAMES_COLUMNS,
        F.col("_violations").alias("reasons"),
        F.array_join("_violations", ",").alias("reason"),
    )
    return valid, bad


def quarantine_reasons(games: DataFrame) -> DataFrame:
    """One row per (games_id, reason) for each table rule a raw row breaks, with the offending value."""
    week = F.col("Game_Week")
    pf_gt_pa = (F.col("PF") > F.col("PA")).cast("int")
    cover = (F.col("PF") - F.col("PA") + F.col("Spread") > 0).cast("int")
    top = F.col("Time_of_Possession")
    rules = [
        ("week", week.isNull() | (week < 1) | (week > MAX_WEEK), _as_text(week)),
        ("weekday", F.coalesce(~F.col("Game_Day").isin(*WEEKDAYS), F.lit(True)), F.col("Game_Day")),
        ("record", F.coalesce(~F.col("Record").rlike(RECORD_PATTERN), F.lit(True)), F.col("Record")),
        ("result", ~F.col("Result").eqNullSafe(pf_gt_pa), _as_text(F.col("Result"))),
        ("cover", ~F.col("Beat_Spread").eqNullSafe(cover), _as_text(F.col("Beat_Spread"))),
        ("nan", any_nan(GAMES_DOUBLE_COLUMNS), F.lit("NaN")),
        ("possession", ~F.isnan(top) & ((top < 0) | (top > 3600)), _as_text(top)),
    ]
    entries = [
        F.when(F.coalesce(cond, F.lit(False)), F.struct(F.lit(name).alias("reason"), value.alias("value")))
        for name, cond, value in rules
    ]
    found = F.filter(F.array(*entries), lambda x: x.isNotNull())
    return games.select("games_id", F.explode(found).alias("_r")).select("games_id", "_r.reason", "_r.value")


def quality_report(games: DataFrame) -> DataFrame:
    """Per column: rows, nulls, NaNs, blank and padded text, distinct non-null values.

    The table is unpivoted once to (column, value-as-text) and reduced in two grouped steps, so the
    distinct counts of all columns share one shuffle whose map side already merges repeated values.
    """
    types = {f.name: f.dataType for f in games.schema.fields}
    entries = []
    for c in games.columns:
        col = F.col(c)
        is_double = isinstance(types[c], (T.DoubleType, T.FloatType))
        is_text = isinstance(types[c], T.StringType)
        # -0.0 and 0.0 are one value; their text forms differ, so zero is normalised before the cast.
        value = F.when(col == 0, F.lit(0.0)).otherwise(col) if is_double else col
        entries.append(
            F.struct(
                F.lit(c).alias("column_name"),
                _as_text(value).alias("value"),
                (F.isnan(col) if is_double else F.lit(False)).alias("is_nan"),
                ((F.trim(col) == "") if is_text else F.lit(False)).alias("is_blank"),
                (col.rlike(r"^\s|\s$|  ") if is_text else F.lit(False)).alias("is_padded"),
            )
        )
    long = games.select(F.explode(F.array(*entries)).alias("_e")).select("_e.*")
    per_value = long.groupBy("column_name", "value").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.count_if(F.col("is_nan")).alias("_nans"),
        F.count_if(F.coalesce(F.col("is_blank"), F.lit(False))).alias("_blanks"),
        F.count_if(F.coalesce(F.col("is_padded"), F.lit(False))).alias("_padded"),
    )
    return per_value.groupBy("column_name").agg(
        F.sum("_rows").alias("rows"),
        F.sum(F.when(F.col("value").isNull(), F.col("_rows")).otherwise(F.lit(0))).alias("nulls"),
        F.sum("_nans").alias("nans"),
        F.sum("_blanks").alias("blanks"),
        F.sum("_padded").alias("padded"),
        F.count("value").alias("distinct_values"),
    )


def game_pair_consistency(current: DataFrame) -> DataFrame:
    """Links whose current rows are not exactly two mirrored rows, with the names of failed checks."""
    fields = ["games_id", "FullTeam", "Opp", "PF", "PA", "Result", "Spread", "Game_Date", "Season", "Time_of_Possession", "HA"]
    packed = F.struct(*[F.col(c) for c in fields])
    pairs = current.groupBy("Link").agg(
        F.count(F.lit(1)).alias("rows"), F.min(packed).alias("a"), F.max(packed).alias("b")
    )
    a, b = F.col("a"), F.col("b")
    two = F.col("rows") == 2

    def failed(cond: Column) -> Column:
        return two & F.coalesce(cond, F.lit(True))

    checks = [
        ("count", ~two),
        ("teams", failed((a["Opp"] != b["FullTeam"]) | (b["Opp"] != a["FullTeam"]))),
        ("score", failed((a["PF"] != b["PA"]) | (b["PF"] != a["PA"]))),
        (
            "result",
            failed(
                ((a["Result"] == 1) & (b["Result"] == 1))
                | ((a["Result"] == 0) & (b["Result"] == 0) & (a["PF"] != a["PA"]))
            ),
        ),
        ("spread", failed(a["Spread"] + b["Spread"] != 0)),
        ("date", failed((a["Game_Date"] != b["Game_Date"]) | (a["Season"] != b["Season"]))),
        ("possession", failed(F.abs(a["Time_of_Possession"] + b["Time_of_Possession"] - 3600) > 1e-9)),
        ("home", failed((a["HA"] == 1) & (b["HA"] == 1))),
    ]
    names = F.filter(F.array(*[F.when(cond, F.lit(n)) for n, cond in checks]), lambda x: x.isNotNull())
    return pairs.select("Link", "rows", names.alias("failed")).where(F.size("failed") > 0)


def _date_window() -> Window:
    return Window.partitionBy("FullTeam", "Season").orderBy(F.col("Game_Date").asc(), F.col("games_id").asc())


def record_consistency(current: DataFrame) -> DataFrame:
    """Rows whose stated season record differs from the one recomputed from results (date order)."""
    w = _date_window()
    running = w.rowsBetween(Window.unboundedPreceding, 0)
    wins, games = record_parts("Record")
    rows = current.select(
        "games_id",
        "Record",
        F.concat_ws(
            "/",
            F.count_if(F.col("PF") > F.col("PA")).over(running).cast("string"),
            F.row_number().over(w).cast("string"),
        ).alias("expected"),
        F.count_if(F.col("PF") > F.col("PA")).over(running).cast("int").alias("_w"),
        F.row_number().over(w).cast("int").alias("_g"),
        wins.alias("stated_wins"),
        games.alias("stated_games"),
    )
    differs = (
        F.col("stated_wins").isNull()
        | F.col("stated_games").isNull()
        | (F.col("stated_wins") != F.col("_w"))
        | (F.col("stated_games") != F.col("_g"))
    )
    return rows.where(differs).select("games_id", "Record", "expected", "stated_wins", "stated_games")


def rest_consistency(current: DataFrame) -> DataFrame:
    """Rows whose stated days of rest differ from the gap to the team's previous game of the season."""
    expected = F.datediff(F.col("Game_Date"), F.lag("Game_Date").over(_date_window())).cast("int")
    rows = current.select("games_id", "FullTeam", "Season", "Game_Date", "Rest", expected.alias("expected_rest"))
    return rows.where(~F.col("Rest").eqNullSafe(F.col("expected_rest")))


def bye_weeks(current: DataFrame) -> DataFrame:
    """Per team season: games, weeks 1-18 without a row, rows without a week and repeated weeks."""
    per_week = current.groupBy("FullTeam", "Season", "Game_Week").agg(F.count(F.lit(1)).alias("_rows"))
    summary = per_week.groupBy("FullTeam", "Season").agg(
        F.sum("_rows").alias("games"),
        F.collect_list(F.when(F.col("Game_Week").isNotNull(), F.col("Game_Week"))).alias("_weeks"),
        F.coalesce(F.sum(F.when(F.col("Game_Week").isNull(), F.col("_rows"))), F.lit(0)).alias("null_week_rows"),
        F.collect_list(F.when(F.col("Game_Week").isNotNull() & (F.col("_rows") > 1), F.col("Game_Week"))).alias("_rep"),
    )
    return summary.select(
        "FullTeam",
        "Season",
        F.col("games").cast("long").alias("games"),
        F.array_sort(F.array_except(F.sequence(F.lit(1), F.lit(MAX_WEEK)), F.col("_weeks"))).alias("missing_weeks"),
        F.col("null_week_rows").cast("long").alias("null_week_rows"),
        F.array_sort(F.col("_rep")).alias("repeated_weeks"),
    )


def duplicate_versions(games: DataFrame) -> DataFrame:
    """Logical keys scraped more than once: first and latest ids and the columns that changed."""
    compared = [c for c in GAMES_COLUMNS if c not in ("games_id", "scraped_at") and c not in GAME_KEY]
    versions = first_and_latest(games, GAME_KEY, ["scraped_at", "games_id"]).where(F.col("versions") > 1)
    changed = F.filter(
        F.array(*[F.when(~F.col(f"first.{c}").eqNullSafe(F.col(f"latest.{c}")), F.lit(c)) for c in compared]),
        lambda x: x.isNotNull(),
    )
    return versions.select(
        *GAME_KEY,
        "versions",
        F.col("first.games_id").alias("first_id"),
        F.col("latest.games_id").alias("latest_id"),
        F.array_sort(changed).alias("changed"),
    )


def late_scrapes(games: DataFrame, late_days: int = 14) -> DataFrame:
    """Scrape delay per season: rows, rows over ``late_days`` late, maximum and lower-median delay.

    The median is exact without sorting a season's rows in one task: rows are first counted per
    (season, delay in days), and the running count over those few distinct delays finds the value at
    position ceil(n / 2).
    """
    delay = F.datediff(F.to_date("scraped_at"), F.col("Game_Date")).cast("int")
    per_delay = games.groupBy("Season", delay.alias("delay")).agg(F.count(F.lit(1)).alias("_rows"))
    w = Window.partitionBy("Season").orderBy("delay")
    cumulative = per_delay.withColumns(
        {
            "_cum": F.sum("_rows").over(w.rowsBetween(Window.unboundedPreceding, 0)),
            "_total": F.sum("_rows").over(Window.partitionBy("Season")),
        }
    )
    return cumulative.groupBy("Season").agg(
        F.max("_total").alias("rows"),
        F.coalesce(F.sum(F.when(F.col("delay") > late_days, F.col("_rows"))), F.lit(0)).cast("long").alias("late_rows"),
        F.max("delay").alias("max_delay_days"),
        F.min(F.when(F.col("_cum") >= F.ceil(F.col("_total") / 2.0), F.col("delay"))).alias("median_delay_days"),
    )


def coach_tenure_overlaps(tenures: DataFrame) -> DataFrame:
    """Pairs of tenures of one team whose date ranges share a day (open ends run forever).

    Tenures are bucketed by the calendar years they cover (open ones up to the last year in the table)
    and joined on (team, year), so only tenures active in a common year are compared.
    """
    last_year = tenures.select(
        F.max(F.greatest(F.year("start_date"), F.coalesce(F.year("end_date"), F.year("start_date")))).alias("y")
    ).first()["y"]
    if last_year is None:
        last_year = 0
    years = F.sequence(F.year("start_date"), F.coalesce(F.year("end_date"), F.lit(int(last_year))))
    spans = tenures.select("Tm", "tenure_id", "start_date", "end_date", F.explode(years).alias("_year"))
    a = spans.alias("a")
    b = spans.alias("b")
    shared_start = F.greatest(F.col("a.start_date"), F.col("b.start_date"))
    shared_end = F.least(F.col("a.end_date"), F.col("b.end_date"))
    pairs = a.join(
        b,
        (F.col("a.Tm") == F.col("b.Tm"))
        & (F.col("a._year") == F.col("b._year"))
        & (F.col("a.tenure_id") < F.col("b.tenure_id")),
    ).where(shared_end.isNull() | (shared_start <= shared_end))
    return pairs.select(
        F.col("a.Tm").alias("Tm"),
        F.col("a.tenure_id").alias("first_id"),
        F.col("b.tenure_id").alias("second_id"),
        (F.datediff(shared_end, shared_start) + 1).cast("int").alias("overlap_days"),
        (F.col("a.end_date").isNull() | F.col("b.end_date").isNull()).alias("open_ended"),
    ).distinct()


def orphan_references(games: DataFrame, teams: DataFrame, venues: DataFrame, lines: DataFrame) -> DataFrame:
    """References that point nowhere, by kind, with the referring id and the unmatched value."""
    game_team = games.join(teams.select("Tm"), "Tm", "left_anti").select(
        F.lit("game_team").alias("kind"), _as_text(F.col("games_id")).alias("ref"), F.col("Tm").alias("value")
    )
    names = teams.select(F.col("FullTeam").alias("Opp")).distinct()
    game_opp = games.join(names, "Opp", "left_anti").select(
        F.lit("game_opponent").alias("kind"), _as_text(F.col("games_id")).alias("ref"), F.col("Opp").alias("value")
    )
    links = games.select("Link").distinct()
    line_game = (
        lines.select("move_id", "Link")
        .dropDuplicates(["move_id"])
        .join(links, "Link", "left_anti")
        .select(F.lit("line_game").alias("kind"), _as_text(F.col("move_id")).alias("ref"), F.col("Link").alias("value"))
    )
    team_venue = teams.join(venues.select("venue_id"), "venue_id", "left_anti").select(
        F.lit("team_venue").alias("kind"), _as_text(F.col("team_id")).alias("ref"), _as_text(F.col("venue_id")).alias("value")
    )
    return game_team.unionByName(game_opp).unionByName(line_game).unionByName(team_venue)


def venue_match(games: DataFrame, venues: DataFrame) -> DataFrame:
    """Each distinct raw stadium name with the venue its name key resolves to (null if none)."""
    raw = games.groupBy(F.col("Stadium").alias("raw_stadium")).agg(F.count(F.lit(1)).alias("rows"))
    raw = raw.withColumn("_key", name_key("raw_stadium"))
    register = venues.select(name_key("Stadium").alias("_key"), "venue_id", F.col("Stadium").alias("_name"))
    register = register.groupBy("_key").agg(F.min(F.struct("venue_id", "_name")).alias("_v"))
    joined = raw.join(register, (raw["_key"] == register["_key"]) & (raw["_key"] != ""), "left")
    return joined.select(
        "raw_stadium",
        F.col("_v.venue_id").alias("venue_id"),
        "rows",
        F.coalesce(F.col("raw_stadium") == F.col("_v._name"), F.lit(False)).alias("exact"),
    )


def team_aliases(teams: DataFrame) -> DataFrame:
    """Every current and former team name with its team code; current names win over equal aliases."""
    current = teams.select(F.col("FullTeam").alias("name"), "Tm", "team_id", F.lit(True).alias("is_current"))
    former = teams.select(F.explode("aliases").alias("name"), "Tm", "team_id", F.lit(False).alias("is_current"))
    names = current.unionByName(former).where(F.col("name").isNotNull())
    merged = names.groupBy("name", "Tm").agg(
        F.max("is_current").alias("is_current"), F.min("team_id").alias("team_id")
    )
    return merged.select("name", "Tm", "team_id", name_key("name").alias("name_key"), "is_current")
