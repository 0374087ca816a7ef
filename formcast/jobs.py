"""One function per query: each takes a session and the folder holding the Parquet tables.

These are the entry points a scheduler or notebook calls; each reads the tables it needs from
``root`` (``<root>/<table>.parquet``) and returns the query's result as a lazy DataFrame, after writing
the stored tables the query is defined to produce. Stored tables go to a fresh folder under the
session's shared folder (``spark.checkpoint.dir``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formcast.operators import metrics
from formcast.operators.encoding import category_win_rates as win_rate_lookup
from formcast.operators.encoding import target_encode as encode_columns
from formcast.operators.encoding import target_encode_shared as encode_shared
from formcast.operators.selection import anova_f_scores, complete_scores, scaling_stats
from formcast.plans import backtest as bt
from formcast.plans import coaches, forecast, market, method, models, preprocess, quality, ratings, repair, reports
from formcast.plans import features as feat
from formcast.plans.refresh import refresh
from formcast.session import new_output_dir
from formcast.sources.store import stored, write_table
from formcast.sources.tables import GAMES_COLUMNS, read_games, read_line_moves, read_table


REPAIR_REPORT = ["Game_Week", "Game_Day", "Record", "Rest", "Coach", "Stadium", "Surface", "Temperature", "changed"]


def _current(spark: SparkSession, root: str) -> DataFrame:
    return feat.current_games(read_games(spark, root))


def _features(spark: SparkSession, root: str, alpha: float = 0.6) -> DataFrame:
    return feat.feature_table(_current(spark, root), alpha=alpha)


def _model_rows(spark: SparkSession, root: str, alpha: float = 0.6) -> DataFrame:
    return feat.model_rows(_features(spark, root, alpha))


def _training_rows(spark: SparkSession, root: str) -> DataFrame:
    rows = _model_rows(spark, root)
    return rows.where((F.col("Game_Week") >= 1) & (F.col("Game_Week") <= bt.TRAIN_WEEKS))


# Loading and current games


def games_load(spark: SparkSession, root: str) -> DataFrame:
    """Typed games table of rows passing validation (NaN as null); failing rows go to quarantine."""
    valid, bad = quality.split_valid(read_table(spark, root, "games"))
    write_table(bad, new_output_dir(spark, "games_quarantine"))
    typed = stored(spark, valid, "games_typed")
    return typed.select("games_id", "FullTeam", "Season", "Game_Week", "Temperature", "Humidity", "Wind", "Result", "scraped_at")


def games_current(spark: SparkSession, root: str) -> DataFrame:
    """Current games: one row per team, season and week, the latest scrape winning, plus versions."""
    raw = read_table(spark, root, "games")
    table = stored(spark, feat.current_games(raw, versions_col="versions"), "games_current")
    return table.select(
        "games_id", "FullTeam", "Season", "Game_Week", "scraped_at", "PF", "PA", "Attendance", "Duration", "Coach", "versions"
    )


def games_quarantine(spark: SparkSession, root: str) -> DataFrame:
    return quality.quarantine_reasons(read_table(spark, root, "games"))


def games_quality_report(spark: SparkSession, root: str) -> DataFrame:
    return quality.quality_report(read_table(spark, root, "games"))


def line_moves_load(spark: SparkSession, root: str) -> DataFrame:
    """Clean line table: one row per move_id with late and after-kick-off flags."""
    return stored(spark, market.clean_lines(read_line_moves(spark, root)), "line_moves_clean")


def games_season_export(spark: SparkSession, root: str) -> DataFrame:
    """Current games written partitioned by season (replacing only seasons present) and read back."""
    path = new_output_dir(spark, "games_by_season")
    current = _current(spark, root).select(*GAMES_COLUMNS)
    write_season_partitions(spark, current, path)
    back = spark.read.parquet(path)
    return back.select("games_id", "FullTeam", "Season", "Game_Week", "scraped_at")


def games_repaired(spark: SparkSession, root: str) -> DataFrame:
    """Repaired games, written with a log of every change."""
    registers = [read_table(spark, root, name) for name in ("coach_tenures", "venues")]
    repaired = repair.repair_games(spark, read_table(spark, root, "games"), *registers, new_output_dir(spark, "games_repaired"))
    return repaired.select("games_id", "FullTeam", "Season", "Link", *REPAIR_REPORT)


def write_season_partitions(spark: SparkSession, df: DataFrame, path: str) -> None:
    """Overwrite only the Season sub-folders present in ``df`` (dynamic partition overwrite).

    The overwrite mode is an option of this write alone, so other jobs sharing the session keep theirs.
    Rows are first brought together by Season; a season larger than a task's share is split over several.
    """
    (
        df.hint("rebalance", F.col("Season"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("Season")
        .parquet(path)
    )


# Features


def feature_table(spark: SparkSession, root: str) -> DataFrame:
    """Pre-game form per team game, written as the stored feature table."""
    return stored(spark, _features(spark, root), "feature_table")


def model_table(spark: SparkSession, root: str) -> DataFrame:
    return feat.model_table(_features(spark, root))


def lag_features(spark: SparkSession, root: str) -> DataFrame:
    return feat.lag_features(_current(spark, root))


def ewma_form(spark: SparkSession, root: str) -> DataFrame:
    return feat.ewma_form(_current(spark, root))


def point_differential_form(spark: SparkSession, root: str) -> DataFrame:
    return feat.point_differential_form(_current(spark, root))


def trailing_form(spark: SparkSession, root: str) -> DataFrame:
    return feat.trailing_form(_current(spark, root))


def opponent_form(spark: SparkSession, root: str) -> DataFrame:
    return feat.opponent_form(_features(spark, root))


def form_as_known(spark: SparkSession, root: str) -> DataFrame:
    return feat.form_as_known(read_games(spark, root))


def clean_missing(spark: SparkSession, root: str) -> DataFrame:
    return preprocess.clean_missing(_current(spark, root)).select(*preprocess.CLEAN_OUTPUT)


def yeo_johnson(spark: SparkSession, root: str) -> DataFrame:
    return preprocess.yeo_johnson(_training_rows(spark, root), ["Season"], bt.CANDIDATES)


def vif_filter(spark: SparkSession, root: str) -> DataFrame:
    return preprocess.vif_filter(_training_rows(spark, root), ["Season"], bt.CANDIDATES)


# Backtests


def season_backtest(spark: SparkSession, root: str) -> DataFrame:
    """Season-by-season backtest of the one-feature logistic model, written as the fold results table."""
    result = bt.season_backtest(_model_rows(spark, root))
    return stored(spark, bt.season_backtest_table(result), "season_backtest")


def backtest_summary(spark: SparkSession, root: str) -> DataFrame:
    return bt.backtest_summary(season_backtest(spark, root))


def full_method_backtest(spark: SparkSession, root: str) -> DataFrame:
    """Season backtest by the whole preparation, written as a fold results table."""
    return stored(spark, method.full_method_backtest(_model_rows(spark, root)), "full_method_backtest")


def betting_returns(spark: SparkSession, root: str) -> DataFrame:
    """What a bet on every predicted winner earns at each bookmaker's closing odds."""
    return market.betting_returns(fold_predictions(spark, root), read_games(spark, root), market.closing_lines(read_line_moves(spark, root)))


def fold_predictions(spark: SparkSession, root: str) -> DataFrame:
    return bt.fold_predictions(bt.season_backtest(_model_rows(spark, root)))


def calibration_by_season(spark: SparkSession, root: str) -> DataFrame:
    """Per season and probability decile of the season backtest's validation predictions: how many
    games, the mean predicted win probability and the observed win rate, to check the fitted model's
    probabilities rather than only its accuracy."""
    predictions = bt.fold_predictions(bt.season_backtest(_model_rows(spark, root)))
    return metrics.calibration_table(predictions, ["Season"], bt.LABEL, "probability", bins=10)


def season_probability_scores(spark: SparkSession, root: str) -> DataFrame:
    """Per season: Brier score and log loss of the season backtest's validation probabilities, which
    judge how sharp and honest the win probabilities are where accuracy only counts the 0.5 side."""
    predictions = bt.fold_predictions(bt.season_backtest(_model_rows(spark, root)))
    return metrics.probability_scores(predictions, ["Season"], bt.LABEL, "probability")


def feature_drift(spark: SparkSession, root: str) -> DataFrame:
    """Per season and candidate feature: training-week against validation-week means and spreads, and
    the mean shift in training deviations, to see when early-season form stops describing late-season
    games."""
    return bt.feature_drift(_model_rows(spark, root))


def feature_f_scores(spark: SparkSession, root: str) -> DataFrame:
    train = _training_rows(spark, root)
    scores = complete_scores(anova_f_scores(train, ["Season"], bt.LABEL, bt.CANDIDATES), train, ["Season"], bt.CANDIDATES)
    return scores.select("Season", "feature", "n", "f_score", "rank")


def fold_scaling_stats(spark: SparkSession, root: str) -> DataFrame:
    return scaling_stats(_training_rows(spark, root), ["Season"], bt.CANDIDATES).select(
        "Season", "feature", "n", "mean", "std", "scale"
    )


def count_folds(spark: SparkSession, root: str) -> DataFrame:
    rows = _model_rows(spark, root)
    return rows.agg(
        F.count_distinct("Season").alias("folds"),
        F.min("Season").alias("first_season"),
        F.max("Season").alias("last_season"),
    )


def backtest_k_sweep(spark: SparkSession, root: str) -> DataFrame:
    return bt.k_sweep(_model_rows(spark, root))


def backtest_train_weeks_sweep(spark: SparkSession, root: str) -> DataFrame:
    return bt.train_weeks_sweep(_model_rows(spark, root))


def backtest_alpha_sweep(spark: SparkSession, root: str) -> DataFrame:
    return models.alpha_sweep(_current(spark, root))


def tuned_backtest(spark: SparkSession, root: str) -> DataFrame:
    """Season backtest with smoothing and number of features tuned on earlier seasons, written as a results table."""
    return stored(spark, models.tuned_backtest(_current(spark, root)), "tuned_backtest")


def walk_forward_weekly(spark: SparkSession, root: str) -> DataFrame:
    return bt.walk_forward(_model_rows(spark, root))


def approx_roc_auc(spark: SparkSession, root: str) -> DataFrame:
    predictions = bt.fold_predictions(bt.season_backtest(_model_rows(spark, root)))
    return metrics.approx_auc(predictions, ["Season"], bt.LABEL, "probability").where(F.col("auc").isNotNull())


def category_win_rates(spark: SparkSession, root: str) -> DataFrame:
    return win_rate_lookup(
        _training_rows(spark, root), ["Season"], ["FullTeam", "Opp", "Coach", "Stadium", "Surface", "Roof"], bt.LABEL
    )


def _fold_rows(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    folded = stored(spark, bt.season_roles(_model_rows(spark, root)).where(F.col("role").isNotNull()), "fold_rows")
    return folded, folded.where(F.col("role") == "train")


def target_encode(spark: SparkSession, root: str) -> DataFrame:
    folded, train = _fold_rows(spark, root)
    columns = ["Coach", "Stadium", "Surface", "Roof", "Opp"]
    encoded = encode_columns(folded, train, ["Season"], columns, bt.LABEL)
    return encoded.select("games_id", "Season", "role", *[f"enc_{c}" for c in columns])


def target_encode_shared(spark: SparkSession, root: str) -> DataFrame:
    folded, train = _fold_rows(spark, root)
    encoded = encode_shared(folded, train, ["Season"], "FullTeam", "Opp", bt.LABEL)
    return encoded.select("games_id", "Season", "role", "enc_FullTeam", "enc_Opp")


def backtest_target_encoded(spark: SparkSession, root: str) -> DataFrame:
    return models.target_encoded_backtest(_model_rows(spark, root))


def linear_regression_backtest(spark: SparkSession, root: str) -> DataFrame:
    return models.linear_regression_backtest(_model_rows(spark, root))


def logistic_all_features(spark: SparkSession, root: str) -> DataFrame:
    return models.logistic_all_features(_model_rows(spark, root))


def random_forest_backtest(spark: SparkSession, root: str) -> DataFrame:
    return models.random_forest_backtest(_model_rows(spark, root))


def gradient_boosting_backtest(spark: SparkSession, root: str) -> DataFrame:
    return models.gradient_boosting_backtest(_model_rows(spark, root))


def model_comparison(spark: SparkSession, root: str) -> DataFrame:
    return models.model_comparison(_model_rows(spark, root))


def home_win_model(spark: SparkSession, root: str) -> DataFrame:
    return models.home_win_model(_current(spark, root))


def nightly_refresh(spark: SparkSession, root: str) -> DataFrame:
    """One refresh run into a fresh state folder: ingest, merge, rebuild features, rerun the backtest."""
    state = new_output_dir(spark, "nightly_state")
    result = refresh(spark, read_table(spark, root, "games"), state)
    return result.select("Season", "training_rows", "validation_rows", "selected", "accuracy", "roc_auc")


# Register tables and lines


def team_aliases(spark: SparkSession, root: str) -> DataFrame:
    return quality.team_aliases(read_table(spark, root, "teams"))


def games_enriched(spark: SparkSession, root: str) -> DataFrame:
    return reports.games_enriched(_current(spark, root), read_table(spark, root, "teams"), read_table(spark, root, "venues"))


def league_season_totals(spark: SparkSession, root: str) -> DataFrame:
    return reports.league_season_totals(_current(spark, root), read_table(spark, root, "teams"))


def orphan_references(spark: SparkSession, root: str) -> DataFrame:
    return quality.orphan_references(
        read_table(spark, root, "games"),
        read_table(spark, root, "teams"),
        read_table(spark, root, "venues"),
        read_line_moves(spark, root),
    )


def closing_lines(spark: SparkSession, root: str) -> DataFrame:
    return market.closing_lines(read_line_moves(spark, root))


def consensus_closing_line(spark: SparkSession, root: str) -> DataFrame:
    return market.consensus_closing_line(read_line_moves(spark, root), read_table(spark, root, "games"))


def line_movement(spark: SparkSession, root: str) -> DataFrame:
    return market.line_movement(read_line_moves(spark, root))


def games_with_market_line(spark: SparkSession, root: str) -> DataFrame:
    return market.market_line_as_of(_current(spark, root), read_line_moves(spark, root))


def coach_at_game(spark: SparkSession, root: str) -> DataFrame:
    return coaches.coach_at_game(_current(spark, root), read_table(spark, root, "coach_tenures"))


def coach_records(spark: SparkSession, root: str) -> DataFrame:
    return coaches.coach_records(_current(spark, root), read_table(spark, root, "coach_tenures"))


def venue_match(spark: SparkSession, root: str) -> DataFrame:
    return quality.venue_match(read_table(spark, root, "games"), read_table(spark, root, "venues"))


# Consistency checks


def game_pair_consistency(spark: SparkSession, root: str) -> DataFrame:
    return quality.game_pair_consistency(_current(spark, root))


def record_consistency(spark: SparkSession, root: str) -> DataFrame:
    return quality.record_consistency(_current(spark, root))


def rest_consistency(spark: SparkSession, root: str) -> DataFrame:
    return quality.rest_consistency(_current(spark, root))


def bye_weeks(spark: SparkSession, root: str) -> DataFrame:
    return quality.bye_weeks(_current(spark, root))


def duplicate_versions(spark: SparkSession, root: str) -> DataFrame:
    return quality.duplicate_versions(read_table(spark, root, "games"))


def late_scrapes(spark: SparkSession, root: str) -> DataFrame:
    return quality.late_scrapes(read_table(spark, root, "games"))


def coach_tenure_overlaps(spark: SparkSession, root: str) -> DataFrame:
    return quality.coach_tenure_overlaps(read_table(spark, root, "coach_tenures"))


# Reports


def team_season_summary(spark: SparkSession, root: str) -> DataFrame:
    return reports.team_season_summary(
        _current(spark, root)
    )


def standings(spark: SparkSession, root: str) -> DataFrame:
    return reports.standings(_current(spark, root), read_table(spark, root, "teams"))


def head_to_head(spark: SparkSession, root: str) -> DataFrame:
    return reports.head_to_head(_current(spark, root))


def home_field_advantage(spark: SparkSession, root: str) -> DataFrame:
    return reports.home_field_advantage(_current(spark, root))


def win_streaks(spark: SparkSession, root: str) -> DataFrame:
    return reports.win_streaks(_current(spark, root))


def team_ratings(spark: SparkSession, root: str) -> DataFrame:
    return ratings.team_ratings(spark, _current(spark, root))


def season_forecast(spark: SparkSession, root: str) -> DataFrame:
    return forecast.season_forecast(read_games(spark, root), read_table(spark, root, "teams"))


def strength_of_schedule(spark: SparkSession, root: str) -> DataFrame:
    return reports.strength_of_schedule(_current(spark, root))


def ats_records(spark: SparkSession, root: str) -> DataFrame:
    return reports.ats_records(_current(spark, root))


def totals_results(spark: SparkSession, root: str) -> DataFrame:
    return reports.totals_results(_current(spark, root))


def weather_splits(spark: SparkSession, root: str) -> DataFrame:
    return reports.weather_splits(_current(spark, root))


def approx_points_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return reports.approx_points_quantiles(_current(spark, root), read_table(spark, root, "teams"))
