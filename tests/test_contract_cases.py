"""Cases in which a season, a game or a run is incomplete, and what the plans read."""

import os

from pyspark.sql import functions as F

from formcast import jobs
from formcast.plans.backtest import CANDIDATES, fold_predictions, season_backtest, season_backtest_table
from formcast.plans.features import current_games, feature_table, model_rows
from formcast.plans.quality import quarantine_reasons
from formcast.plans.refresh import refresh
from formcast.sources.increments import read_increments
from formcast.sources.tables import read_games, read_table


def test_season_in_progress_has_counts_only(spark, small):
    games = read_games(spark, small).where((F.col("Season") < 2018) & ~((F.col("Season") == 2017) & (F.col("Game_Week") > 8)))
    rows = {r["Season"]: r for r in season_backtest_table(season_backtest(model_rows(feature_table(current_games(games))))).collect()}
    assert rows[2016]["accuracy"] is not None
    assert rows[2017]["training_rows"] > 0 and rows[2017]["validation_rows"] == 0
    assert all(v is None for c, v in rows[2017].asDict().items() if c not in ("Season", "training_rows", "validation_rows"))


def test_quarantine_gives_the_offending_value(spark, small):
    games = read_table(spark, small, "games").limit(1).withColumn("Wind", F.lit(float("nan")))
    assert {r["value"] for r in quarantine_reasons(games).collect() if r["reason"] == "nan"} == {"NaN"}


def test_standings_read_their_columns_and_only_the_wanted_season(spark, small):
    plan = jobs.standings(spark, small).where("Season = 2020")._jdf.queryExecution().executedPlan().toString()
    scan = next(line for line in plan.splitlines() if "FileScan" in line and "games.parquet" in line)
    assert "EqualTo(Season,2020)" in scan
    assert "Attendance" not in scan and "Coach" not in scan


def test_stopped_refresh_finishes_before_newer_rows(spark, small, monkeypatch):
    # Every fiftieth row gets an impossible week, so that there is something to quarantine.
    games = read_table(spark, small, "games").withColumn("Game_Week", F.when(F.col("games_id") % 50 == 0, 99).otherwise(F.col("Game_Week")))
    times = games.withColumn("scraped_at", F.col("scraped_at").cast("timestamp")).cache()
    half = times.agg(F.percentile_approx(F.col("scraped_at").cast("long"), 0.5)).first()[0]
    early = times.where(F.col("scraped_at").cast("long") <= half)
    state = os.path.join(spark.sparkContext.getCheckpointDir(), "refresh-stopped")

    def stop(*args):
        raise RuntimeError("stopped for the test")

    with monkeypatch.context() as m:
        m.setattr("formcast.plans.refresh.apply_games", stop)
        try:
            refresh(spark, early, state)
        except RuntimeError:
            pass
    refresh(spark, times, state)
    bad = read_increments(spark, f"{state}/quarantine")
    assert bad.count() == bad.select("games_id").distinct().count() > 0
    assert read_increments(spark, f"{state}/runs").count() == 2


def test_validation_row_without_the_selected_value_has_no_prediction(spark):
    # Rest decides every result, so it is selected.
    rows = [(i, 2020, w, i % 2, None if i == 59 else float(i % 2 * 7 + i % 3)) for i in range(60) for w in [1 + i // 4]]
    table = spark.createDataFrame(rows, "games_id long, Season int, Game_Week int, Result int, Rest double")
    table = table.withColumns({c: F.lit(1.0) for c in CANDIDATES if c != "Rest"})
    result = season_backtest(table)
    found = {r["games_id"]: r["probability"] for r in fold_predictions(result).collect()}
    assert set(found) == set(range(32, 60))
    assert [i for i, p in found.items() if p is None] == [59]
    assert result.fold_metrics.first()["accuracy"] == 1.0
