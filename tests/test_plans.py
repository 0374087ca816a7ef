import re

from pyspark.sql import functions as F

from formcast import jobs
from formcast.plans import backtest as bt
from formcast.plans import features as feat
from formcast.sources.store import stored
from formcast.sources.tables import read_games


def _static_plan(spark, df):
    previous = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        return df._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", previous)


def test_feature_table_on_stored_current_games_shuffles_once(spark, small):
    current = stored(spark, feat.current_games(read_games(spark, small)), "plan_current")
    plan = _static_plan(spark, feat.feature_table(current))
    shuffles = len(re.findall(r"\+- Exchange hashpartitioning", plan))
    assert shuffles == 1, plan
    assert "EvalPython" not in plan and "ArrowEvalPython" not in plan
    # Every window over the rows is partitioned by team and season.
    for spec in re.findall(r"windowspecdefinition\(([^)]*)\)", plan):
        assert spec.startswith("FullTeam#"), spec


def test_model_table_takes_three_window_steps_and_reads_no_unused_column(spark, small):
    plan = _static_plan(spark, feat.model_rows(jobs._features(spark, small)))
    # One more window step picks the latest version of each game.
    assert len(re.findall(r"[-*)] *Window \[", plan)) <= 4, plan
    scan = next(line for line in plan.splitlines() if "FileScan" in line)
    assert "Attendance" not in scan and "Start_Time" not in scan and "Record" not in scan


def test_changing_validation_rows_changes_nothing_fitted(spark, small):
    rows = stored(spark, jobs._model_rows(spark, small), "plan_rows")
    flipped = rows.withColumn(
        "Result", F.when(F.col("Game_Week") > bt.TRAIN_WEEKS, 1 - F.col("Result")).otherwise(F.col("Result"))
    )
    cols = ["Season", "training_rows", "selected", "f_score", "intercept", "coefficients"]
    a = sorted(tuple(map(str, r)) for r in bt.season_backtest_table(bt.season_backtest(rows)).select(*cols).collect())
    b = sorted(tuple(map(str, r)) for r in bt.season_backtest_table(bt.season_backtest(flipped)).select(*cols).collect())
    assert a == b


def test_repartitioned_input_gives_the_same_features(spark, small):
    games = read_games(spark, small)
    a = feat.feature_table(feat.current_games(games))
    b = feat.feature_table(feat.current_games(games.repartition(7, "games_id").sortWithinPartitions(F.rand(3))))
    cols = ["games_id", "EMA_PF", "EMA_Spread", "Record", "Beat_Spread"]
    assert sorted(a.select(*cols).collect()) == sorted(b.select(*cols).collect())


def test_model_table_rows_come_in_season_week_id_order(spark, small):
    rows = jobs.model_table(spark, small).select("Season", "Game_Week", "games_id").collect()
    keys = [(r["Season"], r["Game_Week"] is None, r["Game_Week"] or 0, r["games_id"]) for r in rows]
    assert keys == sorted(keys)
