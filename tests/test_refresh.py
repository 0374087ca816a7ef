import os

from pyspark.sql import functions as F

from formcast import jobs
from formcast.plans.refresh import refresh
from formcast.sources.tables import read_table


def _state(spark, name):
    return os.path.join(spark.sparkContext.getCheckpointDir(), "refresh-tests", name)


def test_refresh_in_two_runs_equals_one_backtest_over_everything(spark, small):
    games = read_table(spark, small, "games")
    cut = games.agg(F.percentile_approx(F.unix_micros("scraped_at"), 0.5)).first()[0]
    first = games.where(F.unix_micros("scraped_at") <= cut)
    state = _state(spark, "two_runs")
    refresh(spark, first, state)
    result = refresh(spark, games, state)
    again = refresh(spark, games, state)  # nothing new: the same result
    cols = ["Season", "training_rows", "validation_rows", "selected", "accuracy", "roc_auc"]
    want = sorted(tuple(map(str, r)) for r in jobs.season_backtest(spark, small).select(*cols).collect())
    assert sorted(tuple(map(str, r)) for r in result.select(*cols).collect()) == want
    assert sorted(tuple(map(str, r)) for r in again.select(*cols).collect()) == want
