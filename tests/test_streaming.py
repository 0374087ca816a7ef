import pytest

from formcast.operators import joins
from formcast.plans.features import current_games, feature_table
from formcast.sources.increments import read_increments
from formcast.sources.tables import read_games
from formcast.streaming.games import apply_games, rebuild_team_seasons


def test_a_rebuild_shuffles_rows_once_and_reads_only_touched_seasons(spark, small, tmp_path):
    games, state = read_games(spark, small), str(tmp_path)
    last = games.agg({"Season": "max"}).first()[0]
    apply_games(spark, games.where(games.Season < last), f"{state}/current", "b1")
    touched = apply_games(spark, games.where(games.Season == last), f"{state}/current", "b2")
    plans = []

    def build(current):
        features = feature_table(current)
        plans.append(features._jdf.queryExecution().executedPlan().toString())
        return features

    rebuild_team_seasons(spark, f"{state}/current", touched, build, f"{state}/features", f"{state}/marks", "b2")
    assert not [line for line in plans[0].splitlines() if "Exchange" in line and "Game_Week" in line]
    assert f"EqualTo(Season,{last})" in plans[0]
    want = feature_table(current_games(games.where(games.Season == last)))
    got = read_increments(spark, f"{state}/features").drop("batch")
    assert got.count() == want.count() > 0
    assert got.select("games_id", "Season", "EMA_PF").exceptAll(want.select("games_id", "Season", "EMA_PF")).isEmpty()


@pytest.mark.parametrize("most_sent", [100_000, 0])
def test_a_rebuild_shuffles_rows_once_however_many_team_seasons_are_touched(spark, small, tmp_path, monkeypatch, most_sent):
    monkeypatch.setattr(joins, "PER_FOLD_BROADCAST_ROWS", most_sent)
    # Tables too large for Spark to send whole.
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    games, state = read_games(spark, small), str(tmp_path)
    plans = []

    def build(current):
        features = feature_table(current)
        plans.append(features._jdf.queryExecution().executedPlan().toString())
        return features

    try:
        touched = apply_games(spark, games, f"{state}/current", "b1")
        rebuild_team_seasons(spark, f"{state}/current", touched, build, f"{state}/features", f"{state}/marks", "b1")
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    # Everything above the join works on the rows where they are.
    above = plans[0].split("Join")[0]
    assert above.count("Exchange") == (1 if most_sent else 0)
    want = feature_table(current_games(games)).select("games_id", "EMA_PF")
    got = read_increments(spark, f"{state}/features").select("games_id", "EMA_PF")
    assert got.count() == want.count() > 0
    assert got.exceptAll(want).isEmpty()
