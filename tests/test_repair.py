import pytest
from pyspark.sql import functions as F

from formcast.plans.repair import repair_games, repaired_games
from formcast.sources import snapshots
from formcast.sources.tables import GAMES_COLUMNS, read_table


def test_every_change_is_logged_and_undoes_to_what_was_scraped(spark, odd, tmp_path):
    games, tenures, venues = (read_table(spark, odd, name) for name in ("games", "coach_tenures", "venues"))
    root = str(tmp_path / "repaired")
    repaired = repair_games(spark, games, tenures, venues, root).toPandas().set_index("games_id")
    table, log = (snapshots.published(spark, root, name) for name in ("games", "changes"))
    assert table.columns == GAMES_COLUMNS and table.count() == len(repaired)
    log = log.toPandas()
    assert {k: sorted(v) for k, v in log.groupby("games_id")["column"]} == {k: list(v) for k, v in repaired.changed.items() if len(v)}
    scraped = games.select("games_id", *[F.col(c).cast("string").alias(c) for c in ("Record", "Rest", "Coach", "Link", "Game_Week")]).toPandas().set_index("games_id")
    for row in log[log["column"].isin(scraped.columns)].itertuples():
        before = scraped.loc[row.games_id, row.column]
        assert row.old == before or (row.old is None and before is None)
        assert row.old != row.new
    assert set(log["column"]) == {"Coach", "Game_Day", "Game_Week", "Link", "Record", "Rest", "Stadium", "Surface"}
    assert repaired.Game_Day.isin(["Sun", "Mon", "Tue", "Wed", "Thu", "Fri", "Sat"]).all()
    assert not repaired.Link.str.contains("?", regex=False).any()


def test_a_stopped_run_leaves_both_tables_as_they_were(spark, tmp_path):
    root = str(tmp_path / "set")
    assert snapshots.published(spark, root, "a") is None
    for version in (1, 2):
        snapshots.publish(spark, {"a": spark.range(version), "b": spark.range(version)}, root)
    broken = spark.range(5).select(F.raise_error(F.lit("stopped")).alias("id"))
    with pytest.raises(Exception, match="stopped"):
        snapshots.publish(spark, {"a": spark.range(3), "b": broken}, root)
    assert [snapshots.published(spark, root, name).count() for name in ("a", "b")] == [2, 2]


def test_whole_rows_are_shuffled_once(spark, odd):
    tables = [read_table(spark, odd, name) for name in ("games", "coach_tenures", "venues")]
    plan = repaired_games(*tables)._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(games_id" not in plan and "hashpartitioning(FullTeam" not in plan
    assert plan.count("REPARTITION_BY_COL") == 1
