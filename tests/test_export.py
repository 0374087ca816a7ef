import os

from pyspark.sql import functions as F

from formcast import jobs
from formcast.plans.features import current_games
from formcast.sources.tables import GAMES_COLUMNS, read_games


def test_season_export_replaces_only_the_seasons_written(spark, small):
    path = os.path.join(spark.sparkContext.getCheckpointDir(), "export-tests", "by_season")
    current = current_games(read_games(spark, small)).select(*GAMES_COLUMNS)
    jobs.write_season_partitions(spark, current, path)
    seasons = sorted(r[0] for r in current.select("Season").distinct().collect())
    target = seasons[0]
    changed = current.where(F.col("Season") == target).withColumn("Attendance", F.lit(-1))
    jobs.write_season_partitions(spark, changed, path)
    jobs.write_season_partitions(spark, changed, path)  # re-running the same write changes nothing
    back = spark.read.parquet(path)
    assert back.count() == current.count()
    assert back.where(F.col("Season") == target).where(F.col("Attendance") != -1).count() == 0
    others = back.where(F.col("Season") != target).select("games_id", "Attendance")
    want = current.where(F.col("Season") != target).select("games_id", "Attendance")
    assert sorted(others.collect()) == sorted(want.collect())
