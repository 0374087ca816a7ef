"""Nightly refresh: ingest new scrapes, update current games and features, rerun the season backtest.

All state lives in increments tables under one state folder:

- ``runs``: one row per completed run with the newest ``scraped_at`` it ingested (its watermark),
- ``quarantine``: rows of each run that failed validation, with the reasons,
- ``current``: each run's valid rows, reduced to the latest version per key,
- ``features`` and ``feature_marks``: feature rows rebuilt for the team seasons each run touched.

- ``planned``: the watermark each run set out to reach, written before anything else.

A run's id is derived from the watermark it ingests up to. A run that stopped part-way is finished first, up
to its planned watermark: it writes the same increments and skips those already committed, also when new rows
have arrived since. Only then are newer rows ingested. Rows are new when scraped after the last recorded
watermark.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from formcast.plans import backtest as bt
from formcast.plans import features as feat
from formcast.plans.quality import split_valid
from formcast.sources.increments import apply_batch, read_increments
from formcast.sources.store import stored
from formcast.streaming.games import _latest_rebuild, apply_games, rebuild_team_seasons

RUNS_SCHEMA = T.StructType(
    [T.StructField("run_id", T.StringType()), T.StructField("watermark", T.TimestampType())]
)


def last_watermark(spark: SparkSession, state: str, table: str = "runs"):
    runs = read_increments(spark, f"{state}/{table}")
    if runs is None:
        return None
    return runs.agg(F.max("watermark")).first()[0]


BACKTEST_SCHEMA = (
    "Season int, training_rows long, validation_rows long, selected array<string>, f_score double, intercept double, "
    "coefficients array<double>, accuracy double, precision double, recall double, f1 double, roc_auc double"
)


def _newer(games: DataFrame, since) -> DataFrame:
    return games if since is None else games.where(F.col("scraped_at") > F.lit(since))


def _run_id(upto) -> str:
    return "r" + upto.strftime("%Y%m%d%H%M%S%f")


def _record(spark: SparkSession, upto, state: str, table: str) -> None:
    apply_batch(spark, spark.createDataFrame([(_run_id(upto), upto)], RUNS_SCHEMA), f"{state}/{table}", _run_id(upto))


def _ingest(spark: SparkSession, new: DataFrame, upto, state: str) -> None:
    run_id = _run_id(upto)
    valid, bad = split_valid(new)
    apply_batch(spark, bad, f"{state}/quarantine", run_id)
    touched = apply_games(spark, valid, f"{state}/current", run_id)
    rebuild_team_seasons(
        spark, f"{state}/current", touched, feat.feature_table, f"{state}/features", f"{state}/feature_marks", run_id
    )
    _record(spark, upto, state, "runs")


def refresh(spark: SparkSession, games: DataFrame, state: str) -> DataFrame:
    """One run over ``games`` (raw, all versions); returns the season backtest over all rows seen."""
    since, planned = last_watermark(spark, state), last_watermark(spark, state, "planned")
    if planned is not None and (since is None or planned > since):
        _ingest(spark, _newer(games, since).where(F.col("scraped_at") <= F.lit(planned)), planned, state)
        since = planned
    new = _newer(games, since)
    upto = new.agg(F.max("scraped_at")).first()[0]
    if upto is not None:
        _record(spark, upto, state, "planned")
        _ingest(spark, new.where(F.col("scraped_at") <= F.lit(upto)), upto, state)
    features = _latest_rebuild(spark, f"{state}/features", f"{state}/feature_marks")
    if features is None:
        return spark.createDataFrame([], BACKTEST_SCHEMA)
    model_rows = feat.model_rows(features)
    result = bt.season_backtest(model_rows)
    return stored(spark, bt.season_backtest_table(result), "nightly_backtest")



