"""Win probabilities that follow the betting-line feed while it streams in.

Per game and team the stream keeps its first and its latest line and the ids it has counted. Each of them merges in any
order and a repeated delivery changes nothing, so late lines, restarts and replayed batches lead to the same result. A
micro-batch scores only the teams whose lines it changed, and commits them under its own id.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formcast.functions.columns import link_kickoff
from formcast.operators.linear import fit_logistic, sigmoid
from formcast.operators.versions import latest_versions
from formcast.sources.increments import apply_batch, read_increments
from formcast.sources.store import stored
from formcast.sources.tables import LINE_MOVES_SCHEMA
from formcast.streaming.games import batch_name


def fit_on_lines(spark: SparkSession, current: DataFrame, before: datetime.date) -> DataFrame:
    """A logistic model of winning from the line alone, over all games before a day: intercept and weight, one row."""
    past = current.where((F.col("Game_Date") < F.lit(before)) & F.col("Spread").isNotNull() & F.col("Result").isNotNull())
    train = stored(spark, past.select(F.lit("all").alias("model"), "Result", F.col("Spread").alias("x0")), "line_model_rows")
    return fit_logistic(train, ["model"], "Result", 1).select("intercept", F.get("coefficients", F.lit(0)).alias("weight"))


def stream_win_probabilities(
    spark: SparkSession, source: str, state: str, current: DataFrame, since: datetime.date, files_per_batch: int = 1
) -> DataFrame | None:
    """Process every line now in ``source`` and return each team's chance in games from ``since`` on, by its latest line.

    The model is fitted on the games before ``since`` when the job first runs, and kept in ``state`` with everything
    else that a restart needs. Lines posted at or after kick-off don't count. Returns Link, Tm, move_id, book, spread,
    probability, first_probability (by the first line) and lines, or None before any line has counted.
    """
    model = read_increments(spark, f"{state}/model")
    if model is None:
        apply_batch(spark, fit_on_lines(spark, current, since), f"{state}/model", "first")
        model = read_increments(spark, f"{state}/model")
    fit = model.first()
    if fit is None:
        raise ValueError(f"no games before {since} to fit a model on")

    def chance(spread: str) -> F.Column:
        return sigmoid(F.lit(fit["intercept"]) + F.lit(fit["weight"]) * F.col(spread))

    lines = spark.readStream.schema(LINE_MOVES_SCHEMA).option("maxFilesPerTrigger", files_per_batch).parquet(source)
    kickoff = link_kickoff("Link")
    counted = lines.where((kickoff >= F.lit(since)) & (F.col("posted_at") < kickoff))
    teams = counted.groupBy("Link", "Tm").agg(
        F.max(F.struct("posted_at", "move_id", "book", "spread")).alias("latest"),
        F.min(F.struct("posted_at", "move_id", "spread")).alias("first"),
        F.size(F.collect_set("move_id")).cast("long").alias("lines"),
    )
    scored = teams.select(
        "Link",
        "Tm",
        "latest.move_id",
        "latest.book",
        "latest.spread",
        chance("latest.spread").alias("probability"),
        chance("first.spread").alias("first_probability"),
        "lines",
    )
    table = f"{state}/probabilities"
    query = (
        scored.writeStream.outputMode("update")
        .foreachBatch(lambda batch, number: apply_batch(spark, batch, table, batch_name(number)) and None)
        .option("checkpointLocation", f"{state}/_checkpoint_probabilities")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    batches = read_increments(spark, table)
    return None if batches is None else latest_versions(batches, ["Link", "Tm"], ["batch"]).drop("batch")
