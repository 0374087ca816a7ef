"""Structured Streaming jobs over the scrape feed and the betting-line feed.

Each job reads its feed folder as a file stream and handles every micro-batch in ``foreachBatch``:
the batch is reduced (latest version per key, one row per ``move_id``) and committed as an increment
whose id is the micro-batch id. Spark's checkpoint records which micro-batches are done; a batch that
was running when the job stopped is replayed with the same id, and an increment that already exists is
not written again, so a restart neither loses nor doubles rows.

No per-key state is held in the stream itself: the stored increments are the state, and every read
merges them with an aggregate. Derived tables (standings, features) are rebuilt only for the team
seasons a batch touched, and the latest rebuild of each team season wins.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from formcast.operators import joins
from formcast.operators.versions import GAME_KEY, latest_versions
from formcast.plans import features as feat
from formcast.plans.market import pre_kickoff
from formcast.sources.increments import apply_batch, batch_path, read_increments
from formcast.sources.tables import GAMES_COLUMNS, GAMES_SCHEMA, LINE_MOVES_SCHEMA, nan_to_null

TEAM_SEASON = ["FullTeam", "Season"]


def with_batch(schema: T.StructType) -> T.StructType:
    """``schema`` plus the string ``batch`` column of an increments table."""
    return T.StructType([*schema.fields, T.StructField("batch", T.StringType())])


def batch_name(batch_id: int) -> str:
    return f"s{batch_id:012d}"


def run_stream(
    spark: SparkSession,
    source: str,
    schema,
    checkpoint: str,
    handle: Callable[[DataFrame, str], None],
    files_per_batch: int = 1,
) -> None:
    """Process every file now in ``source`` as a stream and stop; a later call resumes from the checkpoint."""
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(source)

    def each(batch: DataFrame, batch_id: int) -> None:
        handle(batch, batch_name(batch_id))

    query = (
        stream.writeStream.foreachBatch(each)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def current_view(spark: SparkSession, table: str) -> DataFrame | None:
    """Current games merged from the increments: latest scraped_at per key, ties to larger games_id."""
    rows = read_increments(spark, table, with_batch(GAMES_SCHEMA))
    if rows is None:
        return None
    return latest_versions(rows.select(*GAMES_COLUMNS), GAME_KEY, ["scraped_at", "games_id"])


def apply_games(spark: SparkSession, batch: DataFrame, table: str, batch_id: str) -> DataFrame:
    """Commit the batch's latest version per key as an increment; returns the team seasons it touched."""
    latest = latest_versions(nan_to_null(batch.select(*GAMES_COLUMNS)), GAME_KEY, ["scraped_at", "games_id"])
    apply_batch(spark, latest, table, batch_id)
    # Read from the increment, as asking ``batch`` would work it out once more.
    return spark.read.schema(GAMES_SCHEMA).parquet(batch_path(table, batch_id)).select(*TEAM_SEASON).distinct()


def stream_current_games(spark: SparkSession, source: str, state: str, files_per_batch: int = 1) -> DataFrame | None:
    """Keep ``<state>/current`` up to date from the scrape feed folder ``source``."""
    table = f"{state}/current"

    def handle(batch: DataFrame, batch_id: str) -> None:
        apply_games(spark, batch, table, batch_id)

    run_stream(spark, source, GAMES_SCHEMA, f"{state}/_checkpoint_current", handle, files_per_batch)
    return current_view(spark, table)


def _latest_rebuild(spark: SparkSession, table: str, markers: str) -> DataFrame | None:
    """Rows of each team season from the latest batch that rebuilt it."""
    rows = read_increments(spark, table)
    marks = read_increments(spark, markers)
    if rows is None or marks is None:
        return None
    latest = marks.groupBy(*TEAM_SEASON).agg(F.max("batch").alias("batch"))
    return rows.join(latest, [*TEAM_SEASON, "batch"], "left_semi").drop("batch")


def rebuild_team_seasons(
    spark: SparkSession,
    current_table: str,
    touched: DataFrame,
    build: Callable[[DataFrame], DataFrame],
    table: str,
    markers: str,
    batch_id: str,
) -> None:
    """Rebuild a derived table for the touched team seasons from their current rows.

    Only rows of their seasons are read, and they are shuffled once: each team season comes together before its latest
    versions are chosen, and stays so for ``build``. An increment has one version per key, so there are few of them.
    A few touched team seasons are sent to the rows before these move. Many are met in the shuffle itself.
    """
    seasons = [row["Season"] for row in touched.select("Season").distinct().collect()]
    rows = read_increments(spark, current_table, with_batch(GAMES_SCHEMA)).where(F.col("Season").isin(seasons)).select(*GAMES_COLUMNS)
    if touched.count() <= joins.PER_FOLD_BROADCAST_ROWS:
        affected = rows.join(F.broadcast(touched), TEAM_SEASON, "left_semi").repartition(*TEAM_SEASON)
    else:
        affected = rows.join(touched.hint("merge"), TEAM_SEASON, "left_semi")
    apply_batch(spark, build(latest_versions(affected, GAME_KEY, ["scraped_at", "games_id"])), table, batch_id)
    apply_batch(spark, touched, markers, batch_id)


def standings_rows(current: DataFrame) -> DataFrame:
    return current.groupBy(*TEAM_SEASON).agg(
        F.count(F.lit(1)).alias("games"),
        F.count_if(F.col("PF") > F.col("PA")).alias("wins"),
        F.count_if(F.col("PF") < F.col("PA")).alias("losses"),
        F.count_if(F.col("PF") == F.col("PA")).alias("ties"),
        F.sum("PF").cast("long").alias("points_for"),
        F.sum("PA").cast("long").alias("points_against"),
        F.max("Game_Date").alias("last_game"),
    )


def stream_standings(spark: SparkSession, source: str, state: str, files_per_batch: int = 1) -> DataFrame | None:
    """Live win-loss table per team season; a re-scraped row replaces its key's earlier version."""
    current_table = f"{state}/current"

    def handle(batch: DataFrame, batch_id: str) -> None:
        touched = apply_games(spark, batch, current_table, batch_id)
        rebuild_team_seasons(
            spark, current_table, touched, standings_rows, f"{state}/standings", f"{state}/standings_marks", batch_id
        )

    run_stream(spark, source, GAMES_SCHEMA, f"{state}/_checkpoint_standings", handle, files_per_batch)
    return _latest_rebuild(spark, f"{state}/standings", f"{state}/standings_marks")


def stream_features(spark: SparkSession, source: str, state: str, files_per_batch: int = 1) -> DataFrame | None:
    """Pre-game form features, rebuilt for the team seasons each batch touches."""
    current_table = f"{state}/current"

    def handle(batch: DataFrame, batch_id: str) -> None:
        touched = apply_games(spark, batch, current_table, batch_id)
        rebuild_team_seasons(
            spark, current_table, touched, feat.feature_table, f"{state}/features", f"{state}/feature_marks", batch_id
        )

    run_stream(spark, source, GAMES_SCHEMA, f"{state}/_checkpoint_features", handle, files_per_batch)
    return _latest_rebuild(spark, f"{state}/features", f"{state}/feature_marks")


def stream_closing_lines(
    spark: SparkSession, source: str, state: str, max_delay_hours: int = 6, files_per_batch: int = 1
) -> DataFrame | None:
    """Closing lines from the line feed; lines received over ``max_delay_hours`` late are not counted."""
    table = f"{state}/lines"

    def handle(batch: DataFrame, batch_id: str) -> None:
        apply_batch(spark, batch.dropDuplicates(["move_id"]), table, batch_id)

    run_stream(spark, source, LINE_MOVES_SCHEMA, f"{state}/_checkpoint_lines", handle, files_per_batch)
    stored_lines = read_increments(spark, table, with_batch(LINE_MOVES_SCHEMA))
    if stored_lines is None:
        return None
    return closing_lines_counted(stored_lines.drop("batch"), max_delay_hours)


def closing_lines_counted(lines: DataFrame, max_delay_hours: int = 6) -> DataFrame:
    """Per (Link, book, Tm): the last counted pre-kick-off line and the lines dropped for arriving late."""
    early = pre_kickoff(lines)
    in_time = F.col("received_at") <= F.col("posted_at") + F.expr(f"INTERVAL {int(max_delay_hours)} HOURS")
    per = early.groupBy("Link", "book", "Tm").agg(
        F.max(F.when(in_time, F.struct("posted_at", "move_id", "spread", "total"))).alias("_c"),
        F.count_if(~in_time).alias("dropped_late"),
    )
    return per.where(F.col("_c").isNotNull()).select(
        "Link",
        "book",
        "Tm",
        F.col("_c.spread").alias("spread"),
        F.col("_c.total").alias("total"),
        F.col("_c.posted_at").alias("posted_at"),
        "dropped_late",
    )
