"""Declared schemas of the game panel tables and readers that enforce them.

Types are declared rather than inferred: a missing column or a column whose stored type cannot be read as
the declared one fails the read. Double columns may hold NaN in the raw feed; ``nan_to_null`` turns them
into nulls so that aggregates and comparisons treat them as missing.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The 37 columns of the scraped games table, in stored order.
GAMES_SCHEMA = T.StructType(
    [
        T.StructField("games_id", T.LongType()),
        T.StructField("Tm", T.StringType()),
        T.StructField("FullTeam", T.StringType()),
        T.StructField("Opp", T.StringType()),
        T.StructField("Season", T.IntegerType()),
        T.StructField("Game_Week", T.IntegerType()),
        T.StructField("Game_Date", T.DateType()),
        T.StructField("Game_Day", T.StringType()),
        T.StructField("Record", T.StringType()),
        T.StructField("Beat_Spread", T.IntegerType()),
        T.StructField("Result", T.IntegerType()),
        T.StructField("PF", T.IntegerType()),
        T.StructField("PA", T.IntegerType()),
        T.StructField("First_Downs", T.IntegerType()),
        T.StructField("Total_Yards", T.IntegerType()),
        T.StructField("Turnovers", T.IntegerType()),
        T.StructField("Penalties", T.IntegerType()),
        T.StructField("Penalty_Yards", T.IntegerType()),
        T.StructField("Duration", T.DoubleType()),
        T.StructField("Third_Down_Conv_", T.DoubleType()),
        T.StructField("Fourth_Down_Conv_", T.DoubleType()),
        T.StructField("Time_of_Possession", T.DoubleType()),
        T.StructField("Spread", T.DoubleType()),
        T.StructField("Rest", T.IntegerType()),
        T.StructField("Coach", T.StringType()),
        T.StructField("Stadium", T.StringType()),
        T.StructField("Surface", T.StringType()),
        T.StructField("Roof", T.StringType()),
        T.StructField("HA", T.IntegerType()),
        T.StructField("Attendance", T.IntegerType()),
        T.StructField("Over_Under", T.DoubleType()),
        T.StructField("Temperature", T.DoubleType()),
        T.StructField("Humidity", T.DoubleType()),
        T.StructField("Wind", T.DoubleType()),
        T.StructField("Link", T.StringType()),
        T.StructField("Start_Time", T.StringType()),
        T.StructField("scraped_at", T.TimestampType()),
    ]
)

GAMES_COLUMNS = [f.name for f in GAMES_SCHEMA.fields]
GAMES_DOUBLE_COLUMNS = [f.name for f in GAMES_SCHEMA.fields if isinstance(f.dataType, T.DoubleType)]
GAMES_STRING_COLUMNS = [f.name for f in GAMES_SCHEMA.fields if isinstance(f.dataType, T.StringType)]

# The betting-line feed: one row per posted line, possibly delivered more than once.
LINE_MOVES_SCHEMA = T.StructType(
    [
        T.StructField("move_id", T.LongType()),
        T.StructField("Link", T.StringType()),
        T.StructField("book", T.StringType()),
        T.StructField("Tm", T.StringType()),
        T.StructField("spread", T.DoubleType()),
        T.StructField("total", T.DoubleType()),
        T.StructField("moneyline", T.IntegerType()),
        T.StructField("posted_at", T.TimestampType()),
        T.StructField("received_at", T.TimestampType()),
    ]
)

TEAMS_SCHEMA = T.StructType(
    [
        T.StructField("team_id", T.LongType()),
        T.StructField("Tm", T.StringType()),
        T.StructField("FullTeam", T.StringType()),
        T.StructField("league", T.StringType()),
        T.StructField("conference", T.StringType()),
        T.StructField("division", T.StringType()),
        T.StructField("venue_id", T.IntegerType()),
        T.StructField("founded", T.IntegerType()),
        T.StructField("aliases", T.ArrayType(T.StringType())),
    ]
)

VENUES_SCHEMA = T.StructType(
    [
        T.StructField("venue_id", T.IntegerType()),
        T.StructField("Stadium", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("Surface", T.StringType()),
        T.StructField("Roof", T.StringType()),
        T.StructField("capacity", T.IntegerType()),
        T.StructField("opened", T.IntegerType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField(
            "info",
            T.StructType([T.StructField("operator", T.StringType()), T.StructField("sponsor", T.StringType())]),
        ),
    ]
)

COACH_TENURES_SCHEMA = T.StructType(
    [
        T.StructField("tenure_id", T.LongType()),
        T.StructField("Tm", T.StringType()),
        T.StructField("coach_id", T.LongType()),
        T.StructField("Coach", T.StringType()),
        T.StructField("role", T.StringType()),
        T.StructField("start_date", T.DateType()),
        T.StructField("end_date", T.DateType()),
    ]
)

SCHEMAS = {
    "games": GAMES_SCHEMA,
    "line_moves": LINE_MOVES_SCHEMA,
    "teams": TEAMS_SCHEMA,
    "venues": VENUES_SCHEMA,
    "coach_tenures": COACH_TENURES_SCHEMA,
}


class SchemaMismatch(ValueError):
    """A stored table lacks a declared column or stores it with an unreadable type."""


def _check_against(stored: T.StructType, declared: T.StructType, where: str) -> None:
    stored_types = {f.name: f.dataType for f in stored.fields}
    missing = [f.name for f in declared.fields if f.name not in stored_types]
    if missing:
        raise SchemaMismatch(f"{where}: missing declared columns {missing}")
    wrong = [
        f"{f.name} is {stored_types[f.name].simpleString()}, declared {f.dataType.simpleString()}"
        for f in declared.fields
        if stored_types[f.name] != f.dataType and not _wall_clock(stored_types[f.name], f.dataType)
    ]
    if wrong:
        raise SchemaMismatch(f"{where}: " + "; ".join(wrong))


def _wall_clock(stored: T.DataType, declared: T.DataType) -> bool:
    """A timestamp stored without time zone, declared as a session timestamp."""
    return isinstance(stored, T.TimestampNTZType) and isinstance(declared, T.TimestampType)


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def read_declared(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read Parquet at ``path`` with ``schema``, failing on missing or differently typed columns.

    Timestamps stored without a time zone are read as stored and cast to session timestamps, which keeps
    their wall-clock value in any session time zone. The footer check touches only file metadata; the
    scan itself reads with the declared schema, so column pruning and filter pushdown still apply to what
    later steps select.
    """
    stored = spark.read.parquet(path).schema
    _check_against(stored, schema, path)
    stored_types = {f.name: f.dataType for f in stored.fields}
    as_stored = T.StructType(
        [
            T.StructField(f.name, stored_types[f.name], f.nullable) if _wall_clock(stored_types[f.name], f.dataType) else f
            for f in schema.fields
        ]
    )
    df = spark.read.schema(as_stored).parquet(path)
    casts = {f.name: F.col(f.name).cast(f.dataType) for f in schema.fields if _wall_clock(stored_types[f.name], f.dataType)}
    return df.withColumns(casts) if casts else df


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one of the panel tables from a folder holding ``<name>.parquet`` files."""
    path = table_path(root, name)
    schema = SCHEMAS.get(name)
    if schema is None:
        return spark.read.parquet(path)
    return read_declared(spark, path, schema)


def nan_to_null(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Turn NaN into null in the given (default: all) double columns."""
    doubles = [f.name for f in df.schema.fields if isinstance(f.dataType, (T.DoubleType, T.FloatType))]
    targets = doubles if columns is None else [c for c in columns if c in doubles]
    return df.withColumns({c: F.nanvl(F.col(c), F.lit(None).cast("double")) for c in targets})


def any_nan(columns: list[str]) -> Column:
    """True when any of the double ``columns`` holds NaN."""
    result = F.lit(False)
    for c in columns:
        result = result | F.isnan(F.col(c))
    return result


def read_games(spark: SparkSession, root: str) -> DataFrame:
    """Raw scraped games (all versions), typed, with NaN turned into null."""
    return nan_to_null(read_table(spark, root, "games"), GAMES_DOUBLE_COLUMNS)


def read_line_moves(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "line_moves")
