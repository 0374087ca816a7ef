"""Column expressions used across the queries. All are built-in Spark expressions (no Python per row)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Weekday abbreviations in code order: Sun is 0, Sat is 6.
WEEKDAYS = ["Sun", "Mon", "Tue", "Wed", "Thu", "Fri", "Sat"]

# 'wins/games': two ASCII integers with optional sign, each optionally surrounded by white space.
RECORD_PATTERN = r"^\s*([+-]?[0-9]+)\s*/\s*([+-]?[0-9]+)\s*$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def weekday_code(c: str | Column) -> Column:
    """Map Sun..Sat to 0..6 exactly (case-sensitive); anything else, null included, gives null."""
    lookup = F.create_map(*[x for i, d in enumerate(WEEKDAYS) for x in (F.lit(d), F.lit(i))])
    return F.try_element_at(lookup, _col(c))


def record_parts(c: str | Column) -> tuple[Column, Column]:
    """(wins, games) as ints from a 'w/g' text, or nulls when malformed or out of int range."""
    text = _col(c)
    ok = text.rlike(RECORD_PATTERN)
    wins = F.when(ok, F.regexp_extract(text, RECORD_PATTERN, 1).try_cast("int"))
    games = F.when(ok, F.regexp_extract(text, RECORD_PATTERN, 2).try_cast("int"))
    return wins, games


def ratio_to_percent(c: str | Column) -> Column:
    """'w/g' to (w / g) * 100; 0 when g <= 0; -1 when missing or malformed."""
    wins, games = record_parts(c)
    return (
        F.when(wins.isNull() | games.isNull(), F.lit(-1.0))
        .when(games <= 0, F.lit(0.0))
        .otherwise((wins.cast("double") / games.cast("double")) * F.lit(100.0))
    )


def collapse_spaces(c: str | Column) -> Column:
    """Trim leading and trailing white space and collapse inner runs to one space."""
    return F.trim(F.regexp_replace(_col(c), r"\s+", " "))


def name_key(c: str | Column) -> Column:
    """Matching key for names: white space trimmed and collapsed, lower case."""
    return F.lower(collapse_spaces(c))


def link_kickoff(link: str | Column) -> Column:
    """Kick-off time of a game: 13:00 on the yyyymmdd date that follows '/games/' in its link."""
    digits = F.regexp_extract(_col(link), r"/games/([0-9]{8})", 1)
    stamp = F.try_to_timestamp(F.when(digits != "", F.concat(digits, F.lit("13"))), F.lit("yyyyMMddHH"))
    return stamp
