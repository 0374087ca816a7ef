"""Point-in-time feature engineering and season-by-season backtesting on team-game panel data.

The package is organised by role:

- ``sources``: reading the game, register and betting-line tables with declared schemas, and writing
  stored tables (season-partitioned export, merged current-games table).
- ``functions``: ``Column -> Column`` helpers (record parsing, weekday codes, name keys, kick-off times).
- ``operators``: ``DataFrame -> DataFrame`` building blocks (latest versions, lags and exponentially
  weighted means, ANOVA selection, distributed logistic and least-squares fits, metrics, encodings).
- ``plans``: the queries a data team runs, composed from operators.
- ``streaming``: Structured Streaming jobs that keep current games, standings, features and closing
  lines up to date.
- ``jobs``: one function per query taking ``(spark, tables_dir)``.
"""

__all__ = ["jobs"]
