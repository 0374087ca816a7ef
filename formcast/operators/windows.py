"""Per-entity, per-period history operators: lags, exponentially weighted means and trailing means.

All of them run inside one window partitioning ``(entity, period)``, so any number of them over the same
groups share a single exchange. Rows whose entity or period is null belong to no group and get nulls.
Offsets count rows, not steps: a missing step (a bye week) is skipped, not filled.

Exponentially weighted means are expanding and bias-adjusted: with ``beta = 1 - alpha``,

    ewma(t) = sum(beta^(t-i) * x(i)) / sum(beta^(t-i))   over rows i <= t where x(i) is not null

A null value adds nothing but still ages older rows, so its own row repeats the previous mean. The lagged
form is the same mean over rows i < t.

Multiplied by ``beta^-t``, the weights become ``beta^-i``, which is the same for every later row. The mean is then the
ratio of two running sums, and the work per row does not grow with the rows before it. These weights grow with the row's
number, so rows too far into a long group fold the history of the group instead. Which way a row takes depends on its
number alone, so later rows never change it.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

# Running sums are used while their weights stay below ten to this power, far from overflow.
MOST_DIGITS = 100


def group_window(entity: list[str], order: list[Column]) -> WindowSpec:
    return Window.partitionBy(*entity).orderBy(*order)


def _valid(entity: list[str]) -> Column:
    cond = F.lit(True)
    for c in entity:
        cond = cond & F.col(c).isNotNull()
    return cond


def lag_keep_singleton(c: str, entity: list[str], order: list[Column], keep_singleton: bool = True) -> Column:
    """Previous row's value of ``c`` in the group; a group with exactly one row keeps its own value."""
    w = group_window(entity, order)
    lagged = F.lag(F.col(c), 1).over(w)
    if keep_singleton:
        # In the order of the lag, so that one pass over the group gives both.
        size = F.count(F.lit(1)).over(w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
        lagged = F.when(size == 1, F.col(c)).otherwise(lagged)
    return F.when(_valid(entity), lagged)


def fold_ewma(history: Column, field: str, beta: float) -> Column:
    """Fold a history array of structs into the weighted mean of ``field``; ``weight`` is that of all rows so far."""
    start = F.struct(F.lit(None).cast("double").alias("mean"), F.lit(0.0).alias("weight"))

    def step(acc: Column, x: Column) -> Column:
        v = x[field].cast("double")
        older = acc["weight"] * F.lit(float(beta))
        mean = (older * F.coalesce(acc["mean"], F.lit(0.0)) + v) / (older + 1.0)
        return F.struct(
            F.coalesce(mean, acc["mean"]).alias("mean"),
            (older + F.when(v.isNull(), 0.0).otherwise(1.0)).alias("weight"),
        )

    return F.aggregate(history, start, step, lambda acc: acc["mean"])


def ewma_columns(
    df: DataFrame,
    columns: list[str],
    entity: list[str],
    order: list[Column],
    alpha: float = 0.6,
    lagged: bool = True,
    prefix: str = "EMA_",
) -> DataFrame:
    """Add ``prefix + c`` for each column: the (lagged) season-to-date weighted mean.

    ``alpha = 1`` is the previous non-null value (lagged) or the latest non-null value (inclusive).
    """
    out, (names,) = ewma_multi(df, columns, entity, order, [alpha], lagged)
    return out.withColumnsRenamed({names[c]: f"{prefix}{c}" for c in columns})


def trailing_means(
    df: DataFrame,
    columns: list[str],
    entity: list[str],
    order: list[Column],
    rows: int = 4,
    prefix: str = "avg4_",
    count_col: str = "games_in_window",
) -> DataFrame:
    """Plain mean of non-null values over the ``rows`` rows immediately before each row of the group."""
    w = group_window(entity, order).rowsBetween(-rows, -1)
    valid = _valid(entity)
    out = {count_col: F.when(valid, F.count(F.lit(1)).over(w)).cast("int")}
    for c in columns:
        out[f"{prefix}{c}"] = F.when(valid, F.avg(F.col(c)).over(w))
    return df.withColumns(out)


def ewma_multi(
    df: DataFrame,
    columns: list[str],
    entity: list[str],
    order: list[Column],
    alphas: list[float],
    lagged: bool = True,
) -> tuple[DataFrame, list[dict[str, str]]]:
    """Weighted means of ``columns`` for several smoothing factors from one shared window.

    Returns the frame and, per factor, a mapping from input column to the added column name.
    """
    if not all(0.0 < alpha <= 1.0 for alpha in alphas):
        raise ValueError("alpha must be in (0, 1]")
    betas = [1.0 - alpha for alpha in alphas]
    # A season of weekly games is far shorter than this.
    reach = min([int(MOST_DIGITS / -math.log10(beta)) for beta in betas if beta > 0], default=MOST_DIGITS)
    ordered = group_window(entity, order)
    w = ordered.rowsBetween(Window.unboundedPreceding, -1 if lagged else 0)
    size = F.count(F.lit(1)).over(ordered.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    placed = df.withColumns({"_place": F.row_number().over(ordered), "_size": size})
    fields = {c: f"f{i}" for i, c in enumerate(columns)}
    packed = F.struct(*[F.col(c).alias(fields[c]) for c in columns])

    def running_mean(c: str, beta: float) -> Column:
        x = F.col(c).cast("double")
        if beta == 0:
            return F.last(x, ignorenulls=True).over(w)
        weight = F.pow(F.lit(1.0 / beta), F.col("_place"))
        return F.sum(weight * x).over(w) / F.sum(F.when(x.isNotNull(), weight)).over(w)

    names = [{c: f"_ewma{a}_{c}" for c in columns} for a in range(len(alphas))]
    sums = {names[a][c]: running_mean(c, beta) for a, beta in enumerate(betas) for c in columns}
    # Only groups that reach further collect anything.
    history = F.collect_list(F.when(F.col("_size") > reach, packed)).over(w)
    means = {
        names[a][c]: F.when(
            _valid(entity),
            F.when(F.col("_place") > reach, fold_ewma(F.col("_history"), fields[c], beta)).otherwise(F.col(names[a][c])),
        )
        for a, beta in enumerate(betas)
        for c in columns
    }
    return placed.withColumns({**sums, "_history": history}).withColumns(means).drop("_place", "_size", "_history"), names
