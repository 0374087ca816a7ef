"""Per-fold linear models fitted on all folds at once: L2-regularised logistic regression and least squares.

The rows stay on the executors. For the logistic model each task sums up, per fold, the loss, gradient and
Hessian of the current iterate with numpy, and Spark adds the tasks' sums; least squares aggregates ``X'X`` and
``X'y``. Those are ``folds x (p + 1)^2`` numbers, so the driver solves the small per-fold systems, like MLlib's
optimisers do, and sends the next coefficients back with the next pass.

Inputs are a DataFrame with the fold key columns, a 0/1 label and feature columns ``x0 .. x{K-1}``
(doubles, no nulls). A fold whose features are fewer than ``K`` pads the rest with zeros: a zero column
gets a zero coefficient under the L2 penalty, so folds of different widths share one pass.

The logistic objective is ``sum(log-loss) + l2 * |w|^2 / 2`` with an unpenalised intercept, minimised by
Newton's method with step halving; it is strictly convex, so the optimum is unique and does not depend on
the order of rows or partitions.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from formcast.operators.joins import join_per_fold

def feature_names(k: int) -> list[str]:
    return [f"x{j}" for j in range(k)]


def _derivatives(x: np.ndarray, y: np.ndarray, beta: np.ndarray) -> np.ndarray:
    """Log-loss of the rows at ``beta``, its gradient and its Hessian, in one array."""
    margin = x @ beta
    p = np.exp(-np.logaddexp(0, -margin))
    loss = np.logaddexp(0, margin).sum() - y @ margin
    return np.concatenate([[loss], x.T @ (p - y), ((x.T * (p * (1 - p))) @ x).ravel()])


@dataclass(frozen=True)
class FeatureSet:
    """Some of the feature columns, named by their places, with the mean and scale that each is standardised by.

    A fit with ``last_step`` uses only the rows up to that step of its fold.
    """

    places: list[int]
    means: list[float]
    scales: list[float]
    last_step: int | None = None

    def standardised(self, values: np.ndarray) -> np.ndarray:
        return (values[:, self.places] - self.means) / self.scales


def _larger(batches: Iterator[pd.DataFrame], size: int = 100_000) -> Iterator[pd.DataFrame]:
    """Batches put together into ones of about ``size`` rows, as every batch costs something for each fold it holds."""
    held = []
    for batch in batches:
        held.append(batch)
        if sum(map(len, held)) >= size:
            yield pd.concat(held)
            held = []
    if held:
        yield pd.concat(held)


def _derivative_sums(
    rows: DataFrame, fold_keys: list[str], betas: dict[tuple, np.ndarray], features: list[str], sets: dict[tuple, FeatureSet] | None = None, set_key: str = ""
) -> dict:
    """Per fit in ``betas``: loss, gradient and Hessian over its fold's rows (fold keys, ``_y`` and the features).

    A fit is named by its fold, or with ``sets`` by the value of ``set_key`` and its fold; it then uses the rows that
    have all features of its set. All fits of a fold are worked out while its rows are read once.
    """
    fits_of = defaultdict(list)
    for fit in betas:
        fits_of[fit[1:] if sets else fit].append(fit)
    fit_keys = [set_key, *fold_keys] if sets else fold_keys

    def task_sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals = defaultdict(float)
        for batch in _larger(batches):
            for key, fold in batch.groupby(fold_keys):
                values, labels = fold[features].to_numpy(float), fold["_y"].to_numpy()
                for fit in fits_of.get(key, []):
                    x, y = values, labels
                    if sets:
                        x = sets[fit].standardised(values)
                        complete = ~np.isnan(x).any(axis=1)
                        if sets[fit].last_step is not None:
                            complete &= fold["_step"].to_numpy() <= sets[fit].last_step
                        x, y = x[complete], y[complete]
                    totals[fit] += _derivatives(np.column_stack([np.ones(len(x)), x]), y, betas[fit])
        for fit, sums in totals.items():
            yield pd.DataFrame({**dict(zip(fit_keys, fit)), "_at": np.arange(len(sums)), "_sum": sums})

    keys = [T.StructField(set_key, T.IntegerType())] if sets else []
    keys += [rows.schema[c] for c in fold_keys]
    schema = T.StructType([*keys, T.StructField("_at", T.IntegerType()), T.StructField("_sum", T.DoubleType())])
    out = {fit: np.zeros(1 + len(beta) + len(beta) ** 2) for fit, beta in betas.items()}
    for row in rows.mapInPandas(task_sums, schema).groupBy(*fit_keys, "_at").agg(F.sum("_sum").alias("_sum")).collect():
        out[_key_of(row, fit_keys)][row["_at"]] = row["_sum"]
    widths = {fit: len(beta) for fit, beta in betas.items()}
    return {fit: (v[0], v[1 : widths[fit] + 1], v[widths[fit] + 1 :].reshape(widths[fit], widths[fit])) for fit, v in out.items()}


def attach_coefficients(df: DataFrame, coefs: DataFrame, fold_keys: list[str], folds: int) -> DataFrame:
    """Join the per-fold coefficient table to rows; broadcast only while the fold count is bounded."""
    return join_per_fold(df, coefs, fold_keys, count=folds)


def margin_expr(k: int) -> Column:
    m = F.col("b0")
    for j in range(k):
        m = m + F.col(f"b{j + 1}") * F.col(f"x{j}")
    return m


def _key_types(df: DataFrame, fold_keys: list[str]) -> list[T.DataType]:
    types = {f.name: f.dataType for f in df.schema.fields}
    return [types[c] for c in fold_keys]


def _key_of(row, fold_keys: list[str]) -> tuple:
    return tuple(row[c] for c in fold_keys)


def fit_logistic(
    train: DataFrame,
    fold_keys: list[str],
    label: str,
    k: int,
    l2: float = 1.0,
    max_iter: int = 100,
    tol: float = 1e-6,
) -> DataFrame:
    """Fit one logistic model per fold; returns fold keys, ``intercept``, ``coefficients`` (length k), ``n``.

    A fold stops once its Newton step is below ``tol`` (relative to the coefficients) and takes that
    last step without another pass: Newton's method converges quadratically near the optimum, so the
    remaining error is of the order of the step squared.

    Folds with a null key or a single class get no row. A fold that needs more than ``max_iter`` passes is an
    error. ``train`` should be a stored or cached table, since
    every Newton pass reads it again.
    """
    spark = train.sparkSession
    xs = feature_names(k)
    rows = train.select(*fold_keys, F.col(label).cast("double").alias("_y"), *xs)
    key_types = _key_types(rows, fold_keys)
    counts = rows.groupBy(*fold_keys).agg(
        F.count(F.lit(1)).alias("n"), F.sum("_y").alias("pos")
    ).collect()
    n_by_fold = {}
    for row in counts:
        if 0 < row["pos"] < row["n"] and None not in _key_of(row, fold_keys):
            n_by_fold[_key_of(row, fold_keys)] = int(row["n"])
    starts = {key: np.zeros(k + 1) for key in n_by_fold}
    done = _newton(starts, lambda trial: _derivative_sums(rows, fold_keys, trial, xs), l2, max_iter, tol)
    return _result_table(spark, fold_keys, key_types, done, n_by_fold)


def _newton(trial: dict[tuple, np.ndarray], sums_at: Callable[[dict], dict], l2: float, max_iter: int, tol: float) -> dict[tuple, np.ndarray]:
    """Coefficients of every fit in ``trial``, which holds its starting point; one call of ``sums_at`` serves all fits."""

    def objective(beta, loss, g, h):
        penalty = np.full(len(beta), l2)
        penalty[0] = 0.0
        return (
            loss + 0.5 * float(np.sum(penalty * beta * beta)),
            g + penalty * beta,
            h + np.diag(penalty),
        )

    accepted: dict = {}  # fit -> (beta, objective, gradient, hessian)
    done: dict = {}
    for _ in range(max_iter):
        if not trial:
            break
        stats = sums_at(trial)
        next_trial = {}
        for key, beta in trial.items():
            loss, g, h = stats[key]
            obj, grad, hess = objective(beta, loss, g, h)
            prev = accepted.get(key)
            if prev is not None and obj > prev[1] + 1e-12 * max(1.0, abs(prev[1])):
                # The full Newton step went uphill: halve it from the last accepted point.
                half = prev[0] + 0.5 * (beta - prev[0])
                if np.max(np.abs(half - prev[0])) <= tol * (1.0 + np.max(np.abs(prev[0]))):
                    done[key] = prev[0]
                else:
                    next_trial[key] = half
                continue
            accepted[key] = (beta, obj, grad, hess)
            try:
                step = np.linalg.solve(hess, grad)
            except np.linalg.LinAlgError:
                step = np.linalg.lstsq(hess, grad, rcond=None)[0]
            if np.max(np.abs(step)) <= tol * (1.0 + np.max(np.abs(beta))):
                done[key] = beta - step
            else:
                next_trial[key] = beta - step
        trial = next_trial
    if trial:
        raise RuntimeError(f"no convergence within {max_iter} passes for the folds {sorted(trial, key=str)}")
    return done


def fit_feature_sets(
    train: DataFrame,
    fold_keys: list[str],
    set_key: str,
    label: str,
    features: list[str],
    sets: dict[tuple, FeatureSet],
    l2: float = 1.0,
    max_iter: int = 100,
    tol: float = 1e-6,
    step: str | None = None,
) -> DataFrame:
    """Fit logistic models on several sets of features per fold, reading the rows once per pass for all of them.

    ``sets`` has one entry per fit, named by an integer for the set and the fold's keys. Returns ``set_key``, the fold
    keys, ``intercept``, ``coefficients`` (of the standardised features), and the same model for features as they are:
    ``base`` and ``slopes``, one slope per column in ``features``, null for those outside the set. A fit uses the rows
    that have all its features; those without rows of both classes get no model. ``step`` names the column that a
    set's ``last_step`` refers to; it has no nulls.
    """
    steps = [F.col(step).alias("_step")] if step else []
    rows = train.select(*fold_keys, F.col(label).cast("double").alias("_y"), *(F.col(c).cast("double").alias(c) for c in features), *steps)
    rows = rows.where(F.col("_y").isNotNull())
    single = set()

    def sums_at(trial: dict) -> dict:
        stats = _derivative_sums(rows, fold_keys, trial, features, sets, set_key)
        for fit, beta in trial.items():
            if not beta.any():
                # At zero every chance is a half, so the derivatives tell how many rows and positive ones there are.
                n = 4 * stats[fit][2][0, 0]
                if not 0.5 < n / 2 - stats[fit][1][0] < n - 0.5:
                    single.add(fit)
                    stats[fit] = (0.0, np.zeros(len(beta)), np.eye(len(beta)))
        return stats

    found = _newton({fit: np.zeros(len(s.places) + 1) for fit, s in sets.items()}, sums_at, l2, max_iter, tol)
    out = []
    for fit, beta in found.items():
        if fit not in single:
            slopes = [None] * len(features)
            base = float(beta[0])
            for place, mean, scale, weight in zip(sets[fit].places, sets[fit].means, sets[fit].scales, beta[1:], strict=True):
                slopes[place] = float(weight / scale)
                base -= float(weight * mean / scale)
            out.append((*fit, float(beta[0]), [float(b) for b in beta[1:]], base, slopes))
    numbers = T.ArrayType(T.DoubleType())
    fields = [T.StructField(set_key, T.IntegerType()), *(rows.schema[c] for c in fold_keys)]
    fields += [T.StructField("intercept", T.DoubleType()), T.StructField("coefficients", numbers), T.StructField("base", T.DoubleType()), T.StructField("slopes", numbers)]
    return train.sparkSession.createDataFrame(out, T.StructType(fields))


def _result_table(spark, fold_keys, key_types, betas: dict, n_by_fold: dict) -> DataFrame:
    fields = [T.StructField(c, t) for c, t in zip(fold_keys, key_types)]
    fields += [
        T.StructField("intercept", T.DoubleType()),
        T.StructField("coefficients", T.ArrayType(T.DoubleType())),
        T.StructField("n", T.LongType()),
    ]
    rows = [
        (*key, float(beta[0]), [float(v) for v in beta[1:]], int(n_by_fold.get(key, 0)))
        for key, beta in betas.items()
    ]
    return spark.createDataFrame(rows, T.StructType(fields))


def fit_least_squares(train: DataFrame, fold_keys: list[str], label: str, k: int) -> DataFrame:
    """Ordinary least squares with intercept per fold (minimum-norm solution when singular).

    One pass aggregates ``X'X``, ``X'y``, ``y'y`` and ``sum(y)``; the driver solves the small systems.
    Returns fold keys, ``intercept``, ``coefficients``, ``n`` and the training ``r2``.
    """
    spark = train.sparkSession
    xs = feature_names(k)
    rows = train.select(*fold_keys, F.col(label).cast("double").alias("_y"), *xs)
    key_types = _key_types(rows, fold_keys)
    design = [F.lit(1.0)] + [F.col(x) for x in xs]
    aggs = [F.count(F.lit(1)).alias("n"), F.sum(F.col("_y") * F.col("_y")).alias("yy")]
    aggs += [F.sum(F.col("_y") * design[i]).alias(f"xy{i}") for i in range(k + 1)]
    aggs += [F.sum(design[i] * design[j]).alias(f"xx{i}_{j}") for i in range(k + 1) for j in range(i, k + 1)]
    fits, r2s, ns = {}, {}, {}
    for row in rows.groupBy(*fold_keys).agg(*aggs).collect():
        key = _key_of(row, fold_keys)
        xtx = np.zeros((k + 1, k + 1))
        for i in range(k + 1):
            for j in range(i, k + 1):
                xtx[i, j] = xtx[j, i] = row[f"xx{i}_{j}"]
        xty = np.array([row[f"xy{i}"] for i in range(k + 1)], dtype=float)
        beta = np.linalg.pinv(xtx, rcond=1e-12, hermitian=True) @ xty
        n = float(row["n"])
        mean_y = xty[0] / n
        sst = float(row["yy"]) - n * mean_y * mean_y
        sse = float(row["yy"]) - 2.0 * float(beta @ xty) + float(beta @ xtx @ beta)
        fits[key] = beta
        r2s[key] = (1.0 - sse / sst) if sst > 0 else None
        ns[key] = int(row["n"])
    fields = [T.StructField(c, t) for c, t in zip(fold_keys, key_types)]
    fields += [
        T.StructField("intercept", T.DoubleType()),
        T.StructField("coefficients", T.ArrayType(T.DoubleType())),
        T.StructField("n", T.LongType()),
        T.StructField("r2", T.DoubleType()),
    ]
    out = [
        (*key, float(b[0]), [float(v) for v in b[1:]], ns[key], None if r2s[key] is None else float(r2s[key]))
        for key, b in fits.items()
    ]
    return spark.createDataFrame(out, T.StructType(fields))


def linear_score(df: DataFrame, fits: DataFrame, fold_keys: list[str], k: int, folds: int) -> DataFrame:
    """Add ``score`` = intercept + coefficients . x to rows of fitted folds (other rows are dropped)."""
    coefs = fits.select(
        *fold_keys,
        F.col("intercept").alias("b0"),
        *[F.col("coefficients")[j].alias(f"b{j + 1}") for j in range(k)],
    )
    joined = attach_coefficients(df, coefs, fold_keys, folds)
    return joined.withColumn("score", margin_expr(k)).drop(*[f"b{j}" for j in range(k + 1)])


def sigmoid(c: Column) -> Column:
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-c))
