"""Chronological backtests of win/loss classifiers on the model table.

A fold is a set of training rows and a set of later validation rows, named by fold key columns. The
season backtest has one fold per ``Season`` (training weeks ``<= 8``, validation weeks ``> 8``); the
sweeps and the walk-forward backtest add a key column (``k``, ``n``, ``week``, ``alpha``) and run all
their folds together, so every stage is one grouped job over all folds rather than a loop over them.

Per fold, on training rows only:

1. scaling statistics (mean, population deviation) and one-way ANOVA F of every candidate,
2. the top-k candidates by F (undefined last, ties to the later candidate), kept in candidate order,
3. a logistic model on the scaled selected features (summed log-loss + |w|^2/2),

then validation rows are scored (``p > 0.5`` predicts a win) and accuracy, precision, recall, F1 and
exact ROC AUC are computed per fold. A fold with an empty side or a single training class keeps its row
counts and gets null model columns.

The rows of all folds are written once to the shared folder before fitting, since every Newton pass
reads them again; only per-fold statistics and coefficients travel to the driver.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from formcast.operators import linear, metrics
from formcast.operators.joins import join_per_fold
from formcast.operators.selection import anova_f_scores, class_moments, complete_scores, f_scores, merge_moments, scaling_stats
from formcast.sources.store import stored

# Model candidates in the order that breaks F ties (the later one wins).
CANDIDATES = [
    "EMA_Duration",
    "EMA_PF",
    "EMA_PA",
    "EMA_Total_Yards",
    "EMA_Turnovers",
    "EMA_Third_Down_Conv_",
    "EMA_Fourth_Down_Conv_",
    "EMA_Time_of_Possession",
    "EMA_Penalty_Yards",
    "Rest",
    "EMA_Spread",
    "Spread",
]

LABEL = "Result"
TRAIN_WEEKS = 8


def season_roles(rows: DataFrame, train_weeks: int = TRAIN_WEEKS) -> DataFrame:
    """One fold per Season: ``role`` is train for weeks <= n, validation for weeks > n, else null."""
    week = F.col("Game_Week")
    role = F.when(week <= train_weeks, F.lit("train")).when(week > train_weeks, F.lit("validation"))
    return rows.withColumn("role", role)


@dataclass
class BacktestResult:
    """All stages of one backtest run, each a DataFrame keyed by the fold keys. ``rows`` are the stored model rows."""

    rows: DataFrame
    folds: DataFrame
    scaling: DataFrame
    scores: DataFrame
    selection: DataFrame
    fits: DataFrame
    predictions: DataFrame
    fold_metrics: DataFrame


def _wide_stats(stats: DataFrame, keys: list[str], candidates: list[str]) -> DataFrame:
    """Per fold, ``mean__i`` and ``scale__i`` columns for every candidate position i."""
    return stats.groupBy(*keys).agg(
        *[F.max(F.when(F.col("position") == i, F.col("mean"))).alias(f"mean__{i}") for i in range(len(candidates))],
        *[F.max(F.when(F.col("position") == i, F.col("scale"))).alias(f"scale__{i}") for i in range(len(candidates))],
    )


def select_top(scores: DataFrame, keys: list[str], k: int | str) -> DataFrame:
    """Per fold the top-k candidates, in candidate order: ``positions``, ``selected`` names, ``f_scores``."""
    limit = F.col(k) if isinstance(k, str) else F.lit(int(k))
    group = keys + ([k] if isinstance(k, str) else [])
    chosen = scores.where(F.col("rank") <= limit)
    ordered = F.array_sort(F.collect_list(F.struct("position", "feature", "f_score")))
    return chosen.groupBy(*group).agg(ordered.alias("_sel")).select(
        *group,
        F.transform("_sel", lambda s: s["position"]).alias("positions"),
        F.transform("_sel", lambda s: s["feature"]).alias("selected"),
        F.transform("_sel", lambda s: s["f_score"]).alias("f_scores"),
    )


def selection_picks(selection: DataFrame, wide: DataFrame, fold_keys: list[str], candidates: list[str], width: int) -> DataFrame:
    """Per fit key: ``p{j}``, ``m{j}``, ``s{j}``, the j-th selected candidate's index, training mean and scale.

    One small row per fold, so the design step joins plain columns instead of indexing arrays per row.
    """
    def stat(j: int, name: str) -> Column:
        out = F.lit(None).cast("double")
        for i in range(len(candidates)):
            out = F.when(F.col(f"p{j}") == i, F.col(f"{name}__{i}")).otherwise(out)
        return out

    indexed = selection.join(wide, fold_keys, "inner").select(
        "*", *[F.get(F.col("positions"), j).alias(f"p{j}") for j in range(width)]
    )
    keys = [c for c in selection.columns if c not in ("positions", "selected", "f_scores")]
    return indexed.select(
        *keys,
        *[f"p{j}" for j in range(width)],
        *[stat(j, "mean").alias(f"m{j}") for j in range(width)],
        *[stat(j, "scale").alias(f"s{j}") for j in range(width)],
    )


def design_columns(candidates: list[str], width: int) -> dict[str, Column]:
    """``x0 .. x{width-1}`` from rows joined to ``selection_picks``: scaled selected values, zero beyond."""
    out = {}
    for j in range(width):
        raw = F.lit(None).cast("double")
        for i, c in enumerate(candidates):
            raw = F.when(F.col(f"p{j}") == i, F.col(c).cast("double")).otherwise(raw)
        scaled = (raw - F.col(f"m{j}")) / F.col(f"s{j}")
        out[f"x{j}"] = F.when(F.col(f"p{j}").isNull(), F.lit(0.0)).otherwise(scaled)
    return out


def fit_and_score(
    design: DataFrame, fit_keys: list[str], label: str, width: int, model: str, name: str
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Fit each fold of ``design`` on its training rows: the fits, the predictions of validation rows and their metrics.

    ``design`` is a stored table with the fold keys, games_id, role, the label and the features x0 to x{width - 1}.
    """
    spark = design.sparkSession
    training = design.where(F.col("role") == "train")
    if model == "logistic":
        fits = linear.fit_logistic(training, fit_keys, label, width)
    elif model == "least_squares":
        fits = linear.fit_least_squares(training, fit_keys, label, width)
    else:
        raise ValueError(f"unknown model {model!r}")
    fits = stored(spark, fits, f"{name}_fits")
    fit_count = fits.count()
    validation = design.where(F.col("role") == "validation")
    scored = linear.linear_score(validation, fits, fit_keys, width, fit_count)
    if model == "logistic":
        probability = linear.sigmoid(F.col("score"))
        predicted = F.col("score") > 0
        ranking = probability
    else:
        probability = F.col("score")
        predicted = F.col("score") > 0.5
        ranking = F.col("score")
    predictions = scored.select(
        "games_id",
        *fit_keys,
        label,
        probability.alias("probability"),
        predicted.cast("int").alias("predicted"),
        ranking.alias("_ranking"),
    )
    predictions = stored(spark, predictions, f"{name}_predictions")
    confusion = metrics.confusion_metrics(predictions.where(F.col("probability").isNotNull()), fit_keys, label, "predicted")
    auc = metrics.exact_auc(predictions, fit_keys, label, "_ranking").select(*fit_keys, "roc_auc")
    return fits, predictions, confusion.join(auc, fit_keys, "full")


def _fold_metrics(
    folds: DataFrame, counted: DataFrame, selection: DataFrame, fits: DataFrame, scores: DataFrame, fold_keys: list[str], fit_keys: list[str]
) -> DataFrame:
    """One row per fit: its fold's row counts, and for fitted models the selection, coefficients and metrics."""
    counts = counted.groupBy(*fold_keys).agg(
        F.count_if(F.col("role") == "train").alias("training_rows"),
        F.count_if(F.col("role") == "validation").alias("validation_rows"),
    )
    joined = folds.join(counts, fold_keys, "left")
    for part in (selection, fits, scores):
        joined = joined.join(part, fit_keys, "left")
    fitted = F.col("intercept").isNotNull()
    return joined.withColumns(
        {
            **{n: F.coalesce(F.col(n), F.lit(0).cast("long")) for n in ("training_rows", "validation_rows")},
            **{c: F.when(fitted, F.col(c)) for c in ("selected", "f_scores", *metrics.METRICS)},
        }
    )


def run_backtest(
    folded: DataFrame,
    fold_keys: list[str],
    candidates: list[str] = CANDIDATES,
    k: int = 1,
    label: str = LABEL,
    impute_validation: bool = False,
    name: str = "backtest",
    model: str = "logistic",
    count_used_rows: bool = False,
) -> BacktestResult:
    """Run scale, select, fit, predict and score on every fold of ``folded`` at once.

    ``folded`` holds the model rows with the fold key columns and ``role``. ``k`` is the number of
    selected features. With ``impute_validation`` a null selected value on a validation row is scored as the training mean.
    ``model`` is ``logistic`` (predict ``p > 0.5``, AUC on ``p``) or ``least_squares`` (a linear
    probability model: predict ``s > 0.5``, AUC on ``s``). With ``count_used_rows`` the row counts are
    those left after rows with a null selected value are removed.
    """
    spark = folded.sparkSession
    keep = ["games_id", *fold_keys, "role", label, *candidates]
    # Rows without a role are stored too, so that the folds they name are found without making the rows again.
    every = stored(spark, folded.select(*keep), f"{name}_rows")
    folds = every.select(*fold_keys).distinct()
    base = every.where(F.col("role").isNotNull())
    train = base.where(F.col("role") == "train")
    scaling = scaling_stats(train, fold_keys, candidates)
    scores = complete_scores(anova_f_scores(train, fold_keys, label, candidates), train, fold_keys, candidates)
    selection = select_top(scores, fold_keys, k)
    selection = stored(spark, selection, f"{name}_selection")
    wide = _wide_stats(scaling, fold_keys, candidates)
    picks = stored(spark, selection_picks(selection, wide, fold_keys, candidates, k), f"{name}_picks")
    design = join_per_fold(base, picks, fold_keys).withColumns(design_columns(candidates, k))
    xs = linear.feature_names(k)
    if impute_validation:
        design = design.withColumns(
            {x: F.when(F.col("role") == "validation", F.coalesce(F.col(x), F.lit(0.0))).otherwise(F.col(x)) for x in xs}
        )
    complete = F.lit(True)
    for x in xs:
        complete = complete & F.col(x).isNotNull()
    # Validation rows that lack a selected value are listed without a prediction.
    design = stored(
        spark, design.where(complete | (F.col("role") == "validation")).select("games_id", *fold_keys, "role", label, *xs), f"{name}_design"
    )
    fits, predictions, scores = fit_and_score(design, fold_keys, label, k, model, name)
    counted = design.where(complete) if count_used_rows else base
    fold_metrics = _fold_metrics(folds, counted, selection, fits.drop("n"), scores, fold_keys, fold_keys)
    return BacktestResult(every, folds, scaling, scores, selection, fits, predictions, fold_metrics)


def _predicted_by_sets(validation: DataFrame, fit_keys: list[str]) -> DataFrame:
    """Predictions of validation rows that are joined to the ``base`` and ``slopes`` of each model that predicts them."""
    margin = F.col("base")
    for i, feature in enumerate(CANDIDATES):
        slope = F.get("slopes", F.lit(i))
        margin = margin + F.when(slope.isNull(), 0.0).otherwise(slope * F.col(feature))
    scored = validation.select(*fit_keys, LABEL, margin.alias("_margin")).where(F.col("_margin").isNotNull())
    return scored.select(*fit_keys, LABEL, linear.sigmoid(F.col("_margin")).alias("probability"), (F.col("_margin") > 0).cast("int").alias("predicted"))


def _score_sets(validation: DataFrame, fit_keys: list[str], name: str) -> DataFrame:
    """Metrics per fit, from validation rows joined to the ``base`` and ``slopes`` of each model that predicts them."""
    predictions = stored(validation.sparkSession, _predicted_by_sets(validation, fit_keys), f"{name}_predictions")
    confusion = metrics.confusion_metrics(predictions, fit_keys, LABEL, "predicted")
    auc = metrics.exact_auc(predictions, fit_keys, LABEL, "probability").select(*fit_keys, "roc_auc")
    return confusion.join(auc, fit_keys, "full")


def _fit_feature_counts(every: DataFrame, fold_keys: list[str], ks: list[int], name: str) -> tuple[DataFrame, DataFrame, int]:
    """The models of every fold with each number of features in ``ks``, the features they select, and how many there can be."""
    spark = every.sparkSession
    train = every.where(F.col("role") == "train")
    scaling = scaling_stats(train, fold_keys, CANDIDATES).select(*fold_keys, "feature", "position", "mean", "scale")
    scores = complete_scores(anova_f_scores(train, fold_keys, LABEL, CANDIDATES), train, fold_keys, CANDIDATES)
    ranked = stored(spark, scores.join(scaling, [*fold_keys, "feature", "position"]), f"{name}_scores")
    sets = {}
    best: dict[tuple, list] = {}
    for row in ranked.where(F.col("mean").isNotNull()).orderBy("rank").collect():
        best.setdefault(tuple(row[c] for c in fold_keys), []).append(row)
    for fold, features in best.items():
        for k in ks:
            chosen = sorted(features[:k], key=lambda row: row["position"])
            if None not in fold and len(chosen) == min(k, len(CANDIDATES)):
                sets[k, *fold] = linear.FeatureSet(*([row[c] for row in chosen] for c in ("position", "mean", "scale")))
    fits = stored(spark, linear.fit_feature_sets(train, fold_keys, "k", LABEL, CANDIDATES, sets), f"{name}_fits")
    selection = select_top(ranked.select("*", F.explode(F.array(*map(F.lit, ks))).alias("k")), fold_keys, "k")
    return fits, selection, len(sets)


def _stored_for_sweep(folded: DataFrame, fold_keys: list[str], ks: list[int], name: str) -> tuple[DataFrame, DataFrame]:
    """The rows of a sweep, stored once, and its folds with each number of features."""
    every = stored(folded.sparkSession, folded.select(*fold_keys, "role", LABEL, *CANDIDATES), f"{name}_rows")
    return every, every.select(*fold_keys).distinct().select("*", F.explode(F.array(*map(F.lit, ks))).alias("k"))


def sweep_feature_counts(folded: DataFrame, fold_keys: list[str], ks: list[int], name: str) -> DataFrame:
    """Backtest every fold of ``folded`` with each number of selected features in ``ks``: one row per fold and ``k``.

    The rows are stored once. Each pass over them serves the models of all ``ks``, which pick and scale their features
    while they read; only the predictions have a row per game and ``k``.
    """
    every, folds = _stored_for_sweep(folded, fold_keys, ks, name)
    fits, selection, count = _fit_feature_counts(every, fold_keys, ks, name)
    fit_keys = ["k", *fold_keys]
    validation = join_per_fold(every.where(F.col("role") == "validation"), fits.select(*fit_keys, "base", "slopes"), fold_keys, count=count)
    return _fold_metrics(folds, every, selection, fits.drop("base", "slopes"), _score_sets(validation, fit_keys, name), fold_keys, fit_keys)


def sweep_accuracies(
    folded: DataFrame, fold_keys: list[str], ks: list[int], name: str
) -> tuple[DataFrame, Callable[[DataFrame], DataFrame]]:
    """Like ``sweep_feature_counts``, but with ``roc_auc`` left null: predictions are counted as they are made, not stored.

    Also returns a function that works out ``roc_auc`` for those rows of the result that it is given.
    """
    every, folds = _stored_for_sweep(folded, fold_keys, ks, name)
    fits, selection, count = _fit_feature_counts(every, fold_keys, ks, name)
    fit_keys = ["k", *fold_keys]
    models = fits.select(*fit_keys, "base", "slopes")
    validation = every.where(F.col("role") == "validation")
    predictions = _predicted_by_sets(join_per_fold(validation, models, fold_keys, count=count), fit_keys)
    scores = metrics.confusion_metrics(predictions, fit_keys, LABEL, "predicted").withColumn("roc_auc", F.lit(None).cast("double"))

    def rank_metric(chosen: DataFrame) -> DataFrame:
        few = models.join(chosen.select(*fit_keys), fit_keys, "left_semi")
        ranked = stored(every.sparkSession, _predicted_by_sets(join_per_fold(validation, few, fold_keys), fit_keys), f"{name}_predictions")
        return metrics.exact_auc(ranked, fit_keys, LABEL, "probability").select(*fit_keys, "roc_auc")

    return _fold_metrics(folds, every, selection, fits.drop("base", "slopes"), scores, fold_keys, fit_keys), rank_metric


def sweep_training_cuts(model_rows: DataFrame, cuts: list[int], name: str, next_week: bool = False) -> DataFrame:
    """Backtest each season with every training cut ``n``: train on weeks up to n, validate on later ones.

    With ``next_week``, only week n + 1 is predicted. One row per (n, Season), with the best candidate as ``selected``.

    The rows are stored once, whatever the number of cuts. One pass over them sums up each week; what a cut needs for
    scaling and F is put together from its weeks. Each Newton pass serves the models of all cuts.
    """
    spark = model_rows.sparkSession
    every = stored(spark, model_rows.select("Season", "Game_Week", LABEL, *CANDIDATES), f"{name}_rows")
    dated = every.where(F.col("Game_Week").isNotNull())
    each = F.explode(F.array(*map(F.lit, cuts))).alias("n_weeks")
    trains = F.col("Game_Week") <= F.col("n_weeks")
    validates = F.col("Game_Week") == F.col("n_weeks") + 1 if next_week else ~trains
    fit_keys = ["n_weeks", "Season"]

    weeks = stored(spark, class_moments(dated, ["Season", "Game_Week"], LABEL, CANDIDATES), f"{name}_weeks")
    classes = stored(spark, merge_moments(weeks.select("*", each).where(trains), [*fit_keys, LABEL]), f"{name}_classes")
    scores = complete_scores(f_scores(classes.where(F.col(LABEL).isNotNull()), fit_keys), classes, fit_keys, CANDIDATES)
    constant = (F.col("min") == F.col("max")) | (F.col("var") == 0)
    scaling = merge_moments(classes, fit_keys).select(
        *fit_keys, "feature", "mean", F.when(constant, 1.0).otherwise(F.sqrt("var")).alias("scale")
    )
    best = stored(spark, scores.where(F.col("rank") == 1).join(scaling, [*fit_keys, "feature"]), f"{name}_best")
    sets = {
        (r["n_weeks"], r["Season"]): linear.FeatureSet([r["position"]], [r["mean"]], [r["scale"]], r["n_weeks"])
        for r in best.where(F.col("Season").isNotNull()).collect()
    }
    train = dated.where(F.col("Game_Week") <= max(cuts))
    fits = stored(spark, linear.fit_feature_sets(train, ["Season"], "n_weeks", LABEL, CANDIDATES, sets, step="Game_Week"), f"{name}_fits")
    predicted = join_per_fold(dated, fits.select(*fit_keys, "base", "slopes"), ["Season"], count=len(sets)).where(validates)
    counts = dated.groupBy("Season", "Game_Week").count().select("*", each).groupBy(*fit_keys).agg(
        F.sum(F.when(trains, F.col("count"))).alias("training_rows"), F.sum(F.when(validates, F.col("count"))).alias("validation_rows")
    )
    found = fits.join(best, fit_keys).select(*fit_keys, F.col("feature").alias("selected")).join(_score_sets(predicted, fit_keys, name), fit_keys, "left")
    folds = every.select("Season").distinct().select("*", each)
    none = F.lit(0).cast("long")
    return folds.join(counts, fit_keys, "left").join(found, fit_keys, "left").select(
        F.col("n_weeks").alias("n"),
        "Season",
        F.coalesce("training_rows", none).alias("training_rows"),
        F.coalesce("validation_rows", none).alias("validation_rows"),
        "selected",
        "accuracy",
        "roc_auc",
    )


SEASON_BACKTEST_COLUMNS = [
    "Season",
    "training_rows",
    "validation_rows",
    "selected",
    "f_score",
    "intercept",
    "coefficients",
    "accuracy",
    "precision",
    "recall",
    "f1",
    "roc_auc",
]


def season_backtest(model_rows: DataFrame, train_weeks: int = TRAIN_WEEKS, k: int = 1) -> BacktestResult:
    return run_backtest(season_roles(model_rows, train_weeks), ["Season"], CANDIDATES, k, name="season_backtest")


def season_backtest_table(result: BacktestResult) -> DataFrame:
    """One row per season: counts, selection, F of the best selected candidate, model and metrics.

    A season without validation rows has only its counts, like one whose model could not be fitted.
    """
    tested = F.col("intercept").isNotNull() & (F.col("validation_rows") > 0)
    found = {
        "selected": F.col("selected"),
        "f_score": F.array_max("f_scores"),
        **{c: F.col(c) for c in ("intercept", "coefficients", *metrics.METRICS)},
    }
    return result.fold_metrics.select(
        "Season", "training_rows", "validation_rows", *(F.when(tested, value).alias(name) for name, value in found.items())
    )


def fold_predictions(result: BacktestResult) -> DataFrame:
    return result.predictions.select("games_id", "Season", LABEL, "probability", "predicted")


def k_sweep(model_rows: DataFrame, ks: list[int] | None = None) -> DataFrame:
    """Accuracy and AUC summaries across seasons for each number of selected features."""
    ks = ks or list(range(1, len(CANDIDATES) + 1))
    fitted = sweep_feature_counts(season_roles(model_rows), ["Season"], ks, "k_sweep").where(F.col("intercept").isNotNull())
    return fitted.groupBy("k").agg(
        F.count(F.lit(1)).alias("folds"),
        F.avg("accuracy").alias("mean_accuracy"),
        F.stddev_pop("accuracy").alias("std_accuracy"),
        F.avg("roc_auc").alias("mean_auc"),
        F.stddev_pop("roc_auc").alias("std_auc"),
    )


def train_weeks_sweep(model_rows: DataFrame, cuts: list[int] | None = None) -> DataFrame:
    return sweep_training_cuts(model_rows, cuts or list(range(4, 15)), "train_weeks_sweep")


def walk_forward(model_rows: DataFrame, weeks: list[int] | None = None) -> DataFrame:
    """For each of ``weeks``, the model fitted on the season's earlier weeks, tested on that week."""
    cuts = [week - 1 for week in weeks or range(9, 19)]
    tested = sweep_training_cuts(model_rows, cuts, "walk_forward", next_week=True).where(F.col("validation_rows") > 0)
    return tested.select("Season", (F.col("n") + 1).alias("week"), "training_rows", "validation_rows", "selected", "accuracy", "roc_auc")


def feature_drift(model_rows: DataFrame, train_weeks: int = TRAIN_WEEKS, candidates: list[str] = CANDIDATES) -> DataFrame:
    """Per season and candidate: how far validation-week values move from the training-week ones.

    ``mean_shift`` is the validation mean minus the training mean, in training deviations (the same
    scale the backtest fits on, 1 where the training deviation is 0); ``std_ratio`` compares the spreads.
    One grouped aggregate over (Season, role) with partial aggregation before the shuffle; the pivot of
    its small result onto one row per feature is a second, tiny aggregate.
    """
    folded = season_roles(model_rows, train_weeks).where(F.col("role").isNotNull())
    stats = scaling_stats(folded, ["Season", "role"], candidates)

    def side(role: str, col: str) -> Column:
        return F.max(F.when(F.col("role") == role, F.col(col)))

    wide = stats.groupBy("Season", "feature").agg(
        side("train", "n").alias("training_rows"),
        side("validation", "n").alias("validation_rows"),
        side("train", "mean").alias("train_mean"),
        side("train", "std").alias("train_std"),
        side("train", "scale").alias("_scale"),
        side("validation", "mean").alias("validation_mean"),
        side("validation", "std").alias("validation_std"),
    )
    return wide.select(
        "Season",
        "feature",
        F.coalesce("training_rows", F.lit(0)).cast("long").alias("training_rows"),
        F.coalesce("validation_rows", F.lit(0)).cast("long").alias("validation_rows"),
        "train_mean",
        "train_std",
        "validation_mean",
        "validation_std",
        ((F.col("validation_mean") - F.col("train_mean")) / F.col("_scale")).alias("mean_shift"),
        F.when(F.col("train_std") > 0, F.col("validation_std") / F.col("train_std")).alias("std_ratio"),
    )


def backtest_summary(season_results: DataFrame) -> DataFrame:
    return metrics.fold_summary(season_results)
