import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from formcast import jobs
from formcast.operators.linear import fit_logistic
from formcast.operators.selection import anova_f_scores, class_moments, merge_moments, scaling_stats
from formcast.plans import backtest as bt

def _numpy_fold(tr, va, candidates, k=1):
    """Independent single-machine route for one fold: scale, rank by F, Newton logistic fit, metrics."""
    import numpy as np
    import pandas as pd

    X, y = tr[candidates].to_numpy(float), tr["Result"].to_numpy(float)
    mean, sd = X.mean(axis=0), X.std(axis=0)
    sd[sd == 0] = 1.0
    Z = (X - mean) / sd
    scores = []
    for j in range(len(candidates)):
        groups = [Z[y == c, j] for c in (0.0, 1.0)]
        grand = Z[:, j].mean()
        ssb = sum(len(v) * (v.mean() - grand) ** 2 for v in groups)
        ssw = sum(((v - v.mean()) ** 2).sum() for v in groups)
        if ssw == 0:
            scores.append(float("inf") if ssb > 0 else float("nan"))
        else:
            scores.append((ssb / 1.0) / (ssw / (len(y) - 2)))
    ranked = sorted(range(len(candidates)), key=lambda j: (not np.isnan(scores[j]), scores[j] if not np.isnan(scores[j]) else 0, j), reverse=True)
    chosen = sorted(ranked[:k])
    A = np.column_stack([np.ones(len(y)), Z[:, chosen]])
    penalty = np.diag([0.0] + [1.0] * len(chosen))
    w = np.zeros(len(chosen) + 1)
    for _ in range(60):
        p = 1.0 / (1.0 + np.exp(-A @ w))
        grad = A.T @ (p - y) + penalty @ w
        hess = A.T @ (A * (p * (1 - p))[:, None]) + penalty
        w = w - np.linalg.solve(hess, grad)
    Zv = (va[candidates].to_numpy(float) - mean) / sd
    prob = 1.0 / (1.0 + np.exp(-(w[0] + Zv[:, chosen] @ w[1:])))
    yv = va["Result"].to_numpy(int)
    pred = (prob > 0.5).astype(int)
    tp, fp = int(((pred == 1) & (yv == 1)).sum()), int(((pred == 1) & (yv == 0)).sum())
    fn = int(((pred == 0) & (yv == 1)).sum())
    npos, nneg = int(yv.sum()), int(len(yv) - yv.sum())
    if npos and nneg:
        ranks = pd.Series(prob).rank(method="average").to_numpy()
        auc = (ranks[yv == 1].sum() - npos * (npos + 1) / 2) / (npos * nneg)
    else:
        auc = None
    return dict(
        training_rows=len(y),
        validation_rows=len(yv),
        selected=[candidates[j] for j in chosen],
        f_score=scores[chosen[0]],
        intercept=w[0],
        coefficient=w[1],
        accuracy=float((pred == yv).mean()),
        precision=tp / (tp + fp) if tp + fp else 1.0,
        recall=tp / (tp + fn) if tp + fn else 0.0,
        f1=2 * tp / (2 * tp + fp + fn) if tp + fp + fn else 0.0,
        roc_auc=auc,
    )


def _numpy_backtest(table, candidates, train_weeks=8):
    out = {}
    for season, g in table.groupby("Season"):
        out[season] = _numpy_fold(g[g["Game_Week"] <= train_weeks], g[g["Game_Week"] > train_weeks], candidates)
    return out


def test_walk_forward_matches_numpy_route(spark, small):
    table = jobs.model_table(spark, small).toPandas()
    rows = {(r["Season"], r["week"]): r for r in jobs.walk_forward_weekly(spark, small).collect()}
    expected = {}
    for season, g in table.groupby("Season"):
        for week in range(9, 19):
            va = g[g["Game_Week"] == week]
            if len(va):
                expected[(season, week)] = _numpy_fold(g[g["Game_Week"] < week], va, bt.CANDIDATES)
    assert sorted(rows) == sorted(expected)
    for key, want in expected.items():
        r = rows[key]
        assert r["training_rows"] == want["training_rows"] and r["validation_rows"] == want["validation_rows"]
        assert r["selected"] == want["selected"][0]
        assert math.isclose(r["accuracy"], want["accuracy"], abs_tol=1e-9)
        if want["roc_auc"] is None:
            assert r["roc_auc"] is None
        else:
            assert math.isclose(r["roc_auc"], want["roc_auc"], abs_tol=1e-9)


def test_k_sweep_matches_numpy_route(spark, small):
    import numpy as np

    table = jobs.model_table(spark, small).toPandas()
    rows = {r["k"]: r for r in jobs.backtest_k_sweep(spark, small).collect()}
    assert sorted(rows) == list(range(1, 13))
    for k in (1, 2, 5, 12):
        folds = [
            _numpy_fold(g[g["Game_Week"] <= 8], g[g["Game_Week"] > 8], bt.CANDIDATES, k)
            for _, g in table.groupby("Season")
        ]
        acc = np.array([f["accuracy"] for f in folds])
        assert rows[k]["folds"] == len(folds)
        assert math.isclose(rows[k]["mean_accuracy"], acc.mean(), abs_tol=1e-9)
        assert math.isclose(rows[k]["std_accuracy"], acc.std(), abs_tol=1e-9)


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_season_backtest_matches_numpy_route(spark, data_root, scale):
    root = os.path.join(data_root, scale)
    table = jobs.model_table(spark, root).toPandas()
    expected = _numpy_backtest(table, bt.CANDIDATES)
    rows = {r["Season"]: r for r in jobs.season_backtest(spark, root).collect()}
    assert sorted(rows) == sorted(expected)
    for season, want in expected.items():
        r = rows[season]
        assert r["selected"] == want["selected"]
        assert r["training_rows"] == want["training_rows"] and r["validation_rows"] == want["validation_rows"]
        assert math.isclose(r["f_score"], want["f_score"], rel_tol=1e-9)
        assert math.isclose(r["intercept"], want["intercept"], abs_tol=1e-7)
        assert math.isclose(r["coefficients"][0], want["coefficient"], abs_tol=1e-7)
        for name in ["accuracy", "precision", "recall", "f1", "roc_auc"]:
            assert math.isclose(r[name], want[name], abs_tol=1e-9), name


def test_roles_split_on_training_weeks(spark):
    df = spark.createDataFrame([(8,), (9,), (None,)], "Game_Week int")
    got = [r["role"] for r in bt.season_roles(df.withColumn("Season", F.lit(1)), 8).collect()]
    assert got == ["train", "validation", None]


def test_scaling_uses_population_deviation(spark):
    df = spark.createDataFrame([(1, 1.0, 5.0), (1, 2.0, 5.0), (1, 3.0, 5.0)], "fold int, a double, b double")
    got = {r["feature"]: r for r in scaling_stats(df, ["fold"], ["a", "b"]).collect()}
    assert math.isclose(got["a"]["mean"], 2.0) and math.isclose(got["a"]["scale"], math.sqrt(2.0 / 3.0))
    assert got["b"]["scale"] == 1.0


def test_anova_f_and_ties_to_later_feature(spark):
    rows = [(1, float(x), float(x), y) for x, y in zip(range(1, 7), [0, 0, 0, 1, 1, 1])]
    df = spark.createDataFrame(rows, "fold int, a double, b double, y int")
    got = {r["feature"]: r for r in anova_f_scores(df, ["fold"], "y", ["a", "b"]).collect()}
    assert math.isclose(got["a"]["f_score"], 13.5)
    assert got["b"]["rank"] == 1 and got["a"]["rank"] == 2


def test_moments_of_weeks_merge_to_those_of_the_season(spark):
    rows = [(1, 1, 0.1, 3.0, 0), (1, 1, 0.1, None, 1), (1, 2, 0.1, 5.0, 0), (1, 3, 0.1, -7.5, 1), (1, 3, 0.1, 1e6, 0), (2, 1, 0.1, None, 1)]
    df = spark.createDataFrame(rows, "fold int, week int, a double, b double, y int")
    merged = merge_moments(class_moments(df, ["fold", "week"], "y", ["a", "b"]), ["fold"])
    got = {(r["fold"], r["feature"]): r for r in merged.collect()}
    want = {(r["fold"], r["feature"]): r for r in scaling_stats(df, ["fold"], ["a", "b"]).collect() if r["n"]}
    assert sorted(got) == sorted(want) == [(1, "a"), (1, "b"), (2, "a")]
    for key, r in want.items():
        assert got[key]["n"] == r["n"] and math.isclose(got[key]["mean"], r["mean"])
        assert math.isclose(math.sqrt(got[key]["var"]), r["std"], rel_tol=1e-12, abs_tol=1e-12)


def test_logistic_fit_on_scaled_feature(spark):
    xs = [1, 2, 3, 4, 5, 6]
    mean, sd = 3.5, math.sqrt(sum((x - 3.5) ** 2 for x in xs) / 6)
    rows = [(1, (x - mean) / sd, y) for x, y in zip(xs, [0, 0, 0, 1, 1, 1])]
    df = spark.createDataFrame(rows, "fold int, x0 double, y int")
    fit = fit_logistic(df, ["fold"], "y", 1).first()
    assert abs(fit["intercept"]) < 1e-9
    assert math.isclose(fit["coefficients"][0], 1.161286, abs_tol=1e-6)


def test_train_weeks_sweep_matches_numpy_route(spark, small):
    table = jobs.model_table(spark, small).toPandas()
    rows = {(r["n"], r["Season"]): r for r in jobs.backtest_train_weeks_sweep(spark, small).collect()}
    for n in (4, 9, 14):
        for season, g in table.groupby("Season"):
            want = _numpy_fold(g[g["Game_Week"] <= n], g[g["Game_Week"] > n], bt.CANDIDATES)
            r = rows[(n, season)]
            assert r["training_rows"] == want["training_rows"] and r["selected"] == want["selected"][0]
            assert math.isclose(r["accuracy"], want["accuracy"], abs_tol=1e-9)
            assert math.isclose(r["roc_auc"], want["roc_auc"], abs_tol=1e-9)


def test_alpha_sweep_row_for_the_default_factor_equals_the_season_backtest(spark, small):
    sweep = {round(r["alpha"], 6): r for r in jobs.backtest_alpha_sweep(spark, small).collect()}
    assert sorted(sweep) == [0.2, 0.4, 0.6, 0.8, 1.0]
    seasons = jobs.season_backtest(spark, small).collect()
    fitted = [r for r in seasons if r["accuracy"] is not None]
    aucs = [r["roc_auc"] for r in fitted if r["roc_auc"] is not None]
    row = sweep[0.6]
    assert row["folds"] == len(fitted)
    assert row["rows"] == jobs.model_table(spark, small).count()
    assert math.isclose(row["mean_accuracy"], sum(r["accuracy"] for r in fitted) / len(fitted), abs_tol=1e-12)
    assert math.isclose(row["mean_auc"], sum(aucs) / len(aucs), abs_tol=1e-12)


def test_calibration_by_season_covers_every_scored_validation_row(spark, small):
    cal = jobs.calibration_by_season(spark, small)
    per_season = {r.Season: r.n for r in cal.groupBy("Season").agg(F.sum("rows").alias("n")).collect()}
    preds = jobs.fold_predictions(spark, small).where(F.col("probability").isNotNull() & F.col(bt.LABEL).isNotNull())
    want = {r.Season: r["count"] for r in preds.groupBy("Season").count().collect()}
    assert per_season == want
    assert cal.where((F.col("bin") < 0) | (F.col("bin") > 9)).count() == 0


def test_feature_drift_matches_pandas_route(spark, small):
    import numpy as np

    table = jobs.model_table(spark, small).toPandas()
    got = {(r.Season, r.feature): r for r in jobs.feature_drift(spark, small).collect()}
    assert len(got) == table["Season"].nunique() * len(bt.CANDIDATES)
    for (season, feature), r in got.items():
        rows = table[table["Season"] == season]
        tr = rows[rows["Game_Week"] <= bt.TRAIN_WEEKS][feature].dropna().to_numpy(dtype=float)
        va = rows[rows["Game_Week"] > bt.TRAIN_WEEKS][feature].dropna().to_numpy(dtype=float)
        assert r.training_rows == len(tr) and r.validation_rows == len(va)
        if len(tr) and len(va):
            std = tr.std()
            scale = std if std > 0 else 1.0
            assert math.isclose(r.mean_shift, (va.mean() - tr.mean()) / scale, rel_tol=1e-9, abs_tol=1e-9)
            if std > 0:
                assert math.isclose(r.std_ratio, va.std() / std, rel_tol=1e-9, abs_tol=1e-12)
            else:
                assert r.std_ratio is None
        if not len(va):
            assert r.mean_shift is None and not np.isfinite(r.validation_mean or np.nan)


def test_season_probability_scores_match_the_predictions(spark, small):
    preds = jobs.fold_predictions(spark, small).toPandas().dropna(subset=["probability", bt.LABEL])
    got = {r.Season: r for r in jobs.season_probability_scores(spark, small).collect()}
    assert sorted(got) == sorted(preds["Season"].unique())
    for season, rows in preds.groupby("Season"):
        r = got[season]
        assert r.rows == len(rows)
        assert math.isclose(r.brier_score, ((rows["probability"] - rows[bt.LABEL]) ** 2).mean(), rel_tol=1e-9)


@pytest.fixture(scope="module")
def plain_rows(spark):
    """Model rows of two seasons whose results follow from two of the candidates."""
    from formcast.plans.backtest import CANDIDATES

    rng = np.random.default_rng(5)
    x = rng.normal(size=(400, len(CANDIDATES))).round(3)
    won = x[:, 1] - x[:, 2] + rng.normal(size=400) > 0
    rows = [(i, 2020 + i % 2, 1 + i // 2 % 16, int(won[i]), *map(float, x[i])) for i in range(400)]
    return spark.createDataFrame(rows, ["games_id", "Season", "Game_Week", "Result", *CANDIDATES])


def test_sweep_stores_only_the_predictions_it_ranks(spark, plain_rows):
    from formcast.plans.backtest import season_roles, sweep_accuracies, sweep_feature_counts
    from formcast.session import shared_dir

    folded = season_roles(plain_rows)
    whole = {(r["k"], r["Season"]): r for r in sweep_feature_counts(folded, ["Season"], [1, 2, 12], "sweep_whole").collect()}
    results, rank_metric = sweep_accuracies(folded, ["Season"], [1, 2, 12], "sweep_lean")
    for row in results.collect():
        assert row["accuracy"] == whole[row["k"], row["Season"]]["accuracy"] and row["roc_auc"] is None
    chosen = results.where("k = 2")
    assert {(r["k"], r["Season"]): r["roc_auc"] for r in rank_metric(chosen).collect()} == {key: r["roc_auc"] for key, r in whole.items() if key[0] == 2}
    predictions = {name: spark.read.parquet(f"{shared_dir(spark)}/tables/{name}_predictions/*").count() for name in ("sweep_whole", "sweep_lean")}
    assert predictions["sweep_whole"] == 3 * predictions["sweep_lean"] > 0
