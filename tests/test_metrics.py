import itertools
import math
import random

from formcast.operators.metrics import approx_auc, calibration_table, confusion_metrics, exact_auc, fold_summary, probability_scores


def _brute_auc(rows):
    pos = [s for y, s in rows if y == 1]
    neg = [s for y, s in rows if y == 0]
    if not pos or not neg:
        return None
    total = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p, n in itertools.product(pos, neg))
    return total / (len(pos) * len(neg))


def test_exact_auc_matches_pairwise_count_with_ties(spark):
    rng = random.Random(7)
    data = []
    for fold in range(3):
        for _ in range(200):
            data.append((fold, rng.randint(0, 1), round(rng.random(), 2)))
    data.append((3, 1, 0.5))  # one class only
    df = spark.createDataFrame(data, "fold int, y int, s double")
    got = {r["fold"]: r["roc_auc"] for r in exact_auc(df, ["fold"], "y", "s").collect()}
    for fold in range(3):
        expected = _brute_auc([(y, s) for f, y, s in data if f == fold])
        assert math.isclose(got[fold], expected, rel_tol=1e-12)
    assert got[3] is None


def test_approx_auc_is_close(spark):
    rng = random.Random(3)
    data = [(0, int(rng.random() < s), s) for s in (rng.random() for _ in range(3000))]
    df = spark.createDataFrame(data, "fold int, y int, s double")
    got = approx_auc(df, ["fold"], "y", "s", buckets=200).first()["auc"]
    assert abs(got - _brute_auc([(y, s) for _, y, s in data])) < 0.01


def test_approx_auc_of_crowded_scores(spark):
    rng = random.Random(5)
    data = [(0, int(rng.random() < s), 0.5 + s * 1e-9) for s in (rng.random() for _ in range(2000))]
    data += [(0, 1, 0.0), (0, 0, 1.0)]
    got = approx_auc(spark.createDataFrame(data, "fold int, y int, s double"), ["fold"], "y", "s").first()["auc"]
    assert abs(got - _brute_auc([(y, s) for _, y, s in data])) < 0.002


def test_confusion_metrics_zero_denominators(spark):
    rows = [(0, 1, 0), (0, 0, 0), (1, 1, 1), (1, 0, 1), (1, 1, 0)]
    df = spark.createDataFrame(rows, "fold int, y int, p int")
    got = {r["fold"]: r for r in confusion_metrics(df, ["fold"], "y", "p").collect()}
    # Nothing predicted positive: precision 1, recall and F1 0.
    assert got[0]["precision"] == 1.0 and got[0]["recall"] == 0.0 and got[0]["f1"] == 0.0
    assert got[0]["accuracy"] == 0.5
    assert got[1]["precision"] == 0.5 and got[1]["recall"] == 0.5
    assert math.isclose(got[1]["f1"], 2 * 1 / (2 * 1 + 1 + 1))


def test_fold_summary_uses_population_deviation_and_skips_nulls(spark):
    rows = [(0.5, 0.6, 0.7, 0.8, 0.9), (0.7, 0.6, 0.7, 0.8, None)]
    df = spark.createDataFrame(rows, "accuracy double, precision double, recall double, f1 double, roc_auc double")
    got = {r["metric"]: r for r in fold_summary(df).collect()}
    assert math.isclose(got["accuracy"]["mean"], 0.6)
    assert math.isclose(got["accuracy"]["std"], 0.1)
    assert got["roc_auc"]["folds"] == 1 and got["roc_auc"]["std"] == 0.0


def test_exact_auc_with_scores_on_both_sides_of_the_unit_interval(spark):
    rng = random.Random(9)
    data = [(0, rng.randint(0, 1), round(rng.uniform(-3, 4), 3)) for _ in range(400)]
    data += [(0, 1, 1.0), (0, 0, 1.5), (0, 1, 1.5), (0, 0, -0.2)]
    df = spark.createDataFrame(data, "fold int, y int, s double")
    got = exact_auc(df, ["fold"], "y", "s").first()["roc_auc"]
    assert math.isclose(got, _brute_auc([(y, s) for _, y, s in data]), rel_tol=1e-12)


def test_calibration_table_matches_brute_force_binning(spark):
    rng = random.Random(7)
    rows = [(f, rng.randint(0, 1), rng.random()) for f in (2019, 2020) for _ in range(300)]
    # Edge rows: scores on bin edges, exactly 0 and 1, and nulls in either column.
    rows += [(2019, 1, 1.0), (2019, 0, 0.0), (2019, 1, 0.5), (2020, 0, 0.1), (2020, None, 0.3), (2020, 1, None)]
    df = spark.createDataFrame(rows, "Season int, Result int, probability double")
    got = {(r.Season, r.bin): r for r in calibration_table(df, ["Season"], "Result", "probability").collect()}

    want = {}
    for season, y, p in rows:
        if y is None or p is None:
            continue
        b = min(int(math.floor(p * 10)), 9)
        want.setdefault((season, b), []).append((y, p))
    assert set(got) == set(want)
    for key, members in want.items():
        r = got[key]
        assert r.rows == len(members)
        assert math.isclose(r.mean_probability, sum(p for _, p in members) / len(members), rel_tol=1e-12)
        assert math.isclose(r.observed_rate, sum(y for y, _ in members) / len(members), rel_tol=1e-12)
        assert math.isclose(r.gap, r.observed_rate - r.mean_probability, abs_tol=1e-12)
        assert math.isclose(r.bin_low, key[1] / 10) and math.isclose(r.bin_high, (key[1] + 1) / 10)


def test_probability_scores_match_brute_force(spark):
    rng = random.Random(11)
    rows = [(f, rng.randint(0, 1), rng.random()) for f in (1, 2) for _ in range(200)]
    # Edge rows: certain and wrong (clipped before the log), certain and right, and nulls.
    rows += [(1, 0, 1.0), (1, 1, 1.0), (2, 1, 0.0), (2, None, 0.4), (2, 1, None)]
    df = spark.createDataFrame(rows, "fold int, y int, p double")
    got = {r.fold: r for r in probability_scores(df, ["fold"], "y", "p").collect()}
    eps = 1e-15
    for fold in (1, 2):
        members = [(y, p) for f, y, p in rows if f == fold and y is not None and p is not None]
        brier = sum((p - y) ** 2 for y, p in members) / len(members)
        clipped = [(y, min(max(p, eps), 1 - eps)) for y, p in members]
        loss = -sum(y * math.log(p) + (1 - y) * math.log(1 - p) for y, p in clipped) / len(members)
        assert got[fold].rows == len(members)
        assert math.isclose(got[fold].brier_score, brier, rel_tol=1e-12)
        assert math.isclose(got[fold].log_loss, loss, rel_tol=1e-9)
