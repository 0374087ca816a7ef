"""Classification metrics per fold, computed as grouped aggregates over scored rows.

- ``confusion_metrics``: accuracy, precision (1 when nothing is predicted positive), recall and F1
  (0 when undefined) from one pass of confusion counts per fold.
- ``exact_auc``: ROC AUC with tied scores counting half, exact. Rows are first reduced to counts per
  (fold, score); running sums of negatives are then taken inside score buckets, with per-bucket offsets
  from a small bucket table, so no single task holds a whole fold however large it is.
- ``approx_auc``: the same statistic over approximate score quantiles (one pass to find bucket edges,
  one pass of counts), for folds too large to reduce by distinct score.
- ``fold_summary``: mean and population standard deviation of each metric across folds.
- ``calibration_table``: per fold and probability bin, mean predicted probability against the observed
  rate of the label, from one grouped aggregate (partial counts and sums before the shuffle).
- ``probability_scores``: per fold Brier score and log loss of predicted probabilities, one aggregate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from formcast.operators.joins import join_per_fold

METRICS = ["accuracy", "precision", "recall", "f1", "roc_auc"]

# Score buckets for the exact AUC's running sums.
AUC_BUCKETS = 65536


def confusion_metrics(scored: DataFrame, fold_keys: list[str], label: str, predicted: str) -> DataFrame:
    y = F.col(label)
    p = F.col(predicted)
    counts = scored.groupBy(*fold_keys).agg(
        F.count(F.lit(1)).alias("_n"),
        F.count_if((y == 1) & (p == 1)).alias("_tp"),
        F.count_if((y == 0) & (p == 1)).alias("_fp"),
        F.count_if((y == 1) & (p == 0)).alias("_fn"),
        F.count_if((y == 0) & (p == 0)).alias("_tn"),
    )
    tp, fp, fn, tn, n = (F.col(c).cast("double") for c in ["_tp", "_fp", "_fn", "_tn", "_n"])
    return counts.select(
        *fold_keys,
        F.when(n > 0, (tp + tn) / n).alias("accuracy"),
        F.when(n == 0, F.lit(None).cast("double"))
        .when(tp + fp > 0, tp / (tp + fp))
        .otherwise(F.lit(1.0))
        .alias("precision"),
        F.when(n == 0, F.lit(None).cast("double"))
        .when(tp + fn > 0, tp / (tp + fn))
        .otherwise(F.lit(0.0))
        .alias("recall"),
        F.when(n == 0, F.lit(None).cast("double"))
        .when(2 * tp + fp + fn > 0, 2 * tp / (2 * tp + fp + fn))
        .otherwise(F.lit(0.0))
        .alias("f1"),
    )


def monotone_bucket(score: Column, buckets: int = AUC_BUCKETS) -> Column:
    """A bucket number that never decreases as the score grows, for scores of any range.

    The score is mapped into (0, 1) by a continuous increasing function: linear from 0.25 to 0.75 on
    [0, 1], where probabilities lie, and exponential tails outside it. Equal scores share a bucket.
    """
    inside = F.lit(0.25) + F.lit(0.5) * score
    below = F.lit(0.25) * F.exp(score)
    above = F.lit(1.0) - F.lit(0.25) * F.exp(F.lit(1.0) - score)
    squashed = F.when(score < 0, below).when(score > 1, above).otherwise(inside)
    return F.least(F.floor(squashed * buckets), F.lit(buckets - 1)).cast("int")


def _auc_from_counts(counts: DataFrame, fold_keys: list[str]) -> DataFrame:
    """AUC from rows (fold, bucket, score, pos, neg) with one row per distinct (fold, score)."""
    per_bucket = counts.groupBy(*fold_keys, "_bucket").agg(F.sum("_neg").alias("_bneg"))
    before = Window.partitionBy(*fold_keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_bucket.select(
        *fold_keys, "_bucket", F.coalesce(F.sum("_bneg").over(before), F.lit(0)).alias("_offset")
    )
    within = Window.partitionBy(*fold_keys, "_bucket").orderBy("_score").rowsBetween(Window.unboundedPreceding, -1)
    ranked = counts.join(offsets, fold_keys + ["_bucket"], "inner").select(
        *fold_keys,
        "_pos",
        "_neg",
        (F.col("_offset") + F.coalesce(F.sum("_neg").over(within), F.lit(0))).alias("_below"),
    )
    return ranked.groupBy(*fold_keys).agg(
        F.sum("_pos").alias("positives"),
        F.sum("_neg").alias("negatives"),
        F.sum(F.col("_pos") * (F.col("_below") + F.col("_neg") / 2.0)).alias("_area"),
    ).select(
        *fold_keys,
        "positives",
        "negatives",
        F.when(
            (F.col("positives") > 0) & (F.col("negatives") > 0),
            F.col("_area") / (F.col("positives").cast("double") * F.col("negatives").cast("double")),
        ).alias("roc_auc"),
    )


def exact_auc(scored: DataFrame, fold_keys: list[str], label: str, score: str) -> DataFrame:
    """Per fold: positives, negatives and exact ROC AUC (null with one class)."""
    y = F.col(label)
    counts = scored.where(y.isNotNull() & F.col(score).isNotNull()).groupBy(*fold_keys, F.col(score).alias("_score")).agg(
        F.count_if(y == 1).alias("_pos"), F.count_if(y == 0).alias("_neg")
    )
    counts = counts.withColumn("_bucket", monotone_bucket(F.col("_score")))
    return _auc_from_counts(counts, fold_keys)


def approx_auc(
    scored: DataFrame, fold_keys: list[str], label: str, score: str, buckets: int = 4000, accuracy: int = 40000
) -> DataFrame:
    """Per fold: exact positives and negatives and an AUC estimate over approximate score quantiles.

    Scores are grouped into about ``buckets`` quantile buckets per fold (edges from
    ``percentile_approx``); pairs in different buckets are ordered exactly and pairs sharing a bucket
    count half, so the error is at most half the share of positive-negative pairs inside one bucket,
    about ``1 / (2 * buckets)``. Distinct equal scores always share a bucket, as the exact AUC treats them.
    """
    probs = [i / buckets for i in range(1, buckets)]
    rows = scored.where(F.col(label).isNotNull() & F.col(score).isNotNull())
    edges = rows.groupBy(*fold_keys).agg(
        F.percentile_approx(F.col(score), probs, accuracy).alias("_edges")
    )
    # The number of edges below the score, by halving steps.
    steps = F.array(*[F.lit(1 << i) for i in reversed(range(buckets.bit_length()))])
    below = F.aggregate(
        steps, F.lit(0), lambda at, step: F.when(F.get(F.col("_edges"), at + step - 1) < F.col(score), at + step).otherwise(at)
    )
    bucketed = join_per_fold(rows, edges, fold_keys).withColumn("_bucket", below)
    y = F.col(label)
    counts = bucketed.groupBy(*fold_keys, "_bucket").agg(
        F.count_if(y == 1).alias("_pos"), F.count_if(y == 0).alias("_neg")
    )
    before = Window.partitionBy(*fold_keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    ranked = counts.withColumn("_below", F.coalesce(F.sum("_neg").over(before), F.lit(0)))
    return ranked.groupBy(*fold_keys).agg(
        F.sum("_pos").alias("positives"),
        F.sum("_neg").alias("negatives"),
        F.sum(F.col("_pos") * (F.col("_below") + F.col("_neg") / 2.0)).alias("_area"),
    ).select(
        *fold_keys,
        "positives",
        "negatives",
        F.when(
            (F.col("positives") > 0) & (F.col("negatives") > 0),
            F.col("_area") / (F.col("positives").cast("double") * F.col("negatives").cast("double")),
        ).alias("auc"),
    )


def fold_summary(results: DataFrame, metrics: list[str] = METRICS) -> DataFrame:
    """One row per metric: folds with a value, unweighted mean and population standard deviation."""
    long = results.select(
        F.explode(
            F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value")) for m in metrics])
        ).alias("_m")
    ).select("_m.*")
    return long.groupBy("metric").agg(
        F.count("value").alias("folds"),
        F.avg("value").alias("mean"),
        F.stddev_pop("value").alias("std"),
    )


def calibration_table(scored: DataFrame, fold_keys: list[str], label: str, score: str, bins: int = 10) -> DataFrame:
    """Per fold and equal-width probability bin: rows, mean predicted probability, observed label rate.

    Bin ``b`` holds scores in ``[b / bins, (b + 1) / bins)``; a score of exactly 1 falls in the last bin.
    Rows with a null score or label are left out. ``gap`` is observed minus predicted, so a positive gap
    means the model under-predicts wins in that bin.
    """
    s = F.col(score).cast("double")
    y = F.col(label).cast("double")
    b = F.least(F.floor(s * bins).cast("int"), F.lit(bins - 1))
    return (
        scored.where(s.isNotNull() & y.isNotNull())
        .groupBy(*fold_keys, b.alias("bin"))
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.avg(s).alias("mean_probability"),
            F.avg(y).alias("observed_rate"),
        )
        .select(
            *fold_keys,
            "bin",
            (F.col("bin") / F.lit(float(bins))).alias("bin_low"),
            ((F.col("bin") + 1) / F.lit(float(bins))).alias("bin_high"),
            "rows",
            "mean_probability",
            "observed_rate",
            (F.col("observed_rate") - F.col("mean_probability")).alias("gap"),
        )
    )


# Probabilities are clipped to [LOG_LOSS_EPS, 1 - LOG_LOSS_EPS] before taking logs.
LOG_LOSS_EPS = 1e-15


def probability_scores(scored: DataFrame, fold_keys: list[str], label: str, score: str) -> DataFrame:
    """Per fold: scored rows, Brier score (mean squared error of the probability) and log loss.

    Rows with a null score or label are left out; lower is better for both scores.
    """
    s = F.col(score).cast("double")
    y = F.col(label).cast("double")
    p = F.least(F.greatest(s, F.lit(LOG_LOSS_EPS)), F.lit(1.0 - LOG_LOSS_EPS))
    loss = -(y * F.log(p) + (F.lit(1.0) - y) * F.log(F.lit(1.0) - p))
    return (
        scored.where(s.isNotNull() & y.isNotNull())
        .groupBy(*fold_keys)
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.avg(F.pow(s - y, 2)).alias("brier_score"),
            F.avg(loss).alias("log_loss"),
        )
    )
