"""Per-fold feature statistics: standardisation parameters and one-way ANOVA F ranking.

Both come from one grouped pass over the training rows per fold: counts, means, population variances,
minima and maxima per (fold, class) and per fold. Spark combines them map-side, so the shuffle carries
a few rows per fold however many training rows there are. Everything after that works on
``folds x features`` rows.

F for a feature with classes g over n rows is ``(SSB / (g - 1)) / (SSW / (n - g))`` with
``SSW = sum(n_g * var_g)`` and ``SSB = sum(n_g * (mean_g - mean)^2)``. A constant feature has undefined F
(null) and ranks last; ``SSW = 0`` with ``SSB > 0`` is infinite and ranks first; equal F goes to the later
feature. Standardising does not change F, so it is computed on raw values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _long(df: DataFrame, keys: list[str], features: list[str], fields: list[str]) -> DataFrame:
    """Unpivot per-feature aggregate columns ``<field>__<i>`` into rows (keys, feature, position, fields)."""
    entries = [
        F.struct(
            F.lit(name).alias("feature"),
            F.lit(i).alias("position"),
            *[F.col(f"{fld}__{i}").alias(fld) for fld in fields],
        )
        for i, name in enumerate(features)
    ]
    return df.select(*keys, F.explode(F.array(*entries)).alias("_e")).select(*keys, "_e.*")


def scaling_stats(train: DataFrame, fold_keys: list[str], features: list[str]) -> DataFrame:
    """Per (fold, feature): n non-null training values, mean, population std, and scale (std, 1 if 0)."""
    aggs = []
    for i, c in enumerate(features):
        aggs += [
            F.count(F.col(c)).alias(f"n__{i}"),
            F.avg(F.col(c)).alias(f"mean__{i}"),
            F.stddev_pop(F.col(c)).alias(f"std__{i}"),
        ]
    wide = train.groupBy(*fold_keys).agg(*aggs)
    long = _long(wide, fold_keys, features, ["n", "mean", "std"])
    return long.withColumn(
        "scale", F.when(F.col("std").isNull() | (F.col("std") == 0), F.lit(1.0)).otherwise(F.col("std"))
    )


def class_moments(rows: DataFrame, keys: list[str], label: str, features: list[str]) -> DataFrame:
    """Per (keys, label, feature) with values: their count, mean, population variance, minimum and maximum.

    ``merge_moments`` puts these numbers of several groups together, so statistics of overlapping sets of rows
    can be had from one pass.
    """
    aggs = []
    for i, c in enumerate(features):
        aggs += [
            F.count(F.col(c)).alias(f"n__{i}"),
            F.avg(F.col(c)).alias(f"mean__{i}"),
            F.var_pop(F.col(c)).alias(f"var__{i}"),
            F.min(F.col(c)).alias(f"min__{i}"),
            F.max(F.col(c)).alias(f"max__{i}"),
        ]
    by_class = rows.groupBy(*keys, label).agg(*aggs)
    return _long(by_class, [*keys, label], features, ["n", "mean", "var", "min", "max"]).where(F.col("n") > 0)


def merge_moments(moments: DataFrame, keys: list[str]) -> DataFrame:
    """The moments of all rows that share ``keys``, from those of the groups they are split into."""
    group = Window.partitionBy(*keys, "feature")
    whole = moments.withColumn("_mean", F.sum(F.col("n") * F.col("mean")).over(group) / F.sum("n").over(group))
    return whole.groupBy(*keys, "feature", "position").agg(
        F.sum("n").alias("n"),
        F.max("_mean").alias("mean"),
        (F.sum(F.col("n") * (F.col("var") + F.pow(F.col("mean") - F.col("_mean"), 2))) / F.sum("n")).alias("var"),
        F.min("min").alias("min"),
        F.max("max").alias("max"),
    )


def anova_f_scores(train: DataFrame, fold_keys: list[str], label: str, features: list[str]) -> DataFrame:
    """Per (fold, feature): n, F against ``label`` and rank (1 = best) within the fold."""
    return f_scores(class_moments(train.where(F.col(label).isNotNull()), fold_keys, label, features), fold_keys)


def f_scores(long: DataFrame, fold_keys: list[str]) -> DataFrame:
    """Like ``anova_f_scores``, from the moments of each class of a fold."""
    per_feature = Window.partitionBy(*fold_keys, "feature")
    total_n = F.sum("n").over(per_feature)
    grand_mean = F.sum(F.col("n") * F.col("mean")).over(per_feature) / total_n
    terms = long.select(
        *fold_keys,
        "feature",
        "position",
        "n",
        (F.col("n") * F.col("var")).alias("ssw"),
        (F.col("n") * F.pow(F.col("mean") - grand_mean, 2)).alias("ssb"),
        "min",
        "max",
    )
    summed = terms.groupBy(*fold_keys, "feature", "position").agg(
        F.sum("n").alias("n"),
        F.count(F.lit(1)).alias("classes"),
        F.sum("ssw").alias("ssw"),
        F.sum("ssb").alias("ssb"),
        F.min("min").alias("lo"),
        F.max("max").alias("hi"),
    )
    g = F.col("classes").cast("double")
    n = F.col("n").cast("double")
    defined = (F.col("classes") >= 2) & (F.col("n") > F.col("classes")) & (F.col("lo") < F.col("hi"))
    f_value = (
        F.when(~defined, F.lit(None).cast("double"))
        .when(F.col("ssw") == 0, F.lit(float("inf")))
        .otherwise((F.col("ssb") / (g - 1.0)) / (F.col("ssw") / (n - g)))
    )
    scored = summed.select(*fold_keys, "feature", "position", F.col("n").cast("long").alias("n"), f_value.alias("f_score"))
    return with_rank(scored, fold_keys)


def with_rank(scored: DataFrame, fold_keys: list[str]) -> DataFrame:
    """Rank features within each fold: highest F first, undefined last, ties to the later position."""
    w = Window.partitionBy(*fold_keys).orderBy(F.col("f_score").desc_nulls_last(), F.col("position").desc())
    return scored.withColumn("rank", F.row_number().over(w))


def complete_scores(
    scores: DataFrame, folds: DataFrame, fold_keys: list[str], features: list[str]
) -> DataFrame:
    """Give every (fold, feature) a row: features without defined scores get null F and the last ranks."""
    entries = [F.struct(F.lit(name).alias("feature"), F.lit(i).alias("position")) for i, name in enumerate(features)]
    grid = (
        folds.select(*fold_keys)
        .distinct()
        .select(*fold_keys, F.explode(F.array(*entries)).alias("_e"))
        .select(*fold_keys, "_e.*")
    )
    joined = grid.join(scores.drop("rank"), fold_keys + ["feature", "position"], "left")
    return with_rank(joined.withColumn("n", F.coalesce(F.col("n"), F.lit(0).cast("long"))), fold_keys)
