"""The whole preparation as one backtest: reduce skew, drop collinear features, scale, then fit and score a classifier.

Each step is fitted on the training rows of its fold and then applied to all of them, so validation rows never change
a model. Between the steps only per-fold tables travel: a power, a mean and a scale for each feature.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formcast.operators import linear, metrics
from formcast.operators.joins import join_per_fold
from formcast.operators.selection import scaling_stats
from formcast.plans.backtest import CANDIDATES, LABEL, fit_and_score, season_roles
from formcast.plans.preprocess import vif_filter, yeo_johnson, yeo_johnson_by
from formcast.sources.store import stored


def _by_position(stats: DataFrame, fields: list[str], features: list[str]) -> DataFrame:
    """One row per season from one per season and feature, with the columns <field>__<i> for feature i."""
    wide = [F.max(F.when(F.col("feature") == c, F.col(field))).alias(f"{field}__{i}") for field in fields for i, c in enumerate(features)]
    return stats.groupBy("Season").agg(*wide)


def full_method_backtest(model_rows: DataFrame, features: list[str] = CANDIDATES) -> DataFrame:
    """Per season: row counts, the features kept with their powers and coefficients, the intercept and five metrics.

    Rows that lack a feature are left out. A season without validation rows, or whose training rows don't have both
    results, has only its counts.
    """
    spark = model_rows.sparkSession
    rows = stored(spark, season_roles(model_rows).select("games_id", "Season", "role", LABEL, *features), "method_rows")
    # Filtered once stored, as Spark would work out the features once more to filter by them.
    rows = rows.dropna(subset=["Season", *features])
    powers = yeo_johnson(rows.where("role = 'train'"), ["Season"], features).withColumnRenamed("lambda", "power")
    powers = stored(spark, _by_position(powers, ["power"], features), "method_powers")
    straight = {c: yeo_johnson_by(F.col(c).cast("double"), F.col(f"power__{i}")) for i, c in enumerate(features)}
    straight_rows = join_per_fold(rows.where("role is not null"), powers, ["Season"]).withColumns(straight).select(rows.columns)
    straight_rows = stored(spark, straight_rows, "method_straight_rows")

    train = straight_rows.where("role = 'train'")
    kept = vif_filter(train, ["Season"], features).select("Season", "feature", F.col("kept").cast("int").alias("kept"))
    scaling = scaling_stats(train, ["Season"], features).join(kept, ["Season", "feature"])
    scaling = stored(spark, _by_position(scaling, ["mean", "scale", "kept"], features), "method_scaling")
    # A feature that was dropped is 0 in every row, which the penalty turns into a coefficient of 0.
    design = {
        x: F.when(F.col(f"kept__{i}") == 1, (F.col(c) - F.col(f"mean__{i}")) / F.col(f"scale__{i}")).otherwise(0.0)
        for i, (x, c) in enumerate(zip(linear.feature_names(len(features)), features, strict=True))
    }
    scaled = join_per_fold(straight_rows, scaling, ["Season"]).withColumns(design).select("games_id", "Season", "role", LABEL, *design)
    fits, _, scores = fit_and_score(stored(spark, scaled, "method_design"), ["Season"], LABEL, len(features), "logistic", "method")

    counts = rows.groupBy("Season").agg(
        F.count_if(F.col("role") == "train").alias("training_rows"), F.count_if(F.col("role") == "validation").alias("validation_rows")
    )
    joined = counts
    for table in (powers, scaling, fits.drop("n"), scores):
        joined = joined.join(table, "Season", "left")

    def of_kept(values: list) -> F.Column:
        return F.array_compact(F.array(*[F.when(F.col(f"kept__{i}") == 1, value) for i, value in enumerate(values)]))

    found = {
        "kept": of_kept([F.lit(c) for c in features]),
        "lambdas": of_kept([F.col(f"power__{i}") for i in range(len(features))]),
        "intercept": F.col("intercept"),
        "coefficients": of_kept([F.get("coefficients", F.lit(i)) for i in range(len(features))]),
        **{m: F.col(m) for m in metrics.METRICS},
    }
    tested = F.col("intercept").isNotNull() & (F.col("validation_rows") > 0)
    return joined.select("Season", "training_rows", "validation_rows", *[F.when(tested, value).alias(name) for name, value in found.items()])
