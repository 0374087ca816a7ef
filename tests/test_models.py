import random

import numpy as np
import pandas as pd

from formcast.operators.linear import _larger
from formcast.plans import backtest as bt


def _planted_rows(spark):
    """Made-up model rows: the betting line decides the result, the other candidates are noise."""
    rng = random.Random(5)
    rows = []
    gid = 0
    for season in (2030, 2031):
        for week in range(1, 19):
            for _ in range(40):
                gid += 1
                spread = rng.uniform(-10, 10)
                result = int(spread + rng.gauss(0, 2) < 0)
                noise = {c: rng.gauss(0, 1) for c in bt.CANDIDATES}
                noise["Spread"] = spread
                noise["Rest"] = rng.randint(5, 9)
                rows.append((gid, season, week, result, *[noise[c] for c in bt.CANDIDATES]))
    cols = ["games_id", "Season", "Game_Week", "Result", *bt.CANDIDATES]
    df = spark.createDataFrame(rows, cols)
    return df.withColumn("Rest", df["Rest"].cast("int")).withColumn("Result", df["Result"].cast("int"))


def _majority_rate(df):
    validation = df.where(df["Game_Week"] > bt.TRAIN_WEEKS)
    wins = validation.where(validation["Result"] == 1).count()
    n = validation.count()
    return max(wins, n - wins) / n


def _works_out(df, column):
    return column in df._jdf.queryExecution().optimizedPlan().toString()


def test_smoothing_sweep_counts_its_stored_rows(spark, small):
    from formcast import jobs

    assert "games.parquet" not in "".join(jobs.backtest_alpha_sweep(spark, small).inputFiles())


def test_small_batches_are_put_together():
    batches = [pd.DataFrame({"x": np.arange(3) + 3 * i}) for i in range(5)]
    joined = [batch["x"].tolist() for batch in _larger(iter(batches), size=6)]
    assert joined == [[0, 1, 2, 3, 4, 5], [6, 7, 8, 9, 10, 11], [12, 13, 14]]
    assert list(_larger(iter([]))) == []
