import math

import numpy as np
import pandas as pd
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from formcast.operators.windows import ewma_columns, lag_keep_singleton, trailing_means

ENTITY = ["team", "season"]


def _order():
    return [F.col("step").asc_nulls_last(), F.col("rid")]


def _frame(spark, rows):
    return spark.createDataFrame(rows, "rid long, team string, season int, step int, x double")


def test_lagged_ewma_hand_computed(spark):
    rows = [
        (1, "A", 1, 1, 10.0),
        (2, "A", 1, 2, None),
        (3, "A", 1, 4, 20.0),
        (4, "A", 1, 5, 0.0),
        (5, None, 1, 1, 3.0),
    ]
    out = ewma_columns(_frame(spark, rows), ["x"], ENTITY, _order(), alpha=0.6).orderBy("rid").collect()
    got = [r["EMA_x"] for r in out]
    # Row 3 sees 10 (aged twice, the null still ages it); row 4 sees 10 and 20.
    assert got[0] is None
    assert got[1] == 10.0
    assert got[2] == 10.0
    w10, w20 = 0.4**2, 1.0
    assert math.isclose(got[3], (w10 * 10 + w20 * 20) / (w10 + w20), rel_tol=1e-12)
    assert got[4] is None  # null entity: no group


def test_inclusive_ewma_repeats_previous_mean_on_null(spark):
    rows = [(1, "A", 1, 1, 10.0), (2, "A", 1, 2, None), (3, "A", 1, 3, 20.0)]
    out = ewma_columns(_frame(spark, rows), ["x"], ENTITY, _order(), alpha=0.6, lagged=False).orderBy("rid").collect()
    got = [r["EMA_x"] for r in out]
    assert got[0] == 10.0 and got[1] == 10.0
    assert math.isclose(got[2], (0.16 * 10 + 20) / 1.16, rel_tol=1e-12)


@settings(max_examples=15, deadline=None)
@given(st.lists(st.one_of(st.none(), st.floats(-100, 100, allow_nan=False)), min_size=1, max_size=12))
def test_ewma_matches_pandas(spark, values):
    rows = [(i, "T", 2020, i + 1, v) for i, v in enumerate(values)]
    out = ewma_columns(_frame(spark, rows), ["x"], ENTITY, _order(), alpha=0.6).orderBy("rid").collect()
    expected = pd.Series(values, dtype="float64").ewm(alpha=0.6, adjust=True, ignore_na=False).mean().shift(1)
    for r, e in zip(out, expected):
        if np.isnan(e):
            assert r["EMA_x"] is None
        else:
            assert math.isclose(r["EMA_x"], e, rel_tol=1e-9, abs_tol=1e-9)


def test_later_rows_do_not_change_earlier_lagged_means(spark):
    base = [(i, "A", 1, i, float(i)) for i in range(1, 8)]
    changed = base[:4] + [(i, "A", 1, i, 1000.0 * i) for i in range(5, 8)]
    a = ewma_columns(_frame(spark, base), ["x"], ENTITY, _order()).orderBy("rid").collect()
    b = ewma_columns(_frame(spark, changed), ["x"], ENTITY, _order()).orderBy("rid").collect()
    assert [r["EMA_x"] for r in a[:5]] == [r["EMA_x"] for r in b[:5]]


def test_lag_keeps_singleton_value(spark):
    rows = [(1, "A", 1, 1, 1.0), (2, "A", 1, 2, 2.0), (3, "B", 1, 1, 7.0), (4, None, 1, 1, 5.0)]
    df = _frame(spark, rows).withColumn("prev", lag_keep_singleton("x", ENTITY, _order()))
    got = {r["rid"]: r["prev"] for r in df.collect()}
    assert got == {1: None, 2: 1.0, 3: 7.0, 4: None}
    plain = _frame(spark, rows).withColumn("prev", lag_keep_singleton("x", ENTITY, _order(), keep_singleton=False))
    assert {r["rid"]: r["prev"] for r in plain.collect()}[3] is None


def test_trailing_means_use_previous_rows_only(spark):
    rows = [(i, "A", 1, i, float(i)) for i in range(1, 7)]
    out = trailing_means(_frame(spark, rows), ["x"], ENTITY, _order(), rows=4).orderBy("rid").collect()
    assert out[0]["avg4_x"] is None and out[0]["games_in_window"] == 0
    assert out[5]["avg4_x"] == (2 + 3 + 4 + 5) / 4
    assert out[5]["games_in_window"] == 4


def test_long_and_short_groups_in_one_table_match_pandas(spark):
    import random

    rng = random.Random(11)
    long_len = 400
    long_vals = [None if rng.random() < 0.1 else rng.uniform(-50, 50) for _ in range(long_len)]
    short_vals = [1.0, None, 3.0, 4.0]
    rows = [(i, "L", 1, i + 1, v) for i, v in enumerate(long_vals)]
    rows += [(10_000 + i, "S", 1, i + 1, v) for i, v in enumerate(short_vals)]
    out = {r["rid"]: r["EMA_x"] for r in ewma_columns(_frame(spark, rows), ["x"], ENTITY, _order()).collect()}
    for offset, values in [(0, long_vals), (10_000, short_vals)]:
        expected = pd.Series(values, dtype="float64").ewm(alpha=0.6, adjust=True, ignore_na=False).mean().shift(1)
        for i, e in enumerate(expected):
            got = out[offset + i]
            if np.isnan(e):
                assert got is None
            else:
                assert math.isclose(got, e, rel_tol=1e-9, abs_tol=1e-9)
