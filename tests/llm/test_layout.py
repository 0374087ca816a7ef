import numpy as np
import pytest
from pyspark.sql import functions as F

from formcast.llm.layout import hilbert_positions, shard_by_curve


@pytest.mark.parametrize(("dimensions", "bits"), [(2, 3), (3, 4), (4, 2)])
def test_curve_visits_every_cell_and_steps_to_neighbours(dimensions, bits):
    places = hilbert_positions(dimensions, bits)
    assert sorted(places) == list(range(1 << (dimensions * bits)))
    order = np.argsort(places)
    axes = np.stack([order >> (d * bits) & ((1 << bits) - 1) for d in range(dimensions)])
    assert (np.abs(np.diff(axes)).sum(0) == 1).all()


def documents(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, slot string")


def test_shards_are_even_runs_that_keep_every_row(spark, tmp_path):
    rows = [(i, f"text {i}", "en" if i % 3 else None, f"s{i % 7}", i * i % 101, "old") for i in range(300)]
    rows += [(None, None, None, None, None, None)] * 20 + [(7, "copy", "de", "s1", 4, "old")] * 31
    sharded = shard_by_curve(spark, documents(spark, rows), str(tmp_path / "out"), shards=4).toPandas()
    assert sorted(map(str, sharded["text"])) == sorted(str(row[1]) for row in rows)
    counts = sharded.groupby("shard").slot.agg(["size", "min", "max", "nunique"])
    assert counts["size"].max() - counts["size"].min() <= 1
    assert (counts["min"] == 0).all() and (counts["max"] + 1 == counts["size"]).all() and (counts["nunique"] == counts["size"]).all()


def test_a_filter_on_any_dimension_touches_few_shards(spark, tmp_path):
    rows = [(i, "x", "abcdefgh"[i % 8], "stuvwxyz"[i // 8 % 8], i // 64, None) for i in range(512)]
    sharded = shard_by_curve(spark, documents(spark, rows), str(tmp_path / "out"), shards=8, bits=3)
    for column in ("lang", "source", "n_chars"):
        touched = sharded.groupBy(column).agg(F.count_distinct("shard").alias("n")).agg(F.max("n")).first()[0]
        assert touched <= 4


def test_an_empty_table_gives_no_rows(spark, tmp_path):
    assert shard_by_curve(spark, documents(spark, []), str(tmp_path / "out")).count() == 0
