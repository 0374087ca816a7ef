"""Least squares on a graph: values of the nodes whose differences fit what was measured along the edges.

Every measurement says by how much one node exceeds another. The values that fit best solve a linear system with one
row per node. Groups of nodes that no edge links have nothing to do with each other, so the groups are worked out first
and each is solved whole, in a task that holds no more than ``MOST_NODES`` nodes.

Larger groups are never held in one place: conjugate gradients take steps in which each node's residual is sent along
its edges and what arrives is added up, and need only two sums per fold on the driver. The graphs of all folds take
their steps together. As every step moves all edges, this is kept for the groups that need it.

A constant added to all nodes of a group changes no difference. The values are those that sum to 0 within each group:
the shortest solution, which steps from zero arrive at, too.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from formcast.llm.components import components
from formcast.operators.joins import join_per_fold
from formcast.sources.store import Renewed, stored

TOLERANCE = 1e-11
# The system of a group of so many nodes takes 8 MB and well under a second.
MOST_NODES = 1000


def node_values(spark: SparkSession, measured: DataFrame, fold: str, max_steps: int = 10_000) -> DataFrame:
    """Per fold and node, the ``value`` that minimises the sum of (difference - value(node) + value(other))^2.

    ``measured`` is a stored table with the columns ``fold``, node, other (none of them null), n and difference: the
    number of measurements between two nodes in this direction and their summed difference, in one row. Pairs of a node
    with itself say nothing.
    """
    pairs = measured.where("node != other").select(fold, "node", "other", "n", "difference")
    # Should two nodes share a hash, their groups are solved as one, with the same values.
    ids = [F.xxhash64(fold, end) for end in ("node", "other")]
    groups = components(spark, pairs.select(ids[0].alias("a"), ids[1].alias("b")))
    large = groups.groupBy("component").count().where(F.col("count") > MOST_NODES).select("component")
    large = stored(spark, large, "large_groups")
    grouped = pairs.withColumn("_id", ids[0]).join(groups.withColumnRenamed("node", "_id"), "_id", "left")
    grouped = grouped.withColumn("component", F.coalesce("component", "_id")).drop("_id")
    schema = T.StructType([measured.schema[fold], T.StructField("node", T.StringType()), T.StructField("value", T.DoubleType())])

    def solved(rows: pd.DataFrame) -> pd.DataFrame:
        names, value = _group_values(rows)
        return pd.DataFrame({fold: rows[fold].iloc[0], "node": names, "value": value})

    if large.isEmpty():
        return grouped.groupBy(fold, "component").applyInPandas(solved, schema)
    small = grouped.join(large, "component", "left_anti").groupBy(fold, "component").applyInPandas(solved, schema)
    return small.unionByName(_values_by_steps(spark, grouped.join(large, "component", "left_semi").drop("component"), fold, max_steps))


def _group_values(rows: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """The nodes of one group and their values."""
    places, names = pd.factorize(np.concatenate([rows["node"], rows["other"]]))
    node, other = np.split(places, 2)
    n, difference = rows["n"].to_numpy(float), rows["difference"].to_numpy(float)
    system = np.zeros((len(names), len(names)))
    for a, b in ((node, other), (other, node)):
        np.add.at(system, (a, a), n)
        np.add.at(system, (a, b), -n)
    sums = np.bincount(node, difference, len(names)) - np.bincount(other, difference, len(names))
    return names, np.linalg.pinv(system, rcond=1e-11, hermitian=True) @ sums


def _sums(state: DataFrame, fold: str) -> dict:
    """Per fold: the squared residual, and its product with what the system makes of it."""
    sums = state.groupBy(fold).agg(F.sum(F.col("r") * F.col("r")), F.sum(F.col("r") * F.col("w")))
    return {row[0]: (row[1], row[2]) for row in sums.collect()}


def _values_by_steps(spark: SparkSession, here: DataFrame, fold: str, max_steps: int) -> DataFrame:
    """The values of groups of any size. The number of folds is expected to be small, as two numbers of each come to the driver in every step."""
    back = here.select(fold, F.col("other").alias("node"), F.col("node").alias("other"), "n", (-F.col("difference")).alias("difference"))
    edges = stored(spark, here.unionByName(back).groupBy(fold, "node", "other").agg(F.sum("n").alias("n"), F.sum("difference").alias("difference")), "graph_edges")
    nodes = stored(spark, edges.groupBy(fold, "node").agg(F.sum("n").alias("degree"), F.sum("difference").cast("double").alias("r")), "graph_nodes")

    def with_product(state: DataFrame) -> DataFrame:
        """Adds w, the system's product with r: each node's own value times its edges, less what its neighbours send."""
        sent = edges.join(state.select(fold, F.col("node").alias("other"), F.col("r").alias("_r")), [fold, "other"])
        received = sent.groupBy(fold, "node").agg(F.sum(F.col("n") * F.col("_r")).alias("_received"))
        return state.join(received, [fold, "node"]).withColumn("w", F.col("degree") * F.col("r") - F.col("_received")).drop("_received")

    versions = Renewed(spark, "graph_values")
    zero = F.lit(0.0)
    state = versions.put(with_product(nodes.withColumns({"value": zero, "p": zero, "s": zero})))
    sums = _sums(state, fold)
    goals = {key: TOLERANCE**2 * rr for key, (rr, _) in sums.items()}
    steps = {key: (rr / rw, 0.0) for key, (rr, rw) in sums.items() if rr > 0 and rw > 0}
    schema = T.StructType([edges.schema[fold], T.StructField("_a", T.DoubleType()), T.StructField("_b", T.DoubleType())])
    for _ in range(max_steps):
        if not steps:
            return state.select(fold, "node", "value")
        # Folds that have arrived take steps of length 0.
        lengths = spark.createDataFrame([(key, *steps.get(key, (0.0, 0.0))) for key in sums], schema)
        moved = join_per_fold(state, lengths, [fold], count=len(sums))
        moved = moved.withColumns({"p": F.col("r") + F.col("_b") * F.col("p"), "s": F.col("w") + F.col("_b") * F.col("s")})
        moved = moved.withColumns({"value": F.col("value") + F.col("_a") * F.col("p"), "r": F.col("r") - F.col("_a") * F.col("s")})
        state = versions.put(with_product(moved.drop("_a", "_b", "w")))
        before, sums = sums, _sums(state, fold)
        following = {}
        for key, (a, _) in steps.items():
            rr, rw = sums[key]
            b = rr / before[key][0]
            if rr > goals[key]:
                following[key] = (rr / (rw - b * rr / a), b)
        steps = following
    raise RuntimeError(f"no solution within {max_steps} steps for the folds {sorted(steps, key=str)}")
