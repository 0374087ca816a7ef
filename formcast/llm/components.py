"""Connected components of links between numbered things, as rounds of joins."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formcast.sources.store import stored


def components(spark: SparkSession, links: DataFrame) -> DataFrame:
    """For each end of a link (columns a and b), its component: (node, component), the component being a node.

    Each round moves every node to its smallest neighbour if that is smaller, and with it the links, until no
    link joins two nodes. Node numbers are expected to be hashes: on links in random order a constant share
    of nodes goes in each round. Nothing but the number of links left comes to the driver.
    """
    links = stored(spark, links.filter("a != b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), "links")
    nodes = links.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    labels = nodes.withColumn("component", F.col("node"))
    while not links.isEmpty():
        # a is smaller than b in every link, so only b can move.
        moves = stored(spark, links.groupBy("b").agg(F.min("a").alias("to")), "component_moves")
        labels = labels.join(moves.withColumnRenamed("b", "component"), "component", "left")
        labels = stored(spark, labels.select("node", F.coalesce("to", "component").alias("component")), "component_labels")
        ends = links.join(moves.select("b", F.col("to").alias("b2")), "b").join(moves.select(F.col("b").alias("a"), F.col("to").alias("a2")), "a", "left")
        ends = ends.select(F.coalesce("a2", "a").alias("a"), F.col("b2").alias("b")).filter("a != b")
        links = stored(spark, ends.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), "links")
    return labels
