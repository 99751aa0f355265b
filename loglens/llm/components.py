"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.plans.iterate import Checkpointer


def components(links: DataFrame) -> DataFrame:
    """The smallest node that each node of links (a, b) can reach, as node and component.

    Each round gives a node the smallest label among its neighbours and then the label of that label, so
    the labels of a long chain meet in a logarithmic number of rounds. Every round is a checkpoint.
    """
    cut = Checkpointer(links.sparkSession).cut
    edges = links.select(F.col("a").alias("node"), F.col("b").alias("other"))
    edges = cut(edges.union(edges.select(F.col("other"), F.col("node"))).where("node != other").distinct())
    labels = cut(edges.groupBy("node").agg(F.least("node", F.min("other")).alias("component")))
    while True:
        near = (
            edges.join(labels.select(F.col("node").alias("other"), F.col("component").alias("near")), "other")
            .groupBy("node")
            .agg(F.min("near").alias("near"))
        )
        met = labels.join(near, "node").select("node", F.col("component").alias("was"), F.least("component", "near").alias("to"))
        jump = labels.select(F.col("node").alias("to"), F.col("component").alias("further"))
        moved = cut(met.join(jump, "to").select("node", "was", F.least("to", "further").alias("component")))
        labels = moved.select("node", "component")
        if moved.where("component != was").isEmpty():
            return labels
