"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from issuepulse.session import saved


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``node, component`` for every node in ``links``; a component is its smallest node.

    Each round a node takes the smallest label among its own and its neighbours', then
    the label of that label, so labels travel at least twice as far each round. Sums of
    a node's neighbours are combined before the shuffle, so a node with very many links
    costs no more than others.
    """
    pairs = links.select(F.col(a).alias("node"), F.col(b).alias("near"))
    pairs = saved(pairs.union(pairs.select("near", "node")).where("node <> near").distinct(), "component_links")
    labels = saved(pairs.groupBy("node").agg(F.least("node", F.min("near")).alias("component")), "component_labels")
    while True:
        near = pairs.join(labels.withColumnRenamed("node", "near"), "near").select("node", "component")
        best = near.union(labels).groupBy("node").agg(F.min("component").alias("component"))
        of_label = labels.select(F.col("node").alias("component"), F.col("component").alias("next"))
        old = labels.withColumnRenamed("component", "old")
        step = saved(best.join(of_label, "component").join(old, "node")
                     .select("node", F.least("component", "next").alias("component"), "old"), "component_labels")
        labels = step.select("node", "component")
        if step.where("component <> old").isEmpty():
            return labels
