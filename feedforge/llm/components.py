"""Connected components of a graph given by its edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedforge.session import staged


def connected_components(edges: DataFrame) -> DataFrame:
    """(``node``, ``component``) for every node of ``edges`` (``a``, ``b``); the component is its least node.

    Each round every node takes the least label among its own, its
    neighbours' and that label's own label, so the rounds grow with the
    logarithm of a component's width.  A node with many edges is reduced by
    partial aggregation before the shuffle.  An edge with a null end is ignored.
    """
    edges = edges.filter("a IS NOT NULL AND b IS NOT NULL")
    links = staged(edges.select("a", "b").union(edges.select("b", "a")).distinct())
    labels = staged(links.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("b"))
                    .select("node", F.least("node", "b").alias("component")))
    while True:
        near = links.join(labels, links.b == labels.node).select(F.col("a").alias("node"), "component")
        least = labels.union(near).groupBy("node").agg(F.min("component").alias("component"))
        jump = labels.select(F.col("node").alias("_at"), F.col("component").alias("_to"))
        after = staged(least.join(jump, least.component == jump._at, "left")
                       .select("node", F.least("component", "_to").alias("component")))
        before = labels.select("node", F.col("component").alias("_was"))
        if after.join(before, "node").filter("component <> _was").isEmpty():
            return after
        labels = after
