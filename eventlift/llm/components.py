"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlift.llm.saved import saved


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest reachable node) for every node in the columns ``a`` and ``b``.

    Each round hangs every node's larger neighbours, then its smaller ones, under the smallest
    neighbour, until every component is a star.  The number of rounds grows with the logarithm of
    the graph's size, and the links of a node with many neighbours are never gathered in one task.
    """

    edges = saved(links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).where("u > v").distinct())
    while True:
        near = edges.select(F.inline(F.expr("array(struct(u, v AS other), struct(v AS u, u AS other))")))
        # Saved, so that Spark can split the links of a node with very many neighbours when they are joined with it.
        least = saved(near.groupBy("u").agg(F.min("other").alias("least"), F.max("other").alias("most")))
        # In a star, a node that hangs under another one has no further neighbours.
        if least.where("least < u AND least < most").isEmpty():
            break
        hubs = least.select(F.col("u").alias("v"), F.least("u", "least").alias("hub"))
        hung = edges.join(hubs, "v").select("u", F.col("hub").alias("v"))
        lowest = hung.groupBy("u").agg(F.min("v").alias("hub"))
        hung = hung.join(lowest, "u").select(F.inline(F.expr("array(struct(u, hub AS v), struct(v AS u, hub AS v))")))
        edges = saved(hung.where("u > v").distinct())
    stars = edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
    return stars.unionByName(stars.select(F.col("component").alias("node"), "component").distinct())
