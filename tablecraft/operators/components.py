"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablecraft.session import stored


def connected_components(links: DataFrame) -> DataFrame:
    """The component of every node that has a link to another one.

    ``links`` has two columns of one comparable type; each row links two nodes, in either
    order. Returns node and component, the smallest node reachable. Links are rewired
    towards ever smaller neighbours until nothing changes, which takes a number of rounds
    that grows with the logarithm of the longest path. Each round is written to the shared
    folder. Minima are taken before rows are shuffled, so a node may have any number of
    links.
    """
    a, b = links.columns
    edges = stored(links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("component"))
                   .where("node != component").distinct(), "components")
    state = None
    while True:
        edges = stored(_rewire(_rewire(edges, to_larger=True), to_larger=False), "components")
        new = edges.agg(F.count("*"), F.sum(F.xxhash64("node", "component").cast("decimal(38,0)"))).first()
        if new == state:
            return edges
        state = new


def _rewire(edges: DataFrame, to_larger: bool) -> DataFrame:
    """Link the larger (or the other) neighbours of each node to its smallest neighbour."""
    down = edges.select(F.col("node").alias("at"), F.col("component").alias("near"))
    both = down.union(edges.select("component", "node")) if to_larger else down
    least = both.groupBy("at").agg(F.min("near").alias("least"))
    least = least.select("at", F.least("at", "least").alias("least"))
    moved = both.join(least, "at")
    if to_larger:
        moved = moved.where("near > at").select(F.col("near").alias("node"), F.col("least").alias("component"))
    else:
        moved = (moved.select(F.col("near").alias("node"), F.col("least").alias("component"))
                 .union(least.select("at", "least")))
    return moved.where("node != component").distinct()
