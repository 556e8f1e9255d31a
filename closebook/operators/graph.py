"""Connected components with DataFrame joins.

:func:`components` alternates two steps until nothing changes.  *Large star*
links every larger neighbour of a node to the least node among the node and its
neighbours; *small star* links the node and its smaller neighbours to the least
of them.  Both keep the components as they are, and the number of rounds grows
with the logarithm of the number of nodes whatever the shape of the graph: a
long chain needs no more than a star.

Least neighbours are partial aggregations combined map-side and are joined back
by node, so a node with a huge number of edges is a skewed join key, which AQE
splits, never one group.  Each round is written as a reliable checkpoint in the
shared checkpoint folder: lineage never grows with the number of rounds and a
lost executor costs one round at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closebook.session import checkpoint_dir


def components(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """(node, component) for every node on an edge; the component is its least node.

    Edges with a null end are ignored.
    """
    checkpoint_dir(edges.sparkSession)
    x, y = F.col(a), F.col(b)
    ends = edges.where(x.isNotNull() & y.isNotNull())
    alone = ends.where(x == y).select(x.alias("node"))
    links = ends.where(x != y).select(F.greatest(x, y).alias("hi"), F.least(x, y).alias("lo")).distinct().checkpoint()
    nodes = links.select(F.col("hi").alias("node")).union(links.select("lo")).union(alone).distinct()
    state = None
    while True:
        both = links.union(links.select(F.col("lo").alias("hi"), F.col("hi").alias("lo")))
        least = both.groupBy("hi").agg(F.least(F.min("lo"), F.col("hi")).alias("m"))
        large = both.where("lo > hi").join(least, "hi").select(F.col("lo").alias("hi"), F.col("m").alias("lo")).distinct()
        least = large.groupBy("hi").agg(F.min("lo").alias("m"))
        small = large.join(least, "hi").select(F.when(F.col("lo") == F.col("m"), F.col("hi")).otherwise(F.col("lo")).alias("hi"), F.col("m").alias("lo"))
        links = small.distinct().checkpoint()
        now = links.agg(F.count("*"), F.sum(F.xxhash64("hi", "lo").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    return nodes.join(links, nodes["node"] == links["hi"], "left").select("node", F.coalesce("lo", "node").alias("component"))


def hub_labels(edges: DataFrame, spoke: str = "spoke", hub: str = "hub") -> DataFrame:
    """(hub, label) with label the least hub of the hub's component; ``edges`` are (spoke, hub) pairs.

    Hubs of one spoke are linked to the spoke's least hub.
    """
    least = edges.groupBy(spoke).agg(F.min(hub).alias("_least"))
    linked = edges.join(least, spoke).select(F.col("_least").alias("a"), F.col(hub).alias("b"))
    return components(linked).select(F.col("node").alias(hub), F.col("component").alias("label"))


def spoke_labels(edges: DataFrame, hubs: DataFrame, spoke: str = "spoke", hub: str = "hub") -> DataFrame:
    """(spoke, label) from converged hub labels."""
    return edges.join(hubs, hub).groupBy(spoke).agg(F.min("label").alias("label"))
