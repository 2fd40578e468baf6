"""Connected components of a link table, by repeated contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.storage import stored


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, label)`` for every end of ``links(a, b)``; connected nodes share a label.

    In every round each node joins its neighbour that comes first in an order drawn
    anew for the round, and the links between joined nodes are dropped. That leaves
    at most three quarters of the nodes on average, whatever the shape of the graph,
    so the number of rounds grows with the logarithm of the longest chain. Nodes
    with very many links are pre-aggregated before the shuffle. Links with a null
    end or between equal nodes are left out.
    """
    both = links.select("a", "b").where("a <> b")
    edges = stored(both.union(both.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct())
    labels, turn = None, 0
    while not edges.isEmpty():
        first = lambda c: F.struct(F.xxhash64(F.lit(turn), c).alias("order"), F.col(c).alias("node"))
        joined = edges.groupBy("a").agg(F.min(first("b")).alias("best")).select(
            F.col("a").alias("old"), F.least("best", first("a"))["node"].alias("new"))
        joined = stored(joined)
        if labels is None:
            labels = joined.select(F.col("old").alias("node"), F.col("new").alias("label"))
        else:
            labels = stored(labels.join(joined, F.col("label") == F.col("old"), "left").select(
                "node", F.coalesce("new", "label").alias("label")))
        one_end = edges.join(joined, F.col("a") == F.col("old")).select(F.col("new").alias("a"), "b")
        edges = stored(one_end.join(joined, F.col("b") == F.col("old"))
                       .select("a", F.col("new").alias("b")).where("a <> b").distinct())
        turn += 1
    if labels is None:
        return links.select(F.col("a").alias("node"), F.col("b").alias("label")).where("false")
    return labels
