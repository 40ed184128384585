"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, greatest, least, when

from plaudit.plans.lineage import store
from plaudit.plans.lookup import LookupTable


def connected_components(pairs: DataFrame) -> DataFrame:
    """Label each ``node`` of a two-column edge list with its ``component``, the smallest node connected to it.

    The edge count never grows, and a long chain converges in a logarithmic number of iterations.
    Adjacency lists are never collected, so a high-degree node costs no more than its edges.
    """
    pairs = pairs.toDF("one", "other").filter(col("one") != col("other"))
    edges = pairs.select(
        greatest("one", "other").alias("child"), least("one", "other").alias("node")
    )
    while True:
        edges = store(edges.distinct(), "edges")
        symmetric_edges = edges.union(edges.select("node", "child")).toDF(
            "node", "neighbour"
        )
        min_node = least(F.min("neighbour"), col("node"))
        is_converged = (min_node == col("node")) | (count("*") == 1)
        labels = symmetric_edges.groupBy("node").agg(
            min_node.alias("component"), is_converged.alias("is_settled")
        )
        nodes = LookupTable.store(
            labels, "node", n_unsettled=count_if(~col("is_settled"))
        )
        if not nodes.totals["n_unsettled"]:
            return nodes.rows.drop("is_settled")

        large_star = nodes.join(edges).select("child", col("component").alias("node"))
        min_parents = LookupTable.store(
            large_star.groupBy("child").agg(F.min("node").alias("lowest")), "child"
        )
        new_child = when(col("node") == col("lowest"), col("child")).otherwise(
            col("node")
        )
        edges = min_parents.join(large_star).select(
            new_child.alias("child"), col("lowest").alias("node")
        )
