"""Distributed connected components, for graphs too large for a single machine.

In each iteration, every node takes its smallest neighbour as its parent and every edge is rewired to the
parents of its endpoints, until only star graphs remain. Path lengths halve in each iteration and the edge count
never grows. Based on Liu and Tarjan, "Simple concurrent labeling algorithms for connected components" (2019).
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from evenkeel.operators.reuse import checkpoint


def connected_components(pairs: DataFrame) -> DataFrame:
    """Return each non-root ``node`` with its ``root``, the smallest node in its component.

    ``pairs`` is an undirected edge list with the integer columns ``one`` and ``other``. Duplicate edges
    and self-loops are ignored. Both sides of each join are checkpointed first, so that adaptive query
    execution can split the skewed partition of a star that contains much of the graph.
    """
    while True:
        ordered_pairs = pairs.selectExpr(
            "greatest(one, other) AS high", "least(one, other) AS low"
        )
        edges = checkpoint(ordered_pairs.filter("high != low").distinct())
        parents = checkpoint(
            edges.selectExpr("stack(2, high, low, low, NULL) AS (node, lower)")
            .groupBy("node")
            .agg(F.min("lower").alias("parent"), F.count("*").alias("degree"))
            .filter("parent IS NOT NULL")
        )
        if parents.filter("degree > 1").count() == 0:
            return parents.selectExpr("node", "parent AS root")
        pairs = (
            edges.join(
                parents.selectExpr("node AS high", "parent AS above_high"), "high"
            )
            .join(
                parents.selectExpr("node AS low", "parent AS above_low"), "low", "left"
            )
            .selectExpr(
                "if(low = above_high, high, above_high) AS one",
                "coalesce(above_low, low) AS other",
            )
        )
