"""Traverse linked lists of any length, one list per group."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from evenkeel.functions import named
from evenkeel.operators.reuse import checkpoint

SMALL_GROUP_THRESHOLD = 256


def traverse_links(
    nodes: DataFrame, group_col: str, small_group_threshold: int = SMALL_GROUP_THRESHOLD
) -> DataFrame:
    """Return the nodes reachable from each group's start node, with a zero-based ``step``.

    ``nodes`` must have ``node`` (unique within its group), ``next_node`` and ``is_start`` (true at
    most once per group). Traversal stops at a null link, a dangling link or a cycle.

    Groups with at most ``small_group_threshold`` nodes are collected and traversed in a single row.
    Larger groups stay distributed and require a logarithmic number of joins.
    """
    nodes = checkpoint(nodes)
    large_groups = (
        nodes.groupBy(group_col)
        .count()
        .filter(F.col("count") > small_group_threshold)
        .select(group_col)
    )
    if large_groups.isEmpty():
        return _traverse_in_row(nodes, group_col)
    large_groups = checkpoint(large_groups)
    return _traverse_in_row(
        nodes.join(large_groups, group_col, "left_anti"), group_col
    ).unionByName(
        _traverse_by_pointer_doubling(
            nodes.join(large_groups, group_col, "left_semi"), group_col
        )
    )


def _traverse_in_row(nodes: DataFrame, group_col: str) -> DataFrame:
    value_cols = ", ".join(name for name in nodes.columns if name != group_col)
    successor = "try_element_at(_successors, element_at(path, -1))"
    path = f"""aggregate(
        _nodes, array(_start),
        (path, unused) -> IF(NOT array_contains(path, {successor}),
                             array_append(path, {successor}), path))"""
    return (
        nodes.groupBy(group_col)
        .agg(*named(_nodes=f"collect_list(struct({value_cols}))"))
        .select(
            "*",
            *named(
                _start="nullif(int(array_position(_nodes.is_start, true)), 0)",
                _successors="transform(_nodes, n -> "
                "nullif(int(array_position(_nodes.node, n.next_node)), 0))",
            ),
        )
        .filter("_start IS NOT NULL")
        .selectExpr(
            f"posexplode(transform({path}, i -> _nodes[i - 1])) AS (step, _node)",
            group_col,
        )
        .select(group_col, "_node.*", "step")
    )


def _traverse_by_pointer_doubling(nodes: DataFrame, group_col: str) -> DataFrame:
    """Traverse by pointer doubling: each iteration doubles the visited length of every path."""
    jumps = nodes.select(group_col, "node", "next_node").filter("next_node IS NOT NULL")
    visited = nodes.filter("is_start").select(group_col, "node", *named(step="0L"))
    stride = 1
    while True:
        reached = visited.join(jumps, [group_col, "node"]).select(
            group_col, *named(node="next_node", step=f"step + {stride}")
        )
        visited = checkpoint(
            visited.unionByName(reached)
            .groupBy(group_col, "node")
            .agg(*named(step="min(step)"))
        )
        stride *= 2
        if visited.filter(F.col("step") == stride - 1).isEmpty():
            return nodes.join(visited, [group_col, "node"])
        next_jumps = jumps.toDF(group_col, "next_node", "_beyond")
        jumps = checkpoint(
            jumps.join(next_jumps, [group_col, "next_node"]).select(
                group_col, "node", *named(next_node="_beyond")
            )
        )
