"""Roll up values over a parent-child hierarchy of any depth, including hierarchies with cycles.

Both loops use pointer jumping: after k iterations, each node points to its 2^k-th ancestor. They keep one row
per node and take O(log depth) iterations, without ever building the transitive closure.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.skew import adaptive_skew_join
from tallyhouse.storage.scratch import materialize, materialize_and_count


def roll_up(nodes: DataFrame) -> DataFrame:
    """Aggregate values over each node's subtree: the node itself and all of its descendants.

    ``nodes`` has one row per ``node`` with its ``parent`` and a non-null ``value``. A node with a null or
    unknown parent is a root. The result has ``node``, ``value``, the subtree's ``size`` and ``total``, and
    its ``depth``, the maximum shortest-path distance from a descendant to the node.
    """
    subtrees, cycle_node_count = _sum_descendants(nodes)
    acyclic_subtrees = subtrees.filter("NOT reached").select(
        "node", "value", "size", "total", "depth"
    )
    return (
        acyclic_subtrees.unionByName(_roll_up_cycles(subtrees))
        if cycle_node_count
        else acyclic_subtrees
    )


def _sum_descendants(nodes: DataFrame) -> tuple[DataFrame, int]:
    """Return the subtree aggregates and the number of nodes on cycles.

    Each iteration propagates partial sums covering ``stride`` levels to the ancestor ``stride`` levels up.
    A node that is not ``reached`` in an iteration has converged. Cycle nodes are always reached, so once
    the reached count stops decreasing they are the only ones left. Their sums are not valid.
    """
    subtrees = materialize(
        nodes.selectExpr(
            "*", "parent AS ancestor", "1L AS size", "value AS total", "0L AS depth"
        )
    )
    value_type = dict(nodes.dtypes)["value"]
    stride, previous_reached_count = 1, None
    while True:
        partial_sums = _sum_by_ancestor(subtrees, "ancestor")
        ancestors = subtrees.selectExpr("node AS ancestor", "ancestor AS further")
        joined_df = adaptive_skew_join(subtrees, ancestors, ["ancestor"], "left").join(
            partial_sums, "node", "left"
        )
        subtrees, reached_count = materialize_and_count(
            joined_df.selectExpr(
                *nodes.columns,
                "further AS ancestor",
                "size + coalesce(more_size, 0) AS size",
                f"CAST(total + coalesce(more_total, 0) AS {value_type}) AS total",
                f"coalesce(deepest + {stride}, depth) AS depth",
                "more_size IS NOT NULL AS reached",
            ),
            F.col("reached"),
        )
        if reached_count in (0, previous_reached_count):
            return subtrees, reached_count
        stride = stride * 2
        previous_reached_count = reached_count


def _sum_by_ancestor(subtrees: DataFrame, ancestor_column: str) -> DataFrame:
    """Aggregate subtrees by ancestor. Casting totals back to the value type prevents loss of decimal scale."""
    return subtrees.groupBy(F.col(ancestor_column).alias("node")).agg(
        F.sum("size").alias("more_size"),
        F.sum("total").cast(subtrees.schema["value"].dataType).alias("more_total"),
        F.max("depth").alias("deepest"),
    )


def _roll_up_cycles(subtrees: DataFrame) -> DataFrame:
    """Aggregate each cycle node over its entire cycle and all subtrees attached to that cycle."""
    cycle_nodes = subtrees.filter("reached").select("node", "parent", "value")
    subtree_sums = _sum_by_ancestor(subtrees.filter("NOT reached"), "parent")
    labelled_nodes = _label_cycles(
        cycle_nodes.join(subtree_sums, "node", "left").selectExpr(
            "node",
            "value",
            "1 + coalesce(more_size, 0) AS own_size",
            "value + coalesce(more_total, 0) AS own_total",
            "coalesce(deepest + 1, 0) AS own_depth",
            "parent AS ancestor",
        )
    )
    cycle_totals = labelled_nodes.groupBy("cycle").agg(
        F.expr("sum(own_size) AS size"),
        F.expr("sum(own_total) AS total"),
        F.count("*").alias("length"),
    )
    return adaptive_skew_join(labelled_nodes, cycle_totals, ["cycle"]).selectExpr(
        "node", "value", "size", "total", "length + lead AS depth"
    )


def _label_cycles(cycle_nodes: DataFrame) -> DataFrame:
    """Add each node's ``cycle`` ID (the smallest node in the cycle) and its depth offset, ``lead``.

    A cycle member j steps ahead of a node needs ``length - j`` steps to return to it. The node's depth is
    therefore the cycle length plus ``lead``, the maximum ``own_depth - j`` over the members ahead. Going
    past one full traversal only adds smaller candidates, so the cycle length need not be known in advance.
    """
    initial_labels = cycle_nodes.selectExpr(
        "node AS ancestor", "node AS cycle", "own_depth - 1 AS lead"
    )
    cycle_nodes = materialize(cycle_nodes.join(initial_labels, "ancestor"))
    stride = 1
    unconverged = True
    while unconverged:
        ancestor_states = cycle_nodes.selectExpr(
            "node AS ancestor", "struct(ancestor, cycle, lead) AS ahead"
        )
        updated_nodes = cycle_nodes.join(ancestor_states, "ancestor").withColumns(
            {
                "unsettled": F.expr("cycle != ahead.cycle"),
                "ancestor": F.col("ahead.ancestor"),
                "cycle": F.expr("least(cycle, ahead.cycle)"),
                "lead": F.expr(f"greatest(lead, ahead.lead - {stride})"),
            }
        )
        cycle_nodes, unconverged = materialize_and_count(
            updated_nodes.drop("ahead"), F.col("unsettled")
        )
        stride *= 2
    return cycle_nodes
