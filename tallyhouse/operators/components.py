"""Connected components using the alternating large-star/small-star algorithm of Kiveris et al.

See "Connected Components in MapReduce and Beyond" (SoCC 2014). The number of edges never grows, and the
number of iterations is logarithmic in practice, even for long chains.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.skew import adaptive_skew_join
from tallyhouse.storage.scratch import materialize, materialize_and_count


def build_edges_from_shared_keys(
    df: DataFrame, node_column: str, key_column: str
) -> DataFrame:
    """Build (``node``, ``neighbour``) edges connecting all nodes that share a non-null key.

    Each node links to the smallest node with its key, so n nodes produce n - 1 edges (plus a self-loop), not n^2.
    """
    members = df.selectExpr(f"{node_column} AS node", key_column).dropna()
    min_nodes = members.groupBy(key_column).agg(
        F.min("node").alias("neighbour"), F.count("*").alias("members")
    )
    return adaptive_skew_join(
        members, min_nodes.filter("members > 1"), [key_column]
    ).select("node", "neighbour")


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node in its connected component.

    Roots and isolated nodes have no row in the result.
    """
    directed_edges = edges.selectExpr(
        "greatest(node, neighbour) AS node", "least(node, neighbour) AS root"
    )
    current_edges = materialize(directed_edges.filter("node != root"))
    changed = True
    while changed:
        next_edges = (
            _small_star(_large_star(current_edges))
            .groupBy("node", "root")
            .agg(F.max("moved").alias("moved"))
        )
        current_edges, changed = materialize_and_count(next_edges, F.col("moved"))
    return current_edges.drop("moved")


def _large_star(edges: DataFrame) -> DataFrame:
    """Redirect each edge to the smallest neighbour of its current target."""
    min_neighbours = (
        edges.groupBy("node")
        .agg(F.min("root").alias("smallest"))
        .withColumnRenamed("node", "root")
    )
    return adaptive_skew_join(edges, min_neighbours, ["root"], "left").selectExpr(
        "node", "coalesce(smallest, root) AS root", "smallest IS NOT NULL AS moved"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Keep each node's edge to its smallest target and connect its other targets to that one."""
    min_neighbours = edges.groupBy("node").agg(F.min("root").alias("smallest"))
    return adaptive_skew_join(edges, min_neighbours, ["node"]).selectExpr(
        "if(root = smallest, node, root) AS node",
        "smallest AS root",
        "moved OR root != smallest AS moved",
    )
