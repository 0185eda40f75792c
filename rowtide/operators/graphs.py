"""Path resolution and connected components, each computed in a logarithmic number of iterations.

Each iteration is materialized to shared scratch space, so plans stay small and a lost executor costs one iteration.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr

from rowtide.workspace import materialize


def resolve_paths(links: DataFrame) -> DataFrame:
    """Resolve disjoint paths to their terminal nodes using pointer doubling.

    ``links`` has the columns ``node``, ``next`` (null for a terminal node) and ``value``. The result has the same
    rows without ``next``, plus the terminal node's value as ``end_value`` and the ``distance`` to that node.
    """
    current = materialize(links.selectExpr("*", "value AS end_value", "0L AS distance"))
    resolved_dfs = []
    while not (unresolved := current.where("next IS NOT NULL")).isEmpty():
        successors = reduce(DataFrame.unionByName, resolved_dfs, current).selectExpr(
            "node AS next", "struct(next, end_value, distance) AS ahead"
        )
        resolved_dfs.append(current.where("next IS NULL"))
        current = materialize(
            unresolved.join(successors, "next").selectExpr(
                "* EXCEPT (next, end_value, distance, ahead)",
                "ahead.next",
                "ahead.end_value",
                "distance + 1 + ahead.distance AS distance",
            )
        )
    return reduce(DataFrame.unionByName, resolved_dfs, current).drop("next")


def with_connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label each ``node`` with its connected ``component`` in the undirected graph defined by ``edges`` (a, b).

    Uses randomised contraction (Bögeholz, Brand and Todor, "In-database connected component analysis",
    2020): each iteration merges every node into the neighbour that ranks first in a new pseudo-random order.
    Alternate iterations use natural node order, which contracts a star centred on its smallest node in one step.
    """
    labelled = nodes.withColumn("component", col("node"))
    seed = 0
    while not (edges := materialize(_symmetrize_edges(edges))).isEmpty():
        seed += 1
        ranked = [
            f"struct({0 if seed % 2 else f'xxhash64({endpoint}, {seed})'} AS rank, {endpoint} AS node)"
            for endpoint in "ab"
        ]
        representatives = edges.groupBy("a").agg(
            expr(f"min(least({', '.join(ranked)})).node AS merged")
        )
        merges = materialize(representatives.where("a != merged"))
        labelled = _relabel_nodes(labelled, "component", merges)
        edges = _relabel_nodes(_relabel_nodes(edges, "a", merges), "b", merges)
    return labelled


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.where("a != b").selectExpr("stack(2, a, b, b, a) AS (a, b)").distinct()


def _relabel_nodes(df: DataFrame, column: str, merges: DataFrame) -> DataFrame:
    joined = df.join(merges.toDF(column, "merged"), column, "left")
    return joined.withColumn(column, coalesce("merged", column)).drop("merged")
