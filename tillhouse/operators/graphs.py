"""Connected components and shortest paths, implemented as iterative joins with a checkpoint per iteration."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.joins import lookup_join, not_matching, union_all
from tillhouse.operators.kernels import compress_paths
from tillhouse.session import checkpoint

_EDGE_SCHEMA = "node bigint, root bigint"
# Breadth-first search compacts its levels above this count, so the query plan does not grow with search depth.
_MAX_LEVELS = 8


def connected_components(
    edges: DataFrame, max_edges_in_memory: int = 1_000_000
) -> DataFrame:
    """Return `(node, root)` for every node connected to a smaller node by `edges` (two bigint columns).

    `root` is the smallest node in the component. Large-star and small-star steps (Kiveris et al.,
    "Connected Components in MapReduce and Beyond") alternate, so a chain of n nodes takes about log n
    iterations. In between, each task applies path compression to its local edges, which avoids most iterations.
    """
    graph = edges.toDF("node", "root").filter("node <> root")
    while True:
        graph = graph.distinct()
        graph = checkpoint(
            graph.mapInArrow(
                lambda batches: compress_paths(batches, max_edges_in_memory),
                _EDGE_SCHEMA,
            )
        )
        if _has_converged(graph):
            return graph
        graph = _small_star(_large_star(graph))


def _has_converged(edges: DataFrame) -> bool:
    """Return True if no node has multiple roots or is both a leaf and a root."""
    endpoints = edges.select(
        F.posexplode(F.array("root", "node")).alias("is_leaf", "node")
    )
    node_stats = endpoints.groupBy("node").agg(
        F.max("is_leaf").alias("is_leaf"), F.count("*").alias("links")
    )
    return node_stats.filter("is_leaf = 1 AND links > 1").isEmpty()


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's root with that root's own smallest root, if it has one."""
    min_roots = edges.groupBy(F.col("node").alias("root")).agg(
        F.min("root").alias("least")
    )
    return lookup_join(edges, min_roots, ["root"]).select(
        "node", F.coalesce("least", "root").alias("root")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Keep only each node's smallest root, and connect its other roots to that root."""
    min_roots = edges.groupBy("node").agg(F.min("root").alias("least"))
    leaf = F.when(F.col("root") == F.col("least"), F.col("node")).otherwise(
        F.col("root")
    )
    return lookup_join(edges, min_roots, ["node"]).select(
        leaf.alias("node"), F.col("least").alias("root")
    )


def shortest_path_lengths(origins: DataFrame, edges: DataFrame) -> DataFrame:
    """Return `(node, origin, hops)`: the minimum hop count from each origin to every reachable node, including itself.

    `origins` has a `node` column, and `edges` are directed from `node` to `next`. The breadth-first search
    only expands unvisited nodes, so it terminates on cyclic graphs.
    """
    edges = checkpoint(edges.distinct())
    frontier = checkpoint(
        origins.distinct().selectExpr("node", "node AS origin", "0 AS hops")
    )
    levels = [frontier]
    while not frontier.isEmpty():
        successors = (
            edges.join(frontier, "node")
            .selectExpr("next AS node", "origin", "hops + 1 AS hops")
            .distinct()
        )
        frontier = checkpoint(
            not_matching(successors, union_all(levels), ["node", "origin"])
        )
        levels.append(frontier)
        if len(levels) > _MAX_LEVELS:
            levels = [checkpoint(union_all(levels).hint("rebalance"))]
    return union_all(levels)
