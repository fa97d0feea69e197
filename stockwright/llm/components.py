"""Connected components using union-find on bounded edge groups and iterative graph contraction."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockwright.llm.arrays import scramble
from stockwright.llm.workspace import Workspace
from stockwright.operators.joins import lookup_join

EDGES_PER_TASK = 500_000


def union_find(left: np.ndarray, right: np.ndarray, n_nodes: int) -> np.ndarray:
    """Label each node from 0 to ``n_nodes`` - 1 with the smallest node ID in its component."""
    parent = list(range(n_nodes))

    def find(node: int) -> int:
        while parent[node] != node:
            parent[node] = parent[parent[node]]
            node = parent[node]
        return node

    for left_root, right_root in zip(
        map(find, left.tolist()), map(find, right.tolist())
    ):
        parent[max(left_root, right_root)] = min(left_root, right_root)
    return np.fromiter(map(find, range(n_nodes)), np.int64, n_nodes)


def _find_local_roots(edges: DataFrame, n_groups: int, seed: int) -> DataFrame:
    """Find each node's root per edge group: the connected node with the lowest pseudo-random priority."""

    def find_group_roots(group: pa.Table) -> pa.Table:
        nodes = np.concatenate([group["left"].to_numpy(), group["right"].to_numpy()])
        priority, first_idx, inverse = np.unique(
            scramble(nodes.view(np.uint64), seed).view(np.int64),
            return_index=True,
            return_inverse=True,
        )
        roots = union_find(*np.split(inverse, 2), len(first_idx))
        return pa.table(
            {
                "node": nodes[first_idx],
                "root": nodes[first_idx[roots]],
                "priority": priority[roots],
            }
        )

    bucketed_edges = edges.withColumn(
        "group", F.pmod(F.xxhash64("left", "right"), F.lit(n_groups))
    )
    return bucketed_edges.groupBy("group").applyInArrow(
        find_group_roots, "node BIGINT, root BIGINT, priority BIGINT"
    )


def connected_components(
    edges: DataFrame,
    workspace: Workspace,
    edges_per_task: int = EDGES_PER_TASK,
    depth: int = 0,
) -> DataFrame:
    """Label each ``node`` in the materialized ``edges`` (left, right) with its ``component`` representative.

    Edges are hash-partitioned on both endpoints, so high-degree nodes do not cause skew. Each node is
    contracted into its lowest-priority root, and the edges left between roots form the next, smaller
    graph. Priorities are reseeded on each pass, so even a chain takes a logarithmic number of passes.
    """
    n_groups = edges.count() // edges_per_task + 1
    local_roots = workspace.step(_find_local_roots(edges, n_groups, depth))
    if n_groups == 1:
        return local_roots.selectExpr("node", "root AS component")
    parents = workspace.step(
        local_roots.groupBy("node").agg(F.min_by("root", "priority").alias("parent"))
    )
    contracted = lookup_join(local_roots, parents.toDF("node", "one"), ["node"])
    contracted = lookup_join(
        contracted, parents.toDF("root", "other"), ["root"]
    ).filter("one != other")
    next_edges = contracted.selectExpr(
        "least(one, other) AS left", "greatest(one, other) AS right"
    ).distinct()
    parent_components = connected_components(
        workspace.step(next_edges), workspace, edges_per_task, depth + 1
    )
    labelled = lookup_join(
        parents, parent_components.toDF("parent", "component"), ["parent"]
    )
    return workspace.step(
        labelled.selectExpr("node", "coalesce(component, parent) AS component")
    )
