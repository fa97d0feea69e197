"""Transitive closure of a directed graph, with shortest path lengths."""

from itertools import count

from pyspark.sql import DataFrame

from stockwright.operators.frames import union_by_name, aggregate_by
from stockwright.operators.joins import lookup_join
from stockwright.sinks.scratch import create_scratch_store


def shortest_paths(edges_df: DataFrame) -> DataFrame:
    """Return the minimum ``depth`` from each ``origin`` to every other reachable ``target``.

    Uses path doubling: once all paths up to depth d are known, each new path up to depth 2d is a
    path of exactly depth d followed by a known one. A chain of a thousand edges therefore takes ten
    iterations, and cycles terminate because they produce no new pairs. Each iteration writes only
    its new pairs, which truncates the lineage and tolerates executor loss.
    """
    scratch_store = create_scratch_store(edges_df.sparkSession, "paths")
    direct_paths_df = edges_df.filter("origin != target").selectExpr(
        "origin", "target", "1 AS depth"
    )
    new_paths_df = direct_paths_df.distinct()
    path_dfs = []
    for iteration in count():
        max_depth = 2**iteration
        written_df, metrics = scratch_store.write_measured(
            f"pass_{iteration}", new_paths_df, deepest="max(depth)"
        )
        path_dfs.append(written_df)
        closure_df = union_by_name(path_dfs)
        if metrics["deepest"] != max_depth:
            return closure_df
        frontier_df = written_df.filter(f"depth = {max_depth}").selectExpr(
            "origin", "target AS via"
        )
        extended_df = lookup_join(
            frontier_df, closure_df.withColumnRenamed("origin", "via"), ["via"], "inner"
        )
        new_paths_df = aggregate_by(
            extended_df.filter("origin != target"),
            ["origin", "target"],
            depth=f"{max_depth} + min(depth)",
        ).join(closure_df, ["origin", "target"], "left_anti")
