"""Maximum matching in a bipartite graph of edges ``id, left, right``.

1. An edge at a node of degree one is in some maximum matching, so such edges are matched and
   their endpoints removed (Karp-Sipser). This removes most hubs and splits up the graph.
2. Chains and cycles of any length are contracted to at most one edge; see ``runs``.
3. The remaining components are partitioned across tasks and solved in memory.
4. A component too large for one task is first solved the same way without its hubs, which loses
   at most one matched edge per hub. Anything still too large is initialized from per-partition
   matchings. A join-based search for augmenting paths then completes the matching.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyrepair.functions.frames import union_all
from keyrepair.graph import in_task
from keyrepair.graph.components import ROWS_PER_TASK, assign_partition, with_component
from keyrepair.graph.runs import Runs
from keyrepair.scaling.joins import lookup_join
from keyrepair.scaling.scratch import MaterializedUnion, Materialized, materialize

EDGE_COLUMNS = ["id", "left", "right"]

# The first two steps repeat as long as they leave at most this fraction of the edges.
MAX_REMAINING_EDGE_RATIO = 0.8
HUB_DEGREE_THRESHOLD = 32


def find_maximum_matching(
    edges: DataFrame, task_rows: int = ROWS_PER_TASK
) -> DataFrame:
    """Return the ``id`` of each edge in a maximum matching. Parallel edges are not allowed."""
    return materialize(
        _reduce_and_match(materialize(edges.select(EDGE_COLUMNS)), task_rows)
    ).rows


def _reduce_and_match(edges: Materialized, task_rows: int) -> DataFrame:
    leaf_edges = materialize(_select_leaf_edges(edges.rows)).rows
    remaining = materialize(_drop_adjacent_edges(edges.rows, leaf_edges))
    if remaining.size <= task_rows:
        matched = _match_components(remaining, task_rows)
    else:
        runs = Runs(remaining.rows, task_rows)
        contracted = materialize(runs.shortened())
        should_recurse = (
            task_rows < contracted.size <= MAX_REMAINING_EDGE_RATIO * edges.size
        )
        solve = _reduce_and_match if should_recurse else _match_components
        matched = runs.expanded(solve(contracted, task_rows))
    return leaf_edges.select("id").union(matched.select("id"))


def _select_leaf_edges(edges: DataFrame) -> DataFrame:
    """Return the lowest-id leaf edge of every node adjacent to a leaf."""
    leaf_edge_dfs = []
    for leaf_col, neighbor_col in (("left", "right"), ("right", "left")):
        leaf_edge_dfs.append(
            edges.groupBy(leaf_col)
            .agg(
                F.count("*").alias("degree"),
                F.min("id").alias("id"),
                F.min(neighbor_col).alias(neighbor_col),
            )
            .where(F.col("degree") == 1)
            .groupBy(neighbor_col)
            .agg(F.min("id").alias("id"), F.min_by(leaf_col, "id").alias(leaf_col))
        )
    return union_all(leaf_edge_dfs).distinct()


def _drop_adjacent_edges(edges: DataFrame, matching: DataFrame) -> DataFrame:
    """Return the edges that share no endpoint with ``matching``."""
    remaining = edges
    for side in ("left", "right"):
        remaining = lookup_join(
            remaining, matching.select(side), [side], "left_anti", sample_from=edges
        )
    return remaining


def _match_components(edges: Materialized, task_rows: int) -> DataFrame:
    matched, oversized = _match_small_components(edges, task_rows)
    if oversized is None:
        return matched
    remaining = materialize(oversized).rows
    initial_matching, still_oversized = _match_small_components(
        materialize(_drop_hub_edges(remaining)), task_rows
    )
    if still_oversized is not None:
        initial_matching = initial_matching.unionByName(
            match_by_partition(materialize(still_oversized), task_rows)
        )
    return matched.unionByName(
        _match_by_joins(remaining, materialize(initial_matching).rows)
    )


def match_by_partition(edges: Materialized, task_rows: int) -> DataFrame:
    """Return a large, but not necessarily maximum, matching of a graph without hubs.

    Edges are partitioned by left node and each partition is matched independently. If several
    matched edges share a right node, the lowest id is kept. This repeats on the edges whose
    endpoints are both still unmatched.
    """
    matched = MaterializedUnion(like=edges.rows.select(EDGE_COLUMNS))
    while edges.size:
        by_left_node = edges.rows.withColumn("component", F.col("left"))
        candidates = _match_in_tasks(by_left_node, edges.size, task_rows)
        selected = (
            candidates.groupBy("right")
            .agg(F.min(F.struct(*EDGE_COLUMNS)).alias("edge"))
            .select("edge.*")
        )
        edges = materialize(_drop_adjacent_edges(edges.rows, matched.add(selected)))
    return matched.rows


def _match_small_components(
    edges: Materialized, task_rows: int
) -> tuple[DataFrame, DataFrame | None]:
    """Return a maximum matching of components that fit in a task, and the edges of any others."""
    if edges.size <= task_rows:
        # All edges fit in one partition, so there is no need to compute components.
        single_component = edges.rows.withColumn("component", F.lit(0))
        return _match_in_tasks(single_component, edges.size, task_rows), None
    # Apply bitwise NOT to right node ids so they don't collide with equal left node ids.
    graph_edges = edges.rows.select(
        F.col("left").alias("a"), F.bitwise_not("right").alias("b")
    )
    labeled = materialize(
        with_component(edges.rows, "left", graph_edges, "id", task_rows)
    ).rows
    component_sizes = labeled.groupBy("component").count()
    oversized = materialize(component_sizes.where(F.col("count") > task_rows))
    small_component_edges = lookup_join(
        labeled, oversized.rows, ["component"], "left_anti"
    )
    oversized_edges = lookup_join(
        labeled, oversized.rows, ["component"], "left_semi"
    ).select(EDGE_COLUMNS)
    return _match_in_tasks(small_component_edges, edges.size, task_rows), (
        oversized_edges if oversized.size else None
    )


def _drop_hub_edges(edges: DataFrame) -> DataFrame:
    remaining = edges
    for side in ("left", "right"):
        hubs = edges.groupBy(side).count().where(F.col("count") >= HUB_DEGREE_THRESHOLD)
        remaining = lookup_join(remaining, hubs, [side], "left_anti", sample_from=edges)
    return remaining


def _match_in_tasks(edges: DataFrame, edge_count: int, task_rows: int) -> DataFrame:
    partitions = edges.groupBy(assign_partition(edge_count, task_rows, "component"))
    return partitions.applyInPandas(in_task.match, edges.schema).select(EDGE_COLUMNS)


def _match_by_joins(edges: DataFrame, matching: DataFrame) -> DataFrame:
    """Flip augmenting paths until none remain, at which point the matching is maximum."""
    while (augmenting_edges := _find_augmenting_edges(edges, matching)) is not None:
        unchanged = matching.join(augmenting_edges, "left", "left_anti")
        matching = materialize(unchanged.unionByName(augmenting_edges)).rows
    return matching


def _find_augmenting_edges(edges: DataFrame, matching: DataFrame) -> DataFrame | None:
    """Return the edges to match along disjoint augmenting paths, or None if there are no paths.

    Runs a breadth-first search from every unmatched left node. Each right node belongs to only one
    tree, so one path per tree can be flipped at the same time. Each level materializes only the
    edges that reached its nodes, and the paths are then traced back through the levels.
    """
    unmatched_left = edges.select("left").distinct().join(matching, "left", "left_anti")
    frontier = unmatched_left.withColumn("root", F.col("left"))
    owners = matching.select("right", F.col("left").alias("owner"))
    visited = MaterializedUnion(like=edges.join(frontier, "left").join(owners, "right"))
    levels = []
    while not frontier.isEmpty():
        edges_by_right = lookup_join(edges, frontier, ["left"]).groupBy("right")
        tree_edges = edges_by_right.agg(
            F.min_by(F.struct("id", "left", "root"), F.xxhash64("id")).alias("via")
        )
        unvisited = tree_edges.select("right", "via.*").join(
            visited.rows, "right", "left_anti"
        )
        levels.append(visited.add(unvisited.join(owners, "right", "left")))
        finished_roots = levels[-1].where(F.isnull("owner")).select("root").distinct()
        next_nodes = levels[-1].select(F.col("owner").alias("left"), "root").dropna()
        frontier = lookup_join(
            next_nodes, finished_roots, ["root"], "left_anti", "left"
        )

    path_ends = visited.rows.where(F.isnull("owner")).groupBy("root")
    path_edges = MaterializedUnion(like=edges.select(EDGE_COLUMNS))
    if path_edges.add(
        path_ends.agg(F.min(F.struct(*EDGE_COLUMNS)).alias("edge")).select("edge.*")
    ).isEmpty():
        return None
    for level in reversed(levels[:-1]):
        path_edges.add(
            level.join(
                path_edges.rows.select(F.col("left").alias("owner")),
                "owner",
                "left_semi",
            )
        )
    return path_edges.rows
