"""Connected components by randomized contraction.

Each pass splits the edges into partitions of bounded size, and each task contracts every local
component to one node. Nodes that appear in multiple partitions produce the edges of the next
pass. Nodes are re-ranked by hash on every pass, which removes a constant fraction of them in
expectation, so even a single long chain takes a logarithmic number of passes.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keyrepair.graph import in_task
from keyrepair.scaling.joins import SALT_COL, find_hot_keys, lookup_join, with_salt
from keyrepair.scaling.scratch import materialize

# Approximate number of edges or claims that one task holds in memory.
ROWS_PER_TASK = 1_000_000


def assign_partition(row_count: int, task_rows: int, *columns: str) -> Column:
    """Return a partition id by hashing ``columns``, targeting ``task_rows`` rows per partition."""
    return F.pmod(F.xxhash64(*columns), F.lit(max(1, math.ceil(row_count / task_rows))))


def connected_components(edges: DataFrame, task_rows: int = ROWS_PER_TASK) -> DataFrame:
    """Return ``node, component`` for every endpoint of the edges ``a, b`` (64-bit integers).

    A component's id is the id of an arbitrary one of its nodes.
    """
    remaining = materialize(edges.select("a", "b").distinct())
    leaders_by_pass: list[DataFrame] = []
    while remaining.size > task_rows:
        seed = len(leaders_by_pass)
        oriented = _orient_edges_by_rank(remaining.rows, seed)
        salted = with_salt(oriented, find_hot_keys(oriented, ["a"], "b"), ["a"], "b")
        roots = _find_roots_per_partition(
            salted, assign_partition(remaining.size, task_rows, "a", SALT_COL)
        )
        # A node has at most one row per partition here, regardless of its degree.
        leader = F.min_by("root", _hash_rank("root", seed)).over(
            Window.partitionBy("node")
        )
        merged = materialize(roots.withColumn("leader", leader)).rows
        leaders_by_pass.append(merged.select("node", "leader").distinct())
        next_edges = merged.select(F.col("root").alias("a"), F.col("leader").alias("b"))
        remaining = materialize(next_edges.where(F.col("a") != F.col("b")).distinct())

    # The remaining edges fit in one partition, so this pass contracts them all.
    final_partition = assign_partition(remaining.size, task_rows, "a")
    roots = _find_roots_per_partition(
        _orient_edges_by_rank(remaining.rows, len(leaders_by_pass)), final_partition
    )
    labels = roots.toDF("node", "component")
    for leaders in reversed(leaders_by_pass):
        leader_labels = materialize(labels).rows.withColumnRenamed("node", "leader")
        labels = lookup_join(
            leaders, leader_labels, ["leader"], "left", spread_by="node"
        ).select("node", F.coalesce("component", "leader").alias("component"))
    return materialize(labels).rows


def with_component(
    df: DataFrame,
    node_col: str,
    edges: DataFrame,
    spread_by: str,
    task_rows: int = ROWS_PER_TASK,
) -> DataFrame:
    """Add the ``component`` of each row's ``node_col``. An isolated node is its own component."""
    labels = connected_components(edges, task_rows).withColumnRenamed("node", node_col)
    labeled = lookup_join(df, labels, [node_col], "left", spread_by)
    return labeled.withColumn("component", F.coalesce("component", node_col))


def _hash_rank(node_col: str, seed: int) -> Column:
    # For a fixed seed this hash is a permutation of the 64-bit integers, so ranks never tie.
    return F.xxhash64(F.lit(seed), node_col)


def _orient_edges_by_rank(edges: DataFrame, seed: int) -> DataFrame:
    """Orient each edge from its higher-ranked endpoint ``a`` to its lower-ranked endpoint ``b``."""
    is_descending = _hash_rank("a", seed) >= _hash_rank("b", seed)
    return edges.select(
        F.when(is_descending, F.col("a")).otherwise(F.col("b")).alias("a"),
        F.when(is_descending, F.col("b")).otherwise(F.col("a")).alias("b"),
    ).withColumns({"a_rank": _hash_rank("a", seed), "b_rank": _hash_rank("b", seed)})


def _find_roots_per_partition(edges: DataFrame, partition_id: Column) -> DataFrame:
    return edges.groupBy(partition_id).applyInPandas(
        in_task.find_roots, "node long, root long"
    )
