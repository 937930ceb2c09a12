"""Contract the degree-two chains of a bipartite graph while preserving maximum matchings.

An edge is *inner* if both endpoints have degree two. Inner edges form runs: cycles, or paths with
an *outer* edge at each end. A maximum matching uses every second edge of a run, so only the parity
of the run's length affects the rest of the graph. An even run therefore contracts to a node, an
odd run contracts to an edge, and a cycle is removed. Linking edges that are two steps apart turns
the two alternating halves of each run into connected components, found in O(log n) passes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyrepair.functions.frames import union_all
from keyrepair.graph.components import connected_components
from keyrepair.scaling.joins import lookup_join
from keyrepair.scaling.scratch import materialize

EDGE_ENDPOINTS = ("left", "right")


class Runs:
    """The degree-two runs of a graph, given as an edge list with columns ``id, left, right``."""

    def __init__(self, edges: DataFrame, task_rows: int):
        self._edges = edges
        inner_edges = materialize(
            _find_degree_two_neighbours(edges, "left").join(
                _find_degree_two_neighbours(edges, "right"), "id"
            )
        ).rows
        links = inner_edges.select(
            F.col("left_edge").alias("a"), F.col("right_edge").alias("b")
        )
        components = connected_components(links, task_rows)
        self._inner = materialize(
            inner_edges.join(components.toDF("id", "half"), "id", "left")
            .join(components.toDF("left_edge", "other_half"), "left_edge")
            .withColumn("half", F.coalesce("half", "id"))
            .withColumn("run", F.least("half", "other_half"))
        ).rows
        neighbours = union_all(
            self._inner.select(
                "run",
                F.col("other_half").alias("half"),
                F.col(f"{endpoint}_edge").alias("id"),
                F.lit(endpoint).alias("end"),
                F.col(endpoint).alias("node"),
                F.col("id").alias("inner_id"),
            )
            for endpoint in EDGE_ENDPOINTS
        )
        self._outer = materialize(neighbours.join(self._inner, "id", "left_anti")).rows

    def shortened(self) -> DataFrame:
        """Return the graph with its runs contracted and parallel edges deduplicated."""
        endpoint_aggs = (
            F.min(F.when(F.col("end") == endpoint, F.col("node"))).alias(endpoint)
            for endpoint in EDGE_ENDPOINTS
        )
        # An even run starts and ends on the same side, so one of its two endpoint columns is null.
        contracted_runs = self._outer.groupBy("run").agg(
            F.min("inner_id").alias("id"), *endpoint_aggs
        )
        endpoint_updates = self._outer.join(contracted_runs.drop("id"), "run").select(
            "id",
            *(
                F.when(F.col("end") == endpoint, F.col(endpoint)).alias(
                    f"new_{endpoint}"
                )
                for endpoint in EDGE_ENDPOINTS
            ),
        )
        remaining_edges = self._edges.join(self._inner, "id", "left_anti").join(
            endpoint_updates, "id", "left"
        )
        rewired_edges = remaining_edges.select(
            "id",
            *(
                F.coalesce(f"new_{endpoint}", endpoint).alias(endpoint)
                for endpoint in EDGE_ENDPOINTS
            ),
        )
        edges = rewired_edges.unionByName(contracted_runs.drop("run").dropna())
        return (
            edges.groupBy(*EDGE_ENDPOINTS)
            .agg(F.min("id").alias("id"))
            .select("id", *EDGE_ENDPOINTS)
        )

    def expanded(self, matching: DataFrame) -> DataFrame:
        """Expand a maximum matching of the ``shortened`` graph to edge ids of the original graph."""
        matching = materialize(matching.select("id")).rows
        # A matched outer edge determines which half of its run is used; otherwise use the larger half.
        votes = union_all(
            df.select("run", "half", F.lit(is_binding).alias("binding"))
            for df, is_binding in (
                (self._inner, False),
                (self._outer.join(matching, "id", "left_semi"), True),
            )
        )
        selected_halves = (
            votes.groupBy("run", "half")
            .agg(F.bool_or("binding").alias("binding"), F.count("*").alias("edges"))
            .groupBy("run")
            .agg(F.max_by("half", F.struct("binding", "edges", "half")).alias("half"))
        )
        matched_inner_edges = lookup_join(
            self._inner, selected_halves.select("half"), ["half"], "left_semi"
        )
        return matching.join(self._inner, "id", "left_anti").union(
            matched_inner_edges.select("id")
        )


def _find_degree_two_neighbours(edges: DataFrame, endpoint: str) -> DataFrame:
    """Pair each edge whose ``endpoint`` node has degree two with that node's other edge."""
    node_stats = edges.groupBy(endpoint).agg(
        F.count("*").alias("degree"),
        F.min("id").alias("one"),
        F.max("id").alias("other"),
    )
    both_directions = F.stack(F.lit(2), "one", "other", "other", "one").alias(
        "id", f"{endpoint}_edge"
    )
    return node_stats.filter(F.col("degree") == 2).select(endpoint, both_directions)
