"""Analyze transitive conflicts, where a name links to a uuid that links to another name."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyrepair.graph.claims import find_existing_holders, find_losing_claimants
from keyrepair.graph.components import ROWS_PER_TASK, with_component
from keyrepair.graph.matching import find_maximum_matching
from keyrepair.mapping import SIDES, Mapping, unpivot_normalized_keys
from keyrepair.operators.key_groups import with_key_stats
from keyrepair.scaling.joins import lookup_join
from keyrepair.scaling.scratch import materialize


def find_linked_rows(mapping: Mapping, task_rows: int = ROWS_PER_TASK) -> DataFrame:
    """Return ``id, name_head, uuid_head, component`` for each row that shares a key with another.

    Each key is represented in the graph by its head, the lowest id with that key; a null key has
    no head. A row becomes an edge only if both of its keys also have other partners, so the graph
    is much smaller than the table.
    """
    df, head_cols, branch_nodes = mapping.rows, [], []
    for side in SIDES:
        first_id = F.col(f"{side.kind}_first")
        unpaired_col = f"{side.kind}_unpaired"
        has_unpaired_row = F.max(F.col(side.partner_key).isNull().cast("int"))
        df = with_key_stats(mapping, df, side, **{unpaired_col: has_unpaired_row})
        head_id = F.when(F.col(side.key).isNotNull(), F.coalesce(first_id, "id"))
        head_cols.append(head_id.alias(f"{side.kind}_head"))
        branch_nodes.append(
            F.when(F.col(f"{side.kind}_partners") + F.col(unpaired_col) > 1, first_id)
        )

    node = F.coalesce(*branch_nodes, "name_first", "uuid_first")
    is_edge = branch_nodes[0] != branch_nodes[1]
    df = materialize(
        df.filter(node.isNotNull()).select(
            "id", *head_cols, node.alias("node"), is_edge.alias("links")
        )
    ).rows
    edges = df.filter("links").select(
        F.col("name_head").alias("a"), F.col("uuid_head").alias("b")
    )
    labelled_df = with_component(df, "node", edges, "id", task_rows)
    return labelled_df.select("id", "name_head", "uuid_head", "component")


def conflict_components(mapping: Mapping, task_rows: int = ROWS_PER_TASK) -> DataFrame:
    """Return each linked row with its connected component's lowest id and row/name/uuid counts."""
    linked_df = find_linked_rows(mapping, task_rows)
    component_stats = linked_df.groupBy("component").agg(
        F.min("id").alias("component_id"),
        F.count("*").alias("row_count"),
        F.count_if(_is_key_head("name")).alias("names"),
        F.count_if(_is_key_head("uuid")).alias("uuids"),
    )
    enriched_df = lookup_join(linked_df, component_stats, ["component"])
    return enriched_df.select("id", "component_id", "row_count", "names", "uuids")


def largest_consistent_sets(
    mapping: Mapping, task_rows: int = ROWS_PER_TASK
) -> DataFrame:
    """Return linked rows with both keys set; ``kept`` marks a maximum subset with unique keys."""
    linked_df = find_linked_rows(mapping.complete(), task_rows)
    grouped_pairs = linked_df.groupBy(
        F.col("name_head").alias("left"), F.col("uuid_head").alias("right")
    )
    matched_df = find_maximum_matching(
        grouped_pairs.agg(F.min("id").alias("id")), task_rows
    )
    flagged_df = linked_df.join(
        matched_df.withColumn("kept", F.lit(True)), "id", "left"
    )
    return flagged_df.withColumn("kept", F.col("kept").isNotNull())


def compare_retention_per_component(consistent_sets: DataFrame) -> DataFrame:
    """Count the rows kept per component by the maximum matching and by the lowest-id rule."""
    return (
        consistent_sets.groupBy("component")
        .agg(
            F.min("id").alias("component_id"),
            F.count("*").alias("row_count"),
            F.count_if("kept").alias("max_kept"),
            F.count_if(_is_key_head("name") & _is_key_head("uuid")).alias(
                "lowest_id_kept"
            ),
        )
        .drop("component")
    )


def build_key_claims(df: DataFrame) -> DataFrame:
    return unpivot_normalized_keys(
        df, F.col("id").alias("claimant"), F.col("id").alias("turn")
    )


def find_rejected_on_replay(
    mapping: Mapping, task_rows: int = ROWS_PER_TASK
) -> DataFrame:
    """Return ``id, blocked_by`` for rows that unique constraints reject on replay in id order."""
    rejected_ids = find_losing_claimants(
        build_key_claims(mapping.rows), task_rows
    ).toDF("id")
    rejected_df = mapping.rows.join(rejected_ids, "id", "left_semi")
    accepted_df = mapping.rows.join(rejected_ids, "id", "left_anti")
    return (
        find_existing_holders(
            build_key_claims(rejected_df), build_key_claims(accepted_df)
        )
        .groupBy(F.col("claimant").alias("id"))
        .agg(F.min("holder").alias("blocked_by"))
    )


def _is_key_head(kind: str) -> Column:
    return F.col("id") == F.col(f"{kind}_head")
