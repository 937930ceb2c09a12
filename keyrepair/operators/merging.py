"""Merge the rows of a second installation into a mapping."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyrepair.mapping import SIDES, Mapping
from keyrepair.scaling.ordering import with_global_row_number

MAX_ID = 2**63 - 1


def plan_merge_actions(target: DataFrame, source: DataFrame) -> DataFrame:
    """Return ``id, action, name_holder, uuid_holder`` for each ``source`` row.

    Both inputs are mapping rows with no duplicate keys. A holder is the ``target`` row that
    already has the key; only a row with no holder can be ``added``.
    """
    rows = source
    for side in SIDES:
        holders = target.select(side.key, F.col("id").alias(f"{side.kind}_holder"))
        rows = rows.join(holders, side.key, "left")
    name_holder = F.col("name_holder")
    uuid_holder = F.col("uuid_holder")
    action = (
        F.when(name_holder.isNull() & uuid_holder.isNull(), "added")
        .when(uuid_holder.isNull(), "name_taken")
        .when(name_holder.isNull(), "uuid_taken")
        .when(name_holder == uuid_holder, "same")
        .otherwise("both_taken")
    )
    return rows.select("id", action.alias("action"), name_holder, uuid_holder)


def assign_unused_ids(rows: DataFrame, mapping: Mapping) -> DataFrame:
    """Assign stored ``rows`` consecutive ids that are unused in ``mapping``, preserving order."""
    id_column = mapping.spec.id
    numbered_rows = with_global_row_number(rows, [id_column], "_position")
    start_id = _find_free_id_range_start(mapping, numbered_rows.count())
    return numbered_rows.withColumn(
        id_column, F.col("_position") + (start_id - 1)
    ).select(*rows.columns)


def _find_free_id_range_start(mapping: Mapping, range_size: int) -> int:
    """Return the highest id plus one, or the start of the first free block on id overflow."""
    highest_id, row_count = mapping.rows.agg(
        F.zeroifnull(F.max("id")), F.count("*")
    ).first()
    if highest_id + range_size <= MAX_ID:
        return highest_id + 1
    block_index = F.expr(f"(id - 1) div {range_size}").alias("id")
    occupied_blocks = (
        mapping.rows.filter(F.col("id") > 0).select(block_index).distinct()
    )
    free_blocks = mapping.table.sparkSession.range(row_count + 1).join(
        occupied_blocks, "id", "left_anti"
    )
    return free_blocks.agg(F.min("id")).first()[0] * range_size + 1
