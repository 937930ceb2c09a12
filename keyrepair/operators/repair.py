"""Repair the mapping with three deduplication rules, each keeping the lowest id in a group.

* ``duplicate``: rows with the same name and the same uuid.
* ``name``: all rows of a name that has several uuids.
* ``uuid``: all rows of a uuid that has several names.

Each rule is evaluated against the original table. A row is deleted if any rule selects it, even
when that rule's winner (the lowest id in the group) is also deleted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyrepair.functions.frames import tagged_union
from keyrepair.mapping import NAME, SIDES, UUID, Mapping, KeySide
from keyrepair.operators.key_groups import in_conflict, with_key_stats, with_pair_stats


def find_duplicate_deletions(mapping: Mapping) -> DataFrame:
    """Return ``id, winner_id`` for all but the first row of each duplicate (name, uuid) pair."""
    return _select_deletions(
        with_pair_stats(mapping, mapping.rows), F.col("pair_first")
    )


def find_conflict_deletions(mapping: Mapping, side: KeySide) -> DataFrame:
    """Return ``id, winner_id`` for all but the first row of each key with several partner keys."""
    return _select_deletions(
        with_key_stats(mapping, mapping.rows, side), _conflict_winner_id(side)
    )


def find_deletions_by_rule(mapping: Mapping) -> DataFrame:
    """Return ``rule, id, winner_id`` for each deleted row and each rule that deletes it."""
    conflict_deletions = {
        side.kind: find_conflict_deletions(mapping, side) for side in SIDES
    }
    return tagged_union(
        "rule", {"duplicate": find_duplicate_deletions(mapping)} | conflict_deletions
    )


def flag_rows_for_deletion(mapping: Mapping) -> DataFrame:
    """Return ``mapping.rows`` with ``deleted`` and ``winner_id``, the lowest id superseding a row.

    The three rules need only two shuffles. If a name has several uuids, the name rule subsumes
    the duplicate rule; if it has one, its rows with both keys set form a single duplicate group.
    """
    has_uuid = F.col(UUID.key).isNotNull()
    first_complete_id = F.min(F.when(has_uuid, F.col("id")))
    df = with_key_stats(mapping, mapping.rows, NAME, first_complete=first_complete_id)
    winner_id = winner_id_expr(pair_first=F.when(has_uuid, F.col("first_complete")))
    return with_key_stats(mapping, df, UUID).select(
        *mapping.rows.columns,
        winner_id.isNotNull().alias("deleted"),
        winner_id.alias("winner_id"),
    )


def winner_id_expr(pair_first: Column) -> Column:
    """Return the lowest id that supersedes a row, or null if kept. Needs stats for both keys."""
    min_winner_id = F.least(pair_first, *map(_conflict_winner_id, SIDES))
    return F.when(min_winner_id < F.col("id"), min_winner_id)


def get_ids_to_delete(mapping: Mapping) -> DataFrame:
    """Return the distinct ``id`` values of the rows that the repair deletes."""
    return flag_rows_for_deletion(mapping).filter("deleted").select("id")


def repaired(mapping: Mapping) -> DataFrame:
    """Return the stored rows that remain after the repair, with all their columns."""
    return mapping.without(get_ids_to_delete(mapping))


def _conflict_winner_id(side: KeySide) -> Column:
    return F.when(in_conflict(side), F.col(f"{side.kind}_first"))


def _select_deletions(df: DataFrame, winner_id: Column) -> DataFrame:
    return df.filter(winner_id < F.col("id")).select("id", winner_id.alias("winner_id"))
