"""Alternative repair strategies for tables that the migration rejects.

Each writes the retained rows, with all columns, to ``target``. A repaired mapping is published only
after the written rows pass a uniqueness check on both keys.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyrepair.errors import CountMismatchError
from keyrepair.mapping import Mapping
from keyrepair.operators import policies, tangles
from keyrepair.operators.constraints import (
    find_duplicate_groups,
    require_unique_keys,
    deduplicate_by_groups,
)
from keyrepair.scaling.scratch import materialize
from keyrepair.scaling.threads import run_concurrently
from keyrepair.sources.tables import Table


def publish_if_unique(mapping: Mapping, df: DataFrame, target: Table) -> DataFrame:
    """Write ``df``, in the stored schema, to ``target``. Raises if the output has duplicate keys."""
    return target.replace(
        df, check=lambda written: require_unique_keys(mapping.like(written))
    )


def repair_with_quarantine(
    mapping: Mapping, target: Table, quarantine: Table
) -> DataFrame:
    """Resolve simple conflicts and quarantine other invalid rows. Returns every row's ``action``."""
    actions = materialize(policies.triage_rows(mapping)).rows
    action = F.col("action")
    to_quarantine = actions.filter(action.isin("incomplete", "quarantine")).select(
        "id", "action"
    )
    _, deleted_count, total_count = run_concurrently(
        actions.sparkSession,
        partial(quarantine.replace, mapping.join_by_id(to_quarantine, "inner")),
        actions.filter(action == "delete").count,
        mapping.table.count,
    )

    def verify(written: DataFrame) -> None:
        require_unique_keys(mapping.like(written))
        processed_count = written.count() + quarantine.row_count() + deleted_count
        if processed_count != total_count:
            raise CountMismatchError(
                f"{processed_count} rows were kept, deleted or set aside, out of {total_count}"
            )

    target.replace(mapping.only(actions.filter(action == "keep")), check=verify)
    return actions


def repair_by_authority(
    mapping: Mapping, profiles: DataFrame, target: Table
) -> DataFrame:
    """Deduplicate, preferring rows that match a profile. Returns the kept ``id, name, uuid, confirmed``."""
    survivors = materialize(
        policies.select_survivors_by_authority(mapping, profiles)
    ).rows
    written = mapping.like(publish_if_unique(mapping, mapping.only(survivors), target))
    return written.rows.join(survivors, "id").select("id", "name", "uuid", "confirmed")


def replay_under_constraints(mapping: Mapping, target: Table) -> DataFrame:
    """Keep the rows that unique constraints would have accepted. Returns every ``id, kept, blocked_by``."""
    rejected = materialize(tangles.find_rejected_on_replay(mapping)).rows
    written = mapping.like(
        publish_if_unique(mapping, mapping.without(rejected), target)
    )
    outcomes = written.rows.select("id").unionByName(rejected, allowMissingColumns=True)
    return outcomes.select(
        "id", F.col("blocked_by").isNull().alias("kept"), "blocked_by"
    )


def repair_with_fewest_deletions(mapping: Mapping, target: Table) -> DataFrame:
    """Keep as many complete rows as possible. Returns the retention gain per connected component."""
    consistent_sets = tangles.largest_consistent_sets(mapping)
    publish_if_unique(
        mapping,
        mapping.complete().without(consistent_sets.filter(~F.col("kept"))),
        target,
    )
    return tangles.compare_retention_per_component(consistent_sets)


def remove_duplicates(
    df: DataFrame, id_column: str, keys: Sequence[str], target: Table
) -> DataFrame:
    """Deduplicate any table on ``keys``, keeping the first row of each group.

    Rows with a null key are all kept. Returns the written rows, each with a ``removed`` count of
    its dropped duplicates.
    """
    duplicate_groups = materialize(find_duplicate_groups(df, id_column, keys)).rows
    written = target.replace(
        deduplicate_by_groups(df, duplicate_groups, id_column, keys)
    )
    removed_counts = duplicate_groups.select(
        F.col("kept_id").alias(id_column), "removed"
    )
    return written.join(removed_counts, id_column, "left").fillna({"removed": 0})
