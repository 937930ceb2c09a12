"""Routine maintenance of a live table. Each job is idempotent and keeps the old rows if interrupted."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyrepair.authority.reconcile import classify_orphans
from keyrepair.errors import PlanMismatch, raise_if_not_empty
from keyrepair.mapping import DEFAULT_SPEC, Mapping, MappingSpec
from keyrepair.operators.differences import (
    find_deletion_mismatches,
    removed_ids,
    find_missing_rows,
)
from keyrepair.operators.orphans import find_case_corrections
from keyrepair.operators.write_log import apply_writes, get_latest_writes
from keyrepair.scaling.scratch import materialize
from keyrepair.sources.tables import Table


def delete_ids(
    live: Table, requests: DataFrame, spec: MappingSpec = DEFAULT_SPEC
) -> DataFrame:
    """Delete the rows whose id is in ``requests`` and return the updated table.

    Null, duplicate and unknown ids are ignored. The new table is published only if exactly the
    requested rows were removed.
    """
    before = Mapping(live.read(), spec)
    requested_ids = requests.select("id").dropna().distinct()

    def verify(written: DataFrame) -> None:
        expected_deletions = before.rows.join(requested_ids, "id", "left_semi")
        mismatches = find_deletion_mismatches(
            expected_deletions, removed_ids(before, before.like(written))
        )
        raise_if_not_empty(
            mismatches, PlanMismatch, "other rows went than were requested"
        )

    return live.replace(before.without(requested_ids), check=verify)


def fix_case_drift(
    live: Table, players: DataFrame, spec: MappingSpec = DEFAULT_SPEC
) -> DataFrame:
    """Match name casing to the players table. Returns every row's ``id, name, uuid, changed``."""
    mapping = Mapping(live.read(), spec)
    corrections = materialize(
        find_case_corrections(mapping, players).toDF("id", "_new_name")
    ).rows
    corrected = mapping.join_by_id(corrections, "left").withColumn(
        spec.name, F.coalesce("_new_name", spec.name)
    )
    written = mapping.like(live.replace(corrected.drop("_new_name")))
    is_changed = F.col("_new_name").isNotNull().alias("changed")
    return written.rows.join(corrections, "id", "left").select(
        "id", "name", "uuid", is_changed
    )


def archive_orphans(
    live: Table,
    archive: Table,
    players: DataFrame,
    profiles: DataFrame,
    spec: MappingSpec = DEFAULT_SPEC,
) -> DataFrame:
    """Move orphans with no matching profile to ``archive``. Returns each row's ``placement``.

    An orphan with a matching profile is marked ``held`` and stays live for manual review. The
    archive is written first, and a retry skips rows that are already archived.
    """
    mapping = Mapping(live.read(), spec)
    orphans = materialize(classify_orphans(mapping, players, profiles)).rows
    ids_to_archive = orphans.filter(F.col("placement") == "archived")
    rows_to_archive = mapping.only(ids_to_archive)
    archive.append(
        find_missing_rows(rows_to_archive, archive.read())
        if archive.exists()
        else rows_to_archive
    )
    retained = mapping.like(live.replace(mapping.without(ids_to_archive))).rows.join(
        orphans, "id", "left"
    )
    archived = mapping.like(archive.read()).rows.withColumn(
        "placement", F.lit("archived")
    )
    placements = retained.fillna({"placement": "live"}).unionByName(archived)
    return placements.select("id", "name", "uuid", "placement")


def apply_write_log(
    live: Table, log: DataFrame, spec: MappingSpec = DEFAULT_SPEC
) -> DataFrame:
    """Merge the latest logged write for each row into the table and return the updated table."""
    latest_writes = materialize(get_latest_writes(log)).rows
    return live.replace(apply_writes(Mapping(live.read(), spec), latest_writes))
