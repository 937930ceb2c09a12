"""Migration and rollback: stage a repaired table, verify it, swap it in, or restore the backup.

Writes to the live table must be paused during a run, but reads can continue. A job interrupted at
any point can be resumed by rerunning it, because progress is inferred from the state of the tables.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator
from functools import partial
from itertools import count

from pyspark.sql import DataFrame

from keyrepair.errors import (
    BackupExistsError,
    MissingTableError,
    PlanMismatch,
    RowsChangedError,
    SchemaMismatchError,
    raise_if_not_empty,
)
from keyrepair.mapping import DEFAULT_SPEC, Mapping, MappingSpec
from keyrepair.operators.constraints import require_sound_ids, require_unique_keys
from keyrepair.operators.differences import (
    find_deletion_mismatches,
    removed_ids,
    find_missing_rows,
)
from keyrepair.operators.repair import repaired
from keyrepair.plans.installation import Installation
from keyrepair.plans.saved_plan import load_plan, find_changes_since_precheck
from keyrepair.plans.swap import TableSwap
from keyrepair.scaling.threads import run_concurrently
from keyrepair.sources.results import Results
from keyrepair.sources.tables import SwappableTable, TableStore

log = logging.getLogger(__name__)

MIGRATION_STEPS = ("staged", "verified", "backed_up", "swapped")


def stage_repair(
    live: DataFrame, staging: SwappableTable, spec: MappingSpec = DEFAULT_SPEC
) -> DataFrame:
    """Overwrite the staging table with the repaired rows and return the written rows."""
    return staging.replace(repaired(Mapping(live, spec)))


def find_started_swap_snapshot(
    warehouse: TableStore, installation: Installation, results: Results
) -> str | None:
    """Return the id of the snapshot whose migration created the backup table, if there is one."""
    has_backup = warehouse.table(installation.backup_table).exists()
    return results.last_swap(installation.mapping_table) if has_backup else None


class Migration:
    """Migrates one installation using the deletion plan saved by its precheck.

    Without a ``snapshot_id``, uses the plan of an already started swap, or else the latest plan. A
    missing or corrupt plan fails fast, before any table is modified. Rows that were added or
    changed since the precheck are written to the ``changed_rows`` table.
    """

    def __init__(
        self,
        warehouse: TableStore,
        installation: Installation,
        results: Results,
        snapshot_id: str | None = None,
    ):
        self.installation = installation
        self.results = results
        snapshot_id = snapshot_id or find_started_swap_snapshot(
            warehouse, installation, results
        )
        self.plan = load_plan(results, installation, snapshot_id)
        self.stages = results.find(installation.mapping_table, snapshot_id)
        self.changed_rows = self.stages.table("changed_rows")
        self.live = warehouse.table(installation.mapping_table)
        self.staging = warehouse.table(installation.staging_table)
        self.backup = warehouse.table(installation.backup_table)
        self._swap = TableSwap(self.live, self.staging, self.backup)

    def run(self, stop_after: str | None = None) -> None:
        """Run or resume the migration. A ``Refusal`` leaves the live table unchanged.

        Set ``stop_after`` to one of ``MIGRATION_STEPS`` to stop early, for example to inspect the
        verified staging table before it goes live.
        """
        if stop_after not in (None, *MIGRATION_STEPS):
            raise ValueError(f"stop_after must be one of {MIGRATION_STEPS}")
        for step in self.steps():
            log.info("%s: %s", self.live, step)
            if step == stop_after:
                return

    def mismatches(self) -> DataFrame:
        """Return mismatches between planned and actual deletions, before or after the swap."""
        original, repaired_mapping = self._original_and_repair()
        return find_deletion_mismatches(
            self.plan, removed_ids(original, repaired_mapping)
        )

    def steps(self) -> Iterator[str]:
        """Run each remaining step and yield its name once it completes."""
        if self._swap.is_half_done():
            self._verify()
        elif self.backup.exists():
            if self.staging.exists():
                raise BackupExistsError(
                    f"{self.live} has changed since {self.backup} was made"
                )
            message = f"{self.backup} is from another migration"
            raise_if_not_empty(self.mismatches(), BackupExistsError, message)
            return
        else:
            # Staging doesn't use the plan, so the plan can serve as an independent check.
            self.staging.replace_like(self.live, repaired(self._mapping(self.live)))
            yield "staged"
            self._verify()
            yield "verified"
            self.results.note_swap(
                self.installation.mapping_table, self.stages.snapshot_id
            )
            self._swap.keep_outgoing()
            yield "backed_up"
        self._swap.switch()
        yield "swapped"

    def _verify(self) -> None:
        """Raise unless the repaired table matches what the precheck expected and has unique keys."""
        original, repaired_mapping = self._original_and_repair()
        run_concurrently(
            original.table.sparkSession,
            partial(require_sound_ids, original.table, original.spec.id),
            lambda: raise_if_not_empty(
                self.mismatches(), PlanMismatch, "the plan doesn't hold"
            ),
            partial(require_unique_keys, repaired_mapping),
            partial(self._require_seen, repaired_mapping),
        )

    def _require_seen(self, repaired_mapping: Mapping) -> None:
        changes = find_changes_since_precheck(
            self.stages, self.installation, repaired_mapping
        )
        if changes is None:
            log.info(
                "the plan has no record of rows, so only the deletions can be verified"
            )
        else:
            saved_changes = self.changed_rows.replace(changes)
            raise_if_not_empty(
                saved_changes,
                RowsChangedError,
                f"the precheck never saw {self.changed_rows}",
            )

    def _original_and_repair(self) -> tuple[Mapping, Mapping]:
        if not self.backup.exists():
            return self._mapping(self.live), self._mapping(self.staging)
        repaired_table = self.staging if self._swap.is_half_done() else self.live
        return self._mapping(self.backup), self._mapping(repaired_table)

    def _mapping(self, table: SwappableTable) -> Mapping:
        return Mapping(table.read(), self.installation.spec)


def roll_back(warehouse: TableStore, installation: Installation) -> DataFrame:
    """Restore the backup and return the live rows that have no identical row in it.

    These rows are saved as ``<table>_displaced_<n>`` before anything changes, and the previous
    live table is kept as ``<table>_undone_<n>``. A partially completed swap is cancelled.
    Rerunning a completed rollback is a no-op.
    """
    table_name = installation.mapping_table
    live = warehouse.table(table_name)
    backup = warehouse.table(installation.backup_table)
    staging = warehouse.table(installation.staging_table)

    def get_rollback_swap(number: int) -> TableSwap:
        return TableSwap(live, backup, warehouse.table(f"{table_name}_undone_{number}"))

    rollback_no = next(n for n in count() if not get_rollback_swap(n + 1).kept.exists())
    outgoing = live if live.exists() else staging
    is_resumed = get_rollback_swap(rollback_no).is_half_done() and not staging.exists()
    if backup.exists() and outgoing.exists() and not is_resumed:
        current_df = outgoing.read()
        backup_df = backup.read()
        if sorted(current_df.dtypes) != sorted(backup_df.dtypes):
            raise SchemaMismatchError(f"{backup} has other columns than {outgoing}")
        rollback_no += 1
        warehouse.table(f"{table_name}_displaced_{rollback_no}").replace(
            find_missing_rows(current_df, backup_df)
        )
        if outgoing is staging:
            staging.rename(get_rollback_swap(rollback_no).kept)
        get_rollback_swap(rollback_no).keep_outgoing()
    if backup.exists():
        get_rollback_swap(rollback_no).switch()
    elif not (rollback_no and live.exists()):
        raise MissingTableError(f"there is no {backup} to go back to")
    return (
        warehouse.table(f"{table_name}_displaced_{rollback_no}").read()
        if rollback_no
        else live.read().limit(0)
    )
