"""State passed from a precheck to a migration: the deletion plan and a record of the audited rows."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyrepair.errors import (
    InvalidIdsError,
    CorruptTableError,
    MissingTableError,
    MissingPlanError,
)
from keyrepair.functions.frames import union_all
from keyrepair.mapping import SIDES, Mapping, KeySide
from keyrepair.operators.conflicts import find_conflicts_by_key
from keyrepair.operators.constraints import require_sound_ids
from keyrepair.operators.digests import compute_range_digests, find_new_or_changed_rows
from keyrepair.operators.hot_groups import with_hot_groups
from keyrepair.operators.survivors import build_deletion_plan, select_survivors
from keyrepair.plans.installation import Installation
from keyrepair.scaling.threads import run_concurrently
from keyrepair.sources import schemas
from keyrepair.sources.results import Results, StageCache

PLAN_STAGE = "plan"
DIGESTS_STAGE = "kept_digests"


def save_plan(results: Results, installation: Installation, ids: DataFrame) -> None:
    """Save a deletion plan under a new snapshot id, without precheck validation."""
    results.open(installation.mapping_table).table(PLAN_STAGE).replace(ids.select("id"))


def save_plan_for(
    results: Results, installation: Installation, mapping: Mapping
) -> None:
    """Build and save an unvalidated plan from the mapping alone, with a snapshot and digests."""
    stages = results.open(installation.mapping_table)
    snapshot_df = stages.table(installation.mapping_table).replace(mapping.table)
    snapshot = with_hot_groups(mapping.like(snapshot_df))

    def save_conflict_report(side: KeySide) -> DataFrame:
        return stages.table(f"by_{side.kind}").replace(
            find_conflicts_by_key(snapshot, side)
        )

    ids = build_deletion_plan(
        *run_concurrently(
            snapshot_df.sparkSession,
            *(partial(save_conflict_report, side) for side in SIDES),
        )
    )
    stages.table(DIGESTS_STAGE).replace(compute_expected_digests(snapshot, ids))
    stages.table(PLAN_STAGE).replace(ids)


def compute_expected_digests(mapping: Mapping, plan: DataFrame) -> DataFrame:
    """Compute the range digests that the table should have after the plan is applied."""
    return compute_range_digests(mapping.like(mapping.without(plan)))


def load_plan(
    results: Results, installation: Installation, snapshot_id: str | None = None
) -> DataFrame:
    """Load the plan for the given snapshot, defaulting to the latest. The plan may be empty.

    Raises ``MissingPlanError`` if the latest precheck failed, even if an earlier one passed.
    """
    stages = results.find(installation.mapping_table, snapshot_id)
    if stages is None:
        raise MissingPlanError(f"{installation.mapping_table} has had no such precheck")
    try:
        plan = stages.table(PLAN_STAGE).read_verified(schemas.IDS)
        require_sound_ids(plan, "id")
    except MissingTableError as error:
        raise MissingPlanError(
            f"the precheck of snapshot {stages.snapshot_id} saved no plan"
        ) from error
    except (CorruptTableError, InvalidIdsError) as error:
        raise MissingPlanError(
            f"the plan of snapshot {stages.snapshot_id} is corrupt"
        ) from error
    return plan


def load_conflict_reports(stages: StageCache) -> dict[KeySide, DataFrame]:
    return {side: stages.table(f"by_{side.kind}").read() for side in SIDES}


def find_changes_since_precheck(
    stages: StageCache, installation: Installation, repaired: Mapping
) -> DataFrame | None:
    """Return rows of the repaired table that were added or changed since the precheck.

    ``was_survivor`` flags the rows that the precheck selected as survivors. Returns None for an
    externally created plan, which has no saved digests to compare against.
    """
    digests_table = stages.table(DIGESTS_STAGE)
    if not digests_table.exists():
        return None
    snapshot = repaired.like(stages.table(installation.mapping_table).read())
    survivors = union_all(
        select_survivors(report, side)
        for side, report in load_conflict_reports(stages).items()
    )
    survivor_flags = survivors.select(
        "id", F.lit(True).alias("was_survivor")
    ).distinct()
    changed_rows = find_new_or_changed_rows(repaired, snapshot, digests_table.read())
    return changed_rows.join(survivor_flags, "id", "left").fillna(
        {"was_survivor": False}
    )
