"""Precheck: report data quality issues, validate that a repair is safe, and save the deletion plan.

Source tables are never modified. Each stage is saved on completion, under a cache key derived from
the digests of its inputs. A rerun therefore resumes where the previous run stopped and rebuilds
only the stages whose inputs have changed.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import cached_property, partial
from threading import Lock

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyrepair.authority import checks
from keyrepair.authority.lookups import Authority, get_lookup_keys, outcome
from keyrepair.errors import (
    AuthorityMismatchError,
    OverlappingConflictsError,
    Refusal,
    raise_if_not_empty,
)
from keyrepair.functions.frames import count_rows_per_frame, tagged_union
from keyrepair.mapping import KIND_AND_KEY, NAME, SIDES, UUID, KeySide
from keyrepair.operators import conflicts, orphans
from keyrepair.operators.differences import find_deletion_mismatches
from keyrepair.operators.digests import short_hash
from keyrepair.operators.hot_groups import with_hot_groups
from keyrepair.operators.repair import get_ids_to_delete
from keyrepair.operators.survivors import build_deletion_plan
from keyrepair.plans.installation import (
    Installation,
    Snapshot,
    open_snapshot,
    take_snapshot,
)
from keyrepair.plans.saved_plan import (
    DIGESTS_STAGE,
    PLAN_STAGE,
    compute_expected_digests,
)
from keyrepair.scaling.threads import run_concurrently
from keyrepair.sources.readers import Source
from keyrepair.sources.results import Results, StageCache
from keyrepair.sources.tables import Table

DUPLICATE_REPORTS = ("duplicates", "by_name", "by_uuid")
ADDITIONAL_REPORTS = ("affected", "orphans", "case_drift")

MAPPING = "mapping"
PLAYERS = "players"
PROFILES = "profiles"
# The inputs that each stage depends on, directly or transitively.
STAGE_DEPENDENCIES = {
    **dict.fromkeys([*DUPLICATE_REPORTS, "affected", "overlap"], (MAPPING,)),
    **dict.fromkeys(["losing_ids", "disagreements", DIGESTS_STAGE], (MAPPING,)),
    **dict.fromkeys(["orphans", "case_drift"], (MAPPING, PLAYERS)),
    **dict.fromkeys(["name_answers", "uuid_answers"], (MAPPING, PROFILES)),
    **dict.fromkeys(["violations", PLAN_STAGE], (MAPPING, PLAYERS, PROFILES)),
}


class Precheck:
    """Runs the pre-migration checks on one snapshot of an installation.

    By default, resumes the latest snapshot if the source tables are unchanged. Otherwise it takes
    a new snapshot, which reuses the stages unaffected by the change. A snapshot pinned with
    ``snapshot_id`` is never refreshed and reuses nothing from other snapshots.
    """

    def __init__(
        self,
        source: Source,
        installation: Installation,
        results: Results,
        snapshot_id: str | None = None,
    ):
        self.source = source
        self.installation = installation
        self._results = results
        self._snapshot_id = snapshot_id
        self._authority: Authority | None = None
        self._profiles_version: object = None
        self._mismatches: DataFrame | None = None
        self._comparing = Lock()

    def run(self, authority: Authority) -> DataFrame:
        """Run all checks, then save and return the plan. Also saves digests of the retained rows.

        A failed check raises ``Refusal`` and invalidates any previously saved plan.
        """
        self.require_no_overlap()
        violations, _ = run_concurrently(
            self.stages.folder.spark,
            partial(self.violations, authority),
            partial(self._stage, DIGESTS_STAGE),
        )
        self._gate(violations, AuthorityMismatchError, "the profiles disagree")

        def publish_plan(plan_table: Table) -> DataFrame:
            ids = self.planned_ids()
            plan_table.point_at(self.stages.table("losing_ids"))
            return ids

        return self.stages.run_keyed(PLAN_STAGE, self._key(PLAN_STAGE), publish_plan)

    @cached_property
    def stages(self) -> StageCache:
        if self._snapshot_id:
            return self._results.open(
                self.installation.mapping_table, self._snapshot_id
            )
        return open_snapshot(self.source, self.installation, self._results)

    @cached_property
    def snapshot(self) -> Snapshot:
        return take_snapshot(self.source, self.installation, self.stages)

    def repeat_reports(self) -> dict[str, DataFrame]:
        """Save and return the three reports of rows with duplicate keys."""
        return self._reports(DUPLICATE_REPORTS)

    def fault_reports(self) -> dict[str, DataFrame]:
        """Save and return all six data quality reports."""
        return self.repeat_reports() | self._reports(ADDITIONAL_REPORTS)

    def overlap(self) -> DataFrame:
        """Save and return the keys in both name and uuid conflicts, ignoring exact duplicates.

        All data quality reports are saved too, since they help diagnose an overlap.
        """
        self.repeat_reports()
        return self._reports([*ADDITIONAL_REPORTS, "overlap"])["overlap"]

    def require_no_overlap(self) -> None:
        """Raise if name and uuid conflicts overlap. This check runs first, before any lookup."""
        self._gate(
            self.overlap(), OverlappingConflictsError, "name and uuid conflicts overlap"
        )

    def summary(self) -> DataFrame:
        """Return the row count of each report as ``metric, value``, including zero counts."""
        overlap = self.overlap()
        reports = self.fault_reports()
        is_name = F.col("kind") == NAME.kind
        dfs_by_metric = {
            "duplicates": reports["duplicates"],
            "repeated_name_rows": reports["by_name"],
            "repeated_uuid_rows": reports["by_uuid"],
            "affected_uuids": reports["affected"].filter(~is_name),
            "affected_names": reports["affected"].filter(is_name),
            "orphans": reports["orphans"],
            "case_drift": reports["case_drift"],
            "overlap_uuids": overlap.filter(~is_name),
            "overlap_names": overlap.filter(is_name),
        }
        return count_rows_per_frame(dfs_by_metric, "metric", "value")

    def violations(self, authority: Authority) -> DataFrame:
        """Validate the affected keys against the authority, then save and return the violations."""
        mapping = self.snapshot.mapping
        players = self.snapshot.players
        affected_keys = self.fault_reports()["affected"]
        if authority is not self._authority:
            self._turn_to(authority)

        def fetch_answers(side: KeySide) -> DataFrame:
            stage_name = f"{side.kind}_answers"
            lookup = partial(
                authority.answer, side, get_lookup_keys(affected_keys, side)
            )
            return self.stages.run_keyed(stage_name, self._key(stage_name), lookup)

        # Query a live service one side at a time to stay within its rate limit.
        tasks = [partial(fetch_answers, side) for side in SIDES]
        spark = affected_keys.sparkSession
        answer_dfs = (
            [task() for task in tasks]
            if authority.is_live
            else run_concurrently(spark, *tasks)
        )
        answers = dict(zip(SIDES, answer_dfs))

        def find_violations() -> DataFrame:
            mismatches = self._name_mismatches()
            survivors = {
                side: checks.flag_orphan_survivors(
                    report, side, mapping, players, mismatches
                )
                for side, report in self._conflicts().items()
            }
            flagged_names = checks.flag_orphan_names(
                affected_keys, mapping, players, mismatches
            )
            return checks.find_all_violations(flagged_names, survivors, answers)

        return self._stage("violations", find_violations)

    def judged_keys(self) -> DataFrame:
        """Return each affected key with its saved ``answer`` and a ``violates`` flag."""
        violations = checks.get_violations_by_key(
            self.stages.table("violations").read(), self._conflicts()
        )
        violating_keys = violations.select(
            *KIND_AND_KEY, F.lit(True).alias("violates")
        ).distinct()
        answers = {
            side.kind: self.stages.table(f"{side.kind}_answers").read()
            for side in SIDES
        }
        return (
            tagged_union("kind", answers)
            .join(violating_keys, KIND_AND_KEY, "left")
            .withColumns(
                {"answer": outcome(), "violates": F.col("violates").isNotNull()}
            )
        )

    def planned_ids(self) -> DataFrame:
        """Return the ids planned for deletion, whether or not the checks pass."""
        return self._stage("losing_ids")

    def disagreements(self) -> DataFrame:
        """Save and return the mismatched ids that would abort a migration of this snapshot."""
        return self._stage("disagreements")

    def _gate(
        self, violations: DataFrame, error_type: type[Refusal], message: str
    ) -> None:
        try:
            raise_if_not_empty(violations, error_type, message)
        except Refusal:
            self.stages.withdraw(PLAN_STAGE)
            raise

    def _turn_to(self, authority: Authority) -> None:
        """Switch to ``authority`` and invalidate stages built from other profiles, the plan first."""
        version: object = authority.version()
        if authority.is_live:
            # A live service has no digest, so resume incomplete lookups and redo completed ones.
            if self.stages.table("violations").exists():
                self.stages.withdraw(PLAN_STAGE)
                self.stages.withdraw("violations")
            version = (
                version,
                self.stages.snapshot_id,
                self.stages.withdrawals("violations"),
            )
        self._authority, self._profiles_version = authority, version
        for stage_name in reversed(STAGE_DEPENDENCIES):
            if PROFILES in STAGE_DEPENDENCIES[stage_name]:
                self.stages.withdraw(stage_name, unless_key=self._key(stage_name))

    def _key(self, name: str) -> str:
        versions = {
            MAPPING: self.snapshot.mapping_digest,
            PLAYERS: self.snapshot.players_digest,
            PROFILES: self._profiles_version,
        }
        return short_hash(
            *(versions[dependency] for dependency in STAGE_DEPENDENCIES[name])
        )

    def _conflicts(self) -> dict[KeySide, DataFrame]:
        return {NAME: self._stage("by_name"), UUID: self._stage("by_uuid")}

    def _name_mismatches(self) -> DataFrame:
        """Return the name mismatches between the two tables, computed once across concurrent stages."""
        mapping = self.snapshot.mapping
        players = self.snapshot.players
        with self._comparing:
            if self._mismatches is None:
                self._mismatches = orphans.find_name_mismatches(mapping, players)
            return self._mismatches

    def _stage(
        self, name: str, build: Callable[[], DataFrame] | None = None
    ) -> DataFrame:
        build = build or self._builders[name]
        return self.stages.run_keyed(
            name, self._key(name), lambda table: table.replace(build())
        )

    def _reports(self, names: Sequence[str]) -> dict[str, DataFrame]:
        """Build and save the given reports concurrently. They must not depend on each other."""
        tasks = [partial(self._stage, name, self._builders[name]) for name in names]
        return dict(zip(names, run_concurrently(self.stages.folder.spark, *tasks)))

    @cached_property
    def _builders(self) -> dict[str, Callable[[], DataFrame]]:
        mapping, players = self.snapshot.mapping, self.snapshot.players
        if not all(
            self.stages.saved_under(name, self._key(name)) for name in DUPLICATE_REPORTS
        ):
            mapping = with_hot_groups(mapping)
        return {
            "duplicates": lambda: conflicts.find_duplicate_rows(mapping),
            "by_name": lambda: conflicts.find_conflicts_by_key(mapping, NAME),
            "by_uuid": lambda: conflicts.find_conflicts_by_key(mapping, UUID),
            # Duplicate rows already appear in both conflict reports, so they add no extra keys.
            "affected": lambda: conflicts.get_affected_keys(
                *self._conflicts().values()
            ),
            "orphans": lambda: orphans.find_orphan_rows(
                mapping, players, self._name_mismatches()
            ),
            "case_drift": lambda: orphans.case_drift(
                mapping, players, self._name_mismatches()
            ),
            "overlap": lambda: conflicts.find_conflict_overlap(
                *self._conflicts().values()
            ),
            "losing_ids": lambda: build_deletion_plan(*self._conflicts().values()),
            "disagreements": lambda: find_deletion_mismatches(
                self.planned_ids(), get_ids_to_delete(mapping)
            ),
            DIGESTS_STAGE: lambda: compute_expected_digests(
                mapping, self.planned_ids()
            ),
        }
