"""Tests for precheck validation and stage checkpointing."""

from __future__ import annotations

from pathlib import Path
from uuid import uuid4

import pytest

from keyrepair.authority.lookups import SnapshotAuthority
from keyrepair.authority.service import RetryPolicy, ServiceAuthority
from keyrepair.errors import (
    AuthorityMismatchError,
    InvalidIdsError,
    OverlappingConflictsError,
    IncompleteLookupsError,
    MissingPlanError,
)
from keyrepair.mapping import MappingSpec
from keyrepair.plans.installation import Installation
from keyrepair.plans.precheck import STAGE_DEPENDENCIES, Precheck
from keyrepair.plans.recheck import recheck
from keyrepair.plans.saved_plan import load_plan, save_plan
from keyrepair.sources.readers import WarehouseSource
from tests.support import (
    collect_ids,
    make_mapping,
    make_players_df,
    make_profiles_df,
    recorded_writes,
    collect_sorted,
)

SITE = Installation("site_")
REPORTS = ["duplicates", "by_name", "by_uuid", "affected", "orphans", "case_drift"]


@pytest.fixture
def precheck_of(warehouse, results):
    def make_precheck(
        rows: list[tuple], player_names: list[str], snapshot_id: str | None = None
    ) -> Precheck:
        warehouse.create(SITE.mapping_table, make_mapping(*rows).table)
        warehouse.create(SITE.players_table, make_players_df(*player_names))
        return Precheck(WarehouseSource(warehouse), SITE, results, snapshot_id)

    return make_precheck


def test_valid_table_saves_plan_and_looks_up_only_affected_keys(precheck_of, results):
    rows = [
        (1, "a", "u"),
        (2, "a", "u"),
        (10, "a", "u"),
        (3, "gone", "v"),
        (4, "gone", "v"),
    ]
    # This orphan has a profile, but passes validation because it is never looked up.
    precheck = precheck_of(rows + [(5, "constructor", "w")], ["a"])
    precheck.run(SnapshotAuthority(make_profiles_df(("u", "A"), ("w", "constructor"))))
    assert collect_ids(load_plan(results, SITE)) == [2, 4, 10]
    assert precheck.disagreements().isEmpty()
    lookup_tables = [
        precheck.stages.table(name) for name in ("name_answers", "uuid_answers")
    ]
    assert [collect_sorted(table.read()) for table in lookup_tables] == [
        [("a", 1, "u", "A"), ("gone", 0, None, None)],
        [("u", 1, "u", "A"), ("v", 0, None, None)],
    ]


def test_clean_table_saves_empty_plan(precheck_of, results):
    precheck_of([(1, "a", "u")], ["a"]).run(SnapshotAuthority(make_profiles_df()))
    assert collect_ids(load_plan(results, SITE)) == []


def test_overlapping_conflicts_fail_before_lookups_and_invalidate_previous_plan(
    spark, precheck_of, results
):
    save_plan(results, SITE, spark.range(1))
    precheck = precheck_of([(1, "a", "u"), (2, "a", "v"), (3, "b", "v")], ["a", "b"])
    with pytest.raises(OverlappingConflictsError) as exc_info:
        precheck.run(authority=None)
    assert collect_sorted(exc_info.value.evidence) == [("name", "a"), ("uuid", "v")]
    assert all(precheck.stages.table(name).exists() for name in REPORTS)
    with pytest.raises(MissingPlanError):
        load_plan(results, SITE)


def test_reports_all_profile_mismatches(precheck_of, results):
    names = ["orphan", "unknown", "crossed", "double", None]
    rows = [
        (10 * n + copy, name, f"u{n}")
        for n, name in enumerate(names)
        for copy in (1, 2)
    ]
    profiles = [
        ("u0", "orphan"),
        ("u2", "b"),
        ("x", "crossed"),
        ("u3", "double"),
        ("y", "DOUBLE"),
    ]
    with pytest.raises(AuthorityMismatchError) as exc_info:
        precheck_of(rows, names[1:4]).run(
            SnapshotAuthority(make_profiles_df(*profiles))
        )
    assert collect_sorted(exc_info.value.evidence, "check", "name", "id", "reason") == [
        ("existence", None, None, "missing_profile"),
        ("existence", "orphan", None, "orphan_has_profile"),
        ("existence", "unknown", None, "missing_profile"),
        ("name_survivor", None, 1, "orphan_has_profile"),
        ("name_survivor", None, 11, "missing_profile"),
        ("name_survivor", None, 21, "uuid_mismatch"),
        ("name_survivor", None, 31, "multiple_profiles"),
        ("one_profile", "double", None, "multiple_profiles"),
        ("uuid_survivor", None, 1, "orphan_has_profile"),
        ("uuid_survivor", None, 11, "missing_profile"),
        ("uuid_survivor", None, 21, "name_mismatch"),
        ("uuid_survivor", None, 41, "missing_profile"),
    ]
    with pytest.raises(MissingPlanError):
        load_plan(results, SITE)


@pytest.mark.parametrize("second_id", [None, 1])
def test_rejects_null_or_duplicate_ids_without_saving_snapshot(precheck_of, second_id):
    precheck = precheck_of([(1, "a", "u"), (second_id, "b", "v")], ["a"])
    with pytest.raises(InvalidIdsError):
        precheck.repeat_reports()
    assert not precheck.stages.table(SITE.mapping_table).exists()


def test_restart_resumes_from_saved_snapshot(precheck_of):
    precheck_of([(1, "a", "u"), (2, "a", "u")], ["b"], "monday").repeat_reports()
    restarted = precheck_of([(7, "changed", "w")], ["changed"], "monday")
    assert collect_ids(restarted.fault_reports()["orphans"]) == [1, 2]
    assert restarted.stages.reused & set(REPORTS) == set(REPORTS[:3])


def test_rebuilds_only_stages_downstream_of_changed_inputs(precheck_of):
    rows = [(1, "a", "u"), (2, "a", "u")]
    profiles = [("u", "a")]

    def get_rebuilt_stages(
        rows: list[tuple], player_names: list[str], profiles: list[tuple]
    ) -> set[str]:
        precheck = precheck_of(rows, player_names)
        with recorded_writes() as writes:
            assert collect_ids(
                precheck.run(SnapshotAuthority(make_profiles_df(*profiles)))
            ) == [2]
        written_stages = {
            Path(path).parent.stem for _, path in writes
        } & STAGE_DEPENDENCIES.keys()
        # A new plan only references ids that are already written, so it records no write.
        return written_stages | {"plan"} - precheck.stages.reused

    all_stages = STAGE_DEPENDENCIES.keys() - {"disagreements"}
    final_stages = {"violations", "plan"}
    assert get_rebuilt_stages(rows, ["a"], profiles) == all_stages
    assert get_rebuilt_stages(rows[::-1], ["a"], profiles) == set()
    assert get_rebuilt_stages(rows, ["a"], [("u", "A")]) == final_stages | {
        "name_answers",
        "uuid_answers",
    }
    assert get_rebuilt_stages(rows, ["A"], [("u", "A")]) == final_stages | {
        "orphans",
        "case_drift",
    }
    assert (
        get_rebuilt_stages([rows[0], (2, "a", "u", None, "admin")], ["A"], [("u", "A")])
        == all_stages
    )


def test_changed_mapping_spec_invalidates_saved_stages(precheck_of, warehouse, results):
    case_insensitive_precheck = precheck_of([(1, "a", "u"), (2, "A", "v")], ["a"])
    assert collect_ids(case_insensitive_precheck.repeat_reports()["by_name"]) == [1, 2]
    case_sensitive_site = Installation("site_", MappingSpec(fold=lambda key: key))
    reports = Precheck(
        WarehouseSource(warehouse), case_sensitive_site, results
    ).repeat_reports()
    assert reports["by_name"].isEmpty()


def test_recheck_reports_status_of_each_violation(precheck_of, results):
    rows = [(1, "a", "u"), (2, "a", "u"), (3, "b", "v"), (4, "b", "v")]

    def run_recheck(*profiles: tuple) -> list[tuple]:
        precheck = precheck_of(rows, ["a", "b"])
        return collect_sorted(
            recheck(precheck, SnapshotAuthority(make_profiles_df(*profiles)))
        )

    assert run_recheck(("u", "a"), ("v", "b")) == []
    assert collect_ids(load_plan(results, SITE)) == [2, 4]
    assert {row[-1] for row in run_recheck(("x", "a"))} == {"opened"}
    with pytest.raises(MissingPlanError):
        load_plan(results, SITE)
    assert run_recheck(("x", "a"), ("u", "other"), ("v", "b")) == [
        ("existence", "b", "missing_profile", None, "closed"),
        ("name_survivor", "a", "uuid_mismatch", "uuid_mismatch", "same"),
        ("name_survivor", "b", "missing_profile", None, "closed"),
        ("uuid_survivor", "u", "missing_profile", "name_mismatch", "changed"),
        ("uuid_survivor", "v", "missing_profile", None, "closed"),
    ]


def test_resumes_incomplete_live_lookups_and_refreshes_completed_ones(
    precheck_of, tmp_path
):
    def run_and_get_requested_keys(failing_kind: str | None = None) -> list[str]:
        log_dir = tmp_path / uuid4().hex
        log_dir.mkdir()

        # Fake service that simulates an outage for one kind of lookup.
        def fake_service(kind: str, key: str) -> list[tuple[str, str]]:
            if kind == failing_kind:
                raise TimeoutError
            (log_dir / key).touch()
            return [("u", "a")]

        authority = ServiceAuthority(
            fake_service, connections=1, retry=RetryPolicy(attempts=1)
        )
        precheck_of([(1, "a", "u"), (2, "a", "u")], ["a"]).run(authority)
        return sorted(file.name for file in log_dir.iterdir())

    with pytest.raises(IncompleteLookupsError):
        run_and_get_requested_keys(failing_kind="uuid")
    assert [run_and_get_requested_keys(), run_and_get_requested_keys()] == [
        ["u"],
        ["a", "u"],
    ]
