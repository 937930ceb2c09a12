"""Tests for the output and idempotency of load, repair and maintenance jobs."""

from __future__ import annotations

import pytest

from keyrepair.errors import CountMismatchError, DuplicateKeyError
from keyrepair.operators.write_log import get_latest_writes
from keyrepair.plans import loads, lookup_tables, maintenance, repairs
from keyrepair.plans.incremental import IncrementalAudit
from keyrepair.sources import schemas
from tests.support import (
    at,
    make_df,
    collect_ids,
    make_writes_df,
    make_mapping,
    make_players_df,
    make_profiles_df,
    collect_sorted,
    stopped_at_write,
    write,
)

CHAIN_ROWS = [
    (1, "a", "u", at(1), "login"),
    (2, "a", "v", at(2), "import"),
    (3, "b", "v", None, None),
]


@pytest.fixture
def live(warehouse):
    return warehouse.create("live", make_mapping(*CHAIN_ROWS).table)


def test_guarded_append_is_atomic(live):
    valid_writes = [write(1, "insert", 10, "c", "w"), write(2, "insert", 11, "d", None)]
    violations_df = loads.guarded_append(
        live, make_writes_df(*valid_writes, write(3, "insert", 12, "B", "W"))
    )
    assert collect_sorted(violations_df) == [
        (1, "uuid", "w", "in_batch"),
        (3, "name", "b", "in_table"),
        (3, "uuid", "w", "in_batch"),
    ]
    assert collect_ids(live.read()) == [1, 2, 3]
    assert loads.guarded_append(
        live, make_writes_df(*valid_writes, *valid_writes)
    ).isEmpty()
    assert collect_ids(live.read()) == [1, 2, 3, 10, 11]


def test_transactions_apply_exactly_once_across_interruption_and_reruns(
    warehouse, live
):
    outcomes = warehouse.table("verdicts")
    quarantine = warehouse.table("quarantine")
    writes_df = make_writes_df(
        write(1, "insert", 10, "c", "w", batch=1),
        write(2, "insert", 11, "A", "x", batch=1),
        write(3, "insert", 12, "c", "w", batch=2),
        write(4, "insert", 13, None, None, batch=3),
    )
    with stopped_at_write(2):
        loads.guarded_append_batches(live, outcomes, quarantine, writes_df, "first")
    for load_id in ("first", "second"):
        loads.guarded_append_batches(live, outcomes, quarantine, writes_df, load_id)
        assert collect_ids(live.read()) == [1, 2, 3, 12, 13]
        assert collect_sorted(quarantine.read(), "id", "outcome") == [
            (10, "in_table"),
            (11, "in_table"),
        ]


@pytest.mark.parametrize(("highest", "new_ids"), [(9, [10, 11]), (2**63 - 2, [3, 4])])
def test_merge_assigns_unused_ids_and_preserves_columns(warehouse, highest, new_ids):
    main = make_mapping((1, "a", "u"), (highest, "a", "dropped"))
    annex = make_mapping(
        (1, "x", "p", at(1), "admin"), (2, "y", "q", at(2), "login"), (3, "A", "r")
    )
    target = warehouse.table("merged")
    loads.merge_installations(main, annex, target)
    assert collect_sorted(target.read()) == [
        (1, "a", "u", None, None),
        (new_ids[0], "x", "p", at(1), "admin"),
        (new_ids[1], "y", "q", at(2), "login"),
    ]


def test_apply_write_log_is_idempotent(live):
    writes_df = make_writes_df(
        write(1, "update", 1, "z"), write(2, "delete", 2), write(3, "update", 8, "n")
    )
    expected = [
        (1, "z", None, at(1), "login"),
        CHAIN_ROWS[2],
        (8, "n", None, None, None),
    ]
    for _ in range(2):
        assert collect_sorted(maintenance.apply_write_log(live, writes_df)) == expected


def test_delete_ids_is_idempotent(live):
    requests_df = make_df([(2,), (2,), (None,), (77,)], "id long")
    for _ in range(2):
        assert collect_sorted(maintenance.delete_ids(live, requests_df)) == [
            CHAIN_ROWS[0],
            CHAIN_ROWS[2],
        ]


def test_fix_case_drift_is_idempotent(live):
    players_df = make_players_df("A", "B", "b")
    assert collect_ids(
        maintenance.fix_case_drift(live, players_df).filter("changed")
    ) == [1, 2]
    assert (
        collect_ids(maintenance.fix_case_drift(live, players_df).filter("changed"))
        == []
    )
    assert collect_sorted(live.read())[0] == (1, "A", "u", at(1), "login")


def test_orphans_are_archived_exactly_once_before_deletion(warehouse, live):
    archive = warehouse.table("archive")
    args = (live, archive, make_players_df("b"), make_profiles_df(("u", "someone")))
    with stopped_at_write(2):
        maintenance.archive_orphans(*args)
    assert (collect_ids(archive.read()), collect_ids(live.read())) == ([2], [1, 2, 3])
    for _ in range(2):
        placements = collect_sorted(
            maintenance.archive_orphans(*args), "id", "placement"
        )
        assert placements == [(1, "held"), (2, "archived"), (3, "live")]
    assert collect_sorted(archive.read()) == [CHAIN_ROWS[1]]


def test_quarantined_rows_include_all_columns_and_action(warehouse):
    mapping = make_mapping(
        *CHAIN_ROWS, (4, "c", "w", at(4), "login"), (5, "c", "w"), (6, None, "x")
    )
    target = warehouse.table("repaired")
    quarantine = warehouse.table("quarantine")
    repairs.repair_with_quarantine(mapping, target, quarantine)
    assert collect_sorted(target.read()) == [(4, "c", "w", at(4), "login")]
    expected = [(*row, "quarantine") for row in CHAIN_ROWS] + [
        (6, None, "x", None, None, "incomplete")
    ]
    assert collect_sorted(quarantine.read()) == expected


@pytest.mark.parametrize(
    "repair", [repairs.replay_under_constraints, repairs.repair_with_fewest_deletions]
)
def test_repair_keeps_both_ends_of_conflict_chain(warehouse, repair):
    target = warehouse.table("repaired")
    repair(make_mapping(*CHAIN_ROWS), target)
    assert collect_sorted(target.read()) == [CHAIN_ROWS[0], CHAIN_ROWS[2]]


def test_table_with_duplicate_keys_is_not_published(warehouse):
    mapping = make_mapping(*CHAIN_ROWS)
    target = warehouse.table("repaired")
    with pytest.raises(DuplicateKeyError):
        repairs.publish_if_unique(mapping, mapping.table, target)
    assert not target.exists()


def test_audit_updates_once_per_label_and_detects_drift(warehouse):
    initial_mapping = make_mapping(*CHAIN_ROWS)
    audit = IncrementalAudit(warehouse.table("counts"))
    audit.start(initial_mapping)
    latest_writes_df = get_latest_writes(
        make_writes_df(write(1, "update", 2, "B", "v"))
    )
    for _ in range(2):
        changes = collect_sorted(
            audit.update(initial_mapping, latest_writes_df, "monday")
        )
        assert changes == [("name", "a", 2, 1, "closed"), ("name", "b", 1, 2, "opened")]
    expected = [("name", "a", 1), ("name", "b", 2), ("uuid", "u", 1), ("uuid", "v", 2)]
    assert collect_sorted(audit.counts()) == expected
    with pytest.raises(CountMismatchError):
        audit.verify(initial_mapping)


def test_replaying_earlier_audit_update_returns_original_changes(warehouse):
    rows = [(1, "a", "u")]
    audit = IncrementalAudit(warehouse.table("counts"))
    audit.start(make_mapping(*rows))
    monday_df, tuesday_df = (
        get_latest_writes(make_writes_df(write(n, "insert", n, "a"))) for n in (2, 3)
    )
    audit.update(make_mapping(*rows), monday_df, "monday")
    audit.update(make_mapping(*rows, (2, "a")), tuesday_df, "tuesday")
    replayed_df = audit.update(make_mapping(*rows), monday_df, "monday")
    assert collect_sorted(replayed_df) == [("name", "a", 1, 2, "opened")]


def test_responses_are_routed_and_merged_into_snapshot(warehouse):
    # Synthetic responses; the third is deliberately truncated.
    responses_df = make_df(
        [
            (1, "uuid", "u", 200, '{"id": "u", "name": "New"}', at(1)),
            (2, "uuid", "v", 204, None, at(2)),
            (3, "uuid", "u", 200, '{"id": "u", "na', at(3)),
            (4, "uuid", "w", 404, "", at(4)),
        ],
        schemas.RESPONSES,
    )
    lookup_results = warehouse.table("answers")
    quarantine = warehouse.table("quarantine")
    lookup_tables.route_responses(responses_df, lookup_results, quarantine)
    assert collect_sorted(lookup_results.read(), "request_id", "outcome") == [
        (1, "found"),
        (2, "absent"),
    ]
    assert collect_sorted(quarantine.read(), "status", "body") == [
        (200, '{"id": "u", "na'),
        (404, ""),
    ]
    profiles = warehouse.create(
        "profiles", make_profiles_df(("u", "Old"), ("v", "b"), ("w", "c"))
    )
    for _ in range(2):
        refreshed_df = lookup_tables.refresh_profile_snapshot(profiles, responses_df)
        assert collect_sorted(refreshed_df) == [("u", "New"), ("w", "c")]
