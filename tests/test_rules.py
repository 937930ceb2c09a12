"""Tests for the audit, deletion plan and repair on tables small enough to verify by hand."""

from __future__ import annotations

from datetime import date
from itertools import product

import pytest
from pyspark.sql import functions as F

from keyrepair.mapping import NAME, Mapping, MappingSpec
from keyrepair.operators import conflicts, orphans, repair
from keyrepair.operators.constraints import find_unique_violations
from keyrepair.operators.differences import find_deletion_mismatches
from keyrepair.operators.survivors import build_deletion_plan
from keyrepair.scaling.scratch import materialize
from tests.support import (
    make_df,
    collect_ids,
    make_mapping,
    make_players_df,
    collect_sorted,
)

# Each case lists its input rows as "name:uuid" (ids start at 1, "-" is null), then the expected
# ids for: duplicates, name conflicts, uuid conflicts, the deletion plan and the repair's deletions.
CASES = {
    "clean": ("a:u b:v", "", "", "", "", ""),
    "repeats": ("a:u a:u a:u", "123", "123", "123", "23", "23"),
    "two uuids": ("a:u a:v", "", "12", "", "2", "2"),
    "two names": ("a:u b:u", "", "", "12", "2", "2"),
    "chain": ("a:u a:v b:v", "", "12", "23", "3", "23"),
    "repeat within a name conflict": ("a:u a:v a:v", "23", "123", "23", "3", "23"),
    "repeat within a uuid conflict": ("a:u b:u b:u", "23", "23", "123", "3", "23"),
    "case variant": ("Bob:u bob:u", "12", "12", "12", "", "2"),
    "null uuids": ("a:- a:-", "", "12", "", "2", ""),
    "null names": ("-:u -:v", "", "", "", "", ""),
    "first row lacks a uuid": ("a:- a:u a:u", "23", "123", "23", "3", "3"),
}


@pytest.fixture(scope="module")
def case_results(spark) -> list[list[int]]:
    """Run all cases in one table, isolated by including the case index in each key and id."""
    mapping = make_mapping(
        *(
            (
                10 * case_index + row_id,
                *(None if k == "-" else f"{k}{case_index}" for k in row.split(":")),
            )
            for case_index, (rows, *_) in enumerate(CASES.values())
            for row_id, row in enumerate(rows.split(), start=1)
        )
    )
    reports = conflicts.build_conflict_reports(mapping)
    result_dfs = [
        conflicts.find_duplicate_rows(mapping),
        *reports,
        build_deletion_plan(*reports),
    ]
    return [collect_ids(df) for df in (*result_dfs, repair.get_ids_to_delete(mapping))]


@pytest.mark.parametrize("case", CASES)
def test_reports_plan_and_repair_return_expected_ids(case_results, case):
    case_index = list(CASES).index(case)
    actual = [
        "".join(str(n % 10) for n in ids if n // 10 == case_index)
        for ids in case_results
    ]
    assert actual == list(CASES[case][1:])


def test_repair_invariants_hold_for_all_tables_up_to_four_rows():
    pairs = list(product("abc", "uvw"))
    tables = [rows for size in range(1, 5) for rows in product(pairs, repeat=size)]
    rows = [
        (10 * table_index + row_index, f"{name}{table_index}", f"{uuid}{table_index}")
        for table_index, table in enumerate(tables)
        for row_index, (name, uuid) in enumerate(table)
    ]
    seen_keys, expected_deletions = set(), []
    for row_id, *keys in rows:
        if not seen_keys.isdisjoint(keys):
            expected_deletions.append(row_id)
        seen_keys.update(keys)

    mapping = Mapping(materialize(make_mapping(*rows).table).rows)
    repaired_mapping = mapping.like(repair.repaired(mapping))
    assert collect_ids(repair.get_ids_to_delete(mapping)) == expected_deletions
    assert set(collect_ids(repair.find_deletions_by_rule(mapping))) == set(
        expected_deletions
    )
    assert set(
        collect_ids(build_deletion_plan(*conflicts.build_conflict_reports(mapping)))
    ) < set(expected_deletions)
    assert find_unique_violations(repaired_mapping).isEmpty()
    assert repair.get_ids_to_delete(repaired_mapping).isEmpty()


def test_chained_conflicts_overlap_on_middle_row():
    mapping = make_mapping((1, "a", "u"), (2, "a", "v"), (3, "b", "v"))
    overlap_df = conflicts.find_conflict_overlap(
        *conflicts.build_conflict_reports(mapping)
    )
    assert collect_sorted(overlap_df) == [("name", "a"), ("uuid", "v")]


@pytest.mark.parametrize(
    ("names", "orphan_ids", "drift"),
    [
        (["a"], [2], []),
        (["A"], [2], [("A", "a")]),
        (["A", "a", "A"], [2], [("A", "a")]),
        (["a", None], [], []),
        ([], [1, 2, 3], []),
    ],
)
def test_orphan_detection_follows_sql_not_in_null_semantics(names, orphan_ids, drift):
    mapping = make_mapping((1, "a", "u"), (2, "b", "v"), (3, None, "w"))
    assert (
        collect_ids(orphans.find_orphan_rows(mapping, make_players_df(*names)))
        == orphan_ids
    )
    assert collect_sorted(orphans.case_drift(mapping, make_players_df(*names))) == drift


def test_deletion_ids_are_compared_as_multisets():
    expected_df = make_df([(1,), (2,), (2,)], "id long")
    actual_df = make_df([(1,), (2,), (3,)], "id long")
    mismatches = collect_sorted(find_deletion_mismatches(expected_df, actual_df))
    assert mismatches == [(2, "expected_only"), (3, "actual_only")]


def test_repair_supports_custom_column_names_and_key_types():
    day = date(2024, 5, 1)
    rows = [
        (7, day, 2, "later", True),
        (7, day, 1, "first", True),
        (8, None, 3, "alone", False),
    ]
    df = make_df(rows, "seat long, day date, ticket int, name string, deleted boolean")
    mapping = Mapping(df, MappingSpec(id="ticket", name="seat", uuid="day"))
    repaired_df = repair.repaired(mapping)
    assert repaired_df.dtypes == df.dtypes
    assert collect_sorted(repaired_df) == rows[1:]
    assert collect_sorted(find_unique_violations(mapping)) == [
        ("name", "7", 2),
        ("uuid", "2024-05-01", 2),
    ]


@pytest.mark.parametrize(
    ("fold", "repeated"),
    [
        (lambda key: key, []),
        (F.lower, [1, 2]),
        (lambda key: F.collate(key, "UNICODE_CI_AI_RTRIM"), [1, 2, 3]),
    ],
)
def test_key_normalization_determines_which_names_conflict(
    like_a_cluster, fold, repeated
):
    df = make_mapping((1, "Zoe", "u"), (2, "zoe", "v"), (3, "Zoë ", "w")).table
    mapping = Mapping(df, MappingSpec(fold=fold))
    assert collect_ids(conflicts.find_conflicts_by_key(mapping, NAME)) == repeated
    assert collect_ids(repair.get_ids_to_delete(mapping)) == repeated[1:]
    assert collect_sorted(find_unique_violations(mapping), "count") == [
        (len(repeated),)
    ] * bool(repeated)


def test_lowercasing_follows_unicode_rules():
    mapping = make_mapping(
        (1, "ΟΔΟΣ", "u"), (2, "οδος", "v"), (3, "İ", "w"), (4, "i", "x")
    )
    assert collect_ids(conflicts.find_conflicts_by_key(mapping, NAME)) == [1, 2]
