"""Tests for digests, id bitmaps, and blocking a migration when rows changed after the precheck."""

from __future__ import annotations

from collections import Counter
from random import Random

import pytest
from pyspark.sql import functions as F

from keyrepair.authority.lookups import SnapshotAuthority
from keyrepair.errors import RowsChangedError
from keyrepair.mapping import Mapping, MappingSpec
from keyrepair.operators.differences import find_deletion_mismatches, removed_ids
from keyrepair.operators.digests import (
    compute_range_digests,
    table_digest,
    find_new_or_changed_rows,
)
from keyrepair.plans.installation import Installation
from keyrepair.plans.migration import Migration
from keyrepair.plans.precheck import Precheck
from keyrepair.sources.readers import WarehouseSource
from tests.odd_site import EXTREME_IDS
from tests.support import (
    at,
    list_data_files,
    make_df,
    collect_ids,
    sort_rows,
    make_mapping,
    make_players_df,
    make_profiles_df,
    collect_sorted,
)


def test_digest_ignores_only_row_and_column_order():
    def digest_rows(*rows: tuple) -> str:
        return table_digest(make_df(list(rows), "a string, b string"))

    reordered_df = make_df([("y", "z"), ("x", None)], "a string, b string")
    assert digest_rows(("x", None), ("y", "z")) == table_digest(
        reordered_df.select("b", "a").repartition(3)
    )
    variants = [
        [],
        [("x", None)],
        [(None, "x")],
        [("x", "")],
        [("X", None)],
        [("x", None)] * 2,
    ]
    assert len({digest_rows(*rows) for rows in variants}) == len(variants)


def test_detects_changes_in_columns_of_any_type_and_collation():
    def make_collated_df(*rows: tuple):
        df = make_df(
            list(rows), "row_id int, name string, uuid string, `a.b` map<string, int>"
        )
        return df.withColumn("name", F.collate("name", "UTF8_LCASE"))

    spec = MappingSpec(id="row_id")
    snapshot = Mapping(
        make_collated_df(
            (1, "a"), (2, "b", None, {"k": 1}), (3, "c"), (4, "d"), (5, "e")
        ),
        spec,
    )
    current_df = make_collated_df(
        (1, "A"), (2, None, "b", {"k": 2}), (3, "c"), (4, "d"), (-1, "new")
    )
    current = Mapping(
        current_df.withColumn("note", F.when(F.col("row_id") == 4, "added later")), spec
    )
    assert collect_sorted(
        find_new_or_changed_rows(current, snapshot, compute_range_digests(snapshot))
    ) == [
        (-1, "added", None),
        (1, "edited", "name"),
        (2, "edited", "name,uuid,a.b"),
        (4, "edited", "note"),
    ]


def test_compares_only_ranges_with_mismatched_digests(spark, like_a_cluster):
    def make_range_mapping(name_col) -> Mapping:
        return Mapping(
            spark.range(-20_000, 20_000).withColumns(
                {"name": name_col, "uuid": F.lit("u")}
            )
        )

    digests_df = compute_range_digests(make_range_mapping(F.lit("a")))
    current = make_range_mapping(F.when(F.col("id") == -1, "b").otherwise("a"))
    # Every row differs from this fake snapshot, so the result shows exactly which were compared.
    fake_snapshot = make_range_mapping(F.lit("decoy"))
    assert collect_ids(
        find_new_or_changed_rows(current, fake_snapshot, digests_df)
    ) == list(range(-1024, 0))
    assert find_new_or_changed_rows(
        make_range_mapping(F.lit("a")), fake_snapshot, digests_df
    ).isEmpty()


def test_rows_changed_since_precheck_block_swap_even_if_deletions_match(
    warehouse, results
):
    installation = Installation()
    authority = SnapshotAuthority(make_profiles_df(("u", "a")))
    rows = [(1, "a", "u", at(0)), (2, "a", "u"), (3, "b", "v"), (4, "c", "w")]
    live = warehouse.create(installation.mapping_table, make_mapping(*rows).table)
    warehouse.create(installation.players_table, make_players_df("a", "b"))
    Precheck(WarehouseSource(warehouse), installation, results).run(authority)

    edited_rows = [
        (1, "a", "u", at(1), "admin"),
        (2, "a", "u", at(5)),
        (3, "b ", "v"),
        (9, "d", "x"),
    ]
    live.replace(make_mapping(*edited_rows).table)
    migration = Migration(warehouse, installation, results)
    files_before = list_data_files(live)
    with pytest.raises(RowsChangedError):
        migration.run()
    assert collect_sorted(migration.changed_rows.read()) == [
        (1, "edited", "created_at,origin", True),
        (3, "edited", "name", False),
        (9, "added", None, False),
    ]
    assert list_data_files(live) == files_before and not migration.backup.exists()

    Precheck(WarehouseSource(warehouse), installation, results).run(authority)
    Migration(warehouse, installation, results).run()
    assert collect_ids(live.read()) == [1, 3, 9]


@pytest.mark.parametrize(
    "repeats", [[], [None, 5, 5, -64, 2**63 - 1]], ids=["sets", "multisets"]
)
def test_bitmap_diff_matches_direct_id_diff(like_a_cluster, repeats):
    before_ids = (
        sorted({*Random(1).sample(range(-300, 300), 400), *EXTREME_IDS}) + repeats
    )
    after_ids = (
        sorted({*Random(2).sample(range(-300, 300), 400), *EXTREME_IDS[2:]})
        + repeats[1:3]
    )
    before, after = (make_mapping(*zip(ids)) for ids in (before_ids, after_ids))
    assert collect_sorted(
        find_deletion_mismatches(before.table, after.table)
    ) == sort_rows(
        [
            (row_id, "expected_only")
            for row_id in Counter(before_ids) - Counter(after_ids)
        ]
        + [
            (row_id, "actual_only")
            for row_id in Counter(after_ids) - Counter(before_ids)
        ]
    )
    assert collect_ids(removed_ids(before, after)) == sorted(
        set(before_ids) - {*after_ids, None}
    )
