"""Test rarely used query branches with edge-case site data."""

from __future__ import annotations

import pytest

from tests.odd_site import edge_case_tables, write_site
from tests.support import assert_equals_sql, collect_sorted
from tests.test_queries import QUERIES, SQL

ORPHAN_QUERIES = [
    "row_faults",
    "check_orphan_profiles",
    "check_profile_existence",
    "check_uuid_survivors",
    "check_name_survivors",
    "archive_orphans",
]


@pytest.mark.parametrize(
    "players", [[], [(1, 1, "Guest"), (2, 1, None)]], ids=["none", "nameless"]
)
@pytest.mark.parametrize("name", ORPHAN_QUERIES)
def test_orphan_queries_handle_empty_players_or_null_name(
    spark, tmp_path, name, players
):
    site = write_site(tmp_path, edge_case_tables(seed=2) | {"main_players": players})
    assert_equals_sql(QUERIES[name](spark, site), site, SQL[name])


@pytest.fixture(scope="module")
def refused_site(tmp_path_factory) -> str:
    """Build a site where neither installation can be migrated.

    Main fails the profile authority check. Annex passes its precheck but fails plan validation.
    """
    tables = {
        "main_uuid": [(1, "a", "u"), (2, "a", "u")],
        "main_players": [(1, 1, "a")],
        "annex_uuid": [(1, "Bob", "u"), (2, "bob", "u")],
        "annex_players": [(1, 1, "Bob")],
        "annex_profiles": [("u", "Bob")],
    }
    return write_site(tmp_path_factory.mktemp("refused"), tables)


def test_reports_failure_reason_per_installation(spark, refused_site):
    assert collect_sorted(QUERIES["precheck_and_migrate"](spark, refused_site)) == [
        ("annex_", "plan_mismatch", 2, 0, 2, None),
        ("main_", "authority", 2, None, 2, None),
    ]


@pytest.mark.parametrize("name", ["migrate_table", "migrate_restart"])
def test_rejected_migration_returns_unchanged_table(spark, refused_site, name):
    assert collect_sorted(QUERIES[name](spark, refused_site), "id", "name") == [
        (1, "Bob"),
        (2, "bob"),
    ]
