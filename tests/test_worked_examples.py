"""Test reports on a small synthetic site against hand-computed results.

The repair deletes rows 2 (duplicate name/UUID pair), 3 and 8 (duplicate name), and 4 (duplicate
UUID).
"""

from __future__ import annotations

import pytest

from keyrepair.cli import discover_queries
from tests.odd_site import SECONDS_PER_DAY, write_site
from tests.support import at, sort_rows, collect_sorted, write

HEX = "0123456789abcdef" * 2
DASHED_UUID = "01234567-89ab-cdef-0123-456789abcdef"
T, F = True, False


def profile_json(uuid: str, name: str) -> str:
    return f'{{"id": "{uuid}", "name": "{name}"}}'


TABLES = {
    "main_uuid": [
        (1, "Ann", HEX, at(0), "login"),
        (2, "ann", HEX.upper(), at(5), "login"),
        (3, "ANN", "v", at(11), "import"),
        (4, "bob", "V", None, "import"),
        (5, "cy", None, at(40 * SECONDS_PER_DAY), None),
        (6, None, DASHED_UUID, at(-1), "login"),
        (7, "dee", "w", at(3), "login"),
        (8, "dee", "x", at(0), "login"),
    ],
    "uuid_backup": [
        (1, "Ann", HEX, None, "admin"),
        (2, "Ann", HEX.upper()),
        (3, "ANN", "v"),
        (4, "bob", "V"),
        (5, "cy", None),
        (6, None, None),
        (7, "dee", "w"),
        (9, "gone", "z"),
    ],
    "main_players": [
        (1, 10, "Ann"),
        (2, 10, "bob"),
        (3, 10, "eve"),
        (4, None, "dee"),
        (5, 20, "BOB"),
    ],
    "main_profiles": [(HEX, "ANN"), ("V", "eve"), ("w", "zed"), ("y", "dee")],
    "uuid_writes": [
        write(1, "update", 1, "Ann", HEX, second=10),
        write(2, "delete", 1, second=20),
        write(2, "delete", 1, second=20),
        write(3, "insert", 1, "dee", "y", second=30),
        write(5, "update", 9, "new", "q", second=40),
        write(4, "insert", 9, "New", "q", second=40),
    ],
    "lookup_responses": [
        (1, "name", "Ann", 200, f"[{profile_json(HEX, 'ANN')}]", at(19)),
        (2, "name", "ann", 200, f"[{profile_json(HEX, 'ANN')}]", at(20)),
        (3, "name", "dee", 200, f"[{profile_json('y', 'dee')}]", at(30)),
        (4, "name", "bob", 200, "[]", at(1)),
        (5, "uuid", HEX, 200, profile_json(HEX, "ANN"), at(25)),
        (6, "uuid", "W", 204, None, at(1)),
        (7, "uuid", "v", 500, None, at(1)),
        (7, "uuid", "v", 500, None, at(1)),
        (8, "uuid", "v", 200, "{}", at(2)),
    ],
}

EXPECTED = {
    "key_group_stats": [
        ("name", "ann", None, 3, 2, 1),
        ("name", "dee", None, 2, 2, 7),
        ("uuid", None, HEX, 2, 1, 1),
        ("uuid", None, "v", 2, 2, 3),
        ("pair", "ann", HEX, 2, 1, 1),
    ],
    "row_faults": [
        (1, F, T, T, F, F, F),
        (2, F, T, T, F, T, F),
        (3, F, F, T, T, T, F),
        (4, F, F, F, T, T, F),
        (5, T, F, F, F, F, T),
        (6, T, F, F, F, F, F),
        (7, F, F, T, F, F, F),
        (8, F, F, T, F, F, F),
    ],
    "repeat_trend": [
        ("2025-01", "login", 4, 2, 2, 0.5),
        ("2025-01", "import", 1, 1, 0, 1),
        (None, "import", 1, 1, 0, 1),
        ("2025-02", None, 1, 0, 0, 0),
        ("2024-12", "login", 1, 0, 0, 0),
    ],
    "mapping_history": [
        (1, 1, "Ann", HEX, None, at(20)),
        (1, 2, "dee", "y", at(30), None),
        *((row[0], 1, *row[1:3], None, None) for row in TABLES["main_uuid"][1:]),
        (9, 1, "New", "q", at(40), at(40)),
        (9, 2, "new", "q", at(40), None),
    ],
    "account_impact": [(10, 3, 2, 1), (20, 1, 1, 1)],
    "uuid_redirects": [("v", 1, 1, HEX), ("x", 1, 7, "w")],
    "keys_lost_by_repair": [
        ("name", "bob", 1, T),
        ("uuid", "v", 2, T),
        ("uuid", "x", 1, F),
    ],
    "pending_lookups": [
        ("name", "ANN", 0, None),
        ("uuid", "v", 2, at(2)),
        *(("uuid", uuid, 0, None) for uuid in (HEX.upper(), "V", "w", "x")),
    ],
    "reconcile_with_authority": [
        (1, "confirmed", "ANN", 1),
        (2, "other_uuid", None, 1),
        (3, "other_uuid", None, 1),
        (4, "other_name", "eve", 0),
        (5, "incomplete", None, 0),
        (6, "incomplete", None, 0),
        (7, "crossed", "zed", 1),
        (8, "other_uuid", None, 1),
    ],
    "name_coverage": [
        ("ann", 3, 1, 1),
        ("bob", 1, 2, 0),
        ("cy", 1, 0, 0),
        ("dee", 2, 1, 1),
        ("eve", 0, 1, 1),
        ("zed", 0, 0, 1),
    ],
    "uuid_format_audit": [
        (2, "upper_case", HEX, 2),
        (5, "missing", None, 0),
        (6, "dashed", HEX, 2),
        *((row_id, "invalid", None, 0) for row_id in (3, 4, 7, 8)),
    ],
    "snapshot_diff": [
        (2, "changed", "Ann", HEX.upper(), "ann", HEX.upper()),
        (6, "changed", None, None, None, DASHED_UUID),
        (8, "added", None, None, "dee", "x"),
        (9, "removed", "gone", "z", None, None),
    ],
    "check_answers_as_of": [
        (1, 3, 1, "agrees"),
        (2, 2, 2, "differs"),
        (3, 3, 1, "agrees"),
        (4, 1, 4, "no_profile"),
        (5, 0, None, "no_row"),
        (6, 0, None, "unused"),
    ],
}


@pytest.fixture(scope="module")
def site(tmp_path_factory) -> str:
    return write_site(tmp_path_factory.mktemp("worked"), TABLES)


@pytest.mark.parametrize("name", EXPECTED)
def test_report_matches_expected_rows(spark, site, name):
    assert collect_sorted(discover_queries()[name](spark, site)) == sort_rows(
        EXPECTED[name]
    )
