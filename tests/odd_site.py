"""Generate a small site dataset of edge cases. All data, even malformed responses, is synthetic."""

from __future__ import annotations

import json
from pathlib import Path
from random import Random

import pyarrow.parquet as pq

from keyrepair.sources import schemas
from keyrepair.sources.schemas import BIGINT, INSTANT, INT, TEXT, columns
from tests.support import make_arrow_table, at

SCHEMAS = {
    "main_uuid": schemas.MAPPING,
    "annex_uuid": schemas.MAPPING,
    "uuid_backup": schemas.MAPPING,
    "main_players": schemas.PLAYERS,
    "annex_players": schemas.PLAYERS,
    "main_profiles": schemas.PROFILES,
    "annex_profiles": schemas.PROFILES,
    "uuid_writes": schemas.WRITES,
    "lookup_responses": schemas.RESPONSES,
    "row_reviews": schemas.REVIEWS,
    "delete_requests": columns(id=BIGINT, reason=TEXT),
    "orders": columns(o_orderkey=BIGINT, o_custkey=BIGINT, o_orderdate=INSTANT),
    "lineitem": columns(l_orderkey=BIGINT, l_linenumber=INT, l_partkey=BIGINT),
}

EDGE_CASE_NAMES = [
    *(
        None,
        "",
        " ",
        "null",
        "constructor",
        "Guest",
        "guest",
        "GUEST",
        "Guest ",
        " Guest",
    ),
    *(
        "Zo\u00eb",
        "Zoe\u0308",
        "zoe",
        "Zoe ",
        "Иван",
        "иван",
        "玩家",
        "玩",
        "😀",
        "😀😀",
    ),
    *('say "hi"', "two\nlines", "back\\slash", "x" * 255, "x" * 254, "same"),
]
HEX = "0123456789abcdef" * 2
EDGE_CASE_UUIDS = [
    *(None, "", "junk", "same", "0" * 32, HEX, HEX.upper(), HEX + "\n", HEX[:-1]),
    "01234567-89ab-cdef-0123-456789ABCDEF",
]
EXTREME_IDS = [-(2**63), -5, 0, 2**53 + 1, 2**63 - 1]
SECONDS_PER_DAY = 86_400


def write_site(site_dir: Path, tables: dict[str, list[tuple]]) -> str:
    """Write every site table as Parquet. Tables missing from ``tables`` are written empty."""
    site_dir.mkdir(exist_ok=True)
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), schema), site_dir / f"{name}.parquet"
        )
    return str(site_dir)


def edge_case_tables(seed: int, size: int = 300) -> dict[str, list[tuple]]:
    generator = _EdgeCaseGenerator(seed, size)
    pick = generator.pick
    ids = generator.ids
    main_rows = generator.main
    players = [
        name for name, _ in (generator.pair() for _ in range(size)) if name is not None
    ]
    profiles = {
        uuid: name
        for name, uuid in (generator.pair() for _ in range(size))
        if uuid is not None
    }
    writes = [
        generator.write(write_id)
        for write_id in generator.random.sample(range(10 * size), size)
    ]
    responses = [
        generator.response(request_id, writes) for request_id in range(2 * size)
    ]
    backup_rows = [
        pick([row] * 5 + [generator.mapping_row(row[0]), (*row[:4], "admin")])
        for row in main_rows
    ]
    annex_users = generator.people[size - 40 :] + [
        (f"Annex{n}", f"a{n}") for n in range(20)
    ]
    annex_pairs = (
        annex_users + annex_users[:5] + [("Annex1", "other"), ("Renamed", "a2")]
    )
    return {
        "main_uuid": main_rows,
        "uuid_backup": backup_rows[20:] + [generator.mapping_row(-77)],
        "main_players": [
            (n, pick([None, 1, n // 2]), name) for n, name in enumerate(players)
        ],
        "main_profiles": list(profiles.items()),
        "annex_uuid": [
            (n, *keys, at(n), "login") for n, keys in enumerate(annex_pairs)
        ],
        "annex_players": [(n, n, name) for n, (name, _) in enumerate(annex_users)],
        "annex_profiles": [(uuid, name.upper()) for name, uuid in annex_users],
        "uuid_writes": writes + generator.random.choices(writes, k=size // 5),
        "lookup_responses": responses
        + generator.random.choices(responses, k=size // 5),
        "row_reviews": [
            (
                n,
                pick(ids),
                pick(["keep", "drop", "unsure", "KEEP", None]),
                at(pick([0, 60])),
            )
            for n in range(size)
        ],
        "delete_requests": [
            (pick([pick(ids), pick(ids[:3]), None, -9]), None) for _ in range(40)
        ],
        "orders": [
            (n, pick([None, 1, 2, n]), pick([None, at(0), at(1)])) for n in range(60)
        ],
        "lineitem": [
            (n % 9, pick([None, 1, 2]), pick([None, 1, 2])) for n in range(60)
        ],
    }


class _EdgeCaseGenerator:
    """Samples rows from small pools so keys and timestamps often collide and hit boundary values."""

    def __init__(self, seed: int, size: int):
        self.size = size
        self.random = Random(seed)
        self.pick, self.below = self.random.choice, self.random.randrange
        self.people = [
            (f"Player{n}", f"{self.random.getrandbits(128):032x}") for n in range(size)
        ]
        self.ids = self.random.sample(range(1, 3 * size), size) + EXTREME_IDS
        self.main = [self.mapping_row(row_id) for row_id in self.ids]

    def pair(self) -> tuple[str | None, str | None]:
        pick = self.pick
        name, uuid = pick(self.people)
        other_names = [
            name.upper(),
            pick(self.people)[0],
            pick(EDGE_CASE_NAMES),
            pick(EDGE_CASE_NAMES),
            "Guest",
        ]
        return pick([name] * 5 + other_names), pick(
            [uuid] * 7 + [uuid.upper(), pick(EDGE_CASE_UUIDS), None]
        )

    def mapping_row(self, row_id: int) -> tuple:
        timestamps = [
            None,
            *map(
                at,
                (
                    -0.5,
                    0,
                    5,
                    5.000001,
                    40 * SECONDS_PER_DAY,
                    -60 * 365 * SECONDS_PER_DAY,
                ),
            ),
        ]
        origins = [None, "login", "import", "Login"]
        return (row_id, *self.pair(), self.pick(timestamps), self.pick(origins))

    def write(self, write_id: int) -> tuple:
        pick, randrange = self.pick, self.below
        op = pick(["insert"] * 5 + ["update", "update", "delete", "INSERT"])
        row_id = pick(
            [self.ids[0], pick(self.ids), 10 * self.size + randrange(self.size)]
        )
        new_keys = (f"New{randrange(40)}", f"u{randrange(40)}")
        keys = pick([self.pair(), self.main[0][1:3], new_keys, new_keys])
        written_seconds = 30 * randrange(60) + pick([0, 0, 0.000001])
        received_seconds = written_seconds + pick(
            [0, 0, 0, 45, -3, SECONDS_PER_DAY, SECONDS_PER_DAY + 0.000001]
        )
        return (
            write_id,
            randrange(self.size),
            op,
            row_id,
            *keys,
            at(written_seconds),
            at(received_seconds),
        )

    def response(self, request_id: int, writes: list[tuple]) -> tuple:
        pick, randrange = self.pick, self.below
        name, uuid = pick([pick(writes)[4:6], pick(self.main)[1:3]])
        kind = pick(["uuid"] * 5 + ["name"] * 4 + ["UUID"])
        profile = {"name": pick([name, name, "Other"]), "extra": {"id": 1}, "id": uuid}
        valid_json = json.dumps(
            [profile] if kind == "name" else profile, indent=pick([None, 2])
        )
        shape_variants = (
            profile,
            [profile],
            [profile] * 2,
            [[profile]],
            valid_json,
            [],
            [1, 2],
            None,
        )
        invalid_profiles = ({"id": 1, "name": "a"}, [{"id": "a"}])
        malformed_json = [
            None,
            "",
            "<html>",
            valid_json[:-1],
            valid_json + "x",
            valid_json + valid_json,
        ]
        body = pick(
            [
                valid_json,
                pick(
                    malformed_json
                    + [json.dumps(value) for value in shape_variants + invalid_profiles]
                ),
            ]
        )
        status = pick([200] * 6 + [204, 299, 300, 404, 429, None])
        requested_at = at(
            pick([30 * randrange(100), 30 * randrange(100), -1, 3600, SECONDS_PER_DAY])
        )
        key = name if kind == "name" else uuid
        return (
            request_id,
            kind,
            key,
            status,
            body,
            requested_at,
            pick([None, randrange(1000)]),
        )
