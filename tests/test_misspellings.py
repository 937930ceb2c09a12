"""Tests for orphan match suggestions on densely clustered names and very long names."""

from __future__ import annotations

from itertools import product
from random import Random

from keyrepair.operators.misspellings import orphan_match_suggestions
from tests import brute_force
from tests.support import make_mapping, make_players_df, collect_sorted


def collect_suggestions(
    mapping_names: list[str], player_names: list[str]
) -> list[tuple]:
    mapping = make_mapping(*((n, name, None) for n, name in enumerate(mapping_names)))
    return collect_sorted(
        orphan_match_suggestions(mapping, make_players_df(*player_names))
    )


def test_suggestions_match_brute_force_for_all_short_names():
    names = [
        "".join(letters)
        for size in range(6)
        for letters in product("a 😀", repeat=size)
    ]
    Random(0).shuffle(names)
    mapping_names = names[:200]
    player_names = names[180:]
    expected = brute_force.match_suggestions(
        list(enumerate(mapping_names)),
        [(n, n, name) for n, name in enumerate(player_names)],
    )
    assert len(expected) > 500
    assert collect_suggestions(mapping_names, player_names) == expected


def test_long_names_are_compared_without_truncation():
    long_name = "".join(Random(0).choices("abcé", k=100_000))
    repeated_name = "z" * 100_000
    player_names = [
        long_name[:-1] + "x",
        long_name[:70_000] + long_name[70_001:],
        long_name[:-2] + "xx",
        repeated_name + "z",
    ]
    assert sorted(
        player_id
        for *_, player_id in collect_suggestions(
            [long_name, repeated_name], player_names
        )
    ) == [0, 1, 3]
