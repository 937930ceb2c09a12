"""Tests for the graph algorithms, including components too large to fit in a single task."""

from __future__ import annotations

import itertools
import math
from random import Random

import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from keyrepair.graph import claims, in_task
from keyrepair.graph.matching import find_maximum_matching, match_by_partition
from keyrepair.graph.pointers import resolve_pointer_chains
from keyrepair.operators import tangles
from keyrepair.operators.admission import validate_batches
from keyrepair.operators.constrained_writes import find_rejected_writes
from keyrepair.operators.write_log import get_distinct_inserts
from keyrepair.scaling.scratch import materialize
from tests import brute_force
from tests.support import (
    make_df,
    collect_ids,
    make_writes_df,
    make_mapping,
    recorded_writes,
    collect_sorted,
    count_rows_written,
    write,
)

small_graphs = st.lists(
    st.tuples(st.integers(0, 9), st.integers(0, 9)), min_size=1, unique=True
)
property_settings = settings(max_examples=200, deadline=None, database=None)


def make_chain_rows(length: int) -> list[tuple]:
    """Build rows that each share one key with the previous row and the other with the next."""
    return [(n, f"n{n // 2}", f"u{(n + 1) // 2}") for n in range(length)]


def random_rows(seed: int, num_rows: int, num_keys: int) -> list[tuple]:
    randrange = Random(seed).randrange
    return [
        (1000 + n, f"x{randrange(num_keys)}", f"x{randrange(num_keys)}")
        for n in range(num_rows)
    ]


def expected_rejections(rows: list[tuple]) -> list[tuple]:
    return [
        (row_id, blocker_id)
        for row_id, accepted, blocker_id in brute_force.replay(rows)
        if not accepted
    ]


@property_settings
@given(small_graphs)
def test_in_task_match_finds_maximum_matching(pairs):
    matched = in_task.match(pd.DataFrame(pairs, columns=["left", "right"]))
    assert matched["left"].is_unique and matched["right"].is_unique
    assert len(matched) == brute_force.max_matching_size(pairs)


@property_settings
@given(small_graphs)
def test_in_task_root_is_lowest_ranked_node_in_component(pairs):
    edges = pd.DataFrame(pairs, columns=["a", "b"])
    roots = in_task.find_roots(edges.assign(a_rank=-edges["a"], b_rank=-edges["b"]))
    expected_roots = {node: node for pair in pairs for node in pair}
    for _ in expected_roots:
        for a, b in pairs:
            expected_roots[a] = expected_roots[b] = max(
                expected_roots[a], expected_roots[b]
            )
    assert dict(zip(roots["node"], roots["root"])) == expected_roots


def test_components_exceeding_task_size():
    rows = make_chain_rows(900) + random_rows(1, 400, 350)
    components_df = tangles.conflict_components(make_mapping(*rows), task_rows=60)
    assert collect_sorted(components_df) == brute_force.conflict_components(rows)


def test_components_with_hub_that_requires_salting(like_a_cluster):
    spokes = [(n, f"n{n}", f"u{n}") for n in range(6000)]
    rows = spokes + [(6000 + n, f"hub{n % 2}", uuid) for n, _, uuid in spokes]
    components_df = tangles.conflict_components(make_mapping(*rows), task_rows=500)
    assert collect_sorted(components_df) == brute_force.conflict_components(rows)


def test_replay_of_long_chain():
    rows = make_chain_rows(5000)
    assert collect_sorted(
        tangles.find_rejected_on_replay(make_mapping(*rows))
    ) == expected_rejections(rows)


def test_hot_key_is_resolved_by_joins_even_if_first_row_is_rejected(
    like_a_cluster, monkeypatch
):
    rows = [(0, "early", "u1")] + [(n, "hot", f"u{n}") for n in range(1, 3000)]
    served_counts, original_serve = [], claims._serve
    monkeypatch.setattr(
        claims,
        "_serve",
        lambda *args: served_counts.append(args[1]) or original_serve(*args),
    )
    assert collect_sorted(
        tangles.find_rejected_on_replay(make_mapping(*rows))
    ) == expected_rejections(rows)
    assert sum(served_counts) <= 2


def test_replay_of_components_exceeding_task_size():
    rows = make_chain_rows(70) + random_rows(2, 120, 50)
    assert collect_sorted(
        tangles.find_rejected_on_replay(make_mapping(*rows), task_rows=51)
    ) == expected_rejections(rows)


def test_replay_of_oversized_chain_and_cycle_has_bounded_write_amplification():
    cycle = [(2000 + n, f"c{n // 2}", f"d{(n + 1) // 2 % 500}") for n in range(1000)]
    rows = make_chain_rows(1000) + cycle
    with recorded_writes() as writes:
        rejections = collect_sorted(
            tangles.find_rejected_on_replay(make_mapping(*rows), task_rows=100)
        )
    assert rejections == expected_rejections(rows)
    # Each of the 20 slices triggers one write, containing only the keys acquired in that slice.
    slice_writes = [
        entry for entry in writes if entry[0].columns == ["claimant", "key"]
    ]
    assert len(slice_writes) == 20 and count_rows_written(slice_writes) <= len(rows)
    assert count_rows_written(writes) <= 25 * len(rows)


@pytest.mark.parametrize("task_rows", [70, 1000])
def test_updates_and_deletes_release_keys_only_when_accepted(task_rows):
    rng = Random(4)
    rows = [(n, f"n{n}", rng.choice([f"u{n}", None])) for n in range(25)]
    writes = [
        write(
            n,
            rng.choice(["insert", "update", "update", "delete"]),
            rng.randrange(5, 40),
            rng.choice([f"N{rng.randrange(30)}", "n1", "n7", None]),
            f"u{rng.randrange(60)}",
            second=rng.randrange(100),
        )
        for n in range(300)
    ]
    rejected_df = find_rejected_writes(
        make_mapping(*rows).rows, make_writes_df(*writes), task_rows=task_rows
    )
    assert collect_sorted(rejected_df) == sorted(
        row[:1] for row in brute_force.rejected_writes(rows, writes)
    )


def test_transaction_exceeding_task_size():
    chained_writes = [
        write(n, "insert", n, name, uuid) for n, name, uuid in make_chain_rows(6)
    ]
    large_batch = [
        write(100 + n, "insert", n, f"big{n}", f"u{3 + n}", batch=50) for n in range(12)
    ]
    dependent_writes = [
        write(200 + n, "insert", n, f"big{n}", f"w{n // 2}") for n in range(12)
    ]
    writes = chained_writes + large_batch + dependent_writes
    result_df = validate_batches(
        make_mapping(), get_distinct_inserts(make_writes_df(*writes)), task_rows=10
    )
    assert collect_sorted(result_df) == brute_force.guarded_batches([], writes)


@pytest.mark.parametrize("task_rows", [6, 1000])
def test_maximum_matching_below_and_above_task_size(task_rows):
    rng = Random(3)
    random_edges = {
        (left, right) for left in range(9) for right in rng.sample(range(100, 108), 2)
    }
    four_cycle = {(left, right) for left in (20, 21) for right in (120, 121)}
    pairs = sorted(random_edges | four_cycle | {(30, 130), (30, 131), (31, 130)})
    edges_df = make_df(
        [(n, *pair) for n, pair in enumerate(pairs)], "id long, left long, right long"
    )
    matched = [
        pairs[n] for n in collect_ids(find_maximum_matching(edges_df, task_rows))
    ]
    assert len({node for pair in matched for node in pair}) == 2 * len(matched)
    assert len(matched) == brute_force.max_matching_size(pairs)


def test_maximum_matching_of_subgraphs_connected_by_hub():
    # Each subgraph has one surplus name (left node), and the hub can match exactly one of them.
    offsets = range(0, 400, 10)
    pairs = [
        (n + left, n + right) for n in offsets for left in (0, 1, 2) for right in (3, 4)
    ]
    pairs += [(n, 999) for n in offsets]
    edges_df = make_df(
        [(n, *pair) for n, pair in enumerate(pairs)], "id long, left long, right long"
    )
    matched = [
        pairs[n] for n in collect_ids(find_maximum_matching(edges_df, task_rows=100))
    ]
    assert len({node for pair in matched for node in pair}) == 2 * len(matched)
    assert len(matched) == brute_force.max_matching_size(pairs) == 81


def test_partitioned_matching_is_near_maximum_without_hubs():
    rng = Random(4)
    pairs = [
        (left, right) for left in range(600) for right in rng.sample(range(600), 3)
    ]
    edges_df = make_df(
        [(n, *pair) for n, pair in enumerate(pairs)], "id long, left long, right long"
    )
    matched = [
        pairs[n]
        for n in collect_ids(match_by_partition(materialize(edges_df), task_rows=400))
    ]
    assert all(len(set(nodes)) == len(matched) for nodes in zip(*matched))
    assert len(matched) > 0.85 * brute_force.max_matching_size(pairs)


def count_matched_pairs(pairs: list[tuple], task_rows: int) -> int:
    edges_df = make_df(
        [(n, *pair) for n, pair in enumerate(pairs)], "id long, left long, right long"
    )
    matched = [
        pairs[n] for n in collect_ids(find_maximum_matching(edges_df, task_rows))
    ]
    assert all(len(set(nodes)) == len(matched) for nodes in zip(*matched))
    return len(matched)


def test_matching_oversized_chain_and_cycle_takes_logarithmic_passes():
    path = [(n // 2, (n + 1) // 2) for n in range(20_001)]
    cycle = [(-1 - n // 2, -1 - (n + 1) // 2 % 10_000) for n in range(20_000)]
    with recorded_writes() as writes:
        assert count_matched_pairs(path + cycle, task_rows=1000) == 10_001 + 10_000
    assert len(writes) <= 15 + 6 * math.log2(40)


def test_maximum_matching_with_paths_of_varying_length():
    rng = Random(5)
    pairs = set()
    inner_node_ids = itertools.count(1000, 2)
    # The graph is bipartite: even nodes are on the left and odd nodes on the right.
    for offset in range(0, 400, 10):
        for _ in range(rng.randrange(3, 9)):
            start, end = (offset + rng.randrange(5) for _ in range(2))
            num_inner_nodes = 2 * rng.randrange(5) + 1 - (end - start) % 2
            path = [
                start,
                *(
                    next(inner_node_ids) + (start + n + 1) % 2
                    for n in range(num_inner_nodes)
                ),
                end,
            ]
            pairs.update(
                (a, b) if b % 2 else (b, a) for a, b in itertools.pairwise(path)
            )
    assert count_matched_pairs(
        sorted(pairs), task_rows=500
    ) == brute_force.max_matching_size(list(pairs))


def test_largest_consistent_set_retains_half_of_long_cycle():
    cycle = make_chain_rows(3999) + [(3999, "n1999", "u0")]
    retention_df = tangles.compare_retention_per_component(
        tangles.largest_consistent_sets(make_mapping(*cycle))
    )
    assert collect_sorted(retention_df) == [(0, 4000, 2000, 1)]


def test_deep_pointer_chain_resolves_to_root():
    pointers_df = make_df([(n, n - 1) for n in range(1, 700)], "id long, parent long")
    assert collect_sorted(resolve_pointer_chains(pointers_df)) == [
        (n, n - 1, 0, n) for n in range(1, 700)
    ]
