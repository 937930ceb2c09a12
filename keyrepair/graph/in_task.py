"""In-memory graph algorithms that run inside one Spark task, on a partition of bounded size."""

from __future__ import annotations

import sys
from collections import defaultdict, deque
from itertools import groupby
from operator import itemgetter

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle

# Pickle these functions by value, so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def find_roots(edges: pd.DataFrame) -> pd.DataFrame:
    """Return ``node, root``, where ``root`` is the lowest-ranked node in the node's component."""
    endpoints = np.concatenate([edges["a"], edges["b"]])
    ranks = np.concatenate([edges["a_rank"], edges["b_rank"]])
    _, first_index, node_index = np.unique(
        ranks, return_index=True, return_inverse=True
    )
    nodes = endpoints[first_index]
    a, b = np.split(node_index, 2)
    root = np.arange(len(nodes))
    while (root[a] != root[b]).any():
        np.minimum.at(root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b]))
        while (root[root] != root).any():
            root = root[root]
    return pd.DataFrame({"node": nodes, "root": nodes[root]})


def serve_in_turn(claims: pd.DataFrame) -> pd.DataFrame:
    """Return ``claimant, key`` for the winners: claimants with no key held by an earlier winner."""
    sorted_claims = claims.sort_values(["turn", "claimant"])
    entries = zip(sorted_claims["claimant"].tolist(), sorted_claims["key"].tolist())
    holder_by_key: dict[bytes, int] = {}
    for claimant, group in groupby(entries, key=itemgetter(0)):
        keys = [key for _, key in group]
        if holder_by_key.keys().isdisjoint(keys):
            holder_by_key.update(dict.fromkeys(keys, claimant))
    return pd.DataFrame(
        {"claimant": holder_by_key.values(), "key": holder_by_key.keys()}
    )


def replay_writes(entries: pa.Table) -> pa.Table:
    """Replay writes in order under unique constraints and return ``write_id, accepted`` for each.

    Entries with a null ``write_id`` are the table's initial rows.
    """
    sort_keys = [("turn", "ascending"), ("write_id", "ascending")]
    sorted_entries = entries.sort_by(sort_keys, null_placement="at_start")
    keys_by_row: dict[int, list[tuple]] = {}
    holder_by_key: dict[tuple, int] = {}
    accepted = []
    for row_id, *key_values in zip(
        *(sorted_entries[column].to_pylist() for column in ("id", "name", "uuid"))
    ):
        keys = [key for key in enumerate(key_values) if key[1] is not None]
        accepted.append(all(holder_by_key.get(key, row_id) == row_id for key in keys))
        if accepted[-1]:
            for key in keys_by_row.get(row_id, ()):
                del holder_by_key[key]
            keys_by_row[row_id] = keys
            holder_by_key.update(dict.fromkeys(keys, row_id))
    return pa.table(
        {"write_id": sorted_entries["write_id"], "accepted": accepted}
    ).drop_null()


def match(edges: pd.DataFrame) -> pd.DataFrame:
    """Return a maximum bipartite matching: a largest subset with unique ``left`` and ``right``."""
    pairs = list(zip(edges["left"].tolist(), edges["right"].tolist()))
    adjacency = defaultdict(list)
    for left, right in pairs:
        adjacency[left].append(right)
    left_to_right: dict[int, int] = {}
    right_to_left: dict[int, int] = {}
    while _augment_matching(adjacency, left_to_right, right_to_left):
        pass
    return edges[[left_to_right.get(left) == right for left, right in pairs]]


def _augment_matching(
    adjacency: dict[int, list[int]],
    left_to_right: dict[int, int],
    right_to_left: dict[int, int],
) -> bool:
    """Augment the matching in place and return whether it grew.

    Builds disjoint alternating trees from all unmatched left nodes, and flips at most one
    augmenting path per tree.
    """
    frontier = deque((left, left) for left in adjacency if left not in left_to_right)
    predecessor: dict[int, int] = {}
    augmented_roots = set()
    while frontier:
        left, root = frontier.popleft()
        if root in augmented_roots:
            continue
        for right in adjacency[left]:
            if right in predecessor:
                continue
            predecessor[right] = left
            if right in right_to_left:
                frontier.append((right_to_left[right], root))
                continue
            path_right = right
            while path_right is not None:
                path_left = right_to_left[path_right] = predecessor[path_right]
                left_to_right[path_left], path_right = path_right, left_to_right.get(
                    path_left
                )
            augmented_roots.add(root)
            break
    return bool(augmented_roots)
