"""Brute-force reference implementations for results that can't be expressed in SQL."""

from __future__ import annotations

import unicodedata
from collections import Counter, defaultdict


def normalize_keys(name: str | None, uuid: str | None) -> list[tuple[str, str]]:
    keys = {"name": name, "uuid": uuid}
    return [(kind, key.lower()) for kind, key in keys.items() if key is not None]


def components(rows: list[tuple]) -> list[list[tuple]]:
    """Return connected components of two or more ``id, name, uuid`` rows linked by shared keys."""
    rows_by_key = defaultdict(list)
    for row in rows:
        for key in normalize_keys(*row[1:3]):
            rows_by_key[key].append(row)
    visited, groups = set(), []
    for start in rows:
        group = [] if start[0] in visited else [start]
        visited.add(start[0])
        for row in group:
            for key in normalize_keys(*row[1:3]):
                neighbors = [
                    other
                    for other in rows_by_key.pop(key, [])
                    if other[0] not in visited
                ]
                visited.update(other[0] for other in neighbors)
                group += neighbors
        if len(group) > 1:
            groups.append(sorted(group, key=lambda row: row[0]))
    return groups


def conflict_components(rows: list[tuple]) -> list[tuple]:
    result = []
    for group in components(rows):
        key_counts = Counter(
            kind
            for kind, _ in {key for row in group for key in normalize_keys(*row[1:3])}
        )
        result += [
            (row[0], group[0][0], len(group), key_counts["name"], key_counts["uuid"])
            for row in group
        ]
    return sorted(result)


def replay(rows: list[tuple]) -> list[tuple]:
    id_by_key, result = {}, []
    for row in sorted(rows, key=lambda row: row[0]):
        keys = normalize_keys(*row[1:3])
        conflicting_ids = [id_by_key[key] for key in keys if key in id_by_key]
        if not conflicting_ids:
            id_by_key.update(dict.fromkeys(keys, row[0]))
        result.append((row[0], not conflicting_ids, min(conflicting_ids, default=None)))
    return result


def max_matching_size(pairs: list[tuple]) -> int:
    adjacency, matching = defaultdict(list), {}
    for left, right in pairs:
        adjacency[left].append(right)

    def try_augment(left, visited: set) -> bool:
        for right in adjacency[left]:
            if right not in visited:
                visited.add(right)
                if right not in matching or try_augment(matching[right], visited):
                    matching[right] = left
                    return True
        return False

    return sum(try_augment(left, set()) for left in adjacency)


def fewest_deletions(rows: list[tuple]) -> list[tuple]:
    result = []
    for group in components([row for row in rows if None not in row[1:3]]):
        pairs = [tuple(normalize_keys(*row[1:3])) for row in group]
        seen, keep_first_count = set(), 0
        for pair in pairs:
            keep_first_count += seen.isdisjoint(pair)
            seen.update(pair)
        result.append(
            (group[0][0], len(group), max_matching_size(pairs), keep_first_count)
        )
    return sorted(result)


def distinct_inserts(writes: list[tuple]) -> list[tuple]:
    return list({write for write in writes if write[2] == "insert"})


def distinct_keys(rows: list[tuple]) -> set[tuple[str, str]]:
    return {key for row in rows for key in normalize_keys(*row[1:3])}


def guarded_inserts(rows: list[tuple], writes: list[tuple]) -> list[tuple]:
    existing_keys, result = distinct_keys(rows), []
    for write in sorted(
        distinct_inserts(writes), key=lambda write: (write[7], write[0])
    ):
        keys = normalize_keys(*write[4:6])
        violations = [
            f"{kind}_taken"
            for kind, key in reversed(keys)
            if (kind, key) in existing_keys
        ]
        if not violations:
            existing_keys.update(keys)
        result.append(
            (write[0], *write[3:6], violations[0] if violations else "accepted")
        )
    return sorted(result)


def guarded_batches(rows: list[tuple], writes: list[tuple]) -> list[tuple]:
    batches = defaultdict(list)
    for write in distinct_inserts(writes):
        batches[write[1]].append(write)
    table_keys = distinct_keys(rows)
    accepted_keys = set()
    result = []
    for batch_id, batch in sorted(batches.items()):
        keys = [key for write in batch for key in normalize_keys(*write[4:6])]
        if table_keys.intersection(keys):
            outcome = "in_table"
        elif len(set(keys)) < len(keys):
            outcome = "in_batch"
        elif accepted_keys.intersection(keys):
            outcome = "earlier_batch"
        else:
            outcome = "accepted"
            accepted_keys.update(keys)
        result.append((batch_id, len(batch), outcome))
    return result


def rejected_writes(rows: list[tuple], writes: list[tuple]) -> list[tuple]:
    keys_by_id = {row[0]: set(normalize_keys(*row[1:3])) for row in rows}
    rejected = []
    existing_keys = distinct_keys(rows)
    for write in sort_by_write_order(writes):
        old_keys = keys_by_id.get(write[3], set())
        new_keys = set() if write[2] == "delete" else set(normalize_keys(*write[4:6]))
        if existing_keys & (new_keys - old_keys):
            rejected.append(write)
        else:
            existing_keys -= old_keys
            existing_keys |= new_keys
            keys_by_id[write[3]] = new_keys
    return rejected


def sort_by_write_order(writes: list[tuple]) -> list[tuple]:
    valid_writes = {
        write for write in writes if write[2] in ("insert", "update", "delete")
    }
    return sorted(valid_writes, key=lambda write: (write[6], write[0]))


def migrated_while_live(rows: list[tuple], writes: list[tuple]) -> list[tuple]:
    accepted_ids = {row_id for row_id, is_accepted, _ in replay(rows) if is_accepted}
    repaired = {row[0]: row for row in rows if row[0] in accepted_ids}
    table = dict(repaired)
    rejected = rejected_writes(list(repaired.values()), writes)
    for _, _, op, row_id, name, uuid, *_ in sort_by_write_order(
        set(writes) - set(rejected)
    ):
        table[row_id] = (row_id, name, uuid, *repaired.get(row_id, [None] * 5)[3:])
        if op == "delete":
            del table[row_id]
    return sorted(table.values())


def collation_collisions(rows: list[tuple]) -> list[tuple]:
    groups = defaultdict(list)
    for row_id, name, *_ in rows:
        if name is not None:
            decomposed = unicodedata.normalize("NFD", name.lower())
            unaccented = "".join(
                char for char in decomposed if unicodedata.category(char) != "Mn"
            )
            groups[unaccented.rstrip(" ")].append((row_id, name))
    result = []
    for group in groups.values():
        variant_count, min_id = len({name.lower() for _, name in group}), min(group)[0]
        result += [(*row, min_id, variant_count) for row in group if variant_count > 1]
    return sorted(result)


def one_edit_apart(first: str, second: str) -> bool:
    shorter, longer = sorted((first, second), key=len)
    if len(shorter) == len(longer):
        return sum(a != b for a, b in zip(shorter, longer)) == 1
    return len(longer) == len(shorter) + 1 and any(
        longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer))
    )


def match_suggestions(rows: list[tuple], players: list[tuple]) -> list[tuple]:
    mapped_names = {row[1].lower() for row in rows if row[1] is not None}
    min_id_by_name = {}
    for player_id, _, name, *_ in sorted(players, key=lambda player: player[0]):
        if name is not None:
            min_id_by_name.setdefault(name.lower(), player_id)
    unmapped_names = min_id_by_name.keys() - mapped_names
    return sorted(
        (orphan, name, min_id_by_name[name])
        for orphan in mapped_names - min_id_by_name.keys()
        for name in unmapped_names
        if one_edit_apart(orphan, name)
    )


def area_under_roc(scores_and_labels: list[tuple[float, bool]]) -> float:
    positives = [score for score, label in scores_and_labels if label]
    negatives = [score for score, label in scores_and_labels if not label]
    concordant_pairs = sum(
        (pos > neg) + (pos == neg) / 2 for pos in positives for neg in negatives
    )
    return concordant_pairs / (len(positives) * len(negatives))
