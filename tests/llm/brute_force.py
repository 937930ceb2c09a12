"""Brute-force reference implementations of the corpus operators, over ``doc_id, text`` rows."""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from itertools import combinations

import regex


def id_order(doc_id: int | None) -> float:
    return math.inf if doc_id is None else doc_id


def without_earlier_windows(rows: list[tuple], width: int) -> list[tuple]:
    """Remove word n-grams that also occur in a document with a lower id.

    Return ``doc_id, n_words, n_removed`` and the remaining words joined by spaces.
    """
    tokenized = [
        (doc_id, re.findall(r"[^\x20\x09-\x0D]+", text or "")) for doc_id, text in rows
    ]
    min_id_by_window = defaultdict(lambda: math.inf)
    for doc_id, words in tokenized:
        for start in range(len(words) - width + 1):
            window = tuple(words[start : start + width])
            min_id_by_window[window] = min(min_id_by_window[window], id_order(doc_id))
    result = []
    for doc_id, words in tokenized:
        removed = set()
        for start in range(len(words) - width + 1):
            if min_id_by_window[tuple(words[start : start + width])] < id_order(doc_id):
                removed.update(range(start, start + width))
        remaining_text = " ".join(
            word for position, word in enumerate(words) if position not in removed
        )
        result.append((doc_id, len(words), len(removed), remaining_text))
    return result


def without_repeated_bytes(rows: list[tuple], width: int) -> list[tuple]:
    """Remove repeated byte n-grams and return ``doc_id, n_bytes, kept`` and the removed spans."""
    encoded = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    counts = Counter(
        data[start : start + width]
        for _, data in encoded
        for start in range(len(data) - width + 1)
    )
    result = []
    for doc_id, data in encoded:
        mask = bytearray(len(data))
        for start in range(len(data) - width + 1):
            if counts[data[start : start + width]] > 1:
                mask[start : start + width] = b"x" * width
        remaining_bytes = bytes(
            byte for byte, is_masked in zip(data, mask) if not is_masked
        )
        result.append(
            (
                doc_id,
                len(data),
                remaining_bytes,
                [run.span() for run in re.finditer(b"x+", mask)],
            )
        )
    return result


def tokenize(text: str | None) -> list[str]:
    return regex.findall(r"[\p{L}\p{M}\p{N}]+", (text or "").lower())


def shingle_counts(text: str | None, width: int = 5) -> Counter:
    words = tokenize(text)
    starts = range(max(len(words) - width + 1, min(len(words), 1)))
    return Counter(tuple(words[start : start + width]) for start in starts)


def probability_jaccard(x: Counter, y: Counter) -> float:
    weights = Counter((x[shingle], y[shingle]) for shingle in x.keys() | y.keys())
    return sum(
        count_i
        / sum(
            count_j * max(x_j / x_i, y_j / y_i)
            for (x_j, y_j), count_j in weights.items()
        )
        for (x_i, y_i), count_i in weights.items()
        if x_i and y_i
    )


def duplicate_classes(rows: list[tuple], threshold: float = 0.8) -> list[tuple]:
    """Cluster exact and near duplicates and return ``doc_id, class_id, class_size``."""
    shingles = [shingle_counts(text) for _, text in rows]
    shingle_hashes = [frozenset(map(hash, counts)) for counts in shingles]
    labels = list(range(len(rows)))
    for a, b in combinations(range(len(rows)), 2):
        is_exact_match = (rows[a][1] or "") == (rows[b][1] or "")
        is_candidate = not shingle_hashes[a].isdisjoint(shingle_hashes[b])
        if (
            is_exact_match
            or is_candidate
            and probability_jaccard(shingles[a], shingles[b]) >= threshold - 1e-9
        ):
            labels = [labels[a] if label == labels[b] else label for label in labels]
    members = defaultdict(list)
    for (doc_id, _), label in zip(rows, labels):
        members[label].append(doc_id)
    return [
        (member_id, min(ids, key=id_order), len(ids))
        for ids in members.values()
        for member_id in ids
    ]


def find_overlaps(
    rows: list[tuple], items: list[tuple], width: int, max_substitutions: int
) -> list[tuple]:
    """Return ``doc_id, start, item_id, substitutions`` for each matching window's closest item."""
    item_windows = [
        (item_id, words[start : start + width])
        for item_id, words in ((item_id, tokenize(text)) for item_id, text in items)
        for start in range(len(words) - width + 1)
    ]
    vocabulary = {word for _, window in item_windows for word in window}
    result = []
    for doc_id, text in set(rows):
        words = tokenize(text)
        for start in range(len(words) - width + 1):
            doc_window = words[start : start + width]
            if vocabulary.isdisjoint(doc_window):
                continue
            substitutions, item_id = min(
                (
                    (sum(a != b for a, b in zip(doc_window, item_window)), item)
                    for item, item_window in item_windows
                ),
                key=lambda candidate: (candidate[0], id_order(candidate[1])),
            )
            if substitutions <= max_substitutions:
                result.append((doc_id, start, item_id, substitutions))
    return result


def worst_fit_decreasing(lengths: list[int], capacity: int) -> list[int]:
    """Return the sorted pack sizes produced by worst-fit decreasing bin packing."""
    packs: list[int] = []
    for length in sorted(lengths, reverse=True):
        if packs and min(packs) + length <= capacity:
            packs[packs.index(min(packs))] += length
        else:
            packs.append(length)
    return sorted(packs)
