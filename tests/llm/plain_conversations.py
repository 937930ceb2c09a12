"""Brute-force reference for conversation repair, over rows ``conv_id, turn, role, text``."""

from __future__ import annotations

import hashlib
import heapq
import re
from collections import defaultdict
from itertools import pairwise

import regex

WELL_FORMED_PATTERN = regex.compile("(s?(ua)+)?")


def find_turn_faults(turns: list[tuple[str, str]]) -> list[str | None]:
    faults = []
    for index, (role, text) in enumerate(turns):
        non_whitespace = re.findall(r"[^\x20\x09-\x0D]", text)
        if not non_whitespace:
            faults.append("blank")
        elif (role, text) in turns[:index]:
            faults.append("duplicate")
        else:
            faults.append(None if non_whitespace[-1] in ".!?" else "truncated")
    return faults


def min_cost_repair(
    turns: list[tuple[str, str]],
) -> tuple[int, str, list[tuple[str, str]]]:
    """Search edit scripts in (cost, audit) order and return the first with well-formed roles."""
    faults, visited = find_turn_faults(turns), set()
    heap = [(0, "", 0, [])]
    while True:
        cost, audit, position, repaired = heapq.heappop(heap)
        initials = "".join(role[:1] or "?" for role, _ in repaired)
        # Equal-length audits keep their order under any suffix, so expand each state only once.
        state = (position, len(audit), initials[-2:])
        if state in visited or not WELL_FORMED_PATTERN.fullmatch(
            initials, partial=True
        ):
            continue
        visited.add(state)
        if position == len(turns) and WELL_FORMED_PATTERN.fullmatch(initials):
            return cost, audit, repaired
        edits = [("I", 2, [(role, "")]) for role in ("user", "assistant")]
        if position < len(turns):
            edits.append(("D", 3, []))
            if faults[position] not in ("blank", "duplicate"):
                penalty, (_, text) = faults[position] == "truncated", turns[position]
                edits.append(("K", penalty, [turns[position]]))
                edits += [
                    ("R", 2 + penalty, [(role, text)]) for role in ("user", "assistant")
                ]
        for op, edit_cost, added in edits:
            successor = (
                cost + edit_cost,
                audit + op,
                position + (op != "I"),
                repaired + added,
            )
            heapq.heappush(heap, successor)


def summarize_conversations(rows: list[tuple]) -> list[tuple]:
    """Return ``conv_id``, five fault counts, repair cost, audit and digest per conversation."""
    conversations = defaultdict(list)
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append((turn is not None, turn, role or "", text or ""))
    return [
        (conv_id, *summary(sorted(conv_rows)))
        for conv_id, conv_rows in conversations.items()
    ]


def summary(rows: list[tuple]) -> tuple:
    turn_numbers = {row[1] for row in rows} - {None}
    turns = [row[2:] for row in rows]
    gaps = (
        max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
        if turn_numbers
        else 0
    )
    transitions = [
        first[:1] + second[:1] for (first, _), (second, _) in pairwise(turns)
    ]
    cost, audit, repaired = min_cost_repair(turns)
    return (
        min(gaps, 2**63 - 1),
        *map(find_turn_faults(turns).count, ("blank", "duplicate", "truncated")),
        sum(transition not in ("su", "ua", "au") for transition in transitions),
        cost,
        audit,
        hashlib.sha256("\n".join(map(":".join, repaired)).encode()).hexdigest(),
    )
